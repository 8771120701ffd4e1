"""Session settings and shared working folders.

Jobs never pick a machine-local folder on their own: intermediate tables go
under the shared folder the cluster names in ``spark.checkpoint.dir``. Only a
local session without that setting gets a private folder, which is what
tests and single-machine runs use.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the warehouse relies on.
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "quotemart", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the warehouse's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**WAREHOUSE_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and staged tables.

    Read from ``spark.checkpoint.dir``; a local session without it gets a fresh
    private folder, which is then set as the checkpoint folder too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="quotemart-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder under the checkpoint root for one run of one job; its first writer creates it."""
    return f"{checkpoint_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder of the run and read back: cuts lineage, and later reads take only the columns they need."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextlib.contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks for each core while a table is opened, not in one task for each folder.

    A daily table has tens of thousands of folders, and starting a task takes far longer than listing one of them.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark context.

    Work that runs Python on the executors (``mapInPandas``) imports the
    package there. A cluster normally has it installed; otherwise the driver
    zips it and hands it to ``addPyFile``, which distributes it like ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_quotemart_shipped", False):
        return
    import quotemart

    pkg_dir = os.path.dirname(os.path.abspath(quotemart.__file__))
    zpath = os.path.join(tempfile.mkdtemp(prefix="quotemart-pkg-"), "quotemart.zip")
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    sc._quotemart_shipped = True


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably (survives the loss of executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
