"""Writers and stored-table helpers.

* Landed raw data is partitioned by its path columns and written with dynamic
  partition overwrite: a rerun replaces exactly the partitions it has rows for
  and leaves every other partition alone (an empty day writes nothing).
* Marts are written with a ``rebalance`` hint on the partition column, so
  adaptive execution splits a large day over several tasks and merges small
  ones, and rows are sorted by the clustering columns inside each file so that
  Parquet min/max statistics can skip row groups.
* The snapshot cannot be rebuilt, so every state goes to a new folder and
  readers take the latest complete one; nothing overwrites the only copy.

Paths go through the Hadoop file system of the session, so the same code works
on a local disk and on a shared cluster store.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def with_descriptions(df: DataFrame, descriptions: dict[str, str] | None) -> DataFrame:
    """Attach column descriptions as ``comment`` metadata (stored with the Parquet schema)."""
    for name, text in (descriptions or {}).items():
        if name in df.columns:
            df = df.withMetadata(name, {**df.schema[name].metadata, "comment": text})
    return df


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    sort_by: list[str] | None = None,
    dynamic: bool = True,
    max_records_per_file: int | None = None,
    descriptions: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    ``dynamic=True`` replaces only the partitions present in ``df``;
    ``dynamic=False`` replaces the whole table.
    """
    df = with_descriptions(df, descriptions)
    out = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by, *(sort_by or []))
    writer = out.write.mode("overwrite").partitionBy(*partition_by)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def write_daily(df: DataFrame, root: str) -> None:
    """Land trade history: one partition per market, board and day, replaced on rerun."""
    write_partitioned(df, root, ["market", "board", "dt"], ["SECID"], dynamic=True)


def replace_partitions(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Replace whole partitions at once (a board's listing, an engine's splits)."""
    write_partitioned(df, root, partition_by, dynamic=True)


def write_mart(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    descriptions: dict[str, str] | None = None,
) -> None:
    """Materialise a mart in full (static overwrite of the whole table), with column descriptions."""
    df = with_descriptions(df, descriptions)
    if partition_by:
        write_partitioned(df, path, partition_by, cluster_by, dynamic=False)
    else:
        out = df.sortWithinPartitions(*(cluster_by or [])) if cluster_by else df
        out.write.mode("overwrite").parquet(path)


# ---------------------------------------------------------------- file system helpers


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A table folder whose write committed (it holds the ``_SUCCESS`` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as a plain file name where the session's file system for it is a mounted one, else None."""
    fs, p = _fs(spark, path)
    full = fs.makeQualified(p).toUri()
    return full.getPath() if full.getScheme() == "file" else None


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (one listing, not recursive).

    The file system that the session would write ``path`` to decides where to look.
    """
    local = local_path(spark, path)
    if local:  # one call instead of several for each of thousands of day folders
        return sorted(e.name for e in os.scandir(local) if e.is_dir()) if os.path.isdir(local) else []
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a working folder that the calling job has made in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Schema of a stored table, or None when nothing complete is stored there."""
    if not is_complete(spark, path):
        return None
    return spark.read.parquet(path).schema


# ---------------------------------------------------------------- versioned state


STATE_TIME = "%Y%m%dT%H%M%S%f"


def _state_name(run_ts: _dt.datetime, number: int) -> str:
    """State names sort by load time, then by number."""
    ts = run_ts.astimezone(_dt.timezone.utc) if run_ts.tzinfo else run_ts
    return f"state={ts.strftime(STATE_TIME)}-v{number:08d}-{uuid.uuid4().hex[:8]}"


def state_time(path: str) -> _dt.datetime:
    """The load time that a state folder was written for."""
    stamp = path.rstrip("/").rsplit("state=", 1)[1].split("-")[0]
    return _dt.datetime.strptime(stamp, STATE_TIME).replace(tzinfo=_dt.timezone.utc)


def write_new_state(df: DataFrame, root: str, run_ts: _dt.datetime) -> str:
    """Write one state of a table to a new folder under ``root`` and return its path.

    Earlier states are never touched, so a failed write leaves the last good
    state readable and can simply be run again.
    """
    path = f"{root.rstrip('/')}/{_state_name(run_ts, len(list_dirs(df.sparkSession, root)))}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest_state_path(spark: SparkSession, root: str, before: _dt.datetime | None = None) -> str | None:
    """The newest complete state folder under ``root``, or None; with ``before`` only states of earlier loads count."""
    for name in reversed(list_dirs(spark, root)):
        candidate = f"{root.rstrip('/')}/{name}"
        if name.startswith("state=") and is_complete(spark, candidate) and (before is None or state_time(candidate) < before):
            return candidate
    return None


def read_latest_state(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    path = latest_state_path(spark, root)
    return None if path is None else spark.read.schema(schema).parquet(path)
