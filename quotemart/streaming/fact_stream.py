"""Continuous maintenance of the price fact from landed history files.

History files are read as a file stream with the declared raw schema (unknown
columns are dropped). Every micro-batch is turned into fact rows exactly as in
the batch build and upserted on the price key (exchange, ticker and day) into
the stored fact:

* the stored rows of the partitions a batch touches are read (partition pruning),
* batch and stored rows are merged keeping, per key, the row with the latest
  ``extracted_at`` (a deterministic maximum, so replaying a batch gives the same
  result and exact copies change nothing),
* the merged partitions are staged in a fresh folder and then replace exactly
  those partitions of the store.

The stream's checkpoint records which files were processed, and the merge is
idempotent, so a stop and restart at any point neither loses nor double counts
a row.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemart.operators.fact import FACT_COLUMNS, build_fact_rows
from quotemart.operators.merge import touched_partitions
from quotemart.plans.fact_jobs import DAILY, FactLayout, read_fact, read_partitions
from quotemart.schemas import FACT_PRICE_DAILY, RAW_HISTORY
from quotemart.session import work_dir
from quotemart.sources import tables

# Order that decides which row of a key is kept: latest load first, the rest only break ties.
_PRECEDENCE = ["extracted_at", "board", "close_price", "currency", "split_cum_factor", "updated_at", "exchange", "trade_date", "sec_id"]


# Identity a row with a ticker is upserted on: the parts of the price key.
_IDENTITY = ["exchange", "sec_id", "trade_date"]


def upsert_latest(stored: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Merge fact rows into stored rows: per exchange, ticker and day the latest row wins.

    The winner is a deterministic maximum, so merging the same rows again
    changes nothing; the aggregate combines map-side before its shuffle. Rows
    without a ticker have no key and are kept by ``latest_keyless``.
    """
    sources = [df.select(*FACT_COLUMNS) for df in (stored, rows) if df is not None]
    both = functools.reduce(DataFrame.unionByName, sources).where(F.col("sec_id").isNotNull())
    rest = [c for c in _PRECEDENCE if c not in _IDENTITY] + ["price_key"]
    best = both.groupBy(*_IDENTITY).agg(F.max(F.struct(*rest)).alias("_b"))
    keyed = best.select(*_IDENTITY, *[F.col(f"_b.{c}").alias(c) for c in rest]).select(*FACT_COLUMNS)
    return keyed.unionByName(latest_keyless(sources))


def latest_keyless(sources: list[DataFrame]) -> DataFrame:
    """Rows without a ticker: for each exchange, day and board all those of its latest load.

    Equal rows are numbered within each source, so that a batch that is merged
    again adds none, while rows that were equal in one source all stay.
    """
    content = [c for c in FACT_COLUMNS if c != "updated_at"]
    alike = Window.partitionBy(*content).orderBy("updated_at")
    numbered = [df.where(F.col("sec_id").isNull()).withColumn("_copy", F.row_number().over(alike)) for df in sources]
    rows = functools.reduce(DataFrame.unionByName, numbered).groupBy(*content, "_copy").agg(F.max("updated_at").alias("updated_at"))
    latest = F.max("extracted_at").over(Window.partitionBy("exchange", "trade_date", "board"))
    return rows.withColumn("_latest", latest).where("extracted_at = _latest").select(*FACT_COLUMNS)


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    raw_splits: DataFrame,
    store_path: str,
    exchange: str,
    run_ts: _dt.datetime,
    layout: FactLayout = DAILY,
) -> None:
    """Upsert one batch of raw history rows into the stored fact (idempotent)."""
    rows = build_fact_rows(batch, raw_splits, exchange, run_ts)
    staged_rows = f"{work_dir(spark, 'fact-stream')}/rows"
    rows.write.mode("errorifexists").parquet(staged_rows)
    rows = spark.read.schema(FACT_PRICE_DAILY).parquet(staged_rows)

    stored = None
    if tables.is_complete(spark, store_path):
        touched = touched_partitions(layout.with_partition(rows), layout.partition_col)
        stored = read_partitions(spark, store_path, layout, touched)
    merged = upsert_latest(stored, rows)

    staged = f"{work_dir(spark, 'fact-stream')}/merged"
    merged.write.mode("errorifexists").parquet(staged)
    layout.write(spark.read.schema(FACT_PRICE_DAILY).parquet(staged), store_path, dynamic=True)


def start_fact_stream(
    spark: SparkSession,
    source_path: str,
    raw_splits: DataFrame,
    store_path: str,
    checkpoint_path: str,
    exchange: str,
    run_ts: _dt.datetime,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    layout: FactLayout = DAILY,
) -> StreamingQuery:
    """Start the stream from ``source_path`` (landed history files) into ``store_path``.

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running and picks up new files as they land.
    """
    reader = spark.readStream.schema(RAW_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = reader.parquet(source_path)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch.sparkSession, batch, raw_splits, store_path, exchange, run_ts, layout)

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_store(spark: SparkSession, store_path: str, layout: FactLayout = DAILY) -> DataFrame:
    return read_fact(spark, store_path, layout)
