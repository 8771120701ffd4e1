"""How much a nightly refresh reads, against a full read of the same tables.

The figures show whether pruning still works: when a layout or a filter changes and a
refresh starts to open old files, the share of bytes it reads jumps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators.merge import touched_partitions
from quotemart.operators.staging import reload_window
from quotemart.plans import fact_jobs
from quotemart.plans.compaction import data_files
from quotemart.session import cut_lineage

MEASURES = ["days_total", "days_window", "rows_total", "rows_window", "files_total", "files_window", "bytes_total", "bytes_window"]


def table_scan_volume(name: str, table: DataFrame, opened: DataFrame | None, day: str, start: _dt.date) -> DataFrame:
    """One row: days, rows, files and bytes of ``table`` against those that ``opened``, a narrower scan of it, reads.

    ``opened=None`` stands for a refresh that reads nothing of the table.
    """
    late = F.col(day) >= F.lit(start)
    # The whole table is read once; all its figures come from this list of its files.
    stored = cut_lineage(data_files(table, day))
    figures = stored.agg(
        F.count_distinct(day).alias("days_total"),
        F.count_distinct(F.when(late, F.col(day))).alias("days_window"),
        F.sum("rows").alias("rows_total"),
        F.sum(F.when(late, F.col("rows"))).alias("rows_window"),
    )
    for listed, part in ((stored.select("file", "bytes").distinct(), "total"), (None if opened is None else data_files(opened), "window")):
        if listed is not None:
            files = listed.agg(F.count(F.lit(1)).alias(f"files_{part}"), F.sum("bytes").alias(f"bytes_{part}"))
            figures = figures.unionByName(files, allowMissingColumns=True)
    # Each figure stands in one of the rows only.
    return figures.agg(*[F.coalesce(F.max(m), F.lit(0)).alias(m) for m in MEASURES if m in figures.columns]).select(
        F.lit(name).alias("table_name"),
        F.lit(start).alias("window_start"),
        *[F.col(m) if m in figures.columns else F.lit(0).cast("long").alias(m) for m in MEASURES],
    ).withColumn("byte_share", F.when(F.col("bytes_total") > 0, F.col("bytes_window") / F.col("bytes_total")))


def refresh_scan_volume(
    spark: SparkSession,
    raw_history: DataFrame,
    fact_path: str,
    start: _dt.date | None = None,
    window_days: int = 7,
    layout: fact_jobs.FactLayout = fact_jobs.DAILY,
) -> DataFrame:
    """What a refresh from ``start`` (default: the fact's last day minus ``window_days``) reads of history and fact.

    The scans measured are those of the refresh itself: the history of the window, and
    the stored partitions that this history touches.
    """
    start = start or fact_jobs.stored_last_day(spark, fact_path, layout) - _dt.timedelta(days=window_days)
    history_read = reload_window(raw_history, "dt", start)
    days = layout.with_partition(history_read.select(F.col("dt").alias("trade_date")))
    touched = set(touched_partitions(days, layout.partition_col)) & set(fact_jobs.partition_values(spark, fact_path, layout))
    fact_read = fact_jobs.read_partitions(spark, fact_path, layout, list(touched)) if touched else None
    return table_scan_volume("history", raw_history, history_read, "dt", start).unionByName(
        table_scan_volume("fact", fact_jobs.read_stored(spark, fact_path, layout), fact_read, "trade_date", start)
    )
