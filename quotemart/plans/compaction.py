"""Packing the landed history: few files per market, board and month instead of one per day.

The daily files stay untouched; the packed table is written beside them, compared with
them row by row, and only then marked for readers (``landed_history``). A day that is
loaded again afterwards replaces its own rows in the packed table (``replace_days``).
Days stay sorted inside the packed files and months are folders, so that a reader who
gives dates skips the other months' folders and most row groups of the rest.
"""

from __future__ import annotations

import dataclasses
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemart.functions.joins import bounded_broadcast
from quotemart.schemas import RAW_HISTORY
from quotemart.session import cut_lineage, work_dir
from quotemart.sources import raw, tables

COMPARED = "_COMPARED"
FILE_BYTES = 256 * 1024 * 1024
MONTH = ["market", "board", "month"]
DAY = ["market", "board", "dt"]
PACKED_SCHEMA = T.StructType([*RAW_HISTORY.fields, T.StructField("month", T.DateType())])


class RowsDiffer(RuntimeError):
    """The packed table does not hold the same rows as the daily files."""


@dataclasses.dataclass(frozen=True)
class Compaction:
    """What a compaction did, and how long a full read takes from either form."""

    report: DataFrame
    rewritten: bool
    seconds_before: float | None = None
    seconds_after: float | None = None


def data_files(table: DataFrame, *groups: str) -> DataFrame:
    """Data files of a scanned table with their size and rows, apart for each value of ``groups``.

    Only the columns of ``groups`` are read; where these are folders, file footers suffice.
    """
    return table.groupBy(
        *groups, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
    ).agg(F.count(F.lit(1)).alias("rows"))


def _month(day: str = "dt"):
    return F.trunc(day, "month")


def _packed(spark: SparkSession, path: str) -> DataFrame:
    return raw.read_raw(spark, path, PACKED_SCHEMA)


def row_digest(rows: DataFrame) -> list[tuple]:
    """Rows and two independent sums of 64-bit row hashes per month: equal for equal multisets of rows.

    Nothing but one row per month leaves the scan's tasks, however large the table.
    """
    columns = [x for f in RAW_HISTORY.fields for x in (F.col(f.name), F.col(f.name).isNull())]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns).cast("decimal(38,0)")) for seed in (1, 2)]
    per_month = rows.groupBy(_month().alias("month")).agg(F.count(F.lit(1)), *sums)
    return sorted(tuple(r) for r in per_month.collect())


def _timed_digest(rows: DataFrame) -> tuple[list[tuple], float]:
    started = time.monotonic()
    digest = row_digest(rows)
    return digest, time.monotonic() - started


def _write_packed(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    in_order = rows.sortWithinPartitions(*MONTH, "dt", "SECID")
    packed = in_order.select(*[f.name for f in PACKED_SCHEMA.fields])
    packed.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*MONTH).parquet(path)


def pack_days(daily: DataFrame, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rows of the daily files, brought together by the file they are to share.

    Days of a month are filled into files in order, by the size of their daily files. A day
    is never split, so no month gets more files than it has days.
    """
    earlier = Window.partitionBy(*MONTH).orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    per_day = data_files(daily, *DAY).groupBy(*DAY).agg(F.sum("bytes").alias("bytes")).withColumn("month", _month())
    number = F.floor(F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) / F.lit(file_bytes))
    places = cut_lineage(per_day.select(*DAY, "month", number.alias("_file")))
    # With a number given, small tables too are written by many tasks: thousands of months take one task long.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.join(bounded_broadcast(places), DAY).repartition(tasks, *MONTH, "_file").drop("_file")


def compaction_report(daily: DataFrame, packed: DataFrame) -> DataFrame:
    """Days, rows, files and bytes of every market, board and month in both forms."""
    before = data_files(daily, *DAY).groupBy("market", "board", _month().alias("month")).agg(
        F.count_distinct("dt").alias("days"),
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files_before"),
        F.sum("bytes").alias("bytes_before"),
    )
    after = data_files(packed, *MONTH).groupBy(*MONTH).agg(
        F.count(F.lit(1)).alias("files_after"), F.sum("bytes").alias("bytes_after")
    )
    return before.join(after, MONTH).select(
        *MONTH, "days", "rows", "files_before", "files_after", "bytes_before", "bytes_after"
    )


def compact_history(spark: SparkSession, daily_path: str, packed_path: str, file_bytes: int = FILE_BYTES) -> Compaction:
    """Pack the daily files under ``daily_path`` into ``packed_path`` and let readers use them.

    ``packed_path`` must be new, or hold an earlier packed table, which is left as it is.
    A run that died before the comparison needs another ``packed_path``.
    """
    daily = raw.read_raw(spark, daily_path, RAW_HISTORY)
    if tables.path_exists(spark, f"{packed_path}/{COMPARED}"):
        return Compaction(compaction_report(daily, _packed(spark, packed_path)), rewritten=False)
    _write_packed(pack_days(daily, file_bytes), packed_path)
    packed = _packed(spark, packed_path)
    before, seconds_before = _timed_digest(daily)
    after, seconds_after = _timed_digest(packed)
    if before != after:
        raise RowsDiffer(f"{packed_path} does not hold the rows of {daily_path}; readers stay with the daily files")
    tables.mark(spark, f"{packed_path}/{COMPARED}")
    return Compaction(compaction_report(daily, packed), True, seconds_before, seconds_after)


def landed_history(spark: SparkSession, daily_path: str, packed_path: str, date_from=None, date_till=None) -> DataFrame:
    """The landed history from its packed form once that is compared, else from the daily files."""
    packed = tables.path_exists(spark, f"{packed_path}/{COMPARED}")
    rows = _packed(spark, packed_path) if packed else raw.read_raw(spark, daily_path, RAW_HISTORY)
    # Each bound is given for the month folders too, which lets whole months be skipped.
    if date_from is not None:
        rows = rows.where(F.col("dt") >= F.lit(date_from))
        rows = rows.where(F.col("month") >= F.lit(date_from.replace(day=1))) if packed else rows
    if date_till is not None:
        rows = rows.where(F.col("dt") <= F.lit(date_till))
        rows = rows.where(F.col("month") <= F.lit(date_till)) if packed else rows
    return rows.select(*RAW_HISTORY.fieldNames())


def replace_days(spark: SparkSession, landed: DataFrame, packed_path: str) -> None:
    """Put days that were loaded again into the packed table, in place of their old rows only.

    The months concerned are merged in a folder of their own first, so that their only
    complete copy is never the one being written. A run that dies leaves that folder.
    """
    days = landed.select(*DAY).distinct()
    months = days.select("market", "board", _month().alias("month")).distinct()
    kept = _packed(spark, packed_path).join(bounded_broadcast(months), MONTH, "left_semi")
    kept = kept.join(bounded_broadcast(days), DAY, "left_anti")
    merged = kept.unionByName(landed.withColumn("month", _month()))
    staged = work_dir(spark, "packed-months")
    _write_packed(merged.repartition(*MONTH), staged)
    _write_packed(_packed(spark, staged).repartition(*MONTH), packed_path, mode="overwrite")
    tables.remove_own(spark, staged)
