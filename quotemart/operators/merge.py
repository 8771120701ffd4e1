"""Windowed merge of the price fact.

Parquet has no MERGE, so an upsert over a trailing date window is built from
set operations: the stored rows of the touched days whose key has no new row,
plus every new row. Nothing is deleted. Both inputs are read through a
literal date bound, so the stored fact and the history are pruned to the
window's partitions before any row is read.
"""

from __future__ import annotations

import datetime as _dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NIGHTLY_WINDOW_DAYS = 7


class DuplicateSourceKeys(ValueError):
    """The new rows hold a key more than once, so the upsert is ambiguous."""


def window_start(
    stored: DataFrame | None,
    explicit: _dt.date | None = None,
    days: int = NIGHTLY_WINDOW_DAYS,
    date_col: str = "trade_date",
) -> _dt.date | None:
    """Reload bound: the explicit date, else the stored maximum date minus ``days``.

    None means the store is empty and the run is a full build. The value is one
    scalar fixed before the merge, so it reaches the scans as a literal.
    """
    if explicit is not None:
        return explicit
    if stored is None:
        return None
    latest = stored.agg(F.max(date_col)).first()[0]
    return None if latest is None else latest - _dt.timedelta(days=days)


def window_start_frame(stored: DataFrame, explicit: _dt.date | None = None, days: int = NIGHTLY_WINDOW_DAYS) -> DataFrame:
    """The reload bound as a one-row DataFrame (``window_start`` date)."""
    if explicit is not None:
        return stored.sparkSession.range(1).select(F.lit(explicit).cast("date").alias("window_start"))
    return stored.agg(F.date_sub(F.max("trade_date"), days).alias("window_start"))


def assert_unique_keys(updates: DataFrame, key: str) -> None:
    """Fail when a non-null key occurs twice among the new rows."""
    dup = (
        updates.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
        .limit(5)
        .collect()
    )
    if dup:
        shown = ", ".join(str(r[0]) for r in dup)
        raise DuplicateSourceKeys(f"new rows repeat {key}: {shown}")


def touched_partitions(updates: DataFrame, partition_col: str) -> list:
    """Distinct partition values that receive new rows (bounded by the window's length)."""
    return [r[0] for r in updates.select(partition_col).distinct().collect()]


def merge_window(
    stored: DataFrame,
    updates: DataFrame,
    touched: list,
    key: str = "price_key",
    partition_col: str = "trade_date",
) -> DataFrame:
    """Upsert ``updates`` into the stored rows of the touched partitions; return those partitions.

    ``touched`` is a literal list, so the stored scan is pruned to those
    partitions before any file is opened. Stored rows of a touched partition
    are kept unless a new row has their key; with a partition coarser than a
    day this carries over the partition's rows that lie before the bound.
    """
    stored_touched = stored.where(F.col(partition_col).isin(touched))
    kept = stored_touched.join(updates.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    # Rows without a key are replaced as a group: new ones take the place of all stored ones of their exchange, ticker, day and board.
    group = [c for c in ("exchange", "sec_id", "trade_date", "board") if c in stored.columns]
    new = updates.where(F.col(key).isNull()).select(*[F.col(c).alias(f"_new_{c}") for c in group]).distinct()
    same = functools.reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in group], F.col(key).isNull())
    kept = kept.join(new, same, "left_anti").select(*stored.columns)
    return kept.unionByName(updates.select(*stored.columns))
