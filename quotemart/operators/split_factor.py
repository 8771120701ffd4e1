"""Cumulative split factors.

A security's factor on day ``d`` is the product of ``after / before`` over its
splits dated on or before ``d``. Splits are few (a handful per security over
years), so the factor is computed once per split date as a set of intervals
``[factor_from, factor_to)`` and attached to the large side with a single range
join on the ticker. Each side's product is taken separately and divided once,
which is exact while both products stay below 2**53.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.columns import open_date
from quotemart.functions.joins import BROADCAST_MAX_ROWS, bounded_broadcast

FACTOR_DECIMALS = 6


def valid_splits(raw_splits: DataFrame) -> DataFrame:
    """Distinct splits with a ticker, a date and both sides present and positive."""
    return (
        raw_splits.select(
            F.col("secid").alias("sec_id"),
            F.col("tradedate").alias("split_date"),
            F.col("before").alias("split_before"),
            F.col("after").alias("split_after"),
        )
        .where(
            F.col("sec_id").isNotNull()
            & F.col("split_date").isNotNull()
            & (F.col("split_before") > 0)
            & (F.col("split_after") > 0)
        )
        .distinct()
    )


def split_factor_intervals(raw_splits: DataFrame) -> DataFrame:
    """Per ticker and split date: the cumulative factor and the interval it holds for.

    Same-day splits are collapsed first, so each date opens exactly one interval;
    the last interval ends at 9999-12-31. Before its first split a ticker's factor
    is 1 and it has no interval.
    """
    per_day = valid_splits(raw_splits).groupBy("sec_id", "split_date").agg(
        F.product("split_after").alias("day_after"),
        F.product("split_before").alias("day_before"),
    )
    running = Window.partitionBy("sec_id").orderBy("split_date").rowsBetween(Window.unboundedPreceding, 0)
    by_date = Window.partitionBy("sec_id").orderBy("split_date")
    return per_day.select(
        "sec_id",
        F.col("split_date").alias("factor_from"),
        F.coalesce(F.lead("split_date").over(by_date), open_date()).alias("factor_to"),
        F.round(
            F.product("day_after").over(running) / F.product("day_before").over(running),
            FACTOR_DECIMALS,
        ).alias("split_cum_factor"),
    )


def attach_factor(
    df: DataFrame,
    intervals: DataFrame,
    date_col: str = "trade_date",
    sec_col: str = "sec_id",
    out_col: str = "split_cum_factor",
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add the cumulative factor of ``df``'s ticker on ``date_col`` (1.0 without a split).

    One left join on the ticker with ``factor_from <= d < factor_to``; intervals of a
    ticker never overlap, so each row matches at most one. The intervals are
    broadcast when their count is within the bound, else the join shuffles on the
    ticker.
    """
    iv = intervals.select(
        F.col("sec_id").alias("_iv_sec_id"),
        F.col("factor_from").alias("_iv_from"),
        F.col("factor_to").alias("_iv_to"),
        F.col("split_cum_factor").alias("_iv_factor"),
    )
    iv = bounded_broadcast(iv, broadcast_max_rows)
    cond = (
        (F.col(sec_col) == F.col("_iv_sec_id"))
        & (F.col("_iv_from") <= F.col(date_col))
        & (F.col(date_col) < F.col("_iv_to"))
    )
    return (
        df.join(iv, cond, "left")
        .withColumn(out_col, F.coalesce(F.col("_iv_factor"), F.lit(1.0)))
        .drop("_iv_sec_id", "_iv_from", "_iv_to", "_iv_factor")
    )


def attach_split_factor(raw_history: DataFrame, raw_splits: DataFrame) -> DataFrame:
    """Factor for every distinct ticker and path day of the history."""
    days = (
        raw_history.where(F.col("SECID").isNotNull())
        .select(F.col("SECID").alias("sec_id"), F.col("dt").alias("trade_date"))
        .distinct()
    )
    return attach_factor(days, split_factor_intervals(raw_splits)).select(
        "sec_id", "trade_date", "split_cum_factor"
    )
