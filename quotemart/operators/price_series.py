"""Prices of single securities over time: chart series, and the evidence prices give about splits."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from quotemart.operators.split_factor import split_factor_intervals, valid_splits


def busiest_ticker(fact: DataFrame) -> str | None:
    """The ticker with most fact rows, among those with a changing split factor if there are any (ties: the smallest)."""
    per_ticker = fact.where(F.col("sec_id").isNotNull()).groupBy("sec_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.min("split_cum_factor") < F.max("split_cum_factor")).alias("varies"),
    )
    best = per_ticker.orderBy(F.desc("varies"), F.desc("rows"), "sec_id").first()
    return None if best is None else best["sec_id"]


def _factor_on(raw_splits: DataFrame, sec_id: str | None, day: _dt.date | None) -> float:
    held = split_factor_intervals(raw_splits.where(F.col("secid") == F.lit(sec_id))).where(
        (F.col("factor_from") <= F.lit(day)) & (F.lit(day) < F.col("factor_to"))
    )
    found = held.first()
    return 1.0 if found is None else found["split_cum_factor"]


def adjusted_price_history(
    fact: DataFrame,
    raw_splits: DataFrame,
    exchange: str,
    sec_id: str | None = None,
    as_of: _dt.date | None = None,
    date_from: _dt.date | None = None,
    date_till: _dt.date | None = None,
) -> DataFrame:
    """Official closes of one ticker in the share units of ``as_of``, one row per trade day.

    ``as_of`` defaults to the fact's last day, ``sec_id`` to ``busiest_ticker``. Splits
    and prices after ``as_of`` change nothing. The ticker and the days are literals, so
    the scan of a stored fact skips other days and most row groups.
    """
    fact = fact.where(F.col("exchange") == F.lit(exchange))
    as_of = as_of or fact.agg(F.max("trade_date")).first()[0]
    fact = fact.where(F.col("trade_date") <= F.lit(as_of).cast("date"))
    sec_id = busiest_ticker(fact) if sec_id is None else sec_id
    rows = fact.where(F.col("sec_id") == F.lit(sec_id).cast("string"))
    if date_from:
        rows = rows.where(F.col("trade_date") >= F.lit(date_from))
    if date_till:
        rows = rows.where(F.col("trade_date") <= F.lit(date_till))
    newest = F.max(F.struct("extracted_at", "board", "close_price", "currency", "split_cum_factor")).alias("_day")
    unit = F.lit(_factor_on(raw_splits, sec_id, as_of))
    return rows.groupBy("sec_id", "trade_date").agg(newest).select(
        "sec_id",
        "trade_date",
        "_day.currency",
        "_day.close_price",
        F.when(unit != 0, F.col("_day.close_price") * F.col("_day.split_cum_factor") / unit).alias("adjusted_close"),
    )


def split_price_evidence(
    raw_splits: DataFrame, fact: DataFrame, exchange: str, broadcast_max_rows: int | None = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Every split day against the nearest official closes before and after it.

    A ticker's split days cut its history into spans. Each fact row falls into exactly
    one span, and a span keeps only its first and its last filled close, so the fact is
    read once and what is shuffled grows with the splits. The nearest closes of a split
    are then found among the spans before and after it. A right split has a deviation
    near 1, unless another split lies between the two closes.
    """
    per_day = valid_splits(raw_splits).groupBy("sec_id", "split_date").agg(
        (F.product("split_after") / F.product("split_before")).alias("split_ratio")
    )
    by_day = Window.partitionBy("sec_id").orderBy("split_date")  # nulls, the spans before all splits, come first
    opening = per_day.select("sec_id").distinct().select(
        "sec_id", F.lit(None).cast("date").alias("split_date"), F.lit(None).cast("double").alias("split_ratio")
    )
    spans = per_day.unionByName(opening).withColumn("_until", F.lead("split_date").over(by_day))

    closes = fact.where((F.col("exchange") == F.lit(exchange)) & F.col("close_price").isNotNull()).select(
        F.col("sec_id").alias("_ticker"), "trade_date", "extracted_at", "board", "close_price"
    )
    inside = (
        (F.col("_ticker") == F.col("sec_id"))
        & (F.col("split_date").isNull() | (F.col("split_date") <= F.col("trade_date")))
        & (F.col("_until").isNull() | (F.col("trade_date") < F.col("_until")))
    )
    newest = ["extracted_at", "board", "close_price"]
    ends = (
        closes.join(bounded_broadcast(spans.select("sec_id", "split_date", "_until"), broadcast_max_rows), inside)
        .groupBy("sec_id", "split_date")
        .agg(
            F.max(F.struct((-F.unix_date("trade_date")).alias("_early"), *newest, "trade_date")).alias("_first"),
            F.max(F.struct("trade_date", *newest)).alias("_last"),
        )
    )
    found = spans.alias("s").join(
        ends.alias("e"),
        (F.col("s.sec_id") == F.col("e.sec_id")) & F.col("s.split_date").eqNullSafe(F.col("e.split_date")),
        "left",
    ).select("s.sec_id", "s.split_date", "split_ratio", "_first", "_last")
    before = F.last("_last", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first("_first", ignorenulls=True).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    ratio = F.when(F.col("close_after") != 0, F.col("close_before") / F.col("close_after"))
    return (
        found.withColumns({"_before": before, "_after": after})
        .where(F.col("split_date").isNotNull())
        .select(
            "sec_id",
            "split_date",
            "split_ratio",
            F.col("_before.trade_date").alias("date_before"),
            F.col("_before.close_price").alias("close_before"),
            F.col("_after.trade_date").alias("date_after"),
            F.col("_after.close_price").alias("close_after"),
        )
        .withColumn("price_ratio", ratio)
        .withColumn("deviation", F.col("price_ratio") / F.col("split_ratio"))
    )
