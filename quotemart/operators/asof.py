"""Point-in-time and as-of lookups.

Two kinds of temporal join occur:

* *Versions* (the security dimension): a security has a handful of versions,
  so a request is joined on exchange and ticker with the validity range as an
  extra condition. The dimension side is broadcast when its count is within
  the bound.
* *As-of prices* (the fact): "the row of that day, else the last earlier one".
  Any ticker may carry a large share of the lookups, so neither a per-ticker
  window over all lookups nor a join on the ticker alone is safe. Each ticker
  and date is therefore looked up once: the distinct dates asked for are sorted
  in between the ticker's trade days, and every one takes the last trade day
  before it. A ticker's share of that sort is bounded by the days there are, not
  by its lookups. The answers go back to the lookups by an equi-join on
  exchange, ticker and date, which spreads a busy ticker over its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.columns import open_ts
from quotemart.functions.joins import BROADCAST_MAX_ROWS, bounded_broadcast, measured_side
from quotemart.operators.fact import latest_row_per_day

TICKER = ["exchange", "sec_id"]


def version_at(
    rows: DataFrame,
    dim: DataFrame,
    time_col: str,
    attrs: list[str],
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Attach ``attrs`` of the version valid at ``rows[time_col]`` (``valid_from <= t < valid_to``).

    No match (before the first load, in a gap, unknown ticker) gives nulls.
    ``rows`` must carry ``exchange`` and ``sec_id``.
    """
    versions = dim.select(
        F.col("exchange").alias("_v_exchange"),
        F.col("sec_id").alias("_v_sec_id"),
        F.col("valid_from").alias("_v_from"),
        F.col("valid_to").alias("_v_to"),
        *[F.col(a).alias(f"_v_{a}") for a in attrs],
    )
    versions = bounded_broadcast(versions, broadcast_max_rows)
    cond = (
        (F.col("exchange") == F.col("_v_exchange"))
        & (F.col("sec_id") == F.col("_v_sec_id"))
        & (F.col("_v_from") <= F.col(time_col))
        & (F.col(time_col) < F.col("_v_to"))
    )
    joined = rows.join(versions, cond, "left")
    return joined.select(*rows.columns, *[F.col(f"_v_{a}").alias(a) for a in attrs])


def join_current_security(
    fact: DataFrame, dim: DataFrame, broadcast_max_rows: int | None = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Every fact row with the open version of its security (nulls when none)."""
    current = dim.where(F.col("valid_to") == open_ts()).select(
        F.col("exchange").alias("_d_exchange"),
        F.col("sec_id").alias("_d_sec_id"),
        "short_name",
        "full_name",
        "price_decimals",
        F.col("board").alias("dim_board"),
    )
    current = bounded_broadcast(current, broadcast_max_rows)
    cond = (F.col("exchange") == F.col("_d_exchange")) & (F.col("sec_id") == F.col("_d_sec_id"))
    return fact.join(current, cond, "left").drop("_d_exchange", "_d_sec_id")


def join_listing_interval(
    raw_history: DataFrame, raw_listing: DataFrame, broadcast_max_rows: int | None = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Each history row with the listing's full name when ``history_from <= dt <= history_till``.

    The listing is the latest load (exact repeats once): one row per listed
    security, broadcast when within the bound.
    """
    latest = raw_listing.agg(F.max("_extracted_at").alias("_load"))
    listing = (
        raw_listing.join(F.broadcast(latest), F.col("_extracted_at") == F.col("_load"))
        .drop("_load")
        .dropDuplicates()
        .select(
            F.col("board").alias("_l_board"),
            F.col("SECID").alias("_l_secid"),
            F.col("history_from").alias("_l_from"),
            F.col("history_till").alias("_l_till"),
            F.col("NAME").alias("full_name"),
        )
    )
    listing = bounded_broadcast(listing, broadcast_max_rows)
    cond = (
        (F.col("board") == F.col("_l_board"))
        & (F.col("SECID") == F.col("_l_secid"))
        & (F.col("_l_from") <= F.col("dt"))
        & (F.col("dt") <= F.col("_l_till"))
    )
    return raw_history.select("dt", "board", "SECID").join(listing, cond, "left").select(
        "dt", "board", "SECID", "full_name"
    )


# ---------------------------------------------------------------- as-of prices


def fact_days(fact: DataFrame) -> DataFrame:
    """One fact row per exchange, ticker and day (latest ``extracted_at``, then greatest board)."""
    return latest_row_per_day(fact.where(F.col("exchange").isNotNull() & F.col("sec_id").isNotNull()))


def ticker_spans(days: DataFrame) -> DataFrame:
    """First and last fact day of each ticker: one row per ticker."""
    return days.groupBy(*TICKER).agg(F.min("trade_date").alias("_first_day"), F.max("trade_date").alias("_last_day"))


def asof_lookup(
    queries: DataFrame,
    days: DataFrame,
    date_col: str,
    carry: list[str],
) -> DataFrame:
    """Backward as-of join: for each query row, the day row on ``date_col`` or the last before it.

    Adds ``price_date`` and the ``carry`` columns (all null when the ticker has no
    day on or before the date, or when ticker or date is null). ``queries`` must
    carry ``exchange`` and ``sec_id``. Days of tickers that nobody asks for are
    left out before they are sorted.
    """
    asked = queries.select(*TICKER, date_col).dropna().distinct()
    priced = days.join(measured_side(asked.select(*TICKER).distinct()), TICKER, "left_semi").select(
        *TICKER,
        F.col("trade_date").alias(date_col),
        F.struct(F.col("trade_date").alias("price_date"), *carry).alias("_day"),
    )
    up_to = Window.partitionBy(*TICKER).orderBy(date_col, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        priced.withColumn("_asks", F.lit(False))
        .unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
        .withColumn("_last", F.last("_day", ignorenulls=True).over(up_to))
        .where("_asks")
        .select(*TICKER, date_col, "_last.*")
    )
    return queries.join(found, [*TICKER, date_col], "left").select(*queries.columns, "price_date", *carry)


def price_as_of(lots: DataFrame, fact: DataFrame) -> DataFrame:
    """Per lot: the fact row of its opening day or the last earlier one (even with a null price)."""
    looked = asof_lookup(
        lots.select("lot_id", "exchange", "sec_id", "opened_on"),
        fact_days(fact),
        "opened_on",
        ["close_price", "split_cum_factor"],
    )
    return looked.select("lot_id", "price_date", "close_price", "split_cum_factor")
