"""Calculations on the marts: split-adjusted lots, portfolio values and display prices.

Quantities follow splits: a lot of ``q`` shares opened on ``d0`` holds
``q * K(d) / K(d0)`` shares on day ``d``, where ``K`` is the stored cumulative
split factor. Prices are never carried forward: a missing price is valued at
zero by the consumer's rule, and the fact keeps the null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.columns import exact_sum_double, round_to_places
from quotemart.functions.joins import measured_side
from quotemart.operators.asof import TICKER, asof_lookup, fact_days, ticker_spans, version_at
from quotemart.operators.split_factor import attach_factor, split_factor_intervals


# Months of holding, summed over lots, that one task turns into days.
MONTHS_PER_TASK = 400_000


def _month(c):
    return F.trunc(c, "month")


def _lots_with_base(lots: DataFrame, days: DataFrame) -> DataFrame:
    """Lots with ``K(d0)``: the factor of the fact row as of the opening day."""
    base = asof_lookup(
        lots.select("lot_id", "portfolio_id", "exchange", "sec_id", "opened_on", "quantity"),
        days,
        "opened_on",
        ["split_cum_factor"],
    )
    return base.withColumnRenamed("split_cum_factor", "base_factor").drop("price_date")


def _split_adjusted():
    """Quantity of the day, from the quantity and split factor of the opening day."""
    return F.try_divide(F.col("quantity") * F.col("split_cum_factor"), F.col("base_factor"))


def day_tasks(lots: DataFrame, fact: DataFrame) -> int:
    """Tasks in which lots meet the days: each row becomes one for every day held, so its own size says little."""
    last = fact.agg(F.max("trade_date")).first()[0]
    months = F.greatest(F.months_between(F.lit(last).cast("date"), "opened_on"), F.lit(0.0)) + 1
    return int((lots.agg(F.sum(months)).first()[0] or 0) // MONTHS_PER_TASK) + 1


def _on_each_day(held: DataFrame, days: DataFrame, tasks: int) -> DataFrame:
    """``held`` rows once for every fact day of their ticker from ``held_from`` to before ``held_until`` (null: no end).

    A range join on the ticker would compare all rows of a hot ticker with all
    of its days in one task. Both sides are therefore keyed by month as well: a
    row is repeated for each month it touches, up to its ticker's last month.
    ``tasks`` (see ``day_tasks``) bounds the rows that one task makes.
    """
    spans = measured_side(ticker_spans(days))
    last_held = F.least(F.date_sub("held_until", 1), "_last_day")  # least() skips nulls
    months = F.sequence(_month(F.col("held_from")), _month(last_held), F.expr("interval 1 month"))
    by_month = (
        held.join(spans, TICKER)
        .where(F.col("held_from") <= last_held)
        .select(*held.columns, F.explode(months).alias("_month"))
    )
    day_rows = days.select(
        *TICKER, "trade_date", "close_price", "split_cum_factor", _month(F.col("trade_date")).alias("_month")
    )
    keys = [*TICKER, "_month"]
    return by_month.repartition(tasks, *keys).join(day_rows.repartition(tasks, *keys), keys).where(
        (F.col("trade_date") >= F.col("held_from"))
        & (F.col("held_until").isNull() | (F.col("trade_date") < F.col("held_until")))
    )


def lot_quantity(lots: DataFrame, fact: DataFrame) -> DataFrame:
    """Split-adjusted quantity of every lot on every trade day of its ticker from its opening on."""
    days = fact_days(fact)
    held = _lots_with_base(lots, days).withColumnRenamed("opened_on", "held_from")
    on_days = _on_each_day(held.withColumn("held_until", F.lit(None).cast("date")), days, day_tasks(lots, fact))
    return on_days.select("lot_id", "trade_date", _split_adjusted().alias("quantity"))


def running_holdings(lots: DataFrame, days: DataFrame) -> DataFrame:
    """What each portfolio holds of each ticker, as one row per change.

    A row holds from ``held_from`` to before ``held_until`` (null: to this day)
    and gives the number of lots and their summed quantity in the share units of
    ``base_factor``. Lots opened under different split factors are summed apart,
    so the sum is a plain exact one of the quantities bought. Lots without an
    opening day are left out.
    """
    holding = ["portfolio_id", *TICKER, "base_factor"]
    opened = (
        _lots_with_base(lots.where(F.col("opened_on").isNotNull()), days)
        .groupBy(*holding, F.col("opened_on").alias("held_from"))
        .agg(F.sum(F.col("quantity").cast("decimal(38,10)")).alias("_bought"), F.count(F.lit(1)).alias("_opened"))
    )
    in_order = Window.partitionBy(*holding).orderBy("held_from")
    return opened.select(
        *holding,
        "held_from",
        F.lead("held_from").over(in_order).alias("held_until"),
        F.sum("_bought").over(in_order).cast("double").alias("quantity"),
        F.sum("_opened").over(in_order).alias("lots"),
    )


def portfolio_value(lots: DataFrame, fact: DataFrame) -> DataFrame:
    """Daily value of each portfolio: sum of quantity times official close (null close = 0).

    Lots are summed to running holdings before days come in, so the rows that
    meet the days follow what is held, not how many lots it was bought in. All
    sums are exact (decimal) before conversion.
    """
    days = fact_days(fact)
    rows = _on_each_day(running_holdings(lots, days), days, day_tasks(lots, fact))
    return rows.groupBy("portfolio_id", "trade_date").agg(
        exact_sum_double(_split_adjusted() * F.coalesce(F.col("close_price"), F.lit(0.0))).alias("value"),
        F.sum("lots").alias("lots"),
    )


def portfolio_holdings_on(lots: DataFrame, fact: DataFrame, day: _dt.date) -> DataFrame:
    """Holdings of every portfolio on ``day``: split-adjusted quantity and value per security.

    The price as of one day is a single aggregate per ticker (one row each),
    broadcast to the lots at run time when adaptive execution measures it small.
    """
    d = F.lit(day).cast("date")
    days = fact_days(fact)
    open_lots = lots.where((F.col("opened_on") <= d) & F.col("quantity").isNotNull())
    based = _lots_with_base(open_lots, days)
    latest = days.where(F.col("trade_date") <= d).groupBy(*TICKER).agg(
        F.max_by(F.struct("trade_date", "close_price", "split_cum_factor"), F.col("trade_date")).alias("_p")
    )
    latest = measured_side(
        latest.select(
            *TICKER,
            F.col("_p.trade_date").alias("price_date"),
            F.col("_p.close_price").alias("close_price"),
            F.col("_p.split_cum_factor").alias("_k_now"),
        )
    )
    now = based.join(latest, TICKER, "left").withColumn(
        "_q_now", F.try_divide(F.col("quantity") * F.col("_k_now"), F.col("base_factor"))
    )
    grouped = now.groupBy("portfolio_id", *TICKER).agg(
        F.count(F.lit(1)).alias("lots"),
        exact_sum_double("_q_now").alias("quantity"),
        F.max("price_date").alias("price_date"),
        F.max("close_price").alias("close_price"),
    )
    return grouped.select(
        "portfolio_id",
        *TICKER,
        "lots",
        "quantity",
        "price_date",
        "close_price",
        (F.col("quantity") * F.coalesce(F.col("close_price"), F.lit(0.0))).alias("value"),
    )


def adjusted_prices(fact: DataFrame, raw_splits: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Official closes restated in the share units of ``as_of`` (default: the last fact day).

    ``K_now`` is one factor per ticker (broadcast at run time when measured
    small); nothing is stored.
    """
    if as_of is None:
        as_of = fact.agg(F.max("trade_date")).first()[0]
    at = F.lit(as_of).cast("date")
    tickers = fact.select("sec_id").where(F.col("sec_id").isNotNull()).distinct().withColumn("_as_of", at)
    k_now = attach_factor(tickers, split_factor_intervals(raw_splits), date_col="_as_of", out_col="_k_now")
    k_now = measured_side(k_now.select("sec_id", "_k_now"))
    return (
        fact.where(F.col("trade_date") <= at)
        .join(k_now, "sec_id", "left")
        .select(
            "price_key",
            "board",
            "trade_date",
            "close_price",
            F.try_divide(
                F.col("close_price") * F.col("split_cum_factor"), F.coalesce(F.col("_k_now"), F.lit(1.0))
            ).alias("adjusted_close"),
        )
    )


def display_prices(requests: DataFrame, dim: DataFrame, fact: DataFrame) -> DataFrame:
    """What the site showed: the name valid at the request time and the as-of price rounded to its precision."""
    named = version_at(
        requests.select("request_id", "requested_at", "exchange", "sec_id", "price_date"),
        dim,
        "requested_at",
        ["short_name", "price_decimals"],
    )
    priced = asof_lookup(
        named.withColumnRenamed("price_date", "_asked"), fact_days(fact), "_asked", ["close_price"]
    )
    return priced.select(
        "request_id",
        "short_name",
        "price_decimals",
        "price_date",
        "close_price",
        round_to_places(F.col("close_price"), F.col("price_decimals")).alias("display_price"),
    )
