"""The daily price fact.

One row per landed history row (exact copies of a file landed twice count once):
the official close, the mapped currency and the cumulative split factor of the
security on the path day. The build is one lazy plan: scan, de-duplicate,
project, range-join to the (broadcast) split intervals, and key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.columns import format_date, pipe_key
from quotemart.functions.joins import BROADCAST_MAX_ROWS
from quotemart.operators.split_factor import attach_factor, split_factor_intervals
from quotemart.operators.staging import conform_prices
from quotemart.schemas import FACT_PRICE_DAILY

FACT_COLUMNS = [f.name for f in FACT_PRICE_DAILY.fields]


def price_key(exchange="exchange", sec_id="sec_id", trade_date="trade_date"):
    """``exchange|sec_id|yyyy-MM-dd``: the grain of the fact."""
    return pipe_key(exchange, sec_id, format_date(trade_date))


# Raw history columns the fact is computed from.
FACT_SOURCE_COLUMNS = ["dt", "board", "SECID", "CURRENCYID", "LEGALCLOSEPRICE", "_extracted_at"]


def distinct_rows(raw: DataFrame, keep: list[str]) -> DataFrame:
    """Exact copies removed, shuffling only ``keep`` and a fingerprint of every other column.

    The fingerprint is a 64-bit hash of each remaining column together with its
    null flag (so a null never hashes like a value in another position). Rows
    that differ anywhere stay apart, unless two rows equal on ``keep`` also
    collide on 64 bits; such rows would give identical output anyway. The
    shuffle carries a few narrow columns instead of the whole raw row.
    """
    rest = [c for c in raw.columns if c not in keep]
    fingerprint = F.xxhash64(*[x for c in rest for x in (F.col(c), F.col(c).isNull())])
    return raw.select(*keep, fingerprint.alias("_rest")).dropDuplicates().drop("_rest")


def build_fact_rows(
    raw_history: DataFrame,
    raw_splits: DataFrame,
    exchange: str,
    run_ts: _dt.datetime,
    currency_map: dict[str, str] | None = None,
    broadcast_max_rows: int | None = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Fact rows for every history row given (filter the history first for a window).

    Exact duplicate rows are removed over all raw columns, so two rows that
    differ anywhere still give two fact rows (see ``distinct_rows``).
    """
    conformed = conform_prices(distinct_rows(raw_history, FACT_SOURCE_COLUMNS), exchange, currency_map)
    with_factor = attach_factor(
        conformed, split_factor_intervals(raw_splits), broadcast_max_rows=broadcast_max_rows
    )
    return with_factor.select(
        price_key().alias("price_key"),
        "exchange",
        "trade_date",
        "sec_id",
        "board",
        "currency",
        "close_price",
        "split_cum_factor",
        "extracted_at",
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )


def latest_row_per_day(fact: DataFrame, keys=("exchange", "sec_id", "trade_date")) -> DataFrame:
    """One fact row per ticker and day: the latest ``extracted_at``, then the greatest board.

    A max over a struct is an ordinary aggregate, so Spark combines it map-side
    before the shuffle and a hot ticker cannot pile up in one task.
    """
    cols = [c for c in fact.columns if c not in keys]
    order = ["extracted_at", "board"] + [c for c in cols if c not in ("extracted_at", "board")]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return fact.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])
