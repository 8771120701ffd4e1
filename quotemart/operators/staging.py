"""Staging: one row in, one row out; only names and types change.

Staged views are lazy projections of the raw scans, so Catalyst prunes the
columns a later step does not use and pushes filters on the path columns down
to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.columns import format_date, pipe_key, round_half_away_to_long
from quotemart.schemas import CURRENCY_MAP

# Raw exchange column -> staged name, for the columns that pass unchanged.
HISTORY_RENAMES = [
    ("SECID", "sec_id"),
    ("BOARDID", "board_id"),
    ("TRADEDATE", "trade_date"),
    ("TRADE_SESSION_DATE", "trade_session_date"),
    ("TRADINGSESSION", "trading_session"),
    ("SHORTNAME", "short_name"),
    ("CURRENCYID", "currency_id"),
    ("OPEN", "open_price"),
    ("HIGH", "high_price"),
    ("LOW", "low_price"),
    ("CLOSE", "close_price"),
    ("LEGALCLOSEPRICE", "legal_close_price"),
    ("WAPRICE", "wa_price"),
    ("MARKETPRICE2", "market_price_2"),
    ("MARKETPRICE3", "market_price_3"),
    ("ADMITTEDQUOTE", "admitted_quote"),
    ("TRENDCLSPR", "trend_close_price"),
]
HISTORY_VALUE_RENAMES = [
    ("VALUE", "trade_value"),
    ("MP2VALTRD", "mp2_value_traded"),
    ("MARKETPRICE3TRADESVALUE", "market_price_3_value"),
    ("ADMITTEDVALUE", "admitted_value"),
    ("WAVAL", "avg_turnover_3m"),
]


def history_key(dt: str = "dt", board: str = "board", sec_id: str = "SECID") -> Column:
    """``dt|board|SECID``: the grain of the landed history."""
    return pipe_key(format_date(dt), board, sec_id)


def stage_history(raw: DataFrame) -> DataFrame:
    """Staged trade history: neutral names, ``history_key``, whole trade counts and volumes."""
    return raw.select(
        history_key().alias("history_key"),
        "market",
        "board",
        "dt",
        *[F.col(src).alias(dst) for src, dst in HISTORY_RENAMES],
        round_half_away_to_long("NUMTRADES").alias("num_trades"),
        round_half_away_to_long("VOLUME").alias("volume"),
        *[F.col(src).alias(dst) for src, dst in HISTORY_VALUE_RENAMES],
        F.col("_extracted_at").alias("extracted_at"),
    )


def stage_listing(raw: DataFrame) -> DataFrame:
    """Staged listing loads: neutral names and ``listing_key`` = board|SECID."""
    return raw.select(
        pipe_key("board", "SECID").alias("listing_key"),
        "market",
        "board",
        F.col("SECID").alias("sec_id"),
        F.col("BOARDID").alias("board_id"),
        F.col("SHORTNAME").alias("short_name"),
        F.col("NAME").alias("full_name"),
        F.col("decimals").alias("price_decimals"),
        F.col("history_from").alias("listing_from_date"),
        F.col("history_till").alias("listing_till_date"),
        F.col("_extracted_at").alias("extracted_at"),
    )


def stage_splits(raw: DataFrame) -> DataFrame:
    """Staged splits: neutral names and ``split_key`` = tradedate|secid."""
    return raw.select(
        pipe_key(format_date("tradedate"), "secid").alias("split_key"),
        "engine",
        F.col("tradedate").alias("trade_date"),
        F.col("secid").alias("sec_id"),
        F.col("before").alias("split_before"),
        F.col("after").alias("split_after"),
        F.col("_extracted_at").alias("extracted_at"),
    )


def map_currency(code: Column, mapping: dict[str, str] | None = None) -> Column:
    """Exchange currency code to the code the marts show; unknown codes pass unchanged."""
    mapping = CURRENCY_MAP if mapping is None else mapping
    out = code
    for src, dst in mapping.items():
        out = F.when(code == F.lit(src), F.lit(dst)).otherwise(out)
    return out


def conform_prices(raw_history: DataFrame, exchange: str, currency_map: dict[str, str] | None = None) -> DataFrame:
    """History in the fact's terms.

    The trade date is the path day ``dt`` (the day the file was landed for), the
    price is the official close ``LEGALCLOSEPRICE`` (never the last trade), and a
    null price stays null.
    """
    return raw_history.select(
        F.lit(exchange).alias("exchange"),
        F.col("dt").alias("trade_date"),
        F.col("SECID").alias("sec_id"),
        F.col("board"),
        map_currency(F.col("CURRENCYID"), currency_map).alias("currency"),
        F.col("LEGALCLOSEPRICE").alias("close_price"),
        F.col("_extracted_at").alias("extracted_at"),
    )


def reload_window(df: DataFrame, date_col: str, start) -> DataFrame:
    """Rows dated on or after ``start``; no upper bound. ``None`` keeps everything.

    ``start`` is a literal so that the bound reaches the scan as a partition filter.
    """
    if start is None:
        return df
    return df.where(F.col(date_col) >= F.lit(start).cast("date"))
