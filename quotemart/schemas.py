"""Declared schemas, sentinels and column lists of the warehouse.

Every raw table is read with an explicit schema so that an empty or partial
folder can never change a table's shape, and every mart is checked against
its declared contract before it is written.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Open-ended validity: a version or listing that has not ended yet ends here.
OPEN_DATE = "9999-12-31"
# 9999-12-31 00:00:00 UTC as seconds since the epoch.
OPEN_TS_SECONDS = 253402214400

# Exchange columns of the daily trade history, in the order the exchange delivers them.
HISTORY_EXCHANGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("BOARDID", T.StringType()),
    ("TRADEDATE", T.DateType()),
    ("SHORTNAME", T.StringType()),
    ("SECID", T.StringType()),
    ("NUMTRADES", T.DoubleType()),
    ("VALUE", T.DoubleType()),
    ("OPEN", T.DoubleType()),
    ("LOW", T.DoubleType()),
    ("HIGH", T.DoubleType()),
    ("LEGALCLOSEPRICE", T.DoubleType()),
    ("WAPRICE", T.DoubleType()),
    ("CLOSE", T.DoubleType()),
    ("VOLUME", T.DoubleType()),
    ("MARKETPRICE2", T.DoubleType()),
    ("MARKETPRICE3", T.DoubleType()),
    ("ADMITTEDQUOTE", T.DoubleType()),
    ("MP2VALTRD", T.DoubleType()),
    ("MARKETPRICE3TRADESVALUE", T.DoubleType()),
    ("ADMITTEDVALUE", T.DoubleType()),
    ("WAVAL", T.DoubleType()),
    ("TRADINGSESSION", T.IntegerType()),
    ("CURRENCYID", T.StringType()),
    ("TRENDCLSPR", T.DoubleType()),
    ("TRADE_SESSION_DATE", T.DateType()),
]

# Columns of one board's listing as the exchange delivers them.
LISTING_EXCHANGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("SECID", T.StringType()),
    ("BOARDID", T.StringType()),
    ("SHORTNAME", T.StringType()),
    ("NAME", T.StringType()),
    ("decimals", T.IntegerType()),
    ("history_from", T.DateType()),
    ("history_till", T.DateType()),
]

# Columns of the splits answer.
SPLITS_EXCHANGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("tradedate", T.DateType()),
    ("secid", T.StringType()),
    ("before", T.LongType()),
    ("after", T.LongType()),
]


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_HISTORY = _struct(
    HISTORY_EXCHANGE_COLUMNS
    + [
        ("_extracted_at", T.TimestampType()),
        ("market", T.StringType()),
        ("board", T.StringType()),
        ("dt", T.DateType()),
    ]
)

RAW_LISTING = _struct(
    LISTING_EXCHANGE_COLUMNS
    + [
        ("_extracted_at", T.TimestampType()),
        ("market", T.StringType()),
        ("board", T.StringType()),
    ]
)

RAW_SPLITS = _struct(
    SPLITS_EXCHANGE_COLUMNS + [("_extracted_at", T.TimestampType()), ("engine", T.StringType())]
)

API_PAGES = _struct(
    [
        ("page_id", T.LongType()),
        ("endpoint", T.StringType()),
        ("market", T.StringType()),
        ("board", T.StringType()),
        ("req_date", T.DateType()),
        ("start", T.IntegerType()),
        ("attempt", T.IntegerType()),
        ("fetched_at", T.TimestampType()),
        ("http_status", T.IntegerType()),
        ("body", T.StringType()),
    ]
)

LOTS = _struct(
    [
        ("lot_id", T.LongType()),
        ("portfolio_id", T.LongType()),
        ("exchange", T.StringType()),
        ("sec_id", T.StringType()),
        ("opened_on", T.DateType()),
        ("quantity", T.DoubleType()),
    ]
)

QUOTE_REQUESTS = _struct(
    [
        ("request_id", T.LongType()),
        ("requested_at", T.TimestampType()),
        ("exchange", T.StringType()),
        ("sec_id", T.StringType()),
        ("price_date", T.DateType()),
    ]
)

# The daily price fact: one row per exchange, security, board and trade day.
FACT_PRICE_DAILY = _struct(
    [
        ("price_key", T.StringType()),
        ("exchange", T.StringType()),
        ("trade_date", T.DateType()),
        ("sec_id", T.StringType()),
        ("board", T.StringType()),
        ("currency", T.StringType()),
        ("close_price", T.DoubleType()),
        ("split_cum_factor", T.DoubleType()),
        ("extracted_at", T.TimestampType()),
        ("updated_at", T.TimestampType()),
    ]
)

# Listing state of one load: the source of the type 2 snapshot.
LISTING_STATE = _struct(
    [
        ("security_id", T.StringType()),
        ("exchange", T.StringType()),
        ("sec_id", T.StringType()),
        ("board", T.StringType()),
        ("short_name", T.StringType()),
        ("full_name", T.StringType()),
        ("price_decimals", T.LongType()),
        ("listing_from_date", T.DateType()),
        ("listing_till_date", T.DateType()),
        ("extracted_at", T.TimestampType()),
    ]
)

# Type 2 snapshot of securities.
SNAPSHOT = _struct(
    [
        ("version_id", T.StringType()),
        ("security_id", T.StringType()),
        ("exchange", T.StringType()),
        ("sec_id", T.StringType()),
        ("board", T.StringType()),
        ("short_name", T.StringType()),
        ("full_name", T.StringType()),
        ("price_decimals", T.LongType()),
        ("listing_from_date", T.DateType()),
        ("listing_till_date", T.DateType()),
        ("extracted_at", T.TimestampType()),
        ("valid_from", T.TimestampType()),
        ("valid_to", T.TimestampType()),
        ("snapshot_updated_at", T.TimestampType()),
    ]
)

# The security dimension: one row per security version.
DIM_SECURITY = _struct(
    [
        ("security_key", T.StringType()),
        ("exchange", T.StringType()),
        ("sec_id", T.StringType()),
        ("board", T.StringType()),
        ("short_name", T.StringType()),
        ("full_name", T.StringType()),
        ("price_decimals", T.LongType()),
        ("listing_from_date", T.DateType()),
        ("listing_till_date", T.DateType()),
        ("valid_from", T.TimestampType()),
        ("valid_to", T.TimestampType()),
        ("extracted_at", T.TimestampType()),
        ("updated_at", T.TimestampType()),
    ]
)

# Columns whose change opens a new version of a security.
TRACKED_COLUMNS = [
    "board",
    "short_name",
    "full_name",
    "price_decimals",
    "listing_from_date",
    "listing_till_date",
]

# Currency codes the exchange uses that the marts show differently: roubles.
CURRENCY_MAP = {"SUR": "RUB"}


# Descriptions stored with the marts' columns (kept in the Parquet footer's Spark schema).
FACT_DESCRIPTIONS = {
    "price_key": "exchange|sec_id|trade_date: the fact's grain",
    "exchange": "exchange code the history was landed for",
    "trade_date": "day of the landed file (path day)",
    "sec_id": "ticker",
    "board": "board of the landed file",
    "currency": "currency of the prices; roubles shown as RUB",
    "close_price": "official close; null when the exchange gave none, never carried forward",
    "split_cum_factor": "product of after/before over the ticker's splits up to this day, 6 decimals",
    "extracted_at": "when the loader wrote the source file",
    "updated_at": "when this row was last written",
}
DIM_DESCRIPTIONS = {
    "security_key": "exchange|sec_id|valid_from: one row per version",
    "valid_from": "load time that opened the version",
    "valid_to": "load time that closed it; 9999-12-31 00:00:00 while open",
    "listing_till_date": "last trade day of a delisted security; 9999-12-31 while listed",
    "updated_at": "when the dimension was rebuilt",
}
