"""Plain SQL statements of what the named queries return, for checking them with DuckDB.

Each statement states a query's result directly from the raw tables
(registered as views under their table names), with the run parameters of
``catalog``. They follow the definitions, not the Spark plans: split factors are
correlated products over all earlier splits, as-of prices use DuckDB's
``ASOF JOIN``, and so on, so a test that compares both checks the plans.
"""

from __future__ import annotations

# Run parameters, equal to those in ``catalog``.
EXCHANGE = "'EXM'"
RUN_TS = "TIMESTAMPTZ '2026-10-01 06:00:00+00'"
HOLDINGS_DAY = "DATE '2026-06-30'"
DIMENSION_AS_OF = "TIMESTAMPTZ '2026-06-30 12:00:00+00'"
OPEN_TS = "TIMESTAMPTZ '9999-12-31 00:00:00+00'"
OPEN_DATE = "DATE '9999-12-31'"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _utc_text(ts: str) -> str:
    return f"strftime(({ts}) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"


# ---------------------------------------------------------------- shared pieces

VALID_SPLITS = """valid_splits AS (
  SELECT DISTINCT secid, tradedate, "before", "after" FROM splits
  WHERE secid IS NOT NULL AND tradedate IS NOT NULL AND "before" > 0 AND "after" > 0
)"""

def fact_cte(name: str = "fact", history: str = "trade_history", splits: str = "valid_splits", run_ts: str = RUN_TS) -> str:
    """The price fact over ``history`` with factors from the ``splits`` CTE, stamped ``run_ts``."""
    return f"""{name} AS (
  SELECT {EXCHANGE} || '|' || h.SECID || '|' || strftime(h.dt, '%Y-%m-%d') AS price_key,
         {EXCHANGE} AS exchange, h.dt AS trade_date, h.SECID AS sec_id, h.board,
         CASE WHEN h.CURRENCYID = 'SUR' THEN 'RUB' ELSE h.CURRENCYID END AS currency,
         h.LEGALCLOSEPRICE AS close_price,
         coalesce((SELECT round(product(v."after") / product(v."before"), 6) FROM {splits} v
                   WHERE v.secid = h.SECID AND v.tradedate <= h.dt), 1.0) AS split_cum_factor,
         h._extracted_at AS extracted_at, {run_ts} AS updated_at
  FROM (SELECT DISTINCT * FROM {history}) h
)"""


FACT = fact_cte()


STAGED_HISTORY = """staged AS (
  SELECT SECID AS sec_id, board, dt, CAST(round(NUMTRADES) AS BIGINT) AS num_trades,
         CAST(round(VOLUME) AS BIGINT) AS volume, LEGALCLOSEPRICE AS legal_close_price
  FROM trade_history
)"""

FACT_DAYS = """fact_days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY exchange, sec_id, trade_date
      ORDER BY extracted_at DESC, board DESC, price_key DESC NULLS LAST, currency DESC NULLS LAST,
               close_price DESC NULLS LAST, split_cum_factor DESC NULLS LAST) AS rn
    FROM fact WHERE exchange IS NOT NULL AND sec_id IS NOT NULL)
  WHERE rn = 1
)"""

_STATE_COLUMNS = f"""{EXCHANGE} || '|' || l.SECID AS security_id, {EXCHANGE} AS exchange, l.SECID AS sec_id, l.board,
         l.SHORTNAME AS short_name, l.NAME AS full_name, CAST(l.decimals AS BIGINT) AS price_decimals,
         l.history_from AS listing_from_date,
         CASE WHEN l.history_till = m.mx THEN {OPEN_DATE} ELSE l.history_till END AS listing_till_date,
         l._extracted_at AS extracted_at"""


def _snapshot(source: str = "listing_loads", name: str = "snapshot") -> list[str]:
    """CTEs that replay every load of ``source`` into type 2 versions, ending in ``name``."""
    return [
        f"""{name}_loadmax AS (SELECT _extracted_at, max(history_till) AS mx FROM {source} GROUP BY 1)""",
        f"""{name}_state AS (
  SELECT DISTINCT {_STATE_COLUMNS}
  FROM {source} l JOIN {name}_loadmax m ON l._extracted_at = m._extracted_at
  WHERE l.SECID IS NOT NULL
)""",
        f"""{name}_refused AS (
  SELECT DISTINCT extracted_at FROM {name}_state GROUP BY extracted_at, security_id HAVING count(*) > 1
)""",
        f"""{name}_loads AS (
  SELECT extracted_at AS load_ts, row_number() OVER (ORDER BY extracted_at) AS idx,
         lead(extracted_at) OVER (ORDER BY extracted_at) AS next_ts
  FROM (SELECT DISTINCT extracted_at FROM {name}_state
        WHERE extracted_at NOT IN (SELECT extracted_at FROM {name}_refused))
)""",
        f"""{name}_flagged AS (
  SELECT s.*, ld.idx, ld.load_ts,
    CASE WHEN lag(ld.idx) OVER w IS NULL OR lag(ld.idx) OVER w <> ld.idx - 1
           OR s.board IS DISTINCT FROM lag(s.board) OVER w
           OR s.short_name IS DISTINCT FROM lag(s.short_name) OVER w
           OR s.full_name IS DISTINCT FROM lag(s.full_name) OVER w
           OR s.price_decimals IS DISTINCT FROM lag(s.price_decimals) OVER w
           OR s.listing_from_date IS DISTINCT FROM lag(s.listing_from_date) OVER w
           OR s.listing_till_date IS DISTINCT FROM lag(s.listing_till_date) OVER w
         THEN 1 ELSE 0 END AS starts
  FROM {name}_state s JOIN {name}_loads ld ON s.extracted_at = ld.load_ts
  WINDOW w AS (PARTITION BY s.security_id ORDER BY ld.idx)
)""",
        f"""{name}_numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY security_id ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver
  FROM {name}_flagged
)""",
        f"""{name}_last AS (SELECT security_id, ver, max(idx) AS last_idx FROM {name}_numbered GROUP BY ALL)""",
        f"""{name} AS (
  SELECT md5(f.security_id || '|' || {_utc_text('f.load_ts')}) AS version_id,
         f.security_id, f.exchange, f.sec_id, f.board, f.short_name, f.full_name, f.price_decimals,
         f.listing_from_date, f.listing_till_date, f.extracted_at,
         f.load_ts AS valid_from, coalesce(ld.next_ts, {OPEN_TS}) AS valid_to, f.load_ts AS snapshot_updated_at
  FROM {name}_numbered f
  JOIN {name}_last z ON z.security_id = f.security_id AND z.ver = f.ver
  JOIN {name}_loads ld ON ld.idx = z.last_idx
  WHERE f.starts = 1
)""",
    ]


SNAPSHOT = _snapshot()

DIM = f"""dim AS (
  SELECT exchange || '|' || sec_id || '|' || {_utc_text('valid_from')} AS security_key,
         exchange, sec_id, board, short_name, full_name, price_decimals, listing_from_date, listing_till_date,
         valid_from, valid_to, extracted_at, {RUN_TS} AS updated_at
  FROM snapshot
)"""

FACT_CTES = [VALID_SPLITS, FACT]
DIM_CTES = SNAPSHOT + [DIM]


# ---------------------------------------------------------------- staging and conforming

STAGE_HISTORY_SQL = """
SELECT strftime(dt, '%Y-%m-%d') || '|' || board || '|' || SECID AS history_key,
       market, board, dt, SECID AS sec_id, BOARDID AS board_id, TRADEDATE AS trade_date,
       TRADE_SESSION_DATE AS trade_session_date, TRADINGSESSION AS trading_session, SHORTNAME AS short_name,
       CURRENCYID AS currency_id, "OPEN" AS open_price, HIGH AS high_price, LOW AS low_price, "CLOSE" AS close_price,
       LEGALCLOSEPRICE AS legal_close_price, WAPRICE AS wa_price, MARKETPRICE2 AS market_price_2,
       MARKETPRICE3 AS market_price_3, ADMITTEDQUOTE AS admitted_quote, TRENDCLSPR AS trend_close_price,
       CAST(round(NUMTRADES) AS BIGINT) AS num_trades, CAST(round(VOLUME) AS BIGINT) AS volume,
       "VALUE" AS trade_value, MP2VALTRD AS mp2_value_traded, MARKETPRICE3TRADESVALUE AS market_price_3_value,
       ADMITTEDVALUE AS admitted_value, WAVAL AS avg_turnover_3m, _extracted_at AS extracted_at
FROM trade_history
"""

STAGE_LISTING_SQL = """
SELECT board || '|' || SECID AS listing_key, market, board, SECID AS sec_id, BOARDID AS board_id,
       SHORTNAME AS short_name, NAME AS full_name, decimals AS price_decimals,
       history_from AS listing_from_date, history_till AS listing_till_date, _extracted_at AS extracted_at
FROM listing_loads
"""

STAGE_SPLITS_SQL = """
SELECT strftime(tradedate, '%Y-%m-%d') || '|' || secid AS split_key, engine, tradedate AS trade_date,
       secid AS sec_id, "before" AS split_before, "after" AS split_after, _extracted_at AS extracted_at
FROM splits
"""

CONFORM_PRICES_SQL = f"""
SELECT {EXCHANGE} AS exchange, dt AS trade_date, SECID AS sec_id, board,
       CASE WHEN CURRENCYID = 'SUR' THEN 'RUB' ELSE CURRENCYID END AS currency,
       LEGALCLOSEPRICE AS close_price, _extracted_at AS extracted_at
FROM trade_history
"""

# ---------------------------------------------------------------- split factors and the fact

SPLIT_FACTOR_INTERVALS_SQL = _with(
    VALID_SPLITS,
    """dates AS (SELECT DISTINCT secid AS sec_id, tradedate AS d FROM valid_splits)""",
) + f"""
SELECT d.sec_id, d.d AS factor_from,
       coalesce((SELECT min(x.d) FROM dates x WHERE x.sec_id = d.sec_id AND x.d > d.d), {OPEN_DATE}) AS factor_to,
       (SELECT round(product(v."after") / product(v."before"), 6) FROM valid_splits v
        WHERE v.secid = d.sec_id AND v.tradedate <= d.d) AS split_cum_factor
FROM dates d
"""

ATTACH_SPLIT_FACTOR_SQL = _with(VALID_SPLITS) + """
SELECT h.sec_id, h.trade_date,
       coalesce((SELECT round(product(v."after") / product(v."before"), 6) FROM valid_splits v
                 WHERE v.secid = h.sec_id AND v.tradedate <= h.trade_date), 1.0) AS split_cum_factor
FROM (SELECT DISTINCT SECID AS sec_id, dt AS trade_date FROM trade_history WHERE SECID IS NOT NULL) h
"""

BUILD_PRICE_FACT_SQL = _with(*FACT_CTES) + "SELECT * FROM fact\n"

ENFORCE_FACT_CONTRACT_SQL = BUILD_PRICE_FACT_SQL

WINDOW_START_SQL = _with(*FACT_CTES) + "SELECT max(trade_date) - 7 AS window_start FROM fact\n"

# ---------------------------------------------------------------- dimension

LISTING_STATE_SQL = f"""
WITH l0 AS (SELECT * FROM listing_loads WHERE _extracted_at = (SELECT max(_extracted_at) FROM listing_loads)),
m AS (SELECT max(history_till) AS mx FROM l0)
SELECT {_STATE_COLUMNS}
FROM l0 l, m
"""

BUILD_SECURITY_SNAPSHOT_SQL = _with(*SNAPSHOT) + "SELECT * FROM snapshot\n"

BUILD_DIM_SECURITY_SQL = _with(*DIM_CTES) + "SELECT * FROM dim\n"

CURRENT_SECURITIES_SQL = _with(*DIM_CTES) + f"SELECT * FROM dim WHERE valid_to = {OPEN_TS}\n"

SECURITIES_AS_OF_SQL = _with(*DIM_CTES) + (
    f"SELECT * FROM dim WHERE valid_from <= {DIMENSION_AS_OF} AND {DIMENSION_AS_OF} < valid_to\n"
)

SCD2_SNAPSHOT_STEP_SQL = _with(
    "latest AS (SELECT max(_extracted_at) AS ts FROM listing_loads)",
    "earlier AS (SELECT * FROM listing_loads WHERE _extracted_at < (SELECT ts FROM latest))",
    *_snapshot("earlier", "prev"),
    "l0 AS (SELECT * FROM listing_loads WHERE _extracted_at = (SELECT ts FROM latest))",
    "m AS (SELECT max(history_till) AS mx FROM l0)",
    f"src AS (SELECT DISTINCT {_STATE_COLUMNS} FROM l0 l, m WHERE l.SECID IS NOT NULL)",
    f"opened AS (SELECT * FROM prev WHERE valid_to = {OPEN_TS})",
    """refused_load AS (
  SELECT 1 FROM src GROUP BY security_id HAVING count(*) > 1
  UNION ALL SELECT 1 WHERE NOT EXISTS (SELECT 1 FROM src)
)""",
    """paired AS (
  SELECT o.version_id AS o_id, s.security_id AS s_id, o.*, s.board AS s_board, s.short_name AS s_short_name,
         s.full_name AS s_full_name, s.price_decimals AS s_price_decimals, s.listing_from_date AS s_from,
         s.listing_till_date AS s_till, s.extracted_at AS s_extracted_at, s.exchange AS s_exchange, s.sec_id AS s_sec_id,
         (o.version_id IS NOT NULL AND s.security_id IS NOT NULL AND (
            o.board IS DISTINCT FROM s.board OR o.short_name IS DISTINCT FROM s.short_name
         OR o.full_name IS DISTINCT FROM s.full_name OR o.price_decimals IS DISTINCT FROM s.price_decimals
         OR o.listing_from_date IS DISTINCT FROM s.listing_from_date
         OR o.listing_till_date IS DISTINCT FROM s.listing_till_date)) AS changed
  FROM opened o FULL OUTER JOIN src s ON o.security_id = s.security_id
)""",
) + f"""
SELECT * FROM prev WHERE EXISTS (SELECT 1 FROM refused_load)
UNION ALL
SELECT * FROM (
SELECT * FROM prev WHERE valid_to <> {OPEN_TS}
UNION ALL
SELECT version_id, security_id, exchange, sec_id, board, short_name, full_name, price_decimals,
       listing_from_date, listing_till_date, extracted_at, valid_from,
       CASE WHEN changed OR s_id IS NULL THEN (SELECT ts FROM latest) ELSE valid_to END AS valid_to,
       snapshot_updated_at
FROM paired WHERE o_id IS NOT NULL
UNION ALL
SELECT md5(s_id || '|' || {_utc_text('(SELECT ts FROM latest)')}), s_id, s_exchange, s_sec_id, s_board, s_short_name,
       s_full_name, s_price_decimals, s_from, s_till, s_extracted_at, (SELECT ts FROM latest), {OPEN_TS},
       (SELECT ts FROM latest)
FROM paired WHERE s_id IS NOT NULL AND (o_id IS NULL OR changed)
) WHERE NOT EXISTS (SELECT 1 FROM refused_load)
"""

SCD2_ADD_TRACKED_COLUMN_SQL = _with(
    *SNAPSHOT,
    """lastload AS (SELECT DISTINCT SECID, market FROM listing_loads
                WHERE _extracted_at = (SELECT max(_extracted_at) FROM listing_loads) AND SECID IS NOT NULL)""",
) + f"""
SELECT s.*, CASE WHEN s.valid_to = {OPEN_TS} THEN
         (SELECT min(l.market) FROM lastload l WHERE {EXCHANGE} || '|' || l.SECID = s.security_id) END AS market
FROM snapshot s
"""

DIMENSION_RERUN_PARITY_SQL = _with(*SNAPSHOT) + f"""
SELECT count(*) AS versions_before, count(*) AS versions_after,
       count(*) FILTER (WHERE valid_to = {OPEN_TS}) AS open_before,
       count(*) FILTER (WHERE valid_to = {OPEN_TS}) AS open_after,
       CAST(0 AS BIGINT) AS changed_keys, true AS same
FROM snapshot
"""

# ---------------------------------------------------------------- temporal joins and portfolios

VERSION_AT_SQL = _with(*DIM_CTES) + """
SELECT r.request_id, r.requested_at, r.sec_id, d.security_key, d.short_name, d.full_name, d.board, d.price_decimals
FROM quote_requests r LEFT JOIN dim d
  ON d.exchange = r.exchange AND d.sec_id = r.sec_id AND d.valid_from <= r.requested_at AND r.requested_at < d.valid_to
"""

JOIN_LISTING_INTERVAL_SQL = """
WITH l AS (SELECT DISTINCT * FROM listing_loads WHERE _extracted_at = (SELECT max(_extracted_at) FROM listing_loads))
SELECT h.dt, h.board, h.SECID, l.NAME AS full_name
FROM trade_history h LEFT JOIN l
  ON l.board = h.board AND l.SECID = h.SECID AND l.history_from <= h.dt AND h.dt <= l.history_till
"""

JOIN_CURRENT_SECURITY_SQL = _with(*FACT_CTES, *DIM_CTES) + f"""
SELECT f.*, d.short_name, d.full_name, d.price_decimals, d.board AS dim_board
FROM fact f LEFT JOIN (SELECT * FROM dim WHERE valid_to = {OPEN_TS}) d
  ON d.exchange = f.exchange AND d.sec_id = f.sec_id
"""

_LOT_BASE = """lot_base AS (
  SELECT l.lot_id, f.trade_date AS price_date, f.close_price, f.split_cum_factor
  FROM lots l ASOF LEFT JOIN fact_days f
    ON l.exchange = f.exchange AND l.sec_id = f.sec_id AND l.opened_on >= f.trade_date
)"""

PRICE_AS_OF_SQL = _with(*FACT_CTES, FACT_DAYS, _LOT_BASE) + "SELECT * FROM lot_base\n"

_LOT_QUANTITY = """lot_quantity AS (
  SELECT l.lot_id, l.portfolio_id, f.trade_date, f.close_price,
         l.quantity * f.split_cum_factor / b.split_cum_factor AS quantity
  FROM lots l JOIN lot_base b ON b.lot_id = l.lot_id
  JOIN fact_days f ON f.exchange = l.exchange AND f.sec_id = l.sec_id AND f.trade_date >= l.opened_on
)"""

LOT_QUANTITY_SQL = _with(*FACT_CTES, FACT_DAYS, _LOT_BASE, _LOT_QUANTITY) + (
    "SELECT lot_id, trade_date, quantity FROM lot_quantity\n"
)

PORTFOLIO_VALUE_SQL = _with(*FACT_CTES, FACT_DAYS, _LOT_BASE, _LOT_QUANTITY) + """
SELECT portfolio_id, trade_date,
       CAST(sum(CASE WHEN quantity IS NOT NULL
                     THEN CAST(quantity * coalesce(close_price, 0.0) AS DECIMAL(38, 10)) END) AS DOUBLE) AS value,
       count(*) AS lots
FROM lot_quantity GROUP BY ALL
"""

PORTFOLIO_HOLDINGS_ON_SQL = _with(
    *FACT_CTES,
    FACT_DAYS,
    f"open_lots AS (SELECT * FROM lots WHERE opened_on <= {HOLDINGS_DAY} AND quantity IS NOT NULL)",
    """base AS (
  SELECT l.*, f.split_cum_factor AS k0
  FROM open_lots l ASOF LEFT JOIN fact_days f
    ON l.exchange = f.exchange AND l.sec_id = f.sec_id AND l.opened_on >= f.trade_date
)""",
    f"""now AS (
  SELECT b.*, f.trade_date AS price_date, f.close_price, f.split_cum_factor AS k_now
  FROM (SELECT *, {HOLDINGS_DAY} AS day FROM base) b ASOF LEFT JOIN fact_days f
    ON b.exchange = f.exchange AND b.sec_id = f.sec_id AND b.day >= f.trade_date
)""",
    """grouped AS (
  SELECT portfolio_id, exchange, sec_id, count(*) AS lots,
         CAST(sum(CAST(quantity * k_now / k0 AS DECIMAL(38, 10))) AS DOUBLE) AS quantity,
         max(price_date) AS price_date, max(close_price) AS close_price
  FROM now GROUP BY ALL
)""",
) + """
SELECT portfolio_id, exchange, sec_id, lots, quantity, price_date, close_price,
       quantity * coalesce(close_price, 0.0) AS value
FROM grouped
"""

ADJUSTED_PRICES_SQL = _with(*FACT_CTES, "as_of_day AS (SELECT max(trade_date) AS d FROM fact)") + """
SELECT f.price_key, f.board, f.trade_date, f.close_price,
       f.close_price * f.split_cum_factor /
       coalesce((SELECT round(product(v."after") / product(v."before"), 6) FROM valid_splits v
                 WHERE v.secid = f.sec_id AND v.tradedate <= (SELECT d FROM as_of_day)), 1.0) AS adjusted_close
FROM fact f WHERE f.trade_date <= (SELECT d FROM as_of_day)
"""

DISPLAY_PRICES_SQL = _with(
    *FACT_CTES,
    FACT_DAYS,
    *DIM_CTES,
    """named AS (
  SELECT r.request_id, r.exchange, r.sec_id, r.price_date AS asked, d.short_name, d.price_decimals
  FROM quote_requests r LEFT JOIN dim d
    ON d.exchange = r.exchange AND d.sec_id = r.sec_id AND d.valid_from <= r.requested_at AND r.requested_at < d.valid_to
)""",
) + """
SELECT n.request_id, n.short_name, n.price_decimals, f.trade_date AS price_date, f.close_price,
       round(f.close_price * pow(10.0, n.price_decimals)) / pow(10.0, n.price_decimals) AS display_price
FROM named n ASOF LEFT JOIN fact_days f
  ON n.exchange = f.exchange AND n.sec_id = f.sec_id AND n.asked >= f.trade_date
"""

# ---------------------------------------------------------------- checks

CHECK_UNIQUE_SQL = """
SELECT 'history_key' AS key_name, k AS key_value, count(*) AS occurrences
FROM (SELECT strftime(dt, '%Y-%m-%d') || '|' || board || '|' || SECID AS k FROM trade_history)
WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'split_key', k, count(*)
FROM (SELECT strftime(tradedate, '%Y-%m-%d') || '|' || secid AS k FROM splits)
WHERE k IS NOT NULL GROUP BY k HAVING count(*) > 1
"""

_FACT_REQUIRED = ["price_key", "exchange", "sec_id", "trade_date", "currency", "extracted_at", "updated_at"]

CHECK_NOT_NULL_SQL = _with(*FACT_CTES) + "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM fact" for c in _FACT_REQUIRED
) + "\n) WHERE null_rows > 0\n"

CHECK_ACCEPTED_VALUES_SQL = _with(*FACT_CTES) + f"""
SELECT 'exchange' AS column_name, exchange AS value, count(*) AS "rows" FROM fact
WHERE exchange IS NOT NULL AND exchange NOT IN ({EXCHANGE}) GROUP BY exchange
UNION ALL
SELECT 'currency', currency, count(*) FROM fact
WHERE currency IS NOT NULL AND currency NOT IN ('RUB') GROUP BY currency
"""

CHECK_RELATIONSHIPS_SQL = _with(*FACT_CTES, *DIM_CTES) + """
SELECT sec_id, count(*) AS fact_rows FROM fact
WHERE sec_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.sec_id = fact.sec_id)
GROUP BY sec_id
"""

CHECK_SPLIT_RATIO_POSITIVE_SQL = """
SELECT tradedate AS trade_date, secid AS sec_id, "before" AS split_before, "after" AS split_after
FROM splits WHERE "before" <= 0 OR "after" <= 0
"""

CHECK_FACTOR_POSITIVE_SQL = _with(*FACT_CTES) + """
SELECT price_key, board, trade_date, split_cum_factor FROM fact
WHERE split_cum_factor IS NULL OR split_cum_factor <= 0
"""

CHECK_NULL_PRICE_HAS_NO_TRADES_SQL = _with(*FACT_CTES, STAGED_HISTORY) + """
SELECT f.exchange, f.sec_id, f.trade_date, h.volume, h.num_trades
FROM fact f JOIN staged h ON f.sec_id = h.sec_id AND f.board = h.board AND f.trade_date = h.dt
WHERE f.close_price IS NULL AND h.volume > 0
ORDER BY f.trade_date, f.sec_id
"""

CHECK_PATH_MATCHES_FILE_SQL = """
SELECT strftime(dt, '%Y-%m-%d') || '|' || board || '|' || SECID AS history_key, board, BOARDID AS board_id, dt,
       TRADEDATE AS trade_date
FROM trade_history
WHERE BOARDID IS DISTINCT FROM board OR TRADEDATE IS DISTINCT FROM dt
"""

SECOND_BOARD_DAYS_SQL = """
SELECT SECID AS sec_id, dt AS trade_date, list_sort(list_distinct(list(board))) AS boards, count(*) AS "rows"
FROM trade_history WHERE SECID IS NOT NULL
GROUP BY SECID, dt HAVING count(DISTINCT board) > 1
"""

CHECK_ONE_OPEN_VERSION_SQL = _with(*DIM_CTES) + f"""
SELECT exchange, sec_id, count(*) FILTER (WHERE valid_to = {OPEN_TS}) AS open_versions
FROM dim GROUP BY exchange, sec_id HAVING count(*) FILTER (WHERE valid_to = {OPEN_TS}) <> 1
"""

CHECK_VERSIONS_DO_NOT_OVERLAP_SQL = _with(*DIM_CTES) + """
SELECT security_key, valid_to, next_valid_from FROM (
  SELECT security_key, valid_to,
         lead(valid_from) OVER (PARTITION BY exchange, sec_id ORDER BY valid_from) AS next_valid_from
  FROM dim)
WHERE valid_to > next_valid_from
"""

CHECK_INTERVAL_ORDERED_SQL = _with(*DIM_CTES) + """
SELECT security_key, listing_from_date, listing_till_date FROM dim WHERE listing_from_date > listing_till_date
"""

CHECK_FACT_COVERAGE_SQL = _with(*FACT_CTES, *DIM_CTES) + f"""
SELECT DISTINCT exchange, sec_id FROM fact f
WHERE exchange IS NOT NULL AND sec_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM dim d WHERE d.exchange = f.exchange AND d.sec_id = f.sec_id AND d.valid_to = {OPEN_TS})
"""

VERSION_GAPS_SQL = _with(*DIM_CTES) + """
SELECT exchange, sec_id, gap_from, gap_to FROM (
  SELECT exchange, sec_id, valid_to AS gap_from,
         lead(valid_from) OVER (PARTITION BY exchange, sec_id ORDER BY valid_from) AS gap_to
  FROM dim)
WHERE gap_to > gap_from
"""

_TRACKED = ["board", "short_name", "full_name", "price_decimals", "listing_from_date", "listing_till_date"]

VERSION_CHANGES_SQL = _with(*DIM_CTES) + """
SELECT security_key, list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _TRACKED
) + """], lambda x: x IS NOT NULL) AS changed
FROM dim
WINDOW w AS (PARTITION BY exchange, sec_id ORDER BY valid_from)
QUALIFY lag(valid_from) OVER w IS NOT NULL
"""

LISTING_CHURN_SQL = _with(
    *DIM_CTES,
    f"""marked AS (
  SELECT valid_from, valid_to,
         lag(valid_to) OVER w AS prev_to, lead(valid_from) OVER w AS next_from
  FROM dim WINDOW w AS (PARTITION BY exchange, sec_id ORDER BY valid_from)
)""",
    f"""events AS (
  SELECT valid_from AS load_ts,
         CASE WHEN prev_to IS NULL THEN 'new' WHEN prev_to = valid_from THEN 'changed' ELSE 'returned' END AS kind
  FROM marked
  UNION ALL
  SELECT valid_to, 'vanished' FROM marked
  WHERE valid_to <> {OPEN_TS} AND (next_from IS NULL OR next_from > valid_to)
)""",
) + """
SELECT load_ts, count(*) FILTER (WHERE kind = 'new') AS new, count(*) FILTER (WHERE kind = 'changed') AS changed,
       count(*) FILTER (WHERE kind = 'returned') AS returned, count(*) FILTER (WHERE kind = 'vanished') AS vanished
FROM events GROUP BY load_ts
"""

NULL_PRICE_RUNS_SQL = _with(
    *FACT_CTES,
    """days AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT exchange, sec_id, board, trade_date, close_price,
           row_number() OVER (PARTITION BY exchange, sec_id, board, trade_date
                              ORDER BY extracted_at DESC, close_price DESC NULLS LAST) AS rn
    FROM fact)
  WHERE rn = 1
)""",
    """numbered AS (
  SELECT *, row_number() OVER (PARTITION BY exchange, sec_id, board ORDER BY trade_date) AS rn_all,
         row_number() OVER (PARTITION BY exchange, sec_id, board, close_price IS NULL ORDER BY trade_date) AS rn_kind
  FROM days
)""",
) + """
SELECT exchange, sec_id, board, min(trade_date) AS run_from, max(trade_date) AS run_to, count(*) AS days
FROM numbered WHERE close_price IS NULL
GROUP BY exchange, sec_id, board, rn_all - rn_kind
"""

# ---------------------------------------------------------------- gates

_FACT_CHECKS = _with(
    *FACT_CTES,
    *DIM_CTES,
    STAGED_HISTORY,
    """counts AS (
SELECT 'unique_price_key' AS check_name, 'error' AS severity,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM fact WHERE price_key IS NOT NULL
                                         GROUP BY price_key HAVING count(*) > 1)) AS violations
"""
    + "".join(
        f"UNION ALL SELECT 'not_null_{c}', 'error', (SELECT count(*) FROM fact WHERE {c} IS NULL)\n"
        for c in _FACT_REQUIRED
    )
    + f"""UNION ALL SELECT 'accepted_exchange', 'error',
  (SELECT count(*) FROM fact WHERE exchange IS NOT NULL AND exchange NOT IN ({EXCHANGE}))
UNION ALL SELECT 'accepted_currency', 'error',
  (SELECT count(*) FROM fact WHERE currency IS NOT NULL AND currency NOT IN ('RUB'))
UNION ALL SELECT 'relationships_sec_id', 'error',
  (SELECT count(*) FROM fact WHERE sec_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim d WHERE d.sec_id = fact.sec_id))
UNION ALL SELECT 'split_ratio_positive', 'error', (SELECT count(*) FROM splits WHERE "before" <= 0 OR "after" <= 0)
UNION ALL SELECT 'factor_positive', 'error',
  (SELECT count(*) FROM fact WHERE split_cum_factor IS NULL OR split_cum_factor <= 0)
UNION ALL SELECT 'null_price_has_no_trades', 'warn',
  (SELECT count(*) FROM fact f JOIN staged h ON f.sec_id = h.sec_id AND f.board = h.board AND f.trade_date = h.dt
   WHERE f.close_price IS NULL AND h.volume > 0)
UNION ALL SELECT 'factor_matches_source', 'error', (SELECT count(*) FROM (
  SELECT DISTINCT f.exchange, f.sec_id, f.trade_date, f.split_cum_factor
  FROM fact f WHERE f.exchange = {EXCHANGE} AND abs(f.split_cum_factor -
    CASE WHEN f.sec_id IN (SELECT secid FROM splits WHERE secid IS NOT NULL)
    THEN coalesce((SELECT round(product(v."after") / product(v."before"), 6) FROM valid_splits v
                   WHERE v.secid = f.sec_id AND v.tradedate <= f.trade_date), 1.0)
    ELSE 1.0 END) > 1e-6))
)""",
)

FACT_QUALITY_GATE_SQL = _FACT_CHECKS + """
SELECT check_name, severity, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' ELSE severity END AS status
FROM counts
"""

_DIM_REQUIRED = [
    "security_key",
    "exchange",
    "sec_id",
    "board",
    "short_name",
    "price_decimals",
    "listing_from_date",
    "listing_till_date",
    "valid_from",
    "valid_to",
    "extracted_at",
    "updated_at",
]

DIMENSION_QUALITY_GATE_SQL = _with(
    *FACT_CTES,
    *DIM_CTES,
    "boards AS (SELECT DISTINCT board FROM listing_loads WHERE board IS NOT NULL)",
    """counts AS (
SELECT 'unique_security_key' AS check_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM dim WHERE security_key IS NOT NULL
                                         GROUP BY security_key HAVING count(*) > 1)) AS violations
"""
    + "".join(f"UNION ALL SELECT 'not_null_{c}', (SELECT count(*) FROM dim WHERE {c} IS NULL)\n" for c in _DIM_REQUIRED)
    + f"""UNION ALL SELECT 'accepted_exchange',
  (SELECT count(*) FROM dim WHERE exchange IS NOT NULL AND exchange NOT IN ({EXCHANGE}))
UNION ALL SELECT 'accepted_board',
  (SELECT count(*) FROM dim WHERE board IS NOT NULL AND board NOT IN (SELECT board FROM boards))
UNION ALL SELECT 'one_open_version', (SELECT count(*) FROM (
  SELECT 1 FROM dim GROUP BY exchange, sec_id HAVING count(*) FILTER (WHERE valid_to = {OPEN_TS}) <> 1))
UNION ALL SELECT 'versions_do_not_overlap', (SELECT count(*) FROM (
  SELECT valid_to, lead(valid_from) OVER (PARTITION BY exchange, sec_id ORDER BY valid_from) AS nxt FROM dim)
  WHERE valid_to > nxt)
UNION ALL SELECT 'interval_ordered', (SELECT count(*) FROM dim WHERE listing_from_date > listing_till_date)
UNION ALL SELECT 'fact_coverage', (SELECT count(*) FROM (
  SELECT DISTINCT exchange, sec_id FROM fact f
  WHERE exchange IS NOT NULL AND sec_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM dim d WHERE d.exchange = f.exchange AND d.sec_id = f.sec_id AND d.valid_to = {OPEN_TS})))
)""",
) + """
SELECT check_name, 'error' AS severity, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' ELSE 'error' END AS status
FROM counts
"""

# ---------------------------------------------------------------- summaries

GRAIN_PROOF_SQL = _with(*FACT_CTES, *DIM_CTES) + """
SELECT 'fct_price_daily' AS table_name, count(*) AS "rows", count(DISTINCT price_key) AS distinct_keys,
       count(*) FILTER (WHERE price_key IS NULL) AS null_keys FROM fact
UNION ALL
SELECT 'dim_security', count(*), count(DISTINCT security_key), count(*) FILTER (WHERE security_key IS NULL) FROM dim
"""

RECONCILE_COUNTS_SQL = _with(*FACT_CTES, STAGED_HISTORY) + """
SELECT f.n AS fact_rows, h.n AS history_rows, f.nulls AS fact_null_prices, h.nulls AS history_null_prices,
       f.n = h.n AND f.nulls = h.nulls AS matches
FROM (SELECT count(*) AS n, count(*) FILTER (WHERE close_price IS NULL) AS nulls FROM fact) f,
     (SELECT count(*) AS n, count(*) FILTER (WHERE legal_close_price IS NULL) AS nulls FROM staged) h
"""

OPEN_VERSION_SUMMARY_SQL = _with(*DIM_CTES) + f"""
SELECT count(DISTINCT (exchange, sec_id)) AS securities, count(*) AS versions,
       count(*) FILTER (WHERE valid_to = {OPEN_TS}) AS open_versions,
       count(*) FILTER (WHERE valid_to = {OPEN_TS} AND listing_till_date = {OPEN_DATE}) AS listed
FROM dim
"""

LISTED_VS_TRADED_SQL = _with(*DIM_CTES) + f"""
SELECT d.last_day, l.listed, t.traded_rows, l.listed = t.traded_rows AS agree
FROM (SELECT max(dt) AS last_day FROM trade_history) d,
     (SELECT count(*) FILTER (WHERE valid_to = {OPEN_TS} AND listing_till_date = {OPEN_DATE}) AS listed FROM dim) l,
     (SELECT count(*) AS traded_rows FROM trade_history WHERE dt = (SELECT max(dt) FROM trade_history)) t
"""

FRESHNESS_SQL = """
SELECT 'trade_history' AS table_name, max(_extracted_at) AS latest_load, max(dt) AS latest_day FROM trade_history
UNION ALL SELECT 'listing_loads', max(_extracted_at), max(history_till) FROM listing_loads
UNION ALL SELECT 'splits', max(_extracted_at), max(tradedate) FROM splits
"""

LATE_HISTORY_FILES_SQL = """
SELECT market, board, dt, _extracted_at AS extracted_at,
       CAST(CAST(_extracted_at AT TIME ZONE 'UTC' AS DATE) - dt AS INTEGER) AS days_late, count(*) AS "rows"
FROM trade_history
WHERE CAST(_extracted_at AT TIME ZONE 'UTC' AS DATE) - dt > 7
GROUP BY ALL
"""

# ---------------------------------------------------------------- pages

_HISTORY_NAMES = [
    ("BOARDID", "VARCHAR"),
    ("TRADEDATE", "DATE"),
    ("SHORTNAME", "VARCHAR"),
    ("SECID", "VARCHAR"),
    ("NUMTRADES", "DOUBLE"),
    ("VALUE", "DOUBLE"),
    ("OPEN", "DOUBLE"),
    ("LOW", "DOUBLE"),
    ("HIGH", "DOUBLE"),
    ("LEGALCLOSEPRICE", "DOUBLE"),
    ("WAPRICE", "DOUBLE"),
    ("CLOSE", "DOUBLE"),
    ("VOLUME", "DOUBLE"),
    ("MARKETPRICE2", "DOUBLE"),
    ("MARKETPRICE3", "DOUBLE"),
    ("ADMITTEDQUOTE", "DOUBLE"),
    ("MP2VALTRD", "DOUBLE"),
    ("MARKETPRICE3TRADESVALUE", "DOUBLE"),
    ("ADMITTEDVALUE", "DOUBLE"),
    ("WAVAL", "DOUBLE"),
    ("TRADINGSESSION", "INTEGER"),
    ("CURRENCYID", "VARCHAR"),
    ("TRENDCLSPR", "DOUBLE"),
    ("TRADE_SESSION_DATE", "DATE"),
]
_LISTING_NAMES = [
    ("SECID", "VARCHAR"),
    ("BOARDID", "VARCHAR"),
    ("SHORTNAME", "VARCHAR"),
    ("NAME", "VARCHAR"),
    ("decimals", "INTEGER"),
    ("history_from", "DATE"),
    ("history_till", "DATE"),
]


def _value(name: str, dtype: str) -> str:
    text = f"json_extract_string(j_row, '$[' || (list_position(cols, '{name}') - 1) || ']')"
    if dtype == "VARCHAR":
        out = text
    elif dtype == "DATE":
        out = f"CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"
    elif dtype == "INTEGER":
        out = f"CAST(trunc(TRY_CAST({text} AS DOUBLE)) AS INTEGER)"
    else:
        out = f"TRY_CAST({text} AS DOUBLE)"
    return f'{out} AS "{name}"'


def _decoded(endpoint: str, block: str, keep: str) -> str:
    return f"""decoded_rows AS (
  SELECT {keep}, cols, unnest(CAST(json_extract(body, '$.{block}.data') AS JSON[])) AS j_row
  FROM (SELECT *, CAST(json_extract(body, '$.{block}.columns') AS VARCHAR[]) AS cols FROM api_pages
        WHERE endpoint = '{endpoint}' AND http_status = 200)
)"""


DECODE_HISTORY_BLOCK_SQL = _with(_decoded("history", "history", "page_id")) + (
    "SELECT page_id, " + ", ".join(_value(n, t) for n, t in _HISTORY_NAMES) + " FROM decoded_rows\n"
)

LOAD_HISTORY_PAGES_SQL = _with(
    _decoded("history", "history", "page_id, fetched_at, market, board, req_date"),
    "typed AS (SELECT page_id, fetched_at, market, board, req_date, "
    + ", ".join(_value(n, t) for n, t in _HISTORY_NAMES)
    + " FROM decoded_rows)",
) + (
    "SELECT "
    + ", ".join(f'"{n}"' for n, _ in _HISTORY_NAMES)
    + f""", {RUN_TS} AS _extracted_at, market, board, req_date AS dt
FROM typed
QUALIFY row_number() OVER (PARTITION BY board, req_date, "SECID" ORDER BY fetched_at DESC, page_id DESC) = 1
"""
)

LOAD_LISTING_PAGES_SQL = _with(
    _decoded("listing", "securities", "page_id, fetched_at, market, board"),
    "typed AS (SELECT page_id, fetched_at, market, board, "
    + ", ".join(_value(n, t) for n, t in _LISTING_NAMES)
    + " FROM decoded_rows)",
) + (
    "SELECT "
    + ", ".join(f'"{n}"' for n, _ in _LISTING_NAMES)
    + f""", {RUN_TS} AS _extracted_at, market, board
FROM typed
QUALIFY row_number() OVER (PARTITION BY board, "SECID" ORDER BY fetched_at DESC, page_id DESC) = 1
"""
)

SOURCE_CHECK_REPORT_SQL = (
    "WITH expected AS (SELECT 'history' AS endpoint, ["
    + ", ".join(f"'{n}'" for n, _ in _HISTORY_NAMES)
    + "] AS names UNION ALL SELECT 'listing', ["
    + ", ".join(f"'{n}'" for n, _ in _LISTING_NAMES)
    + """]),
per_page AS (
  SELECT p.endpoint, p.market, p.board, p.req_date,
         CASE WHEN p.http_status = 200 THEN coalesce(json_array_length(json_extract(p.body,
              CASE p.endpoint WHEN 'history' THEN '$.history.data' ELSE '$.securities.data' END)), 0)
              ELSE 0 END AS n_rows,
         CASE WHEN p.http_status = 200 THEN list_filter(e.names, lambda x: NOT list_contains(coalesce(CAST(json_extract(p.body,
              CASE p.endpoint WHEN 'history' THEN '$.history.columns' ELSE '$.securities.columns' END) AS VARCHAR[]),
              CAST([] AS VARCHAR[])), x))
              ELSE CAST([] AS VARCHAR[]) END AS missing
  FROM api_pages p JOIN expected e ON e.endpoint = p.endpoint
),
grouped AS (
  SELECT endpoint, market, board, req_date, list_sort(list_distinct(flatten(list(missing)))) AS missing_columns,
         CAST(sum(n_rows) AS BIGINT) AS data_rows
  FROM per_page GROUP BY ALL
)
SELECT *, CASE WHEN endpoint = 'history' THEN CASE WHEN data_rows = 0 THEN 'skipped' ELSE 'ok' END
               WHEN len(missing_columns) > 0 OR data_rows = 0 THEN 'failed' ELSE 'ok' END AS outcome
FROM grouped
"""
)


# ---------------------------------------------------------------- staged tables, chart series, site export


def _staged_checks(table: str, rows: str, key: str, required: dict[str, str], load: str = "NULL") -> str:
    """The uniqueness of ``key`` (within ``load``) and the conditions of ``required`` over ``rows``, one row each."""
    repeated = f"""SELECT '{table}' AS table_name, 'unique_{key}' AS check_name, (SELECT coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM {rows} WHERE {key} IS NOT NULL GROUP BY {key}, {load} HAVING count(*) > 1)) AS violations"""
    return "\nUNION ALL ".join(
        [repeated, *(f"SELECT '{table}', '{name}', (SELECT count(*) FROM {rows} WHERE {bad})" for name, bad in required.items())]
    )


def _filled(*columns: str) -> dict[str, str]:
    return {f"not_null_{c}": f"{c} IS NULL" for c in columns}


STAGING_QUALITY_GATE_SQL = _with(
    *SNAPSHOT,
    f"history AS ({STAGE_HISTORY_SQL})",
    f"listing AS ({STAGE_LISTING_SQL})",
    f"staged_splits AS ({STAGE_SPLITS_SQL})",
    f"states AS (SELECT {_STATE_COLUMNS} FROM listing_loads l JOIN snapshot_loadmax m ON l._extracted_at = m._extracted_at)",
    "counts AS ("
    + "\nUNION ALL ".join(
        [
            _staged_checks("history", "history", "history_key", _filled("history_key", "board", "dt", "sec_id")),
            _staged_checks("listing", "listing", "listing_key", _filled("listing_key", "board"), "extracted_at"),
            _staged_checks(
                "splits",
                "staged_splits",
                "split_key",
                _filled("split_key", "engine", "trade_date") | {"ratio_positive": "split_before <= 0 OR split_after <= 0"},
            ),
            _staged_checks("listing_state", "states", "security_id", _filled("security_id", "listing_till_date"), "extracted_at"),
            _staged_checks("snapshot", "snapshot", "version_id", _filled("version_id", "security_id")),
        ]
    )
    + ")",
) + """
SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations,
       CASE WHEN violations = 0 THEN 'pass' ELSE 'error' END AS status
FROM counts
"""

ADJUSTED_PRICE_HISTORY_SQL = _with(
    *FACT_CTES,
    """chosen AS (
  SELECT sec_id, (SELECT max(trade_date) FROM fact) AS as_of FROM fact WHERE sec_id IS NOT NULL GROUP BY sec_id
  ORDER BY count(DISTINCT split_cum_factor) > 1 DESC, count(*) DESC, sec_id LIMIT 1)""",
    """unit AS (
  SELECT coalesce(round(product(v."after") / product(v."before"), 6), 1.0) AS k
  FROM valid_splits v, chosen c WHERE v.secid = c.sec_id AND v.tradedate <= c.as_of)""",
) + """
SELECT f.sec_id, trade_date, currency, close_price, close_price * split_cum_factor / nullif(k, 0) AS adjusted_close
FROM fact f JOIN chosen c ON f.sec_id = c.sec_id, unit
QUALIFY row_number() OVER (PARTITION BY trade_date ORDER BY extracted_at DESC, board DESC,
        close_price DESC NULLS LAST, currency DESC NULLS LAST) = 1
"""

SPLIT_PRICE_EVIDENCE_SQL = _with(
    *FACT_CTES,
    """split_days AS (
  SELECT secid, tradedate, product("after") / product("before") AS split_ratio FROM valid_splits GROUP BY ALL)""",
    """around AS (
  SELECT s.*,
    (SELECT {'d': trade_date, 'p': close_price} FROM fact f
     WHERE f.sec_id = s.secid AND close_price IS NOT NULL AND trade_date < s.tradedate
     ORDER BY trade_date DESC, extracted_at DESC, board DESC, close_price DESC LIMIT 1) AS b,
    (SELECT {'d': trade_date, 'p': close_price} FROM fact f
     WHERE f.sec_id = s.secid AND close_price IS NOT NULL AND trade_date >= s.tradedate
     ORDER BY trade_date, extracted_at DESC, board DESC, close_price DESC LIMIT 1) AS a
  FROM split_days s)""",
) + """
SELECT secid AS sec_id, tradedate AS split_date, split_ratio, b.d AS date_before, b.p AS close_before,
       a.d AS date_after, a.p AS close_after, b.p / nullif(a.p, 0) AS price_ratio,
       b.p / nullif(a.p, 0) / split_ratio AS deviation
FROM around
"""

PUBLISH_SITE_QUOTES_SQL = _with(
    *FACT_CTES,
    *DIM_CTES,
    """last_rows AS (
  SELECT * FROM fact WHERE sec_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY exchange, sec_id ORDER BY trade_date DESC, extracted_at DESC, board DESC,
          close_price DESC NULLS LAST, currency DESC NULLS LAST) = 1)""",
) + f"""
SELECT d.exchange, d.sec_id, d.short_name, d.full_name, d.price_decimals, f.trade_date AS price_date,
       f.close_price, f.currency, f.split_cum_factor, (SELECT max(updated_at) FROM fact) AS data_updated_at
FROM dim d LEFT JOIN last_rows f ON f.exchange = d.exchange AND f.sec_id = d.sec_id
WHERE d.valid_to = {OPEN_TS} AND d.listing_till_date = {OPEN_DATE}
"""


def plain_sql() -> dict[str, str]:
    """Query name -> SQL text for every query whose result SQL can state."""
    return {
        "stage_history": STAGE_HISTORY_SQL,
        "stage_listing": STAGE_LISTING_SQL,
        "stage_splits": STAGE_SPLITS_SQL,
        "conform_prices": CONFORM_PRICES_SQL,
        "split_factor_intervals": SPLIT_FACTOR_INTERVALS_SQL,
        "attach_split_factor": ATTACH_SPLIT_FACTOR_SQL,
        "build_price_fact": BUILD_PRICE_FACT_SQL,
        "enforce_fact_contract": ENFORCE_FACT_CONTRACT_SQL,
        "window_start": WINDOW_START_SQL,
        "listing_state": LISTING_STATE_SQL,
        "build_security_snapshot": BUILD_SECURITY_SNAPSHOT_SQL,
        "build_dim_security": BUILD_DIM_SECURITY_SQL,
        "current_securities": CURRENT_SECURITIES_SQL,
        "securities_as_of": SECURITIES_AS_OF_SQL,
        "scd2_snapshot_step": SCD2_SNAPSHOT_STEP_SQL,
        "scd2_add_tracked_column": SCD2_ADD_TRACKED_COLUMN_SQL,
        "dimension_rerun_parity": DIMENSION_RERUN_PARITY_SQL,
        "version_at": VERSION_AT_SQL,
        "join_listing_interval": JOIN_LISTING_INTERVAL_SQL,
        "join_current_security": JOIN_CURRENT_SECURITY_SQL,
        "price_as_of": PRICE_AS_OF_SQL,
        "lot_quantity": LOT_QUANTITY_SQL,
        "portfolio_value": PORTFOLIO_VALUE_SQL,
        "portfolio_holdings_on": PORTFOLIO_HOLDINGS_ON_SQL,
        "adjusted_prices": ADJUSTED_PRICES_SQL,
        "display_prices": DISPLAY_PRICES_SQL,
        "adjusted_price_history": ADJUSTED_PRICE_HISTORY_SQL,
        "split_price_evidence": SPLIT_PRICE_EVIDENCE_SQL,
        "publish_site_quotes": PUBLISH_SITE_QUOTES_SQL,
        "staging_quality_gate": STAGING_QUALITY_GATE_SQL,
        "check_unique": CHECK_UNIQUE_SQL,
        "check_not_null": CHECK_NOT_NULL_SQL,
        "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
        "check_relationships": CHECK_RELATIONSHIPS_SQL,
        "check_split_ratio_positive": CHECK_SPLIT_RATIO_POSITIVE_SQL,
        "check_factor_positive": CHECK_FACTOR_POSITIVE_SQL,
        "check_null_price_has_no_trades": CHECK_NULL_PRICE_HAS_NO_TRADES_SQL,
        "check_path_matches_file": CHECK_PATH_MATCHES_FILE_SQL,
        "second_board_days": SECOND_BOARD_DAYS_SQL,
        "check_one_open_version": CHECK_ONE_OPEN_VERSION_SQL,
        "check_versions_do_not_overlap": CHECK_VERSIONS_DO_NOT_OVERLAP_SQL,
        "check_interval_ordered": CHECK_INTERVAL_ORDERED_SQL,
        "check_fact_coverage": CHECK_FACT_COVERAGE_SQL,
        "version_gaps": VERSION_GAPS_SQL,
        "version_changes": VERSION_CHANGES_SQL,
        "listing_churn": LISTING_CHURN_SQL,
        "null_price_runs": NULL_PRICE_RUNS_SQL,
        "fact_quality_gate": FACT_QUALITY_GATE_SQL,
        "dimension_quality_gate": DIMENSION_QUALITY_GATE_SQL,
        "grain_proof": GRAIN_PROOF_SQL,
        "reconcile_counts": RECONCILE_COUNTS_SQL,
        "open_version_summary": OPEN_VERSION_SUMMARY_SQL,
        "listed_vs_traded": LISTED_VS_TRADED_SQL,
        "freshness": FRESHNESS_SQL,
        "late_history_files": LATE_HISTORY_FILES_SQL,
        "decode_history_block": DECODE_HISTORY_BLOCK_SQL,
        "load_history_pages": LOAD_HISTORY_PAGES_SQL,
        "load_listing_pages": LOAD_LISTING_PAGES_SQL,
        "source_check_report": SOURCE_CHECK_REPORT_SQL,
    }
