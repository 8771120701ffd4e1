"""Data-quality checks and acceptance summaries.

Every check is a function that returns its violating rows, so an empty result
means the check passed. Row checks on one table are single filters or
aggregates with map-side combining; small lookup data (splits, open versions) is
joined by bounded broadcast. The gates count violations per check and decide
pass, warn or error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.columns import exact_sum_double, open_date, open_ts, utc_date
from quotemart.functions.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from quotemart.operators.split_factor import attach_factor, split_factor_intervals
from quotemart.operators.staging import history_key, reload_window
from quotemart.schemas import TRACKED_COLUMNS

FACTOR_TOLERANCE = 1e-6


# ---------------------------------------------------------------- generic checks


def duplicate_keys(df: DataFrame, key: Column | str, key_name: str) -> DataFrame:
    """Non-null key values held by more than one row: key_name, key_value, occurrences."""
    k = F.col(key) if isinstance(key, str) else key
    return (
        df.select(k.alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(key_name).alias("key_name"), "key_value", "occurrences")
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null rows per column, in one pass: column_name, null_rows (all columns, zeros included)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns with at least one null: column_name, null_rows."""
    return null_counts(df, columns).where(F.col("null_rows") > 0)


def check_accepted_values(df: DataFrame, accepted: dict[str, list[str]]) -> DataFrame:
    """Non-null values outside their accepted list: column_name, value, rows.

    One scan: each row emits only its rejected values, so the shuffle carries
    the violations, not the table.
    """
    rejected = F.array(
        *[
            F.when(
                F.col(c).isNotNull() & ~F.col(c).isin(*values),
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
            )
            for c, values in accepted.items()
        ]
    )
    return (
        df.select(F.explode(F.filter(rejected, lambda r: r.isNotNull())).alias("r"))
        .groupBy("r.column_name", "r.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationships(fact: DataFrame, dim: DataFrame, broadcast_max_rows=BROADCAST_MAX_ROWS) -> DataFrame:
    """Fact tickers with no dimension version at all (any exchange): sec_id, fact_rows."""
    known = bounded_broadcast(dim.select("sec_id").where(F.col("sec_id").isNotNull()).distinct(), broadcast_max_rows)
    return (
        fact.where(F.col("sec_id").isNotNull())
        .groupBy("sec_id")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
        .join(known, "sec_id", "left_anti")
    )


# ---------------------------------------------------------------- price fact checks


def check_split_ratio_positive(raw_splits: DataFrame) -> DataFrame:
    """Splits with a side at or below zero; a null side is a not-null matter."""
    return raw_splits.where((F.col("before") <= 0) | (F.col("after") <= 0)).select(
        F.col("tradedate").alias("trade_date"),
        F.col("secid").alias("sec_id"),
        F.col("before").alias("split_before"),
        F.col("after").alias("split_after"),
    )


def check_factor_positive(fact: DataFrame, window_start=None) -> DataFrame:
    """Fact rows in the window whose factor is null or not positive."""
    return (
        reload_window(fact, "trade_date", window_start)
        .where(F.col("split_cum_factor").isNull() | (F.col("split_cum_factor") <= 0))
        .select("price_key", "board", "trade_date", "split_cum_factor")
    )


def check_null_price_has_no_trades(fact: DataFrame, staged_history: DataFrame, window_start=None) -> DataFrame:
    """A null official close on a day the security traded (severity warn).

    The bound is applied to both sides so that both scans prune to the window.
    """
    nulls = reload_window(fact, "trade_date", window_start).where(F.col("close_price").isNull())
    traded = reload_window(staged_history, "dt", window_start).where(F.col("volume") > 0)
    joined = nulls.alias("f").join(
        traded.alias("h"),
        (F.col("f.sec_id") == F.col("h.sec_id"))
        & (F.col("f.board") == F.col("h.board"))
        & (F.col("f.trade_date") == F.col("h.dt")),
    )
    return joined.select(
        F.col("f.exchange").alias("exchange"),
        F.col("f.sec_id").alias("sec_id"),
        F.col("f.trade_date").alias("trade_date"),
        F.col("h.volume").alias("volume"),
        F.col("h.num_trades").alias("num_trades"),
    ).orderBy("trade_date", "sec_id")


def check_factor_matches_source(
    fact: DataFrame,
    raw_splits: DataFrame,
    exchange: str,
    window_start=None,
    broadcast_max_rows=BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Stored factors that differ from factors recomputed from all splits.

    Tickers named by any split are checked on every date (a late split changes
    old factors); the others must have factor 1, in the window only. A semi join
    keeps the recomputation to the split tickers.
    """
    mine = fact.where(F.col("exchange") == F.lit(exchange))
    named = bounded_broadcast(
        raw_splits.select(F.col("secid").alias("sec_id")).where(F.col("sec_id").isNotNull()).distinct(),
        broadcast_max_rows,
    )
    with_splits = attach_factor(
        mine.join(named, "sec_id", "left_semi").withColumnRenamed("split_cum_factor", "stored_factor"),
        split_factor_intervals(raw_splits),
        out_col="expected_factor",
        broadcast_max_rows=broadcast_max_rows,
    )
    without = (
        reload_window(mine, "trade_date", window_start)
        .join(named, "sec_id", "left_anti")
        .withColumnRenamed("split_cum_factor", "stored_factor")
        .withColumn("expected_factor", F.lit(1.0))
    )
    cols = ["exchange", "sec_id", "trade_date", "stored_factor", "expected_factor"]
    both = with_splits.select(*cols).unionByName(without.select(*cols))
    return (
        both.where(F.abs(F.col("stored_factor") - F.col("expected_factor")) > FACTOR_TOLERANCE)
        .distinct()
        .orderBy("sec_id", "trade_date")
    )


def check_path_matches_file(raw_history: DataFrame) -> DataFrame:
    """History rows whose board or day inside the file differs from the path (null-safe, exact)."""
    return raw_history.where(
        ~F.col("BOARDID").eqNullSafe(F.col("board")) | ~F.col("TRADEDATE").eqNullSafe(F.col("dt"))
    ).select(
        history_key().alias("history_key"),
        "board",
        F.col("BOARDID").alias("board_id"),
        "dt",
        F.col("TRADEDATE").alias("trade_date"),
    )


def second_board_days(raw_history: DataFrame) -> DataFrame:
    """Tickers landed on more than one board for the same day: the rows that break the fact's grain.

    One row per ticker and day with its sorted boards and raw rows. The
    aggregate is keyed by ticker and day, so it combines map-side.
    """
    return (
        raw_history.where(F.col("SECID").isNotNull())
        .groupBy(F.col("SECID").alias("sec_id"), F.col("dt").alias("trade_date"))
        .agg(F.array_sort(F.collect_set("board")).alias("boards"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("boards") > 1)
    )


# ---------------------------------------------------------------- dimension checks


def _is_open() -> Column:
    return F.col("valid_to") == open_ts()


def check_one_open_version(dim: DataFrame) -> DataFrame:
    """Securities with no open version or several."""
    return (
        dim.groupBy("exchange", "sec_id")
        .agg(F.count_if(_is_open()).alias("open_versions"))
        .where(F.col("open_versions") != 1)
    )


def _next_version() -> Window:
    return Window.partitionBy("exchange", "sec_id").orderBy("valid_from")


def check_versions_do_not_overlap(dim: DataFrame) -> DataFrame:
    """Versions that end after the next version of the security starts."""
    return (
        dim.select("security_key", "valid_to", F.lead("valid_from").over(_next_version()).alias("next_valid_from"))
        .where(F.col("valid_to") > F.col("next_valid_from"))
    )


def check_interval_ordered(dim: DataFrame) -> DataFrame:
    """Versions whose listing starts after it ends."""
    return dim.where(F.col("listing_from_date") > F.col("listing_till_date")).select(
        "security_key", "listing_from_date", "listing_till_date"
    )


def check_fact_coverage(fact: DataFrame, dim: DataFrame, broadcast_max_rows=BROADCAST_MAX_ROWS) -> DataFrame:
    """Fact securities with no open version on exchange and ticker."""
    open_keys = bounded_broadcast(dim.where(_is_open()).select("exchange", "sec_id").distinct(), broadcast_max_rows)
    return (
        fact.where(F.col("exchange").isNotNull() & F.col("sec_id").isNotNull())
        .select("exchange", "sec_id")
        .distinct()
        .join(open_keys, ["exchange", "sec_id"], "left_anti")
    )


def version_gaps(dim: DataFrame) -> DataFrame:
    """Periods a security was missing from the listing: a closed version, then a later start."""
    return (
        dim.select(
            "exchange",
            "sec_id",
            F.col("valid_to").alias("gap_from"),
            F.lead("valid_from").over(_next_version()).alias("gap_to"),
        )
        .where(F.col("gap_to") > F.col("gap_from"))
    )


def version_changes(dim: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """For every version after the first: which tracked columns differ from the one before."""
    tracked = list(TRACKED_COLUMNS if tracked is None else tracked)
    w = _next_version()
    changed = F.array(
        *[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in tracked]
    )
    return (
        dim.select(
            "security_key",
            F.lag("valid_from").over(w).alias("_prev"),
            F.filter(changed, lambda x: x.isNotNull()).alias("changed"),
        )
        .where(F.col("_prev").isNotNull())
        .drop("_prev")
    )


def listing_churn(dim: DataFrame) -> DataFrame:
    """Per load time: securities that appeared, changed, came back or vanished.

    A version with no previous one is new; one that starts where the previous
    ended is a change; one that starts after a gap is a return. A closed version
    not followed by a touching one marks a vanish at its end. The windows are per
    security, bounded by its number of versions.
    """
    w = _next_version()
    prev_to = F.lag("valid_to").over(w)
    next_from = F.lead("valid_from").over(w)
    kinds = dim.select(
        F.col("valid_from").alias("_start"),
        F.when(prev_to.isNull(), "new").when(prev_to == F.col("valid_from"), "changed").otherwise("returned").alias("_kind"),
        F.when((F.col("valid_to") != open_ts()) & (next_from.isNull() | (next_from > F.col("valid_to"))), F.col("valid_to")).alias(
            "_vanished_at"
        ),
    )
    events = kinds.select(
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.col("_start").alias("load_ts"), F.col("_kind").alias("kind")),
                    F.when(
                        F.col("_vanished_at").isNotNull(),
                        F.struct(F.col("_vanished_at").alias("load_ts"), F.lit("vanished").alias("kind")),
                    ),
                ),
                lambda e: e.isNotNull(),
            )
        ).alias("e")
    )
    return events.groupBy(F.col("e.load_ts").alias("load_ts")).agg(
        *[F.count_if(F.col("e.kind") == k).alias(k) for k in ("new", "changed", "returned", "vanished")]
    )


# ---------------------------------------------------------------- summaries


def grain_proof(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows, distinct non-null keys, null keys."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col(key)).alias("distinct_keys"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        )
        for name, (df, key) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_grain_proof(df: DataFrame, key: str = "price_key", rsd: float = 0.01) -> DataFrame:
    """Row count against an approximate distinct key count (HyperLogLog++).

    ``rsd=0.01`` keeps the relative error within 2% in about 95% of runs; it
    needs no shuffle of the keys, only one small sketch per task.
    """
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, rsd).alias("approx_distinct_keys"),
    ).select(
        "rows",
        "approx_distinct_keys",
        (F.lit(1.0) - F.try_divide(F.col("approx_distinct_keys"), F.col("rows"))).alias("duplicate_share"),
    )


def build_parity(left: DataFrame, right: DataFrame) -> DataFrame:
    """Row counts and exact measure sums of two builds of the fact, side by side.

    One aggregate over both builds tagged by side; sums are exact decimals.
    """
    tagged = left.select(F.lit("l").alias("_side"), "close_price", "split_cum_factor").unionByName(
        right.select(F.lit("r").alias("_side"), "close_price", "split_cum_factor")
    )

    def on(side: str, col: str) -> Column:
        return F.when(F.col("_side") == side, F.col(col))

    sums = tagged.agg(
        F.count_if(F.col("_side") == "l").alias("left_rows"),
        F.count_if(F.col("_side") == "r").alias("right_rows"),
        exact_sum_double(on("l", "close_price")).alias("left_close_sum"),
        exact_sum_double(on("r", "close_price")).alias("right_close_sum"),
        exact_sum_double(on("l", "split_cum_factor")).alias("left_factor_sum"),
        exact_sum_double(on("r", "split_cum_factor")).alias("right_factor_sum"),
    )
    eq = (
        (F.col("left_rows") == F.col("right_rows"))
        & F.col("left_close_sum").eqNullSafe(F.col("right_close_sum"))
        & F.col("left_factor_sum").eqNullSafe(F.col("right_factor_sum"))
    )
    return sums.select(
        "left_rows",
        "right_rows",
        "left_close_sum",
        "right_close_sum",
        "left_factor_sum",
        "right_factor_sum",
        eq.alias("equal"),
    )


def reconcile_counts(fact: DataFrame, staged_history: DataFrame) -> DataFrame:
    """Fact and staged history must agree on rows and null official prices (one aggregate over both)."""
    tagged = fact.select(F.lit("f").alias("_side"), F.col("close_price").isNull().alias("_null")).unionByName(
        staged_history.select(F.lit("h").alias("_side"), F.col("legal_close_price").isNull().alias("_null"))
    )
    counts = tagged.agg(
        F.count_if(F.col("_side") == "f").alias("fact_rows"),
        F.count_if(F.col("_side") == "h").alias("history_rows"),
        F.count_if((F.col("_side") == "f") & F.col("_null")).alias("fact_null_prices"),
        F.count_if((F.col("_side") == "h") & F.col("_null")).alias("history_null_prices"),
    )
    return counts.select(
        "fact_rows",
        "history_rows",
        "fact_null_prices",
        "history_null_prices",
        (
            (F.col("fact_rows") == F.col("history_rows"))
            & (F.col("fact_null_prices") == F.col("history_null_prices"))
        ).alias("matches"),
    )


def snapshot_parity(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions and open versions of two snapshots, and version ids present in only one.

    Both snapshots are tagged and unioned; one shuffle on the version id counts
    each id on either side, and a final aggregate sums the counts.
    """
    tagged = before.select(F.lit("b").alias("_side"), "version_id", _is_open().alias("_open")).unionByName(
        after.select(F.lit("a").alias("_side"), "version_id", _is_open().alias("_open"))
    )
    per_id = tagged.groupBy("version_id").agg(
        F.count_if(F.col("_side") == "b").alias("nb"),
        F.count_if(F.col("_side") == "a").alias("na"),
        F.count_if((F.col("_side") == "b") & F.col("_open")).alias("ob"),
        F.count_if((F.col("_side") == "a") & F.col("_open")).alias("oa"),
    )
    totals = per_id.agg(
        F.coalesce(F.sum("nb"), F.lit(0)).cast("long").alias("versions_before"),
        F.coalesce(F.sum("na"), F.lit(0)).cast("long").alias("versions_after"),
        F.coalesce(F.sum("ob"), F.lit(0)).cast("long").alias("open_before"),
        F.coalesce(F.sum("oa"), F.lit(0)).cast("long").alias("open_after"),
        F.count_if((F.col("nb") > 0) != (F.col("na") > 0)).alias("changed_keys"),
    )
    same = (
        (F.col("versions_before") == F.col("versions_after"))
        & (F.col("open_before") == F.col("open_after"))
        & (F.col("changed_keys") == 0)
    )
    return totals.select(
        "versions_before", "versions_after", "open_before", "open_after", "changed_keys", same.alias("same")
    )


def open_version_summary(dim: DataFrame) -> DataFrame:
    """Securities, versions, open versions and listed open versions."""
    return dim.agg(
        F.count_distinct("exchange", "sec_id").alias("securities"),
        F.count(F.lit(1)).alias("versions"),
        F.count_if(_is_open()).alias("open_versions"),
        F.count_if(_is_open() & (F.col("listing_till_date") == open_date())).alias("listed"),
    )


def listed_vs_traded(dim: DataFrame, staged_history: DataFrame) -> DataFrame:
    """Listed open versions against history rows on the last trade day.

    The last day is a one-row aggregate joined back by broadcast on ``dt`` (an
    equi-join, which prunes the history scan to that day's partitions); the two
    counts come from one aggregate over the tagged rows.
    """
    last = staged_history.agg(F.max("dt").alias("last_day"))
    traded = staged_history.join(F.broadcast(last), F.col("dt") == F.col("last_day")).select(
        F.lit("t").alias("_side"), "last_day"
    )
    listed = dim.where(_is_open() & (F.col("listing_till_date") == open_date())).select(
        F.lit("l").alias("_side"), F.lit(None).cast("date").alias("last_day")
    )
    counts = traded.unionByName(listed).agg(
        F.max("last_day").alias("last_day"),
        F.count_if(F.col("_side") == "l").alias("listed"),
        F.count_if(F.col("_side") == "t").alias("traded_rows"),
    )
    return counts.select("last_day", "listed", "traded_rows", (F.col("listed") == F.col("traded_rows")).alias("agree"))


def freshness(raw_history: DataFrame, raw_listing: DataFrame, raw_splits: DataFrame) -> DataFrame:
    """Latest load time and latest business date of each raw table."""
    parts = [
        ("trade_history", raw_history, "dt"),
        ("listing_loads", raw_listing, "history_till"),
        ("splits", raw_splits, "tradedate"),
    ]
    out = None
    for name, df, day in parts:
        one = df.agg(
            F.lit(name).alias("table_name"),
            F.max("_extracted_at").alias("latest_load"),
            F.max(day).alias("latest_day"),
        )
        out = one if out is None else out.unionByName(one)
    return out


def late_history_files(raw_history: DataFrame, window_days: int = 7) -> DataFrame:
    """History files landed more than ``window_days`` after their day (UTC calendar days)."""
    spark = raw_history.sparkSession
    return (
        raw_history.groupBy("market", "board", "dt", F.col("_extracted_at").alias("extracted_at"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "market",
            "board",
            "dt",
            "extracted_at",
            F.datediff(utc_date("extracted_at", spark), F.col("dt")).cast("int").alias("days_late"),
            "rows",
        )
        .where(F.col("days_late") > window_days)
    )


def null_price_runs(fact: DataFrame) -> DataFrame:
    """Stretches of consecutive fact days of a ticker and board with no official close.

    Days are de-duplicated first (latest ``extracted_at`` wins), then a
    gaps-and-islands pass numbers the null runs inside one window per ticker and
    board, whose size is bounded by the number of trade days.
    """
    keys = ["exchange", "sec_id", "board"]
    per_day = fact.groupBy(*keys, "trade_date").agg(
        F.max(F.struct("extracted_at", "close_price")).alias("_best")
    )
    w = Window.partitionBy(*keys).orderBy("trade_date")
    numbered = per_day.select(
        *keys,
        "trade_date",
        F.col("_best.close_price").isNull().alias("_null"),
        F.row_number().over(w).alias("_rn"),
    )
    w_null = Window.partitionBy(*keys, "_null").orderBy("trade_date")
    islands = numbered.where("_null").withColumn("_grp", F.col("_rn") - F.row_number().over(w_null))
    return islands.groupBy(*keys, "_grp").agg(
        F.min("trade_date").alias("run_from"),
        F.max("trade_date").alias("run_to"),
        F.count(F.lit(1)).alias("days"),
    ).drop("_grp")


# ---------------------------------------------------------------- gates

FACT_REQUIRED = ["price_key", "exchange", "sec_id", "trade_date", "currency", "extracted_at", "updated_at"]
DIM_REQUIRED = [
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


def _count_rows(name: str, df: DataFrame, severity: str = "error") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), "violations"
    )


def _row_checks(df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
    """Violations of many per-row conditions in one scan, one output row per check."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    pairs = ", ".join(f"'{name}', c{i}" for i, (name, _) in enumerate(checks))
    return agg.selectExpr(f"stack({len(checks)}, {pairs}) as (check_name, violations)").select(
        "check_name", F.lit("error").alias("severity"), "violations"
    )


def _duplicate_rows(name: str, df: DataFrame, key: str) -> DataFrame:
    dups = duplicate_keys(df, key, key)
    return dups.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), F.lit("error").alias("severity"), "violations"
    )


def _with_status(report: DataFrame) -> DataFrame:
    return report.select(
        "check_name",
        "severity",
        F.col("violations").cast("long").alias("violations"),
        F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"),
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_quality_gate(
    fact: DataFrame,
    dim: DataFrame,
    raw_splits: DataFrame,
    staged_history: DataFrame,
    exchange: str,
    accepted_currencies: list[str] | None = None,
    window_start=None,
) -> DataFrame:
    """Violations, severity and status of every check of the price fact."""
    currencies = ["RUB"] if accepted_currencies is None else accepted_currencies
    win = reload_window(fact, "trade_date", window_start)
    row_checks = [(f"not_null_{c}", F.col(c).isNull()) for c in FACT_REQUIRED] + [
        ("accepted_exchange", F.col("exchange").isNotNull() & ~F.col("exchange").isin(exchange)),
        ("accepted_currency", F.col("currency").isNotNull() & ~F.col("currency").isin(*currencies)),
    ]
    relationships = check_relationships(fact, dim).agg(
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("violations")
    ).select(F.lit("relationships_sec_id").alias("check_name"), F.lit("error").alias("severity"), "violations")
    parts = [
        _duplicate_rows("unique_price_key", win, "price_key"),
        _row_checks(win, row_checks),
        relationships,
        _count_rows("split_ratio_positive", check_split_ratio_positive(raw_splits)),
        _count_rows("factor_positive", check_factor_positive(fact, window_start)),
        _count_rows(
            "null_price_has_no_trades",
            check_null_price_has_no_trades(fact, staged_history, window_start),
            severity="warn",
        ),
        _count_rows("factor_matches_source", check_factor_matches_source(fact, raw_splits, exchange, window_start)),
    ]
    return _with_status(_union(parts))


def dimension_quality_gate(
    dim: DataFrame,
    fact: DataFrame,
    exchange: str,
    accepted_boards: list[str],
) -> DataFrame:
    """Violations and status of every check of the security dimension (all errors)."""
    row_checks = [(f"not_null_{c}", F.col(c).isNull()) for c in DIM_REQUIRED] + [
        ("accepted_exchange", F.col("exchange").isNotNull() & ~F.col("exchange").isin(exchange)),
        ("accepted_board", F.col("board").isNotNull() & ~F.col("board").isin(*accepted_boards)),
    ]
    parts = [
        _duplicate_rows("unique_security_key", dim, "security_key"),
        _row_checks(dim, row_checks),
        _count_rows("one_open_version", check_one_open_version(dim)),
        _count_rows("versions_do_not_overlap", check_versions_do_not_overlap(dim)),
        _count_rows("interval_ordered", check_interval_ordered(dim)),
        _count_rows("fact_coverage", check_fact_coverage(fact, dim)),
    ]
    return _with_status(_union(parts))


class QualityGateFailed(RuntimeError):
    """At least one check with severity error found violations."""


def raise_on_error(report: DataFrame) -> list:
    """Collect a gate's report (one row per check) and raise when a check errored."""
    rows = report.collect()
    failed = [r for r in rows if r["status"] == "error"]
    if failed:
        names = ", ".join(f"{r['check_name']}={r['violations']}" for r in failed)
        raise QualityGateFailed(f"quality gate failed: {names}")
    return rows

