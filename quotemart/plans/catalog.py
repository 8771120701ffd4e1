"""Named reports and jobs over a warehouse root, each a function of ``(spark, root)``.

``root`` is the folder that holds the raw tables (``trade_history``,
``listing_loads``, ``splits``, ``api_pages``, ``lots``, ``quote_requests``).
Every function reads what it needs from there, builds the marts it depends on
as lazy plans, and returns a DataFrame; nothing is collected to the driver
except single scalars such as a window bound.
The build reports and the snapshot step also store their result, in a new folder under the session's work folder.

The run parameters below are the defaults of a nightly run; the operator
modules take all of them as arguments.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators import asof, portfolio, price_series, quality, scd2, split_factor, staging, staging_checks
from quotemart.operators.contracts import enforce_contract
from quotemart.operators.fact import build_fact_rows
from quotemart.operators.merge import window_start_frame
from quotemart.plans import dimension_jobs, fact_jobs, load_jobs, site_export
from quotemart.schemas import DIM_SECURITY, FACT_PRICE_DAILY, RAW_HISTORY, RAW_LISTING, SNAPSHOT
from quotemart.session import cut_lineage, work_dir
from quotemart.sources import pages as page_src
from quotemart.sources import raw, tables

UTC = _dt.timezone.utc

# Exchange code the landed tables belong to.
EXCHANGE = "EXM"
# Time stamped on rebuilt marts (updated_at) by a default run.
RUN_TS = _dt.datetime(2026, 10, 1, 6, 0, 0, tzinfo=UTC)
# Day of the default holdings report.
HOLDINGS_DAY = _dt.date(2026, 6, 30)
# Moment of the default point-in-time view of the dimension.
DIMENSION_AS_OF = _dt.datetime(2026, 6, 30, 12, 0, 0, tzinfo=UTC)
# Accepted currencies of the fact.
ACCEPTED_CURRENCIES = ["RUB"]
# The landed markets have few rows a day: by month, a build writes dozens of files instead of thousands.
STORED_LAYOUT = fact_jobs.FactLayout("month")


# ---------------------------------------------------------------- shared building blocks


def price_fact(spark: SparkSession, root: str) -> DataFrame:
    """The full price fact as a lazy plan, checked against its contract."""
    fact = build_fact_rows(raw.read_history(spark, root), raw.read_splits(spark, root), EXCHANGE, RUN_TS)
    return enforce_contract(fact, FACT_PRICE_DAILY)


def security_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 snapshot replayed from every listing load."""
    return scd2.replay_snapshot(scd2.listing_states(raw.read_listing(spark, root), EXCHANGE))


def security_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The security dimension as a lazy plan (every version, with its key and the run time)."""
    return scd2.dim_security(security_snapshot(spark, root), RUN_TS)


def staged_history(spark: SparkSession, root: str) -> DataFrame:
    """Staged trade history as a lazy plan."""
    return staging.stage_history(raw.read_history(spark, root))


def materialized_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact built once and written to the checkpoint folder, for reports that read it several times."""
    return cut_lineage(price_fact(spark, root))


def materialized_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The dimension built once and written to the checkpoint folder."""
    return cut_lineage(security_dimension(spark, root))


# ---------------------------------------------------------------- staging


def stage_history(spark: SparkSession, root: str) -> DataFrame:
    """Staged trade history, one row per raw row."""
    return staged_history(spark, root)


def stage_listing(spark: SparkSession, root: str) -> DataFrame:
    """Staged listing loads, one row per raw row."""
    return staging.stage_listing(raw.read_listing(spark, root))


def stage_splits(spark: SparkSession, root: str) -> DataFrame:
    """Staged splits, one row per raw row."""
    return staging.stage_splits(raw.read_splits(spark, root))


def conform_prices(spark: SparkSession, root: str) -> DataFrame:
    """History in the fact's terms: exchange, path day, official close, mapped currency."""
    return staging.conform_prices(raw.read_history(spark, root), EXCHANGE)


# ---------------------------------------------------------------- split factors and the fact


def split_factor_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, the intervals over which each cumulative split factor holds."""
    return split_factor.split_factor_intervals(raw.read_splits(spark, root))


def attach_split_factor(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative split factor of every ticker and day of the history."""
    return split_factor.attach_split_factor(raw.read_history(spark, root), raw.read_splits(spark, root))


def build_price_fact(spark: SparkSession, root: str) -> DataFrame:
    """Full build of the daily price fact: stored, then checked; returns the stored rows.

    The run's own folder holds the table (``fact``) and the report of its quality
    gate (``quality``). Failed checks stand in the report; the rows stay readable.
    """
    run = work_dir(spark, "price-fact")
    history, splits = raw.read_history(spark, root), raw.read_splits(spark, root)
    fact_jobs.full_build(spark, history, splits, f"{run}/fact", EXCHANGE, RUN_TS, layout=STORED_LAYOUT)
    fact = fact_jobs.read_fact(spark, f"{run}/fact", STORED_LAYOUT)
    report = quality.fact_quality_gate(
        fact, materialized_dimension(spark, root), splits, staging.stage_history(history), EXCHANGE, ACCEPTED_CURRENCIES
    )
    report.write.parquet(f"{run}/quality")
    return fact


def enforce_fact_contract(spark: SparkSession, root: str) -> DataFrame:
    """The fact passed through its declared contract, in contract order."""
    return enforce_contract(price_fact(spark, root), FACT_PRICE_DAILY)


def window_start(spark: SparkSession, root: str) -> DataFrame:
    """Reload bound of an incremental run over the full fact: its last day minus seven days."""
    return window_start_frame(price_fact(spark, root))


# ---------------------------------------------------------------- dimension


def listing_state(spark: SparkSession, root: str) -> DataFrame:
    """State of the latest listing load."""
    return scd2.listing_state(raw.read_listing(spark, root), EXCHANGE)


def build_security_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 snapshot of securities from every listing load, stored as a new state.

    The run's own folder holds the state (``snapshot``) and the listing rows that
    have no SECID and so are in no version (``left_out``).
    """
    run = work_dir(spark, "security-snapshot")
    listing = raw.read_listing(spark, root)
    state = dimension_jobs.replay_loads(spark, listing, f"{run}/snapshot", EXCHANGE)
    listing.where(F.col("SECID").isNull()).write.parquet(f"{run}/left_out")
    return spark.read.schema(SNAPSHOT).parquet(state.path)


def build_dim_security(spark: SparkSession, root: str) -> DataFrame:
    """The security dimension, rebuilt from a stored snapshot and checked; returns the stored rows.

    The run's own folder holds the snapshot's state (``snapshot``), the table
    (``dimension``) and the report of its quality gate (``quality``).
    """
    run = work_dir(spark, "security-dimension")
    dimension_jobs.replay_loads(spark, raw.read_listing(spark, root), f"{run}/snapshot", EXCHANGE)
    boards = listing_boards(spark, root)
    dimension_jobs.rebuild_dimension(spark, f"{run}/snapshot", f"{run}/dimension", RUN_TS, EXCHANGE, boards)
    dimension = spark.read.schema(DIM_SECURITY).parquet(f"{run}/dimension")
    report = quality.dimension_quality_gate(dimension, price_fact(spark, root), EXCHANGE, boards)
    report.write.parquet(f"{run}/quality")
    return dimension


def current_securities(spark: SparkSession, root: str) -> DataFrame:
    """Open versions of the dimension."""
    return scd2.current_securities(security_dimension(spark, root))


def securities_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The dimension as it stood at the default point in time."""
    return scd2.securities_as_of(security_dimension(spark, root), DIMENSION_AS_OF)


def _previous_loads_and_latest(spark: SparkSession, root: str):
    listing = raw.read_listing(spark, root)
    latest_ts = listing.agg(F.max("_extracted_at")).first()[0]
    earlier = listing.where(F.col("_extracted_at") < F.lit(latest_ts))
    return listing, latest_ts, earlier


def scd2_snapshot_step(spark: SparkSession, root: str) -> DataFrame:
    """The latest listing load applied to the stored snapshot of all earlier loads.

    The result is a state of its own beside the earlier one; a refused load adds none.
    """
    listing, latest_ts, earlier = _previous_loads_and_latest(spark, root)
    states = f"{work_dir(spark, 'snapshot-step')}/snapshot"
    before = dimension_jobs.replay_loads(spark, earlier, states, EXCHANGE).path
    state = scd2.listing_state(listing, EXCHANGE, latest_ts)
    try:
        after = scd2.snapshot_step(spark.read.schema(SNAPSHOT).parquet(before), state, latest_ts)
    except scd2.LoadRefused:
        return spark.read.schema(SNAPSHOT).parquet(before)
    path = tables.write_new_state(after, states, latest_ts.astimezone(UTC))
    return spark.read.schema(SNAPSHOT).parquet(path)


def scd2_add_tracked_column(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot with the listing's market added as a new tracked column."""
    listing = raw.read_listing(spark, root)
    latest = listing.agg(F.max("_extracted_at").alias("_load"))
    last = listing.join(F.broadcast(latest), F.col("_extracted_at") == F.col("_load"))
    state = scd2.listing_states(last, EXCHANGE, extra=["market"])
    return scd2.add_tracked_column(security_snapshot(spark, root), state, "market")


def dimension_rerun_parity(spark: SparkSession, root: str) -> DataFrame:
    """Apply the latest load again at a later time: versions and keys must not change."""
    listing = raw.read_listing(spark, root)
    latest_ts = listing.agg(F.max("_extracted_at")).first()[0]
    before = security_snapshot(spark, root)
    state = scd2.listing_state(listing, EXCHANGE, latest_ts)
    try:
        after = scd2.snapshot_step(before, state, latest_ts + _dt.timedelta(days=1))
    except scd2.LoadRefused:
        after = before  # a refused load changes nothing
    return quality.snapshot_parity(before, after)


# ---------------------------------------------------------------- temporal joins and portfolios


def version_at(spark: SparkSession, root: str) -> DataFrame:
    """The dimension version valid at each site request."""
    req = raw.read_quote_requests(spark, root)
    out = asof.version_at(
        req.select("request_id", "requested_at", "exchange", "sec_id"),
        security_dimension(spark, root),
        "requested_at",
        ["security_key", "short_name", "full_name", "board", "price_decimals"],
    )
    return out.select(
        "request_id", "requested_at", "sec_id", "security_key", "short_name", "full_name", "board", "price_decimals"
    )


def join_listing_interval(spark: SparkSession, root: str) -> DataFrame:
    """History rows with the listing's full name inside the listing interval."""
    return asof.join_listing_interval(raw.read_history(spark, root), raw.read_listing(spark, root))


def join_current_security(spark: SparkSession, root: str) -> DataFrame:
    """The fact star-joined to the open version of each security."""
    return asof.join_current_security(price_fact(spark, root), security_dimension(spark, root))


def price_as_of(spark: SparkSession, root: str) -> DataFrame:
    """For each lot, the fact row of its opening day or the last earlier one."""
    return asof.price_as_of(raw.read_lots(spark, root), materialized_fact(spark, root))


def lot_quantity(spark: SparkSession, root: str) -> DataFrame:
    """Split-adjusted quantity of every lot on every trade day from its opening."""
    return portfolio.lot_quantity(raw.read_lots(spark, root), materialized_fact(spark, root))


def portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Daily market value of each portfolio."""
    return portfolio.portfolio_value(raw.read_lots(spark, root), materialized_fact(spark, root))


def portfolio_holdings_on(spark: SparkSession, root: str) -> DataFrame:
    """Holdings of every portfolio on the default report day."""
    return portfolio.portfolio_holdings_on(raw.read_lots(spark, root), materialized_fact(spark, root), HOLDINGS_DAY)


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Official closes in today's share units, computed on read."""
    return portfolio.adjusted_prices(price_fact(spark, root), raw.read_splits(spark, root))


def display_prices(spark: SparkSession, root: str) -> DataFrame:
    """Name and rounded price as the site showed them for each request."""
    return portfolio.display_prices(
        raw.read_quote_requests(spark, root), materialized_dimension(spark, root), materialized_fact(spark, root)
    )


def adjusted_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The price chart of the busiest ticker that was split: its closes in the last day's share units."""
    return price_series.adjusted_price_history(price_fact(spark, root), raw.read_splits(spark, root), EXCHANGE)


def split_price_evidence(spark: SparkSession, root: str) -> DataFrame:
    """Every published split against the official closes around it, to find wrong dates and sizes."""
    return price_series.split_price_evidence(raw.read_splits(spark, root), price_fact(spark, root), EXCHANGE)


def publish_site_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Export names and prices for the site and return tonight's exports joined, held back or not."""
    fact, dim = materialized_fact(spark, root), materialized_dimension(spark, root)
    splits, history = raw.read_splits(spark, root), staged_history(spark, root)
    fact_gate = quality.fact_quality_gate(fact, dim, splits, history, EXCHANGE, ACCEPTED_CURRENCIES)
    dimension_gate = quality.dimension_quality_gate(dim, fact, EXCHANGE, listing_boards(spark, root))
    exports = site_export.publish_site_quotes(fact, dim, fact_gate, dimension_gate, work_dir(spark, "site"), RUN_TS)
    return site_export.site_quotes(*[spark.read.parquet(e.path) for e in exports])


# ---------------------------------------------------------------- checks


def staging_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Keys and required columns of every staged table, checked before the marts are built."""
    listing = raw.read_listing(spark, root)
    return staging_checks.staging_quality_gate(
        {
            "history": staged_history(spark, root),
            "listing": staging.stage_listing(listing),
            "splits": stage_splits(spark, root),
            "listing_state": scd2.listing_states(listing, EXCHANGE),
            "snapshot": security_snapshot(spark, root),
        }
    )


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """History and split keys held by more than one row."""
    hist = quality.duplicate_keys(staging.stage_history(raw.read_history(spark, root)), "history_key", "history_key")
    spl = quality.duplicate_keys(staging.stage_splits(raw.read_splits(spark, root)), "split_key", "split_key")
    return hist.unionByName(spl)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in the fact's required columns."""
    return quality.check_not_null(price_fact(spark, root), quality.FACT_REQUIRED)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Fact exchange and currency values outside their lists."""
    return quality.check_accepted_values(
        price_fact(spark, root), {"exchange": [EXCHANGE], "currency": ACCEPTED_CURRENCIES}
    )


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact tickers with no version at all in the dimension."""
    return quality.check_relationships(price_fact(spark, root), security_dimension(spark, root))


def check_split_ratio_positive(spark: SparkSession, root: str) -> DataFrame:
    """Splits with a side at or below zero."""
    return quality.check_split_ratio_positive(raw.read_splits(spark, root))


def check_factor_positive(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose factor is null or not positive."""
    return quality.check_factor_positive(price_fact(spark, root))


def check_null_price_has_no_trades(spark: SparkSession, root: str) -> DataFrame:
    """Null official closes on days with volume (a warning)."""
    return quality.check_null_price_has_no_trades(price_fact(spark, root), staged_history(spark, root))


def check_path_matches_file(spark: SparkSession, root: str) -> DataFrame:
    """History rows whose board or day differs from their landing path."""
    return quality.check_path_matches_file(raw.read_history(spark, root))


def second_board_days(spark: SparkSession, root: str) -> DataFrame:
    """Tickers and days landed on more than one board, which break the fact's grain."""
    return quality.second_board_days(raw.read_history(spark, root))


def check_one_open_version(spark: SparkSession, root: str) -> DataFrame:
    """Securities with no open version or several: each must have exactly one."""
    return quality.check_one_open_version(security_dimension(spark, root))


def check_versions_do_not_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Versions that end after the next version of the security starts."""
    return quality.check_versions_do_not_overlap(security_dimension(spark, root))


def check_interval_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose listing starts after it ends."""
    return quality.check_interval_ordered(security_dimension(spark, root))


def check_fact_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Fact securities without an open version on exchange and ticker."""
    return quality.check_fact_coverage(price_fact(spark, root), security_dimension(spark, root))


def version_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods a security was missing from the listing, between a closed version and its return."""
    return quality.version_gaps(security_dimension(spark, root))


def version_changes(spark: SparkSession, root: str) -> DataFrame:
    """For each later version, the tracked columns that changed against the one before."""
    return quality.version_changes(security_dimension(spark, root))


def listing_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per listing load: securities new, changed, returned and vanished."""
    return quality.listing_churn(security_dimension(spark, root))


def null_price_runs(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of consecutive trade days without an official close, per ticker and board."""
    return quality.null_price_runs(price_fact(spark, root))


def fact_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every check of the price fact with its status."""
    return quality.fact_quality_gate(
        materialized_fact(spark, root),
        materialized_dimension(spark, root),
        raw.read_splits(spark, root),
        staged_history(spark, root),
        EXCHANGE,
        ACCEPTED_CURRENCIES,
    )


def listing_boards(spark: SparkSession, root: str) -> list[str]:
    """Boards present in the listing loads (one small aggregate)."""
    rows = raw.read_listing(spark, root).select("board").where(F.col("board").isNotNull()).distinct().collect()
    return sorted(r[0] for r in rows)


def dimension_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Every check of the security dimension with its status."""
    return quality.dimension_quality_gate(
        materialized_dimension(spark, root), price_fact(spark, root), EXCHANGE, listing_boards(spark, root)
    )


def grain_proof(spark: SparkSession, root: str) -> DataFrame:
    """Rows against distinct keys for the fact and the dimension: the grain holds when they agree."""
    return quality.grain_proof(
        {
            "fct_price_daily": (price_fact(spark, root), "price_key"),
            "dim_security": (security_dimension(spark, root), "security_key"),
        }
    )


def approx_grain_proof(spark: SparkSession, root: str) -> DataFrame:
    """Nightly grain proof of the fact with an approximate distinct count of keys."""
    return quality.approx_grain_proof(price_fact(spark, root))


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fact against staged history: rows and null official prices must agree."""
    return quality.reconcile_counts(price_fact(spark, root), staged_history(spark, root))


def open_version_summary(spark: SparkSession, root: str) -> DataFrame:
    """Securities, versions, open versions and listed open versions of the dimension."""
    return quality.open_version_summary(security_dimension(spark, root))


def listed_vs_traded(spark: SparkSession, root: str) -> DataFrame:
    """Listed open versions against history rows on the last trade day (tests the listed rule)."""
    return quality.listed_vs_traded(security_dimension(spark, root), staged_history(spark, root))


def freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest load time and latest business date of each raw table."""
    return quality.freshness(raw.read_history(spark, root), raw.read_listing(spark, root), raw.read_splits(spark, root))


def late_history_files(spark: SparkSession, root: str) -> DataFrame:
    """History files landed after the nightly window had passed their day."""
    return quality.late_history_files(raw.read_history(spark, root))


# ---------------------------------------------------------------- pages


def decode_history_block(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every successful history page."""
    return page_src.decode_history_pages(raw.read_pages(spark, root))


def source_check_report(spark: SparkSession, root: str) -> DataFrame:
    """Per requested board and day: missing columns, rows and the load outcome."""
    return page_src.source_check_report(raw.read_pages(spark, root))



def load_history_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land every fetched history page as raw partitions and read the landed rows back."""
    target = f"{work_dir(spark, 'raw-history')}/trade_history"
    report = load_jobs.land_history(spark, raw.read_pages(spark, root), target, RUN_TS)
    if report.written == 0:
        return spark.createDataFrame([], RAW_HISTORY)
    return raw.read_raw(spark, target, RAW_HISTORY)


def load_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land every board's listing from the fetched pages and read it back (fails on a bad answer)."""
    target = f"{work_dir(spark, 'raw-listing')}/listing_loads"
    load_jobs.land_listing(spark, raw.read_pages(spark, root), target, RUN_TS)
    return raw.read_raw(spark, target, RAW_LISTING)


def fetch_exchange_pages(spark: SparkSession, root: str) -> DataFrame:
    """Run the paging and retry fetcher over every recorded request, answering from the recorded pages.

    A request (endpoint, market, board, day) may have been fetched several times,
    also at the same time, and a later run may bring corrected values. Every run is
    fetched again with its own recorded answers, on the executors exactly as against
    the live API; the result holds every attempt of every run.
    """
    answer = F.struct("page_id", "start", "attempt", "fetched_at", "http_status", "body")
    recorded = (
        raw.read_pages(spark, root)
        .groupBy("endpoint", "market", "board", "req_date")
        .agg(F.collect_list(answer).alias("recorded"))
    )

    def transports_for(row):
        return [load_jobs.replay_transport(run) for run in load_jobs.recorded_runs(row["endpoint"], list(row["recorded"]))]

    return load_jobs.fetch_pages(recorded, transports_for, backoff_seconds=0.0)
