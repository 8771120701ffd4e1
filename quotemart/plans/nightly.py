"""The three nightly pipelines, each one call, as a scheduler would run them.

* ``load_day`` lands the fetched history pages of one day and the listing.
* ``nightly_fact`` refreshes the price fact over the window ending at the run
  day (the run day minus six days on), then gates it.
* ``nightly_dimension`` applies the night's listing load to the snapshot,
  rebuilds the dimension and gates it.

* ``price_night`` and ``reference_night`` are whole nights from the fetched pages on:
  they land, check, refresh or apply, and gate. A night whose checks fail leaves the
  marts as they were, and a night that is run again changes only run times.

The fact and the dimension fail independently: each raises its own gate error
after its mart is stored, so nothing downstream exports a failed mart.

Command line::

    python -m quotemart.plans.nightly fact --raw RAW --warehouse WH --date 2026-09-30
    python -m quotemart.plans.nightly dimension --raw RAW --warehouse WH --date 2026-09-30
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.operators import boards, scd2, staging, staging_checks
from quotemart.plans import dimension_jobs, fact_jobs, load_jobs
from quotemart.schemas import DIM_SECURITY, RAW_HISTORY, RAW_LISTING
from quotemart.sources import raw

UTC = _dt.timezone.utc
# The nightly window covers the run day and the six days before it.
NIGHTLY_LOOKBACK_DAYS = 6


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """Where one exchange's marts live."""

    root: str
    exchange: str = "EXM"
    layout: fact_jobs.FactLayout = fact_jobs.DAILY

    @property
    def fact(self) -> str:
        return f"{self.root.rstrip('/')}/fct_price_daily"

    @property
    def dimension(self) -> str:
        return f"{self.root.rstrip('/')}/dim_security"

    @property
    def snapshot(self) -> str:
        return f"{self.root.rstrip('/')}/snapshot"


def nightly_window_start(run_date: _dt.date) -> _dt.date:
    return run_date - _dt.timedelta(days=NIGHTLY_LOOKBACK_DAYS)


def load_day(spark: SparkSession, pages_root: str, raw_root: str, run_date: _dt.date, run_ts: _dt.datetime):
    """Land the history pages of ``run_date``, every board's listing and, when fetched, the splits."""
    pages = raw.read_pages(spark, pages_root)
    history = load_jobs.land_history(spark, pages, raw.table_path(raw_root, "trade_history"), run_ts, run_date, run_date)
    listing = load_jobs.land_listing(
        spark, pages.where(F.col("endpoint") == "listing"), raw.table_path(raw_root, "listing_loads"), run_ts
    )
    split_pages = pages.where(F.col("endpoint") == "splits")
    splits = None
    if split_pages.limit(1).count():
        splits = load_jobs.land_splits(spark, split_pages, raw.table_path(raw_root, "splits"), run_ts)
    return history, listing, splits


def current_dimension(spark: SparkSession, wh: Warehouse):
    from quotemart.sources import tables

    if not tables.is_complete(spark, wh.dimension):
        return None
    return spark.read.schema(DIM_SECURITY).parquet(wh.dimension)


class NightRefused(RuntimeError):
    """The landed rows must not reach a mart, which stays as it was."""


@dataclasses.dataclass
class PriceNight:
    """What a price night did; ``refresh`` is None when there was nothing to refresh from."""

    landed: load_jobs.LoadReport
    second_board_rows: int = 0
    refresh: fact_jobs.FactRun | None = None


def price_night(
    spark: SparkSession,
    pages: DataFrame,
    raw_history: str,
    raw_splits: DataFrame,
    raw_listing: DataFrame,
    wh: Warehouse,
    run_ts: _dt.datetime,
    date_from: _dt.date | None = None,
    date_till: _dt.date | None = None,
    dim: DataFrame | None = None,
    raise_on_error: bool = True,
) -> PriceNight:
    """Land the fetched trade days, check them, refresh the fact from six days before and gate it.

    ``raw_history`` is the folder of the landed history. Only rows of a security's
    main board enter the fact; the others are counted. Without dates every day of the
    pages is loaded. A landed row without a ticker, or two different rows of the window
    with one price key, refuse the night before the fact is touched.
    """
    days = pages.where(F.col("endpoint") == "history").agg(F.min("req_date"), F.max("req_date")).first()
    date_from, date_till = date_from or days[0], date_till or days[1]
    landed = load_jobs.land_history(spark, pages, raw_history, run_ts, date_from, date_till)
    if not landed.written:
        return PriceNight(landed)
    history = raw.read_raw(spark, raw_history, RAW_HISTORY)
    tonight = history.where(F.col("dt").between(F.lit(date_from), F.lit(date_till)))
    keyless = tonight.where((F.col("_extracted_at") == F.lit(run_ts)) & F.col("SECID").isNull()).count()
    if keyless:
        raise NightRefused(f"{keyless} landed rows have no ticker")
    refresh = fact_jobs.refresh_window(
        spark,
        boards.main_board_rows(history, raw_listing),
        raw_splits,
        wh.fact,
        wh.exchange,
        run_ts,
        start=nightly_window_start(date_from),
        dim=dim,
        raise_on_error=raise_on_error,
        layout=wh.layout,
    )
    return PriceNight(landed, boards.second_board_rows(tonight, raw_listing).count(), refresh)


def reference_night(
    spark: SparkSession,
    pages: DataFrame,
    landing: str,
    stored_listing: DataFrame,
    wh: Warehouse,
    run_ts: _dt.datetime,
    fact: DataFrame | None = None,
    raise_on_error: bool = True,
) -> list | None:
    """Land the fetched listings, apply them as one load and rebuild the dimension; returns the gate's report.

    ``landing`` holds each board's current listing. A board without an answer tonight
    keeps its newest rows among ``stored_listing``, all loads so far. A refused listing
    leaves snapshot and dimension as they were. After a crash the same call completes
    the night.
    """
    answered = pages.where((F.col("endpoint") == "listing") & (F.col("http_status") == 200) & F.col("body").isNotNull())
    load_jobs.land_listing(spark, answered, landing, run_ts)
    landed = raw.read_raw(spark, landing, RAW_LISTING).where(F.col("_extracted_at") == F.lit(run_ts))
    tonight = dimension_jobs.tonights_listing(landed, stored_listing, run_ts)
    dimension_jobs.apply_load(spark, tonight, wh.snapshot, wh.exchange, run_ts)
    accepted = sorted(r[0] for r in tonight.select("board").distinct().collect())
    return dimension_jobs.rebuild_dimension(spark, wh.snapshot, wh.dimension, run_ts, wh.exchange, accepted, fact, raise_on_error)


def check_staged_prices(spark: SparkSession, raw_root: str, run_date: _dt.date) -> None:
    """Refuse the price fact when the history of the nightly window or the splits fail a staging check."""
    window = staging.reload_window(raw.read_history(spark, raw_root), "dt", nightly_window_start(run_date))
    staged = {"history": staging.stage_history(window), "splits": staging.stage_splits(raw.read_splits(spark, raw_root))}
    staging_checks.require_staged(staging_checks.staging_quality_gate(staged), "fct_price_daily")


def check_staged_listing(spark: SparkSession, raw_root: str, exchange: str) -> None:
    """Refuse the dimension when the latest listing load fails a staging check."""
    listing = raw.read_listing(spark, raw_root)
    latest = listing.agg(F.max("_extracted_at")).first()[0]
    load = listing.where(F.col("_extracted_at") == F.lit(latest))
    staged = {"listing": staging.stage_listing(load), "listing_state": scd2.listing_states(load, exchange)}
    staging_checks.require_staged(staging_checks.staging_quality_gate(staged), "dim_security")


def nightly_fact(
    spark: SparkSession, raw_root: str, wh: Warehouse, run_date: _dt.date, run_ts: _dt.datetime
) -> fact_jobs.FactRun:
    """Upsert the fact over the nightly window and gate it (raises on an error check)."""
    return fact_jobs.refresh_window(
        spark,
        raw.read_history(spark, raw_root),
        raw.read_splits(spark, raw_root),
        wh.fact,
        wh.exchange,
        run_ts,
        start=nightly_window_start(run_date),
        dim=current_dimension(spark, wh),
        layout=wh.layout,
    )


def nightly_dimension(spark: SparkSession, raw_root: str, wh: Warehouse, run_ts: _dt.datetime) -> list | None:
    """Apply the latest listing load to the snapshot, rebuild the dimension and gate it."""
    listing = raw.read_listing(spark, raw_root)
    latest = listing.agg(F.max("_extracted_at")).first()[0]
    tonight = listing.where(F.col("_extracted_at") == F.lit(latest))
    dimension_jobs.apply_load(spark, tonight, wh.snapshot, wh.exchange, latest)
    accepted = sorted(r[0] for r in listing.select("board").where(F.col("board").isNotNull()).distinct().collect())
    fact = fact_jobs.read_fact(spark, wh.fact, wh.layout)
    return dimension_jobs.rebuild_dimension(spark, wh.snapshot, wh.dimension, run_ts, wh.exchange, accepted, fact)


def main(argv: list[str] | None = None) -> None:
    from quotemart.session import build_session

    parser = argparse.ArgumentParser(prog="quotemart.plans.nightly")
    parser.add_argument("pipeline", choices=["fact", "dimension"])
    parser.add_argument("--raw", required=True, help="folder of the raw tables")
    parser.add_argument("--warehouse", required=True, help="folder of the marts")
    parser.add_argument("--date", required=True, help="run day, yyyy-MM-dd")
    parser.add_argument("--exchange", default="EXM")
    parser.add_argument("--grain", default="day", choices=["day", "month"])
    args = parser.parse_args(argv)

    spark = build_session(f"quotemart-{args.pipeline}")
    run_date = _dt.date.fromisoformat(args.date)
    run_ts = _dt.datetime.now(UTC)
    wh = Warehouse(args.warehouse, args.exchange, fact_jobs.FactLayout(args.grain))
    if args.pipeline == "fact":
        check_staged_prices(spark, args.raw, run_date)
        nightly_fact(spark, args.raw, wh, run_date, run_ts)
    else:
        check_staged_listing(spark, args.raw, args.exchange)
        nightly_dimension(spark, args.raw, wh, run_ts)


if __name__ == "__main__":
    main()
