"""Jobs that maintain the stored price fact: full build, nightly window refresh, late-split repair.

Each job reads raw tables with their declared schemas, builds one lazy plan,
checks the result against the fact's contract (and the stored table's schema),
writes it, and then runs the quality gate on what was written. A failed error
check raises after the write: the rows are stored for inspection but the run
stops before anything downstream (such as an export) happens.

A window refresh replaces several partitions, one after another, and may die in
between. It therefore first stores the merged window in a folder of its own beside
the fact's partitions (``_refreshes/run=...``) and removes that folder only when all
partitions are replaced. ``recover_refreshes`` finishes what a dead run has left; the
next refresh does so by itself.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotemart.operators import quality, staging
from quotemart.operators.contracts import enforce_contract
from quotemart.operators.fact import FACT_COLUMNS, build_fact_rows
from quotemart.operators.merge import DuplicateSourceKeys, assert_unique_keys, merge_window, touched_partitions
from quotemart.operators.split_factor import attach_factor, split_factor_intervals
from quotemart.schemas import FACT_DESCRIPTIONS, FACT_PRICE_DAILY
from quotemart.session import work_dir
from quotemart.sources import tables


@dataclasses.dataclass(frozen=True)
class FactLayout:
    """On-disk layout of the stored fact.

    ``grain="day"`` partitions by ``trade_date`` (the layout for large
    markets: a nightly run rewrites a few days). ``grain="month"`` adds a
    ``trade_month`` partition column for markets with few rows per day, where
    thousands of tiny daily files would cost more than they prune.
    """

    grain: str = "day"

    @property
    def partition_col(self) -> str:
        return "trade_date" if self.grain == "day" else "trade_month"

    def with_partition(self, fact: DataFrame) -> DataFrame:
        if self.grain == "day":
            return fact
        if self.grain == "month":
            return fact.withColumn("trade_month", F.trunc("trade_date", "month"))
        raise ValueError(f"unknown grain {self.grain!r}")

    @property
    def stored_schema(self) -> T.StructType:
        if self.grain == "day":
            return FACT_PRICE_DAILY
        return T.StructType(FACT_PRICE_DAILY.fields + [T.StructField(self.partition_col, T.DateType())])

    def write(self, fact: DataFrame, path: str, dynamic: bool) -> None:
        """Write the fact; ``dynamic`` replaces only the partitions present in ``fact``.

        The first write to an empty location is always a full write, which also
        leaves the completion marker that readers look for.
        """
        dynamic = dynamic and tables.is_complete(fact.sparkSession, path)
        tables.write_partitioned(
            self.with_partition(fact),
            path,
            [self.partition_col],
            ["trade_date", "exchange", "sec_id"],
            dynamic=dynamic,
            descriptions=FACT_DESCRIPTIONS,
        )


DAILY = FactLayout("day")
# Marker of a staged window whose partitions have all been replaced.
PUBLISHED = "_PUBLISHED"


@dataclasses.dataclass
class FactRun:
    """Outcome of one fact job."""

    path: str
    window_start: _dt.date | None
    report: list | None = None
    skipped: bool = False
    note: str = ""


def read_stored(spark: SparkSession, path: str, layout: FactLayout = DAILY) -> DataFrame | None:
    """The stored fact with its partition column, or None when nothing complete is stored."""
    if not tables.is_complete(spark, path):
        return None
    df = spark.read.schema(layout.stored_schema).parquet(path)
    return df.select(*FACT_COLUMNS, *([layout.partition_col] if layout.grain != "day" else []))


def read_fact(spark: SparkSession, path: str, layout: FactLayout = DAILY) -> DataFrame | None:
    """The stored fact in contract order, or None when no complete table is stored at ``path``."""
    stored = read_stored(spark, path, layout)
    return None if stored is None else stored.select(*FACT_COLUMNS)


def stored_last_day(spark: SparkSession, path: str, layout: FactLayout = DAILY) -> _dt.date | None:
    """Latest trade day of the stored fact, from its partition folders.

    The newest partition is found by listing folder names, so no data file is
    opened; with a grain coarser than a day only that partition is read.
    """
    values = partition_values(spark, path, layout)
    if not values:
        return None
    newest = max(values)
    if layout.grain == "day":
        return newest
    return read_partitions(spark, path, layout, [newest]).agg(F.max("trade_date")).first()[0]


def partition_values(spark: SparkSession, path: str, layout: FactLayout = DAILY) -> list[_dt.date]:
    """Partition values present in the store, from one listing of its top folder."""
    prefix = f"{layout.partition_col}="
    out = []
    for name in tables.list_dirs(spark, path):
        if name.startswith(prefix):
            try:
                out.append(_dt.date.fromisoformat(name[len(prefix):]))
            except ValueError:
                continue
    return out


def read_partitions(spark: SparkSession, path: str, layout: FactLayout, values: list) -> DataFrame:
    """The stored rows of the given partitions only; nothing else in the store is listed.

    Missing partitions (days the store does not have yet) are skipped.
    """
    existing = set(partition_values(spark, path, layout))
    wanted = sorted({v for v in values if v in existing})
    if not wanted:
        return spark.createDataFrame([], layout.stored_schema).select(*FACT_COLUMNS, *_extra(layout))
    paths = [f"{path.rstrip('/')}/{layout.partition_col}={v.isoformat()}" for v in wanted]
    df = spark.read.schema(layout.stored_schema).option("basePath", path).parquet(*paths)
    return df.select(*FACT_COLUMNS, *_extra(layout))


def _extra(layout: FactLayout) -> list[str]:
    return [layout.partition_col] if layout.grain != "day" else []


def stored_fact_schema(spark: SparkSession, path: str, layout: FactLayout = DAILY) -> T.StructType | None:
    """Schema of the stored fact read from its newest partition folder (data columns plus the day)."""
    values = partition_values(spark, path, layout)
    if not values:
        return None
    newest = f"{path.rstrip('/')}/{layout.partition_col}={max(values).isoformat()}"
    data = spark.read.parquet(newest).schema
    fields = [f for f in data.fields if f.name != "trade_month"]
    if "trade_date" not in data.names:
        fields.append(T.StructField("trade_date", T.DateType()))
    by_name = {f.name: f for f in fields}
    return T.StructType([by_name[c] for c in FACT_COLUMNS if c in by_name] + [f for f in fields if f.name not in FACT_COLUMNS])


def _gate(
    fact: DataFrame,
    dim: DataFrame | None,
    raw_splits: DataFrame,
    raw_history: DataFrame,
    exchange: str,
    start: _dt.date | None,
    raise_on_error: bool,
) -> list | None:
    if dim is None:
        return None
    report = quality.fact_quality_gate(
        fact, dim, raw_splits, staging.stage_history(raw_history), exchange, window_start=start
    )
    if raise_on_error:
        return quality.raise_on_error(report)
    return report.collect()


def full_build(
    spark: SparkSession,
    raw_history: DataFrame,
    raw_splits: DataFrame,
    fact_path: str,
    exchange: str,
    run_ts: _dt.datetime,
    dim: DataFrame | None = None,
    raise_on_error: bool = True,
    layout: FactLayout = DAILY,
) -> FactRun:
    """Rebuild the whole fact: partitioned by trade day (or month), sorted by exchange then ticker."""
    fact = build_fact_rows(raw_history, raw_splits, exchange, run_ts)
    previous = stored_fact_schema(spark, fact_path, layout) if tables.is_complete(spark, fact_path) else None
    fact = enforce_contract(fact, FACT_PRICE_DAILY, previous)
    layout.write(fact, fact_path, dynamic=False)
    report = None
    if dim is not None:
        report = _gate(read_fact(spark, fact_path, layout), dim, raw_splits, raw_history, exchange, None, raise_on_error)
    return FactRun(fact_path, None, report)


def stage_refresh(
    spark: SparkSession,
    raw_history: DataFrame,
    raw_splits: DataFrame,
    fact_path: str,
    exchange: str,
    run_ts: _dt.datetime,
    start: _dt.date,
    layout: FactLayout = DAILY,
) -> str | None:
    """Store the merged partitions of a window refresh and return their folder; the fact itself stays as it is.

    None means that the window has no history row. Repeated new keys raise
    ``DuplicateSourceKeys`` and leave nothing to recover.
    """
    updates = build_fact_rows(staging.reload_window(raw_history, "dt", start), raw_splits, exchange, run_ts)
    updates = enforce_contract(updates, FACT_PRICE_DAILY, stored_fact_schema(spark, fact_path, layout))
    # The window's new rows are computed once; the checks and the merge read the stored copy.
    work = work_dir(spark, "fact-window")
    try:
        updates.write.mode("errorifexists").parquet(work)
        updates = spark.read.schema(FACT_PRICE_DAILY).parquet(work)
        assert_unique_keys(updates, "price_key")
        updates = layout.with_partition(updates)
        touched = touched_partitions(updates, layout.partition_col)
        if not touched:
            return None
        stored = read_partitions(spark, fact_path, layout, touched)
        merged = merge_window(stored, updates, touched, partition_col=layout.partition_col)
        staged = f"{_refreshes(fact_path)}/run={run_ts.astimezone(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        merged.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(staged)
        return staged
    finally:
        tables.remove_own(spark, work)


def publish_refresh(spark: SparkSession, staged: str, fact_path: str, layout: FactLayout = DAILY) -> None:
    """Replace the fact's partitions by the staged ones; doing so again changes nothing."""
    if not tables.is_complete(spark, fact_path):
        # Only a complete store gets a staged window, so it may not be taken for an empty one now.
        tables.mark(spark, f"{fact_path.rstrip('/')}/_SUCCESS")
    layout.write(spark.read.schema(FACT_PRICE_DAILY).parquet(staged), fact_path, dynamic=True)
    tables.mark(spark, f"{staged}/{PUBLISHED}")


def _refreshes(fact_path: str) -> str:
    return f"{fact_path.rstrip('/')}/_refreshes"


def unfinished_refreshes(spark: SparkSession, fact_path: str) -> list[str]:
    """Staged windows of runs that died while they replaced partitions, oldest first.

    A run that died before its window was stored whole has changed nothing and is not listed.
    """
    folders = [f"{_refreshes(fact_path)}/{name}" for name in tables.list_dirs(spark, _refreshes(fact_path))]
    return [f for f in folders if tables.is_complete(spark, f) and not tables.path_exists(spark, f"{f}/{PUBLISHED}")]


def recover_refreshes(spark: SparkSession, fact_path: str, layout: FactLayout = DAILY) -> list[str]:
    """Finish every refresh that died while it replaced partitions; return the staged windows used.

    Only staged rows are written, so the result is what the dead run would have
    stored, whichever partitions it had replaced and whatever history has landed
    since. The staged rows stay, marked as published.
    """
    unfinished = unfinished_refreshes(spark, fact_path)
    for staged in unfinished:
        publish_refresh(spark, staged, fact_path, layout)
    return unfinished


def refresh_window(
    spark: SparkSession,
    raw_history: DataFrame,
    raw_splits: DataFrame,
    fact_path: str,
    exchange: str,
    run_ts: _dt.datetime,
    start: _dt.date | None = None,
    window_days: int = 7,
    dim: DataFrame | None = None,
    raise_on_error: bool = True,
    layout: FactLayout = DAILY,
) -> FactRun:
    """Upsert the fact over ``[start, ∞)`` from the history of that window.

    Without ``start`` the bound is the stored maximum day minus ``window_days``;
    an empty store gets a full build. Only window partitions of the history and
    of the stored fact are read, duplicate new keys fail the job before any
    write, the merged partitions are staged (a dead run is finished from there, see
    ``recover_refreshes``) and then replace exactly the touched days.
    """
    recover_refreshes(spark, fact_path, layout)
    exists = tables.is_complete(spark, fact_path)
    if start is None and exists:
        last = stored_last_day(spark, fact_path, layout)
        start = None if last is None else last - _dt.timedelta(days=window_days)
    if not exists or start is None:
        run = full_build(spark, raw_history, raw_splits, fact_path, exchange, run_ts, dim, raise_on_error, layout)
        run.note = "store was empty: full build"
        return run

    staged = stage_refresh(spark, raw_history, raw_splits, fact_path, exchange, run_ts, start, layout)
    if staged is None:
        return FactRun(fact_path, start, skipped=True, note="no history rows in the window")
    publish_refresh(spark, staged, fact_path, layout)
    tables.remove_own(spark, staged)

    report = None
    if dim is not None:
        refreshed = read_fact(spark, fact_path, layout)
        report = _gate(refreshed, dim, raw_splits, raw_history, exchange, start, raise_on_error)
    return FactRun(fact_path, start, report)


def first_stale_date(stored: DataFrame, raw_splits: DataFrame, exchange: str) -> _dt.date | None:
    """Earliest day whose stored factor disagrees with the full splits source."""
    stale = quality.check_factor_matches_source(stored, raw_splits, exchange)
    return stale.agg(F.min("trade_date")).first()[0]


class RepairIncomplete(RuntimeError):
    """Stale factors remain after the repair merge."""


def rewrite_stale_factors(
    spark: SparkSession,
    raw_splits: DataFrame,
    fact_path: str,
    exchange: str,
    run_ts: _dt.datetime,
    layout: FactLayout = DAILY,
) -> None:
    """Correct the stale factors of the stored rows in place; prices, keys and all other rows stay.

    Only partitions that hold a stale row are written again, from a staged copy.
    """

    def compared(rows: DataFrame) -> DataFrame:
        rows = attach_factor(rows, split_factor_intervals(raw_splits), out_col="_factor")
        differs = F.abs(F.col("split_cum_factor") - F.col("_factor")) > quality.FACTOR_TOLERANCE
        return rows.withColumn("_stale", F.coalesce((F.col("exchange") == exchange) & differs, F.lit(False)))

    touched = touched_partitions(compared(read_stored(spark, fact_path, layout)).where("_stale"), layout.partition_col)
    rows = compared(read_partitions(spark, fact_path, layout, touched)).withColumns(
        {
            "split_cum_factor": F.when(F.col("_stale"), F.col("_factor")).otherwise(F.col("split_cum_factor")),
            "updated_at": F.when(F.col("_stale"), F.lit(run_ts).cast("timestamp")).otherwise(F.col("updated_at")),
        }
    )
    work = work_dir(spark, "fact-factors")
    rows.select(*FACT_COLUMNS).write.mode("errorifexists").parquet(f"{work}/corrected")
    layout.write(spark.read.schema(FACT_PRICE_DAILY).parquet(f"{work}/corrected"), fact_path, dynamic=True)


def repair_late_split(
    spark: SparkSession,
    raw_history: DataFrame,
    raw_splits: DataFrame,
    fact_path: str,
    exchange: str,
    run_ts: _dt.datetime,
    dim: DataFrame | None = None,
    raise_on_error: bool = True,
    layout: FactLayout = DAILY,
) -> FactRun:
    """Merge again from the first day with a stale factor; no full rebuild.

    A split published after the days it affects leaves their stored factors
    stale. The check over all dates names the earliest such day; the window
    merge from there rewrites exactly the days that can have changed. Where the
    merge refuses the window because a ticker traded on two boards on one day, the
    stale factors alone are corrected.
    """
    stored = read_fact(spark, fact_path, layout)
    if stored is None:
        raise FileNotFoundError(f"no stored fact at {fact_path}")
    start = first_stale_date(stored, raw_splits, exchange)
    if start is None:
        return FactRun(fact_path, None, skipped=True, note="no stale factor")
    try:
        run = refresh_window(
            spark,
            raw_history,
            raw_splits,
            fact_path,
            exchange,
            run_ts,
            start,
            dim=dim,
            raise_on_error=raise_on_error,
            layout=layout,
        )
        how = "merged"
    except DuplicateSourceKeys:
        rewrite_stale_factors(spark, raw_splits, fact_path, exchange, run_ts, layout)
        repaired = read_fact(spark, fact_path, layout)
        run = FactRun(fact_path, start, _gate(repaired, dim, raw_splits, raw_history, exchange, start, raise_on_error))
        how = "factors corrected"
    left = quality.check_factor_matches_source(read_fact(spark, fact_path, layout), raw_splits, exchange)
    left = left.limit(1).count()
    if left:
        raise RepairIncomplete(f"stale factors remain after the repair from {start}")
    run.note = f"first stale date {start}, {how}"
    return run
