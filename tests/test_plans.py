"""Plan shapes that matter at scale: pushdown, broadcast of bounded sides, no Python in hot paths."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import functions as F

from quotemart.operators import staging
from quotemart.plans import catalog, fact_jobs
from quotemart.session import work_dir
from quotemart.sources import raw


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_broadcasts_splits_and_runs_no_python(spark, data_dir):
    plan = _plan(catalog.price_fact(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_window_bound_reaches_the_history_scan(spark, data_dir):
    hist = raw.read_history(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(staging.reload_window(hist, "dt", _dt.date(2026, 9, 1)))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt,2026-09-01)]" in plan


def test_window_read_of_the_store_prunes_partitions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    hist = raw.read_history(spark, root).where(F.col("dt") >= F.lit(_dt.date(2026, 8, 1)))
    path = f"{work_dir(spark, 'prune')}/fact"
    fact_jobs.full_build(spark, hist, raw.read_splits(spark, root), path, "EXM", catalog.RUN_TS)
    stored = fact_jobs.read_fact(spark, path)
    plan = _plan(staging.reload_window(stored, "trade_date", _dt.date(2026, 9, 20)))
    assert "PartitionFilters: [isnotnull(trade_date" in plan and "2026-09-20" in plan
    assert fact_jobs.stored_last_day(spark, path) == hist.agg(F.max("dt")).first()[0]


def test_listing_state_uses_no_unpartitioned_window(spark, data_dir):
    from quotemart.operators import scd2

    listing = raw.read_listing(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(scd2.listing_states(listing, "EXM"))
    assert "Window" not in plan
