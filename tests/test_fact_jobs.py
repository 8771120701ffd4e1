"""Stored-fact jobs: incremental equals full, reruns add nothing, duplicate keys fail, late splits repair."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
import rows
from pyspark.sql import functions as F

from quotemart.operators import quality
from quotemart.operators.merge import DuplicateSourceKeys
from quotemart.plans import fact_jobs
from quotemart.session import work_dir
from quotemart.sources import raw

UTC = _dt.timezone.utc
RUN1 = _dt.datetime(2026, 9, 1, 6, tzinfo=UTC)
RUN2 = _dt.datetime(2026, 10, 1, 6, tzinfo=UTC)
MONTHLY = fact_jobs.FactLayout("month")
COLS = ["price_key", "exchange", "trade_date", "sec_id", "board", "currency", "close_price", "split_cum_factor", "extracted_at"]


def _rows(df):
    return sorted(tuple(r) for r in df.select(COLS).collect())


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return raw.read_history(spark, root), raw.read_splits(spark, root)


def test_incremental_equals_full_and_rerun_changes_only_updated_at(spark, inputs):
    history, splits = inputs
    full = f"{work_dir(spark, 'full')}/fact"
    fact_jobs.full_build(spark, history, splits, full, "EXM", RUN1, layout=MONTHLY)
    before = fact_jobs.read_fact(spark, full, MONTHLY)
    before_rows = _rows(before)
    last_day = before.agg(F.max("trade_date")).first()[0]
    run = fact_jobs.refresh_window(spark, history, splits, full, "EXM", RUN2, layout=MONTHLY)
    after = fact_jobs.read_fact(spark, full, MONTHLY)
    assert _rows(after) == before_rows
    assert run.window_start == last_day - _dt.timedelta(days=7)
    assert fact_jobs.stored_last_day(spark, full, MONTHLY) == last_day
    touched = after.where(F.col("trade_date") >= F.lit(run.window_start))
    assert touched.where(F.col("updated_at") != F.lit(RUN2)).count() == 0
    assert after.where(F.col("trade_date") < F.lit(run.window_start)).where(F.col("updated_at") != F.lit(RUN1)).count() == 0


def test_window_refresh_of_an_older_store_picks_up_new_rows(spark, inputs):
    history, splits = inputs
    # the last two months only, so that the daily layout stays at a few dozen folders
    history = history.where(F.col("dt") >= F.lit(history.agg(F.max("dt")).first()[0] - _dt.timedelta(days=60)))
    cutoff = history.agg(F.max("_extracted_at")).first()[0] - _dt.timedelta(days=3)
    path = f"{work_dir(spark, 'older')}/fact"
    fact_jobs.full_build(spark, history.where(F.col("_extracted_at") < F.lit(cutoff)), splits, path, "EXM", RUN1)
    start = history.agg(F.max("dt")).first()[0] - _dt.timedelta(days=30)
    fact_jobs.refresh_window(spark, history, splits, path, "EXM", RUN2, start=start)
    got = fact_jobs.read_fact(spark, path)
    full = f"{work_dir(spark, 'ref')}/fact"
    fact_jobs.full_build(spark, history, splits, full, "EXM", RUN2)
    want = fact_jobs.read_fact(spark, full)
    late_before_window = history.where(
        (F.col("_extracted_at") >= F.lit(cutoff)) & (F.col("dt") < F.lit(start))
    ).count()
    assert late_before_window == 0 or got.count() < want.count()
    if late_before_window == 0:
        assert _rows(got) == _rows(want)


def test_duplicate_source_keys_fail_before_writing(spark, inputs):
    history, splits = inputs
    path = f"{work_dir(spark, 'dup')}/fact"
    fact_jobs.full_build(spark, history, splits, path, "EXM", RUN1, layout=MONTHLY)
    before = _rows(fact_jobs.read_fact(spark, path, MONTHLY))
    last = history.agg(F.max("dt")).first()[0]
    second_board = history.where(F.col("dt") == F.lit(last)).limit(1).withColumn("board", F.lit("ZZZZ"))
    with pytest.raises(DuplicateSourceKeys):
        fact_jobs.refresh_window(spark, history.unionByName(second_board), splits, path, "EXM", RUN2, layout=MONTHLY)
    assert _rows(fact_jobs.read_fact(spark, path, MONTHLY)) == before


def test_late_split_is_found_and_repaired_without_touching_earlier_days(spark, inputs):
    history, splits = inputs
    first_split = splits.agg(F.min("tradedate")).first()[0]
    path = f"{work_dir(spark, 'late')}/fact"
    fact_jobs.full_build(spark, history, splits.where(F.col("tradedate") > F.lit(first_split)), path, "EXM", RUN1, layout=MONTHLY)
    stale = quality.check_factor_matches_source(fact_jobs.read_fact(spark, path, MONTHLY), splits, "EXM")
    if stale.count() == 0:
        pytest.skip("the sample has no split with fact rows after it")
    first_stale = stale.agg(F.min("trade_date")).first()[0]
    before = fact_jobs.read_fact(spark, path, MONTHLY).where(F.col("trade_date") < F.lit(first_stale))
    before_rows = sorted(tuple(r) for r in before.collect())
    run = fact_jobs.repair_late_split(spark, history, splits, path, "EXM", RUN2, layout=MONTHLY)
    assert run.window_start == first_stale
    after = fact_jobs.read_fact(spark, path, MONTHLY)
    assert quality.check_factor_matches_source(after, splits, "EXM").count() == 0
    assert sorted(tuple(r) for r in after.where(F.col("trade_date") < F.lit(first_stale)).collect()) == before_rows


def test_late_split_is_repaired_where_a_ticker_trades_on_two_boards(spark):
    def day(ticker, dt, board="TQBR"):
        return {"SECID": ticker, "dt": rows.d(dt), "board": board, "LEGALCLOSEPRICE": 10.0}

    history = rows.history(
        spark,
        [day("AAA", "2026-08-03"), day("AAA", "2026-08-05"), day("AAA", "2026-08-05", "SMAL"), day("BBB", "2026-08-05"), day("AAA", "2026-09-01")],
    )
    late = rows.splits(spark, [(rows.d("2026-08-04"), "AAA", 1, 10)])
    path = f"{work_dir(spark, 'two-boards')}/fact"
    fact_jobs.full_build(spark, history, late.limit(0), path, "EXM", RUN1, layout=MONTHLY)
    run = fact_jobs.repair_late_split(spark, history, late, path, "EXM", RUN2, layout=MONTHLY)
    assert run.window_start == rows.d("2026-08-05")
    got = fact_jobs.read_fact(spark, path, MONTHLY).withColumn("again", F.col("updated_at") == F.lit(RUN2))
    assert sorted(tuple(r) for r in got.select("sec_id", F.col("trade_date").cast("string"), "board", "split_cum_factor", "again").collect()) == [
        ("AAA", "2026-08-03", "TQBR", 1.0, False),
        ("AAA", "2026-08-05", "SMAL", 10.0, True),
        ("AAA", "2026-08-05", "TQBR", 10.0, True),
        ("AAA", "2026-09-01", "TQBR", 10.0, True),
        ("BBB", "2026-08-05", "TQBR", 1.0, False),
    ]
