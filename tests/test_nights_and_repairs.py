"""Whole nights, dead refreshes and repairs of the version history, on small made-up tables."""

from __future__ import annotations

import json

import pytest
import rows
from pyspark.sql import functions as F
from rows import d, ts

from quotemart import schemas
from quotemart.operators.merge import DuplicateSourceKeys
from quotemart.plans import fact_jobs
from quotemart.session import work_dir
from quotemart.sources import raw, tables

FIRST, SECOND = ts("2026-09-05 06:00:00"), ts("2026-09-06 06:00:00")
FACT = ["trade_date", "sec_id", "board", "close_price", "updated_at"]
LISTING = [n for n, _ in schemas.LISTING_EXCHANGE_COLUMNS]


def day(dt: str, ticker: str | None, close: float, board: str = "TQBR") -> dict:
    return {"dt": d(dt), "SECID": ticker, "LEGALCLOSEPRICE": close, "board": board}


def content(df, columns=None) -> list:
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


# ---------------------------------------------------------------- dead refreshes


def store_and_inputs(spark):
    """A fact of three days, and a history with corrected closes for two of them and one more day."""
    old = rows.history(spark, [day(f"2026-09-0{i}", "AAA", float(i)) for i in (1, 2, 3)])
    new = rows.history(spark, [day("2026-09-01", "AAA", 1.0)] + [day(f"2026-09-0{i}", "AAA", i + 0.5) for i in (2, 3, 4)])
    path = f"{work_dir(spark, 'fact')}/fct"
    fact_jobs.full_build(spark, old, rows.splits(spark, []), path, "EXM", FIRST)
    return path, new


@pytest.mark.parametrize("replaced, lost", [([], []), (["2026-09-02"], ["2026-09-03"]), (["2026-09-04", "2026-09-02", "2026-09-03"], [])])
def test_a_dead_refresh_is_finished_from_its_staged_window(spark, replaced, lost):
    splits = rows.splits(spark, [])
    path, new = store_and_inputs(spark)
    staged = fact_jobs.stage_refresh(spark, new, splits, path, "EXM", SECOND, d("2026-09-02"))
    rows_staged = spark.read.parquet(staged)
    for dt in replaced:
        fact_jobs.DAILY.write(rows_staged.where(F.col("trade_date") == dt), path, dynamic=True)
    for dt in lost:
        tables.remove_own(spark, f"{path}/trade_date={dt}")

    assert fact_jobs.unfinished_refreshes(spark, path) == [staged]
    assert fact_jobs.recover_refreshes(spark, path) == [staged]
    naive = lambda t: t.replace(tzinfo=None)
    want = [(d("2026-09-01"), "AAA", "TQBR", 1.0, naive(FIRST))]
    want += [(d(f"2026-09-0{i}"), "AAA", "TQBR", i + 0.5, naive(SECOND)) for i in (2, 3, 4)]
    assert content(fact_jobs.read_fact(spark, path), FACT) == want
    assert fact_jobs.recover_refreshes(spark, path) == []
    assert content(fact_jobs.read_fact(spark, path), FACT) == want


def test_a_refresh_leaves_nothing_to_recover_and_finishes_dead_ones_first(spark):
    splits = rows.splits(spark, [])
    path, new = store_and_inputs(spark)
    fact_jobs.stage_refresh(spark, new, splits, path, "EXM", SECOND, d("2026-09-02"))
    later = rows.history(spark, [day("2026-09-04", "AAA", 9.0)])
    fact_jobs.refresh_window(spark, later, splits, path, "EXM", ts("2026-09-07 06:00:00"), d("2026-09-04"))
    assert [r[3] for r in content(fact_jobs.read_fact(spark, path), FACT)] == [1.0, 2.5, 3.5, 9.0]
    assert fact_jobs.unfinished_refreshes(spark, path) == []
    twice = rows.history(spark, [day("2026-09-04", "AAA", 1.0), day("2026-09-04", "AAA", 2.0)])
    with pytest.raises(DuplicateSourceKeys):
        fact_jobs.refresh_window(spark, twice, splits, path, "EXM", ts("2026-09-08 06:00:00"), d("2026-09-04"))
    assert fact_jobs.unfinished_refreshes(spark, path) == []


# ---------------------------------------------------------------- price night


def page(endpoint: str, board: str, dt, columns: list[str], data: list, body: str | None = None) -> tuple:
    block = "history" if endpoint == "history" else "securities"
    body = body or json.dumps({block: {"columns": columns, "data": data}})
    return endpoint, "shares", board, dt and d(dt), 0, 1, SECOND, 200, body


# ---------------------------------------------------------------- version history


def history_of_loads(spark):
    """Four loads: in the third AAA is missing and BBB has a wrong name, in the last BBB has moved to another market."""

    def load(i: int, **names) -> list[dict]:
        at = ts(f"2026-09-0{i} 00:05:00")
        return [{"SECID": s, "SHORTNAME": n, "NAME": n, "history_till": d("2026-09-01"), "_extracted_at": at, "market": "bonds" if (i, s) == (4, "BBB") else "shares"} for s, n in names.items()]

    return rows.listing(spark, load(1, AAA="a", BBB="b") + load(2, AAA="a", BBB="b") + load(3, BBB="x") + load(4, AAA="a", BBB="b", CCC="c"))
