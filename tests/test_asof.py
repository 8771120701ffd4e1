"""As-of prices, lot quantities and point-in-time versions against brute force (rows made up for the tests)."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F
from rows import d, history, splits

from quotemart import schemas
from quotemart.operators import asof, portfolio
from quotemart.operators.fact import build_fact_rows
from quotemart.plans import catalog
from quotemart.sources import raw

RUN = _dt.datetime(2026, 10, 1, 6, tzinfo=_dt.timezone.utc)


def _lots(spark, rows):
    return spark.createDataFrame(rows, schemas.LOTS)


def _fact(spark):
    hist = [
        {"SECID": "A", "dt": d("2024-01-05"), "LEGALCLOSEPRICE": 10.0},  # a Friday
        {"SECID": "A", "dt": d("2024-01-08"), "LEGALCLOSEPRICE": None},
        {"SECID": "A", "dt": d("2024-01-09"), "LEGALCLOSEPRICE": 1.2},
        {"SECID": "A", "dt": d("2024-01-09"), "LEGALCLOSEPRICE": 1.1, "board": "SMAL"},
    ]
    return build_fact_rows(history(spark, hist), splits(spark, [(d("2024-01-09"), "A", 1, 10)]), "EXM", RUN)


def test_price_as_of_looks_back_and_takes_null_rows(spark):
    lots = _lots(
        spark,
        [
            (1, 1, "EXM", "A", d("2024-01-06"), 5.0),  # weekend: Friday's row
            (2, 1, "EXM", "A", d("2024-01-08"), 5.0),  # that day's row even with a null price
            (3, 1, "EXM", "A", d("2024-01-01"), 5.0),  # before the first trade
            (4, 1, "EXN", "A", d("2024-01-06"), 5.0),  # another exchange
            (5, 1, "EXM", "a", d("2024-01-06"), 5.0),  # ticker case matters
            (6, 1, "EXM", "A", d("2024-02-01"), 5.0),  # after the last day
        ],
    )
    got = {r.lot_id: (r.price_date, r.close_price, r.split_cum_factor) for r in asof.price_as_of(lots, _fact(spark)).collect()}
    assert got[1] == (d("2024-01-05"), 10.0, 1.0)
    assert got[2] == (d("2024-01-08"), None, 1.0)
    assert got[3] == got[4] == got[5] == (None, None, None)
    assert got[6] == (d("2024-01-09"), 1.2, 10.0)  # latest extracted_at, then the greatest board


def test_lot_quantity_follows_splits_after_opening(spark):
    lots = _lots(spark, [(1, 7, "EXM", "A", d("2024-01-06"), 3.0), (2, 7, "EXM", "A", d("2024-01-09"), 2.0)])
    q = {(r.lot_id, r.trade_date): r.quantity for r in portfolio.lot_quantity(lots, _fact(spark)).collect()}
    assert q == {(1, d("2024-01-08")): 3.0, (1, d("2024-01-09")): 30.0, (2, d("2024-01-09")): 2.0}
    v = {r.trade_date: (r.value, r.lots) for r in portfolio.portfolio_value(lots, _fact(spark)).collect()}
    assert v[d("2024-01-08")] == (0.0, 1)  # a null price is valued at zero
    assert v[d("2024-01-09")] == (32.0 * 1.2, 2)


def test_sample_as_of_equals_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    fact = catalog.price_fact(spark, root)
    lots = raw.read_lots(spark, root)
    got = {r.lot_id: (r.price_date, r.close_price) for r in asof.price_as_of(lots, fact).collect()}
    rows = fact.collect()
    for lot in lots.collect():
        cands = [f for f in rows if f.exchange == lot.exchange and f.sec_id == lot.sec_id and f.trade_date <= lot.opened_on]
        if not cands:
            assert got[lot.lot_id] == (None, None)
            continue
        best = max(cands, key=lambda f: (f.trade_date, f.extracted_at, f.board))
        assert got[lot.lot_id] == (best.trade_date, best.close_price)


def test_version_at_is_exclusive_at_the_end(spark):
    t1, t2 = (_dt.datetime(2026, 9, i, tzinfo=_dt.timezone.utc) for i in (1, 8))
    dim = spark.createDataFrame(
        [("k1", "EXM", "A", "TQBR", "old", None, 2, None, None, t1, t2, t1, RUN), ("k2", "EXM", "A", "TQBR", "new", None, 2, None, None, t2, _dt.datetime(9999, 12, 31, tzinfo=_dt.timezone.utc), t2, RUN)],
        schemas.DIM_SECURITY,
    )
    req = spark.createDataFrame(
        [(1, t2, "EXM", "A", d("2026-09-01")), (2, t1 - _dt.timedelta(seconds=1), "EXM", "A", d("2026-09-01")), (3, t1, "EXM", "A", d("2026-09-01"))],
        schemas.QUOTE_REQUESTS,
    )
    got = {r.request_id: r.short_name for r in asof.version_at(req, dim, "requested_at", ["short_name"]).collect()}
    assert got == {1: "new", 2: None, 3: "old"}


def _busy_lookups(spark, tickers: int, per_day: int):
    """Days with gaps and, for the first ticker, many lookups on every date around them."""
    start = d("2024-01-01")
    fact = spark.range(tickers * 60).select(
        F.lit("EXM").alias("exchange"),
        F.concat(F.lit("T"), F.col("id") % tickers).alias("sec_id"),
        F.date_add(F.lit(start), (F.floor(F.col("id") / tickers) * 3).cast("int")).alias("trade_date"),
        F.when(F.col("id") % 7 > 0, F.col("id").cast("double")).alias("close_price"),
    )
    asks = spark.range(200 * per_day).select(
        F.col("id").alias("ask_id"),
        F.lit("EXM").alias("exchange"),
        F.lit("T0").alias("sec_id"),
        F.date_add(F.lit(start), (F.col("id") % 200 - 5).cast("int")).alias("asked_on"),
    )
    return asks, fact


def test_lookups_of_one_busy_ticker_spread_over_tasks_without_a_calendar(spark):
    asks, days = _busy_lookups(spark, tickers=3, per_day=50)
    was = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        for k, v in zip(was, ("false", "-1")):
            spark.conf.set(k, v)
        out = asof.asof_lookup(asks, days, "asked_on", ["close_price"])
        plan = out._jdf.queryExecution().executedPlan().toString()
        per_task = out.groupBy(F.spark_partition_id()).count().collect()
        got = {r.asked_on: (r.price_date, r.close_price) for r in out.collect()}
        assert out.count() == asks.count()
    finally:
        for k, v in was.items():
            spark.conf.set(k, v)
    assert "Generate" not in plan  # no rows are made for dates on which nothing happened
    assert len(per_task) > 4 and max(r["count"] for r in per_task) < asks.count() / 2
    closes = {r.trade_date: r.close_price for r in days.where("sec_id = 'T0'").collect()}
    for asked, found in got.items():
        day = max((t for t in closes if t <= asked), default=None)
        assert found == (day, closes.get(day))


def test_lookup_without_ticker_or_date_finds_nothing(spark):
    lots = _lots(spark, [(1, 1, None, "A", d("2024-01-08"), 1.0), (2, 1, "EXM", None, d("2024-01-08"), 1.0), (3, 1, "EXM", "A", None, 1.0)])
    assert {tuple(r) for r in asof.price_as_of(lots, _fact(spark)).collect()} == {(i, None, None, None) for i in (1, 2, 3)}
    assert asof.price_as_of(lots.limit(0), _fact(spark)).count() == 0
    assert portfolio.portfolio_value(lots, _fact(spark)).count() == 0


def test_portfolio_value_equals_the_sum_over_lots(spark):
    # Lots before the first trade, before and after the split, without a quantity, and several on one day.
    opened = ["2023-12-01", "2024-01-05", "2024-01-05", "2024-01-06", "2024-01-08", "2024-01-09", "2024-01-10"]
    rows = [(i, i % 2, "EXM", "A", d(day), None if i == 2 else 0.1 * (i + 1)) for i, day in enumerate(opened * 3)]
    lots, fact = _lots(spark, rows), _fact(spark)
    owner = {r[0]: r[1] for r in rows}
    closes = {r.trade_date: r.close_price or 0.0 for r in asof.fact_days(fact).collect()}
    want: dict = {}
    for r in portfolio.lot_quantity(lots, fact).collect():
        value, n = want.get((owner[r.lot_id], r.trade_date), (None, 0))
        if r.quantity is not None:
            value = (value or 0.0) + r.quantity * closes[r.trade_date]
        want[owner[r.lot_id], r.trade_date] = (value, n + 1)
    got = {(r.portfolio_id, r.trade_date): (r.value, r.lots) for r in portfolio.portfolio_value(lots, fact).collect()}
    assert got.keys() == want.keys()
    for k, (value, n) in want.items():
        assert got[k] == (pytest.approx(value), n)


def test_holdings_do_not_grow_with_the_number_of_lots(spark):
    days = asof.fact_days(_fact(spark))
    few = [(i, 1, "EXM", "A", d("2024-01-05") + _dt.timedelta(i % 5), 0.1) for i in range(5)]
    many = [(i, 1, "EXM", "A", d("2024-01-05") + _dt.timedelta(i % 5), 0.1) for i in range(500)]
    held = portfolio.running_holdings(_lots(spark, many), days)
    assert held.count() == portfolio.running_holdings(_lots(spark, few), days).count() == 5
    last = {r.base_factor: (r.quantity, r.lots) for r in held.where("held_until IS NULL").collect()}
    assert last == {1.0: (40.0, 400), 10.0: (10.0, 100)}  # exact, though 0.1 has no exact double


def test_more_months_held_are_spread_over_more_tasks(spark, monkeypatch):
    lots = _lots(spark, [(i, i, "EXM", f"T{i}", d("2023-01-02"), 1.0) for i in range(40)])
    days = [d("2023-01-02"), d("2023-12-29")]
    rows = history(spark, [{"SECID": f"T{i}", "dt": day, "LEGALCLOSEPRICE": 1.0} for i in range(40) for day in days])
    fact = build_fact_rows(rows, splits(spark, []), "EXM", RUN)
    whole = portfolio.lot_quantity(lots, fact)
    monkeypatch.setattr(portfolio, "MONTHS_PER_TASK", 30)
    spread = portfolio.lot_quantity(lots, fact)
    assert whole.rdd.getNumPartitions() == 1
    assert spread.rdd.getNumPartitions() == portfolio.day_tasks(lots, fact) > 15
    assert sorted(whole.collect()) == sorted(spread.collect()) and whole.count() == 80
