"""Cumulative split factors: golden cases, laws and a brute-force comparison."""

from __future__ import annotations

import datetime as _dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from rows import d, history, splits

from quotemart.operators.fact import build_fact_rows
from quotemart.operators.split_factor import attach_split_factor, split_factor_intervals

RUN = _dt.datetime(2026, 10, 1, 6, tzinfo=_dt.timezone.utc)


def _factors(spark, hist_rows, split_rows):
    out = attach_split_factor(history(spark, hist_rows), splits(spark, split_rows)).collect()
    return {(r.sec_id, r.trade_date): r.split_cum_factor for r in out}


def test_factor_changes_on_the_split_date(spark):
    hist = [
        {"SECID": "PLZL", "dt": d("2025-03-26"), "LEGALCLOSEPRICE": 19011.5},
        {"SECID": "PLZL", "dt": d("2025-03-27"), "LEGALCLOSEPRICE": 1867.6},
    ]
    f = _factors(spark, hist, [(d("2025-03-27"), "PLZL", 1, 10)])
    assert f[("PLZL", d("2025-03-26"))] == 1.0
    assert f[("PLZL", d("2025-03-27"))] == 10.0


def test_two_splits_multiply_exactly(spark):
    hist = [{"SECID": "FXRU", "dt": d(x)} for x in ("2024-01-01", "2024-02-01", "2024-03-01")]
    f = _factors(spark, hist, [(d("2024-02-01"), "FXRU", 1, 2), (d("2024-03-01"), "FXRU", 1, 5)])
    assert [f[("FXRU", d(x))] for x in ("2024-01-01", "2024-02-01", "2024-03-01")] == [1.0, 2.0, 10.0]


def test_invalid_and_repeated_splits(spark):
    hist = [{"SECID": "AAA", "dt": d("2024-05-02")}]
    rows = [
        (d("2024-05-01"), "AAA", 1, 2),
        (d("2024-05-01"), "AAA", 1, 2),  # repeated row counts once
        (d("2024-05-01"), "AAA", 0, 3),  # a zero side is ignored
        (d("2024-05-01"), "AAA", None, 3),  # a null side is ignored
        (d("2024-04-01"), "aaa", 1, 7),  # ticker case matters
        (d("2024-05-01"), None, 1, 9),
    ]
    assert _factors(spark, hist, rows)[("AAA", d("2024-05-02"))] == 2.0


def test_same_day_splits_form_one_interval(spark):
    iv = split_factor_intervals(
        splits(spark, [(d("2024-01-10"), "BBB", 1, 2), (d("2024-01-10"), "BBB", 1, 3), (d("2024-02-10"), "BBB", 3, 1)])
    ).orderBy("factor_from").collect()
    assert [(r.factor_from, r.factor_to, r.split_cum_factor) for r in iv] == [
        (d("2024-01-10"), d("2024-02-10"), 6.0),
        (d("2024-02-10"), d("9999-12-31"), 2.0),
    ]


def test_factor_rounds_to_six_places(spark):
    hist = [{"SECID": "CCC", "dt": d("2024-01-02")}]
    assert _factors(spark, hist, [(d("2024-01-01"), "CCC", 3, 1)])[("CCC", d("2024-01-02"))] == 0.333333


def test_fact_keeps_official_close_and_maps_currency(spark):
    hist = [
        # a halt before a split: no last trade, official close present
        {"SECID": "HALT", "dt": d("2024-01-02"), "CLOSE": None, "LEGALCLOSEPRICE": 100.0, "VOLUME": 0.0},
        {"SECID": "USDX", "dt": d("2024-01-02"), "LEGALCLOSEPRICE": None, "CURRENCYID": "USD"},
        {"SECID": None, "dt": d("2024-01-02"), "LEGALCLOSEPRICE": 5.0, "CURRENCYID": None},
    ]
    fact = {r.sec_id: r for r in build_fact_rows(history(spark, hist), splits(spark, []), "EXM", RUN).collect()}
    assert fact["HALT"].close_price == 100.0 and fact["HALT"].currency == "RUB"
    assert fact["USDX"].close_price is None and fact["USDX"].currency == "USD"
    assert fact[None].price_key is None and fact[None].currency is None
    assert fact["HALT"].price_key == "EXM|HALT|2024-01-02"


def test_exact_copies_count_once_other_repeats_stay(spark):
    row = {"SECID": "DUP", "dt": d("2024-01-02"), "LEGALCLOSEPRICE": 1.0, "VOLUME": 10.0}
    other = dict(row, VOLUME=11.0)
    fact = build_fact_rows(history(spark, [row, row, other]), splits(spark, []), "EXM", RUN)
    assert fact.count() == 2


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.sampled_from([1, 2, 3, 5, 10]), st.sampled_from([1, 2, 3, 5, 10])),
        min_size=0,
        max_size=5,
    ),
    st.lists(st.integers(0, 60), min_size=1, max_size=8, unique=True),
)
def test_factor_equals_brute_force_product(spark, split_specs, day_offsets):
    base = d("2024-01-01")
    split_rows = list({(base + _dt.timedelta(o), "T", b, a) for o, b, a in split_specs})
    hist = [{"SECID": "T", "dt": base + _dt.timedelta(o)} for o in day_offsets]
    got = _factors(spark, hist, split_rows)
    for o in day_offsets:
        day = base + _dt.timedelta(o)
        num = math.prod(a for sd, _, b, a in split_rows if sd <= day)
        den = math.prod(b for sd, _, b, a in split_rows if sd <= day)
        assert got[("T", day)] == round(num / den, 6)
        # a later split never changes an earlier factor
        earlier_only = [r for r in split_rows if r[0] <= day]
        assert _factor_of(earlier_only, day) == got[("T", day)]


def _factor_of(rows, day):
    num = math.prod(a for sd, _, b, a in rows if sd <= day)
    den = math.prod(b for sd, _, b, a in rows if sd <= day)
    return round(num / den, 6)
