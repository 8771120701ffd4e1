"""Every check reports injected violations and passes clean input (rows are made up for the tests)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F
from rows import d, history, splits

from quotemart.operators import quality, scd2, staging
from quotemart.operators.fact import build_fact_rows
from quotemart.schemas import DIM_SECURITY

RUN = _dt.datetime(2026, 10, 1, 6, tzinfo=_dt.timezone.utc)
OPEN = _dt.datetime(9999, 12, 31, tzinfo=_dt.timezone.utc)


def _fact(spark, hist_rows, split_rows=()):
    return build_fact_rows(history(spark, hist_rows), splits(spark, list(split_rows)), "EXM", RUN)


def _dim(spark, rows):
    base = dict(exchange="EXM", board="TQBR", short_name="S", full_name=None, price_decimals=2,
                listing_from_date=d("2020-01-01"), listing_till_date=d("9999-12-31"), extracted_at=RUN, updated_at=RUN)
    out = []
    for r in rows:
        r = {**base, **r}
        r.setdefault("security_key", f"EXM|{r['sec_id']}|{r['valid_from']}")
        out.append(tuple(r[n] for n in DIM_SECURITY.names))
    return spark.createDataFrame(out, DIM_SECURITY)


def test_unique_and_not_null(spark):
    hist = [
        {"SECID": "A", "dt": d("2024-01-02"), "board": "TQBR"},
        {"SECID": "A", "dt": d("2024-01-02"), "board": "SMAL"},
        {"SECID": None, "dt": d("2024-01-02")},
    ]
    fact = _fact(spark, hist)
    dups = quality.duplicate_keys(fact, "price_key", "price_key").collect()
    assert [(r.key_value, r.occurrences) for r in dups] == [("EXM|A|2024-01-02", 2)]
    nulls = {r.column_name: r.null_rows for r in quality.check_not_null(fact, quality.FACT_REQUIRED).collect()}
    assert nulls == {"price_key": 1, "sec_id": 1}


def test_accepted_values_and_path(spark):
    hist = [
        {"SECID": "A", "dt": d("2024-01-02"), "CURRENCYID": "USD"},
        {"SECID": "B", "dt": d("2024-01-02"), "BOARDID": "tqbr", "board": "TQBR"},
        {"SECID": "C", "dt": d("2024-01-02"), "TRADEDATE": d("2024-01-01")},
        {"SECID": "D", "dt": d("2024-01-02"), "BOARDID": None, "board": "TQBR"},
    ]
    bad = quality.check_accepted_values(_fact(spark, hist), {"exchange": ["EXM"], "currency": ["RUB"]}).collect()
    assert [(r.column_name, r.value, r.rows) for r in bad] == [("currency", "USD", 1)]
    path = quality.check_path_matches_file(history(spark, hist)).collect()
    assert sorted(r.history_key for r in path) == ["2024-01-02|TQBR|B", "2024-01-02|TQBR|C", "2024-01-02|TQBR|D"]


def test_split_ratio_and_factor_positive(spark):
    spl = splits(spark, [(d("2024-01-01"), "A", 0, 1), (d("2024-01-01"), "B", None, 1), (d("2024-01-01"), "C", 1, 2)])
    assert [r.sec_id for r in quality.check_split_ratio_positive(spl).collect()] == ["A"]
    fact = _fact(spark, [{"SECID": "X", "dt": d("2024-01-02")}, {"SECID": "Y", "dt": d("2023-01-02")}])
    broken = fact.withColumn("split_cum_factor", F.lit(0.0))
    assert quality.check_factor_positive(fact).count() == 0
    assert quality.check_factor_positive(broken).count() == 2
    assert quality.check_factor_positive(broken, d("2024-01-01")).count() == 1


def test_null_price_with_volume_warns(spark):
    hist = [
        {"SECID": "CIAN", "dt": d("2021-11-05"), "LEGALCLOSEPRICE": None, "VOLUME": 14791.0, "NUMTRADES": 10.0},
        {"SECID": "KSGR", "dt": d("2021-11-05"), "LEGALCLOSEPRICE": None, "VOLUME": 0.0},
    ]
    raw_hist = history(spark, hist)
    fact = build_fact_rows(raw_hist, splits(spark, []), "EXM", RUN)
    out = quality.check_null_price_has_no_trades(fact, staging.stage_history(raw_hist)).collect()
    assert [(r.sec_id, r.volume) for r in out] == [("CIAN", 14791)]


def test_factor_matches_source_finds_late_split(spark):
    hist = [{"SECID": "A", "dt": d("2024-01-0" + str(i))} for i in range(1, 5)]
    hist += [{"SECID": "B", "dt": d("2024-01-04")}]
    fact = _fact(spark, hist)  # built before the split was known
    late = splits(spark, [(d("2024-01-03"), "A", 1, 10), (d("2024-01-01"), None, 1, 2)])
    out = quality.check_factor_matches_source(fact, late, "EXM").collect()
    assert [(r.trade_date, r.stored_factor, r.expected_factor) for r in out] == [
        (d("2024-01-03"), 1.0, 10.0),
        (d("2024-01-04"), 1.0, 10.0),
    ]
    bad_b = fact.withColumn("split_cum_factor", F.when(F.col("sec_id") == "B", 2.0).otherwise(F.col("split_cum_factor")))
    assert quality.check_factor_matches_source(bad_b, late, "EXM", d("2024-01-05")).count() == 2
    assert quality.check_factor_matches_source(bad_b, late, "EXM", d("2024-01-04")).count() == 3


def test_dimension_checks(spark):
    t1, t2, t3 = (_dt.datetime(2026, 9, i, tzinfo=_dt.timezone.utc) for i in (1, 8, 15))
    dim = _dim(
        spark,
        [
            dict(sec_id="OK", valid_from=t1, valid_to=OPEN),
            dict(sec_id="TWO", valid_from=t1, valid_to=OPEN),
            dict(sec_id="TWO", valid_from=t2, valid_to=OPEN),
            dict(sec_id="GONE", valid_from=t1, valid_to=t2),
            dict(sec_id="BACK", valid_from=t1, valid_to=t2, listing_from_date=d("2026-01-02"), listing_till_date=d("2026-01-01")),
            dict(sec_id="BACK", valid_from=t3, valid_to=OPEN),
        ],
    )
    assert sorted((r.sec_id, r.open_versions) for r in quality.check_one_open_version(dim).collect()) == [("GONE", 0), ("TWO", 2)]
    assert [r.security_key.split("|")[1] for r in quality.check_versions_do_not_overlap(dim).collect()] == ["TWO"]
    assert [r.security_key.split("|")[1] for r in quality.check_interval_ordered(dim).collect()] == ["BACK"]
    assert [(r.sec_id, r.gap_from, r.gap_to) for r in quality.version_gaps(dim).collect()] == [
        ("BACK", t2.replace(tzinfo=None), t3.replace(tzinfo=None))
    ]
    fact = _fact(spark, [{"SECID": s, "dt": d("2024-01-02")} for s in ("OK", "GONE", "NONE")])
    assert sorted(r.sec_id for r in quality.check_fact_coverage(fact, dim).collect()) == ["GONE", "NONE"]
    assert [(r.sec_id, r.fact_rows) for r in quality.check_relationships(fact, dim).collect()] == [("NONE", 1)]
    summary = quality.open_version_summary(dim).first()
    assert (summary.securities, summary.versions, summary.open_versions) == (4, 6, 4)
    assert scd2.current_securities(dim).count() == 4


def test_gates_count_and_decide(spark):
    t1 = _dt.datetime(2026, 9, 1, tzinfo=_dt.timezone.utc)
    dim = _dim(spark, [dict(sec_id="A", valid_from=t1, valid_to=OPEN)])
    hist = [
        {"SECID": "A", "dt": d("2024-01-02")},
        {"SECID": "A", "dt": d("2024-01-03"), "LEGALCLOSEPRICE": None, "VOLUME": 5.0},
    ]
    raw_hist = history(spark, hist)
    spl = splits(spark, [])
    fact = build_fact_rows(raw_hist, spl, "EXM", RUN)
    rep = {r.check_name: r for r in quality.fact_quality_gate(fact, dim, spl, staging.stage_history(raw_hist), "EXM").collect()}
    assert rep["null_price_has_no_trades"].status == "warn" and rep["null_price_has_no_trades"].violations == 1
    assert all(r.status == "pass" for n, r in rep.items() if n != "null_price_has_no_trades")
    quality.raise_on_error(quality.fact_quality_gate(fact, dim, spl, staging.stage_history(raw_hist), "EXM"))
    bad = fact.withColumn("currency", F.lit("USD"))
    rep = {r.check_name: r for r in quality.fact_quality_gate(bad, dim, spl, staging.stage_history(raw_hist), "EXM").collect()}
    assert rep["accepted_currency"].status == "error" and rep["accepted_currency"].violations == 2
    dim_rep = {r.check_name: r for r in quality.dimension_quality_gate(dim, fact, "EXM", ["TQBR"]).collect()}
    assert all(r.status == "pass" for r in dim_rep.values())
    dim_rep = {r.check_name: r for r in quality.dimension_quality_gate(dim, fact, "EXM", ["SMAL"]).collect()}
    assert dim_rep["accepted_board"].violations == 1


def test_gate_windows_row_checks_but_not_relationships(spark):
    t1 = _dt.datetime(2026, 9, 1, tzinfo=_dt.timezone.utc)
    dim = _dim(spark, [dict(sec_id="A", valid_from=t1, valid_to=OPEN)])
    hist = [
        {"SECID": "A", "dt": d("2024-01-02"), "CURRENCYID": None},
        {"SECID": "A", "dt": d("2024-03-02"), "CURRENCYID": None},
        {"SECID": "GHOST", "dt": d("2024-01-02")},
    ]
    raw_hist = history(spark, hist)
    spl = splits(spark, [])
    fact = build_fact_rows(raw_hist, spl, "EXM", RUN)
    staged = staging.stage_history(raw_hist)
    whole = {r.check_name: r.violations for r in quality.fact_quality_gate(fact, dim, spl, staged, "EXM").collect()}
    window = {
        r.check_name: r.violations
        for r in quality.fact_quality_gate(fact, dim, spl, staged, "EXM", window_start=d("2024-02-01")).collect()
    }
    assert whole["not_null_currency"] == 2 and window["not_null_currency"] == 1
    assert whole["relationships_sec_id"] == window["relationships_sec_id"] == 1
