"""Checks of staged tables, chart series, split evidence and the site's exports on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from rows import d, history, listing, splits, ts

from quotemart.operators import scd2, staging, staging_checks
from quotemart.operators.fact import build_fact_rows
from quotemart.operators.price_series import adjusted_price_history, split_price_evidence
from quotemart.plans import nightly, site_export

RUN = ts("2026-04-10 06:00:00")


def fact_of(spark, prices, raw_splits):
    rows = [{"dt": d(day), "SECID": sec, "LEGALCLOSEPRICE": close, **more} for day, sec, close, more in prices]
    return build_fact_rows(history(spark, rows), raw_splits, "EXM", RUN)


# ---------------------------------------------------------------- staged tables


def violations(report):
    return {f"{r.table_name}.{r.check_name}": r.violations for r in report.collect()}


def broken_tables(spark):
    """Every staged table with rows that break each of its checks (made up for the test)."""
    hist = history(spark, [{"dt": d("2026-04-01"), "SECID": "A"}] * 2 + [{"dt": d("2026-04-01"), "SECID": None}])
    # A null board or day comes only from a broken landing.
    hist = hist.unionByName(hist.limit(1).withColumns({"board": F.lit(None).cast("string"), "dt": F.lit(None).cast("date")}))
    one, two = ts("2026-04-01 01:00:00"), ts("2026-04-02 01:00:00")
    loads = listing(
        spark,
        [
            {"SECID": "A", "history_till": d("2026-04-01"), "_extracted_at": one},
            {"SECID": "A", "history_till": d("2026-04-02"), "_extracted_at": two},
            {"SECID": "B", "history_till": None, "_extracted_at": two},
            {"SECID": "B", "history_till": None, "_extracted_at": two},
            {"SECID": None, "board": None, "_extracted_at": two},
        ],
    )
    spl = splits(spark, [(d("2026-04-01"), "A", 1, 2), (d("2026-04-01"), "A", 1, 0), (None, "B", -1, 2)])
    spl = spl.unionByName(spl.limit(1).withColumns({"secid": F.lit("C"), "engine": F.lit(None).cast("string")}))
    snapshot = spark.createDataFrame([("v", "EXM|A"), ("v", None), (None, "EXM|B")], "version_id string, security_id string")
    return {
        "history": staging.stage_history(hist),
        "listing": staging.stage_listing(loads),
        "splits": staging.stage_splits(spl),
        "listing_state": scd2.listing_states(loads, "EXM"),
        "snapshot": snapshot,
    }


def test_every_check_of_the_staged_tables_can_fail(spark):
    assert violations(staging_checks.staging_quality_gate(broken_tables(spark))) == {
        "history.unique_history_key": 2,
        "history.not_null_history_key": 2,
        "history.not_null_board": 1,
        "history.not_null_dt": 1,
        "history.not_null_sec_id": 1,
        "listing.unique_listing_key": 2,
        "listing.not_null_listing_key": 1,
        "listing.not_null_board": 1,
        "splits.unique_split_key": 2,
        "splits.not_null_split_key": 1,
        "splits.not_null_engine": 1,
        "splits.not_null_trade_date": 1,
        "splits.ratio_positive": 2,
        "listing_state.unique_security_id": 2,
        "listing_state.not_null_security_id": 1,
        "listing_state.not_null_listing_till_date": 3,
        "snapshot.unique_version_id": 2,
        "snapshot.not_null_version_id": 1,
        "snapshot.not_null_security_id": 1,
    }


def test_an_error_stops_only_the_marts_its_table_feeds(spark):
    tables = broken_tables(spark)
    sound = staging.stage_history(history(spark, [{"dt": d("2026-04-01"), "SECID": "A"}]))
    report = staging_checks.staging_quality_gate({"history": sound, "listing": tables["listing"]})
    assert len(staging_checks.require_staged(report, "fct_price_daily")) == 8
    with pytest.raises(staging_checks.StagingRefused, match="listing.unique_listing_key=2"):
        staging_checks.require_staged(report, "dim_security")


def test_a_night_checks_only_what_it_has_just_landed(spark, tmp_path):
    old, new = ({"dt": d(day), "SECID": "A"} for day in ("2026-03-01", "2026-04-09"))
    for folder, rows in (("sound", [old, old, new]), ("broken", [old, new, new])):
        history(spark, rows).write.parquet(f"{tmp_path}/{folder}/trade_history.parquet")
        splits(spark, [(d("2026-04-01"), "A", 1, 2)]).write.parquet(f"{tmp_path}/{folder}/splits.parquet")
    nightly.check_staged_prices(spark, f"{tmp_path}/sound", d("2026-04-10"))
    with pytest.raises(staging_checks.StagingRefused, match="history.unique_history_key=2"):
        nightly.check_staged_prices(spark, f"{tmp_path}/broken", d("2026-04-10"))

    first, last = ts("2026-04-01 01:00:00"), ts("2026-04-08 01:00:00")
    load = [{"SECID": "A", "history_till": d("2026-04-01"), "_extracted_at": t} for t in (first, first, last)]
    listing(spark, load).write.parquet(f"{tmp_path}/sound/listing_loads.parquet")
    listing(spark, load + load[2:]).write.parquet(f"{tmp_path}/broken/listing_loads.parquet")
    nightly.check_staged_listing(spark, f"{tmp_path}/sound", "EXM")
    with pytest.raises(staging_checks.StagingRefused, match="listing.unique_listing_key=2"):
        nightly.check_staged_listing(spark, f"{tmp_path}/broken", "EXM")


def test_empty_staged_tables_pass(spark):
    report = staging_checks.staging_quality_gate({"history": staging.stage_history(history(spark, []))})
    assert {(r.violations, r.status) for r in report.collect()} == {(0, "pass")}


# ---------------------------------------------------------------- chart series


def test_a_series_is_in_the_share_units_of_its_last_day(spark):
    spl = splits(spark, [(d("2026-04-02"), "A", 1, 10), (d("2026-04-04"), "A", 1, 2)])
    prices = [("2026-04-01", "A", 100.0, {}), ("2026-04-02", "A", 10.0, {}), ("2026-04-03", "A", None, {}), ("2026-04-04", "A", 5.0, {})]
    prices += [(f"2026-04-0{n}", "B", 7.0, {}) for n in range(1, 7)]
    fact = fact_of(spark, prices, spl)

    def series(**more):
        rows = adjusted_price_history(fact, spl, "EXM", **more).orderBy("trade_date").collect()
        return [(r.sec_id, r.trade_date.day, r.close_price, r.adjusted_close) for r in rows]

    # A row's factor counts the splits up to its day; the split ticker is chosen although B has more rows.
    assert series() == [("A", 1, 100.0, 5.0), ("A", 2, 10.0, 5.0), ("A", 3, None, None), ("A", 4, 5.0, 5.0)]
    assert series(as_of=d("2026-04-03"), date_from=d("2026-04-02")) == [("A", 2, 10.0, 10.0), ("A", 3, None, None)]
    assert series(as_of=d("2026-04-01")) == [("A", 1, 100.0, 100.0)]
    assert series(sec_id="B", date_till=d("2026-04-01")) == [("B", 1, 7.0, 7.0)]
    assert series(sec_id="none") == []
    assert adjusted_price_history(fact.limit(0), spl, "EXM").collect() == []


# ---------------------------------------------------------------- evidence about splits


@pytest.mark.parametrize("bound", [None, 1_000_000])
def test_nearest_closes_of_a_split_equal_a_plain_search(spark, bound):
    draw = random.Random(5)
    days = [f"2026-04-{n:02d}" for n in range(1, 29)]
    prices = [
        (day, sec, draw.choice([None, 0.0, 1.0, 2.0, 5.0]), {"board": board})
        for sec in "ABC" for day in days for board in ("TQBR", "TQTF") if draw.random() < 0.3
    ]
    published = [(d(draw.choice(days)), draw.choice("ABCD"), draw.randint(1, 3), draw.randint(1, 9)) for _ in range(25)]
    spl = splits(spark, published + [(d("2027-01-01"), "A", 1, 3), (d("2026-04-09"), "A", 0, 3), (None, "B", 1, 2)])
    fact = fact_of(spark, prices, spl)
    got = {(r.sec_id, r.split_date): tuple(r)[3:8] for r in split_price_evidence(spl, fact, "EXM", bound).collect()}

    filled = [(r.sec_id, r.trade_date, r.extracted_at, r.board, r.close_price) for r in fact.collect() if r.close_price is not None]
    assert set(got) == {(sec, day) for day, sec, _, _ in published} | {("A", d("2027-01-01"))}
    for (sec, day), found in got.items():
        before = max((r[1:] for r in filled if r[0] == sec and r[1] < day), default=(None,) * 4)
        later = [r[1:] for r in filled if r[0] == sec and r[1] >= day]
        after = max((r for r in later if r[0] == min(later)[0]), default=(None,) * 4)
        ratio = before[3] / after[3] if before[3] is not None and after[3] else None
        assert found == (before[0], before[3], after[0], after[3], ratio), (sec, day)


# ---------------------------------------------------------------- site export


def dimension(spark, names):
    loaded = ts("2026-04-09 01:00:00")
    rows = [{"SECID": sec, "SHORTNAME": name, "NAME": name, "history_till": d(till), "_extracted_at": loaded} for sec, name, till in names]
    return scd2.dim_security(scd2.replay_snapshot(scd2.listing_states(listing(spark, rows), "EXM")), RUN)


def gate(spark, status):
    return spark.createDataFrame([("a_check", status)], "check_name string, status string")


def test_a_held_back_export_keeps_its_last_published_state(spark, tmp_path):
    root, none = str(tmp_path), splits(spark, [])
    listed = [("A", "old", "2026-04-09"), ("NEW", "never traded", "2026-04-09"), ("GONE", "delisted", "2025-01-01")]
    fact = fact_of(spark, [("2026-04-01", "A", 1.0, {}), ("2026-04-02", "A", None, {}), ("2026-04-02", "GONE", 3.0, {})], none)
    good, bad = gate(spark, "warn"), gate(spark, "error")
    assert site_export.published_export(spark, f"{root}/names") is None
    site_export.publish_site_quotes(fact, dimension(spark, listed), good, good, root, RUN)

    def shown():
        names, prices = (site_export.published_export(spark, f"{root}/{part}") for part in ("names", "prices"))
        rows = site_export.site_quotes(names, prices).orderBy("sec_id").collect()
        return [(r.sec_id, r.short_name, r.price_date and r.price_date.day, r.close_price) for r in rows]

    # The last day counts even without a price, and a security that never traded is shown too.
    assert shown() == [("A", "old", 2, None), ("NEW", "never traded", None, None)]

    later = fact_of(spark, [("2026-04-03", "A", 8.0, {})], none)
    renamed = dimension(spark, [("A", "renamed", "2026-04-09")])
    names, prices = site_export.publish_site_quotes(later, renamed, bad, good, root, RUN)
    assert (names.published, prices.published) == (True, False)
    assert shown() == [("A", "renamed", 2, None)]
    names, prices = site_export.publish_site_quotes(later, dimension(spark, listed), good, bad, root, RUN)
    assert (names.published, prices.published) == (False, True)
    assert shown() == [("A", "renamed", 3, 8.0)]
