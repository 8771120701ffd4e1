"""Type 2 history of securities: golden cases, refusals and replay against step-by-step application."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F
from rows import d, listing, ts

from quotemart.operators import quality, scd2
from quotemart.schemas import SNAPSHOT
from quotemart.sources import raw

EXM = "EXM"


def _load(when: str, rows: list[dict]) -> list[dict]:
    return [dict(r, _extracted_at=ts(when)) for r in rows]


def _listed(sec: str, **kw) -> dict:
    base = {"SECID": sec, "SHORTNAME": sec.title(), "NAME": f"{sec} plc", "history_from": d("2020-01-01")}
    base.update(kw)
    return base


def _replay(spark, rows):
    return scd2.replay_snapshot(scd2.listing_states(listing(spark, rows), EXM))


def _versions(snap):
    return sorted((r.sec_id, r.valid_from, r.valid_to, r.short_name) for r in snap.collect())


def test_moving_last_date_opens_no_version(spark):
    rows = _load("2026-09-01 00:05:00", [_listed("AAA", history_till=d("2026-08-31"))]) + _load(
        "2026-09-08 00:05:00", [_listed("AAA", history_till=d("2026-09-07"))]
    )
    snap = _replay(spark, rows).collect()
    assert len(snap) == 1
    assert snap[0].listing_till_date == d("9999-12-31")
    assert snap[0].valid_to == _dt.datetime(9999, 12, 31)


def test_rename_closes_and_opens_at_the_load_time(spark):
    rows = _load("2026-09-01 00:05:00", [_listed("AAA", history_till=d("2026-08-31"))]) + _load(
        "2026-09-08 00:05:00", [_listed("AAA", SHORTNAME="Aaa ", history_till=d("2026-09-07"))]
    )
    v = _versions(_replay(spark, rows))
    t1, t2 = _dt.datetime(2026, 9, 1, 0, 5), _dt.datetime(2026, 9, 8, 0, 5)
    assert v == [("AAA", t1, t2, "Aaa"), ("AAA", t2, _dt.datetime(9999, 12, 31), "Aaa ")]


def test_vanish_and_return_leaves_a_gap(spark):
    keep = _listed("KEEP", history_till=d("2026-09-01"))
    rows = (
        _load("2026-09-01 00:05:00", [keep, _listed("SBER", history_till=d("2026-08-01"))])
        + _load("2026-09-08 00:05:00", [keep])
        + _load("2026-09-15 00:05:00", [keep, _listed("SBER", history_till=d("2026-08-01"))])
    )
    snap = _replay(spark, rows)
    sber = [v for v in _versions(snap) if v[0] == "SBER"]
    assert [(a, b) for _, a, b, _ in sber] == [
        (_dt.datetime(2026, 9, 1, 0, 5), _dt.datetime(2026, 9, 8, 0, 5)),
        (_dt.datetime(2026, 9, 15, 0, 5), _dt.datetime(9999, 12, 31)),
    ]
    dim = scd2.dim_security(snap, ts("2026-10-01 00:00:00"))
    gaps = quality.version_gaps(dim).collect()
    assert [(g.gap_from, g.gap_to) for g in gaps] == [(_dt.datetime(2026, 9, 8, 0, 5), _dt.datetime(2026, 9, 15, 0, 5))]
    assert quality.check_versions_do_not_overlap(dim).count() == 0
    changes = {r.security_key: r.changed for r in quality.version_changes(dim).collect()}
    assert list(changes.values()) == [[]]
    churn = {r.load_ts: (r.new, r.changed, r.returned, r.vanished) for r in quality.listing_churn(dim).collect()}
    assert churn == {
        _dt.datetime(2026, 9, 1, 0, 5): (2, 0, 0, 0),
        _dt.datetime(2026, 9, 8, 0, 5): (0, 0, 0, 1),
        _dt.datetime(2026, 9, 15, 0, 5): (0, 0, 1, 0),
    }


def test_load_with_a_security_twice_is_refused(spark):
    good = _load("2026-09-01 00:05:00", [_listed("AAA", history_till=d("2026-08-31"))])
    bad = _load(
        "2026-09-08 00:05:00",
        [_listed("AAA", history_till=d("2026-09-07")), _listed("AAA", SHORTNAME="Other", history_till=d("2026-09-07"))],
    )
    snap = _replay(spark, good + bad).collect()
    assert len(snap) == 1 and snap[0].valid_from == _dt.datetime(2026, 9, 1, 0, 5)
    state = scd2.listing_states(listing(spark, bad), EXM)
    with pytest.raises(scd2.LoadRefused):
        scd2.snapshot_step(_replay(spark, good), state, ts("2026-09-08 00:05:00"))


def test_empty_load_is_refused(spark):
    empty = spark.createDataFrame([], scd2.listing_states(listing(spark, _load("2026-09-01 00:05:00", [_listed("A")])), EXM).schema)
    with pytest.raises(scd2.LoadRefused):
        scd2.snapshot_step(spark.createDataFrame([], SNAPSHOT), empty, ts("2026-09-01 00:05:00"))


def test_ignore_keeps_versions_of_missing_securities(spark):
    first = _load("2026-09-01 00:05:00", [_listed("AAA"), _listed("BBB")])
    snap = _replay(spark, first)
    state = scd2.listing_states(listing(spark, _load("2026-09-08 00:05:00", [_listed("AAA")])), EXM)
    kept = scd2.snapshot_step(snap, state, ts("2026-09-08 00:05:00"), hard_deletes="ignore")
    assert kept.where(F.col("valid_to") == F.lit(_dt.datetime(9999, 12, 31))).count() == 2
    closed = scd2.snapshot_step(snap, state, ts("2026-09-08 00:05:00"))
    assert closed.where(F.col("valid_to") == F.lit(_dt.datetime(9999, 12, 31))).count() == 1


def test_replay_equals_loads_applied_one_by_one(spark, data_dir):
    listing_df = raw.read_listing(spark, os.path.join(data_dir, "sf0.001"))
    loads = sorted(r[0] for r in listing_df.select("_extracted_at").distinct().collect())
    snap = spark.createDataFrame([], SNAPSHOT)
    for when in loads:
        state = scd2.listing_state(listing_df, EXM, when)
        snap = spark.createDataFrame(scd2.snapshot_step(snap, state, when).collect(), SNAPSHOT)
    replayed = scd2.replay_snapshot(scd2.listing_states(listing_df, EXM))
    cols = [c for c in SNAPSHOT.names]
    assert sorted(map(tuple, snap.select(cols).collect())) == sorted(map(tuple, replayed.select(cols).collect()))


def test_rerun_of_the_same_load_changes_nothing(spark, data_dir):
    listing_df = raw.read_listing(spark, os.path.join(data_dir, "sf0.01"))
    snap = scd2.replay_snapshot(scd2.listing_states(listing_df, EXM))
    latest = listing_df.agg(F.max("_extracted_at")).first()[0]
    again = scd2.snapshot_step(snap, scd2.listing_state(listing_df, EXM, latest), latest + _dt.timedelta(days=1))
    parity = quality.snapshot_parity(snap, again).first()
    assert parity.same and parity.changed_keys == 0


def test_new_tracked_column_opens_no_version(spark, data_dir):
    listing_df = raw.read_listing(spark, os.path.join(data_dir, "sf0.01"))
    snap = scd2.replay_snapshot(scd2.listing_states(listing_df, EXM))
    state = scd2.listing_states(listing_df.where(F.col("_extracted_at") == listing_df.agg(F.max("_extracted_at")).first()[0]), EXM, extra=["market"])
    added = scd2.add_tracked_column(snap, state, "market")
    assert added.count() == snap.count()
    closed = added.where(F.col("valid_to") != F.lit(_dt.datetime(9999, 12, 31)))
    assert closed.where(F.col("market").isNotNull()).count() == 0
    latest = listing_df.agg(F.max("_extracted_at")).first()[0]
    nxt = scd2.snapshot_step(added, state, latest + _dt.timedelta(days=1), tracked=scd2.TRACKED_COLUMNS + ["market"])
    assert nxt.count() == added.count()


def test_refused_latest_load_leaves_the_snapshot_in_query_and_sql(spark):
    import duckdb
    from oracle import rows_equal

    from quotemart.plans import catalog
    from quotemart.plans.plain_sql import plain_sql
    from quotemart.session import work_dir

    first = _load("2026-09-01 00:05:00", [_listed("AAA", history_till=d("2026-08-31")), _listed("BBB")])
    repeated = _load(
        "2026-09-08 00:05:00",
        [_listed("AAA", history_till=d("2026-09-07")), _listed("AAA", SHORTNAME="Other", history_till=d("2026-09-07"))],
    )
    root = work_dir(spark, "refused")
    listing(spark, first + repeated).write.parquet(f"{root}/listing_loads.parquet")
    got = catalog.scd2_snapshot_step(spark, root).collect()
    assert len(got) == 2 and all(r.valid_from == _dt.datetime(2026, 9, 1, 0, 5) for r in got)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW listing_loads AS SELECT * FROM read_parquet('{root}/listing_loads.parquet/*.parquet')")
    ok, msg = rows_equal(got, con.execute(plain_sql()["scd2_snapshot_step"]).fetchall())
    assert ok, msg
    parity = catalog.dimension_rerun_parity(spark, root).first()
    assert parity.same
