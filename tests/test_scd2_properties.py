"""Properties of the type 2 history over random load sequences (listings made up for the tests)."""

from __future__ import annotations

import datetime as _dt

from hypothesis import given, settings
from hypothesis import strategies as st
from rows import listing

from quotemart.operators import quality, scd2
from quotemart.schemas import SNAPSHOT

UTC = _dt.timezone.utc
TICKERS = ["AAA", "BBB", "CCC"]

# One load: for each ticker, absent (None) or present with a short name and a last date offset.
load_strategy = st.lists(
    st.one_of(st.none(), st.tuples(st.sampled_from(["x", "y", "x "]), st.integers(0, 2))),
    min_size=len(TICKERS),
    max_size=len(TICKERS),
)


def _rows(loads):
    out = []
    for i, load in enumerate(loads):
        when = _dt.datetime(2026, 1, 1, tzinfo=UTC) + _dt.timedelta(days=7 * i)
        for ticker, spec in zip(TICKERS, load):
            if spec is None:
                continue
            name, offset = spec
            till = _dt.date(2026, 1, 1) + _dt.timedelta(days=7 * i - offset)
            out.append({"SECID": ticker, "SHORTNAME": name, "NAME": None, "history_from": _dt.date(2020, 1, 1),
                        "history_till": till, "_extracted_at": when})
    return out


@settings(max_examples=8, deadline=None)
@given(st.lists(load_strategy, min_size=1, max_size=4))
def test_replay_never_overlaps_and_equals_steps(spark, loads):
    rows = _rows(loads)
    if not rows:
        return
    raw = listing(spark, rows)
    replayed = scd2.replay_snapshot(scd2.listing_states(raw, "EXM"))
    dim = scd2.dim_security(replayed, _dt.datetime(2026, 6, 1, tzinfo=UTC))
    assert quality.check_versions_do_not_overlap(dim).count() == 0
    assert quality.check_interval_ordered(dim).count() == 0

    snap = spark.createDataFrame([], SNAPSHOT)
    for when in sorted({r["_extracted_at"] for r in rows}):
        state = scd2.listing_state(raw, "EXM", when)
        snap = spark.createDataFrame(scd2.snapshot_step(snap, state, when).collect(), SNAPSHOT)
    cols = SNAPSHOT.names
    assert sorted(map(tuple, snap.select(cols).collect())) == sorted(map(tuple, replayed.select(cols).collect()))
