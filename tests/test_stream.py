"""The history stream upserts on the price key and survives a stop and restart."""

from __future__ import annotations

import datetime as _dt
import os

import rows
from pyspark.sql import functions as F

from quotemart.operators.fact import build_fact_rows
from quotemart.plans import catalog, fact_jobs
from quotemart.session import work_dir
from quotemart.sources import raw
from quotemart.streaming import fact_stream

MONTHLY = fact_jobs.FactLayout("month")


def _land(spark, history, folder, groups):
    group = F.date_trunc("year", F.col("_extracted_at"))
    for g in groups:
        history.where(group == F.lit(g)).write.mode("append").parquet(folder)


def _groups(history):
    group = F.date_trunc("year", F.col("_extracted_at"))
    return [r[0] for r in history.select(group.alias("g")).distinct().orderBy("g").collect()]


def test_restart_gives_the_same_result_as_one_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    history = raw.read_history(spark, root)
    splits = raw.read_splits(spark, root)
    landing = f"{work_dir(spark, 'landing')}/trade_history"
    groups = _groups(history)
    half = len(groups) // 2
    _land(spark, history, landing, groups[:half])
    base = work_dir(spark, "stream")
    store, ckpt = f"{base}/fact", f"{base}/ckpt"

    first = fact_stream.start_fact_stream(
        spark, landing, splits, store, ckpt, "EXM", catalog.RUN_TS, max_files_per_trigger=2, available_now=True, layout=MONTHLY
    )
    first.awaitTermination()
    # the query stops; more files land; it restarts from its checkpoint
    _land(spark, history, landing, groups[half:])
    again = fact_stream.start_fact_stream(spark, landing, splits, store, ckpt, "EXM", catalog.RUN_TS, layout=MONTHLY)
    again.awaitTermination()
    got = fact_stream.read_store(spark, store, MONTHLY)
    want = catalog.price_fact(spark, root)
    assert got.count() == want.select("price_key").distinct().count()
    cols = want.columns
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_replaying_a_batch_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    history = raw.read_history(spark, root).where(F.col("dt") >= F.lit(_dt.date(2026, 9, 1)))
    splits = raw.read_splits(spark, root)
    store = f"{work_dir(spark, 'replay')}/fact"
    fact_stream.apply_batch(spark, history, splits, store, "EXM", catalog.RUN_TS, MONTHLY)
    once = sorted(map(tuple, fact_stream.read_store(spark, store, MONTHLY).collect()))
    fact_stream.apply_batch(spark, history, splits, store, "EXM", catalog.RUN_TS, MONTHLY)
    assert sorted(map(tuple, fact_stream.read_store(spark, store, MONTHLY).collect())) == once


def test_rows_without_a_ticker_stay_together_by_board_and_load(spark):
    def fact(*found):
        made = [{"dt": rows.d("2026-09-01"), "SECID": None, "board": b, "LEGALCLOSEPRICE": c, "VOLUME": v, "_extracted_at": rows.ts(t)} for b, c, v, t in found]
        return build_fact_rows(rows.history(spark, made), rows.splits(spark, []), "EXM", rows.ts("2026-10-01 00:00:00"))

    early, late = "2026-09-02 00:05:00", "2026-09-03 00:05:00"
    stored = fact(("TQBR", 1.0, 1.0, early), ("SMAL", 2.0, 1.0, early))
    # The first two rows differ only in a column that the fact does not hold.
    batch = fact(("TQBR", 5.0, 1.0, late), ("TQBR", 5.0, 2.0, late), ("TQBR", 6.0, 1.0, late))
    once = fact_stream.upsert_latest(stored, batch)
    for merged in (once, fact_stream.upsert_latest(once, batch)):
        assert sorted((r["board"], r["close_price"]) for r in merged.collect()) == [("SMAL", 2.0), ("TQBR", 5.0), ("TQBR", 5.0), ("TQBR", 6.0)]
