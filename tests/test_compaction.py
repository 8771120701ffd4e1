"""Packing daily history files: the same rows in fewer files, and days that are loaded again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from rows import d, history

from quotemart.plans import compaction
from quotemart.schemas import RAW_HISTORY
from quotemart.sources import tables


def landed(spark, tmp_path, rows):
    path = str(tmp_path / "daily")
    tables.write_daily(history(spark, rows), path)
    return path


# Made-up prices over two months and two boards, with a repeated row and a row without a ticker.
ROWS = [
    {"dt": d("2026-03-30"), "SECID": "AAA", "LEGALCLOSEPRICE": 1.5, "SHORTNAME": " a "},
    {"dt": d("2026-03-30"), "SECID": "AAA", "LEGALCLOSEPRICE": 1.5, "SHORTNAME": " a "},
    {"dt": d("2026-03-31"), "SECID": None, "LEGALCLOSEPRICE": None},
    {"dt": d("2026-04-01"), "SECID": "AAA", "LEGALCLOSEPRICE": 2.0},
    {"dt": d("2026-04-02"), "SECID": "BBB", "LEGALCLOSEPRICE": 3.0},
    {"dt": d("2026-04-02"), "SECID": "BBB", "LEGALCLOSEPRICE": 3.0, "board": "TQTF"},
]


def same_rows(left, right) -> bool:
    left, right = left.select(*RAW_HISTORY.fieldNames()), right.select(*RAW_HISTORY.fieldNames())
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def data_files(path):
    return sorted((f, os.stat(os.path.join(p, f)).st_mtime_ns) for p, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))


def test_packed_rows_are_the_daily_rows_and_a_second_run_rewrites_nothing(spark, tmp_path):
    daily, packed = landed(spark, tmp_path, ROWS), str(tmp_path / "packed")
    done = compaction.compact_history(spark, daily, packed)
    assert done.rewritten and done.seconds_before > 0 and done.seconds_after > 0
    got = sorted((r.board, str(r.month), r.days, r.rows, r.files_before, r.files_after) for r in done.report.collect())
    assert got == [("TQBR", "2026-03-01", 2, 3, 2, 1), ("TQBR", "2026-04-01", 2, 2, 2, 1), ("TQTF", "2026-04-01", 1, 1, 1, 1)]
    assert same_rows(compaction.landed_history(spark, daily, packed), history(spark, ROWS))
    before = data_files(packed)
    again = compaction.compact_history(spark, daily, packed)
    assert not again.rewritten and data_files(packed) == before
    assert sorted(again.report.collect()) == sorted(done.report.collect())


def test_large_months_keep_several_files_of_whole_days(spark, tmp_path):
    daily, packed = landed(spark, tmp_path, ROWS), str(tmp_path / "packed")
    spread = compaction.pack_days(spark.read.schema(RAW_HISTORY).parquet(daily), file_bytes=1)
    assert same_rows(spread, history(spark, ROWS))
    report = compaction.compact_history(spark, daily, packed, file_bytes=1).report
    assert report.where("files_after < 1 OR files_after > files_before").isEmpty()


def test_different_rows_keep_readers_on_the_daily_files(spark, tmp_path, monkeypatch):
    daily, packed = landed(spark, tmp_path, ROWS), str(tmp_path / "packed")
    whole = compaction.pack_days
    monkeypatch.setattr(compaction, "pack_days", lambda rows, size: whole(rows, size).dropDuplicates())
    with pytest.raises(compaction.RowsDiffer):
        compaction.compact_history(spark, daily, packed)
    assert same_rows(compaction.landed_history(spark, daily, packed), history(spark, ROWS))


def test_a_day_loaded_again_replaces_only_its_own_rows(spark, tmp_path):
    daily, packed = landed(spark, tmp_path, ROWS), str(tmp_path / "packed")
    compaction.compact_history(spark, daily, packed)
    anew = [{"dt": d("2026-04-02"), "SECID": "CCC", "LEGALCLOSEPRICE": 9.0}]
    compaction.replace_days(spark, history(spark, anew), packed)
    want = history(spark, ROWS[:4] + ROWS[5:] + anew)
    assert same_rows(compaction.landed_history(spark, daily, packed), want)


def test_dates_skip_the_folders_of_other_months(spark, tmp_path):
    daily, packed = landed(spark, tmp_path, ROWS), str(tmp_path / "packed")
    compaction.compact_history(spark, daily, packed)
    for folder, _, files in os.walk(packed):
        if "month=2026-03-01" in folder:
            for name in files:
                if name.endswith(".parquet"):
                    os.truncate(os.path.join(folder, name), 3)  # opening this file would fail
    late = compaction.landed_history(spark, daily, packed, d("2026-04-01"), d("2026-04-01"))
    assert [r.SECID for r in late.collect()] == ["AAA"]
    assert late.where(F.col("dt") != d("2026-04-01")).isEmpty()


def test_months_are_written_by_several_tasks(spark, tmp_path):
    daily, packed = landed(spark, tmp_path, ROWS), str(tmp_path / "packed")
    compaction.compact_history(spark, daily, packed)
    assert len({name.split("-")[1] for name, _ in data_files(packed)}) > 1
