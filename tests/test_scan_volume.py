"""A refresh opens no file of a day before its window, and the reported volume says so."""

from __future__ import annotations

import os

from rows import d, history, splits, ts

from quotemart.plans import fact_jobs, scan_volume
from quotemart.schemas import RAW_HISTORY
from quotemart.sources import raw, tables

DAYS = [f"2026-04-{n:02d}" for n in range(1, 21)]


def stored(spark, tmp_path):
    landed, fact = str(tmp_path / "history"), str(tmp_path / "fact")
    tables.write_daily(history(spark, [{"dt": d(day), "SECID": "A", "LEGALCLOSEPRICE": 1.0} for day in DAYS]), landed)
    rows = spark.read.schema(RAW_HISTORY).parquet(landed)
    fact_jobs.full_build(spark, rows, splits(spark, []), fact, "EXM", ts("2026-04-21 06:00:00"))
    return rows, landed, fact


def sizes(root, column, first):
    """Bytes of every data file below the day folders from ``first`` on."""
    return [
        os.path.getsize(os.path.join(folder, f))
        for folder, _, files in os.walk(root) for f in files
        if f.endswith(".parquet") and folder.rsplit(f"{column}=", 1)[-1] >= first
    ]


def test_volume_is_that_of_the_window_files(spark, tmp_path):
    rows, landed, fact = stored(spark, tmp_path)
    report = {r.table_name: r for r in scan_volume.refresh_scan_volume(spark, rows, fact).collect()}
    for name, root, column in (("history", landed, "dt"), ("fact", fact, "trade_date")):
        total, window = sizes(root, column, DAYS[0]), sizes(root, column, "2026-04-13")
        got = report[name]
        assert got.window_start == d("2026-04-13")
        assert (got.days_total, got.days_window, got.rows_total, got.rows_window) == (20, 8, 20, 8)
        assert (got.files_total, got.files_window) == (len(total), len(window)) == (20, 8)
        assert (got.bytes_total, got.bytes_window) == (sum(total), sum(window))
        assert got.byte_share == sum(window) / sum(total)


def test_a_refresh_opens_no_file_before_its_window(spark, tmp_path):
    rows, landed, fact = stored(spark, tmp_path)
    for root, column in ((landed, "dt"), (fact, "trade_date")):
        for folder, _, files in os.walk(root):
            if f"{column}=" in folder and folder.rsplit(f"{column}=", 1)[-1] < "2026-04-13":
                for name in files:
                    if name.endswith(".parquet"):
                        os.truncate(os.path.join(folder, name), 3)  # opening this file would fail
    run = fact_jobs.refresh_window(spark, rows, splits(spark, []), fact, "EXM", ts("2026-04-22 06:00:00"))
    assert run.window_start == d("2026-04-13")
    late = fact_jobs.read_partitions(spark, fact, fact_jobs.DAILY, [d(day) for day in DAYS[12:]])
    assert {r.updated_at for r in late.collect()} == {ts("2026-04-22 06:00:00").replace(tzinfo=None)}


def test_all_figures_of_a_table_come_from_one_read(spark, tmp_path):
    rows, _, _ = stored(spark, tmp_path)
    report = scan_volume.table_scan_volume("history", rows, None, "dt", d("2026-04-13"))
    assert "FileScan" not in report._jdf.queryExecution().executedPlan().toString()
    assert (report.first().files_total, report.first().rows_total) == (20, 20)


def test_a_table_of_many_days_is_listed_by_few_tasks(spark, tmp_path):
    landed, sc = str(tmp_path / "history"), spark.sparkContext
    days = [f"2026-{month:02d}-{n:02d}" for month in (3, 4, 5) for n in range(1, 29)]
    tables.write_daily(history(spark, [{"dt": d(day), "SECID": "A"} for day in days]), landed)
    sc.setJobGroup("listing", "open a table of many days")
    try:
        rows = raw.read_raw(spark, landed, RAW_HISTORY)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * sc.defaultParallelism < len(days)
    assert rows.count() == len(days)
