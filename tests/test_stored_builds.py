"""The build reports store their tables, keep what they replace and leave a report of their checks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quotemart.plans import catalog
from quotemart.sources import raw, tables


def _run_folder(df, table: str) -> str:
    """The folder of the run that stored ``df``, from the files it is read from."""
    return df.inputFiles()[0].split(f"/{table}/")[0]


def test_price_fact_is_stored_by_month_with_its_gate_report(spark, odd):
    fact = catalog.build_price_fact(spark, odd)
    run = _run_folder(fact, "fact")
    assert tables.is_complete(spark, f"{run}/fact")
    months = [n for n in tables.list_dirs(spark, f"{run}/fact") if n.startswith("trade_month=")]
    assert len(months) == fact.select(F.trunc("trade_date", "month")).distinct().count()
    report = spark.read.parquet(f"{run}/quality")
    assert report.count() == catalog.fact_quality_gate(spark, odd).count()


def test_dimension_is_stored_with_its_snapshot_and_gate_report(spark, small):
    dim = catalog.build_dim_security(spark, small)
    run = _run_folder(dim, "dimension")
    snapshot = spark.read.parquet(tables.latest_state_path(spark, f"{run}/snapshot"))
    assert dim.count() == snapshot.count() > 0
    assert spark.read.parquet(f"{run}/quality").where("status IS NOT NULL").count() > 0


def test_snapshot_reports_listing_rows_without_a_ticker(spark, odd):
    run = _run_folder(catalog.build_security_snapshot(spark, odd), "snapshot")
    left_out = spark.read.parquet(f"{run}/left_out")
    assert left_out.count() == raw.read_listing(spark, odd).where("SECID IS NULL").count()


def test_snapshot_step_keeps_the_state_before_it(spark, small):
    after = catalog.scd2_snapshot_step(spark, small)
    states = os.path.join(_run_folder(after, "snapshot"), "snapshot")
    assert len(tables.list_dirs(spark, states)) == 2
    assert after.inputFiles()[0].startswith(tables.latest_state_path(spark, states))
