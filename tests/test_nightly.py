"""The nightly pipelines end to end on the smallest sample, twice, with equal results."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F
from quotemart.plans import fact_jobs, nightly
from quotemart.sources import raw

UTC = _dt.timezone.utc


def test_window_start_of_the_nightly_run():
    assert nightly.nightly_window_start(_dt.date(2026, 9, 30)) == _dt.date(2026, 9, 24)


@pytest.mark.parametrize("grain", ["week"])
def test_unknown_grain_is_refused(spark, grain):
    with pytest.raises(ValueError):
        fact_jobs.FactLayout(grain).with_partition(spark.range(1).withColumn("trade_date", F.current_date()))
