"""Every named report plans without cross joins, unpartitioned windows or Python row evaluation."""

from __future__ import annotations

import os
import re

import pytest

from quotemart.plans import catalog

REPORTS = [
    n
    for n in dir(catalog)
    if not n.startswith("_")
    and callable(getattr(catalog, n))
    and getattr(getattr(catalog, n), "__code__", None) is not None
    and getattr(catalog, n).__code__.co_varnames[:2] == ("spark", "root")
    and n not in ("listing_boards", "load_history_pages", "load_listing_pages", "fetch_exchange_pages")
    and not n.startswith("materialized_")
]


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed as ``Window [functions], [order]``, i.e. without a partition spec."""
    bad = []
    for line in plan.splitlines():
        if not re.search(r"\bWindow \[", line):
            continue
        tail = line[line.rfind(" AS ") :]
        groups = re.findall(r"\[([^\]]*)\]", tail)
        if len(groups) == 1 and re.search(r"\b(ASC|DESC)\b", groups[0]):
            bad.append(line.strip())
    return bad


def test_lint_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    bad = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    good = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(_physical(bad))
    assert not unpartitioned_windows(_physical(good))


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_distributable(spark, data_dir, name):
    plan = _physical(getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert not unpartitioned_windows(plan)
