"""Session helpers: work folders under the checkpoint folder and reliable lineage cuts."""

from __future__ import annotations

from quotemart.session import checkpoint_root, cut_lineage, work_dir


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_cut_lineage_keeps_the_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    cut = cut_lineage(df)
    assert sorted(map(tuple, cut.collect())) == sorted(map(tuple, df.collect()))
    assert "Scan ExistingRDD" in cut._jdf.queryExecution().executedPlan().toString() or "LogicalRDD" in cut._jdf.queryExecution().optimizedPlan().toString()
