"""Queries without a SQL statement: the approximate grain proof and the replayed fetch."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quotemart.plans import catalog
from quotemart.schemas import API_PAGES
from quotemart.sources import raw


def test_approximate_distinct_keys_within_two_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    approx = catalog.approx_grain_proof(spark, root).first()
    fact = catalog.price_fact(spark, root)
    exact = fact.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("price_key").alias("keys")).first()
    assert approx.rows == exact.rows
    assert abs(approx.approx_distinct_keys - exact["keys"]) <= 0.02 * exact["keys"]
    assert abs(approx.duplicate_share - (1 - approx.approx_distinct_keys / approx.rows)) < 1e-12


def test_fetch_returns_every_answer_of_every_run(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    names = ["endpoint", "market", "board", "req_date", "start", "attempt", "fetched_at", "http_status", "body"]
    fetched = catalog.fetch_exchange_pages(spark, root).select(*names).collect()
    pages = raw.read_pages(spark, root).select(*names).collect()
    runs = Counter((p.endpoint, p.market, p.board, p.req_date) for p in pages if p.start == 0 and p.attempt == 1)
    assert max(runs.values()) == 2
    assert sorted(map(tuple, fetched), key=repr) == sorted(map(tuple, pages), key=repr)


def test_replayed_fetch_is_stable_between_runs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    once = sorted(map(tuple, catalog.fetch_exchange_pages(spark, root).collect()), key=repr)
    again = sorted(map(tuple, catalog.fetch_exchange_pages(spark, root).collect()), key=repr)
    assert once == again


def test_fetch_keeps_apart_runs_that_overlap_in_time(spark, data_dir, tmp_path):
    recorded = raw.read_pages(spark, os.path.join(data_dir, "sf0.001"))
    copies = recorded.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(6))))
    pages = copies.withColumn("page_id", F.col("page_id") + 1_000_000 * F.col("copy")).drop("copy")
    # Made up for this test: one run needs a second page and two attempts for it, the other ends with its first page.
    body = lambda n: json.dumps({"history": {"columns": ["SECID"], "data": [[f"S{i}"] for i in range(n)]}})
    answers = [(0, 1, 200, 3), (0, 1, 200, 100), (100, 1, 504, 0), (100, 2, 200, 7)]
    at = dt.datetime(2026, 9, 2, tzinfo=dt.timezone.utc)
    made_up = [
        (i, "history", "shares", "TWICE", at.date(), start, attempt, at, status, body(n) if status == 200 else None)
        for i, (start, attempt, status, n) in enumerate(answers)
    ]
    pages = pages.unionByName(spark.createDataFrame(made_up, API_PAGES))
    pages.write.parquet(f"{tmp_path}/api_pages.parquet")
    fetched = catalog.fetch_exchange_pages(spark, str(tmp_path))
    pages = pages.select(fetched.columns)
    assert recorded.where("http_status <> 200").count() > 0
    assert sorted(map(tuple, fetched.collect()), key=repr) == sorted(map(tuple, pages.collect()), key=repr)
