"""The windowed upsert on rows without a key: a rerun must not add them again."""

from __future__ import annotations

import datetime as dt

from quotemart.operators.merge import merge_window

DAY, OTHER = dt.date(2026, 1, 5), dt.date(2026, 1, 2)
SCHEMA = "price_key string, exchange string, sec_id string, board string, trade_date date, close_price double"


def test_rows_without_a_key_are_replaced_as_a_group(spark):
    stored = spark.createDataFrame(
        [("k", "E", "A", "b", DAY, 1.0), (None, "E", None, "b", DAY, 2.0), (None, "E", None, "b", OTHER, 3.0)], SCHEMA
    )
    updates = spark.createDataFrame([("k", "E", "A", "b", DAY, 1.5), (None, "E", None, "b", DAY, 2.5)], SCHEMA)
    once = merge_window(stored, updates, [DAY, OTHER])
    again = merge_window(once, updates, [DAY, OTHER])
    want = [1.5, 2.5, 3.0]
    assert sorted(r["close_price"] for r in once.collect()) == want
    assert sorted(r["close_price"] for r in again.collect()) == want
