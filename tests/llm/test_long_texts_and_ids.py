"""Ids stay exact beside nulls, and long texts take time in proportion to their length.

All addresses and credentials here are made up for the tests.
"""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from quotemart.llm import context_tree, personal_data, repeated_passages, secret_scan, simhash

IDS = [None, 2**60 + 1, 2**53 + 1, 7]
JOBS = {
    "masked": personal_data.mask_personal_data,
    "personal data": personal_data.find_personal_data,
    "fingerprints": simhash.fingerprints,
    "repeats": repeated_passages.remove_repeats,
    "scores": lambda docs: context_tree.score_texts(docs, F.lit(True)),
    "secrets": secret_scan.scan,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_large_ids_survive_beside_a_null(spark, name):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in IDS], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in JOBS[name](docs).select("doc_id").collect()} == set(IDS)


def test_personal_data_in_long_texts():
    begun = time.monotonic()
    spaces = " " * 1_000_000
    assert personal_data.find_all(f"jane{spaces}(at){spaces}firm.example")[1] == [("email", 0, 2_000_020)]
    many = "someone@firm.example, " * 100_000 + "jane (at) firm.example"
    plain, found = personal_data.find_all(many)
    assert (len(plain), len(found)) == (100_000, 100_001)
    assert time.monotonic() - begun < 60


def test_many_secrets_in_one_text(spark):
    begun = time.monotonic()
    text = "see https://host.example/a and token=abcdefgh12 " * 50_000
    spans = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert len(spans) == 50_000
    assert all(text[s["start"] : s["end"]] == "token=abcdefgh12" for s in spans)
    assert time.monotonic() - begun < 60
