"""Resampling, fill-in-the-middle and tokens against plain versions of the same queries.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quotemart.llm import byte_pair_encoding, fill_in_middle, importance_resampling, queries

BIG = 2**60 + 1
SCHEMA = "doc_id long, text string, rank string, form string, pieces string"


def texts() -> list[str | None]:
    rng = random.Random(7)
    words = "Stone the river-bank of é漢字 don't 12,5 <|endoftext|> paper\tGarden  \n end".split(" ")
    made = [" ".join(rng.choice(words) for _ in range(rng.randrange(80))) for _ in range(60)]
    odd = [None, "", " \n\t ", "one", "  lead", "trail \n", "has <P> inside", "<", "a" * 30_000, "x " * 50_000, "\x00\x1c\x85  \U0001f600"]
    return made + odd + made[:5]


def table(spark, folder, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    table(spark, path, "documents", [(BIG + i, t, "x", "y", "z") for i, t in enumerate(texts())] + [(None, "text without an id", None, None, None)], SCHEMA)
    table(spark, path, "benchmark", [("a", "the stone garden of paper"), ("b", None), ("a", "The end")], "item_id string, text string")
    return str(path)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    table(spark, path, "documents", [], SCHEMA)
    table(spark, path, "benchmark", [], "item_id string, text string")
    return str(path)


def all_rows() -> list[tuple]:
    return [(BIG + i, t or "") for i, t in enumerate(texts())] + [(None, "text without an id")]


def numbers(doc_id) -> list[int]:
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def features(text: str) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_drawn_documents_equal_a_plain_ranking(spark, folder, empty):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.draw_like_benchmark(spark, folder).collect()}
    found = {i: features(t) for i, t in all_rows()}
    s, t = Counter(b for f in found.values() for b in f), Counter(features("the stone garden of paper") + features("The end"))
    s_all, t_all = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000))))
    scores = {}
    for i, f in found.items():
        weight = sum(map(gain, f))
        scores[i] = len(f), weight, weight + math.floor(-1000 * math.log(-math.log((numbers(i)[0] + 0.5) / 2**32)))
    long = sorted((i for i in found if len(found[i]) >= 20 + 19 + 18), key=lambda i: (-scores[i][2], i))
    rank = {i: k + 1 for k, i in enumerate(long[: len(long) * 5 // 100])}
    assert len(rank) > 1
    assert got == {i: (*scores[i], rank.get(i)) for i in found}
    assert queries.draw_like_benchmark(spark, empty).count() == 0


def test_drawn_rows_keep_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    drawn = importance_resampling.resample(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), share=(1, 2))
    assert drawn.columns == docs.columns
    assert 1 < drawn.count() < docs.count()


def test_crc_of_a_run_follows_from_two_running_values():
    rng = random.Random(3)
    text = rng.randbytes(100_000)
    cuts = [sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(200)]
    upto = lambda place: np.array([zlib.crc32(text[: c[place]]) for c in cuts], np.uint32)
    lengths = np.array([b - a for a, b in cuts])
    got = upto(1) ^ importance_resampling.shift(upto(0), lengths)
    assert got.tolist() == [zlib.crc32(text[a:b]) for a, b in cuts]


def test_middles_move_and_come_back(spark, folder, empty):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.move_middles(spark, folder).collect()}
    forms = Counter()
    for i, text in all_rows():
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        h = numbers(i)
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
            want = "plain", None, None, sha(text)
        elif h[3] % 100 < 80:
            want = "spm", len(p), len(m), sha(f"<S>{s}<P>{p}<M>{m}")
        else:
            want = "psm", len(p), len(m), sha(f"<P>{p}<S>{s}<M>{m}")
        forms[want[0]] += 1
        assert got[i] == (len(units), *want, sha(text))
    assert len(forms) == 3
    assert queries.move_middles(spark, empty).count() == 0


def test_arranged_text_is_written_from_its_pieces(spark, folder):
    docs = fill_in_middle.plan_arrangements(spark.read.parquet(f"{folder}/documents.parquet"), cut_percent=100, spm_percent=0)
    rows = docs.select("text", "form", "rank", fill_in_middle.arranged("text").alias("out")).where("form = 'psm'").collect()
    assert rows and all(r["out"].startswith("<P>") and r["rank"] in ("x", None) for r in rows)
    assert all(sorted(re.sub("<[PSM]>", "", r["out"])) == sorted(r["text"]) for r in rows)


@pytest.fixture(scope="module")
def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library(spark, folder, empty, vocabulary_file):
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.encode_documents(spark, folder).collect()}
    library = Tokenizer.from_file(vocabulary_file)
    for i, text in all_rows():
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
    assert queries.encode_documents(spark, empty).count() == 0


def test_random_pieces_equal_the_library(vocabulary_file):
    with open(vocabulary_file, encoding="utf-8") as file:
        spec = file.read()
    words, bytes_of = byte_pair_encoding.Vocabulary(spec), byte_pair_encoding.token_bytes(spec)
    library = Tokenizer.from_file(vocabulary_file)
    rng = random.Random(11)
    alphabets = ["ab", "aeinrst", "=-_ ", "".join(map(chr, range(32, 127))), "é漢՘\U00010940\U0001f600 \n"]
    for _ in range(3000):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(60)))
        ids = list(words.encode(text))
        assert ids == library.encode(text, add_special_tokens=False).ids, text
        assert byte_pair_encoding.decode(ids, bytes_of) == text


def test_results_over_many_rows_are_passed_on_in_small_parts():
    texts = pa.array([f"text {i}" for i in range(1201)])
    parts = list(byte_pair_encoding._slices(iter([texts, texts.slice(0, 0)])))
    assert max(map(len, parts)) <= byte_pair_encoding.ROWS_AT_ONCE
    assert pa.concat_arrays(parts).equals(texts)


def test_features_are_summed_a_few_rows_at_a_time():
    rows = [[i % 7] * (i % 5) for i in range(1001)]
    features, gains = pa.array(rows, pa.list_(pa.int32())), np.arange(7) - 3
    parts = list(importance_resampling._slices(features))
    assert max(map(len, parts)) <= importance_resampling.ROWS_AT_ONCE
    sums = np.concatenate([importance_resampling.summed_gains(part, gains) for part in parts])
    assert sums.tolist() == [sum(int(gains[f]) for f in row) for row in rows]
