"""Corpus jobs over a folder of tables: each function takes (spark, folder) and returns one row per document or page.

They apply the operators of this package with production parameters to whole
tables and reduce what the operators return to keys, counts and digests, which
are small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.llm import (
    byte_pair_encoding,
    context_tree,
    decontamination,
    fill_in_middle,
    importance_resampling,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    simhash,
    url_rules,
)
from quotemart.llm.text import spaced_words
from quotemart.session import cut_lineage


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based verdict of every document, with the counts behind it.

    ``base_failed`` holds two firm limits (50 words at least, half of them in
    repeated windows at most); ``kept`` asks for every rule of the table.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.apply_rules(docs)
    firm = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", "n_words", *counts, firm.alias("base_failed"), (~firm & F.col("kept")).alias("kept"), "failed")


# Rules of the crawl: domain, path and verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = spark.createDataFrame(URL_RULES, "domain string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", F.size(spaced_words(F.col("text"))).cast("long").alias("size"))
    planned = mixing.plan_copies(docs, F.col("size"), ["doc_id"])
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and a digest of those items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _digest(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the strong ones, and all spans."""
    found = secret_scan.scan(_table(spark, folder, "documents").select("doc_id", "text"))
    strong = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.STRONG))
    counts = [_of_kind("spans", kind) for kind in secret_scan.STRONG]
    return found.select("doc_id", *counts, F.sha2(_digest(strong), 256).alias("base_sha256"), _digest(F.col("spans")).alias("spans"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plain spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [_of_kind("plain_spans", kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_digest(F.col("plain_spans")), 256).alias("base_sha256"), _digest(F.col("all_spans")).alias("spans"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality for every document, learnt from labels outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    stats = cut_lineage(quality_classifier.statistics(docs).select("doc_id", held_out.alias("held_out"), "stats"))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.fit(stats.where(~F.col("held_out")).join(labels, "doc_id"))
    return stats.select("doc_id", "held_out", model.score(F.col("stats")).alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in strings of 100 bytes seen earlier, and a digest of the rest."""
    cut = repeated_passages.remove_repeats(_table(spark, folder, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under the context-tree model and under plain word counts.

    Both learn from nine tenths of the documents; ``held_out`` marks the others.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = context_tree.score_texts(docs, ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def draw_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight under the benchmark's wording, and the rank of the 5 % that are drawn by it."""
    return importance_resampling.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def move_middles(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is arranged for filling in its middle, with digests of the new and of the restored text."""
    planned = fill_in_middle.plan_arrangements(_table(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restore(fill_in_middle.arranged("text"), "form")
    return planned.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        fill_in_middle.digest("text", "pieces").alias("output_sha256"),
        F.sha2(restored, 256).alias("restored_sha256"),
    )


def encode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text that they decode to.

    ``vocabulary`` is a vocabulary file; the default lies in the folder that TOKENIZER_DIR names.
    """
    tokenizer = byte_pair_encoding.Tokenizer(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = _table(spark, folder, "documents").select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )
