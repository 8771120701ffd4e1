"""Training corpus pipeline: from raw documents to a mix of clean ones.

Each stage takes (spark, docs, folder), where the folder holds the further tables
that a stage may need, and works on all documents that the stage before it kept.
``run`` writes every stage's result as Parquet and reads it back for the next.

All stages accept nulls, empty texts, empty tables and further columns. The
near-duplicate stage keeps one row of each group, also where rows share a doc_id
or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.functions.joins import bounded_broadcast
from quotemart.llm import decontamination, mixing, personal_data, quality_rules, simhash
from quotemart.llm.text import keep_where, spaced_words
from quotemart.session import cut_lineage, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_where(quality_rules.apply_rules(docs), F.col("kept")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the smallest id, and of rows that share it the first one stored."""
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash.near_duplicates(keyed, doc_id="_row", shingle=4, max_bits=4).select("_row", "component_id")
    # A row without an id stays only where its whole group has none.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    copies = cut_lineage(groups.join(first, "_row", "left_anti").select("_row"))
    return keyed.join(bounded_broadcast(copies), "_row", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no window of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return keep_where(decontamination.find_passages(docs, benchmark), F.col("n_hit") == 0).select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data masked and the length column brought up to date."""
    masked = personal_data.mask_personal_data(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated or thinned until every source has its share of words."""
    sized = docs.withColumn("_size", F.size(spaced_words(F.col("text"))).cast("long"))
    return mixing.mix(sized, F.col("_size"), ["doc_id"]).select(*docs.columns)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus made from the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
