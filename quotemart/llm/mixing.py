"""Mixing sources to target weights by repeating or thinning their documents.

Tokens are summed per source; each source's target over its size is its rate. A
document is taken floor(rate) times, and once more with the probability of the
rest, decided by a hash of the document, so that reruns agree.

Defined results: a null source is a source of its own, the last in order; null
and empty texts have size zero; equal rows share one decision; an empty table
gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.joins import bounded_broadcast
from quotemart.session import cut_lineage

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(
    docs: DataFrame, size: Column, source: str = "source", weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """One row per source: source, source_size, target.

    The sources, in code point order, get the weights in turn. Together they get
    ``share`` times all tokens by weight, but none more than ``most`` times its own
    size; what is above is shared again among the others. That is one common level:
    target = min(most * size, level * weight). Sorted by the level at which a source
    is full, the first source that is not full at its own level fixes it.
    """
    sums = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).cast("long").alias("source_size"))
    # One row per source reaches these windows, not one per document.
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    by_full = everything.orderBy("full", F.col("source").asc_nulls_last())
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(by_full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(by_full.rowsBetween(0, Window.unboundedFollowing))
    return (
        sums.withColumns({"weight": turn, "cap": most * F.col("source_size")})
        .withColumn("full", F.col("cap") / F.col("weight"))
        .withColumn("own_level", level)
        .withColumn("level", F.min(F.when(F.col("own_level") <= F.col("full"), F.struct("full", "own_level"))).over(everything)["own_level"])
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def plan_copies(docs: DataFrame, size: Column, key: list[str], source: str = "source", seed: int = 0, **targets) -> DataFrame:
    """``docs`` with source_size, target and copies: how often the mix takes the document.

    ``key`` names the columns whose hash decides on the last copy.
    """
    plan = cut_lineage(source_targets(docs, size, source, **targets)).withColumnRenamed("source", "_source")
    docs = docs.drop("source_size", "target", "copies")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 53)) / F.lit(float(1 << 53))
    copies = (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies")
    joined = docs.join(bounded_broadcast(plan), docs[source].eqNullSafe(plan["_source"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], "source_size", "target", copies)


def mix(docs: DataFrame, size: Column, key: list[str], **options) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_copies`` says, with the columns of ``docs``."""
    planned = plan_copies(docs, size, key, **options).where("copies > 0")
    return planned.withColumn("_copy", F.explode(F.expr("sequence(1L, copies)"))).select(*docs.columns)
