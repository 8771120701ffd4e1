"""Secret scan that links the parts of a credential.

Strong patterns are reported wherever they stand. Weak candidates (a login, a
long random-looking word, a service address) mean little alone: they are
reported only where complementary parts lie in the same scope, a stretch of text
around them. Parts of a document are ordered by place and each looks at the parts
within its scope through a range frame, so no pairs are formed.

Defined results: null and empty texts have no spans; equal rows get equal spans;
columns of the input with the names of the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Strong kinds: pattern, group to measure, least length. Weak kinds: pattern.
STRONG = {"assign": (ASSIGN, 2, 8), "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]{32,}", 0, 32)}
WEAK = {
    "login": r"(?i:user(?:name)?|login|client_?id|account_?id)[\x22']?\x20*[:=]\x20*[\x22']?[A-Za-z0-9@_.-]{3,}",
    "blob": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}",
    "endpoint": r"[a-z][a-z0-9+]{1,11}://[A-Za-z0-9.-]+(?::[0-9]{1,5})?",
}
KINDS = [*STRONG, *WEAK]
SCOPE = 300


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All matches of a kind's pattern in order: their lengths, those of the gaps before them, and whether ``group`` has ``least`` characters."""
    gaps, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def measured(match: Column, i: Column) -> Column:
        counts = F.length(F.regexp_extract(match, pattern, group)) >= least if group or least else F.lit(True)
        return F.struct(
            F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), i.alias("i"), F.length(match).alias("size"), counts.alias("counts")
        )

    with_gaps = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(found, measured).alias("match"))
    return F.filter(with_gaps, lambda m: m["match"].isNotNull())


def _parts(docs: DataFrame, doc_id: str, body: Column, mark: Column) -> DataFrame:
    """All candidates of every text: _id, _mark, start, rank of the kind, kind, end.

    A match ends where the gaps and matches up to it add up to.
    """
    patterns = {k: v for k, v in STRONG.items()} | {k: (v,) for k, v in WEAK.items()}
    every = F.concat(*[_matches(body, i, kind, *pattern) for i, (kind, pattern) in enumerate(patterns.items())])
    # The mark is made before the matches are spread over rows, so once for each text.
    parts = docs.select(F.col(doc_id).alias("_id"), mark.alias("_mark"), every.alias("_matches"))
    parts = parts.select("_id", "_mark", F.explode("_matches").alias("m"))
    parts = parts.select("_id", "_mark", "m.gap", "m.match.*").dropDuplicates(["_id", "_mark", "rank", "i"])
    upto = Window.partitionBy("_id", "_mark", "rank").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    ended = parts.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto).cast("int")).where("counts")
    return ended.select("_id", "_mark", (F.col("end") - F.col("size")).alias("start"), "rank", "kind", "end")


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``docs`` with spans: array of (start, rank, kind, end) by start, then kind; end exclusive, in characters."""
    docs = docs.drop("spans")
    body = F.coalesce(F.col(text), F.lit(""))
    mark = F.xxhash64(body)
    parts = _parts(docs, doc_id, body, mark)
    near = Window.partitionBy("_id", "_mark").orderBy("start").rangeBetween(-scope, scope)
    has = lambda *kinds: F.max(F.col("kind").isin(*kinds)).over(near)
    names, secrets = has("access", "login"), has("assign", "hex", "blob")
    linked = (
        F.when(F.col("kind") == "login", secrets & has("endpoint", "assign", "hex"))
        .when(F.col("kind") == "blob", names)
        .when(F.col("kind") == "endpoint", names & secrets)
        .otherwise(True)
    )
    found = (
        parts.withColumn("linked", linked)
        .where("linked")
        .groupBy("_id", "_mark")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "kind", "end"))).alias("spans"))
    )
    joined = docs.join(found, docs[doc_id].eqNullSafe(found["_id"]) & (mark == found["_mark"]), "left")
    return joined.select(*[docs[c] for c in docs.columns], F.coalesce("spans", F.array()).alias("spans"))
