"""Benchmark decontamination: which words of a document lie in passages of benchmark items.

Every item is cut into windows of consecutive words (a shorter item is one
window). A document contains a window only if it contains all of its words, so
the rarest one, by its count over all documents, is the prefix that the join
needs: documents' words are joined with the windows' rarest words only. A match
fixes where the window would start; it must fit into the document's length, and
is then compared word by word.

Defined results: a null or empty text has no words and no hits; an item without
words has no window; a null item id marks words but is no item in the list;
equal item ids count once; repeated documents are judged alike and all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.joins import bounded_broadcast
from quotemart.llm.text import bound, plain_words
from quotemart.session import cut_lineage


def item_windows(items: DataFrame, item_id: str, text: str, size: int) -> DataFrame:
    """Distinct windows: window (its words) and items (ids of the items that have it)."""
    words = items.select(F.col(item_id).cast("string").alias("item"), plain_words(F.col(text)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.where(F.size("words") > 0).select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def prefix_tokens(docs: DataFrame, windows: DataFrame, text: str) -> DataFrame:
    """``windows`` with token, its rarest word over all documents, and offset, that word's place in the window."""
    placed = windows.select("window", "items", F.posexplode("window").alias("offset", "token"))
    vocabulary = placed.select("token").distinct()
    words = docs.select(F.explode(plain_words(F.col(text))).alias("token"))
    counts = words.join(bounded_broadcast(vocabulary), "token", "left_semi").groupBy("token").count()
    # A word that no document has rules its windows out: they drop out of the inner join below.
    rarest = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "token", "offset")
    ranked = placed.join(counts, "token", "left").withColumn("place", F.row_number().over(rarest))
    return ranked.where("place = 1 AND count > 0").select("window", "items", "offset", "token")


def _covered(spans: Column) -> Column:
    """Words covered by the union of (start, end) spans."""
    step = lambda state, s: F.struct(
        (state["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], state["reach"]))).alias("n"),
        F.greatest(state["reach"], s["end"]).alias("reach"),
    )
    return F.aggregate(F.sort_array(spans), F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), step, lambda s: s["n"])


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", size: int = 10) -> DataFrame:
    """``docs`` with n_words, hits (sorted spans of words, end exclusive), n_hit and items (sorted ids)."""
    docs = docs.drop("n_words", "hits", "n_hit", "items")
    tokens = cut_lineage(prefix_tokens(docs, item_windows(items, item_id, item_text, size), text))
    mark = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    words = plain_words(F.col(text))
    placed = docs.select(F.col(doc_id).alias("_id"), mark.alias("_mark"), F.posexplode(words).alias("_at", "token"))
    start = (F.col("_at") - F.col("offset")).alias("start")
    candidates = (
        placed.join(bounded_broadcast(tokens), "token")
        .select("_id", "_mark", start, "window", "items")
        .where("start >= 0")
        .groupBy("_id", "_mark")
        .agg(F.collect_set(F.struct("start", "window", "items")).alias("_candidates"))
    )
    same = docs[doc_id].eqNullSafe(candidates["_id"]) & (mark == candidates["_mark"])

    def judge(words: Column) -> Column:
        """The candidates that end within the text and are equal to it word by word."""

        def real(c: Column) -> Column:
            size = F.size(c["window"])
            return (c["start"] + size <= F.size(words)) & (F.slice(words, c["start"] + 1, size) == c["window"])

        return F.struct(F.size(words).alias("n"), F.coalesce(F.filter("_candidates", real), F.array()).alias("found"))

    joined = docs.join(candidates, same, "left").withColumn("_judged", bound(words, judge))
    spans = F.transform("_found", lambda c: F.struct(c["start"].alias("start"), (c["start"] + F.size(c["window"])).alias("end")))
    return (
        joined.withColumn("_found", F.col("_judged.found"))
        .withColumn("hits", F.array_sort(F.array_distinct(spans)))
        .select(
            *[docs[c] for c in docs.columns],
            F.col("_judged.n").cast("long").alias("n_words"),
            "hits",
            _covered(F.col("hits")).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("_found", lambda c: c["items"])))).alias("items"),
        )
    )
