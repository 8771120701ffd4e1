"""Importance resampling: draw the documents whose wording is likeliest under a target collection.

Features are all runs of one to three consecutive words, hashed into buckets by the
CRC-32 of their bytes. A document's weight sums, over its features, how much more
often the target has the feature's bucket than the corpus. Gumbel noise from a hash
of the document turns the highest weights into a random draw without replacement.

Each text is scanned once: its words, joined by single spaces, give a running CRC at
every word border. The CRC of a run of words then follows from two of these values,
because appending bytes to a CRC is linear over GF(2): the earlier value, shifted by
the run's length, cancels out.

Defined results: a null or empty text has no features and weight zero; documents
shorter than the limit and those not drawn have a null rank; a null id draws like an
empty one and ranks last among ties; rows that share an id draw the same noise and
each have their own rank; an empty corpus gives an empty result and an empty target
makes frequent features cost the most. A text of any length is scanned whole.
"""

from __future__ import annotations

import functools
import math
import string
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.functions.joins import bounded_broadcast
from quotemart.llm.text import seeded_numbers
from quotemart.session import ship_package, stored

CRC_POLYNOMIAL = 0xEDB88320
# Bytes of text whose running CRCs are held at once; a longer text is held alone.
CHUNK_BYTES = 4_000_000
# Rows of features that are counted or summed at once.
ROWS_AT_ONCE = 200
# A to Z become lower case; every other ASCII character but digits and letters becomes a space.
_WORD_BYTES = (string.digits + string.ascii_letters).encode()
_TO_WORDS = bytes(ord(chr(b).lower()) if b in _WORD_BYTES else b if b > 127 else 32 for b in range(256))


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by its values for each of their four bytes."""
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@functools.cache
def _shift_table(power: int) -> np.ndarray:
    """The map from a CRC to its value after 2 ** power zero bytes."""
    if power:
        half = _shift_table(power - 1)
        return np.stack([_apply(half, row) for row in half])
    crc = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    for _ in range(8):
        crc = (crc >> 1) ^ (crc & 1) * np.uint32(CRC_POLYNOMIAL)
    return crc


def shift(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each CRC moved ahead of as many further bytes as ``n_bytes`` says."""
    crc = crc.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        due = np.flatnonzero(n_bytes >> power & 1)
        crc[due] = _apply(_shift_table(power), crc[due])
    return crc


def feature_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words, text after text, and the number of them in each text."""
    before, after, lengths, n_words = array("I"), array("I"), array("q"), []
    for text in texts:
        words = text.translate(_TO_WORDS).split()
        crc = 0
        for word in words:
            before.append(crc)
            crc = zlib.crc32(word, crc)
            after.append(crc)
            crc = zlib.crc32(b" ", crc)
        lengths.extend(map(len, words))
        n_words.append(len(words))
    before, after = np.frombuffer(before, np.uint32), np.frombuffer(after, np.uint32)
    end = np.cumsum(np.frombuffer(lengths, np.int64) + 1) - 1
    start = end - np.frombuffer(lengths, np.int64)
    text_end = np.repeat(np.cumsum(n_words), n_words)
    found = np.full((len(end), longest), -1, np.int32)
    for n in range(1, longest + 1):
        first = np.flatnonzero(np.arange(len(end)) + n <= text_end)
        last = first + n - 1
        found[first, n - 1] = (after[last] ^ shift(before[first], end[last] - start[first])) % buckets
    n_words = np.array(n_words, np.int64)
    sizes = sum(np.maximum(n_words - n, 0) for n in range(longest))
    return found[found >= 0], sizes


def _chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts.cast(pa.binary()):
        chunk.append(text.as_py() or b"")
        size += len(chunk[-1])
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def buckets_of(text: Column, longest: int = 3, buckets: int = 10_000) -> Column:
    """The bucket of every feature of a text, as an array."""

    @F.arrow_udf("array<int>")
    def hashed(texts: pa.Array) -> pa.Array:
        parts = [feature_buckets(chunk, longest, buckets) for chunk in _chunks(texts)]
        sizes = np.concatenate([[0], *[p[1] for p in parts]])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *[p[0] for p in parts]])))

    return hashed(text)


def _slices(features: pa.Array) -> Iterator[pa.Array]:
    """The features of a batch, a few rows at a time: work on them takes several times their own memory."""
    return (features.slice(at, ROWS_AT_ONCE) for at in range(0, len(features), ROWS_AT_ONCE))


def bucket_counts(features: DataFrame, column: str, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; one partial count per task is shuffled."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in _slices(batch.column(0)):
                counts += np.bincount(part.flatten(), minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    # At most one row per bucket reaches the driver.
    for bucket, n in features.select(column).mapInArrow(tally, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1) * (s_all + n) / ((s + 1) * (t_all + n))
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(corpus, target)], np.int64)


def summed_gains(features: pa.Array, gains: np.ndarray) -> np.ndarray:
    """The gains of each row's features, summed."""
    sizes = features.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    upto = np.concatenate([[0], np.cumsum(gains[features.flatten().to_numpy(zero_copy_only=False)])])
    ends = np.cumsum(sizes)
    return upto[ends] - upto[ends - sizes]


def _weight(column: str, gains: np.ndarray) -> Column:
    @F.arrow_udf("long")
    def summed(features: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0, np.int64), *[summed_gains(part, gains) for part in _slices(features)]]))

    return summed(F.col(column))


def score_documents(
    docs: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
    share: tuple[int, int] = (5, 100),
    least_words: int = 20,
    longest: int = 3,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """One row per document: its id, n_features, weight, score and rank.

    Of the documents with at least ``least_words`` words, the given share (a fraction)
    with the highest scores is drawn and ranked from 1; all others have a null rank.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # Features of n words number n + (n - 1) + ..., so their count also tells short documents apart.
    least_features = sum(max(least_words - n, 0) for n in range(longest))
    features = stored(docs.select(F.col(doc_id).alias("_id"), buckets_of(F.col(text), longest, buckets).alias("_features")), "resampling-features")
    wanted = target.select(buckets_of(F.col(target_text), longest, buckets).alias("_features"))
    gains = bucket_gains(bucket_counts(features, "_features", buckets), bucket_counts(wanted, "_features", buckets))

    uniform = (seeded_numbers(seed, F.col("_id"))[0] + F.lit(0.5)) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    n_features = F.size("_features").cast("long")
    scored = features.select("_id", n_features.alias("n_features"), _weight("_features", gains).alias("weight"), noise.alias("_noise"))
    scored = scored.withColumns({"score": F.col("weight") + F.col("_noise"), "_long": F.col("n_features") >= least_features})

    # A range-sorted table knows a row's place within its partition; the partitions' sizes, a row each, give the rest.
    place = F.monotonically_increasing_id()
    in_order = scored.orderBy(F.col("_long").desc(), F.col("score").desc(), F.col("_id").asc_nulls_last())
    in_order = stored(in_order.withColumn("_place", place).drop("_noise"), "resampling-order")
    part = F.shiftright("_place", 33)
    sizes = in_order.groupBy(part.alias("_part")).agg(F.count("*").alias("n"), F.count_if("_long").alias("long")).orderBy("_part").collect()
    offsets, before = [], 0
    for row in sizes:
        offsets.append((row["_part"], before))
        before += row["n"]
    drawn = sum(row["long"] for row in sizes) * share[0] // share[1]
    offsets = bounded_broadcast(spark.createDataFrame(offsets, "_part long, _before long"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = in_order.withColumn("_part", part).join(offsets, "_part")
    return ranked.select(F.col("_id").alias(doc_id), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns; rows that share a drawn id all stay."""
    drawn = score_documents(docs, target, doc_id, **options).where("rank IS NOT NULL").select(F.col(doc_id).alias("_id"))
    return docs.join(drawn, docs[doc_id].eqNullSafe(drawn["_id"]), "left_semi")
