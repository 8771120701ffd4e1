"""Exact removal of long byte strings that occurred before, by refining buckets of offsets.

Offsets start in buckets of equal bytes. A bucket is refined by the bucket that
holds the offset right behind: pairs of identifiers for k bytes become
identifiers for 2k bytes, and are used again for the next refinement. Only
equality matters here, so identifiers are 64-bit mixes rather than ranks, and
buckets of different documents agree without a common sort.

Not every offset travels. Each window of ``length`` bytes picks one q-gram in it,
the one with the least identifier, so equal windows pick equal q-grams. Windows
side by side that pick the same one form a run, and a run is one row:

1. Rows meet in the bucket of their q-gram. Of runs with equal bytes only the
   first stays, for all its windows are in the later ones too.
2. Where different runs of one bucket may share a window, their single windows are
   compared. A shared window holds the q-gram and half of its other bytes on the left
   of it or on the right, so the runs must agree in one of these longer strings.

Each task drops the repeats among its own rows before they travel, so a passage
that half of all documents share sends one row per task and not one per document.

Defined results: null and empty texts, and texts shorter than ``length``, lose
nothing. Documents come in the order of their ids; rows with a null id, or an id
that several rows share, have no place in it: they stay whole and make no other
document lose bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.joins import bounded_broadcast
from quotemart.session import ship_package, stored

# The first of these, in this order; single windows have no last and no sides.
NAMES = ("bucket", "content", "first", "last", "sides")
Columns = tuple[np.ndarray, ...]

GRAM = 32
# Rows that a task gathers before it looks for repeats among them.
CHUNK_ROWS = 1_000_000
BYTE_NAMES = np.random.Generator(np.random.PCG64(20)).integers(0, 2**64, (2, 256), np.uint64)
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def refine(names: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Identifiers of buckets (names) split up by the buckets that follow them."""
    mixed = names * A
    mixed ^= mixed >> np.uint64(29)
    mixed += behind
    mixed *= B
    mixed ^= mixed >> np.uint64(32)
    return mixed


def bucket_names(data: np.ndarray, length: int, family: int = 0) -> dict[int, np.ndarray]:
    """Identifiers of all strings of 1, 2, 4, ... and of ``length`` bytes, by their length."""
    names = {1: BYTE_NAMES[family][data]}
    size = 1
    while 2 * size <= length:
        names[2 * size] = refine(names[size][:-size], names[size][size:])
        size *= 2
    names[length] = joined_names(names, length)
    return names


def joined_names(names: dict[int, np.ndarray], length: int) -> np.ndarray:
    """Identifiers of all strings of ``length`` bytes, refined from those of 1, 2, 4, ... bytes."""
    size = 1 << (length.bit_length() - 1)
    whole, done = names[size], size
    for bit in range(size.bit_length() - 2, -1, -1):
        if (length - size) >> bit & 1:
            part = names[1 << bit][done:]
            whole = refine(whole[: len(part)], part)
            done += 1 << bit
    return whole


def least_places(names: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` names the place of the least one, the first of equals."""
    low, at, size = names, np.arange(len(names), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        later = low[step:] < low[:-step]
        low, at = np.where(later, low[step:], low[:-step]), np.where(later, at[step:], at[:-step])
        size += step
    return at


def _sides(names: dict[int, np.ndarray], at: np.ndarray, gram: int, length: int, content: np.ndarray) -> np.ndarray:
    """Two 32-bit identifiers in one number: of the q-grams with the bytes to their left, and with those to their right.

    Where the text ends before them, no window needs that side, and the content stands in for it.
    """
    more = (length - gram + 1) // 2
    longer = joined_names(names, gram + more)
    left = np.where(at >= more, longer[np.maximum(at - more, 0)], content)
    right = np.where(at < len(longer), longer[np.minimum(at, len(longer) - 1)], content)
    return (left << np.uint64(32)) | (right & np.uint64(0xFFFFFFFF))


def runs(text: bytes, length: int) -> Columns | None:
    """The runs of a text: bucket (its q-gram), content (all its bytes), first and last window, and the q-gram's sides."""
    if len(text) < length:
        return None
    # The largest refinement that all windows hold and that is no longer than GRAM.
    gram = min(GRAM, 1 << (length.bit_length() - 1))
    names = bucket_names(np.frombuffer(text, np.uint8), length)
    grams, whole = names[gram], names[length]
    picked = least_places(grams, length - gram + 1)
    cuts = np.flatnonzero(picked[1:] != picked[:-1]) + 1
    first, last = np.append(0, cuts), np.append(cuts - 1, len(whole) - 1)
    content = refine(refine(whole[first], whole[last]), (last - first).astype(np.uint64))
    sides = _sides(names, picked[first], gram, length, content)
    return grams[picked[first]].view(np.int64), content.view(np.int64), first, last, sides.view(np.int64)


def windows(text: bytes, length: int, wanted: list) -> Columns:
    """The single windows of the runs ``wanted``, each under two independent identifiers."""
    first, last = (np.array([r[k] for r in wanted], np.int64) for k in ("first", "last"))
    sizes = last - first + 1
    at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    data = np.frombuffer(text, np.uint8)
    one, two = (bucket_names(data, length, family)[length][at].view(np.int64) for family in (0, 1))
    return one, two, at


def _thinned(found: Iterator[tuple[int, Columns]]) -> Iterator[pd.DataFrame]:
    """Rows of documents with ``again``: true where the same task has the same content earlier in the order of documents.

    These rows are decided, so they leave their bucket for one of their own.
    """
    held: list[tuple[int, Columns]] = []
    size = 0

    def flush() -> pd.DataFrame:
        rows = pd.DataFrame({name: np.concatenate(parts) for name, parts in zip(NAMES, zip(*[c for _, c in held]))})
        rows["id"] = np.repeat([key for key, _ in held], [len(c[0]) for _, c in held])
        held.clear()
        rows = rows.sort_values(["id", "first"], ignore_index=True)
        rows["again"] = rows.duplicated(["bucket", "content"])
        own = refine(rows["id"].to_numpy().view(np.uint64), rows["first"].to_numpy().view(np.uint64)).view(np.int64)
        rows["bucket"] = np.where(rows["again"], own, rows["bucket"])
        return rows

    for key, columns in found:
        held.append((key, columns))
        size += len(columns[0])
        if size >= CHUNK_ROWS:
            yield flush()
            size = 0
    if held:
        yield flush()


def packed(docs: DataFrame) -> DataFrame:
    """id and packed: the text's bytes, compressed for the way through a shuffle."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([zstandard.compress((t.as_py() or "").encode()) for t in texts], pa.binary())

    return docs.select("id", pack("text").alias("packed"))


WINDOW_ROWS = "bucket long, content long, first long, id long, again boolean"
RUN_ROWS = f"{WINDOW_ROWS}, last long, sides long"


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """Ranges (id, first, last) of windows that start earlier in (id, start) order, from ``docs`` with unique id and text."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        each = ((key, runs(text.encode(), length)) for batch in batches for key, text in zip(batch["id"], batch["text"]))
        return _thinned((key, columns) for key, columns in each if columns)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _thinned((k, windows(zstandard.decompress(t), length, r)) for b in batches for k, t, r in zip(b["id"], b["packed"], b["runs"]))

    def mixed(side: Column) -> Column:
        """Whether runs of the bucket that agree in this side differ in content."""
        alike = Window.partitionBy("bucket", side)
        return F.min("content").over(alike) != F.max("content").over(alike)

    earlier = Window.partitionBy("bucket", "content").orderBy("id", "first")
    late = F.col("again") | (F.row_number().over(earlier) > 1)
    left, right = F.shiftright("sides", 32), F.col("sides").bitwiseAND(0xFFFFFFFF)
    # Dealt out by bucket once, the rows need no further shuffle for any of the windows.
    level = docs.mapInPandas(cut, RUN_ROWS).repartition("bucket").withColumn("mixed", mixed(left) | mixed(right))
    level = stored(level.withColumn("late", late).where("late OR mixed").select("id", "first", "last", "late"), "runs")
    open_runs = level.where("NOT late").groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    single = packed(docs).join(open_runs, "id").mapInPandas(split, WINDOW_ROWS).withColumn("late", late)
    return level.where("late").select("id", "first", "last").unionByName(single.where("late").select("id", "first", F.col("first").alias("last")))


def _cut_out(text: bytes, late: list | None, length: int) -> tuple[bytes, int, int]:
    """The bytes that stay, and how many bytes and stretches go."""
    data = np.frombuffer(text, np.uint8)
    if late is None or not len(late):
        return text, 0, 0
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, [r["first"] for r in late], 1)
    np.add.at(edges, [r["last"] + length for r in late], -1)
    gone = np.cumsum(edges[:-1]) > 0
    return data[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept (the remaining bytes)."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    unplaced = rows.groupBy("id").count().where("count > 1 OR id IS NULL").select("id")
    placed = rows.where("id IS NOT NULL AND text IS NOT NULL").join(bounded_broadcast(unplaced), "id", "left_anti")
    late = repeated_windows(placed, length).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("late"))

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pa.Array, late: pa.Array) -> pa.Array:
        kept = [_cut_out(zstandard.decompress(t.as_py()), r.as_py(), length) for t, r in zip(texts, late)]
        columns = [[len(k) + n for k, n, _ in kept], [n for _, n, _ in kept], [n for *_, n in kept]]
        arrays = [pa.array(c, pa.int64()) for c in columns] + [pa.array([k for k, *_ in kept], pa.binary())]
        return pa.StructArray.from_arrays(arrays, ["n_bytes", "n_removed", "n_spans", "kept"])

    result = packed(rows).join(late, "id", "left").select("id", cut("packed", "late").alias("_cut"))
    return result.select(F.col("id").alias(doc_id), "_cut.*")
