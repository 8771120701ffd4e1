"""SimHash near-duplicates, linked through a multi-index over fingerprint segments.

A fingerprint's 64 bits are cut into segments. If two fingerprints differ in few
bits, then in at least one segment they differ in no more than that segment's
small radius. So every fingerprint is filed under its value in each segment, and
looked up under all values within the radius; what is found is compared in full.

Defined results: texts without words (null, empty, blank) share fingerprint zero
and are linked like any other; a text shorter than a shingle is one shingle;
equal fingerprints are one node, so copies are never paired; repeated rows get
the same component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.components import components, thin_links
from quotemart.session import cut_lineage, ship_package

SEED = 42


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes + 1) - 1
        starts = ends - sizes
        spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
        hashes = [xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """doc_id and fingerprint of every document."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return docs.select(doc_id, of(text).alias("fingerprint"))


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """For each segment its shift, its mask and the bit patterns of its ball.

    Radii that add up to ``max_bits - segments + 1`` are enough: were every segment
    beyond its radius, the bits would add up to more than ``max_bits``.
    """
    segments = min(segments, max_bits + 1)
    spare = max_bits - segments + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    balls = []
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        radius = spare // segments + (i < spare % segments)
        flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(high - low), r)]
        balls.append((low, (1 << (high - low)) - 1, flips))
    return balls


def link_fingerprints(nodes: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Links (a, b) between the distinct values of ``fingerprint`` that differ in at most ``max_bits`` bits."""
    balls = segment_balls(max_bits, segments)

    def own(low: int, mask: int) -> Column:
        return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask).cast("long"))

    def at(segment: int, value: Column) -> Column:
        return F.struct(F.lit(segment).alias("segment"), value.alias("value"))

    def ball(segment: int, low: int, mask: int, flips: list[int]) -> Column:
        return F.transform(F.lit(flips).cast("array<bigint>"), lambda flip: at(segment, own(low, mask).bitwiseXOR(flip)))

    filed = F.explode(F.array(*[at(i, own(low, mask)) for i, (low, mask, _) in enumerate(balls)]))
    near = F.explode(F.concat(*[ball(i, *b) for i, b in enumerate(balls)]))
    table = nodes.select(F.col("fingerprint").alias("b"), filed.alias("at"))
    probes = nodes.select(F.col("fingerprint").alias("a"), near.alias("at"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return thin_links(probes.join(table, "at").where(close))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest doc_id that links reach."""
    marked = cut_lineage(fingerprints(docs, doc_id, text, shingle))
    nodes = marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first"))
    roots = components(link_fingerprints(nodes, max_bits))
    known = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = known.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(classes, "fingerprint").select(doc_id, "fingerprint", "component_id")
