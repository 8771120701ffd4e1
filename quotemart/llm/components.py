"""Connected components of a links table, by alternating large-star and small-star steps.

Both steps only group and join, and the links are written to the shared
checkpoint folder after each round, so the work survives lost executors and
nothing but two sums per round reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.session import cut_lineage, ship_package


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for batch in batches:
        new = []
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            x, y = find(a), find(b)
            if x != y:
                root[max(x, y)] = min(x, y)
                new.append((a, b))
        yield pd.DataFrame(new, columns=["a", "b"], dtype="int64")


def thin_links(links: DataFrame) -> DataFrame:
    """Links (a, b) without those whose ends the same task has already connected.

    The components stay the same; a dense group of n nodes leaves n - 1 links per
    task instead of all its pairs.
    """
    ship_package(links.sparkSession)
    return links.select("a", "b").mapInPandas(_forests, "a long, b long")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node that has a link; root is the smallest node of its component."""
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(small.unionByName(least.withColumnRenamed("m", "b")).distinct())
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
