"""URL allow and block rules, applied by one sorted sweep over urls and rules.

A url is judged under its host and every parent domain. Each of these gives a
canonical key, the domain's labels in reverse order and then the path, so that
the urls a rule covers lie in one interval of keys. Urls and the ends of the
rules' intervals are sorted together; a running count of open intervals gives
the height of the stack of nested rules, and the rule on top of it is the last
one opened at that height.

Defined results: a null url, or one without ``://``, has an empty host and path;
a url that no rule covers gets a null rule and the default verdict; of two rules
with the same host and path the greater verdict (``block`` over ``allow``)
holds; repeated urls are swept once and all their rows are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.llm.text import ascii_lower

# A busy domain's urls are spread over so many sweeps; each gets its own copy of the domain's rules.
SWEEPS_PER_DOMAIN = 256


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a url."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    return ascii_lower(F.regexp_extract(after, r"^[^/?#]*", 0)), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def _key(domain: Column, path: Column) -> Column:
    """The canonical key as bytes, which sort alike everywhere."""
    return F.encode(F.concat(F.array_join(F.reverse(F.split(domain, r"\.")), "."), path), "UTF-8")


def match_rules(urls: DataFrame, rules: DataFrame, sweeps: int = SWEEPS_PER_DOMAIN) -> DataFrame:
    """The longest rule of each distinct (host, path) of ``urls`` that any rule covers: host, path, rule, verdict.

    ``rules`` has domain, path and verdict.
    """
    rules = rules.groupBy("domain", "path").agg(F.max("verdict").alias("verdict"))
    urls = urls.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    points = (
        urls.withColumn("domain", F.explode(parents))
        .join(rules.select("domain").distinct(), "domain", "left_semi")
        .select(
            "domain",
            F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)).cast("int").alias("sweep"),
            _key(F.col("domain"), F.col("path")).alias("key"),
            F.lit(0).alias("opens"),
            "host",
            "path",
            F.lit(None).cast("struct<size:int,rule:string,verdict:string>").alias("found"),
        )
    )
    rule = F.concat("domain", "path")
    ends = rules.withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
    start = _key(F.col("domain"), F.col("path"))
    opening = ends.select(
        "domain", "sweep", start.alias("key"), F.lit(1).alias("opens"), F.lit(None).alias("host"), F.lit(None).alias("path"),
        F.struct(F.length(rule).alias("size"), rule.alias("rule"), "verdict").alias("found"),
    )
    # No UTF-8 text holds the byte FF, so this end lies behind every key that starts with the rule's.
    closing = ends.select(
        "domain", "sweep", F.concat(start, F.unhex(F.lit("FF"))).alias("key"), F.lit(-1).alias("opens"),
        F.lit(None).alias("host"), F.lit(None).alias("path"), F.lit(None).alias("found"),
    )
    along = Window.partitionBy("domain", "sweep").orderBy("key", F.desc("opens")).rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("domain", "sweep", "height").orderBy("key", F.desc("opens")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        points.unionByName(opening)
        .unionByName(closing)
        .withColumn("height", F.sum("opens").over(along))
        .withColumn("top", F.last("found", ignorenulls=True).over(level))
        .where("opens = 0 AND top IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.max("top").alias("top"))
        .select("host", "path", "top.rule", "top.verdict")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict; columns of these names are replaced."""
    host, path = split_url(F.col(url))
    pages = pages.withColumns({"_host": host, "_path": path}).drop("host", "path", "rule", "verdict")
    pages = pages.withColumnsRenamed({"_host": "host", "_path": "path"})
    judged = pages.join(match_rules(pages, rules), ["host", "path"], "left")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
