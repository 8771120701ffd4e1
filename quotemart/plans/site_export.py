"""What the site shows for every listed security, as two exports: names and prices.

Each export is written whole to a new folder and becomes visible by a marker in it,
set only when the quality gate of its mart has no error. A held-back export therefore
keeps its last published state, while the other one goes on. The site joins the two on
exchange and ticker.
"""

from __future__ import annotations

import dataclasses
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemart.functions.columns import open_date, open_ts
from quotemart.sources import tables

PUBLISHED = "_PUBLISHED"


def site_names(dim: DataFrame) -> DataFrame:
    """Name and price precision of every security that is listed now."""
    listed = (F.col("valid_to") == open_ts()) & (F.col("listing_till_date") == open_date())
    return dim.where(listed).select("exchange", "sec_id", "short_name", "full_name", "price_decimals")


def site_prices(fact: DataFrame) -> DataFrame:
    """The last fact row of every ticker, even without a price, and the time of the fact's last update."""
    updated_at = fact.agg(F.max("updated_at")).first()[0]
    order = ["trade_date", "extracted_at", "board", "close_price", "currency", "split_cum_factor"]
    last = fact.where(F.col("sec_id").isNotNull()).groupBy("exchange", "sec_id").agg(F.max(F.struct(*order)).alias("_last"))
    return last.select(
        "exchange",
        "sec_id",
        F.col("_last.trade_date").alias("price_date"),
        "_last.close_price",
        "_last.currency",
        "_last.split_cum_factor",
        F.lit(updated_at).cast("timestamp").alias("data_updated_at"),
    )


def site_quotes(names: DataFrame, prices: DataFrame) -> DataFrame:
    """Both exports joined: one row per listed security, with nulls where it never traded."""
    updated_at = prices.agg(F.max("data_updated_at")).first()[0]
    return names.join(prices.drop("data_updated_at"), ["exchange", "sec_id"], "left").withColumn(
        "data_updated_at", F.lit(updated_at).cast("timestamp")
    )


@dataclasses.dataclass(frozen=True)
class Export:
    """One written export and whether readers see it."""

    path: str
    published: bool


def write_export(rows: DataFrame, root: str, run_ts: _dt.datetime, gate: DataFrame) -> Export:
    """Write ``rows`` as the next state under ``root`` and publish it unless ``gate`` reports an error."""
    path = tables.write_new_state(rows, root, run_ts)
    passed = gate.where(F.col("status") == "error").isEmpty()
    if passed:
        tables.mark(rows.sparkSession, f"{path}/{PUBLISHED}")
    return Export(path, passed)


def published_export(spark: SparkSession, root: str) -> DataFrame | None:
    """The export that readers see: the newest published state, or None before the first."""
    for name in reversed(tables.list_dirs(spark, root)):
        if tables.path_exists(spark, f"{root}/{name}/{PUBLISHED}"):
            return spark.read.parquet(f"{root}/{name}")
    return None


def publish_site_quotes(
    fact: DataFrame, dim: DataFrame, fact_gate: DataFrame, dimension_gate: DataFrame, root: str, run_ts: _dt.datetime
) -> tuple[Export, Export]:
    """Write tonight's names and prices; each is held back by errors of its own mart only."""
    names = write_export(site_names(dim), f"{root}/names", run_ts, dimension_gate)
    prices = write_export(site_prices(fact), f"{root}/prices", run_ts, fact_gate)
    return names, prices
