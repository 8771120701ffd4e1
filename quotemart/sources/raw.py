"""Readers of the raw tables, always with a declared schema.

A raw table is Parquet read in place. Landed history is partitioned on disk as
``market=/board=/dt=`` and the path columns come back as ordinary columns, so a
filter on ``dt`` prunes whole folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quotemart import schemas
from quotemart.session import few_listing_tasks


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan Parquet at ``path`` (a file or a partitioned folder) with a fixed schema."""
    with few_listing_tasks(spark):
        return spark.read.schema(schema).parquet(path)


def table_path(root: str, name: str) -> str:
    """Location of a raw table under a warehouse root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, table_path(root, "trade_history"), schemas.RAW_HISTORY)


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, table_path(root, "listing_loads"), schemas.RAW_LISTING)


def read_splits(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, table_path(root, "splits"), schemas.RAW_SPLITS)


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, table_path(root, "api_pages"), schemas.API_PAGES)


def read_lots(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, table_path(root, "lots"), schemas.LOTS)


def read_quote_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, table_path(root, "quote_requests"), schemas.QUOTE_REQUESTS)
