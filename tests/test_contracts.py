"""Schema contracts: rejection of any name or type difference, pass-through in declared order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotemart.operators.contracts import ContractError, enforce_contract
from quotemart.schemas import FACT_PRICE_DAILY


def _fact(spark):
    return spark.createDataFrame([], FACT_PRICE_DAILY)


def test_passes_in_declared_order(spark):
    df = _fact(spark)
    shuffled = df.select(*reversed(df.columns)).withColumnRenamed("price_key", "PRICE_KEY")
    out = enforce_contract(shuffled, FACT_PRICE_DAILY)
    assert out.columns == FACT_PRICE_DAILY.names


@pytest.mark.parametrize(
    "change",
    [
        lambda df: df.drop("currency"),
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.withColumn("close_price", F.col("close_price").cast("decimal(38,10)")),
        lambda df: df.withColumn("trade_date", F.col("trade_date").cast("timestamp")),
    ],
)
def test_rejects_missing_extra_and_retyped_columns(spark, change):
    with pytest.raises(ContractError):
        enforce_contract(change(_fact(spark)), FACT_PRICE_DAILY)


def test_rejects_a_stored_table_of_another_shape(spark):
    stored = _fact(spark).withColumn("split_cum_factor", F.col("split_cum_factor").cast("float")).schema
    with pytest.raises(ContractError):
        enforce_contract(_fact(spark), FACT_PRICE_DAILY, stored)
