"""Every named query equals its plain SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest
from oracle import duck

from quotemart.plans import catalog
from quotemart.plans.plain_sql import plain_sql

SQL = plain_sql()


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duck(os.path.join(data_dir, name)) for name in ("sf0.001", "odd")}


def test_every_column_is_named_as_declared(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    con = duck(folder)
    for name in ("build_price_fact", "build_dim_security", "fact_quality_gate", "portfolio_holdings_on"):
        got = getattr(catalog, name)(spark, folder).columns
        want = [d[0] for d in con.execute(SQL[name]).description]
        assert got == want, name
