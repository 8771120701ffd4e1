"""Checks of the staged tables, run after a load and before any mart is built.

Each table is read once: rows are counted per key, so that one shuffle of the keys
serves the uniqueness check and all per-row checks. An error stops only the marts
that the table feeds. Any subset of the tables can be checked, and each may be
narrowed to the days or the load just landed.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class StagedTable:
    """What must hold for one staged table."""

    key: str
    required: tuple[str, ...]
    marts: tuple[str, ...]
    # A table of full loads repeats its keys in every load.
    unique_within: tuple[str, ...] = ()
    has_ratio: bool = False


STAGED_TABLES = {
    "history": StagedTable("history_key", ("history_key", "board", "dt", "sec_id"), ("fct_price_daily",)),
    "listing": StagedTable("listing_key", ("listing_key", "board"), ("dim_security",), ("extracted_at",)),
    "splits": StagedTable("split_key", ("split_key", "engine", "trade_date"), ("fct_price_daily",), has_ratio=True),
    "listing_state": StagedTable("security_id", ("security_id", "listing_till_date"), ("dim_security",), ("extracted_at",)),
    "snapshot": StagedTable("version_id", ("version_id", "security_id"), ("dim_security",)),
}


class StagingRefused(RuntimeError):
    """A staged table that feeds the mart failed a check."""


def _sum(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def check_staged_table(name: str, rows: DataFrame) -> DataFrame:
    """One row per check of one staged table, checks without violations included."""
    table = STAGED_TABLES[name]
    bad = {f"not_null_{c}": F.col(c).isNull() for c in table.required}
    if table.has_ratio:
        bad["ratio_positive"] = (F.col("split_before") <= 0) | (F.col("split_after") <= 0)
    per_key = rows.groupBy(*table.unique_within, F.col(table.key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(condition).alias(check) for check, condition in bad.items()]
    )
    unique = f"unique_{table.key}"
    repeated = F.when(F.col("_key").isNotNull() & (F.col("_rows") > 1), F.col("_rows"))
    totals = per_key.agg(_sum(repeated).alias(unique), *[_sum(F.col(check)).alias(check) for check in bad])
    pairs = ", ".join(f"'{check}', {check}" for check in [unique, *bad])
    return totals.selectExpr(f"stack({len(bad) + 1}, {pairs}) as (check_name, violations)").select(
        F.lit(name).alias("table_name"),
        "check_name",
        "violations",
        F.when(F.col("violations") == 0, "pass").otherwise("error").alias("status"),
    )


def staging_quality_gate(staged: dict[str, DataFrame]) -> DataFrame:
    """Violations and status of every check of the given staged tables (names as in ``STAGED_TABLES``)."""
    first, *others = [check_staged_table(name, rows) for name, rows in staged.items()]
    for report in others:
        first = first.unionByName(report)
    return first


def stopped_marts(report: Iterable[Row]) -> dict[str, list[str]]:
    """The marts that may not be built, each with the failed checks of the tables that feed it."""
    stopped: dict[str, list[str]] = {}
    for row in report:
        if row["status"] == "error":
            for mart in STAGED_TABLES[row["table_name"]].marts:
                stopped.setdefault(mart, []).append(f"{row['table_name']}.{row['check_name']}={row['violations']}")
    return stopped


def require_staged(report: DataFrame, mart: str) -> list[Row]:
    """Raise ``StagingRefused`` when a check failed on a table that feeds ``mart``; else return the report's rows."""
    rows = report.collect()
    failed = stopped_marts(rows).get(mart)
    if failed:
        raise StagingRefused(f"{mart} is not built: {', '.join(sorted(failed))}")
    return rows
