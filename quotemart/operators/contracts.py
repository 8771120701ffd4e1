"""Schema contracts of the marts.

Parquet reads back every column as nullable and ``DataFrame.to`` silently widens
or drops columns, so the contract is compared here by name (case-insensitively)
and type, and only nullability is left to the not-null checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ContractError(ValueError):
    """A mart's columns differ from its declared or stored schema."""


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences in names and types, ignoring nullability and order."""
    want = {f.name.lower(): f.dataType for f in declared.fields}
    have = {}
    problems = []
    for f in actual.fields:
        key = f.name.lower()
        if key in have:
            problems.append(f"column {f.name} appears twice")
        have[key] = f.dataType
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name} {dtype.simpleString()}")
        elif have[name] != dtype:
            problems.append(f"column {name} is {have[name].simpleString()}, declared {dtype.simpleString()}")
    for name in have:
        if name not in want:
            problems.append(f"unexpected column {name} {have[name].simpleString()}")
    return problems


def enforce_contract(df: DataFrame, declared: T.StructType, stored: T.StructType | None = None) -> DataFrame:
    """Pass ``df`` through in declared order, or raise ``ContractError``.

    ``stored`` is the schema of the table already on disk, if any: a schema
    change against it fails too, so an incremental run never rewrites part of a
    table in a new shape.
    """
    problems = schema_differences(df.schema, declared)
    if stored is not None:
        problems += [f"stored table: {p}" for p in schema_differences(stored, declared)]
    if problems:
        raise ContractError("; ".join(problems))
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(by_lower[f.name.lower()]).alias(f.name) for f in declared.fields])
