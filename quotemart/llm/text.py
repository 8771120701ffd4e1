"""Column expressions over texts that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.array_remove(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " "), " "), "")


def plain_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII; a null text has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def keep_where(rows: DataFrame, flag: Column) -> DataFrame:
    """Rows where a flag made from costly expressions is true.

    A plain filter is pushed below the projections that make the flag, which repeats
    their shared parts once for each use. A row number in the condition holds it in place.
    """
    marked = rows.withColumns({"_keep": flag, "_row": F.monotonically_increasing_id()})
    return marked.where(F.col("_keep") & (F.col("_row") >= 0)).drop("_keep", "_row")


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value bound to a lambda variable: computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def seeded_numbers(seed: int, key: Column) -> list[Column]:
    """Eight numbers below 2 ** 32 from the SHA-256 of ``seed:key``: equal on every run; a null key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(8)]
