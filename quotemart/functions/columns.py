"""Column expressions shared by the operators: keys, sentinels, rounding and UTC formatting.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quotemart.schemas import OPEN_DATE, OPEN_TS_SECONDS

# Timestamp layout of keys and version ids: microseconds, always UTC.
KEY_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
KEY_DATE_FORMAT = "yyyy-MM-dd"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pipe_key(*parts: Column | str) -> Column:
    """Key parts joined with a pipe; null when any part is null.

    ``concat`` (not ``concat_ws``) on purpose: a broken part must give a null key
    that the not-null checks catch, not a shorter key that looks valid.
    """
    cols = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        cols.append(col_or_name(p))
    return F.concat(*cols)


def open_date() -> Column:
    """The open-ended listing date, 9999-12-31."""
    return F.lit(OPEN_DATE).cast("date")


def open_ts() -> Column:
    """The open-ended validity end, 9999-12-31 00:00:00 UTC."""
    return F.timestamp_seconds(F.lit(OPEN_TS_SECONDS))


def session_tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_wall_clock(ts: Column | str, spark: SparkSession) -> Column:
    """Shift a timestamp so that session-zone rendering shows its UTC wall clock."""
    tz = session_tz(spark)
    c = col_or_name(ts)
    return c if tz in ("UTC", "Etc/UTC", "GMT", "Z") else F.to_utc_timestamp(c, tz)


def format_utc(ts: Column | str, spark: SparkSession, fmt: str = KEY_TS_FORMAT) -> Column:
    """Render a timestamp in UTC whatever the session time zone is."""
    return F.date_format(utc_wall_clock(ts, spark), fmt)


def utc_date(ts: Column | str, spark: SparkSession) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.to_date(utc_wall_clock(ts, spark))


def format_date(d: Column | str) -> Column:
    return F.date_format(col_or_name(d), KEY_DATE_FORMAT)


def round_half_away_to_long(c: Column | str) -> Column:
    """Round to a whole number, half away from zero, as a long; null stays null.

    A plain cast would truncate; Spark's ``round`` rounds half up on the decimal
    value, which is half away from zero for negatives too.
    """
    return F.round(col_or_name(c), 0).cast("long")


def round_to_places(x: Column | str, places: Column | str) -> Column:
    """Round half up to a per-row number of decimal places by scaling with a power of ten.

    ``round(x, column)`` needs a literal scale, so the value is scaled, rounded
    to a whole number and scaled back. Null when either input is null.
    """
    scale = F.pow(F.lit(10.0), col_or_name(places).cast("double"))
    return F.round(col_or_name(x) * scale, 0) / scale


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating null against a value as a difference."""
    return ~a.eqNullSafe(b)


def exact_sum_double(c: Column | str, scale: int = 10) -> Column:
    """Sum as an exact decimal, then convert to double, so row order cannot change it."""
    return F.sum(col_or_name(c).cast(f"decimal(38,{scale})")).cast("double")
