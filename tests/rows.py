"""Builders of small raw tables for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as _dt

from quotemart import schemas

UTC = _dt.timezone.utc


def d(s: str) -> _dt.date:
    return _dt.date.fromisoformat(s)


def ts(s: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def history(spark, rows: list[dict]):
    """Raw trade history rows; unspecified columns are null, path columns default from the row."""
    names = [f.name for f in schemas.RAW_HISTORY.fields]
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("market", "shares")
        r.setdefault("board", r.get("BOARDID", "TQBR"))
        r.setdefault("BOARDID", r["board"])
        r.setdefault("TRADEDATE", r["dt"])
        r.setdefault("CURRENCYID", "SUR")
        r.setdefault("_extracted_at", _dt.datetime.combine(r["dt"] + _dt.timedelta(days=1), _dt.time(0, 5), UTC))
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, schemas.RAW_HISTORY)


def splits(spark, rows: list[tuple]):
    """(tradedate, secid, before, after) rows of one splits load."""
    loaded = ts("2026-10-01 00:07:00")
    return spark.createDataFrame([(a, b, c, e, loaded, "stock") for a, b, c, e in rows], schemas.RAW_SPLITS)


def listing(spark, rows: list[dict]):
    names = [f.name for f in schemas.RAW_LISTING.fields]
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("market", "shares")
        r.setdefault("board", "TQBR")
        r.setdefault("BOARDID", r["board"])
        r.setdefault("decimals", 2)
        out.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(out, schemas.RAW_LISTING)
