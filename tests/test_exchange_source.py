"""The exchange data source plans one partition per request and reads through the fetcher."""

from __future__ import annotations

import datetime as _dt
import json

import pytest
from quotemart.sources import exchange_source


def test_one_partition_per_board_and_day():
    reader = exchange_source.ExchangePagesReader(
        {"endpoint": "history", "market": "shares", "boards": "TQBR, SMAL", "date_from": "2026-09-28", "date_till": "2026-09-30", "base_url": "http://example.invalid"}
    )
    parts = reader.partitions()
    assert len(parts) == 6
    assert {(p.board, p.day) for p in parts} == {
        (b, _dt.date(2026, 9, d)) for b in ("TQBR", "SMAL") for d in (28, 29, 30)
    }
    listing = exchange_source.ExchangePagesReader({"endpoint": "listing", "boards": "TQBR,SMAL", "base_url": "x"})
    assert [p.board for p in listing.partitions()] == ["TQBR", "SMAL"]
    splits = exchange_source.ExchangePagesReader({"endpoint": "splits", "base_url": "x"})
    assert len(splits.partitions()) == 1


def test_unknown_endpoint_text_is_not_a_date():
    reader = exchange_source.ExchangePagesReader({"endpoint": "history", "boards": "TQBR", "base_url": "x"})
    with pytest.raises(KeyError):
        reader.partitions()
