"""The exchange API as a Spark data source: ``spark.read.format("exchange_pages")``.

Each input partition is one request (a board and a day for history, a board for
the listing, one request for splits), so a long backfill becomes many
independent tasks on the executors. A task pages through its request 100 rows
at a time and retries failed answers with a growing wait (``fetch_request``);
the result holds every attempt, failed ones with a null body, ready for
``load_jobs.land_history`` / ``land_listing`` / ``land_splits``.

Options: ``endpoint`` (history, listing or splits), ``market``, ``boards``
(comma separated), ``date_from`` and ``date_till`` (history, inclusive),
``base_url`` of the API, and optionally ``page_size``, ``max_attempts`` and
``backoff_seconds``.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from quotemart.plans import load_jobs


class RequestPartition(InputPartition):
    """One API request: endpoint, market, board and day (None outside history)."""

    def __init__(self, endpoint: str, market: str, board: str, day: _dt.date | None):
        super().__init__((endpoint, market, board, day))
        self.endpoint, self.market, self.board, self.day = endpoint, market, board, day


class ExchangePagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def partitions(self) -> list[RequestPartition]:
        endpoint = self.options.get("endpoint", "history")
        market = self.options.get("market", "shares")
        boards = [b.strip() for b in self.options.get("boards", "").split(",") if b.strip()]
        if endpoint == "splits":
            return [RequestPartition("splits", market, self.options.get("engine", "stock"), None)]
        if endpoint == "listing":
            return [RequestPartition("listing", market, b, None) for b in boards]
        first = _dt.date.fromisoformat(self.options["date_from"])
        last = _dt.date.fromisoformat(self.options.get("date_till", self.options["date_from"]))
        days = [first + _dt.timedelta(days=i) for i in range((last - first).days + 1)]
        return [RequestPartition("history", market, b, d) for b in boards for d in days]

    def read(self, partition: RequestPartition | None) -> Iterator[tuple]:
        if partition is None:  # no request planned: Spark still runs one empty task
            return
        transport = load_jobs.http_transport(self.options["base_url"])
        attempts = load_jobs.fetch_request(
            transport,
            partition.endpoint,
            partition.market,
            partition.board,
            partition.day,
            page_size=int(self.options.get("page_size", load_jobs.PAGE_SIZE)),
            max_attempts=int(self.options.get("max_attempts", load_jobs.MAX_ATTEMPTS)),
            backoff_seconds=float(self.options.get("backoff_seconds", load_jobs.BACKOFF_SECONDS)),
        )
        for a in attempts:
            yield tuple(a[f.name] for f in load_jobs.FETCHED_PAGE.fields)


class ExchangePagesSource(DataSource):
    """Pages of the exchange's JSON API, one partition per request."""

    @classmethod
    def name(cls) -> str:
        return "exchange_pages"

    def schema(self) -> StructType:
        return load_jobs.FETCHED_PAGE

    def reader(self, schema: StructType) -> ExchangePagesReader:
        return ExchangePagesReader(dict(self.options))


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("exchange_pages")`` available in this session."""
    from quotemart.session import ship_package

    ship_package(spark)
    spark.dataSource.register(ExchangePagesSource)
