"""The main board of a security.

A security may trade on a second board for some weeks, so that a ticker and day occur
twice. The price fact holds one price per ticker and day; where it is kept to main
boards, the board of a security's newest listing decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.functions.joins import bounded_broadcast


def main_boards(raw_listing: DataFrame) -> DataFrame:
    """One row per listed ticker: the board of its newest listing row, of several the smallest."""
    newest_first = F.struct(-F.unix_micros("_extracted_at"), "board")
    listed = raw_listing.where(F.col("SECID").isNotNull())
    return listed.groupBy(F.col("SECID").alias("_ticker")).agg(F.min(newest_first)["board"].alias("_main_board"))


def _with_main_board(raw_history: DataFrame, raw_listing: DataFrame) -> DataFrame:
    boards = bounded_broadcast(main_boards(raw_listing))
    return raw_history.join(boards, raw_history["SECID"] == boards["_ticker"], "left")


def main_board_rows(raw_history: DataFrame, raw_listing: DataFrame) -> DataFrame:
    """History rows of each ticker's main board; a ticker that was never listed keeps all rows."""
    kept = F.col("_main_board").isNull() | (F.col("board") == F.col("_main_board"))
    return _with_main_board(raw_history, raw_listing).where(kept).select(*raw_history.columns)


def second_board_rows(raw_history: DataFrame, raw_listing: DataFrame) -> DataFrame:
    """The history rows that ``main_board_rows`` leaves out."""
    return _with_main_board(raw_history, raw_listing).where("board <> _main_board").select(*raw_history.columns)
