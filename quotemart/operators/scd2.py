"""Type 2 history of securities from full listing loads.

Every listing load holds each security a board ever listed. A security's
*state* in a load is its tracked columns; a *version* is a maximal run of
consecutive loads in which the security is present with the same state. A new
security opens a version at the load time; a changed state closes the open
version and opens one; a security missing from a load has its version closed
(a hard delete), and a return opens a new one, leaving the gap.

Two forms are provided:

* ``snapshot_step`` applies one load to a stored snapshot: one full outer join
  of the open versions with the load on the security id.
* ``apply_loads`` applies any number of later loads to a snapshot at once as a
  gaps-and-islands computation, partitioned by security id. It equals applying
  the loads one after another with ``snapshot_step`` but needs no loop.
  ``replay_snapshot`` does so from an empty snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemart.functions.columns import format_utc, null_safe_differs, open_date, open_ts, pipe_key
from quotemart.schemas import SNAPSHOT, TRACKED_COLUMNS

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]
STATE_COLUMNS = [
    "security_id",
    "exchange",
    "sec_id",
    "board",
    "short_name",
    "full_name",
    "price_decimals",
    "listing_from_date",
    "listing_till_date",
    "extracted_at",
]


class LoadRefused(ValueError):
    """A listing load that must not be applied: empty, or a security given twice."""


def _state_columns(raw_listing: DataFrame, exchange: str) -> list[Column]:
    return [
        pipe_key(F.lit(exchange), "SECID").alias("security_id"),
        F.lit(exchange).alias("exchange"),
        F.col("SECID").alias("sec_id"),
        F.col("board"),
        F.col("SHORTNAME").alias("short_name"),
        F.col("NAME").alias("full_name"),
        F.col("decimals").cast("long").alias("price_decimals"),
        F.col("history_from").alias("listing_from_date"),
    ]


def load_maxima(raw_listing: DataFrame) -> DataFrame:
    """One row per load: its time and the maximum last trade date over the whole load.

    Loads are load nights, one row each, so the list is collected once
    and joined back by broadcast instead of an unpartitioned
    window or a repeated aggregate.
    """
    rows = raw_listing.groupBy("_extracted_at").agg(F.max("history_till").alias("_load_max_till"))
    got = rows.collect()
    schema = "_extracted_at timestamp, _load_max_till date"
    return raw_listing.sparkSession.createDataFrame([tuple(r) for r in got], schema)


def listing_states(raw_listing: DataFrame, exchange: str, extra: list[str] | None = None) -> DataFrame:
    """State rows of every load, with a listed security's moving last date set to 9999-12-31.

    A load's last trade date equal to the maximum over the *whole* load (all
    boards) means "still listed": mapping it to the sentinel keeps a date that
    moves every night from opening a version every night. ``extra`` raw columns
    are carried along unchanged.
    """
    return raw_listing.join(F.broadcast(load_maxima(raw_listing)), "_extracted_at", "left").select(
        *_state_columns(raw_listing, exchange),
        F.when(F.col("history_till") == F.col("_load_max_till"), open_date())
        .otherwise(F.col("history_till"))
        .alias("listing_till_date"),
        F.col("_extracted_at").alias("extracted_at"),
        *[F.col(c) for c in (extra or [])],
    )


def listing_state(raw_listing: DataFrame, exchange: str, load: _dt.datetime | None = None) -> DataFrame:
    """State rows of one load (default: the latest), repeats kept."""
    if load is None:
        latest = raw_listing.agg(F.max("_extracted_at").alias("_load"))  # exactly one row
        one = raw_listing.join(F.broadcast(latest), F.col("_extracted_at") == F.col("_load")).drop("_load")
    else:
        one = raw_listing.where(F.col("_extracted_at") == F.lit(load).cast("timestamp"))
    return listing_states(one, exchange)


def version_id(security_id: Column | str, valid_from: Column | str, spark) -> Column:
    """Lower-case hex md5 of ``security_id|valid_from`` with microseconds in UTC."""
    return F.md5(pipe_key(security_id, format_utc(valid_from, spark)))


def _differs(cols: list[str], left: str, right: str) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | null_safe_differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"))
    return out


def accepted_loads(rows: DataFrame) -> list[_dt.datetime]:
    """Times of the loads of distinct state rows that can be applied, in order.

    A load that gives one security two different states is refused. One
    aggregate per load night is collected; the numbering happens on that short
    list, so no window runs over an unpartitioned table.
    """
    per_load = rows.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("security_id").alias("keys")
    )
    return sorted(r["extracted_at"] for r in per_load.collect() if r["n"] == r["keys"])


def replay_snapshot(states: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """Type 2 snapshot from the state rows of many loads (``listing_states``), see ``apply_loads``."""
    return apply_loads(states.sparkSession.createDataFrame([], SNAPSHOT), states, tracked)


def apply_loads(snapshot: DataFrame, states: DataFrame, tracked: list[str] | None = None) -> DataFrame:
    """``snapshot`` after the state rows of many loads, all later than its own.

    Each distinct ``extracted_at`` is one load, applied in increasing order.
    Exact duplicate rows count once; a load that gives one security two
    different states is refused as a whole (it changes nothing), like
    ``snapshot_step``. Rows without a security id cannot be versioned and are
    left out. Columns that the snapshot has beyond its own schema are tracked
    too and must be in ``states``.
    """
    spark = states.sparkSession
    added = [c for c in snapshot.columns if c not in SNAPSHOT_COLUMNS]
    tracked = list(TRACKED_COLUMNS + added if tracked is None else tracked)
    state_columns = STATE_COLUMNS + added
    rows = keyed_state(states.select(*state_columns))

    times = accepted_loads(rows)
    numbered = [(t, i + 1, times[i + 1] if i + 1 < len(times) else None) for i, t in enumerate(times)]
    loads = spark.createDataFrame(numbered, "load_ts timestamp, load_idx int, next_load_ts timestamp")
    rows = rows.join(F.broadcast(loads), rows["extracted_at"] == loads["load_ts"])

    # The open versions stand before the first load; they keep their identity and may only end.
    identity = ["version_id", "valid_from", "snapshot_updated_at"]
    opened = snapshot.where(F.col("valid_to") == open_ts()).select(
        *state_columns,
        F.lit(0).alias("load_idx"),
        F.lit(times[0] if times else None).cast("timestamp").alias("next_load_ts"),
        F.struct(*identity).alias("_kept"),
    )
    rows = opened.unionByName(rows, allowMissingColumns=True)

    by_security = Window.partitionBy("security_id").orderBy("load_idx")
    starts = F.lag("load_idx").over(by_security).isNull() | (
        F.lag("load_idx").over(by_security) != F.col("load_idx") - 1
    )
    for c in tracked:
        starts = starts | null_safe_differs(F.col(c), F.lag(c).over(by_security))
    flagged = rows.withColumn("_start", starts.cast("int"))
    numbered = flagged.withColumn(
        "_version", F.sum("_start").over(by_security.rowsBetween(Window.unboundedPreceding, 0))
    )
    first = F.min_by(F.struct(*state_columns, "_kept", "load_ts"), F.col("load_idx"))
    versions = numbered.groupBy("security_id", "_version").agg(
        first.alias("_first"),
        F.max_by(F.col("next_load_ts"), F.col("load_idx")).alias("_ends_at"),
    )
    versions = versions.withColumn("valid_from", F.coalesce("_first._kept.valid_from", "_first.load_ts"))
    changed = versions.select(
        F.coalesce("_first._kept.version_id", version_id("security_id", "valid_from", spark)).alias("version_id"),
        "security_id",
        *[F.col(f"_first.{c}").alias(c) for c in state_columns if c != "security_id"],
        "valid_from",
        F.coalesce(F.col("_ends_at"), open_ts()).alias("valid_to"),
        F.coalesce("_first._kept.snapshot_updated_at", "valid_from").alias("snapshot_updated_at"),
    )
    return snapshot.where(F.col("valid_to") != open_ts()).unionByName(changed.select(*snapshot.columns))


def keyed_state(state: DataFrame) -> DataFrame:
    """Distinct state rows that carry a security id (rows without one cannot be versioned)."""
    return state.where(F.col("security_id").isNotNull()).dropDuplicates()


def validate_load(state: DataFrame) -> None:
    """Refuse an empty load or one that gives a security two different states."""
    summary = keyed_state(state).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("security_id").alias("keys"),
    ).first()
    if summary["rows"] == 0:
        raise LoadRefused("the listing load is empty; applying it would close every version")
    if summary["keys"] != summary["rows"]:
        raise LoadRefused("the listing load gives some security more than one state")


def snapshot_step(
    snapshot: DataFrame,
    state: DataFrame,
    run_ts: _dt.datetime,
    hard_deletes: str = "invalidate",
    tracked: list[str] | None = None,
    validate: bool = True,
) -> DataFrame:
    """Apply one load's state to a snapshot and return the whole new snapshot.

    Closed versions pass through untouched; only open versions meet the load, in
    one full outer join on the security id. Each joined pair emits the kept or
    closed old version and, when needed, one new version.
    """
    if hard_deletes not in ("invalidate", "ignore"):
        raise ValueError("hard_deletes is 'invalidate' or 'ignore'")
    spark = snapshot.sparkSession
    if validate:
        validate_load(state)
    tracked = [c for c in (TRACKED_COLUMNS if tracked is None else tracked) if c in state.columns and c in snapshot.columns]
    columns = snapshot.columns
    run = F.lit(run_ts).cast("timestamp")

    is_open = F.col("valid_to") == open_ts()
    closed = snapshot.where(~is_open)
    opened = snapshot.where(is_open).alias("o")
    src = keyed_state(state).alias("s")

    joined = opened.join(src, F.col("o.security_id") == F.col("s.security_id"), "full_outer")
    o_here = F.col("o.security_id").isNotNull()
    s_here = F.col("s.security_id").isNotNull()
    changed = o_here & s_here & _differs(tracked, "o", "s")
    close_old = changed | (o_here & ~s_here & F.lit(hard_deletes == "invalidate"))
    open_new = s_here & (~o_here | changed)

    old_row = F.struct(
        *[
            (F.when(close_old, run).otherwise(F.col("o.valid_to")) if c == "valid_to" else F.col(f"o.{c}")).alias(c)
            for c in columns
        ]
    )

    def new_value(c: str) -> Column:
        if c == "version_id":
            return version_id(F.col("s.security_id"), run, spark)
        if c in ("valid_from", "snapshot_updated_at"):
            return run
        if c == "valid_to":
            return open_ts()
        if c in state.columns:
            return F.col(f"s.{c}").cast(snapshot.schema[c].dataType)
        return F.lit(None).cast(snapshot.schema[c].dataType)

    new_row = F.struct(*[new_value(c).alias(c) for c in columns])
    emitted = joined.select(
        F.inline(
            F.filter(
                F.array(F.when(o_here, old_row), F.when(open_new, new_row)),
                lambda r: r.isNotNull(),
            )
        )
    )
    return closed.unionByName(emitted)


def add_tracked_column(snapshot: DataFrame, state: DataFrame, column: str) -> DataFrame:
    """Add ``column`` to the snapshot without opening or closing any version.

    Open versions take the value of their security in ``state``; closed versions
    stay null, since nobody knows what the column held then.
    """
    values = (
        state.where(F.col("security_id").isNotNull())
        .groupBy(F.col("security_id").alias("_sid"))
        .agg(F.min(column).alias("_new"))
    )
    joined = snapshot.join(values, snapshot["security_id"] == values["_sid"], "left")
    return joined.select(
        *[F.col(c) for c in snapshot.columns],
        F.when(F.col("valid_to") == open_ts(), F.col("_new")).alias(column),
    )


def dim_security(snapshot: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """The security dimension: every snapshot version with its key and the run time."""
    spark = snapshot.sparkSession
    return snapshot.select(
        pipe_key("exchange", "sec_id", format_utc("valid_from", spark)).alias("security_key"),
        "exchange",
        "sec_id",
        "board",
        "short_name",
        "full_name",
        "price_decimals",
        "listing_from_date",
        "listing_till_date",
        "valid_from",
        "valid_to",
        "extracted_at",
        F.lit(run_ts).cast("timestamp").alias("updated_at"),
    )


def current_securities(dim: DataFrame, listed_only: bool = False) -> DataFrame:
    """Open versions; with ``listed_only`` only securities still listed."""
    cond = F.col("valid_to") == open_ts()
    if listed_only:
        cond = cond & (F.col("listing_till_date") == open_date())
    return dim.where(cond)


def securities_as_of(dim: DataFrame, t: _dt.datetime) -> DataFrame:
    """The dimension as it stood at ``t``: versions with ``valid_from <= t < valid_to``."""
    at = F.lit(t).cast("timestamp")
    return dim.where((F.col("valid_from") <= at) & (at < F.col("valid_to")))
