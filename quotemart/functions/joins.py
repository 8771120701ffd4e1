"""Join helpers: a broadcast only behind a proven size bound.

Two ways are used, depending on where the small side comes from:

* A side computed from small tables (splits, listing loads, the dimension) is
  counted first and broadcast when within ``BROADCAST_MAX_ROWS``
  (``bounded_broadcast``); past the bound the join shuffles on its keys.
* A side aggregated from a large table (per-ticker summaries of the fact) is
  joined without a hint: counting it would cost a second pass over the large
  table, while adaptive execution measures its shuffle output and turns the join
  into a broadcast join only when that measured size is under
  ``spark.sql.adaptive.autoBroadcastJoinThreshold`` (``measured_side``).

Either way adaptive execution splits skewed partitions of a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. A few narrow columns per row keep this well
# under the default broadcast size limit of the driver and executors.
BROADCAST_MAX_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    ``max_rows=None`` disables broadcasting (the shuffled plan is always used).
    The count runs on the small side only.
    """
    if max_rows is None:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def measured_side(df: DataFrame) -> DataFrame:
    """A small side aggregated from a large table: left to adaptive execution's measured size.

    Returned unchanged, so no extra pass over the large table is spent on a
    count; the join it enters is broadcast at run time only if the side's
    shuffle output is measured below the adaptive broadcast threshold.
    """
    return df
