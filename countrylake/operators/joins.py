"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup rows we are willing to ship to every executor.  A lookup row is a name and a
# code or two, so this stays in the tens of megabytes.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, row_bound: int | None = None
) -> DataFrame:
    """Hint ``df`` for a broadcast join only once it is shown to be small.

    ``row_bound`` is an upper bound on the rows that the caller has proven (from
    input row counts, say); without one the rows are counted, a cheap job over a
    dimension-sized input.  Larger inputs are returned unhinted, so the planner falls
    back to a shuffled join (with adaptive execution splitting skewed partitions).
    """
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(df)
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
