"""Join helpers that broadcast only what is proven small.

Broadcasting a side whose size grows with the data is the classic way to
run a cluster out of driver memory.  :func:`broadcast_if_small` checks the
actual row count of a side (one short job, stopping at the bound) and hints
a broadcast only below it; above it the join stays a shuffle join and AQE
may still convert it at run time from real shuffle sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that a join helper will broadcast on its own.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
