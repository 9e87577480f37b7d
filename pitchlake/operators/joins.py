"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension-like sides (one row per file, per competition) up to this many
# rows are broadcast; above it the join falls back to a shuffle join, where
# adaptive execution still splits skewed keys.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check runs one count over ``df``, so pass a narrow, filtered frame
    (for example one row per file).  Counting stops being informative only
    when the frame is not what it claims to be, which the bound protects.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
