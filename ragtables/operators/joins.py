"""Join helpers that broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A catalogue side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The count runs a small job on the (small) side only; beyond the bound Catalyst and
    AQE choose the join strategy from measured sizes.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
