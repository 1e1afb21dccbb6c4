"""Broadcast only what is proven small.

A broadcast side is copied to every executor, so its size must be bounded.
``broadcast_if_small`` counts rows of the candidate (a cheap aggregate over a
small input) and hints a broadcast only under the limit; above it the join
falls back to a shuffle join chosen by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
