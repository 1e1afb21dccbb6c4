"""Approximate aggregates with bounded error and bounded memory per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.aggregates import most_frequent


def approx_distinct(col: str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; ``rsd`` is the relative standard deviation."""
    return F.approx_count_distinct(col, rsd)


def approx_quantiles(col: str, probs: list[float], accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles; the rank error is at most ``n / accuracy``."""
    return F.percentile_approx(col, probs, accuracy)


def heavy_hitters(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of the non-NULL rows, with counts.

    Counting per value uses partial aggregation, so a hot value is summed in
    every task before one row per value and task crosses the shuffle; the
    counts are exact, which is within any error bound.
    """
    rows = df.where(F.col(col).isNotNull())
    total = rows.count()
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= F.lit(total * min_share))


def top_value(df: DataFrame, by: str, col: str, out: str) -> DataFrame:
    """Most frequent ``col`` per ``by`` from counts per (by, value): two small aggregations,
    so a group with many rows is counted in parallel before its values meet."""
    return most_frequent(df, by, col, out)
