"""Ranking and exact order statistics that stay balanced under skewed groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group_cols: list[str], order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n in ``rank_name``.

    ``order`` must be a total order (end it with a unique tie key).  The filter
    on ``row_number`` is planned by Spark as a window group limit: each task
    keeps only its own top ``n`` per group before the shuffle, so a hot group
    sends at most ``n`` rows per task to the final ranking and never lands
    whole in one task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("bigint")).where(F.col(rank_name) <= n)


def histogram_percentiles(df: DataFrame, group_cols: list[str], value_col: str, probs: dict[str, float]) -> DataFrame:
    """Exact percentiles of an integer-valued column with a small range of values.

    Percentile ``p`` of ``n`` sorted values is the value at 1-based position
    ``ceil(p * n)``.  Rows are first counted per ``(group, value)``, so the
    data shrinks to a histogram before anything is ordered; the cumulative
    counts over that histogram give each percentile without sorting the rows
    of a large group in one task.  Returns ``group_cols``, ``n`` and one
    column per entry of ``probs``.
    """
    hist = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__k"))
    w = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wn = Window.partitionBy(*group_cols)
    cum = hist.withColumn("__cum", F.sum("__k").over(w)).withColumn("__n", F.sum("__k").over(wn))
    aggs = [F.sum("__k").cast("bigint").alias("n")]
    for name, p in probs.items():
        pos = F.ceil(F.lit(p) * F.col("__n"))
        # the first value whose cumulative count reaches the position
        aggs.append(F.min(F.when(F.col("__cum") >= pos, F.col(value_col))).alias(name))
    return cum.groupBy(*group_cols).agg(*aggs)
