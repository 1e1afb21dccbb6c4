"""Aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_most_frequent(value: str, count: str) -> Column:
    """Aggregate over ``(value, count)`` rows: the value with the largest count.

    Ties go to a non-NULL value over NULL, then to the smallest value (binary
    order, which is code-point order for text).
    """
    return F.min_by(F.col(value), F.struct((-F.col(count)).alias("n"), F.col(value).isNull().alias("z"), F.col(value).alias("v")))


def most_frequent(df: DataFrame, by: str | Column, col: str, out: str) -> DataFrame:
    """Exact most frequent ``col`` per ``by`` (NULL is a candidate; see ``pick_most_frequent``).

    Two aggregations: rows are first counted per (group, value) with partial
    aggregation, then each group keeps its best value.  A group with very many
    rows is therefore counted in many tasks, and no task holds more than the
    distinct values of the groups it owns.
    """
    key = by if isinstance(by, Column) else F.col(by)
    counts = df.groupBy(key.alias("__by"), F.col(col).alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy("__by").agg(pick_most_frequent("__v", "__n").alias(out)).withColumnRenamed(
        "__by", by if isinstance(by, str) else by._jc.toString()
    )
