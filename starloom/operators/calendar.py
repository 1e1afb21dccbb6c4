"""Calendar rows: a dense daily series and its date attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import flag


def date_spine(df: DataFrame, ts_col: str, name: str = "date_day") -> DataFrame:
    """Every calendar day from the least to the greatest date of ``ts_col``, inclusive.

    One global ``min``/``max`` aggregate (partial per task, one row shuffled
    per task) bounds the range; ``sequence`` + ``explode`` generate the days.
    NULL times are ignored; no non-NULL time gives no rows.
    """
    bounds = df.agg(F.min(F.to_date(F.col(ts_col))).alias("lo"), F.max(F.to_date(F.col(ts_col))).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def calendar_attributes(days: DataFrame, day_col: str = "date_day") -> DataFrame:
    """Date parts, full English month and weekday names and a weekend flag.

    ``day_of_week`` counts 1 = Sunday to 7 = Saturday.
    """
    d = F.col(day_col)
    dow = F.dayofweek(d).cast("bigint")
    return days.select(
        d.alias(day_col),
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.quarter(d).cast("bigint").alias("quarter"),
        dow.alias("day_of_week"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        flag(dow.isin(1, 7)).alias("is_weekend"),
    )
