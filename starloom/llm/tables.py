"""Small helpers the corpus operators share: staged tables and joins that survive hot groups."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.workspace import job_root

#: A group holding at least one row in so many is joined by broadcast; there can be no more such groups than this.
HOT_GROUPS = 10_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query that ends in here, instead of keeping them until they are garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def staged(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` to the shared workspace and read it back.

    Later steps then start from files that every executor can reach, so a lost
    executor costs the tasks it was running and not the steps before them.
    Once written, the shuffle files behind the table have served their purpose and go.
    """
    return _write(frame, job_root(frame.sparkSession, f"llm/{job}"))


def _write(frame: DataFrame, path: str) -> DataFrame:
    with _shuffles_dropped(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, job: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like :func:`staged`, for tables that only serve steps within the ``with`` block: at its end they are deleted."""
    folder = job_root(spark, f"llm/{job}")
    count = itertools.count()
    try:
        yield lambda frame: _write(frame, f"{folder}/{next(count)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with one row per group, safe when one group holds a large share of the rows.

    A group of at least ``total / HOT_GROUPS`` rows is one of at most
    ``HOT_GROUPS``, so these are broadcast and their rows never shuffle.
    All other groups are small and are joined by key.  ``groups`` should be a
    staged table, as it is read twice.
    """
    is_hot = F.col(size) * F.lit(HOT_GROUPS) >= F.lit(total)
    hot = F.broadcast(groups.where(is_hot))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(groups.where(~is_hot), key)
    )


def broadcast_if_few(rows: DataFrame, limit: int = 500_000) -> DataFrame:
    """Hint a broadcast of a narrow staged table of at most ``limit`` rows; a longer one is left to a shuffle join."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def text_or_empty(column: str | Column) -> Column:
    """The text, or an empty one where it is NULL."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
