"""Connected components of a link table, by alternating star contractions.

Each round links every node to the smallest node of its neighbourhood, first
among larger neighbours, then among smaller ones, until only stars are left.
The number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import staged


def _to_smallest(links: DataFrame) -> DataFrame:
    """Of directed links ``a, b``: every ``b``, and ``a`` itself, linked to the smallest of them."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.unionByName(smallest.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the roots: the smallest node it is connected with."""
    turned = lambda x: x.select(F.col("b").alias("a"), F.col("a").alias("b"))
    stars = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = stars.unionByName(turned(stars))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        stars = staged(_to_smallest(larger.distinct()), "links")
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = found
