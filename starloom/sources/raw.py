"""Scan raw tables by logical name (one Parquet dataset per table under a root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class RawTables:
    """The raw layer: ``<root>/<name>.parquet`` for each extract.

    Reads are lazy; Catalyst prunes columns and pushes filters into each scan,
    so a model that needs two columns of orders reads two columns.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)
