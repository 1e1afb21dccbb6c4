"""Versioned table storage on plain Parquet.

Parquet folders support neither ``MERGE`` nor an atomic replace, and a failed
overwrite leaves a folder empty.  Every write therefore goes to a new version
folder ``<root>/<namespace>/<table>/version=<run id>``; the table's current
version is the newest one whose write finished (Spark's ``_SUCCESS`` marker).
The catalog name ``namespace.table`` is then repointed at it.  Old versions
stay in place, so a reader that started before a replace keeps its files and a
failed write never damages the published table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.workspace import run_id

_PREFIX = "version="
#: Tables that are moved to their place at the same time.
MOVERS = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class TableStore:
    """Tables under one root, grouped in namespaces (``raw``, ``marts``, ``snapshots``...)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, namespace: str, name: str) -> str:
        return f"{self.root}/{namespace}/{name}"

    def versions(self, namespace: str, name: str) -> list[str]:
        """Finished versions, oldest first."""
        base = self.table_path(namespace, name)
        done = []
        for entry in list_dir(self.spark, base):
            if entry.startswith(_PREFIX) and path_exists(self.spark, f"{base}/{entry}/_SUCCESS"):
                done.append(f"{base}/{entry}")
        return done

    def current_path(self, namespace: str, name: str) -> str | None:
        found = self.versions(namespace, name)
        return found[-1] if found else None

    def exists(self, namespace: str, name: str) -> bool:
        return self.current_path(namespace, name) is not None

    def read(self, namespace: str, name: str) -> DataFrame:
        path = self.current_path(namespace, name)
        if path is None:
            raise FileNotFoundError(f"table {namespace}.{name} has no version under {self.root}")
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, namespace: str, name: str, version_key: str | None = None) -> str:
        """Write ``df`` as a new version of ``namespace.name`` and publish it.

        The table is replaced whole, so writing the same data twice leaves the
        same content.  Versions are ordered by the time of their write, so the
        newest load is the current one whoever wrote it.  A replayable caller
        (a streaming micro-batch) passes a ``version_key``; if a finished
        version with that key from the same stream exists, the replay writes
        no second copy.  A stream is known by the id in its checkpoint, so a
        new checkpoint starts afresh.  Nothing is overwritten: each attempt
        writes a folder of its own.
        """
        key, done = self._version(namespace, name, version_key)
        if done:
            return done
        target = f"{self.table_path(namespace, name)}/{_PREFIX}{key}"
        df.write.mode("errorifexists").parquet(target)
        self.publish(namespace, name, target, df.schema)
        return target

    def _stream(self) -> str:
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"

    def _version(self, namespace: str, name: str, version_key: str | None) -> tuple[str, str | None]:
        """The key of a new version, and the version that an earlier attempt with this ``version_key`` finished."""
        if version_key is None:
            return run_id(), None
        mark = f"-{version_key}-{self._stream()}"
        done = [v for v in self.versions(namespace, name) if v.endswith(mark)]
        if done:
            self.publish(namespace, name, self.current_path(namespace, name))
        return run_id() + mark, done[-1] if done else None

    def draft(self, rows: DataFrame, namespace: str, part: str | None = None) -> str:
        """Write ``rows`` where no reader looks, split by the column ``part`` if given; the path is for ``adopt`` or ``discard``."""
        target = f"{self.root}/{namespace}/_drafts/{run_id()}"
        writer = rows.write.mode("errorifexists")
        (writer.partitionBy(part) if part else writer).parquet(target)
        return target

    def discard(self, draft: str) -> None:
        """Delete a draft that this run has written."""
        path, fs = _fs(self.spark, draft)
        fs.delete(path, True)

    def adopt(self, draft: str, schema: StructType, namespace: str, name: str, version_key: str | None = None) -> str:
        """Make a draft the new version of ``namespace.name`` and publish it; otherwise as ``replace``."""
        key, done = self._version(namespace, name, version_key)
        if done:
            self.discard(draft)
            return done
        target = f"{self.table_path(namespace, name)}/{_PREFIX}{key}"
        path, fs = _fs(self.spark, target)
        fs.mkdirs(path.getParent())
        if not fs.rename(_fs(self.spark, draft)[0], path):
            raise OSError(f"cannot move {draft} to {target}")
        self.publish(namespace, name, target, schema)
        return target

    def replace_each(self, rows: DataFrame, part: str, names: list[tuple[int, str]], namespace: str, version_key: str | None = None) -> list[str]:
        """Write many tables of one layout in a single pass; returns the path of each.

        ``names`` holds values of the int column ``part`` and the table that gets
        the rows with that value.  A table named more than once gets a version each
        time, in the order of the list.  ``version_key`` works as in ``replace``.
        """
        return self.adopt_parts(self.draft(rows, namespace, part), rows.drop(part).schema, part, names, namespace, version_key)

    def adopt_parts(self, draft: str, schema: StructType, part: str, names: list[tuple[int, str]], namespace: str, version_key: str | None = None) -> list[str]:
        """Make each part of a draft a version of its table, as in ``replace_each``; several tables at a time."""
        parts = {*list_dir(self.spark, draft)}
        stream = self._stream()
        fs = _fs(self.spark, self.root)[1]
        make_path = self.spark._jvm.org.apache.hadoop.fs.Path
        by_table: dict[str, list[int]] = {}
        for value, name in names:
            by_table.setdefault(name, []).append(value)
        if by_table:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")

        def adopt_table(name: str) -> list[str]:
            done = self.versions(namespace, name) if version_key is not None else []
            paths = []
            fs.mkdirs(make_path(self.table_path(namespace, name)))
            for value in by_table[name]:
                mark = f"-{version_key}-{value:06d}-{stream}" if version_key is not None else ""
                target = next((v for v in done if v.endswith(mark)), None) if mark else None
                if target is None:
                    target = f"{self.table_path(namespace, name)}/{_PREFIX}{run_id()}{mark}"
                    if f"{part}={value}" in parts:
                        if not fs.rename(make_path(f"{draft}/{part}={value}"), make_path(target)):
                            raise OSError(f"cannot move {draft}/{part}={value} to {target}")
                        fs.create(make_path(f"{target}/_SUCCESS")).close()
                    else:
                        self.spark.createDataFrame([], schema).write.parquet(target)
                paths.append(target)
            self._point(namespace, name, self.current_path(namespace, name) if version_key is not None else paths[-1], schema)
            return paths

        with ThreadPoolExecutor(MOVERS) as movers:
            paths = dict(zip(by_table, map(iter, movers.map(adopt_table, by_table)), strict=True))
        return [next(paths[name]) for _, name in names]

    def publish(self, namespace: str, name: str, path: str, schema: StructType | None = None) -> None:
        """Point the catalog name ``namespace.name`` at ``path``; a given schema saves reading it from the files."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
        self._point(namespace, name, path, schema)

    def _point(self, namespace: str, name: str, path: str, schema: StructType | None) -> None:
        spark = self.spark
        spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{name}`")
        spark.catalog.createTable(f"`{namespace}`.`{name}`", path, "parquet", schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a staging model as a view: a name for the plan, storing no data."""
    df.createOrReplaceTempView(name)
    return df
