"""Data-quality assertions.  Each returns the offending rows; an empty result passes.

Counting variants (``*_count`` helpers and ``run_checks``) fuse the cheap
row-level tests of one relation into a single ``count_if`` aggregate, so a
suite scans each relation once for them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str, count_name: str = "n") -> DataFrame:
    """One row per non-NULL value of ``col`` that occurs more than once, with its count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def unique_combination(df: DataFrame, cols: list[str], count_name: str = "n") -> DataFrame:
    """One row per column tuple occurring more than once; NULLs group together."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent row with ``field`` equal to it.

    A left anti join: the parent side is reduced to its distinct keys first, so
    only keys cross the shuffle.
    """
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__parent_key"), "left_anti")


def below_range(col: Column | str, min_value: float | None = None, max_value: float | None = None, inclusive: bool = True) -> Column:
    """Predicate for a value outside the bounds.  NULL passes; NaN fails.

    Spark orders NaN above every number, so ``NaN >= 0`` is true; NaN is
    tested on its own and counted as a violation.
    """
    c = _c(col)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= min_value) if inclusive else (c > min_value))
    if max_value is not None:
        ok = ok & ((c <= max_value) if inclusive else (c < max_value))
    return c.isNotNull() & (F.isnan(c.cast("double")) | ~ok)


def accepted_range(df: DataFrame, col: str, min_value: float | None = None, max_value: float | None = None, inclusive: bool = True) -> DataFrame:
    """Rows whose ``col`` lies outside the bounds; NULL passes, NaN fails."""
    return df.where(below_range(col, min_value, max_value, inclusive))


def violations(df: DataFrame, predicate: Column, cols: list[str]) -> DataFrame:
    """A business rule: the ``cols`` of rows for which ``predicate`` holds."""
    return df.where(predicate).select(*cols)


@dataclass(frozen=True)
class Check:
    """One assertion of a suite.

    ``kind`` is one of not_null, unique, relationships, accepted_range,
    unique_combination, or a custom name with ``predicate`` set.
    """

    relation: str
    columns: tuple[str, ...]
    kind: str
    parent: str | None = None
    parent_field: str | None = None
    min_value: float | None = None
    predicate: Column | None = None


_RESULT_SCHEMA = "relation string, column_name string, test string, failures bigint, status string"


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Run a suite; one row per assertion: relation, column_name, test, failures, status.

    Row-level tests (not NULL, range, custom predicates) of one relation share a
    single aggregate scan.  Grouping tests (unique, combinations) and
    relationship tests each run as one aggregate.  The per-check counts are one
    row each and are combined with ``unionByName`` into one result plan.
    """
    parts: list[DataFrame] = []
    by_relation: dict[str, list[tuple[Check, Column]]] = {}
    for check in checks:
        df = tables[check.relation]
        if check.kind == "not_null":
            by_relation.setdefault(check.relation, []).append((check, F.col(check.columns[0]).isNull()))
        elif check.kind == "accepted_range":
            by_relation.setdefault(check.relation, []).append((check, below_range(check.columns[0], check.min_value)))
        elif check.predicate is not None:
            by_relation.setdefault(check.relation, []).append((check, check.predicate))
        elif check.kind == "unique":
            parts.append(_count_row(unique(df, check.columns[0]), check))
        elif check.kind == "unique_combination":
            parts.append(_count_row(unique_combination(df, list(check.columns)), check))
        elif check.kind == "relationships":
            bad = relationships(df, check.columns[0], tables[check.parent], check.parent_field)
            parts.append(_count_row(bad, check))
        else:
            raise ValueError(f"unknown check kind {check.kind!r}")
    for relation, tests in by_relation.items():
        counts = tables[relation].agg(
            *[F.count_if(pred).alias(f"c{i}") for i, (_, pred) in enumerate(tests)]
        )
        stacked = counts.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(chk.relation).alias("relation"),
                            F.lit(",".join(chk.columns)).alias("column_name"),
                            F.lit(chk.kind).alias("test"),
                            F.col(f"c{i}").cast("bigint").alias("failures"),
                        )
                        for i, (chk, _) in enumerate(tests)
                    ]
                )
            ).alias("r")
        ).select("r.*")
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def _count_row(bad: DataFrame, check: Check) -> DataFrame:
    return bad.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check.relation).alias("relation"),
        F.lit(",".join(check.columns)).alias("column_name"),
        F.lit(check.kind).alias("test"),
        "failures",
    )


def freshness(
    tables: dict[str, DataFrame],
    now: datetime | str,
    warn_after_hours: float = 24,
    error_after_hours: float = 72,
    stamp_col: str = "_loaded_at",
) -> DataFrame:
    """Per table: newest load stamp, its age in hours and a pass / warn / error status.

    ``error`` when older than ``error_after_hours`` or unstamped (also an empty
    table); ``warn`` when older than ``warn_after_hours``; exactly at a limit is
    the milder status.  ``now`` is a zone-less UTC time, passed in (never the
    session clock) so a report can be reproduced.
    """
    now_s = now.isoformat(sep=" ") if isinstance(now, datetime) else str(now)
    now_col = F.to_timestamp_ntz(F.lit(now_s))
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.max(stamp_col).alias("max_loaded_at")).select(F.lit(name).alias("table_name"), "max_loaded_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Zone-less difference: no session time zone or daylight-saving shift enters it.
    age_micros = F.timestamp_diff("MICROSECOND", F.col("max_loaded_at"), now_col)
    age = (age_micros / F.lit(3_600_000_000.0)).cast(T.DoubleType())
    out = out.withColumn("age_hours", age)
    return out.withColumn(
        "status",
        F.when(F.col("max_loaded_at").isNull() | (F.col("age_hours") > error_after_hours), "error")
        .when(F.col("age_hours") > warn_after_hours, "warn")
        .otherwise("pass"),
    )


def freshness_sql(tables: list[str], now: str, warn_after_hours: float = 24, error_after_hours: float = 72) -> str:
    """DuckDB SQL stating ``freshness`` over ``tables``, used by the tests."""
    parts = " UNION ALL ".join(f"SELECT '{t}' AS table_name, max(_loaded_at) AS max_loaded_at FROM {t}" for t in tables)
    return f"""
    WITH m AS ({parts}),
    a AS (SELECT *, (epoch_us(TIMESTAMP '{now}') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours FROM m)
    SELECT table_name, max_loaded_at, age_hours,
           CASE WHEN max_loaded_at IS NULL OR age_hours > {error_after_hours} THEN 'error'
                WHEN age_hours > {warn_after_hours} THEN 'warn' ELSE 'pass' END AS status
    FROM a
    """
