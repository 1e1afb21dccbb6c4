"""Quality rules: text statistics and robust outliers, in DataFrame expressions only.

Each text gets a few counts.  Two plain rules reject very short and very
repetitive texts.  The rest are judged within their language and source: a
minimum-covariance-determinant (MCD) estimate describes how the statistics of
the group's central part vary together, and a text far from it by Mahalanobis
distance is rejected.  Outliers don't shift the estimate, as it is fitted to
the half of the group with the smallest distances.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log1p

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import staged, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Share of words, in hundredths, that may lie in repeated three-word windows.
MAX_REPEATED = 50

#: Concentration steps of the MCD estimate; each one lowers the determinant.
STEPS = 3
#: Median and rejection limit (upper tail one in a million) of the chi-squared distribution with four degrees of freedom.
CHI2_MEDIAN = 3.3567
CHI2_LIMIT = 33.377
STATISTICS = ("word_length", "symbols", "repeated_lines", "repeated_words")
#: How far each transformed statistic must lie from its group's mean to reject a text by itself, even if it hardly varies in the group.
#: For repetition this is one repeated line per 50 words, or a fifth of the words in repeated windows, where most texts have none.
LEAST_DEVIATIONS = (2.9, 2.9, 20 / 50, log1p(10 / 5))
#: Added to each variance, so that smaller deviations stay within the limit.
RIDGES = tuple(x * x / CHI2_LIMIT for x in LEAST_DEVIATIONS)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_word_count(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the array ``words``."""

    def covered(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")),
        )
        return let(F.sort_array(windows), positions)

    def positions(ordered: Column) -> Column:
        same = F.zip_with(
            ordered,
            F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])),
        )
        found = F.array_sort(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))
        return let(found, count)

    def count(starts: Column) -> Column:
        # Each repeated window adds the words up to the next repeated window, three at most.
        gaps = F.transform(starts, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - x, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, x: total + x)

    return let(F.transform(words, lambda x: F.xxhash64(x)), covered)


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts per text: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and the columns ``keep``.

    NULL and blank texts have zero words.  A repeated line is one that holds a word and equals an earlier line.
    """
    body = docs.select(F.col(key).alias("doc_id"), *keep, text_or_empty(text).alias("_text"))
    trimmed = F.btrim("_text", F.lit(WHITE_SPACE))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITE_SPACE))) > 0)
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_word_count(w).alias("n_repeat_words")))
    return body.select(
        "doc_id",
        *keep,
        counts.alias("_counts"),
        F.length(F.translate("_text", WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", *keep, "_counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "_counts.n_repeat_words")


def _vector() -> list[Column]:
    """The transformed statistics: independent of text length, close to symmetric for ordinary prose."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        (5 * F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n)).alias("word_length"),
        F.log1p(100 * F.col("n_symbols") / n).alias("symbols"),
        (20 * F.col("n_dup_lines") / n).alias("repeated_lines"),
        F.log1p(10 * F.col("n_repeat_words") / n).alias("repeated_words"),
    ]


def _estimate(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Mean and Cholesky factor of each group's statistics, one row per group."""
    moments = rows.groupBy(*groups).agg(
        *(F.avg(x).alias(f"m_{x}") for x in STATISTICS),
        *(F.covar_pop(a, b).alias(f"c_{i}_{j}") for i, a in enumerate(STATISTICS) for j, b in enumerate(STATISTICS[: i + 1])),
    )
    for i in range(len(STATISTICS)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (RIDGES[i] if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            moments = moments.withColumn(
                f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(RIDGES[i] / 10))) if i == j else rest / F.col(f"l_{j}_{j}")
            )
    return moments.select(*groups, *(f"m_{x}" for x in STATISTICS), *(f"l_{i}_{j}" for i in range(4) for j in range(i + 1)))


def _joined(rows: DataFrame, per_group: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` with the columns of their group's row; NULL names a group like any other value."""
    named = per_group.select(*(F.col(g).alias(f"_{g}") for g in groups), *(c for c in per_group.columns if c not in groups))
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups))
    return rows.join(named, same, "left").drop(*(f"_{g}" for g in groups))


def _with_distance(rows: DataFrame, estimate: DataFrame, groups: list[str]) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance to their group's estimate, by forward substitution."""
    joined = _joined(rows, estimate, groups)
    for i, x in enumerate(STATISTICS):
        rest = F.col(x) - F.col(f"m_{x}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"z_{k}")
        joined = joined.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    square = F.col("z_0") * F.col("z_0") + F.col("z_1") * F.col("z_1") + F.col("z_2") * F.col("z_2") + F.col("z_3") * F.col("z_3")
    return joined.select(*rows.columns, square.alias("distance"))


def quality_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with over
    half of their words in repeated windows; NULL and empty texts are among
    them.  The others are rejected when their squared Mahalanobis distance to
    the MCD estimate of their group exceeds ``CHI2_LIMIT``.  NULL is a group
    value of its own.  Repeated rows are judged alike, and an empty table gives
    an empty result.
    """
    names = [f"group_{i}" for i in range(len(groups))]
    keyed = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), *(F.col(g).alias(n) for g, n in zip(groups, names, strict=True)))
    counts = text_statistics(keyed, keep=tuple(names))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = staged(counts.withColumn("base_failed", failed).select("*", *_vector()), "quality")
    judged = rows.where(~F.col("base_failed")).select(*names, *STATISTICS)

    # Start from the texts nearest to the medians, then fit to the central half again and again.
    medians = judged.groupBy(*names).agg(*(F.percentile_approx(x, 0.5).alias(f"m_{x}") for x in STATISTICS))
    unit = [F.lit(float(i == j)).alias(f"l_{i}_{j}") for i in range(4) for j in range(i + 1)]
    estimate = staged(medians.select("*", *unit), "quality")
    for _ in range(STEPS):
        near = _with_distance(judged, estimate, names)
        middle = staged(near.groupBy(*names).agg(F.percentile_approx("distance", 0.5).alias("middle")), "quality")
        estimate = staged(_estimate(_joined(near, middle, names).where(F.col("distance") <= F.col("middle")), names), "quality")
    middle = staged(
        _with_distance(judged, estimate, names).groupBy(*names).agg(F.percentile_approx("distance", 0.5).alias("middle")), "quality"
    )
    # The central half varies less than the whole: scale its distances back to those of a whole sample.
    scale = F.lit(CHI2_MEDIAN) / F.greatest(F.col("middle"), F.lit(CHI2_MEDIAN))
    measured = _joined(_with_distance(rows, estimate, names), middle, names).withColumn("distance", F.col("distance") * F.coalesce(scale, F.lit(1.0)))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CHI2_LIMIT)).alias("kept"),
    )
