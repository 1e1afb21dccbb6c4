"""Exact deduplication of texts by a two-pass Bloom filter.

The first pass hashes every text and notes in a table of small saturating
counters which slots were hit once and which at least twice.  The second pass
looks each hash up: a text with a slot that was hit only once has no copy, so
its row passes straight through.  Only the remaining rows, the true copies and
a few false alarms, are shuffled and grouped exactly.  The counters are two
bit arrays of ``FILTER_BITS`` bits each; a fuller filter only raises the number
of false alarms and never changes the result.

Texts are equal when they are identical after all ASCII white space is
deleted.  NULL counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import join_groups, staged, text_or_empty

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Size of the filter: 16 MB, whatever the number of rows.
FILTER_BITS = 1 << 27
SEGMENT_BYTES = 1 << 16


def text_digest(text: str) -> Column:
    """Lower-case hex SHA-256 of the text without its ASCII white space."""
    return F.sha2(F.translate(text_or_empty(text), WHITE_SPACE, ""), 256)


def _slots(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two slots per hash, from its upper and lower half (``bits`` is a power of two)."""
    h = hashes.astype(np.int64).view(np.uint64)
    return (h & np.uint64(bits - 1)).astype(np.int64), ((h >> np.uint64(32)) & np.uint64(bits - 1)).astype(np.int64)


def _packed(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that hold the given sorted slots, and in each of them the slots' bits."""
    if not len(slots):
        return slots, slots.astype(np.uint8)
    place = slots >> 3
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], np.bitwise_or.reduceat(np.left_shift(1, slots & 7).astype(np.uint8), first)


def repeated_slots(hashes: DataFrame) -> np.ndarray:
    """First pass over a one-column frame of 64-bit hashes: the packed bits of slots hit at least twice."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = (np.zeros(FILTER_BITS // 8, np.uint8) for _ in range(2))
        for batch in batches:
            first, second = _slots(batch.column(0).to_numpy(zero_copy_only=False), FILTER_BITS)
            # A hash whose two slots coincide counts once there.
            hit = np.sort(np.concatenate([first, second[second != first]]))
            place, bits = _packed(hit)
            twice[place] |= once[place] & bits
            once[place] |= bits
            place, bits = _packed(hit[1:][hit[1:] == hit[:-1]])
            twice[place] |= bits
        segments = [x.reshape(-1, SEGMENT_BYTES) for x in (once, twice)]
        for i in np.flatnonzero(segments[0].any(axis=1)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int64()), *(pa.array([x[i].tobytes()], pa.binary()) for x in segments)], ["segment", "once", "twice"]
            )

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        once, twice = np.zeros(SEGMENT_BYTES, np.uint8), np.zeros(SEGMENT_BYTES, np.uint8)
        for a, b in zip(part["once"], part["twice"], strict=True):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            twice |= b | (once & a)
            once |= a
        return pd.DataFrame({"segment": [part["segment"].iloc[0]], "twice": [twice.tobytes()]})

    # One filter for each core rather than for each split keeps the exchange small.
    few = hashes.coalesce(hashes.sparkSession.sparkContext.defaultParallelism)
    counted = few.mapInArrow(count_slots, "segment long, once binary, twice binary")
    merged = counted.groupBy("segment").applyInPandas(merge, "segment long, twice binary")
    out = np.zeros((FILTER_BITS // 8 // SEGMENT_BYTES, SEGMENT_BYTES), np.uint8)
    for row in merged.toLocalIterator():  # FILTER_BITS in all
        out[row["segment"]] = np.frombuffer(row["twice"], np.uint8)
    return out.reshape(-1)


def slots_hit(twice: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Second pass: which hashes may occur more than once.  Always true for one that does."""
    first, second = _slots(hashes, len(twice) * 8)
    return ((twice[first >> 3] >> (first & 7)) & (twice[second >> 3] >> (second & 7)) & 1).astype(bool)


def maybe_repeated(frame: DataFrame, digest: str) -> Column:
    """Whether a digest of ``frame`` may occur more than once."""
    found = frame.sparkSession.sparkContext.broadcast(repeated_slots(frame.select(F.xxhash64(digest))))

    @F.pandas_udf("boolean")
    def look_up(hashes: pd.Series) -> pd.Series:
        return pd.Series(slots_hit(found.value, hashes.to_numpy()))

    return look_up(F.xxhash64(digest))


def _first(length: Column, key: Column) -> Column:
    """Sort key of the row that stays: most code points, then the smallest id, NULL ids last."""
    return F.struct((-length).alias("length"), key.isNull().alias("no_id"), key.alias("id"))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the document that stays of the group with equal texts: the
    one with the most code points in its original text, then the smallest id.
    Repeated rows count as members of their group and share its decision.
    An empty table gives an empty result.  Other columns are not read.
    """
    keys = staged(
        docs.select(
            F.col(key).alias("doc_id"),
            text_digest(text).alias("text_sha256"),
            F.length(text_or_empty(text)).alias("length"),
        ),
        "exact_copies",
    )
    total = keys.count()
    marked = staged(keys.withColumn("maybe", maybe_repeated(keys, "text_sha256")), "exact_copies")
    repeated = marked.where("maybe").drop("maybe")
    groups = staged(
        repeated.groupBy("text_sha256").agg(
            F.min(_first(F.col("length"), F.col("doc_id"))).alias("best"), F.count(F.lit(1)).alias("group_size")
        ),
        "exact_copies",
    )
    found = join_groups(repeated, groups, "text_sha256", "group_size", total)
    single = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    return single.unionByName(
        found.select(
            "doc_id",
            F.col("best.id").alias("keep_id"),
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("best.id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one whole row left of each group of equal texts, all columns unchanged.

    The row that stays is chosen as in :func:`exact_copies`; of repeated rows one stays.
    """
    rows = docs.select(F.struct("*").alias("row"), text_digest(text).alias("digest"))
    maybe = maybe_repeated(rows, "digest")
    marked = rows.withColumn("maybe", maybe)
    best = F.min_by("row", _first(F.length(text_or_empty(F.col("row")[text])), F.col("row")[key]))
    one = marked.where("maybe").groupBy("digest").agg(best.alias("row"))
    return marked.where(~F.col("maybe")).select("row.*").unionByName(one.select("row.*"))
