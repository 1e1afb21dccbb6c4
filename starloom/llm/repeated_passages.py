"""Removing passages that repeat across a corpus, by refining suffix buckets.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier in
the corpus is removed.  Sorting all suffixes would write many times the corpus,
so suffixes are handled in buckets, and only buckets that still mix different
strings are refined:

1. The suffixes of a text are put into buckets by a q-gram they share: the one
   with the smallest hash within their first ``LENGTH`` bytes.  Neighbouring
   suffixes mostly choose the same q-gram, so one row stands for a run of
   about forty suffixes.  Buckets that occur once hold no repeat.
2. Runs of one bucket with equal bytes are equal suffixes; all but the first
   are repeats.  A bucket left with one kind of run is settled.
3. The other buckets are refined by what lies at later offsets: their runs are
   cut into short runs with a longer common core, and these go through step 2
   again, with what is already settled left out; last come single suffixes.

Equal strings choose equal q-grams, so no repeat is missed.  Spans are compared
by 64-bit hashes.  Matches never cross documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.exact_dedup import maybe_repeated, repeated_slots, slots_hit
from starloom.llm.hashing import mix, prefix_sums, span_hash
from starloom.llm.tables import join_groups, passing_tables, staged, text_or_empty

LENGTH = 100
GRAM = 32
WINDOW = LENGTH - GRAM + 1
#: Suffixes per run in the refinements after the first.
WIDTHS = (8, 1)
BLOCK = 1 << 16

LAST_ID = 2**63 - 1
RUN = "doc long, row long, start long, count long, lead long, slice long, bucket long, extent long"


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts joined into blocks: the bytes, then per piece its begin in the block, length, text index and start in the text."""
    parts, size = [], 0
    for index, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, BLOCK):
            parts.append((text[start : start + BLOCK + LENGTH - 1], index, start))
            size += len(parts[-1][0])
            if size >= BLOCK // 2:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[bytes, int, int]]) -> tuple[np.ndarray, ...]:
    lengths = np.array([len(x[0]) for x in parts])
    return (
        np.frombuffer(b"".join(x[0] for x in parts), np.uint8),
        np.cumsum(lengths) - lengths,
        lengths,
        np.array([x[1] for x in parts]),
        np.array([x[2] for x in parts]),
    )


def suffix_runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of suffixes that choose the same q-gram: text index, start, count, q-gram's distance from the start, bucket and extent."""
    for data, begins, lengths, index, starts in _blocks(texts):
        sums = prefix_sums(data)
        grams = span_hash(sums, slice(0, len(data) - GRAM + 1), slice(GRAM, None))
        # The hash in the high bits, the place in the low ones: the minimum then names the leftmost smallest q-gram.
        low = np.uint64(2 * BLOCK - 1)
        smallest = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while width < WINDOW:
            step = min(width, WINDOW - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        piece = np.repeat(np.arange(len(begins)), lengths)[: len(smallest)]
        places = np.flatnonzero(np.arange(len(smallest)) <= (begins + lengths - LENGTH)[piece])
        chosen = (smallest[places] & low).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        start, count, gram = places[first], np.diff(first, append=len(chosen)), chosen[first]
        extent = span_hash(sums, start, start + count + LENGTH - 1)
        of = piece[start]
        yield index[of], start - begins[of] + starts[of], count, gram - start, grams[gram], mix(extent + (gram - start).astype(np.uint64))


def _cut_runs(slices: list[bytes], count: np.ndarray, lead: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of at most ``width`` suffixes, cut at fixed distances from the q-gram: slice index, offset, count, bucket, extent."""
    sums_of, begins, size, parts = [], np.zeros(len(slices), np.int64), 0, []
    out: list[tuple[np.ndarray, ...]] = []
    taken = 0

    def flush(upto: int) -> None:
        nonlocal parts, size, taken
        which = np.arange(taken, upto)
        sums = prefix_sums(np.frombuffer(b"".join(parts), np.uint8))
        nearest, farthest = (lead[which] - count[which] + 1) // width, lead[which] // width
        many = farthest - nearest + 1
        of = np.repeat(which, many)
        cut = np.repeat(farthest, many) - (np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many))
        first = np.maximum(0, lead[of] - (cut * width + width - 1))
        last = np.minimum(count[of] - 1, lead[of] - cut * width)
        core = begins[of] + lead[of] - cut * width
        bucket = mix(span_hash(sums, core, core - width + 1 + LENGTH) + cut.astype(np.uint64))
        extent = mix(span_hash(sums, begins[of] + first, begins[of] + last + LENGTH) + (lead[of] - first).astype(np.uint64))
        out.append((of, first, last - first + 1, bucket, extent))
        parts, size, taken = [], 0, upto

    for i, x in enumerate(slices):
        begins[i] = size
        parts.append(x)
        size += len(x)
        if size >= BLOCK:
            flush(i + 1)
    if parts:
        flush(len(slices))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _batch(columns: list[np.ndarray], schema: str) -> pa.RecordBatch:
    names = [x.split()[0] for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64, copy=False).view(np.int64)) for x in columns], names)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _bucket_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in suffix_runs(batch.column("bytes").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(_signed(run[4]))], ["bucket"])


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repeated runs (all but the first of equal ones), and the first runs of buckets that still mix different strings."""
    place = F.struct("doc", "start", "row", "count", "lead", "slice")
    with passing_tables(runs.sparkSession, "repeated_passages") as passing:
        runs = passing(runs)
        kinds = passing(runs.groupBy("bucket", "extent").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")))
        copied = kinds.where("copies > 1").select("extent", "copies", F.struct("first.doc", "first.start").alias("earliest"))
        likely = runs.where(maybe_repeated(runs, "extent"))
        repeated = join_groups(likely, copied, "extent", "copies", runs.count()).where(F.struct("doc", "start") > F.col("earliest"))
        mixed = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        return (
            staged(repeated.select("doc", "row", "start", "count"), "repeated_passages"),
            staged(kinds.join(mixed, "bucket", "left_semi").select("first.*"), "repeated_passages"),
        )


def _refine(slices: DataFrame, width: int) -> DataFrame:
    """Shorter runs from ``slices``, whose ``bytes`` hold a run's suffixes to ``LENGTH`` bytes each."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            col = {x: batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc", "row", "start", "count", "lead", "slice")}
            of, first, count, bucket, extent = _cut_runs(batch.column("bytes").to_pylist(), col["count"], col["lead"], width)
            yield _batch(
                [col["doc"][of], col["row"][of], col["start"][of] + first, count, col["lead"][of] - first, col["slice"][of], _signed(bucket), _signed(extent)],
                RUN,
            )

    return slices.mapInArrow(cut, RUN)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of suffixes whose first ``LENGTH`` bytes start earlier too: ``doc, row, start, count``.

    ``docs`` has ``doc`` (order of the documents), ``row`` (tells rows with equal ``doc`` apart) and ``bytes``.
    """
    seen = repeated_slots(docs.select("bytes").mapInArrow(_bucket_ids, "bucket long"))
    shared = docs.sparkSession.sparkContext.broadcast(seen)  # of bounded size

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, row = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc", "row"))
            for index, start, count, lead, bucket, extent in suffix_runs(batch.column("bytes").to_pylist()):
                of = np.flatnonzero(slots_hit(shared.value, _signed(bucket)))
                yield _batch(
                    [doc[index[of]], row[index[of]], start[of], count[of], lead[of], start[of], _signed(bucket)[of], _signed(extent)[of]], RUN
                )

    repeated, mixed = _settle(docs.mapInArrow(runs, RUN))
    found = [repeated]
    wanted = mixed.groupBy("doc", "row").agg(F.collect_list(F.struct("start", "count", "lead", "slice")).alias("runs"))
    slices = staged(
        docs.join(wanted, ["doc", "row"])
        .select("doc", "row", "bytes", F.explode("runs").alias("run"))
        .select("doc", "row", "run.*", F.expr(f"substring(bytes, cast(run.start + 1 as int), cast(run.count + {LENGTH - 1} as int))").alias("bytes"))
        .distinct(),
        "repeated_passages",
    )
    for width in WIDTHS:
        repeated, mixed = _settle(_refine(slices, width))
        found.append(repeated)
        if width > 1:
            source = slices.select("doc", "row", "slice", "bytes")
            offset = F.col("start") - F.col("slice")
            slices = mixed.join(source, ["doc", "row", "slice"]).withColumn(
                "bytes", F.substring("bytes", (offset + 1).cast("int"), (F.col("count") + LENGTH - 1).cast("int"))
            )
    return found[0].unionByName(found[1]).unionByName(found[2])


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated spans out of each text."""
    for batch in batches:
        kept, spans = [], []
        for text, runs in zip(batch.column("bytes").to_pylist(), batch.column("runs").to_pylist(), strict=True):
            found: list[list[int]] = []
            for run in sorted((x["start"], x["start"] + x["count"] + LENGTH - 1) for x in runs or ()):
                if found and run[0] <= found[-1][1]:
                    found[-1][1] = max(found[-1][1], run[1])
                else:
                    found.append([*run])
            cuts = [0, *(x for span in found for x in span), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
            spans.append([{"start": a, "stop": b} for a, b in found])
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(kept, pa.binary()), pa.array(spans, pa.list_(span))],
            ["doc_id", "n_bytes", "kept", "removed"],
        )


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_bytes, kept`` (the remaining bytes) and ``removed`` (spans of the UTF-8 text).

    Removed is each byte covered by a string of ``LENGTH`` bytes that also
    starts in a document with a smaller id, or earlier in the same one.  NULL
    texts are empty and stay so.  Documents with a NULL id come last in order.
    Repeated rows share an id, so neither is the earlier one and they are
    treated alike.  An empty table gives an empty result; other columns are
    not read.
    """
    body = text_or_empty(text)
    rows = docs.select(
        F.col(key).cast("long").alias("doc_id"),
        F.coalesce(F.col(key).cast("long"), F.lit(LAST_ID)).alias("doc"),
        F.xxhash64(body).bitwiseAND(F.lit(0xFFFFFF)).alias("row"),
        body.cast("binary").alias("bytes"),
    )
    runs = repeated_runs(rows.select("doc", "row", "bytes"))
    per_text = runs.groupBy("doc", "row").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    joined = rows.join(per_text, ["doc", "row"], "left").select("doc_id", F.length("bytes").cast("long").alias("n_bytes"), "bytes", "runs")
    return joined.mapInArrow(
        _without_repeats, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, stop: long>>"
    )


def repeated_passages_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of :func:`remove_repeated_passages`."""
    kept: Column = F.col("kept")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length(kept)).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
