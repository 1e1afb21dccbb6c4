"""Scoring texts with a byte model, by prediction by partial matching (PPM).

The model is a trie of byte contexts, trained once and then only read.  A byte
is predicted from the longest context known; if it never followed that
context, the model escapes to the next shorter one, where bytes that the longer
context would have predicted are excluded.  The chance of an escape is that of
PPM's method C.  The sum of log10 probabilities is the text's score.

What a byte is worth depends only on the ``ORDER`` bytes before it.  So every
distinct string of a context and its byte is scored once, from the counts of all
training texts: strings whose contexts end alike meet in one task, which holds
all that they escape to.  The scores of the most frequent strings, at most
``MAX_ENTRIES``, are sent to the tasks that read the texts; the others are
looked up by a join.  Words are looked up in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import Table
from starloom.llm.tables import staged, text_or_empty
from starloom.llm.words import WordHashes, words_of

#: Longest context in bytes.
ORDER = 4
MAX_ENTRIES = 1 << 20
#: Strings of up to so many bytes are few, and each task gets all of their counts.
SHORT = 3
#: No UTF-8 text holds this byte: it stands before and after each text.
EDGE = b"\xff"
END_WORD = b"\n"
#: Strings and words counted in memory before they are handed on.
AT_ONCE = 1 << 23
BLOCK = 1 << 18


def _blocks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Neighbouring texts of about ``BLOCK`` bytes together."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with the ``ORDER`` bytes before them, each as one number, and where each text starts and stops.

    A text's numbers are those of its bytes and of its end; what lies between two texts belongs to neither.
    """
    data = np.frombuffer(b"".join([part for x in texts for part in (EDGE * ORDER, x, EDGE)]), np.uint8).astype(np.int64)
    grams = data[: len(data) - ORDER].copy()
    for i in range(1, ORDER + 1):
        grams <<= 8
        grams |= data[i : len(data) - ORDER + i]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    starts = np.cumsum(sizes + ORDER) - sizes - ORDER
    return grams, starts, starts + sizes


def _tokens(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the number of tokens of each text."""
    words = [[*words_of(x), END_WORD] for x in texts]
    return hashes.of([x for part in words for x in part]).view(np.int64), np.fromiter(map(len, words), np.int64, len(words))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each string and word occurs, in training texts (``n``) and in all (``uses``); words count in training texts only."""
    hashes, held, size = WordHashes(), ([], []), 0

    def counted() -> Iterator[pa.RecordBatch]:
        for is_word, found in enumerate(held):
            if found:
                values = np.sort(np.concatenate(found))
                # The last bit of a string tells whether it stands in a training text.
                codes, trained = (values, np.ones(len(values), np.int64)) if is_word else (values >> 1, values & 1)
                first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
                columns = [np.full(len(first), bool(is_word)), codes[first], np.add.reduceat(trained, first), np.diff(first, append=len(codes))]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["is_word", "code", "n", "uses"])
                found.clear()

    for batch in batches:
        for trained in (True, False):
            part = batch.filter(pc.equal(batch.column("in_training"), trained))
            for texts in _blocks(part.column("bytes").to_pylist()):
                grams, _, stops = _grams(texts)
                inside = np.ones(len(grams), bool)
                inside[(stops[:-1, None] + np.arange(ORDER)).ravel()] = False
                held[0].append(grams[inside] << 1 | int(trained))
                if trained:
                    held[1].append(_tokens(texts, hashes)[0])
                size += len(grams)
                if size >= AT_ONCE:
                    yield from counted()
                    size = 0
    yield from counted()


class Level(NamedTuple):
    """The trie's strings of one length, sorted, and the contexts that they continue."""

    codes: np.ndarray
    #: Log probability of a string's last byte where no longer context was known.
    log_odds: np.ndarray
    log_count: np.ndarray
    contexts: np.ndarray
    #: Log of what the counts of a context are divided by, and of its escape, where no longer context was known.
    total: np.ndarray
    escape: np.ndarray
    #: The same for the next shorter context, without the bytes that this context predicts.
    shorter_total: np.ndarray
    shorter_escape: np.ndarray


def _log(x: np.ndarray) -> np.ndarray:
    """Logarithm, and 0 where nothing is left to predict: such a context is passed over."""
    return np.log10(np.where(x > 0, x, 1))


def build_trie(tables: list[tuple[np.ndarray, np.ndarray]]) -> list[Level]:
    """Levels for contexts of 0 to ``ORDER`` bytes from the sorted strings and counts of each length."""
    levels: list[Level] = []
    lower = None
    for order, (codes, counts) in enumerate(tables):
        contexts, first = np.unique(codes >> 8, return_index=True)
        total = np.add.reduceat(counts, first) if len(codes) else counts
        kinds = np.diff(first, append=len(codes))
        if order == 0:
            left, new = 256 - kinds, np.zeros(len(contexts), np.int64)
        else:
            low_codes, low_counts, low_contexts, low_total, low_kinds = lower
            mask = (1 << (8 * order)) - 1
            same = low_counts[np.searchsorted(low_codes, codes & mask)]
            excluded = np.add.reduceat(same, first) if len(codes) else same
            parent = np.searchsorted(low_contexts, contexts & (mask >> 8))
            new = low_kinds[parent] - kinds
            left = low_total[parent] - excluded + new
        log_odds = _log(counts) - np.repeat(_log(total + kinds), kinds)
        levels.append(Level(codes, log_odds, _log(counts), contexts, _log(total + kinds), _log(kinds) - _log(total + kinds), _log(left), _log(new) - _log(left)))
        levels[-1].shorter_escape[new <= 0] = 0
        lower = codes, counts, contexts, total, kinds
    return levels


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _ends(codes: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The last ``order + 1`` bytes of the strings, sorted, with their summed counts."""
    ends = codes & ((1 << (8 * order + 8)) - 1)
    by_end = np.argsort(ends, kind="stable")
    ends = ends[by_end]
    first = np.flatnonzero(np.append(True, ends[1:] != ends[:-1])[: len(ends)])
    return ends[first], np.add.reduceat(counts[by_end], first) if len(ends) else counts


def log_probabilities(short: tuple[np.ndarray, np.ndarray], codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each string given the bytes before it.

    ``codes`` are distinct strings with their training counts, which may be 0.
    With a string, all others whose contexts end in the same ``SHORT`` bytes must
    be there.  ``short`` has all strings of ``SHORT`` bytes and their counts.
    """
    seen = np.flatnonzero(counts)
    seen = seen[np.argsort(codes[seen])]
    tables = [_ends(*short, order) for order in range(SHORT)]
    levels = build_trie(tables + [_ends(codes[seen], counts[seen], order) for order in range(SHORT, ORDER + 1)])
    out = np.empty(len(codes))
    out[seen] = levels[-1].log_odds
    unseen = np.flatnonzero(counts == 0)
    out[unseen] = _by_shorter(levels, codes[unseen])
    return out


def _by_shorter(levels: list[Level], grams: np.ndarray) -> np.ndarray:
    out = np.zeros(len(grams))
    left = np.arange(len(grams))
    total, escape, known = np.zeros(len(grams)), np.zeros(len(grams)), np.zeros(len(grams), bool)
    for order in range(len(levels) - 1, -1, -1):
        level, codes = levels[order], grams[left] & ((1 << (8 * order + 8)) - 1)
        node, exists = _find(level.contexts, codes >> 8)
        if not len(level.contexts):
            continue
        total = np.where(known, total, np.where(exists, level.total[node], 0))
        escape = np.where(known, escape, np.where(exists, level.escape[node], 0))
        entry, hit = _find(level.codes, codes)
        out[left[hit]] += level.log_count[entry[hit]] - total[hit]
        out[left] += np.where(hit, 0, escape)
        known |= exists
        total = np.where(exists, level.shorter_total[node], total)[~hit]
        escape = np.where(exists, level.shorter_escape[node], escape)[~hit]
        left, known = left[~hit], known[~hit]
    # Bytes never seen at all are equally likely.
    out[left] -= np.where(known, total, np.log10(256))
    return out


def _frequent(counts: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes with a share of at least one in ``MAX_ENTRIES``, sorted, with their counts."""
    table = counts.where(F.col("n") * F.lit(MAX_ENTRIES) >= F.lit(total)).select("code", "n").toArrow()
    codes, n = (table.column(x).to_numpy().astype(np.int64) for x in ("code", "n"))
    order = np.argsort(codes)
    return codes[order], n[order]


def _string_scores(strings: DataFrame) -> DataFrame:
    """``code, uses, value``: the log probability of each string's last byte, for a staged table of all strings."""
    ends = strings.groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * SHORT) - 1)).alias("code")).agg(F.sum("n").alias("n")).where("n > 0").toArrow()
    short = strings.sparkSession.sparkContext.broadcast(tuple(ends.column(x).to_numpy().astype(np.int64) for x in ("code", "n")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch.column(x).to_numpy() for x in ("code", "n", "uses")] for batch in batches]
        if parts:
            codes, n, uses = (np.concatenate(x) for x in zip(*parts, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (codes, uses, log_probabilities(short.value, codes, n))], ["code", "uses", "value"])

    tasks = int(strings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    context_end = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1))
    together = strings.select("code", "n", "uses").repartition(tasks, context_end)
    return staged(together.mapInArrow(score, "code long, uses long, value double"), "language_model")


def _least_uses(strings: DataFrame) -> int:
    """From how many uses on there are at most ``MAX_ENTRIES`` strings."""
    size = F.floor(8 * F.log2("uses"))
    left, least = MAX_ENTRIES, 1 << 62
    for r in sorted(strings.groupBy(size.alias("size")).agg(F.min("uses").alias("uses"), F.count(F.lit(1)).alias("n")).collect(), reverse=True):
        left -= r.n
        if left < 0:
            break
        least = r.uses
    return least


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the PPM score and a word-frequency baseline.

    ``training`` tells which rows the model learns from.  Columns: ``doc_id,
    in_training, n_tokens, n_known, train_tokens, base_score, score``.  Tokens
    are words and one end per text.  The baseline is their add-one log10
    probability by training frequency.  NULL texts are empty; repeated rows
    count each time; without training rows every byte is equally likely.  An
    empty table gives an empty result.  Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("in_training"), text_or_empty(text).cast("binary").alias("bytes"))
    partial = rows.select("in_training", "bytes").mapInArrow(_count, "is_word boolean, code long, n long, uses long")
    counts = staged(partial.groupBy("is_word", "code").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")), "language_model")
    words = counts.where("is_word")
    sums = words.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).first()
    n_words, kinds = sums.n or 0, sums.kinds
    strings = _string_scores(counts.where(~F.col("is_word")))
    least = _least_uses(strings)
    sent = strings.where(F.col("uses") >= least).select("code", "value").toArrow()
    frequent, frequent_counts = _frequent(words, n_words)
    shared = docs.sparkSession.sparkContext.broadcast(
        (Table(sent.column("code").to_numpy()), np.append(sent.column("value").to_numpy(), 0.0), Table(frequent), np.log10(frequent_counts + 1))
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (known, odds, common, log_counts) = WordHashes(), shared.value
        for batch in batches:
            done = 0
            for texts in _blocks(batch.column("bytes").to_pylist()):
                grams, starts, stops = _grams(texts)
                spans = np.stack([starts, stops], axis=1).ravel()
                found = known.find(grams)
                scores = np.add.reduceat(np.append(odds[found], 0.0), spans)[::2]
                # Strings across two texts belong to neither.
                inside = np.zeros(len(grams) + 1, np.int8)
                inside[starts], inside[stops] = 1, -1
                others = (found < 0) & (np.cumsum(inside[:-1], dtype=np.int8) > 0)
                other_ends = np.append(0, np.cumsum(np.add.reduceat(np.append(others, False).astype(np.int64), spans)[::2])).astype(np.int32)
                tokens, sizes = _tokens(texts, hashes)
                place = common.find(tokens)
                firsts = np.cumsum(sizes) - sizes
                base = np.where(place < 0, 0.0, np.append(log_counts, 0.0)[place])
                rare = np.append(0, np.cumsum(np.add.reduceat((place < 0).astype(np.int64), firsts))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(x).slice(done, len(texts)) for x in ("doc_id", "in_training")),
                        pa.array(sizes),
                        pa.array(sizes - np.diff(rare)),
                        pa.array(np.add.reduceat(base, firsts)),
                        pa.array(scores),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(tokens[place < 0])),
                        pa.ListArray.from_arrays(pa.array(other_ends), pa.array(grams[others])),
                    ],
                    ["doc_id", "in_training", "n_tokens", "known", "base", "score", "rare", "strings"],
                )
                done += len(texts)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, in_training boolean, n_tokens long, known long, base double, score double, rare array<long>, strings array<long>"
    scored = staged(rows.mapInArrow(score, columns).withColumn("row", F.monotonically_increasing_id()), "language_model")
    met = scored.select("row", F.lit(True).alias("is_word"), F.explode("rare").alias("code")).unionByName(
        scored.select("row", F.lit(False).alias("is_word"), F.explode("strings").alias("code"))
    )
    values = words.where(F.col("n") * F.lit(MAX_ENTRIES) < F.lit(n_words)).select("is_word", "code", F.log10(F.col("n") + 1).alias("value")).unionByName(
        strings.where(F.col("uses") < least).select(F.lit(False).alias("is_word"), "code", "value")
    )
    per_row = met.join(values, ["is_word", "code"]).groupBy("row").agg(
        F.count_if("is_word").alias("more"),
        F.sum(F.when(F.col("is_word"), F.col("value"))).alias("more_base"),
        F.sum(F.when(~F.col("is_word"), F.col("value"))).alias("more_score"),
    )
    zero = lambda x: F.coalesce(x, F.lit(0))
    return scored.drop("rare", "strings").join(per_row, "row", "left").select(
        "doc_id",
        "in_training",
        "n_tokens",
        (F.col("known") + zero("more")).alias("n_known"),
        F.lit(n_words).cast("long").alias("train_tokens"),
        (F.col("base") + zero("more_base") - F.col("n_tokens") * F.log10(F.lit(float(n_words + kinds + 1)))).alias("base_score"),
        (F.col("score") + zero("more_score")).alias("score"),
    )
