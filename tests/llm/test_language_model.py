"""Scores are compared with a plain PPM model and plain word counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starloom.llm import language_model
from starloom.llm.language_model import ORDER, score_texts


def plain_score(training: list[bytes], text: bytes) -> float:
    follow = defaultdict(Counter)
    pad = b"\xff" * ORDER
    for x in training:
        data = pad + x + b"\xff"
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                follow[data[i - k : i]][data[i]] += 1
    data, total = pad + text + b"\xff", 0.0
    for i in range(ORDER, len(data)):
        excluded: set[int] = set()
        for k in range(ORDER, -1, -1):
            seen = {s: n for s, n in follow.get(data[i - k : i], {}).items() if s not in excluded}
            if not seen:
                continue
            below = sum(seen.values()) + len(seen)
            if data[i] in seen:
                total += math.log10(seen[data[i]] / below)
                break
            total += math.log10(len(seen) / below)
            excluded |= set(seen)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def test_equals_a_plain_model(spark):
    rng = random.Random(1)
    texts = [None, "", "Aa aA bb", "é ü É"] + [" ".join(rng.choice(["the", "The", "cat", "dög", "ran", "x" + str(rng.randrange(9))]) for _ in range(rng.randrange(60))) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, "z", 1) for i, t in enumerate(texts)], "doc_id long, text string, code string, n int")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
    training = [(t or "").encode() for i, t in enumerate(texts) if i % 3]
    tokens = lambda t: re.findall(rb"[^\x20\x09-\x0D]+", t.lower()) + [None]
    counts = Counter(x for t in training for x in tokens(t))
    for i, t in enumerate(texts):
        data, row = (t or "").encode(), got[i]
        words = tokens(data)
        base = sum(math.log10((counts[x] + 1) / (counts.total() + len(counts) + 1)) for x in words)
        assert (row.in_training, row.n_tokens, row.n_known, row.train_tokens) == (i % 3 != 0, len(words), sum(x in counts for x in words), counts.total())
        assert math.isclose(row.base_score, base, abs_tol=1e-6) and math.isclose(row.score, plain_score(training, data), abs_tol=1e-6)


def test_rare_strings_count_in_full(spark, monkeypatch):
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab cdé") for _ in range(rng.randrange(300))) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = [t.encode() for i, t in enumerate(texts) if i % 3]
    for entries in (0, 50):
        monkeypatch.setattr(language_model, "MAX_ENTRIES", entries)
        for r in score_texts(docs, F.col("doc_id") % 3 != 0).collect():
            assert math.isclose(r.score, plain_score(training, texts[r.doc_id].encode()), abs_tol=1e-6)


def test_without_training_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id long, text string")
    assert sorted(r.score for r in score_texts(docs, F.lit(False)).collect()) == [3 * -math.log10(256), -math.log10(256)]
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
