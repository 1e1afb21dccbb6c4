"""Repeated passages are compared with a search over all strings of the corpus."""

from __future__ import annotations

import hashlib
import random

from starloom.llm.repeated_passages import LENGTH, remove_repeated_passages, repeated_passages_report

SCHEMA = "text string, doc_id long, bytes string, runs int"


def by_search(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            piece = data[start : start + LENGTH]
            if piece in seen:
                gone[start : start + LENGTH] = b"\1" * LENGTH
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def made_up_texts(seed: int) -> dict[int, str | None]:
    """Invented texts that share passages, with edits at random places."""
    rng = random.Random(seed)
    words = ["ab", "cé", "the", "or", "xyz", "lorem", "q", "\n"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    shared = [prose(n) for n in (12, 25, 60, 400)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: "a" * 500, 3: "a" * 99, 4: "ab" * 300, 5: "x" * 100, 6: "x" * 101}
    for i in range(7, 60):
        parts = [prose(rng.randrange(1, 80))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            if rng.random() < 0.5:
                at = rng.randrange(len(passage))
                passage = passage[:at] + rng.choice("qé ") + passage[at + rng.randrange(2) :]
            parts += [passage, prose(rng.randrange(3))]
        texts[i] = "".join(parts)
    texts[60] = texts[20]
    texts[61] = prose(40_000) + shared[3]
    texts[62] = texts[61][5:]
    return texts


def test_equals_a_search_over_all_strings(spark):
    for seed in (1, 2):
        texts = made_up_texts(seed)
        docs = spark.createDataFrame([(t, i, "other", 1) for i, t in texts.items()], SCHEMA)
        assert {r[0]: tuple(r[1:]) for r in repeated_passages_report(docs).collect()} == by_search(texts)


def test_repeated_rows_and_missing_ids(spark):
    text = "0123456789" * 15 + "end"
    other = "unrelated " + text
    rows = [(text, 1, "", 0), (text, 1, "", 0), (other, None, "", 0), (None, None, None, None)]
    got = {(r.doc_id, bytes(r.kept)) for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, b"0123456789end"), (None, b"unrelated "), (None, b"")}


def test_empty_table(spark):
    assert repeated_passages_report(spark.createDataFrame([], SCHEMA)).collect() == []
