"""Packed pieces give back every document's tokens."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from starloom.llm.packing import BITS, hilbert_keys, pack


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_cover_each_document_once(spark, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    texts = [None, "", "Hello, WORLD's end", "é café x y\x1cz ́a", "<|endoftext|> a<|startoftext|>b", "ΣΑΣ Σ don't 123", "word " * 3000, "🙂\n\t中文 text"]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(2, texts[2], 0), (None, "no id", 0)]
    got = pack(spark.createDataFrame(rows, "doc_id long, text string, row int"), tokenizer, length=128).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for i, text in enumerate(texts):
        want = plain.encode(text or "", add_special_tokens=False).ids + [2]
        copies = 2 if i == 2 else 1
        pieces = sorted(found[i])
        assert sum(len(x[1]) for x in pieces) == copies * len(want)
        if copies == 1:
            assert list(itertools.chain(*(x[1] for x in pieces))) == want and {x[2] for x in pieces} == {len(want)}
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert [*ends] == [*range(len(ends))] and all(x == 128 for x in [*ends.values()][:-1])
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer).collect() == []


def test_curve_steps_are_neighbours():
    side = 8
    points = np.array([*itertools.product(range(side), repeat=3)]) << (BITS - 3)
    path = points[np.argsort(hilbert_keys(points))] >> (BITS - 3)
    assert len(np.unique(hilbert_keys(points))) == side**3
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
