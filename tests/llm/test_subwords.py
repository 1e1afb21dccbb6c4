"""Ids and texts equal those of the SentencePiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import subwords


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def test_whole_texts_match_the_library(spark, path, library):
    rng = random.Random(2)
    texts = ["", " ", "  two  spaces ", "▁ the mark itself", "a\x00b\r\n\tc", "é 中文 🙂​", "<s> </s> <0x41>", "a" * 5000, " " * 77, "word " * 60_000]
    texts += ["".join(rng.choice("ab cde  iou▁\n中é🙂tnshr") for _ in range(rng.randint(0, 60))) for _ in range(300)]
    rows = [(i, x, "kept") for i, x in enumerate([None, *texts, texts[2]])]
    model = subwords.SubwordModel(path)
    encoded = subwords.encode(spark.createDataFrame(rows, "id long, text string, ids string").withColumnRenamed("ids", "pieces"), model)
    got = {r.id: r for r in subwords.decode(encoded.withColumnRenamed("text", "source"), model).collect()}
    assert len(got) == len(rows) and {r.pieces for r in got.values()} == {"kept"}
    for i, text, _ in rows:
        want = library.encode(text or "", add_eos=True)
        assert got[i].ids == want, text
        assert got[i].text == library.decode(want)
    assert subwords.encode(spark.range(0).select(F.lit("x").alias("text")), model).collect() == []


def test_any_ids_decode_as_in_the_library(path, library):
    model, rng = subwords.SubwordModel(path), random.Random(3)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259), rng.randrange(259, 300)]) for _ in range(rng.randint(0, 8))]
        assert model.decode(np.array(ids, np.int32), np.array([len(ids)])) == [library.decode(ids)], ids


def test_blocks_do_not_change_ids(path, library, monkeypatch):
    monkeypatch.setattr(subwords, "BLOCK", 7)
    model, texts = subwords.SubwordModel(path), ["", "one long sentence, cut often", "", "unbrokenwordofmanyletters", "é中🙂", "  x"]
    ids, counts = model.encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == library.encode(texts, add_eos=True)
