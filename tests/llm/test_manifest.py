"""Roots and proofs equal those of a plain tree."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from starloom.llm import manifest

COLUMNS = ("doc_id", "source", "text")


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def _levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([_digest(*out[-1][i : i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def _siblings(levels, place):
    out = []
    for level in levels[:-1]:
        first = place // 16 * 16
        out += [x for i, x in enumerate(level[first : first + 16], first) if i != place]
        place //= 16
    return out


@pytest.mark.parametrize("block", [16, 4096])
def test_proofs_of_all_rows_and_of_some(spark, monkeypatch, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    rows = [(i, f"s{i % 19}" if i % 3 else "hot", f"Text é {i}") for i in range(900)] + [(2000, None, None), (2001, None, ""), (2002, "é", "x")]
    docs = spark.createDataFrame([(*x, "other") for x in rows], "doc_id long, source string, text string, place string")
    stored = manifest.build(docs, COLUMNS)
    by_source = {}
    for row in sorted(rows):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: _levels([*map(_leaf, by_source[x])]) for x in sources}
    top = _levels([trees[x][-1][0] for x in sources])
    assert stored.root == top[-1][0]

    changed = docs.selectExpr("doc_id", "source", "CASE WHEN doc_id = 7 THEN 'forged' ELSE text END AS text")
    for part in (changed, changed.where("doc_id IN (7, 8, 500, 2000)")):
        found = manifest.verify(stored, part, COLUMNS).collect()
        assert len(found) == part.count()
        for r in found:
            row = next(x for x in rows if x[0] == r.doc_id)
            tree, place = trees[row[1]], by_source[row[1]].index(row)
            assert (r.leaf, r.subroot, r.root) == (_leaf(row), tree[-1][0], top[-1][0])
            assert r.proof == "".join(_siblings(tree, place) + _siblings(top, sources.index(row[1])))
            assert r.verified == (r.doc_id != 7) == (r.folded_root == r.root)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z")], "doc_id long, source string, text string")
    stored = manifest.build(docs, COLUMNS)
    assert [r.verified for r in manifest.verify(stored, docs, COLUMNS).collect()] == [True] * 4
    strange = spark.createDataFrame([(9, "a", "x")], docs.schema)
    assert [(r.verified, r.proof) for r in manifest.verify(stored, strange, COLUMNS).collect()] == [(False, None)]
    empty = manifest.build(docs.where("false"), COLUMNS)
    assert empty.root is None and manifest.verify(empty, docs.where("false"), COLUMNS).collect() == []


def test_missing_nodes_are_those_that_cannot_be_derived():
    assert manifest.missing(np.arange(40), 40) == []
    assert manifest.missing(np.array([0]), 18) == [(0, x) for x in range(1, 16)] + [(1, 1)]
    assert manifest.missing(np.array([17]), 18) == [(0, 16), (1, 0)]
