"""Near-duplicate components are compared with a search over all pairs."""

from __future__ import annotations

import random
import re

from starloom.llm import near_dedup
from starloom.llm.links import roots
from starloom.llm.near_dedup import drop_similar, similar_documents

SCHEMA = "doc_id long, text string, node string, size int"


def by_pairs(texts: dict[int, str | None], size: int) -> dict[int, tuple]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} if words else set()
    label = {i: i for i in texts}
    root = lambda i: i if label[i] == i else root(label[i])
    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in texts}


def made_up_texts() -> dict[int, str | None]:
    """Invented texts: groups of near-copies with a few words changed, some of them chained."""
    rng = random.Random(5)
    prose = lambda n: [f"W{rng.randrange(3000)}é" for _ in range(n)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "One two", 4: "one\ttwo ", 5: "one two three four", 6: "İ i"}
    for group in range(25):
        words = prose(rng.choice([8, 60, 200, 900]))
        for _ in range(rng.choice([1, 2, 3, 30])):
            words = [*words] if rng.random() < 0.7 else words
            for _ in range(rng.randrange(max(2, len(words) // 60))):
                words[rng.randrange(len(words))] = "changed"
            texts[len(texts)] = (" " if group % 2 else "\n").join(words)
    order = [*texts]
    rng.shuffle(order)
    return dict(zip(order, texts.values(), strict=True))


def check(spark, size):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA)
    assert {r[0]: tuple(r[1:]) for r in similar_documents(docs, size=size).collect()} == by_pairs(texts, size)


def test_equals_comparing_all_pairs(spark):
    check(spark, 4)


def test_large_nodes_branch_again(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "NODE_SIZE", 12)
    monkeypatch.setattr(near_dedup, "ONE_PIVOT", 2)
    check(spark, 5)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(4, text, "", 0), (4, text, "", 0), (None, text, "", 0), (None, "other", "", 0), (None, None, "", 0)], SCHEMA)
    got = sorted(map(str, (tuple(r) for r in similar_documents(docs).collect())))
    assert got == sorted(map(str, [(4, 3, 4, True)] * 2 + [(None, 3, 4, False), (None, 1, None, True), (None, 0, None, True)]))
    assert similar_documents(docs.limit(0)).collect() == []


def test_roots_of_a_long_path(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(900, 901), (901, 901)], "a long, b long"))
    got = {r.node: r.root for r in roots(links).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, 901: 900}


def test_texts_that_share_a_long_passage(spark):
    # Invented texts: a common passage makes up most of each, so many pairs come close to the threshold and few reach it.
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = {}
    for i in range(150):
        own = [f"x{rng.randrange(10**6)}" for _ in range(rng.choice([12, 20, 30]))]
        texts[2 * i] = f"{passage} {' '.join(own)}"
        own[-1 - i % 3] = "other"
        texts[2 * i + 1] = f"{passage} {' '.join(own)}"
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], SCHEMA)
    assert {r[0]: tuple(r[1:]) for r in similar_documents(docs, size=4).collect()} == by_pairs(texts, 4)


def test_one_text_of_each_group_stays(spark):
    # Invented texts, some without an id and two different ones that share one.
    text = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    docs = spark.createDataFrame(
        [
            (3, text, "a", 1),
            (7, f"{text} more", "b", 1),
            (7, "a clean text that shares its id with a copy", "c", 1),
            (None, f"{text} again", "d", 1),
            (None, other, "e", 1),
            (None, f"{other} more", "f", 1),
            (None, None, "g", 1),
            (9, "", "h", 1),
        ],
        SCHEMA,
    )
    got = drop_similar(docs)
    assert got.columns == docs.columns
    stay = sorted(r.node for r in got.collect())
    assert stay in (["a", "c", x, "g", "h"] for x in "ef")
    assert drop_similar(docs.limit(0)).collect() == []
