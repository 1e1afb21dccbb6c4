"""Exact copies, text statistics, toxicity, surrogates and the source mix on small made-up texts."""

from __future__ import annotations

import random
import re
import time
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm import exact_dedup, mixing, quality, surrogates, toxicity

TEXTS = [None, "", " \n", "a b c", "ab c", "a  b\tc ", "x y z x y z x", "one\n\none\n two \n two \n", "a $b #c <d>|", "é é é é", "w " * 200]


def documents(spark, texts=TEXTS):
    rows = [(i, t, "en", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "a b c", None, "s", "x")], "doc_id long, text string, lang string, source string, digest string")


def test_exact_copies(spark):
    docs = documents(spark)
    groups: dict[str, list] = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", r.text or ""), []).append((-len(r.text or ""), r.doc_id is None, r.doc_id or 0))
    want = Counter((None if x[1] else x[2], min(g)[2], len(g)) for g in groups.values() for x in g)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_copies(docs).collect()) == want
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.exact_copies(docs.limit(0)).collect() == []


def test_text_statistics(spark):
    got = {r.doc_id: tuple(r[1:]) for r in quality.text_statistics(documents(spark)).collect() if r.doc_id is not None}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[j : j + 3]) for j in range(len(words) - 2))
        repeated = {k for j in range(len(words) - 2) if windows[tuple(words[j : j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert got[i] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)), text


def test_outliers_are_rejected(spark):
    rng = random.Random(2)
    clean = [" ".join("w" * rng.randrange(2, 9) + str(rng.random())[:4] for _ in range(80)) for _ in range(60)]
    odd = [" ".join("w###$$$" for _ in range(5)) + x.replace(" ", "&&& ") for x in clean[:3]]
    verdicts = {r.doc_id: r.kept for r in quality.quality_verdicts(documents(spark, clean + odd)).where("doc_id is not null").collect()}
    assert {i for i, kept in verdicts.items() if not kept} == {60, 61, 62}
    assert quality.quality_verdicts(documents(spark).limit(0)).collect() == []


def test_repetition_alone_rejects(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    prose = lambda n: [" ".join(word() for _ in range(8)) for _ in range(n)]
    clean = ["\n".join(prose(20)) for _ in range(60)]
    one_line_twice = "\n".join([*(lines := prose(20)), lines[0]])
    # The repeated line has two words and stands between others, so no window of three words occurs twice.
    by_lines = "\n".join(f"{x}\nabcdef ghijab" for x in prose(20))
    # One line, in which a third of the words lie in repeated windows.
    by_words = " ".join([*prose(13), *["abcdef ghijab cdefgh " + word() for _ in range(18)]])
    docs = documents(spark, [*clean, one_line_twice, by_lines, by_words])
    verdicts = {r.doc_id: r for r in quality.quality_verdicts(docs).where("doc_id is not null").collect()}
    assert verdicts[61].n_repeat_words == 0 and verdicts[62].n_dup_lines == 0 and not any(r.base_failed for r in verdicts.values())
    assert {i for i, r in verdicts.items() if not r.kept} == {61, 62}


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(3)
    prose = lambda: [rng.choice("the of and cat dog runs home blue tree".split()) + rng.choice(["", "s", "ing"]) for _ in range(rng.randrange(5, 120))]
    texts, toxic = [], []
    for i in range(500):
        words = prose()
        if i % 4 == 0:  # made-up insults, each ending seen only a few times
            words.insert(rng.randrange(len(words)), "grobnak" + rng.choice("abcdefgh") + rng.choice("xyz"))
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, y) for i, y in enumerate(toxic[:400])], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).where("doc_id >= 400").collect()
    assert sum((r.toxicity >= 0.5) == bool(toxic[r.doc_id]) for r in scored) >= 97
    empty = toxicity.with_toxicity(documents(spark), toxicity.train(docs, labels.limit(0)))
    assert all(0 <= r.toxicity <= 1 for r in empty.collect())


def test_surrogates(spark):
    # Made-up addresses, numbers and names.
    texts = [
        "Write to Ann.Lee@mail.example.com or ann.lee@mail.example.com.",
        "+1 (262) 555-3752 and +1 262 555 3752, card 4111 1111 1111 1111",
        "Mrs Anna Smith at 10.20.30.40, password=abcdef0123456",
        "nothing here 4.0 1234",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [got[i].n_replaced for i in range(6)] == [2, 3, 4, 0, 0, 0] and all(got[i].text == texts[i] for i in (3, 4, 5))
    first, second = re.findall(r"\S+@\S+\.com", got[0].text)
    assert first.lower() == second and second != "ann.lee@mail.example.com" and re.fullmatch(r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}@.*", first)
    a, b = re.match(r"(\+1 \(\d{3}\) \d{3}-\d{4}) and (\+1 \d{3} \d{3} \d{4}), card", got[1].text).groups()
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b)
    digits = [int(x) for x in re.sub(r"\D", "", got[1].text.split("card")[1])]
    assert len(digits) == 16 and sum(sum(divmod(2 * x, 10)) if i % 2 == 0 else x for i, x in enumerate(digits)) % 10 == 0
    assert re.match(r"Mrs [A-Z][a-z]+ [A-Z][a-z]{3}h at 10\.", got[2].text) and "Smith" not in got[2].text


def test_surrogates_keep_people_apart_and_together(spark):
    # Made-up names and numbers.
    short = [f"Mr {chr(x)}b" for x in range(ord("A"), ord("Z") + 1)]
    texts = [*short, "+12625553752", "+1 262 555 3752", "+49 30 1234 5678", "Mrs Anna Smith", "Mrs. Smith", "Mrs Smith", "Г-жа Иванова"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {texts[r.doc_id]: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert len({got[x] for x in short}) == 26 and not {got[x] for x in short} & {*short}
    assert got["+12625553752"] == re.sub(" ", "", got["+1 262 555 3752"]) != "+12625553752"
    assert re.fullmatch(r"\+49 \d\d \d{4} \d{4}", got["+49 30 1234 5678"])
    assert got["Mrs Anna Smith"].split()[-1] == got["Mrs. Smith"].split()[-1] == got["Mrs Smith"].split()[-1] != "Smith"
    assert re.fullmatch(r"Г-жа [А-Я][а-я]+а", got["Г-жа Иванова"])
    assert surrogates.replace_personal_data(docs.limit(0), "key").collect() == []


def test_credentials_in_any_case(spark):
    # Made-up credentials.
    values = {'TOKEN = "': "9233A8EC01", "Password: ": "abcDEF0123", "API_KEY=": "k3y-K3Y-k3y", "secret=": "abcdef0123"}
    docs = spark.createDataFrame([(k, f"set {k}{v} here") for k, v in values.items()], "name string, text string")
    for r in surrogates.replace_personal_data(docs, "key").collect():
        assert r.n_replaced == 1 and r.text.startswith(f"set {r.name}") and r.text.endswith(" here") and values[r.name] not in r.text


def test_personal_data_is_found_in_linear_time(spark):
    # Made-up texts: one run of letters without end, and many words that could follow a title.
    texts = [F.repeat(F.lit("ab1"), 100_000), F.repeat(F.lit("Some Words of 12 and "), 100_000), F.lit("x.Ann@a.example.com_y.Bob@b.example.com Mr Lee Wu Li")]
    docs = spark.range(3).select("id", F.array(*texts)[F.col("id").cast("int")].alias("text"))
    started = time.monotonic()
    found = {r.id: r.found for r in docs.select("id", F.regexp_extract_all("text", F.lit(surrogates.PATTERN), F.lit(0)).alias("found")).collect()}
    assert time.monotonic() - started < 10
    assert found == {0: [], 1: [], 2: ["x.Ann@a.example.com", "_y.Bob@b.example.com", "Lee", "Wu"]}


def test_budget_goes_to_siblings_first():
    supply = {("a", "x"): 10.0, ("a", "y"): 100.0, ("b", "z"): 100.0}
    assert mixing.share_budget(supply, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.share_budget(supply, {("a",): 3.0}, 180) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 70}


def test_mix_meets_its_budget(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 7 + 1).cast("int")).alias("text"), F.when(F.col("id") % 4 > 0, "big").when(F.col("id") % 8 > 0, "small").alias("source"))
    mixed = mixing.mix(docs, [F.col("source")], {}, budget=0.6, epochs=2)
    words = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.length("text") / 2).alias("n")).collect()}
    total = docs.agg(F.sum(F.length("text") / 2)).first()[0]
    assert mixed.columns == docs.columns and all(abs(n - 0.2 * total) <= 7 for n in words.values()) and len(words) == 3
    assert mixing.mix(docs.limit(0), [F.col("source")], {}).collect() == []


def test_mix_takes_whole_epochs_and_one_seeded_prefix(spark):
    # The columns have names that the operator uses itself.
    columns = "doc_id long, text string, source string, leaf string, _leaf string, whole int, share int, _times int"
    docs = spark.createDataFrame([(i, "w " * (i % 5) if i % 9 else None, "ab"[i % 2], "x", "y", 7, 8, 9) for i in range(60)], columns)
    mixed = mixing.mix(docs, [F.col("source")], {("a",): 3.0}, budget=1.0, epochs=3, seed=5)
    assert mixed.columns == docs.columns and {tuple(r)[3:] for r in mixed.collect()} == {("x", "y", 7, 8, 9)}
    got = Counter(r.doc_id for r in mixed.collect())
    rows = docs.withColumn("name", F.xxhash64("doc_id", "text"))
    words = {r.doc_id: max(1, len((r.text or "").split())) for r in docs.collect()}
    total = sum(words.values())
    supply = {(x,): 3.0 * sum(n for i, n in words.items() if "ab"[i % 2] == x) for x in "ab"}
    budgets = mixing.share_budget(supply, {("a",): 3.0}, total)
    for (source,), amount in budgets.items():
        mine = sum(n for i, n in words.items() if "ab"[i % 2] == source)
        whole, rest = divmod(amount, mine)
        order = rows.where(F.col("source") == source).select("doc_id", F.shiftrightunsigned(F.xxhash64(F.lit(5), F.lit(int(whole)), "name"), 1).alias("at"))
        want = Counter()
        for r in sorted(order.collect(), key=lambda r: r["at"]):
            want[r.doc_id] = int(whole) + (rest > 0)
            rest -= words[r.doc_id]
        assert {i: n for i, n in got.items() if "ab"[i % 2] == source} == {i: n for i, n in want.items() if n}


def test_toxicity_learns_from_long_texts_and_stands_odd_tables(spark):
    # Made-up words stand for toxic ones; every toxic text is long.
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(300)}" for _ in range(n))
    texts = [prose(200) for _ in range(60)] + [f"{prose(4000)} foul{i % 3} awful vile {prose(2000)}" for i in range(30)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 60)) for i in range(90)], "doc_id long, toxic int")
    classifier = toxicity.train(docs, labels)
    new = spark.createDataFrame([(1, "foul1 awful vile " + prose(20)), (2, prose(50)), (3, None)], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(new, classifier).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] < 0.5
    untrained = toxicity.train(docs, labels.where("false"))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.with_toxicity(new, untrained).collect())
    assert toxicity.with_toxicity(new.where("false"), classifier).collect() == []
