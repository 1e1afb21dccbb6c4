"""The cheapest repair equals that of a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re

from starloom.llm.conversation_repair import COST, Repair, repair, repair_report


def _cheapest(turns):
    """Cost and letters of the best repair; every state keeps its least (cost, letters)."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(best):
        for _ in range(3):
            for state, (cost, letters) in [*best.items()]:
                for x in follow[state].replace("s", ""):
                    best[x] = min(best.get(x, (cost + 2, letters + "I")), (cost + 2, letters + "I"))
        return best

    best = inserted({"": (0, "")})
    for initial, fault in turns:
        found = {}
        for state, (cost, letters) in best.items():
            options = [(state, cost + 3, "D")]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options += [(x, cost + extra, "K") for x in follow[state] if x == initial]
                options += [(x, cost + 2 + extra, "R") for x in follow[state] if x in "ua"]
            for into, total, edit in options:
                found[into] = min(found.get(into, (total, letters + edit)), (total, letters + edit))
        best = inserted(found)
    return min(best[x] for x in ("", "a") if x in best)


def test_search_finds_the_cheapest_and_first_repair():
    rng = random.Random(5)
    for _ in range(5000):
        turns = [(rng.choice("suauaut "), rng.choice([None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 9))]
        search, edits = Repair(), []
        for initial, fault in turns:
            edits += search.read((initial, fault), initial, fault)
        edits += search.close()
        cost = sum(COST[e] + (e in "KR" and turn[1] == "truncated") for e, turn, _ in edits)
        assert (cost, "".join(x[0] for x in edits)) == _cheapest(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join((role or turn[0])[0] for edit, turn, role in edits if edit != "D"))


def test_a_sound_conversation_of_any_length_is_written_out_as_it_is_read():
    search, written = Repair(), 0
    for i in range(5000):
        written += len([*search.read((i,), "ua"[i % 2], None)])
        assert i - written < 4


# Made-up turns for the test.
TURNS = [
    (1, 1, "system", "Be brief."), (1, 2, "user", "Hello."), (1, 2, "user", "Hello."), (1, 5, "assistant", "Hi there"),
    (2, None, "assistant", "Who is there?"), (2, 1, None, "Me."), (3, 1, "user", None), (None, 4, "user", "Lost."),
]


def test_rows_and_report(spark):
    rows = spark.createDataFrame([(*x, 0) for x in TURNS], "conv_id long, turn long, role string, text string, step int")
    edits = {}
    for r in sorted(repair(rows).collect(), key=lambda r: (r.conv_id or 0, r.step)):
        edits.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role, r.text))
    assert edits[1] == [("K", None, "system", "Be brief."), ("K", None, "user", "Hello."), ("D", "duplicate", "user", "Hello."), ("K", "truncated", "assistant", "Hi there")]
    assert [x[0] for x in edits[3]] == ["D"] and edits[3][0][1] == "blank"
    assert [(x[0], x[2]) for x in edits[None]] == [("K", "user"), ("I", "assistant")]
    report = {r.conv_id: r for r in repair_report(rows).collect()}
    first = report[1]
    assert (first.gaps, first.blank, first.duplicate, first.truncated, first.illegal, first.cost, first.audit) == (2, 0, 1, 1, 1, 4, "KKDK")
    assert first.repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hello.\nassistant:Hi there").hexdigest()
    assert report[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert repair_report(rows.where("conv_id = 9")).collect() == []
