"""City names against Python's Unicode tables, and quarantined reviews against a plain reader."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime

import pytest

import starloom.jobs as jobs
from starloom.functions.columns import without_accents
from starloom.plans.quarantine import split_records, typed_reviews


def _same_city(city):
    text = "".join(x for x in unicodedata.normalize("NFD", city.lower()) if not unicodedata.combining(x))
    return re.sub("[ \t\r\n]+", " ", text).strip(" ")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_city_names(spark, data_dir, scale):
    counts = Counter()
    for table, x in (("customers", "customer"), ("sellers", "seller"), ("geolocation", "geolocation")):
        rows = spark.read.parquet(f"{data_dir}/{scale}/{table}.parquet").drop("_loaded_at").distinct()
        counts.update((r[0], r[1]) for r in rows.select(f"{x}_state", f"{x}_city").collect() if r[1] is not None)
    names = defaultdict(Counter)
    for (state, city), n in counts.items():
        names[state, _same_city(city)][city.strip(" \t\r\n")] += n
    want = {}
    for (state, city), n in counts.items():
        options = names[state, _same_city(city)]
        want[state, city] = (min(options, key=lambda x: (-options[x], x)), n)
    assert {(r.state, r.city): (r.city_name, r.row_count) for r in jobs.city_spelling_map(spark, f"{data_dir}/{scale}").collect()} == want


def test_accents_of_any_script(spark):
    texts = ["São Paulo", "São", "Ελλάδα", "Москва й", "ấ ſ̣ ẛ̣", "łódź", "が"]
    got = spark.createDataFrame([(x,) for x in texts], "t string").select(without_accents("t")).collect()
    assert [r[0] for r in got] == ["".join(c for c in unicodedata.normalize("NFD", x) if not unicodedata.combining(c)) for x in texts]


def _time(text):
    try:
        return not text or (len(text) == 19 and bool(datetime.strptime(text, "%Y-%m-%d %H:%M:%S")))
    except ValueError:
        return False


def _fields(record):
    """Fields of a record, or None where a quote is unclosed or misplaced."""
    out, at = [], 0
    while True:
        if record[at : at + 1] == '"':
            end = at + 1
            while True:
                end = record.find('"', end)
                if end < 0:
                    return None
                if record[end + 1 : end + 2] != '"':
                    break
                end += 2
            out.append(record[at + 1 : end].replace('""', '"'))
            end += 1
            if end < len(record) and record[end] != ",":
                return None
        else:
            end = record.find(",", at)
            end = len(record) if end < 0 else end
            out.append(record[at:end])
        if end == len(record):
            return out
        at = end + 1


@pytest.mark.parametrize("scale, chunk", [("sf0.01", 100_000), ("sf0.01", 7), ("odd", 100_000)])
def test_quarantine_matches_a_plain_reader(spark, data_dir, scale, chunk):
    lines = spark.read.parquet(f"{data_dir}/{scale}/landing_lines.parquet")
    files = defaultdict(dict)
    for r in lines.collect():
        files[r.file_name][r.line_no] = r.line.removesuffix("\r")
    want = {}
    for name, by_number in files.items():
        numbers, start = sorted(by_number)[1:], None
        for i, n in enumerate(numbers):
            if i == 0 or re.match("[0-9a-f]{32},[0-9a-f]{32},", by_number[n]):
                start = n
                want[name, start] = []
            want[name, start].append(by_number[n])
    got = {(r.file_name, r.line_no): r for r in typed_reviews(split_records(lines, chunk)).collect()}
    assert got.keys() == want.keys()
    assert sum(r.lines for r in got.values()) == sum(len(x) - 1 for x in files.values())
    for key, parts in want.items():
        record, row = "\n".join(parts), got[key]
        fields = _fields(record)
        if fields is None:
            reason = "quote"
        elif len(fields) != 7:
            reason = "fields"
        elif not re.fullmatch("[0-9]*", fields[2]):
            reason = "score"
        else:
            reason = None if _time(fields[5]) and _time(fields[6]) else "time"
        assert (row.record, row.reason) == (record, reason), key
        if reason is None:
            assert (row.review_comment_title or "", row.review_comment_message or "") == (fields[3], fields[4])
