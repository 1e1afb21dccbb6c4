"""Archives give back the pages written to them."""

from __future__ import annotations

import hashlib

from starloom.llm import warc


def expected(rows):
    groups = {}
    for page_id, html in rows:
        groups.setdefault(html or "", []).append(page_id)
    out = []
    for page_id, html in rows:
        data = (html or "").encode()
        top = max((x for x in groups[html or ""] if x is not None), default=None)
        revisit = len(data) >= 1000 and top is not None and page_id != top
        out.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", top if revisit else None))
    return sorted(out, key=str)


def test_round_trip_with_records_inside_payloads(spark, tmp_path):
    # Made-up pages whose payloads hold magic lines and whole records.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nHTTP/\r\n\r\n"
    long = "<p>é中 text</p>\r\n" * 80
    rows = [(1, None), (2, ""), (3, long), (4, long), (5, long), (5, long), (6, "short"), (7, "short"), (None, long), (None, fake)]
    rows += [(8, fake), (9, "a" + fake * 3 + long), (10, "WARC/1.1\r\n"), (11, "end\r\n\r\n"), (12, "\r\n\r\n" + fake), (13, "x" * 200_000 + fake), (14, "WARC/1.1")]
    rows += [(100 + i, f"page {i} " + "y" * (i % 50)) for i in range(300)]
    pages = spark.createDataFrame([(a, "http://x.example/a b\n", b, "x") for a, b in rows], "page_id long, url string, html string, value string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    try:
        warc.write_archives(pages.coalesce(2), str(tmp_path / "a"))
        got = warc.read_archives(spark, str(tmp_path / "a")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((tuple(r) for r in got), key=str) == expected(rows)


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_round_trip(pages).collect() == []
