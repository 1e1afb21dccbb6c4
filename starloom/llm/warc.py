"""Writing pages to WARC archives and reading them back.

Archives are plain text files of records, so any number of tasks can read one
file.  A task splits its part at every occurrence of the magic line that opens
a record.  Payloads may contain that line too, so each occurrence is only a
candidate: its header tells where its successor should start.  Pointer jumping
from the start of each file then keeps the candidates that the chain of true
records reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import broadcast_if_few, staged, text_or_empty
from starloom.workspace import job_root

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
#: Smaller payloads are always written in full.
MIN_REVISIT_BYTES = 1000


def _with_revisits(pages: DataFrame) -> DataFrame:
    """Adds ``refers_to``: of equal payloads the largest page id, for all other pages."""
    digests = pages.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).select("digest", "page_id")
    groups = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
    groups = staged(groups.where("copies > 1 and refers_to is not null").select("digest", "refers_to"), "warc")
    joined = pages.join(broadcast_if_few(groups), "digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("refers_to")), F.col("refers_to")))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page under ``path``.

    Records are responses, or revisits that name the page with an equal
    payload.  A NULL payload is empty, and a NULL id or url is left blank.  Of
    repeated rows with the largest id, each is written in full.
    """
    rows = pages.select(F.col(key).alias("page_id"), F.regexp_replace(text_or_empty(url), r"\s", "%20").alias("url"), text_or_empty(html).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary"))).withColumn("payload_bytes", F.octet_length("html"))
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("payload_bytes"), F.lit(GAP))
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("html")))
    name = lambda x: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(x).cast("string"), F.lit("")), F.lit(">\r\n"))
    record = F.concat(
        F.lit(MAGIC),
        F.when(is_revisit, F.concat(F.lit("WARC-Type: revisit\r\nWARC-Refers-To: "), name("refers_to"))).otherwise("WARC-Type: response\r\n"),
        F.lit("WARC-Record-ID: "), name("page_id"),
        F.lit("WARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("_block"),
        F.lit(GAP), F.col("_block"),
    )
    _with_revisits(rows).withColumn("_block", block).select(record.alias("value")).write.option("lineSep", GAP).text(path)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """What stands between magic lines: ``value``."""
    return spark.read.option("lineSep", MAGIC).text(path)


def _number(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("long")


def _parsed(values: DataFrame, *keep: str | Column) -> DataFrame:
    """The record that each ``value`` holds, and where its header says it ends (counted from its magic line)."""
    rows = values.select(*keep, "value", F.substring_index("value", GAP, 1).alias("header"))
    rows = rows.withColumn("rest", F.substring("value", F.length("header") + len(GAP) + 1, F.length("value")))
    rows = rows.withColumn("http", F.substring_index("rest", GAP, 1))
    payload = F.substring("rest", F.length("http") + len(GAP) + 1, F.length("rest") - F.length("http") - 2 * len(GAP))
    revisit = F.col("record_type") == "revisit"
    named = F.regexp_extract("header", r"\nWARC-Payload-Digest: sha1:(\w+)", 1)
    return (
        rows.withColumn("payload", payload)
        .withColumn("record_type", F.regexp_extract("header", r"^WARC-Type: (\w+)", 1))
        .select(
            *(x for x in rows.columns if x not in ("value", "header", "rest", "http")),
            _number(F.col("header"), r"\nWARC-Record-ID: <urn:page:(-?\d+)>").alias("page_id"),
            "record_type",
            _number(F.col("header"), r"\nWARC-Refers-To: <urn:page:(-?\d+)>").alias("refers_to"),
            F.when(revisit, _number(F.col("http"), r"\nContent-Length: (\d+)")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
            F.when(revisit, named).otherwise(F.sha1(F.col("payload").cast("binary"))).alias("payload_digest"),
            (len(MAGIC) + F.octet_length("header") + 2 * len(GAP) + _number(F.col("header"), r"\nContent-Length: (\d+)")).alias("stated_size"),
        )
    )


def reachable(links: DataFrame) -> DataFrame:
    """Rows ``file, at`` that lead from ``at`` = 0 of each file along ``next``, by pointer jumping."""
    jumps = links.select("file", "at", "next")
    found = staged(links.where("at = 0").select("file", "at"), "warc")
    count = found.count()
    while True:
        ahead = found.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        found = staged(found.unionByName(ahead.join(links.select("file", "at"), ["file", "at"], "left_semi")).distinct(), "warc")
        more = found.count()
        if more == count:
            return found
        count = more
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = staged(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("after").alias("next")), "warc")


RECORD = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are taken from the payload as read; a revisit has those
    that its header names.  A folder without records gives an empty result.
    """
    pieces = _parsed(
        _lines(spark, path).where(F.col("value").isNotNull()),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"),
        F.xxhash64("value").alias("mark"),
    )
    pieces = staged(pieces, "warc")
    blocks = pieces.groupBy("file", "block").agg(F.sum("size").alias("all"))
    before = blocks.select("file", "block", (F.sum("all").over(Window.partitionBy("file").orderBy("block")) - F.col("all")).alias("before"))
    inside = F.sum("size").over(Window.partitionBy("file", "block").orderBy("row")) - F.col("size")
    # Each piece follows a magic line, except the empty one that opens a file.
    placed = pieces.withColumn("inside", inside).join(before, ["file", "block"]).withColumn("at", F.col("before") + F.col("inside") - len(MAGIC))
    placed = staged(placed.where("at >= 0").withColumn("next", F.col("at") + F.col("stated_size")).drop("before", "inside", "block", "row"), "warc")

    true = reachable(placed.select("file", "at", "next"))
    records = staged(placed.join(true, ["file", "at"]), "warc")
    whole = records.where("stated_size = size").select(*RECORD)
    broken = records.where("stated_size > size").select("file", F.col("at").alias("record"))
    if broken.isEmpty():
        return whole

    # Payloads with a magic line inside: put their pieces together again.
    starts = placed.join(true.withColumn("record", F.col("at")), ["file", "at"], "left")
    record = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    parts = staged(starts.select("file", "at", "mark", record.alias("record")).join(broken, ["file", "record"], "left_semi"), "warc")
    marks = staged(parts.select("mark").distinct(), "warc")
    texts = _lines(spark, path).select("value", F.xxhash64("value").alias("mark")).join(broadcast_if_few(marks), "mark", "left_semi")
    joined = parts.join(texts.dropDuplicates(["mark"]), "mark").groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    return whole.unionByName(_parsed(joined.select(F.concat_ws(MAGIC, "parts.value").alias("value"))).select(*RECORD))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new archive folder in the shared workspace and read it back."""
    path = job_root(pages.sparkSession, "llm/archives")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path)
