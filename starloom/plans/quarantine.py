"""Reading landed review files by the look of their records, so that a stray quote costs one record.

Every review starts with two ids of 32 hexadecimal characters.  A record runs
from such a line to the next one, whatever quotes lie in between.  Good records
are stored as typed reviews, bad ones are set apart with their reason.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.landed_csv import DEFAULT_CHUNK_LINES
from starloom.sources.schemas import ORDER_REVIEWS
from starloom.sources.store import TableStore

log = logging.getLogger("starloom")

RECORD_START = "^[0-9a-f]{32},[0-9a-f]{32},"
# A field opening with a quote ends at the next undoubled one; quotes elsewhere are text.
_FIELD = '(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
RECORD = f"^(?:{_FIELD},)*+{_FIELD}\\z"
TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def split_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records of each file: ``file_name, line_no`` of the first line, ``lines`` and ``record`` text.

    Lines find their record within chunks of a file; one row per chunk carries
    it on to the next, so a long file is shared by many tasks.
    """
    df = lines.select("file_name", "line_no", F.regexp_replace("line", "\r\\z", "").alias("line")).distinct()
    first = df.groupBy("file_name").agg(F.min("line_no").alias("header"))
    df = df.join(first, "file_name").where("line_no > header").withColumn("chunk", F.floor((F.col("line_no") - F.col("header")) / chunk_lines))
    starts = F.when((F.col("line_no") == F.col("header") + 1) | F.col("line").rlike(RECORD_START), F.col("line_no"))
    df = df.withColumn("start", starts)
    before = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = df.groupBy("file_name", "chunk").agg(F.max("start").alias("last")).select("file_name", "chunk", F.max("last").over(before).alias("carried"))
    within = Window.partitionBy("file_name", "chunk").orderBy("line_no")
    df = df.withColumn("start", F.max("start").over(within)).join(carried, ["file_name", "chunk"])
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))), lambda x: x["line"]), "\n")
    return df.groupBy("file_name", F.coalesce("start", "carried").alias("line_no")).agg(F.count(F.lit(1)).alias("lines"), text.alias("record"))


def typed_reviews(records: DataFrame) -> DataFrame:
    """Records with the seven typed columns of a review, and the ``reason`` why one is bad."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), "record"), F.lit(f",({_FIELD})"), 1)
    df = records.withColumn("fields", F.when(F.col("record").rlike(RECORD), fields))
    columns, bad_score, bad_time = [], F.lit(False), F.lit(False)
    for i, field in enumerate(ORDER_REVIEWS.fields):
        raw = F.get("fields", F.lit(i))
        text = F.when(raw.startswith('"'), F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).when(raw != "", raw)
        kind = field.dataType.simpleString()
        value = text
        if kind == "bigint":
            bad_score |= (text != "") & ~text.rlike(r"^[0-9]+\z")
            value = text.try_cast(kind)
        elif kind == "timestamp_ntz":
            value = F.when(text.rlike(TIME), text.try_cast(kind))
            bad_time |= F.coalesce(text != "", F.lit(False)) & value.isNull()
        columns.append(value.alias(field.name))
    reason = F.when(F.col("fields").isNull(), "quote").when(F.size("fields") != len(columns), "fields").when(bad_score, "score").when(bad_time, "time")
    return df.select("file_name", "line_no", "lines", "record", reason.alias("reason"), *columns)


def review_record_quarantine(lines: DataFrame, store: TableStore, namespace: str = "raw", samples: int = 3) -> DataFrame:
    """Store the good reviews of all files and quarantine the others; returns the quarantined records."""
    parsed = typed_reviews(split_records(lines))
    store.replace(parsed, namespace, "review_records")
    parsed = store.read(namespace, "review_records")
    store.replace(parsed.where("reason IS NULL").drop("reason", "record", "lines"), namespace, "reviews_by_record")
    store.replace(parsed.where("reason IS NOT NULL").select("file_name", "line_no", "lines", "reason", "record"), namespace, "reviews_quarantined")
    bad = store.read(namespace, "reviews_quarantined")
    rank = F.row_number().over(Window.partitionBy("file_name").orderBy("line_no"))
    for r in bad.select("file_name", "line_no", "reason", rank.alias("n")).where(F.col("n") <= samples).collect():
        log.warning("%s, line %d: bad record (%s)", r["file_name"], r["line_no"], r["reason"])
    return bad
