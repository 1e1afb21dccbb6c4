"""Landed review files loaded as they arrive.

The landing folder is a stream of file names, oldest first; the contents of all
files of a micro-batch are then read together by the batch loader.  A file within
the bad-record budget replaces ``raw.order_reviews`` (stamped with one
``_loaded_at``), a file over it is skipped.  The stream's checkpoint records
which files were read, so a restart loads no file twice and a restart without
new files changes nothing.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.ingestion import RAW, REVIEW_LAYOUT
from starloom.sources.csv_files import DEFAULT_BUDGET, load_csv_files
from starloom.sources.store import TableStore
from starloom.streaming.feed import run_stream

log = logging.getLogger("starloom")

#: Files that are loaded together.
FILES_PER_BATCH = 1000


def arrivals_handler(store: TableStore, table: str = "order_reviews", max_bad_records: int = DEFAULT_BUDGET, at: datetime | str | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.select("path", "modificationTime").collect()  # names only, and no more than the stream's setting
        paths = [f["path"] for f in sorted(files, key=lambda x: (x["modificationTime"], x["path"]))]
        results = load_csv_files(store.spark, [(p, table) for p in paths], REVIEW_LAYOUT, store, RAW, max_bad_records, at, f"{batch_id:012d}")
        for path, result in zip(paths, results, strict=True):
            if result.status != "loaded":
                log.warning("skipped %s: %d bad records", path, result.rows_rejected)

    return handle


def ingest_arrivals(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, max_bad_records: int = DEFAULT_BUDGET, at: datetime | str | None = None) -> DataFrame | None:
    """Load every file that has landed since the last run; return the raw table (None if never loaded)."""
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .load(landing_dir)
        .select("path", "modificationTime")
    )
    run_stream(stream, arrivals_handler(store, max_bad_records=max_bad_records, at=at), checkpoint)
    return store.read(RAW, "order_reviews") if store.exists(RAW, "order_reviews") else None
