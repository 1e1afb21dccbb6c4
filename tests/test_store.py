"""The newest load of a table is the current one, whoever wrote it."""

from __future__ import annotations
from starloom.sources.store import TableStore


def stream_into(spark, store, source, checkpoint):
    query = (
        spark.readStream.schema("n long").parquet(source)
        .writeStream.foreachBatch(lambda batch, i: store.replace(batch, "raw", "numbers", version_key=f"{i:012d}"))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def test_batch_and_stream_loads_in_turn(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    count = lambda: store.read("raw", "numbers").count()
    store.replace(spark.range(5).toDF("n"), "raw", "numbers")
    spark.range(2).toDF("n").write.parquet(str(tmp_path / "a"))
    stream_into(spark, store, str(tmp_path / "a"), str(tmp_path / "c1"))
    assert count() == 2
    store.replace(spark.range(4).toDF("n"), "raw", "numbers")
    assert count() == 4
    spark.range(7).toDF("n").write.parquet(str(tmp_path / "b"))
    stream_into(spark, store, str(tmp_path / "b"), str(tmp_path / "c2"))
    assert count() == 7


def test_replayed_write_adds_no_version(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for _ in range(2):
        store.replace(spark.range(3).toDF("n"), "raw", "numbers", version_key="0")
    assert len(store.versions("raw", "numbers")) == 1
