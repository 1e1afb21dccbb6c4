"""Streaming jobs: restarts, out-of-order extracts, and agreement with the batch results."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from starloom.sources.raw import RawTables
from starloom.sources.store import TableStore
from starloom.streaming import feed, revenue
from starloom.streaming.arrivals import ingest_arrivals

HEADER = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"


def _land(folder, name, n, mtime):
    # made-up review rows for the test
    text = HEADER + "\n" + "\n".join(f"{name}{i},o{i},5,,ok,2023-01-01 00:00:00,2023-01-02 00:00:00" for i in range(n)) + "\n"
    path = os.path.join(folder, name + ".csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def test_arrivals_restart_loads_nothing_twice(spark, tmp_path):
    landing, ckpt = tmp_path / "landing", str(tmp_path / "ckpt")
    landing.mkdir()
    store = TableStore(spark, str(tmp_path / "wh"))
    _land(str(landing), "a", 3, 1_700_000_000)
    _land(str(landing), "b", 4, 1_700_000_100)
    table = ingest_arrivals(spark, str(landing), store, ckpt)
    assert table.count() == 4 and table.where(F.col("review_id").startswith("b")).count() == 4
    versions = store.versions("raw", "order_reviews")
    assert ingest_arrivals(spark, str(landing), store, ckpt).count() == 4
    assert store.versions("raw", "order_reviews") == versions  # a restart with no new file changes nothing
    _land(str(landing), "c", 2, 1_700_000_200)
    assert ingest_arrivals(spark, str(landing), store, ckpt).count() == 2


def _feed_files(spark, feed_df, folder):
    times = sorted(r[0] for r in feed_df.select("extract_at").distinct().collect())
    order = times[::-1]  # newest first: every extract after the first arrives late
    scratch = os.path.join(os.path.dirname(folder), "feed_parts")
    for i, t in enumerate(order):
        out = os.path.join(scratch, f"part_{i:03d}")
        feed_df.where(F.col("extract_at") == F.lit(t)).coalesce(1).write.parquet(out)
        part = [n for n in os.listdir(out) if n.startswith("part-")][0]
        target = os.path.join(folder, f"extract_{i:03d}.parquet")
        os.rename(os.path.join(out, part), target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def feed_setup(spark, data_dir, tmp_path_factory):
    raw = f"{data_dir}/sf0.01"
    feed_df = RawTables(spark, raw).order_status_feed
    folder = tmp_path_factory.mktemp("feed")
    _feed_files(spark, feed_df, str(folder))
    return feed_df, str(folder), tmp_path_factory


def _run(spark, setup, job):
    feed_df, folder, tmp = setup
    root = tmp.mktemp(job)
    store = TableStore(spark, str(root / "wh"))
    out = feed.run_feed_job(spark, folder, store, str(root / "ckpt"), job, max_files_per_trigger=4)
    again = feed.run_feed_job(spark, folder, store, str(root / "ckpt"), job, max_files_per_trigger=4)
    return out, again


def test_stream_upsert_keeps_latest_row(spark, feed_setup):
    out, _ = _run(spark, feed_setup, "latest_order_state")
    pdf = feed_setup[0].where("order_id IS NOT NULL").distinct().toPandas()
    pdf = pdf.sort_values(["order_id", "extract_at", "order_status", "order_delivered_customer_date"], ascending=[True, False, True, True], na_position="last")
    want = pdf.groupby("order_id").head(1).set_index("order_id")
    got = out.toPandas().set_index("order_id")
    assert len(got) == len(want)
    assert (got["extract_at"] == want.loc[got.index, "extract_at"]).all()
    same = (got["order_status"] == want.loc[got.index, "order_status"]) | (got["order_status"].isna() & want.loc[got.index, "order_status"].isna())
    assert same.all()


def test_stream_alerts_first_late_extract(spark, feed_setup):
    out, again = _run(spark, feed_setup, "late_delivery_alerts")
    pdf = feed_setup[0].where("order_id IS NOT NULL").distinct().toPandas()
    delivered = pdf["order_delivered_customer_date"].notna()
    status = pdf["order_status"].fillna("").str.strip().str.lower()
    late = (delivered & (pdf["order_delivered_customer_date"] > pdf["order_estimated_delivery_date"])) | (
        ~delivered & (pdf["extract_at"] > pdf["order_estimated_delivery_date"]) & ~status.isin(["canceled", "unavailable"])
    )
    want = pdf[late].groupby("order_id")["extract_at"].min()
    got = out.toPandas().set_index("order_id")["first_late_at"]
    assert len(got) == len(want) and (got.sort_index() == want.sort_index()).all()
    assert again.count() == out.count()


def test_stream_weekly_counts(spark, feed_setup):
    out, _ = _run(spark, feed_setup, "weekly_status_counts")
    pdf = feed_setup[0].where("order_id IS NOT NULL").distinct().toPandas()
    rows = []
    for t in sorted(pdf["extract_at"].unique()):
        seen = pdf[pdf["extract_at"] <= t].sort_values(["order_id", "extract_at", "order_status"], ascending=[True, False, True], na_position="last")
        latest = seen.groupby("order_id").head(1)
        for s, n in latest["order_status"].value_counts(dropna=False).items():
            rows.append((pd.Timestamp(t), None if pd.isna(s) else s, n))
    want = sorted(rows, key=lambda r: (r[0], str(r[1])))
    got = sorted(((pd.Timestamp(r.extract_at), r.order_status, r.orders) for r in out.collect()), key=lambda r: (r[0], str(r[1])))
    assert got == want


def test_streaming_revenue_dedups_across_batches(spark, data_dir, tmp_path):
    raw = RawTables(spark, f"{data_dir}/sf0.01")
    items = raw.order_items.drop("_loaded_at")
    copy = F.row_number().over(Window.partitionBy(*items.columns).orderBy(F.lit(1)))
    numbered = items.withColumn("c", copy)
    folder = tmp_path / "items"
    folder.mkdir()
    for i in range(3):
        part = numbered.where(F.pmod(F.xxhash64("order_id") + F.col("c"), F.lit(3)) == i).drop("c")
        out = str(tmp_path / f"p{i}")
        part.coalesce(1).write.parquet(out)
        name = [n for n in os.listdir(out) if n.startswith("part-")][0]
        os.rename(os.path.join(out, name), str(folder / f"items_{i}.parquet"))
        os.utime(str(folder / f"items_{i}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))
    store = TableStore(spark, str(tmp_path / "wh"))
    got = revenue.streaming_revenue(spark, str(folder), raw.shop_orders, store, str(tmp_path / "ckpt"))
    want = revenue.revenue_by_day(raw.order_items, raw.shop_orders)
    a = got.select("day", "items", F.round("revenue", 6).alias("r"), F.round("freight", 6).alias("f"))
    b = want.select("day", "items", F.round("revenue", 6).alias("r"), F.round("freight", 6).alias("f"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
