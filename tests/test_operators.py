"""Ranking, components, clustering and sketches against brute-force versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import starloom.jobs as jobs
from starloom.operators.graph import components
from starloom.operators.ranking import histogram_percentiles, top_n
from starloom.plans import clean, reports
from starloom.plans.models import held_out
from starloom.sources.raw import RawTables


def test_top_n_with_a_hot_group(spark):
    # one group holds most rows, with ties on the value
    rows = [("hot", f"k{i:04d}", float(i % 50)) for i in range(3000)] + [("cold", f"c{i}", float(i)) for i in range(4)]
    df = spark.createDataFrame(rows, "g string, k string, v double")
    got = top_n(df.repartition(7), ["g"], [F.col("v").desc(), F.col("k").asc()], 5).orderBy("g", "rank").collect()
    want = []
    for g in ("cold", "hot"):
        sub = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        want += [(g, i + 1, r[1]) for i, r in enumerate(sub)]
    assert [(r.g, r.rank, r.k) for r in got] == want


def test_histogram_percentiles_match_sorting(spark):
    vals = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, -2, 0]
    df = spark.createDataFrame([("a", v) for v in vals] + [("b", 7)], "g string, v long")
    got = {r.g: r for r in histogram_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    s = sorted(vals)
    assert got["a"].p50 == s[math.ceil(0.5 * len(s)) - 1] and got["a"].p90 == s[math.ceil(0.9 * len(s)) - 1]
    assert (got["b"].n, got["b"].p50) == (1, 7)


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_group = {}
    for node, group in pairs:
        find(node)
        by_group.setdefault(group, []).append(node)
    for nodes in by_group.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in parent:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(ns), len(ns)) for ns in comp.values() for n in ns}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    items = RawTables(spark, f"{data_dir}/{scale}").order_items.select("order_id", "product_id")
    got = {r.product_id: (r.component, r.component_size) for r in components(items, "product_id", "order_id").collect()}
    pairs = [(r.product_id, r.order_id) for r in items.where("product_id IS NOT NULL").collect()]
    assert got == _union_find(pairs)


def test_components_chain(spark):
    df = spark.createDataFrame([("p3", "o1"), ("p2", "o1"), ("p2", "o2"), ("p1", "o2"), ("p9", "o3"), (None, "o3")], "product_id string, order_id string")
    got = {r.product_id: (r.component, r.component_size) for r in components(df, "product_id", "order_id").collect()}
    assert got == {"p1": ("p1", 3), "p2": ("p1", 3), "p3": ("p1", 3), "p9": ("p9", 1)}


def _lloyd(points, centres, rounds=100):
    assign = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        new = d.argmin(axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(len(centres)):
            if (assign == k).any():
                centres[k] = points[assign == k].mean(axis=0)
    return assign, centres


def test_kmeans_matches_numpy(spark, data_dir):
    got = jobs.geo_kmeans_regions(spark, f"{data_dir}/sf0.01").toPandas().sort_values("zip_code_prefix")
    cents = reports.prefix_centroids(RawTables(spark, f"{data_dir}/sf0.01").geolocation).toPandas()
    cents = cents[cents.latitude.between(-34, 6) & cents.longitude.between(-74, -34)].sort_values("zip_code_prefix")
    pts = cents[["latitude", "longitude"]].to_numpy()
    assign, centres = _lloyd(pts, pts[:20].copy())
    assert (got["region"].to_numpy() == assign).all()
    np.testing.assert_allclose(got["centre_lat"].to_numpy(), centres[assign, 0], rtol=1e-9)


def test_approx_within_bounds(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.01"
    raw = RawTables(spark, raw_dir)
    exact = {r.customer_state: r.n for r in raw.customers.where("customer_unique_id IS NOT NULL").groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    for r in jobs.approx_distinct_buyers_by_state(spark, raw_dir).collect():
        n = exact.get(r.customer_state, 0)
        assert abs(r.buyers_approx - n) <= (0.05 * n if n >= 1000 else 50)
    items = raw.order_items.where("product_id IS NOT NULL")
    total = items.count()
    counts = {r.product_id: r.n for r in items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.product_id: r.items_approx for r in jobs.approx_heavy_hitter_products(spark, raw_dir).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[p] >= 0.009 * total and abs(got[p] - counts[p]) <= 0.001 * total for p in got)
    q = jobs.approx_delivery_quantiles(spark, raw_dir).collect()
    exact_q = {r.customer_state: r for r in jobs.delivery_time_percentiles(spark, raw_dir).collect()}
    for r in q:
        assert r.orders == exact_q[r.customer_state].orders


def auc(df, score, label):
    """Area under the ROC curve from average ranks (Mann-Whitney), ties counted half."""
    pdf = df.select(F.col(score).alias("s"), F.col(label).cast("int").alias("y")).toPandas()
    ranks = pdf["s"].rank(method="average")
    pos = int(pdf["y"].sum())
    neg = len(pdf) - pos
    return float((ranks[pdf["y"] == 1].sum() - pos * (pos + 1) / 2) / (pos * neg))


def test_models_meet_quality(spark, data_dir):
    raw_dir = f"{data_dir}/sf0.01"
    raw = RawTables(spark, raw_dir)
    o = clean.clean_orders(raw.shop_orders)

    late = jobs.late_delivery_model(spark, raw_dir).join(
        o.select("order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("y")), "order_id"
    )
    assert auc(late, "p_late", "y") >= 0.55
    rv = clean.clean_reviews(raw.order_reviews).select("review_id", "order_id", (F.col("review_score") <= 2).alias("y")).distinct()
    assert auc(jobs.negative_review_model(spark, raw_dir).join(rv, ["review_id", "order_id"]), "p_negative", "y") >= 0.60
    assert auc(jobs.review_text_sentiment(spark, raw_dir).join(rv, ["review_id", "order_id"]), "p_negative", "y") >= 0.85
    pred = jobs.late_delivery_model(spark, raw_dir)
    assert pred.where(~held_out("order_id")).count() == 0


def test_components_long_chain(spark):
    # products p00..p59 linked in a chain through orders o0..o58, plus a separate pair
    rows = []
    for i in range(59):
        rows += [(f"p{i:02d}", f"o{i}"), (f"p{i + 1:02d}", f"o{i}")]
    rows += [("q1", "x"), ("q2", "x")]
    df = spark.createDataFrame(rows[::-1], "product_id string, order_id string")
    got = {r.product_id: (r.component, r.component_size) for r in components(df, "product_id", "order_id").collect()}
    assert got == _union_find([(p, o) for p, o in rows])
