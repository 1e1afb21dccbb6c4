"""Hand-built inputs for the rules at the edges: NULLs, ties, boundaries and repeats."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions.aggregates import most_frequent
from starloom.operators import quality as q
from starloom.operators.calendar import calendar_attributes, date_spine
from starloom.operators.geo import centroid
from starloom.plans import marts, staging
from starloom.sources import schemas

T = datetime


def _orders(spark, rows):
    return spark.createDataFrame(rows, schemas.ORDERS)


def test_delivery_days_counts_calendar_days(spark):
    rows = [
        ("a", "c", "delivered", T(2023, 1, 1, 23, 59), None, None, T(2023, 1, 2, 0, 1), T(2023, 1, 2)),
        ("b", "c", "shipped", T(2023, 1, 1, 10), None, None, None, T(2023, 1, 5)),
        ("c", "c", "delivered", T(2023, 1, 1, 10), None, None, T(2023, 1, 5, 10), T(2023, 1, 5)),
        ("d", "c", "delivered", T(2023, 1, 1, 10), None, None, T(2023, 1, 5), T(2023, 1, 5)),
        ("e", "c", "delivered", T(2023, 1, 3, 10), None, None, T(2023, 1, 1), None),
    ]
    got = {r.order_id: (r.delivery_days, r.is_late_delivery) for r in staging.stg_orders(_orders(spark, rows)).collect()}
    assert got["a"] == (1, True)  # 23:59 -> 00:01 next day is one day, and after a midnight estimate
    assert got["b"] == (None, False)  # not delivered: NULL days, not late
    assert got["c"] == (4, True)  # delivered at 10:00 on the promised day is late
    assert got["d"] == (4, False)  # exactly at the estimate is not late
    assert got["e"] == (-2, False)  # delivered before purchase; no estimate


def test_total_item_value_is_null_when_a_part_is(spark):
    items = spark.createDataFrame([("o", 1, "p", "s", None, 10.0, None), ("o", 2, "p", "s", None, 1.5, 2.25)], schemas.ORDER_ITEMS)
    assert [r.total_item_value for r in staging.stg_order_items(items).orderBy("order_item_id").collect()] == [None, 3.75]


def test_negative_review_flag(spark):
    reviews = spark.createDataFrame([("r1", "o", 2, None, None, None, None), ("r2", "o", 3, None, None, None, None), ("r3", "o", None, None, None, None, None)], schemas.ORDER_REVIEWS)
    got = {r.review_id: r.is_negative_review for r in staging.stg_order_reviews(reviews).collect()}
    assert got == {"r1": True, "r2": False, "r3": False}


def test_facts_keep_grain_and_orphans(spark):
    orders = staging.stg_orders(_orders(spark, [("o1", "c1", "delivered", T(2023, 5, 1), None, None, None, T(2023, 5, 9))]))
    items = staging.stg_order_items(
        spark.createDataFrame(
            [("o1", 1, "p", "s", None, 1.0, 1.0), ("o1", 2, "p", "s", None, 1.0, 1.0), ("o1", 3, "p", "s", None, 1.0, 1.0), ("zz", 1, "p", "s", None, 1.0, 1.0)],
            schemas.ORDER_ITEMS,
        )
    )
    pays = staging.stg_order_payments(spark.createDataFrame([("o1", 1, "boleto", 1, 2.0), ("o1", 2, "voucher", 1, 1.0)], schemas.ORDER_PAYMENTS))
    fi = marts.fct_order_items(items, orders)
    fp = marts.fct_payments(pays, orders)
    assert fi.count() == 4 and fp.count() == 2
    orphan = fi.where(F.col("order_id") == "zz").first()
    assert orphan.customer_id is None and orphan.is_late_delivery is None and orphan.order_date is None
    assert fp.agg(F.sum("payment_value")).first()[0] == 3.0


def test_category_translated_twice_gives_two_rows(spark):
    products = spark.createDataFrame([("p1", "cat", 1, 1, 1, 1, 1, 1, 1), ("p2", None, 1, 1, 1, 1, 1, 1, 1), ("p3", "raw", 1, 1, 1, 1, 1, 1, 1)], schemas.PRODUCTS)
    tr = spark.createDataFrame([("cat", "one"), ("cat", "two")], schemas.CATEGORY_TRANSLATION)
    dim = marts.dim_products(staging.stg_products(products), staging.stg_category_translation(tr))
    got = sorted((r.product_id, r.product_category_name_english) for r in dim.collect())
    assert got == [("p1", "one"), ("p1", "two"), ("p2", None), ("p3", "raw")]
    assert q.unique(dim, "product_id").count() == 1


def test_centroid_is_over_distinct_rows(spark):
    geo = spark.createDataFrame(
        [(1, 0.0, 0.0, "x", "S"), (1, 0.0, 0.0, "x", "S"), (1, 0.0, 0.0, "x", "S"), (1, 4.0, 0.0, "x", "S")], schemas.GEOLOCATION
    )
    c = marts.geo_centroid(staging.stg_geolocation(geo)).first()
    assert c.latitude == 2.0


def test_most_frequent_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "b"), (1, "a"), (1, None), (1, None), (2, "b"), (2, None), (2, None)], "k int, v string")
    got = {r.k: r.top for r in most_frequent(df, "k", "v", "top").collect()}
    assert got == {1: "a", 2: None}


def test_date_spine_and_calendar(spark):
    df = spark.createDataFrame([(T(2020, 2, 28, 10),), (T(2020, 3, 1, 1),), (None,)], "ts timestamp_ntz")
    assert [r.date_day for r in date_spine(df, "ts").orderBy("date_day").collect()] == [date(2020, 2, 28), date(2020, 2, 29), date(2020, 3, 1)]
    empty = spark.createDataFrame([(None,)], "ts timestamp_ntz")
    assert date_spine(empty, "ts").count() == 0
    cal = calendar_attributes(spark.createDataFrame([(date(2024, 9, 1),)], "date_day date")).first()
    assert (cal.day_of_week, cal.day_name, cal.month_name, cal.quarter, cal.is_weekend) == (1, "Sunday", "September", 3, True)


def test_unique_ignores_null_but_combination_groups_it(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 2)], "k string, s int")
    assert q.unique(df, "k").count() == 0
    assert q.unique_combination(df, ["k", "s"]).count() == 1


def test_accepted_range_nan_fails_null_passes(spark):
    df = spark.createDataFrame([(0.0,), (-0.01,), (None,), (float("nan"),)], "v double")
    bad = [r.v for r in q.accepted_range(df, "v", 0).collect()]
    assert len(bad) == 2 and -0.01 in bad


def test_relationships_skip_null_children(spark):
    child = spark.createDataFrame([("a",), (None,), ("z",), ("z",)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert q.relationships(child, "k", parent, "k").count() == 2


@pytest.mark.parametrize(
    "hours, status",
    [(24, "pass"), (25, "warn"), (72, "warn"), (73, "error")],
)
def test_freshness_limits(spark, hours, status):
    now = T(2023, 12, 22, 6)
    stamp = spark.createDataFrame([(T(2023, 12, 22, 6) - __import__("datetime").timedelta(hours=hours),)], "_loaded_at timestamp_ntz")
    got = q.freshness({"t": stamp}, now).first()
    assert got.status == status and got.age_hours == hours


def test_freshness_empty_table_is_error(spark):
    empty = spark.createDataFrame([], "_loaded_at timestamp_ntz")
    unstamped = spark.createDataFrame([(None,)], "_loaded_at timestamp_ntz")
    got = {r.table_name: r.status for r in q.freshness({"e": empty, "u": unstamped}, "2023-12-22 06:00:00").collect()}
    assert got == {"e": "error", "u": "error"}


def test_centroid_null_prefix_is_its_own_group(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0), (None, 3.0, 2.0), (5, 1.0, 1.0)], "z long, la double, ln double")
    got = {r.z: r.latitude for r in centroid(df, "z", "la", "ln").collect()}
    assert got == {None: 2.0, 5: 1.0}


def test_command_line_lists_jobs():
    from starloom.__main__ import available

    jobs_ = available()
    assert "fct_order_items" in jobs_ and "quality_suite" in jobs_ and "store" not in jobs_
