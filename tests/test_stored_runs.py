"""Tables that are carried on from run to run: history, item fact and daily releases."""

from __future__ import annotations

import glob
import os
import random
from datetime import datetime

import pytest
from starloom.plans.fact_refresh import ItemFact
from starloom.sources.schemas import ORDER_ITEMS, ORDER_STATUS_FEED, ORDERS
from starloom.sources.store import TableStore

DAY = datetime(2023, 1, 1)
WEEKS = [datetime(2023, 1, 2 + 7 * i) for i in range(4)]


def _order(order_id, status, note, delivered=None):
    return (order_id, note, status, DAY, None, None, delivered, DAY)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_rewrites_only_buckets_of_changed_orders(spark, tmp_path):
    orders = spark.createDataFrame([_order(f"o{i}", "shipped", "c") for i in range(60)], ORDERS)
    items = spark.createDataFrame([(f"o{i}", 1, "p", "s", DAY, 1.0, 2.0) for i in range(60)], ORDER_ITEMS)
    fact = ItemFact(TableStore(spark, str(tmp_path)), buckets=8)
    fact.build(items, orders)
    before = fact.fact.folders()
    feed = lambda t, *rows: spark.createDataFrame([(t, *x) for x in rows], ORDER_STATUS_FEED)
    # one order moves on, one is seen unchanged
    newer = feed(WEEKS[1], _order("o1", "delivered", "c", WEEKS[0]), _order("o2", "shipped", "c"))
    written, after = fact.apply(newer), fact.fact.folders()
    assert len(written) == 1 and {b for b in before if before[b] != after[b]} == set(written)
    assert fact.read().where("order_status = 'delivered'").first().delivery_days == 1 and fact.read().count() == 60
    # again, or with an older extract, nothing changes
    assert fact.apply(newer) == [] == fact.apply(feed(WEEKS[0], _order("o1", "approved", "c"), _order("o2", "shipped", "c")))
    assert fact.fact.folders() == after
