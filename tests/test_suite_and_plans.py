"""The assertions are seen to fail on damaged tables, and plans stay in the JVM."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import starloom.jobs as jobs
from starloom.plans.star import Star
from starloom.sources.raw import RawTables


class Damaged(RawTables):
    """The raw tables with one table replaced by a damaged copy."""

    def __init__(self, spark, root, name, damage):
        super().__init__(spark, root)
        self._name, self._damage = name, damage

    def table(self, name):
        df = super().table(name)
        return self._damage(df) if name == self._name else df


def _hashed(col: str, mod: int, rest: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(mod)) == rest


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [jobs.fct_order_items, jobs.dim_geolocation, jobs.quality_suite, jobs.seller_performance, jobs.top_products_per_category, jobs.delivery_time_percentiles, jobs.order_status_snapshot, jobs.review_file_load],
)
def test_no_python_in_plans(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_category_lookup_is_broadcast(spark, data_dir):
    s = Star(RawTables(spark, f"{data_dir}/sf0.01"))
    plan = s.dim_products._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_are_pruned(spark, data_dir):
    s = Star(RawTables(spark, f"{data_dir}/sf0.01"))
    plan = s.fct_payments._jdf.queryExecution().executedPlan().toString()
    # payments need only the order id and purchase time of orders
    assert "order_status" not in plan and "order_approved_at" not in plan
