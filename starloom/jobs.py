"""Runnable jobs: each takes a session and the folder of raw tables.

Every job reads the raw extracts under ``raw_dir`` (``<raw_dir>/<table>.parquet``),
so its work grows with them.  Jobs whose result is a stored table write it as
a new version under the session's shared workspace (``spark.checkpoint.dir``)
and return the written table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import approx, checks, ingestion, marts, models, operations, order_history, quarantine, reports, run_history
from starloom.plans.fact_refresh import ItemFact
from starloom.plans.star import Star
from starloom.sources.raw import RawTables
from starloom.sources.store import TableStore, publish_view
from starloom.workspace import job_root, workspace_root


def _star(spark: SparkSession, raw_dir: str) -> Star:
    return Star(RawTables(spark, raw_dir))


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables(spark, raw_dir)


def store(spark: SparkSession) -> TableStore:
    """The table store under the session's shared workspace."""
    return TableStore(spark, f"{workspace_root(spark)}/starloom/warehouse")


def _view(name: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return publish_view(getattr(_star(spark, raw_dir), name), name)

    job.__name__ = name
    job.__doc__ = f"Publish ``{name}`` over the raw tables as a view (no data stored)."
    return job


def _table(name: str, namespace: str = "marts"):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        s = store(spark)
        s.replace(getattr(_star(spark, raw_dir), name), namespace, name)
        return s.read(namespace, name)

    job.__name__ = name
    job.__doc__ = f"Rebuild ``{namespace}.{name}`` from the raw tables and return the written table."
    return job


stg_orders = _view("stg_orders")
stg_order_items = _view("stg_order_items")
stg_order_payments = _view("stg_order_payments")
stg_order_reviews = _view("stg_order_reviews")
stg_customers = _view("stg_customers")
stg_sellers = _view("stg_sellers")
stg_products = _view("stg_products")
stg_category_translation = _view("stg_category_translation")
stg_geolocation = _view("stg_geolocation")

fct_order_items = _table("fct_order_items")
fct_payments = _table("fct_payments")
dim_customers = _table("dim_customers")
dim_sellers = _table("dim_sellers")
dim_products = _table("dim_products")
dim_date = _table("dim_date")
dim_geolocation = _table("dim_geolocation")


def date_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every calendar day from the first to the last purchase date."""
    from starloom.operators.calendar import date_spine as spine

    return spine(_star(spark, raw_dir).stg_orders, "order_purchase_timestamp")


def geo_centroid(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.geo_centroid(_star(spark, raw_dir).stg_geolocation)


def most_frequent_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.most_frequent_city(_star(spark, raw_dir).stg_geolocation)


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_not_null(_star(spark, raw_dir).fct_order_items)


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_unique(_star(spark, raw_dir).stg_orders)


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return checks.check_relationships(s.fct_order_items, s.dim_products, s.dim_sellers, s.dim_customers)


def check_accepted_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return checks.check_accepted_range(s.fct_order_items, s.fct_payments)


def check_unique_combination(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_unique_combination(_star(spark, raw_dir).fct_payments)


def check_delivery_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_delivery_days(_star(spark, raw_dir).stg_orders)


def quality_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The nineteen assertions over the star built from the raw tables."""
    s = _star(spark, raw_dir)
    tables = {name: getattr(s, name) for name in ("stg_orders", "fct_order_items", "fct_payments", "dim_customers", "dim_products", "dim_sellers")}
    return checks.quality_suite(tables)


# -- reports -------------------------------------------------------------------


def monthly_revenue_late_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.monthly_revenue_late_rate(r.shop_orders, r.order_items)


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.seller_performance(r.order_items, r.shop_orders, r.order_reviews)


def category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.category_revenue(r.order_items, r.shop_orders, r.products, r.product_category_translation)


def state_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.state_revenue(r.shop_orders, r.order_items, r.customers)


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.payment_type_mix(r.order_payments, r.shop_orders)


def installment_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.installment_profile(_raw(spark, raw_dir).order_payments)


def review_score_by_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.review_score_by_delay(r.order_reviews, r.shop_orders)


def negative_review_rate_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.negative_review_rate_by_category(r.order_reviews, r.order_items, r.products, r.product_category_translation)


def repeat_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.repeat_customers(r.shop_orders, r.customers)


def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.customer_rfm(r.shop_orders, r.customers, r.order_payments)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.cohort_retention(r.shop_orders, r.customers)


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_status_funnel(_raw(spark, raw_dir).shop_orders)


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.top_products_per_category(r.order_items, r.products, r.product_category_translation)


def top_sellers_per_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.top_sellers_per_state(r.order_items, r.sellers)


def freight_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.freight_by_route(r.order_items, r.shop_orders, r.sellers, r.customers)


def seller_customer_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.seller_customer_distance(r.order_items, r.shop_orders, r.sellers, r.customers, r.geolocation)


def delivery_time_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.delivery_time_percentiles(r.shop_orders, r.customers)


def purchase_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.purchase_heatmap(_raw(spark, raw_dir).shop_orders)


def order_lifecycle_lags(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_lifecycle_lags(_raw(spark, raw_dir).shop_orders)


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.basket_size_distribution(r.order_items, r.shop_orders)


def product_pair_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.product_pair_cooccurrence(_raw(spark, raw_dir).order_items)


def seller_rolling_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.seller_rolling_revenue(r.order_items, r.shop_orders)


def cumulative_revenue_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.cumulative_revenue_by_day(r.order_items, r.shop_orders)


def seller_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller and month: late share, mean days late and negative-review share."""
    r = _raw(spark, raw_dir)
    return reports.seller_delivery_scorecard(r.order_items, r.shop_orders, r.order_reviews)


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month: answered reviews and hours from review creation to answer."""
    return reports.review_response_time(_raw(spark, raw_dir).order_reviews)


def late_delivery_by_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late share and mean days late per band of seller-to-customer distance."""
    r = _raw(spark, raw_dir)
    return reports.late_delivery_by_distance(r.order_items, r.shop_orders, r.sellers, r.customers, r.geolocation)


def orphan_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    names = {t for rel in reports.RAW_RELATIONSHIPS for t in (rel[0], rel[2])}
    return reports.orphan_report({n: r.table(n) for n in names})


def duplicate_review_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.duplicate_review_report(_raw(spark, raw_dir).order_reviews)


def order_value_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return reports.order_value_reconciliation(r.order_items, r.order_payments)


def geolocation_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.geolocation_outliers(_raw(spark, raw_dir).geolocation)


def order_backlog_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return operations.order_backlog_by_day(_raw(spark, raw_dir).shop_orders)


def late_delivery_cause(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return operations.late_delivery_cause(r.shop_orders, r.order_items)


def payment_reconciliation_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return operations.payment_reconciliation_by_type(r.order_payments, r.order_items, r.shop_orders)


def city_spelling_map(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return operations.city_spelling_map(r.customers, r.sellers, r.geolocation)


# -- order status history ------------------------------------------------------


log = logging.getLogger("starloom")

SNAPSHOTS = "snapshots"


def _write_history(spark: SparkSession, history: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    s = store(spark)
    s.replace(rejected, SNAPSHOTS, f"{name}_rejected_keys")
    n = s.read(SNAPSHOTS, f"{name}_rejected_keys").count()
    if n:
        log.warning("%s: %d order ids rejected (two different rows in one extract)", name, n)
    s.replace(history.select(*order_history.HISTORY_COLUMNS), SNAPSHOTS, name)
    return s.read(SNAPSHOTS, name)


def scd2_initial(spark: SparkSession, raw_dir: str) -> DataFrame:
    """History of the earliest weekly extract: one open version per order."""
    feed = _raw(spark, raw_dir).order_status_feed
    first = order_history.run_times(feed)[0]
    hist, rejected = order_history.initial_history(feed, first)
    return _write_history(spark, hist, rejected, "scd2_initial")


def scd2_apply(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The second weekly extract applied to the history of the first."""
    feed = _raw(spark, raw_dir).order_status_feed
    runs = order_history.run_times(feed)
    base = scd2_initial(spark, raw_dir)
    hist, rejected = order_history.apply_extract(base, feed, runs[1])
    return _write_history(spark, hist, rejected, "scd2_apply")


def order_status_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type-2 history of order status and delivery time over every weekly extract."""
    feed = _raw(spark, raw_dir).order_status_feed
    hist, rejected = order_history.full_history(feed)
    return _write_history(spark, hist, rejected, "order_status_history")


def snapshot_weekly_runs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every weekly extract applied to a stored history, one after the other, and what each run changed."""
    feed = _raw(spark, raw_dir).order_status_feed
    history = run_history.RunHistory(TableStore(spark, job_root(spark, "snapshot_weekly_runs")))
    return run_history.snapshot_weekly_runs(history, feed, order_history.run_times(feed))


def item_fact_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored item fact after every weekly extract has been applied to it."""
    r = _raw(spark, raw_dir)
    fact = ItemFact(TableStore(spark, job_root(spark, "item_fact_refresh")))
    fact.build(r.order_items, r.shop_orders)
    feed = r.order_status_feed
    for at in order_history.run_times(feed):
        fact.apply(feed.where(F.col("extract_at") == F.lit(at)))
    return fact.read()


def status_transition_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status pairs of consecutive versions of each order, counted."""
    return order_history.status_transition_counts(order_status_snapshot(spark, raw_dir))


# -- ingestion -------------------------------------------------------------------


def review_file_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the landed review files (``landing_lines``) and report per file."""
    return ingestion.load_review_files(spark, _raw(spark, raw_dir).landing_lines, store(spark)).report


def review_record_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Bad records of the landed review files, found record by record; the good ones are stored."""
    return quarantine.review_record_quarantine(_raw(spark, raw_dir).landing_lines, store(spark))


def source_freshness(spark: SparkSession, raw_dir: str, now: str = "2023-12-22 06:00:00") -> DataFrame:
    """Age of each raw table's newest load stamp against the 24 h / 72 h limits."""
    from starloom.operators.quality import freshness

    r = _raw(spark, raw_dir)
    return freshness({name: r.table(name) for name in ingestion.schemas.RAW_SCHEMAS}, now)


def build_star(spark: SparkSession, raw_dir: str, at: str = "2023-12-21 04:00:00") -> DataFrame:
    """Build the star from the raw tables and return rows written per relation.

    The quality suite's result is stored as ``audit.quality_suite``.
    """
    from starloom.plans.pipeline import build_star as build

    return build(spark, _raw(spark, raw_dir), store(spark), at).counts


# -- approximate reports ---------------------------------------------------------------


def approx_distinct_buyers_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_state(_raw(spark, raw_dir).customers)


def approx_top_city_per_prefix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_top_city_per_prefix(_raw(spark, raw_dir).geolocation)


def approx_delivery_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return approx.approx_delivery_quantiles(r.shop_orders, r.customers)


def approx_heavy_hitter_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_products(_raw(spark, raw_dir).order_items)


# -- graph, clustering and models -------------------------------------------------------


def product_cooccurrence_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products grouped into components linked by shared orders."""
    from starloom.operators.graph import components

    items = _raw(spark, raw_dir).order_items.select("order_id", "product_id")
    return components(items, "product_id", "order_id")


def geo_kmeans_regions(spark: SparkSession, raw_dir: str, k: int = 20) -> DataFrame:
    """Prefix centroids inside the country box clustered into ``k`` delivery regions."""
    from starloom.operators.geo import in_box
    from starloom.operators.kmeans import kmeans

    cents = reports.prefix_centroids(_raw(spark, raw_dir).geolocation)
    pts = cents.where(in_box("latitude", "longitude", *reports.COUNTRY_BOX) & F.col("zip_code_prefix").isNotNull())
    start = [(r["latitude"], r["longitude"]) for r in pts.orderBy("zip_code_prefix").limit(k).collect()]
    assigned, centres = kmeans(pts, "zip_code_prefix", "latitude", "longitude", start)
    table = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(centres)], "region bigint, centre_lat double, centre_lng double")
    return assigned.join(F.broadcast(table), assigned["cluster"] == table["region"]).select("zip_code_prefix", "region", "centre_lat", "centre_lng")


def late_delivery_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return models.late_delivery_model(r.shop_orders, r.order_items, r.customers, r.sellers, r.products)


def delivery_days_regression(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return models.delivery_days_regression(r.shop_orders, r.order_items, r.customers, r.sellers, r.products)


def negative_review_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return models.negative_review_model(r.order_reviews, r.shop_orders, r.order_items)


def review_text_sentiment(spark: SparkSession, raw_dir: str) -> DataFrame:
    return models.review_text_sentiment(_raw(spark, raw_dir).order_reviews)


def repurchase_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return models.repurchase_model(r.shop_orders, r.customers, r.order_payments)


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    r = _raw(spark, raw_dir)
    return models.category_demand_forecast(r.order_items, r.shop_orders, r.products, r.product_category_translation)


FRESHNESS_NOW = "2023-12-22 06:00:00"


def _freshness_sql() -> str:
    from starloom.operators.quality import freshness_sql

    return freshness_sql(list(ingestion.schemas.RAW_SCHEMAS), FRESHNESS_NOW)


# DuckDB SQL stating source_freshness over the raw tables, used by the tests.
SOURCE_FRESHNESS_SQL = _freshness_sql()


# -- tables by name ------------------------------------------------------------------


def table_scan(spark: SparkSession, raw_dir: str, name: str = "shop_orders") -> DataFrame:
    """Read a raw table by its logical name."""
    return _raw(spark, raw_dir).table(name)


def load_stamp(spark: SparkSession, raw_dir: str, name: str = "order_items", at: str = "2023-12-21 03:00:00") -> DataFrame:
    """A raw table with one ``_loaded_at`` value set on every row."""
    from starloom.sources.csv_files import stamp

    return stamp(_raw(spark, raw_dir).table(name).drop("_loaded_at"), at)


def raw_full_refresh(spark: SparkSession, raw_dir: str, name: str = "customers") -> DataFrame:
    """Replace ``raw.<name>`` whole, twice; the second load leaves the same table."""
    s = store(spark)
    df = _raw(spark, raw_dir).table(name)
    s.replace(df, "raw", name)
    s.replace(df, "raw", name)
    return spark.table(f"raw.{name}")


def materialize_view(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish staged orders as a view and read it back by name."""
    publish_view(_star(spark, raw_dir).stg_orders, "stg_orders")
    return spark.table("stg_orders")


def materialize_table(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild ``marts.fct_payments`` and read it back through the catalog."""
    store(spark).replace(_star(spark, raw_dir).fct_payments, "marts", "fct_payments")
    return spark.table("marts.fct_payments")
