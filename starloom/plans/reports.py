"""Marketplace reports over the cleaned raw tables (see ``plans.clean``).

Each report aggregates to the grain it needs as early as possible: items are
summed per order (or per seller and order) before they meet orders, so the
joins move one row per order rather than one per item, and partial
aggregation runs before every shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import calendar_days, haversine_km, month_start
from starloom.operators.calendar import date_spine
from starloom.operators.geo import centroid, in_box
from starloom.operators.ranking import histogram_percentiles, top_n
from starloom.operators.sizing import broadcast_if_small
from starloom.plans import clean

MICROS_PER_HOUR = 3_600_000_000.0

# The country's bounding box, inclusive: latitude -34 to 6, longitude -74 to -34.
COUNTRY_BOX = (-34.0, 6.0, -74.0, -34.0)


def _order_facts(orders: DataFrame) -> DataFrame:
    """Per clean order: month, lateness and delivery days."""
    o = clean.clean_orders(orders)
    both = F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    return o.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        month_start("order_purchase_timestamp").alias("month"),
        both.alias("has_both"),
        (both & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))).alias("is_late"),
        calendar_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
    )


def _items_per_order(items: DataFrame) -> DataFrame:
    i = clean.clean_items(items)
    return i.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )


def monthly_revenue_late_rate(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, orders, items, freight and late-delivery rate per purchase month."""
    o = _order_facts(orders).where(F.col("month").isNotNull())
    per_order = o.join(_items_per_order(items), "order_id", "left")
    return per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"),
        F.sum("revenue").alias("revenue"),
        F.sum("freight").alias("freight"),
        (F.count_if("is_late") / F.nullif(F.count_if("has_both"), F.lit(0))).cast("double").alias("late_rate"),
    )


def seller_performance(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, items, revenue, mean delivery days, late rate and mean review score."""
    per_pair = clean.clean_items(items).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")
    )
    o = _order_facts(orders).select("order_id", "delivery_days", "is_late", "has_both")
    r = clean.clean_reviews(reviews).groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_n")
    )
    pairs = per_pair.join(o, "order_id").join(r, "order_id", "left")
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").alias("revenue"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        (F.count_if("is_late") / F.nullif(F.count_if("has_both"), F.lit(0))).cast("double").alias("late_rate"),
        (F.sum("score_sum") / F.nullif(F.sum("score_n"), F.lit(0))).cast("double").alias("avg_review_score"),
    )


def category_revenue(items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Items, revenue and distinct orders per purchase year and English category."""
    cats = clean.english_category(products, translation)
    i = clean.item_categories(clean.clean_items(items), cats)
    o = clean.clean_orders(orders).select("order_id", F.year("order_purchase_timestamp").cast("bigint").alias("year"))
    per = i.groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    return per.join(o, "order_id").groupBy("year", "category").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def state_revenue(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct buyers, orders and item revenue per customer state (NULL for unknown customers)."""
    cust = clean.customers_by_state(customers).select("customer_id", "customer_state", "customer_unique_id")
    o = clean.clean_orders(orders).select("order_id", "customer_id").join(cust, "customer_id", "left")
    per_order = o.join(_items_per_order(items).select("order_id", "revenue"), "order_id", "left")
    return per_order.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def payment_type_mix(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments, value, mean installments and share of the month's value per month and type."""
    o = clean.clean_orders(orders).select("order_id", month_start("order_purchase_timestamp").alias("month"))
    p = clean.clean_payments(payments).join(o, "order_id", "left")
    g = p.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return g.withColumn("share_of_value", (F.col("value") / F.nullif(month_total, F.lit(0.0))).cast("double"))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Credit-card payments per number of installments: count, value and mean ticket."""
    p = clean.clean_payments(payments).where(F.col("payment_type") == "credit_card")
    return p.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("value"), F.avg("payment_value").alias("avg_value")
    )


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Review count, mean score and negative share by days delivered after the estimate."""
    o = clean.clean_orders(orders).where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    )
    days_late = calendar_days("order_delivered_customer_date", "order_estimated_delivery_date")
    bucket = (
        F.when(days_late <= 0, "early_or_on_time")
        .when(days_late <= 3, "1-3")
        .when(days_late <= 7, "4-7")
        .when(days_late <= 14, "8-14")
        .otherwise("15+")
    )
    o = o.select("order_id", bucket.alias("bucket"))
    r = clean.clean_reviews(reviews).join(o, "order_id")
    return r.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        (F.count_if(F.col("review_score") <= 2) / F.nullif(F.count("review_score"), F.lit(0))).cast("double").alias("negative_share"),
    )


def negative_review_rate_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Reviews, negative reviews and their rate per English category of the order's items."""
    cats = clean.english_category(products, translation)
    order_cats = clean.item_categories(clean.clean_items(items), cats).select("order_id", "category").distinct()
    r = clean.clean_reviews(reviews).select("order_id", "review_score").join(order_cats, "order_id")
    return r.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("review_score") <= 2).alias("negative"),
        (F.count_if(F.col("review_score") <= 2) / F.nullif(F.count("review_score"), F.lit(0))).cast("double").alias("negative_rate"),
    )


def _person_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean orders with the person (customer_unique_id) who placed them; unknown or NULL persons left out."""
    persons = (
        customers.select("customer_id", "customer_unique_id")
        .where(F.col("customer_unique_id").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    return clean.clean_orders(orders).join(persons, "customer_id")


def repeat_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons with at least two orders, with the count and first and last purchase."""
    po = _person_orders(orders, customers)
    g = po.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return g.where(F.col("orders") >= 2)


def customer_rfm(orders: DataFrame, customers: DataFrame, payments: DataFrame, reference_date: date = date(2023, 12, 20)) -> DataFrame:
    """Recency (days since last delivered purchase), frequency and monetary value per person."""
    po = _person_orders(orders, customers).where(F.col("order_status") == "delivered")
    paid = clean.clean_payments(payments).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    po = po.join(paid, "order_id", "left")
    ref = F.lit(reference_date.isoformat()).cast("date")
    return po.groupBy("customer_unique_id").agg(
        F.datediff(ref, F.to_date(F.max("order_purchase_timestamp"))).cast("bigint").alias("recency_days"),
        F.count_distinct("order_id").alias("frequency"),
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("monetary"),
    )


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly first-purchase cohorts and the persons active in each later month."""
    po = _person_orders(orders, customers).select(
        "customer_unique_id", month_start("order_purchase_timestamp").alias("month")
    ).where(F.col("month").isNotNull())
    active_months = po.distinct()
    cohorts = active_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active_months.join(cohorts, "customer_unique_id").withColumn(
        "month_offset", F.months_between("month", "cohort").cast("bigint")
    )
    active = offsets.groupBy("cohort", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    return active.join(F.broadcast(sizes), "cohort").select(
        "cohort",
        "month_offset",
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and normalized status, with the share of the month."""
    o = clean.clean_orders(orders).select(month_start("order_purchase_timestamp").alias("month"), "order_status")
    g = o.groupBy("month", "order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = F.sum("orders").over(Window.partitionBy("month"))
    return g.withColumn("share", (F.col("orders") / total).cast("double"))


def top_products_per_category(items: DataFrame, products: DataFrame, translation: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products with the most revenue in each English category."""
    cats = clean.english_category(products, translation)
    per_product = (
        clean.clean_items(items)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    )
    per_product = clean.item_categories(per_product, cats)
    ranked = top_n(per_product, ["category"], [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], n)
    return ranked.select("category", "rank", "product_id", "revenue", "items")


def top_sellers_per_state(items: DataFrame, sellers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` sellers with the most revenue in each seller state."""
    s = clean.sellers_by_state(sellers).select("seller_id", "seller_state")
    per_seller = clean.clean_items(items).groupBy("seller_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    per_seller = per_seller.join(s, "seller_id")
    ranked = top_n(per_seller, ["seller_state"], [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()], n)
    return ranked.select("seller_state", "rank", "seller_id", "revenue", "items")


def freight_by_route(items: DataFrame, orders: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Items, mean freight and freight-to-price ratio per seller state -> customer state."""
    s = clean.sellers_by_state(sellers).select("seller_id", "seller_state")
    c = clean.customers_by_state(customers).select("customer_id", "customer_state")
    o = clean.clean_orders(orders).select("order_id", "customer_id").join(c, "customer_id")
    valid = F.col("freight_value").isNotNull() & F.col("price").isNotNull() & (F.col("price") > 0)
    # Sum per (order, seller) first: one row per pair crosses the join with orders.
    per = clean.clean_items(items).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
        F.sum(F.when(valid, F.col("freight_value"))).alias("ratio_freight"),
        F.sum(F.when(valid, F.col("price"))).alias("ratio_price"),
    )
    routed = per.join(o, "order_id").join(s, "seller_id")
    return routed.groupBy("seller_state", "customer_state").agg(
        F.sum("items").cast("bigint").alias("items"),
        (F.sum("freight_sum") / F.nullif(F.sum("freight_n"), F.lit(0))).cast("double").alias("avg_freight"),
        (F.sum("ratio_freight") / F.sum("ratio_price")).cast("double").alias("freight_ratio"),
    )


def prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """``zip_code_prefix, latitude, longitude`` over distinct geolocation rows."""
    geo = clean.distinct_rows(
        geolocation,
        ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"],
    )
    return centroid(geo, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng").withColumnRenamed(
        "geolocation_zip_code_prefix", "zip_code_prefix"
    )


def seller_customer_distance(items: DataFrame, orders: DataFrame, sellers: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Per seller: (order, seller) pairs and mean and max great-circle distance to the customer."""
    cents = broadcast_if_small(prefix_centroids(geolocation).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    s = clean.sellers_by_prefix(sellers).select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")).join(
        cents, "zip_code_prefix"
    ).select("seller_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    c = clean.customers_by_prefix(customers).select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")).join(
        cents, "zip_code_prefix"
    ).select("customer_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"))
    pairs = clean.clean_items(items).select("order_id", "seller_id").where(F.col("seller_id").isNotNull()).distinct()
    o = clean.clean_orders(orders).select("order_id", "customer_id").join(c, "customer_id")
    d = pairs.join(o, "order_id").join(s, "seller_id").withColumn("km", haversine_km("s_lat", "s_lng", "c_lat", "c_lng"))
    return d.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("km").alias("avg_distance_km"), F.max("km").alias("max_distance_km")
    )


def delivery_time_percentiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (value at position ceil(p*n)) of delivery days per customer state."""
    c = clean.customers_by_state(customers).select("customer_id", "customer_state")
    o = _order_facts(orders).select("customer_id", "delivery_days").where(F.col("delivery_days").isNotNull())
    o = o.join(c, "customer_id", "left")
    pct = histogram_percentiles(o, ["customer_state"], "delivery_days", {"p50_days": 0.5, "p90_days": 0.9, "max_days": 1.0})
    return pct.select("customer_state", F.col("n").alias("orders"), "p50_days", "p90_days", "max_days")


def purchase_heatmap(orders: DataFrame) -> DataFrame:
    """Orders per weekday (1 = Sunday) and hour of purchase."""
    o = clean.clean_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())
    return o.groupBy(
        F.dayofweek("order_purchase_timestamp").cast("bigint").alias("day_of_week"),
        F.hour("order_purchase_timestamp").cast("bigint").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("orders"))


def _hours(later: str, earlier: str):
    return (F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(MICROS_PER_HOUR)).cast("double")


def order_lifecycle_lags(orders: DataFrame) -> DataFrame:
    """Mean hours purchase -> approval, approval -> carrier and carrier -> customer per month."""
    o = clean.clean_orders(orders).select(
        month_start("order_purchase_timestamp").alias("month"),
        _hours("order_approved_at", "order_purchase_timestamp").alias("a"),
        _hours("order_delivered_carrier_date", "order_approved_at").alias("c"),
        _hours("order_delivered_customer_date", "order_delivered_carrier_date").alias("d"),
    )
    return o.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("a").alias("approve_hours"),
        F.avg("c").alias("carrier_hours"),
        F.avg("d").alias("deliver_hours"),
    )


def basket_size_distribution(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Number of orders per basket size (distinct item numbers; 0 for orders without items)."""
    sizes = clean.clean_items(items).groupBy("order_id").agg(F.count_distinct("order_item_id").alias("size"))
    o = clean.clean_orders(orders).select("order_id").join(sizes, "order_id", "left")
    return o.groupBy(F.coalesce("size", F.lit(0)).cast("bigint").alias("basket_size")).agg(F.count(F.lit(1)).alias("orders"))


def product_pair_cooccurrence(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs (a < b) bought together in at least ``min_orders`` distinct orders.

    A pair can reach the threshold only if each of its products does, so
    products below it are pruned before pairs are formed (the a-priori rule);
    pairs are then formed per order among the remaining products and counted
    with partial aggregation.
    """
    op = clean.clean_items(items).select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    frequent = op.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("product_id")
    op = op.join(frequent, "product_id", "left_semi")
    a = op.select("order_id", F.col("product_id").alias("product_a"))
    b = op.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def seller_rolling_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and purchase day: revenue and the trailing seven-day revenue."""
    o = clean.clean_orders(orders).select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    per_pair = clean.clean_items(items).groupBy("order_id", "seller_id").agg(F.sum("price").alias("revenue"))
    daily = per_pair.join(o, "order_id").where(F.col("day").isNotNull()).groupBy("seller_id", "day").agg(
        F.sum("revenue").alias("revenue")
    )
    w = Window.partitionBy("seller_id").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.withColumn("revenue_7d", F.sum(F.coalesce("revenue", F.lit(0.0))).over(w))


def cumulative_revenue_by_day(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per calendar day over the purchase range and its running total.

    The range is that of every raw order row (the calendar dimension).  The
    running total is taken over the per-day rows, which number in the
    thousands whatever the data size.
    """
    days = date_spine(orders, "order_purchase_timestamp", "day")
    o = clean.clean_orders(orders).select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    daily = (
        _items_per_order(items).select("order_id", "revenue").join(o, "order_id").groupBy("day").agg(F.sum("revenue").alias("rev"))
    )
    d = days.join(daily, "day", "left").select("day", F.coalesce("rev", F.lit(0.0)).alias("revenue"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def seller_delivery_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and purchase month: orders, late share, mean days late and negative-review share.

    One row per (seller, order) pair is formed first, so an order with many
    items of one seller counts once; ``avg_days_late`` is the mean, over late
    orders, of calendar days from the estimate to the delivery.
    """
    pairs = clean.clean_items(items).select("seller_id", "order_id").where(F.col("seller_id").isNotNull()).distinct()
    o = _order_facts(orders).select(
        "order_id",
        "month",
        "is_late",
        "has_both",
        calendar_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_vs_estimate"),
    ).where(F.col("month").isNotNull())
    r = clean.clean_reviews(reviews).groupBy("order_id").agg(
        F.count("review_score").alias("scored"), F.count_if(F.col("review_score") <= 2).alias("negative")
    )
    j = pairs.join(o, "order_id").join(r, "order_id", "left")
    return j.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.count_if("is_late") / F.nullif(F.count_if("has_both"), F.lit(0))).cast("double").alias("late_share"),
        F.avg(F.when(F.col("is_late"), F.col("days_vs_estimate"))).alias("avg_days_late"),
        (F.sum("negative") / F.nullif(F.sum("scored"), F.lit(0))).cast("double").alias("negative_review_share"),
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per month of review creation: answered reviews and hours to answer (mean, median, p90).

    Times are whole minutes from creation to answer (negative when the answer
    is stamped earlier).  The median and p90 are exact (the value at position
    ceil(p * n)), taken over a (month, minute) histogram, so a busy month is
    never sorted in one task.
    """
    r = clean.clean_reviews(reviews).where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    minutes = F.floor(F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / F.lit(60_000_000)).cast("bigint")
    m = r.select(month_start("review_creation_date").alias("month"), minutes.alias("minutes"))
    pct = histogram_percentiles(m, ["month"], "minutes", {"p50": 0.5, "p90": 0.9})
    mean = m.groupBy("month").agg(F.avg("minutes").alias("mean_minutes"))
    return pct.join(mean, "month").select(
        "month",
        F.col("n").alias("reviews"),
        (F.col("mean_minutes") / 60.0).alias("mean_hours"),
        (F.col("p50") / 60.0).alias("p50_hours"),
        (F.col("p90") / 60.0).alias("p90_hours"),
    )


# Distance bands in km, lower bound inclusive: (label, lower, upper).
DISTANCE_BANDS = (("0-100", 0.0, 100.0), ("100-300", 100.0, 300.0), ("300-1000", 300.0, 1000.0), ("1000+", 1000.0, None))


def late_delivery_by_distance(items: DataFrame, orders: DataFrame, sellers: DataFrame, customers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Late share and mean days late per band of seller-to-customer distance.

    Over distinct (order, seller) pairs whose order has both a delivery time
    and an estimate and whose seller and customer prefixes have centroids;
    ``avg_days_late`` is the mean, over late pairs, of calendar days past the
    estimate.
    """
    cents = broadcast_if_small(prefix_centroids(geolocation).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    s = clean.sellers_by_prefix(sellers).select("seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix")).join(
        cents, "zip_code_prefix"
    ).select("seller_id", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    c = clean.customers_by_prefix(customers).select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code_prefix")).join(
        cents, "zip_code_prefix"
    ).select("customer_id", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"))
    o = _order_facts(orders).where("has_both").select(
        "order_id",
        "customer_id",
        "is_late",
        calendar_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_vs_estimate"),
    ).join(c, "customer_id")
    pairs = clean.clean_items(items).select("order_id", "seller_id").where(F.col("seller_id").isNotNull()).distinct()
    d = pairs.join(o, "order_id").join(s, "seller_id").withColumn("km", haversine_km("s_lat", "s_lng", "c_lat", "c_lng"))
    band = None
    for label, lo, hi in DISTANCE_BANDS:
        cond = (F.col("km") >= lo) if hi is None else (F.col("km") >= lo) & (F.col("km") < hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return d.withColumn("distance_band", band).groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("pairs"),
        (F.count_if("is_late") / F.count(F.lit(1))).cast("double").alias("late_share"),
        F.avg(F.when(F.col("is_late"), F.col("days_vs_estimate"))).alias("avg_days_late"),
    )


# -- integrity reports -------------------------------------------------------

# (child table, child column, parent table, parent column) of every raw relationship.
RAW_RELATIONSHIPS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw relationship: child rows whose non-NULL key has no parent, and distinct such keys."""
    parts = []
    for child, ccol, parent, pcol in RAW_RELATIONSHIPS:
        keys = tables[parent].select(F.col(pcol).alias("__k")).where(F.col("__k").isNotNull()).distinct()
        c = tables[child].select(F.col(ccol).alias("__v")).where(F.col("__v").isNotNull())
        per_value = c.groupBy("__v").agg(F.count(F.lit(1)).alias("__n"))
        orphans = per_value.join(keys, F.col("__v") == F.col("__k"), "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("orphans"),
                F.count(F.lit(1)).alias("orphan_values"),
            ).select(F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"), "orphans", "orphan_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_review_report(reviews: DataFrame) -> DataFrame:
    """Review ids on two or more orders, and orders with two or more review ids."""
    pairs = clean.clean_reviews(reviews).select("review_id", "order_id").where(
        F.col("review_id").isNotNull() & F.col("order_id").isNotNull()
    ).distinct()
    by_review = pairs.groupBy("review_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    by_order = pairs.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    return by_review.select(F.lit("review_id").alias("kind"), F.col("review_id").alias("id"), "n").unionByName(
        by_order.select(F.lit("order_id").alias("kind"), F.col("order_id").alias("id"), "n")
    )


def order_value_reconciliation(items: DataFrame, payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from items' price plus freight by more than ``tolerance``."""
    it = clean.clean_items(items).groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))).alias("items_total")
    )
    pa = clean.clean_payments(payments).groupBy("order_id").agg(F.sum(F.coalesce("payment_value", F.lit(0.0))).alias("paid_total"))
    j = it.join(pa, "order_id", "full").select(
        "order_id",
        F.coalesce("items_total", F.lit(0.0)).alias("items_total"),
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"),
    )
    j = j.withColumn("diff", F.col("paid_total") - F.col("items_total"))
    # Rounded to 1e-9 before the test so that float noise in sums of cents
    # (664.19 - 664.18 = 0.0100000000001) does not cross the tolerance.
    return j.where(F.abs(F.round("diff", 9)) > tolerance)


def geolocation_outliers(geolocation: DataFrame, max_km: float = 200.0) -> DataFrame:
    """Distinct points outside the country's box or over ``max_km`` from their prefix centroid."""
    geo = clean.distinct_rows(
        geolocation,
        ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"],
    )
    cents = centroid(geo, "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "c_lat", "c_lng")
    pts = geo.where(F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
    j = pts.join(cents, pts["geolocation_zip_code_prefix"].eqNullSafe(cents["geolocation_zip_code_prefix"])).select(
        pts["geolocation_zip_code_prefix"].alias("zip_code_prefix"),
        F.col("geolocation_lat").alias("lat"),
        F.col("geolocation_lng").alias("lng"),
        haversine_km("geolocation_lat", "geolocation_lng", "c_lat", "c_lng").alias("distance_km"),
        (~in_box("geolocation_lat", "geolocation_lng", *COUNTRY_BOX)).alias("outside_box"),
    )
    return j.where(F.col("outside_box") | (F.col("distance_km") > max_km))


# DuckDB SQL stating the same results over the raw tables, used by the tests.

_CLEAN = """
o0 AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
              order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders),
o AS (SELECT * REPLACE (lower(trim(order_status)) AS order_status) FROM o0
      WHERE order_id IN (SELECT order_id FROM o0 GROUP BY order_id HAVING count(*) = 1)),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items),
p AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments),
r AS (SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message,
             review_creation_date, review_answer_timestamp FROM order_reviews),
cs AS (SELECT customer_id, min(customer_state) AS customer_state FROM customers WHERE customer_id IS NOT NULL GROUP BY 1),
ss AS (SELECT seller_id, min(seller_state) AS seller_state FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1),
tr AS (SELECT string_field_0 AS cat, min(string_field_1) AS en FROM product_category_translation GROUP BY 1),
pc AS (SELECT pr.product_id, min(coalesce(tr.en, pr.product_category_name, 'unknown')) AS category
       FROM products pr LEFT JOIN tr ON pr.product_category_name = tr.cat WHERE pr.product_id IS NOT NULL GROUP BY 1),
ic AS (SELECT i.*, coalesce(pc.category, 'unknown') AS category FROM i LEFT JOIN pc ON i.product_id = pc.product_id),
per AS (SELECT DISTINCT customer_id, customer_unique_id FROM customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL),
po AS (SELECT o.*, per.customer_unique_id FROM o JOIN per ON o.customer_id = per.customer_id)
"""

MONTHLY_REVENUE_LATE_RATE_SQL = f"""
WITH {_CLEAN},
io AS (SELECT order_id, count(*) AS n, sum(price) AS rev, sum(freight_value) AS fr FROM i GROUP BY 1)
SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, count(*) AS orders,
       coalesce(sum(io.n), 0)::BIGINT AS items, sum(io.rev) AS revenue, sum(io.fr) AS freight,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::DOUBLE
         / nullif(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL), 0) AS late_rate
FROM o LEFT JOIN io ON o.order_id = io.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

STATE_REVENUE_SQL = f"""
WITH {_CLEAN},
c1 AS (SELECT customer_id, customer_unique_id AS uid, customer_state FROM (
         SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_state NULLS LAST, customer_unique_id NULLS FIRST,
                                      customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST) AS k
         FROM customers WHERE customer_id IS NOT NULL) WHERE k = 1),
io AS (SELECT order_id, sum(price) AS rev FROM i GROUP BY 1)
SELECT c1.customer_state, count(DISTINCT c1.uid) AS buyers, count(*) AS orders, sum(io.rev) AS revenue
FROM o LEFT JOIN c1 ON o.customer_id = c1.customer_id LEFT JOIN io ON o.order_id = io.order_id
GROUP BY 1
"""

PAYMENT_TYPE_MIX_SQL = f"""
WITH {_CLEAN},
g AS (SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, p.payment_type, count(*) AS payments,
             sum(p.payment_value) AS value, avg(p.payment_installments) AS avg_installments
      FROM p LEFT JOIN o ON p.order_id = o.order_id GROUP BY 1, 2)
SELECT *, value / nullif(sum(value) OVER (PARTITION BY month), 0) AS share_of_value FROM g
"""

INSTALLMENT_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT payment_installments, count(*) AS payments, sum(payment_value) AS value, avg(payment_value) AS avg_value
FROM p WHERE payment_type = 'credit_card' GROUP BY 1
"""

REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH {_CLEAN},
ob AS (SELECT order_id, date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS d FROM o
       WHERE order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
SELECT CASE WHEN d <= 0 THEN 'early_or_on_time' WHEN d <= 3 THEN '1-3' WHEN d <= 7 THEN '4-7' WHEN d <= 14 THEN '8-14' ELSE '15+' END AS bucket,
       count(*) AS reviews, avg(review_score) AS avg_score,
       count(*) FILTER (WHERE review_score <= 2)::DOUBLE / nullif(count(review_score), 0) AS negative_share
FROM r JOIN ob ON r.order_id = ob.order_id GROUP BY 1
"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH {_CLEAN},
g AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, order_status, count(*) AS orders FROM o GROUP BY 1, 2)
SELECT *, orders / sum(orders) OVER (PARTITION BY month) AS share FROM g
"""

PURCHASE_HEATMAP_SQL = f"""
WITH {_CLEAN}
SELECT (dayofweek(order_purchase_timestamp) + 1)::BIGINT AS day_of_week, hour(order_purchase_timestamp)::BIGINT AS hour, count(*) AS orders
FROM o WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH {_CLEAN},
b AS (SELECT order_id, count(DISTINCT order_item_id) AS n FROM i GROUP BY 1)
SELECT coalesce(b.n, 0)::BIGINT AS basket_size, count(*) AS orders FROM o LEFT JOIN b ON o.order_id = b.order_id GROUP BY 1
"""

PRODUCT_PAIR_COOCCURRENCE_SQL = f"""
WITH {_CLEAN},
op AS (SELECT DISTINCT order_id, product_id FROM i WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""

TOP_SELLERS_PER_STATE_SQL = f"""
WITH {_CLEAN},
g AS (SELECT ss.seller_state, i.seller_id, sum(price) AS revenue, count(*) AS items FROM i JOIN ss ON i.seller_id = ss.seller_id GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC NULLS LAST, seller_id) AS rank FROM g)
SELECT seller_state, rank::BIGINT AS rank, seller_id, revenue, items FROM rk WHERE rank <= 3
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {_CLEAN},
g AS (SELECT category, product_id, sum(price) AS revenue, count(*) AS items FROM ic WHERE product_id IS NOT NULL GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id) AS rank FROM g)
SELECT category, rank::BIGINT AS rank, product_id, revenue, items FROM rk WHERE rank <= 5
"""

CATEGORY_REVENUE_SQL = f"""
WITH {_CLEAN}
SELECT year(o.order_purchase_timestamp)::BIGINT AS year, ic.category, count(*) AS items, sum(ic.price) AS revenue,
       count(DISTINCT ic.order_id) AS orders
FROM ic JOIN o ON ic.order_id = o.order_id GROUP BY 1, 2
"""

NEGATIVE_REVIEW_RATE_BY_CATEGORY_SQL = f"""
WITH {_CLEAN},
oc AS (SELECT DISTINCT order_id, category FROM ic)
SELECT oc.category, count(*) AS reviews, count(*) FILTER (WHERE review_score <= 2) AS negative,
       count(*) FILTER (WHERE review_score <= 2)::DOUBLE / nullif(count(review_score), 0) AS negative_rate
FROM r JOIN oc ON r.order_id = oc.order_id GROUP BY 1
"""

FREIGHT_BY_ROUTE_SQL = f"""
WITH {_CLEAN},
v AS (SELECT ss.seller_state, cs.customer_state, i.price, i.freight_value
      FROM i JOIN o ON i.order_id = o.order_id JOIN cs ON o.customer_id = cs.customer_id JOIN ss ON i.seller_id = ss.seller_id)
SELECT seller_state, customer_state, count(*) AS items, avg(freight_value) AS avg_freight,
       sum(freight_value) FILTER (WHERE price > 0 AND freight_value IS NOT NULL)
         / sum(price) FILTER (WHERE price > 0 AND freight_value IS NOT NULL) AS freight_ratio
FROM v GROUP BY 1, 2
"""

SELLER_PERFORMANCE_SQL = f"""
WITH {_CLEAN},
so AS (SELECT seller_id, order_id, count(*) AS n, sum(price) AS rev FROM i GROUP BY 1, 2),
rv AS (SELECT order_id, sum(review_score) AS s, count(review_score) AS c FROM r GROUP BY 1)
SELECT so.seller_id, count(*) AS orders, sum(so.n)::BIGINT AS items, sum(so.rev) AS revenue,
       avg(date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date::DATE)) AS avg_delivery_days,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date)::DOUBLE
         / nullif(count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL), 0) AS late_rate,
       sum(rv.s)::DOUBLE / nullif(sum(rv.c), 0) AS avg_review_score
FROM so JOIN o ON so.order_id = o.order_id LEFT JOIN rv ON so.order_id = rv.order_id
GROUP BY 1
"""

REPEAT_CUSTOMERS_SQL = f"""
WITH {_CLEAN}
SELECT customer_unique_id, count(DISTINCT order_id) AS orders, min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM po GROUP BY 1 HAVING count(DISTINCT order_id) >= 2
"""

CUSTOMER_RFM_SQL = f"""
WITH {_CLEAN},
paid AS (SELECT order_id, sum(payment_value) AS v FROM p GROUP BY 1)
SELECT customer_unique_id, date_diff('day', max(order_purchase_timestamp)::DATE, DATE '2023-12-20')::BIGINT AS recency_days,
       count(DISTINCT po.order_id) AS frequency, coalesce(sum(paid.v), 0) AS monetary
FROM po LEFT JOIN paid ON po.order_id = paid.order_id
WHERE order_status = 'delivered' GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH {_CLEAN},
am AS (SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS m FROM po WHERE order_purchase_timestamp IS NOT NULL),
co AS (SELECT customer_unique_id, min(m) AS cohort FROM am GROUP BY 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY 1),
ac AS (SELECT co.cohort, date_diff('month', co.cohort, am.m)::BIGINT AS month_offset, count(*) AS active
       FROM am JOIN co USING (customer_unique_id) GROUP BY 1, 2)
SELECT ac.cohort, month_offset, active, cohort_size, active::DOUBLE / cohort_size AS retention FROM ac JOIN sz USING (cohort)
"""

ORDER_LIFECYCLE_LAGS_SQL = f"""
WITH {_CLEAN}
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*) AS orders,
       avg(epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6 AS approve_hours,
       avg(epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3600e6 AS carrier_hours,
       avg(epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3600e6 AS deliver_hours
FROM o GROUP BY 1
"""

DELIVERY_TIME_PERCENTILES_SQL = f"""
WITH {_CLEAN},
d AS (SELECT cs.customer_state, date_diff('day', order_purchase_timestamp::DATE, order_delivered_customer_date::DATE) AS dd
      FROM o LEFT JOIN cs ON o.customer_id = cs.customer_id WHERE order_delivered_customer_date IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY dd) AS pos, count(*) OVER (PARTITION BY customer_state) AS n FROM d)
SELECT customer_state, any_value(n) AS orders,
       max(dd) FILTER (WHERE pos = ceil(0.5 * n))::BIGINT AS p50_days,
       max(dd) FILTER (WHERE pos = ceil(0.9 * n))::BIGINT AS p90_days, max(dd)::BIGINT AS max_days
FROM k GROUP BY 1
"""

SELLER_ROLLING_REVENUE_SQL = f"""
WITH {_CLEAN},
d AS (SELECT i.seller_id, o.order_purchase_timestamp::DATE AS day, sum(i.price) AS revenue
      FROM i JOIN o ON i.order_id = o.order_id WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT seller_id, day, revenue,
       sum(coalesce(revenue, 0)) OVER (PARTITION BY seller_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS revenue_7d
FROM d
"""

CUMULATIVE_REVENUE_BY_DAY_SQL = f"""
WITH {_CLEAN},
b AS (SELECT min(order_purchase_timestamp::DATE) AS lo, max(order_purchase_timestamp::DATE) AS hi FROM shop_orders),
days AS (SELECT g.d::DATE AS day FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)),
rev AS (SELECT o.order_purchase_timestamp::DATE AS day, sum(i.price) AS rev FROM i JOIN o ON i.order_id = o.order_id GROUP BY 1),
x AS (SELECT days.day, coalesce(rev.rev, 0) AS revenue FROM days LEFT JOIN rev ON days.day = rev.day)
SELECT day, revenue, sum(revenue) OVER (ORDER BY day) AS cumulative_revenue FROM x
"""

ORPHAN_REPORT_SQL = """
SELECT 'order_items.order_id' AS child, 'shop_orders.order_id' AS parent, count(*) AS orphans, count(DISTINCT order_id) AS orphan_values
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_payments.order_id', 'shop_orders.order_id', count(*), count(DISTINCT order_id)
FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'order_reviews.order_id', 'shop_orders.order_id', count(*), count(DISTINCT order_id)
FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT 'shop_orders.customer_id', 'customers.customer_id', count(*), count(DISTINCT customer_id)
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'order_items.product_id', 'products.product_id', count(*), count(DISTINCT product_id)
FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'order_items.seller_id', 'sellers.seller_id', count(*), count(DISTINCT seller_id)
FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
"""

DUPLICATE_REVIEW_REPORT_SQL = """
WITH pr AS (SELECT DISTINCT review_id, order_id FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL)
SELECT 'review_id' AS kind, review_id AS id, count(*) AS n FROM pr GROUP BY 2 HAVING count(*) >= 2
UNION ALL
SELECT 'order_id', order_id, count(*) FROM pr GROUP BY 2 HAVING count(*) >= 2
"""

ORDER_VALUE_RECONCILIATION_SQL = f"""
WITH {_CLEAN},
it AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS t FROM i GROUP BY 1),
pa AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS t FROM p GROUP BY 1),
j AS (SELECT coalesce(it.order_id, pa.order_id) AS order_id, coalesce(it.t, 0) AS items_total, coalesce(pa.t, 0) AS paid_total
      FROM it FULL JOIN pa ON it.order_id = pa.order_id)
SELECT order_id, items_total, paid_total, paid_total - items_total AS diff FROM j
WHERE abs(round(paid_total - items_total, 9)) > 0.01
"""

GEOLOCATION_OUTLIERS_SQL = """
WITH g AS (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation),
c AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS clat, avg(geolocation_lng) AS clng FROM g GROUP BY 1),
d AS (SELECT g.geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
             2 * 6371 * asin(least(1, sqrt(pow(sin(radians(clat - geolocation_lat) / 2), 2)
               + cos(radians(geolocation_lat)) * cos(radians(clat)) * pow(sin(radians(clng - geolocation_lng) / 2), 2)))) AS distance_km,
             NOT (geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34) AS outside_box
      FROM g JOIN c ON g.geolocation_zip_code_prefix IS NOT DISTINCT FROM c.z
      WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL)
SELECT * FROM d WHERE outside_box OR distance_km > 200
"""

SELLER_DELIVERY_SCORECARD_SQL = f"""
WITH {_CLEAN},
pr AS (SELECT DISTINCT seller_id, order_id FROM i WHERE seller_id IS NOT NULL),
rv AS (SELECT order_id, count(review_score) AS scored, count(*) FILTER (WHERE review_score <= 2) AS negative FROM r GROUP BY 1),
j AS (SELECT pr.seller_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS month,
             o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL AS has_both,
             coalesce(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late,
             date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS d,
             rv.scored, rv.negative
      FROM pr JOIN o ON pr.order_id = o.order_id LEFT JOIN rv ON pr.order_id = rv.order_id
      WHERE o.order_purchase_timestamp IS NOT NULL)
SELECT seller_id, month, count(*) AS orders,
       count(*) FILTER (WHERE is_late)::DOUBLE / nullif(count(*) FILTER (WHERE has_both), 0) AS late_share,
       avg(d) FILTER (WHERE is_late) AS avg_days_late,
       sum(negative)::DOUBLE / nullif(sum(scored), 0) AS negative_review_share
FROM j GROUP BY 1, 2
"""

REVIEW_RESPONSE_TIME_SQL = f"""
WITH {_CLEAN},
m AS (SELECT date_trunc('month', review_creation_date)::DATE AS month,
             floor((epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 60e6)::BIGINT AS minutes
      FROM r WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY minutes) AS pos, count(*) OVER (PARTITION BY month) AS n FROM m)
SELECT month, any_value(n) AS reviews, avg(minutes) / 60.0 AS mean_hours,
       max(minutes) FILTER (WHERE pos = ceil(0.5 * n)) / 60.0 AS p50_hours,
       max(minutes) FILTER (WHERE pos = ceil(0.9 * n)) / 60.0 AS p90_hours
FROM k GROUP BY month
"""

LATE_DELIVERY_BY_DISTANCE_SQL = f"""
WITH {_CLEAN},
g AS (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state FROM geolocation),
ce AS (SELECT geolocation_zip_code_prefix AS z, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM g GROUP BY 1),
sp AS (SELECT seller_id, min(seller_zip_code_prefix) AS z FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1),
cp AS (SELECT customer_id, min(customer_zip_code_prefix) AS z FROM customers WHERE customer_id IS NOT NULL GROUP BY 1),
pr AS (SELECT DISTINCT order_id, seller_id FROM i WHERE seller_id IS NOT NULL),
d AS (SELECT o.order_delivered_customer_date > o.order_estimated_delivery_date AS is_late,
             date_diff('day', o.order_estimated_delivery_date::DATE, o.order_delivered_customer_date::DATE) AS dv,
             2 * 6371 * asin(least(1, sqrt(pow(sin(radians(c2.lat - c1.lat) / 2), 2)
               + cos(radians(c1.lat)) * cos(radians(c2.lat)) * pow(sin(radians(c2.lng - c1.lng) / 2), 2)))) AS km
      FROM pr JOIN o ON pr.order_id = o.order_id
      JOIN sp ON pr.seller_id = sp.seller_id JOIN ce c1 ON c1.z = sp.z AND c1.lat IS NOT NULL AND c1.lng IS NOT NULL
      JOIN cp ON o.customer_id = cp.customer_id JOIN ce c2 ON c2.z = cp.z AND c2.lat IS NOT NULL AND c2.lng IS NOT NULL
      WHERE o.order_delivered_customer_date IS NOT NULL AND o.order_estimated_delivery_date IS NOT NULL)
SELECT CASE WHEN km < 100 THEN '0-100' WHEN km < 300 THEN '100-300' WHEN km < 1000 THEN '300-1000' ELSE '1000+' END AS distance_band,
       count(*) AS pairs, count(*) FILTER (WHERE is_late)::DOUBLE / count(*) AS late_share, avg(dv) FILTER (WHERE is_late) AS avg_days_late
FROM d GROUP BY 1
"""
