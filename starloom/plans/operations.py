"""Reports for running the marketplace: open orders, causes of lateness, payment gaps and city names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import flag, month_start, without_accents
from starloom.operators.calendar import date_spine
from starloom.plans import clean

NEVER_OPEN = ("canceled", "unavailable")


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders open at its end, how many the carrier had, how many were past their estimate.

    An order counts from the day it was bought until the day before it arrived.
    Each order is two events, +1 and -1; the events are summed per day, and only
    these sums meet the calendar, so no order is repeated for the days it was open.
    """
    o = clean.clean_orders(orders).where(F.col("order_purchase_timestamp").isNotNull())
    o = o.where(~F.coalesce(F.col("order_status").isin(*NEVER_OPEN), F.lit(False)))
    o = o.where(~(F.col("order_status").eqNullSafe("delivered") & F.col("order_delivered_customer_date").isNull()))
    bought, until = F.to_date("order_purchase_timestamp"), F.to_date("order_delivered_customer_date")

    def events(start: Column, name: str) -> Column:
        counted = start.isNotNull() & (until.isNull() | (start < until))
        change = lambda day, by: F.struct(day.alias("day"), F.lit(name).alias("kind"), F.lit(by).alias("by"))
        return F.when(counted, F.array(change(start, 1), change(until, -1))).otherwise(F.array().cast("array<struct<day date, kind string, by int>>"))

    since = lambda col: F.when(F.col(col).isNotNull(), F.greatest(bought, F.to_date(col)))
    all_events = F.concat(
        events(bought, "open_orders"), events(since("order_delivered_carrier_date"), "with_carrier"), events(since("order_estimated_delivery_date"), "overdue")
    )
    kinds = ["open_orders", "with_carrier", "overdue"]
    per_day = o.select(F.explode(all_events).alias("e")).select("e.*").where(F.col("day").isNotNull()).groupBy("day").pivot("kind", kinds).sum("by")
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per day
    days = date_spine(orders, "order_purchase_timestamp", "day").join(per_day, "day", "left")
    return days.select("day", *[F.coalesce(F.sum(x).over(running), F.lit(0)).cast("bigint").alias(x) for x in kinds])


def late_delivery_cause(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Late orders per purchase month by who caused it: a seller handing over after the limit, or the carrier."""
    late = clean.clean_orders(orders).where("order_delivered_customer_date > order_estimated_delivery_date")
    limits = items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    handed = F.col("order_delivered_carrier_date")
    cause = F.when(handed > F.col("limit"), "seller").when(handed <= F.col("limit"), "carrier").otherwise("unknown")
    days = F.timestamp_diff("MICROSECOND", F.col("order_estimated_delivery_date"), F.col("order_delivered_customer_date")) / 86_400_000_000.0
    facts = late.join(limits, "order_id", "left").select(month_start("order_purchase_timestamp").alias("month"), cause.alias("cause"), days.alias("days"))
    counts = facts.groupBy("month", "cause").agg(F.count(F.lit(1)).alias("orders"), F.avg("days").alias("avg_days_late"))
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("month"))
    return counts.select("month", "cause", "orders", share.alias("share"), "avg_days_late")


def payment_reconciliation_by_type(payments: DataFrame, items: DataFrame, orders: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per purchase month and payment type: orders whose payments don't match items plus freight, and the gaps.

    An order counts under each type it was paid with; orders without payments
    and payments without a type share NULL.
    """
    cost = F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))
    owed = clean.clean_items(items).groupBy("order_id").agg(F.sum(cost).alias("owed"))
    paid = clean.clean_payments(payments).groupBy("order_id").agg(
        F.sum(F.coalesce("payment_value", F.lit(0.0))).alias("paid"),
        F.count(F.lit(1)).alias("payments"),
        F.collect_set("payment_type").alias("types"),  # a handful of payment types
        F.max(F.col("payment_type").isNull()).alias("untyped"),
    )
    months = clean.clean_orders(orders).select("order_id", month_start("order_purchase_timestamp").alias("month"))
    gap = F.round(F.coalesce("paid", F.lit(0.0)) - F.coalesce("owed", F.lit(0.0)), 2)
    none = F.array(F.lit(None).cast("string"))
    types = F.when(F.col("types").isNull(), none).when(F.col("untyped"), F.concat("types", none)).otherwise(F.col("types"))
    facts = paid.join(owed, "order_id", "full").join(months, "order_id", "left")
    facts = facts.select("month", gap.alias("gap"), flag(F.col("payments") >= 2).alias("split"), F.explode(types).alias("payment_type"))
    differs = F.round(F.abs("gap"), 2) > tolerance
    total = lambda value: F.round(F.coalesce(F.sum(F.when(differs, value)), F.lit(0.0)), 2)
    return facts.groupBy("month", "payment_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(differs).alias("differing"),
        F.count_if(differs & F.col("split")).alias("differing_split"),
        total(F.col("gap")).alias("gap"),
        total(F.greatest(-F.col("gap"), F.lit(0.0))).alias("shortfall"),
    )


def city_spelling_map(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Every spelling of a city with the name to use for it: the most frequent spelling of that city in its state.

    Spellings are the same city if they agree but for case, accents and spacing.
    Rows are counted per spelling first, so large cities reach the ranking as a
    few rows.
    """
    tables = ((customers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))
    places = [df.drop("_loaded_at").distinct().select(F.col(f"{x}_state").alias("state"), F.col(f"{x}_city").alias("city")) for df, x in tables]
    rows = places[0].unionByName(places[1]).unionByName(places[2]).where(F.col("city").isNotNull())
    counts = rows.groupBy("state", "city").agg(F.count(F.lit(1)).alias("row_count"))
    trimmed = F.trim("city", F.lit(" \t\r\n"))
    same = F.regexp_replace(without_accents(F.lower(trimmed)), "[ \t\r\n]+", " ")
    named = counts.withColumn("trimmed", trimmed).withColumn("same", same)
    named = named.withColumn("uses", F.sum("row_count").over(Window.partitionBy("state", "same", "trimmed")))
    best = F.min(F.struct(-F.col("uses"), "trimmed")).over(Window.partitionBy("state", "same"))
    return named.select("state", "city", best["trimmed"].alias("city_name"), "row_count")


# DuckDB SQL stating the same results over the raw tables, used by the tests.

_ORDERS = """
o0 AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
              order_delivered_customer_date, order_estimated_delivery_date FROM shop_orders),
o AS (SELECT * REPLACE (lower(trim(order_status)) AS order_status) FROM o0
      WHERE order_id IN (SELECT order_id FROM o0 GROUP BY order_id HAVING count(*) = 1))
"""

ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH {_ORDERS},
b AS (SELECT * FROM o WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status NOT IN ('canceled', 'unavailable'), true)
      AND NOT (coalesce(order_status = 'delivered', false) AND order_delivered_customer_date IS NULL)),
d AS (SELECT g.d::DATE AS day, g.d + INTERVAL 1 DAY AS t
      FROM (SELECT min(order_purchase_timestamp::DATE) AS lo, max(order_purchase_timestamp::DATE) AS hi FROM shop_orders) r,
           generate_series(r.lo, r.hi, INTERVAL 1 DAY) AS g(d))
SELECT d.day, count(b.order_id) AS open_orders, count(b.order_id) FILTER (b.order_delivered_carrier_date < d.t) AS with_carrier,
       count(b.order_id) FILTER (b.order_estimated_delivery_date < d.t) AS overdue
FROM d LEFT JOIN b ON b.order_purchase_timestamp < d.t AND (b.order_delivered_customer_date IS NULL OR b.order_delivered_customer_date >= d.t)
GROUP BY d.day
"""

LATE_DELIVERY_CAUSE_SQL = f"""
WITH {_ORDERS},
l AS (SELECT order_id, max(shipping_limit_date) AS lim FROM order_items GROUP BY order_id),
f AS (SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month,
             CASE WHEN order_delivered_carrier_date IS NULL OR lim IS NULL THEN 'unknown'
                  WHEN order_delivered_carrier_date > lim THEN 'seller' ELSE 'carrier' END AS cause,
             (epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000.0 AS days
      FROM o LEFT JOIN l USING (order_id) WHERE order_delivered_customer_date > order_estimated_delivery_date)
SELECT month, cause, count(*) AS orders, count(*) / sum(count(*)) OVER (PARTITION BY month) AS share, avg(days) AS avg_days_late
FROM f GROUP BY month, cause
"""

PAYMENT_RECONCILIATION_BY_TYPE_SQL = f"""
WITH {_ORDERS},
p AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items),
ps AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS paid, count(*) AS n FROM p GROUP BY order_id),
s AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS owed FROM i GROUP BY order_id),
g AS (SELECT coalesce(ps.order_id, s.order_id) AS order_id, round(coalesce(paid, 0) - coalesce(owed, 0), 2) AS gap, coalesce(n, 0) AS n
      FROM ps FULL JOIN s ON ps.order_id = s.order_id),
t AS (SELECT DISTINCT g.order_id, p.payment_type FROM g LEFT JOIN p ON g.order_id = p.order_id),
f AS (SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, t.payment_type, g.gap, g.n, round(abs(g.gap), 2) > 0.01 AS differs
      FROM g JOIN t USING (order_id) LEFT JOIN o USING (order_id))
SELECT month, payment_type, count(*) AS orders, count(*) FILTER (differs) AS differing, count(*) FILTER (differs AND n >= 2) AS differing_split,
       round(coalesce(sum(gap) FILTER (differs), 0), 2) AS gap, round(coalesce(sum(greatest(-gap, 0)) FILTER (differs), 0), 2) AS shortfall
FROM f GROUP BY month, payment_type
"""
