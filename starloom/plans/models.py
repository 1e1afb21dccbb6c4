"""Predictive models on the marketplace facts, trained with Spark ML.

Features are built with DataFrame aggregations (per order: items, value,
freight, weights, sellers, places, times) and assembled into vectors; the
learners are Spark's distributed gradient-boosted trees and logistic
regression.  Rows are split by a stable rule on the id (first hex digit 0-3
held out, about a quarter), so the split needs no sampling and is the same
on every run.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.columns import calendar_days
from starloom.plans import clean


def held_out(id_col: str) -> Column:
    """True for ids whose first hex digit is 0-3."""
    return F.substring(F.lower(F.col(id_col)), 1, 1).isin("0", "1", "2", "3")


def order_features(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """Per clean order, what is known at purchase: basket, products, places, purchase time and estimate."""
    o = clean.clean_orders(orders)
    i = clean.clean_items(items)
    p = products.select(
        "product_id",
        F.col("product_weight_g").cast("double").alias("w"),
        (F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).cast("double").alias("vol"),
        F.col("product_photos_qty").cast("double").alias("photos"),
    ).where(F.col("product_id").isNotNull()).dropDuplicates(["product_id"])
    s = clean.sellers_by_state(sellers).select("seller_id", "seller_state", "seller_zip_code_prefix")
    c = clean.customers_by_state(customers).select("customer_id", "customer_state", "customer_zip_code_prefix")
    ij = i.join(p, "product_id", "left").join(s, "seller_id", "left")
    basket = ij.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_distinct("seller_id").alias("n_sellers"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.sum("w").alias("weight_sum"),
        F.sum("vol").alias("volume_sum"),
        F.max("photos").alias("photos_max"),
        F.min("seller_state").alias("seller_state"),
        F.min("seller_zip_code_prefix").alias("seller_prefix"),
        F.min("shipping_limit_date").alias("ship_limit"),
    )
    f = o.join(basket, "order_id", "left").join(c, "customer_id", "left")
    purchase = F.col("order_purchase_timestamp")
    return f.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
        F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
        # tree learners take no NULL or NaN: a missing value becomes -1
        F.coalesce((F.col("customer_state") == F.col("seller_state")).cast("double"), F.lit(-1.0)).alias("same_state"),
        F.coalesce(calendar_days("order_estimated_delivery_date", "order_purchase_timestamp").cast("double"), F.lit(-1.0)).alias("promised_days"),
        F.coalesce(F.timestamp_diff("HOUR", purchase, F.col("ship_limit")) / 24.0, F.lit(-1.0)).alias("ship_limit_days"),
        F.coalesce(F.month(purchase).cast("double"), F.lit(-1.0)).alias("month"),
        F.coalesce(F.dayofweek(purchase).cast("double"), F.lit(-1.0)).alias("weekday"),
        F.coalesce(F.hour(purchase).cast("double"), F.lit(-1.0)).alias("hour"),
        F.coalesce((F.year(purchase) * 12 + F.month(purchase)).cast("double"), F.lit(-1.0)).alias("month_index"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("n_items", "n_sellers", "price_sum", "freight_sum", "weight_sum", "volume_sum", "photos_max")],
    )


NUMERIC = ["same_state", "promised_days", "ship_limit_days", "month", "weekday", "hour", "month_index", "n_items", "n_sellers", "price_sum", "freight_sum", "weight_sum", "volume_sum", "photos_max"]


def _encoders(cats: list[str]):
    if not cats:
        return [], None
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    ohe = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep")
    return idx, ohe


def _tabular_pipeline(numeric: list[str], cats: list[str], learner) -> Pipeline:
    idx, ohe = _encoders(cats)
    assemble = VectorAssembler(inputCols=[*numeric, *[f"{c}_oh" for c in cats]], outputCol="features", handleInvalid="keep")
    return Pipeline(stages=[*idx, *([ohe] if ohe else []), assemble, learner])


def _probability(name: str) -> Column:
    return vector_to_array(F.col("probability"))[1].alias(name)


def late_delivery_model(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, p_late`` for held-out delivered orders: probability of arriving after the estimate."""
    f = order_features(orders, items, customers, sellers, products)
    labelled = f.where(
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).withColumn("label", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double"))
    model = _tabular_pipeline(NUMERIC, ["customer_state", "seller_state"], GBTClassifier(maxIter=40, maxDepth=4, seed=7)).fit(
        labelled.where(~held_out("order_id"))
    )
    return model.transform(labelled.where(held_out("order_id"))).select("order_id", _probability("p_late"))


def delivery_days_regression(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id, predicted_days`` for held-out delivered orders: calendar days purchase -> delivery.

    Gradient-boosted trees with absolute loss, so predictions track the
    conditional median that absolute error rewards.
    """
    f = order_features(orders, items, customers, sellers, products)
    labelled = f.withColumn("label", calendar_days("order_delivered_customer_date", "order_purchase_timestamp").cast("double")).where(
        F.col("label").isNotNull() & (F.col("label") >= 0)
    )
    learner = GBTRegressor(maxIter=40, maxDepth=4, seed=7, lossType="absolute")
    model = _tabular_pipeline(NUMERIC, ["customer_state", "seller_state"], learner).fit(labelled.where(~held_out("order_id")))
    return model.transform(labelled.where(held_out("order_id"))).select("order_id", F.col("prediction").alias("predicted_days"))


def negative_review_model(reviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """``review_id, order_id, p_negative`` for held-out reviews, from order and delivery facts (not text)."""
    o = clean.clean_orders(orders)
    basket = clean.clean_items(items).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_items"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("price_sum"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight_sum"),
        F.count_distinct("seller_id").cast("double").alias("n_sellers"),
    )
    def days(a, b):
        return F.coalesce(calendar_days(a, b).cast("double"), F.lit(-999.0))
    facts = o.join(basket, "order_id", "left").select(
        "order_id",
        F.coalesce("order_status", F.lit("?")).alias("order_status"),
        days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
        days("order_delivered_customer_date", "order_estimated_delivery_date").alias("days_vs_estimate"),
        days("order_estimated_delivery_date", "order_purchase_timestamp").alias("promised_days"),
        days("order_approved_at", "order_purchase_timestamp").alias("approve_days"),
        days("order_delivered_carrier_date", "order_purchase_timestamp").alias("carrier_days"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("undelivered"),
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double").alias("late"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("n_items", "price_sum", "freight_sum", "n_sellers")],
    ).fillna({"late": 0.0})
    r = clean.clean_reviews(reviews).where(F.col("review_score").isNotNull()).select("review_id", "order_id", "review_score")
    labelled = r.join(facts, "order_id").withColumn("label", (F.col("review_score") <= 2).cast("double"))
    numeric = ["delivery_days", "days_vs_estimate", "promised_days", "approve_days", "carrier_days", "undelivered", "late", "n_items", "price_sum", "freight_sum", "n_sellers"]
    model = _tabular_pipeline(numeric, ["order_status"], GBTClassifier(maxIter=40, maxDepth=4, seed=7)).fit(labelled.where(~held_out("order_id")))
    return model.transform(labelled.where(held_out("order_id"))).select("review_id", "order_id", _probability("p_negative"))


# Accented letters of Portuguese text and their plain forms, position by position.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
PLAIN = "aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN"


def normalized_text(*cols: str) -> Column:
    """Title and message joined, lower-cased, accents removed and spacing collapsed."""
    text = F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    return F.trim(F.regexp_replace(F.lower(F.translate(text, ACCENTED, PLAIN)), r"\s+", " "))


def review_text_sentiment(reviews: DataFrame) -> DataFrame:
    """``review_id, order_id, p_negative`` for held-out reviews, from title and message text only.

    Words and word pairs are hashed into term frequencies, weighted by IDF
    and fed to a logistic regression.
    """
    r = clean.clean_reviews(reviews).where(F.col("review_score").isNotNull() & F.col("review_comment_message").isNotNull())
    r = r.select(
        "review_id", "order_id", normalized_text("review_comment_title", "review_comment_message").alias("text"),
        (F.col("review_score") <= 2).cast("double").alias("label"),
    )
    pipe = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^a-z0-9!?]+", toLowercase=False),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf1", numFeatures=1 << 16),
            HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=1 << 16),
            IDF(inputCol="tf1", outputCol="idf1"),
            IDF(inputCol="tf2", outputCol="idf2"),
            VectorAssembler(inputCols=["idf1", "idf2"], outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0),
        ]
    )
    model = pipe.fit(r.where(~held_out("review_id")))
    return model.transform(r.where(held_out("review_id"))).select("review_id", "order_id", _probability("p_negative"))


def repurchase_model(orders: DataFrame, customers: DataFrame, payments: DataFrame, horizon_days: int = 180) -> DataFrame:
    """``order_id, customer_unique_id, p_repurchase, label`` for held-out purchases.

    A purchase is labelled 1 when the same person orders again within
    ``horizon_days`` after it; only purchases at least ``horizon_days`` before
    the last purchase in the data are labelled, so every label is observed.
    """
    persons = customers.select("customer_id", "customer_unique_id").where(F.col("customer_unique_id").isNotNull()).distinct()
    o = clean.clean_orders(orders).join(persons, "customer_id").where(F.col("order_purchase_timestamp").isNotNull())
    paid = clean.clean_payments(payments).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"), F.max("payment_installments").cast("double").alias("installments")
    )
    w = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    o = o.withColumn("next_purchase", F.lead("order_purchase_timestamp").over(w)).withColumn(
        "prior_orders", (F.row_number().over(w) - 1).cast("double")
    )
    end = o.agg(F.max("order_purchase_timestamp")).collect()[0][0]
    cutoff = F.lit(end) - F.expr(f"INTERVAL {horizon_days} DAYS")
    gap = F.timestamp_diff("DAY", F.col("order_purchase_timestamp"), F.col("next_purchase"))
    f = o.join(paid, "order_id", "left").where(F.col("order_purchase_timestamp") <= cutoff).select(
        "order_id",
        "customer_unique_id",
        F.coalesce("order_status", F.lit("?")).alias("order_status"),
        F.coalesce(F.col("paid"), F.lit(0.0)).alias("paid"),
        F.coalesce(F.col("installments"), F.lit(0.0)).alias("installments"),
        "prior_orders",
        F.month("order_purchase_timestamp").cast("double").alias("month"),
        F.coalesce(calendar_days("order_delivered_customer_date", "order_purchase_timestamp").cast("double"), F.lit(-1.0)).alias("delivery_days"),
        F.coalesce((F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).cast("double"), F.lit(0.0)).alias("late"),
        (gap.isNotNull() & (gap <= horizon_days)).cast("double").alias("label"),
    )
    model = _tabular_pipeline(["paid", "installments", "prior_orders", "month", "delivery_days", "late"], ["order_status"], GBTClassifier(maxIter=30, maxDepth=4, seed=7)).fit(
        f.where(~held_out("order_id"))
    )
    return model.transform(f.where(held_out("order_id"))).select("order_id", "customer_unique_id", _probability("p_repurchase"), "label")


def category_demand_forecast(items: DataFrame, orders: DataFrame, products: DataFrame, translation: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """``category, day, forecast_items`` for the ``horizon`` days after the last purchase day.

    A weekday profile per category: the mean item count on that weekday over
    the last ``weeks`` weeks (days without items count as zero), scaled by the
    ratio of the last four weeks to the whole window to follow a trend.
    """
    cats = clean.english_category(products, translation)
    o = clean.clean_orders(orders).select("order_id", F.to_date("order_purchase_timestamp").alias("day")).where(F.col("day").isNotNull())
    daily = clean.item_categories(clean.clean_items(items), cats).join(o, "order_id").groupBy("category", "day").agg(
        F.count(F.lit(1)).alias("n")
    )
    end = o.agg(F.max("day")).collect()[0][0]
    start = F.date_sub(F.lit(end), weeks * 7 - 1)
    recent = daily.where(F.col("day") >= start)
    profile = recent.groupBy("category", F.dayofweek("day").alias("wd")).agg((F.sum("n") / F.lit(float(weeks))).alias("base"))
    trend = recent.groupBy("category").agg(
        (
            F.sum(F.when(F.col("day") > F.date_sub(F.lit(end), 28), F.col("n")).otherwise(0)) / F.lit(4.0)
            / F.nullif(F.sum("n") / F.lit(float(weeks)), F.lit(0.0))
        ).alias("trend")
    )
    horizon_days = daily.select("category").distinct().select(
        "category", F.explode(F.sequence(F.date_add(F.lit(end), 1), F.date_add(F.lit(end), horizon))).alias("day")
    )
    f = horizon_days.join(
        profile.withColumnRenamed("wd", "pwd"), (horizon_days["category"] == profile["category"]) & (F.dayofweek(horizon_days["day"]) == F.col("pwd")), "left"
    ).select(horizon_days["category"], horizon_days["day"], F.coalesce("base", F.lit(0.0)).alias("base"))
    f = f.join(trend, "category", "left")
    return f.select(
        "category",
        "day",
        (F.col("base") * F.least(F.lit(2.0), F.coalesce(F.col("trend"), F.lit(1.0)))).alias("forecast_items"),
    )

