"""Late deliveries: learn from past orders which orders will arrive late, and score later ones.

Every feature is known when the order is placed.  How often a seller was late
counts only deliveries of learning orders that had arrived by the day before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlake.operators.joins import left_join_on
from martlake.plans.facts import one_buyer_per_id
from martlake.session import fresh_dir
from martlake.sources.extracts import Extracts

CUTOFF = dt.datetime(2026, 7, 1)
FEATURES = ["promised_days", "promised_weeks_squared", "hour", "weekend", "lines", "price", "freight", "weight", "far", "seller_late"]
# A seller's late share counts as if so many average orders came before it.
PRIOR_ORDERS = 20


def delivered_orders(orders: DataFrame) -> DataFrame:
    """One row per delivered order: the latest delivery, then the earliest purchase, then the earliest estimate."""
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    before = lambda c: F.timestamp_diff("MICROSECOND", F.col(c), epoch)
    rank = F.struct("order_delivered_customer_date", before("order_purchase_timestamp"), before("order_estimated_delivery_date"),
                    F.col("customer_id").isNotNull(), "customer_id")
    row = F.struct("customer_id", F.col("order_purchase_timestamp").alias("purchased"),
                   F.col("order_delivered_customer_date").alias("delivered"), F.col("order_estimated_delivery_date").alias("promised"))
    rows = orders.where("order_delivered_customer_date is not null").groupBy("order_id").agg(F.max_by(row, rank).alias("row"))
    return rows.select("order_id", "row.*").withColumn("was_late", F.to_date("delivered") > F.to_date("promised"))


def basket_features(lines: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Lines, price, freight and weight of each order, with the seller of its first line and that seller's state."""
    lines = lines.groupBy("order_id", "order_item_id").agg(*[F.first(c).alias(c) for c in (
        "product_id", "seller_id", "price", "freight_value")])
    lines = lines.join(products.select("product_id", "product_weight_g"), "product_id", "left")
    baskets = lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum("product_weight_g").alias("weight"), F.min_by("seller_id", "order_item_id").alias("seller_id"))
    return baskets.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")


def seller_history(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """``seller_id``, ``day``, ``seen`` and ``late``: deliveries of learning orders before each day on which the seller got an order."""
    arrived = orders.where(F.col("purchased") < cutoff).select(
        "seller_id", F.to_date("delivered").alias("day"), F.lit(1).alias("seen"), F.col("was_late").cast("int").alias("late"))
    asked = orders.select("seller_id", F.to_date("purchased"), F.lit(0), F.lit(0))
    days = arrived.union(asked).groupBy("seller_id", "day").agg(F.sum("seen").alias("seen"), F.sum("late").alias("late"))
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return days.select("seller_id", "day", F.sum("seen").over(earlier).alias("seen"), F.sum("late").over(earlier).alias("late"))


def order_features(orders: DataFrame, lines: DataFrame, products: DataFrame, sellers: DataFrame, buyers: DataFrame,
                   cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """``order_id``, ``purchased``, ``was_late`` and ``FEATURES`` (never NULL) for every delivered order."""
    rows = delivered_orders(orders).join(basket_features(lines, products, sellers), "order_id", "left")
    rows = left_join_on(rows, one_buyer_per_id(buyers).select(F.col("customer_id").alias("buyer"), "customer_state"),
                        "customer_id", "buyer").drop("buyer")
    past = seller_history(rows, cutoff)
    rows = rows.withColumn("day", F.to_date("purchased")).join(past, ["seller_id", "day"], "left")
    share = F.avg(F.when(F.col("purchased") < cutoff, F.col("was_late").cast("double")))
    rows = rows.join(F.broadcast(rows.agg(F.coalesce(share, F.lit(0.0)).alias("usual"))))  # one row
    known = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("double")
    days = F.datediff("promised", "purchased").cast("double")
    return rows.select(
        "order_id", "purchased", "was_late", days.alias("promised_days"), F.pow(days / 7, 2).alias("promised_weeks_squared"),
        F.hour("purchased").cast("double").alias("hour"), (F.weekday("purchased") >= 5).cast("double").alias("weekend"),
        known("lines").alias("lines"), F.log1p(F.greatest(known("price"), F.lit(0.0))).alias("price"),
        F.log1p(F.greatest(known("freight"), F.lit(0.0))).alias("freight"), F.log1p(F.greatest(known("weight"), F.lit(0.0))).alias("weight"),
        F.coalesce((F.col("seller_state") != F.col("customer_state")).cast("double"), F.lit(0.5)).alias("far"),
        ((known("late") + PRIOR_ORDERS * F.col("usual")) / (known("seen") + PRIOR_ORDERS)).alias("seller_late"))


def score_late_orders(orders: DataFrame, cutoff: dt.datetime = CUTOFF, model_path: str | None = None) -> DataFrame:
    """Learn from orders purchased before ``cutoff``; ``order_id``, ``was_late`` and ``late_probability`` of the others.

    ``orders`` comes from ``order_features`` and is read several times.  The
    model is a logistic regression, saved to ``model_path`` if given.  If the
    learning orders were all late or all in time, their share is the
    prediction; without any it is 0.5.
    """
    known = orders.where(F.col("purchased") < cutoff).withColumn("label", F.col("was_late").cast("double"))
    later = orders.where(F.col("purchased") >= cutoff)
    share = known.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return later.select("order_id", "was_late", F.lit(0.5 if share is None else share).alias("late_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(vectors.transform(known))
    if model_path:
        model.save(model_path)
    scored = model.transform(vectors.transform(later))
    return scored.select("order_id", "was_late", vector_to_array("probability")[1].alias("late_probability"))


def evaluate(scored: DataFrame, learnt_share: float) -> DataFrame:
    """One row: scored orders, their mean squared error, and that of ``learnt_share`` as a constant prediction."""
    late = F.col("was_late").cast("double")
    return scored.agg(F.count("*").alias("orders"), F.avg(F.pow(F.col("late_probability") - late, 2)).alias("error"),
                      F.avg(F.pow(F.lit(learnt_share) - late, 2)).alias("constant_error"))


def run_late_delivery_model(spark: SparkSession, base: str) -> DataFrame:
    """Score the later orders of the extracts; features, model, scores and the ``report`` of their error lie in the work folder."""
    x, folder = Extracts(spark, base), fresh_dir(spark, "late-deliveries")
    order_features(x.shop_orders, x.order_lines, x.products, x.merchants, x.buyers).write.parquet(f"{folder}/features")
    orders = spark.read.parquet(f"{folder}/features")
    score_late_orders(orders, model_path=f"{folder}/model").write.parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    share = orders.where(F.col("purchased") < CUTOFF).agg(F.avg(F.col("was_late").cast("double"))).first()[0]
    evaluate(scored, 0.5 if share is None else share).write.json(f"{folder}/report")
    return scored
