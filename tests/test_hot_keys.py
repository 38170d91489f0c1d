"""No task gets most of the rows when one key holds most of them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake.plans import facts, metrics, serving
from martlake.session import ADAPTIVE_SETTINGS

ROWS = 40_000
# Small enough that the tables made up here count as large.
SETTINGS = ADAPTIVE_SETTINGS | {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k"}


@pytest.fixture
def small_tasks(spark):
    before = {k: spark.conf.get(k) if k != "spark.sql.adaptive.autoBroadcastJoinThreshold" else None for k in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def largest_share(df) -> float:
    tasks = Counter(r["task"] for r in df.withColumn("task", F.spark_partition_id()).collect())
    assert sum(tasks.values()) == ROWS
    return max(tasks.values()) / ROWS


def mostly_one(name: str):
    """One value for nine rows of ten, 500 others for the rest."""
    return F.when(F.col("id") % 10 > 0, F.lit("hot")).otherwise(F.concat(F.lit(name), (F.col("id") % 5000).cast("string")))


def test_a_buyer_with_most_lines(spark, small_tasks):
    rows = spark.range(0, ROWS, 1, 16).select(
        F.sha2(F.col("id").cast("string"), 256).alias("order_id"), F.lit(1).alias("order_item_id"), mostly_one("b").alias("customer_id"),
        F.lit("s").alias("seller_id"), F.lit("p").alias("product_id"), F.lit(5.0).alias("price"), F.lit(1.0).alias("freight_value"),
        F.lit("delivered").alias("order_status"), F.lit("2026-01-01").cast("timestamp_ntz").alias("order_purchase_timestamp"))
    assert largest_share(metrics.customer_segments(rows)) < 0.5
    assert largest_share(serving.enrich_facts(rows)) < 0.5


def test_a_seller_with_most_lines(spark, small_tasks):
    ids = spark.range(0, ROWS, 1, 16)
    order = F.sha2(F.col("id").cast("string"), 256).alias("order_id")
    stamp = lambda c: F.lit("2026-01-01").cast("timestamp_ntz").alias(c)
    orders = ids.select(order, F.lit("c").alias("customer_id"), F.lit("delivered").alias("order_status"), stamp("order_purchase_timestamp"),
                        stamp("order_delivered_customer_date"))
    lines = ids.select(order, F.lit(1).alias("order_item_id"), F.concat(F.lit("p"), (F.col("id") % 997).cast("string")).alias("product_id"),
                       mostly_one("s").alias("seller_id"), F.lit(5.0).alias("price"), F.lit(1.0).alias("freight_value"))
    products = spark.range(997).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"), F.lit("x").alias("product_category_name"))
    empty = lambda schema: spark.createDataFrame([], schema)
    found = facts.order_facts(
        orders, lines, products, lines.select("seller_id").distinct().checkpoint().repartition(3),
        spark.createDataFrame([("c", "p", "1", "XX", "y")], "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
                                                            "customer_state string, customer_city string"),
        empty("geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string"),
        empty("order_id string, review_id string, review_score int"),
        empty("order_id string, payment_sequential int, payment_type string, payment_value double"))
    assert largest_share(found) < 0.5
