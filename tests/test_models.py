"""Trained reports: late deliveries and buyer clusters."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlake.plans import late_deliveries
from martlake.sources.extracts import Extracts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_orders_are_predicted_better_than_by_their_share(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    scored = late_deliveries.run_late_delivery_model(spark, base)
    orders = spark.read.parquet(f"{base}/shop_orders.parquet").where("order_delivered_customer_date is not null")
    first = Window.partitionBy("order_id").orderBy(F.desc("order_delivered_customer_date"), "order_purchase_timestamp",
                                                   "order_estimated_delivery_date")
    orders = orders.withColumn("n", F.row_number().over(first)).where("n = 1").withColumn(
        "late", F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date"))
    later = orders.where(F.col("order_purchase_timestamp") >= late_deliveries.CUTOFF).select("order_id", "late")
    assert sorted(map(tuple, scored.select("order_id", "was_late").collect())) == sorted(map(tuple, later.collect()))
    assert scored.where("late_probability is null or late_probability < 0 or late_probability > 1").isEmpty()
    learnt = orders.where(F.col("order_purchase_timestamp") < late_deliveries.CUTOFF).agg(F.avg(F.col("late").cast("int"))).first()[0]
    report = late_deliveries.evaluate(scored, learnt).first()
    assert report["error"] <= 0.9 * report["constant_error"]


def test_no_later_outcome_reaches_a_prediction(spark, sf001):
    """Other statuses, stamps and delivery dates of the scored orders change nothing."""
    x = Extracts(spark, sf001)

    def scores(orders):
        features = late_deliveries.order_features(orders, x.order_lines, x.products, x.merchants, x.buyers).checkpoint()
        rows = late_deliveries.score_late_orders(features)
        return {r["order_id"]: r["late_probability"] for r in rows.collect()}

    later = F.col("order_purchase_timestamp") >= late_deliveries.CUTOFF
    moved = F.when(F.xxhash64("order_id") % 2 == 0, F.col("order_purchase_timestamp")).otherwise(
        F.col("order_delivered_customer_date") + F.expr("INTERVAL 90 DAYS"))
    other = x.shop_orders.withColumns({
        "order_delivered_customer_date": F.when(later & F.col("order_delivered_customer_date").isNotNull(), moved).otherwise(
            F.col("order_delivered_customer_date")),
        "order_status": F.lit("?"), "order_approved_at": F.lit(None).cast("timestamp_ntz"),
        "order_delivered_carrier_date": F.lit(None).cast("timestamp_ntz")})
    before, after = scores(x.shop_orders), scores(other)
    assert before.keys() == after.keys() and before
    assert all(after[k] == pytest.approx(v, abs=1e-6) for k, v in before.items())


def test_orders_without_examples_get_a_constant(spark, sf001):
    x = Extracts(spark, sf001)
    orders = x.shop_orders.where(F.col("order_purchase_timestamp") >= late_deliveries.CUTOFF)
    features = late_deliveries.order_features(orders, x.order_lines, x.products, x.merchants, x.buyers)
    assert {r[0] for r in late_deliveries.score_late_orders(features).select("late_probability").collect()} == {0.5}
