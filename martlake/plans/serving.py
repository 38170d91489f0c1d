"""Serving layer: enriched order facts published as Parquet, a table and CSV.

The facts are computed once and written as Parquet; the catalog table is
defined over those files and the CSV copy is read from them, so the join
chain is never recomputed for the extra outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates, features
from martlake.functions.numeric import cents, half_up_mean
from martlake.plans.facts import facts_from_extracts, over_facts
from martlake.plans.metrics import segment_of
from martlake.session import fresh_dir, stored, unique_name
from martlake.sinks.files import csv_write, csv_write_single, parquet_write
from martlake.sinks.tables import external_parquet_table

SERVING_COLUMNS = ["order_id", "order_item_id", "customer_id", "seller_id", "product_id",
                   "price", "freight_value", "is_delivered", "is_cancelled", "order_revenue",
                   "customer_segment", "purchase_hour", "day_type"]

DELIVERED_EXPORT_SCHEMA = "order_id string, order_item_id int, customer_id string, price double"


def enrich_facts(facts: DataFrame, high: float = 1200, mid: float = 500,
                 materialize: bool = True) -> DataFrame:
    """Add flags, line revenue, the buyer's value segment, purchase hour and
    day type to item-grain facts.

    The facts feed both the per-buyer means and the rows, so they are first
    checkpointed to the shared work folder and the join chain runs once.  The
    means are written out as well, so that a buyer with very many lines can be
    split over several tasks.
    """
    if materialize:
        facts = facts.select("order_id", "order_item_id", "customer_id", "seller_id",
                             "product_id", "price", "freight_value", "order_status",
                             "order_purchase_timestamp").checkpoint()
    means = (facts.groupBy("customer_id")
             .agg(F.sum(cents("price")).alias("_cents"), F.count("price").alias("_priced"))
             .select("customer_id", half_up_mean("_cents", "_priced").alias("_avg_price")))
    if materialize:
        means = stored(means, "buyer-means")
    ts = F.col("order_purchase_timestamp")
    return (features.status_flags(facts.join(means, "customer_id", "left"))
            .withColumns({
                "order_revenue": features.line_revenue(),
                "customer_segment": segment_of(F.col("_avg_price"), high, mid),
                "purchase_hour": dates.hour_of_day(ts),
                "day_type": dates.day_type(ts),
            })
            .select(*SERVING_COLUMNS))


def publish_serving(spark: SparkSession, facts: DataFrame, folder: str,
                    table: str | None = None) -> DataFrame:
    """Write enriched facts as Parquet, define a table over it and write a CSV
    copy with a header.  Returns the published Parquet."""
    parquet_path, csv_path = f"{folder}/parquet", f"{folder}/csv"
    parquet_write(enrich_facts(facts), parquet_path)
    published = spark.read.parquet(parquet_path)
    external_parquet_table(spark, table or unique_name("order_facts_serving"), parquet_path)
    csv_write(published, csv_path, mode="overwrite")
    return published


def delivered_csv_export(spark: SparkSession, facts: DataFrame, folder: str) -> DataFrame:
    """Delivered fact rows as one pipe-delimited CSV file with a header.

    One task writes the file, so this is meant for extracts a downstream
    tool needs as a single file.  Returns the file read back.
    """
    rows = (facts.where(F.col("order_status") == "delivered")
            .select("order_id", "order_item_id", "customer_id", "price"))
    csv_write_single(rows.repartition(1), folder, sep="|")
    return spark.read.schema(DELIVERED_EXPORT_SCHEMA).options(header=True, sep="|").csv(folder)


def fact_partitioned_write(spark: SparkSession, facts: DataFrame, folder: str) -> DataFrame:
    """Facts as Parquet in one sub-folder per purchase year and month.

    Rows are gathered by month and large months split by their size, so a
    peak month neither lands in one task nor leaves one file per task in
    every folder.  Overwrite replaces earlier output.  Returns the folder
    read back.
    """
    ts = F.col("order_purchase_timestamp")
    rows = facts.select("order_id", "order_item_id", "seller_id", "price",
                        F.year(ts).alias("year"), F.month(ts).alias("month"))
    rows = rows.hint("rebalance", F.col("year"), F.col("month"))
    parquet_write(rows, folder, mode="overwrite", partition_by=["year", "month"])
    return spark.read.parquet(folder).select("order_id", "order_item_id", "seller_id", "price",
                                             F.col("year").cast("int"), F.col("month").cast("int"))


def run_serving_job(spark: SparkSession, base: str) -> DataFrame:
    """Publish the enriched facts of the extracts under the work folder."""
    return publish_serving(spark, facts_from_extracts(spark, base), fresh_dir(spark, "serving"))


def run_delivered_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Delivered fact rows as one pipe-delimited CSV file under the work folder, read back."""
    return delivered_csv_export(spark, facts_from_extracts(spark, base),
                                fresh_dir(spark, "delivered-csv"))


def run_fact_partitioned_write(spark: SparkSession, base: str) -> DataFrame:
    """Facts written as Parquet by purchase year and month under the work folder, read back."""
    return fact_partitioned_write(spark, facts_from_extracts(spark, base),
                                  fresh_dir(spark, "facts-by-month"))


# DuckDB statements of the jobs above, used as test oracles.
SERVING_JOB_SQL = over_facts("""
WITH m AS (
  SELECT customer_id, CAST(sum(CAST(price AS DECIMAL(18,2)) * 100) AS BIGINT) AS c,
         count(price) AS n
  FROM order_facts GROUP BY customer_id),
a AS (SELECT customer_id,
             CASE WHEN n > 0 THEN sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 END AS p
      FROM m)
SELECT f.order_id, f.order_item_id, f.customer_id, f.seller_id, f.product_id, f.price,
       f.freight_value,
       CAST(CASE WHEN f.order_status = 'delivered' THEN 1 ELSE 0 END AS INTEGER) AS is_delivered,
       CAST(CASE WHEN f.order_status = 'canceled' THEN 1 ELSE 0 END AS INTEGER) AS is_cancelled,
       f.price + f.freight_value AS order_revenue,
       CASE WHEN a.p >= 1200 THEN 'High_Value' WHEN a.p >= 500 THEN 'Medium_value'
            ELSE 'Low_value' END AS customer_segment,
       CAST(hour(f.order_purchase_timestamp) AS INTEGER) AS purchase_hour,
       CASE WHEN dayofweek(f.order_purchase_timestamp) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
         AS day_type
FROM order_facts f LEFT JOIN a USING (customer_id)
""")

DELIVERED_CSV_EXPORT_SQL = over_facts("""
SELECT order_id, order_item_id, customer_id, price FROM order_facts WHERE order_status = 'delivered'
""")

FACT_PARTITIONED_WRITE_SQL = over_facts("""
SELECT order_id, order_item_id, seller_id, price,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month
FROM order_facts
""")
