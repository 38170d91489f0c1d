"""Bronze, silver and gold lake layers over the marketplace extracts.

* bronze: each source copied as CSV with a header under its own name;
* silver: orders cleaned (exact repeats and all-NULL rows removed, stamps
  cut to dates), left-joined to buyers, payments, lines, products, sellers
  and category names, with delivery measures added; written as Parquet;
* gold: a schema with a view over all silver rows and one over delivered
  rows, and the delivered view exported as a Snappy Parquet table.

Silver is built from the bronze files, read back with the sources' declared
schemas, so every layer depends only on the one below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.functions.dates import truncate_to_date
from martlake.functions.features import delivery_metrics
from martlake.operators.joins import bounded_broadcast
from martlake.operators.quality import clean_rows
from martlake.operators.relational import dedupe_column_names
from martlake.session import fresh_dir, unique_name
from martlake.sinks.tables import gold_export, gold_views
from martlake.sources.documents import document_scan, document_write
from martlake.sources.extracts import Extracts

LAKE_SOURCES = ("shop_orders", "buyers", "order_payments", "order_lines", "products",
                "merchants", "category_names")

ORDER_STAMPS = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                "order_delivered_customer_date", "order_estimated_delivery_date"]

SILVER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                  "order_delivered_customer_date", "order_estimated_delivery_date",
                  "delivery_days", "actual_delivery_time", "estimated_delivery_time", "delay",
                  "delay_time", "payment_sequential", "order_item_id", "product_id", "seller_id",
                  "product_category_name", "product_category_name_english"]

# CSV options under which bronze holds the sources exactly: microsecond stamps,
# spaces around text kept, line breaks inside quotes, and NULL told from empty text.
CSV_LAKE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
                    "multiLine": True, "nullValue": "\\N", "escape": '"', "quoteAll": True}

# A file with line breaks in its fields is read by one task, so its size is bounded.
ROWS_PER_BRONZE_FILE = 1_000_000


def land_bronze(sources: dict[str, DataFrame], bronze: str) -> dict[str, str]:
    """Copy each source as CSV with a header to ``bronze/<name>``."""
    paths = {}
    for name, df in sources.items():
        paths[name] = f"{bronze}/{name}"
        _land(df, paths[name])
    return paths


def _land(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite")
     .options(header=True, maxRecordsPerFile=ROWS_PER_BRONZE_FILE, **CSV_LAKE_OPTIONS).csv(path))


def read_bronze(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(header=True, **CSV_LAKE_OPTIONS).csv(path)


def silver_orders(orders: DataFrame, buyers: DataFrame, payments: DataFrame, lines: DataFrame,
                  products: DataFrame, sellers: DataFrame, categories: DataFrame) -> DataFrame:
    """Cleaned orders joined left to every side table, one column per name."""
    cleaned = truncate_to_date(clean_rows(orders), ORDER_STAMPS)
    joined = (cleaned
              .join(buyers, "customer_id", "left")
              .join(payments, "order_id", "left")
              .join(lines, "order_id", "left")
              .join(products, "product_id", "left")
              .join(sellers, "seller_id", "left")
              .join(bounded_broadcast(categories), "product_category_name", "left"))
    return delivery_metrics(dedupe_column_names(joined)).select(*SILVER_COLUMNS)


def build_lake(spark: SparkSession, sources: dict[str, DataFrame], lake: str,
               gold_schema: str) -> dict[str, str]:
    """Run bronze, silver and gold; returns the names and paths it made."""
    bronze = land_bronze({name: sources[name] for name in LAKE_SOURCES}, f"{lake}/bronze")
    b = {name: read_bronze(spark, bronze[name], sources[name].schema) for name in LAKE_SOURCES}
    silver_path = f"{lake}/silver/orders"
    silver = silver_orders(b["shop_orders"], b["buyers"], b["order_payments"], b["order_lines"],
                           b["products"], b["merchants"], b["category_names"])
    silver.write.mode("overwrite").parquet(silver_path)

    gold_all, gold_delivered = gold_views(spark, gold_schema, silver_path,
                                          location=f"{lake}/gold/{gold_schema}.db")
    export_path = f"{lake}/gold/orders_delivered"
    gold_export(spark, gold_delivered, f"{gold_schema}.orders_delivered_export", export_path)
    return {"silver": silver_path, "gold_all": gold_all, "gold_delivered": gold_delivered,
            "gold_export": f"{gold_schema}.orders_delivered_export", "export_path": export_path,
            **{f"bronze_{k}": v for k, v in bronze.items()}}


def _lake_from_extracts(spark: SparkSession, base: str) -> dict[str, str]:
    x = Extracts(spark, base)
    return build_lake(spark, {n: x.table(n) for n in LAKE_SOURCES}, fresh_dir(spark, "lake"),
                      unique_name("gold"))


def run_medallion_lake(spark: SparkSession, base: str) -> DataFrame:
    """Build the lake under the work folder; returns the silver rows."""
    made = _lake_from_extracts(spark, base)
    return spark.read.parquet(made["silver"])


def run_gold_delivered_orders(spark: SparkSession, base: str) -> DataFrame:
    """Build the lake under the work folder; returns the gold delivered view."""
    made = _lake_from_extracts(spark, base)
    return spark.table(made["gold_delivered"]).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp", "delay",
        "delay_time", "order_item_id", "product_id")


def category_document_roundtrip(spark: SparkSession, lookup: DataFrame,
                                target: str) -> DataFrame:
    """Write the category lookup as documents and read them back without ids."""
    document_write(lookup, target, mode="overwrite")
    return document_scan(spark, target,
                         "product_category_name string, product_category_name_english string")


def run_category_document_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """The category lookup written as documents under the work folder and read back without ids."""
    return category_document_roundtrip(spark, Extracts(spark, base).category_names,
                                       fresh_dir(spark, "category-docs"))


# DuckDB statements of the jobs above, used as test oracles.
MEDALLION_LAKE_SQL = """
WITH o AS (
  SELECT order_id, customer_id, order_status,
         CAST(order_purchase_timestamp AS DATE) AS order_purchase_timestamp,
         CAST(order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
         CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
         CAST(order_approved_at AS DATE) AS a, CAST(order_delivered_carrier_date AS DATE) AS c
  FROM (SELECT DISTINCT * FROM shop_orders)
  WHERE NOT (order_id IS NULL AND customer_id IS NULL AND order_status IS NULL
             AND order_purchase_timestamp IS NULL AND order_approved_at IS NULL
             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL
             AND order_estimated_delivery_date IS NULL)),
j AS (
  SELECT o.*, p.payment_sequential, l.order_item_id, l.product_id, l.seller_id,
         pr.product_category_name, cn.product_category_name_english,
         CAST(o.order_delivered_customer_date - o.order_purchase_timestamp AS INTEGER) AS act,
         CAST(o.order_estimated_delivery_date - o.order_purchase_timestamp AS INTEGER) AS est
  FROM o
  LEFT JOIN buyers b ON b.customer_id = o.customer_id
  LEFT JOIN order_payments p ON p.order_id = o.order_id
  LEFT JOIN order_lines l ON l.order_id = o.order_id
  LEFT JOIN products pr ON pr.product_id = l.product_id
  LEFT JOIN merchants m ON m.seller_id = l.seller_id
  LEFT JOIN category_names cn ON cn.product_category_name = pr.product_category_name)
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
       order_delivered_customer_date, order_estimated_delivery_date,
       CASE WHEN order_status = 'delivered' THEN act END AS delivery_days,
       act AS actual_delivery_time, est AS estimated_delivery_time, act > est AS delay,
       act - est AS delay_time, payment_sequential, order_item_id, product_id, seller_id,
       product_category_name, product_category_name_english
FROM j
"""

GOLD_DELIVERED_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, delay, delay_time,
       order_item_id, product_id
FROM ({MEDALLION_LAKE_SQL}) WHERE order_status = 'delivered'
"""

CATEGORY_DOCUMENT_ROUNDTRIP_SQL = """
SELECT product_category_name, product_category_name_english FROM category_names
"""
