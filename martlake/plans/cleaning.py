"""Cleaning job and order details.

The cleaning job drops orders missing a key, marks undelivered orders with
the delivery text '9999-12-31', imputes missing payment values with the mean,
relabels payment types, joins orders to their lines, payments and buyers,
and writes the order details, the products with a size class, and the lines
inside the exact 1%-99% price range, each to its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.features import PAYMENT_LABELS, recode, size_category
from martlake.operators import quality
from martlake.plans.facts import latest_order_rows, one_buyer_per_id
from martlake.session import fresh_dir, unique_name
from martlake.sinks.files import parquet_write
from martlake.sinks.tables import replace_table
from martlake.sources.extracts import Extracts

# Text that stands for "not delivered yet" in the delivered date column.
UNDELIVERED_DATE = "9999-12-31"

DETAIL_COLUMNS = ["order_id", "customer_id", "order_status", "purchase_date", "delivered_date",
                  "order_item_id", "product_id", "seller_id", "price", "payment_sequential",
                  "payment_type", "payment_value", "payment_value_imputed", "customer_city",
                  "customer_state"]

# Declared columns of the relational payments table.
PAYMENT_TABLE_COLUMNS = ("order_id VARCHAR(50), payment_sequential INT, payment_type VARCHAR(20), "
                         "payment_installments INT, payment_value FLOAT")


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with every key present, a purchase date and a delivered-date text."""
    kept = quality.drop_null_keys(orders, ["order_id", "customer_id", "order_status"])
    delivered = F.coalesce(F.date_format("order_delivered_customer_date", "yyyy-MM-dd"),
                           F.lit(UNDELIVERED_DATE))
    return kept.withColumns({"purchase_date": F.to_date("order_purchase_timestamp"),
                             "delivered_date": delivered})


def clean_payments(payments: DataFrame) -> DataFrame:
    """Payments with the mean-imputed value and display labels for the type."""
    imputed = quality.impute_mean(payments, "payment_value")
    return imputed.withColumn("payment_type", recode("payment_type", PAYMENT_LABELS))


def cleaned_order_details(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                          buyers: DataFrame) -> DataFrame:
    """Cleaned orders left-joined to lines and payments on order id, then to one
    buyer row per customer id."""
    o = clean_orders(orders).select("order_id", "customer_id", "order_status", "purchase_date",
                                    "delivered_date")
    line_cols = lines.select("order_id", "order_item_id", "product_id", "seller_id", "price")
    pay_cols = clean_payments(payments).select("order_id", "payment_sequential", "payment_type",
                                               "payment_value", "payment_value_imputed")
    b = one_buyer_per_id(buyers).select("customer_id", "customer_city", "customer_state")
    return (o.join(line_cols, "order_id", "left").join(pay_cols, "order_id", "left")
            .join(b, "customer_id", "left").select(*DETAIL_COLUMNS))


def cleaning_job(spark: SparkSession, orders: DataFrame, lines: DataFrame, payments: DataFrame,
                 buyers: DataFrame, products: DataFrame, out: str) -> dict[str, str]:
    """Write order details, sized products and trimmed lines under ``out``."""
    paths = {"order_details": f"{out}/order_details", "products": f"{out}/products",
             "trimmed_lines": f"{out}/trimmed_lines"}
    parquet_write(cleaned_order_details(orders, lines, payments, buyers), paths["order_details"])
    parquet_write(products.withColumn("size_category", size_category()), paths["products"])
    parquet_write(quality.trim_outliers(lines, "price", 0.01, 0.99), paths["trimmed_lines"])
    return paths


def order_details(orders: DataFrame, lines: DataFrame, payments: DataFrame,
                  buyers: DataFrame) -> DataFrame:
    """One order row per id, left-joined to its distinct lines, its distinct
    payments and its buyer."""
    o = latest_order_rows(orders).select("order_id", "customer_id", "order_status")
    line_cols = lines.distinct().select("order_id", "order_item_id", "price")
    pay_cols = payments.distinct().select("order_id", "payment_sequential", "payment_value")
    b = one_buyer_per_id(buyers).select("customer_id", "customer_city", "customer_state")
    return (o.join(line_cols, "order_id", "left").join(pay_cols, "order_id", "left")
            .join(b, "customer_id", "left")
            .select("order_id", "customer_id", "order_status", "order_item_id", "price",
                    "payment_sequential", "payment_value", "customer_city", "customer_state"))


def _bounded_text(col: str, limit: int):
    """The text of ``col``, failing the job when a value is longer than the
    declared ``VARCHAR(limit)`` (files written straight to the table folder
    bypass the table's own length check)."""
    text = F.col(col).cast("string")
    return F.when(F.length(text) > limit,
                  F.raise_error(F.lit(f"{col} longer than {limit} characters"))
                  ).otherwise(text).alias(col)


def replace_payments_table(spark: SparkSession, payments: DataFrame, table: str,
                           location: str | None = None) -> DataFrame:
    """Drop and recreate the typed payments table, then fill it with every payment row."""
    folder = replace_table(spark, table, PAYMENT_TABLE_COLUMNS, location)
    typed = payments.select(
        _bounded_text("order_id", 50), F.col("payment_sequential").cast("int"),
        _bounded_text("payment_type", 20), F.col("payment_installments").cast("int"),
        F.col("payment_value").cast("float"))
    if folder:
        typed.write.mode("append").parquet(folder)
        spark.catalog.refreshTable(table)
    else:
        typed.write.insertInto(table)
    return spark.table(table)


def run_cleaning_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the cleaning job into the work folder; returns the written order details."""
    x = Extracts(spark, base)
    paths = cleaning_job(spark, x.shop_orders, x.order_lines, x.order_payments, x.buyers,
                         x.products, fresh_dir(spark, "cleaned"))
    return spark.read.parquet(paths["order_details"])


def run_order_details(spark: SparkSession, base: str) -> DataFrame:
    """Orders left-joined to their distinct lines, distinct payments and buyer."""
    x = Extracts(spark, base)
    return order_details(x.shop_orders, x.order_lines, x.order_payments, x.buyers)


def run_db_table_replace(spark: SparkSession, base: str) -> DataFrame:
    """Replace a typed payments table under the work folder; returns its content."""
    return replace_payments_table(spark, Extracts(spark, base).order_payments,
                                  unique_name("payments"), fresh_dir(spark, "payments-table"))


# DuckDB statements of the jobs above, used as test oracles.
_BUYER_ONE_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    customer_city ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
    customer_state ASC NULLS LAST, customer_unique_id ASC NULLS LAST) AS rn
  FROM buyers) WHERE rn = 1
"""

CLEANING_JOB_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, order_status,
         CAST(order_purchase_timestamp AS DATE) AS purchase_date,
         coalesce(strftime(order_delivered_customer_date, '%Y-%m-%d'), '9999-12-31')
           AS delivered_date
  FROM shop_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL),
p AS (
  SELECT order_id, payment_sequential,
         CASE WHEN payment_type = 'boleto' THEN 'Bank Transfer'
              WHEN payment_type = 'credit_card' THEN 'Credit Card' ELSE payment_type END
           AS payment_type,
         payment_value,
         coalesce(payment_value, (SELECT avg(payment_value) FROM order_payments))
           AS payment_value_imputed
  FROM order_payments),
b AS ({_BUYER_ONE_SQL})
SELECT o.order_id, o.customer_id, o.order_status, o.purchase_date, o.delivered_date,
       l.order_item_id, l.product_id, l.seller_id, l.price, p.payment_sequential,
       p.payment_type, p.payment_value, p.payment_value_imputed, b.customer_city,
       b.customer_state
FROM o LEFT JOIN order_lines l ON l.order_id = o.order_id
LEFT JOIN p ON p.order_id = o.order_id
LEFT JOIN b ON b.customer_id = o.customer_id
"""

ORDER_DETAILS_SQL = f"""
WITH o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      order_delivered_customer_date DESC NULLS LAST, order_status DESC NULLS LAST,
      customer_id DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
      order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
      order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM shop_orders)) WHERE rn = 1),
b AS ({_BUYER_ONE_SQL})
SELECT o.order_id, o.customer_id, o.order_status, l.order_item_id, l.price,
       p.payment_sequential, p.payment_value, b.customer_city, b.customer_state
FROM o LEFT JOIN (SELECT DISTINCT * FROM order_lines) l ON l.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT * FROM order_payments) p ON p.order_id = o.order_id
LEFT JOIN b ON b.customer_id = o.customer_id
"""

DB_TABLE_REPLACE_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments,
       CAST(payment_value AS FLOAT) AS payment_value
FROM order_payments
"""
