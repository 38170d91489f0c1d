"""Order lines joined to sellers and to orders with explicit strategies.

All four jobs return exactly the rows of the plain inner join; they differ
in how rows move:

* sellers are broadcast after their size is measured, so lines stay put;
* lines and orders, both large, are joined by shuffling and sorting;
* lines and orders stored in 10 buckets by ``order_id`` join with no exchange;
* the seller with a tenth of the lines is salted over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.operators import joins
from martlake.session import fresh_dir, unique_name
from martlake.sinks.tables import bucketed_table
from martlake.sources.extracts import Extracts

LINE_COLUMNS = ["order_id", "order_item_id", "seller_id", "price"]
SELLER_COLUMNS = ["seller_id", "seller_city", "seller_state"]
ORDER_COLUMNS = ["order_id", "order_status", "order_purchase_timestamp"]


def lines_with_sellers(lines: DataFrame, sellers: DataFrame, strategy: str = "broadcast",
                       hot_share: float = 0.02) -> DataFrame:
    """Each order line whose seller exists, with the seller's city and state."""
    left = lines.select(*LINE_COLUMNS)
    right = sellers.select(*SELLER_COLUMNS)
    if strategy == "broadcast":
        out = joins.broadcast_join(left, right, "seller_id", "inner")
    elif strategy == "skew":
        out = joins.skew_join(left, right, "seller_id", share=hot_share)
    else:
        out = joins.inner_join(left, right, "seller_id")
    return out.select(*LINE_COLUMNS, "seller_city", "seller_state")


def lines_with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every pair of a line row and an order row with the same order id."""
    out = joins.sort_merge_join(lines.select("order_id", "order_item_id", "price"),
                                orders.select(*ORDER_COLUMNS), "order_id")
    return out.select("order_id", "order_item_id", "price", "order_status",
                      "order_purchase_timestamp")


def store_bucketed(spark: SparkSession, lines: DataFrame, orders: DataFrame, folder: str,
                   buckets: int = 10) -> tuple[str, str]:
    """Store lines and orders as tables in ``buckets`` buckets by order id."""
    line_table, order_table = unique_name("lines_bucketed"), unique_name("orders_bucketed")
    bucketed_table(lines.select("order_id", "order_item_id", "price"), line_table,
                   "order_id", buckets, f"{folder}/lines")
    bucketed_table(orders.select(*ORDER_COLUMNS), order_table, "order_id", buckets,
                   f"{folder}/orders")
    return line_table, order_table


def bucketed_lines_with_orders(spark: SparkSession, line_table: str,
                               order_table: str) -> DataFrame:
    """Join two tables bucketed alike on order id; the plan has no exchange."""
    out = joins.bucketed_join(spark.table(line_table), spark.table(order_table), "order_id")
    return out.select("order_id", "order_item_id", "price", "order_status",
                      "order_purchase_timestamp")


def run_lines_with_sellers_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with their seller's city and state; sellers broadcast."""
    x = Extracts(spark, base)
    return lines_with_sellers(x.order_lines, x.merchants, "broadcast")


def run_hot_seller_skew_join(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with their seller's city and state; hot sellers salted."""
    x = Extracts(spark, base)
    return lines_with_sellers(x.order_lines, x.merchants, "skew")


def run_lines_orders_merge_join(spark: SparkSession, base: str) -> DataFrame:
    """Order lines with their order's status and purchase time, by sort-merge join."""
    x = Extracts(spark, base)
    return lines_with_orders(x.order_lines, x.shop_orders)


def run_bucketed_order_join(spark: SparkSession, base: str) -> DataFrame:
    """Store both tables bucketed under the work folder, then join them."""
    x = Extracts(spark, base)
    line_table, order_table = store_bucketed(spark, x.order_lines, x.shop_orders,
                                             fresh_dir(spark, "bucketed"))
    return bucketed_lines_with_orders(spark, line_table, order_table)


# DuckDB statements of the joins above, used as test oracles.
LINES_WITH_SELLERS_SQL = """
SELECT l.order_id, l.order_item_id, l.seller_id, l.price, m.seller_city, m.seller_state
FROM order_lines l JOIN merchants m ON m.seller_id = l.seller_id
"""

LINES_WITH_ORDERS_SQL = """
SELECT l.order_id, l.order_item_id, l.price, o.order_status, o.order_purchase_timestamp
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id
"""
