"""Jobs over the order, line, payment and product extracts on their own.

Each ``run_*`` function reads what it needs from the extracts folder and
returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates, features
from martlake.functions.numeric import money_sum
from martlake.operators import aggregates, quality, relational
from martlake.operators.joins import bounded_broadcast
from martlake.plans.facts import order_payment_summary, zip_centroids
from martlake.sources.extracts import Extracts


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per exact status text, largest first."""
    return aggregates.value_counts(orders, "order_status")


def distinct_order_statuses(orders: DataFrame) -> DataFrame:
    """The distinct status texts, NULL included once."""
    return relational.distinct_values(orders, "order_status")


def duplicate_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids found in more than one order row, with their row counts."""
    return quality.duplicate_keys(orders, ["order_id"], "occurrences")


def order_status_flags(orders: DataFrame) -> DataFrame:
    """0/1 delivered and cancelled flags per order row."""
    return features.status_flags(orders.select("order_id", "order_status"))


def purchase_time_features(orders: DataFrame) -> DataFrame:
    """Date, date parts, hour and day type of each order's purchase time."""
    ts = F.col("order_purchase_timestamp")
    parts = dates.date_parts(ts)
    return orders.select("order_id", F.to_date(ts).alias("purchase_date"),
                         *[c.alias(n) for n, c in parts.items()],
                         dates.day_type(ts).alias("day_type"))


def order_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Delivery, estimate and delay measures per distinct order row."""
    return (features.delivery_metrics(orders.distinct())
            .select("order_id", "order_status", "delivery_days", "actual_delivery_time",
                    "estimated_delivery_time", "delay", "delay_time"))


def slowest_dispatch(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k distinct order rows with the most days from purchase to hand-over."""
    rows = orders.withColumn(
        "dispatch_days",
        dates.days_between("order_delivered_carrier_date", "order_purchase_timestamp"))
    top = relational.top_k_distinct(rows, k, [F.desc_nulls_last("dispatch_days"),
                                              F.asc_nulls_first("order_id"),
                                              F.asc_nulls_first("order_status")])
    return top.select("order_id", "order_status", "dispatch_days")


def latest_orders(orders: DataFrame, k: int = 5) -> DataFrame:
    """The k distinct order rows with the latest purchase time."""
    top = relational.top_k_distinct(orders, k, [F.desc_nulls_last("order_purchase_timestamp"),
                                                F.desc_nulls_last("order_id"),
                                                F.desc_nulls_last("order_status")])
    return top.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")


def order_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Exact total paid per distinct order (payments summed before any join
    with lines); NULL when the order has no payment."""
    totals = order_payment_summary(payments).select(
        "order_id", F.col("payment_total").alias("total_paid"))
    return orders.select("order_id").distinct().join(totals, "order_id", "left")


def line_revenue(lines: DataFrame) -> DataFrame:
    """Price plus freight per order line row."""
    return lines.select("order_id", "order_item_id",
                        features.line_revenue().alias("order_revenue"))


def order_product_lists(lines: DataFrame) -> DataFrame:
    """Per order over distinct lines: its product ids sorted (repeats kept) and
    the line count."""
    distinct_lines = lines.dropDuplicates(["order_id", "order_item_id"])
    return (aggregates.group_values(distinct_lines, "order_id", "product_id")
            .select("order_id", F.col("values").alias("products"),
                    F.col("size").alias("line_count")))


def product_sales_top(lines: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest summed line price (NULL sums last)."""
    sums = lines.groupBy("product_id").agg(money_sum("price").alias("total_sales"))
    return relational.limit_rows(sums, k, [F.desc_nulls_last("total_sales"), "product_id"])


def product_size_category(products: DataFrame) -> DataFrame:
    """Size class of each product by weight."""
    return products.select("product_id", "product_weight_g",
                           features.size_category().alias("size_category"))


def translate_category(products: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the English category name; NULL when the lookup lacks the code."""
    names = lookup.select("product_category_name", "product_category_name_english")
    return (products.select("product_id", "product_category_name")
            .join(bounded_broadcast(names), "product_category_name", "left")
            .select("product_id", "product_category_name", "product_category_name_english"))


def zip_prefix_centroids(geo: DataFrame) -> DataFrame:
    """Mean coordinates and point count per zip prefix, repeated rows included."""
    return zip_centroids(geo, distinct=False)


# Mean earth radius in kilometres, for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_KM):
    """Haversine distance in kilometres between two points given in degrees."""
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = (F.sin(dlat / 2) ** 2
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(dlng / 2) ** 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def geo_outliers(geo: DataFrame, max_km: float = 200.0) -> DataFrame:
    """Distinct geo points farther than ``max_km`` from the mean position of
    their zip prefix, with the distance; farthest first."""
    points = geo.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                        "geolocation_city", "geolocation_state").distinct()
    centres = zip_centroids(points, distinct=False).withColumnRenamed(
        "zip_prefix", "geolocation_zip_code_prefix")
    distance = great_circle_km(F.col("geolocation_lat"), F.col("geolocation_lng"),
                               F.col("geo_lat"), F.col("geo_lng"))
    return (points.join(centres, "geolocation_zip_code_prefix")
            .select(F.col("geolocation_zip_code_prefix").alias("zip_prefix"),
                    "geolocation_lat", "geolocation_lng", "geolocation_city",
                    "geolocation_state", distance.alias("distance_km"), "points")
            .where(F.col("distance_km") > max_km)
            .orderBy(F.desc("distance_km"), "zip_prefix"))


def run_order_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Order rows per exact status text, largest first."""
    return order_status_counts(Extracts(spark, base).shop_orders)


def run_distinct_order_statuses(spark: SparkSession, base: str) -> DataFrame:
    """The distinct order status texts."""
    return distinct_order_statuses(Extracts(spark, base).shop_orders)


def run_duplicate_order_ids(spark: SparkSession, base: str) -> DataFrame:
    """Order ids found in more than one order row, with their counts."""
    return duplicate_order_ids(Extracts(spark, base).shop_orders)


def run_status_flags(spark: SparkSession, base: str) -> DataFrame:
    """0/1 delivered and cancelled flags per order row."""
    return order_status_flags(Extracts(spark, base).shop_orders)


def run_purchase_time_features(spark: SparkSession, base: str) -> DataFrame:
    """Date parts, hour and day type of each order's purchase time."""
    return purchase_time_features(Extracts(spark, base).shop_orders)


def run_delivery_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Delivery, estimate and delay measures per distinct order row."""
    return order_delivery_metrics(Extracts(spark, base).shop_orders)


def run_slowest_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """The 10 distinct order rows with the most days to carrier hand-over."""
    return slowest_dispatch(Extracts(spark, base).shop_orders)


def run_latest_orders(spark: SparkSession, base: str) -> DataFrame:
    """The 5 distinct order rows with the latest purchase time."""
    return latest_orders(Extracts(spark, base).shop_orders)


def run_order_payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exact total paid per order; NULL for an order with no payment."""
    x = Extracts(spark, base)
    return order_payment_totals(x.shop_orders, x.order_payments)


def run_line_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Price plus freight per order line row."""
    return line_revenue(Extracts(spark, base).order_lines)


def run_order_product_lists(spark: SparkSession, base: str) -> DataFrame:
    """Per order, its sorted product ids and line count."""
    return order_product_lists(Extracts(spark, base).order_lines)


def run_product_sales_top20(spark: SparkSession, base: str) -> DataFrame:
    """The 20 products with the highest summed line price."""
    return product_sales_top(Extracts(spark, base).order_lines, 20)


def run_product_size_category(spark: SparkSession, base: str) -> DataFrame:
    """Size class of each product by weight."""
    return product_size_category(Extracts(spark, base).products)


def run_translate_category(spark: SparkSession, base: str) -> DataFrame:
    """Each product with its English category name."""
    x = Extracts(spark, base)
    return translate_category(x.products, x.category_names)


def run_geo_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Geo points more than 200 km from their zip prefix's mean position."""
    return geo_outliers(Extracts(spark, base).geo_points)


def run_zip_prefix_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Mean coordinates and point count per zip prefix."""
    return zip_prefix_centroids(Extracts(spark, base).geo_points)


# DuckDB statements of the reports above, used as test oracles.
ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(*) AS rows FROM shop_orders GROUP BY order_status
"""

DISTINCT_ORDER_STATUSES_SQL = "SELECT DISTINCT order_status FROM shop_orders"

DUPLICATE_ORDER_IDS_SQL = """
SELECT order_id, count(*) AS occurrences FROM shop_orders GROUP BY order_id HAVING count(*) > 1
"""

STATUS_FLAGS_SQL = """
SELECT order_id, order_status,
       CAST(CASE WHEN order_status = 'delivered' THEN 1 ELSE 0 END AS INTEGER) AS is_delivered,
       CAST(CASE WHEN order_status = 'canceled' THEN 1 ELSE 0 END AS INTEGER) AS is_cancelled
FROM shop_orders
"""

PURCHASE_TIME_FEATURES_SQL = """
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       CAST(day(order_purchase_timestamp) AS INTEGER) AS day,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       CAST(minute(order_purchase_timestamp) AS INTEGER) AS minute,
       CASE WHEN dayofweek(order_purchase_timestamp) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
         AS day_type
FROM shop_orders
"""

DELIVERY_METRICS_SQL = """
WITH d AS (
  SELECT order_id, order_status,
         CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_purchase_timestamp AS DATE)
              AS INTEGER) AS act,
         CAST(CAST(order_estimated_delivery_date AS DATE) - CAST(order_purchase_timestamp AS DATE)
              AS INTEGER) AS est
  FROM (SELECT DISTINCT * FROM shop_orders))
SELECT order_id, order_status,
       CASE WHEN order_status = 'delivered' THEN act END AS delivery_days,
       act AS actual_delivery_time, est AS estimated_delivery_time,
       act > est AS delay, act - est AS delay_time
FROM d
"""

SLOWEST_DISPATCH_SQL = """
SELECT order_id, order_status,
       CAST(CAST(order_delivered_carrier_date AS DATE) - CAST(order_purchase_timestamp AS DATE)
            AS INTEGER) AS dispatch_days
FROM (SELECT DISTINCT * FROM shop_orders)
ORDER BY dispatch_days DESC NULLS LAST, order_id ASC NULLS FIRST, order_status ASC NULLS FIRST
LIMIT 10
"""

LATEST_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp
FROM (SELECT DISTINCT * FROM shop_orders)
ORDER BY order_purchase_timestamp DESC NULLS LAST, order_id DESC NULLS LAST,
         order_status DESC NULLS LAST
LIMIT 5
"""

ORDER_PAYMENT_TOTALS_SQL = """
WITH p AS (
  SELECT order_id, CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_paid
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT o.order_id, p.total_paid
FROM (SELECT DISTINCT order_id FROM shop_orders) o LEFT JOIN p USING (order_id)
"""

LINE_REVENUE_SQL = """
SELECT order_id, order_item_id, price + freight_value AS order_revenue FROM order_lines
"""

ORDER_PRODUCT_LISTS_SQL = """
SELECT order_id, list_sort(list(product_id)) AS products, count(*) AS line_count
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id
"""

PRODUCT_SALES_TOP20_SQL = """
SELECT product_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_sales
FROM order_lines GROUP BY product_id
ORDER BY total_sales DESC NULLS LAST, product_id LIMIT 20
"""

PRODUCT_SIZE_CATEGORY_SQL = """
SELECT product_id, product_weight_g,
       CASE WHEN product_weight_g < 500 THEN 'Small'
            WHEN product_weight_g <= 2000 THEN 'Medium'
            WHEN product_weight_g > 2000 THEN 'Large' END AS size_category
FROM products
"""

TRANSLATE_CATEGORY_SQL = """
SELECT p.product_id, p.product_category_name, c.product_category_name_english
FROM products p LEFT JOIN category_names c USING (product_category_name)
"""

ZIP_PREFIX_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS geo_lat,
       avg(geolocation_lng) AS geo_lng, count(*) AS points
FROM geo_points GROUP BY 1
"""

GEO_OUTLIERS_SQL = """
WITH p AS (
  SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng,
         geolocation_city, geolocation_state
  FROM geo_points),
c AS (
  SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS clat, avg(geolocation_lng) AS clng,
         count(*) AS points
  FROM p GROUP BY 1),
d AS (
  SELECT p.*, c.points,
         2 * 6371.0088 * asin(sqrt(
           pow(sin(radians(c.clat - p.geolocation_lat) / 2), 2)
           + cos(radians(p.geolocation_lat)) * cos(radians(c.clat))
             * pow(sin(radians(c.clng - p.geolocation_lng) / 2), 2))) AS distance_km
  FROM p JOIN c USING (geolocation_zip_code_prefix))
SELECT geolocation_zip_code_prefix AS zip_prefix, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state, distance_km, points
FROM d WHERE distance_km > 200
"""

