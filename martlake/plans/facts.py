"""Order facts: the join of order lines with their order, product, seller and buyer.

Item grain reduces every side table to one row per join key before joining,
so a repeated key can never multiply sums or counts:

* orders keep one row per ``order_id`` (latest delivery stamp, NULL last,
  then greatest status);
* buyers keep one row per ``customer_id`` (see ``one_buyer_per_id``);
* reviews become the mean score per order, payments the exact total, the
  count and the first payment type per order, geo points the mean
  coordinates per zip prefix.

The joins run at order grain first (orders with buyers, coordinates, review
and payment summaries, all one row per order), then bring in the
de-duplicated lines on ``order_id``, and last the product and seller
dimensions.  Join strategies are left to Spark: a side is broadcast only
when its size is known to be under the broadcast threshold, from file
statistics at planning or from the materialized shuffle under adaptive
execution.  Products and sellers join as they are read, not grouped first:
only then can adaptive execution split a seller with very many lines.  No extra
job runs to size a side.  Reductions use aggregates with partial (map-side)
aggregation, so a hot key is combined before any shuffle.

Raw grain keeps the fan-out of the plain join chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.sources.extracts import Extracts

MONEY = "decimal(18,2)"


def _up_to_last(order: list[str], wanted: list[str] | None) -> list[str]:
    """The columns of a sort order up to the last wanted one, or all of them.

    The least or greatest row is found column by column, so later columns
    cannot change the wanted values and need not be read or shuffled.
    """
    if wanted is None:
        return order
    return order[:1 + max((order.index(c) for c in wanted if c in order), default=-1)]


def latest_order_rows(orders: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``order_id``: the latest delivery stamp (NULL last), then the
    greatest status; the rest of the row breaks any remaining tie.  ``columns``
    names the ones to return."""
    order = ["order_delivered_customer_date", "order_status"]
    order += [c for c in orders.columns if c not in ("order_id", *order)]
    # A struct compares field by field, with NULL below every value.
    row = F.struct(*_up_to_last(order, columns), "order_id")
    return (orders.groupBy("order_id").agg(F.max(row).alias("_row"))
            .select(*[f"_row.{c}" for c in columns or orders.columns]))


def one_buyer_per_id(buyers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``customer_id``: the smallest (city, zip prefix, state) in
    binary order with NULLs last, then the smallest unique id.  ``columns``
    names the ones to return."""
    order = ["customer_city", "customer_zip_code_prefix", "customer_state", "customer_unique_id"]
    order += [c for c in buyers.columns if c not in ("customer_id", *order)]
    parts = []
    for c in _up_to_last(order, columns):
        parts += [F.col(c).isNull().alias(f"_no_{c}"), F.col(c)]
    return (buyers.groupBy("customer_id").agg(F.min(F.struct(*parts, "customer_id")).alias("_row"))
            .select(*[f"_row.{c}" for c in columns or buyers.columns]))


def zip_centroids(geo: DataFrame, distinct: bool = True) -> DataFrame:
    """Mean latitude and longitude per zip prefix, with the point count."""
    points = geo.select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
                        "geolocation_city", "geolocation_state")
    if distinct:
        points = points.distinct()
    return (points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
            .agg(F.avg("geolocation_lat").alias("geo_lat"),
                 F.avg("geolocation_lng").alias("geo_lng"),
                 F.count(F.lit(1)).alias("points")))


def order_review_scores(reviews: DataFrame) -> DataFrame:
    """Mean non-NULL review score per order over its distinct reviews."""
    return (reviews.select("order_id", "review_id", "review_score")
            .groupBy("order_id", "review_id").agg(F.max("review_score").alias("review_score"))
            .groupBy("order_id").agg(F.avg("review_score").alias("review_score")))


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """Per order over distinct payment rows: exact total of non-NULL values,
    payment count, and the type of the lowest-numbered payment."""
    per_payment = (payments
                   .groupBy("order_id", "payment_sequential")
                   .agg(F.first("payment_type").alias("payment_type"),
                        F.first("payment_value").alias("payment_value")))
    return (per_payment.groupBy("order_id")
            .agg(F.sum(F.col("payment_value").cast(MONEY)).cast(MONEY).alias("payment_total"),
                 F.count(F.lit(1)).alias("payment_count"),
                 F.min_by("payment_type", "payment_sequential").alias("first_payment_type")))


FACT_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "customer_id",
                "order_status", "order_purchase_timestamp", "price", "freight_value",
                "product_category_name", "customer_state", "customer_zip_code_prefix", "geo_lat",
                "geo_lng", "review_score", "payment_total", "payment_count", "first_payment_type"]


def order_facts(orders: DataFrame, lines: DataFrame, products: DataFrame, sellers: DataFrame,
                buyers: DataFrame, geo: DataFrame, reviews: DataFrame,
                payments: DataFrame, extra_order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Item-grain order facts; one row per distinct order line whose order,
    product, seller and buyer exist.  ``extra_order_columns`` carries more
    columns of the chosen order row (such as its delivery stamps) along."""
    order_rows = latest_order_rows(orders, [
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        *extra_order_columns])
    buyer_rows = one_buyer_per_id(buyers, [
        "customer_id", "customer_state", "customer_zip_code_prefix"])
    centroids = zip_centroids(geo).select(
        F.col("zip_prefix").alias("customer_zip_code_prefix"), "geo_lat", "geo_lng")

    # Order level, one row per order: the order with its buyer, the buyer's
    # coordinates, and the order's review and payment summaries.  Reviews and
    # payments are already grouped by order_id, so they join without moving.
    order_level = (order_rows.join(buyer_rows, "customer_id", "inner")
                   .join(centroids, "customer_zip_code_prefix", "left")
                   .join(order_review_scores(reviews), "order_id", "left")
                   .join(order_payment_summary(payments), "order_id", "left"))

    # Line level: copies of a line collapse inside each map task before the
    # shuffle, and nothing after the join needs order_id placement, so
    # adaptive execution may split an order with very many lines.
    line_rows = (lines.select("order_id", "order_item_id", "product_id", "seller_id",
                              "price", "freight_value")
                 .distinct())
    joined = line_rows.join(order_level, "order_id", "inner")

    product_rows = products.select("product_id", "product_category_name")
    facts = (joined.join(product_rows, "product_id", "inner")
             .join(sellers.select("seller_id"), "seller_id", "left_semi"))
    return facts.select(*FACT_COLUMNS, *extra_order_columns)


def order_facts_raw(orders: DataFrame, lines: DataFrame, products: DataFrame,
                    sellers: DataFrame, buyers: DataFrame, geo: DataFrame,
                    reviews: DataFrame, payments: DataFrame) -> DataFrame:
    """The join chain with no reduction: repeated keys fan out.

    Lines meet their seller and product, and orders their buyer, before the
    two join, so those shuffles carry few columns and no multiplied rows.
    Reviews and payments follow on order_id, and geo points, which multiply
    the rows most, come last: only their join moves rows that reviews and
    payments have multiplied.
    """
    o = orders.select("order_id", "customer_id")
    b = buyers.select("customer_id", "customer_zip_code_prefix")
    g = geo.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix"),
                   "geolocation_lat", "geolocation_lng")
    r = reviews.select("order_id", "review_id", "review_score")
    p = payments.select("order_id", "payment_sequential", "payment_value")
    sold = (lines.select("order_id", "order_item_id", "product_id", "seller_id", "price")
            .join(sellers.select("seller_id"), "seller_id", "inner")
            .join(products.select("product_id"), "product_id", "inner"))
    facts = (sold.join(o.join(b, "customer_id", "inner"), "order_id", "inner")
             .join(r, "order_id", "left")
             .join(p, "order_id", "left")
             .join(g, "customer_zip_code_prefix", "left"))
    return facts.select("order_id", "order_item_id", "product_id", "seller_id", "customer_id",
                        "price", "geolocation_lat", "geolocation_lng", "review_id",
                        "review_score", "payment_sequential", "payment_value")


def facts_from_extracts(spark: SparkSession, base: str,
                        extra_order_columns: tuple[str, ...] = ()) -> DataFrame:
    """Item-grain facts of the extracts in ``base``."""
    x = Extracts(spark, base)
    return order_facts(x.shop_orders, x.order_lines, x.products, x.merchants, x.buyers,
                       x.geo_points, x.order_reviews, x.order_payments, extra_order_columns)


def run_order_facts(spark: SparkSession, base: str) -> DataFrame:
    """Item-grain order facts from the extracts in ``base``."""
    return facts_from_extracts(spark, base)


def run_order_facts_raw(spark: SparkSession, base: str) -> DataFrame:
    """Raw-grain order facts from the extracts in ``base``."""
    x = Extracts(spark, base)
    return order_facts_raw(x.shop_orders, x.order_lines, x.products, x.merchants, x.buyers,
                           x.geo_points, x.order_reviews, x.order_payments)


# DuckDB statement of the item-grain facts, used as a test oracle.
ORDER_FACTS_SQL = """
WITH o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      order_delivered_customer_date DESC NULLS LAST, order_status DESC NULLS LAST,
      customer_id DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
      order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
      order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM shop_orders)) WHERE rn = 1),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      customer_city ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
      customer_state ASC NULLS LAST, customer_unique_id ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM buyers)) WHERE rn = 1),
l AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT geolocation_zip_code_prefix AS zp, avg(geolocation_lat) AS geo_lat,
             avg(geolocation_lng) AS geo_lng
      FROM (SELECT DISTINCT * FROM geo_points) GROUP BY 1),
r AS (SELECT order_id, avg(review_score) AS review_score
      FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY 1),
p AS (SELECT order_id,
             CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS payment_total,
             count(*) AS payment_count,
             arg_min(payment_type, payment_sequential) AS first_payment_type
      FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, o.customer_id, o.order_status,
       o.order_purchase_timestamp, l.price, l.freight_value, pr.product_category_name,
       b.customer_state, b.customer_zip_code_prefix, g.geo_lat, g.geo_lng, r.review_score,
       p.payment_total, p.payment_count, p.first_payment_type
FROM l
JOIN o ON o.order_id = l.order_id
JOIN products pr ON pr.product_id = l.product_id
JOIN (SELECT DISTINCT seller_id FROM merchants) m ON m.seller_id = l.seller_id
JOIN b ON b.customer_id = o.customer_id
LEFT JOIN g ON g.zp = b.customer_zip_code_prefix
LEFT JOIN r ON r.order_id = l.order_id
LEFT JOIN p ON p.order_id = l.order_id
"""

# DuckDB statement of the raw-grain facts, used as a test oracle.
ORDER_FACTS_RAW_SQL = """
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, o.customer_id, l.price,
       g.geolocation_lat, g.geolocation_lng, r.review_id, r.review_score,
       p.payment_sequential, p.payment_value
FROM order_lines l
JOIN shop_orders o ON o.order_id = l.order_id
JOIN products pr ON pr.product_id = l.product_id
JOIN merchants m ON m.seller_id = l.seller_id
JOIN buyers b ON b.customer_id = o.customer_id
LEFT JOIN geo_points g ON g.geolocation_zip_code_prefix = b.customer_zip_code_prefix
LEFT JOIN order_reviews r ON r.order_id = l.order_id
LEFT JOIN order_payments p ON p.order_id = l.order_id
"""


def over_facts(sql: str) -> str:
    """Wrap a statement that reads a view named ``order_facts`` so it reads the
    item-grain facts defined by ``ORDER_FACTS_SQL`` instead."""
    return f"WITH order_facts AS ({ORDER_FACTS_SQL}) SELECT * FROM ({sql}) AS q"

