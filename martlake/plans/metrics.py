"""Customer, seller and product metrics over item-grain order facts.

Each metric is an aggregate with partial (map-side) aggregation, so a seller
or buyer holding a large share of the lines is combined inside every map task
before the shuffle.  Top-k reports keep the limit next to the sort, which
Spark runs as a per-partition top-k followed by a merge.  Per-group top-n
windows are written as rank-then-filter on a literal bound, which Spark turns
into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions.numeric import MONEY, cents, half_up_mean, money_sum
from martlake.plans.facts import (facts_from_extracts, latest_order_rows, one_buyer_per_id,
                                  over_facts)
from martlake.session import stored
from martlake.sources.extracts import Extracts


def seller_revenue(facts: DataFrame) -> DataFrame:
    """Sum of item price per seller."""
    return facts.groupBy("seller_id").agg(money_sum("price").alias("revenue"))


def customer_order_counts(facts: DataFrame) -> DataFrame:
    """Distinct orders per buyer."""
    return facts.groupBy("customer_id").agg(F.count_distinct("order_id").alias("order_count"))


def seller_review_score(facts: DataFrame) -> DataFrame:
    """Mean non-NULL review score over each seller's fact rows."""
    return facts.groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score"))


def _per_order(facts: DataFrame, key: str, reviews: bool = False) -> DataFrame:
    """Facts reduced to one row per (key, order) with the sums later steps need.

    Counting distinct orders then needs no second, distinct-aware pass over
    the facts: the second aggregate simply counts these rows.
    """
    price = F.col("price").cast(MONEY)
    sums = [F.count(F.lit(1)).alias("_lines"), F.sum(price).alias("_sum"),
            F.sum(price * price).alias("_sum_sq"), F.count("price").alias("_priced")]
    if reviews:
        sums += [F.sum("review_score").alias("_review_sum"),
                 F.count("review_score").alias("_reviewed")]
    return facts.groupBy(key, "order_id").agg(*sums)


def _sample_stddev(n: str, total: str, squares: str) -> Column:
    """Sample standard deviation from decimal sums; NULL below two values.

    The variance numerator ``n * sum(x^2) - sum(x)^2`` is exact in decimals;
    should it exceed the decimal range, the double form of the same formula
    is used instead of failing.
    """
    n_, s_, q_ = F.col(n).cast("decimal(38,0)"), F.col(total), F.col(squares)
    exact = F.try_divide(F.try_subtract(F.try_multiply(n_, q_), F.try_multiply(s_, s_)),
                         n_ * (n_ - F.lit(1)))
    nd, sd, qd = F.col(n).cast("double"), F.col(total).cast("double"), F.col(squares).cast("double")
    approx = (qd - sd * sd / nd) / (nd - F.lit(1.0))
    variance = F.coalesce(exact.cast("double"), approx)
    return F.when(F.col(n) > 1, F.sqrt(F.greatest(variance, F.lit(0.0))))


def customer_spending(facts: DataFrame) -> DataFrame:
    """Per buyer: lines, distinct orders, total spent, mean item price and mean
    order value (both rounded half up to the cent); biggest spenders first."""
    agg = (_per_order(facts, "customer_id").groupBy("customer_id").agg(
        F.sum("_lines").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_sum").alias("_total"),
        F.sum("_priced").alias("_priced")))
    total_cents = (F.col("_total") * 100).cast("long")
    return (agg.withColumn("_cents", total_cents).select(
        "customer_id", "line_count", "order_count", F.col("_total").cast("double").alias("total_spent"),
        half_up_mean("_cents", "_priced").alias("avg_item_price"),
        half_up_mean("_cents", "order_count").alias("avg_order_value"))
        .orderBy(F.desc_nulls_last("total_spent"), "customer_id"))


def seller_performance(facts: DataFrame) -> DataFrame:
    """Per seller: lines, distinct orders, revenue, mean review score and the
    sample deviation of price (both to 2 places); highest revenue first.

    Facts are first reduced per (seller, order), then per seller; the price
    deviation comes from exact decimal sums of prices and their squares.
    """
    agg = (_per_order(facts, "seller_id", reviews=True).groupBy("seller_id").agg(
        F.sum("_lines").alias("line_count"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("_sum").alias("_total"),
        F.sum("_sum_sq").alias("_squares"),
        F.sum("_priced").alias("_priced"),
        F.sum("_review_sum").alias("_review_sum"),
        F.sum("_reviewed").alias("_reviewed")))
    return (agg.select(
        "seller_id", "line_count", "order_count", F.col("_total").cast("double").alias("revenue"),
        F.round(F.col("_review_sum") / F.col("_reviewed"), 2).alias("avg_review_score"),
        F.round(_sample_stddev("_priced", "_total", "_squares"), 2).alias("price_stddev"))
        .orderBy(F.desc_nulls_last("revenue"), "seller_id"))


def product_popularity(facts: DataFrame) -> DataFrame:
    """Per product: sales count, revenue, mean and deviation of price, every
    seller of its lines (sorted, repeats kept) and the distinct sellers.

    One aggregate per (product, seller) carries counts and exact decimal sums;
    the per-product step adds them up and collects the (seller, count) pairs,
    so the collect runs over distinct pairs rather than over lines.

    A sort reads its input twice, first for the bounds of its partitions.  The
    checkpoint keeps that from running the joins and aggregates twice.
    """
    price = F.col("price").cast(MONEY)
    pairs = facts.groupBy("product_id", "seller_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(price).alias("_sum"),
        F.sum(price * price).alias("_sq"), F.count("price").alias("_priced"))
    per_product = pairs.groupBy("product_id").agg(
        F.sum("_n").alias("sales_count"), F.sum("_sum").alias("_total"),
        F.sum("_sq").alias("_squares"), F.sum("_priced").alias("_priced"),
        F.sort_array(F.collect_list(F.struct("seller_id", "_n"))).alias("_pairs"))
    sellers = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["seller_id"], p["_n"].cast("int"))))
    distinct_sellers = F.transform("_pairs", lambda p: p["seller_id"])
    return (per_product.checkpoint().withColumn("_cents", (F.col("_total") * 100).cast("long"))
            .select("product_id", "sales_count", F.col("_total").cast("double").alias("revenue"),
                    half_up_mean("_cents", "_priced").alias("avg_price"),
                    F.round(_sample_stddev("_priced", "_total", "_squares"), 2).alias("price_stddev"),
                    sellers.alias("sellers"), distinct_sellers.alias("distinct_sellers"))
            .orderBy(F.desc("sales_count"), "product_id"))


def customer_retention(facts: DataFrame) -> DataFrame:
    """Per buyer: first and last purchase time, fact rows and mean item price."""
    agg = facts.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(cents("price")).alias("_cents"),
        F.count("price").alias("_priced"))
    return (agg.select("customer_id", "first_purchase", "last_purchase", "line_count",
                       half_up_mean("_cents", "_priced").alias("avg_item_price"))
            .orderBy(F.desc("line_count"), "customer_id"))


def first_last_product(facts: DataFrame) -> DataFrame:
    """Per buyer, the product of the earliest and of the latest purchase.

    Ties on the purchase time go to the smallest (order_id, order_item_id) for
    the first product and the greatest for the last.
    """
    order_key = F.struct("order_purchase_timestamp", "order_id", "order_item_id")
    return facts.groupBy("customer_id").agg(
        F.min_by("product_id", order_key).alias("first_product"),
        F.max_by("product_id", order_key).alias("last_product"))


def seller_monthly_revenue(facts: DataFrame) -> DataFrame:
    """Sum of item price per seller, purchase year and month; highest first."""
    return (facts.groupBy("seller_id",
                          F.year("order_purchase_timestamp").alias("year"),
                          F.month("order_purchase_timestamp").alias("month"))
            .agg(money_sum("price").alias("revenue"))
            .orderBy(F.desc_nulls_last("revenue"), "seller_id", "year", "month"))


def customer_segments(facts: DataFrame, high: float = 1200, mid: float = 500,
                      materialize: bool = True) -> DataFrame:
    """Each fact row with its buyer's mean item price and value segment.

    The facts feed two branches (the per-buyer means and the rows they are
    joined back to), so they are first checkpointed to the shared work folder
    and the join chain runs once.  The per-buyer means (one row per buyer)
    are written out too and joined back on ``customer_id``; adaptive execution
    broadcasts them when small and splits a buyer with very many lines.
    """
    if materialize:
        facts = facts.select("order_id", "order_item_id", "customer_id", "price").checkpoint()
    means = (facts.groupBy("customer_id")
             .agg(F.sum(cents("price")).alias("_cents"), F.count("price").alias("_priced"))
             .select("customer_id", half_up_mean("_cents", "_priced").alias("avg_item_price")))
    if materialize:
        means = stored(means, "buyer-means")
    return (facts.select("order_id", "order_item_id", "customer_id")
            .join(means, "customer_id", "left")
            .select("order_id", "order_item_id", "customer_id", "avg_item_price",
                    segment_of(F.col("avg_item_price"), high, mid).alias("customer_segment")))


def segment_of(avg_price, high: float = 1200, mid: float = 500):
    """'High_Value' from ``high``, 'Medium_value' from ``mid``, else 'Low_value'."""
    return (F.when(avg_price >= high, "High_Value")
            .when(avg_price >= mid, "Medium_value")
            .otherwise("Low_value"))


def top_customers(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k buyers with the highest summed item price."""
    return (facts.groupBy("customer_id").agg(money_sum("price").alias("total_spent"))
            .orderBy(F.desc_nulls_last("total_spent"), "customer_id").limit(k))


def top_products(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most fact rows."""
    return (facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_sold"))
            .orderBy(F.desc("lines_sold"), "product_id").limit(k))


def top_n_rank(facts: DataFrame, by: str = "seller_id", order: str = "price",
               n: int = 5) -> DataFrame:
    """Rows of each group ranked by ``order`` descending (NULL last), keeping
    ranks up to n; ties share a rank and leave gaps."""
    w = Window.partitionBy(by).orderBy(F.col(order).desc_nulls_last())
    return (facts.select(by, "order_id", "order_item_id", order)
            .withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n))


def top_n_dense_rank(facts: DataFrame, by: str = "seller_id", order: str = "price",
                     n: int = 5) -> DataFrame:
    """All rows of each group at its n highest distinct values of ``order``."""
    w = Window.partitionBy(by).orderBy(F.col(order).desc_nulls_last())
    return (facts.select(by, "order_id", "order_item_id", order)
            .withColumn("dense_rank", F.dense_rank().over(w)).where(F.col("dense_rank") <= n))


def category_revenue(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per product category (with its English name, NULL when the lookup lacks
    it): fact rows, revenue and distinct sellers; highest revenue first."""
    names = lookup.select("product_category_name", "product_category_name_english")
    per_seller = (facts.groupBy("product_category_name", "seller_id")
                  .agg(F.count(F.lit(1)).alias("_lines"), F.sum(F.col("price").cast(MONEY)).alias("_sum")))
    agg = per_seller.groupBy("product_category_name").agg(
        F.sum("_lines").alias("line_count"), F.sum("_sum").cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("sellers"))
    return (agg.join(names, "product_category_name", "left")
            .select("product_category_name", "product_category_name_english", "line_count",
                    "revenue", "sellers")
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_first("product_category_name")))


def monthly_sales(facts: DataFrame) -> DataFrame:
    """Per purchase year and month: distinct orders, fact rows, revenue and
    the mean order value rounded half up to the cent; in time order."""
    per_order = (facts.groupBy(F.year("order_purchase_timestamp").alias("year"),
                               F.month("order_purchase_timestamp").alias("month"), "order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum(F.col("price").cast(MONEY)).alias("_sum")))
    agg = per_order.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("_lines").alias("line_count"),
        F.sum("_sum").alias("_total"))
    return (agg.withColumn("_cents", (F.col("_total") * 100).cast("long"))
            .select("year", "month", "order_count", "line_count",
                    F.col("_total").cast("double").alias("revenue"),
                    half_up_mean("_cents", "order_count").alias("avg_order_value"))
            .orderBy("year", "month"))


DELIVERY_STAMPS = ("order_delivered_customer_date", "order_estimated_delivery_date")


def seller_delivery_delay(facts: DataFrame) -> DataFrame:
    """Per seller, over fact rows of orders delivered with a delivery stamp:
    the rows, the rows delivered after the estimated date, the late share
    (4 places) and the mean days from estimate to delivery (negative when
    early), rounded half up to 2 places; most late rows first.

    ``facts`` must carry the order's delivery and estimate stamps (see
    ``DELIVERY_STAMPS``), so the order rows are chosen once, in the facts.
    """
    days = F.datediff(F.to_date("order_delivered_customer_date"),
                      F.to_date("order_estimated_delivery_date"))
    delivered = (facts.where(F.col("order_status") == "delivered")
                 .select("seller_id", days.alias("_days"))
                 .where(F.col("_days").isNotNull()))
    agg = delivered.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_lines"),
        F.count_if(F.col("_days") > 0).alias("late_lines"),
        F.sum("_days").alias("_sum_days"))
    mean_days = F.expr("(2 * abs(_sum_days) * 100 + delivered_lines) div (2 * delivered_lines)")
    return (agg.select(
        "seller_id", "delivered_lines", "late_lines",
        F.round(F.col("late_lines") / F.col("delivered_lines"), 4).alias("late_share"),
        (F.signum("_sum_days") * mean_days / F.lit(100)).cast("double").alias("avg_delay_days"))
        .orderBy(F.desc("late_lines"), "seller_id"))


def run_seller_delivery_delay(spark: SparkSession, base: str) -> DataFrame:
    """Late deliveries per seller over the facts of the extracts in ``base``."""
    return seller_delivery_delay(facts_from_extracts(spark, base, DELIVERY_STAMPS))


def buyer_repeat_purchases(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``), over one row per order and one
    buyer row per customer id: the customer ids used, the orders placed, the
    first and last purchase time, and whether the person ordered more than
    once; most orders first.

    Orders are counted per (person, customer id) first, so the per-person
    step needs no distinct-aware aggregate.
    """
    people = one_buyer_per_id(buyers).select("customer_id", "customer_unique_id")
    order_rows = latest_order_rows(orders).select("order_id", "customer_id",
                                                  "order_purchase_timestamp")
    per_id = (order_rows.join(people, "customer_id", "inner")
              .groupBy("customer_unique_id", "customer_id")
              .agg(F.count(F.lit(1)).alias("_orders"),
                   F.min("order_purchase_timestamp").alias("_first"),
                   F.max("order_purchase_timestamp").alias("_last")))
    return (per_id.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("customer_ids"),
        F.sum("_orders").alias("orders"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"))
        .withColumn("repeat_buyer", F.col("orders") > 1)
        .orderBy(F.desc("orders"), "customer_unique_id"))


def run_buyer_repeat_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Orders and repeat purchases per person across their customer ids."""
    x = Extracts(spark, base)
    return buyer_repeat_purchases(x.shop_orders, x.buyers)


def run_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per product category of the extracts in ``base``."""
    return category_revenue(facts_from_extracts(spark, base), Extracts(spark, base).category_names)


def _on_facts(metric):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return metric(facts_from_extracts(spark, base))
    job.__name__ = f"run_{metric.__name__}"
    summary = " ".join(metric.__doc__.split("\n\n")[0].split())
    job.__doc__ = f"{summary}  Built on the facts of the extracts in ``base``."
    return job


run_seller_revenue = _on_facts(seller_revenue)
run_customer_order_counts = _on_facts(customer_order_counts)
run_seller_review_score = _on_facts(seller_review_score)
run_customer_spending = _on_facts(customer_spending)
run_seller_performance = _on_facts(seller_performance)
run_product_popularity = _on_facts(product_popularity)
run_customer_retention = _on_facts(customer_retention)
run_first_last_product = _on_facts(first_last_product)
run_seller_monthly_revenue = _on_facts(seller_monthly_revenue)
run_customer_segments = _on_facts(customer_segments)
run_top_customers = _on_facts(top_customers)
run_top_products = _on_facts(top_products)
run_seller_top_lines_rank = _on_facts(top_n_rank)
run_seller_top_lines_dense_rank = _on_facts(top_n_dense_rank)
run_monthly_sales = _on_facts(monthly_sales)


# DuckDB statements of the metrics over a view named order_facts (the item-grain
# facts), used as test oracles.  Money means round half up from whole cents.
SELLER_REVENUE_SQL = over_facts("""
SELECT seller_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_facts GROUP BY seller_id
""")

CUSTOMER_ORDER_COUNTS_SQL = over_facts("""
SELECT customer_id, count(DISTINCT order_id) AS order_count FROM order_facts GROUP BY customer_id
""")

SELLER_REVIEW_SCORE_SQL = over_facts("""
SELECT seller_id, avg(review_score) AS avg_review_score FROM order_facts GROUP BY seller_id
""")

CUSTOMER_SPENDING_SQL = over_facts("""
WITH a AS (
  SELECT customer_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
         CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_spent,
         CAST(sum(CAST(price AS DECIMAL(18,2)) * 100) AS BIGINT) AS c,
         count(price) AS n
  FROM order_facts GROUP BY customer_id)
SELECT customer_id, line_count, order_count, total_spent,
       CASE WHEN n > 0 THEN sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 END AS avg_item_price,
       CASE WHEN order_count > 0 THEN sign(c) * ((2 * abs(c) + order_count) // (2 * order_count)) / 100.0 END
         AS avg_order_value
FROM a
""")

SELLER_PERFORMANCE_SQL = over_facts("""
SELECT seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       round(avg(review_score), 2) AS avg_review_score,
       round(stddev_samp(price), 2) AS price_stddev
FROM order_facts GROUP BY seller_id
""")

PRODUCT_POPULARITY_SQL = over_facts("""
WITH a AS (
  SELECT product_id, count(*) AS sales_count,
         CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
         CAST(sum(CAST(price AS DECIMAL(18,2)) * 100) AS BIGINT) AS c, count(price) AS n,
         round(stddev_samp(price), 2) AS price_stddev,
         list_sort(list(seller_id)) AS sellers,
         list_sort(list_distinct(list(seller_id))) AS distinct_sellers
  FROM order_facts GROUP BY product_id)
SELECT product_id, sales_count, revenue,
       CASE WHEN n > 0 THEN sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 END AS avg_price,
       price_stddev, sellers, distinct_sellers
FROM a
""")

CUSTOMER_RETENTION_SQL = over_facts("""
WITH a AS (
  SELECT customer_id, min(order_purchase_timestamp) AS first_purchase,
         max(order_purchase_timestamp) AS last_purchase, count(*) AS line_count,
         CAST(sum(CAST(price AS DECIMAL(18,2)) * 100) AS BIGINT) AS c, count(price) AS n
  FROM order_facts GROUP BY customer_id)
SELECT customer_id, first_purchase, last_purchase, line_count,
       CASE WHEN n > 0 THEN sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 END AS avg_item_price
FROM a
""")

FIRST_LAST_PRODUCT_SQL = over_facts("""
SELECT customer_id,
       arg_min(product_id, (order_purchase_timestamp, order_id, order_item_id)) AS first_product,
       arg_max(product_id, (order_purchase_timestamp, order_id, order_item_id)) AS last_product
FROM order_facts GROUP BY customer_id
""")

SELLER_MONTHLY_REVENUE_SQL = over_facts("""
SELECT seller_id, CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
       CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM order_facts GROUP BY ALL
""")

CUSTOMER_SEGMENTS_SQL = over_facts("""
WITH m AS (
  SELECT customer_id,
         CAST(sum(CAST(price AS DECIMAL(18,2)) * 100) AS BIGINT) AS c, count(price) AS n
  FROM order_facts GROUP BY customer_id),
a AS (
  SELECT customer_id,
         CASE WHEN n > 0 THEN sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100.0 END AS avg_item_price
  FROM m)
SELECT f.order_id, f.order_item_id, f.customer_id, a.avg_item_price,
       CASE WHEN a.avg_item_price >= 1200 THEN 'High_Value'
            WHEN a.avg_item_price >= 500 THEN 'Medium_value' ELSE 'Low_value' END AS customer_segment
FROM order_facts f LEFT JOIN a USING (customer_id)
""")

TOP_CUSTOMERS_SQL = over_facts("""
SELECT customer_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
FROM order_facts GROUP BY customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id LIMIT 10
""")

TOP_PRODUCTS_SQL = over_facts("""
SELECT product_id, count(*) AS lines_sold FROM order_facts GROUP BY product_id
ORDER BY lines_sold DESC, product_id LIMIT 10
""")

SELLER_TOP_LINES_RANK_SQL = over_facts("""
SELECT * FROM (
  SELECT seller_id, order_id, order_item_id, price,
         CAST(rank() OVER (PARTITION BY seller_id ORDER BY price DESC NULLS LAST) AS INTEGER) AS rank
  FROM order_facts) WHERE rank <= 5
""")

SELLER_TOP_LINES_DENSE_RANK_SQL = over_facts("""
SELECT * FROM (
  SELECT seller_id, order_id, order_item_id, price,
         CAST(dense_rank() OVER (PARTITION BY seller_id ORDER BY price DESC NULLS LAST) AS INTEGER)
           AS dense_rank
  FROM order_facts) WHERE dense_rank <= 5
""")

CATEGORY_REVENUE_SQL = over_facts("""
SELECT f.product_category_name, c.product_category_name_english, count(*) AS line_count,
       CAST(sum(CAST(f.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       count(DISTINCT f.seller_id) AS sellers
FROM order_facts f LEFT JOIN category_names c USING (product_category_name)
GROUP BY f.product_category_name, c.product_category_name_english
""")

MONTHLY_SALES_SQL = over_facts("""
WITH m AS (
  SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
         count(DISTINCT order_id) AS order_count, count(*) AS line_count,
         sum(CAST(price AS DECIMAL(18,2))) AS total
  FROM order_facts GROUP BY 1, 2)
SELECT year, month, order_count, line_count, CAST(total AS DOUBLE) AS revenue,
       CASE WHEN order_count > 0 THEN
         sign(CAST(total * 100 AS BIGINT)) * ((2 * abs(CAST(total * 100 AS BIGINT)) + order_count)
           // (2 * order_count)) / 100.0 END AS avg_order_value
FROM m
""")

SELLER_DELIVERY_DELAY_SQL = over_facts("""
WITH o AS (
  SELECT order_id,
         CAST(CAST(order_delivered_customer_date AS DATE) - CAST(order_estimated_delivery_date AS DATE)
              AS BIGINT) AS d
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      order_delivered_customer_date DESC NULLS LAST, order_status DESC NULLS LAST,
      customer_id DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
      order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
      order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT * FROM shop_orders)) WHERE rn = 1),
a AS (
  SELECT f.seller_id, count(*) AS n, count(*) FILTER (WHERE o.d > 0) AS late, sum(o.d) AS s
  FROM order_facts f JOIN o ON o.order_id = f.order_id
  WHERE f.order_status = 'delivered' AND o.d IS NOT NULL GROUP BY f.seller_id)
SELECT seller_id, n AS delivered_lines, late AS late_lines, round(late / n, 4) AS late_share,
       sign(s) * ((2 * abs(s) * 100 + n) // (2 * n)) / 100.0 AS avg_delay_days
FROM a
""")

BUYER_REPEAT_PURCHASES_SQL = """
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
    FROM (SELECT DISTINCT * FROM buyers)) WHERE rn = 1)
SELECT b.customer_unique_id, count(DISTINCT o.customer_id) AS customer_ids, count(*) AS orders,
       min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase, count(*) > 1 AS repeat_buyer
FROM o JOIN b ON b.customer_id = o.customer_id
GROUP BY b.customer_unique_id
"""

