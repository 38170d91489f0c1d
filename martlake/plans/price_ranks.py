"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlake.session import fresh_dir
from martlake.sources.extracts import read_extract

EXACT = "decimal(28,6)"
STORED = "order_id string, order_item_id int, price double, range int"


def global_price_rank(lines: DataFrame, folder: str, ranges: int | None = None) -> DataFrame:
    """Place, rank by price and running share of sales of every order line, highest price first.

    The lines are dealt to tasks by ranges of the sort order and written to
    ``folder``.  Each range is numbered on its own; one row for each range then
    tells how many lines, and how much money, lie before it.  Lines of the same
    price may fill several ranges: their rank is the place of the first of them.
    Spark chooses the number of ranges by the size of the data unless it is given.
    """
    spark = lines.sparkSession
    rows = lines.groupBy("order_id", "order_item_id").agg(F.max("price").alias("price"))
    order = [F.col("price").desc_nulls_last(), F.col("order_id"), F.col("order_item_id")]
    rows = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    rows.withColumn("range", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.schema(STORED).parquet(folder)

    inside = Window.partitionBy("range").orderBy(*order)
    money = F.coalesce(F.col("price").cast(EXACT), F.lit(0).cast(EXACT))
    rows = rows.select("*", F.row_number().over(inside).alias("own_place"), F.rank().over(Window.partitionBy("range").orderBy(order[0])).alias("own_rank"),
                       F.sum(money).over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("own_sum"))

    # One row per range.  Its last price may go on in the next ones.
    prices = spark.read.schema(STORED).parquet(folder).groupBy("range", "price").agg(F.count("*").alias("n"), F.sum(money).alias("sum"))
    ranges = prices.groupBy("range").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.max("price").alias("top"),
                                         F.min("price").alias("last"), F.sum(F.when(F.col("price").isNull(), F.col("n"))).alias("unpriced"),
                                         F.min_by("n", "price").alias("n_last"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select("*", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                           F.coalesce(F.sum("sum").over(before), F.lit(0).cast(EXACT)).alias("sum_before"),
                           F.sum("sum").over(every).alias("total"))
    start = F.col("n_before") + F.col("n") - F.coalesce("unpriced", F.lit(0)) - F.col("n_last") + 1
    starts = ranges.groupBy(F.col("last").alias("top")).agg(F.min(start).alias("top_start"))
    ranges = ranges.join(starts, "top", "left").select("range", "top", "top_start", "n_before", "sum_before", "total")
    rows = rows.join(ranges, "range")
    rank = F.when(F.col("price") == F.col("top"), F.col("top_start"))
    return rows.select(
        "order_id", "order_item_id", "price", (F.col("n_before") + F.col("own_place")).alias("place"),
        F.when(F.col("price").isNotNull(), F.coalesce(rank, F.col("n_before") + F.col("own_rank"))).alias("price_rank"),
        F.try_divide((F.col("sum_before") + F.col("own_sum")).cast("double"), F.col("total").cast("double")).alias("sales_share"))


def run_global_price_rank(spark: SparkSession, base: str) -> DataFrame:
    """Rank all order lines of the extracts by price."""
    lines = read_extract(spark, base, "order_lines").select("order_id", "order_item_id", "price")
    return global_price_rank(lines, fresh_dir(spark, "price-ranks"))


GLOBAL_PRICE_RANK_SQL = """
WITH l AS (SELECT order_id, order_item_id, max(price) AS price FROM order_lines GROUP BY ALL)
SELECT order_id, order_item_id, price, row_number() OVER w AS place,
       CASE WHEN price IS NOT NULL THEN rank() OVER (ORDER BY price DESC NULLS LAST) END AS price_rank,
       CAST(sum(coalesce(CAST(price AS DECIMAL(28,6)), 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / nullif((SELECT CAST(sum(CAST(price AS DECIMAL(28,6))) AS DOUBLE) FROM l), 0) AS sales_share
FROM l WINDOW w AS (ORDER BY price DESC NULLS LAST, order_id, order_item_id)
"""
