"""User-supplied functions applied to order lines.

``seller_price_fold`` folds each seller's line prices (in cents) with a
Python function through the two-step partial/final fold; with addition it
equals the seller's exact price total, which makes it easy to check.
"""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.numeric import cents
from martlake.operators.udfs import reduce_by_key
from martlake.sources.extracts import Extracts


def seller_price_fold(lines: DataFrame, fn=operator.add) -> DataFrame:
    """Fold of each seller's line prices in cents with ``fn``."""
    priced = lines.select("seller_id", cents("price").alias("price_cents"))
    return (reduce_by_key(priced, "seller_id", "price_cents", fn, "long")
            .select("seller_id", F.col("value").alias("price_cents")))


def run_user_row_function(spark: SparkSession, base: str) -> DataFrame:
    """Each seller's line prices in cents folded by addition, through a user function."""
    return seller_price_fold(Extracts(spark, base).order_lines)


# DuckDB statement of the fold with addition, used as a test oracle.
USER_ROW_FUNCTION_SQL = """
SELECT seller_id, CAST(sum(CAST(price AS DECIMAL(18,2)) * 100) AS BIGINT) AS price_cents
FROM order_lines WHERE price IS NOT NULL GROUP BY seller_id
"""
