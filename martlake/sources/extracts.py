"""Raw marketplace extracts.

Each extract is a Parquet table named after its source system table.  The
reader only names the table; column pruning and filters from later steps reach
the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The twelve source tables the marketplace jobs receive.
SOURCE_TABLES = (
    "buyers", "merchants", "products", "category_names", "shop_orders", "order_lines",
    "order_payments", "order_reviews", "geo_points", "order_events", "api_records",
    "customer_csv_lines",
)


def extract_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one extract from the folder ``base``."""
    return spark.read.parquet(extract_path(base, name))


class Extracts:
    """Lazy access to the extracts of one folder: ``Extracts(spark, base).shop_orders``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_extract(self.spark, self.base, name)

    def table(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.base, name)
