"""Views, caching and physical layout.

These are user-level calls on Spark's catalog and cache manager.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def temp_view_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a session view under its keyword and run ``query``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def global_temp_view(df: DataFrame, name: str, replace: bool = True) -> str:
    """Share a view with every session of the application (``global_temp.<name>``)."""
    if replace:
        df.createOrReplaceGlobalTempView(name)
    else:
        df.createGlobalTempView(name)
    return f"global_temp.{name}"


def list_tables(spark: SparkSession, schema: str | None = None) -> DataFrame:
    """Tables and views of a namespace."""
    return spark.sql(f"SHOW TABLES IN {schema}" if schema else "SHOW TABLES")


def describe_table(spark: SparkSession, name: str, extended: bool = False) -> DataFrame:
    """Column names and types; with ``extended`` also the table's kind, format and location."""
    return spark.sql(f"DESCRIBE {'EXTENDED ' if extended else ''}{name}")


def describe_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column names and types of a frame."""
    return spark.createDataFrame([(f.name, f.dataType.simpleString(), f.nullable)
                                  for f in df.schema.fields],
                                 "col_name string, data_type string, nullable boolean")


@contextmanager
def cached_frame(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` lazily for the actions inside the block, then release it."""
    cached = df.cache()
    try:
        yield cached
    finally:
        cached.unpersist()


def cache_table(spark: SparkSession, name: str, lazy: bool = True) -> None:
    """Cache a table, eagerly (runs a job now) or lazily (on first use)."""
    spark.sql(f"CACHE {'LAZY ' if lazy else ''}TABLE {name}")


def uncache_table(spark: SparkSession, name: str | None = None) -> None:
    """Release one cached table, or every cached table and frame."""
    if name:
        spark.sql(f"UNCACHE TABLE IF EXISTS {name}")
    else:
        spark.catalog.clearCache()


def repartition_rows(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Shuffle into n partitions, evenly or hashed by key."""
    return df.repartition(n, *keys) if keys else df.repartition(n)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Fewer partitions without a shuffle (merges neighbouring partitions)."""
    return df.coalesce(n)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows in each non-empty partition of ``df``."""
    return (df.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows")).orderBy("partition"))
