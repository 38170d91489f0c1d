"""Broken references between the extracts: rows that name a missing parent are reported and set aside."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import fresh_dir
from martlake.sinks.files import parquet_write
from martlake.sources.extracts import Extracts

# Table, column and the table that must hold the value, in a column of the same name.
REFERENCES = (
    ("order_lines", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_reviews", "order_id", "shop_orders"),
    ("order_lines", "product_id", "products"),
    ("order_lines", "seller_id", "merchants"),
    ("shop_orders", "customer_id", "buyers"),
    ("products", "product_category_name", "category_names"),
)


def orphan_rows(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """The rows of ``child`` whose value in ``column`` no row of ``parent`` has, with all their columns.

    NULL refers to nothing and is no orphan.  The parent's keys go into the
    join as they are: rows of a value that very many children share can then be
    split over several tasks.
    """
    named = child.where(F.col(column).isNotNull())
    return named.alias("child").join(parent.select(column).alias("parent"),
                                     F.col(f"child.{column}") == F.col(f"parent.{column}"), "left_anti")


def quarantine(spark: SparkSession, table: Callable[[str], DataFrame], folder: str,
               references: Iterable[tuple[str, str, str]] = REFERENCES) -> DataFrame:
    """Check every reference; returns a row for each, broken or not.

    ``table`` gives a table by its name.  The orphans of a reference are written
    to ``folder/<table>.<column>``, also when there are none; the tables stay
    as they are.
    """
    references = tuple(references)
    totals = {}
    for child in dict.fromkeys(r[0] for r in references):
        columns = [column for name, column, _ in references if name == child]
        totals[child] = table(child).agg(F.count("*").alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    report = []
    for child, column, parent in references:
        path = f"{folder}/{child}.{column}"
        parquet_write(orphan_rows(table(child), table(parent), column), path)
        orphans = spark.read.parquet(path).agg(F.count("*").alias("rows"), F.count_distinct(column).alias("keys")).first()
        report.append((child, column, parent, totals[child]["_rows"], totals[child][column], orphans["rows"], orphans["keys"]))
    return spark.createDataFrame(report, "child_table string, child_column string, parent_table string, rows long, "
                                         "null_rows long, orphan_rows long, orphan_keys long")


def run_broken_reference_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine the broken references of the extracts under the work folder; returns the report."""
    return quarantine(spark, Extracts(spark, base).table, fresh_dir(spark, "quarantine"))


BROKEN_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, count(*) AS "rows",
       count(*) - count({column}) AS null_rows,
       count(*) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphan_rows,
       count(DISTINCT {column}) FILTER (
         WHERE {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphan_keys
FROM {child}""" for child, column, parent in REFERENCES)
