"""Profiling and cleaning jobs over the raw extracts.

Row and NULL counts of all source tables, counts per category value, payment
statistics and quantiles, missing-value fills, label recoding and
de-duplication of the buyer extract.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.features import PAYMENT_LABELS, recode
from martlake.operators import aggregates, quality
from martlake.plans.facts import one_buyer_per_id
from martlake.sources.extracts import SOURCE_TABLES, Extracts

PAYMENT_MEASURES = ["payment_value", "payment_installments"]


def _sources(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    x = Extracts(spark, base)
    return {name: x.table(name) for name in SOURCE_TABLES}


def partition_skew_report(rows: DataFrame, keys: tuple[str, ...], parts: int = 10) -> DataFrame:
    """How evenly ``parts`` partitions fill when rows are laid out by each key.

    Rows are counted per key value first and only the counts are laid out, in
    the partitions where the rows themselves would go.
    """
    reports = []
    for key in keys:
        counts = rows.groupBy(F.col(key).alias("value")).agg(F.count("*").alias("rows"))
        filled = (counts.repartition(parts, "value").groupBy(F.spark_partition_id().alias("part"))
                  .agg(F.sum("rows").alias("rows"), F.count("*").alias("keys"),
                       F.max("rows").alias("top_rows"), F.min_by("value", F.struct(-F.col("rows"), "value")).alias("top")))
        smallest = F.when(F.count("*") < parts, 0).otherwise(F.min("rows"))
        reports.append(filled.agg(
            F.lit(key).alias("key_column"), F.sum("keys").alias("distinct_keys"),
            F.min_by("top", F.struct(-F.col("top_rows"), "top")).alias("top_key"),
            F.max("top_rows").alias("top_key_rows"),
            F.try_divide(F.max("top_rows"), F.sum("rows")).alias("top_key_share"),
            F.max("rows").alias("largest_part_rows"), smallest.alias("smallest_part_rows"),
            F.max("keys").alias("largest_part_keys")))
    return reduce(DataFrame.unionByName, reports)


def run_partition_skew_report(spark: SparkSession, base: str) -> DataFrame:
    """How evenly order lines spread by order, product and seller."""
    return partition_skew_report(Extracts(spark, base).order_lines, ("order_id", "product_id", "seller_id"))


def run_table_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each source table as stored, to spot loss on load."""
    return quality.table_row_counts(_sources(spark, base))


def run_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """NULL count of every column of every source table (one pass per table)."""
    return quality.null_counts_by_table(_sources(spark, base))


def run_buyer_state_counts(spark: SparkSession, base: str) -> DataFrame:
    """Buyer rows per state, largest first."""
    return aggregates.value_counts(Extracts(spark, base).buyers, "customer_state")


def run_payment_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Payment rows per payment type, largest first."""
    return aggregates.value_counts(Extracts(spark, base).order_payments, "payment_type")


def run_buyer_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """One buyer row per customer id, chosen repeatably."""
    return one_buyer_per_id(Extracts(spark, base).buyers).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
        "customer_state")


def run_payment_value_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of payment value and instalments."""
    return quality.describe_stats(Extracts(spark, base).order_payments, PAYMENT_MEASURES)


def run_payment_value_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact lower quartiles of payment value and instalments."""
    return quality.quartiles(Extracts(spark, base).order_payments, PAYMENT_MEASURES)


def run_payment_summary_stats(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, min, max and exact quartiles of payment
    value and instalments, one row per measure."""
    return quality.summary_stats(Extracts(spark, base).order_payments, PAYMENT_MEASURES)


def run_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact lower 1% and 99% quantiles of line price."""
    return quality.quantiles(Extracts(spark, base).order_lines, "price", [0.01, 0.99],
                             ["p01", "p99"])


def run_price_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 1% and 99% quantiles of line price (rank error under n/10000)."""
    return quality.quantiles(Extracts(spark, base).order_lines, "price", [0.01, 0.99],
                             ["p01", "p99"], approx=True, accuracy=10000)


def run_trim_price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Order lines priced between the exact 1% and 99% quantiles, bounds included."""
    return quality.trim_outliers(Extracts(spark, base).order_lines, "price", 0.01, 0.99)


def _payment_fill(df: DataFrame) -> DataFrame:
    return df.select("order_id", "payment_sequential", "payment_value",
                     "payment_value_imputed")


def run_payment_impute_mean(spark: SparkSession, base: str) -> DataFrame:
    """Missing payment values filled with the mean payment value."""
    return _payment_fill(quality.impute_mean(Extracts(spark, base).order_payments,
                                             "payment_value"))


def run_payment_impute_median(spark: SparkSession, base: str) -> DataFrame:
    """Missing payment values filled with the exact lower median."""
    return _payment_fill(quality.impute_median(Extracts(spark, base).order_payments,
                                               "payment_value"))


def run_payment_impute_median_approx(spark: SparkSession, base: str) -> DataFrame:
    """Missing payment values filled with an approximate median (rank error under n/10000)."""
    return _payment_fill(quality.impute_median_approx(Extracts(spark, base).order_payments,
                                                      "payment_value"))


def run_payment_type_labels(spark: SparkSession, base: str) -> DataFrame:
    """Display label of each payment's type code; unknown codes stay as they are."""
    p = Extracts(spark, base).order_payments
    return p.select("order_id", "payment_sequential", "payment_type",
                    recode("payment_type", PAYMENT_LABELS).alias("payment_label"))


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# DuckDB statements of the reports above, used as test oracles.
TABLE_ROW_COUNTS_SQL = _union(
    [f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in SOURCE_TABLES])

BUYER_STATE_COUNTS_SQL = """
SELECT customer_state, count(*) AS rows FROM buyers GROUP BY customer_state
"""

PAYMENT_TYPE_COUNTS_SQL = """
SELECT payment_type, count(*) AS rows FROM order_payments GROUP BY payment_type
"""

BUYER_DEDUPE_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    customer_city ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
    customer_state ASC NULLS LAST, customer_unique_id ASC NULLS LAST) AS rn
  FROM buyers) WHERE rn = 1
"""

PAYMENT_VALUE_STATS_SQL = _union([
    f"SELECT '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, "
    f"stddev_samp({m}) AS stddev, CAST(min({m}) AS DOUBLE) AS min, "
    f"CAST(max({m}) AS DOUBLE) AS max FROM order_payments" for m in PAYMENT_MEASURES])


def _lower_quantile_sql(table: str, col: str, pct: int) -> str:
    # smallest v with count(x <= v) * 100 >= pct * n, in integer arithmetic
    return (f"(SELECT CAST(min(v) AS DOUBLE) FROM (SELECT {col} AS v, "
            f"count(*) OVER (ORDER BY {col} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le, "
            f"count(*) OVER () AS n FROM {table} WHERE {col} IS NOT NULL) WHERE le * 100 >= {pct} * n)")


PAYMENT_VALUE_QUARTILES_SQL = _union([
    f"SELECT '{m}' AS measure, {_lower_quantile_sql('order_payments', m, 25)} AS q25, "
    f"{_lower_quantile_sql('order_payments', m, 50)} AS q50, "
    f"{_lower_quantile_sql('order_payments', m, 75)} AS q75" for m in PAYMENT_MEASURES])

PRICE_QUANTILES_SQL = (f"SELECT {_lower_quantile_sql('order_lines', 'price', 1)} AS p01, "
                       f"{_lower_quantile_sql('order_lines', 'price', 99)} AS p99")

TRIM_PRICE_OUTLIERS_SQL = f"""
SELECT * FROM order_lines
WHERE price BETWEEN {_lower_quantile_sql('order_lines', 'price', 1)}
                AND {_lower_quantile_sql('order_lines', 'price', 99)}
"""

PAYMENT_IMPUTE_MEAN_SQL = """
SELECT order_id, payment_sequential, payment_value,
       coalesce(payment_value, (SELECT avg(payment_value) FROM order_payments))
         AS payment_value_imputed
FROM order_payments
"""

PAYMENT_IMPUTE_MEDIAN_SQL = f"""
SELECT order_id, payment_sequential, payment_value,
       coalesce(payment_value, {_lower_quantile_sql('order_payments', 'payment_value', 50)})
         AS payment_value_imputed
FROM order_payments
"""

PAYMENT_TYPE_LABELS_SQL = """
SELECT order_id, payment_sequential, payment_type,
       CASE WHEN payment_type = 'boleto' THEN 'Bank Transfer'
            WHEN payment_type = 'credit_card' THEN 'Credit Card'
            ELSE payment_type END AS payment_label
FROM order_payments
"""

NULL_COUNTS_SQL = _union([
    f"SELECT '{t}' AS table_name, column_name, null_count FROM "
    f"(UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) "
    f"INTO NAME column_name VALUE null_count)" for t in SOURCE_TABLES])

PAYMENT_SUMMARY_STATS_SQL = _union([
    f"SELECT '{m}' AS measure, count({m}) AS count, avg({m}) AS mean, "
    f"stddev_samp({m}) AS stddev, CAST(min({m}) AS DOUBLE) AS min, "
    f"CAST(max({m}) AS DOUBLE) AS max, {_lower_quantile_sql('order_payments', m, 25)} AS q25, "
    f"{_lower_quantile_sql('order_payments', m, 50)} AS q50, "
    f"{_lower_quantile_sql('order_payments', m, 75)} AS q75 FROM order_payments"
    for m in PAYMENT_MEASURES])

