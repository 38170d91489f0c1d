"""City reports: one name per city, and customer activity from published exports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martlake.functions.csvlines import CUSTOMER_SCHEMA
from martlake.plans.customer_exports import CUSTOMER_COLUMNS, write_export_files
from martlake.session import fresh_dir, unique_name
from martlake.sinks.tables import create_table_as, drop_table, external_csv_table
from martlake.sources.extracts import Extracts


def unified_name(name: str) -> str:
    """A name without accents, upper case and extra white space."""
    letters = (c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(StringType())
def unified_names(names: pd.Series) -> pd.Series:
    return names.map(unified_name, na_action="ignore")


def city_directory(buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Buyers, sellers and spellings per state and unified city name."""
    nobody = F.lit(None).cast("string")
    seen = buyers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("spelling"),
                         F.col("customer_id").alias("buyer"), nobody.alias("seller"))
    seen = seen.union(sellers.select("seller_state", "seller_city", nobody, "seller_id"))
    # Only distinct spellings go through Python.
    names = seen.select("spelling").distinct().withColumn("city", unified_names("spelling"))
    return seen.join(names, "spelling").groupBy("state", "city").agg(
        F.count_distinct("spelling").alias("spellings"), F.count_distinct("buyer").alias("buyers"),
        F.count_distinct("seller").alias("sellers"))


def city_activity_report(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Customers, active customers and first registration per city.

    The export lines are published as CSV files under an external table, and
    their active customers as a managed table; both are read with SQL.  The
    external table goes afterwards, its files stay.
    """
    exports, active = unique_name("customer_exports"), unique_name("active_customers")
    external_csv_table(spark, exports, write_export_files(lines, f"{folder}/exports", True),
                       f"line_id long, {CUSTOMER_SCHEMA}", header=False, mode="DROPMALFORMED",
                       dateFormat="yyyy-MM-dd", columnPruning="false", recursiveFileLookup="true",
                       ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true", quote="\\0")
    # The reader gives NULL for an empty field; a line needs these three.
    rows = f"""SELECT {', '.join(CUSTOMER_COLUMNS)} FROM {exports}
               WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL AND is_active IS NOT NULL"""
    create_table_as(spark, active, f"SELECT DISTINCT city, customer_id FROM ({rows}) WHERE is_active")
    spark.sql(f"""
        SELECT coalesce(e.city, '') AS city, customers, coalesce(active_customers, 0L) AS active_customers,
               first_registration
        FROM (SELECT city, count(DISTINCT customer_id) AS customers,
                     min(registration_date) AS first_registration FROM ({rows}) GROUP BY city) e
        LEFT JOIN (SELECT city, count(*) AS active_customers FROM {active} GROUP BY city) a
        ON e.city <=> a.city""").write.parquet(f"{folder}/report")
    drop_table(spark, exports)
    return spark.read.parquet(f"{folder}/report")


def run_city_directory(spark: SparkSession, base: str) -> DataFrame:
    """Buyers and sellers per city, whatever the spelling of its name."""
    x = Extracts(spark, base)
    return city_directory(x.buyers, x.merchants)


def run_city_activity_report(spark: SparkSession, base: str) -> DataFrame:
    """Customers and active customers per city of the exports, through catalog tables."""
    return city_activity_report(spark, Extracts(spark, base).customer_csv_lines,
                                fresh_dir(spark, "city-activity"))


# DuckDB statements of the reports above, used as test oracles.
CITY_DIRECTORY_SQL = r"""
SELECT state, trim(regexp_replace(lower(strip_accents(spelling)), '\s+', ' ', 'g')) AS city,
       count(DISTINCT spelling) AS spellings, count(DISTINCT buyer) AS buyers, count(DISTINCT seller) AS sellers
FROM (SELECT customer_state AS state, customer_city AS spelling, customer_id AS buyer, NULL AS seller FROM buyers
      UNION ALL SELECT seller_state, seller_city, NULL, seller_id FROM merchants)
GROUP BY 1, 2
"""

CITY_ACTIVITY_REPORT_SQL = r"""
SELECT f[3] AS city, count(DISTINCT CAST(f[1] AS BIGINT)) AS customers,
       count(DISTINCT CASE WHEN lower(f[7]) = 'true' THEN CAST(f[1] AS BIGINT) END) AS active_customers,
       min(CAST(f[6] AS DATE)) AS first_registration
FROM (SELECT list_transform(string_split(line, ','), lambda x: trim(x)) AS f FROM customer_csv_lines)
WHERE len(f) = 7 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_matches(f[6], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
      AND try_strptime(f[6], '%Y-%m-%d') IS NOT NULL AND lower(f[7]) IN ('true', 'false')
GROUP BY 1
"""
