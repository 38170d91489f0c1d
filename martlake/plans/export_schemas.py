"""Column types of the customer exports, inferred for each export and for all together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions.csvlines import CUSTOMER_FIELDS, is_data_line, iso_date, split_fields, whole_number
from martlake.sources.extracts import read_extract

DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _fits(value: Column) -> dict[str, Column]:
    """Whether a text can be read as each type, narrowest type first."""
    return {
        "int": whole_number(value).between(-2**31, 2**31 - 1) & whole_number(value).isNotNull(),
        "bigint": whole_number(value).isNotNull(),
        "double": value.rlike(DECIMAL_NUMBER),
        "date": iso_date(value).isNotNull(),
        "boolean": F.lower(value).isin("true", "false"),
    }


def _narrowest(kinds: list[str]) -> Column:
    """The first type that all values fit; string if there is none, or no value."""
    return F.coalesce(*[F.when(F.col(f"fits_{k}"), F.lit(k)) for k in kinds], F.lit("string"))


def export_schema_report(lines: DataFrame, columns: list[str] = CUSTOMER_FIELDS) -> DataFrame:
    """One row per export and column: filled values, inferred type, and whether it is the type over all exports.

    Whether all values fit a type can be merged: each task reduces its lines to
    one row per export and column, and the exports' rows give the common types.
    Exports without data lines have no values.
    """
    parts = split_fields("line", trim=True)
    values = F.transform(F.sequence(F.lit(0), F.lit(len(columns) - 1)), lambda i: F.when(is_data_line(), F.nullif(F.get(parts, i), F.lit(""))))
    cells = lines.select("file_name", F.posexplode(values).alias("at", "value"))
    fits = _fits(F.col("value"))
    per_export = cells.groupBy("file_name", "at").agg(
        F.count("value").alias("filled_values"),
        *[F.bool_and(F.when(F.col("value").isNotNull(), held)).alias(f"fits_{kind}") for kind, held in fits.items()])
    common = per_export.groupBy("at").agg(*[F.bool_and(f"fits_{kind}").alias(f"fits_{kind}") for kind in fits])
    common = common.select("at", _narrowest(list(fits)).alias("common_type"))  # one row per column
    rows = per_export.withColumn("inferred_type", _narrowest(list(fits))).join(F.broadcast(common), "at")
    return rows.select("file_name", F.array(*map(F.lit, columns))[F.col("at")].alias("column_name"), "filled_values",
                       "inferred_type", "common_type", (F.col("inferred_type") == F.col("common_type")).alias("agrees"))


def run_export_schema_report(spark: SparkSession, base: str) -> DataFrame:
    """Inferred types of the customer exports."""
    return export_schema_report(read_extract(spark, base, "customer_csv_lines"))


EXPORT_SCHEMA_REPORT_SQL = r"""
WITH names AS (SELECT unnest(['customer_id', 'name', 'city', 'state', 'country', 'registration_date', 'is_active']) AS column_name,
                      unnest(range(1, 8)) AS place),
cells AS (
  SELECT file_name, column_name,
         CASE WHEN line <> '' AND line <> 'customer_id,name,city,state,country,registration_date,is_active'
              THEN nullif(trim(string_split(line, ',')[place], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '') END AS v
  FROM customer_csv_lines, names),
fits AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 1
                 WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 2
                 WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 3
                 WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(v AS DATE) IS NOT NULL THEN 4
                 WHEN lower(v) IN ('true', 'false') THEN 5 WHEN v IS NOT NULL THEN 6 END AS kind
  FROM cells),
typed AS (
  SELECT file_name, column_name, count(v) AS filled_values, max(kind) AS top, min(kind) AS low FROM fits GROUP BY ALL),
judged AS (
  SELECT *, CASE WHEN top <= 3 OR top = low THEN top ELSE 6 END AS own, max(top) OVER w AS every_top, min(low) OVER w AS every_low
  FROM typed WINDOW w AS (PARTITION BY column_name)),
named AS (
  SELECT *, CASE WHEN every_top <= 3 OR every_top = every_low THEN every_top ELSE 6 END AS common,
         ['int', 'bigint', 'double', 'date', 'boolean', 'string'] AS types
  FROM judged)
SELECT file_name, column_name, filled_values, coalesce(types[own], 'string') AS inferred_type,
       coalesce(types[common], 'string') AS common_type, inferred_type = common_type AS agrees
FROM named
"""
