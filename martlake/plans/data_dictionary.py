"""Data dictionary: every column of the tables in a catalog schema, with its distinct values and fitness as a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.catalog import describe_table, list_tables
from martlake.session import fresh_dir, unique_name
from martlake.sinks.tables import managed_table
from martlake.sources.extracts import SOURCE_TABLES, read_extract


def _bytes(column: str, kind: str) -> Column:
    """The value as bytes, which are equal for equal values only."""
    value = F.col(f"`{column}`")
    if kind in ("float", "double"):
        value = value + F.lit(0.0).cast(kind)  # -0.0 equals 0.0
    return (value if kind == "binary" else value.cast("string")).cast("binary")


def column_values(table: DataFrame) -> DataFrame:
    """``position``, ``distinct_values`` and ``is_key`` of every column, all in one pass.

    Each row turns into one row per filled column; values are counted per
    column, first within each task, so common values hardly move.  Columns hold
    plain values, not arrays or maps.
    """
    values = F.array(*[F.struct(F.lit(i + 1).alias("position"), _bytes(name, kind).alias("value"))
                       for i, (name, kind) in enumerate(table.dtypes)])
    # One more row per table row, at position 0, counts the rows.
    cells = table.select(F.explode(F.concat(F.array(F.struct(F.lit(0).alias("position"), F.lit(b"").alias("value"))), values)).alias("cell"))
    counts = cells.select("cell.*").where("value is not null").groupBy("position", "value").agg(F.count("*").alias("n"))
    per_column = counts.groupBy("position").agg(F.count("*").alias("distinct_values"), F.sum("n").alias("filled"))
    # A column is a key if it has as many distinct values as the table has rows.
    columns = F.array(*[F.lit(i + 1) for i in range(len(table.columns))])
    found = per_column.agg(F.map_from_entries(F.collect_list(F.struct("position", F.struct("distinct_values", "filled")))).alias("found"))
    return found.select("found", F.explode(columns).alias("position")).select(
        "position", F.coalesce(F.col("found")[F.col("position")]["distinct_values"], F.lit(0)).alias("distinct_values"),
        F.coalesce(F.col("found")[F.col("position")]["distinct_values"] == F.col("found")[F.lit(0)]["filled"], F.lit(False)).alias("is_key"))


def data_dictionary(spark: SparkSession, schema: str) -> DataFrame:
    """A row for every column of the tables that the catalog lists in ``schema``."""
    out = None
    for name in sorted(r["tableName"] for r in list_tables(spark, schema).where("NOT isTemporary").collect()):
        kinds = describe_table(spark, f"{schema}.`{name}`").select("col_name", "data_type").collect()
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("data_type")) for c, kind in kinds])
        rows = column_values(spark.table(f"{schema}.`{name}`")).withColumn("column", F.element_at(columns, F.col("position"))).select(
            F.lit(name).alias("table_name"), "column.column_name", "position", "column.data_type", "distinct_values", "is_key")
        out = rows if out is None else out.union(rows)
    if out is None:
        raise ValueError(f"no table in {schema}")
    return out


def publish_tables(spark: SparkSession, base: str, schema: str, folder: str) -> None:
    """Save every source table under its own name in a new catalog schema, with its files in ``folder``."""
    spark.sql(f"CREATE SCHEMA {schema} LOCATION '{folder}'")
    for name in SOURCE_TABLES:
        managed_table(read_extract(spark, base, name), f"{schema}.{name}")


def run_data_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Publish the extracts in a schema of their own; returns its data dictionary."""
    schema = unique_name("extracts")
    publish_tables(spark, base, schema, fresh_dir(spark, "extracts"))
    return data_dictionary(spark, schema)
