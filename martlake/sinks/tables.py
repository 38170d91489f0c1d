"""Catalog tables: managed, external, bucketed, and idempotent appends.

Table data lives on the shared file system; the catalog only names it.
External tables take an explicit location, so dropping them keeps the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession


def _location(location: str | None) -> str:
    return f" LOCATION '{location}'" if location else ""


def create_table_if_absent(spark: SparkSession, name: str, columns: str,
                           location: str | None = None, fmt: str = "parquet") -> None:
    """``CREATE TABLE IF NOT EXISTS`` with declared columns."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {fmt}{_location(location)}")


def replace_table(spark: SparkSession, name: str, columns: str, location: str | None = None,
                  fmt: str = "parquet") -> str | None:
    """Drop the table if present and create it again, empty, with declared columns.

    An external table is placed in a new sub-folder of ``location``: dropping
    an external table keeps its files, so reusing the old folder would bring
    the replaced rows back.  Nothing is deleted; returns the folder used.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    target = f"{location.rstrip('/')}/{uuid.uuid4().hex}" if location else None
    create_table_if_absent(spark, name, columns, target, fmt)
    return target


def append_new_keys(spark: SparkSession, rows: DataFrame, table: str, key: Column) -> DataFrame:
    """Append the rows whose ``key`` the table does not hold yet.

    The anti join shuffles both sides on the key; re-running with the same
    rows appends nothing.  Returns the appended rows.
    """
    target = spark.table(table)
    fresh = (rows.withColumn("_key", key)
             .join(target.select(key.alias("_key")).distinct(), "_key", "left_anti")
             .drop("_key")
             .select(*target.columns))
    fresh = fresh.checkpoint()
    fresh.write.insertInto(table)
    return fresh


def managed_table(df: DataFrame, name: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Save as a managed table in the session's warehouse."""
    df.write.format(fmt).mode(mode).saveAsTable(name)


def external_table_from(df: DataFrame, name: str, path: str, fmt: str = "parquet",
                        mode: str = "overwrite", **options) -> None:
    """Save as a table whose files live at ``path``."""
    df.write.format(fmt).mode(mode).options(path=path, **options).saveAsTable(name)


def create_table_as(spark: SparkSession, name: str, query: str, location: str | None = None,
                    fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """``CREATE TABLE ... AS SELECT`` (external when a location is given)."""
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"'{k}' '{v}'" for k, v in options.items()) + ")"
    spark.sql(f"CREATE TABLE {name} USING {fmt}{opts}{_location(location)} AS {query}")


def external_csv_table(spark: SparkSession, name: str, path: str, columns: str | None = None,
                       header: bool = True, **options: str) -> None:
    """A table over existing CSV files, with or without declared columns;
    ``options`` are those of Spark's CSV reader."""
    cols = f" ({columns})" if columns else ""
    more = "".join(f", {k} '{v}'" for k, v in options.items())
    spark.sql(f"CREATE TABLE {name}{cols} USING csv "
              f"OPTIONS (header '{str(header).lower()}', path '{path}'{more})")


def external_parquet_table(spark: SparkSession, name: str, path: str,
                           columns: str | None = None) -> None:
    """A table over an existing Parquet folder."""
    cols = f" ({columns})" if columns else ""
    spark.sql(f"CREATE TABLE {name}{cols} USING parquet LOCATION '{path}'")


def bucketed_table(df: DataFrame, name: str, key: str, buckets: int, path: str,
                   mode: str = "overwrite") -> None:
    """Store ``df`` in ``buckets`` buckets by ``key``, sorted by it within each,
    so joins between tables bucketed alike need no exchange."""
    (df.write.mode(mode).format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(name))


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table: managed data goes, external files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def jdbc_replace(df: DataFrame, url: str, table: str, column_types: str | None = None,
                 batch_size: int = 500, properties: dict[str, str] | None = None) -> None:
    """Drop and recreate a database table, then insert in batches.

    Each task opens one connection and sends its rows in batches of
    ``batch_size`` inserts; replacing the whole table keeps a re-run (or a
    retried job) from leaving duplicates.
    """
    writer = (df.write.format("jdbc").mode("overwrite")
              .option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "false"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_append(spark: SparkSession, df: DataFrame, url: str, table: str,
                key: list[str] | None = None, properties: dict[str, str] | None = None) -> None:
    """Append to a database table, creating it when absent; with ``key``, rows
    whose key the table already holds are skipped."""
    opts = dict(url=url, dbtable=table, **(properties or {}))
    if key:
        try:
            existing = spark.read.format("jdbc").options(**opts).load().select(*key)
            df = df.join(existing.distinct(), key, "left_anti")
        except Exception as exc:
            if "not exist" not in str(exc).lower() and "not found" not in str(exc).lower():
                raise
    df.write.format("jdbc").mode("append").options(**opts).save()


def jdbc_scan(spark: SparkSession, url: str, table: str, split_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a database table, in ``partitions`` parallel range queries when a
    numeric split column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if split_column is not None:
        reader = (reader.option("partitionColumn", split_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def gold_views(spark: SparkSession, schema: str, silver_path: str, status_col: str = "order_status",
               status: str = "delivered", location: str | None = None) -> tuple[str, str]:
    """Create ``schema`` (at ``location`` when given) with two lasting views over
    a silver Parquet folder: every row, and the rows whose ``status_col`` is
    exactly ``status``."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{_location(location)}")
    all_rows, selected = f"{schema}.orders_all", f"{schema}.orders_{status}"
    spark.sql(f"CREATE OR REPLACE VIEW {all_rows} AS SELECT * FROM parquet.`{silver_path}`")
    spark.sql(f"CREATE OR REPLACE VIEW {selected} AS SELECT * FROM {all_rows} "
              f"WHERE {status_col} = '{status}'")
    return all_rows, selected


def gold_export(spark: SparkSession, view: str, table: str, path: str,
                compression: str = "snappy") -> None:
    """Materialize a view as an external Parquet table at ``path``."""
    create_table_as(spark, table, f"SELECT * FROM {view}", location=path,
                    options={"compression": compression})

