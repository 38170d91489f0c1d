"""File sources: CSV in its read modes, Parquet, text, and SQL over files.

Pipelines declare schemas: inference costs a full extra pass over the files.
Paths may be any file system URI Spark reads (HDFS, object stores, local).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"


def csv_scan_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """CSV with a header and inferred types (one extra pass to infer)."""
    return spark.read.csv(path, header=header, inferSchema=True)


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType | str,
                   header: bool = True, **options) -> DataFrame:
    """CSV with a declared schema and no inference pass."""
    return spark.read.schema(schema).options(header=header, **options).csv(path)


def csv_scan_strings(spark: SparkSession, path: str) -> DataFrame:
    """CSV with names from the header and every column left as text."""
    return spark.read.csv(path, header=True, inferSchema=False)


def _with_corrupt(schema: T.StructType | str, corrupt: str) -> T.StructType | str:
    if isinstance(schema, str):
        return schema if corrupt in schema else f"{schema}, `{corrupt}` string"
    if corrupt not in schema.fieldNames():
        return T.StructType(schema.fields + [T.StructField(corrupt, T.StringType(), True)])
    return schema


def csv_read_mode(spark: SparkSession, path: str, schema: T.StructType | str, mode: str,
                  header: bool = False, corrupt_column: str = CORRUPT_COLUMN,
                  **options) -> DataFrame:
    """CSV read with a declared schema in one of Spark's parse modes.

    PERMISSIVE keeps malformed records with NULL in fields that fail and the
    raw text in ``corrupt_column``; DROPMALFORMED drops them; FAILFAST raises
    on the first one.  Quoting is off and fields are trimmed.
    Whole lines are parsed whatever columns a query selects, so a count sees the
    same malformed lines as the rows do.
    """
    opts = dict(header=header, mode=mode, dateFormat="yyyy-MM-dd", quote="\u0000",
                ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=True, columnPruning=False)
    opts.update(options)
    st = _with_corrupt(schema, corrupt_column) if mode == "PERMISSIVE" else schema
    if mode == "PERMISSIVE":
        opts["columnNameOfCorruptRecord"] = corrupt_column
    return spark.read.schema(st).options(**opts).csv(path)


def csv_permissive(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    return csv_read_mode(spark, path, schema, "PERMISSIVE", **options)


def csv_dropmalformed(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    return csv_read_mode(spark, path, schema, "DROPMALFORMED", **options)


def csv_failfast(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    return csv_read_mode(spark, path, schema, "FAILFAST", **options)


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Paths of the files under ``folder`` (file contents are not read)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
            .option("recursiveFileLookup", "true").load(folder)
            .select("path", "length"))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder."""
    return spark.read.parquet(path)


def sql_on_files(spark: SparkSession, path: str, fmt: str = "parquet",
                 limit: int | None = None) -> DataFrame:
    """Query files by path with no table defined."""
    text = f"SELECT * FROM {fmt}.`{path}`" + (f" LIMIT {int(limit)}" if limit else "")
    return spark.sql(text)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text, in column ``value``."""
    return spark.read.text(path)


def inline_table(spark: SparkSession, rows, schema) -> DataFrame:
    """A small lookup table from tuples, dicts or a pandas frame."""
    return spark.createDataFrame(rows, schema)


def range_table(spark: SparkSession, n: int) -> DataFrame:
    """Column ``id`` from 0 to n-1."""
    return spark.range(n)


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the name of the file each row came from."""
    return df.withColumn(name, F.col("_metadata.file_name"))
