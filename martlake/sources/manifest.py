"""Manifest-driven ingest: land each listed CSV in bronze under its name.

A manifest is a JSON array of objects with ``csv_related_url`` (any URI
Spark reads) and ``file_name``.  Each entry is one distributed read and
write; only the manifest itself, a short list, is read on the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "csv_related_url string, file_name string"


def read_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", True).json(manifest)


def manifest_ingest(spark: SparkSession, manifest: str, bronze: str, at_once: int = 16) -> DataFrame:
    """Copy each listed CSV to ``bronze/<file_name>`` (header kept, text
    columns) and report the rows landed per file.

    ``at_once`` copies run side by side, so many small files keep a cluster
    busy.  Of entries with the same file name the last one stays.
    """
    entries = {entry["file_name"]: entry["csv_related_url"] for entry in read_manifest(spark, manifest).collect()}

    def land(name: str, source: str) -> tuple[str, str, str]:
        target = f"{bronze}/{name}"
        (spark.read.options(header=True, inferSchema=False).csv(source)
         .write.mode("overwrite").options(header=True).csv(target))
        return name, source, target

    with ThreadPoolExecutor(at_once) as pool:
        landed = list(pool.map(land, entries.keys(), entries.values()))
    report = spark.createDataFrame(landed, "file_name string, source string, target string")
    counts = [spark.read.options(header=True).csv(t).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("file_name"), "rows") for n, _, t in landed]
    if not counts:
        return report.withColumn("rows", F.lit(None).cast("long"))
    return report.join(reduce(DataFrame.unionByName, counts), "file_name", "left")
