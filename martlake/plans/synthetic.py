"""Generated tables sized from the data at hand.

Each table gets the text volume of the customer export lines, so the generated
marketplace grows with the extracts that it stands in for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.session import fresh_dir
from martlake.sources import synth
from martlake.sources.extracts import Extracts
from martlake.sources.files import list_files


def export_size_mb(lines: DataFrame) -> float:
    """Megabytes of the export lines as text (one newline per line)."""
    total = lines.agg(F.sum(F.octet_length("line") + 1)).first()[0] or 0
    return total / (1024 * 1024)


def run_synth_to_size(spark: SparkSession, base: str) -> DataFrame:
    """Generate the five tables at the export size; report rows and CSV bytes."""
    x = Extracts(spark, base)
    size = round(export_size_mb(x.customer_csv_lines), 3)
    values = synth.vocabulary(x.buyers, x.category_names, x.order_payments, x.shop_orders)
    parts = []
    for name, path in synth.write_marketplace(spark, fresh_dir(spark, "synthetic"), size, values).items():
        rows = spark.read.csv(path, header=True).agg(F.count("*").alias("rows"))
        written = list_files(spark, path, "*.csv").agg(F.sum("length").alias("csv_bytes"))
        parts.append(rows.crossJoin(written).select(
            F.lit(name).alias("table_name"), F.lit(size).alias("target_mb"), "rows", "csv_bytes"))
    return reduce(DataFrame.unionByName, parts)
