"""Document collections: one JSON document per row.

The default store is a folder of JSON Lines files.  Any Spark data source
that holds documents can be named with ``fmt`` and ``options`` (a document
database connector, for example) when its package is on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID_FIELD = "_id"


def document_write(df: DataFrame, target: str, fmt: str = "json", mode: str = "append",
                   id_field: str = ID_FIELD, **options) -> None:
    """Write each row as one document with a store id derived from its content.

    The id is a hash of the row, so a retried task writes the same ids.
    """
    docs = df.withColumn(id_field, F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256))
    writer = docs.write.mode(mode).options(**options)
    if fmt == "json":
        writer.json(target)
    else:
        writer.format(fmt).save(target)


def document_scan(spark: SparkSession, source: str, schema: str | None = None,
                  fmt: str = "json", id_field: str = ID_FIELD, **options) -> DataFrame:
    """Load a document collection and drop the store's id field."""
    reader = spark.read.options(**options)
    if schema:
        reader = reader.schema(f"{schema}, `{id_field}` string")
    df = reader.json(source) if fmt == "json" else reader.format(fmt).load(source)
    return df.drop(id_field)
