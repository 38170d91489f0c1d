"""Customer topic jobs: publish parsed exports, ingest, and keep current state.

Every stream runs with a checkpoint folder, so a stopped query resumes after
the last committed batch.  Batch outputs are written per batch id with a
dynamic partition overwrite: a batch replayed after a failure replaces its
own earlier output instead of adding to it, which makes the sinks
exactly-once on top of Spark's at-least-once batch replay.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import csvlines
from martlake.streaming.messages import decode_messages, encode_messages, publish, read_topic

INGEST_COLUMNS = ["msg_id", "msg_offset", "customer_id", "name", "city", "state", "country",
                  "registration_date", "is_active", "updated_at", "msg_timestamp"]

STATE_COLUMNS = ["customer_id", "name", "city", "state", "country", "registration_date",
                 "is_active", "updated_at", "msg_id"]

STATE_SCHEMA = ("customer_id long, name string, city string, state string, country string, "
                "registration_date date, is_active boolean, updated_at long, msg_id long, "
                "version long, bucket int")

EVENT_SCHEMA = ("msg_id long, topic string, msg_partition int, msg_offset long, msg_key binary, "
                "msg_value binary, msg_timestamp timestamp_ntz")


# ---------------------------------------------------------------- publishing

def customer_messages(lines: DataFrame) -> DataFrame:
    """One keyed JSON message per well-formed export line."""
    parsed = csvlines.parse_strict(lines.where(csvlines.is_data_line("line")))
    good = parsed.where(F.col("well_formed"))
    return encode_messages(good, "customer_id", ["customer_id", "name", "city", "state",
                                                 "country", "registration_date", "is_active"])


def publish_customers(spark: SparkSession, lines: DataFrame, topic: str,
                      transport: str = "files") -> tuple[DataFrame, int]:
    """Publish the messages of the export lines; returns them and the delivered count."""
    messages = customer_messages(lines).select("line_id", "key", "value")
    delivered = publish(messages, topic, transport)
    return messages, delivered


# ---------------------------------------------------------------- ingest

def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def ingest_customer_stream(spark: SparkSession, source: str, out: str,
                           max_files_per_trigger: int | None = None,
                           file_pattern: str | None = None, transport: str = "files",
                           options: dict[str, str] | None = None) -> dict[str, str]:
    """Consume the topic from the earliest message to what is available now.

    Good records go to ``out/records``, rejected messages with their raw value
    and offset to ``out/rejected``; the restart position lives in
    ``out/checkpoint``.  Running again resumes where the last run stopped.
    """
    paths = {"records": f"{out}/records", "rejected": f"{out}/rejected",
             "checkpoint": f"{out}/checkpoint"}

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).persist()
        try:
            _write_batch(decoded.where("good").select(*INGEST_COLUMNS), paths["records"], batch_id)
            _write_batch(decoded.where("NOT good").select(
                "msg_id", "msg_partition", "msg_offset", "msg_key", "msg_value", "msg_timestamp"),
                paths["rejected"], batch_id)
        finally:
            decoded.unpersist()

    stream = read_topic(spark, source, EVENT_SCHEMA, transport, options,
                        max_files_per_trigger=max_files_per_trigger, file_pattern=file_pattern)
    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return paths


def read_ingested(spark: SparkSession, records: str) -> DataFrame:
    """The good records written by ``ingest_customer_stream``."""
    return spark.read.parquet(records).select(*INGEST_COLUMNS)


def register_records_table(spark: SparkSession, name: str, records: str) -> str:
    """A catalog table over the ingested records folder (files stay where they are);
    its batch partitions are registered, and a later call picks up new ones."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{records}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def register_state_view(spark: SparkSession, name: str, table_path: str) -> str:
    """A lasting view with the latest committed version of every state bucket,
    one row per customer."""
    columns = ", ".join(f"d.{c}" for c in STATE_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} "
        f"FROM parquet.`{table_path}/data` d JOIN "
        f"(SELECT bucket, max(version) AS version FROM parquet.`{table_path}/_commits` "
        f"GROUP BY bucket) c ON d.bucket = c.bucket AND d.version = c.version")
    return name


# ---------------------------------------------------------------- current state

def latest_per_customer(records: DataFrame) -> DataFrame:
    """One row per customer: the record with the greatest (updated_at, msg_id)."""
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS])
    return (records.groupBy("customer_id")
            .agg(F.max_by(row, F.struct("updated_at", "msg_id")).alias("_r"))
            .select("_r.*"))


def _latest_versions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The latest committed version of every bucket (optionally before a batch)."""
    commits = spark.read.schema("version long, bucket int").parquet(f"{table}/_commits")
    if before is not None:
        commits = commits.where(F.col("version") < before)
    return commits.groupBy("bucket").agg(F.max("version").alias("version"))


def current_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The table as of its last committed batch: one row per customer."""
    latest = _latest_versions(spark, table_path)
    state = spark.read.schema(STATE_SCHEMA).parquet(f"{table_path}/data")
    return state.join(F.broadcast(latest), ["version", "bucket"]).select(*STATE_COLUMNS)


def upsert_customer_stream(spark: SparkSession, source: str, out: str,
                           max_files_per_trigger: int | None = None,
                           file_pattern: str | None = None, buckets: int = 64,
                           transport: str = "files",
                           options: dict[str, str] | None = None) -> str:
    """Merge the topic into a table with one row per customer.

    The table is split into ``buckets`` by a hash of ``customer_id`` and kept
    in versions.  Each batch reduces its good records to the newest per
    customer, reads the latest version of only the buckets it touches, keeps
    the greater (updated_at, msg_id) per customer, writes those buckets as
    version ``batch_id`` and then records them in a commit log.  The merge
    keeps the greater of two records, so it is order-free and idempotent:
    late records never win, redelivered copies change nothing, and a batch
    replayed after a failure rewrites the same version.  Returns the table
    folder.
    """
    table = f"{out}/state"
    bucket_of = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")

    def write(batch: DataFrame, batch_id: int) -> None:
        incoming = (latest_per_customer(decode_messages(batch).where("good").select(*STATE_COLUMNS))
                    .withColumn("bucket", bucket_of)).checkpoint()
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            return
        try:
            older = (spark.read.schema(STATE_SCHEMA).parquet(f"{table}/data")
                     .join(F.broadcast(_latest_versions(spark, table, batch_id)
                                       .where(F.col("bucket").isin(touched))),
                           ["version", "bucket"])
                     .select(*STATE_COLUMNS, "bucket"))
            merged = latest_per_customer(older.unionByName(incoming)).withColumn("bucket", bucket_of)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # only the first batch finds no state
                raise
            merged = incoming
        _write_version(merged, table, batch_id)
        (spark.createDataFrame([(batch_id, b) for b in touched], "version long, bucket int")
         .coalesce(1).write.mode("append").parquet(f"{table}/_commits"))

    stream = read_topic(spark, source, EVENT_SCHEMA, transport, options,
                        max_files_per_trigger=max_files_per_trigger, file_pattern=file_pattern)
    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table


def _write_version(state: DataFrame, table: str, version: int) -> None:
    (state.withColumn("version", F.lit(version).cast("long"))
     .repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("version", "bucket").parquet(f"{table}/data"))
