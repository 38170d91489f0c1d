"""Keyed JSON messages: encode, publish, consume, decode.

A topic is reached through a transport.  ``kafka`` uses Spark's Kafka source
and sink (the connector package must be on the cluster); ``files`` keeps a
topic as a folder of Parquet files with ``key`` and ``value`` columns, which
Spark's file stream source reads with the same exactly-once bookkeeping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from martlake.functions.jsonfields import is_json_object

# Layout of a customer record carried in a message value.
CUSTOMER_RECORD_SCHEMA = ("customer_id long, name string, city string, state string, "
                          "country string, registration_date string, is_active boolean, "
                          "updated_at long")

# JSON options for decoding: strict JSON only (no single quotes, no bare words).
STRICT_JSON = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false",
               "mode": "PERMISSIVE"}


def encode_messages(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Each row as a message: ``key`` as UTF-8 text, the chosen columns as a
    UTF-8 JSON object (dates as yyyy-MM-dd, booleans as JSON booleans)."""
    value = F.to_json(F.struct(*[F.col(c) for c in value_cols]),
                      {"dateFormat": "yyyy-MM-dd"})
    return df.withColumns({"key": F.col(key).cast("string").cast("binary"),
                           "value": value.cast("binary")})


def publish(messages: DataFrame, target: str, transport: str = "files",
            options: dict[str, str] | None = None) -> int:
    """Publish ``key``/``value`` rows to a topic and wait for the write to
    finish; returns the number of delivered messages, counted as the rows are
    written (no second pass)."""
    delivery = Observation("delivery")
    observed = messages.select("key", "value").observe(
        delivery, F.count(F.lit(1)).alias("delivered"))
    if transport == "kafka":
        (observed.write.format("kafka").options(**(options or {}))
         .option("topic", target).save())
    else:
        observed.write.mode("append").parquet(target)
    return int(delivery.get["delivered"])


def read_topic(spark: SparkSession, source: str, schema: str | None = None,
               transport: str = "files", options: dict[str, str] | None = None,
               max_files_per_trigger: int | None = None,
               file_pattern: str | None = None) -> DataFrame:
    """A stream of events over a topic from its earliest message.

    With the file transport ``source`` is a folder of event files;
    ``file_pattern`` keeps only the files whose names match it.  With Kafka
    ``source`` is the topic name and ``options`` hold the connection settings.
    """
    if transport == "kafka":
        return kafka_events(spark.readStream.format("kafka").options(**(options or {}))
                            .option("subscribe", source).option("startingOffsets", "earliest")
                            .load())
    reader = spark.readStream
    if schema:
        reader = reader.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    return reader.parquet(source)


def kafka_events(messages: DataFrame) -> DataFrame:
    """Kafka source rows in the event layout the customer jobs read
    (``msg_id`` is a hash of topic, partition and offset, unique per message)."""
    return messages.select(
        F.xxhash64("topic", "partition", "offset").alias("msg_id"), "topic",
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"), F.col("value").alias("msg_value"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_timestamp"))


def json_object_text(value: Column) -> Column:
    """The message value as text when it is a JSON object, else NULL."""
    text = value.cast("string")
    return F.when(is_json_object(text), text)


def decode_messages(messages: DataFrame, value: str = "msg_value",
                    schema: str = CUSTOMER_RECORD_SCHEMA) -> DataFrame:
    """Decode JSON message values into record columns and a ``good`` flag.

    A message is good when its value is a JSON object with a numeric
    ``customer_id``; NULL, cut short, Python-style or other text is not.
    A registration date that is not a real date becomes NULL.
    """
    text = json_object_text(F.col(value))
    record = F.from_json(text, schema, STRICT_JSON)
    decoded = messages.withColumn("_rec", record)
    good = F.col("_rec.customer_id").isNotNull()
    return (decoded
            .withColumn("good", F.coalesce(good, F.lit(False)))
            .withColumns({
                "customer_id": F.col("_rec.customer_id"),
                "name": F.col("_rec.name"), "city": F.col("_rec.city"),
                "state": F.col("_rec.state"), "country": F.col("_rec.country"),
                "registration_date": F.when(
                    F.col("_rec.registration_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                    F.try_to_date(F.col("_rec.registration_date"), "yyyy-MM-dd")),
                "is_active": F.col("_rec.is_active"),
                "updated_at": F.col("_rec.updated_at"),
            })
            .drop("_rec"))
