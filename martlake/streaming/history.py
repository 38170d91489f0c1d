"""Customer history: every version of a customer's record with its period.

The history is a table that each batch of the topic brings up to date.  It keeps
one row for each message time of a customer, also where nothing changed: a late
message can fall into a period that is already stored and split it, and then the
next message behind it opens a version again.  Rows that open a version carry its
number and the end of its period; the others carry NULL.

Customers are dealt to buckets.  A batch rewrites the buckets it touches as a new
version of them and then enters them in a commit log, so that a batch replayed
after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martlake.streaming.customers import EVENT_SCHEMA
from martlake.streaming.messages import decode_messages, read_topic

RECORD = ["name", "city", "state", "country", "registration_date", "is_active"]
MESSAGE = ["customer_id", *RECORD, "updated_at", "msg_id"]
HISTORY = ["customer_id", "version", *RECORD, "valid_from", "valid_to", "is_current"]
STORED = ("customer_id long, name string, city string, state string, country string, registration_date date, "
          "is_active boolean, updated_at long, msg_id long, version int, valid_to long, batch long, bucket int")
DAY_MS = 24 * 60 * 60 * 1000


def _one_per_time(messages: DataFrame) -> DataFrame:
    """Of a customer's messages with the same ``updated_at``, the one with the greatest ``msg_id``."""
    row = F.max_by(F.struct(*RECORD, "msg_id"), "msg_id").alias("row")
    return messages.groupBy("customer_id", "updated_at").agg(row).select("customer_id", "updated_at", "row.*")


def with_versions(messages: DataFrame) -> DataFrame:
    """``MESSAGE`` columns, ``version`` and ``valid_to``, one row per customer and ``updated_at``.

    Messages are compared day by day, so a customer with very many of them
    spreads over many tasks; one row for each day carries over to the next.
    """
    day = F.floor(F.col("updated_at") / DAY_MS).alias("day")
    rows = _one_per_time(messages).select("customer_id", day, "updated_at", "msg_id", F.struct(*RECORD).alias("record"))
    inside = Window.partitionBy("customer_id", "day").orderBy("updated_at")
    days = Window.partitionBy("customer_id").orderBy("day")

    last = rows.groupBy("customer_id", "day").agg(F.max_by("record", "updated_at").alias("last"))
    last = last.select("customer_id", "day", F.lag("last").over(days).alias("before"))
    rows = rows.join(last, ["customer_id", "day"]).withColumn("before", F.coalesce(F.lag("record").over(inside), "before"))
    opens = F.col("before").isNull() | ~F.col("record").eqNullSafe(F.col("before"))
    rows = rows.withColumn("start", F.when(opens, F.col("updated_at"))).drop("before")

    starts = rows.groupBy("customer_id", "day").agg(F.count("start").alias("n"), F.min("start").alias("first"))
    starts = starts.select(
        "customer_id", "day",
        F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"),
        F.min("first").over(days.rowsBetween(1, Window.unboundedFollowing)).alias("next_day"))
    rows = rows.join(starts, ["customer_id", "day"])
    number = F.col("earlier") + F.count("start").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.coalesce(F.min("start").over(inside.rowsBetween(1, Window.unboundedFollowing)), "next_day")
    return rows.select("customer_id", "record.*", "updated_at", "msg_id",
                       F.when(F.col("start").isNotNull(), number).cast("int").alias("version"),
                       F.when(F.col("start").isNotNull(), after).alias("valid_to"))


def _newest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The last committed batch of each bucket, if wanted before a given batch."""
    commits = spark.read.schema("batch long, bucket int").parquet(f"{table}/commits")
    return commits.where(F.lit(True) if before is None else F.col("batch") < before).groupBy("bucket").agg(
        F.max("batch").alias("batch"))


def update_history(spark: SparkSession, source: str, out: str, buckets: int = 64, max_files_per_trigger: int | None = None,
                   transport: str = "files", options: dict[str, str] | None = None) -> str:
    """Bring the history under ``out`` up to date with the topic; returns the table's folder.

    Goes on where the last run stopped.  Order, repeats and batches of the
    messages don't change the result.  Messages without a whole-number
    ``customer_id`` and ``updated_at`` are left out.  ``buckets`` holds for the
    life of the table; one bucket should fit a few tasks.
    """
    table = f"{out}/history"
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = decode_messages(batch).where("good and updated_at is not null").select(*MESSAGE)
        new = _one_per_time(new).withColumn("bucket", bucket).checkpoint()
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        if not touched:
            return
        try:
            newest = _newest(spark, table, batch_id).where(F.col("bucket").isin(touched))
            stored = spark.read.schema(STORED).parquet(f"{table}/rows").join(F.broadcast(newest), ["batch", "bucket"])
            new = new.select(*MESSAGE).unionByName(stored.select(*MESSAGE))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # only the first batch finds no table
                raise
        # Rebalancing gives small buckets one file each and a large one several.
        (with_versions(new).withColumns({"bucket": bucket, "batch": F.lit(batch_id).cast("long")}).hint("rebalance", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "bucket")
         .parquet(f"{table}/rows"))
        commits = [(batch_id, b) for b in touched]
        spark.createDataFrame(commits, "batch long, bucket int").coalesce(1).write.mode("append").parquet(f"{table}/commits")

    stream = read_topic(spark, source, EVENT_SCHEMA, transport, options, max_files_per_trigger=max_files_per_trigger)
    query = stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{out}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    return table


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per version: the record, ``valid_from``, ``valid_to`` (NULL for the last) and ``is_current``."""
    rows = spark.read.schema(STORED).parquet(f"{table}/rows").join(F.broadcast(_newest(spark, table)), ["batch", "bucket"])
    return rows.where("version is not null").withColumns(
        {"valid_from": F.col("updated_at"), "is_current": F.col("valid_to").isNull()}).select(*HISTORY)


def register_history_view(spark: SparkSession, name: str, table: str) -> str:
    """A lasting view of the history, which follows later updates."""
    columns = ", ".join(["customer_id", "version", *RECORD, "updated_at AS valid_from", "valid_to",
                         "valid_to IS NULL AS is_current"])
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{table}/rows` JOIN "
              f"(SELECT bucket, max(batch) AS batch FROM parquet.`{table}/commits` GROUP BY bucket) USING (bucket, batch) "
              "WHERE version IS NOT NULL")
    return name
