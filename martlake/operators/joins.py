"""Join operators.

Every join here is an equi-join.  The strategies differ only in how rows are
moved:

* ``broadcast_join`` ships a side whose size has been measured and found under
  a limit, so the large side is never redistributed;
* ``sort_merge_join`` shuffles and sorts both sides (for two large inputs);
* ``bucketed_join`` stores both sides in the same buckets so repeated joins
  need no exchange;
* ``skew_join`` spreads the rows of hot keys over several tasks by salting.

All of them return the same rows as the plain inner or left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIXED_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
    T.LongType: 8, T.FloatType: 4, T.DoubleType: 8, T.TimestampType: 8,
    T.TimestampNTZType: 8, T.DecimalType: 16,
}


def _width(field: T.StructField) -> Column:
    for kind, width in _FIXED_WIDTH.items():
        if isinstance(field.dataType, kind):
            return F.lit(width)
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0))
    return F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0))


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count and payload bytes of ``df``, from one aggregate pass.

    The pass runs on the executors with partial aggregation; only two numbers
    reach the driver.
    """
    payload = sum((_width(f) for f in df.schema.fields), F.lit(0))
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(payload + F.lit(16)).alias("bytes")).first()
    return int(row["n"]), int(row["bytes"] or 0)


def bounded_broadcast(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under the limit.

    Above the limit the frame is returned unmarked and the join shuffles;
    adaptive execution may still switch to a broadcast at run time.
    """
    _, size = measure(df)
    return F.broadcast(df) if size <= limit_bytes else df


def inner_join(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner join on shared column names; the key appears once."""
    return left.join(right, key, "inner")


def left_join(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Left join on shared column names; unmatched left rows keep NULLs."""
    return left.join(right, key, "left")


def left_join_on(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left join on ``left_key == right_key``, keeping both key columns.

    Columns of the same name are told apart as ``left.<name>`` and
    ``right.<name>``, also when a frame joins itself.
    """
    return left.alias("left").join(right.alias("right"), F.col(f"left.{left_key}") == F.col(f"right.{right_key}"), "left")


def broadcast_join(big: DataFrame, small: DataFrame, key: str | list[str], how: str = "inner",
                   limit_bytes: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join without redistributing ``big`` when ``small`` measures under the limit.

    When ``small`` is larger than the limit the join falls back to a shuffle
    join, so the result is always the plain join's.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("a broadcast join keeps the big side on the left")
    return big.join(bounded_broadcast(small, limit_bytes), key, how)


def sort_merge_join(left: DataFrame, right: DataFrame, key: str | list[str],
                    how: str = "inner") -> DataFrame:
    """Join two large inputs by shuffling and sorting both on the key."""
    return left.hint("merge").join(right.hint("merge"), key, how)


def co_partitioned_join(left: DataFrame, right: DataFrame, key: str, partitions: int,
                        how: str = "inner") -> DataFrame:
    """Hash-partition both sides into the same ``partitions`` by ``key`` and join.

    The join reuses that placement, so a frame partitioned once can take part
    in several joins on the key without further shuffles.
    """
    return left.repartition(partitions, key).join(right.repartition(partitions, key), key, how)


def bucketed_join(left_table: DataFrame, right_table: DataFrame, key: str | list[str],
                  how: str = "inner") -> DataFrame:
    """Join two tables stored with the same bucketing on ``key``.

    Spark reads each bucket as one partition, so neither side is exchanged;
    the sort-merge hint keeps the planner from broadcasting instead.
    """
    return left_table.hint("merge").join(right_table, key, how)


def hot_keys(df: DataFrame, key: str, share: float) -> dict:
    """Keys that hold more than ``share`` of the rows of ``df``, with their rows.

    One job: rows are counted per key (with map-side partial counts), the
    per-key counts are summed for the total, and the shared shuffle is
    reused.  Fewer than ``1 / share`` keys qualify, so what reaches the
    driver is bounded whatever the data size.  NULL joins nothing and is left out.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    rows = (counts.crossJoin(F.broadcast(total))
            .where((F.col("_n") > F.col("_total") * F.lit(share)) & F.col(key).isNotNull())
            .select(key, "_n").collect())
    return {r[0]: r[1] for r in rows}


def skew_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner",
              share: float = 0.01, rows_per_task: int = 1_000_000) -> DataFrame:
    """Equi-join that spreads the rows of each hot key over several tasks.

    A hot key gets one salt per ``rows_per_task`` of its left rows, at least
    two, chosen by a hash of the whole row; its right rows are copied once per
    salt.  Other keys keep salt 0 and are not copied.  The output equals
    ``left.join(right, key, how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salting replicates the right side, so only inner and left joins")
    hot = hot_keys(left, key, share)
    if not hot:
        return left.join(right, key, how)
    salts = F.lit(1)
    for value, rows in hot.items():
        salts = F.when(F.col(key) == F.lit(value), max(2, -(-rows // rows_per_task))).otherwise(salts)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    salted_left = left.withColumn("_salt", F.pmod(row_hash, salts).cast("int"))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), (salts - 1).cast("int"))))
    return salted_left.join(salted_right, [key, "_salt"], how).drop("_salt")
