"""A made-up marketplace of any size whose values come from real tables.

States, categories, payment types and order statuses are those that the given
extracts hold, so queries that filter or group by them also work on the
generated tables.  A row depends only on its number and the seed: partitions
can be computed again anywhere, and tables are the same on every cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("shoppers", "purchases", "purchase_lines", "settlements", "parcels")


@dataclass(frozen=True)
class Vocabulary:
    """The values that generated columns draw from."""

    states: list[str]
    categories: list[str]
    payment_types: list[str]
    statuses: list[str]


def common_values(df: DataFrame, column: str, most: int = 100) -> list[str]:
    """The most frequent texts of a column, ``most`` at the most."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    return [r[0] for r in counts.orderBy(F.desc("count"), column).limit(most).collect()]


def vocabulary(buyers: DataFrame, categories: DataFrame, payments: DataFrame,
               orders: DataFrame) -> Vocabulary:
    """Read the values from the extracts."""
    return Vocabulary(common_values(buyers, "customer_state"),
                      common_values(categories, "product_category_name"),
                      common_values(payments, "payment_type"),
                      common_values(orders, "order_status"))


def generate(spark: SparkSession, table: str, rows: int, values: Vocabulary,
             parents: int | None = None, seed: int = 7, step: int = 1) -> DataFrame:
    """Rows 0, ``step``, 2 * ``step`` ... below ``rows`` of one table.

    ``parents`` is the size of the table that the second column refers to
    (``rows`` if not given).  A column without known values is NULL.
    """
    def draw(what: str, below: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(what), F.lit(seed)), F.lit(below))

    def pick(what: str, known: list[str]) -> Column:
        if not known:
            return F.lit(None).cast("string").alias(what)
        return F.get(F.lit(known), draw(what, len(known)).cast("int")).alias(what)

    def money(what: str) -> Column:
        # Products of two even draws: many small amounts and a few large ones.
        return (draw(what, 400) * draw(what + "'", 400) / 100).cast("decimal(12,2)").alias(what)

    def moment(what: str) -> Column:
        return F.timestamp_seconds(F.lit(1_500_000_000) + draw(what, 2 * 365 * 86400)).alias(what)

    parent = draw("parent", parents or rows)
    columns = {
        "shoppers": [F.col("id").alias("shopper"), pick("state", values.states), moment("joined")],
        "purchases": [F.col("id").alias("purchase"), parent.alias("shopper"),
                      pick("status", values.statuses), moment("bought")],
        "purchase_lines": [F.col("id").alias("line"), parent.alias("purchase"),
                           pick("category", values.categories), money("price")],
        "settlements": [F.col("id").alias("settlement"), parent.alias("purchase"),
                        pick("payment_type", values.payment_types), money("paid")],
        "parcels": [F.col("id").alias("parcel"), parent.alias("purchase"),
                    pick("destination", values.states), moment("sent")],
    }
    return spark.range(0, rows, step).select(*columns[table])


def rows_to_fill(spark: SparkSession, table: str, megabytes: float, values: Vocabulary) -> int:
    """Rows with which the table's CSV text takes about ``megabytes``.

    Row numbers get longer as a table grows, so a second look measures rows
    spread over the whole range that the first one suggests.
    """
    target = megabytes * 2**20
    rows = 1000
    for _ in range(2):
        sample = generate(spark, table, rows, values, step=max(1, rows // 1000))
        width = sample.select((F.octet_length(F.to_csv(F.struct("*"))) + 1).alias("width"))
        rows = max(1, round(target / width.agg(F.avg("width")).first()[0]))
    return rows


def write_marketplace(spark: SparkSession, folder: str, megabytes: float,
                      values: Vocabulary) -> dict[str, str]:
    """Write every table as CSV of about ``megabytes``; returns their folders."""
    rows = {table: rows_to_fill(spark, table, megabytes, values) for table in TABLES}
    paths = {}
    for table in TABLES:
        parent = "shoppers" if table == "purchases" else "purchases"
        paths[table] = f"{folder}/{table}"
        generate(spark, table, rows[table], values, rows[parent]).write.csv(paths[table], header=True)
    return paths
