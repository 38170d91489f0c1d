"""Grouping operators.

All of them are ``groupBy``/``agg`` plans: Spark aggregates inside each map
task first and shuffles only the partial results, which is what a
``reduceByKey`` did by hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.text import split_tokens


def value_counts(df: DataFrame, col: str, count_name: str = "rows") -> DataFrame:
    """Rows per value (NULL is its own group), largest first, then by value."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.desc(count_name), F.asc_nulls_first(col)))


def global_aggregate(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Whole-table aggregates from a ``{column: function}`` map."""
    return df.agg(*[F.expr(f"{fn}(`{c}`)").alias(f"{fn}_{c}") for c, fn in spec.items()])


def count_by_key(df: DataFrame, keys: list[str] | str, count_name: str = "count") -> DataFrame:
    """Rows per key."""
    keys = [keys] if isinstance(keys, str) else keys
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))


def filtered_count_by_key(df: DataFrame, predicate: Column, keys: list[str] | str,
                          count_name: str = "count") -> DataFrame:
    """Rows per key among the rows that match ``predicate``."""
    return count_by_key(df.where(predicate), keys, count_name)


def group_values(df: DataFrame, key: str, col: str) -> DataFrame:
    """Each key's values (sorted, repeats kept) and the group size.

    The values are first counted per (key, value), so the collect runs over
    distinct values, and then expanded back.
    """
    pairs = (df.groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
             .groupBy(key).agg(F.sort_array(F.collect_list(F.struct(col, "_n"))).alias("_p"),
                               F.sum("_n").alias("size")))
    values = F.flatten(F.transform("_p", lambda p: F.array_repeat(p[col], p["_n"].cast("int"))))
    return pairs.select(key, values.alias("values"), "size")


def matching_key_count(lines: DataFrame, text: str, col: str = "line",
                       sep: str = ",") -> DataFrame:
    """Lines containing ``text`` (case-sensitive substring) and the number of
    distinct first fields among them (text before the first ``sep``)."""
    matched = lines.where(F.col(col).contains(text))
    first = F.substring_index(F.col(col), sep, 1)
    return matched.agg(F.count(F.lit(1)).alias("matching_lines"),
                       F.count_distinct(first).alias("distinct_keys"))


def word_count(df: DataFrame, col: str, sep: str = " ") -> DataFrame:
    """Split each non-NULL text at every ``sep`` and count each token.

    Case, punctuation and empty tokens (from repeated, leading or trailing
    separators) are kept; the split is literal, not a pattern.
    """
    tokens = split_tokens(col, sep)
    return (df.where(F.col(col).isNotNull())
            .select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def first_last_by_key(df: DataFrame, key: str, col: str, order_by: list[str]) -> DataFrame:
    """First and last value of ``col`` per key in a stated order."""
    order = F.struct(*order_by)
    return df.groupBy(key).agg(F.min_by(col, order).alias("first"),
                               F.max_by(col, order).alias("last"))
