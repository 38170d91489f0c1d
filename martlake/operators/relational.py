"""Projections, filters, sorts, limits and distinct values.

These are the everyday steps of the jobs, kept as named operators so that a
pipeline reads as a list of steps.  Predicates are column expressions (never
Python lambdas), so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def select_columns(df: DataFrame, cols: list[str] | dict[str, str]) -> DataFrame:
    """Keep columns; a dict renames ``{old: new}``."""
    if isinstance(cols, dict):
        return df.select([F.col(f"`{old}`").alias(new) for old, new in cols.items()])
    return df.select([F.col(f"`{c}`") for c in cols])


def derive_column(df: DataFrame, name: str, expr: str | Column) -> DataFrame:
    """Add or replace a computed column (a Column or SQL expression text)."""
    return df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)


def filter_compare(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows by a column predicate."""
    return df.where(predicate)


def filter_sql(df: DataFrame, text: str) -> DataFrame:
    """Keep rows by a SQL predicate such as ``is_active = true``."""
    return df.where(text)


def filter_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Inclusive range on the column's own type (text compares as text)."""
    return df.where(F.col(col).between(lo, hi))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Case-sensitive prefix match."""
    return df.where(F.col(col).startswith(prefix))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Case-sensitive substring match anywhere (not a whole-word match)."""
    return df.where(F.col(col).contains(text))


def drop_header_lines(lines: DataFrame, header: str, col: str = "value") -> DataFrame:
    """Remove every line exactly equal to the header, repeats included."""
    return lines.where(F.col(col).isNull() | (F.col(col) != header))


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast columns; by default a value that does not fit becomes NULL."""
    cast = (lambda c, t: F.col(f"`{c}`").cast(t)) if strict else \
        (lambda c, t: F.col(f"`{c}`").try_cast(t))
    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Keep the first column of each name (after joins that repeat names)."""
    seen, keep = set(), []
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    for i, name in enumerate(df.columns):
        if name not in seen:
            seen.add(name)
            keep.append(F.col(f"_c{i}").alias(name))
    return renamed.select(keep)


def sort_rows(df: DataFrame, keys: list[Column | str], local: bool = False) -> DataFrame:
    """Sort globally (range-partitioned) or only within each partition."""
    return df.sortWithinPartitions(*keys) if local else df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, order_by: list[Column | str]) -> DataFrame:
    """The first n rows in a stated order (a per-partition top-k, then a merge)."""
    return df.orderBy(*order_by).limit(n)


def top_k_distinct(df: DataFrame, k: int, order_by: list[Column]) -> DataFrame:
    """The first k distinct rows of ``df`` in the stated order.

    Copies collapse inside each map task before the shuffle, so rows repeated
    very often cost no more than others.
    """
    return df.distinct().orderBy(*order_by).limit(k)


def tail_rows(df: DataFrame, n: int, order_by: list[Column]) -> DataFrame:
    """The last n rows of an order: the reverse order's first n."""
    reverse = [(c.desc() if isinstance(c, Column) else F.col(c).desc()) for c in order_by]
    return df.orderBy(*reverse).limit(n)


def top_values(df: DataFrame, col: str, n: int = 5, tie_break: str | None = None) -> DataFrame:
    """The n greatest values of ``col`` in binary order."""
    keys = [F.col(col).desc()] + ([F.col(tie_break).asc()] if tie_break else [])
    return df.orderBy(*keys).limit(n)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct whole rows."""
    return df.distinct()


def distinct_values(df: DataFrame, col: str, predicate: Column | None = None) -> DataFrame:
    """Distinct values of one column, optionally among rows that match."""
    rows = df.where(predicate) if predicate is not None else df
    return rows.select(col).distinct()
