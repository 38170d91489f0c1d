"""Profiling and cleaning operators.

Profiles are single aggregate passes: every column's NULL count, or every
statistic of a set of columns, comes from one ``agg`` with partial
aggregation, and only the small result reaches the driver when a later step
needs it as a constant.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def null_mask(df: DataFrame) -> DataFrame:
    """A boolean per cell: is it NULL."""
    return df.select([_q(c).isNull().alias(c) for c in df.columns])


def null_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """NULL count of every column in one pass, as (column_name, null_count) rows.

    Empty text and NaN are values, not NULL.
    """
    wide = df.agg(*[F.count_if(_q(c).isNull()).alias(c) for c in df.columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).alias("null_count"))
                      for c in df.columns])
    out = wide.select(F.inline(pairs))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "column_name", "null_count")
    return out


def null_counts_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    """``null_counts`` of several tables stacked, with the table name."""
    return reduce(DataFrame.unionByName, [null_counts(df, name) for name, df in tables.items()])


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "occurrences") -> DataFrame:
    """Keys found in more than one row, with the number of rows."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def describe_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min and max per column, one row per
    measure, from one typed aggregate (``describe`` would give text)."""
    aggs = []
    for c in cols:
        x = _q(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                 F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("measure"),
                              F.col(f"{c}__count").alias("count"),
                              F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__stddev").alias("stddev"),
                              F.col(f"{c}__min").alias("min"),
                              F.col(f"{c}__max").alias("max")) for c in cols])
    return wide.select(F.inline(rows))


def _at_least(p: float, n: int) -> int:
    """Smallest whole k with k >= p * n (and at least 1), computed exactly."""
    f = Fraction(str(p))
    return max(1, -(-(f.numerator * n) // f.denominator))


def exact_quantiles(df: DataFrame, col: str, probs: list[float],
                    accuracy: int = 1_000_000) -> list[float | None]:
    """Exact lower quantiles of the non-NULL values of ``col``: for each p the
    smallest value v with at least p of the values at most v.

    Three passes, none holding the whole column in one place: a bounded-memory
    sketch brackets each quantile between two values whose ranks are within
    ``2n / accuracy`` of it; one aggregate counts the values below each
    bracket; the distinct values inside the brackets (a bounded share of the
    data) are counted by value and scanned in order.  Should a bracket miss,
    that quantile is computed with ``percentile_disc`` instead.
    """
    x = df.select(F.col(f"`{col}`").cast("double").alias("_x")).where(F.col("_x").isNotNull())
    eps = 2.0 / accuracy
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, p in enumerate(probs):
        aggs += [F.percentile_approx("_x", max(0.0, p - eps), accuracy).alias(f"_lo{i}"),
                 F.percentile_approx("_x", min(1.0, p + eps), accuracy).alias(f"_hi{i}")]
    bounds = x.agg(*aggs).first()
    n = bounds["_n"]
    if not n:
        return [None for _ in probs]
    brackets = [(bounds[f"_lo{i}"], bounds[f"_hi{i}"]) for i in range(len(probs))]
    below = x.agg(*[F.count_if(F.col("_x") < lo).alias(f"_b{i}")
                    for i, (lo, _) in enumerate(brackets)]).first()
    inside = reduce(lambda a, b: a | b, [F.col("_x").between(lo, hi) for lo, hi in brackets])
    counts = x.where(inside).groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))
    order = Window.orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = []
    for i, (p, (lo, hi)) in enumerate(zip(probs, brackets)):
        target = _at_least(p, n)
        value = None
        if below[f"_b{i}"] < target:
            ranked = (counts.where(F.col("_x").between(lo, hi))
                      .withColumn("_cum", F.sum("_c").over(order) + F.lit(below[f"_b{i}"])))
            value = ranked.where(F.col("_cum") >= target).agg(F.min("_x")).first()[0]
        if value is None:
            value = x.agg(F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY _x)")).first()[0]
        out.append(value)
    return out


def quantiles(df: DataFrame, col: str, probs: list[float], names: list[str] | None = None,
              approx: bool = False, accuracy: int | None = None) -> DataFrame:
    """One row with the quantiles of ``col`` at ``probs``.

    Exact by default (see ``exact_quantiles``; the values are computed now and
    returned as a one-row frame).  ``approx=True`` stays lazy and uses a
    bounded-memory sketch whose rank error is at most ``n / accuracy``.
    """
    names = names or [f"q{int(round(p * 100)):02d}" for p in probs]
    if approx:
        x = F.col(col).cast("double")
        return df.agg(*[F.percentile_approx(x, p, accuracy or 10000).alias(n)
                        for p, n in zip(probs, names)])
    values = exact_quantiles(df, col, probs, accuracy or 1_000_000)
    schema = ", ".join(f"`{n}` double" for n in names)
    return df.sparkSession.createDataFrame([tuple(values)], schema)


def quartiles(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Exact lower quartiles per column, one row per measure."""
    names = [f"q{int(p * 100)}" for p in probs]
    rows = [(c, *exact_quantiles(df, c, list(probs))) for c in cols]
    schema = "measure string, " + ", ".join(f"{n} double" for n in names)
    return df.sparkSession.createDataFrame(rows, schema)


def summary_stats(df: DataFrame, cols: list[str], probs=(0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample deviation, min, max and exact quartiles per column."""
    return describe_stats(df, cols).join(F.broadcast(quartiles(df, cols, probs)), "measure")


def drop_null_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows with NULL in any of ``cols``."""
    return df.na.drop(how="any", subset=cols)


def clean_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows and rows that are NULL in every column."""
    return df.dropDuplicates().na.drop(how="all")


def fill_nulls(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill NULLs with a constant per column."""
    return df.withColumns({c: F.coalesce(_q(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def null_out_value(df: DataFrame, col: str, value) -> DataFrame:
    """Turn one marker value into NULL."""
    return df.withColumn(col, F.nullif(_q(col), F.lit(value)))


def _impute(df: DataFrame, col: str, fill: DataFrame, suffix: str) -> DataFrame:
    # ``fill`` is a one-row aggregate; a cross join with one row is a broadcast
    # nested-loop join that never moves ``df``.
    return (df.crossJoin(F.broadcast(fill.select(F.col("_fill"))))
            .withColumn(f"{col}{suffix}", F.coalesce(_q(col), F.col("_fill").cast("double")))
            .drop("_fill"))


def impute_mean(df: DataFrame, col: str, suffix: str = "_imputed") -> DataFrame:
    """Add ``<col>_imputed``: the value, or the column mean where NULL."""
    return _impute(df, col, df.agg(F.avg(_q(col)).alias("_fill")), suffix)


def impute_median(df: DataFrame, col: str, suffix: str = "_imputed") -> DataFrame:
    """Add ``<col>_imputed`` filled with the exact lower median (a data value)."""
    (median,) = exact_quantiles(df, col, [0.5])
    fill = F.lit(median).cast("double")
    return df.withColumn(f"{col}{suffix}", F.coalesce(_q(col).cast("double"), fill))


def impute_median_approx(df: DataFrame, col: str, suffix: str = "_imputed",
                         accuracy: int = 10000) -> DataFrame:
    """As ``impute_median`` with a bounded-memory approximate median whose rank
    error is at most n / accuracy."""
    fill = df.agg(F.percentile_approx(_q(col), 0.5, accuracy).alias("_fill"))
    return _impute(df, col, fill, suffix)


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[str] | None = None,
                  descending: bool = False) -> DataFrame:
    """One row per key.  With ``order_by`` the first row in that order (or the
    last, with ``descending``) is kept, as an aggregate, so a hot key is
    reduced inside each map task; without it, any row."""
    if not order_by:
        return df.dropDuplicates(keys)
    row = F.struct(*[_q(c) for c in df.columns])
    order = F.struct(*[_q(c) for c in order_by])
    pick = F.max_by(row, order) if descending else F.min_by(row, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select("_row.*")


def trim_outliers(df: DataFrame, col: str, lo: float = 0.01, hi: float = 0.99,
                  approx: bool = False) -> DataFrame:
    """Rows whose ``col`` lies between the ``lo`` and ``hi`` quantiles, bounds
    included; NULL rows go.  The bounds are computed first, so the filter is
    a literal range that reaches the file scan."""
    if approx:
        bounds = quantiles(df, col, [lo, hi], ["_lo", "_hi"], approx=True)
        return (df.crossJoin(F.broadcast(bounds))
                .where(_q(col).between(F.col("_lo"), F.col("_hi")))
                .drop("_lo", "_hi"))
    low, high = exact_quantiles(df, col, [lo, hi])
    if low is None:
        return df.where(F.lit(False))
    return df.where(_q(col).between(F.lit(low), F.lit(high)))
