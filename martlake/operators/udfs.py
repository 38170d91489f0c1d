"""User functions on DataFrames.

Users pass Python functions; Spark runs them on Arrow batches in Python
workers (``mapInPandas``, ``applyInPandas``), never row by row over Py4J.

``reduce_by_key`` folds each key's values with an associative, commutative
function in two steps, like ``reduceByKey``: a partial fold inside every
input partition, then a final fold of the partials per key.  A key holding a
large share of the rows therefore reaches the final step as one partial per
partition, not as all of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
             keep: Callable[[pd.DataFrame], pd.Series] | None = None) -> DataFrame:
    """Apply ``fn`` to each batch of rows (a pandas frame in, one out), keeping
    only rows where ``keep`` (a vectorized predicate) is true."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if keep is not None:
                batch = batch[keep(batch).fillna(False).astype(bool)]
            if len(batch):
                yield fn(batch)
    return df.mapInPandas(run, schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], list[dict]], schema: str) -> DataFrame:
    """Zero or more output rows per input row from ``fn(row_dict)``."""
    columns = [f.strip().split(" ")[0].strip("`") for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [r for row in batch.to_dict("records") for r in fn(row)]
            yield pd.DataFrame(out, columns=columns)
    return df.mapInPandas(run, schema)


def reduce_by_key(df: DataFrame, key: str, col: str, fn: Callable, value_type: str,
                  key_type: str = "string") -> DataFrame:
    """Fold each key's non-NULL values of ``col`` with ``fn`` (associative and
    commutative); one row per key with the folded ``value``."""
    schema = f"`{key}` {key_type}, value {value_type}"

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for batch in batches:
            for k, v in zip(batch[key], batch[col]):
                acc[k] = fn(acc[k], v) if k in acc else v
        if acc:
            yield pd.DataFrame({key: list(acc.keys()), "value": list(acc.values())})

    def final(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({key: [group[key].iloc[0]],
                             "value": [reduce(fn, group["value"].tolist())]})

    values = df.select(key, col).where(F.col(col).isNotNull())
    return values.mapInPandas(partial, schema).groupBy(key).applyInPandas(final, schema)
