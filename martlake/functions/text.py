"""Text column functions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upper_case(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Add an upper-case copy of a text column."""
    return df.withColumn(name or f"{col}_upper", F.upper(F.col(col)))


def split_tokens(col: str | Column, sep: str) -> Column:
    """Split text at every occurrence of ``sep`` (taken literally)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep), -1)


def token_at(col: str | Column, sep: str, position: int) -> Column:
    """The field at 0-based ``position`` after splitting; NULL when missing."""
    return F.get(split_tokens(col, sep), position)
