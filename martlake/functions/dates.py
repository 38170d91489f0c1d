"""Date and time column functions.

Parsing uses the ``try_`` forms so that an impossible date (month 13,
30 February) gives NULL instead of failing the job under ANSI mode.  Month
patterns are ``MM``; ``mm`` would be minutes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text date layouts tried in order: ISO, day first, month first.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_date(col: str | Column, formats=DATE_FORMATS) -> Column:
    """The first layout that gives a real calendar date; NULL when none does."""
    return F.coalesce(*[F.try_to_date(_c(col), fmt) for fmt in formats])


def parse_dates(df: DataFrame, cols: dict[str, str], formats=DATE_FORMATS) -> DataFrame:
    """Add one parsed date column per ``{new_name: text_column}``."""
    return df.withColumns({name: parse_date(src, formats) for name, src in cols.items()})


def parse_timestamp(col: str | Column, fmt: str | None = None) -> Column:
    """Timestamp text to a timestamp; invalid text gives NULL."""
    return F.try_to_timestamp(_c(col), F.lit(fmt)) if fmt else F.try_to_timestamp(_c(col))


def truncate_to_date(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each timestamp column by its calendar date."""
    return df.withColumns({c: F.to_date(c) for c in cols})


def date_parts(col: str | Column) -> dict[str, Column]:
    """Year, month, day, hour and minute of a timestamp, as stored."""
    c = _c(col)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c),
            "hour": F.hour(c), "minute": F.minute(c)}


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def hour_of_day(col: str | Column) -> Column:
    """Hour 0-23 of a timestamp."""
    return F.hour(_c(col))


def day_type(col: str | Column) -> Column:
    """'weekend' for Saturday and Sunday, else 'weekday'; NULL stays NULL."""
    dow = F.dayofweek(_c(col))
    return F.when(dow.isin(1, 7), "weekend").when(dow.isNotNull(), "weekday")
