"""Parsing raw customer export lines.

Exports are comma separated with no quoting and start with the header below.
Two readings are offered:

* positional (``parse_positional``): split on every comma with no trimming;
  an id that is not a whole number, or a date that is not real, becomes NULL;
  the flag is true only for the exact text ``True``;
* strict (``well_formed``): fields trimmed, exactly 7 of them, a whole-number
  id, a real ``yyyy-MM-dd`` date and a ``true``/``false`` flag in any case.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header line of a customer export, and its field names in order.
CUSTOMER_HEADER = "customer_id,name,city,state,country,registration_date,is_active"
CUSTOMER_FIELDS = CUSTOMER_HEADER.split(",")

# Declared types of the export's fields.
CUSTOMER_SCHEMA = ("customer_id long, name string, city string, state string, country string, "
                   "registration_date date, is_active boolean")

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

WHITE_SPACE = " \t\n\x0b\f\r"


def split_fields(line: str | Column, trim: bool = False) -> Column:
    """The comma-separated fields of a line (every comma splits)."""
    c = F.col(line) if isinstance(line, str) else line
    parts = F.split(c, ",", -1)
    return F.transform(parts, lambda x: F.btrim(x, F.lit(WHITE_SPACE))) if trim else parts


def whole_number(text: Column) -> Column:
    """``text`` as a long when it is a whole number, else NULL."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("long"))


def iso_date(text: Column) -> Column:
    """``text`` as a date when it is a real ``yyyy-MM-dd`` date, else NULL."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_delimited(lines: DataFrame, fields: list[tuple[str, str]], col: str = "value",
                    sep: str = ",", true_text: str = "True") -> DataFrame:
    """Split each line on every ``sep`` (no quoting) into typed fields by position.

    ``fields`` is a list of (name, type); a field that does not fit its type,
    or is missing, is NULL; a boolean is true only for exactly ``true_text``.
    """
    parts = F.split(F.col(col), re.escape(sep), -1)
    out = {}
    for i, (name, kind) in enumerate(fields):
        text = F.get(parts, i)
        if kind == "boolean":
            out[name] = F.coalesce(text == F.lit(true_text), F.lit(False))
        elif kind == "date":
            out[name] = iso_date(text)
        elif kind in ("long", "bigint", "int", "integer"):
            out[name] = F.when(text.rlike(WHOLE_NUMBER), text.try_cast(kind))
        else:
            out[name] = text.try_cast(kind) if kind != "string" else text
    return lines.withColumns(out)


CUSTOMER_FIELD_TYPES = [("customer_id", "long"), ("name", "string"), ("city", "string"),
                        ("state", "string"), ("country", "string"),
                        ("registration_date", "date"), ("is_active", "boolean")]


def parse_positional(lines: DataFrame, col: str = "line") -> DataFrame:
    """Customer fields by position; missing fields are NULL (flag false)."""
    return parse_delimited(lines, CUSTOMER_FIELD_TYPES, col)


def is_data_line(col: str = "line") -> Column:
    """Not empty and not exactly the header."""
    c = F.col(col)
    return (c != "") & (c != CUSTOMER_HEADER)


def well_formed(col: str = "line") -> Column:
    """Exactly 7 trimmed fields, whole-number id, real ISO date, true/false flag."""
    f = split_fields(col, trim=True)
    return ((F.size(f) == 7)
            & whole_number(F.get(f, 0)).isNotNull()
            & iso_date(F.get(f, 5)).isNotNull()
            & F.lower(F.get(f, 6)).isin("true", "false"))


def parse_strict(lines: DataFrame, col: str = "line") -> DataFrame:
    """Typed, trimmed fields of well-formed lines, with a ``well_formed`` flag."""
    f = split_fields(col, trim=True)
    return lines.withColumns({
        "well_formed": well_formed(col),
        "customer_id": whole_number(F.get(f, 0)),
        "name": F.get(f, 1), "city": F.get(f, 2), "state": F.get(f, 3),
        "country": F.get(f, 4),
        "registration_date": iso_date(F.get(f, 5)),
        "is_active": F.when(F.lower(F.get(f, 6)) == "true", True)
                      .when(F.lower(F.get(f, 6)) == "false", False),
    })
