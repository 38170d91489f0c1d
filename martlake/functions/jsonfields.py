"""JSON payload functions: pick fields with fallbacks, explode arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# JSON as the standard has it: no single quotes, bare names or NaN.
STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "false",
          "mode": "PERMISSIVE"}


def is_json_object(col: str | Column) -> Column:
    """True when the whole text is one JSON object; it may repeat a key.

    Arrays, scalars, single quotes, text after the object and invalid UTF-8
    don't count; nor does NULL.
    """
    text = _c(col)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(F.is_valid_utf8(text) & F.json_object_keys(text).isNotNull() & alone
                      & F.from_json(text, "map<string,string>", STRICT).isNotNull(), F.lit(False))


def has_key(col: str | Column, key: str) -> Column:
    """True when the text is a JSON object with ``key`` at its top level."""
    return is_json_object(col) & F.coalesce(F.array_contains(F.json_object_keys(_c(col)), key),
                                            F.lit(False))


def field(col: str | Column, *keys: str) -> Column:
    """The first of ``keys`` present with a non-NULL value, as text; else NULL.

    Of a repeated key the last value counts.
    """
    record = F.from_json(_c(col), ", ".join(f"`{k}` string" for k in keys), STRICT)
    return F.coalesce(*[record[k] for k in keys])


def json_extract_defaults(df: DataFrame, col: str, fields: dict[str, tuple[str, ...] | str],
                          default: str | None = None) -> DataFrame:
    """Add one text column per ``{name: key or (key, fallback key, ...)}``; a
    missing key gives ``default``."""
    out = {}
    for name, keys in fields.items():
        keys = (keys,) if isinstance(keys, str) else tuple(keys)
        value = field(col, *keys)
        out[name] = F.coalesce(value, F.lit(default)) if default is not None else value
    return df.withColumns(out)


def json_explode_records(df: DataFrame, col: str, path_schema: str, array_field: str,
                         position: str = "position") -> DataFrame:
    """One row per element of a JSON array field, with its 1-based position and
    the parent's other fields (from ``path_schema``, a DDL struct schema)."""
    parsed = df.withColumn("_doc", F.from_json(F.col(col), path_schema))
    return (parsed.select("*", F.posexplode(F.col(f"_doc.{array_field}")).alias("_pos", "_item"))
            .withColumn(position, (F.col("_pos") + 1).cast("int"))
            .drop("_pos"))
