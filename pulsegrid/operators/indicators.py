"""Headerless CSV lines bound to a named schema version by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.time import parse_wire_time
from pulsegrid.operators.heartbeat import integer_text
from pulsegrid.schemas import SCHEMA_VERSIONS

# Decimal or scientific notation, or the special values a float parser accepts.
_FLOAT_TEXT = (r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
               r"|[Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)\s*$")


def typed_text(raw: Column, kind: str) -> Column:
    """Field text as its type; empty or unparseable text is null."""
    text = F.when(raw != F.lit(""), raw)
    if kind == "string":
        return text
    if kind == "timestamp":
        return parse_wire_time(text)
    if kind in ("int", "bigint"):
        return integer_text(text, kind)
    return F.when(text.rlike(_FLOAT_TEXT), F.trim(text).try_cast(kind))


def field_count(line: Column, sep: str = ",") -> Column:
    """Fields in a line with no quoting: one more than the separators."""
    return F.size(F.split(line, sep, -1))


def bind_by_position(df: DataFrame, line_col: str = "line", version: str = "v25",
                     keep: list[str] | None = None, sep: str = ",") -> DataFrame:
    """Split each line on ``sep`` (no quoting) and bind the fields by position
    to the columns of schema ``version``. Missing trailing fields are null;
    fields past the last column are ignored; text is kept as written."""
    fields = SCHEMA_VERSIONS[version]
    keep = keep or []
    staged = df.select(*keep, F.split(F.col(line_col), sep, -1).alias("_parts"))
    return staged.select(*keep, *[
        typed_text(F.try_element_at(F.col("_parts"), F.lit(i + 1)), kind).alias(name)
        for i, (name, kind) in enumerate(fields)])
