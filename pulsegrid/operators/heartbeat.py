"""Heartbeat records (``id, name, bpm``) from device form posts and from the
inference topic, decoded with native column expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.json import only_object, parse_objects, string_of_variant, utf8_text

_INTEGER_VARIANTS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_DECIMAL_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def integer_text(text: Column, kind: str = "bigint") -> Column:
    """Decimal integer text as a number; null for anything else or on overflow."""
    return F.when(text.rlike(_DECIMAL_TEXT), F.trim(text).try_cast(kind))


def form_unescape(text: Column) -> Column:
    """Form-encoded text decoded: '+' is a space and %XX escapes are UTF-8
    bytes. A '%' not followed by two hex digits is kept as written. Null when
    the decoded bytes are not valid UTF-8.
    """
    spaced = F.regexp_replace(text, r"\+", " ")
    tokens = F.regexp_extract_all(spaced, F.lit(r"(%[0-9A-Fa-f]{2}|%|[^%]+)"), 1)
    hexed = F.transform(tokens, lambda t: F.when(t.rlike("^%[0-9A-Fa-f]{2}$"), F.substring(t, 2, 2))
                        .otherwise(F.hex(F.encode(t, "UTF-8"))))
    return F.try_validate_utf8(F.unhex(F.array_join(hexed, "")).cast("string"))


def form_fields(body: Column) -> Column:
    """The fields of a form body as an array of ``struct<name, value>``: split
    on '&', then each field on its first '='."""
    parts = F.split(body, "&", -1)

    def field(p: Column) -> Column:
        eq = F.instr(p, "=")
        name = F.when(eq > 0, p.substr(F.lit(1), eq - 1)).otherwise(p)
        value = F.when(eq > 0, p.substr(eq + 1, F.length(p)))
        return F.struct(form_unescape(name).alias("name"), value.alias("raw"))

    return F.transform(F.when(F.length(body) > 0, parts), field)


def form_value(fields: Column, name: str) -> Column:
    """The raw value of the first field called ``name`` (null when absent)."""
    first = F.try_element_at(F.filter(fields, lambda f: f["name"] == F.lit(name)), F.lit(1))
    return first["raw"]


def decode_form(df: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Typed ``id`` (bigint), ``name`` and ``bpm`` (int) from URL-encoded bodies.

    When a field repeats, its first occurrence wins; numbers must be decimal
    integer text; a name whose escapes are not valid UTF-8 is null.
    """
    keep = keep or []
    staged = df.select(*keep, form_fields(F.col(body_col)).alias("_f"))
    fields = F.col("_f")
    return staged.select(
        *keep,
        integer_text(form_unescape(form_value(fields, "id")), "bigint").alias("id"),
        form_unescape(form_value(fields, "name")).alias("name"),
        integer_text(form_unescape(form_value(fields, "bpm")), "int").alias("bpm"),
    )


def _first_element(v: Column) -> Column:
    return F.when(F.schema_of_variant(v).startswith("ARRAY"),
                  F.try_variant_get(v, "$[0]", "variant")).otherwise(v)


def _variant_integer(v: Column, kind: str) -> Column:
    number = F.when(F.schema_of_variant(v).isin(*_INTEGER_VARIANTS), F.try_variant_get(v, "$", kind))
    return F.coalesce(number, integer_text(string_of_variant(v), kind))


HEARTBEAT_WIRE = T.StructType([T.StructField("id", T.VariantType()),
                               T.StructField("name", T.VariantType()),
                               T.StructField("bpm", T.VariantType())])


def decode_heartbeats(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Heartbeat messages sent typed or as one-element lists of text.

    Each field is a scalar or a list whose first element is taken; ``id`` and
    ``bpm`` accept a JSON integer or decimal integer text, ``name`` text only. A value
    that is not one well-formed JSON object gives nulls.
    """
    keep = keep or []
    text = F.col(value_col)
    if isinstance(df.schema[value_col].dataType, T.BinaryType):
        text = utf8_text(text)
    staged = df.select(*keep, F.inline(F.array(F.struct(
        parse_objects(text, HEARTBEAT_WIRE).alias("_raw")))))
    ident, name, bpm = (_first_element(only_object(F.col("_raw"))[n]) for n in ("id", "name", "bpm"))
    return staged.select(*keep, _variant_integer(ident, "bigint").alias("id"),
                         string_of_variant(name).alias("name"),
                         _variant_integer(bpm, "int").alias("bpm"))
