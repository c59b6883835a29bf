"""Strictly typed JSON decoding as column expressions.

``from_json`` already nulls a field whose JSON type does not fit a numeric or
boolean column, and gives all nulls for text that is not a JSON object. For a
string column it would instead keep the raw text of a number or an object; the
helpers here read string fields as variants first so that only JSON strings
survive. Everything stays a native expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def wire_type(dtype: T.DataType) -> T.DataType:
    """The type to parse a field with: strings become variants for a type check."""
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, wire_type(f.dataType), True)
                             for f in dtype.fields])
    return dtype


def string_of_variant(v: Column) -> Column:
    """The text of a variant holding a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def _restore(parsed: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return string_of_variant(parsed)
    if isinstance(dtype, T.StructType):
        return F.when(parsed.isNotNull(), F.struct(*[
            _restore(parsed.getField(f.name), f.dataType).alias(f.name) for f in dtype.fields]))
    return parsed


def parse_objects(text: Column, schema: T.StructType) -> Column:
    """The text between list brackets, parsed as a list of objects. On its own, the parser
    would stop after the first object and not see what follows it."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def only_object(objects: Column) -> Column:
    """The object of a text that holds exactly one, else null."""
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text into a struct of ``schema``, typed strictly; see :func:`only_object`.

    A field of the wrong JSON type is null; text that is not a JSON object
    gives a struct of nulls (or null for empty or null text).
    """
    return only_object(parse_objects(text, wire_type(schema)))


def typed_fields(parsed: Column, schema: T.StructType) -> list[Column]:
    """Columns for each field of a struct made by ``parse_object``."""
    return [_restore(parsed.getField(f.name), f.dataType).alias(f.name) for f in schema.fields]


def is_json_object(text: Column) -> Column:
    """True when ``text`` is a well-formed JSON object, else false (never null)."""
    one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1  # nothing follows it
    is_object = F.startswith(F.schema_of_variant(F.try_parse_json(text)), F.lit("OBJECT"))
    return F.coalesce(one_value & is_object, F.lit(False))


def utf8_text(raw: Column) -> Column:
    """Binary as UTF-8 text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))
