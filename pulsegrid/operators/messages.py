"""Encoding rows as messages and decoding messages back into typed rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.functions.health import finite
from pulsegrid.functions.json import (only_object, parse_objects, string_of_variant, typed_fields, utf8_text,
                                      wire_type)
from pulsegrid.functions.time import parse_wire_time, utc_text
from pulsegrid.schemas import READING_FIELDS, struct

log = logging.getLogger(__name__)


def encode_record(df: DataFrame, key: str | None = "id") -> DataFrame:
    """Key is the ``key`` column as text; value is the whole row as JSON.

    Timestamps are written as UTC wall-clock text 'yyyy-MM-dd HH:mm:ss', the form that
    every consumer of readings expects, without the fraction of the second. NaN and
    infinite numbers, which JSON lacks, become null. Everything else keeps its JSON type.
    """
    fields = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            fields.append(utc_text(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.FractionalType) and not isinstance(f.dataType, T.DecimalType):
            fields.append(finite(F.col(f.name)).alias(f.name))
        else:
            fields.append(F.col(f.name))
    key_col = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def decode_message(df: DataFrame) -> DataFrame:
    """Binary key and value as UTF-8 text (null for bytes that are not UTF-8)."""
    return df.withColumn("key", utf8_text(F.col("key"))).withColumn("value", utf8_text(F.col("value")))


def _field_exprs(parsed: Column, fields: list[tuple[str, str]]) -> list[Column]:
    wire = [(n, "string" if t == "timestamp" else t) for n, t in fields]
    out = []
    for (name, kind), col in zip(fields, typed_fields(parsed, struct(wire))):
        out.append(parse_wire_time(col).alias(name) if kind == "timestamp" else col)
    return out


def parse_payload(df: DataFrame, fields: list[tuple[str, str]] = READING_FIELDS,
                  value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Expand the JSON ``value`` into typed columns (the 37 reading fields by
    default), keeping the columns named in ``keep`` in front.

    The text is parsed once per row: the parsed struct is produced by a
    generator, which Catalyst neither merges into later projections nor
    duplicates into pushed-down filters (it would otherwise re-parse the text
    once per field used).
    """
    if df.sparkSession.conf.get("spark.sql.json.enablePartialResults", "true") != "true":
        log.warning("spark.sql.json.enablePartialResults is off: a wrong-typed field will "
                    "null the whole message instead of that field")
    wire = [(n, "string" if t == "timestamp" else t) for n, t in fields]
    keep = keep or []
    text = F.col(value_col)
    if isinstance(df.schema[value_col].dataType, T.BinaryType):
        text = utf8_text(text)
    parsed = F.inline(F.array(F.struct(
        parse_objects(text, wire_type(struct(wire))).alias("_raw"))))
    staged = df.select(*keep, parsed)
    return staged.select(*keep, *_field_exprs(only_object(F.col("_raw")), fields))


def drop_null_keys(df: DataFrame, key: str = "nome") -> DataFrame:
    """Drop rows without a key; this also removes messages that did not parse."""
    return df.where(F.col(key).isNotNull())


def encode_json(df: DataFrame, key: Column | None, fields: list[str | Column]) -> DataFrame:
    """Key and a JSON object of ``fields`` per row."""
    key_col = key.cast("string") if key is not None else F.lit(None).cast("string")
    return df.select(key_col.alias("key"), F.to_json(F.struct(*fields)).alias("value"))


def encode_averages(df: DataFrame) -> DataFrame:
    """Window averages as messages keyed by window start text.

    The value holds ``eventTime`` (the same text), ``nome`` and the six
    averages. A null average is a JSON null and names are escaped by the JSON
    writer, so one missing measure never loses the message.
    """
    when_text = utc_text(F.col("eventTime"))
    return df.select(
        when_text.alias("key"),
        F.to_json(F.struct(
            when_text.alias("eventTime"), "nome", "avgbpm", "avgtemp", "avgrespiracao",
            "avgglicemia", "avgpressao", "avgsaturacao_oxigenio",
        ), {"ignoreNullFields": "false"}).alias("value"))


AVERAGE_MESSAGE_FIELDS = [
    ("eventTime", "string"), ("nome", "string"), ("avgbpm", "double"), ("avgtemp", "double"),
    ("avgrespiracao", "double"), ("avgglicemia", "double"), ("avgpressao", "double"),
    ("avgsaturacao_oxigenio", "double"),
]


def decode_averages(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Average messages back to typed rows; ``eventTime`` becomes a timestamp."""
    fields = [("eventTime", "timestamp")] + AVERAGE_MESSAGE_FIELDS[1:]
    return parse_payload(df, fields, keep=keep)


def encode_prediction(df: DataFrame, key: str = "nome") -> DataFrame:
    """Predictions as messages keyed by name, value ``{"label", "score"}``."""
    return encode_json(df, F.col(key), ["label", "score"])


def encode_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Text wrapped in a one-field ``{"data": ...}`` document under a random UUID key."""
    return df.select(F.expr("uuid()").alias("key"),
                     F.to_json(F.struct(F.col(text_col).alias("data"))).alias("value"))


def unwrap_envelope(df: DataFrame, payload_fields: list[tuple[str, str]],
                    value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Take ``payload`` out of a schema-plus-payload message, typed by name.

    Integer payload fields are sent as text: their decimal text gives the number, anything
    else is null. A value that is not one well-formed JSON object gives nulls.
    """
    wire = T.StructType([T.StructField("payload", T.StructType(
        [T.StructField(n, T.VariantType()) for n, _ in payload_fields]))])
    text = F.col(value_col)
    if isinstance(df.schema[value_col].dataType, T.BinaryType):
        text = utf8_text(text)
    staged = df.select(*(keep or []), F.inline(F.array(F.struct(parse_objects(text, wire).alias("_raw")))))
    payload = only_object(F.col("_raw"))["payload"]
    cols = []
    for name, kind in payload_fields:
        value = string_of_variant(payload[name])
        if kind in ("bigint", "int"):
            value = F.when(F.trim(value).rlike(r"^[+-]?[0-9]+$"), F.trim(value).try_cast(kind))
        cols.append(value.alias(name))
    return staged.select(*(keep or []), *cols)
