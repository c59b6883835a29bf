"""The shape of JSON messages: which fields they hold, at which depth, of which types."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHAPE_SCHEMA = "array<struct<path array<string>, type string>>"


def _no_json(name: str):
    raise ValueError(f"{name} is not JSON")


# Numbers of any length need not be computed to tell their type.
_DECODER = json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0.5, parse_constant=_no_json)
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer",
          float: "number"}


def shape_of(raw: bytes | None) -> str:
    """Every path of a JSON message with the type found there, once each and in order, as JSON.

    A path is the list of member names from the outside in, with '[]' for a step into a
    list. An 'integer' is written without fraction and exponent, a 'number' with either.
    What is no well-formed UTF-8 JSON, or is nested too deeply to be read (some thousand
    levels), has the type 'invalid' and an empty path.
    """
    try:
        found, ahead = set(), [((), _DECODER.decode(raw.decode("utf-8")))]
    except (AttributeError, ValueError, RecursionError):
        found, ahead = {((), "invalid")}, []
    while ahead:
        path, value = ahead.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            ahead.extend(((*path, name), member) for name, member in value.items())
        elif isinstance(value, list):
            ahead.extend(((*path, "[]"), member) for member in value)
    return json.dumps([{"path": path, "type": kind} for path, kind in sorted(found)])


def message_shapes(records: DataFrame) -> DataFrame:
    """Per ``topic``, path and type: how many messages have it, each counted once, and the
    least and greatest ``timestamp`` of those.

    Messages of one producer mostly share their shape, so whole shapes are counted first
    and only distinct ones are taken apart.
    """
    @F.pandas_udf("string")
    def shapes(values: pd.Series) -> pd.Series:
        return values.map(shape_of, na_action=None)

    counted = records.select("topic", "timestamp", shapes("value").alias("shape")).groupBy("topic", "shape").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    return (counted.select("topic", "messages", "first", "last", F.inline(F.from_json("shape", SHAPE_SCHEMA)))
            .groupBy("topic", "path", "type")
            .agg(F.sum("messages").alias("messages"), F.min("first").alias("first_seen"),
                 F.max("last").alias("last_seen")))
