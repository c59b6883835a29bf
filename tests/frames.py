"""Comparing a Spark result with a DuckDB result or with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import functions as F


def duck(sql: str, root, tables: list[str]) -> pd.DataFrame:
    """Run DuckDB SQL over the named Parquet tables of ``root``, as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x, digits) for x in v)
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_cell(x, digits) for x in v.tolist())
    if hasattr(v, "item"):
        return _cell(v.item(), digits)
    return v


def rows_of(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_cell(v, digits) for v in row) for row in pdf.itertuples(index=False)]


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, digits: int = 6):
    """Same columns and the same rows (as multisets unless ``ordered``)."""
    got = spark_df.toPandas()
    expected = expected.copy()
    for f in spark_df.schema.fields:
        if f.dataType.typeName() == "date" and f.name in expected.columns:
            expected[f.name] = pd.to_datetime(expected[f.name]).dt.date
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got, digits), rows_of(expected, digits)
    if ordered:
        assert g == e, _diff(g, e)
    else:
        assert Counter(g) == Counter(e), _diff(g, e)


def as_sent(readings):
    """Readings as a topic gives them back: in whole seconds, and JSON has no NaN."""
    numbers = [f.name for f in readings.schema.fields if f.dataType.typeName() == "double"]
    return readings.withColumns({n: F.nanvl(n, F.lit(None)) for n in numbers} | {
        "timestampstr": F.date_trunc("second", "timestampstr")})


def _diff(g, e):
    cg, ce = Counter(g), Counter(e)
    extra = list((cg - ce).elements())[:5]
    missing = list((ce - cg).elements())[:5]
    return f"{len(g)} vs {len(e)} rows; extra {extra}; missing {missing}"
