"""Building blocks of the reference SQL (DuckDB dialect) kept beside the jobs.

The reference SQL states what a job returns, independently of Spark; tests run
it over the same tables and compare. JSON fields are taken only when their JSON
type fits the column, as the Spark decoders do.
"""

from __future__ import annotations

INTEGER_JSON = "('BIGINT', 'UBIGINT')"
NUMBER_JSON = "('BIGINT', 'UBIGINT', 'DOUBLE')"
DUCK_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}
_WIRE_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _json_path(name: str) -> str:
    return f"'$.\"{name}\"'" if not name.isidentifier() else f"'$.{name}'"


def wire_time_sql(text: str) -> str:
    """DuckDB expression reading 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp."""
    return (f"CASE WHEN regexp_full_match({text}, '{_WIRE_TIME_RE}') "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END")


def json_field_sql(name: str, kind: str, src: str = "v", path: str | None = None) -> str:
    """DuckDB expression for a typed JSON field (null when the JSON type does not fit).

    ``path`` overrides the JSON path built from ``name`` (for nested fields).
    """
    path = path or _json_path(name)
    jtype = f"json_type({src}, {path})"
    text = f"({src} ->> {path})"
    if kind == "string":
        return f"CASE WHEN {jtype} = 'VARCHAR' THEN {text} END"
    if kind == "timestamp":
        return wire_time_sql(f"CASE WHEN {jtype} = 'VARCHAR' THEN {text} END")
    if kind == "boolean":
        return f"CASE WHEN {jtype} = 'BOOLEAN' THEN TRY_CAST({text} AS BOOLEAN) END"
    allowed = NUMBER_JSON if kind == "double" else INTEGER_JSON
    return f"CASE WHEN {jtype} IN {allowed} THEN TRY_CAST({text} AS {DUCK_TYPES[kind]}) END"


def messages_sql(topic: str) -> str:
    """A CTE body: the topic's records with ``v``, the value when it is a JSON object."""
    return f"""
  SELECT partition, "offset", key, value, topic, "timestamp",
         CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS v
  FROM (SELECT *, TRY(decode(value)) AS t FROM topic_records WHERE topic = '{topic}')"""
