"""Record layouts, declared once.

Field names are the wire names of the patient devices (Portuguese): nome name,
idade age, sexo sex code, peso weight, altura height, pressao blood pressure,
respiracao breathing rate, temperatura temperature, glicemia glucose,
saturacao_oxigenio oxygen saturation, passos steps; the flags are 0/1 integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def struct(fields: list[tuple[str, str | T.DataType]]) -> T.StructType:
    """A nullable StructType from (name, type name or DataType) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t] if isinstance(t, str) else t, True)
                         for n, t in fields])


# The canonical 37-field patient reading, in wire order.
READING_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"), ("nome", "string"), ("idade", "int"), ("sexo", "int"),
    ("peso", "double"), ("altura", "int"),
    ("bpm", "double"), ("pressao", "double"), ("respiracao", "double"),
    ("temperatura", "double"), ("glicemia", "double"), ("saturacao_oxigenio", "double"),
    ("estado_atividade", "int"), ("dia_de_semana", "int"), ("periodo_do_dia", "int"),
    ("semana_do_mes", "int"), ("estacao_do_ano", "int"), ("passos", "int"),
    ("calorias", "double"), ("distancia", "double"), ("tempo", "double"),
    ("total_sleep_last_24", "double"), ("deep_sleep_last_24", "double"),
    ("light_sleep_last_24", "double"), ("awake_last_24", "double"),
    ("fumante", "int"), ("genetica", "int"), ("gestante", "int"), ("frutas", "int"),
    ("vegetais", "int"), ("alcool", "int"), ("doenca_coracao", "int"), ("avc", "int"),
    ("colesterol_alto", "int"), ("exercicio", "int"),
    ("timestampstr", "timestamp"), ("timestamp_epoch", "string"),
]
READING_SCHEMA = struct(READING_FIELDS)
READING_COLUMNS = [n for n, _ in READING_FIELDS]

# The six vital signs that are averaged and checked against alert rules.
VITALS = ["bpm", "pressao", "respiracao", "temperatura", "glicemia", "saturacao_oxigenio"]

# The 25-column indicator files, schema version "v25": headerless CSV, bound by
# position in this order.
INDICATOR_V25_FIELDS: list[tuple[str, str]] = [
    ("id", "bigint"), ("nome", "string"), ("idade", "int"), ("sexo", "int"),
    ("peso", "double"), ("bpm", "double"), ("pressao", "double"), ("respiracao", "double"),
    ("temperatura", "double"), ("glicemia", "double"), ("saturacao_oxigenio", "double"),
    ("estado_atividade", "int"), ("dia_de_semana", "int"), ("periodo_do_dia", "int"),
    ("semana_do_mes", "int"), ("estacao_do_ano", "int"), ("passos", "int"),
    ("calorias", "double"), ("distancia", "double"), ("tempo", "double"),
    ("total_sleep_last_24", "double"), ("deep_sleep_last_24", "double"),
    ("light_sleep_last_24", "double"), ("awake_last_24", "double"),
    ("timestampstr", "timestamp"),
]
SCHEMA_VERSIONS = {"v25": INDICATOR_V25_FIELDS, "v37": READING_FIELDS}

# Indicator messages as landed in the lake: 29 flat columns. Weight, height and
# duration are not part of the lake layout.
INDICATOR_LAKE_FIELDS: list[tuple[str, str]] = [
    ("schema", "string"), ("id", "bigint"), ("nome", "string"), ("idade", "int"),
    ("sexo", "int"), ("bpm", "double"), ("pressao", "double"), ("respiracao", "double"),
    ("temperatura", "double"), ("glicemia", "double"), ("saturacao_oxigenio", "double"),
    ("estado_atividade", "int"), ("dia_de_semana", "int"), ("periodo_do_dia", "int"),
    ("semana_do_mes", "int"), ("estacao_do_ano", "int"), ("passos", "int"),
    ("calorias", "double"), ("distancia", "double"),
    ("total_sleep_last_24", "double"), ("deep_sleep_last_24", "double"),
    ("light_sleep_last_24", "double"), ("awake_last_24", "double"),
]

# A message as a topic delivers it (the columns of Spark's Kafka source).
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# A site change event as its feed sends it.
CHANGE_EVENT_SCHEMA = T.StructType([
    T.StructField("$schema", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("namespace", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("parsedcomment", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("user", T.StringType()),
    T.StructField("bot", T.BooleanType()),
    T.StructField("minor", T.BooleanType()),
    T.StructField("patrolled", T.BooleanType()),
    T.StructField("server_url", T.StringType()),
    T.StructField("server_name", T.StringType()),
    T.StructField("server_script_path", T.StringType()),
    T.StructField("wiki", T.StringType()),
    T.StructField("length", T.StructType([T.StructField("new", T.IntegerType()),
                                          T.StructField("old", T.IntegerType())])),
    T.StructField("revision", T.StructType([T.StructField("new", T.LongType()),
                                            T.StructField("old", T.LongType())])),
    T.StructField("meta", T.StructType([
        T.StructField("domain", T.StringType()), T.StructField("dt", T.StringType()),
        T.StructField("id", T.StringType()), T.StructField("offset", T.LongType()),
        T.StructField("partition", T.LongType()), T.StructField("request_id", T.StringType()),
        T.StructField("stream", T.StringType()), T.StructField("topic", T.StringType()),
        T.StructField("uri", T.StringType()),
    ])),
])

FLIGHT_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()), T.StructField("DaysSinceEpoch", T.LongType()),
    T.StructField("Carrier", T.StringType()), T.StructField("Origin", T.StringType()),
    T.StructField("Dest", T.StringType()), T.StructField("FlightNum", T.LongType()),
    T.StructField("ArrDelay", T.LongType()), T.StructField("Cancelled", T.LongType()),
    T.StructField("Distance", T.LongType()),
    T.StructField("RandomAirports", T.ArrayType(T.StringType())),
])


def schema_of(fields: list[tuple[str, str]]) -> T.StructType:
    """Alias of :func:`struct` for table layouts."""
    return struct(fields)
