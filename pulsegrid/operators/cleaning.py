"""One clean reading per message sent: copies dropped, faulty fields mended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.json import is_json_object, parse_object, string_of_variant, utf8_text
from pulsegrid.operators.messages import parse_payload
from pulsegrid.schemas import READING_COLUMNS, READING_FIELDS, struct

NUMBER_FIELDS = [(name, kind) for name, kind in READING_FIELDS if kind in ("int", "bigint", "double")]
# Numbers as JSON writes them, white space around them included.
WHOLE_NUMBER = r"^[ \t\n\r]*(-?(?:0|[1-9][0-9]*))[ \t\n\r]*$"
ANY_NUMBER = r"^[ \t\n\r]*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \t\n\r]*$"
LAST_SECOND = 253_402_300_799  # of the year 9999


def first_copies(records: DataFrame) -> DataFrame:
    """Messages of a stream that no earlier micro-batch had, each with the ``partition`` and
    ``offset`` of its first copy by timestamp, partition and offset.

    Copies have equal keys and values. Every distinct message stays in the state, as a copy
    can come at any time. Run it in update mode.
    """
    # Grouped as one column: Spark cannot cache a batch that is sorted by its own columns.
    copies = records.withColumn("batch_time", F.current_timestamp()).groupBy(F.struct("key", "value").alias("sent")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
        F.min("batch_time").alias("since"), F.max("batch_time").alias("latest"))
    return copies.where("since = latest").select("first.partition", "first.offset", "sent.key", "sent.value")


def _number_in(text: Column, kind: str) -> Column:
    pattern = ANY_NUMBER if kind == "double" else WHOLE_NUMBER
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast(kind))


def mended_readings(messages: DataFrame, people: DataFrame) -> DataFrame:
    """``messages`` (partition, offset, key, value) with the reading fields, ``mended``, the
    sorted names of fields that a mend gave a value, and ``reason``, null for usable ones.

    * A number sent as text is read as if it had no quotes.
    * A missing name is that of the id in ``people`` (id, first_name, last_name).
    * A missing or unreadable event time is taken from ``timestamp_epoch``.

    Unusable are what is no JSON object (``not_json``) and messages that still lack a name
    (``no_name``) or an event time (``no_event_time``).
    """
    place = ["partition", "offset", "key", "value"]
    read = parse_payload(messages.withColumn("message", utf8_text(F.col("value"))), READING_FIELDS, "message",
                         keep=[*place, "message"])
    # Only messages that lack a number are parsed once more, to look for text in its place.
    lacks = F.greatest(*[F.col(name).isNull() for name, _ in NUMBER_FIELDS])
    texts = parse_object(F.col("message"), struct([(name, "string") for name, _ in NUMBER_FIELDS]))
    read = read.select("*", F.inline(F.array(F.struct(F.when(lacks, texts).alias("texts")))))
    mends = {name: F.coalesce(name, _number_in(string_of_variant(F.col("texts")[name]), kind))
             for name, kind in NUMBER_FIELDS}
    numbers = read.select(*place, "message", *[mends.get(name, F.col(name)).alias(name) for name in READING_COLUMNS],
                          # Complete messages need no mend: their fields are not kept twice.
                          F.when(lacks | F.col("nome").isNull() | F.col("timestampstr").isNull(),
                                 F.struct(*READING_COLUMNS)).alias("sent"))

    names = people.groupBy(F.col("id").alias("person")).agg(
        F.min(F.concat(F.trim("first_name"), F.lit(" "), F.trim("last_name"))).alias("known_as"))
    epoch = F.when(F.col("timestamp_epoch").rlike("^-?[0-9]+$"), F.col("timestamp_epoch").try_cast("bigint"))
    whole = numbers.join(names, F.col("id") == F.col("person"), "left").withColumns({
        "nome": F.coalesce("nome", "known_as"),
        "timestampstr": F.coalesce("timestampstr", F.when(F.abs(epoch) <= LAST_SECOND, F.timestamp_seconds(epoch)))})
    changed = [F.when(F.col(f"sent.{name}").isNull() & F.col(name).isNotNull(), F.lit(name))
               for name in sorted(READING_COLUMNS)]
    mended = F.when(F.col("sent").isNotNull(), F.array_compact(F.array(*changed))).otherwise(
        F.array().cast("array<string>"))
    reason = F.when(F.col("nome").isNull() | F.col("timestampstr").isNull(),
                    F.when(~is_json_object(F.col("message")), "not_json").when(F.col("nome").isNull(), "no_name")
                    .otherwise("no_event_time"))
    return whole.select(*place, *READING_COLUMNS, mended.alias("mended"), reason.alias("reason"))
