"""Column functions for the ticker wire format.

The feed producer JSON-encodes message text that is already JSON, so a record
value is usually a JSON *string* whose content is the ticker object. Some
records arrive as the plain object. Decoding unwraps either form with a JSON
parser (so escapes inside fields survive), parses the 17 ticker fields as
text against a fixed schema, and converts each field with ``try_cast`` so a
bad value nulls one field instead of failing the job.

Everything here is a built-in Spark expression: it runs in the JVM, inside
whole-stage code generation, on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.json_text import only_value, parse_in_array, parse_one

# The 17 fields of a ticker message, in wire order.
TICK_FIELDS = (
    "type", "sequence", "product_id", "price", "open_24h", "volume_24h",
    "low_24h", "high_24h", "volume_30d", "best_bid", "best_bid_size",
    "best_ask", "best_ask_size", "side", "time", "trade_id", "last_size",
)
# Fields converted to 64-bit integers.
LONG_FIELDS = ("sequence", "trade_id")
# Fields converted to doubles (the legacy job used 32-bit floats).
PRICE_FIELDS = (
    "price", "open_24h", "volume_24h", "low_24h", "high_24h", "volume_30d",
    "best_bid", "best_bid_size", "best_ask", "best_ask_size", "last_size",
)
TIME_FIELD = "time"
# Casts also accept text such as "1.5d", or "12:00" as a time of today.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
DATED_TEXT = r"^\s*\d{4}-\d{2}-\d{2}"

# Schema of a raw feed record (Kafka-like): what a replayed stream declares.
WIRE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

TICK_TYPES = {
    **{n: T.StringType() for n in ("type", "product_id", "side")},
    **{n: T.LongType() for n in LONG_FIELDS},
    **{n: T.DoubleType() for n in PRICE_FIELDS},
    TIME_FIELD: T.TimestampType(),
}
TICK_SCHEMA = T.StructType([T.StructField(n, TICK_TYPES[n]) for n in TICK_FIELDS])


def wire_text(value: Column) -> Column:
    """Record bytes as UTF-8 text."""
    return value.cast("string")


def unwrap(value: Column) -> Column:
    """The JSON object text inside a record value.

    A value whose text is a JSON string yields the string's content, with
    escapes decoded; any other text is returned as received, so a plain
    object passes through unchanged. Invalid JSON strings give null.
    """
    text = wire_text(value)
    is_string = text.startswith('"') | F.ltrim(text, F.lit(" \t\r\n")).startswith('"')
    return F.when(is_string, parse_one(text, T.StringType(), last='"')).otherwise(text)


def unwrap_legacy(value: Column) -> Column:
    """Unwrap as the legacy streaming job did, for parity checks.

    Deletes every backslash, then one leading and one trailing double quote.
    Escaped characters lose their backslash, and an escaped quote inside a
    field breaks the JSON.
    """
    text = F.regexp_replace(wire_text(value), r"\\", "")
    return F.regexp_replace(text, r'^"|"$', "")


def raw_schema(fields: tuple[str, ...] = TICK_FIELDS) -> T.StructType:
    """The wanted fields as text; the parser skips others without materialising them."""
    return T.StructType([T.StructField(n, T.StringType()) for n in fields])


def is_object(parsed: Column) -> Column:
    """True when the parsed text was a JSON object."""
    return parsed.isNotNull()


def typed_field(parsed: Column, name: str, price_type: str = "double") -> Column:
    """Convert one parsed field to its tick type; bad text becomes null."""
    raw = parsed[name]
    if name in LONG_FIELDS:
        return F.when(raw.rlike(NUMBER_TEXT), raw.try_cast("bigint"))
    if name in PRICE_FIELDS:
        return F.when(raw.rlike(NUMBER_TEXT), raw.try_cast(price_type))
    if name == TIME_FIELD:
        return F.when(raw.rlike(DATED_TEXT), raw.try_cast("timestamp"))
    return raw


def typed_fields(parsed: Column, price_type: str = "double",
                 fields: tuple[str, ...] = TICK_FIELDS) -> list[Column]:
    """The typed ``fields`` (all 17 by default), aliased, in wire order.

    A value that is not a JSON object gives nulls in every field.
    """
    ok = is_object(parsed)
    return [F.when(ok, typed_field(parsed, n, price_type)).alias(n) for n in fields]


def parse_once(messages: DataFrame, keep: tuple[str, ...], text: Column, alias: str = "_p",
               fields: tuple[str, ...] = TICK_FIELDS) -> DataFrame:
    """``keep`` columns plus the parsed struct ``alias``, parsed exactly once.

    The parse is wrapped in a one-element ``explode``: a generator is a
    barrier the optimizer does not push filters through, so a later filter on
    decoded fields (``is_tick``) is evaluated on the parsed struct instead of
    being rewritten into several copies of the JSON parse below it. The text
    has a barrier of its own: the parse reads it several times, and each time
    would unwrap the record again. Text that is not exactly one JSON object
    yields null.
    """
    named = messages.select(*keep, F.explode(F.array(text)).alias("_text"))
    found = named.select(*keep, F.explode(F.array(parse_in_array(F.col("_text"), raw_schema(fields)))).alias("_found"))
    return found.select(*keep, only_value(F.col("_found")).alias(alias))


def decode_wire(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",),
                price_type: str = "double", legacy: bool = False,
                fields: tuple[str, ...] = TICK_FIELDS) -> DataFrame:
    """One typed tick row per feed record: ``keep`` columns plus ``fields``.

    Jobs that use only some fields (candles need four) ask for just those,
    so the parser skips the rest.
    """
    inner = unwrap_legacy(F.col("value")) if legacy else unwrap(F.col("value"))
    wanted = tuple(f for f in TICK_FIELDS if f in set(fields))
    parsed = parse_once(messages, keep, inner, fields=wanted)
    return parsed.select(*keep, *typed_fields(F.col("_p"), price_type, wanted))


def is_tick() -> Column:
    """A usable tick names its product and carries a valid event time."""
    return F.col("product_id").isNotNull() & F.col("time").isNotNull()


def encode_wire(inner: Column) -> Column:
    """Encode object text the way the feed producer does.

    The text is serialised as a JSON string literal (quotes and control
    characters escaped) and the result is taken as UTF-8 bytes, so the
    message is JSON-encoded twice.
    """
    as_array = F.to_json(F.array(inner))
    literal = F.substring(as_array, F.lit(2), F.length(as_array) - 2)
    return literal.cast("binary")
