"""The seven-key JSON message the live chart receives for a candle.

Serialisation stays in the JVM (``to_json``), keeps null prices as JSON
``null`` and writes doubles in their shortest round-trip form, so parsing the
text gives back exactly the stored values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.json_text import parse_one
from candlewick.operators.candles import CANDLE_COLUMNS

CANDLE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
])


def candle_to_json(*cols: str) -> Column:
    """JSON object text of the candle columns, nulls written as ``null``."""
    names = cols or CANDLE_COLUMNS
    return F.to_json(F.struct(*names), {"ignoreNullFields": "false"})


def candle_from_json(text: Column) -> Column:
    """Parse a candle message; null for empty, invalid or non-object text."""
    return parse_one(text, CANDLE_MESSAGE_SCHEMA)


def parse_candle_messages(messages: DataFrame, text_col: str = "json") -> DataFrame:
    """Valid candle messages as typed columns, other columns kept.

    Messages that are empty, not a JSON object, or lack ``start_time`` are
    dropped, as the live chart skips them.
    """
    others = [c for c in messages.columns if c != text_col]
    parsed = messages.select(*others, candle_from_json(F.col(text_col)).alias("_m"))
    return (parsed.where(F.col("_m.start_time").isNotNull())
            .select(*others, *[F.col(f"_m.{c}").alias(c) for c in CANDLE_COLUMNS]))


def latest_messages(messages: DataFrame, order: str = "seq", text_col: str = "json") -> DataFrame:
    """What a live chart holds after receiving ``messages`` in ``order``.

    Invalid messages are skipped; for each ``(product_id, start_time)`` the
    last valid message wins (an upsert keyed by candle). One grouped
    aggregate, partially reduced before the shuffle.
    """
    parsed = parse_candle_messages(messages.select(order, text_col), text_col)
    payload = F.struct(*[c for c in CANDLE_COLUMNS if c not in ("product_id", "start_time")])
    newest = parsed.groupBy("product_id", "start_time").agg(F.max_by(payload, order).alias("_m"))
    return newest.select("product_id", "start_time", "_m.*").select(*CANDLE_COLUMNS)
