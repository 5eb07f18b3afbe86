"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from candlewick.functions.wire import TICK_FIELDS

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def tick_text(**fields) -> str:
    """Ticker object text with every field as a string unless given otherwise."""
    obj = {name: fields.get(name) for name in TICK_FIELDS if name in fields}
    return json.dumps(obj)


def double_encoded(text: str) -> bytes:
    return json.dumps(text).encode("utf-8")


def wire_frame(spark: SparkSession, values: list, start: dt.datetime = T0) -> DataFrame:
    """Feed records with the given value bytes, arriving one second apart."""
    rows = [(i, 0, i, start + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "msg_id bigint, kafka_partition int, msg_offset bigint, log_time timestamp, value binary")


def ticks_frame(spark: SparkSession, rows: list) -> DataFrame:
    """Ticks as (product_id, time, sequence, price)."""
    return spark.createDataFrame(rows, "product_id string, time timestamp, sequence bigint, price double")


def at(minutes: int = 0, seconds: float = 0) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)
