"""Kafka feed source.

The live feed is a Kafka topic whose record values are the wire messages.
The stream has the same ``value`` column as a replay folder, so every
streaming job runs unchanged on either. Needs the Spark Kafka connector on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def tick_stream_source(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "latest", options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic``; records as ``msg_id``, ``log_time``, ``value``.

    ``msg_id`` is derived from the record's partition and offset, which
    identify it uniquely; ``log_time`` is the broker's append time.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    msg_id = F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")
    return raw.select(msg_id.alias("msg_id"), F.col("timestamp").alias("log_time"), "value")
