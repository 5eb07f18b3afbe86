"""Revision logs: append each micro-batch's output, tagged with its batch id.

A streaming aggregate in update mode emits the rows a micro-batch changed.
The log keeps every emitted revision with the batch that emitted it, one
folder per batch. Writing a batch overwrites that batch's folder, so a batch
replayed after a failure replaces its earlier attempt instead of doubling it;
sink errors propagate and fail the query rather than losing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(log_path: str, batch_id: int) -> str:
    return f"{log_path}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, log_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into the log folder of ``batch_id``.

    Keeps the partitions of the streaming state. Merging them into fewer files
    here would run the state update itself in as few tasks.
    """
    df.write.mode("overwrite").parquet(batch_path(log_path, batch_id))


def append_sink(log_path: str):
    """A ``foreachBatch`` function appending each batch to ``log_path``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, log_path, batch_id)
    return sink


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All logged rows with their ``batch_id`` (empty log: no rows)."""
    return spark.read.option("basePath", log_path).parquet(log_path).withColumn(
        "batch_id", F.col("batch_id").cast("bigint"))


def newest_per_key(log: DataFrame, keys: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """For each key, the ``columns`` of the row logged by the newest batch."""
    reduced = log.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("_r"))
    return reduced.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])
