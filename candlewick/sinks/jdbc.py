"""JDBC appends of candle revisions and ratios (caller supplies the connection)."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_jdbc(df: DataFrame, url: str, properties: dict, table: str,
                column_types: str | None = None) -> None:
    """Append ``df`` to ``table``; the database creates it when missing."""
    writer = df.write.mode("append")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url=url, table=table, properties=properties)


def candle_log_jdbc_sink(url: str, properties: dict, table: str):
    """``foreachBatch`` function appending candle revisions with their batch id.

    Delivery is at least once: a batch replayed after a failure is appended
    again with the same ``batch_id``, and readers fold the log with the newest
    revision per candle, which makes such copies harmless.
    """
    from pyspark.sql import functions as F

    def sink(df: DataFrame, batch_id: int) -> None:
        append_jdbc(df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint")), url, properties, table)
    return sink
