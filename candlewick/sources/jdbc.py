"""JDBC reads of stored candles and ratios.

Where candles and ratios live in a relational database, the newest rows are
selected by the database itself through a subquery, so only ``n`` rows per
table cross the wire. Connection settings come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_latest_scan(spark: SparkSession, url: str, properties: dict, table: str,
                     n: int = 3, order_column: str = "end_time") -> DataFrame:
    """The ``n`` newest rows of ``table`` by ``order_column``."""
    query = (f"(SELECT * FROM {table} ORDER BY {order_column} DESC "
             f"FETCH FIRST {int(n)} ROWS ONLY) latest_rows")
    return spark.read.jdbc(url=url, table=query, properties=properties)


def jdbc_table(spark: SparkSession, url: str, properties: dict, table: str,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A whole table, read in parallel ranges of ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(url=url, table=table, column=partition_column, lowerBound=lower,
                               upperBound=upper, numPartitions=partitions, properties=properties)
    return spark.read.jdbc(url=url, table=table, properties=properties)
