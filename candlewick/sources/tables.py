"""Readers for the stored tables the jobs consume.

All stored inputs are Parquet folders or files named after the table. Reading
them through ``spark.read.parquet`` keeps filters and column selections
pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import ensure_utc

WIRE_MESSAGES = "wire_messages"
CANDLE_LOG = "candle_log"
RATIO_LOG = "ratio_log"
NEWS_RESPONSES = "news_responses"
PRODUCTS = "products"
PRODUCT_PAIRS = "product_pairs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``) in a UTC session."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    Decoding the feed is per-row work (a JSON parse per record). A large feed
    arrives as many files and splits, and this is a no-op; a small or
    unsplittable file would otherwise leave the parse to a single task, so it
    is dealt round-robin to ``defaultParallelism`` partitions first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def wire_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed, spread so the per-record decode runs on every core."""
    return spread(read_table(spark, data_dir, WIRE_MESSAGES))


def candle_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CANDLE_LOG)


def ratio_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RATIO_LOG)


def news_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, NEWS_RESPONSES)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCTS)


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT_PAIRS)
