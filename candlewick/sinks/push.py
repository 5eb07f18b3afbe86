"""Pushing candle messages to a live receiver.

Each revised candle is sent as its seven-key JSON text, serialised in the JVM
before rows reach Python. The transport is the caller's: a factory called once
per partition and micro-batch returns an object with ``send(text)`` and
``close()``, so a connection is opened per partition, not per row.

``FolderReceiver`` stands in for a socket: it files the messages of each batch
under ``epoch=<batch>``. ``receiver_state`` rebuilds what a receiver that keeps the
newest message per candle would hold.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


# The writer and transports run in executor Python workers. Shipping this
# module's classes by value means executors need no installed copy of the
# package to run a push query.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PushWriter:
    """``foreach`` writer that sends each row's ``json`` through a transport."""

    def __init__(self, connect, column: str = "json"):
        self.connect = connect
        self.column = column
        self.transport = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.transport = self.connect(partition_id, epoch_id)
        return True

    def process(self, row) -> None:
        self.transport.send(row[self.column])

    def close(self, error) -> None:
        if self.transport is not None:
            self.transport.close()
        if error is not None:
            raise error


class FolderReceiver:
    """Receives each batch as text files under ``root/epoch=<batch>``, one message a line.

    Spark writes the files, so ``root`` may be on any file system that the
    session can reach. A repeated batch replaces its earlier files.
    """

    def __init__(self, root: str):
        self.root = root

    def receive(self, messages: DataFrame, epoch_id: int) -> None:
        messages.select("json").write.mode("overwrite").text(f"{self.root}/epoch={int(epoch_id)}")


def push_to(writer: DataStreamWriter, receiver) -> DataStreamWriter:
    """Send a stream's ``json`` column to a :class:`FolderReceiver` or through a transport factory."""
    if isinstance(receiver, FolderReceiver):
        return writer.foreachBatch(receiver.receive)
    return writer.foreach(PushWriter(receiver))


def read_folder_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages a folder receiver got, with the ``epoch`` that sent them."""
    return (spark.read.option("basePath", root).text(root)
            .select(F.col("value").alias("json"), F.col("epoch").cast("bigint").alias("epoch")))


def receiver_state(messages: DataFrame) -> DataFrame:
    """Newest message per ``(product_id, start_time)``, as the live chart keeps."""
    keyed = messages.select(
        F.get_json_object("json", "$.product_id").alias("product_id"),
        F.get_json_object("json", "$.start_time").alias("start_time"),
        "json", "epoch")
    reduced = keyed.groupBy("product_id", "start_time").agg(F.max_by("json", "epoch").alias("json"))
    return reduced.select("product_id", "start_time", "json")
