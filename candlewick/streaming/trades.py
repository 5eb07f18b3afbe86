"""A table of trades kept current from the feed, each trade stored once.

A trade may be delivered again at any later time, so no watermark bounds the
trades to remember; the table itself is the memory. It is filed by blocks of
trade ids. Exchanges number trades in order, so a batch touches few blocks and
is compared with these alone, however long the table has grown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import trades as T
from candlewick.session import bounded_broadcast
from candlewick.sources.paths import complete_folders, has_data

NEARBY = 1_000  # trade ids; stored trades further from all arrived ones are left out before the comparison
TRADE_COLUMNS = ("product_id", "trade_id", "time", "sequence", "price", "size", "side")
TRADE_SCHEMA = "product_id string, trade_id bigint, time timestamp, sequence bigint, price double, size double, side string"


class TradeTable:
    """Trades laid out as ``batch=<n>/block=<k>``, written by ``foreachBatch``.

    A repeated batch is compared with the batches before it only and replaces
    its own earlier attempt, so a restart neither loses nor doubles trades.
    """

    def __init__(self, spark: SparkSession, path: str, block: int = 1_000_000):
        self.spark = spark
        self.path = path
        self.block = block

    def read(self, before: int | None = None, blocks: set[int] | None = None) -> DataFrame:
        """Stored trades, of all complete batches or of those before one, of all blocks or of some."""
        found = complete_folders(self.spark, self.path, "batch=*", "block=*") if has_data(self.spark, self.path) else []
        numbered = sorted((int(batch.split("=")[1]), int(block.split("=")[1])) for batch, block in found)
        folders = [f"{self.path}/batch={batch}/block={block}" for batch, block in numbered
                   if (before is None or batch < before) and (blocks is None or block in blocks)]
        return self.spark.read.schema(TRADE_SCHEMA).parquet(*folders) if folders else self.spark.createDataFrame([], TRADE_SCHEMA)

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        """Store the batch's trades that no earlier batch held."""
        arrived = T.first_arrivals(deliveries).withColumnRenamed("last_size", "size").select(*TRADE_COLUMNS).withColumn(
            "block", F.floor(F.col("trade_id") / self.block)).persist()
        blocks = {row.block for row in arrived.select("block").distinct().collect()}
        nearby = F.floor(F.col("trade_id") / NEARBY).alias("nearby")
        touched = bounded_broadcast(arrived.select("product_id", nearby).distinct())
        known = self.read(batch_id, blocks).select(*T.TRADE_KEY, nearby).join(touched, ["product_id", "nearby"], "left_semi")
        new = arrived.join(known.select(*T.TRADE_KEY), [*T.TRADE_KEY], "left_anti")
        # Brought together first, so that a batch adds one file to a block and not one for each task.
        (new.repartition("block").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("block").parquet(f"{self.path}/batch={int(batch_id)}"))
        arrived.unpersist()
