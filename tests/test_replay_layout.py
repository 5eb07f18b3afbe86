"""How replays and streamed tables are laid out in files, which decides how many tasks share the work."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from candlewick.functions import wire
from candlewick.streaming.trades import TradeTable


def visible(spark, pattern):
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [status.getPath().toString() for status in found]


def test_a_record_is_unwrapped_once(spark):
    records = spark.createDataFrame([(1, bytearray(b"{}"))], "msg_id long, value binary")
    decoded = wire.decode_wire(records, fields=("product_id",))
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 4, plan  # two for the record's text and two for the object in it


def test_only_texts_with_another_end_are_trimmed(spark):
    texts = ['{"product_id":"A"}', '{"product_id":"B"} \n', ' {"product_id":"C"}', '"{\\"product_id\\":\\"D\\"}"', ' "{}" ', '{} {}', '{},{}', "{", ""]
    records = spark.createDataFrame([(i, bytearray(text.encode())) for i, text in enumerate(texts)], "msg_id long, value binary")
    decoded = wire.decode_wire(records, fields=("product_id",))
    assert [row.product_id for row in decoded.orderBy("msg_id").collect()] == ["A", "B", "C", "D"] + [None] * 5
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert "(EndsWith(_text" in plan and plan.index("EndsWith(_text") < plan.index("EndsWith(rtrim(_text"), plan


def test_a_batch_of_trades_adds_one_file_to_each_block(spark):
    path = tempfile.mkdtemp(prefix="trades-") + "/trades"
    table = TradeTable(spark, path, block=10_000)

    def deliveries(first, last, price):
        return spark.range(first, last, 1, 4).select(
            F.lit("A").alias("product_id"), F.col("id").alias("trade_id"), F.lit(0).cast("timestamp").alias("time"),
            F.lit(0).cast("timestamp").alias("log_time"), F.col("id").alias("msg_id"), F.col("id").alias("sequence"),
            F.lit(price).alias("price"), F.lit(1.0).alias("last_size"), F.lit("buy").alias("side"))

    table(deliveries(0, 20_000, 1.0), 0)
    table(deliveries(19_500, 21_000, 2.0).unionByName(deliveries(3, 4, 2.0)), 1)
    assert len(visible(spark, f"{path}/batch=0/block=*/part-*")) == 2
    stored = {(row.price, row.n) for row in table.read().groupBy("price").agg(F.count("*").alias("n")).collect()}
    assert stored == {(1.0, 20_000), (2.0, 1_000)}
