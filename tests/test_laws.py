"""Whole-table laws: encoding round trips and candle messages."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from candlewick.functions.candle_json import candle_from_json
from candlewick.plans import candles as candle_jobs


def test_candle_messages_parse_back_to_latest_revisions(spark, sf001):
    pushed = candle_jobs.candle_json_push(spark, sf001)
    parsed = pushed.select(candle_from_json(F.col("json")).alias("m")).select("m.*")
    latest = candle_jobs.candle_latest_revision(spark, sf001).drop("batch_id")
    assert parsed.exceptAll(latest).count() == 0 and latest.exceptAll(parsed).count() == 0
    keys = {len(json.loads(r.json)) for r in pushed.collect()}
    assert keys == {7}
