"""Jobs that write: reruns, partitions, per-key order, replays."""

from __future__ import annotations

import tempfile
from collections import Counter
from candlewick.plans import candles as candle_jobs
from candlewick.plans import ratios as ratio_jobs


def msg_ids(df):
    return Counter(r[0] for r in df.select("msg_id").collect())


def test_partitioned_candle_store_rerun_leaves_same_rows(spark, sf0001):
    root = tempfile.mkdtemp(prefix="candles-")
    a = sorted(tuple(r) for r in candle_jobs.candle_partitioned_store(spark, sf0001, out_dir=root).collect())
    b = sorted(tuple(r) for r in candle_jobs.candle_partitioned_store(spark, sf0001, out_dir=root).collect())
    assert a == b and a


def test_ratio_refresh_appends_to_existing_log(spark, sf0001):
    store = tempfile.mkdtemp(prefix="ratios-")
    after = ratio_jobs.pair_ratio_refresh(spark, sf0001, store_dir=store).count()
    before = spark.read.parquet(f"{sf0001}/ratio_log.parquet").count()
    snap = ratio_jobs.pair_ratio_snapshot(spark, sf0001).count()
    assert after == before + snap
    assert ratio_jobs.pair_ratio_refresh(spark, sf0001, store_dir=store).count() == before + 2 * snap


def test_empty_product_id_survives_the_partitioned_candle_store(spark, tmp_path):
    from candlewick.plans import candles

    row = ("", "2024-01-01 00:00:00", "2024-01-01 00:01:00", 1.0, 1.0, 1.0, 1.0, 1)
    log = spark.createDataFrame([row], "product_id string, start_time string, end_time string, open double, low double, "
                                       "high double, close double, batch_id bigint")
    candles.write_partitioned_candles(log, f"{tmp_path}/store")
    assert [tuple(r)[:8] for r in candles.read_partitioned_candles(spark, f"{tmp_path}/store").collect()] == [row]
