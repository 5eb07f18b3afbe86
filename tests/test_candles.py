"""Candle building, rollups and stored-revision views on hand-made rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from candlewick.operators import candles as C
from helpers import at, ticks_frame


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_boundary_ties_and_null_prices(spark):
    ticks = ticks_frame(spark, [
        ("A", at(1, 0), 5, 10.0),       # exactly on a boundary: belongs to 00:01
        ("A", at(0, 59.5), 4, 8.0),
        ("B", at(0, 10), 2, 3.0),       # same time: lower sequence opens
        ("B", at(0, 10), 1, 2.0),
        ("B", at(0, 10), None, 9.0),    # null sequence sorts first
        ("C", at(0, 1), 1, None),       # null first price is the open
        ("C", at(0, 2), 2, 7.0),
        ("C", at(0, 3), 3, 6.0),
    ])
    got = {(r.product_id, r.start_time): r for r in C.ohlc_candles(ticks).collect()}
    a1 = got[("A", "2024-01-01 00:01:00")]
    assert (a1.open, a1.low, a1.high, a1.close, a1.end_time) == (10.0, 10.0, 10.0, 10.0, "2024-01-01 00:02:00")
    assert got[("A", "2024-01-01 00:00:00")].close == 8.0
    b = got[("B", "2024-01-01 00:00:00")]
    assert (b.open, b.close, b.low, b.high) == (9.0, 3.0, 2.0, 9.0)
    c = got[("C", "2024-01-01 00:00:00")]
    assert (c.open, c.low, c.high, c.close) == (None, 6.0, 7.0, 6.0)
    assert len(got) == 4


def test_order_and_partitioning_do_not_matter(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("XYZ"), at(rnd.randrange(0, 30), rnd.randrange(0, 60)), rnd.randrange(0, 5),
             float(rnd.randrange(1, 100))) for _ in range(400)]
    rows += rows[:40]  # repeated deliveries
    a = C.ohlc_candles(ticks_frame(spark, rows), "5 minutes")
    rnd.shuffle(rows)
    b = C.ohlc_candles(ticks_frame(spark, rows).repartition(7), "5 minutes")
    ra, rb = rows_of(a), rows_of(b)
    # Distinct ticks tying on (time, sequence) may open or close either way; compare the rest.
    assert [r[:2] + r[3:5] for r in ra] == [r[:2] + r[3:5] for r in rb]
    for r in ra:
        for p in (r[3], r[6]):
            assert p is None or r[4] <= p <= r[5]


def test_rollup_equals_direct_candles(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("PQ"), at(rnd.randrange(0, 120), rnd.randrange(0, 60) + rnd.random()), i,
             float(rnd.randrange(1, 1000))) for i in range(600)]
    ticks = ticks_frame(spark, rows)
    minute = C.ohlc_bars(ticks, "1 minute").withColumn("start_ts", F.col("window.start"))
    rolled = C.multi_period_rollup(minute, (5, 15, 30))
    for period in (5, 15, 30):
        direct = C.ohlc_candles(ticks, f"{period} minutes")
        mine = rolled.where(F.col("period_minutes") == period).drop("period_minutes", "minutes")
        assert rows_of(mine) == rows_of(direct)


def test_latest_revision_and_raw_rows(spark):
    log = spark.createDataFrame([
        ("A", "2024-01-01 00:00:00", "2024-01-01 00:01:00", 1.0, 1.0, 2.0, 2.0, 0),
        ("A", "2024-01-01 00:00:00", "2024-01-01 00:01:00", 1.0, 0.5, 3.0, 3.0, 2),
        ("A", "2024-01-01 00:00:00", "2024-01-01 00:01:00", 1.0, 0.5, 3.0, 3.0, 2),  # replay
        ("A", "2024-01-01 00:01:00", "2024-01-01 00:02:00", None, 4.0, 4.0, 4.0, 1),
        ("B", "2024-01-01 00:00:00", "2024-01-01 00:01:00", None, None, None, None, 5),
    ], "product_id string, start_time string, end_time string, open float, low float, high float, "
       "close float, batch_id bigint")
    latest = {(r.product_id, r.start_time): r for r in C.latest_revision(log).collect()}
    assert len(latest) == 3
    assert latest[("A", "2024-01-01 00:00:00")].batch_id == 2
    assert latest[("A", "2024-01-01 00:00:00")].close == 3.0
    assert latest[("A", "2024-01-01 00:01:00")].open is None
    raw = C.latest_candles_raw(log, 3).where("product_id = 'A'").orderBy("rn").collect()
    assert [r.batch_id for r in raw] == [1, 2, 2]
    live = C.live_candle_view(log, 1).collect()
    assert sorted((r.product_id, r.start_time) for r in live) == [("A", "2024-01-01 00:01:00"),
                                                                  ("B", "2024-01-01 00:00:00")]


def test_conflation_matches_brute_force(spark):
    from candlewick.operators import ticks as K

    rnd = random.Random(21)
    rows = []
    for i in range(300):
        seq = rnd.choice([None, 1, 2, 3, i])
        rows.append((rnd.choice("XY"), at(0, rnd.randrange(0, 120) + rnd.choice([0.0, 0.5])), seq,
                     float(i), float(i) + 0.5, float(i) + 1.0, float(i) * 0.01))
    df = spark.createDataFrame(rows, "product_id string, time timestamp, sequence bigint, price double, "
                                     "best_bid double, best_ask double, last_size double")
    got = {(r.product_id, r.window_start): r for r in K.conflate(df, "5 seconds").collect()}
    want = {}
    for r in rows:
        start = r[1].replace(microsecond=0, second=r[1].second - r[1].second % 5)
        key = (r[0], start)
        order = (r[1], -1 if r[2] is None else 0, r[2] or 0)
        if key not in want or order >= want[key][0]:
            want[key] = (order, r)
    assert got.keys() == want.keys()
    for key, (order, r) in want.items():
        g = got[key]
        # Distinct ticks tying on (time, sequence) may each be chosen.
        ties = [x for x in rows if (x[0], x[1], x[2]) == (r[0], r[1], r[2])]
        assert (g.time, g.sequence) == (r[1], r[2])
        assert g.price in {x[3] for x in ties}


def test_newest_candles_are_cut_before_the_first_shuffle(spark):
    rows = [("A-X", f"2026-01-01 00:0{m}:00", f"2026-01-01 00:0{m + 1}:00", *[float(m + b)] * 4, b) for m in range(6) for b in range(3)]
    log = spark.createDataFrame(rows, "product_id string, start_time string, end_time string, open float, low float, high float, close float, batch_id long")
    view = C.live_candle_view(log, 2)
    assert {(r.start_time, r.close) for r in view.collect()} == {("2026-01-01 00:05:00", 7.0), ("2026-01-01 00:04:00", 6.0)}
    plan = view._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit [product_id" in plan and "dense_rank" in plan
