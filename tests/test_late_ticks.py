"""The late-tick audit against a direct running-maximum statement."""

from __future__ import annotations

import datetime as dt
import random

from candlewick.operators import ticks as K


def brute_late(rows, delay_s=300, width_s=60):
    """rows: (msg_id, product, time, log_time); arrival order (log_time, msg_id)."""
    out = {}
    seen = None
    for msg_id, product, time, log_time in sorted(rows, key=lambda r: (r[3], r[0])):
        if seen is not None:
            w = seen - dt.timedelta(seconds=delay_s)
            epoch = dt.datetime(1970, 1, 1)
            us = int((time - epoch).total_seconds() * 1_000_000)
            end = epoch + dt.timedelta(microseconds=us - us % (width_s * 1_000_000) + width_s * 1_000_000)
            if end <= w:
                out[msg_id] = (product, time, w)
        seen = time if seen is None else max(seen, time)
    return out


def test_late_ticks_match_running_maximum(spark):
    rnd = random.Random(5)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(500):
        arrive = t0 + dt.timedelta(seconds=rnd.randrange(0, 7200), microseconds=rnd.randrange(0, 10**6))
        lag = rnd.choice([0, 1, 5, 30, 400, 900, 3600])
        rows.append((i, rnd.choice(["A", "B"]), arrive - dt.timedelta(seconds=lag), arrive))
    # A burst arriving in one instant, and two records at the same instant
    # whose msg_id decides their order.
    burst = t0 + dt.timedelta(seconds=5000)
    rows += [(600 + i, "A", burst - dt.timedelta(seconds=rnd.choice([0, 400, 900])), burst) for i in range(150)]
    rows.append((1000, "A", t0 + dt.timedelta(seconds=9000), t0 + dt.timedelta(seconds=9000)))
    rows.append((1001, "B", t0 + dt.timedelta(seconds=8000), t0 + dt.timedelta(seconds=9000)))
    df = spark.createDataFrame(rows, "msg_id bigint, product_id string, time timestamp, log_time timestamp")
    got = {r.msg_id: (r.product_id, r.time, r.watermark) for r in K.late_ticks(df, slices=7).collect()}
    assert got == brute_late(rows)
    assert 1001 in got


def test_per_product_watermarks(spark):
    rnd = random.Random(9)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        arrive = t0 + dt.timedelta(seconds=rnd.randrange(0, 3600))
        lag = rnd.choice([0, 2, 350, 1200])
        rows.append((i, rnd.choice(["A", "B", "C"]), arrive - dt.timedelta(seconds=lag), arrive))
    df = spark.createDataFrame(rows, "msg_id bigint, product_id string, time timestamp, log_time timestamp")
    got = {r.msg_id: (r.product_id, r.time, r.watermark)
           for r in K.late_ticks(df, slices=5, by=("product_id",)).collect()}
    want = {}
    for product in ("A", "B", "C"):
        want.update(brute_late([r for r in rows if r[1] == product]))
    assert got == want
