"""Pair ratios on hand-made candle logs, and the rolling history by brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from candlewick.operators import candles as C
from candlewick.operators import ratios as R

LOG_SCHEMA = ("product_id string, start_time string, end_time string, open float, low float, high float, "
              "close float, batch_id bigint")


def log_frame(spark, rows):
    """Rows (product, end minute, close, batch) as stored one-minute candles."""
    full = [(p, f"2024-01-01 00:0{int(e[-1]) - 1}:00", f"2024-01-01 00:0{e[-1]}:00", None, None, None, c, b)
            for p, e, c, b in rows]
    return spark.createDataFrame(full, LOG_SCHEMA)


def pairs_frame(spark, pairs=(("A-USD", "B-USD"), ("A-USD", "B-USD"))):
    return spark.createDataFrame(list(pairs), "base string, quote string")


BASE_LOG = [
    ("A-USD", "1", 100.0, 0), ("A-USD", "2", 110.0, 1), ("A-USD", "3", 120.0, 2), ("A-USD", "3", 130.0, 3),
    ("B-USD", "1", 10.0, 0), ("B-USD", "2", 11.0, 1), ("B-USD", "3", 13.0, 2),
]


def snapshot(spark, rows, raw=False):
    log = C.prices_as_double(log_frame(spark, rows))
    candles = log if raw else C.latest_revision(log)
    return R.pair_ratio_snapshot(candles, pairs_frame(spark)).collect()


def test_snapshot_latest_and_raw(spark):
    latest = snapshot(spark, BASE_LOG)
    assert len(latest) == 1
    r = latest[0]
    assert (r.product_id, r.time) == ("A-B", "2024-01-01 00:03:00")
    assert r.ratio == pytest.approx(10.0)
    raw = snapshot(spark, BASE_LOG, raw=True)
    assert raw[0].ratio == pytest.approx(10.588235, rel=1e-6)


def test_snapshot_warmup_and_zero_divisor(spark):
    assert snapshot(spark, [r for r in BASE_LOG if r[:2] != ("B-USD", "1")]) == []
    zero = [(p, e, 0.0 if p == "B-USD" else c, b) for p, e, c, b in BASE_LOG]
    rows = snapshot(spark, zero)
    assert len(rows) == 1 and rows[0].ratio is None


def brute_rolling(candles, pairs, n=3):
    """Straightforward Python statement of the rolling ratio."""
    by_p = {}
    for p, end, close in sorted(candles, key=lambda r: (r[0], r[1])):
        by_p.setdefault(p, []).append((end, close))
    means = {}
    for p, rows in by_p.items():
        out = []
        for i in range(n - 1, len(rows)):
            vals = [c for _, c in rows[i - n + 1:i + 1] if c is not None]
            out.append((rows[i][0], sum(vals) / len(vals) if vals else None))
        means[p] = out
    result = {}
    for b, q in set(pairs):
        for end, bm in means.get(b, []):
            qs = [m for e, m in means.get(q, []) if e <= end]
            if not qs:
                continue
            qm = qs[-1]
            ratio = bm / qm if bm is not None and qm not in (None, 0) else None
            result[(b, q, end.strftime("%Y-%m-%d %H:%M:%S"))] = ratio
    return result


def test_rolling_ratio_matches_brute_force(spark):
    rnd = random.Random(11)
    t0 = dt.datetime(2024, 1, 1)
    candles = []
    for p in ("A-USD", "B-USD", "C-EUR"):
        minutes = sorted(rnd.sample(range(0, 300), 80))
        for m in minutes:
            close = rnd.choice([None, 0.0] + [float(rnd.randrange(1, 50))] * 8)
            candles.append((p, t0 + dt.timedelta(minutes=m), close))
    pairs = [("A-USD", "B-USD"), ("B-USD", "C-EUR"), ("A-USD", "B-USD"), ("C-EUR", "MISSING")]
    df = spark.createDataFrame(candles, "product_id string, end_ts timestamp, close double")
    got = {(r.base, r.quote, r.time): r.ratio
           for r in R.rolling_pair_ratio(df, spark.createDataFrame(pairs, "base string, quote string")).collect()}
    want = brute_rolling(candles, pairs)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v)
