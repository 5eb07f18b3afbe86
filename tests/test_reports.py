"""Market reports against plain Python over the same decoded rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from candlewick.operators import ticks as K
from candlewick.operators import trades as T
from candlewick.sources import tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def decoded(spark, folder):
    """All decoded records in arrival order."""
    rows = K.decode(tables.wire_messages(spark, folder), T.ARRIVAL).collect()
    return sorted(rows, key=lambda r: (r.log_time, r.msg_id))


def close_to(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def by_sequence(row):
    return row.time, row.sequence is not None, row.sequence or 0


def first_trades(decoded):
    trades = {}
    for r in decoded:
        if None not in (r.product_id, r.time, r.trade_id):
            trades.setdefault((r.product_id, r.trade_id), r)
    return trades


def test_a_much_later_repeat_changes_nothing_also_after_a_restart(spark, tmp_path):
    from candlewick.streaming.trades import TradeTable

    t0 = dt.datetime(2024, 1, 1)
    schema = "log_time timestamp, msg_id bigint, sequence bigint, product_id string, price double, side string, time timestamp, trade_id bigint, last_size double"

    def batch(*trades):
        return spark.createDataFrame([(t0 + dt.timedelta(days=k), k, k, p, price, "buy", t0, i, 1.0) for k, p, i, price in trades], schema)

    batches = [batch((1, "A", 5, 1.0), (2, "A", 5, 9.0), (3, "B", 5, 2.0)), batch((4, "A", 6, 3.0)), batch((400, "A", 5, 7.0), (401, "A", 2_000_005, 4.0))]
    table = TradeTable(spark, f"{tmp_path}/t")
    for number, rows in enumerate(batches):
        table(rows, number)
    want = [("A", 5, 1.0), ("A", 6, 3.0), ("A", 2_000_005, 4.0), ("B", 5, 2.0)]
    assert sorted((r.product_id, r.trade_id, r.price) for r in table.read().collect()) == want
    again = TradeTable(spark, f"{tmp_path}/t")  # a restart repeats the last batch, whose first attempt left no mark
    (tmp_path / "t" / "batch=2" / "_SUCCESS").unlink()
    again(batches[2], 2)
    assert sorted((r.product_id, r.trade_id, r.price) for r in again.read().collect()) == want
