"""Property checks with generated inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.functions import wire
from candlewick.operators import candles as C
from candlewick.operators import ticks as K

FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30)


@FAST
@given(side=texts, note=texts, price=st.floats(allow_nan=False, allow_infinity=False, width=64))
def test_encode_then_decode_gives_back_the_fields(spark, side, note, price):
    obj = {"type": "ticker", "product_id": "P-USD", "side": side, "venue_note": note,
           "price": repr(price), "time": "2024-01-01T00:00:00Z", "sequence": "3"}
    text = json.dumps(obj, ensure_ascii=False)
    df = spark.createDataFrame([(0, 0, 0, dt.datetime(2024, 1, 1), text.encode("utf-8"))],
                               "msg_id bigint, kafka_partition int, msg_offset bigint, log_time timestamp, value binary")
    encoded = df.select("msg_id", "log_time", wire.encode_wire(wire.unwrap(F.col("value"))).alias("value"))
    row = K.decode(encoded).collect()[0]
    assert json.loads(bytes(encoded.collect()[0].value).decode("utf-8")) == text
    assert row.side == side and row.price == price and row.sequence == 3


tick_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 600), st.one_of(st.none(), st.integers(0, 3)),
              st.one_of(st.none(), st.floats(1, 100, allow_nan=False))),
    min_size=1, max_size=40)


@FAST
@given(rows=tick_rows)
def test_candles_bound_open_and_close(spark, rows):
    t0 = dt.datetime(2024, 1, 1)
    data = [(p, t0 + dt.timedelta(seconds=s), q, x) for p, s, q, x in rows]
    df = spark.createDataFrame(data, "product_id string, time timestamp, sequence bigint, price double")
    for r in C.ohlc_candles(df, "1 minute").collect():
        for v in (r.open, r.close):
            assert v is None or r.low <= v <= r.high
        assert (r.low is None) == (r.high is None)
