"""Decoding and encoding feed records."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from candlewick.functions import wire
from candlewick.operators import ticks as K
from helpers import double_encoded, tick_text, wire_frame

BASE = dict(type="ticker", sequence="1", product_id="BTC-USD", price="100.5", open_24h="99.0",
            volume_24h="1200.25", low_24h="98.5", high_24h="102.0", volume_30d="36000.5",
            best_bid="100.25", best_bid_size="0.5", best_ask="100.75", best_ask_size="0.25",
            side="buy", time="2024-01-01T00:00:10.000000Z", trade_id="7", last_size="0.125")


def decode_rows(spark, values, legacy=False):
    df = K.decode(wire_frame(spark, values), legacy=legacy)
    return {r["msg_id"]: r for r in df.collect()}


def test_double_encoded_and_plain_decode_alike(spark):
    text = tick_text(**BASE)
    rows = decode_rows(spark, [double_encoded(text), text.encode()])
    a, b = rows[0].asDict(), rows[1].asDict()
    a.pop("msg_id"), b.pop("msg_id")
    assert a == b
    assert a["sequence"] == 1 and a["trade_id"] == 7
    assert a["price"] == 100.5 and a["last_size"] == 0.125
    assert a["time"] == dt.datetime(2024, 1, 1, 0, 0, 10)
    assert a["side"] == "buy"


def test_numbers_bad_values_and_offsets(spark):
    numeric = json.dumps({**BASE, "sequence": 12, "price": 101.25, "trade_id": 9})
    bad_price = tick_text(**{**BASE, "price": "x"})
    empty_price = tick_text(**{**BASE, "price": ""})
    offset = tick_text(**{**BASE, "time": "2024-01-01T01:00:00.123456+01:00"})
    no_fraction = tick_text(**{**BASE, "time": "2024-01-01T00:00:10Z"})
    rows = decode_rows(spark, [double_encoded(t) for t in (numeric, bad_price, empty_price, offset, no_fraction)])
    assert rows[0]["sequence"] == 12 and rows[0]["price"] == 101.25 and rows[0]["trade_id"] == 9
    assert rows[1]["price"] is None and rows[1]["best_bid"] == 100.25
    assert rows[2]["price"] is None and rows[2]["product_id"] == "BTC-USD"
    assert rows[3]["time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert rows[4]["time"] == dt.datetime(2024, 1, 1, 0, 0, 10)


def test_text_is_preserved(spark):
    # A made-up note with a quote, a newline and a non-ASCII letter.
    tricky = tick_text(**{**BASE, "side": 'a "q"\nline é', "venue_note": "x\\y"})
    rows = decode_rows(spark, [double_encoded(tricky)])
    assert rows[0]["side"] == 'a "q"\nline é'


def test_rejects_give_rows_of_nulls(spark):
    control = json.dumps({"type": "subscriptions", "channels": []})
    values = [double_encoded(control), b'"{\\"type\\":\\"tick', None, b"[1, 2]", b"42", b""]
    rows = decode_rows(spark, values)
    assert rows[0]["type"] == "subscriptions" and rows[0]["product_id"] is None and rows[0]["time"] is None
    for i in range(1, 6):
        assert all(rows[i][f] is None for f in wire.TICK_FIELDS), i


def test_only_whole_json_decodes(spark):
    # Deliberately malformed records, made up for the test.
    text = tick_text(**BASE)
    values = [text + " x", text + text, text + "]", "{'type': 'ticker'}", '{"type": "ticker", "price": NaN}',
              json.dumps(text) + " x", json.dumps(text + " x")]
    rows = decode_rows(spark, [v.encode() for v in values])
    assert len(rows) == len(values)
    assert all(r[f] is None for r in rows.values() for f in wire.TICK_FIELDS)
    assert decode_rows(spark, [f" {text}\n".encode()])[0]["price"] == 100.5


def test_only_plain_numbers_and_dated_times_convert(spark):
    odd = [{**BASE, "time": "12:00"}, {**BASE, "price": "1.5d"}, {**BASE, "price": "1e2", "sequence": " 7"}]
    rows = decode_rows(spark, [double_encoded(tick_text(**fields)) for fields in odd])
    assert rows[0]["time"] is None and rows[0]["price"] == 100.5
    assert rows[1]["price"] is None and rows[1]["sequence"] == 1
    assert rows[2]["price"] == 100 and rows[2]["sequence"] == 7


def test_legacy_unwrap_rejects_an_object_that_ends_early(spark):
    early = tick_text(**{**BASE, "side": 'x"}'})
    rows = decode_rows(spark, [double_encoded(early)], legacy=True)
    assert all(rows[0][f] is None for f in wire.TICK_FIELDS)


def test_quarantine_reasons(spark):
    good = double_encoded(tick_text(**BASE))
    no_time = double_encoded(tick_text(**{**BASE, "time": "soon"}))
    no_product = double_encoded(json.dumps({"type": "error", "message": "m"}))
    cut = b'"{\\"type\\":'
    classified = K.classify(wire_frame(spark, [good, no_time, no_product, cut, None]))
    reasons = {r["msg_id"]: r["reason"] for r in classified.collect()}
    assert reasons == {0: None, 1: "no_time", 2: "no_product", 3: "undecodable", 4: "undecodable"}
    rejects = K.quarantine_rows(classified).collect()
    assert {r["msg_id"]: bytes(r["value"]) if r["value"] else None for r in rejects}[3] == cut


def test_legacy_unwrap_breaks_escapes(spark):
    plain = tick_text(**BASE)
    quoted = tick_text(**{**BASE, "side": 'say "hi"'})
    accented = tick_text(**{**BASE, "side": "é"})
    rows = decode_rows(spark, [double_encoded(plain), double_encoded(quoted),
                               json.dumps(accented, ensure_ascii=True).encode(), None], legacy=True)
    modern = decode_rows(spark, [double_encoded(plain)])
    assert rows[0].asDict() == modern[0].asDict()
    assert all(rows[1][f] is None for f in wire.TICK_FIELDS)
    assert rows[2]["side"] == "u00e9"
    assert all(rows[3][f] is None for f in wire.TICK_FIELDS)


def test_encode_round_trip(spark):
    texts = [tick_text(**BASE), tick_text(**{**BASE, "side": 'q"\n\té☃'})]
    msgs = wire_frame(spark, [t.encode() for t in texts])
    encoded = msgs.select("msg_id", wire.encode_wire(wire.unwrap(F.col("value"))).alias("value"))
    for r, text in zip(encoded.orderBy("msg_id").collect(), texts):
        assert json.loads(bytes(r["value"]).decode("utf-8")) == text
    again = K.decode(encoded).orderBy("msg_id").collect()
    first = K.decode(msgs).orderBy("msg_id").collect()
    assert again == first


def test_two_values_that_close_the_array_early_are_no_object(spark):
    good = '{"type":"ticker","product_id":"A-[X]","time":"2024-01-01T00:00:00Z"}'
    rows = [(1, good), (2, good + "] [" + good), (3, good + "," + good), (4, json.dumps(good)), (5, json.dumps(good) + '] ["x"')]
    messages = spark.createDataFrame(rows, "msg_id bigint, value string").withColumn("value", F.col("value").cast("binary"))
    got = {r.msg_id: r.product_id for r in wire.decode_wire(messages).collect()}
    assert got == {1: "A-[X]", 2: None, 3: None, 4: "A-[X]", 5: None}
