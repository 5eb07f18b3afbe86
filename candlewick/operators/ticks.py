"""Tick operators: decoding the feed, validation, filtering and thinning.

A tick is a decoded feed record that names a product and carries a valid
event time. Records that do not are rejects: they go to a quarantine with a
reason and their raw bytes, never silently away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import wire
from candlewick.functions.wire import TICK_FIELDS
from candlewick.session import bounded_broadcast, materialize

DECODED_COLUMNS = ("msg_id",) + TICK_FIELDS


# Fields the candle, conflation and audit jobs read from a tick.
CANDLE_FIELDS = ("sequence", "product_id", "price", "time")
CONFLATION_FIELDS = CANDLE_FIELDS + ("best_bid", "best_ask", "last_size")


def decode(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",), legacy: bool = False,
           fields: tuple[str, ...] = TICK_FIELDS) -> DataFrame:
    """One typed row per feed record (bad values become nulls)."""
    return wire.decode_wire(messages, keep=keep, legacy=legacy, fields=fields)


def ticks(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",),
          fields: tuple[str, ...] = TICK_FIELDS) -> DataFrame:
    """Decoded records that are usable ticks (product and time present).

    ``fields`` narrows the parse to what the caller reads; ``product_id``
    and ``time`` are always decoded since they decide what a tick is.
    """
    wanted = tuple(dict.fromkeys(tuple(fields) + ("product_id", "time")))
    return decode(messages, keep, fields=wanted).where(wire.is_tick())


def classify(messages: DataFrame, keep: tuple[str, ...] = ("msg_id", "log_time", "value")) -> DataFrame:
    """Decode every record and name why it is not a tick.

    ``reason`` is null for ticks; otherwise ``undecodable`` (null value or not
    a JSON object), ``no_product`` or ``no_time`` (missing or not
    convertible). One JSON parse serves both the tick and the reject side.
    """
    parsed = wire.parse_once(messages, keep, wire.unwrap(F.col("value")))
    ok = wire.is_object(F.col("_p"))
    typed = parsed.select(*keep, ok.alias("_ok"), *wire.typed_fields(F.col("_p")))
    reason = (
        F.when(~F.col("_ok") | F.col("_ok").isNull(), F.lit("undecodable"))
        .when(F.col("product_id").isNull(), F.lit("no_product"))
        .when(F.col("time").isNull(), F.lit("no_time"))
    )
    return typed.withColumn("reason", reason).drop("_ok")


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejects with their reason, decoded type, arrival time and raw bytes."""
    return (classified.where(F.col("reason").isNotNull())
            .select("msg_id", "reason", "type", "log_time", "value"))


def tick_rows(classified: DataFrame) -> DataFrame:
    """Accepted ticks with the decoded columns and their UTC date."""
    return (classified.where(F.col("reason").isNull())
            .select(*DECODED_COLUMNS, F.to_date("time").alias("tick_date")))


def subscribed_products(products: DataFrame) -> DataFrame:
    """Product ids the feed subscribes to (status does not matter)."""
    return products.where(F.col("subscribed")).select("product_id").distinct()


def subscription_filter(ticks_df: DataFrame, products: DataFrame, max_listed: int = 100_000) -> DataFrame:
    """Keep ticks of subscribed products (exact, case-sensitive match).

    A left-semi join against the listed products: the list is a small
    configuration table, broadcast after its size is checked, so the tick
    side is never shuffled.
    """
    listed = bounded_broadcast(subscribed_products(products), max_listed)
    return ticks_df.join(listed, on="product_id", how="left_semi").select(*ticks_df.columns)


def conflate(ticks_df: DataFrame, every: str = "5 seconds",
             carry: tuple[str, ...] = ("time", "sequence", "price", "best_bid", "best_ask", "last_size")) -> DataFrame:
    """Last tick per product in each epoch-aligned interval of ``every``.

    Last means greatest ``(time, sequence)`` with a null sequence first;
    the chosen tick's fields are carried whole, even a null price.
    """
    last = F.max_by(F.struct(*carry), F.struct(F.col("time").alias("t"), F.col("sequence").alias("s")))
    bars = ticks_df.groupBy("product_id", F.window("time", every).alias("w")).agg(last.alias("l"))
    return bars.select("product_id", F.col("w.start").alias("window_start"),
                       *[F.col(f"l.{c}").alias(c) for c in carry])


def window_end(time_col: Column, width_seconds: int) -> Column:
    """End of the epoch-aligned window of ``width_seconds`` holding ``time_col``."""
    us = F.unix_micros(time_col)
    width = F.lit(int(width_seconds) * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, width) + width)


def late_ticks(ticks_df: DataFrame, delay_seconds: int = 300, width_seconds: int = 60,
               slices: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Ticks an event-time watermark would drop from windowed candles.

    Arrival order is ``(log_time, msg_id)``. For each tick the watermark W is
    the greatest event time among ticks that arrived strictly earlier (among
    ticks with the same ``by`` values, when given: one watermark per
    product, say), minus ``delay_seconds``; a tick is late when its window
    ends at or before W.

    The running maximum needs no global sort and no single task: the ticks
    are range-partitioned on ``(*by, log_time, msg_id)`` into ``slices``
    contiguous, balanced slices (sampling splits even a burst of arrivals in
    one instant, by ``msg_id``). Each slice's maximum is carried forward over
    the small table of slices, and a running maximum inside each slice, in
    arrival order, finishes the job.

    The slice assignment is written once to the shared folder (one job at
    call time): both uses of it must see the same slice bounds, and that
    also means the input is computed once. Pass only the columns needed
    (``msg_id``, ``log_time``, ``product_id``, ``time``, and ``by``).
    """
    keys = tuple(by)
    n = slices or int(ticks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    t = materialize(ticks_df.repartitionByRange(int(n), *keys, "log_time", "msg_id")
                    .withColumn("_slice", F.spark_partition_id()), "arrival_slices")
    per_slice = t.groupBy(*keys, "_slice").agg(F.max("time").alias("_slice_max"))
    carried = per_slice.select(
        *keys, "_slice",
        F.max("_slice_max").over(
            Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_before_slice"),
    )
    in_slice = Window.partitionBy(*keys, "_slice").orderBy("log_time", "msg_id").rowsBetween(
        Window.unboundedPreceding, -1)
    seen = (
        t.join(carried, [*keys, "_slice"])
        .withColumn("_before_row", F.max("time").over(in_slice))
        .withColumn("_max_seen", F.greatest("_before_slice", "_before_row"))
    )
    w = F.col("_max_seen") - F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")
    flagged = seen.withColumn("watermark", w).where(
        F.col("watermark").isNotNull() & (window_end(F.col("time"), width_seconds) <= F.col("watermark")))
    lag = (F.unix_micros("watermark") - F.unix_micros("time")) / F.lit(1_000_000.0)
    return flagged.select("msg_id", "product_id", "time", "watermark", lag.alias("lag_seconds"))
