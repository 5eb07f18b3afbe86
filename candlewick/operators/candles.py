"""Candle operators: building, rolling up, and reading stored revisions.

A candle is one product's open/low/high/close over an epoch-aligned
``[start, end)`` window. Candles are built in event time from ticks with a
single grouped aggregate: open and close are the prices of the first and last
tick ordered by ``(time, sequence)`` (``min_by``/``max_by`` over that struct,
where a null sequence sorts first), low and high skip null prices. Because the
order is a property of the rows, not of their arrival, the result does not
depend on partitioning or on replayed deliveries.

Stored candles are a revision log: a streaming job appends every revision it
emits with its micro-batch id. ``latest_revision`` folds the log back to one
row per candle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Text form of candle bounds and ratio times: UTC wall clock to the second.
TIME_TEXT = "yyyy-MM-dd HH:mm:ss"
CANDLE_COLUMNS = ("product_id", "start_time", "end_time", "open", "low", "high", "close")
PRICE_COLUMNS = ("open", "low", "high", "close")


def tick_order(time_col: str = "time", seq_col: str = "sequence") -> Column:
    """Event-time order of ticks: time, then sequence (null sequence first)."""
    return F.struct(F.col(time_col).alias("t"), F.col(seq_col).alias("s"))


def ohlc_bars(ticks: DataFrame, width: str = "1 minute", price: str = "price",
              order: Column | None = None) -> DataFrame:
    """Aggregate ticks into bars: ``product_id``, ``window`` struct, OHLC.

    ``ticks`` needs ``product_id``, ``time`` and ``price`` (and ``sequence``
    for the default order). One partial aggregate runs before the shuffle, so
    only one row per product and window per input partition is exchanged.
    """
    ord_ = tick_order() if order is None else order
    return (
        ticks.groupBy("product_id", F.window("time", width).alias("window"))
        .agg(
            F.min_by(price, ord_).alias("open"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.max_by(price, ord_).alias("close"),
        )
    )


def time_text(c: Column) -> Column:
    return F.date_format(c, TIME_TEXT)


def candle_projection(bars: DataFrame) -> DataFrame:
    """Flatten the window into text ``start_time``/``end_time`` columns."""
    return bars.select(
        "product_id",
        time_text(F.col("window.start")).alias("start_time"),
        time_text(F.col("window.end")).alias("end_time"),
        *PRICE_COLUMNS,
    )


def ohlc_candles(ticks: DataFrame, width: str = "1 minute", price: str = "price") -> DataFrame:
    """Candles per product and epoch-aligned window, bounds as UTC text."""
    return candle_projection(ohlc_bars(ticks, width, price))


def product_route(rows: DataFrame, product: str) -> DataFrame:
    """Rows of one product (exact, case-sensitive match).

    On a stream, the filter sits below the watermark, so a query built on
    the routed rows has a watermark driven by that product alone. To store
    all products at once, write partitioned by ``product_id`` instead.
    """
    return rows.where(F.col("product_id") == F.lit(product))


def with_candle_times(candles: DataFrame) -> DataFrame:
    """Add timestamp ``start_ts``/``end_ts`` parsed from the stored text."""
    return candles.withColumns({
        "start_ts": F.to_timestamp("start_time", TIME_TEXT),
        "end_ts": F.to_timestamp("end_time", TIME_TEXT),
    })


def rollup_bars(candles: DataFrame, period: str, start_col: str = "start_ts",
                keys: tuple[str, ...] = ()) -> DataFrame:
    """Roll finer candles up to ``period`` windows.

    Open comes from the earliest candle, close from the latest (kept even
    when null), low/high skip nulls, and ``minutes`` counts the candles. The
    order key is the candle start, a scalar unique per product, so this plans
    as a hash aggregate.
    """
    return (
        candles.groupBy(*keys, "product_id", F.window(start_col, period).alias("window"))
        .agg(
            F.min_by("open", start_col).alias("open"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.max_by("close", start_col).alias("close"),
            F.count(F.lit(1)).cast("int").alias("minutes"),
        )
    )


def rollup_candles(candles: DataFrame, period: str = "15 minutes") -> DataFrame:
    """Coarser candles from stored one-minute candles (text bounds in and out)."""
    bars = rollup_bars(with_candle_times(candles), period)
    return bars.select(
        "product_id",
        time_text(F.col("window.start")).alias("start_time"),
        time_text(F.col("window.end")).alias("end_time"),
        *PRICE_COLUMNS, "minutes",
    )


def multi_period_rollup(candles: DataFrame, periods_minutes=(5, 15, 30)) -> DataFrame:
    """Roll one-minute candles up to several periods in one pass.

    ``candles`` carries ``product_id``, a timestamp ``start_ts`` and OHLC.
    Each candle is tagged with every period's epoch-aligned start (a narrow
    ``explode``), then one grouped aggregate builds all periods, so the input
    is scanned and shuffled once instead of once per period.
    """
    start_us = F.unix_micros("start_ts")
    periods = F.array(*[F.lit(int(p)) for p in periods_minutes])
    width_us = F.col("period_minutes").cast("bigint") * F.lit(60_000_000)
    tagged = (
        candles.select("product_id", "start_ts", *PRICE_COLUMNS,
                       F.explode(periods).alias("period_minutes"))
        .withColumn("period_start_us", start_us - F.pmod(start_us, width_us))
    )
    bars = (
        tagged.groupBy("period_minutes", "product_id", "period_start_us")
        .agg(
            F.min_by("open", "start_ts").alias("open"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.max_by("close", "start_ts").alias("close"),
            F.count(F.lit(1)).cast("int").alias("minutes"),
        )
    )
    start = F.timestamp_micros("period_start_us")
    end = F.timestamp_micros(F.col("period_start_us") + width_us)
    return bars.select(
        F.col("period_minutes").cast("int").alias("period_minutes"), "product_id",
        time_text(start).alias("start_time"), time_text(end).alias("end_time"),
        *PRICE_COLUMNS, "minutes",
    )


def prices_as_double(log: DataFrame) -> DataFrame:
    """Stored FLOAT prices widened to DOUBLE (exactly, no rounding)."""
    return log.withColumns({c: F.col(c).cast("double") for c in PRICE_COLUMNS})


def latest_revision(log: DataFrame) -> DataFrame:
    """Newest revision of each ``(product_id, start_time)`` candle.

    The revision with the greatest ``batch_id`` wins. Rows repeated by a
    replayed batch are identical, so which copy wins does not show, and the
    result does not depend on row order. One grouped aggregate: map-side
    partial aggregation collapses replays before the shuffle.
    """
    payload = F.struct("end_time", *PRICE_COLUMNS)
    reduced = (
        log.groupBy("product_id", "start_time")
        .agg(F.max_by(payload, "batch_id").alias("r"), F.max("batch_id").alias("batch_id"))
    )
    out = reduced.select(
        "product_id", "start_time", "r.end_time",
        *[F.col(f"r.{c}").cast("double").alias(c) for c in PRICE_COLUMNS], "batch_id",
    )
    return out


def corrections(rebuilt: DataFrame, log: DataFrame) -> DataFrame:
    """Rebuilt candles that the log lacks or holds with other prices, with the ``reason``.

    Prices are compared as the 32-bit values the log stores; two nulls are the same.
    """
    keys = ["product_id", "start_time"]
    prices = F.struct(*(F.col(name).cast("float").alias(name) for name in PRICE_COLUMNS))
    stored = latest_revision(log).select(*keys, prices.alias("stored"))
    found = rebuilt.select(*keys, "end_time", prices.alias("right")).join(stored, keys, "left")
    reason = F.when(F.col("stored").isNull(), "missing").when(~F.col("right").eqNullSafe(F.col("stored")), "differs")
    return found.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*keys, "end_time", "right.*", "reason")


def newest_rows(df: DataFrame, keys: tuple[str, ...], order: list[Column], n: int,
                rn: str = "rn") -> DataFrame:
    """The ``n`` first rows per key in ``order``, numbered 1..n.

    ``row_number() <= n`` over a key partition plans as a per-key group
    limit, so each task keeps at most ``n`` rows per key before the sort of
    the surviving rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= n)


def latest_candles_raw(log: DataFrame, n: int = 3) -> DataFrame:
    """Each product's ``n`` newest stored rows, counting revisions as rows.

    This is the legacy ratio job's read: newest by ``end_time`` (text in a
    fixed format, so it sorts like time), ties broken by newer batch.
    """
    rows = newest_rows(prices_as_double(log), ("product_id",),
                       [F.col("end_time").desc(), F.col("batch_id").desc()], n)
    return rows.select("product_id", F.col("rn").cast("int").alias("rn"), "start_time",
                       "end_time", *PRICE_COLUMNS, "batch_id")


def newest_revisions(log: DataFrame, n: int) -> DataFrame:
    """All revisions of each product's ``n`` newest candles by start time.

    Folding only these spares a shuffle of the whole log: the rank plans as a
    per-product limit, so each task drops older candles before the exchange.
    """
    place = F.dense_rank().over(Window.partitionBy("product_id").orderBy(F.col("start_time").desc()))
    return log.withColumn("_place", place).where(F.col("_place") <= n).drop("_place")


def live_candle_view(log: DataFrame, n: int = 36) -> DataFrame:
    """The live chart: each product's ``n`` latest candles by start time."""
    latest = latest_revision(newest_revisions(log, n))
    rows = newest_rows(latest, ("product_id",), [F.col("start_time").desc()], n)
    return rows.select(*CANDLE_COLUMNS)
