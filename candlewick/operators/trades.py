"""Trades: what the feed's ticks report, each counted once however often it is delivered.

A trade is named by its product and trade id. The feed may deliver it again at
any later time, even with other values; the earliest arrival counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions import wire
from candlewick.operators import candles as C
from candlewick.operators import ticks as K

TRADE_KEY = ("product_id", "trade_id")
ARRIVAL = ("log_time", "msg_id")
TRADE_FIELDS = ("sequence", "product_id", "price", "side", "time", "trade_id", "last_size")
REPORT_FIELDS = ("sequence", "product_id", "price", "best_bid", "best_ask", "time", "trade_id", "last_size")


def delivered_trades(messages: DataFrame, fields: tuple[str, ...] = TRADE_FIELDS) -> DataFrame:
    """Every delivery of a trade: arrival columns and ``fields``."""
    return K.ticks(messages, ARRIVAL, fields).where(F.col("trade_id").isNotNull())


def first_arrivals(deliveries: DataFrame) -> DataFrame:
    """One row for each trade, with the values of its earliest arrival.

    Repeats are dropped before the exchange where they meet in one partition.
    """
    carried = [name for name in deliveries.columns if name not in TRADE_KEY]
    first = F.min_by(F.struct(*carried), F.struct(*ARRIVAL)).alias("first")
    return deliveries.groupBy(*TRADE_KEY).agg(first).select(*TRADE_KEY, "first.*")


def day_measures(trades: DataFrame) -> DataFrame:
    """Per product and UTC date: trades, volume, vwap and mean spread in basis points."""
    sized = F.col("price").isNotNull() & F.col("last_size").isNotNull()
    mid = (F.col("best_bid") + F.col("best_ask")) / 2
    return trades.groupBy("product_id", F.to_date("time").alias("trade_date")).agg(
        F.count("*").alias("trades"), F.sum("last_size").alias("volume"),
        F.try_divide(F.sum(F.col("price") * F.col("last_size")), F.sum(F.when(sized, F.col("last_size")))).alias("vwap"),
        F.avg(F.try_divide(10000 * (F.col("best_ask") - F.col("best_bid")), mid)).alias("spread_bps"))


def day_closes(bars: DataFrame) -> DataFrame:
    """Per product and UTC date of bars (product_id, window, close): the last close and the day's volatility.

    Volatility is the square root of the sum of squared logarithmic changes from
    one close to the next; bars without a positive close are left out.
    """
    closes = bars.where(F.col("close") > 0).select("product_id", F.to_date("window.start").alias("trade_date"),
                                                   F.col("window.start").alias("at"), "close")
    step = F.log(F.col("close") / F.lag("close").over(Window.partitionBy("product_id", "trade_date").orderBy("at")))
    return closes.withColumn("step", step).groupBy("product_id", "trade_date").agg(
        F.max_by("close", "at").alias("close"), F.sqrt(F.sum(F.col("step") * F.col("step"))).alias("volatility"))


def daily_report(ticks: DataFrame) -> DataFrame:
    """Each product's trading days from ticks with arrival columns and ``REPORT_FIELDS``.

    ``change`` compares a day's close with that of the product's day before it in the report.
    """
    traded = day_measures(first_arrivals(ticks.where(F.col("trade_id").isNotNull())))
    closed = day_closes(C.ohlc_bars(ticks))
    before = F.lag("close").over(Window.partitionBy("product_id").orderBy("trade_date"))
    return traded.join(closed, ["product_id", "trade_date"], "left").withColumn(
        "change", F.try_divide("close", before) - 1).select(
        "product_id", "trade_date", "trades", "volume", "vwap", "spread_bps", "close", "change", "volatility")


def undelivered_trades(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Ranges of trade ids that never arrived, between a product's smallest and greatest delivered one.

    Ids are put in order inside blocks of ``block`` ids, so a busy product is
    spread over tasks; each block's last id then meets the next block's first.
    """
    found = K.decode(messages, ARRIVAL, fields=("product_id", "time", "trade_id")).where(
        F.col("product_id").isNotNull() & F.col("trade_id").isNotNull())
    trades = first_arrivals(found).withColumn("block", F.floor(F.col("trade_id") / block))
    here = F.struct("trade_id", "time")
    inside = trades.withColumn("next", F.lead(here).over(Window.partitionBy("product_id", "block").orderBy("trade_id")))
    ends = trades.groupBy("product_id", "block").agg(F.min_by(here, "trade_id").alias("first"), F.max_by(here, "trade_id").alias("last"))
    between = ends.select("product_id", "last.*", F.lead("first").over(Window.partitionBy("product_id").orderBy("block")).alias("next"))
    return inside.select("product_id", "trade_id", "time", "next").unionByName(between).where(
        F.col("next.trade_id") > F.col("trade_id") + 1).select(
        "product_id", (F.col("trade_id") + 1).alias("first_missing"), (F.col("next.trade_id") - 1).alias("last_missing"),
        F.col("time").alias("time_before"), F.col("next.time").alias("time_after"))


def last_prices_at(ticks: DataFrame, moments: DataFrame, chunk: str = "hour") -> DataFrame:
    """The last priced tick at or before each moment: ``moments`` with a struct ``last`` (time, price), null if none.

    ``ticks`` has product_id, time, sequence and price; ``moments`` has
    product_id, ``at`` and any other columns. Ticks and moments are put in one
    order inside each hour of a product, and the last tick of earlier hours is
    carried over the small table of hours. So no task sees a product's whole
    history, and no tick is compared with more than its neighbours.
    """
    others = [name for name in moments.columns if name not in ("product_id", "at")]
    tick = F.struct("time", "price")
    rows = ticks.where(F.col("time").isNotNull() & F.col("price").isNotNull()).select(
        "product_id", F.col("time").alias("at"), F.lit(0).alias("kind"), "sequence", tick.alias("tick")).unionByName(
        moments.select("product_id", "at", F.lit(1).alias("kind"), F.struct("at", *others).alias("moment")), allowMissingColumns=True
    ).withColumn("chunk", F.date_trunc(chunk, "at"))
    order = F.struct("at", "sequence")
    # A chunk's own last tick is not before all of its moments, so only earlier chunks are carried.
    ends = rows.groupBy("product_id", "chunk").agg(F.max_by("tick", F.when(F.col("kind") == 0, order)).alias("end"))
    earlier = Window.partitionBy("product_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("product_id", "chunk", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("product_id", "chunk").orderBy("at", "kind", "sequence").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("last", F.last("tick", ignorenulls=True).over(inside)).where("kind = 1")
    return found.join(carried, ["product_id", "chunk"]).select(
        "product_id", "moment.*", F.coalesce("last", "carried").alias("last"))


def moves_after(articles: DataFrame, products: list[str], ticks: DataFrame, minutes: int = 15) -> DataFrame:
    """How the price of each of ``products`` moved in the minutes after each article.

    ``articles`` has url, title and published_at, one row for each url. The
    result lists every article with every product, prices or not. The price
    after is the last one in the span, and only if it is later than the article.
    """
    published, listed = F.col("published_at"), F.array(*map(F.lit, products)).cast("array<string>")
    moments = articles.withColumn("product_id", F.explode(listed)).withColumn(
        "at", F.explode(F.array(published, published + F.expr(f"INTERVAL {int(minutes)} MINUTES"))))
    moved = last_prices_at(ticks, moments).groupBy("url", "product_id").agg(
        F.first("title").alias("title"), F.first("published_at").alias("published_at"),
        F.max(F.when(F.col("at") == published, F.col("last.price"))).alias("price_before"),
        F.max(F.when((F.col("at") > published) & (F.col("last.time") > published), F.col("last.price"))).alias("price_after"))
    return moved.withColumn("move", F.try_divide("price_after", "price_before") - 1)
