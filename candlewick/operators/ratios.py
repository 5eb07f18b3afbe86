"""Pair-ratio operators.

A pair ratio divides the mean close of a base product's recent candles by
the mean close of a quote product's. Two forms exist:

* the snapshot: each product's ``n`` newest candles, one ratio per pair, as
  the periodic job computes it;
* the rolling history: at every base candle, its trailing ``n``-candle mean
  over the quote's most recent trailing mean at or before that time, as one
  query over the whole history.

Windows run over candles (one row per product and minute at most), never over
ticks, and are always partitioned by product or pair. Division uses
``try_divide`` semantics: a null or zero divisor gives a null ratio and the
job continues.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.candles import TIME_TEXT, newest_rows
from candlewick.session import bounded_broadcast

RATIO_COLUMNS = ("base", "quote", "product_id", "time", "ratio")


def pair_label(base: Column, quote: Column) -> Column:
    """``BASE-QUOTE`` label from the leading symbol of each product id."""
    return F.concat_ws("-", F.substring_index(base, "-", 1), F.substring_index(quote, "-", 1))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when either is null or ``den`` is zero."""
    return F.when(den != 0, num / den)


def product_summary(recent: DataFrame, n: int = 3) -> DataFrame:
    """Per product: row count, mean close (nulls skipped), newest end time.

    The count gates warm-up (a ratio needs ``n`` candles per side), the mean
    is the ratio's numerator or denominator, and the newest end time stamps
    the ratio. One grouped aggregate yields all three.
    """
    return recent.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("close").alias("mean_close"),
        F.max("end_time").alias("last_end"),
    )


def pair_roles(pairs: DataFrame, max_pairs: int = 100_000) -> DataFrame:
    """Each configured pair once per side: ``product_id``, ``base``, ``quote``, ``_side``.

    ``_side`` is 1 for the base and 0 for the quote. The table has two rows
    per distinct pair and is broadcast after its size is checked.
    """
    ps = pairs.select("base", "quote").distinct()
    return bounded_broadcast(
        ps.select(F.col("base").alias("product_id"), "base", "quote", F.lit(1).alias("_side"))
        .unionByName(ps.select(F.col("quote").alias("product_id"), "base", "quote", F.lit(0).alias("_side"))),
        2 * max_pairs)


def pair_ratio_snapshot(candles: DataFrame, pairs: DataFrame, n: int = 3) -> DataFrame:
    """Ratio of mean closes over each product's ``n`` newest candles.

    ``candles`` has ``product_id``, ``end_time`` (text), ``close`` and
    ``batch_id``. A pair gets a row only when both sides have ``n`` candles;
    the two sides need not cover the same minutes. The per-product summary
    (one row per product) is computed once and tagged with its pair roles;
    one small aggregate per pair then picks up both sides.
    """
    recent = newest_rows(candles, ("product_id",), [F.col("end_time").desc(), F.col("batch_id").desc()], n)
    summary = product_summary(recent, n).where(F.col("n_rows") >= n)
    tagged = summary.join(pair_roles(pairs), "product_id")
    side = F.col("_side")
    sides = tagged.groupBy("base", "quote").agg(
        F.max(F.when(side == 1, F.struct("mean_close", "last_end"))).alias("b"),
        F.max(F.when(side == 0, F.struct("mean_close"))).alias("q"))
    both = sides.where(F.col("b").isNotNull() & F.col("q").isNotNull())
    return both.select(
        "base", "quote", pair_label(F.col("base"), F.col("quote")).alias("product_id"),
        F.col("b.last_end").alias("time"), safe_ratio(F.col("b.mean_close"), F.col("q.mean_close")).alias("ratio"),
    )


def trailing_means(candles: DataFrame, n: int = 3, changed: str | None = None) -> DataFrame:
    """Each candle's trailing mean close over itself and the ``n - 1`` before.

    ``candles`` has ``product_id``, a timestamp ``end_ts`` and ``close``. The
    frame counts rows, not time, so gaps do not shrink it; ``has_mean`` is
    false until ``n - 1`` candles precede. A flag column named by ``changed``
    becomes true for means over a changed candle.
    """
    w = Window.partitionBy("product_id").orderBy("end_ts").rowsBetween(1 - n, 0)
    return candles.select(
        "product_id", "end_ts",
        F.avg("close").over(w).alias("mean_close"),
        (F.count(F.lit(1)).over(w) >= n).alias("has_mean"),
        *([F.max(changed).over(w).alias(changed)] if changed else []),
    )


def asof_pair_ratios(means: DataFrame, roles: DataFrame, changed: str | None = None) -> DataFrame:
    """Match each base mean with the quote's latest mean at or before it.

    ``means`` is the output of :func:`trailing_means` (only rows with a mean).
    Each mean row is tagged, through one join with the small table of pair
    roles, as the base side and/or the quote side of every pair naming its
    product; the tagged series is ordered by time within each pair (quote
    first on equal times, so a quote candle at the same end time counts) and a
    running ``last(..., ignorenulls)`` carries the newest quote mean forward
    to every base row. This is an as-of join without a range join or a
    pairwise product: one pass over the means, one shuffle by pair. With a flag
    column named by ``changed``, only ratios of a changed mean are returned.
    """
    is_base = F.col("_side") == 1
    flag = F.col(changed) if changed else F.lit(True)
    series = means.join(roles, "product_id").select(
        "base", "quote", "end_ts", "_side", flag.alias("_changed"),
        F.when(is_base, F.col("mean_close")).alias("b_mean"),
        F.when(~is_base, F.struct(F.col("mean_close").alias("m"), flag.alias("changed"))).alias("_q"))
    w = (Window.partitionBy("base", "quote").orderBy("end_ts", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = series.withColumn("_q_last", F.last("_q", ignorenulls=True).over(w)).where(
        is_base & F.col("_q_last").isNotNull() & (F.col("_changed") | F.col("_q_last.changed")))
    return matched.select(
        "base", "quote", pair_label(F.col("base"), F.col("quote")).alias("product_id"),
        F.date_format("end_ts", TIME_TEXT).alias("time"),
        safe_ratio(F.col("b_mean"), F.col("_q_last.m")).alias("ratio"),
    )


def rolling_pair_ratio(candles: DataFrame, pairs: DataFrame, n: int = 3) -> DataFrame:
    """Whole ratio history over candles with ``product_id``, ``end_ts``, ``close``."""
    means = trailing_means(candles, n).where("has_mean")
    return asof_pair_ratios(means, pair_roles(pairs))


def recent_ratios(ratios: DataFrame, n: int = 36) -> DataFrame:
    """Each pair label's ``n`` newest stored ratios, numbered newest first."""
    rows = newest_rows(ratios, ("product_id",), [F.col("time").desc()], n)
    return rows.select("product_id", F.col("rn").cast("int").alias("rn"), "time", "ratio")


def newest_pair_ratios(ratios: DataFrame, n: int = 36) -> DataFrame:
    """Per ``(base, quote)``, the ``n`` newest rows of a ratio history."""
    rows = newest_rows(ratios, ("base", "quote"), [F.col("time").desc()], n)
    return rows.select("base", "quote", F.col("rn").cast("int").alias("rn"), "product_id", "time", "ratio")


def ratio_history(ratio_log: DataFrame) -> DataFrame:
    """Stored ratios with ``time`` parsed as a UTC timestamp (null if bad)."""
    return ratio_log.select(
        "product_id", F.try_to_timestamp(F.col("time"), F.lit(TIME_TEXT)).alias("time"), "ratio")
