"""Pair-ratio jobs over stored candles, the raw feed and the ratio log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import ratios as R
from candlewick.plans.candles import wire_ticks
from candlewick.session import job_dir
from candlewick.sources import tables
from candlewick.sources.paths import has_data


def latest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest revision of every stored candle, with timestamp bounds."""
    return C.with_candle_times(C.latest_revision(tables.candle_log(spark, data_dir)))


def pair_ratio_snapshot(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Per configured pair: base mean close over quote's, newest 3 candles each."""
    latest = C.latest_revision(C.newest_revisions(tables.candle_log(spark, data_dir), n))
    return R.pair_ratio_snapshot(latest, tables.product_pairs(spark, data_dir), n)


def pair_ratio_snapshot_raw(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The snapshot over the newest raw stored rows, as the legacy job read them."""
    raw = C.prices_as_double(tables.candle_log(spark, data_dir))
    return R.pair_ratio_snapshot(raw, tables.product_pairs(spark, data_dir), n)


def rolling_pair_ratio(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Whole ratio history over the stored candles' newest revisions."""
    return R.rolling_pair_ratio(latest_candles(spark, data_dir), tables.product_pairs(spark, data_dir), n)


def wire_candles_with_end(spark: SparkSession, data_dir: str, width: str) -> DataFrame:
    bars = C.ohlc_bars(wire_ticks(spark, data_dir), width)
    return bars.select("product_id", F.col("window.end").alias("end_ts"), "close")


def hourly_ratio_from_wire(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Hourly candles from the feed and the rolling pair ratios over them."""
    candles = wire_candles_with_end(spark, data_dir, "1 hour")
    return R.rolling_pair_ratio(candles, tables.product_pairs(spark, data_dir), n)


def wire_to_recent_ratios(spark: SparkSession, data_dir: str, n: int = 3, keep: int = 36) -> DataFrame:
    """Feed to one-minute candles to rolling ratios to each pair's newest 36."""
    candles = wire_candles_with_end(spark, data_dir, "1 minute")
    history = R.rolling_pair_ratio(candles, tables.product_pairs(spark, data_dir), n)
    return R.newest_pair_ratios(history, keep)


def ratio_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored ratio log as typed rows (time as a UTC timestamp)."""
    return R.ratio_history(tables.ratio_log(spark, data_dir))


def recent_ratios(spark: SparkSession, data_dir: str, n: int = 36) -> DataFrame:
    """Each pair label's 36 newest stored ratios, newest first."""
    return R.recent_ratios(tables.ratio_log(spark, data_dir), n)


def append_ratios(snapshot: DataFrame, ratio_log_path: str) -> None:
    """Append snapshot rows to a ratio log as ``(product_id, time, ratio)``."""
    snapshot.select("product_id", "time", "ratio").write.mode("append").parquet(ratio_log_path)


def pair_ratio_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                       n: int = 3) -> DataFrame:
    """One refresh of the periodic ratio job; returns the log after the append.

    The log lives in a writable store; a new store starts as a copy of the
    stored ratio log. Pairs still warming up append nothing, and a null
    ratio is appended as null rather than stopping the job.
    """
    store = store_dir or job_dir(spark, "ratio_store")
    log_path = f"{store}/ratio_log"
    if not has_data(spark, log_path):
        tables.ratio_log(spark, data_dir).select("product_id", "time", "ratio") \
            .write.mode("errorifexists").parquet(log_path)
    snapshot = pair_ratio_snapshot(spark, data_dir, n)
    append_ratios(snapshot, log_path)
    return spark.read.parquet(log_path).select("product_id", "time", "ratio")


# Reference SQL (DuckDB) for the ratio jobs, over tables registered as views
# under their names. Used by the tests as an independent statement of what
# each job returns.

_PAIR_LABEL_SQL = "split_part(base, '-', 1) || '-' || split_part(quote, '-', 1)"


def _snapshot_sql(candles_sql: str) -> str:
    return f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY end_time DESC, batch_id DESC) AS rn
  FROM ({candles_sql})
), s AS (
  SELECT product_id, avg(close) AS m, max(end_time) AS last_end
  FROM r WHERE rn <= 3 GROUP BY product_id HAVING count(*) >= 3
), p AS (SELECT DISTINCT base, quote FROM product_pairs)
SELECT p.base, p.quote, {_PAIR_LABEL_SQL} AS product_id, b.last_end AS time,
       CASE WHEN q.m <> 0 THEN b.m / q.m END AS ratio
FROM p JOIN s b ON b.product_id = p.base JOIN s q ON q.product_id = p.quote
"""


def _rolling_sql(candles_sql: str) -> str:
    """Rolling ratios over candles with ``product_id``, text ``end_time``, ``close``."""
    return f"""
WITH c AS (
  SELECT product_id, CAST(end_time AS TIMESTAMP) AS e, close FROM ({candles_sql})
), m AS (
  SELECT product_id, e, avg(close) OVER w AS mean_close, count(*) OVER w AS k
  FROM c WINDOW w AS (PARTITION BY product_id ORDER BY e ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
), p AS (SELECT DISTINCT base, quote FROM product_pairs),
b AS (SELECT p.base, p.quote, m.e, m.mean_close FROM p JOIN m ON m.product_id = p.base WHERE m.k = 3),
q AS (SELECT p.base, p.quote, m.e, m.mean_close FROM p JOIN m ON m.product_id = p.quote WHERE m.k = 3)
SELECT b.base, b.quote, {_PAIR_LABEL_SQL.replace('base', 'b.base').replace('quote', 'b.quote')} AS product_id,
       strftime(b.e, '%Y-%m-%d %H:%M:%S') AS time,
       CASE WHEN q.mean_close <> 0 THEN b.mean_close / q.mean_close END AS ratio
FROM b ASOF JOIN q ON b.base = q.base AND b.quote = q.quote AND b.e >= q.e
"""


def _reference_sql():
    from candlewick.plans.candles import CANDLE_LATEST_REVISION_SQL, HOURLY_CANDLES_SQL, ONE_MINUTE_CANDLES_SQL
    raw = ("SELECT product_id, end_time, CAST(close AS DOUBLE) AS close, batch_id FROM candle_log")
    return {
        "snapshot": _snapshot_sql(CANDLE_LATEST_REVISION_SQL),
        "snapshot_raw": _snapshot_sql(raw),
        "rolling": _rolling_sql(CANDLE_LATEST_REVISION_SQL),
        "hourly": _rolling_sql(HOURLY_CANDLES_SQL),
        "minute": _rolling_sql(ONE_MINUTE_CANDLES_SQL),
    }


_SQL = _reference_sql()
# Snapshot ratio per pair over the newest three latest-revision candles.
PAIR_RATIO_SNAPSHOT_SQL = _SQL["snapshot"]
# Snapshot ratio over the newest three raw stored rows.
PAIR_RATIO_SNAPSHOT_RAW_SQL = _SQL["snapshot_raw"]
# Whole rolling ratio history over latest-revision candles.
ROLLING_PAIR_RATIO_SQL = _SQL["rolling"]
# Rolling ratio history over hourly candles from the feed.
HOURLY_RATIO_FROM_WIRE_SQL = _SQL["hourly"]
# Each pair's 36 newest rolling ratios over one-minute feed candles.
WIRE_TO_RECENT_RATIOS_SQL = f"""
SELECT base, quote, CAST(rn AS INTEGER) AS rn, product_id, time, ratio
FROM (SELECT *, row_number() OVER (PARTITION BY base, quote ORDER BY time DESC) AS rn
      FROM ({_SQL["minute"]}))
WHERE rn <= 36
"""
# The stored ratio log with parsed times.
RATIO_HISTORY_SCAN_SQL = """
SELECT product_id, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS time, ratio FROM ratio_log
"""
# The ratio log after one refresh appends the snapshot rows.
PAIR_RATIO_REFRESH_SQL = f"""
SELECT product_id, time, ratio FROM ratio_log
UNION ALL
SELECT product_id, time, ratio FROM ({PAIR_RATIO_SNAPSHOT_SQL})
"""
