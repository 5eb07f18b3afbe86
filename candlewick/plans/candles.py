"""Candle jobs: each takes a session and the folder holding the stored tables.

Jobs that only read return a lazy DataFrame. Jobs whose purpose is to write
(a partitioned store, a keyed table) write under the session's shared folder
and return the stored rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.candle_json import candle_to_json
from candlewick.operators import candles as C
from candlewick.operators import ticks as K
from candlewick.session import job_dir
from candlewick.sources import tables
from candlewick.sources.paths import read_back


def wire_ticks(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = K.CANDLE_FIELDS) -> DataFrame:
    """Usable ticks decoded from the raw feed table (the candle fields by default)."""
    return K.ticks(tables.wire_messages(spark, data_dir), fields=fields)


def ohlc_candles_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLC candles per product from the raw feed, in event time."""
    return C.ohlc_candles(wire_ticks(spark, data_dir), "1 minute")


def ohlc_candles_1h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly OHLC candles per product from the raw feed, in event time."""
    return C.ohlc_candles(wire_ticks(spark, data_dir), "1 hour")


def ohlc_candles_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles with prices rounded to 32-bit floats first.

    Matches the values the legacy job stored, which typed prices as FLOAT.
    """
    t = wire_ticks(spark, data_dir).withColumn("price", F.col("price").cast("float"))
    return C.ohlc_candles(t, "1 minute")


def candle_period_views(spark: SparkSession, data_dir: str, periods=(5, 15, 30)) -> DataFrame:
    """One-minute candles from the feed rolled up to the dashboard periods."""
    bars = C.ohlc_bars(wire_ticks(spark, data_dir), "1 minute")
    return C.multi_period_rollup(bars.withColumn("start_ts", F.col("window.start")), periods)


def candle_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candle revision log reduced to each candle's newest revision."""
    return C.latest_revision(tables.candle_log(spark, data_dir))


def candle_rollup_from_log(spark: SparkSession, data_dir: str, period: str = "15 minutes") -> DataFrame:
    """Stored one-minute candles (newest revisions) rolled up to ``period``."""
    latest = C.latest_revision(tables.candle_log(spark, data_dir))
    return C.rollup_candles(latest, period)


def live_candle_view(spark: SparkSession, data_dir: str, n: int = 36) -> DataFrame:
    """Each product's ``n`` latest candles by start time, newest revision only."""
    return C.live_candle_view(tables.candle_log(spark, data_dir), n)


def latest_candles_raw(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each product's ``n`` newest stored rows, revisions counted as rows."""
    return C.latest_candles_raw(tables.candle_log(spark, data_dir), n)


def candle_json_push(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candle's newest revision as the live chart's seven-key JSON text."""
    latest = C.latest_revision(tables.candle_log(spark, data_dir))
    return latest.select("product_id", "start_time", candle_to_json().alias("json"))


def write_partitioned_candles(candles: DataFrame, path: str) -> None:
    """Store candles partitioned by UTC date and product.

    Dynamic partition overwrite replaces only the partitions present in
    ``candles``, so rerunning over the same input leaves the same rows.
    Rows are clustered by the partition columns first, so each task writes
    few files instead of one per partition it happens to see.
    """
    dated = candles.withColumn("candle_date", F.to_date(F.substring("start_time", 1, 10)))
    (dated.repartition("candle_date", "product_id")
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("candle_date", "product_id").parquet(path))


STORED_CANDLE_SCHEMA = ("product_id string, start_time string, end_time string, open double, low double, "
                        "high double, close double, batch_id bigint, candle_date date")


def read_partitioned_candles(spark: SparkSession, path: str) -> DataFrame:
    cols = ("product_id", "start_time", "end_time", "open", "low", "high", "close", "batch_id", "candle_date")
    stored = read_back(spark, path, STORED_CANDLE_SCHEMA).select(*cols)
    return stored.withColumn("product_id", F.coalesce("product_id", F.lit("")))  # an empty id is filed as null


def candle_partitioned_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write newest candle revisions partitioned by date and product; read back."""
    path = out_dir or job_dir(spark, "candle_store")
    latest = C.latest_revision(tables.candle_log(spark, data_dir))
    write_partitioned_candles(latest, path)
    return read_partitioned_candles(spark, path)


def candle_gaps(bars: DataFrame) -> DataFrame:
    """Runs of missing one-minute candles between a product's candles.

    ``bars`` holds ``product_id`` and timestamp ``start_ts``. A lag over each
    product's candles (at most one row per product and minute, so the window
    stays small however many ticks fed them) finds where consecutive
    candles are more than one minute apart.
    """
    w = Window.partitionBy("product_id").orderBy("start_ts")
    prev = bars.select("product_id", "start_ts", F.lag("start_ts").over(w).alias("prev_start"))
    gap_minutes = (F.unix_seconds("start_ts") - F.unix_seconds("prev_start")) / 60 - 1
    gaps = prev.where(F.col("prev_start").isNotNull() & (gap_minutes >= 1))
    return gaps.select(
        "product_id",
        C.time_text(F.col("prev_start") + F.expr("INTERVAL 1 MINUTE")).alias("gap_start"),
        C.time_text(F.col("start_ts")).alias("gap_end"),
        gap_minutes.cast("bigint").alias("missing_minutes"),
    )


def candle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, each run of minutes without a candle between two candles.

    Tells a quiet market from a stalled feed: long runs on a product that
    usually trades every minute point at the feed, not the market.
    """
    bars = C.ohlc_bars(wire_ticks(spark, data_dir), "1 minute")
    return candle_gaps(bars.select("product_id", F.col("window.start").alias("start_ts")))


# Reference SQL (DuckDB) for the candle jobs, over tables registered as views
# under their names. Used by the tests as an independent statement of what
# each job returns.

def _feed_candles_sql(width: str, price: str = "price") -> str:
    from candlewick.plans.feed import WIRE_TICKS_SQL
    order = "ORDER BY time, sequence NULLS FIRST"
    return f"""
SELECT product_id,
       strftime(b, '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(b + INTERVAL {width}, '%Y-%m-%d %H:%M:%S') AS end_time,
       first(p {order}) AS open, min(p) AS low, max(p) AS high, last(p {order}) AS close
FROM (SELECT *, {price} AS p, time_bucket(INTERVAL {width}, time, TIMESTAMP '1970-01-01') AS b
      FROM ({WIRE_TICKS_SQL}))
GROUP BY product_id, b
"""


# One-minute candles from the feed.
ONE_MINUTE_CANDLES_SQL = _feed_candles_sql("1 MINUTE")
# Hourly candles from the feed.
HOURLY_CANDLES_SQL = _feed_candles_sql("1 HOUR")
# One-minute candles over prices rounded to 32-bit floats.
FLOAT32_CANDLES_SQL = _feed_candles_sql("1 MINUTE", "CAST(price AS FLOAT)")

# One-minute feed candles rolled up to 5, 15 and 30 minute periods.
CANDLE_PERIOD_VIEWS_SQL = f"""
WITH m AS (
  SELECT product_id, CAST(start_time AS TIMESTAMP) AS s, open, low, high, close
  FROM ({ONE_MINUTE_CANDLES_SQL})
)
SELECT period_minutes, product_id,
       strftime(b, '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(b + to_minutes(period_minutes), '%Y-%m-%d %H:%M:%S') AS end_time,
       first(open ORDER BY s) AS open, min(low) AS low, max(high) AS high,
       last(close ORDER BY s) AS close, CAST(count(*) AS INTEGER) AS minutes
FROM (SELECT m.*, p.period_minutes,
             time_bucket(to_minutes(p.period_minutes), s, TIMESTAMP '1970-01-01') AS b
      FROM m CROSS JOIN (VALUES (5), (15), (30)) p(period_minutes))
GROUP BY period_minutes, product_id, b
"""

# Newest revision per stored candle.
CANDLE_LATEST_REVISION_SQL = """
SELECT product_id, start_time, end_time,
       CAST(open AS DOUBLE) AS open, CAST(low AS DOUBLE) AS low,
       CAST(high AS DOUBLE) AS high, CAST(close AS DOUBLE) AS close, batch_id
FROM candle_log
QUALIFY row_number() OVER (PARTITION BY product_id, start_time ORDER BY batch_id DESC) = 1
"""

# Newest revisions rolled up to fifteen minutes.
CANDLE_ROLLUP_FROM_LOG_SQL = f"""
SELECT product_id,
       strftime(b, '%Y-%m-%d %H:%M:%S') AS start_time,
       strftime(b + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS end_time,
       first(open ORDER BY s) AS open, min(low) AS low, max(high) AS high,
       last(close ORDER BY s) AS close, CAST(count(*) AS INTEGER) AS minutes
FROM (SELECT *, CAST(start_time AS TIMESTAMP) AS s,
             time_bucket(INTERVAL 15 MINUTE, CAST(start_time AS TIMESTAMP), TIMESTAMP '1970-01-01') AS b
      FROM ({CANDLE_LATEST_REVISION_SQL}))
GROUP BY product_id, b
"""

# The live chart: 36 newest candles per product.
LIVE_CANDLE_VIEW_SQL = f"""
SELECT product_id, start_time, end_time, open, low, high, close
FROM ({CANDLE_LATEST_REVISION_SQL})
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_time DESC) <= 36
"""

# Three newest raw stored rows per product.
LATEST_CANDLES_RAW_SQL = """
SELECT product_id, CAST(rn AS INTEGER) AS rn, start_time, end_time,
       CAST(open AS DOUBLE) AS open, CAST(low AS DOUBLE) AS low,
       CAST(high AS DOUBLE) AS high, CAST(close AS DOUBLE) AS close, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY end_time DESC, batch_id DESC) AS rn
      FROM candle_log)
WHERE rn <= 3
"""

# The partitioned candle store read back.
CANDLE_PARTITIONED_STORE_SQL = f"""
SELECT *, CAST(substr(start_time, 1, 10) AS DATE) AS candle_date FROM ({CANDLE_LATEST_REVISION_SQL})
"""

# Runs of missing minutes between consecutive one-minute feed candles.
CANDLE_GAP_REPORT_SQL = f"""
SELECT product_id,
       strftime(prev_start + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS gap_start,
       strftime(s, '%Y-%m-%d %H:%M:%S') AS gap_end,
       CAST((epoch(s) - epoch(prev_start)) / 60 - 1 AS BIGINT) AS missing_minutes
FROM (SELECT product_id, CAST(start_time AS TIMESTAMP) AS s,
             lag(CAST(start_time AS TIMESTAMP)) OVER (PARTITION BY product_id ORDER BY start_time) AS prev_start
      FROM ({ONE_MINUTE_CANDLES_SQL}))
WHERE prev_start IS NOT NULL AND s - prev_start > INTERVAL 1 MINUTE
"""
