"""One refresh of the dashboard's three panels from stored data.

The dashboard shows, per minute: each product's live candles (newest
revisions, 36 most recent), each pair's 36 newest stored ratios, and the
headlines of the newest response that carries articles. A refresh returns all
three panels as one DataFrame: ``panel`` names the panel, ``series`` the
product, pair label or response, ``rn`` the position (1 = newest or first),
``time`` the row's time text and ``payload`` the row as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import headlines as H
from candlewick.operators import ratios as R
from candlewick.sources import tables

PANEL_COLUMNS = ("panel", "series", "rn", "time", "payload")


def _json(*cols) -> F.Column:
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def candle_panel(log: DataFrame, n: int = 36) -> DataFrame:
    latest = C.latest_revision(C.newest_revisions(log, n))
    rows = C.newest_rows(latest, ("product_id",), [F.col("start_time").desc()], n)
    return rows.select(F.lit("candles").alias("panel"), F.col("product_id").alias("series"),
                       F.col("rn").cast("int").alias("rn"), F.col("start_time").alias("time"),
                       _json(*C.CANDLE_COLUMNS).alias("payload"))


def ratio_panel(ratio_log: DataFrame, n: int = 36) -> DataFrame:
    rows = R.recent_ratios(ratio_log, n)
    return rows.select(F.lit("ratios").alias("panel"), F.col("product_id").alias("series"), "rn",
                       "time", _json("product_id", "time", "ratio").alias("payload"))


def headline_panel(responses: DataFrame, n: int = 10) -> DataFrame:
    """Headlines of the newest response that lists at least one article.

    The newest response is found with one global ``max_by`` over the
    responses (a single small row), then joined back.
    """
    top = H.top_headlines(responses, n)
    newest = (top.groupBy().agg(F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("rid")))
    rows = top.join(F.broadcast(newest), top["response_id"] == newest["rid"]).drop("rid")
    return rows.select(F.lit("headlines").alias("panel"), F.col("response_id").cast("string").alias("series"),
                       (F.col("pos") + 1).cast("int").alias("rn"),
                       F.date_format("fetched_at", "HH:mm:ss").alias("time"),
                       _json("title", "url").alias("payload"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three dashboard panels from the stored logs and saved responses."""
    return (candle_panel(tables.candle_log(spark, data_dir))
            .unionByName(ratio_panel(tables.ratio_log(spark, data_dir)))
            .unionByName(headline_panel(tables.news_responses(spark, data_dir))))
