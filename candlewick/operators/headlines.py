"""Headline operators over saved headline-service responses.

A response body is JSON text ``{"status": ..., "articles": [...]}``. Bodies
are parsed once with a declared schema; ``posexplode`` turns the article array
into rows while keeping the service order. Error, null and truncated bodies
parse to no array and so give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.json_text import parse_one
from candlewick.functions.wire import DATED_TEXT

_S = T.StringType()
ARTICLE_SCHEMA = T.StructType([
    T.StructField("source", T.StructType([T.StructField("id", _S), T.StructField("name", _S)])),
    T.StructField("author", _S),
    T.StructField("title", _S),
    T.StructField("description", _S),
    T.StructField("url", _S),
    T.StructField("urlToImage", _S),
    T.StructField("publishedAt", _S),
    T.StructField("content", _S),
])
RESPONSE_SCHEMA = T.StructType([
    T.StructField("status", _S),
    T.StructField("totalResults", T.LongType()),
    T.StructField("articles", T.ArrayType(ARTICLE_SCHEMA)),
])


def parse_articles(responses: DataFrame) -> DataFrame:
    """``response_id``, ``fetched_at`` and the parsed ``articles`` array."""
    parsed = responses.select("response_id", "fetched_at", parse_one(F.col("body"), RESPONSE_SCHEMA).alias("reply"))
    return parsed.select("response_id", "fetched_at", F.when(~F.col("reply.status").eqNullSafe("error"), F.col("reply.articles")).alias("articles"))


def headline_rows(responses: DataFrame) -> DataFrame:
    """One typed row per article, ``pos`` being its 0-based array position."""
    exploded = parse_articles(responses).select(
        "response_id", "fetched_at", F.posexplode("articles").alias("pos", "a"))
    return exploded.select(
        "response_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        F.col("a.source.id").alias("source_id"), F.col("a.source.name").alias("source_name"),
        F.col("a.author").alias("author"), F.col("a.title").alias("title"),
        F.col("a.description").alias("description"), F.col("a.url").alias("url"),
        F.when(F.col("a.publishedAt").rlike(DATED_TEXT), F.col("a.publishedAt").try_cast("timestamp")).alias("published_at"),
        F.col("a.content").alias("content"),
    )


def first_sightings(rows: DataFrame) -> DataFrame:
    """Articles with a url and a time, each as its first sighting shows it: url, title, published_at."""
    dated = rows.where(F.col("url").isNotNull() & F.col("published_at").isNotNull())
    first = F.min_by(F.struct("title", "published_at"), F.struct("fetched_at", "response_id", "pos"))
    return dated.groupBy("url").agg(first.alias("first")).select("url", "first.*")


def top_headlines(responses: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` articles of each response, in service order.

    The array is sliced before exploding, so articles past ``n`` never
    become rows. ``fetched_at`` is the response's own fetch time, shown as
    the list's last update.
    """
    sliced = parse_articles(responses).select(
        "response_id", "fetched_at", F.posexplode(F.slice("articles", 1, n)).alias("pos", "a"))
    return sliced.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        F.col("a.title").alias("title"), F.col("a.url").alias("url"), "fetched_at",
    )
