"""An archive of articles, merged from overlapping responses.

Each merge adds a folder with one row for each article among its new
responses, and the ids of these responses. Reading adds the merges up. A
response whose id is already in the archive is left out, so merging it again
changes nothing, and the order of merges does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.headlines import headline_rows
from candlewick.sources.paths import complete_folders, has_data

NEWEST = ("source_name", "author", "title", "description", "published_at", "content")
ARTICLES = ("url string, newest struct<source_name: string, author: string, title: string, description: string, "
            "published_at: timestamp, content: string>, seen struct<at: timestamp, response_id: bigint, place: int>, "
            "first_seen timestamp, last_seen timestamp, responses bigint")


class ArticleArchive:
    """Articles by url with their newest text, first and last sighting and number of responses."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def load(self, kind: str, schema: str) -> DataFrame:
        """Rows of one kind from all complete merges."""
        found = complete_folders(self.spark, self.path, "merge=*", f"kind={kind}") if has_data(self.spark, self.path) else []
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{merge}/{folder}" for merge, folder in sorted(found)))

    def merge(self, responses: DataFrame) -> None:
        """Add the responses (response_id, fetched_at, body) that the archive does not know yet."""
        merges = complete_folders(self.spark, self.path, "merge=*", "kind=*") if has_data(self.spark, self.path) else []
        number = max((int(name.split("=")[1]) for name, _ in merges), default=-1) + 1
        new = responses.join(self.load("response", "response_id bigint"), "response_id", "left_anti")
        sightings = headline_rows(new).where(F.col("url").isNotNull()).withColumn(
            "seen", F.struct(F.col("fetched_at").alias("at"), "response_id", (-F.col("pos")).alias("place")))
        articles = sightings.groupBy("url").agg(
            F.max_by(F.struct(*NEWEST), "seen").alias("newest"), F.max("seen").alias("seen"), F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"), F.count_distinct("response_id").alias("responses"))
        rows = articles.withColumn("kind", F.lit("article")).unionByName(
            new.select("response_id").distinct().withColumn("kind", F.lit("response")), allowMissingColumns=True)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind")
         .parquet(f"{self.path}/merge={number}"))

    def read(self) -> DataFrame:
        """One row for each url, the newest sighting's values with their nulls."""
        merged = self.load("article", ARTICLES).groupBy("url").agg(
            F.max_by("newest", "seen").alias("newest"), F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"), F.sum("responses").alias("responses"))
        return merged.select("url", "newest.*", "first_seen", "last_seen", "responses")
