"""From raw documents to a weighted training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written and read again before the next stage. The first four return the columns of
``documents``; the last adds how often each document should be seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.decontaminate import find_benchmark_leaks
from candlewick.llm.language_id import detect_language
from candlewick.llm.mixing import LANGUAGE_WEIGHTS, rated_rows
from candlewick.llm.near_dedup import near_duplicates
from candlewick.llm.quality_classifier import score_quality
from candlewick.session import materialize
from candlewick.sources.tables import read_table

LEAST_SURE = 0.5  # chance of the predicted language from which a document stays


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, and those in none of the known languages.

    The latter fit no language better than all others together.
    """
    rejected = detect_language(docs).where(F.expr("lang_pred = 'und'") | (F.col("score") < LEAST_SURE)).select("doc_id")
    return docs.join(materialize(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    rejected = score_quality(docs, read_table(spark, data_dir, "labels")).where("predicted = 0").select("doc_id")
    return docs.join(materialize(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, and one row of it.

    Of rows that repeat an id, the one stays that sorts last by text and then by the other columns.
    """
    rejected = near_duplicates(docs).where("doc_id != class_id").select("doc_id")
    kept = docs.join(materialize(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)
    # Only repeated rows are grouped, so that the other texts need no shuffle.
    repeated = materialize(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated")
    ordered = F.struct("text", *(name for name in docs.columns if name != "text"))
    last = kept.join(repeated, "doc_id").groupBy("doc_id").agg(F.max(ordered).alias("row")).select("row.*")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(last).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also with other names or numbers."""
    rejected = find_benchmark_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(materialize(rejected, "rejected"), "doc_id", "left_anti").select(docs.columns)


def weigh_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's rate and number of copies, which bring the languages to their target shares.

    Both replace columns of the same name.
    """
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in ("rate", "copies")]
    return rated_rows(docs, LANGUAGE_WEIGHTS).select(*kept, "rate", "copies")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_class),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", weigh_languages),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
