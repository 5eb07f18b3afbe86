"""Quality rules: counts of every text, and how much it looks like trusted text.

The verdict compares two multinomials over hashed word n-grams (one and two
words): one fitted on trusted documents, one on the whole raw corpus. A
document's log-likelihood ratio, divided by its number of n-grams, must reach
a threshold that almost every trusted document reaches. Every document gets a
verdict; there is no random keeping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.labelled import sample_per_class
from candlewick.llm.text_batches import Words, blocks, bound_arrow_batches, words_of
from candlewick.sources.tables import read_table

BUCKETS = 1 << 14  # hashed n-grams are counted in so many cells
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WORD_SPACE = " \t\n\v\f\r"

RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, log_ratio double")


def cells_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Cell and text number of every one- and two-word gram."""
    pairs, first = words.grams(2)
    cells = np.concatenate((words.hashes, pairs)) % np.uint64(BUCKETS)
    return cells.astype(np.int64), np.concatenate((words.text, words.text[first]))


def count_cells(docs: DataFrame, trusted_ids: np.ndarray) -> DataFrame:
    """Per cell: n-grams in all documents and in the trusted ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for block in blocks(batches):
            cells, text = cells_of(words_of(block.column("text")))
            trusted = np.isin(block.column("doc_id").to_numpy(zero_copy_only=False), trusted_ids)
            totals[0] += np.bincount(cells, minlength=BUCKETS)
            totals[1] += np.bincount(cells[trusted[text]], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, totals)], ["cell", "raw", "trusted"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "cell long, raw long, trusted long")
    return counted.groupBy("cell").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))


def log_ratios(counts: DataFrame, smoothing: float = 1.0) -> np.ndarray:
    """Per cell, the log of its trusted share over its raw share (``BUCKETS`` numbers)."""
    table = np.zeros((2, BUCKETS))
    for cell, raw, trusted in counts.collect():
        table[:, cell] = raw, trusted
    shares = (table + smoothing) / (table.sum(axis=1, keepdims=True) + smoothing * BUCKETS)
    return np.log(shares[1]) - np.log(shares[0])


def repeated_window_words(words: Words, window: int = 3) -> np.ndarray:
    """Per text, words in windows that occur at least twice in that text."""
    import pandas as pd

    codes, first = words.grams(window)
    own = codes + words.text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    twice = first[pd.Series(own).duplicated(keep=False).to_numpy()]
    inside = np.zeros(len(words.text), bool)
    for k in range(window):
        inside[twice + k] = True
    return np.bincount(words.text[inside], minlength=words.n_texts)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(WORD_SPACE)]
    return len(lines) - len(set(lines))


def score_documents(docs: DataFrame, ratios: np.ndarray, threshold: float) -> DataFrame:
    """The counts of every text, the base rules' result and the verdict."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = block.column("text")
            words = words_of(texts)
            n_words = words.counts()
            lead = (words.raw & 0xC0) != 0x80
            spaces = np.isin(words.raw, list(WORD_SPACE.encode()))
            repeats = repeated_window_words(words)
            cells, text = cells_of(words)
            grams = np.bincount(text, minlength=words.n_texts)
            ratio = np.bincount(text, ratios[cells], words.n_texts) / np.maximum(grams, 1)
            failed = (n_words < 50) | (100 * repeats > 50 * n_words)
            columns = [n_words, words.totals(lead & ~spaces), words.totals(SYMBOLS[words.raw]),
                       np.array([repeated_lines(t) for t in texts.to_pylist()], np.int64), repeats,
                       failed, ~failed & (ratio >= threshold), ratio]
            names = [part.split()[0] for part in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), *map(pa.array, columns)], names)

    return docs.select("doc_id", "text").mapInArrow(score, RESULT)


def judge_quality(docs: DataFrame, trusted: DataFrame, trusted_docs: int = 20_000,
                  threshold: float = -0.07) -> DataFrame:
    """Base rules and log-ratio verdict for every document (doc_id, text).

    ``trusted`` lists trusted documents (doc_id); the trusted multinomial is
    fitted on at most about ``trusted_docs`` of them, the raw one on all
    documents. Null and empty texts have no words and fail the base rules;
    repeated rows are judged each; an empty table gives no rows; columns other
    than doc_id and text are not read. Without trusted documents both
    multinomials differ only by smoothing, and the threshold decides alone.
    """
    bound_arrow_batches(docs.sparkSession)
    chosen = sample_per_class(trusted.select("doc_id", F.lit(1).alias("good")), "doc_id", "good", trusted_docs)
    ids = np.array([row[0] for row in chosen.select("doc_id").collect()], np.int64)
    return score_documents(docs, log_ratios(count_cells(docs, ids)), threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every row of ``documents``; documents labelled good are the trusted ones."""
    labels = read_table(spark, data_dir, "labels")
    return judge_quality(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))
