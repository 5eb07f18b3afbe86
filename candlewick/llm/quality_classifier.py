"""Quality classifier: a support vector machine over naive Bayes features.

A text becomes the set of its hashed n-grams: words, word endings, and runs of
word shapes (case, trailing symbols, repeats of the word before). Each n-gram
indicator is scaled by its class log-count ratio, as naive Bayes would weigh
it, and a linear hinge-loss model is fitted on the scaled indicators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import linear_svm
from candlewick.llm.labelled import fold, sample_per_class
from candlewick.llm.text_batches import Words, blocks, bound_arrow_batches, scramble, words_of
from candlewick.sources.tables import read_table

CELLS = 1 << 18
SHAPE_RUN = 5  # longest run of word shapes
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
MARK = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"()-?"])
RESULT = "doc_id long, held_out boolean, score double, predicted int"


def shapes(words: Words) -> np.ndarray:
    """A small number for each word: upper case, symbols, same as one of the two words before."""
    if not len(words.starts):
        return np.empty(0, np.uint64)
    last = np.maximum(words.ends - 2, words.starts)
    upper = UPPER[words.raw[words.starts]].astype(np.uint64) + UPPER[words.raw[last]]
    mark = MARK[words.raw[words.ends - 1]].astype(np.uint64)
    again = np.zeros(len(words.starts), np.uint64)
    for back in (1, 2):
        if len(again) > back:
            again[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (words.text[back:] == words.text[:-back])
    return upper + np.uint64(3) * mark + np.uint64(6) * again


def indicators(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The different n-gram cells of each text: text number and cell."""
    tail = np.zeros(len(words.starts), np.uint64)
    for back in (1, 2, 3):
        at = words.ends - back
        tail = tail * np.uint64(256) + np.where(at >= words.starts, words.raw[np.maximum(at, 0)], 0).astype(np.uint64)
    codes, text = [words.hashes, scramble(tail + np.uint64(1 << 40))], [words.text, words.text]
    shape = Words(words.raw, words.offsets, words.starts, words.ends, words.text, shapes(words))
    for size in range(1, SHAPE_RUN + 1):
        grams, first = shape.grams(size)
        codes.append(scramble(grams + np.uint64(size << 50)))
        text.append(words.text[first])
    cells = np.concatenate([c % np.uint64(CELLS) for c in codes]).astype(np.int64)
    own = pd.unique(np.concatenate(text) * CELLS + cells)
    return own // CELLS, own % CELLS


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def scores(self, words: Words) -> np.ndarray:
        text, cells = indicators(words)
        n = np.bincount(text, minlength=words.n_texts)
        margin = np.bincount(text, self.weights[cells], words.n_texts) / np.sqrt(np.maximum(n, 1)) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50)))


def training_rows(docs: DataFrame) -> linear_svm.Rows:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = words_of(block.column("text"))
            text, cells = indicators(words)
            order = np.argsort(text, kind="stable")
            n = np.bincount(text, minlength=words.n_texts)
            bounds = pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32())
            values = np.repeat(1 / np.sqrt(np.maximum(n, 1)), n).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [block.column("label"), pa.ListArray.from_arrays(bounds, pa.array(cells[order].astype(np.int32))),
                 pa.ListArray.from_arrays(bounds, pa.array(values))], ["label", "cells", "values"])

    return linear_svm.gather_rows(docs.mapInArrow(features, "label int, cells array<int>, values array<float>"))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> QualityModel:
    """Fit on about ``per_class`` texts of each class of ``labels`` (doc_id, quality 0 or 1)."""
    chosen = sample_per_class(labels.where("quality in (0, 1)"), "doc_id", "quality", per_class)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = training_rows(sample.select(F.col("quality").cast("int").alias("label"), "text"))
    good = np.array(rows.labels, int) == 1
    if not good.any() or good.all():
        return QualityModel(np.zeros(CELLS), 0.0, 1.0, 30.0 if good.any() else 0.0)
    owner = np.repeat(good, np.diff(rows.bounds))
    seen = [np.bincount(rows.cells[owner == side], minlength=CELLS) + 1.0 for side in (True, False)]
    ratio = np.log(seen[0] / seen[0].sum()) - np.log(seen[1] / seen[1].sum())
    rows.values = (rows.values * ratio[rows.cells]).astype(np.float32)
    spare = np.arange(len(good)) % 4 == 3
    if min(good[spare].sum(), (~good[spare]).sum(), good[~spare].sum(), (~good[~spare]).sum()) < 5:
        spare[:] = False
    weights = linear_svm.fit(rows, np.flatnonzero(~spare), good[~spare], CELLS)
    judged = spare if spare.any() else ~spare
    slope, shift = linear_svm.calibrate(linear_svm.margins(rows, np.flatnonzero(judged), weights), good[judged])
    return QualityModel(weights[:-1] * ratio, float(weights[-1]), slope, shift)


def score_quality(docs: DataFrame, labels: DataFrame, accept: float = 0.3) -> DataFrame:
    """Chance that each text of (doc_id, text) is of good quality.

    Learns from ``labels`` (doc_id, quality) outside the held-out fifth. Null
    and empty texts have no n-grams and get the score that the model's bias
    gives; repeated rows are scored each; an empty table gives no rows; other
    columns are not read. Without labels of both classes every text gets the
    same score.
    """
    bound_arrow_batches(docs.sparkSession)
    model = fit_quality(docs, labels.where(fold("doc_id", 5) != 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            scores = model.scores(words_of(block.column("text")))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("held_out"), pa.array(scores), pa.array((scores >= accept).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out")).mapInArrow(score, RESULT)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents`` for quality, as ``labels.quality`` marks it."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
