"""Language identification: first the language family, then the language.

Texts become shares of hashed letter n-grams. One linear support vector
machine per family picks the family; inside it, one machine for each two
languages votes. Only letters count, so figures, markup and shouting do not
change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import linear_svm
from candlewick.llm.labelled import fold, sample_per_class
from candlewick.llm.text_batches import blocks, bound_arrow_batches, text_bytes
from candlewick.sources.tables import read_table

# Families of common languages by ISO 639-1 code; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk"),
}
CELLS = 1 << 16
GRAMS = (2, 3, 4)  # bytes of folded text
SCALE = 10.0  # brings shares of n-grams to vectors of a length near one

# ASCII bytes that are not letters become a space; all other bytes stay.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 0x20
RESULT = "doc_id long, held_out boolean, lang_pred string, score double"


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of lower-case texts with one space for all that is between words, and each text's start."""
    raw, offsets = text_bytes(texts)
    raw = FOLDED[raw]
    gap = raw == 0x20
    kept = np.ones(len(raw), bool)
    kept[1:] = ~(gap[1:] & gap[:-1])
    running = np.concatenate(([0], np.cumsum(kept)))
    return raw[kept], running[offsets]


def gram_cells(raw: np.ndarray, size: int) -> np.ndarray:
    """The cell of the n-gram that starts at each byte."""
    code = np.full(max(len(raw) - size + 1, 0), size, np.uint32)
    for k in range(size):
        code = (code ^ raw[k:k + len(code)]) * np.uint32(0x01000193)
    return ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """Weights by n-gram cell: a column for each family, then one for each pair of languages in it."""

    families: list[str]
    members: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def decide(self, margins: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score of each row of margins."""
        chance = np.exp(np.clip(3 * margins[:, :len(self.families)], -60, 60))
        chance /= chance.sum(axis=1, keepdims=True)
        wins = 1 / (1 + np.exp(-np.clip(4 * margins[:, len(self.families):], -60, 60)))
        best, names, scores = chance.argmax(axis=1), [], np.empty(len(margins))
        for i, k in enumerate(best):
            own = self.members[self.families[k]]
            votes = {name: 1.0 for name in own}
            if len(own) > 1:
                votes = dict.fromkeys(own, 0.0)
                for column, (a, b) in enumerate(self.pairs):
                    if a in votes and b in votes:
                        votes[a] += wins[i, column] / (len(own) - 1)
                        votes[b] += (1 - wins[i, column]) / (len(own) - 1)
            names.append(max(own, key=votes.get))
            scores[i] = chance[i, k] * votes[names[-1]]
        return names, scores


def training_rows(docs: DataFrame) -> linear_svm.Rows:
    """Sparse n-gram shares of a bounded sample (label, text)."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            raw, offsets = letters(block.column("text"))
            cells, values = [], []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                found, n = np.unique(np.concatenate([gram_cells(raw[a:b], size) for size in GRAMS]), return_counts=True)
                cells.append(found.astype(np.int32))
                values.append((SCALE * n / max(n.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [block.column("label"), pa.array(cells, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
                ["label", "cells", "values"])

    return linear_svm.gather_rows(docs.mapInArrow(features, "label string, cells array<int>, values array<float>"))


def fit_languages(labelled: DataFrame, per_language: int = 1200) -> LanguageModel | None:
    """Fit on about ``per_language`` texts of each language of (doc_id, text, lang); none if there are none."""
    chosen = sample_per_class(labelled.where("text is not null"), "doc_id", "lang", per_language)
    sample = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = training_rows(sample.select(F.col("lang").alias("label"), F.lower("text").alias("text")))
    filled = np.flatnonzero(np.diff(rows.bounds) > 0)
    label = np.array([rows.labels[i] for i in filled], object)
    languages = sorted(set(label))
    if not languages:
        return None
    families = sorted({family(name) for name in languages})
    members = {f: [name for name in languages if family(name) == f] for f in families}
    own = np.array([family(name) for name in label], object)
    columns = [linear_svm.fit(rows, filled, own == f, CELLS, cost=30) for f in families]
    pairs = [pair for f in families for pair in combinations(members[f], 2)]
    for a, b in pairs:
        among = (label == a) | (label == b)
        columns.append(linear_svm.fit(rows, filled[among], label[among] == a, CELLS, cost=30))
    return LanguageModel(families, members, pairs, np.array(columns, np.float32))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language and score of every text of (doc_id, text, held_out)."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            raw, offsets = letters(block.column("text"))
            some = block.column("has_letter").to_numpy(zero_copy_only=False).astype(bool)
            names, scores = np.full(len(some), "und", object), np.zeros(len(some))
            if model and some.any():
                sums, total = np.zeros((some.sum(), len(model.weights))), np.zeros(some.sum())
                starts, ends = offsets[:-1][some], offsets[1:][some]
                for size in GRAMS:
                    # Each sum covers the n-grams that lie inside one text.
                    n = np.maximum(ends - starts - size + 1, 0)
                    spans = np.column_stack((starts, starts + n))[n > 0].ravel()
                    if len(spans):
                        cells = np.append(gram_cells(raw, size), 0)
                        for k, weights in enumerate(model.weights):
                            sums[n > 0, k] += np.add.reduceat(weights[cells], spans)[::2]
                    total += n
                margin = SCALE * sums / np.maximum(total, 1)[:, None] + model.weights[:, -1]
                names[some], scores[some] = model.decide(margin)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("held_out"), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "held_out", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    lowered = docs.select("doc_id", "held_out", F.lower("text").alias("text"), has_letter.alias("has_letter"))
    return lowered.mapInArrow(predict, RESULT)


def detect_language(docs: DataFrame) -> DataFrame:
    """Predict the language of every text of (doc_id, text, lang).

    Learns from texts with a known ``lang`` outside the held-out fifth. Null
    texts and texts without a letter give ``und`` with score 0, as does every
    text when no language is known. Repeated rows are predicted each, ties go
    to the first language by name, an empty table gives no rows, and columns
    other than the three are not read.
    """
    bound_arrow_batches(docs.sparkSession)
    model = fit_languages(docs.where((fold("doc_id", 5) != 0) & F.col("lang").isNotNull()))
    return identify(docs.select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out")), model)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every row of ``documents``."""
    return detect_language(read_table(spark, data_dir, "documents"))
