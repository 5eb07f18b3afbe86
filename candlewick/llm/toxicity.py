"""Toxicity: a weighted lexicon found in folded text by an Aho-Corasick automaton.

Folding lowers the case, maps look-alike letters to plain ones and undoes digit
substitutions, so ``ｉｄ1от`` reads ``idiot``. The lexicon starts from a short
list of insults; labelled documents add words and word stems that set toxic
texts apart, and weigh them. Matches inside an exception phrase don't count.
The weight found, damped by text length, becomes a score between 0 and 1.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.labelled import fold, sample_per_class
from candlewick.llm.linear_svm import calibrate
from candlewick.llm.text_batches import blocks, bound_arrow_batches
from candlewick.sources.tables import read_table

# Insults known before any label is seen.
INSULTS = ("asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "fucker", "idiot", "imbecile",
           "jackass", "loser", "moron", "pathetic", "retard", "scum", "scumbag", "shithead", "stupid", "trash",
           "worthless", "arschloch", "wichser", "dummkopf", "connard", "salope", "abruti", "cabron", "gilipollas", "pendejo")
# Harmless phrases that hold a word of the lexicon.
EXCEPTIONS = ("clown fish", "clown nose", "pathetic fallacy", "scum line", "sore loser", "pond scum", "trash bag",
              "trash bin", "trash can", "trash collection", "trash day")
# Letters of other scripts that look like a Latin letter.
LOOK_ALIKE = dict(zip("авеіјкмнорстухѕԁɡαβεικνορτυχ", "abeijkmhopctyxsdgabeikvoptux", strict=True))
DIGITS = str.maketrans("013457@$!", "oieastasi")
DIGIT_RUN = re.compile(r"[013457@$!]+(?=[a-z])")
FOLDS = {ord(a): b for a, b in LOOK_ALIKE.items()}
for _code in (*range(0xC0, 0x250), *range(0xFF21, 0xFF5B)):
    _plain = "".join(c for c in unicodedata.normalize("NFKD", chr(_code)) if not unicodedata.combining(c)).lower()
    if _plain.isascii() and _plain != chr(_code):
        FOLDS[_code] = _plain

WORD = re.compile("[a-z]+")
SHORTEST_STEM, LONGEST_STEM = 4, 12
RESULT = "doc_id long, held_out boolean, score double, predicted int"


def folded(text: str) -> str:
    """Lower-case text with look-alike letters and digit substitutions undone."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(FOLDS)
    return DIGIT_RUN.sub(lambda run: run[0].translate(DIGITS), text)


@dataclass
class Lexicon:
    """Weights of entries; one that ends in a space is a whole word, any other starts a word."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 4.0
    shift: float = -2.0

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry.rstrip(), (len(entry.rstrip()), entry.endswith(" "), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), True, None))
        if len(found):
            found.make_automaton()
        return found

    def weigh(self, automaton, text: str) -> float:
        """Weight of all matches in a folded text over the log of its length."""
        hits, harmless = [], []
        for end, (size, whole, weight) in automaton.iter(text) if len(automaton) else ():
            start = end - size + 1
            if start and text[start - 1].isalpha() or whole and text[end + 1:end + 2].isalpha():
                continue
            (harmless if weight is None else hits).append((start, end, weight))
        total = sum(w for a, b, w in hits if not any(c <= a and b <= d for c, d, _ in harmless))
        return total / (1 + np.log1p(len(text) / 1000))


def entries_of(text: str) -> set[str]:
    """Words of a folded text and the stems they start with."""
    words = {w for w in WORD.findall(text) if len(w) >= SHORTEST_STEM}
    return {w[:n] for w in words for n in range(SHORTEST_STEM, min(len(w), LONGEST_STEM) + 1)} | {w + " " for w in words}


def entry_counts(sample: DataFrame) -> DataFrame:
    """For each word and stem, the texts of (label, text) that hold it: toxic ones and others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            seen = (Counter(), Counter())
            for label, text in zip(block.column("label").to_pylist(), block.column("text").to_pylist(), strict=True):
                seen[label].update(entries_of(folded(text)))
            entries = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries, pa.string()), *(pa.array([s[e] for e in entries], pa.int64()) for s in seen)],
                ["entry", "others", "toxic"])

    counted = sample.mapInArrow(count, "entry string, others long, toxic long")
    return counted.groupBy("entry").agg(F.sum("others").alias("others"), F.sum("toxic").alias("toxic"))


def evidence(toxic, others, n_toxic: int, n_others: int, log):
    """Log-likelihood ratio of an entry's counts against equal rates in both classes."""
    share = n_toxic / (n_toxic + n_others)
    return 2 * (toxic * log((toxic + 1e-9) / ((toxic + others) * share + 1e-9))
                + others * log((others + 1e-9) / ((toxic + others) * (1 - share) + 1e-9)))


def likely_entries(counts: DataFrame, n_toxic: int, n_others: int) -> tuple[list[str], float]:
    """All entries that tell more than chance could, and the evidence that chance alone could reach."""
    counts = counts.where("toxic + others >= 3")
    chance = 2 * float(np.log(max(counts.count(), 2)))
    told = counts.withColumn("evidence", evidence(F.col("toxic"), F.col("others"), n_toxic, n_others, F.log))
    told = told.where((F.col("evidence") > chance) & (F.col("toxic") * n_others > 8 * F.col("others") * n_toxic))
    return [row.entry for row in told.select("entry").collect()], chance


def explaining_entries(sample: DataFrame, likely: list[str], chance: float) -> dict[str, float]:
    """Entries that each explain toxic texts which no stronger entry explains, with log-odds as weights.

    Words that merely stand near an insult in copied texts explain nothing
    more and drop out. Of equals the longest is taken, so a word is not
    replaced by its beginning.
    """
    number = {entry: i for i, entry in enumerate(sorted(likely, key=lambda e: (-len(e), e)))}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = [[number[e] for e in entries_of(folded(text)) & number.keys()] for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(found, pa.list_(pa.int32()))], ["label", "found"])

    rows = sample.mapInArrow(match, "label int, found array<int>").toPandas()
    text = np.repeat(np.arange(len(rows)), rows.found.map(len).to_numpy(int))
    entry = np.concatenate([np.empty(0, int), *rows.found]).astype(int)

    def held(among: np.ndarray) -> np.ndarray:
        return np.bincount(entry[among[text]], minlength=len(number))

    toxic, names, chosen = rows.label.to_numpy() == 1, list(number), {}
    totals = held(toxic), held(~toxic)
    left = np.ones(len(rows), bool)
    while number and (left & toxic).any():
        new, wrong = held(left & toxic), held(left & ~toxic)
        told = np.where(new * (~toxic).sum() > 8 * wrong * toxic.sum(),
                        evidence(new, wrong, (left & toxic).sum(), max((left & ~toxic).sum(), 1), np.log), 0)
        best = int(told.argmax())
        if told[best] <= chance or new[best] < 3:
            break
        odds = np.log((totals[0][best] + 0.5) / toxic.sum()) - np.log((totals[1][best] + 0.5) / max((~toxic).sum(), 1))
        chosen[names[best]] = float(min(odds, 6.0))
        left[text[entry == best]] = False
    return chosen


def fit_lexicon(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> Lexicon:
    """Weigh a lexicon on about ``per_class`` texts of each class of ``labels`` (doc_id, toxic 0 or 1)."""
    chosen = sample_per_class(labels.where("toxic in (0, 1)"), "doc_id", "toxic", per_class)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = sample.select(F.col("toxic").cast("int").alias("label"), "text")
    sizes = {row[0]: row[1] for row in chosen.groupBy("toxic").count().collect()}
    weights = {word + " ": 3.0 for word in INSULTS}
    if not (sizes.get(0) and sizes.get(1)):
        return Lexicon(weights)
    told = explaining_entries(sample, *likely_entries(entry_counts(sample), sizes[1], sizes[0]))
    weights = {e: w for e, w in weights.items() if not any(e.startswith(t) for t in told)} | told
    lexicon = Lexicon(weights)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for block in blocks(batches):
            found = [lexicon.weigh(automaton, folded(text)) for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(found, pa.float64())], ["label", "weight"])

    weighed = sample.mapInArrow(weigh, "label int, weight double").toPandas()
    if weighed.label.nunique() == 2:
        lexicon.slope, lexicon.shift = calibrate(weighed.weight.to_numpy(), weighed.label.to_numpy() == 1)
    return lexicon


def score_toxicity(docs: DataFrame, labels: DataFrame, flag: float = 0.7) -> DataFrame:
    """Chance that each text of (doc_id, text) is toxic.

    Learns from ``labels`` (doc_id, toxic) outside the held-out third. Null and
    empty texts hold no match and get the lowest score; repeated rows are
    scored each; an empty table gives no rows; other columns are not read.
    Without labels of both classes the built-in insults decide.
    """
    bound_arrow_batches(docs.sparkSession)
    lexicon = fit_lexicon(docs, labels.where(fold("doc_id", 3) != 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for block in blocks(batches):
            weight = np.array([lexicon.weigh(automaton, folded(text)) for text in block.column("text").to_pylist()])
            scores = 1 / (1 + np.exp(-np.clip(lexicon.slope * weight + lexicon.shift, -50, 50)))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("held_out"), pa.array(scores), pa.array((scores >= flag).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out")).mapInArrow(score, RESULT)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents`` for toxicity, as ``labels.toxic`` marks it."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
