"""How much the sources of each language differ in their words.

Each partition folds whole documents into stripes: for a language and a term,
how many documents hold it and how often each source uses it. Full stripes are
handed on and started anew, and Spark merges them by language and term. A
merged stripe holds all that its term adds to any divergence, so the second
pass reads each stripe once and never pairs up documents or terms.

The divergence of two sources is triangular discrimination of their smoothed
term shares, ``(p - q)**2 / (p + q)``, in whole units of 1e-9.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.text_batches import blocks, bound_arrow_batches
from candlewick.session import materialize
from candlewick.sources.tables import read_table

# Terms are runs of ASCII letters and of anything beyond ASCII; only A-Z are lower-cased.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))
MAX_ENTRIES = 1_000_000  # counts that a partition holds before it hands its stripes on
ROWS_AT_ONCE = 1 << 12  # stripes whose divergences are computed together
DOCUMENTS = ""  # stands for the documents themselves among the terms

PARTIAL = "lang string, term string, source string, n long"
DIVERGENCE = "lang string, source string, part string, item string, value long"


class Stripes:
    """Counts of terms by language and source, and of documents by language and term."""

    def __init__(self) -> None:
        self.by_source: dict[tuple[str, str], Counter] = defaultdict(Counter)
        self.documents: dict[str, Counter] = defaultdict(Counter)

    def add(self, text: str, lang: str, source: str) -> None:
        terms = text.encode().translate(LETTERS).split()
        used = self.by_source[lang, source]
        used[b""] += 1
        used.update(terms)
        self.documents[lang].update(set(terms))

    def __len__(self) -> int:
        return sum(map(len, self.by_source.values())) + sum(map(len, self.documents.values()))

    def batches(self) -> Iterator[pa.RecordBatch]:
        """One row for each count; a null source stands for the number of documents."""
        counts = [*self.by_source.items(), *(((lang, None), terms) for lang, terms in self.documents.items())]
        for (lang, source), terms in counts:
            size = len(terms)
            names = [pa.array([name] * size, pa.string()) for name in (lang, source)]
            found = pa.array(terms.keys(), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([names[0], found, names[1], pa.array(terms.values(), pa.int64())],
                                             ["lang", "term", "source", "n"])


def fold_documents(docs: DataFrame) -> DataFrame:
    """Merged stripes: lang, term, its number of documents and its count in each source that has it.

    The row with the empty term counts the documents of each source instead.
    """
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = Stripes()
        for block in blocks(batches):
            for text, lang, source in zip(*(block.column(name).to_pylist() for name in ("text", "lang", "source")), strict=True):
                stripes.add(text, lang, source)
            if len(stripes) > MAX_ENTRIES:
                yield from stripes.batches()
                stripes = Stripes()
        yield from stripes.batches()

    read = docs.select("text", *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")))
    # Dealt by term once, so that both sums below need no further exchange.
    counted = read.mapInArrow(fold, PARTIAL).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    in_source = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    return counted.groupBy("lang", "term").agg(F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"),
                                               F.collect_list(in_source).alias("sources"))


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * counts / total)`` by long division, which stays exact where the product would overflow."""
    result, rest = np.divmod(counts, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        result = result * 1000 + digits
    return 1 + result


def discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Divergences:
    """Sums and best terms over the stripes of one language in one partition."""

    def __init__(self, sources: list[str], totals: list[int], terms: int, top: int):
        self.sources, self.top = sources, top
        self.place = {source: k for k, source in enumerate(sources)}
        self.total = np.array([*totals, sum(totals)], np.int64) + 2 * terms
        self.pairs = np.zeros((len(sources), len(sources)), np.int64)
        self.best: list[list[tuple[int, bytes]]] = [[] for _ in sources]

    def add(self, terms: list[str], counts: list[list[dict]]) -> None:
        """Take in stripes: each term's counts by source."""
        table = np.zeros((len(terms), len(self.sources) + 1), np.int64)
        for row, found in zip(table, counts, strict=True):
            for entry in found:
                row[self.place[entry["source"]]] = entry["n"]
        table[:, -1] = table.sum(axis=1)
        share = shares(table + 2, self.total)
        for k in range(len(self.sources)):
            self.pairs[k] += discrimination(share[:, k:k + 1], share[:, :-1]).sum(axis=0)
            over = np.flatnonzero((table[:, k] > 0) & (share[:, k] > share[:, -1]))
            values = discrimination(share[over, k], share[over, -1])
            if len(over) > self.top:
                kept = values >= np.partition(values, -self.top)[-self.top]
                over, values = over[kept], values[kept]
            found = [(-value, terms[at].encode()) for value, at in zip(values.tolist(), over.tolist(), strict=True)]
            self.best[k] = sorted(self.best[k] + found)[:self.top]

    def rows(self, lang: str) -> Iterator[tuple]:
        for k, source in enumerate(self.sources):
            yield from ((lang, source, "pair", other, int(value))
                        for other, value in zip(self.sources, self.pairs[k], strict=True) if other != source)
            yield from ((lang, source, "term", term.decode(), -value) for value, term in self.best[k])


def compare_sources(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Divergence of every two sources of a language, and each source's most telling terms.

    Takes documents (text, lang, source) and keeps, for each language, the terms
    in at least ``least_documents`` of its documents. Part ``pair`` has one row
    for each other source, with the divergence summed over all kept terms; part
    ``term`` has a source's ``top`` terms that it uses more than its language
    does. Ranks start at 1 and go by value, then by item.

    Nulls count as empty text, and empty lang and source are a language and a
    source like any other. Repeated rows are counted each. Sources without a
    kept term still have their pairs; an empty table gives no rows; other columns
    are not read. The totals of all sources pass through the driver: they are
    fewer than the pairs that the result lists.
    """
    bound_arrow_batches(docs.sparkSession)
    stripes = materialize(fold_documents(docs).where((F.col("documents") >= least_documents) | (F.col("term") == DOCUMENTS)), "stripes")
    kept = F.when(F.col("term") != DOCUMENTS, F.col("found.n"))
    totals = stripes.select("lang", "term", F.explode("sources").alias("found")).groupBy("lang", "found.source").agg(
        F.coalesce(F.sum(kept), F.lit(0)).alias("n")).orderBy("lang", "source").collect()
    terms = dict(stripes.where(F.col("term") != DOCUMENTS).groupBy("lang").count().collect())
    languages: dict[str, tuple[list[str], list[int]]] = defaultdict(lambda: ([], []))
    for lang, source, n in totals:
        languages[lang][0].append(source)
        languages[lang][1].append(n)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Divergences] = {}
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                if lang not in found:
                    found[lang] = Divergences(*languages[lang], terms.get(lang, 0), top)
                own = batch.filter(pc.and_(pc.equal(batch.column("lang"), lang), pc.not_equal(batch.column("term"), DOCUMENTS)))
                for first in range(0, own.num_rows, ROWS_AT_ONCE):
                    part = own.slice(first, ROWS_AT_ONCE)
                    found[lang].add(part.column("term").to_pylist(), part.column("sources").to_pylist())
        rows = [row for lang, sums in found.items() for row in sums.rows(lang)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)],
                                             [part.split()[0] for part in DIVERGENCE.split(", ")])

    # A term lies in one partition, so adding up changes only the pairs.
    summed = stripes.select("lang", "term", "sources").mapInArrow(compare, DIVERGENCE).groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return summed.withColumn("rank", place.cast("int")).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of every language in ``documents``."""
    return compare_sources(read_table(spark, data_dir, "documents"))
