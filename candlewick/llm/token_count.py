"""Exact token counts of whole texts, huge ones included.

A huge text is encoded in overlapping chunks. In the overlap, the tokens of the
earlier chunk may be wrong near its end, and those of the later one near its
start. The chunks are spliced where both end a token between two characters
that stand side by side in no piece of the vocabulary: no merge can ever reach
across such a place, so the tokens on either side do not depend on what lies
beyond it. Without such a place in the overlap, the earlier chunk is encoded
again with a wider one, up to the end of the text if need be.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.text_batches import blocks, bound_arrow_batches
from candlewick.sources.tables import read_table

CHUNK, OVERLAP = 1 << 16, 1 << 8  # characters
WORD_START = "▁"  # stands for a space in pieces
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")

RESULT = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class PieceCounter:
    """Counts the pieces of texts under one piece tokenizer."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=model)
        pieces = self.tokenizer.id_to_piece(list(range(self.tokenizer.vocab_size())))
        self.neighbours = {piece[k:k + 2] for piece in pieces for k in range(len(piece) - 1)}
        self.sizes = np.array([self.characters(piece) for piece in pieces])

    @staticmethod
    def characters(piece: str) -> int:
        """Characters a piece covers; of the bytes of one character, the first stands for it."""
        one = BYTE_PIECE.fullmatch(piece)
        return len(piece) if one is None else int(not 0x80 <= int(one[1], 16) < 0xC0)

    def ends(self, text: str, first: int, last: int) -> np.ndarray:
        """Where in ``text`` each token of the chunk from ``first`` to ``last`` ends."""
        covered = np.cumsum(self.sizes[self.tokenizer.encode(text[first:last])])
        return covered + (first - 1)  # the tokenizer puts a space before each chunk

    def splice(self, text: str, ends: np.ndarray, start: int, last: int, low: int) -> int | None:
        """The first of ``ends`` after ``low`` where the chunk from ``start`` ends a token too, for certain."""
        common = np.intersect1d(ends, self.ends(text, start, last))
        inside = common[(common > low) & (common < last)].tolist()
        return next((at for at in inside if text[at - 1:at + 1].replace(" ", WORD_START) not in self.neighbours), None)

    def count_long(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """Tokens of one text, encoded in chunks of ``chunk`` characters and an overlap."""
        total, first, counted = 0, 0, -1  # tokens that end at ``counted`` or before are in the total
        while True:
            at, width, start = None, overlap, first + chunk
            while at is None:
                last = min(start + width, len(text))
                ends = self.ends(text, first, last)
                if last == len(text):
                    return total + int((ends > counted).sum())
                at = self.splice(text, ends, start, last, max(start, counted))
                width *= 2
            total += int(((ends > counted) & (ends <= at)).sum())
            first, counted = start, at

    def count(self, texts: list[str]) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        short = [k for k, text in enumerate(texts) if len(text) <= CHUNK]
        if short:
            counts[short] = [len(tokens) for tokens in self.tokenizer.encode([texts[k] for k in short], num_threads=1)]
        for k in set(range(len(texts))).difference(short):
            counts[k] = self.count_long(texts[k])
        return counts


@lru_cache(maxsize=1)
def counter_of(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document (doc_id, text), and whether it has more than ``limit`` tokens.

    ``model`` is the content of a piece tokenizer's file. No begin, end or other
    special token is counted, and their strings in a text are plain text. Null
    texts count as empty, which have no token. Repeated rows are counted each; an
    empty table gives no rows; other columns are not read.
    """
    bound_arrow_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(model)
        for block in blocks(batches):
            texts = block.column("text")
            tokens = counter.count(texts.to_pylist())
            columns = [block.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in RESULT.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(count, RESULT)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of every row of ``documents``; the tokenizer's file lies in ``tokenizer_dir`` or ``TOKENIZER_DIR``."""
    model = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model.read_bytes())
