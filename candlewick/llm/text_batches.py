"""Array helpers for whole texts that arrive as Arrow batches.

Texts are cut into words and hashed with a few numpy passes over the bytes of
many documents at once, so per-document work inside a task stays small. Words
are runs of anything but the white space characters U+0020 and U+0009-U+000D;
these are single bytes in UTF-8, so cutting bytes equals cutting characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BLOCK_BYTES = 2 << 20  # text handled at once; one longer text makes a block of its own
CHUNK_BYTES = 1 << 18  # span of one running hash sum

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)


def bound_arrow_batches(spark: SparkSession) -> None:
    """Keep Arrow batches small enough that long texts fit in a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``BLOCK_BYTES`` of text each; null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + BLOCK_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one entry more than texts)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def scramble(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes so that any of their bits can be used."""
    codes = (codes ^ (codes >> np.uint64(32))) * SCRAMBLE
    codes = (codes ^ (codes >> np.uint64(29))) * SCRAMBLE
    return codes ^ (codes >> np.uint64(32))


def powers(n: int, held: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2**64."""
    if len(held.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            held[name] = np.cumprod(steps, dtype=np.uint64)
    return held["up"], held["down"]


@dataclass
class Words:
    """Words of several texts: where each lies in ``raw``, its text's number and its hash."""

    raw: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    hashes: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the windows of ``n`` words that lie inside one text, and each one's first word."""
        if len(self.hashes) < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        size = len(self.hashes) - n + 1
        codes = self.hashes[:size].copy()
        for k in range(1, n):
            codes = codes * SCRAMBLE + self.hashes[k:k + size]
        first = np.flatnonzero(self.text[:size] == self.text[n - 1:])
        return scramble(codes[first]), first

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per byte over each text."""
        running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return running[self.offsets[1:]] - running[self.offsets[:-1]]


def words_of(texts: pa.Array) -> Words:
    """Cut texts into words and hash each word."""
    raw, offsets = text_bytes(texts)
    solid = ~WHITE_SPACE[raw]
    before, after = np.zeros_like(solid), np.zeros_like(solid)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]
    before[edges], after[edges - 1] = False, False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(raw, offsets, starts, ends, text, hash_spans(raw, starts, ends))


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from differences of one running sum."""
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK_BYTES, "right")))
        low, high = starts[i], ends[j - 1]
        up, down = powers(high - low + 1)
        running = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[raw[low:high]] * up[:high - low], out=running[1:])
        hashes[i:j] = (running[ends[i:j] - low] - running[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return scramble(hashes)
