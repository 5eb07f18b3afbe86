"""Alignment of the tokens that two tokenizers cut from the same texts.

Both token sequences of a text cover the same bytes. Byte offsets where a token
ends in both cut them into groups; every stretch between two neighbouring ends
links one token of each side. Statistics trained on one vocabulary can be
carried to another along these links, weighted by how often two ids meet.

The work on texts is done on Arrow columns, a block of documents at a time:
token lists are flattened, running sums of token lengths inside each document
give ends, and a join on document and end merges the two sides. Each block also
counts its own id pairs. Spark adds these counts up over the corpus and deals
them back to the blocks, so no task holds the counts of the whole corpus.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.text_batches import blocks, bound_arrow_batches
from candlewick.session import materialize
from candlewick.sources.tables import read_table

# Neither tokenizer joins a space to the character before it, unless that is
# white space too. So texts can be cut there, and each different span is
# encoded once for all its occurrences in a block.
SPAN = re.compile(r"\s+\S*(?:[^\S ]\s*\S*)*")
# How the byte-level vocabulary splits texts before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_START = "▁"  # stands for a space in pieces
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
SIDE = 1 << 20  # more than any token id
PLACE = 1 << 32  # more than any byte offset in one text

ALIGNED = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>, "
           "pairs array<long>, times array<long>")
RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


@lru_cache(maxsize=1)
def byte_level_encoding(ranks: bytes):
    """A byte-level encoding and the length in bytes of each of its tokens.

    ``ranks`` holds one line for each token: its bytes in base 64, and its id.
    """
    from tiktoken import Encoding

    ids = {base64.b64decode(token): int(number) for token, number in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(ids.values()) + 1, np.int64)
    sizes[list(ids.values())] = [len(token) for token in ids]
    return Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={}), sizes


@lru_cache(maxsize=1)
def piece_tokenizer(model: bytes):
    """A piece tokenizer, the bytes of each of its pieces and the piece for a space."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_proto=model)
    pieces = []
    for piece in tokenizer.id_to_piece(list(range(tokenizer.vocab_size()))):
        one = BYTE_PIECE.fullmatch(piece)
        pieces.append(bytes([int(one[1], 16)]) if one else piece.replace(WORD_START, " ").encode())
    return tokenizer, pieces, tokenizer.piece_to_id(WORD_START)


@dataclass
class Side:
    """One tokenizer's tokens over all texts of a block: ids, and each one's text and end."""

    ids: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, tokens: pa.ListArray, spans: pa.Array, text_of_span: np.ndarray, sizes: np.ndarray) -> Side:
        """Deal the token lists of different spans to the spans of the texts, and add up lengths inside each text."""
        dealt = tokens.take(spans)
        ids = pc.list_flatten(dealt).to_numpy(zero_copy_only=False)
        text = text_of_span[pc.list_parent_indices(dealt).to_numpy(zero_copy_only=False)]
        ends = np.cumsum(sizes[ids])
        before = np.concatenate(([0], ends))[np.searchsorted(text, np.arange(text[-1] + 1))] if len(text) else ends
        return cls(ids, text * PLACE + ends - before[text])


def encode_spans(texts: list[str], ranks: bytes, model: bytes) -> tuple[Side, Side]:
    """Both sides' tokens of all texts; texts that the pieces do not spell out exactly have none."""
    first, first_sizes = byte_level_encoding(ranks)
    second, pieces, space = piece_tokenizer(model)
    found = [SPAN.findall(" " + text) if text else [] for text in texts]
    text_of_span = np.repeat(np.arange(len(texts)), [len(spans) for spans in found])
    coded = pa.array([span for spans in found for span in spans], pa.large_string()).dictionary_encode()
    spans, different = coded.indices, coded.dictionary.to_pylist()
    a = [first.encode_ordinary(span) for span in different]
    b = second.encode([span[1:] for span in different], num_threads=1) if different else []
    b = [ids or [space] for ids in b]  # a span of one space has no text after it
    spelled = np.array([b"".join([pieces[i] for i in ids]) == span.encode() for ids, span in zip(b, different, strict=True)], bool)
    failed = np.zeros(len(texts), bool)
    failed[text_of_span[~spelled[spans.to_numpy()]]] = True
    kept = ~failed[text_of_span]
    spans, text_of_span = spans.filter(pa.array(kept)), text_of_span[kept]
    lists = pa.large_list(pa.int32())
    return (Side.of(pa.array(a, lists), spans, text_of_span, first_sizes),
            Side.of(pa.array(b, lists), spans, text_of_span, np.array([len(piece) for piece in pieces])))


def group_texts(a: Side, b: Side, group_a: np.ndarray, group_b: np.ndarray, n_texts: int) -> list[str]:
    """Per text, its groups as ``a1,a2|b1;a3|b2,b3``."""
    size = len(a.ids) + len(b.ids)
    ids, follows = np.empty(size, np.int64), np.empty(size, np.int64)
    at_a = np.arange(len(a.ids)) + np.searchsorted(group_b, group_a)
    at_b = np.arange(len(b.ids)) + np.searchsorted(group_a, group_b, "right")
    ids[at_a], ids[at_b] = a.ids, b.ids
    follows[at_a], follows[at_b] = group_a * 2, group_b * 2 + 1
    step = np.diff(follows, append=-1)
    # Inside a side the step is 0, from one side to the other 1 and from the last side to the next group 1 as well.
    marks = np.where(step == 0, 0, np.where(follows % 2 == 0, 1, 2))
    text = np.empty(size, np.int64)
    text[at_a], text[at_b] = a.keys // PLACE, b.keys // PLACE
    marks[np.diff(text, append=-1) != 0] = 3
    written = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(marks)), "")
    bounds = np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(bounds, written), "").to_pylist()


def align_block(block: pa.RecordBatch, number: int, ranks: bytes, model: bytes) -> pa.RecordBatch:
    """One row for each document of a block, then one with the block's id pairs and their counts."""
    n_texts = block.num_rows
    a, b = encode_spans(block.column("text").to_pylist(), ranks, model)
    sides = [pa.table({"key": side.keys, name: np.ones(len(side.keys), bool)}) for side, name in ((a, "in_a"), (b, "in_b"))]
    merged = sides[0].join(sides[1], keys="key", join_type="full outer").sort_by("key")
    keys = merged["key"].to_numpy()
    in_a, in_b = (merged[name].is_valid().to_numpy() for name in ("in_a", "in_b"))
    common = in_a & in_b
    # Of each stretch between two ends: how many tokens, and how many groups, ended before it.
    link_a, link_b, group = (np.cumsum(flags) - flags for flags in (in_a, in_b, common))
    pairs = pa.table({"pair": a.ids[link_a].astype(np.int64) * SIDE + b.ids[link_b]})
    counted = pairs.group_by("pair").aggregate([([], "count_all")]).sort_by("pair")
    different = counted["pair"].to_numpy()
    links = np.searchsorted(different, pairs["pair"].to_numpy()).astype(np.int32)
    text = keys // PLACE
    bounds = np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)
    written = group_texts(a, b, group[in_a], group[in_b], n_texts)
    hashes = [hashlib.sha256(line.encode()).hexdigest() if line else "" for line in written]

    def per_text(numbers: np.ndarray) -> pa.Array:
        return pa.array([*np.bincount(numbers, minlength=n_texts).tolist(), None], pa.int64())

    columns = [pa.array(np.full(n_texts + 1, number)), pa.concat_arrays([block.column("doc_id"), pa.nulls(1, pa.int64())]),
               per_text(text[in_a]), per_text(text[in_b]), per_text(text[common]), pa.array([*hashes, None], pa.string()),
               pa.ListArray.from_arrays(np.append(bounds, bounds[-1]), pa.array(links)),
               pa.array([*[None] * n_texts, different], pa.list_(pa.int64())),
               pa.array([*[None] * n_texts, counted["count_all"].to_numpy()], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in ALIGNED.split(", ")])


def count_links(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Finish the documents of one block, given the corpus-wide counts of its id pairs in order."""
    order = np.argsort(counts["pos"].to_numpy())
    total, best = counts["total"].to_numpy()[order], counts["best"].to_numpy()[order]
    lists = documents["links"].combine_chunks()
    links = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    n_links = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(n_links)

    def per_text(values: np.ndarray) -> np.ndarray:
        running = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return running[ends] - running[ends - n_links]

    columns = {name: documents[name] for name in ("doc_id", "n_a", "n_b", "n_groups")}
    columns |= {"n_links": n_links, "n_best": per_text(best[links]), "count_sum": per_text(total[links]),
                "groups_sha256": documents["groups_sha256"]}
    return pa.table(columns)


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """Token counts, groups and links of every document (doc_id, text) under two tokenizers.

    ``ranks`` is the content of a byte-level vocabulary's rank file, side a;
    ``model`` that of a piece tokenizer's file, side b. Both encode a space and
    the text, special tokens' strings as plain text. ``n_best`` counts links
    whose id pair is the most frequent one of its b id in the corpus, ties
    included, ``count_sum`` adds up the corpus-wide counts of all links.

    Null and empty texts, and texts that the pieces do not spell out byte by
    byte, have zeros and an empty hash. Repeated rows are counted each; an empty
    table gives no rows; other columns are not read.
    """
    bound_arrow_batches(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, block in enumerate(blocks(batches)):
            yield align_block(block, first + number, ranks, model)

    aligned = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED), "alignment")
    found = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("pos", "found")).select(
        "block", "pos", F.col("found.pairs").alias("pair"), F.col("found.times").alias("times"))
    totals = found.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("id_b", F.col("pair") % SIDE)
    highest = totals.groupBy("id_b").agg(F.max("total").alias("highest"))
    judged = totals.join(highest, "id_b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    counts = found.join(judged, "pair").select(F.col("block").alias("counted"), "pos", "total", "best")
    return aligned.where("pairs is null").groupBy("block").cogroup(counts.groupBy("counted")).applyInArrow(count_links, RESULT)


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every row of ``documents``; tokenizer files lie in ``tokenizer_dir`` or ``TOKENIZER_DIR``."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return align_tokens(read_table(spark, data_dir, "documents"), (folder / "byte_bpe_50k.tiktoken").read_bytes(),
                        (folder / "piece_bpe_32k.model").read_bytes())
