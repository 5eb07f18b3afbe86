"""Near-duplicate detection by BagMinHash signatures of word-shingle multisets.

A shingle that occurs w times covers the weight interval [0, w). Each of its
dyadic parts [0, 1), [1, 2), [2, 4) ... carries a Poisson process of points in
weight and time, seeded by the shingle and the part, so equal shingles meet
equal points in every document. A register keeps its earliest point below the
weight; two documents agree in a register with a probability equal to their
weighted Jaccard similarity.

Bands of registers tell which documents may have a near duplicate, and the
exact overlap of two multisets decides. Pairs are not spelled out inside a band
bucket. First each document meets one likely leader of another group, in several
turns, until hardly any groups join. So a large family becomes one group with a few
links for each text, and not with one for each pair.
Documents that still share a bucket with another group are then compared through
their rarest shingles: two texts that overlap enough must share one of these,
while a passage common to a large family brings nobody together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.llm.text_batches import Words, blocks, bound_arrow_batches, scramble, words_of
from candlewick.session import Scratch, materialize
from candlewick.sources.tables import read_table

SHINGLE = 5
BANDS, BAND_ROWS = 20, 5  # at a similarity of 0.8, a pair shares a band in 99.96 % of cases
MEMBERS_PER_TASK_KEY = 200  # documents compared with one copy of their leader
PARITY_BITS = 1024
NEAREST = 16  # earlier shingles by which a pair that has met before is known
LEADERS = 4  # documents of a bucket that a turn of the first comparison can choose from
FEW_LINKS = 50  # a turn that finds fewer is the last one
SIMILAR = 0.8
PLAUSIBLE = 70  # registers whose bits agree; at a similarity of 0.8, fewer do in 0.01 % of cases


def shingle_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each different shingle, sorted by text and hash."""
    codes, first = words.grams(SHINGLE)
    text = words.text[first]
    order = np.argsort(codes)
    order = order[np.argsort(text[order].astype(np.int32), kind="stable")]
    codes, text = codes[order], text[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return text[at], codes[at], np.diff(np.append(at, len(codes)))


def signatures(words: Words) -> np.ndarray:
    """The earliest point's time in each register; infinite for texts without a shingle."""
    size = BANDS * BAND_ROWS
    registers = np.full(words.n_texts * size, np.inf)
    text, codes, counts = shingle_counts(words)
    parts = [(text, codes, np.ones(len(text)), np.ones(len(text)))]
    low = 1
    while (more := np.flatnonzero(counts > low)).size:
        seed = scramble(codes[more] + np.uint64(low))
        parts.append((text[more], seed, np.full(len(more), float(low)), np.minimum((counts[more] - low) / low, 1.0)))
        low *= 2
    text, seed, width, room = (np.concatenate(column) for column in zip(*parts, strict=True))
    time, step = np.zeros(len(text)), np.zeros(1, np.uint64)
    while len(text):
        step += np.uint64(0x9E3779B97F4A7C15)
        draw = scramble(seed + step)
        time = time - np.log(((draw >> np.uint64(32)).astype(np.float64) + 0.5) / 2**32) / width
        place = scramble(draw)
        inside = (place >> np.uint64(32)).astype(np.float64) / 2**32 < room
        register = text * size + (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(registers, register[inside], time[inside])
        last = registers.reshape(-1, size).max(axis=1)
        alive = time < last[text]
        text, seed, width, room, time = text[alive], seed[alive], width[alive], room[alive], time[alive]
    return registers.reshape(-1, size)


def sketches(registers: np.ndarray) -> np.ndarray:
    """Two bits of each register, as two numbers for the first bits and two for the second."""
    codes = scramble(registers.view(np.uint64))
    bits = np.zeros((len(codes), 2, 128), np.uint8)
    for k in range(2):
        bits[:, k, :codes.shape[1]] = (codes >> np.uint64(k)) & np.uint64(1)
    return np.packbits(bits, axis=2).reshape(len(codes), 32).view(np.int64)


def agreement(a: Column, b: Column) -> Column:
    """The number of registers whose bits agree in two sketches."""
    apart = [a[k].bitwiseXOR(b[k]).bitwiseOR(a[k + 2].bitwiseXOR(b[k + 2])) for k in range(2)]
    return F.lit(BANDS * BAND_ROWS) - F.bit_count(apart[0]) - F.bit_count(apart[1])


def sign(docs: DataFrame) -> DataFrame:
    """For each document, a 128-bit hash of its text (of its id if it has no word), the keys of its bands and its sketch."""
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = signatures(words_of(block.column("text")))
            rows = found.view(np.uint64).reshape(len(found), BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
            for k in range(BAND_ROWS):
                keys = scramble(keys + rows[:, :, k])
            some = np.isfinite(found[:, 0])
            bounds = pa.array(np.concatenate(([0], np.cumsum(some * BANDS))), pa.int32())
            lists = pa.ListArray.from_arrays(bounds, pa.array(keys[some].view(np.int64).ravel()))
            fours = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * 4, pa.int32()), pa.array(sketches(found).ravel()))
            yield pa.RecordBatch.from_arrays(
                [*(block.column(name) for name in ("doc_id", "a", "b")), lists, fours], ["doc_id", "a", "b", "bands", "sketch"])

    worded = F.col("text").rlike(r"\S")
    keyed = docs.select("doc_id", "text", *(
        F.when(worded, F.xxhash64(F.lit(k), "text")).otherwise(F.xxhash64(F.lit(k), "doc_id")).alias(name) for k, name in enumerate("ab")))
    return keyed.mapInArrow(bands, "doc_id long, a long, b long, bands array<long>, sketch array<long>")


def unsettled(buckets: DataFrame) -> DataFrame:
    """Buckets (band, doc, part) that hold several groups."""
    mixed = buckets.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return buckets.join(mixed.select("band"), "band")


def leaders_by_bucket(buckets: DataFrame, sketched: DataFrame, turn: int = 0) -> DataFrame:
    """Rows (doc, part, pick): for each document, the most similar leader (same, part, doc) in each bucket, by sketch.

    A bucket's leaders are kept in one row. So a document gives at most one row
    for each of its buckets, however many documents these hold.
    """
    placed = buckets.join(sketched, "doc").withColumn("place", F.struct(F.xxhash64(F.lit(turn), "doc"), "doc"))
    rank = F.row_number().over(Window.partitionBy("band").orderBy("place"))
    leaders = placed.withColumn("rank", rank).where(F.col("rank") <= LEADERS).groupBy("band").agg(
        F.collect_list(F.struct("place", "part", "doc", "sketch")).alias("leaders"))
    picks = []
    for k in range(LEADERS):
        leader = F.get("leaders", F.lit(k))
        same = agreement(F.col("sketch"), leader["sketch"])
        # A member that comes before a leader is a leader itself, so this keeps each pair once.
        met = (leader["part"] != F.col("part")) & (leader["place"] < F.col("place")) & (same >= PLAUSIBLE)
        picks.append(F.when(met, F.struct(same.alias("same"), leader["part"].alias("part"), leader["doc"].alias("doc"))))
    return placed.join(leaders, "band").select("doc", "part", F.greatest(*picks).alias("pick")).where("pick is not null")


def likeliest_leaders(buckets: DataFrame, sketched: DataFrame, turn: int = 0) -> DataFrame:
    """Pairs (leader, leader_part, member, part): each document with the most similar leader of its buckets, by sketch.

    Leaders are drawn anew in each ``turn``, and a document only meets those of
    other groups. This settles most copies at little cost. It need not find every link.
    """
    met = leaders_by_bucket(buckets, sketched, turn)
    return met.groupBy("doc", "part").agg(F.max("pick").alias("pick")).select(
        F.col("pick.doc").alias("leader"), F.col("pick.part").alias("leader_part"), F.col("doc").alias("member"), "part")


def cut_shingles(texts: DataFrame) -> DataFrame:
    """All shingles of texts (doc, part, text), further occurrences as shingles of their own: doc, part, size, shingles, parity.

    Each shingle flips one of ``PARITY_BITS`` bits. So two documents differ in at
    least as many shingles as bits.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            text, codes, counts = shingle_counts(words_of(block.column("text")))
            text, codes = np.repeat(text, counts), np.repeat(codes, counts)
            again = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
            codes = np.where(again > 0, scramble(codes + again.astype(np.uint64)), codes)
            bits = text * PARITY_BITS + (scramble(codes) % np.uint64(PARITY_BITS)).astype(np.int64)
            odd = (np.bincount(bits, minlength=block.num_rows * PARITY_BITS) & 1).astype(np.uint8)
            parity = pa.FixedSizeListArray.from_arrays(pa.array(np.packbits(odd).view(np.int64)), PARITY_BITS // 64)
            sizes = np.bincount(text, minlength=block.num_rows)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(codes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([block.column("doc"), block.column("part"), pa.array(sizes), lists, parity.cast(pa.list_(pa.int64()))],
                                             ["doc", "part", "size", "shingles", "parity"])

    return texts.select("doc", "part", "text").mapInArrow(cut, "doc long, part long, size long, shingles array<long>, parity array<long>")


def rare_shingles(cut: DataFrame) -> DataFrame:
    """The shingles by which documents of different groups can be similar: doc, part, size, shingle, rest, before.

    All documents put their shingles in the same order: first those of a single
    group, then from rare to frequent. ``rest`` counts a document's shingles from
    one on to the end. Two documents that overlap enough have their first common
    shingle where enough of both remains, so the others need not meet. What is
    common to a whole family comes last and brings nobody together.

    Of shingles that occur in just the same documents, such as the five around
    one changed word, only the first can be the first common one, so the others
    go. ``before`` lists the nearest earlier shingles that stay.
    """
    shingles = cut.select("doc", "part", "size", F.explode("shingles").alias("shingle"))
    holders = [F.bit_xor(F.xxhash64(F.lit(k), "doc")).alias(name) for k, name in enumerate(("x", "y"))]
    spread = shingles.groupBy("shingle").agg(
        F.count("*").alias("docs"), F.min("part").alias("low"), F.max("part").alias("high"), *holders).where("low < high")
    first = F.min("shingle").over(Window.partitionBy("x", "y", "docs")) == F.col("shingle")
    order = Window.partitionBy("doc").orderBy(F.desc("docs"), F.desc("shingle"))
    shared = shingles.join(spread.select("shingle", "docs", first.alias("first")), "shingle").withColumn("rest", F.row_number().over(order))
    rare = shared.where("first and 5 * rest >= 4 * size")
    return rare.withColumn("before", F.collect_list("shingle").over(order.rowsBetween(1, NEAREST))).drop("docs", "first")


def similar_sized(rare: DataFrame, marks: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All pairs (leader, leader_part, member, part) of different groups that can reach the similarity.

    For an overlap of 4/5 of the union, the common shingles must be 4/9 of both
    sizes together, and the others 1/9. ``marks`` has each document's sketch and
    parity, which show most pairs that differ in more before they leave the join.
    A group that holds most documents of a shingle, such as many copies of one
    text, only meets the others and not itself. Two documents with a common
    earlier shingle have met there and are not listed again.
    """
    counted = rare.groupBy("shingle", "part").agg(F.count("*").alias("docs"))
    largest = counted.groupBy("shingle").agg(F.max_by("part", F.struct("docs", "part")).alias("largest"), F.count("*").alias("parts")).where("parts > 1")
    rows = keep(rare.join(largest, "shingle").withColumn("other", F.col("part") != F.col("largest")).join(marks, "doc"))
    short, long = rows.where("9 * rest >= 8 * size").alias("a"), rows.alias("b")
    unlike = sum((F.bit_count(F.col("a.parity")[k].bitwiseXOR(F.col("b.parity")[k])) for k in range(PARITY_BITS // 64)), F.lit(0))
    sizes = F.col("a.size") + F.col("b.size")
    fits = F.expr("a.part != b.part and a.size <= b.size") & (9 * F.least("a.rest", "b.rest") >= 4 * sizes) & (9 * unlike <= sizes) & (
        agreement(F.col("a.sketch"), F.col("b.sketch")) >= PLAUSIBLE) & ~F.arrays_overlap("a.before", "b.before")
    columns = [F.col("b.doc").alias("leader"), F.col("b.part").alias("leader_part"), F.col("a.doc").alias("member"), F.col("a.part").alias("part")]
    same = F.col("a.shingle") == F.col("b.shingle")
    return short.where("other").join(long, same & fits).select(*columns).unionByName(
        short.where("not other").join(long.where("other"), same & fits).select(*columns)).distinct()


def verify(pairs: DataFrame, texts: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) between the groups of pairs whose shingle multisets overlap enough.

    The overlap is the sum of smaller counts over the sum of larger counts.
    """
    shares = pairs.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_KEY).cast("int").alias("shares"))
    members = pairs.join(shares, "leader").select(
        F.col("member").alias("doc"), "leader", F.pmod(F.xxhash64("member"), "shares").cast("int").alias("share"), "leader_part", "part")
    leaders = shares.select(F.col("leader").alias("doc"), "leader", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    # Written first, so that Spark knows its size and need not shuffle all texts for a few pairs.
    wanted = keep(leaders.unionByName(members, allowMissingColumns=True))
    dealt = texts.join(wanted, "doc").withColumn("follows", F.col("doc") != F.col("leader"))
    dealt = dealt.repartition("leader", "share").sortWithinPartitions("leader", "share", "follows", "doc")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for block in blocks(batches):
            text, code, count = shingle_counts(words_of(block.column("text")))
            bounds = np.searchsorted(text, np.arange(block.num_rows + 1))
            follows = block.column("follows").to_pylist()
            similar = np.zeros(block.num_rows, bool)
            for i, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                own, n = code[low:high], count[low:high]
                if not follows[i]:
                    codes, counts = own, n
                    continue
                at = np.minimum(np.searchsorted(codes, own), max(len(codes) - 1, 0))
                same = codes[at] == own if len(codes) else np.zeros(len(own), bool)
                shared = np.minimum(counts[at[same]], n[same]).sum()
                similar[i] = shared >= SIMILAR * (counts.sum() + n.sum() - shared) > 0
            kept = block.select(["leader_part", "part"]).filter(pa.array(similar))
            yield pa.RecordBatch.from_arrays(kept.columns, ["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def roots_of(links: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The common root of all groups that links (a, b) connect: part, root.

    Each round moves every group to its smallest neighbour and keeps the links
    between what remains apart. Group numbers are hashes, so long chains of
    links shrink by a share each round and not by one link.
    """
    roots = None
    while roots is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = keep(both.groupBy(F.col("a").alias("part")).agg(F.min("b").alias("b")).select("part", F.least("part", "b").alias("root")))
        ends = [moves.select(F.col("part").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab"]
        apart = links.join(ends[0], "a").join(ends[1], "b").where("a_root != b_root")
        links = keep(apart.select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct())
        roots = moves if roots is None else moved(roots.withColumnRenamed("part", "first").withColumnRenamed("root", "part"), moves).select(
            F.col("first").alias("part"), F.col("part").alias("root"))
    return roots


def moved(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows with their ``part`` replaced by its root, where it has one."""
    return rows.join(roots, "part", "left").withColumn("part", F.coalesce("root", "part")).drop("root")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of every document (doc_id, text): doc_id, class_id, ``copy_of``.

    ``class_id`` is the smallest id among documents linked by a similarity of
    at least 0.8, ``copy_of`` the smallest id with exactly the same text. Texts
    of fewer than five words are only linked to exact copies; null and empty
    texts are alone in their class. Repeated rows of one id are in one class.
    An empty table gives no rows; other columns are not read.

    A link can only be missed if its two texts share no band (0.04 % of pairs at
    a similarity of 0.8, fewer above) or their sketches agree too little (0.01 %).
    """
    bound_arrow_batches(docs.sparkSession)
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        keep = scratch.keep
        signed = keep(sign(docs))
        firsts = keep(signed.groupBy("a", "b").agg(F.min(F.struct("doc_id", "bands", "sketch")).alias("first"))
                      .select("a", "b", F.col("first.doc_id").alias("doc"), "first.bands", "first.sketch"))
        buckets = keep(unsettled(firsts.select("doc", F.xxhash64("doc").alias("part"), F.explode("bands").alias("band"))))
        parts = keep(buckets.select("doc", "part").distinct())
        texts = keep(docs.select(F.col("doc_id").alias("doc"), "text").join(parts.select("doc"), "doc").dropDuplicates(["doc"]))
        sketched = keep(firsts.select("doc", "sketch").join(parts.select("doc"), "doc"))

        turn, found = 0, FEW_LINKS
        while found >= FEW_LINKS:
            links = keep(verify(keep(likeliest_leaders(buckets, sketched, turn)), texts, keep))
            turn, found = turn + 1, links.count()
            if found:
                parts = keep(moved(parts, roots_of(links, keep)))
                buckets = keep(unsettled(buckets.drop("part").join(parts, "doc")))
        left = keep(buckets.select("doc", "part").distinct())
        cut = keep(cut_shingles(texts.join(left, "doc")))
        marks = cut.select("doc", "parity").join(sketched, "doc")
        links = keep(verify(keep(similar_sized(keep(rare_shingles(cut)), marks, keep)), texts, keep))
        if not links.isEmpty():
            parts = keep(moved(parts, roots_of(links, keep)))

        copies = signed.join(firsts.select("a", "b", F.col("doc").alias("copy_of")), ["a", "b"]).select("doc_id", "copy_of")
        classes = parts.join(parts.groupBy("part").agg(F.min("doc").alias("class_id")), "part").select(F.col("doc").alias("copy_of"), "class_id")
        found = copies.join(classes, "copy_of", "left").select("doc_id", F.coalesce("class_id", "copy_of").alias("class_id"), "copy_of")
        return materialize(found, "duplicate-classes")


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of every row of ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
