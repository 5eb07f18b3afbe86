"""Token and source operators against plain versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlewick.llm.source_divergence import Stripes, compare_sources, shares
from candlewick.llm.token_alignment import align_tokens
from candlewick.llm.token_count import PieceCounter, count_tokens

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
PIECES = TOKENIZERS / "piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, lang string, source string, part string, n long, total long, links string"

ODD = [None, "", " ", "  ", "a  b \n\n  c\n d ", "x▁y", "\x00a b\x1c c\x1fd", "日本語のテキスト 👩‍👩‍👧 é é", "tab\t\t x\r\n y   ",
       "<s> </s> <|endoftext|> <0x0A> <unk>", "the house", "the house", "word " * 30_000, "longword" * 2000]


def documents(spark, rows):
    """Documents with extra columns whose names clash with those the operators make."""
    return spark.createDataFrame([(k, text, lang, source, "x", 1, 2, "y") for k, (text, lang, source) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def pieces() -> PieceCounter:
    return PieceCounter(PIECES.read_bytes())


def random_texts(n: int, longest: int) -> list[str]:
    draw = random.Random(5)
    pool = [*"ab e\n\t▁日👧.1é", "the ", " and", "  "]
    return ["".join(draw.choices(pool, k=draw.randint(1, longest))) for _ in range(n)]


@pytest.mark.parametrize(("chunk", "overlap"), [(50, 1), (97, 7), (1000, 16)])
def test_chunks_count_as_the_whole_text_does(pieces, chunk, overlap):
    for text in [*random_texts(150, 900), "a" * 3000, " " * 2000 + "x" * 500, "12345" * 300, ""]:
        assert pieces.count_long(text, chunk, overlap) == len(pieces.tokenizer.encode(text)), text[:60]


def test_token_counts_of_odd_texts(spark, pieces):
    texts = [*ODD, "many words of one very long text\n" * 12_000]
    got = {r.doc_id: r for r in count_tokens(documents(spark, [(t, "en", "a") for t in texts]), PIECES.read_bytes()).collect()}
    for k, text in enumerate(texts):
        n = len(pieces.tokenizer.encode(text or ""))
        assert (got[k].n_bytes, got[k].n_tokens, got[k].over_limit) == (len((text or "").encode()), n, n > 4096)
    assert count_tokens(documents(spark, []), PIECES.read_bytes()).count() == 0


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    """Every link of every text by comparing byte ranges."""
    first = Tokenizer.from_file(str(TOKENIZERS / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=str(PIECES))

    def ranges(ids, sizes):
        ends = [sum(sizes[:k + 1]) for k in range(len(sizes))]
        return [(end - size, end, i) for end, size, i in zip(ends, sizes, ids, strict=True)]

    found, links = [], []
    for text in texts:
        text = text or ""
        encoded = first.encode(" " + text, add_special_tokens=False)
        a = ranges(encoded.ids, [len(token) for token in encoded.tokens])  # one symbol for each byte
        ids = second.encode(text)
        parts = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in map(second.id_to_piece, ids)]
        b = ranges(ids, [len(part) for part in parts])
        if not text or b"".join(parts) != (" " + text).encode():
            a, b = [], []
        cuts = sorted({end for _, end, _ in a} & {end for _, end, _ in b})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for _, end, i in side if low < end <= high) for side in (a, b)))
        links.append([(i, j) for s, e, i in a for t, f, j in b if s < f and t < e])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(a), len(b), len(groups), len(links[-1]), digest))
    counts = Counter(pair for own in links for pair in own)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [(*row[:4], sum(counts[i, j] == best[j] for i, j in own), sum(counts[pair] for pair in own), row[4])
            for row, own in zip(found, links, strict=True)]


def test_alignment_equals_a_plain_version(spark):
    texts = [*(text if text is None else text[:2000] for text in ODD), *random_texts(60, 60)]
    ranks = (TOKENIZERS / "byte_bpe_50k.tiktoken").read_bytes()
    docs = documents(spark, [(text, "en", "a") for text in texts])
    got = {row[0]: tuple(row[1:]) for row in align_tokens(docs.repartition(3), ranks, PIECES.read_bytes()).collect()}
    assert [got[k] for k in range(len(texts))] == plain_alignment(texts)
    assert align_tokens(documents(spark, []), ranks, PIECES.read_bytes()).count() == 0


def plain_divergences(rows: list[tuple], least: int, top: int) -> set[tuple]:
    """Every value from its definition, in whole numbers of any size."""
    rows = [tuple(value or "" for value in row) for row in rows]
    terms = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text)) for text, _, _ in rows]
    result = set()
    for lang in {row[1] for row in rows}:
        own = [(source, found) for (_, of, source), found in zip(rows, terms, strict=True) if of == lang]
        kept = {t for t, n in Counter(t for _, found in own for t in set(found)).items() if n >= least}
        counts = {source: Counter(t for of, found in own if of == source for t in found if t in kept) for source, _ in own}
        counts[None] = sum(counts.values(), Counter())
        share = {s: {t: 1 + 10**9 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept)) for t in kept} for s, c in counts.items()}

        def apart(s, o, t, share=share):
            return (share[s][t] - share[o][t]) ** 2 // (share[s][t] + share[o][t])

        for source in filter(lambda s: s is not None, counts):
            parts = {"pair": [(o, sum(apart(source, o, t) for t in kept)) for o in counts if o not in (None, source)],
                     "term": [(t, apart(source, None, t)) for t in kept if counts[source][t] and share[source][t] > share[None][t]]}
            for part, items in parts.items():
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))
                result |= {(lang, source, part, *item, k) for k, item in enumerate(ranked, 1) if part == "pair" or k <= top}
    return result


def test_divergences_equal_a_plain_version(spark):
    draw = random.Random(7)
    words = ["Über", "über", "the", "THE", "don't", "x1y", "日本", "été", "a", "b", "c_d", "zz", *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [(" ".join(draw.choices(words, k=draw.randint(1, 30))), draw.choice(["en", "de", None, ""]), draw.choice(["s1", "s2", "s3", None]))
            for _ in range(200)]
    rows += [(None, "en", "s9"), ("", "fr", "s1"), ("alone", "fr", "s2"), ("a b", "it", "s1"), *[("twice", "en", "s1")] * 2, ("a " * 90_000, "en", "s1")]
    got = compare_sources(documents(spark, rows).repartition(5), 10, 4).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == plain_divergences(rows, 10, 4)
    assert compare_sources(documents(spark, [])).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    import numpy as np

    counts, total = np.array([3, 10**12, 10**15]), np.array([10**15 + 7])
    assert shares(counts, total).tolist() == [1 + 10**9 * c // (10**15 + 7) for c in counts.tolist()]


def test_stripes_handed_on_early_merge_to_the_same_counts():
    whole, parts = Stripes(), [Stripes(), Stripes()]
    for k, text in enumerate(["a b a", "b c", "A é"]):
        whole.add(text, "en", "s")
        parts[k % 2].add(text, "en", "s")
    merged = Counter()
    for part in parts:
        for batch in part.batches():
            for row in batch.to_pylist():
                merged[row["lang"], row["term"], row["source"]] += row["n"]
    assert merged == {(r["lang"], r["term"], r["source"]): r["n"] for batch in whole.batches() for r in batch.to_pylist()}
