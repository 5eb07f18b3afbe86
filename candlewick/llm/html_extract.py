"""Main text of web pages by templates deduced for each host.

Pages become tokens: tags and blocks of text, each with its path.
On one host, tokens that occur equally often in the same pages form an
equivalence class. A class that most pages hold is valid, and the valid
classes, nested by their paths, are the host's template. What a page holds
besides is the content of the template's slots, inside articles too; slots
inside menus, headers, footers, sidebars, notices, adverts, forms and comments
are left out.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.text_batches import bound_arrow_batches
from candlewick.session import materialize
from candlewick.sources.tables import read_table

PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|([^<]+|<)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Elements that hold other blocks; their path tells where a text lies.
HOLDERS = frozenset("html body div section article main nav header footer aside form ul ol dl table figure dialog menu".split())
# Elements that start and end a block of text.
BLOCKS = HOLDERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre address figcaption hr details summary".split())
MAIN = frozenset(("article", "main"))
SIDE = frozenset("nav aside footer form dialog menu button select".split())
# Words in the class, id or role of elements that are not part of an article.
SIDE_NAMES = frozenset("ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice notices alert popup modal menu "
                       "nav navbar navigation breadcrumb breadcrumbs sidebar widget footer comment comments respond replies disqus share "
                       "sharing social related recommended newsletter subscribe signup login search pagination contentinfo complementary".split())
# Words that such names may hold besides; any other word, as in has-sidebar, makes a name of something else.
PLACE_NAMES = frozenset("area bar bottom box block container inner left links list main page right section site top wrapper".split())
LEAST_PAGES = 5  # pages of a host from which repeated text counts as template


def names_side(name: str) -> bool:
    """Whether a whole class name, id or role names something beside an article."""
    words = set(re.split(r"[^a-z0-9]+", name)) - {""}
    return not SIDE_NAMES.isdisjoint(words) and words <= SIDE_NAMES | PLACE_NAMES


def parts_of(page: str) -> Iterator[tuple[str, bool, bool, str, bool]]:
    """The page's tags and texts: path, inside the main element, beside the article, text, starts a block.

    Tags have an empty text. Elements left open end with the element around them.
    """
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    for part in PART.finditer(page):
        _, closing, tag, names, text = part.groups()
        if text is not None:
            _, path, main, side = stack[-1]
            yield path, main, side, text, False
        elif tag:
            tag = tag.lower()
            if tag in HOLDERS or tag in SIDE:
                if closing:
                    depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
                    if depth:
                        del stack[depth:]
                else:
                    _, path, main, side = stack[-1]
                    own = {name for value in NAMES.findall(names) for name in value.strip("\"'").lower().split()}
                    side = side or tag in SIDE or tag == "header" and not main or tag != "body" and any(map(names_side, own))
                    label = " ".join([tag, *sorted(own)])
                    if not names.rstrip().endswith("/"):
                        stack.append((tag, f"{path}/{label}", main or tag in MAIN and not side, side))
            _, path, main, side = stack[-1]
            yield f"{path}<{closing}{tag}", main, side, "", tag in BLOCKS
            if tag == "br":
                yield path, main, side, " ", False


def code(token: str) -> int:
    return int.from_bytes(hashlib.blake2b(token.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def text_blocks(page: str) -> Iterator[tuple[str, bool, str]]:
    """Blocks of text that are not beside an article: path, inside the main element, text."""
    at, run = ("", False), []
    for path, main, side, text, starts_block in (*parts_of(page), ("", False, False, "", True)):
        if starts_block:
            if block := clean("".join(run)):
                yield *at, block
            run = []
        elif text and not side:
            if not run:
                at = path, main
            run.append(text)


def page_tokens(page: str) -> Counter:
    """How often each tag and each block of text occurs in a page."""
    tags = Counter(path for path, _, _, text, _ in parts_of(page) if not text)
    return tags + Counter(f"{path}|{text}" for path, _, text in text_blocks(page))


def host_templates(pages: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The texts that belong to each host's template (host, template array<long>).

    A token's occurrence vector is summed up as one number: the sum of its
    counts times a hash of each page. Equal sums mean equal vectors, so the
    classes come from two aggregates that combine before they are shuffled.
    """
    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, code(token), "|" in token, n, page) for host, page, text in zip(batch.host, batch.page, batch.html, strict=True)
                    for token, n in page_tokens(text or "").items()]
            yield pd.DataFrame(rows, columns=["host", "token", "is_text", "n", "page"])

    found = pages.select("host", F.xxhash64("page_id").alias("page"), "html").mapInPandas(
        tokens, "host string, token long, is_text boolean, n long, page long")
    # 20 bits of the page's hash at a time keep the sums within a long.
    vector = [F.sum(F.col("n") * F.pmod(F.shiftright("page", 20 * k), F.lit(1 << 20))).alias(f"v{k}") for k in range(3)]
    counted = found.groupBy("host", "token", "is_text").agg(F.count("*").alias("held"), *vector)
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    classes = counted.join(sizes, "host").where((F.col("held") >= F.col("pages") * least_share) & (F.col("pages") >= LEAST_PAGES))
    classes = classes.groupBy("host", "held", "v0", "v1", "v2").agg(
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
    return classes.groupBy("host").agg(F.flatten(F.collect_list("texts")).alias("template"))


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """Blocks of the article of a page that are not template, joined by an empty line.

    Takes what lies in an article or main element; a page without one gives all
    its text that is not beside an article. An article of which each block is
    repeated is a copy of another page and stays whole.
    """
    blocks = [(main, text, code(f"{path}|{text}") in template) for path, main, text in text_blocks(page)]
    inside = [text for main, text, repeated in blocks if main and not repeated]
    inside = inside or [text for main, text, _ in blocks if main]
    return "\n\n".join(inside or [text for main, text, repeated in blocks if not main and not repeated])


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page of (page_id, url, html) and its length in characters.

    Null and empty pages give an empty text; pages without a host share one
    template; repeated rows are extracted each; an empty table gives no rows;
    other columns are not read.
    """
    bound_arrow_batches(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = materialize(host_templates(pages), "page-templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page or "", frozenset(() if template is None else template))
                     for page, template in zip(batch.html, batch.template, strict=True)]
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts, "n_chars": [len(t) for t in texts]})

    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInPandas(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every row of ``pages``."""
    return extract_pages(read_table(spark, data_dir, "pages"))
