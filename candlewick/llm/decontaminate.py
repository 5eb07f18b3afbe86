"""Benchmark decontamination that also finds re-parameterised questions.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of the template are joined by hash with those of the benchmark items.
Matches that lie on one alignment must also agree in their slots: the same
value in the item stands for the same value in the document. New values may
coincide where the item's differ.
A document that covers enough of an item's windows holds that item.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import bounded_broadcast, materialize
from candlewick.sources.tables import read_table

WINDOW = 6  # template words that are matched at once
LEAST_WORDS = 3  # ordinary words that a benchmark window needs to match with other slot values
NAME_MARK = "\u0002"
# Written units that follow a quantity.
UNITS = ("mm", "cm", "km", "kg", "mg", "lb", "lbs", "oz", "ml", "litres", "liters", "metres", "meters", "miles", "feet",
         "inches", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "pounds",
         "cents", "percent", "mph", "kmh", "degrees")


def template_words(text: Column) -> Column:
    """Lower-case words of a text; one written as a name inside a sentence carries a mark in front."""
    marked = F.regexp_replace(text, r"(?<=[\p{L}\p{N},;] )(?=\p{Lu}\p{Ll})", NAME_MARK)
    words = F.split(F.lower(marked), rf"[^\p{{L}}\p{{N}}{NAME_MARK}]+")
    return F.filter(words, lambda word: word != "")


def is_slot(word: Column) -> Column:
    """Whether a word is a number, a name or a unit; marks and digits sort before ``:``, letters after."""
    return (word < ":") | word.isin(*UNITS)


def template_word(word: Column) -> Column:
    """The typed placeholder of a number, name or unit; any other word itself."""
    return F.when(word < "0", "<name>").when(word < ":", "<number>").when(word.isin(*UNITS), "<unit>").otherwise(word)


def template_windows(texts: DataFrame, key: str, shorter: Iterable[int] = ()) -> DataFrame:
    """The hash of every window of every template: key, place, hash.

    A text with fewer words than a window makes one shorter window. Windows of
    the ``shorter`` numbers of words are added for every text. A window that is
    mostly slots is hashed with their words, as its template says too little.
    """
    texts = texts.select(key, template_words(F.col("text")).alias("words")).select(
        key, F.transform("words", lambda w: F.xxhash64(template_word(w))).alias("codes"),
        F.transform("words", lambda w: F.when(is_slot(w), F.xxhash64(w))).alias("values"))

    def window_hash(size: int, at: Column) -> Column:
        codes, values = ([F.get(name, at + k) for k in range(size)] for name in ("codes", "values"))
        slots = sum((v.isNotNull().cast("int") for v in values), F.lit(0))
        return F.when(2 * slots > F.least(F.lit(size), F.size("codes") - at), F.xxhash64(*codes, *values)).otherwise(F.xxhash64(*codes))

    def hashes(size: int, starts: Column) -> Column:
        return F.transform(starts, lambda at: F.struct(at.alias("place"), window_hash(size, at).alias("hash")))

    places = F.sequence(F.lit(0), F.size("codes"))
    windows = [hashes(WINDOW, F.sequence(F.lit(0), F.greatest(F.size("codes") - WINDOW, F.lit(0))))]
    windows += [hashes(size, F.slice(places, 1, F.greatest(F.size("codes") - size + 1, F.lit(0)))) for size in shorter]
    texts = texts.select(key, F.when(F.size("codes") > 0, F.concat(*windows)).alias("windows"))
    # A plain explode gets a filter on the array, which would compute the hashes a second time below it.
    return texts.select(key, F.explode_outer("windows").alias("window")).select(key, "window.place", "window.hash").where("hash is not null")


def window_slots(texts: DataFrame, windows: DataFrame, key: str) -> DataFrame:
    """The replaced words of given windows (key, place), at their places and with nulls between."""
    # Written first, so that Spark knows its size and need not shuffle the texts for a few matches.
    wanted = materialize(windows.groupBy(key).agg(F.collect_set("place").alias("places")), "slot-windows")
    words = texts.select(key, "text").join(wanted, key).select(key, "places", template_words(F.col("text")).alias("words"))
    words = words.select(key, "places", F.transform("words", lambda w: F.when(is_slot(w), w)).alias("slots"))
    cut = F.transform("places", lambda at: F.struct(at.alias("place"), F.slice("slots", at + 1, WINDOW).alias("slots")))
    return words.select(key, F.explode(cut).alias("window")).select(key, "window.place", "window.slots")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of the items with enough ordinary words, their slots and the number of them in the item.

    An item of fewer words than a window makes one window; with few ordinary
    words it is ``literal``. Windows that are mostly slots only match word for
    word. They stand for items that have no other window, and need three words.
    """
    benchmark = benchmark.where("item_id is not null")
    windows = template_windows(benchmark, "item_id")
    windows = windows.join(window_slots(benchmark, windows, "item_id").distinct(), ["item_id", "place"])
    windows = windows.withColumn("n_slots", F.size(F.array_compact("slots"))).withColumn("exact", F.col("n_slots") * 2 > F.size("slots"))
    windows = windows.where(~F.col("exact") | (F.size("slots") >= LEAST_WORDS))
    sizes = windows.groupBy("item_id").agg(F.min("exact").alias("only_exact"), F.countDistinct("exact", "place").alias("n_all"),
                                           F.countDistinct(F.when(~F.col("exact"), F.col("place"))).alias("n_ordinary"))
    return windows.join(sizes, "item_id").where("exact = only_exact").select(
        "hash", "item_id", F.when(F.col("exact"), F.col("n_all")).otherwise(F.col("n_ordinary")).alias("n_windows"),
        F.when(F.col("exact"), 0).otherwise(F.col("n_slots")).alias("n_slots"),
        (F.size("slots") - F.col("n_slots") < LEAST_WORDS).alias("literal"), F.col("place").alias("item_place"), F.col("slots").alias("item_slots"))


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """Documents (doc_id, text) that hold an item of ``benchmark`` (item_id, text), and how much of it.

    One row per document and item: doc_id, item_id, ``share`` of the item's
    windows found, and ``reworded`` where slot values differ. Items that are
    mostly numbers throughout or have fewer than three ordinary words only
    match word for word; one or two numbers alone match nothing. Null and empty texts match nothing;
    repeated rows and items with equal text are matched each; an empty table
    on either side gives no rows; other columns are not read.
    """
    items = materialize(benchmark_windows(benchmark), "benchmark-windows")
    shorter = [row[0] for row in items.select(F.size("item_slots")).distinct().collect() if row[0] < WINDOW]
    found = materialize(template_windows(docs, "doc_id", shorter).join(bounded_broadcast(items), "hash"), "template-matches")

    slotted = found.where("n_slots > 0")
    values = slotted.join(window_slots(docs, slotted, "doc_id"), ["doc_id", "place"])
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda v: v["item_slots"].isNotNull())
    keys = ["doc_id", "item_id", "n_windows", "literal", (F.col("place") - F.col("item_place")).alias("shift"), "item_place"]
    matches = found.where("n_slots = 0").select(*keys, F.lit(None).alias("pairs")).unionByName(values.select(*keys, pairs.alias("pairs")))

    # On one alignment, each value of the item must stand for one value of the document.
    aligned = matches.groupBy("doc_id", "item_id", "n_windows", "literal", "shift").agg(
        F.collect_set("item_place").alias("places"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("values"))
    consistent = F.size(F.array_distinct(F.col("values.item_slots"))) == F.size("values")
    differs = F.exists("values", lambda v: v["item_slots"] != v["slots"])
    matched = aligned.where(consistent & ~(F.col("literal") & differs)).groupBy("doc_id", "item_id", "n_windows").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_found"),
        F.max(differs).alias("reworded"))
    share = F.col("n_found") / F.col("n_windows")
    return matched.where(share >= least_share).select("doc_id", "item_id", share.alias("share"), "reworded")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in any row of ``documents``."""
    return find_benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
