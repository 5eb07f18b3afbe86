"""URL filter: host and path rules first, then a character model for the rest.

Two variable-order Markov models, one of accepted and one of rejected URLs,
estimate the next character from up to four before it, with Witten-Bell
smoothing towards the shorter context. The difference of their log-likelihoods
per character decides URLs that no rule covers, against a threshold calibrated
so that hardly any accepted URL falls below it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import materialize
from candlewick.sources.tables import read_table

# (verdict, host and path); the longest rule that fits decides.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))
# Words in a host that mark it as unwanted when the models are fitted.
UNWANTED = ("adult", "bets", "casino", "escort", "gambl", "porn", "spam", "viagra", "warez")
LONGEST = 5  # characters of the longest n-gram: four of context and the next one
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; nulls if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, text in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, name).otherwise(verdict)
    return rule, verdict


def grams(texts: DataFrame, *kept: str) -> DataFrame:
    """All n-grams of up to ``LONGEST`` characters."""
    places = texts.select("text", *kept, F.explode(F.sequence(F.lit(1), F.length("text"))).alias("end"))
    sizes = places.select("*", F.explode(F.array(*map(F.lit, range(1, LONGEST + 1)))).alias("size")).where("size <= end")
    return sizes.select(*kept, "size", F.expr("substring(text, end - size + 1, size)").alias("gram"))


def gram_gains(labelled: DataFrame) -> DataFrame:
    """What each n-gram adds to the log-likelihood difference over its last characters (gram, gain).

    The gains of the n-grams that end at one character add up to the
    difference at the longest context in which that character was seen.
    """
    sides = {"good": F.col("accepted"), "bad": ~F.col("accepted")}
    counts = materialize(grams(labelled, "accepted").groupBy("size", "gram").agg(
        *(F.count_if(side).alias(name) for name, side in sides.items())), "url-grams")
    before, gains = None, []
    for size in range(1, LONGEST + 1):
        own = counts.where(F.col("size") == size).withColumns(
            {"context": F.expr("left(gram, size - 1)"), "tail": F.expr("right(gram, size - 1)")})
        totals = own.groupBy("context").agg(*(f(name).alias(f"{label}_{name}") for name in sides for label, f in
                                              (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))))
        own = own.join(totals, "context")
        even = {"low_good": F.lit(1 / 128), "low_bad": F.lit(1 / 128)}
        own = own.join(before, "tail") if before else own.withColumns(even)
        chance = {name: F.when(F.col(f"all_{name}") > 0, (F.col(name) + F.col(f"kinds_{name}") * F.col(f"low_{name}"))
                               / (F.col(f"all_{name}") + F.col(f"kinds_{name}"))).otherwise(F.col(f"low_{name}")) for name in sides}
        own = materialize(own.select("gram", "low_good", "low_bad",
                                     *(c.alias(f"p_{name}") for name, c in chance.items())), "url-chances")
        gain = F.log(F.col("p_good") / F.col("p_bad")) - F.log(F.col("low_good") / F.col("low_bad"))
        gains.append(own.select("gram", gain.alias("gain")))
        before = own.select(F.expr("gram").alias("tail"), F.col("p_good").alias("low_good"), F.col("p_bad").alias("low_bad"))
    return reduce(DataFrame.unionByName, gains)


def score_urls(texts: DataFrame, gains: DataFrame) -> DataFrame:
    """Log-likelihood difference per character of each different text (text, score)."""
    ends = texts.select("text", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("end"))
    windows = ends.select("text", F.expr(f"substring(text, greatest(end - {LONGEST - 1}, 1), least(end, {LONGEST}))").alias("window"))
    # Each different window is looked up once with all n-grams that end it, so a text needs one row for each character.
    sizes = windows.select("window").distinct().select("window", F.explode(F.sequence(F.lit(1), F.length("window"))).alias("size"))
    known = sizes.select("window", F.expr("right(window, size)").alias("gram")).join(gains, "gram")
    table = materialize(known.groupBy("window").agg(F.sum("gain").alias("gain")), "url-windows")
    total = windows.join(table, "window", "left").groupBy("text").agg(F.coalesce(F.sum("gain"), F.lit(0.0)).alias("total"))
    return total.select("text", (F.col("total") / F.length("text")).alias("score"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, unwanted: tuple[str, ...] = UNWANTED,
               accepted_loss: float = 0.01) -> DataFrame:
    """Host, path, rule and verdict of every url of (page_id, url).

    The model of rejected URLs learns from hosts that hold an unwanted word,
    the model of accepted URLs from all others that no rule blocks; what a rule
    blocks for its section says nothing about other sites. Null URLs
    and URLs without ``://`` have neither host nor path and are allowed.
    Repeated rows are judged each; an empty table gives no rows; other columns
    are not read. Without URLs of both kinds the models agree, and all that no
    rule blocks is allowed.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    # Figures in a path say which page it is, not what kind.
    text = F.concat("host", F.regexp_replace("path", "[0-9]+", "0"))
    pages = pages.select("*", rule.alias("rule"), verdict.alias("ruled"), text.alias("text"))

    bad_host = F.col("host").rlike("|".join(unwanted))
    known = F.when(bad_host, False).when(F.coalesce("ruled", F.lit("allow")) == "allow", True)
    texts = materialize(pages.where("text != ''").groupBy("text").agg(F.max(known).alias("accepted")), "url-texts")
    scores = materialize(texts.join(score_urls(texts, gram_gains(texts.where("accepted is not null"))), "text"), "url-scores")
    least = scores.where("accepted").agg(F.percentile_approx("score", accepted_loss, 10_000)).first()[0]
    judged = pages.join(scores.select("text", "score"), "text", "left")
    by_model = F.when(F.col("score") < min(least or 0.0, 0.0), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every row of ``pages``."""
    return judge_urls(read_table(spark, data_dir, "pages"))
