"""Mixing documents to target weights with soft domain membership.

A naive Bayes classifier, learned from documents of known domain, gives every
document a posterior over the domains. Projected-gradient least squares then
fits one nonnegative rate per document, so that the expected tokens of each
domain match its target weight. Each step only needs one sum per domain.
"""

from __future__ import annotations

import json
import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.labelled import sample_per_class
from candlewick.session import materialize
from candlewick.sources.tables import read_table

log = logging.getLogger(__name__)

CELLS = 1 << 15  # hashed words that the classifier tells apart
# Shares of all tokens that each language should have in the mix.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def word_cells(docs: DataFrame, *kept: str) -> DataFrame:
    """One row per word of each text: the kept columns and the word's cell."""
    words = docs.select(*kept, F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word != ''")
    return words.select(*kept, F.pmod(F.xxhash64("word"), F.lit(CELLS)).cast("int").alias("cell"))


def fit_domains(docs: DataFrame, domain: str, domains: list[str], per_domain: int) -> DataFrame:
    """Log-likelihood of each word cell in each domain (cell, d0, d1, ...), at most ``CELLS`` rows."""
    chosen = sample_per_class(docs.where(F.col(domain).isin(domains)), "doc_id", domain, per_domain)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    counted = word_cells(sample, domain).groupBy("cell").agg(
        *(F.count_if(F.col(domain) == name).alias(f"d{k}") for k, name in enumerate(domains)))
    counted = materialize(counted, "domain-counts")
    totals = counted.agg(*(F.coalesce(F.sum(f"d{k}"), F.lit(0)) for k in range(len(domains)))).first()
    return counted.select("cell", *(F.log((F.col(f"d{k}") + 0.5) / (total + 0.5 * CELLS)).alias(f"d{k}") for k, total in enumerate(totals)))


def summed_cells(table: Column) -> Column:
    """The sum of one domain's numbers over the column ``cells``."""
    return F.aggregate("cells", F.lit(0.0), lambda total, cell: total + F.get(table, cell))


def with_chances(docs: DataFrame, model: DataFrame, n: int) -> DataFrame:
    """The rows of ``docs`` with a struct ``chances``: tokens, and the chance to belong to each domain (p0, p1, ...).

    The model has ``CELLS`` numbers for each domain and becomes part of the
    plan, so texts are scored where they are and never exchanged.
    """
    scores = np.zeros((CELLS, n))
    for cell, *logs in model.collect():
        scores[cell] = logs
    # Spark parses each list once, when it plans the job. Descriptions of plans would repeat the lists many times over.
    docs.sparkSession.conf.set("spark.sql.maxPlanStringLength", str(1 << 16))
    tables = [F.from_json(F.lit(json.dumps(column.round(4).tolist())), "array<double>") for column in scores.T]
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda word: word != "")
    cells = F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(CELLS)).cast("int"))
    rows = docs.select(F.struct("*").alias("row"), cells.alias("cells"))
    logs = F.array(*(summed_cells(table) for table in tables))
    rows = rows.select("row", F.size("cells").cast("long").alias("tokens"), logs.alias("logs"))
    parts = F.transform("logs", lambda log: F.exp(log - F.array_max("logs")))
    rows = rows.select("row", "tokens", parts.alias("parts"))
    total = F.aggregate("parts", F.lit(0.0), lambda total, part: total + part)
    rows = rows.select("row", "tokens", "parts", total.alias("total"))
    return rows.select("row", F.struct("tokens", *((F.col("parts")[k] / F.col("total")).alias(f"p{k}") for k in range(n))).alias("chances"))


def fit_rates(members: DataFrame, weights: list[float], close: float = 1e-3, most_steps: int = 200) -> Column:
    """The rate of each document, from rate 1 by projected gradient steps.

    The gradient of a domain is divided by that domain's tokens, which keeps a
    full step stable for any posteriors. The total is set so that no domain
    has to shrink. Stops when all domains are within ``close`` of the total, and
    warns if ``most_steps`` steps do not get there.
    """
    n = len(weights)
    steps = F.lit(1.0)
    mass = targets = None
    for left in range(most_steps, -1, -1):
        sums = members.agg(*(F.sum(steps * F.col("tokens") * F.col(f"p{k}")) for k in range(n))).first()
        if not any(sums):
            break
        if mass is None:
            mass = [max(s, 1e-9) for s in sums]
            total = max(m / w for m, w in zip(mass, weights, strict=True) if w > 0)
            targets = [w * total for w in weights]
        wrong = [s - t for s, t in zip(sums, targets, strict=True)]
        if max(map(abs, wrong)) <= close * sum(targets):
            break
        if not left:
            log.warning("Shares of %s, with targets %s, after %d steps", [s / sum(sums) for s in sums], weights, most_steps)
            break
        step = sum((F.col(f"p{k}") * F.lit(wrong[k] / mass[k]) for k in range(n)), F.lit(0.0))
        steps = F.greatest(steps - step, F.lit(0.0))
    return F.when(F.col("tokens") > 0, steps).otherwise(1.0)


def rated_rows(docs: DataFrame, weights: dict[str, float], domain: str = "lang", per_domain: int = 2000) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with tokens, domains, rate and copies.

    ``rate`` says how often a document should be seen, ``copies`` rounds it up
    or down by the document's hash so that the totals hold. The classifier
    learns from about ``per_domain`` documents of each domain in ``weights``;
    the rest is fitted on all documents. Domains without such a document cannot
    be told in any text: they are left out with a warning, and the others share
    their weight.

    Documents without a word have no tokens and stay at rate 1; repeated rows
    are rated each; an empty table gives no rows.
    """
    known = {row[0] for row in docs.where(F.col(domain).isin(list(weights)) & F.col("text").rlike(r"\S")).select(domain).distinct().collect()}
    if missing := sorted(set(weights) - known):
        log.warning("No documents to learn these domains from: %s", missing)
    domains = sorted(known) or sorted(weights)
    total = sum(weights[name] for name in domains)
    model = fit_domains(docs.select("doc_id", "text", domain), domain, domains, per_domain)
    found = with_chances(docs, model, len(domains))
    rate = fit_rates(materialize(found.select("chances.*"), "domain-chances"), [weights[name] / total for name in domains])
    chances = F.create_map(*(part for k, name in enumerate(domains) for part in (F.lit(name), F.col(f"p{k}"))))
    rated = found.select("row", "chances.*").select(
        "row", "tokens", F.when(F.col("tokens") > 0, chances).alias("domains"), rate.alias("rate"))
    draw = F.pmod(F.xxhash64("row.doc_id", F.lit("copies")), F.lit(1 << 30)) / F.lit(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + draw))


def mix_domains(docs: DataFrame, weights: dict[str, float], domain: str = "lang", per_domain: int = 2000) -> DataFrame:
    """Rate and copies of every row of (doc_id, text, domain column), as :func:`rated_rows` finds them."""
    rated = rated_rows(docs.select("doc_id", "text", domain), weights, domain, per_domain)
    return rated.select("row.doc_id", "tokens", "domains", "rate", "copies")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates that bring ``documents`` to the target share of each language."""
    return mix_domains(read_table(spark, data_dir, "documents"), LANGUAGE_WEIGHTS)
