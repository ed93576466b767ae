"""Mix documents so that each domain gets its target share of the tokens.

Domains have soft borders: a classifier learned from labelled documents gives
every document a probability for each domain. Sampling rates are then fitted so
that the expected tokens per domain match the targets, with all rates at or
above zero. Everything runs as DataFrame operations; the driver only sees one
number per domain, or pair of domains.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.storage import Workspace, workspace
from aerolens.sources.tables import table_path

TRAINING_ROWS = 4_000  # labelled documents the classifier is fitted on, chosen by a hash of their id
DOMAIN_ROWS = 50  # of a rare domain, even if its share of the training rows is less
TOLERANCE = 1e-3  # largest accepted gap between a domain's tokens and its target, as a share of all tokens
MAX_STEPS = 60

# Target share of the tokens per language.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def domain_probabilities(docs: DataFrame, labels: DataFrame, space: Workspace, rows: int = TRAINING_ROWS
                         ) -> tuple[DataFrame, list[str]]:
    """(doc_id, n_tokens, p: a probability per domain) for every document, and the domains' names.

    ``labels`` (doc_id, domain) names the domain of some documents, of which
    about ``rows`` are learned from: each domain's share of them, but of a rare
    domain about ``DOMAIN_ROWS``, or all it has.
    """
    words = docs.select("doc_id", F.split(F.translate(F.coalesce("text", F.lit("")), "\n\t\r", "   "), " ").alias("words"))
    labels = labels.filter("domain is not null").select("doc_id", F.col("domain").cast("string").alias("domain"))
    sizes = space.table(labels.groupBy("domain").agg(F.count("*").alias("n")))
    known = {r.domain: r.n for r in sizes.collect()}
    domains, total = sorted(known), sum(known.values())
    quota = F.greatest(F.lit(DOMAIN_ROWS), F.ceil(F.col("n") * F.lit(min(1.0, rows / max(1, total)))))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    chosen = space.table(labels.join(F.broadcast(sizes), "domain").filter(chance < quota / F.col("n")).select("doc_id", "domain"))
    counted = words.select("doc_id", "words", F.size(F.array_remove("words", "")).cast("long").alias("n_tokens"))
    if len(domains) < 2:
        certain = F.array(*[F.lit(1.0)] * len(domains)).cast("array<double>")
        return space.table(counted.select("doc_id", "n_tokens", certain.alias("p"))), domains
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    labelled = words.join(F.broadcast(chosen), "doc_id").select("words", number.cast("double").alias("label"))
    model = Pipeline(stages=[
        HashingTF(numFeatures=1 << 12, inputCol="words", outputCol="counts"),
        Normalizer(p=1.0, inputCol="counts", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=25),
    ]).fit(space.table(labelled))
    return space.table(model.transform(counted).select(
        "doc_id", "n_tokens", vector_to_array("probability").alias("p"))), domains


def fit_rates(members: DataFrame, targets: np.ndarray) -> DataFrame:
    """Add ``rate``, fitted by projected gradient steps: the targets are met with rates as close to 1 as possible.

    The gradient of that least-squares problem is a weighted sum of a
    document's domain probabilities, so all steps so far are one weight per
    domain, and a rate is 1 plus that sum, projected to zero or above. Steps
    are scaled by what the documents above zero can move, and shortened where
    one leads too far. If a target stays out of reach, as when no document is
    purely of its domain, the rates that came closest are used, with a warning.
    """
    k = len(targets)
    p = [F.col("p")[i] for i in range(k)]
    total = members.agg(F.sum("n_tokens")).first()[0]
    if not k or not total:
        return members.withColumn("rate", F.lit(1.0))

    def rate(weights: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), sum((F.lit(float(w)) * x for w, x in zip(weights, p)), F.lit(1.0)))

    weights, size, start = np.zeros(k), 1.0, None
    closest = (np.inf, weights)
    for _ in range(MAX_STEPS):
        share, r = F.col("n_tokens") / total, F.col("rate")
        moving = F.when(r > 0, share).otherwise(0.0)
        sums = np.array(members.withColumn("rate", rate(weights)).agg(
            F.sum(share * r * r), *(F.sum(share * r * x) for x in p),
            *(F.sum(moving * p[i] * p[j]) for i in range(k) for j in range(k))).first(), float)
        gap, metric = sums[1:k + 1] - targets, sums[k + 1:].reshape(k, k)
        closest = min(closest, (np.abs(gap).max(), weights), key=lambda c: c[0])
        if closest[0] <= TOLERANCE:
            break
        distance = sums[0] / 2 - weights @ targets
        if start is not None and distance > start[0] - 1e-4 * size * start[3]:
            size /= 4
        else:
            step = -np.linalg.solve(metric + (1e-9 * np.trace(metric) + 1e-12) * np.eye(k), gap)
            start, size = (distance, weights, step, -(gap @ step)), 1.0
        weights = start[1] + size * start[2]
    if closest[0] > TOLERANCE:
        warnings.warn(f"A domain misses its target by {closest[0]:.1%} of all tokens")
    return members.withColumn("rate", rate(closest[1]))


def mix_domains(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """Sampling rate of every document for a mixture with the target share of tokens per domain.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` doc_id and domain; other
    columns are ignored. Returns doc_id, n_tokens, domains (name to
    probability), rate (expected number of copies) and copies (the rate rounded
    up or down by a hash of the id, so that totals agree). No document is
    dropped: one with zero copies stays in the table. Targets are shares of the
    domains that labels know, and are scaled to a sum of one; with none of
    them, every rate is 1. A null text has no tokens.
    """
    with workspace(docs.sparkSession, "source_mixing") as space:
        members, domains = domain_probabilities(docs.select("doc_id", "text"), labels, space)
        shares = np.array([max(0.0, targets.get(d, 0.0)) for d in domains])
        rated = fit_rates(members, shares / shares.sum()) if shares.sum() else members.withColumn("rate", F.lit(1.0))
        chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
        names = F.array(*map(F.lit, domains)).cast("array<string>")
        return space.result(rated.select("doc_id", "n_tokens", F.map_from_arrays(names, "p").alias("domains"), "rate",
                                         F.floor(F.col("rate") + chance).cast("long").alias("copies")))


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling rates that bring the tokens of ``documents`` to ``LANGUAGE_TARGETS``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return mix_domains(docs, docs.select("doc_id", F.col("lang").alias("domain")), LANGUAGE_TARGETS)
