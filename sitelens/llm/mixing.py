"""Sampling rates that bring a corpus to target shares of its domains.

A document belongs to every domain a little: a classifier learnt from labelled rows gives it a posterior.
The rates, at least 0, are those nearest to 1 under which the expected tokens of each domain come to the
target shares; projected gradient steps find them, each of which sums one small vector over all documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table, text_slices
from sitelens.session import ensure_checkpoint_dir

#: Labelled documents that a fit gathers, shared evenly by the domains, and how many each domain may have at least.
MAX_TRAINING_ROWS = 4_000
LEAST_OF_DOMAIN = 50


@dataclass
class DomainClassifier:
    """Multinomial naive Bayes over words; words outside the training texts say nothing."""

    domains: list[str]
    prior: np.ndarray
    numbers: dict[str, int]
    likelihood: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], sizes: dict[str, int], smoothing: float = 0.1) -> DomainClassifier:
        """Learn words from texts with their labels; ``sizes`` says how many documents each domain has in all."""
        domains, numbers = sorted(set(labels)), {}
        rows = [[numbers.setdefault(w, len(numbers) + 1) for w in text.lower().split()] for text in texts]
        counts = np.full((len(numbers) + 1, len(domains)), smoothing)
        for row, label in zip(rows, labels):
            np.add.at(counts[:, domains.index(label)], row, 1)
        likelihood = np.log(counts / counts.sum(0))
        likelihood[0] = 0
        return cls(domains, np.log([sizes[d] / sum(sizes.values()) for d in domains]), numbers, likelihood)

    def posterior(self, text: str) -> tuple[np.ndarray, int]:
        """Domain probabilities and number of words; evidence counts as that of 20 words at most."""
        words = text.lower().split()
        get = self.numbers.get
        known = np.array([n for w in words if (n := get(w, 0))], np.int64)
        evidence = self.prior + self.likelihood[known].sum(0) * min(1.0, 20 / max(1, len(known)))
        weight = np.exp(evidence - evidence.max())
        return weight / weight.sum(), len(words)


def fit_domains(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS, max_chars: int = 10_000) -> DomainClassifier:
    """Learn every domain that a labelled document has, from the first ``max_chars`` characters of some of its documents.

    Each domain is learnt from an equal part of ``max_rows``, chosen by a hash of the id, but from up to
    ``LEAST_OF_DOMAIN`` documents where there are many domains.
    """
    known = docs.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
    labelled = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label")).join(known, "id", "left_semi")
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not sizes:
        return DomainClassifier([""], np.zeros(1), {}, np.zeros((1, 1)))
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = labelled.withColumn("place", F.dense_rank().over(order)).where(
        F.col("place") <= max(LEAST_OF_DOMAIN, max_rows // len(sizes))).select("id", "label").distinct()
    rows = docs.select(F.col(id_col).alias("id"), F.substring(text_col, 1, max_chars).alias("text")).join(F.broadcast(chosen), "id").groupBy(
        "id", "label").agg(F.min("text").alias("text")).collect()
    return DomainClassifier.fit([r.text or "" for r in rows], [r.label for r in rows], sizes)


def domain_shares(text: Column, model: DomainClassifier) -> Column:
    """Array column: the text's domain probabilities, then its number of words; a null text counts as empty."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (sent.value.posterior(x) for part in text_slices(texts) for x in part)
            yield pa.array([[*p.tolist(), float(n)] for p, n in found], pa.list_(pa.float64()))

    return shares(text)


def _rates(members: Column, steps: list[np.ndarray], pull: float) -> Column:
    """Rates after the given gradient steps, all from rate 1."""

    @F.arrow_udf("double")
    def rate(vectors: pa.Array) -> pa.Array:
        share = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)[:, :-1]
        value = np.ones(len(share))
        for step in steps:
            value = np.maximum(0, value - share @ step - pull * (value - 1))
        return pa.array(value)

    return rate(members)


def mixing_rates(docs: DataFrame, model: DomainClassifier, targets: dict[str, float], text_col: str = "text", tolerance: float = 0.002, max_steps: int = 60, pull: float = 1e-4) -> DataFrame:
    """The documents with ``mix_shares``, ``mix_words`` and ``mix_rate``, how often to take each.

    ``targets`` weigh the domains; one that no labelled row has is left out, as it has no documents.  All
    columns and rows stay.  The total number of words is kept.  Steps end once every domain is within
    ``tolerance`` of its share, and a warning names those that are not after ``max_steps``; texts without words
    get a rate like the others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    aim = np.array([max(0.0, targets.get(d, 0.0)) for d in model.domains])
    aim = aim / aim.sum() if aim.sum() else np.full(len(aim), 1 / len(aim))
    marked = docs.withColumn("mix_shares", domain_shares(F.col(text_col), model))
    members = marked.select("mix_shares").checkpoint()
    size, steps = len(aim), []
    share, words = (lambda k: F.col("mix_shares")[k]), F.col("mix_shares")[size]
    first = members.agg(F.sum(words), *(F.sum(words * share(i) * share(j)) for i in range(size) for j in range(size))).first()
    total = first[0] or 1.0
    overlap = np.array([x or 0.0 for x in first[1:]]).reshape(size, size) / total
    scale = np.linalg.inv(overlap + np.diag(1e-3 * overlap.diagonal() + 1e-9))  # domains are of unequal size; so are their steps
    for step in range(max_steps + 1 if first[0] else 0):
        rated = members.withColumn("rate", _rates(F.col("mix_shares"), steps, pull))
        reached = np.array([x or 0.0 for x in rated.agg(*(F.sum(words * F.col("rate") * share(k)) for k in range(size))).first()]) / total
        if np.abs(reached - aim).max() <= tolerance:
            break
        if step == max_steps:
            missed = {d: round(float(x), 4) for d, x, y in zip(model.domains, reached, aim) if abs(x - y) > tolerance}
            warnings.warn(f"domains that did not come to their target shares: {missed}", stacklevel=2)
            break
        steps.append(scale @ (reached - aim))
    return marked.withColumn("mix_rate", _rates(F.col("mix_shares"), steps, pull)).withColumn(
        "mix_words", F.col("mix_shares")[size].cast("long")).withColumn("mix_shares", F.slice("mix_shares", 1, size))


def balanced_languages(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang") -> DataFrame:
    """The documents with rates that give every language the same number of words."""
    model = fit_domains(docs, docs.select(id_col, lang_col), lang_col, id_col)
    return mixing_rates(docs, model, dict.fromkeys(model.domains, 1.0))


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words, language probabilities and sampling rate of every document in an even mix of languages."""
    return balanced_languages(read_table(spark, root, "documents")).select("doc_id", "mix_words", "mix_shares", "mix_rate")
