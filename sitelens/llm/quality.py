"""Document quality by a regularised quadratic discriminant over text statistics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import read_table, text_slices

#: Labelled documents that a fit gathers at most.
MAX_TRAINING_ROWS = 20_000

_LETTER, _UPPER, _DIGIT, _SPACE, _SYMBOL, _STOP = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _SYMBOL)
    for kind, members in ((_LETTER, b"abcdefghijklmnopqrstuvwxyz"), (_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_DIGIT, b"0123456789"), (_SPACE, b" \t\r\n\v\f"), (_STOP, b".,;:'\"-()")):
        kinds[list(members)] = kind
    kinds[128:] = _LETTER  # parts of letters outside ASCII
    return kinds


_KINDS = _byte_kinds()
STATISTICS = ("log_words", "word_length", "distinct_words", "upper", "digits", "symbols", "stops", "lines_per_word", "repeated_lines", "longest_repeat")


def text_statistics(text: str) -> tuple[float, ...]:
    """Transformed statistics of a whole text: shares enter as log odds, counts as logarithms."""
    size = max(1, len(data := text.encode("utf-8", "surrogatepass")))
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=6)
    words = text.lower().split()
    n = len(words)
    lines = [x for x in re.split(r"\s*\n\s*", text) if x]
    share = lambda part, whole: float(np.log((part + 0.5) / (max(whole - part, 0) + 0.5)))
    follows = sum(map(str.__eq__, words, words[1:]))  # a word straight after itself
    return (
        float(np.log1p(n)),
        float(np.log((size - kinds[_SPACE] + 1) / (n + 1))),
        share(len(set(words)), n),
        share(kinds[_UPPER], size),
        share(kinds[_DIGIT], size),
        share(kinds[_SYMBOL], size),
        share(kinds[_STOP], size),
        float(np.log((len(lines) + 1) / (n + 1))),
        share(len(lines) - len(set(lines)), len(lines)),
        share(follows, n),
    )


@dataclass
class QuadraticDiscriminant:
    """Two Gaussian classes, each with its own covariance shrunk towards a multiple of the identity."""

    centre: np.ndarray
    spread: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]  #: inverse Cholesky factors
    offsets: list[float]  #: log prior less half the log determinant

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, shrinkage: float = 0.1) -> QuadraticDiscriminant:
        """Fit to rows of statistics and their 0/1 labels; a class without rows gets the common Gaussian."""
        centre = features.mean(0) if len(features) else np.zeros(features.shape[1])
        spread = np.maximum(features.std(0), 1e-3) if len(features) else np.ones(features.shape[1])
        scaled = (features - centre) / spread
        means, factors, offsets = [], [], []
        for label in (0, 1):
            own = scaled[labels == label]
            rows = own if len(own) > 1 else scaled
            size = scaled.shape[1]
            covariance = np.cov(rows.T) if len(rows) > 1 else np.eye(size)
            covariance = (1 - shrinkage) * covariance + shrinkage * max(np.trace(covariance) / size, 1e-3) * np.eye(size)
            root = np.linalg.cholesky(covariance)
            means.append(rows.mean(0) if len(rows) else np.zeros(size))
            factors.append(np.linalg.inv(root))
            offsets.append(float(np.log((len(own) + 1) / (len(scaled) + 2)) - np.log(np.diag(root)).sum()))
        return cls(centre, spread, means, factors, offsets)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 from the difference of the classes' log densities."""
        scaled = (features - self.centre) / self.spread
        density = [offset - 0.5 * (((scaled - mean) @ factor.T) ** 2).sum(1) for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def statistics_of(text: Column) -> Column:
    """Array column of the text's statistics; a null text counts as empty."""

    @F.arrow_udf("array<double>")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_statistics(x) for part in text_slices(texts) for x in part], pa.list_(pa.float64()))

    return of(text)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS, shrinkage: float = 0.1) -> QuadraticDiscriminant:
    """Fit the discriminant to labelled documents.

    At most ``max_rows`` of them are used, chosen by a hash of their id; null ids and labels are left out.
    """
    chosen = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64("id"), "label").limit(max_rows)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id").select(
        statistics_of(F.col("text")).alias("statistics"), "label").limit(2 * max_rows).toPandas()
    features = np.array(rows.statistics.tolist(), float).reshape(len(rows), len(STATISTICS))
    return QuadraticDiscriminant.fit(features, rows.label.to_numpy(), shrinkage)


def quality_score(text: Column, model: QuadraticDiscriminant) -> Column:
    """Score between 0 and 1 of each whole text, higher for better ones; a null text scores as an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [text_statistics(x) for part in text_slices(texts) for x in part]
            yield pa.array(model.score(np.array(rows, float).reshape(len(rows), len(STATISTICS))), pa.float64())

    return score(text)


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the CRC-32 of its id's decimal text; a null id belongs to none."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from the labelled documents outside fold 0 of 5."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = fit_quality(docs, labels.where(~in_fold("doc_id", 5, 0)))
    scored = docs.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
