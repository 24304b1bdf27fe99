"""Turn a raw document table into a training corpus: drop poor texts and copies, cut repeats and leaks, weigh the rest."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sitelens.llm.batches import read_table
from sitelens.llm.decontaminate import benchmark_hits, without_spans
from sitelens.llm.mixing import balanced_languages
from sitelens.llm.quality import fit_quality, quality_score
from sitelens.llm.simhash import simhash_groups
from sitelens.llm.suffixes import remove_repeats, whole_characters
from sitelens.session import write_stage


#: The columns that stages know; others go through under names that no operator uses.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def with_any_columns(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """The stage for documents whose further columns may have any name.

    They come back unchanged.  Where the stage adds a column of the same name, the old one gets the ending ``_before``.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        passed = {name: f"further_{k}" for k, name in enumerate(c for c in docs.columns if c not in COLUMNS)}
        if not passed:
            return stage(spark, docs, root)
        out = stage(spark, docs.withColumnsRenamed(passed), root)
        added = set(out.columns) - set(passed.values())
        return out.withColumnsRenamed({new: f"{name}_before" if name in added else name for name, new in passed.items()})

    return run_stage


@with_any_columns
def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= 0.3)


@with_any_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id; rows of one id stay together."""
    groups = simhash_groups(docs)
    kept = groups.where(F.col("id").eqNullSafe(F.col("component"))).select(F.col("id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


@with_any_columns
def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that a document of a smaller id holds too."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    whole = {c: docs.schema[c].dataType for c in others if isinstance(docs.schema[c].dataType, IntegralType)}
    sent = docs.withColumns({c: F.col(c).cast("string") for c in whole})  # pandas would round large numbers beside nulls
    kept = remove_repeats(sent, others=others).withColumnRenamed("id", "doc_id").withColumn("text", whole_characters(F.col("kept")))
    return kept.withColumns({"n_chars": F.length("text").cast("long")} | {c: F.col(c).cast(kind) for c, kind in whole.items()}).select(docs.columns)


@with_any_columns
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut words that stand inside a benchmark item."""
    hits = benchmark_hits(F.col("text"), read_table(spark, root, "benchmark"))
    cleaned = docs.withColumn("benchmark_hit", hits).withColumn("text", without_spans(F.col("text"), F.col("benchmark_hit")))
    return cleaned.drop("benchmark_hit").withColumn("n_chars", F.length("text").cast("long"))


@with_any_columns
def weigh_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add how often to take each document for an even mix of languages."""
    return balanced_languages(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing to target weights", weigh_languages),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the folder's documents; each result but the last is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_stage(stage(spark, docs, root), spark, name.replace(" ", "-").lower())
    return STAGES[-1][1](spark, docs, root)
