"""Small helpers shared by many jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SITE_KEY = ["source", "source_id"]
COHORTS = [("all", None), ("P", 1), ("U", 0)]


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    Written as an equi-join on a constant key against a broadcast one-row
    side, so it plans as a broadcast hash join.
    """
    left = df.withColumn("_one", F.lit(1))
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return left.join(right, "_one", "inner").drop("_one")


def cohort_rows(df: DataFrame, label: str = "s") -> DataFrame:
    """Stack the rows of each cohort: 'all', 'P' (label 1) and 'U' (label 0).

    Rows are tagged with an array of their cohorts and exploded, so one
    aggregate grouped by cohort computes all three summaries in one pass.
    """
    tags = F.array(F.lit("all"), F.when(F.col(label) == 1, F.lit("P")).when(F.col(label) == 0, F.lit("U")))
    return df.withColumn("cohort", F.explode(F.array_compact(tags)))


def melt(df: DataFrame, ids: list[str], columns: list[str], var: str = "feature", value: str = "value",
         cast: str = "double") -> DataFrame:
    """Wide to long: one row per (ids, feature) with the value cast to ``cast``."""
    return df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in columns]).unpivot(ids, columns, var, value)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
