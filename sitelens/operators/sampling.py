"""Seeded, partition-independent sampling.

Every random choice is a hash of (seed, stream ids, row key) mapped to [0, 1),
so a draw is repeatable, independent of partitioning and of the order rows
arrive in, and can be recomputed for any single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def unit_hash(*cols: Column) -> Column:
    """A repeatable number in [0, 1) from a 64-bit hash of the columns."""
    h = F.xxhash64(*cols)
    return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(_SCALE)


def take_lowest(pool: DataFrame, group_cols: list[str], need: DataFrame, u: Column, order_cols: list[str]) -> DataFrame:
    """Per group, the ``need`` rows of ``pool`` with the smallest hash ``u`` (exact count, no replacement).

    ``need`` holds one row per group with columns ``n`` (rows to take) and
    ``pool_n`` (rows available).  Rows are first pre-filtered by a hash
    threshold that keeps a little more than ``n`` in expectation, so the
    exact ranking window only sees about ``n`` rows per group; a group that
    falls short is redone without the pre-filter.
    """
    margin = F.col("n") + F.lit(4.0) * F.sqrt(F.col("n")) + F.lit(20.0)
    thr = need.select(*group_cols, "n", F.least(F.lit(1.0), margin / F.greatest(F.col("pool_n"), F.lit(1))).alias("_t"))
    cand = pool.withColumn("_u", u).join(F.broadcast(thr), group_cols, "inner")
    pre = cand.where(F.col("_u") < F.col("_t"))
    got = pre.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_got"))
    short = thr.join(got, group_cols, "left").where(F.coalesce(F.col("_got"), F.lit(0)) < F.col("n"))
    short_keys = short.select(*group_cols).withColumn("_short", F.lit(True))
    sel = cand.join(F.broadcast(short_keys), group_cols, "left").where(
        F.col("_short").isNotNull() | (F.col("_u") < F.col("_t"))
    )
    w = Window.partitionBy(*group_cols).orderBy("_u", *order_cols)
    return sel.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("n")).drop("_r", "_t", "_short", "n")


def draw_with_replacement(pool: DataFrame, group_cols: list[str], need: DataFrame, seed_cols: list[Column],
                          order_cols: list[str]) -> DataFrame:
    """Per group, ``n`` draws with replacement from the ``pool_n`` pool rows, returned with a ``weight`` count.

    Pool rows are numbered 0..pool_n-1 in key order within the group; draw j
    picks row floor(u_j · pool_n).  Used only when a pool is smaller than the
    number of draws, so the numbering window sees a small pool.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    numbered = pool.withColumn("_pos", F.row_number().over(w) - 1)
    draws = need.select(*group_cols, "pool_n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("_j"))
    draws = draws.withColumn("_pos", F.floor(unit_hash(*seed_cols, *[F.col(c) for c in group_cols], F.col("_j")) * F.col("pool_n")).cast("int"))
    counts = draws.groupBy(*group_cols, "_pos").agg(F.count(F.lit(1)).alias("weight"))
    return numbered.join(counts, [*group_cols, "_pos"], "inner").drop("_pos")

