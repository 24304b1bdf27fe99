"""Ordered scans without a single-partition window.

Ranks, AUC, KS distances, gains curves and percentiles all need running
sums in a global order.  A window ordered over every row would put the whole
table in one task, so the scan here works in three steps:

1. Collapse the input to one row per (group, distinct value) with summed
   weights; partial aggregation happens map-side.
2. Cut the value range into buckets at approximate quantiles (the bucket
   bounds are a fixed-size array computed by one aggregate), and total each
   (group, bucket).  Offsets of earlier buckets come from a window over these
   few totals.
3. Run the window inside each (group, bucket) and add the offset.

Every output is exact: the approximate quantiles only decide how work is
split, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 64


def _bucket_bounds(df: DataFrame, order_col: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs, 10000).alias("b")).collect()[0]
    bounds = row["b"] or []
    return sorted({float(b) for b in bounds if b is not None})


def running_sums(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    sum_cols: list[str],
    *,
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Running sums of ``sum_cols`` over distinct values of ``order_col``.

    ``df`` must hold at most one row per (group, value); use
    :func:`value_counts` first.  Adds ``cum_<c>`` (sum over values up to and
    including this one, in the requested direction) and ``before_<c>``
    (strictly before it) for every ``c`` in ``sum_cols``.
    """
    sign = -1.0 if descending else 1.0
    work = df.withColumn("_o", F.col(order_col).cast("double") * F.lit(sign))
    bounds = _bucket_bounds(work, "_o", buckets)
    if bounds:
        arr = F.array(*[F.lit(b) for b in bounds])
        work = work.withColumn("_bk", F.size(F.filter(arr, lambda b: b < F.col("_o"))))
    else:
        work = work.withColumn("_bk", F.lit(0))
    totals = work.groupBy(*group_cols, "_bk").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    wo = Window.partitionBy(*group_cols).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bk", *[F.coalesce(F.sum(f"_t_{c}").over(wo), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    )
    work = work.join(offsets, [*group_cols, "_bk"], "inner")
    wi = Window.partitionBy(*group_cols, "_bk").orderBy("_o").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sum_cols:
        work = work.withColumn(f"cum_{c}", F.sum(c).over(wi) + F.col(f"_off_{c}"))
        work = work.withColumn(f"before_{c}", F.col(f"cum_{c}") - F.col(c))
    return work.drop("_o", "_bk", *[f"_off_{c}" for c in sum_cols])


def value_counts(df: DataFrame, group_cols: list[str], value_col: str, weights: dict[str, Column] | None = None) -> DataFrame:
    """One row per (group, non-null value) with ``n`` and any extra weighted sums."""
    weights = weights or {}
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(w).alias(name) for name, w in weights.items()])
    )


def average_ranks(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str = "avg_rank",
                  buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Attach the ascending average rank (ties share the mean rank) of ``value_col`` within groups.

    Null values get a null rank.  Ranks are computed on distinct values and
    joined back, so ties cost one row.
    """
    vc = value_counts(df, group_cols, value_col)
    rs = running_sums(vc, group_cols, value_col, ["n"], buckets=buckets)
    ranks = rs.select(*group_cols, value_col, (F.col("before_n") + (F.col("n") + F.lit(1)) / F.lit(2.0)).alias(rank_col))
    return df.join(ranks, [*group_cols, value_col], "left")


def group_sizes(df: DataFrame, group_cols: list[str], name: str = "group_n") -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))


def row_positions(df: DataFrame, order_col: str, tie_cols: list[str], *, group_cols: list[str] | None = None,
                  descending: bool = False, name: str = "position") -> DataFrame:
    """Exact 1-based position of every row ordered by ``order_col`` then ``tie_cols`` (ascending).

    Positions of distinct values come from the bucketed running count; only
    rows sharing one value are ordered by a window, so no task sees more than
    one value's ties.  Null values get no position.
    """
    group_cols = group_cols or []
    vc = value_counts(df, group_cols, order_col)
    rs = running_sums(vc, group_cols, order_col, ["n"], descending=descending).select(
        *group_cols, order_col, "before_n", F.col("n").alias("_ties"))
    j = df.join(rs, [*group_cols, order_col], "inner")
    tie = Window.partitionBy(*group_cols, order_col).orderBy(*[F.col(c) for c in tie_cols])
    within = F.when(F.col("_ties") > 1, F.row_number().over(tie)).otherwise(F.lit(1))
    return j.withColumn(name, (F.col("before_n") + within).cast("bigint")).drop("before_n", "_ties")


def interpolated_quantile(df: DataFrame, value_col: str, q: float) -> float | None:
    """The exact ``q``-quantile of a column's values, interpolated between neighbours; null without values."""
    rs = running_sums(value_counts(df, [], value_col), [], value_col, ["n"]).select(value_col, "before_n", "cum_n")
    size = rs.agg(F.max("cum_n")).first()[0]
    if not size:
        return None
    place = (size - 1) * q
    low, high = int(place), min(int(place) + 1, size - 1)
    held = lambda k: F.max(F.when((F.col("before_n") <= k) & (F.col("cum_n") > k), F.col(value_col)))
    below, above = rs.agg(held(low), held(high)).first()
    return below + (above - below) * (place - low)
