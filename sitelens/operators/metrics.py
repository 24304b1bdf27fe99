"""Ranking metrics as grouped aggregates over distinct scores.

All metrics are computed from one row per (group, distinct score) holding the
number of positives and negatives at that score, so ties are handled exactly
and no metric needs the rows in one task.  Groups (a fold, a model, a bag, a
bootstrap replicate) are evaluated together in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.operators.common import attach_scalars
from sitelens.operators.ordered import running_sums


def score_counts(df: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "s",
                 weight: Column | None = None) -> DataFrame:
    """One row per (group, score): weighted positives ``pos`` and negatives ``neg``."""
    w = weight if weight is not None else F.lit(1)
    return (
        df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(*group_cols, F.col(score_col).alias("score"))
        .agg(
            F.sum(F.when(F.col(label_col) == 1, w).otherwise(F.lit(0))).alias("pos"),
            F.sum(F.when(F.col(label_col) == 1, F.lit(0)).otherwise(w)).alias("neg"),
        )
    )


def auc(df: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "s",
        weight: Column | None = None) -> DataFrame:
    """Mann–Whitney AUC per group (ties count one half); null when a class is absent.

    Returns the group columns, ``auc``, ``n_pos`` and ``n_neg``.
    """
    sc = score_counts(df, group_cols, score_col, label_col, weight)
    rs = running_sums(sc, group_cols, "score", ["neg"])
    per = rs.groupBy(*group_cols).agg(
        F.sum(F.col("pos") * (F.col("before_neg") + F.col("neg") / F.lit(2.0))).alias("_u"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    value = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg")))
    return per.select(*group_cols, value.cast("double").alias("auc"), "n_pos", "n_neg")


def fold_summary(fold_aucs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Mean and population deviation of per-fold AUC over folds where it is defined."""
    return fold_aucs.where(F.col("auc").isNotNull()).groupBy(*group_cols).agg(
        F.avg("auc").alias("fold_mean"), F.stddev_pop("auc").alias("fold_sd"), F.count(F.lit(1)).cast("int").alias("folds_used")
    )


def average_precision(df: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "s") -> DataFrame:
    """Average precision per group: sum of recall steps times precision over distinct scores, high to low."""
    sc = score_counts(df, group_cols, score_col, label_col)
    rs = running_sums(sc, group_cols, "score", ["pos", "neg"], descending=True)
    tot = sc.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum(F.col("pos") + F.col("neg")).alias("_N"))
    j = rs.join(tot, group_cols, "inner") if group_cols else attach_scalars(rs, tot)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    step = F.col("pos") / F.col("_P")
    per = j.groupBy(*group_cols).agg(F.sum(step * prec).alias("_ap"), F.first("_P").alias("targets"), F.first("_N").alias("sites"))
    return per.select(*group_cols, F.when(F.col("targets") > 0, F.col("_ap")).alias("ap"), "targets", "sites")


def gains_table(df: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "s") -> DataFrame:
    """Per group and distinct score t (high to low): k, tp, precision, recall and lift of score ≥ t."""
    sc = score_counts(df, group_cols, score_col, label_col)
    rs = running_sums(sc, group_cols, "score", ["pos", "neg"], descending=True)
    tot = sc.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum(F.col("pos") + F.col("neg")).alias("_N"))
    j = rs.join(tot, group_cols, "inner") if group_cols else attach_scalars(rs, tot)
    k = F.col("cum_pos") + F.col("cum_neg")
    return j.select(
        *group_cols,
        F.col("score").alias("threshold"),
        k.cast("bigint").alias("k"),
        F.col("cum_pos").cast("bigint").alias("tp"),
        (F.col("cum_pos") / k).alias("precision"),
        F.when(F.col("_P") > 0, F.col("cum_pos") / F.col("_P")).alias("recall"),
        F.when(F.col("_P") > 0, (F.col("cum_pos") / k) / (F.col("_P") / F.col("_N"))).alias("lift"),
        F.col("_P").alias("P"), F.col("_N").alias("N"), F.col("cum_neg").alias("fp"),
    )


def youden(df: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "s") -> DataFrame:
    """The highest distinct score maximising tpr − fpr, per group; null gate if a class is empty."""
    g = gains_table(df, group_cols, score_col, label_col)
    neg_total = F.col("N") - F.col("P")
    scored = g.select(
        *group_cols, "threshold", "k",
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(neg_total > 0, F.col("fp") / neg_total).alias("fpr"),
        "P", "N",
    ).withColumn("j", F.col("tpr") - F.col("fpr"))
    best = scored.groupBy(*group_cols).agg(
        F.max(F.struct(F.col("j"), F.col("threshold"), F.col("tpr"), F.col("fpr"), F.col("k"))).alias("b"),
        F.first("P").alias("P"), F.first("N").alias("N"),
    )
    ok = (F.col("P") > 0) & (F.col("N") - F.col("P") > 0)
    return best.select(
        *group_cols,
        F.when(ok, F.col("b.threshold")).alias("gate"),
        F.when(ok, F.col("b.j")).alias("j"),
        F.when(ok, F.col("b.tpr")).alias("tpr"),
        F.when(ok, F.col("b.fpr")).alias("fpr"),
        F.when(ok, F.col("b.k")).cast("bigint").alias("passing"),
    )


def top_fraction_metrics(df: DataFrame, group_cols: list[str], fractions: list[float], *, score_col: str = "score",
                         label_col: str = "s", tie_cols: list[str] | None = None, rounding: str = "floor") -> DataFrame:
    """Precision, recall and lift of the first k rows, k = max(1, floor or ceil(n·f)).

    Rows are ordered by score descending, then ``tie_cols`` ascending, so ties
    are cut at an exact row.  The ordered position comes from the ordered scan
    over (score, tie columns), never from a window over all rows.
    """
    tie_cols = tie_cols or []
    if not group_cols:
        res = top_fraction_metrics(df.withColumn("_g", F.lit(0)), ["_g"], fractions, score_col=score_col,
                                   label_col=label_col, tie_cols=tie_cols, rounding=rounding)
        return res.drop("_g")
    base = df.where(F.col(score_col).isNotNull())
    # position of each row: rows with a higher score, plus rows with the same score sorting before it
    sc = base.groupBy(*group_cols, F.col(score_col).alias("_sc")).agg(F.count(F.lit(1)).alias("n"),
                                                                        F.sum(F.col(label_col)).alias("pos"))
    rs = running_sums(sc, group_cols, "_sc", ["n", "pos"], descending=True)
    tot = base.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label_col)).alias("_P"))
    kexpr = F.floor(F.col("_n") * F.col("fraction")) if rounding == "floor" else F.ceil(F.col("_n") * F.col("fraction"))
    tk = tot.withColumn("fraction", F.explode(F.array(*[F.lit(float(f)) for f in fractions])))
    tk = tk.withColumn("k", F.greatest(F.lit(1), kexpr).cast("bigint"))
    # whole score levels inside the cut
    j = rs.join(tk, group_cols, "inner")
    full = j.where(F.col("cum_n") <= F.col("k")).groupBy(*group_cols, "fraction").agg(F.max("cum_pos").alias("_tp_full"),
                                                                                       F.max("cum_n").alias("_k_full"))
    # the level cut through the middle: take its first rows in tie order
    partial = j.where((F.col("before_n") < F.col("k")) & (F.col("cum_n") > F.col("k"))).select(
        *group_cols, "fraction", "_sc", (F.col("k") - F.col("before_n")).alias("_take"))
    from pyspark.sql import Window
    lvl = base.select(*group_cols, F.col(score_col).alias("_sc"), F.col(label_col).alias("_lab"), *tie_cols)
    pj = lvl.join(partial, [*group_cols, "_sc"], "inner")
    w = Window.partitionBy(*group_cols, "fraction").orderBy(*[F.col(c) for c in tie_cols])
    ptp = pj.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_take")).groupBy(*group_cols, "fraction").agg(
        F.sum("_lab").alias("_tp_part"))
    out = tk.join(full, [*group_cols, "fraction"], "left").join(ptp, [*group_cols, "fraction"], "left")
    tp = (F.coalesce(F.col("_tp_full"), F.lit(0)) + F.coalesce(F.col("_tp_part"), F.lit(0))).cast("bigint")
    return out.select(
        *group_cols, "fraction", "k", tp.alias("tp"),
        (tp / F.col("k")).alias("precision"),
        F.when(F.col("_P") > 0, tp / F.col("_P")).alias("recall"),
        F.when(F.col("_P") > 0, (tp / F.col("k")) / (F.col("_P") / F.col("_n"))).alias("lift"),
    )
