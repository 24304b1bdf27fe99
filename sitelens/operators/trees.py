"""Many small tree models grown together with histogram aggregates.

Positive-unlabeled bagging needs hundreds of small tree models (folds × bags,
each a forest or a boosted sequence).  Fitting them one library call at a
time leaves a cluster idle between tiny jobs.  Here every model, and every
tree of every forest, grows in the same Spark jobs:

* Inputs are binned once at global approximate quantiles (``max_bins`` per
  feature, the bin edges are a fixed-size array).
* Each level of every tree is one grouped aggregate over
  (model, tree, node, feature, bin) of the gradient sums ``G`` and ``H``;
  a window over the at most ``max_bins`` bins of each group turns them into
  left/right sums, and the best split of every node is chosen by ``max_by``.
  The split table has one row per node, so it is small and broadcast back.
* Forests draw Poisson(1) bootstrap weights per (model, tree, row) from a
  seeded hash and pick ``ceil(sqrt(d))`` candidate features per node by hash
  rank; a leaf predicts the weighted share of positives.
* Boosting (log loss) grows one tree per model per round with Newton leaf
  values; rounds are sequential, all models advance together, and the
  per-row margins are checkpointed every few rounds to keep lineage short.

Where every model's training rows fit a task, as bags of the stores of one
chain do, each model grows in a task of its own instead (``tree_tasks``),
which saves the thousands of small jobs that boosting takes level by level.

Trees are returned as small tables (model, tree, node, feature, bin) and
(model, tree, node, value); scoring brings them together with the rows that they
score, group by group, without exploding rows per tree.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sitelens.operators import tree_tasks
from sitelens.operators.sampling import unit_hash
from sitelens.session import ensure_checkpoint_dir

# Inverse CDF of Poisson(1), for bootstrap multiplicities 0..8.
_POISSON_CDF = [0.36787944117144233, 0.7357588823428847, 0.9196986029286058, 0.9810118431238462,
                0.9963401531726563, 0.9994058151824183, 0.9999167588507119, 0.9999897508033253, 0.9999988747974494]


# Training rows of a model up to which it grows in one task; about 200 bytes each.
ROWS_PER_TASK = 2_000_000
# Rows that a task scores with one copy of their models' trees.
ROWS_SCORED_TOGETHER = 100_000


def _grow_in_tasks(base: DataFrame, model_cols: list[str], grow) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Splits, leaves and priors of all models, each grown by ``grow(rows, key)`` in a task; None if one is too large."""
    largest, models = base.groupBy(*model_cols).count().agg(F.max("count"), F.count(F.lit(1))).first()
    if models and largest > ROWS_PER_TASK:
        return None
    keys = ", ".join(f"`{c}` {base.schema[c].dataType.simpleString()}" for c in model_cols)

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return grow(rows, key).assign(**dict(zip(model_cols, key)))[[*model_cols, "tree", "node", "f", "b", "value"]]

    # The rows are few but take long, so they are spread over all cores.
    tasks = max(1, min(models, 4 * base.sparkSession.sparkContext.defaultParallelism))
    dealt = base.repartition(tasks, *model_cols).groupBy(*model_cols)
    nodes = dealt.applyInPandas(fit, f"{keys}, tree int, node int, f int, b int, value double").checkpoint(eager=True)
    leaf = F.col("f") < 0
    return (nodes.where(~leaf).withColumnRenamed("value", "gain"), nodes.where(leaf & (F.col("tree") >= 0)).drop("f", "b"),
            nodes.where(F.col("tree") < 0).select(*model_cols, F.col("value").alias("_f0")))


def bin_edges(df: DataFrame, features: list[str], max_bins: int = 32) -> dict[str, list[float]]:
    """Distinct approximate quantile edges per feature (at most max_bins - 1 each)."""
    probs = [i / max_bins for i in range(1, max_bins)]
    row = df.agg(*[F.percentile_approx(F.col(f).cast("double"), probs, 10000).alias(f) for f in features]).collect()[0]
    return {f: sorted({float(v) for v in (row[f] or []) if v is not None}) for f in features}


def with_bins(df: DataFrame, features: list[str], edges: dict[str, list[float]]) -> DataFrame:
    """Add ``_bins``: array of bin indices (number of edges strictly below the value; null values go to bin 0)."""
    bins = []
    for f in features:
        arr = F.array(*[F.lit(e) for e in edges[f]]) if edges[f] else F.array().cast("array<double>")
        bins.append(F.coalesce(F.size(F.filter(arr, lambda e: e < F.col(f).cast("double"))), F.lit(0)))
    return df.withColumn("_bins", F.array(*bins))


def _poisson(u: Column) -> Column:
    w = F.lit(len(_POISSON_CDF))
    for k in range(len(_POISSON_CDF) - 1, -1, -1):
        w = F.when(u < F.lit(_POISSON_CDF[k]), F.lit(k)).otherwise(w)
    return w


def _best_splits(state: DataFrame, group: list[str], d: int, *, min_leaf: float, lam: float,
                 subset: int | None, seed: int) -> DataFrame:
    """Best (feature, bin) split of every active node; one row per node that can be split."""
    long = state.select(*group, "node", "_g", "_h", "_c", F.posexplode("_bins").alias("f", "b"))
    hist = long.groupBy(*group, "node", "f", "b").agg(F.sum("_g").alias("G"), F.sum("_h").alias("H"), F.sum("_c").alias("C"))
    if subset is not None and subset < d:
        # ceil(sqrt(d)) candidate features per node, chosen by seeded hash rank
        r = Window.partitionBy(*group, "node").orderBy(unit_hash(F.lit(seed), *[F.col(c) for c in group], F.col("node"), F.col("f")))
        feats = hist.select(*group, "node", "f").distinct().withColumn("_fr", F.rank().over(r)).where(F.col("_fr") <= subset).drop("_fr")
        hist = hist.join(feats, [*group, "node", "f"], "inner")
    w = Window.partitionBy(*group, "node", "f").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wt = Window.partitionBy(*group, "node", "f")
    c = hist.select(
        *group, "node", "f", "b",
        F.sum("G").over(w).alias("GL"), F.sum("H").over(w).alias("HL"), F.sum("C").over(w).alias("CL"),
        F.sum("G").over(wt).alias("GT"), F.sum("H").over(wt).alias("HT"), F.sum("C").over(wt).alias("CT"),
    )
    gr, hr, cr = F.col("GT") - F.col("GL"), F.col("HT") - F.col("HL"), F.col("CT") - F.col("CL")
    gain = (F.col("GL") * F.col("GL") / (F.col("HL") + F.lit(lam)) + gr * gr / (hr + F.lit(lam))
            - F.col("GT") * F.col("GT") / (F.col("HT") + F.lit(lam)))
    ok = (F.col("CL") >= F.lit(min_leaf)) & (cr >= F.lit(min_leaf)) & (F.col("HL") > 0) & (hr > 0)
    cand = c.where(ok).withColumn("gain", F.round(gain, 9)).where(F.col("gain") > F.lit(1e-12))
    best = cand.groupBy(*group, "node").agg(
        F.max(F.struct(F.col("gain").alias("g"), (-F.col("f")).alias("nf"), (-F.col("b")).alias("nb"))).alias("_m"))
    return best.select(*group, "node", (-F.col("_m.nf")).cast("int").alias("f"), (-F.col("_m.nb")).cast("int").alias("b"),
                       F.col("_m.g").alias("gain"))


def _advance(state: DataFrame, splits: DataFrame, group: list[str]) -> DataFrame:
    """Move rows of split nodes to their child; rows of unsplit nodes become final."""
    j = state.join(F.broadcast(splits.drop("gain").withColumnRenamed("f", "_sf").withColumnRenamed("b", "_sb")), [*group, "node"], "left")
    go_right = (F.element_at("_bins", F.col("_sf") + 1) > F.col("_sb")).cast("int")
    child = F.col("node") * 2 + 1 + go_right
    return j.withColumn("_done", F.col("_sf").isNull()).withColumn(
        "node", F.when(F.col("_sf").isNull(), F.col("node")).otherwise(child)).drop("_sf", "_sb")


def grow_level_wise(state: DataFrame, group: list[str], d: int, depth: int, *, min_leaf: float, lam: float,
                    subset: int | None, seed: int, collect: bool = False) -> tuple[DataFrame, DataFrame]:
    """Grow all trees of ``state`` (keyed by ``group``) to ``depth``; returns (splits, rows at their leaves).

    ``state`` holds group columns, ``_bins``, and per-row sums ``_g``, ``_h``,
    ``_c`` (weights already applied).  With ``collect`` each level's split
    table (one row per node of every model, independent of the data size) is
    brought to the driver and re-created as a local relation; otherwise the
    splits and row states are checkpointed.
    """
    spark = state.sparkSession
    st = state.withColumn("node", F.lit(0)).withColumn("_done", F.lit(False))
    done_parts = []
    split_parts = []
    schema = None
    for _ in range(depth):
        active = st.where(~F.col("_done"))
        sp = _best_splits(active, group, d, min_leaf=min_leaf, lam=lam, subset=subset, seed=seed)
        if collect:
            schema = schema or sp.schema
            sp = spark.createDataFrame(sp.collect(), schema)
        else:
            sp = sp.checkpoint(eager=True)
        split_parts.append(sp)
        st = _advance(active, sp, group)
        if not collect:
            st = st.checkpoint(eager=True)
        done_parts.append(st.where(F.col("_done")))
        st = st.where(~F.col("_done"))
    leaves_rows = st
    for p in done_parts:
        leaves_rows = leaves_rows.unionByName(p)
    splits = split_parts[0]
    for p in split_parts[1:]:
        splits = splits.unionByName(p)
    return splits, leaves_rows


def fit_forest(rows: DataFrame, model_cols: list[str], features: list[str], *, trees: int = 50, depth: int = 6,
               min_leaf: int = 2, max_bins: int = 32, seed: int = 42, label: str = "y", weight: str | None = "w",
               edges: dict[str, list[float]] | None = None) -> dict:
    """Random forests (bootstrap rows, sqrt(d) features per node) for every model key at once.

    Returns {"splits", "leaves", "edges", "features", "depth"}; leaves predict
    the weighted share of positives.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)  # read for the edges, the sizes and the fits
    edges = edges or bin_edges(rows, features, max_bins)
    d = len(features)
    base = with_bins(rows, features, edges).select(
        *model_cols, "_rid", F.col(label).cast("double").alias("_y"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"), "_bins")
    subset = max(1, math.ceil(math.sqrt(d)))
    small = _grow_in_tasks(base.drop("_rid"), model_cols,
                           lambda own, key: tree_tasks.forest_nodes(own, key, trees, depth, min_leaf, subset, seed))
    if small:
        return {"splits": small[0], "leaves": small[1], "edges": edges, "features": features, "depth": depth,
                "group": [*model_cols, "tree"], "model_cols": model_cols, "kind": "forest"}
    tr = base.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    boot = _poisson(unit_hash(F.lit(seed), *[F.col(c) for c in model_cols], F.col("tree"), F.col("_rid")))
    tr = tr.withColumn("_bw", boot * F.col("_w")).where(F.col("_bw") > 0)
    state = tr.select(*model_cols, "tree", "_bins", (F.col("_bw") * F.col("_y")).alias("_g"), F.col("_bw").alias("_h"),
                      F.col("_bw").alias("_c"))
    group = [*model_cols, "tree"]
    splits, at_leaves = grow_level_wise(state, group, d, depth, min_leaf=min_leaf, lam=0.0,
                                        subset=subset, seed=seed)
    leaves = at_leaves.groupBy(*group, "node").agg((F.sum("_g") / F.sum("_h")).alias("value")).checkpoint(eager=True)
    return {"splits": splits, "leaves": leaves, "edges": edges, "features": features, "depth": depth,
            "group": group, "model_cols": model_cols, "kind": "forest"}


def fit_boosting(rows: DataFrame, model_cols: list[str], features: list[str], *, rounds: int = 150, depth: int = 3,
                 step: float = 0.1, lam: float = 1e-6, min_leaf: int = 1, max_bins: int = 32, seed: int = 42,
                 label: str = "y", weight: str | None = "w",
                 edges: dict[str, list[float]] | None = None) -> dict:
    """Gradient-boosted trees with log loss for every model key at once (Newton leaves, shrinkage ``step``)."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)  # read for the edges, the sizes and the fits
    edges = edges or bin_edges(rows, features, max_bins)
    d = len(features)
    base = with_bins(rows, features, edges).select(
        *model_cols, "_rid", F.col(label).cast("double").alias("_y"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"), "_bins")
    small = _grow_in_tasks(base.drop("_rid"), model_cols,
                           lambda own, _: tree_tasks.boosting_nodes(own, rounds, depth, step, min_leaf, lam))
    if small:
        return {"splits": small[0], "leaves": small[1], "edges": edges, "features": features, "depth": depth,
                "group": [*model_cols, "tree"], "model_cols": model_cols, "kind": "boosting", "prior": small[2]}
    prior = base.groupBy(*model_cols).agg(
        F.log(F.greatest(F.lit(1e-12), F.sum(F.col("_w") * F.col("_y"))) /
              F.greatest(F.lit(1e-12), F.sum(F.col("_w") * (F.lit(1.0) - F.col("_y"))))).alias("_f0"))
    prior = prior.checkpoint(eager=True)
    cur = base.join(F.broadcast(prior), model_cols, "inner").withColumnRenamed("_f0", "_F").checkpoint(eager=True)
    all_splits, all_leaves = [], []
    for r in range(rounds):
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_F")))
        # label, weight and margin ride along with the gradients, so the next round's
        # table is derived from this round's rows alone and the plan never nests
        state = cur.select(*model_cols, "_rid", "_bins", "_y", "_w", "_F", (F.col("_w") * (F.col("_y") - p)).alias("_g"),
                           (F.col("_w") * p * (F.lit(1.0) - p)).alias("_h"), F.col("_w").alias("_c")).withColumn("tree", F.lit(r))
        state = state.persist(StorageLevel.MEMORY_AND_DISK)
        group = [*model_cols, "tree"]
        splits, at_leaves = grow_level_wise(state, group, d, depth, min_leaf=min_leaf, lam=lam, subset=None, seed=seed,
                                            collect=True)
        leaves = at_leaves.groupBy(*group, "node").agg(
            (F.lit(step) * F.sum("_g") / (F.sum("_h") + F.lit(lam))).alias("value"))
        leaves = spark.createDataFrame(leaves.collect(), leaves.schema)
        all_splits.append(splits)
        all_leaves.append(leaves)
        nxt = at_leaves.join(F.broadcast(leaves.drop("tree").withColumnRenamed("value", "_dv")), [*model_cols, "node"], "left")
        cur = nxt.select(*model_cols, "_rid", "_bins", "_y", "_w",
                         (F.col("_F") + F.coalesce(F.col("_dv"), F.lit(0.0))).alias("_F")).checkpoint(eager=True)
        state.unpersist()
    splits = _union(all_splits).checkpoint(eager=True)
    leaves = _union(all_leaves).checkpoint(eager=True)
    return {"splits": splits, "leaves": leaves, "edges": edges, "features": features, "depth": depth,
            "group": [*model_cols, "tree"], "model_cols": model_cols, "kind": "boosting", "prior": prior}


def fit_candidates(rows: DataFrame, model_cols: list[str], features: list[str], kind: str, settings: list[dict], seed: int = 42) -> dict:
    """Models of one kind ('forest' or 'boosting') under several settings at once, told apart by a first key ``candidate``.

    ``settings`` are those of ``fit_forest`` or ``fit_boosting``, numbered in their order.
    """
    depth, edges = max(x["depth"] for x in settings), bin_edges(rows, features)
    copies = with_bins(rows, features, edges).select(
        F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1))).alias("candidate"), *model_cols, F.col("y").cast("double").alias("_y"),
        F.col("w").cast("double").alias("_w"), "_bins")
    subset = max(1, math.ceil(math.sqrt(len(features))))

    def grow(own: pd.DataFrame, key: tuple) -> pd.DataFrame:
        if kind == "forest":
            return tree_tasks.forest_nodes(own, key[1:], subset=subset, seed=seed, **settings[key[0]])
        return tree_tasks.boosting_nodes(own, min_leaf=1, lam=1e-6, **settings[key[0]])

    keys = ["candidate", *model_cols]
    small = _grow_in_tasks(copies, keys, grow)
    if small is None:
        fit = fit_forest if kind == "forest" else fit_boosting
        fitted = [fit(rows, model_cols, features, seed=seed, edges=edges, **own) for own in settings]
        tables = [name for name in ("splits", "leaves", "prior") if name in fitted[0]]
        small = [_union([model[name].withColumn("candidate", F.lit(k)) for k, model in enumerate(fitted)]) for name in tables]
    model = {"splits": small[0], "leaves": small[1], "edges": edges, "features": features, "depth": depth, "group": [*keys, "tree"], "model_cols": keys, "kind": kind}
    return model | ({"prior": small[2]} if kind == "boosting" else {})


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_binned(model: dict, rows: DataFrame, by: list[str], out: str = "score", largest: int | None = None) -> DataFrame:
    """Add the mean score of the models of each row's ``by`` group; ``rows`` hold the row's ``_bins``.

    Trees meet the rows of their group in a task and never gather elsewhere.  A large group is spread over several
    tasks, each with a copy of its trees; ``largest`` is the most rows of a group, counted where not given.  Rows of
    a group without models score null.
    """
    keys = model["model_cols"]
    if largest is None:
        largest = rows.groupBy(*by).count().agg(F.max("count")).first()[0]
    shares = max(1, -(-(largest or 0) // ROWS_SCORED_TOGETHER))
    columns = lambda table, f, b, value: table.select(*keys, F.col("tree").cast("int").alias("tree"), F.col("node").cast("int").alias("node"), f.cast("int").alias("f"), b.cast("int").alias("b"), value.cast("double").alias("value"))
    none = F.lit(-1)
    nodes = columns(model["splits"], F.col("f"), F.col("b"), F.lit(0.0)).unionByName(columns(model["leaves"], none, none, F.col("value")))
    boosted = model["kind"] == "boosting"
    if boosted:
        nodes = nodes.unionByName(columns(model["prior"].withColumns({"tree": none, "node": F.lit(0)}), none, none, F.col("_f0")))
    nodes = nodes.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*rows.columns), F.lit(shares)).cast("int"))
    depth = model["depth"]

    def score(own: pa.Table, trees: pa.Table) -> pa.Table:
        own = own.drop_columns(["_share"])
        values = pa.nulls(own.num_rows, pa.float64())
        if own.num_rows and trees.num_rows:
            table = trees.to_pandas()
            leaf = table.f < 0
            priors = table[table.tree < 0].rename(columns={"value": "_f0"})[[*keys, "_f0"]] if boosted else None
            grown = tree_tasks.arrays(table[~leaf], table[leaf & (table.tree >= 0)], priors, keys, depth)
            bins = np.stack(own["_bins"].to_numpy()).astype(np.int64)
            values = pa.array(tree_tasks.mean_score(grown, bins, depth), pa.float64())
        return own.append_column(out, values)

    schema = StructType([*rows.schema.fields, StructField(out, DoubleType())])
    return dealt.groupBy(*by, "_share").cogroup(nodes.groupBy(*by, "_share")).applyInArrow(score, schema)


def predict(model: dict, df: DataFrame, by: list[str], out: str = "score") -> DataFrame:
    """Mean prediction over the models of each row's ``by`` group: leaf shares of forests, probabilities of boosting."""
    return score_binned(model, with_bins(df, model["features"], model["edges"]), by, out).drop("_bins")
