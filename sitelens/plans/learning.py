"""Cross-validation folds, positive-unlabeled bagging and scoring jobs.

Folds are assigned per 0.02-degree block so that no block spans two folds.
Bags are a membership table (training set, bag, site) drawn by seeded
hashes.  Inputs are the seven engineered features; missing values are
replaced by the training-fold mean and the result standardised with the
training fold's mean and population deviation, computed by one grouped
aggregate and combined per fold on the few per-fold summaries.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.operators.common import SITE_KEY, attach_scalars
from sitelens.operators.learners import (betas_frame, fit_logistic, fit_mllib_bags, gaussian_nb, mean_logistic_score,
                                         mllib_positive_probability)
from sitelens.operators.ordered import row_positions, running_sums
from sitelens.operators.sampling import draw_with_replacement, take_lowest, unit_hash
from sitelens.plans.profile import ENGINEERED, build_training_table, engineer_columns, standardized_wide
from sitelens.plans.features import CORE_FEATURES, core_table
from sitelens.session import staged, write_stage

FOLDS = 5
BAGS = 30
SEED = 42
# Largest number of blocks whose sizes are dealt to folds on the driver (one row per block).
MAX_BLOCKS = 5_000_000


# ---------------------------------------------------------------- folds

def deal_blocks(block_sizes: list[tuple[str, int]], folds: int = FOLDS) -> dict[str, int]:
    """Largest block first, each into the fold with the fewest sites so far (ties to the lowest fold)."""
    order = sorted(block_sizes, key=lambda t: (-t[1], t[0]))
    heap = [(0, f) for f in range(folds)]
    heapq.heapify(heap)
    out = {}
    for block, size in order:
        load, f = heapq.heappop(heap)
        out[block] = f
        heapq.heappush(heap, (load + size, f))
    return out


def assign_spatial_folds(rows: DataFrame, folds: int = FOLDS, block_col: str = "block") -> DataFrame:
    """Attach ``fold`` to rows by dealing whole blocks to folds in size order.

    Only the per-block counts (one row per block, bounded by the area
    covered, checked against MAX_BLOCKS) are dealt on the driver; the
    block-to-fold map is joined back to the rows.
    """
    counts = rows.groupBy(block_col).agg(F.count(F.lit(1)).alias("_n"))
    n_blocks = counts.count()
    if n_blocks > MAX_BLOCKS:
        raise ValueError(f"{n_blocks} blocks exceed {MAX_BLOCKS}; use a coarser block grid")
    sizes = [(r[block_col], int(r["_n"])) for r in counts.collect()]
    mapping = deal_blocks(sizes, folds)
    spark = rows.sparkSession
    fmap = spark.createDataFrame(list(mapping.items()), f"{block_col} string, fold int")
    if n_blocks <= 100_000:
        fmap = F.broadcast(fmap)
    return rows.join(fmap, block_col, "inner")


def spatial_fold_table(spark: SparkSession, root: str) -> DataFrame:
    """Site folds by block, staged once per session."""
    return staged(spark, root, "spatial_folds",
                  lambda: assign_spatial_folds(build_training_table(spark, root)).select(*SITE_KEY, "s", "block", "fold"))


def spatial_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five cross-validation folds such that no 0.02-degree block spans two folds."""
    return spatial_fold_table(spark, root).select(*SITE_KEY, "s", "block", F.col("fold").cast("int").alias("fold"))


def stratified_fold_frame(rows: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Random folds keeping the label ratio: rank by seeded hash within label, fold = rank mod k.

    The rank is an ordered scan over distinct hash values (no window over all
    rows of a label); rows sharing a hash are ordered by key.
    """
    h = rows.withColumn("_h", unit_hash(F.lit(seed), *[F.col(c) for c in SITE_KEY]))
    vc = h.groupBy("s", "_h").agg(F.count(F.lit(1)).alias("n"))
    rs = running_sums(vc, ["s"], "_h", ["n"]).select("s", "_h", "before_n", F.col("n").alias("_tie_n"))
    j = h.join(rs, ["s", "_h"], "inner")
    tie = Window.partitionBy("s", "_h").orderBy(*SITE_KEY)
    pos = F.col("before_n") + F.when(F.col("_tie_n") > 1, F.row_number().over(tie) - 1).otherwise(F.lit(0))
    return j.withColumn("fold", F.pmod(pos, F.lit(folds)).cast("int")).drop("_h", "before_n", "_tie_n")


def stratified_folds(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Random five-fold split keeping the target ratio in every fold, repeatable for a seed."""
    sites = core_table(spark, root).select(*SITE_KEY, "s")
    return stratified_fold_frame(sites, FOLDS, seed).select(*SITE_KEY, "s", "fold")


# ---------------------------------------------------------------- inputs and scaling

def model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Keys, label, block, spatial fold and the seven engineered inputs of every site (staged)."""
    def build():
        core = core_table(spark, root)
        eng = core.select(*SITE_KEY, "s", "lat", "lon", *engineer_columns())
        folds = spatial_fold_table(spark, root).select(*SITE_KEY, "block", "fold")
        return eng.join(folds, SITE_KEY, "inner")
    return staged(spark, root, "model_inputs", build)


def _combine(parts: list[tuple[float, float, float]]) -> tuple[float, float, float]:
    """Combine (count, mean, M2) summaries (Chan et al.)."""
    n, mean, m2 = 0.0, 0.0, 0.0
    for nb, mb, m2b in parts:
        if nb == 0:
            continue
        delta = mb - mean
        tot = n + nb
        mean = mean + delta * nb / tot
        m2 = m2 + m2b + delta * delta * n * nb / tot
        n = tot
    return n, mean, m2


def fold_scalers(frame: DataFrame, features: list[str], fold_col: str | None = "fold", folds: int = FOLDS) -> DataFrame:
    """Per training fold f (rows not in f): fill value and deviation of each feature after mean filling.

    Returns one row per fold with ``<f>__mu`` and ``<f>__sd`` (0 replaced by
    1).  With ``fold_col=None`` a single scaler over all rows is returned
    under fold -1.  Only per-fold summaries (folds × features numbers) reach
    the driver.
    """
    g = [F.col(fold_col).alias("_fold")] if fold_col else [F.lit(-1).alias("_fold")]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        aggs += [F.count(F.col(f)).alias(f"{f}__n"), F.avg(F.col(f)).alias(f"{f}__m"), F.var_pop(F.col(f)).alias(f"{f}__v")]
    per = {r["_fold"]: r for r in frame.groupBy(*g).agg(*aggs).collect()}
    targets = list(range(folds)) if fold_col else [-1]
    out = []
    for t in targets:
        parts_rows = [r for k, r in per.items() if (k != t or not fold_col)]
        n_rows = sum(r["_rows"] for r in parts_rows)
        vals = [t]
        for f in features:
            n, mu, m2 = _combine([(float(r[f"{f}__n"]), float(r[f"{f}__m"] or 0.0),
                                   float((r[f"{f}__v"] or 0.0) * r[f"{f}__n"])) for r in parts_rows])
            sd = math.sqrt(m2 / n_rows) if n_rows else 0.0
            vals += [mu if n else 0.0, sd if sd > 0 else 1.0]
        out.append(tuple(vals))
    cols = ["fold"] + [x for f in features for x in (f"{f}__mu", f"{f}__sd")]
    return frame.sparkSession.createDataFrame(out, cols)


def apply_scaler(frame: DataFrame, scaler: DataFrame, features: list[str], on: str | None = "fold") -> DataFrame:
    """Fill nulls with the scaler mean and standardise; ``on=None`` applies a single (fold -1) scaler."""
    if on:
        j = frame.join(F.broadcast(scaler.withColumnRenamed("fold", on)), on, "inner")
    else:
        j = attach_scalars(frame, scaler.drop("fold"))
    for f in features:
        j = j.withColumn(f, (F.coalesce(F.col(f).cast("double"), F.col(f"{f}__mu")) - F.col(f"{f}__mu")) / F.col(f"{f}__sd"))
    return j.drop(*[c for f in features for c in (f"{f}__mu", f"{f}__sd")])


# ---------------------------------------------------------------- bags

def bag_membership(rows: DataFrame, bags: int = BAGS, seed: int = SEED, sets_col: str = "tsets", replace: bool = True) -> DataFrame:
    """Bags per training set: all its targets plus as many others, drawn by seeded hash.

    ``rows`` holds (source, source_id, s, tsets) where ``tsets`` lists the
    training sets a row belongs to.  Others are drawn without replacement,
    or with replacement when the set has fewer others than targets; without
    ``replace`` such a set takes all of its others once.  A set without others gets no bags.  Returns (tset, bag, source, source_id, s, w).
    """
    exploded = rows.select(*SITE_KEY, "s", F.explode(sets_col).alias("tset"))
    need = exploded.groupBy("tset").agg(F.count_if(F.col("s") == 1).alias("n"), F.count_if(F.col("s") == 0).alias("pool_n"))
    if not replace:
        need = need.withColumn("n", F.least("n", "pool_n"))
    need_rows = need.collect()  # one row per training set
    spark = rows.sparkSession
    bag_ids = F.explode(F.sequence(F.lit(0), F.lit(bags - 1))).alias("bag")
    pos = exploded.where(F.col("s") == 1).select("tset", bag_ids, *SITE_KEY, "s", F.lit(1).cast("long").alias("w"))
    parts = [pos]
    wo = [(r["tset"], r["n"], r["pool_n"]) for r in need_rows if r["pool_n"] >= r["n"] and r["pool_n"] > 0 and r["n"] > 0]
    wr = [(r["tset"], r["n"], r["pool_n"]) for r in need_rows if 0 < r["pool_n"] < r["n"]]
    others = exploded.where(F.col("s") == 0)
    if wo:
        need_df = spark.createDataFrame([(t, b, n, p) for t, n, p in wo for b in range(bags)], "tset int, bag int, n long, pool_n long")
        # pre-filter per (set, bag) by hash threshold inside one generator, so rows are never copied per bag
        thr = {t: min(1.0, (n + 4 * math.sqrt(n) + 20) / p) for t, n, p in wo}
        tmap = F.create_map(*[x for t, v in thr.items() for x in (F.lit(t), F.lit(v))])
        cand = others.where(F.col("tset").isin(list(thr))).withColumn("_t", tmap[F.col("tset")])
        draws = F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(bags - 1)),
                        lambda b: F.struct(b.alias("bag"), unit_hash(F.lit(seed), F.col("tset"), b, *[F.col(c) for c in SITE_KEY]).alias("u"))),
            lambda x: x["u"] < F.col("_t"),
        )
        pre = cand.select(*SITE_KEY, "s", "tset", F.explode(draws).alias("_d")).select(
            *SITE_KEY, "s", "tset", F.col("_d.bag").alias("bag"))
        got = pre.groupBy("tset", "bag").count().where(F.col("count") >= F.lit(0))
        short = need_df.join(got, ["tset", "bag"], "left").where(F.coalesce(F.col("count"), F.lit(0)) < F.col("n")).count()
        pool = pre if short == 0 else others.where(F.col("tset").isin(list(thr))).select(*SITE_KEY, "s", "tset", bag_ids)
        chosen = take_lowest(
            pool.withColumn("_u2", F.lit(0)), ["tset", "bag"], need_df,
            unit_hash(F.lit(seed), F.col("tset"), F.col("bag"), *[F.col(c) for c in SITE_KEY]), SITE_KEY,
        ).drop("_u", "_u2", "pool_n")
        parts.append(chosen.select("tset", "bag", *SITE_KEY, "s", F.lit(1).cast("long").alias("w")))
    if wr:
        need_df = spark.createDataFrame([(t, b, n, p) for t, n, p in wr for b in range(bags)], "tset int, bag int, n long, pool_n long")
        pool = others.where(F.col("tset").isin([t for t, _, _ in wr])).select(*SITE_KEY, "s", "tset", bag_ids)
        drawn = draw_with_replacement(pool, ["tset", "bag"], need_df, [F.lit(seed)], SITE_KEY)
        parts.append(drawn.select("tset", "bag", *SITE_KEY, "s", F.col("weight").cast("long").alias("w")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.col("tset").cast("int").alias("tset"), F.col("bag").cast("int").alias("bag"), *SITE_KEY, "s", "w")


def cv_sets(frame: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Training sets of each row under k-fold CV: every fold other than its own."""
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("fold"))
    return frame.withColumn("tsets", others)


def pu_undersample(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Per training fold: all training targets plus exactly as many training others, without replacement."""
    frame = spatial_fold_table(spark, root)
    mem = bag_membership(cv_sets(frame), bags=1, seed=seed, replace=False)
    return mem.select(F.col("tset").alias("fold"), *SITE_KEY, "s")


# ---------------------------------------------------------------- logistic models

def _training_rows(mem: DataFrame, scaled: DataFrame, features: list[str]) -> DataFrame:
    """Membership rows joined to the inputs standardised for their training set."""
    return mem.join(scaled.select(*SITE_KEY, F.col("fold").alias("tset"), *features), [*SITE_KEY, "tset"], "inner").select(
        "tset", "bag", F.col("s").alias("y"), "w", *features)


def scaled_per_training_fold(frame: DataFrame, features: list[str], folds: int = FOLDS) -> tuple[DataFrame, DataFrame]:
    """(rows standardised for every training fold they belong to, held-out rows standardised for their own fold)."""
    scaler = fold_scalers(frame, features, "fold", folds)
    train_view = cv_sets(frame, folds).select("*", F.explode("tsets").alias("_tf")).drop("tsets")
    train_scaled = apply_scaler(train_view.drop("fold").withColumnRenamed("_tf", "fold"), scaler, features, "fold")
    test_scaled = apply_scaler(frame, scaler, features, "fold")
    return train_scaled, test_scaled


def out_of_fold_frame(frame: DataFrame, features: list[str], folds: int = FOLDS, C: float = 1.0) -> DataFrame:
    """One held-out logistic score per site: scaler and model fitted on the other folds, others as negatives.

    Every row trains in all folds but its own; these copies are made anew in each step instead of being kept, so
    ``frame`` should be a table that was written.
    """
    train_scaled, test_scaled = scaled_per_training_fold(frame, features, folds)
    train = train_scaled.select(F.col("fold").alias("tset"), F.lit(0).alias("bag"), F.col("s").alias("y"),
                                F.lit(1.0).alias("w"), *features)
    betas = fit_logistic(train, ["tset", "bag"], features, C=C, keep=False)
    bf = betas_frame(frame.sparkSession, betas, ["tset", "bag"], ["tset"], features).withColumnRenamed("tset", "fold")
    return mean_logistic_score(test_scaled, bf, ["fold"], features)


def out_of_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one held-out logistic score per site under spatial folds."""
    frame = model_frame(spark, root)
    return out_of_fold_frame(frame, ENGINEERED).select(*SITE_KEY, "s", F.col("fold").cast("int").alias("fold"), "score")


def pu_bagging_frame(frame: DataFrame, features: list[str], bags: int = BAGS, seed: int = SEED, C: float = 1.0) -> DataFrame:
    """In-sample PU bagging with logistic models on inputs standardised over all rows."""
    scaler = fold_scalers(frame, features, None)
    scaled = apply_scaler(frame, scaler, features, None)
    mem = bag_membership(scaled.withColumn("tsets", F.array(F.lit(0))), bags=bags, seed=seed)
    spark = frame.sparkSession
    in_bags = mem.groupBy(*SITE_KEY).agg(F.count_distinct("bag").cast("int").alias("in_bags"))
    if mem.limit(1).count() == 0 or mem.where(F.col("s") == 0).limit(1).count() == 0:
        return scaled.join(in_bags, SITE_KEY, "left").select(
            *SITE_KEY, "s", F.lit(0.5).alias("score"), F.coalesce("in_bags", F.lit(0)).alias("in_bags"))
    train = mem.join(scaled.select(*SITE_KEY, *features), SITE_KEY, "inner").select(
        "tset", "bag", F.col("s").alias("y"), "w", *features)
    betas = fit_logistic(train, ["tset", "bag"], features, C=C)
    bf = betas_frame(spark, betas, ["tset", "bag"], ["tset"], features)
    scored = mean_logistic_score(scaled.withColumn("tset", F.lit(0)), bf, ["tset"], features)
    return scored.join(in_bags, SITE_KEY, "left").select(
        *SITE_KEY, "s", "score", F.coalesce("in_bags", F.lit(0)).cast("int").alias("in_bags"))


def pu_bagging_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean probability over 30 logistic bags, each holding all targets and as many other sites."""
    return pu_bagging_frame(model_frame(spark, root), ENGINEERED)


def cv_bagged_logistic(frame: DataFrame, features: list[str], bags: int, seed: int = SEED, C: float = 1.0,
                       folds: int = FOLDS) -> DataFrame:
    """Held-out PU bagging with logistic models: per training fold, ``bags`` bags; mean probability on the held-out fold."""
    train_scaled, test_scaled = scaled_per_training_fold(frame, features, folds)
    mem = bag_membership(cv_sets(frame, folds), bags=bags, seed=seed)
    train = _training_rows(mem, train_scaled, features)
    betas = fit_logistic(train, ["tset", "bag"], features, C=C)
    bf = betas_frame(frame.sparkSession, betas, ["tset", "bag"], ["tset"], features).withColumnRenamed("tset", "fold")
    scored = mean_logistic_score(test_scaled, bf, ["fold"], features)
    return scored.withColumn("score", F.coalesce("score", F.lit(0.5)))


# ---------------------------------------------------------------- tree models (MLlib)

def cv_bagged_mllib(frame: DataFrame, features: list[str], make_estimator, bags: int, seed: int = SEED,
                    folds: int = FOLDS, parallel: int = 4) -> DataFrame:
    """Held-out PU bagging with an MLlib learner; each (fold, bag) is one distributed fit."""
    train_scaled, test_scaled = scaled_per_training_fold(frame, features, folds)
    mem = bag_membership(cv_sets(frame, folds), bags=bags, seed=seed)
    train = _training_rows(mem, train_scaled, features)
    models = fit_mllib_bags(train, ["tset", "bag"], features, make_estimator, parallel=parallel)
    parts = []
    for (t, b), m in models.items():
        held = test_scaled.where(F.col("fold") == t)
        parts.append(mllib_positive_probability(m, held.select(*SITE_KEY, *features), features).select(*SITE_KEY, "p"))
    base = test_scaled.select(*SITE_KEY, "s", "fold")
    if not parts:
        return base.withColumn("score", F.lit(0.5))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    mean = allp.groupBy(*SITE_KEY).agg(F.avg("p").alias("score"))
    return base.join(mean, SITE_KEY, "left").withColumn("score", F.coalesce("score", F.lit(0.5)))


def fit_bagged_trees(frame: DataFrame, features: list[str], kind: str, bags: int, seed: int = SEED, folds: int = FOLDS,
                     refit: bool = False, **params) -> tuple[dict, DataFrame]:
    """Grouped tree models (``kind`` 'forest' or 'boosting') of every fold's bags, and the standardised held-out rows.

    A row trains in the sets of its column ``tsets``, by default all folds but its own.  With ``refit`` there
    are also ``bags`` models on all rows (training set -1), and the model has their ``scaler``.
    """
    from sitelens.operators import trees

    train_scaled, test_scaled = scaled_per_training_fold(frame.drop("tsets"), features, folds)
    sets = frame if "tsets" in frame.columns else cv_sets(frame, folds)
    if refit:
        scaler = fold_scalers(frame, features, None)
        all_scaled = apply_scaler(frame.drop("tsets"), scaler, features, None).withColumn("fold", F.lit(-1))
        train_scaled = train_scaled.unionByName(all_scaled.select(*train_scaled.columns))
        sets = sets.withColumn("tsets", F.when(F.size("tsets") > 0, F.concat(F.col("tsets"), F.array(F.lit(-1)))).otherwise(F.col("tsets")))
    mem = bag_membership(sets, bags=bags, seed=seed)
    train = mem.join(train_scaled.select(*SITE_KEY, F.col("fold").alias("tset"), *features), [*SITE_KEY, "tset"], "inner").select(
        "tset", "bag", F.struct(*SITE_KEY).alias("_rid"), F.col("s").alias("y"), "w", *features)
    fit = trees.fit_forest if kind == "forest" else trees.fit_boosting
    model = fit(train, ["tset", "bag"], features, seed=seed, **params)
    return model | ({"scaler": scaler} if refit else {}), test_scaled


def cv_bagged_trees(frame: DataFrame, features: list[str], kind: str, bags: int, seed: int = SEED, folds: int = FOLDS,
                    refit: bool = False, trainable: str | None = None, **params) -> tuple[DataFrame, dict | None]:
    """Held-out PU bagging with grouped tree models: (scores, refitted model).

    The score is the mean bag probability, 0.5 where a fold had no model.  Rows where ``trainable`` is false
    are scored but train no model.
    """
    from sitelens.operators import trees

    if trainable:
        frame = cv_sets(frame, folds).withColumn("tsets", F.when(F.col(trainable), F.col("tsets")).otherwise(F.array().cast("array<int>")))
    model, test_scaled = fit_bagged_trees(frame, features, kind, bags, seed, folds, refit, **params)
    held = trees.predict(model, test_scaled.withColumn("tset", F.col("fold")), ["tset"]).drop("tset")
    return held.withColumn("score", F.coalesce("score", F.lit(0.5))), model if refit else None


def boosted_trees(rounds: int = 150, depth: int = 3, step: float = 0.1, seed: int = SEED):
    from pyspark.ml.classification import GBTClassifier

    return lambda: GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=step, seed=seed)


def random_forest(trees: int = 100, depth: int = 8, seed: int = SEED):
    from pyspark.ml.classification import RandomForestClassifier

    return lambda: RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=seed)


# ---------------------------------------------------------------- closed-form and neighbour scores

def feature_points(spark: SparkSession, root: str) -> DataFrame:
    """Sites with all seven target-standardised z values."""
    wide = standardized_wide(spark, root)
    cond = F.lit(True)
    for f in CORE_FEATURES:
        cond = cond & F.col(f).isNotNull()
    return wide.where(cond)


def gaussian_nb_scores(spark: SparkSession, root: str) -> DataFrame:
    """Closed-form Gaussian naive Bayes posterior of being a target site."""
    pts = feature_points(spark, root).select(*SITE_KEY, "s", *CORE_FEATURES)
    return gaussian_nb(pts, CORE_FEATURES).select(*SITE_KEY, "s", "score")


def knn_positive_share(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Share of targets among each point's 15 nearest other points in standardised feature space."""
    from sitelens.operators.vectors import vector_knn

    pts = feature_points(spark, root).select(*SITE_KEY, "s", *CORE_FEATURES)
    nn = vector_knn(pts, pts, k, CORE_FEATURES, exclude_self=True)
    share = nn.groupBy(*SITE_KEY).agg(F.avg(F.col("nb_s").cast("double")).alias("score"))
    return pts.select(*SITE_KEY, "s").join(share, SITE_KEY, "left")


def positive_only_score(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Negative mean distance to the five nearest other target points in feature space."""
    from sitelens.operators.vectors import vector_knn

    pts = feature_points(spark, root).select(*SITE_KEY, "s", *CORE_FEATURES)
    nn = vector_knn(pts, pts.where(F.col("s") == 1), k, CORE_FEATURES, exclude_self=True)
    score = nn.groupBy(*SITE_KEY).agg((-F.avg("dist")).alias("score"))
    return pts.select(*SITE_KEY, "s").join(score, SITE_KEY, "left")


# ---------------------------------------------------------------- comparisons

def compare_cv_schemes(spark: SparkSession, root: str) -> DataFrame:
    """Random against spatial folds for the held-out logistic model: pooled and fold-mean AUC and their gaps."""
    from sitelens.plans.ranking import roc_auc_frame

    frame = model_frame(spark, root)
    strat = write_stage(stratified_fold_frame(frame.drop("fold"), FOLDS, SEED), spark, "random_folds", root)
    res = []
    for scheme, fr in (("random", strat), ("spatial", frame)):
        sc = out_of_fold_frame(fr, ENGINEERED)
        r = roc_auc_frame(sc.select(*SITE_KEY, "s", "score"), sc.select(*SITE_KEY, "fold")).select(
            F.lit(scheme).alias("scheme"), "auc", "fold_mean")
        res.append(r)
    both = res[0].unionByName(res[1])
    piv = both.agg(
        (F.max(F.when(F.col("scheme") == "random", F.col("auc"))) - F.max(F.when(F.col("scheme") == "spatial", F.col("auc")))).alias("gap_pooled"),
        (F.max(F.when(F.col("scheme") == "random", F.col("fold_mean"))) - F.max(F.when(F.col("scheme") == "spatial", F.col("fold_mean")))).alias("gap_mean"),
    )
    return attach_scalars(both, piv)


def distance_negatives_frame(spark: SparkSession, root: str, multiple: int = 5) -> DataFrame:
    from sitelens.plans.features import nearest_target_frame, sites_frame

    d = nearest_target_frame(sites_frame(spark, root))
    others = d.where((F.col("s") == 0) & F.col("dist_target_km").isNotNull())
    n_t = d.where(F.col("s") == 1).agg(F.count(F.lit(1)).alias("_t"))
    ranked = row_positions(others, "dist_target_km", SITE_KEY, descending=True)
    return attach_scalars(ranked, n_t).where(F.col("position") <= F.lit(multiple) * F.col("_t")).select(
        F.col("position").cast("bigint").alias("rank"), *SITE_KEY, "dist_target_km")


def distance_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Other sites farthest from any target, as many as five times the targets."""
    return distance_negatives_frame(spark, root)

