"""Site and district suitability models and the jobs built on their scores.

``site_suitability`` scores every site by positive-unlabeled bagging of
boosted trees under spatial cross-validation; ``district_suitability`` does
the same for density districts with forests.  Both save their refitted
model (bag models, scaler, feature order, calibration constant, reference
scores) below the shared folder, so new points can be scored later, and
append their parameters and metrics to a run-history table.
"""

from __future__ import annotations

import functools
import json
import math
import operator
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import DISTRICT_EARTH_RADIUS_KM
from sitelens.operators.common import SITE_KEY, attach_scalars
from sitelens.operators.metrics import auc, youden
from sitelens.operators.spatial import nearest_k, radius_pairs
from sitelens.plans.districts import absorbed_table, rollup_frame
from sitelens.plans.learning import BAGS, FOLDS, apply_scaler, assign_spatial_folds, cv_bagged_trees, model_frame
from sitelens.plans.personas import PERSONAS, CORE_PERSONAS, WEAK_PERSONAS, persona_table
from sitelens.plans.profile import ENGINEERED, engineer_columns
from sitelens.plans.ranking import bootstrap_auc_frame, with_percentile, with_quantile_bins
from sitelens.plans.site_master import site_master_table
from sitelens.session import register_model, shared_root, staged
from sitelens.sources.tables import read_table

# Zone radius around campuses and the smallest zone that is scored.
CAMPUS_RADIUS_KM = 1.0
CAMPUS_MIN_SITES = 5
# Districts of each label needed to fit the district model.
MIN_DISTRICTS_PER_LABEL = 5


class InsufficientLabelsError(RuntimeError):
    """Raised when a model lacks enough rows of a label to be fitted."""


class DuplicateKeyError(RuntimeError):
    """Raised when a one-to-one join meets a repeated key."""


# ---------------------------------------------------------------- run history and saved models

def append_run(spark: SparkSession, job: str, params: dict, metrics: dict) -> str:
    """Append one run's parameters and metrics to the run-history table (partitioned by run)."""
    run_id = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    rows = [(job, k, float(v) if v is not None else None) for k, v in metrics.items()]
    df = spark.createDataFrame(rows, "job string, metric string, value double").withColumn(
        "params", F.lit(json.dumps(params, sort_keys=True))).withColumn("run_id", F.lit(run_id)).withColumn(
        "logged_at", F.current_timestamp())
    df.write.mode("append").partitionBy("run_id").parquet(f"{shared_root(spark)}/sitelens-history/runs")
    return run_id


def save_tree_model(spark: SparkSession, name: str, model: dict, features: list[str], calibration: float,
                    reference: DataFrame) -> str:
    """Write the refitted (all-rows) trees, bin edges, scaler, feature order, calibration and reference scores."""
    path = f"{shared_root(spark)}/sitelens-models/{name}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    keep = F.col("tset") == -1
    model["splits"].where(keep).write.parquet(f"{path}/splits")
    model["leaves"].where(keep).write.parquet(f"{path}/leaves")
    if model.get("prior") is not None:
        model["prior"].where(keep).write.parquet(f"{path}/prior")
    model["scaler"].write.parquet(f"{path}/scaler")
    reference.write.parquet(f"{path}/reference_scores")
    meta = {"features": features, "calibration": calibration, "kind": model["kind"], "depth": model["depth"],
            "edges": model["edges"], "model_cols": model["model_cols"]}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").write.text(f"{path}/meta")
    return path


def load_tree_model(spark: SparkSession, path: str) -> dict:
    """Read a saved tree model back."""
    meta = json.loads(spark.read.text(f"{path}/meta").collect()[0][0])
    model = {"splits": spark.read.parquet(f"{path}/splits"), "leaves": spark.read.parquet(f"{path}/leaves"),
             "edges": meta["edges"], "features": meta["features"], "depth": meta["depth"], "kind": meta["kind"],
             "model_cols": meta["model_cols"], "group": [*meta["model_cols"], "tree"], "meta": meta,
             "scaler": spark.read.parquet(f"{path}/scaler"), "reference": spark.read.parquet(f"{path}/reference_scores")}
    if meta["kind"] == "boosting":
        model["prior"] = spark.read.parquet(f"{path}/prior")
    return model


def score_with_tree_model(model: dict, points: DataFrame, key: list[str]) -> DataFrame:
    """Mean bag probability of new points under a loaded tree model (scaler applied first)."""
    from sitelens.operators import trees

    feats = model["features"]
    scaled = apply_scaler(points, model["scaler"], feats, None).withColumn("tset", F.lit(-1))
    scored = trees.predict(model, scaled, ["tset"], out="score_raw").select(*key, "score_raw")
    c = max(model["meta"]["calibration"], 1e-6)
    return scored.withColumn("score_cal", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score_raw") / F.lit(c))))


# ---------------------------------------------------------------- bagged fits

def calibrated(scores: DataFrame, label: str = "s") -> DataFrame:
    """score_pct by average rank and score_cal = clip(raw / c) with c the mean raw score of positives."""
    c = scores.agg(F.greatest(F.coalesce(F.avg(F.when(F.col(label) == 1, F.col("score_raw"))), F.lit(0.0)), F.lit(1e-6)).alias("_c"))
    pct = with_percentile(scores, "score_raw")
    out = attach_scalars(pct, c)
    return out.withColumn("score_cal", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("score_raw") / F.col("_c")))).drop("_c")


# Boosted trees of the site model: rounds, depth and shrinkage.
SITE_BOOSTING = {"rounds": 150, "depth": 3, "step": 0.1}
# Forests of the district model: trees per bag, depth and smallest leaf.
DISTRICT_FOREST = {"trees": 50, "depth": 6, "min_leaf": 2}

_SITE_MODELS: dict = {}


def _site_fit(spark: SparkSession, root: str):
    key = (spark.sparkContext.applicationId, root)
    if key not in _SITE_MODELS:
        frame = model_frame(spark, root)
        held, model = cv_bagged_trees(frame, ENGINEERED, "boosting", BAGS, refit=True, **SITE_BOOSTING)
        out = calibrated(held.withColumnRenamed("score", "score_raw").select(*SITE_KEY, "s", "score_raw"))
        scores = out.select(*SITE_KEY, F.col("s").cast("int").alias("s"), "score_raw", "score_pct", "score_cal")
        _SITE_MODELS[key] = (scores, model)
    return _SITE_MODELS[key]


def site_score_table(spark: SparkSession, root: str) -> DataFrame:
    """Held-out site scores, written once per session for the jobs that use them."""
    return staged(spark, root, "site_scores", lambda: _site_fit(spark, root)[0])


def site_suitability(spark: SparkSession, root: str) -> DataFrame:
    """Site scores from boosted-tree PU bagging under spatial folds; refits, saves and logs the model.

    After the held-out scores are written, 30 bags are refitted on all
    sites and saved with the scaler, feature order, calibration constant
    and reference scores; the saved model is read back and scores the later
    store openings, and the run's parameters and metrics are appended to
    the run history.
    """
    scores = site_score_table(spark, root)
    c = scores.agg(F.avg(F.when(F.col("s") == 1, F.col("score_raw")))).collect()[0][0] or 0.0
    model = _site_fit(spark, root)[1]
    path = save_tree_model(spark, "site_suitability", model, ENGINEERED, max(c, 1e-6), scores.select(*SITE_KEY, "score_raw"))
    reloaded = load_tree_model(spark, path)
    from sitelens.plans.features import point_features

    new_points = point_features(spark, root, _opening_points(spark, root)).select("landmark_id", *engineer_columns())
    new_scores = score_with_tree_model(reloaded, new_points, ["landmark_id"])
    new_scores.write.parquet(f"{path}/new_point_scores")
    register_model(spark, "site_suitability", root, path)
    pooled = auc(scores, [], "score_raw").collect()[0]["auc"]
    append_run(spark, "site_suitability", {"learner": "boosted_trees", **SITE_BOOSTING, "bags": BAGS, "folds": FOLDS,
                                           "model_path": path}, {"auc": pooled, "calibration": c})
    return scores


def _opening_points(spark: SparkSession, root: str) -> DataFrame:
    marks = read_table(spark, root, "landmarks")
    return marks.where((F.col("kind") == "opening") & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "landmark_id", "lat", "lon")


# ---------------------------------------------------------------- districts

def district_frame(spark: SparkSession, root: str, assigned: DataFrame | None = None) -> DataFrame:
    """District roll-up with folds dealt by block, keyed like sites for the bagging code."""
    roll = rollup_frame(assigned if assigned is not None else absorbed_table(spark, root), spark, root)
    folded = assign_spatial_folds(roll)
    return folded.select(F.lit("district").alias("source"), F.col("district").alias("source_id"), F.col("y").alias("s"),
                         *ENGINEERED, "block", "fold", "lat", "lon")


def district_score_frame(spark: SparkSession, root: str, assigned: DataFrame | None = None, bags: int = BAGS) -> DataFrame:
    frame = district_frame(spark, root, assigned).cache()
    counts = frame.agg(F.count_if(F.col("s") == 1).alias("p"), F.count_if(F.col("s") == 0).alias("u")).collect()[0]
    if counts["p"] < MIN_DISTRICTS_PER_LABEL or counts["u"] < MIN_DISTRICTS_PER_LABEL:
        raise InsufficientLabelsError(
            f"district model needs {MIN_DISTRICTS_PER_LABEL} districts of each label, found {counts['p']} and {counts['u']}")
    held, model = cv_bagged_trees(frame, ENGINEERED, "forest", bags, refit=True, **DISTRICT_FOREST)
    _MODELS[("district_fit", spark.sparkContext.applicationId, root, id(assigned))] = model
    scored = with_percentile(held.select(*SITE_KEY, "s", "score"))
    return scored.select(F.col("source_id").alias("district"), F.col("s").cast("int").alias("y"), "score", "score_pct")


def district_score_table(spark: SparkSession, root: str) -> DataFrame:
    return staged(spark, root, "district_scores", lambda: district_score_frame(spark, root))


def district_model(spark: SparkSession, root: str) -> dict:
    """The refitted district model, saved and read back (once per session)."""
    key = ("district_model", spark.sparkContext.applicationId, root)
    if key not in _MODELS:
        oof = district_score_table(spark, root)
        model = _MODELS[("district_fit", spark.sparkContext.applicationId, root, id(None))]
        path = save_tree_model(spark, "district_suitability", model, ENGINEERED, 1.0, oof.select("district", "score"))
        _MODELS[key] = path
    return load_tree_model(spark, _MODELS[key])


_MODELS: dict = {}


def district_suitability(spark: SparkSession, root: str) -> DataFrame:
    """District scores from forest PU bagging under spatial folds, with a bootstrap AUC interval logged."""
    scores = district_score_table(spark, root)
    interval = bootstrap_auc_frame(scores.select(F.lit("district").alias("source"), F.col("district").alias("source_id"),
                                                 F.col("y").alias("s"), "score")).collect()[0]
    district_model(spark, root)
    append_run(spark, "district_suitability", {"learner": "random_forest", "bags": BAGS, "folds": FOLDS},
               {"auc": interval["auc"], "auc_lower": interval["lower"], "auc_upper": interval["upper"]})
    return scores


# ---------------------------------------------------------------- integration

def gated_frame(spark: SparkSession, root: str) -> DataFrame:
    scores = site_score_table(spark, root)
    pers = persona_table(spark, root).select(*SITE_KEY, "persona", "d0", "d1", "d2", "d3", "d4")
    gate = youden(scores, [], "score_raw").select("gate")
    j = attach_scalars(scores.join(pers, SITE_KEY, "inner"), gate)
    ds = [F.col(f"d{i}") for i in range(len(PERSONAS))]
    mn = F.least(*ds)
    ex = [F.exp(-(d - mn)) for d in ds]
    tot = sum(ex[1:], ex[0])
    w = [e / tot for e in ex]
    vec = F.array(*[F.col("score_raw") * wi for wi in w], F.lit(1.0) - F.col("score_raw"))
    best = F.array_max(F.array(*[F.struct(wi.alias("w"), F.lit(-i).alias("_o"), F.lit(PERSONAS[i]).alias("n")) for i, wi in enumerate(w)]))
    return j.select(*SITE_KEY, "score_pct", vec.alias("vector"), (F.col("score_raw") >= F.col("gate")).alias("passes"),
                    best["n"].alias("persona"), best["w"].alias("confidence"))


def gated_persona_scores(spark: SparkSession, root: str) -> DataFrame:
    """Percentile, persona-weighted probability vector and gate verdict of every site with a persona."""
    return staged(spark, root, "integrated_sites", lambda: gated_frame(spark, root))


def align_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Full outer join of the score and persona tables by site; fails if either repeats a key."""
    a = site_score_table(spark, root).select(*SITE_KEY)
    b = persona_table(spark, root).select(*SITE_KEY)
    for name, t in (("scores", a), ("personas", b)):
        dup = t.groupBy(*SITE_KEY).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"{name} repeats key {tuple(dup[0][c] for c in SITE_KEY)}")
    j = a.withColumn("in_scores", F.lit(True)).join(b.withColumn("in_personas", F.lit(True)), SITE_KEY, "full_outer")
    return j.select(*SITE_KEY, F.coalesce("in_scores", F.lit(False)).alias("in_scores"),
                    F.coalesce("in_personas", F.lit(False)).alias("in_personas"))


def model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Spearman agreement between the site scores of four models, with the off-diagonal mean and minimum."""
    from sitelens.plans.learning import out_of_fold_scores, positive_only_score, pu_bagging_scores
    from sitelens.plans.profile import spearman_frame

    models = {
        "site_suitability": site_score_table(spark, root).select(*SITE_KEY, F.col("score_raw").alias("v")),
        "pu_bagging": pu_bagging_scores(spark, root).select(*SITE_KEY, F.col("score").alias("v")),
        "out_of_fold": out_of_fold_scores(spark, root).select(*SITE_KEY, F.col("score").alias("v")),
        "positive_only": positive_only_score(spark, root).select(*SITE_KEY, F.col("score").alias("v")),
    }
    names = list(models)
    wide = None
    for n in names:
        t = models[n].withColumnRenamed("v", n)
        wide = t if wide is None else wide.join(t, SITE_KEY, "full_outer")
    pairs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
                      for i, a in enumerate(names) for b in names[i + 1:]])
    long = wide.select(F.inline(pairs))
    rho = spearman_frame(long, ["a", "b"]).select(F.col("a").alias("model_a"), F.col("b").alias("model_b"), F.col("r").alias("rho"))
    agg = rho.agg(F.avg("rho").alias("mean_offdiag"), F.min("rho").alias("min_offdiag"))
    return attach_scalars(rho, agg)


def _mode(df: DataFrame, group: str, col: str, out: str) -> DataFrame:
    c = df.where(F.col(col).isNotNull()).groupBy(group, col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(F.desc("_c"), F.asc(col))
    return c.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(group, F.col(col).alias(out))


class InvariantViolation(RuntimeError):
    """Raised when an output breaks one of its own invariants."""


def persona_mix_frame(spark: SparkSession, root: str) -> DataFrame:
    sites = absorbed_table(spark, root).where(F.col("district").isNotNull()).select(*SITE_KEY, "district")
    pers = persona_table(spark, root).select(*SITE_KEY, "persona")
    boro = site_master_table(spark, root).select(*SITE_KEY, "borough")
    j = sites.join(pers, SITE_KEY, "left").join(boro, SITE_KEY, "left")
    counts = j.groupBy("district").agg(*(F.count_if(F.col("persona") == p).alias(p) for p in PERSONAS))
    tot = sum((F.col(p) for p in PERSONAS[1:]), F.col(PERSONAS[0]))
    shares = counts.select("district", *[F.try_divide(F.col(p), tot).alias(f"share_{p.lower()}") for p in PERSONAS])
    ent = -sum((F.when(F.col(f"share_{p.lower()}") > 0, F.col(f"share_{p.lower()}") * F.log(F.col(f"share_{p.lower()}"))).otherwise(0.0)
                for p in PERSONAS), F.lit(0.0)) / F.lit(math.log(len(PERSONAS)))
    dom_p = _mode(j, "district", "persona", "dominant_persona")
    dom_b = _mode(j, "district", "borough", "dominant_borough")
    ds = with_quantile_bins(district_score_table(spark, root).select("district", "score"))
    out = shares.join(dom_p, "district", "left").join(dom_b, "district", "left").join(ds, "district", "left")
    return out.select(
        "district", *[f"share_{p.lower()}" for p in PERSONAS], "dominant_persona", "dominant_borough", ent.alias("entropy"),
        sum((F.col(f"share_{p.lower()}") for p in CORE_PERSONAS[1:]), F.col(f"share_{CORE_PERSONAS[0].lower()}")).alias("core_share"),
        sum((F.col(f"share_{p.lower()}") for p in WEAK_PERSONAS[1:]), F.col(f"share_{WEAK_PERSONAS[0].lower()}")).alias("weak_share"),
        "score", F.col("bin").cast("int").alias("decile"))


def checked_mix(mix: DataFrame) -> DataFrame:
    """The table as given; raises if a district's shares do not sum to 1, as without any persona, or a join left nulls."""
    total = sum((F.col(f"share_{p.lower()}") for p in PERSONAS[1:]), F.col("share_c0"))
    gaps = [F.col(c).isNull() for c in ("dominant_persona", "dominant_borough", "score", "decile")]
    wrong = functools.reduce(operator.or_, gaps, F.coalesce(F.abs(total - F.lit(1.0)) > 1e-9, F.lit(True)))
    bad = mix.where(wrong).first()
    if bad:
        raise InvariantViolation(f"district {bad['district']} has shares not summing to 1 or a missing value")
    return mix


def district_persona_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per district: persona shares, dominant persona and borough, entropy, core and weak shares, score and decile."""
    out = staged(spark, root, "district_persona_mix", lambda: persona_mix_frame(spark, root))
    return checked_mix(out)


def decile_persona_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unweighted mean persona shares and score percentile per district score decile."""
    mix = district_persona_mix(spark, root)
    pct = district_score_table(spark, root).select("district", "score_pct")
    j = mix.join(pct, "district", "inner")
    cols = [f"share_{p.lower()}" for p in PERSONAS] + ["core_share", "weak_share", "score_pct"]
    return j.groupBy("decile").agg(F.count(F.lit(1)).alias("districts"), *[F.avg(c).alias(c) for c in cols]).select(
        "decile", F.col("districts").cast("bigint").alias("districts"), *cols)


def project_new_sites(spark: SparkSession, root: str) -> DataFrame:
    """Each later opening placed in the district of its nearest site, with that district's score and rank."""
    from sitelens.plans.features import sites_frame
    from sitelens.plans.regional import clean_opening_feed

    opens = clean_opening_feed(spark, root).select("landmark_id", F.col("lat").alias("_o_lat"), F.col("lon").alias("_o_lon"))
    sites = absorbed_table(spark, root).join(sites_frame(spark, root).select(*SITE_KEY, "lat", "lon"), SITE_KEY, "inner")
    right = sites.select(F.col("source").alias("_s_source"), F.col("source_id").alias("_s_id"), F.col("lat").alias("_s_lat"),
                         F.col("lon").alias("_s_lon"), F.col("district").alias("_s_district"))
    near = nearest_k(opens, right, 1, left_key=["landmark_id"], right_order=["_s_source", "_s_id"], left_lat="_o_lat", left_lon="_o_lon",
                     right_lat="_s_lat", right_lon="_s_lon", earth_radius_km=DISTRICT_EARTH_RADIUS_KM, start_km=1.0)
    ds = district_score_table(spark, root).select(F.col("district").alias("_s_district"), "score", "score_pct")
    mix = district_persona_mix(spark, root).select(F.col("district").alias("_s_district"), "dominant_persona")
    j = near.join(ds, "_s_district", "left").join(mix, "_s_district", "left")
    # openings are a short feed; ranking them in one window is cheap
    w = Window.orderBy(F.desc_nulls_last("score"), F.asc("landmark_id"))
    return j.select("landmark_id", F.col("_s_source").alias("source"), F.col("_s_id").alias("source_id"),
                    (F.col("dist_km") * 1000.0).alias("distance_m"), F.col("_s_district").alias("district"), "score", "score_pct",
                    "dominant_persona", F.row_number().over(w).cast("int").alias("rank"))


def campus_members(spark: SparkSession, root: str) -> DataFrame:
    from sitelens.plans.features import sites_frame

    marks = read_table(spark, root, "landmarks").where((F.col("kind") == "campus") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    m = marks.select("landmark_id", F.col("lat").alias("_m_lat"), F.col("lon").alias("_m_lon"))
    pairs = radius_pairs(m, sites_frame(spark, root).select(*SITE_KEY, "lat", "lon"), CAMPUS_RADIUS_KM, left_lat="_m_lat",
                         left_lon="_m_lon", earth_radius_km=DISTRICT_EARTH_RADIUS_KM)
    return marks.select("landmark_id"), pairs.select("landmark_id", *SITE_KEY)


def synthetic_scores(spark: SparkSession, root: str) -> DataFrame:
    from sitelens.plans.features import core_table
    from sitelens.plans.ranking import place_among

    marks, members = campus_members(spark, root)
    eng = core_table(spark, root).select(*SITE_KEY, *engineer_columns())
    agg = members.join(eng, SITE_KEY, "inner").groupBy("landmark_id").agg(
        F.count(F.lit(1)).alias("n_sites"), *[F.avg(F.col(c).cast("double")).alias(c) for c in ENGINEERED])
    scorable = agg.where(F.col("n_sites") >= CAMPUS_MIN_SITES)
    model = district_model(spark, root)
    sc = score_with_tree_model(model, scorable, ["landmark_id"]).select("landmark_id", F.col("score_raw").alias("score"))
    ref = district_score_table(spark, root).select("score")
    placed = place_among(sc, ref, "landmark_id")
    out = marks.join(agg.select("landmark_id", "n_sites"), "landmark_id", "left").join(placed, "landmark_id", "left")
    return out.select("landmark_id", F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites"), "score", "pct")


def score_synthetic_district(spark: SparkSession, root: str) -> DataFrame:
    """Each campus zone scored as if it were a district and placed among district scores."""
    return synthetic_scores(spark, root)


def zone_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Per campus zone: persona shares, modal district and its score beside the zone's own score."""
    marks, members = campus_members(spark, root)
    pers = persona_table(spark, root).select(*SITE_KEY, "persona")
    dist = absorbed_table(spark, root).select(*SITE_KEY, "district")
    j = members.join(pers, SITE_KEY, "left").join(dist, SITE_KEY, "left")
    n = j.groupBy("landmark_id").agg(F.count(F.lit(1)).alias("n_sites"))
    pc = j.where(F.col("persona").isNotNull()).groupBy("landmark_id").pivot("persona", PERSONAS).agg(F.count(F.lit(1))).fillna(0, PERSONAS)
    tot = sum((F.col(p) for p in PERSONAS[1:]), F.col(PERSONAS[0]))
    shares = pc.select("landmark_id", *[(F.col(p) / tot).alias(f"share_{p.lower()}") for p in PERSONAS])
    modal = _mode(j, "landmark_id", "district", "modal_district")
    ds = district_score_table(spark, root).select(F.col("district").alias("modal_district"), F.col("score").alias("district_score"))
    zs = synthetic_scores(spark, root).select("landmark_id", F.col("score").alias("zone_score"))
    out = marks.join(n, "landmark_id", "left").join(shares, "landmark_id", "left").join(modal, "landmark_id", "left").join(
        ds, "modal_district", "left").join(zs, "landmark_id", "left")
    return out.select("landmark_id", F.coalesce("n_sites", F.lit(0)).cast("bigint").alias("n_sites"),
                      *[f"share_{p.lower()}" for p in PERSONAS], "modal_district", "district_score", "zone_score")
