"""Personas: k-means clusters of target sites in standardised feature space.

Fits run on the target points only (MLlib k-means, several seeded starts
fitted concurrently, best by within-cluster sum of squares); only the k
centroids reach the driver.  Every site is then assigned to its nearest
named centroid with column expressions over a broadcast one-row table of
centroids, so assignment is a map-only pass.
"""

from __future__ import annotations

import concurrent.futures as cf
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.operators.common import SITE_KEY, attach_scalars
from sitelens.operators.peers import euclidean, great_circle_km, peer_means, shared_label_rate
from sitelens.plans.features import CORE_FEATURES, core_table, sites_frame
from sitelens.plans.learning import feature_points
from sitelens.plans.profile import target_scaler
from sitelens.plans.site_master import site_master_table
from sitelens.session import register_model, stage_path, staged

K = 5
STARTS = 15
SEED = 42
PERSONAS = ["C0", "C1", "C2", "C3", "C4"]
# Keywords searched in site names (literal, case-sensitive), in reporting order.
KEYWORDS = ["R점", "로스터스", "커피랩", "coffee", "CAFE"]
# A persona's share counts toward the core or the weak-access share.
CORE_PERSONAS = ["C0", "C1", "C3"]
WEAK_PERSONAS = ["C4"]


def _assemble(df: DataFrame, features: list[str]) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=features, outputCol="features").transform(df)


def best_kmeans(points: DataFrame, features: list[str], k: int = K, starts: int = STARTS, seed: int = SEED,
                parallel: int = 4) -> np.ndarray:
    """Centroids of the best of ``starts`` seeded k-means fits (lowest within-cluster sum of squares)."""
    from pyspark.ml.clustering import KMeans

    data = _assemble(points, features).select("features").cache()
    data.count()

    def fit(i):
        m = KMeans(k=k, seed=seed + i, maxIter=100, tol=1e-6).fit(data)
        return m.summary.trainingCost, i, np.array(m.clusterCenters())

    try:
        with cf.ThreadPoolExecutor(max_workers=parallel) as ex:
            results = list(ex.map(fit, range(starts)))
    finally:
        data.unpersist()
    results.sort(key=lambda t: (t[0], t[1]))
    return results[0][2]


def assign_clusters(points: DataFrame, centroids: np.ndarray, features: list[str], names: list[str]) -> DataFrame:
    """Distances d0..d{k-1} to the named centroids and the nearest name (ties to the lower name)."""
    out = points
    for j, c in enumerate(centroids):
        d = F.sqrt(sum((F.pow(F.col(f) - F.lit(float(c[i])), 2) for i, f in enumerate(features)), F.lit(0.0)))
        out = out.withColumn(f"d{j}", d)
    arr = F.array(*[F.struct(F.col(f"d{j}").alias("d"), F.lit(names[j]).alias("n")) for j in range(len(names))])
    return out.withColumn("persona", F.array_min(arr)["n"])


def name_clusters(raw_means: dict[int, dict[str, float]]) -> dict[int, str]:
    """Greedy naming by raw feature means among clusters left: income → C0, station distance → C4,
    food → C3, food again → C1, the last → C2."""
    left = set(raw_means)
    names = {}
    for name, feat in (("C0", "avg_income"), ("C4", "dist_station_km"), ("C3", "food_500m"), ("C1", "food_500m")):
        if not left:
            break
        pick = max(sorted(left), key=lambda c: (raw_means[c].get(feat) if raw_means[c].get(feat) is not None else -math.inf))
        names[pick] = name
        left.discard(pick)
    for c in sorted(left):
        names[c] = "C2"
    return names


_FITTED: dict = {}


def persona_model(spark: SparkSession, root: str) -> dict:
    """Fitted centroids (in name order C0..C4) on the target points, fitted once per session."""
    key = (spark.sparkContext.applicationId, root)
    if key not in _FITTED:
        _FITTED[key] = _fit_persona_model(spark, root)
    return _FITTED[key]


def _fit_persona_model(spark: SparkSession, root: str) -> dict:
    pts = feature_points(spark, root)
    targets = pts.where(F.col("s") == 1)
    cents = best_kmeans(targets, CORE_FEATURES)
    lab = assign_clusters(targets, cents, CORE_FEATURES, [str(i) for i in range(len(cents))])
    raw = lab.select(*SITE_KEY, "persona").join(core_table(spark, root), SITE_KEY, "inner")
    rows = raw.groupBy("persona").agg(*[F.avg(f).alias(f) for f in CORE_FEATURES]).collect()
    means = {int(r["persona"]): {f: r[f] for f in CORE_FEATURES} for r in rows}
    naming = name_clusters(means)
    order = sorted(naming, key=lambda c: naming[c])
    return {"centroids": np.array([cents[c] for c in order]), "names": [naming[c] for c in order]}


def persona_table(spark: SparkSession, root: str) -> DataFrame:
    """Personas and centroid distances of every site with all seven features (staged)."""
    def build():
        model = persona_model(spark, root)
        pts = feature_points(spark, root)
        out = assign_clusters(pts, model["centroids"], CORE_FEATURES, model["names"])
        return out.select(*SITE_KEY, "s", "persona", *[f"d{j}" for j in range(len(model["names"]))], *CORE_FEATURES)
    return staged(spark, root, "personas", build)


def save_persona_model(spark: SparkSession, root: str) -> str:
    """Save names, centroids and the scaler as one table (persona, feature, centroid, mean, deviation); returns its folder."""
    model, scaler = persona_model(spark, root), target_scaler(core_table(spark, root)).first()
    rows = [(name, f, float(centroid[i]), scaler[f"{f}__mu"], scaler[f"{f}__sd"])
            for name, centroid in zip(model["names"], model["centroids"]) for i, f in enumerate(CORE_FEATURES)]
    path = stage_path(spark, "persona-models", root)
    spark.createDataFrame(rows, "persona string, feature string, centroid double, mean double, deviation double").coalesce(1).write.parquet(path)
    register_model(spark, "personas", root, path)
    return path


def assign_saved_personas(points: DataFrame, saved: DataFrame) -> DataFrame:
    """Distances d0.. and nearest persona of points with raw core features, by a saved model; null where a feature is."""
    table = saved.toPandas()  # personas times features
    scaler = table.drop_duplicates("feature").set_index("feature")
    names = sorted(table.persona.unique())
    centroids = table.pivot(index="persona", columns="feature", values="centroid").loc[names, CORE_FEATURES].to_numpy()
    scaled = points.withColumns({f"_z_{f}": (F.col(f).cast("double") - F.lit(float(scaler["mean"][f]))) / F.lit(float(scaler.deviation[f])) for f in CORE_FEATURES})
    out = assign_clusters(scaled, centroids, [f"_z_{f}" for f in CORE_FEATURES], names)
    return out.withColumn("persona", F.when(F.col("d0").isNotNull(), F.col("persona"))).drop(*(f"_z_{f}" for f in CORE_FEATURES))


def fit_personas(spark: SparkSession, root: str) -> DataFrame:
    """Five named personas of target sites by k-means; every site assigned to its nearest persona.

    Centroids, scaler and names are saved, so new sites can be assigned later.
    """
    save_persona_model(spark, root)
    return persona_table(spark, root).select(*SITE_KEY, "s", "persona", "d0", "d1", "d2", "d3", "d4")


def persona_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean z per persona and feature among targets; persona mix of targets against others."""
    pt = persona_table(spark, root)
    long = pt.where(F.col("s") == 1).select("persona", *CORE_FEATURES).unpivot(["persona"], CORE_FEATURES, "feature", "z")
    mz = long.groupBy("persona", "feature").agg(F.avg("z").alias("mean_z"))
    mix = pt.groupBy("persona").agg(F.count_if(F.col("s") == 1).alias("_p"), F.count_if(F.col("s") == 0).alias("_u"))
    tot = pt.agg(F.count_if(F.col("s") == 1).alias("_tp"), F.count_if(F.col("s") == 0).alias("_tu"))
    shares = attach_scalars(mix, tot).select(
        "persona", F.when(F.col("_tp") > 0, F.col("_p") / F.col("_tp")).alias("share_p"),
        F.when(F.col("_tu") > 0, F.col("_u") / F.col("_tu")).alias("share_u"))
    feats = F.explode(F.array(*[F.lit(f) for f in CORE_FEATURES])).alias("feature")
    grid = shares.select("*", feats)
    return grid.join(mz, ["persona", "feature"], "left").select("persona", "feature", "mean_z", "share_p", "share_u")


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by its continued fraction (Numerical Recipes form)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log(1 - x))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in range(1, 500):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c if abs(c) > tiny else tiny
        f *= d * c
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c if abs(c) > tiny else tiny
        delta = d * c
        f *= delta
        if abs(delta - 1.0) < 1e-14:
            break
    return front * f / a


def f_upper_tail(f: float | None, d1: float, d2: float) -> float | None:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    return _betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def anova_effect_size(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of each z feature across personas among targets: F, p-value, eta² and size."""
    pt = persona_table(spark, root).where(F.col("s") == 1)
    long = pt.select("persona", *CORE_FEATURES).unpivot(["persona"], CORE_FEATURES, "feature", "z")
    grp = long.groupBy("feature", "persona").agg(F.count("z").alias("_n"), F.avg("z").alias("_m"), F.var_pop("z").alias("_v"))
    tot = long.groupBy("feature").agg(F.count("z").alias("_tn"), F.avg("z").alias("_tm"))
    j = grp.join(tot, "feature", "inner")
    agg = j.groupBy("feature").agg(
        F.sum(F.col("_n") * F.pow(F.col("_m") - F.col("_tm"), 2)).alias("ssb"),
        F.sum(F.col("_n") * F.col("_v")).alias("ssw"), F.count(F.lit(1)).alias("k"), F.first("_tn").alias("n"))
    res = agg.withColumn("f", F.when((F.col("ssw") > 0) & (F.col("k") > 1) & (F.col("n") > F.col("k")),
                                     (F.col("ssb") / (F.col("k") - 1)) / (F.col("ssw") / (F.col("n") - F.col("k"))))) \
             .withColumn("eta2", F.when((F.col("ssb") + F.col("ssw")) > 0, F.col("ssb") / (F.col("ssb") + F.col("ssw"))))
    rows = res.collect()  # one row per feature
    out = [(r["feature"], r["f"], f_upper_tail(r["f"], r["k"] - 1, r["n"] - r["k"]), r["eta2"]) for r in rows]
    df = spark.createDataFrame(out, "feature string, f double, p_value double, eta2 double")
    size = F.when(F.col("eta2") >= 0.14, "large").when(F.col("eta2") >= 0.06, "medium").otherwise("small")
    return df.withColumn("size", size)


def geographic_cohesion(spark: SparkSession, root: str) -> DataFrame:
    """Per persona: mean distance to the nearest same-persona target, modal borough and its share."""
    from sitelens.operators.spatial import nearest_k

    pt = persona_table(spark, root).where(F.col("s") == 1).select(*SITE_KEY, "persona")
    sites = sites_frame(spark, root).select(*SITE_KEY, "lat", "lon", "borough")
    t = pt.join(sites, SITE_KEY, "inner")
    right = t.select(F.col("source").alias("_t_source"), F.col("source_id").alias("_t_id"), F.col("lat").alias("_t_lat"),
                     F.col("lon").alias("_t_lon"), F.col("persona").alias("_t_persona"))
    excl = ((F.col("source") == F.col("_t_source")) & (F.col("source_id") == F.col("_t_id"))) | (F.col("persona") != F.col("_t_persona"))
    near = nearest_k(t.select(*SITE_KEY, "persona", "lat", "lon"), right, 1, left_key=SITE_KEY, right_order=["_t_source", "_t_id"],
                     right_lat="_t_lat", right_lon="_t_lon", exclude=excl, start_km=1.0)
    nn = near.select(*SITE_KEY, "dist_km")
    per = t.join(nn, SITE_KEY, "left").groupBy("persona").agg(F.count(F.lit(1)).alias("n"), F.avg("dist_km").alias("_mnn"))
    bc = t.groupBy("persona", "borough").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("persona").orderBy(F.desc("_c"), F.asc_nulls_last("borough"))
    mode = bc.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("persona", F.col("borough").alias("modal_borough"), "_c")
    out = per.join(mode, "persona", "left")
    return out.select("persona", F.col("n").cast("bigint").alias("n"),
                      F.when(F.col("n") >= 2, F.col("_mnn")).alias("mean_nn_km"), "modal_borough",
                      (F.col("_c") / F.col("n")).alias("modal_share"))


def validity_indices(points: DataFrame, features: list[str], label: str = "persona") -> DataFrame:
    """Silhouette, Davies–Bouldin and Calinski–Harabasz of a labelled point set (Euclidean), each exact.

    Davies–Bouldin and Calinski–Harabasz use centroid aggregates.  Silhouette compares every point with all
    others, block by block.  Points alone in their cluster and points that coincide with all others count 0.
    """
    pts = points.select(*SITE_KEY, F.col(label).alias("_lab"), *features)
    cent = pts.groupBy("_lab").agg(F.count(F.lit(1)).alias("_n"), *[F.avg(f).alias(f"_c_{f}") for f in features])
    glob = pts.agg(*[F.avg(f).alias(f"_g_{f}") for f in features])
    j = pts.join(F.broadcast(cent), "_lab", "inner")
    dist_c = F.sqrt(sum((F.pow(F.col(f) - F.col(f"_c_{f}"), 2) for f in features), F.lit(0.0)))
    sq_c = sum((F.pow(F.col(f) - F.col(f"_c_{f}"), 2) for f in features), F.lit(0.0))
    s_i = j.groupBy("_lab").agg(F.avg(dist_c).alias("_s"), F.sum(sq_c).alias("_w"))
    cent_s = cent.join(s_i, "_lab", "inner")
    crows = cent_s.collect()  # one row per cluster
    k = len(crows)
    g = attach_scalars(cent, glob)
    ssb = g.agg(F.sum(F.col("_n") * sum((F.pow(F.col(f"_c_{f}") - F.col(f"_g_{f}"), 2) for f in features), F.lit(0.0))).alias("_b")).collect()[0]["_b"]
    ssw = sum(r["_w"] for r in crows)
    n = sum(r["_n"] for r in crows)
    ch = (ssb / (k - 1)) / (ssw / (n - k)) if k > 1 and n > k and ssw > 0 else None
    db = None
    if k > 1:
        cs = {r["_lab"]: np.array([r[f"_c_{f}"] for f in features]) for r in crows}
        ss = {r["_lab"]: r["_s"] for r in crows}
        vals = []
        for a in cs:
            best = max(((ss[a] + ss[b]) / np.linalg.norm(cs[a] - cs[b])) if np.linalg.norm(cs[a] - cs[b]) > 0 else math.inf
                       for b in cs if b != a)
            vals.append(best)
        db = float(np.mean(vals))
    apart = peer_means(pts, SITE_KEY, "_lab", F.array(*features), euclidean).groupBy(*SITE_KEY).agg(
        F.max(F.when(F.col("_lab") == F.col("peer_group"), F.col("mean"))).alias("_a"),
        F.min(F.when(F.col("_lab") != F.col("peer_group"), F.col("mean"))).alias("_b"))
    larger = F.greatest("_a", "_b")
    sil = F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull() & (larger > 0), (F.col("_b") - F.col("_a")) / larger).otherwise(0.0)
    total = apart.agg(F.sum(sil).alias("_t")).collect()[0]["_t"]
    silhouette = ((total or 0.0) / n) if n and k > 1 else None
    spark = points.sparkSession
    return spark.createDataFrame([(silhouette, db, ch, int(n), int(k))],
                                 "silhouette double, davies_bouldin double, calinski_harabasz double, n bigint, k int")


def cluster_validity(spark: SparkSession, root: str) -> DataFrame:
    """Silhouette, Davies–Bouldin and Calinski–Harabasz indices of the persona clustering of targets."""
    pt = persona_table(spark, root).where(F.col("s") == 1)
    return validity_indices(pt, CORE_FEATURES)


def centroid_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Targets unusually far from their persona centroid, and targets between two personas."""
    pt = persona_table(spark, root).where(F.col("s") == 1)
    arr = F.array_sort(F.array(*[F.struct(F.col(f"d{j}").alias("d"), F.lit(PERSONAS[j]).alias("n")) for j in range(K)]))
    t = pt.withColumn("_a", arr).withColumn("_d1", F.col("_a")[0]["d"]).withColumn("_d2", F.col("_a")[1]["d"])
    st = t.groupBy("persona").agg(F.avg("_d1").alias("_m"), F.stddev_samp("_d1").alias("_sd"))
    j = t.join(F.broadcast(st), "persona", "inner")
    margin = F.when(F.col("_d2") > 0, (F.col("_d2") - F.col("_d1")) / F.col("_d2"))
    pair = F.concat_ws("-", F.least(F.col("_a")[0]["n"], F.col("_a")[1]["n"]), F.greatest(F.col("_a")[0]["n"], F.col("_a")[1]["n"]))
    return j.select(*SITE_KEY, "persona",
                    F.coalesce(F.col("_d1") > F.col("_m") + F.lit(2.0) * F.col("_sd"), F.lit(False)).alias("outlier"),
                    margin.alias("margin"), F.coalesce(margin < 0.10, F.lit(False)).alias("boundary"), pair.alias("pair"))


def feature_space_noise(spark: SparkSession, root: str, eps: float = 1.5, min_points: int = 5) -> DataFrame:
    """Targets that are density noise in standardised feature space (eps 1.5, 5 points)."""
    from sitelens.operators.vectors import _spread_dims, vector_radius_pairs

    t = feature_points(spark, root).where(F.col("s") == 1).select(*SITE_KEY, *CORE_FEATURES)
    dims, _ = _spread_dims(t, CORE_FEATURES)
    pairs = vector_radius_pairs(t, t, eps, CORE_FEATURES, dims)
    deg = pairs.groupBy(*SITE_KEY).agg(F.count(F.lit(1)).alias("neighbours"))
    core = deg.where(F.col("neighbours") >= min_points).select(F.col("source").alias("nb_source"), F.col("source_id").alias("nb_source_id"),
                                                               F.lit(True).alias("_nc"))
    near_core = pairs.join(core, ["nb_source", "nb_source_id"], "inner").select(*SITE_KEY).distinct().withColumn("_hc", F.lit(True))
    out = t.select(*SITE_KEY).join(deg, SITE_KEY, "left").join(near_core, SITE_KEY, "left")
    is_core = F.coalesce(F.col("neighbours"), F.lit(0)) >= min_points
    return out.select(*SITE_KEY, F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"), is_core.alias("core"),
                      (~is_core & F.col("_hc").isNull()).alias("noise"))


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Two leading principal components of the target points and their variance shares."""
    t = feature_points(spark, root).where(F.col("s") == 1).select(*SITE_KEY, *CORE_FEATURES)
    d = len(CORE_FEATURES)
    mom = t.agg(*[F.avg(f).alias(f"_m{i}") for i, f in enumerate(CORE_FEATURES)],
                *[F.covar_samp(a, b).alias(f"_c{i}_{j}") for i, a in enumerate(CORE_FEATURES) for j, b in enumerate(CORE_FEATURES) if j >= i]).collect()[0]
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = mom[f"_c{i}_{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    total = float(np.sum(vals)) if np.sum(vals) > 0 else 1.0
    comps = []
    for c in range(2):
        v = vecs[:, c]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    proj = [sum((F.col(f) - F.lit(float(mom[f"_m{i}"]))) * F.lit(float(comps[c][i])) for i, f in enumerate(CORE_FEATURES)) for c in range(2)]
    return t.select(*SITE_KEY, proj[0].alias("pc1"), proj[1].alias("pc2"),
                    F.lit(float(vals[0]) / total).alias("ratio1"), F.lit(float(vals[1]) / total).alias("ratio2"))


def tag_by_keyword(spark: SparkSession, root: str, keywords: list[str] = KEYWORDS) -> DataFrame:
    """Sites whose name contains any keyword, the keywords matched in order, and their persona."""
    master = site_master_table(spark, root).select(*SITE_KEY, "name")
    matched = F.array_compact(F.array(*[F.when(F.col("name").contains(k), F.lit(k)) for k in keywords]))
    tagged = master.withColumn("matched", matched).where(F.size("matched") > 0)
    pers = persona_table(spark, root).select(*SITE_KEY, "persona")
    return tagged.join(pers, SITE_KEY, "left").select(*SITE_KEY, "name", "matched", "persona")


def sweep_k(spark: SparkSession, root: str, ks: range = range(2, 9)) -> DataFrame:
    """Validity indices for k = 2..8 under k-means, Gaussian mixture (with BIC) and divisive clustering.

    Where there are no more targets than clusters, the indices are null.
    """
    from pyspark.ml.clustering import BisectingKMeans, GaussianMixture

    t = feature_points(spark, root).where(F.col("s") == 1).select(*SITE_KEY, *CORE_FEATURES).cache()
    n = t.count()
    d = len(CORE_FEATURES)
    vec = _assemble(t, CORE_FEATURES).cache()
    rows = []
    for k in ks:
        if n <= k:
            rows += [(method, k, None, None) for method in ("kmeans", "mixture", "divisive")]
            continue
        cents = best_kmeans(t, CORE_FEATURES, k=k)
        lab = assign_clusters(t, cents, CORE_FEATURES, [f"k{i}" for i in range(k)])
        rows.append(("kmeans", k, lab.select(*SITE_KEY, "persona", *CORE_FEATURES), None))
        best = None
        for i in range(3):
            gm = GaussianMixture(k=k, seed=SEED + i, maxIter=100).fit(vec)
            ll = gm.summary.logLikelihood
            if best is None or ll > best[0]:
                best = (ll, gm)
        p = k - 1 + k * d + k * d * (d + 1) / 2
        bic = -2.0 * best[0] + p * math.log(n)
        gl = best[1].transform(vec).select(*SITE_KEY, F.col("prediction").cast("string").alias("persona"), *CORE_FEATURES)
        rows.append(("mixture", k, gl, bic))
        bk = BisectingKMeans(k=k, seed=SEED).fit(vec)
        bl = bk.transform(vec).select(*SITE_KEY, F.col("prediction").cast("string").alias("persona"), *CORE_FEATURES)
        rows.append(("divisive", k, bl, None))
    out = []
    for method, k, lab, bic in rows:
        v = validity_indices(lab, CORE_FEATURES).collect()[0][:3] if lab is not None else (None, None, None)
        out.append((method, k, *v, bic))
    t.unpersist()
    vec.unpersist()
    return spark.createDataFrame(out, "method string, k int, silhouette double, davies_bouldin double, calinski_harabasz double, bic double")


def cluster_stability(spark: SparkSession, root: str, refits: int = 100, frac: float = 0.8) -> DataFrame:
    """How often target pairs clustered together stay together over k-means refits on 80% subsamples.

    Each refit's subsample is a seeded hash draw; labels of every refit are
    computed in one pass against the refit's centroids.  Each site is
    compared with all peers of its persona, block by block.
    """
    from sitelens.operators.sampling import unit_hash

    pt = persona_table(spark, root).where(F.col("s") == 1).select(*SITE_KEY, "persona", *CORE_FEATURES).cache()
    fits = []
    for b in range(refits):
        sub = pt.where(unit_hash(F.lit(SEED), F.lit(b), *[F.col(c) for c in SITE_KEY]) < frac)
        fits.append(sub)

    def fit(b):
        return b, best_kmeans(fits[b], CORE_FEATURES, k=K, starts=1, seed=SEED + b, parallel=1)

    with cf.ThreadPoolExecutor(max_workers=4) as ex:
        cents = dict(ex.map(fit, range(refits)))
    # labels per refit for sampled rows: array over refits, null when not sampled
    labs = []
    for b in range(refits):
        c = cents[b]
        inside = unit_hash(F.lit(SEED), F.lit(b), *[F.col(x) for x in SITE_KEY]) < frac
        dists = F.array(*[F.struct(F.sqrt(sum((F.pow(F.col(f) - F.lit(float(c[j][i])), 2) for i, f in enumerate(CORE_FEATURES)), F.lit(0.0))).alias("d"),
                                   F.lit(j).alias("n")) for j in range(len(c))])
        labs.append(F.when(inside, F.array_min(dists)["n"]))
    site = peer_means(pt, SITE_KEY, "persona", F.array(*labs), shared_label_rate, within=True)
    sizes = pt.groupBy("persona").agg(F.count(F.lit(1)).alias("n"))
    out = sizes.join(site.groupBy("persona").agg(F.avg("mean").alias("stability")), "persona", "left")
    return out.select("persona", F.col("n").cast("bigint").alias("n"), "stability")


def feature_set_ablation(spark: SparkSession, root: str) -> DataFrame:
    """Personas with and without standardised coordinates: silhouette, agreement and geographic spread."""
    from sitelens.plans.profile import adjusted_rand

    pts = feature_points(spark, root).where(F.col("s") == 1)
    base = persona_table(spark, root).where(F.col("s") == 1).select(*SITE_KEY, "persona")
    mom = pts.agg(F.avg("lat").alias("_ml"), F.stddev_pop("lat").alias("_sl"), F.avg("lon").alias("_mo"), F.stddev_pop("lon").alias("_so"))
    geo = attach_scalars(pts, mom).withColumn("zlat", (F.col("lat") - F.col("_ml")) / F.when(F.col("_sl") > 0, F.col("_sl")).otherwise(1.0)) \
        .withColumn("zlon", (F.col("lon") - F.col("_mo")) / F.when(F.col("_so") > 0, F.col("_so")).otherwise(1.0))
    feats2 = CORE_FEATURES + ["zlat", "zlon"]
    cents = best_kmeans(geo, feats2)
    lab2 = assign_clusters(geo, cents, feats2, [f"g{i}" for i in range(len(cents))]).select(*SITE_KEY, F.col("persona").alias("persona2"))
    both = base.join(lab2, SITE_KEY, "inner")
    ari = adjusted_rand(both, "persona", "persona2").collect()[0]["ari"]
    sil1 = validity_indices(persona_table(spark, root).where(F.col("s") == 1), CORE_FEATURES).collect()[0]["silhouette"]
    sil2 = validity_indices(assign_clusters(geo, cents, feats2, [f"g{i}" for i in range(len(cents))]), feats2).collect()[0]["silhouette"]
    coords = pts.select(*SITE_KEY, "lat", "lon")

    def spread(labels: DataFrame, col: str) -> float | None:
        a = labels.join(coords, SITE_KEY).select(*SITE_KEY, F.col(col).alias("_c"), "lat", "lon")
        pairs = peer_means(a, SITE_KEY, "_c", F.array("lat", "lon"), great_circle_km, within=True)
        per = pairs.groupBy("_c").agg(F.avg("mean").alias("_m"), F.count("mean").alias("_n"))
        return per.agg((F.sum(F.col("_m") * F.col("_n")) / F.sum("_n")).alias("s")).collect()[0]["s"]

    s1 = spread(base, "persona")
    s2 = spread(lab2, "persona2")
    return spark.createDataFrame([("features", sil1, ari, s1), ("with_coords", sil2, ari, s2)],
                                 "variant string, silhouette double, ari double, spread_km double")


def persona_recoverability(spark: SparkSession, root: str) -> DataFrame:
    """Held-out persona predictions of a multiclass forest under spatial folds: confusion, accuracy, macro F1."""
    from pyspark.ml.classification import RandomForestClassifier
    from sitelens.plans.learning import spatial_fold_table

    pt = persona_table(spark, root).where(F.col("s") == 1).select(*SITE_KEY, "persona", *CORE_FEATURES)
    folds = spatial_fold_table(spark, root).select(*SITE_KEY, "fold")
    data = pt.join(folds, SITE_KEY, "inner").withColumn("label", F.expr("cast(substring(persona, 2) as double)"))
    vec = _assemble(data, CORE_FEATURES).cache()
    fold_ids = [r["fold"] for r in vec.select("fold").distinct().collect()]

    def fit(f):
        m = RandomForestClassifier(numTrees=100, maxDepth=8, seed=SEED).fit(vec.where(F.col("fold") != f))
        return m.transform(vec.where(F.col("fold") == f)).select(*SITE_KEY, "persona", F.col("prediction"))

    with cf.ThreadPoolExecutor(max_workers=4) as ex:
        preds = list(ex.map(fit, [f for f in fold_ids if vec.where(F.col("fold") != f).limit(1).count() > 0]))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    allp = allp.withColumn("predicted", F.concat(F.lit("C"), F.col("prediction").cast("int").cast("string"))).withColumnRenamed("persona", "actual")
    conf = allp.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    acc = allp.agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    tp = allp.where(F.col("actual") == F.col("predicted")).groupBy(F.col("actual").alias("c")).agg(F.count(F.lit(1)).alias("_tp"))
    na = allp.groupBy(F.col("actual").alias("c")).agg(F.count(F.lit(1)).alias("_na"))
    npred = allp.groupBy(F.col("predicted").alias("c")).agg(F.count(F.lit(1)).alias("_np"))
    cls = na.join(npred, "c", "full_outer").join(tp, "c", "left").fillna(0, ["_tp", "_na", "_np"])
    f1 = F.when((F.col("_na") + F.col("_np")) > 0, F.lit(2.0) * F.col("_tp") / (F.col("_na") + F.col("_np"))).otherwise(F.lit(0.0))
    mf1 = cls.agg(F.avg(f1).alias("macro_f1"))
    vec.unpersist()
    return attach_scalars(attach_scalars(conf, acc), mf1).select("actual", "predicted", F.col("count").cast("bigint").alias("count"),
                                                                  "accuracy", "macro_f1")
