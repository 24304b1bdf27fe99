"""Profiling jobs: missing values, distributions, outliers, correlations and cohort contrasts.

Every job reads the staged core feature table (or the site master), turns it
into a long (cohort, feature, value) table when it profiles several features,
and computes all cohorts and features in one grouped aggregate.  Small
per-group results (fences, means, deviations) go back to the rows through a
broadcast join of a table whose size is cohorts × features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitelens.functions.geo import block_col, block_id, block_row
from sitelens.operators.common import COHORTS, SITE_KEY, attach_scalars, cohort_rows, melt
from sitelens.operators.ordered import average_ranks, running_sums, value_counts
from sitelens.operators.stats import PROFILE_PERCENTILES, adjusted_skew, feature_pairs, pair_rows, pearson
from sitelens.plans.features import CORE_FEATURES, core_table, nearest_other_target, nearest_station
from sitelens.plans.site_master import brand_groups, site_master_table
from sitelens.session import write_stage
from sitelens.sources.tables import read_table

# Features transformed by ln(1 + x) in the skewness comparison.
SKEWED_FEATURES = ["dist_station_km", "bus_300m", "food_500m", "retail_500m", "cafes_500m"]
# Number of equal-width histogram bins.
HISTOGRAM_BINS = 35
# Absolute correlation at which a feature pair is flagged redundant.
REDUNDANT_THRESHOLD = 0.7
# Cell size in degrees of the spatial cross-validation blocks.
BLOCK_DEGREES = 0.02
# Distinct values of a feature up to which their ranks are broadcast.
MAX_BROADCAST_VALUES = 200_000


def _long_core(spark: SparkSession, root: str, features: list[str] = CORE_FEATURES) -> DataFrame:
    core = core_table(spark, root)
    return cohort_rows(melt(core, [*SITE_KEY, "s"], features))


# ---------------------------------------------------------------- site master

def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null count and rate of every site-master column, for all, target and other sites."""
    return missing_frame(site_master_table(spark, root))


def missing_frame(master: DataFrame) -> DataFrame:
    """Null count and rate of every column per cohort; an empty cohort has no nulls and no rate."""
    cols = master.columns
    types = {f.name: f.dataType.simpleString() for f in master.schema.fields}
    tagged = cohort_rows(master)
    agg = tagged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
    )
    cohorts = master.sparkSession.range(1).select(F.explode(F.array(*[F.lit(name) for name, _ in COHORTS])).alias("cohort"))
    agg = cohorts.join(agg, "cohort", "left").fillna(0)
    long = agg.unpivot(["cohort", "_rows"], cols, "column_name", "nulls")
    tmap = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])
    return long.select(
        "cohort", "column_name", tmap[F.col("column_name")].alias("data_type"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows")).alias("rate"),
    )


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each brand group (null included) among all, target and other sites."""
    tagged = cohort_rows(site_master_table(spark, root).select("brand", "s"))
    counts = tagged.groupBy("cohort", "brand").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("cohort")
    return counts.select("cohort", "brand", "count", (F.col("count") / F.sum("count").over(w)).alias("share"))


# ---------------------------------------------------------------- distributions

def numeric_profile_frame(long: DataFrame, group_cols: list[str]) -> DataFrame:
    v = F.col("value")
    pct = F.percentile(v, PROFILE_PERCENTILES)
    agg = long.groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("sd"),
        F.min(v).alias("min"), F.max(v).alias("max"), pct.alias("_p"), adjusted_skew(v).alias("skew"),
        F.count_distinct(v).alias("distinct"), F.count_if(v == 0).alias("_zeros"), F.count(F.lit(1)).alias("_rows"),
    )
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    return agg.select(
        *group_cols, "n", "mean", "sd", "min", "max",
        *[F.col("_p")[i].alias(nm) for i, nm in enumerate(names)],
        (F.col("_p")[4] - F.col("_p")[2]).alias("iqr"),
        "skew", F.col("distinct").cast("bigint").alias("distinct"),
        F.when(F.col("mean") != 0, F.col("sd") / F.col("mean")).alias("cv"),
        (F.col("_zeros") / F.col("_rows")).alias("zero_rate"),
    )


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution summary of every core feature for all, target and other sites."""
    return numeric_profile_frame(_long_core(spark, root), ["cohort", "feature"])


def _fences(long: DataFrame) -> DataFrame:
    q = long.groupBy("cohort", "feature").agg(
        F.percentile("value", [0.25, 0.75]).alias("_q"), F.count("value").alias("_n")
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        "cohort", "feature", q1.alias("q1"), q3.alias("q3"),
        (q1 - F.lit(1.5) * (q3 - q1)).alias("low"), (q3 + F.lit(1.5) * (q3 - q1)).alias("high"), "_n",
    )


def iqr_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tukey fences and the count and rate of values strictly outside them, per cohort and feature."""
    long = _long_core(spark, root)
    fences = _fences(long)
    flagged = long.join(F.broadcast(fences.select("cohort", "feature", "low", "high")), ["cohort", "feature"], "inner")
    out = flagged.groupBy("cohort", "feature").agg(
        F.count_if((F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))).alias("outliers")
    )
    res = fences.join(out, ["cohort", "feature"], "left")
    return res.select(
        "cohort", "feature", "q1", "q3", "low", "high",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
        F.when(F.col("_n") > 0, F.coalesce(F.col("outliers"), F.lit(0)) / F.col("_n")).alias("rate"),
    )


def iqr_outlier_rows(spark: SparkSession, root: str) -> DataFrame:
    """Each outlying target-site value, marked low or high; a placeholder row for features without any."""
    long = _long_core(spark, root).where(F.col("cohort") == "P")
    fences = _fences(long).select("feature", "low", "high")
    rows = long.join(F.broadcast(fences), "feature", "inner").where(
        (F.col("value") < F.col("low")) | (F.col("value") > F.col("high"))
    ).select(
        "feature", "source", "source_id",
        F.when(F.col("value") < F.col("low"), F.lit("low")).otherwise(F.lit("high")).alias("side"),
        "value", "low", "high",
    )
    with_any = rows.select("feature").distinct()
    empty = fences.join(with_any, "feature", "left_anti").select(
        "feature", F.lit(None).cast("string").alias("source"), F.lit(None).cast("bigint").alias("source_id"),
        F.lit("none").alias("side"), F.lit(None).cast("double").alias("value"), "low", "high",
    )
    return rows.unionByName(empty)


def multi_outlier_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites outside the all-site Tukey fences on at least two core features, features in declared order."""
    core = core_table(spark, root)
    fences = _fences(cohort_rows(melt(core, [*SITE_KEY, "s"], CORE_FEATURES)).where(F.col("cohort") == "all"))
    wide = fences.groupBy().pivot("feature", CORE_FEATURES).agg(F.first("low").alias("lo"), F.first("high").alias("hi"))
    joined = attach_scalars(core, wide)
    flags = F.array_compact(F.array(*[
        F.when((F.col(f).cast("double") < F.col(f"{f}_lo")) | (F.col(f).cast("double") > F.col(f"{f}_hi")), F.lit(f))
        for f in CORE_FEATURES
    ]))
    return joined.select(*SITE_KEY, "s", flags.alias("features")).withColumn(
        "n_features", F.size("features").cast("int")
    ).where(F.col("n_features") >= 2)


def skew_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted sample skewness of skewed core features before and after ln(1 + x)."""
    core = core_table(spark, root)
    long = melt(core, SITE_KEY, SKEWED_FEATURES)
    agg = long.groupBy("feature").agg(
        adjusted_skew(F.col("value")).alias("skew_before"),
        adjusted_skew(F.log1p("value")).alias("skew_after"),
    )
    return agg.select("feature", "skew_before", "skew_after", (F.col("skew_after") - F.col("skew_before")).alias("change"))


def cohort_effect_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Target against other sites per core feature: gaps, ratio, direction and standardised mean difference."""
    long = melt(core_table(spark, root), [*SITE_KEY, "s"], CORE_FEATURES).where(F.col("value").isNotNull())
    p = F.col("s") == 1
    u = F.col("s") == 0
    agg = long.groupBy("feature").agg(
        F.avg(F.when(p, F.col("value"))).alias("mean_p"), F.avg(F.when(u, F.col("value"))).alias("mean_u"),
        F.median(F.when(p, F.col("value"))).alias("median_p"), F.median(F.when(u, F.col("value"))).alias("median_u"),
        F.var_samp(F.when(p, F.col("value"))).alias("_vp"), F.var_samp(F.when(u, F.col("value"))).alias("_vu"),
    )
    div = F.sqrt((F.col("_vp") + F.col("_vu")) / F.lit(2.0))
    return agg.select(
        "feature", "mean_p", "mean_u", "median_p", "median_u",
        (F.col("mean_p") - F.col("mean_u")).alias("mean_gap"),
        (F.col("median_p") - F.col("median_u")).alias("median_gap"),
        F.when(F.col("mean_u") != 0, F.col("mean_p") / F.col("mean_u")).alias("mean_ratio"),
        F.when(F.col("median_p") > F.col("median_u"), F.lit("higher"))
        .when(F.col("median_p") < F.col("median_u"), F.lit("lower"))
        .when(F.col("median_p") == F.col("median_u"), F.lit("equal")).alias("direction"),
        F.when(div > 0, (F.col("mean_p") - F.col("mean_u")) / div).alias("smd"),
    )


def ks_statistics(long: DataFrame, group_cols: list[str], value_col: str = "value", label_col: str = "s",
                  terms: int = 100) -> DataFrame:
    """Two-sample KS distance between label 1 and label 0 per group, with the asymptotic p-value."""
    vc = value_counts(long, group_cols, value_col, {
        "pos": F.when(F.col(label_col) == 1, 1).otherwise(0), "neg": F.when(F.col(label_col) == 0, 1).otherwise(0),
    })
    tot = vc.groupBy(*group_cols).agg(F.sum("pos").alias("n_p"), F.sum("neg").alias("n_u"))
    rs = running_sums(vc, group_cols, value_col, ["pos", "neg"]).join(tot, group_cols, "inner")
    gap = F.abs(F.col("cum_pos") / F.col("n_p") - F.col("cum_neg") / F.col("n_u"))
    d = rs.groupBy(*group_cols).agg(F.max(F.when((F.col("n_p") > 0) & (F.col("n_u") > 0), gap)).alias("d"))
    res = tot.join(d, group_cols, "left")
    lam = F.col("d") * F.sqrt(F.col("n_p") * F.col("n_u") / (F.col("n_p") + F.col("n_u")))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, j: acc + F.pow(F.lit(-1.0), j - 1) * F.exp(F.lit(-2.0) * j * j * F.col("_lam") * F.col("_lam")),
    )
    p = F.when(F.col("d").isNull(), F.lit(None)).when(F.col("d") == 0, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.lit(2.0) * series))
    )
    return res.withColumn("_lam", lam).select(
        *group_cols, F.col("n_p").cast("bigint").alias("n_p"), F.col("n_u").cast("bigint").alias("n_u"),
        "d", p.alias("p_value"),
    )


def ks_two_sample(spark: SparkSession, root: str) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov distance between target and other sites per core feature."""
    long = melt(core_table(spark, root), [*SITE_KEY, "s"], CORE_FEATURES)
    res = ks_statistics(long, ["feature"])
    feats = long.select("feature").distinct()
    return feats.join(res, "feature", "left").select(
        "feature", F.coalesce("n_p", F.lit(0)).cast("bigint").alias("n_p"),
        F.coalesce("n_u", F.lit(0)).cast("bigint").alias("n_u"), "d", "p_value",
    )


def histogram_table(spark: SparkSession, root: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Counts and densities of each core feature in equal-width bins shared by target and other sites."""
    long = melt(core_table(spark, root), [*SITE_KEY, "s"], CORE_FEATURES).where(F.col("value").isNotNull())
    rng = long.groupBy("feature").agg(F.min("value").alias("_mn"), F.max("value").alias("_mx"))
    width = (F.col("_mx") - F.col("_mn")) / F.lit(float(bins))
    rng = rng.withColumn("_w", width)
    b = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.lit(bins), F.floor((F.col("value") - F.col("_mn")) / F.col("_w")).cast("int") + F.lit(1))
    )
    # The division may round across an edge: settle by the edges that the table reports.
    edge = lambda k: F.col("_mn") + k * F.col("_w")
    b = F.when((F.col("_w") > 0) & (b < bins) & (F.col("value") >= edge(b)), b + 1).when((b > 1) & (F.col("value") < edge(b - 1)), b - 1).otherwise(b)
    cohort = F.when(F.col("s") == 1, F.lit("P")).otherwise(F.lit("U"))
    binned = long.join(F.broadcast(rng), "feature", "inner").select("feature", cohort.alias("cohort"), b.alias("bin"))
    counts = binned.groupBy("feature", "cohort", "bin").agg(F.count(F.lit(1)).alias("_c"))
    sizes = binned.groupBy("feature", "cohort").agg(F.count(F.lit(1)).alias("_nc"))
    grid = rng.select("feature", "_mn", "_w", F.explode(F.array(F.lit("P"), F.lit("U"))).alias("cohort")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    out = grid.join(counts, ["feature", "cohort", "bin"], "left").join(sizes, ["feature", "cohort"], "left")
    cnt = F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
    return out.select(
        "feature", "cohort", F.col("bin").cast("int").alias("bin"),
        (F.col("_mn") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_mn") + F.col("bin") * F.col("_w")).alias("upper"),
        cnt.alias("count"),
        F.when((F.col("_w") > 0) & (F.col("_nc") > 0), cnt / (F.col("_nc") * F.col("_w"))).alias("density"),
    )


# ---------------------------------------------------------------- correlations

def pearson_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of core features per cohort, on pairwise-complete rows."""
    core = core_table(spark, root)
    pairs = cohort_rows(pair_rows(core, [*SITE_KEY, "s"], CORE_FEATURES))
    complete = F.col("x").isNotNull() & F.col("y").isNotNull()
    x = F.when(complete, F.col("x"))
    y = F.when(complete, F.col("y"))
    return pairs.groupBy("cohort", "a", "b").agg(
        F.count_if(complete).alias("n"), pearson(x, y).alias("r")
    ).select("cohort", "a", "b", F.col("n").cast("bigint").alias("n"), "r")


def spearman_frame(pairs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Spearman r per group from (group, x, y) rows: Pearson r of average ranks of complete rows."""
    complete = pairs.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    rx = average_ranks(complete, group_cols, "x", "rx")
    ry = average_ranks(rx, group_cols, "y", "ry")
    return ry.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), pearson(F.col("rx"), F.col("ry")).alias("r"))


def rank_correlations(df: DataFrame, features: list[str]) -> DataFrame:
    """Spearman r of every pair of columns per cohort, on pairwise-complete rows: (cohort, a, b, n, r).

    Ranks come from counts of distinct values.  A pair leaves out rows that
    lack one of its values, so a column is also ranked beside each column that
    has gaps.  The ranks of a column are broadcast unless it has very many
    distinct values, so rows are not shuffled for each pair.
    """
    spark = df.sparkSession
    rows = df.select("s", *[F.col(f).cast("double").alias(f) for f in features])
    gaps = rows.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in features]).first()
    beside = ["", *(f for f in features if gaps[f])]  # "": columns without gaps
    held = F.array(*[F.struct(F.lit(a).alias("feature"), F.lit(b).alias("beside"), (F.when(F.col(b).isNotNull(), F.col(a)) if b else F.col(a)).alias("value"))
                     for a in features for b in beside])
    counts = cohort_rows(value_counts(rows.select("s", F.inline(held)), ["s", "feature", "beside"], "value"))
    counts = write_stage(counts.groupBy("cohort", "feature", "beside", "value").agg(F.sum("n").alias("n")), spark, "value-counts")
    ranks = running_sums(counts, ["cohort", "feature", "beside"], "value", ["n"]).withColumn("rank", F.col("before_n") + (F.col("n") + 1) / F.lit(2.0))
    kinds = [(cohort, b) for cohort, _ in COHORTS for b in beside]
    known = write_stage(ranks.groupBy("feature", "value").agg(*[
        F.max(F.when((F.col("cohort") == cohort) & (F.col("beside") == b), F.col("rank"))).alias(f"{cohort}:{b}") for cohort, b in kinds]), spark, "ranks")
    sizes = {r["feature"]: r["count"] for r in known.groupBy("feature").count().collect()}
    for f in features:
        own = known.where(F.col("feature") == f).select(F.col("value").alias("_value"), F.struct(*[F.col(f"`{c}:{b}`") for c, b in kinds]).alias(f"_{f}"))
        rows = rows.join(F.broadcast(own) if sizes.get(f, 0) <= MAX_BROADCAST_VALUES else own, F.col(f) == F.col("_value"), "left").drop("_value")
    rank = lambda f, cohort, other: F.col(f"_{f}")[f"{cohort}:{other if gaps[other] else ''}"]
    of_cohort = lambda cohort: F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), rank(a, cohort, b).alias("x"), rank(b, cohort, a).alias("y"))
                                         for a, b in feature_pairs(features)])
    by_cohort = F.when(F.col("cohort") == COHORTS[0][0], of_cohort(COHORTS[0][0]))
    for cohort, _ in COHORTS[1:]:
        by_cohort = by_cohort.when(F.col("cohort") == cohort, of_cohort(cohort))
    pairs = cohort_rows(rows).select("cohort", F.inline(by_cohort))
    complete = F.col("x").isNotNull() & F.col("y").isNotNull()
    return pairs.groupBy("cohort", "a", "b").agg(
        F.count_if(complete).alias("n"), pearson(F.when(complete, F.col("x")), F.when(complete, F.col("y"))).alias("r"))


def spearman_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of every pair of core features per cohort, on pairwise-complete rows."""
    return rank_correlations(core_table(spark, root), CORE_FEATURES)


def redundant_pairs(spark: SparkSession, root: str, threshold: float = REDUNDANT_THRESHOLD) -> DataFrame:
    """Feature pairs whose absolute all-site correlation reaches ``threshold``."""
    pm = pearson_matrix(spark, root).where((F.col("cohort") == "all") & F.col("r").isNotNull())
    return pm.select("a", "b", "r", F.abs("r").alias("abs_r"), (F.abs("r") >= F.lit(threshold)).alias("redundant"))


def screen_features(spark: SparkSession, root: str) -> DataFrame:
    """Per core feature, 'use', 'transform' or 'caution' from the target-site profile, with the rule that fired."""
    prof = numeric_profile(spark, root).where(F.col("cohort") == "P")
    nulls = _long_core(spark, root).where(F.col("cohort") == "P").groupBy("feature").agg(
        F.count_if(F.col("value").isNull()).alias("_nulls"))
    sp = spearman_matrix(spark, root).where((F.col("cohort") == "P") & (F.abs("r") >= 0.8))
    coll = sp.select(F.col("a").alias("feature")).unionByName(sp.select(F.col("b").alias("feature"))).distinct().withColumn(
        "_coll", F.lit(True))
    j = prof.join(nulls, "feature", "left").join(coll, "feature", "left")
    reason = (
        F.when(F.col("_nulls") > 0, F.lit("nulls"))
        .when(F.col("zero_rate") >= 0.10, F.lit("zeros"))
        .when(F.col("iqr") == 0, F.lit("flat"))
        .when(F.abs("skew") >= 1, F.lit("skew"))
        .when(F.col("_coll").isNotNull(), F.lit("collinear"))
        .otherwise(F.lit("none"))
    )
    rec = F.when(reason.isin("nulls", "zeros", "flat", "collinear"), F.lit("caution")).when(
        reason == "skew", F.lit("transform")).otherwise(F.lit("use"))
    return j.select("feature", rec.alias("recommendation"), reason.alias("reason"))


def compare_radius_variants(spark: SparkSession, root: str) -> DataFrame:
    """Bus-stop counts at 300 m against 500 m: label correlation, means and the median difference."""
    from sitelens.plans.features import bus_points, coordinate_counts, sites_frame

    rc = coordinate_counts(sites_frame(spark, root).select("s", "lat", "lon"), bus_points(spark, root),
                           {"bus_300m": (0.3, F.lit(1)), "bus_500m": (0.5, F.lit(1))})
    s = F.col("s").cast("double")
    return rc.agg(
        pearson(F.col("bus_300m").cast("double"), s).alias("r_300"),
        pearson(F.col("bus_500m").cast("double"), s).alias("r_500"),
        F.avg("bus_300m").alias("mean_300"), F.avg("bus_500m").alias("mean_500"),
        F.median((F.col("bus_500m") - F.col("bus_300m")).cast("double")).alias("median_diff"),
    ).select(
        F.lit("bus_300m").alias("variant_a"), F.lit("bus_500m").alias("variant_b"), "r_300", "r_500", "mean_300", "mean_500",
        (F.col("mean_500") - F.col("mean_300")).alias("mean_diff"), "median_diff",
    )


def infer_distance_unit(spark: SparkSession, root: str) -> DataFrame:
    """Guess kilometres or metres for each distance column from its maximum and median."""
    a = nearest_station(spark, root).select(F.lit("dist_station_km").alias("column_name"), F.col("dist_station_km").alias("v"))
    b = nearest_other_target(spark, root).select(F.lit("dist_target_km").alias("column_name"), F.col("dist_target_km").alias("v"))
    agg = a.unionByName(b).groupBy("column_name").agg(F.max("v").alias("max"), F.median("v").alias("median"))
    unit = (
        F.when((F.col("max") <= 20) & (F.col("median") <= 5), F.lit("km"))
        .when(F.col("max") >= 100, F.lit("m")).otherwise(F.lit("unknown"))
    )
    return agg.select("column_name", "max", "median", unit.alias("unit"))


# ---------------------------------------------------------------- areas and cohorts

def area_penetration(spark: SparkSession, root: str, min_targets: int = 5) -> DataFrame:
    """Per borough: sites, targets, target rate, typical features, and a rate ranking where targets suffice."""
    core = core_table(spark, root).join(site_master_table(spark, root).select(*SITE_KEY, "borough"), SITE_KEY, "inner")
    agg = core.groupBy("borough").agg(
        F.count(F.lit(1)).alias("sites"), F.count_if(F.col("s") == 1).alias("p"), F.count_if(F.col("s") == 0).alias("u"),
        F.median(F.col("food_500m").cast("double")).alias("median_food_500m"),
        F.median("dist_station_km").alias("median_dist_station_km"),
    ).withColumn("rate", F.col("p") / F.col("sites"))
    # boroughs are few (one row each), so ranking them in one window is cheap
    eligible = F.col("p") >= min_targets
    w = Window.partitionBy(eligible).orderBy(F.desc("rate"), F.asc("borough"))
    return agg.select(
        "borough", F.col("sites").cast("bigint").alias("sites"), F.col("p").cast("bigint").alias("p"),
        F.col("u").cast("bigint").alias("u"), "rate", "median_food_500m", "median_dist_station_km",
        F.when(eligible, F.row_number().over(w)).cast("int").alias("rate_rank"),
    )


def cohort_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Rows, missing cells, repeated coordinates, boroughs and blocks for all, target and other sites."""
    core = core_table(spark, root).join(site_master_table(spark, root).select(*SITE_KEY, "borough"), SITE_KEY, "inner")
    core = core.withColumn("block", block_id("lat", "lon", BLOCK_DEGREES))
    missing = sum((F.col(f).isNull().cast("int") for f in CORE_FEATURES), F.lit(0))
    tagged = cohort_rows(core.withColumn("_miss", missing))
    agg = tagged.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("_miss").alias("missing_cells"),
        F.count_distinct(F.struct("lat", "lon")).alias("_coords"),
        F.count_distinct("borough").alias("boroughs"), F.count_distinct("block").alias("blocks"),
    )
    tb = core.where(F.col("s") == 1).agg(F.count_distinct("block").alias("target_blocks"))
    return attach_scalars(agg, tb).select(
        "cohort", F.col("rows").cast("bigint").alias("rows"), F.col("missing_cells").cast("bigint").alias("missing_cells"),
        (F.col("rows") - F.col("_coords")).cast("bigint").alias("dup_coords"),
        F.col("boroughs").cast("bigint").alias("boroughs"), F.col("blocks").cast("bigint").alias("blocks"),
        F.col("target_blocks").cast("bigint").alias("target_blocks"),
    )


def feature_extremes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k highest and k lowest sites on each core feature (top-k per group, limited before the shuffle)."""
    long = melt(core_table(spark, root), SITE_KEY, CORE_FEATURES).where(F.col("value").isNotNull())
    both = long.select("*", F.explode(F.array(F.lit("top"), F.lit("bottom"))).alias("direction"))
    key = F.when(F.col("direction") == "top", -F.col("value")).otherwise(F.col("value"))
    w = Window.partitionBy("feature", "direction").orderBy(key, F.asc("source"), F.asc("source_id"))
    return both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "feature", "direction", F.col("rank").cast("int").alias("rank"), "source", "source_id", "value"
    )


def _listing_brands(spark: SparkSession, root: str) -> DataFrame:
    listings = read_table(spark, root, "cafe_listings").select("listing_id", "name", "borough")
    return brand_groups(listings)


def borough_brand_mix(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled borough × brand counts with row shares and each borough's most common brand."""
    lb = _listing_brands(spark, root)
    brands = [r["brand"] for r in lb.select("brand").distinct().orderBy("brand").collect()]  # a handful of brand groups
    wide = lb.groupBy("borough").pivot("brand", brands).agg(F.count(F.lit(1))).fillna(0, subset=brands)
    long = wide.unpivot(["borough"], brands, "brand", "count")
    w = Window.partitionBy("borough")
    wm = Window.partitionBy("borough").orderBy(F.desc("count"), F.asc("brand"))
    out = long.select(
        "borough", "brand", F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.sum("count").over(w)).alias("share"),
        (F.row_number().over(wm) == 1).alias("is_mode"),
    )
    return out.withColumn("mode_share", F.max(F.when(F.col("is_mode"), F.col("share"))).over(w))


def adjusted_rand(df: DataFrame, a: str, b: str) -> DataFrame:
    """Adjusted Rand index between two label columns of ``df`` (one row)."""
    def c2(x):
        return x.cast("double") * (x.cast("double") - F.lit(1.0)) / F.lit(2.0)

    nij = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_n"))
    sij = nij.agg(F.sum(c2(F.col("_n"))).alias("sij"), F.sum("_n").alias("n"))
    ai = nij.groupBy(a).agg(F.sum("_n").alias("_m")).agg(F.sum(c2(F.col("_m"))).alias("sa"), F.count(F.lit(1)).alias("ka"))
    bj = nij.groupBy(b).agg(F.sum("_n").alias("_m")).agg(F.sum(c2(F.col("_m"))).alias("sb"), F.count(F.lit(1)).alias("kb"))
    j = attach_scalars(attach_scalars(sij, ai), bj)
    expected = F.col("sa") * F.col("sb") / c2(F.col("n"))
    denom = F.lit(0.5) * (F.col("sa") + F.col("sb")) - expected
    ari = F.when(denom == 0, F.lit(1.0)).otherwise((F.col("sij") - expected) / denom)
    return j.select(ari.alias("ari"), F.col("n").cast("bigint").alias("n"),
                    F.col("ka").cast("bigint").alias("clusters_a"), F.col("kb").cast("bigint").alias("clusters_b"))


def cluster_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Adjusted Rand index between the borough and brand-group partitions of registry cafés."""
    return adjusted_rand(_listing_brands(spark, root), "borough", "brand")


# ---------------------------------------------------------------- model inputs

def training_frame(spark: SparkSession, root: str) -> DataFrame:
    core = core_table(spark, root)
    return core.select(
        *SITE_KEY, F.col("s").cast("int").alias("s"), block_id("lat", "lon", BLOCK_DEGREES).alias("block"),
        block_row("lat", BLOCK_DEGREES).alias("grid_row"), block_col("lon", BLOCK_DEGREES).alias("grid_col"),
    )


def build_training_table(spark: SparkSession, root: str) -> DataFrame:
    """Label and 0.02-degree spatial block of every site, staged for cross-validation."""
    from sitelens.session import staged

    return staged(spark, root, "training_table", lambda: training_frame(spark, root))


ENGINEERED = ["log_dist_station", "station_cat", "log_retail_500m", "log_food_500m", "bus_300m", "cafes_500m", "avg_income"]


def engineer_columns() -> list:
    return [
        F.log1p("dist_station_km").alias("log_dist_station"),
        F.least(F.col("stations_500m"), F.lit(2)).cast("bigint").alias("station_cat"),
        F.log1p(F.col("retail_500m").cast("double")).alias("log_retail_500m"),
        F.log1p(F.col("food_500m").cast("double")).alias("log_food_500m"),
        F.col("bus_300m").cast("bigint").alias("bus_300m"),
        F.col("cafes_500m").cast("bigint").alias("cafes_500m"),
        F.col("avg_income").cast("double").alias("avg_income"),
    ]


def engineer_features(spark: SparkSession, root: str) -> DataFrame:
    """Model inputs: log transforms of skewed counts and distance, a capped station count, pass-throughs."""
    return core_table(spark, root).select(*SITE_KEY, *engineer_columns())


def target_scaler(core: DataFrame, features: list[str] = CORE_FEATURES) -> DataFrame:
    """One row: mean and population deviation (0 or null replaced by 1) of each feature over targets."""
    t = core.where(F.col("s") == 1)
    aggs = []
    for f in features:
        aggs.append(F.avg(F.col(f).cast("double")).alias(f"{f}__mu"))
        sd = F.stddev_pop(F.col(f).cast("double"))
        aggs.append(F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias(f"{f}__sd"))
    return t.agg(*aggs)


def z_columns(features: list[str] = CORE_FEATURES) -> list:
    return [((F.col(f).cast("double") - F.col(f"{f}__mu")) / F.col(f"{f}__sd")).alias(f) for f in features]


def standardized_wide(spark: SparkSession, root: str) -> DataFrame:
    """Core features z-scored with the target scaler, one column per feature."""
    core = core_table(spark, root)
    j = attach_scalars(core, target_scaler(core))
    return j.select(*SITE_KEY, "s", "lat", "lon", *z_columns())


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of every core feature of every site, using the targets' mean and population deviation."""
    wide = standardized_wide(spark, root)
    return melt(wide, SITE_KEY, CORE_FEATURES, "feature", "z")

