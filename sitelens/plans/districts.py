"""Density-based districts of café sites and their roll-ups.

DBSCAN runs on distinct coordinates: co-located sites share a neighbourhood,
so their count becomes a weight and each coordinate is looked at once.
Core coordinates are joined into districts by connected components of the
core-to-core edges; each district is named after its smallest core site.
The (site, district) table is staged once per session and reused by the
later district jobs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.geo import DISTRICT_EARTH_RADIUS_KM, block_id, haversine_km
from sitelens.operators.common import SITE_KEY, attach_scalars
from sitelens.operators.components import connected_components
from sitelens.operators.ordered import row_positions
from sitelens.operators.spatial import nearest_k, radius_pairs, radius_sums
from sitelens.plans.features import sites_frame
from sitelens.plans.profile import BLOCK_DEGREES, ENGINEERED, engineer_columns
from sitelens.session import ensure_checkpoint_dir, staged

DISTRICT_EPS_KM = 0.25
MIN_POINTS = 5
# Parts of a grid cell's side; each part of a cell shows one of its cores.
CELL_PARTS = 3


def _name(source, source_id):
    return F.concat_ws(":", source, source_id.cast("string"))


def _connected_cells(cores: DataFrame, shown: DataFrame, eps_km: float, cell_km: float, earth_radius_km: float) -> DataFrame:
    """Components (id, label) of the cells of ``cores``, linked where two cores lie within ``eps_km``.

    ``shown`` holds some cores of every cell; ``cell_km`` is at least a cell's diagonal.
    """
    side = lambda df, name, *more: df.select(F.col("cell").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("lat", "lon", *more)])
    near = lambda df, km, *more: radius_pairs(side(df, "src", *more), side(df, "dst", *more), km, left_lat="src_lat", left_lon="src_lon",
                                              right_lat="dst_lat", right_lon="dst_lon", earth_radius_km=earth_radius_km).where("src < dst")
    labels = connected_components(shown.select(F.col("cell").alias("id")).distinct(), near(shown, eps_km).select("src", "dst").distinct())
    one_each = shown.dropDuplicates(["cell"]).join(labels.withColumnRenamed("id", "cell"), "cell").checkpoint()
    apart = near(one_each, eps_km + 2 * cell_km, "label").where("src_label <> dst_label").select("src", "dst", "src_label", "dst_label")
    links = apart.join(side(cores, "src"), "src").join(side(cores, "dst"), "dst").where(
        haversine_km("src_lat", "src_lon", "dst_lat", "dst_lon", earth_radius_km) <= eps_km).select(
            F.col("src_label").alias("src"), F.col("dst_label").alias("dst")).distinct().checkpoint()
    if links.isEmpty():
        return labels
    merged = connected_components(labels.select(F.col("label").alias("id")).distinct(), links).select(
        F.col("id").alias("label"), F.col("label").alias("_into"))
    return labels.join(merged, "label").select("id", F.col("_into").alias("label"))


def dbscan_frame(sites: DataFrame, eps_km: float = DISTRICT_EPS_KM, min_points: int = MIN_POINTS,
                 earth_radius_km: float = DISTRICT_EARTH_RADIUS_KM) -> DataFrame:
    """DBSCAN over great-circle distance: (source, source_id, s, core, district).

    Neighbours are counted, not listed.  Core coordinates are contracted into
    grid cells whose diagonal is shorter than ``eps_km`` (every two cores of a
    cell are neighbours, so a cell is connected on its own), and cells are
    linked by at least one core pair.  A few cores of each cell show most
    links; all cores are compared only between nearby cells that these leave
    in different components.
    """
    spark = sites.sparkSession
    ensure_checkpoint_dir(spark)
    pts = sites.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    side = math.degrees(eps_km / earth_radius_km) / math.sqrt(2.0) * 0.99
    cell_of = lambda width: ((F.floor(F.col("lat") / F.lit(width)) + F.lit(100_000_000)) * F.lit(1_000_000_000)
                             + (F.floor(F.col("lon") / F.lit(width)) + F.lit(100_000_000))).cast("long")
    coords = pts.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("w"), F.min(F.struct("source", "source_id")).alias("node"))
    degree = radius_sums(coords.select("lat", "lon"), coords.select("lat", "lon", "w"), {"w": eps_km}, earth_radius_km=earth_radius_km)
    coords = coords.drop("w").join(degree.withColumnRenamed("w", "deg"), ["lat", "lon"], "left").select(
        "lat", "lon", "node", (F.coalesce("deg", F.lit(0)) >= min_points).alias("core"), cell_of(side).alias("cell")).checkpoint()
    cores = coords.where("core")
    labels = _connected_cells(cores, cores.withColumn("_sub", cell_of(side / CELL_PARTS)).dropDuplicates(["cell", "_sub"]).drop("_sub").checkpoint(),
                              eps_km, 2 * math.radians(side) * earth_radius_km, earth_radius_km)
    # a district is named after its smallest core site
    comp = cores.join(labels.withColumnRenamed("id", "cell"), "cell", "inner")
    names = comp.groupBy("label").agg(F.min("node").alias("_first")).select(
        "label", _name(F.col("_first.source"), F.col("_first.source_id")).alias("district"))
    comp = comp.join(names, "label", "inner").select("lat", "lon", "district").checkpoint()
    others = coords.where(~F.col("core")).select(F.col("lat").alias("_a_lat"), F.col("lon").alias("_a_lon"))
    border = radius_pairs(others, comp, eps_km, left_lat="_a_lat", left_lon="_a_lon", earth_radius_km=earth_radius_km).groupBy(
        F.col("_a_lat").alias("lat"), F.col("_a_lon").alias("lon")).agg(F.min("district").alias("district"))
    coord_district = comp.withColumn("core", F.lit(True)).unionByName(border.withColumn("core", F.lit(False)))
    out = pts.join(coord_district, ["lat", "lon"], "left")
    return out.select(*SITE_KEY, F.col("s").cast("int").alias("s"), F.coalesce("core", F.lit(False)).alias("core"), "district")


def district_table(spark: SparkSession, root: str, eps_km: float = DISTRICT_EPS_KM, min_points: int = MIN_POINTS) -> DataFrame:
    """(site, district) staged once per session and parameter set."""
    name = f"districts_{int(round(eps_km * 1e6))}_{min_points}"
    return staged(spark, root, name, lambda: dbscan_frame(sites_frame(spark, root), eps_km, min_points))


def dbscan_districts(spark: SparkSession, root: str) -> DataFrame:
    """Density-connected districts of café sites (eps 250 m, 5 points); noise has a null district."""
    return district_table(spark, root)


def absorb_frame(labelled: DataFrame, sites: DataFrame, earth_radius_km: float = DISTRICT_EARTH_RADIUS_KM) -> DataFrame:
    """Each noise site takes the district of the nearest clustered site; no change if all or none are noise."""
    j = labelled.join(sites.select(*SITE_KEY, "lat", "lon"), SITE_KEY, "inner")
    noise = j.where(F.col("district").isNull()).select(*SITE_KEY, "lat", "lon")
    clustered = j.where(F.col("district").isNotNull()).select(
        F.col("source").alias("_c_source"), F.col("source_id").alias("_c_id"), F.col("lat").alias("_c_lat"),
        F.col("lon").alias("_c_lon"), F.col("district").alias("_c_district"))
    near = nearest_k(noise, clustered, 1, left_key=SITE_KEY, right_order=["_c_source", "_c_id"], right_lat="_c_lat",
                     right_lon="_c_lon", earth_radius_km=earth_radius_km, start_km=1.0)
    taken = near.select(*SITE_KEY, F.col("_c_district").alias("_abs"))
    out = labelled.join(taken, SITE_KEY, "left")
    return out.select(*SITE_KEY, F.coalesce("district", "_abs").alias("district"),
                      (F.col("district").isNull() & F.col("_abs").isNotNull()).alias("absorbed"))


def absorbed_table(spark: SparkSession, root: str, eps_km: float = DISTRICT_EPS_KM) -> DataFrame:
    name = f"absorbed_{int(round(eps_km * 1e6))}"
    return staged(spark, root, name, lambda: absorb_frame(district_table(spark, root, eps_km), sites_frame(spark, root)))


def absorb_noise(spark: SparkSession, root: str) -> DataFrame:
    """Every noise site joins the district of its nearest clustered site, at any distance."""
    return absorbed_table(spark, root)


def flag_frame(labelled: DataFrame) -> DataFrame:
    pos = labelled.where(F.col("district").isNotNull()).groupBy("district").agg(F.max("s").alias("_has"))
    j = labelled.join(pos, "district", "left")
    return j.select(*SITE_KEY, "s", F.coalesce(F.col("_has") == 1, F.lit(False)).alias("in_target_district"))


def flag_target_districts(spark: SparkSession, root: str) -> DataFrame:
    """Sites whose own non-noise district holds at least one target."""
    return flag_frame(district_table(spark, root))


def rollup_frame(assigned: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """One row per district: size, any-target label, mean engineered inputs, centre and its block."""
    from sitelens.plans.features import core_table

    eng = core_table(spark, root).select(*SITE_KEY, "s", "lat", "lon", *engineer_columns())
    j = assigned.where(F.col("district").isNotNull()).select(*SITE_KEY, "district").join(eng, SITE_KEY, "inner")
    agg = j.groupBy("district").agg(
        F.count(F.lit(1)).alias("n_sites"), F.max("s").cast("int").alias("y"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in ENGINEERED],
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    return agg.select("district", F.col("n_sites").cast("bigint").alias("n_sites"), "y", *ENGINEERED, "lat", "lon",
                      block_id("lat", "lon", BLOCK_DEGREES).alias("block"))


def district_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One row per absorbed district with size, label, mean model inputs, centre and block."""
    return rollup_frame(absorbed_table(spark, root), spark, root)


def kth_distances(sites: DataFrame, k: int = MIN_POINTS, earth_radius_km: float = DISTRICT_EARTH_RADIUS_KM) -> DataFrame:
    """Each site's k-th nearest distance counting itself first, rounded to millimetres."""
    right = sites.select(F.col("source").alias("_n_source"), F.col("source_id").alias("_n_id"),
                         F.col("lat").alias("_n_lat"), F.col("lon").alias("_n_lon"))
    rounded = F.round(F.col("dist_km"), 6)
    near = nearest_k(sites.select(*SITE_KEY, "lat", "lon"), right, k, left_key=SITE_KEY, right_order=["_n_source", "_n_id"],
                     right_lat="_n_lat", right_lon="_n_lon", earth_radius_km=earth_radius_km, start_km=0.5, dist_order=rounded)
    return near.where(F.col("rank") == k).select(*SITE_KEY, F.round("dist_km", 6).alias("kd"))


def auto_eps_frame(sites: DataFrame, k: int = MIN_POINTS) -> DataFrame:
    """Elbow of the descending k-th neighbour distances: eps = kd[i+1] at the first i maximising the second difference."""
    kd = kth_distances(sites, k)
    n = sites.agg(F.count(F.lit(1)).alias("n"))
    pos = row_positions(kd, "kd", SITE_KEY, descending=True).select((F.col("position") - 1).alias("i"), "kd")
    a = pos.alias("a")
    b = pos.select((F.col("i") - 1).alias("i"), F.col("kd").alias("kd1"))
    c = pos.select((F.col("i") - 2).alias("i"), F.col("kd").alias("kd2"))
    tri = attach_scalars(a.join(b, "i", "inner").join(c, "i", "inner"), n)
    tri = tri.where((F.col("i") >= F.floor(F.lit(0.05) * F.col("n"))) & (F.col("i") <= F.floor(F.lit(0.6) * F.col("n")) - 1))
    diff = F.col("kd") - F.lit(2.0) * F.col("kd1") + F.col("kd2")
    best = tri.agg(F.min(F.struct((-diff).alias("_d"), F.col("i"), F.col("kd1"))).alias("_b"))
    return attach_scalars(best, n).select(F.col("_b.kd1").alias("eps_km"), F.col("_b.i").cast("bigint").alias("elbow_index"),
                                         F.col("n").cast("bigint").alias("n"))


def auto_eps(spark: SparkSession, root: str) -> DataFrame:
    """Density radius for districts from the elbow of sorted fifth-neighbour distances."""
    return auto_eps_frame(sites_frame(spark, root).select(*SITE_KEY, "lat", "lon"))


def negative_pool_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard overlap of the distance-negative pool and the other sites in target districts."""
    from sitelens.plans.learning import distance_negatives_frame

    a = distance_negatives_frame(spark, root).select(*SITE_KEY, F.lit(True).alias("_a"))
    b = flag_frame(district_table(spark, root)).where((F.col("s") == 0) & F.col("in_target_district")).select(
        *SITE_KEY, F.lit(True).alias("_b"))
    u = a.join(b, SITE_KEY, "full_outer")
    agg = u.agg(F.count_if(F.col("_a").isNotNull()).alias("size_a"), F.count_if(F.col("_b").isNotNull()).alias("size_b"),
                F.count_if(F.col("_a").isNotNull() & F.col("_b").isNotNull()).alias("both"), F.count(F.lit(1)).alias("_u"))
    return agg.select(F.col("size_a").cast("bigint").alias("size_a"), F.col("size_b").cast("bigint").alias("size_b"),
                      F.col("both").cast("bigint").alias("both"),
                      F.when(F.col("_u") > 0, F.col("both") / F.col("_u")).otherwise(F.lit(0.0)).alias("jaccard"))
