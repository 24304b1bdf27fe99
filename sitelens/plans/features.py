"""Per-site spatial and regional features.

All radius features are computed with ``radius_sums`` of
``sitelens.operators.spatial``: target points are first collapsed to distinct
coordinates with per-category weights, query sites are collapsed to distinct
coordinates, and the weights of each category are summed around each of them.
The per-coordinate results are then joined back to the sites.  Nearest-facility
features use the ring search, which grows the radius only for sites that
have not yet found their neighbours.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.geo import EARTH_RADIUS_KM, in_study_box
from sitelens.operators.common import SITE_KEY
from sitelens.operators.spatial import nearest_k, radius_pairs, radius_sums
from sitelens.plans.site_master import site_master_table
from sitelens.plans.stations import peak_band_frame, station_master_table
from sitelens.session import is_staged, staged
from sitelens.sources.tables import read_table

# Quarter of the regional statistics attached to sites.
STATS_QUARTER = 20244
# Shop category values (exact strings) counted around sites.
FOOD_MAJOR = "음식"
RETAIL_MAJOR = "소매"
CAFE_MINOR = "카페"
CONVENIENCE_MINOR = "편의점"
# Competitor groups by brand.
INDEPENDENT_BRANDS = ["프랜차이즈외"]
LOW_PRICE_BRANDS = ["가온커피", "바람다방", "큰잔커피"]
OTHER_FRANCHISE_BRANDS = ["솔빛커피", "기타프랜차이즈"]

CORE_FEATURES = [
    "dist_station_km", "stations_500m", "bus_300m", "food_500m", "retail_500m", "cafes_500m", "avg_income",
]


def sites_frame(spark: SparkSession, root: str) -> DataFrame:
    """Sites with coordinates inside the study box (one row per site master row)."""
    return site_master_table(spark, root).where(in_study_box("lat", "lon"))


def station_points(spark: SparkSession, root: str) -> DataFrame:
    """Station master rows (one point per station key)."""
    return station_master_table(spark, root)


def station_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw station rows (one point per station and line)."""
    return read_table(spark, root, "stations").select("station_id", "lat", "lon")


def bus_points(spark: SparkSession, root: str) -> DataFrame:
    """Bus stops with a usable coordinate (null and (0, 0) placeholders dropped)."""
    stops = read_table(spark, root, "bus_stops")
    return stops.where(F.col("x").isNotNull() & F.col("y").isNotNull() & ~((F.col("x") == 0) & (F.col("y") == 0))).select(
        "stop_id", F.col("y").alias("lat"), F.col("x").alias("lon")
    )


def coordinate_counts(
    sites: DataFrame,
    points: DataFrame,
    measures: dict[str, tuple[float, Column]],
    *,
    earth_radius_km: float = EARTH_RADIUS_KM,
) -> DataFrame:
    """Per site, weighted counts of points within several radii.

    ``measures`` maps an output name to (radius_km, weight) where ``weight``
    is a numeric expression over ``points`` columns (1 for a plain count).
    Points are collapsed to distinct coordinates first and sites likewise,
    so co-located rows cost one pair.  Sites without any point in range get 0.
    """
    names = list(measures)
    weighted = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "lat", "lon", *[F.coalesce(measures[n][1].cast("bigint"), F.lit(0)).alias(f"_w_{n}") for n in names],
    ).where(reduce(or_, [F.col(f"_w_{n}") != 0 for n in names]))
    collapsed = weighted.groupBy("lat", "lon").agg(*[F.sum(f"_w_{n}").alias(n) for n in names])
    per_coord = radius_sums(sites.select("lat", "lon").distinct(), collapsed, {n: measures[n][0] for n in names},
                            earth_radius_km=earth_radius_km).withColumnsRenamed({"lat": "_slat", "lon": "_slon"})
    joined = sites.join(
        per_coord, (sites["lat"] == per_coord["_slat"]) & (sites["lon"] == per_coord["_slon"]), "left"
    ).drop("_slat", "_slon")
    return joined.select(*sites.columns, *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def nearest_station_frame(sites: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest station point of each site: distance (4 decimals), key and daily riders."""
    right = stations.select(
        "station_key", F.col("lat").alias("_st_lat"), F.col("lon").alias("_st_lon"), "daily_riders"
    )
    near = nearest_k(
        sites.select(*SITE_KEY, "lat", "lon"), right, 1,
        left_key=SITE_KEY, right_order=["station_key"], right_lat="_st_lat", right_lon="_st_lon", start_km=2.0,
    )
    near = near.select(*SITE_KEY, F.round("dist_km", 4).alias("dist_station_km"), "station_key", "daily_riders")
    return sites.select(*SITE_KEY).join(near, SITE_KEY, "left")


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each site to its nearest station and that station's daily ridership."""
    return nearest_station_frame(sites_frame(spark, root), station_points(spark, root)).select(
        *SITE_KEY, "dist_station_km", "station_key", "daily_riders"
    )


def nearest_target_frame(sites: DataFrame) -> DataFrame:
    """Distance from each site to the nearest target other than itself (null if none)."""
    targets = sites.where(F.col("s") == 1).select(
        F.col("source").alias("_t_source"), F.col("source_id").alias("_t_id"),
        F.col("lat").alias("_t_lat"), F.col("lon").alias("_t_lon"),
    )
    same = (F.col("source") == F.col("_t_source")) & (F.col("source_id") == F.col("_t_id"))
    near = nearest_k(
        sites.select(*SITE_KEY, "lat", "lon"), targets, 1,
        left_key=SITE_KEY, right_order=["_t_source", "_t_id"], right_lat="_t_lat", right_lon="_t_lon",
        exclude=same, start_km=2.0,
    ).select(*SITE_KEY, F.col("dist_km").alias("dist_target_km"))
    return sites.select(*SITE_KEY, "s").join(near, SITE_KEY, "left")


def nearest_other_target(spark: SparkSession, root: str) -> DataFrame:
    """Distance from each site to the nearest target-chain site other than itself."""
    return nearest_target_frame(sites_frame(spark, root)).select(*SITE_KEY, "s", "dist_target_km")


def _station_points_for_counts(stations: DataFrame) -> DataFrame:
    return stations.select("lat", "lon")


def radius_counts_frame(sites: DataFrame, bus: DataFrame, stations: DataFrame) -> DataFrame:
    bus_counts = coordinate_counts(
        sites.select(*SITE_KEY, "lat", "lon"), bus,
        {"bus_100m": (0.1, F.lit(1)), "bus_300m": (0.3, F.lit(1)), "bus_500m": (0.5, F.lit(1))},
    )
    st_counts = coordinate_counts(
        sites.select(*SITE_KEY, "lat", "lon"), _station_points_for_counts(stations),
        {"stations_500m": (0.5, F.lit(1))},
    ).select(*SITE_KEY, "stations_500m")
    return bus_counts.join(st_counts, SITE_KEY, "inner").select(*SITE_KEY, "bus_100m", "bus_300m", "bus_500m", "stations_500m")


def radius_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bus stops within 100, 300 and 500 m and station points within 500 m of each site."""
    return radius_counts_frame(sites_frame(spark, root), bus_points(spark, root), station_points(spark, root))


def self_density_frame(sites: DataFrame) -> DataFrame:
    counts = coordinate_counts(
        sites.select(*SITE_KEY, "lat", "lon"), sites.select("lat", "lon"),
        {"sites_300m": (0.3, F.lit(1)), "sites_500m": (0.5, F.lit(1)), "sites_1km": (1.0, F.lit(1))},
    )
    return counts.select(*SITE_KEY, *[(F.col(c) - 1).alias(c) for c in ("sites_300m", "sites_500m", "sites_1km")])


def self_density(spark: SparkSession, root: str) -> DataFrame:
    """Other café sites within 300 m, 500 m and 1 km of each site."""
    return self_density_frame(sites_frame(spark, root))


def commercial_counts_frame(sites: DataFrame, shops: DataFrame) -> DataFrame:
    counts = coordinate_counts(
        sites.select(*SITE_KEY, "s", "lat", "lon"), shops,
        {
            "cafes_500m": (0.5, (F.col("minor_category") == CAFE_MINOR).cast("int")),
            "restaurants_500m": (0.5, (F.col("major_category") == FOOD_MAJOR).cast("int")),
            "retail_500m": (0.5, (F.col("major_category") == RETAIL_MAJOR).cast("int")),
            "convenience_500m": (0.5, (F.col("minor_category") == CONVENIENCE_MINOR).cast("int")),
        },
    )
    cafes = F.when(F.col("s") == 0, F.greatest(F.col("cafes_500m") - 1, F.lit(0))).otherwise(F.col("cafes_500m"))
    return counts.select(*SITE_KEY, cafes.cast("bigint").alias("cafes_500m"), "restaurants_500m", "retail_500m", "convenience_500m")


def commercial_counts(spark: SparkSession, root: str) -> DataFrame:
    """Cafés, restaurants, retail shops and convenience stores of the business registry within 500 m."""
    shops = read_table(spark, root, "shops").select("lat", "lon", "major_category", "minor_category")
    return commercial_counts_frame(sites_frame(spark, root), shops)


def competitor_groups(brand: Column, s: Column) -> dict[str, Column]:
    """0/1 membership of each competitor group; targets belong to none."""
    not_target = s != 1
    return {
        "independent_500m": (not_target & brand.isin(INDEPENDENT_BRANDS)).cast("int"),
        "low_price_500m": (not_target & brand.isin(LOW_PRICE_BRANDS)).cast("int"),
        "other_franchise_500m": (not_target & brand.isin(OTHER_FRANCHISE_BRANDS)).cast("int"),
    }


def competitor_mix_frame(sites: DataFrame) -> DataFrame:
    groups = competitor_groups(F.col("brand"), F.col("s"))
    counts = coordinate_counts(sites.select(*SITE_KEY, "s", "brand", "lat", "lon"), sites,
                               {n: (0.5, g) for n, g in groups.items()})
    own = competitor_groups(F.col("brand"), F.col("s"))
    return counts.select(*SITE_KEY, *[(F.col(n) - F.coalesce(own[n], F.lit(0))).cast("bigint").alias(n) for n in groups])


def competitor_mix(spark: SparkSession, root: str) -> DataFrame:
    """Independent, low-price and other-franchise competitor cafés within 500 m of each site."""
    return competitor_mix_frame(sites_frame(spark, root))


def station_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Station points with daily riders and peak-band sums over all their line keys."""
    peaks = (
        peak_band_frame(read_table(spark, root, "ridership"))
        .groupBy("station_key")
        .agg(*[F.sum(b).alias(b) for b in ("morning_peak", "lunch_peak", "evening_peak")])
    )
    return station_points(spark, root).join(peaks, "station_key", "left")


def peak_volume_frame(sites: DataFrame, stations_with_peaks: DataFrame) -> DataFrame:
    z = F.lit(0).cast("bigint")
    counts = coordinate_counts(
        sites.select(*SITE_KEY, "lat", "lon"), stations_with_peaks,
        {
            "riders_500m": (0.5, F.coalesce(F.col("daily_riders"), z)),
            "morning_500m": (0.5, F.coalesce(F.col("morning_peak"), z)),
            "lunch_500m": (0.5, F.coalesce(F.col("lunch_peak"), z)),
            "evening_500m": (0.5, F.coalesce(F.col("evening_peak"), z)),
        },
    )
    return counts.select(*SITE_KEY, "riders_500m", "morning_500m", "lunch_500m", "evening_500m")


def peak_volume_500m(spark: SparkSession, root: str) -> DataFrame:
    """Daily ridership and peak-band volumes of stations within 500 m of each site."""
    return peak_volume_frame(sites_frame(spark, root), station_peaks(spark, root))


def region_income_quarter(spark: SparkSession, root: str, quarter: int = STATS_QUARTER) -> DataFrame:
    """One row per region code: income of the quarter (copies collapsed)."""
    return (
        read_table(spark, root, "region_income").where(F.col("quarter") == quarter)
        .groupBy("region_code").agg(F.max("avg_income").alias("avg_income"))
    )


def region_workers_quarter(spark: SparkSession, root: str, quarter: int = STATS_QUARTER) -> DataFrame:
    return (
        read_table(spark, root, "region_workers").where(F.col("quarter") == quarter)
        .groupBy("region_code").agg(F.max("workers").alias("workers"))
    )


def core_features_frame(spark: SparkSession, root: str) -> DataFrame:
    """The seven core features per site (lazy plan)."""
    sites = sites_frame(spark, root)
    stations = station_rows(spark, root)
    shops = read_table(spark, root, "shops").select("lat", "lon", "major_category")
    near = nearest_k(
        sites.select(*SITE_KEY, "lat", "lon"),
        stations.select(F.col("station_id").alias("_st_id"), F.col("lat").alias("_st_lat"), F.col("lon").alias("_st_lon")),
        1, left_key=SITE_KEY, right_order=["_st_id"], right_lat="_st_lat", right_lon="_st_lon", start_km=2.0,
    ).select(*SITE_KEY, F.round("dist_km", 4).alias("dist_station_km"))
    st = coordinate_counts(sites.select(*SITE_KEY, "lat", "lon"), stations.select("lat", "lon"),
                           {"stations_500m": (0.5, F.lit(1))}).select(*SITE_KEY, "stations_500m")
    bus = coordinate_counts(sites.select(*SITE_KEY, "lat", "lon"), bus_points(spark, root),
                            {"bus_300m": (0.3, F.lit(1))}).select(*SITE_KEY, "bus_300m")
    shop = coordinate_counts(
        sites.select(*SITE_KEY, "lat", "lon"), shops,
        {"food_500m": (0.5, (F.col("major_category") == FOOD_MAJOR).cast("int")),
         "retail_500m": (0.5, (F.col("major_category") == RETAIL_MAJOR).cast("int"))},
    ).select(*SITE_KEY, "food_500m", "retail_500m")
    cafes = coordinate_counts(sites.select(*SITE_KEY, "lat", "lon"), sites.select("lat", "lon"),
                              {"cafes_500m": (0.5, F.lit(1))}).select(*SITE_KEY, (F.col("cafes_500m") - 1).alias("cafes_500m"))
    income = F.broadcast(region_income_quarter(spark, root))
    out = sites.select(*SITE_KEY, "s", "lat", "lon", "region_code")
    for part in (near, st, bus, shop, cafes):
        out = out.join(part, SITE_KEY, "left")
    out = out.join(income, "region_code", "left")
    return out.select(*SITE_KEY, "s", "lat", "lon", *CORE_FEATURES)


def core_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged core feature table: built and written once per session, then reused."""
    return staged(spark, root, "site_features_core", lambda: core_features_frame(spark, root))


def food_table(spark: SparkSession, root: str) -> DataFrame:
    """Sites with their place and the food businesses within 500 m, which need none of the other features.

    Taken from the core features where these were built before, else counted and staged.
    """
    def build():
        shops = read_table(spark, root, "shops").select("lat", "lon", "major_category")
        return coordinate_counts(sites_frame(spark, root).select(*SITE_KEY, "s", "lat", "lon"), shops,
                                 {"food_500m": (0.5, (F.col("major_category") == FOOD_MAJOR).cast("int"))})
    if is_staged(spark, root, "site_features_core"):
        return core_table(spark, root).select(*SITE_KEY, "s", "lat", "lon", "food_500m")
    return staged(spark, root, "site_food", build)


def site_features_core(spark: SparkSession, root: str) -> DataFrame:
    """Core per-site feature table (transit, bus, shops, competition, income), staged for later jobs."""
    return core_table(spark, root)


def distance_to_anchors(spark: SparkSession, root: str, radius_km: float = 1.0) -> DataFrame:
    """Every (landmark, site) pair within 1 km with its great-circle distance."""
    marks = read_table(spark, root, "landmarks").select(
        "landmark_id", F.col("lat").alias("_m_lat"), F.col("lon").alias("_m_lon")
    )
    sites = sites_frame(spark, root).select(*SITE_KEY, "lat", "lon")
    pairs = radius_pairs(marks, sites, radius_km, left_lat="_m_lat", left_lon="_m_lon")
    return pairs.select("landmark_id", *SITE_KEY, "dist_km")


def transit_rich_untargeted_sites(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Sites without a target store with the most station riders within 500 m, and the nearest target.

    The top-``top`` report is the feature: sites are ordered by riders
    descending, then source_id, and ranked 1..top.
    """
    sites = sites_frame(spark, root)
    volume = peak_volume_frame(sites.where(F.col("s") == 0), station_peaks(spark, root)).select(*SITE_KEY, "riders_500m")
    dist = nearest_target_frame(sites).where(F.col("s") == 0).select(*SITE_KEY, "dist_target_km")
    ranked = volume.join(dist, SITE_KEY, "left").orderBy(F.desc("riders_500m"), F.asc("source_id"), F.asc("source")).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("riders_500m"), F.asc("source_id"), F.asc("source"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "source", "source_id", "riders_500m", "dist_target_km")


def point_features(spark: SparkSession, root: str, points: DataFrame, key: str = "landmark_id") -> DataFrame:
    """The seven core features for arbitrary new points (for example planned openings).

    ``points`` holds ``key``, ``lat``, ``lon`` and optionally ``region_code``.
    Counts use the same radii and tables as for sites; ``cafes_500m`` counts
    all sites within 0.5 km, since a new point is not itself a site.
    """
    pts = points.select(key, "lat", "lon", *(["region_code"] if "region_code" in points.columns else []))
    if "region_code" not in pts.columns:
        pts = pts.withColumn("region_code", F.lit(None).cast("long"))
    left = pts.select(F.col(key).alias("source_id"), F.lit("point").alias("source"), "lat", "lon")
    stations = station_rows(spark, root)
    near = nearest_k(
        left, stations.select(F.col("station_id").alias("_st_id"), F.col("lat").alias("_st_lat"), F.col("lon").alias("_st_lon")),
        1, left_key=SITE_KEY, right_order=["_st_id"], right_lat="_st_lat", right_lon="_st_lon", start_km=2.0,
    ).select(*SITE_KEY, F.round("dist_km", 4).alias("dist_station_km"))
    shops = read_table(spark, root, "shops").select("lat", "lon", "major_category")
    st = coordinate_counts(left, stations.select("lat", "lon"), {"stations_500m": (0.5, F.lit(1))}).select(*SITE_KEY, "stations_500m")
    bus = coordinate_counts(left, bus_points(spark, root), {"bus_300m": (0.3, F.lit(1))}).select(*SITE_KEY, "bus_300m")
    shop = coordinate_counts(
        left, shops,
        {"food_500m": (0.5, (F.col("major_category") == FOOD_MAJOR).cast("int")),
         "retail_500m": (0.5, (F.col("major_category") == RETAIL_MAJOR).cast("int"))},
    ).select(*SITE_KEY, "food_500m", "retail_500m")
    cafes = coordinate_counts(left, sites_frame(spark, root).select("lat", "lon"), {"cafes_500m": (0.5, F.lit(1))}).select(
        *SITE_KEY, "cafes_500m")
    out = left
    for part in (near, st, bus, shop, cafes):
        out = out.join(part, SITE_KEY, "left")
    out = out.join(pts.select(F.col(key).alias("source_id"), "region_code"), "source_id", "left")
    out = out.join(F.broadcast(region_income_quarter(spark, root)), "region_code", "left")
    return out.select(F.col("source_id").alias(key), "lat", "lon", *CORE_FEATURES)
