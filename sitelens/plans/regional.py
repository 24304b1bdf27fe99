"""Regional statistics, land prices, address parsing, de-duplication and missing-value repair.

Regional dimensions (income, workers, population, land prices) are
aggregated to one row per key before they meet the sites, so every join to
the site table is many-to-one and the dimension side stays small enough to
broadcast (its size is set by the number of regions, not by the data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.functions.geo import EARTH_RADIUS_KM
from sitelens.operators.common import SITE_KEY
from sitelens.operators.spatial import nearest_k
from sitelens.plans.features import (STATS_QUARTER, competitor_mix_frame, commercial_counts_frame, core_table,
                                     nearest_station_frame, nearest_target_frame, peak_volume_frame, radius_counts_frame,
                                     region_income_quarter, region_workers_quarter, sites_frame, station_peaks,
                                     station_points, bus_points)
from sitelens.plans.site_master import site_master_table
from sitelens.session import ensure_checkpoint_dir
from sitelens.sources.tables import SCHEMAS, read_table, table_path

INPUT_TABLES = ["shops", "cafe_listings", "chain_stores", "geocode_responses", "stations", "ridership", "bus_stops",
                "living_population", "land_parcels", "landmarks", "region_income", "region_workers"]
# Codes of the registry are borough × 100000 + locality.
LOCALITY_FACTOR = 100000


def source_inventory(spark: SparkSession, root: str, tables: list[str] = INPUT_TABLES) -> DataFrame:
    """Rows, columns, point columns, coordinate nulls and missing required columns of every raw input."""
    parts = []
    for name in tables:
        df = spark.read.parquet(table_path(root, name))
        cols = set(df.columns)
        if {"lat", "lon"} <= cols:
            pts, nulls = True, F.count_if(F.col("lat").isNull() | F.col("lon").isNull())
        elif {"x", "y"} <= cols:
            pts, nulls = True, F.count_if(F.col("x").isNull() | F.col("y").isNull())
        else:
            pts, nulls = False, F.lit(0)
        missing = sorted(set(SCHEMAS[name].fieldNames()) - cols)
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"),
            F.lit(pts).alias("has_points"), nulls.cast("bigint").alias("coordinate_nulls"),
            F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("required_missing"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows").cast("bigint").alias("rows"), F.col("columns").cast("int").alias("columns"),
                      "has_points", "coordinate_nulls", "required_missing")


def population_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Rounded mean living population per region over distinct readings with a value."""
    pop = read_table(spark, root, "living_population")
    readings = pop.groupBy("region_code", "reading_date", "hour", "cell_id").agg(F.max("population").alias("population"))
    return readings.groupBy("region_code").agg(F.bround(F.avg("population"), 0).cast("bigint").alias("living_population"))


def attach_region_stats(spark: SparkSession, root: str, quarter: int = STATS_QUARTER) -> DataFrame:
    """One quarter's income and workers and the mean living population for every registry café."""
    listings = read_table(spark, root, "cafe_listings").select("listing_id", "region_code")
    inc = F.broadcast(region_income_quarter(spark, root, quarter))
    wrk = F.broadcast(region_workers_quarter(spark, root, quarter))
    pop = population_by_region(spark, root)
    return listings.join(inc, "region_code", "left").join(wrk, "region_code", "left").join(pop, "region_code", "left").select(
        "listing_id", "region_code", "avg_income", "workers", "living_population")


def locality_of(address) -> F.Column:
    """Text of the first '(...)' group, cut at its first comma and trimmed; null if absent or empty."""
    inner = F.regexp_extract(address, r"\(([^)]*)\)", 1)
    cut = F.regexp_replace(F.substring_index(inner, ",", 1), r"^\s+|\s+$", "")
    return F.when(address.isNull() | (cut == ""), F.lit(None).cast("string")).otherwise(cut)


def derive_locality(spark: SparkSession, root: str) -> DataFrame:
    """Locality parsed from each chain store's address, as a join key."""
    stores = read_table(spark, root, "chain_stores")
    return stores.select("store_id", "address", locality_of(F.col("address")).alias("locality"))


def land_price_frame(spark: SparkSession, root: str) -> DataFrame:
    parcels = read_table(spark, root, "land_parcels")
    loc = parcels.groupBy("borough_code", "locality_code").agg(F.bround(F.avg("price"), 0).alias("land_price"))
    names = parcels.groupBy("borough", "locality").agg(F.bround(F.avg("price"), 0).alias("land_price"))
    boro = parcels.groupBy("borough").agg(F.bround(F.avg("price"), 0).alias("land_price"))
    listings = read_table(spark, root, "cafe_listings")
    code = (F.col("borough_code").cast("long") * LOCALITY_FACTOR + F.col("locality_code").cast("long"))
    loc_keyed = loc.select(code.alias("locality_code"), "land_price")
    reg = listings.select("listing_id", "locality_code").join(F.broadcast(loc_keyed), "locality_code", "left").select(
        F.lit("registry").alias("source"), F.col("listing_id").alias("source_id"), "land_price",
        F.when(F.col("land_price").isNotNull(), F.lit("locality")).alias("matched_by"))
    stores = read_table(spark, root, "chain_stores").select("store_id", "borough", locality_of(F.col("address")).alias("locality"))
    ch = stores.join(F.broadcast(names.withColumnRenamed("land_price", "_lp")), ["borough", "locality"], "left").join(
        F.broadcast(boro.withColumnRenamed("land_price", "_bp")), "borough", "left")
    chain = ch.select(
        F.lit("chain").alias("source"), F.col("store_id").alias("source_id"), F.coalesce("_lp", "_bp").alias("land_price"),
        F.when(F.col("_lp").isNotNull(), F.lit("locality")).when(F.col("_bp").isNotNull(), F.lit("borough")).alias("matched_by"))
    return chain.unionByName(reg)


def attach_land_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean official land price of each site's locality, with a borough fallback for chain stores only."""
    return land_price_frame(spark, root).select("source", "source_id", F.col("land_price").cast("double").alias("land_price"),
                                                "matched_by")


def lookup_first(spark: SparkSession, root: str) -> DataFrame:
    """Region attributes of the first registry listing (smallest id) with a chain store's exact address."""
    stores = read_table(spark, root, "chain_stores").select("store_id", "address")
    listings = read_table(spark, root, "cafe_listings").where(F.col("address").isNotNull())
    first = listings.groupBy("address").agg(
        F.min(F.struct("listing_id", "region_code", "region_name")).alias("_f"))
    j = stores.join(first, "address", "left")
    return j.select("store_id", F.col("_f.listing_id").alias("listing_id"), F.col("_f.region_code").alias("region_code"),
                    F.col("_f.region_name").alias("region_name"))


def dedupe_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Cafés registered more than once collapsed to the earliest listing, with the number of copies."""
    listings = read_table(spark, root, "cafe_listings")
    g = listings.groupBy("name", "lat", "lon", "address").agg(
        F.min("listing_id").alias("listing_id"), F.count(F.lit(1)).alias("copies"))
    return g.select("listing_id", "name", "lat", "lon", "address", F.col("copies").cast("bigint").alias("copies"))


class NoUsableRowsError(RuntimeError):
    """Raised when a feed has no usable row left after cleaning."""


def clean_point_feed(feed: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Drop all-null columns and rows without coordinates; fail if no row remains.

    One aggregate counts non-null values of every column, so the check costs
    a single pass.
    """
    counts = feed.agg(*[F.count(F.col(c)).alias(c) for c in feed.columns],
                      F.count_if(F.col(lat).isNotNull() & F.col(lon).isNotNull()).alias("_usable")).collect()[0]
    if counts["_usable"] == 0:
        raise NoUsableRowsError("no row with coordinates remains in the feed")
    keep = [c for c in feed.columns if counts[c] > 0]
    return feed.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(*keep)


def clean_opening_feed(spark: SparkSession, root: str) -> DataFrame:
    """Later store openings as clean points: empty columns and rows without coordinates dropped."""
    marks = read_table(spark, root, "landmarks").where(F.col("kind") == "opening").drop("kind")
    return clean_point_feed(marks)


def crosswalk_frame(spark: SparkSession, root: str) -> DataFrame:
    """Pairs (old_code, new_code, prefix): unmatched codes of both systems paired in sorted order per borough."""
    from pyspark.sql import Window

    reg = read_table(spark, root, "cafe_listings").where(F.col("region_code").isNotNull()).select("region_code").distinct()
    inc = read_table(spark, root, "region_income").select("region_code").distinct()
    old = reg.join(inc, "region_code", "left_anti")
    new = inc.join(reg, "region_code", "left_anti")
    # codes per borough prefix are few, so ranking within a prefix is a small window
    w = Window.partitionBy("prefix").orderBy("region_code")
    o = old.withColumn("prefix", F.expr("region_code div 1000")).withColumn("i", F.row_number().over(w))
    n = new.withColumn("prefix", F.expr("region_code div 1000")).withColumn("i", F.row_number().over(w))
    return o.select(F.col("region_code").alias("old_code"), "prefix", "i").join(
        n.select(F.col("region_code").alias("new_code"), "prefix", "i"), ["prefix", "i"], "inner").select(
        F.col("old_code").cast("bigint").alias("old_code"), F.col("new_code").cast("bigint").alias("new_code"),
        F.col("prefix").cast("bigint").alias("prefix"))


def fill_by_ordinal_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Registry region codes missing from the statistics paired with unused statistics codes per borough."""
    return crosswalk_frame(spark, root)


def knn_fill_values(sites: DataFrame, column: str, k: int = 10, earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """(source, source_id, _fill) for rows whose ``column`` is null: rounded mean of the k nearest donors.

    Donors are the rows holding a value before any filling; ties in distance
    go to the donor with the smaller (source, source_id).
    """
    donors = sites.where(F.col(column).isNotNull()).select(
        F.col("source").alias("_d_source"), F.col("source_id").alias("_d_id"), F.col("lat").alias("_d_lat"),
        F.col("lon").alias("_d_lon"), F.col(column).alias("_d_v"))
    need = sites.where(F.col(column).isNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*SITE_KEY, "lat", "lon")
    near = nearest_k(need, donors, k, left_key=SITE_KEY, right_order=["_d_source", "_d_id"], right_lat="_d_lat",
                     right_lon="_d_lon", earth_radius_km=earth_radius_km, start_km=1.0)
    return near.groupBy(*SITE_KEY).agg(F.bround(F.avg("_d_v"), 0).alias("_fill"))


def knn_fill(sites: DataFrame, column: str, k: int = 10, earth_radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Fill nulls of ``column`` from the k nearest donors; adds ``filled``."""
    fill = knn_fill_values(sites, column, k, earth_radius_km)
    out = sites.join(fill, SITE_KEY, "left")
    return out.withColumn("filled", F.col(column).isNull() & F.col("_fill").isNotNull()).withColumn(
        column, F.coalesce(F.col(column), F.col("_fill"))).drop("_fill")


def fill_by_spatial_knn(spark: SparkSession, root: str) -> DataFrame:
    """Missing region income of a site filled with the rounded mean of its ten nearest sites with a value."""
    core = core_table(spark, root).select(*SITE_KEY, "lat", "lon", "avg_income")
    return knn_fill(core, "avg_income").select(*SITE_KEY, "avg_income", "filled")


def missing_reasons(sites: DataFrame, income: DataFrame, riders: DataFrame) -> DataFrame:
    """Reason each site's region statistics or ridership were missing before repair."""
    inc_codes = income.select("region_code").distinct().withColumn("_has_income", F.lit(True))
    j = sites.join(F.broadcast(inc_codes), "region_code", "left").join(riders, SITE_KEY, "left")
    region = (
        F.when((F.col("s") == 1) & F.col("region_code").isNull(), F.lit("geocode failure"))
        .when((F.col("s") == 0) & F.col("region_code").isNull(), F.lit("no region code"))
        .when(F.col("_has_income").isNull(), F.lit("code mismatch"))
    )
    rider = F.when(F.col("daily_riders").isNull(), F.lit("no ridership"))
    reason = F.concat_ws(" / ", region, rider)
    return j.select(*SITE_KEY, F.when(reason == "", F.lit(None).cast("string")).otherwise(reason).alias("nan_reason"))


def explain_missing(spark: SparkSession, root: str, quarter: int = STATS_QUARTER) -> DataFrame:
    """Why each site's region statistics or ridership were missing before repair."""
    sites = sites_frame(spark, root).select(*SITE_KEY, "s", "lat", "lon", "region_code")
    income = read_table(spark, root, "region_income").where(F.col("quarter") == quarter)
    riders = nearest_station_frame(sites, station_points(spark, root)).select(*SITE_KEY, "daily_riders")
    return missing_reasons(sites, income, riders)


def feature_table_frame(spark: SparkSession, root: str, quarter: int = STATS_QUARTER) -> DataFrame:
    """Identity columns, eighteen features and the pre-repair missing reason of every site."""
    sites = sites_frame(spark, root)
    stations = station_points(spark, root)
    near = nearest_station_frame(sites, stations)
    tgt = nearest_target_frame(sites).select(*SITE_KEY, "dist_target_km")
    rc = radius_counts_frame(sites, bus_points(spark, root), stations).select(*SITE_KEY, "bus_300m", "stations_500m")
    shops = read_table(spark, root, "shops").select("lat", "lon", "major_category", "minor_category")
    cc = commercial_counts_frame(sites, shops).select(*SITE_KEY, "restaurants_500m", "retail_500m", "convenience_500m")
    cm = competitor_mix_frame(sites)
    pv = peak_volume_frame(sites, station_peaks(spark, root)).select(*SITE_KEY, "morning_500m", "lunch_500m", "evening_500m")
    inc = F.broadcast(region_income_quarter(spark, root, quarter))
    wrk = F.broadcast(region_workers_quarter(spark, root, quarter))
    pop = population_by_region(spark, root)
    land = land_price_frame(spark, root).select(*SITE_KEY, "land_price")
    income = read_table(spark, root, "region_income").where(F.col("quarter") == quarter)
    reasons = missing_reasons(sites.select(*SITE_KEY, "s", "region_code"), income, near.select(*SITE_KEY, "daily_riders"))
    out = sites.select(*SITE_KEY, "name", "brand", "s", "lat", "lon", "borough", "address", "region_code")
    for part in (near, tgt, rc, cc, cm, pv, land, reasons):
        out = out.join(part, SITE_KEY, "left")
    out = out.join(inc, "region_code", "left").join(wrk, "region_code", "left").join(pop, "region_code", "left")
    return out.select(
        *SITE_KEY, "name", "brand", "s", "lat", "lon", "borough", "address", "region_code",
        "dist_station_km", "dist_target_km", "stations_500m", "bus_300m", "restaurants_500m", "retail_500m", "convenience_500m",
        "independent_500m", "low_price_500m", "other_franchise_500m",
        *(F.col(c).cast("double").alias(c) for c in ("daily_riders", "morning_500m", "lunch_500m", "evening_500m", "avg_income", "workers",
                                                     "living_population", "land_price")),
        "nan_reason",
    )


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    from sitelens.session import staged

    return staged(spark, root, "site_feature_table", lambda: feature_table_frame(spark, root))


def site_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Full per-site feature table with identity columns, eighteen features and the missing reason."""
    return feature_table(spark, root)


# Columns repaired from regional donors, in rule order.
REGIONAL_COLUMNS = ["avg_income", "workers", "living_population", "land_price"]


def repair_frame(table: DataFrame, crosswalk: DataFrame, statistics: DataFrame, riders: DataFrame, knn: int = 10) -> DataFrame:
    """Ordered repair of a feature table; values present stay and ``repaired`` lists each change and its rule.

    1. ``report``: missing ridership from ``riders``, the second operator's figures for the nearest station.
    2. ``crosswalk``: a registry code missing from the statistics takes the figures of its paired new code.
    3. ``donor``: the rounded mean of the neighbouring regions' sites.
    4. ``nearest``: the rounded mean of the ``knn`` nearest sites holding a value.
    5. ``constant``: regions for which no one counts workers have none.

    Donors are sites that had a value of their own or by crosswalk; what later rules fill never serves them.
    """
    from sitelens.plans.repairs import RULES, apply_rules

    spark = table.sparkSession
    paired = crosswalk.select(F.col("old_code").alias("region_code"), "new_code").join(
        statistics.select(F.col("region_code").alias("new_code"), F.col("avg_income").alias("_new_avg_income"),
                          F.col("workers").cast("double").alias("_new_workers")), "new_code").drop("new_code")
    filled = table.join(paired, "region_code", "left").join(riders.select(*SITE_KEY, F.col("daily_riders").cast("double").alias("_new_daily_riders")), SITE_KEY, "left")
    flags, values = [], {}
    for column, rule in (("daily_riders", "report"), ("avg_income", "crosswalk"), ("workers", "crosswalk")):
        flags.append(F.when(F.col(column).isNull() & F.col(f"_new_{column}").isNotNull(), F.lit(f"{column}:{rule}")))
        values[column] = F.coalesce(column, f"_new_{column}")
    ensure_checkpoint_dir(spark)
    base = filled.withColumn("repaired", F.array_compact(F.array(*flags))).withColumns(values).select(*table.columns, "repaired").checkpoint()

    offers = apply_rules(base, [rule for rule in RULES if rule.offsets])
    for c in REGIONAL_COLUMNS:
        offers = offers.join(knn_fill_values(base, c, knn).withColumnRenamed("_fill", f"_near_{c}"), SITE_KEY, "left")
    changes = [F.col("repaired")]
    for c in REGIONAL_COLUMNS:
        if f"{c}_rule" in offers.columns:
            changes.append(F.array(F.when(F.col(f"{c}_rule").isNotNull(), F.concat(F.lit(f"{c}:"), F.col(f"{c}_rule")))))
        changes.append(F.array(F.when(F.col(c).isNull() & F.col(f"_near_{c}").isNotNull(), F.lit(f"{c}:nearest"))))
    near = offers.withColumn("repaired", F.array_compact(F.concat(*changes))).withColumns({c: F.coalesce(c, f"_near_{c}") for c in REGIONAL_COLUMNS})
    last = apply_rules(near.select(*base.columns), [rule for rule in RULES if not rule.offsets])
    named = F.array_compact(F.array(F.when(F.col("workers_rule").isNotNull(), F.concat(F.lit("workers:"), F.col("workers_rule")))))
    return last.withColumn("repaired", F.concat("repaired", named)).select(*base.columns)


def repair_feature_table(spark: SparkSession, root: str, quarter: int = STATS_QUARTER) -> DataFrame:
    """The feature table after ordered repairs, never overwriting a value already present."""
    from sitelens.plans.repairs import fill_from_nearest_facility

    statistics = region_income_quarter(spark, root, quarter).join(region_workers_quarter(spark, root, quarter), "region_code", "full")
    return repair_frame(feature_table(spark, root), crosswalk_frame(spark, root), statistics, fill_from_nearest_facility(spark, root))
