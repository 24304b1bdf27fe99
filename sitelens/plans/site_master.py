"""The labelled site table: the target chain's stores united with the café registry.

* ``classify_brand`` gives every registry listing a brand group from ordered
  name rules and a name-frequency rule.
* ``attach_region_code`` reads the 8-digit region code of each chain store
  from stored geocoder replies.
* ``build_site_master`` unites both sources into one table keyed by
  (source, source_id) and stages it as Parquet for later jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.session import staged
from sitelens.sources.tables import read_table

# The target chain's brand name.
TARGET_BRAND = "하루별커피"
# Brand group of a frequent name that matches no major-brand rule.
OTHER_FRANCHISE = "기타프랜차이즈"
# Brand group of everything else (independent cafés).
INDEPENDENT = "프랜차이즈외"
# A name seen at least this many times is treated as a franchise.
FRANCHISE_MIN_COUNT = 5
# Major-brand rules in priority order: (brand, test, text); the first match wins.
MAJOR_BRAND_RULES = [
    ("가온커피", "contains", "가온커피"),
    ("바람다방", "contains", "바람다방"),
    ("솔빛커피", "startswith", "솔빛커피"),
    ("솔빛커피", "equals", "솔빛"),
    ("큰잔커피", "contains", "큰잔커피"),
    ("큰잔커피", "equals", "큰잔"),
]
# Generic café names that never count as a franchise however often they occur.
GENERIC_NAMES = ["커피하우스", "카페집", "다방", "휴게실", "찻집", "커피숍"]

SITE_COLUMNS = [
    "source", "source_id", "name", "brand", "s", "lat", "lon", "borough",
    "region_code", "region_name", "address",
]

_GEOCODE_SCHEMA = T.StructType([
    T.StructField("documents", T.ArrayType(T.StructType([
        T.StructField("address", T.StructType([T.StructField("h_code", T.StringType())])),
        T.StructField("road_address", T.StructType([T.StructField("h_code", T.StringType())])),
    ]))),
])


def _rule_test(name: Column, test: str, text: str) -> Column:
    if test == "contains":
        return name.contains(text)
    if test == "startswith":
        return name.startswith(text)
    if test == "equals":
        return name == F.lit(text)
    raise ValueError(f"unknown rule test {test}")


def major_brand(name: Column, rules=MAJOR_BRAND_RULES) -> Column:
    """The brand of the first matching rule, else null."""
    expr = None
    for brand, test, text in rules:
        cond = _rule_test(name, test, text)
        expr = F.when(cond, F.lit(brand)) if expr is None else expr.when(cond, F.lit(brand))
    return expr.otherwise(F.lit(None).cast("string"))


def brand_groups(listings: DataFrame, name_col: str = "name", min_count: int = FRANCHISE_MIN_COUNT,
                 generic_names=GENERIC_NAMES, rules=MAJOR_BRAND_RULES) -> DataFrame:
    """Add ``brand`` to registry listings.

    Frequent names are found with one aggregate (partial counts per task, so
    a very common name does not gather in one task) and joined back.
    """
    frequent = (
        listings.where(F.col(name_col).isNotNull())
        .groupBy(F.col(name_col).alias("_fname")).count()
        .where((F.col("count") >= min_count) & ~F.col("_fname").isin(list(generic_names)))
        .select("_fname", F.lit(True).alias("_frequent"))
    )
    joined = listings.join(frequent, listings[name_col] == frequent["_fname"], "left")
    brand = (
        F.when(F.col(name_col).isNull(), F.lit(INDEPENDENT))
        .otherwise(F.coalesce(
            major_brand(F.col(name_col), rules),
            F.when(F.col("_frequent"), F.lit(OTHER_FRANCHISE)),
            F.lit(INDEPENDENT),
        ))
    )
    return joined.withColumn("brand", brand).drop("_fname", "_frequent")


def classify_brand(spark: SparkSession, root: str) -> DataFrame:
    """Brand group of every café registry listing."""
    listings = read_table(spark, root, "cafe_listings").select("listing_id", "name")
    return brand_groups(listings).select("listing_id", "name", "brand")


def region_codes_from_replies(replies: DataFrame) -> DataFrame:
    """(address, region_code) from stored geocoder replies with status 200.

    The first document's lot-address code is preferred, the road-address code
    is the fallback; codes that are not all digits are dropped; the code is
    divided by 100; several replies for one address keep the smallest code.
    """
    parsed = replies.where(F.col("status") == 200).withColumn(
        "_doc", F.try_element_at(F.from_json("response", _GEOCODE_SCHEMA).getField("documents"), F.lit(1))
    )
    code = F.coalesce(F.col("_doc.address.h_code"), F.col("_doc.road_address.h_code"))
    return (
        parsed.withColumn("_code", code)
        .where(F.col("_code").rlike("^[0-9]+$"))
        .groupBy("address")
        .agg(F.min(F.expr("try_cast(_code AS BIGINT) div 100")).alias("region_code"))
    )


def region_code_of_stores(stores: DataFrame, replies: DataFrame) -> DataFrame:
    codes = region_codes_from_replies(replies)
    return stores.join(codes, "address", "left")


def attach_region_code(spark: SparkSession, root: str) -> DataFrame:
    """Region code of every chain store from stored geocoder replies for its address."""
    stores = read_table(spark, root, "chain_stores").select("store_id", "address")
    replies = read_table(spark, root, "geocode_responses")
    return region_code_of_stores(stores, replies).select("store_id", "address", "region_code")


def site_master_frame(spark: SparkSession, root: str) -> DataFrame:
    """The unstaged site table (lazy plan)."""
    stores = read_table(spark, root, "chain_stores")
    replies = read_table(spark, root, "geocode_responses")
    listings = read_table(spark, root, "cafe_listings")
    chain = region_code_of_stores(stores, replies).select(
        F.lit("chain").alias("source"),
        F.col("store_id").alias("source_id"),
        "name",
        F.lit(TARGET_BRAND).alias("brand"),
        F.lit(1).alias("s"),
        "lat", "lon", "borough", "region_code",
        F.lit(None).cast("string").alias("region_name"),
        "address",
    )
    registry = brand_groups(listings).select(
        F.lit("registry").alias("source"),
        F.col("listing_id").alias("source_id"),
        "name", "brand",
        F.lit(0).alias("s"),
        "lat", "lon", "borough", "region_code", "region_name", "address",
    )
    return chain.unionByName(registry)


def site_master_table(spark: SparkSession, root: str) -> DataFrame:
    """The staged site table: built and written once per session, then reused."""
    return staged(spark, root, "site_master", lambda: site_master_frame(spark, root))


def build_site_master(spark: SparkSession, root: str) -> DataFrame:
    """Unite chain stores and registry listings into the labelled site table and stage it."""
    return site_master_table(spark, root).select(*SITE_COLUMNS)
