"""Laws of the jobs on the small tables: folds, bags, districts, profiles, streaming."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.operators.components import connected_components
from sitelens.plans import districts, features, learning, profile, regional, site_master, stations
from sitelens.plans.districts import dbscan_frame
from sitelens.plans.stations import ManyToManyJoinError, validated_join


def test_brand_rules_and_frequency(spark):
    # names seen 4 and 5 times, and a generic name seen 9 times
    names = ["달빛"] * 4 + ["별빛"] * 5 + ["다방"] * 9 + ["가온커피 역삼점", "솔빛", "솔빛커피 강남", " 큰잔", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "listing_id long, name string")
    got = {r["name"]: r["brand"] for r in site_master.brand_groups(df).collect()}
    assert got["달빛"] == "프랜차이즈외" and got["별빛"] == "기타프랜차이즈" and got["다방"] == "프랜차이즈외"
    assert got["가온커피 역삼점"] == "가온커피" and got["솔빛"] == "솔빛커피" and got["솔빛커피 강남"] == "솔빛커피"
    assert got[" 큰잔"] == "프랜차이즈외" and got[None] == "프랜차이즈외"


def test_validated_join_refuses_repeated_right_keys(spark):
    left = spark.createDataFrame([(1, "a")], "id long, k string")
    right = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v long")
    with pytest.raises(ManyToManyJoinError):
        validated_join(left, right, ["k"])


def test_site_master_row_count_and_labels(spark, sf001):
    sm = site_master.build_site_master(spark, sf001)
    n_chain = spark.read.parquet(f"{sf001}/chain_stores.parquet").count()
    n_reg = spark.read.parquet(f"{sf001}/cafe_listings.parquet").count()
    assert sm.count() == n_chain + n_reg
    assert sm.where((F.col("s") == 1) != (F.col("source") == "chain")).count() == 0


def test_spatial_folds_keep_blocks_whole(spark, sf001):
    folds = learning.spatial_folds(spark, sf001)
    assert folds.groupBy("block").agg(F.countDistinct("fold").alias("n")).where(F.col("n") > 1).count() == 0
    sizes = [r["c"] for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("c")).collect()]
    largest = folds.groupBy("block").count().agg(F.max("count")).collect()[0][0]
    assert max(sizes) - min(sizes) <= largest


def test_deal_blocks_largest_first():
    assert learning.deal_blocks([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_stratified_folds_balance_labels(spark, sf001):
    f = learning.stratified_folds(spark, sf001)
    per = f.groupBy("s", "fold").count().groupBy("s").agg((F.max("count") - F.min("count")).alias("gap")).collect()
    assert all(r["gap"] <= 1 for r in per)


def test_undersample_laws(spark, sf001):
    u = learning.pu_undersample(spark, sf001)
    folds = learning.spatial_folds(spark, sf001).select("source", "source_id", F.col("fold").alias("own_fold"))
    assert u.join(folds, ["source", "source_id"]).where(F.col("fold") == F.col("own_fold")).count() == 0
    assert u.groupBy("fold", "source", "source_id").count().where(F.col("count") > 1).count() == 0
    per = u.groupBy("fold").agg(F.count_if(F.col("s") == 1).alias("p"), F.count_if(F.col("s") == 0).alias("o")).collect()
    assert all(r["p"] == r["o"] for r in per)


def test_connected_components_on_a_long_chain(spark):
    n = 300
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [], "src long, dst long")
    labels = {r["id"]: r["label"] for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {0}


def _pt(i, north_m, east_m, base=(37.5, 127.0)):
    return ("registry", i, 0, base[0] + north_m / 111195.0, base[1] + east_m / (111195.0 * math.cos(math.radians(base[0]))))


def test_dbscan_border_and_isolated_sites(spark):
    # group A around the origin, group B 496 m east, a border site between them
    # that reaches one core of each group but has too few neighbours to be core
    rows = [_pt(0, 0, 0), _pt(1, 0, -10), _pt(2, 10, -10), _pt(3, -10, -10), _pt(4, 0, -20)]
    rows += [_pt(10, 0, 496), _pt(11, 0, 506), _pt(12, 10, 506), _pt(13, -10, 506), _pt(14, 0, 516)]
    rows += [_pt(99, 0, 248), _pt(200, 5000, 0)]
    df = spark.createDataFrame(rows, "source string, source_id long, s int, lat double, lon double")
    out = {r["source_id"]: (r["core"], r["district"]) for r in dbscan_frame(df, 0.25, 5).collect()}
    assert out[0] == (True, "registry:0") and out[10] == (True, "registry:10")
    assert out[99] == (False, "registry:0")
    assert out[200] == (False, None)
    absorbed = {r["source_id"]: r["district"] for r in districts.absorb_frame(dbscan_frame(df, 0.25, 5), df).collect()}
    assert absorbed[200] == "registry:0"


def test_profiles_of_site_features(spark, sf001):
    prof = profile.numeric_profile(spark, sf001)
    assert prof.where(F.col("n") < 0).count() == 0
    core = features.site_features_core(spark, sf001)
    # counts grow with radius and are never negative
    rc = features.radius_counts(spark, sf001)
    assert rc.where((F.col("bus_100m") > F.col("bus_300m")) | (F.col("bus_300m") > F.col("bus_500m"))).count() == 0
    assert core.where(F.col("cafes_500m") < 0).count() == 0


def test_clean_feed_fails_when_nothing_usable(spark):
    df = spark.createDataFrame([(1, None, None)], "id long, lat double, lon double")
    with pytest.raises(regional.NoUsableRowsError):
        regional.clean_point_feed(df)


def test_missing_profile_lists_an_empty_cohort(spark):
    sites = spark.createDataFrame([(0, "a"), (0, None)], "s int, name string")
    got = {(r["cohort"], r["column_name"]): (r["nulls"], r["rate"]) for r in profile.missing_frame(sites).collect()}
    assert got == {("all", "s"): (0, 0.0), ("all", "name"): (1, 0.5), ("U", "s"): (0, 0.0), ("U", "name"): (1, 0.5),
                   ("P", "s"): (0, None), ("P", "name"): (0, None)}
