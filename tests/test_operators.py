"""Operators against brute force on small hand-built tables, including awkward rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sitelens.functions.keys import line_key, station_key
from sitelens.operators.metrics import auc, average_precision, top_fraction_metrics, youden
from sitelens.operators.ordered import average_ranks, row_positions
from sitelens.operators.spatial import nearest_k, radius_pairs
from sitelens.plans.regional import locality_of


def hav(lat1, lon1, lat2, lon2, r=6371.0088):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * math.asin(min(1.0, math.sqrt(a)))


def test_radius_pairs_equal_brute_force(spark):
    rnd = random.Random(3)
    left = [(i, 37.5 + rnd.uniform(-0.01, 0.01), 127.0 + rnd.uniform(-0.01, 0.01)) for i in range(60)]
    right = [(j, 37.5 + rnd.uniform(-0.01, 0.01), 127.0 + rnd.uniform(-0.01, 0.01)) for j in range(80)]
    # across the antimeridian, near a pole, and null coordinates
    left += [(1000, 10.0, 179.9995), (1001, 89.9999, 0.0), (1002, None, None)]
    right += [(2000, 10.0, -179.9995), (2001, 89.9999, 180.0), (2002, None, 127.0)]
    lf = spark.createDataFrame(left, "a long, lat double, lon double")
    rf = spark.createDataFrame(right, "b long, blat double, blon double")
    for radius in (0.3, 0.5, 1.0):
        got = {(r["a"], r["b"]) for r in radius_pairs(lf, rf, radius, right_lat="blat", right_lon="blon").collect()}
        want = {(a, b) for a, la, lo in left for b, lb, lob in right
                if None not in (la, lo, lb, lob) and hav(la, lo, lb, lob) <= radius}
        assert got == want
    assert (1000, 2000) in got


def test_radius_is_inclusive_and_exact_at_the_edge(spark):
    # points about 499 m and 501 m north of the origin
    dlat = math.degrees(0.499 / 6371.0088)
    dlat2 = math.degrees(0.501 / 6371.0088)
    lf = spark.createDataFrame([(1, 37.5, 127.0)], "a long, lat double, lon double")
    rf = spark.createDataFrame([(1, 37.5 + dlat, 127.0), (2, 37.5 + dlat2, 127.0)], "b long, blat double, blon double")
    got = {r["b"] for r in radius_pairs(lf, rf, 0.5, right_lat="blat", right_lon="blon").collect()}
    assert got == {1}


def test_salted_hot_cells_give_the_same_pairs(spark):
    rnd = random.Random(5)
    dense = [(i, 37.5 + rnd.uniform(0, 0.001), 127.0 + rnd.uniform(0, 0.001)) for i in range(300)]
    lf = spark.createDataFrame([(0, 37.5005, 127.0005), (1, 37.6, 127.1)], "a long, lat double, lon double")
    rf = spark.createDataFrame(dense, "b long, blat double, blon double")
    plain = {(r["a"], r["b"]) for r in radius_pairs(lf, rf, 0.5, right_lat="blat", right_lon="blon", rows_per_cell=None).collect()}
    salted = {(r["a"], r["b"]) for r in radius_pairs(lf, rf, 0.5, right_lat="blat", right_lon="blon", rows_per_cell=20).collect()}
    assert plain == salted and len(plain) == 300


def test_nearest_k_equals_exhaustive_search(spark):
    rnd = random.Random(7)
    left = [(i, 37.4 + rnd.uniform(0, 0.3), 126.8 + rnd.uniform(0, 0.3)) for i in range(40)]
    right = [(j, 37.4 + rnd.uniform(0, 0.3), 126.8 + rnd.uniform(0, 0.3)) for j in range(25)]
    lf = spark.createDataFrame(left, "a long, lat double, lon double")
    rf = spark.createDataFrame(right, "b long, blat double, blon double")
    got = nearest_k(lf, rf, 3, left_key=["a"], right_order=["b"], right_lat="blat", right_lon="blon", start_km=0.2).collect()
    got = {(r["a"], r["rank"]): r["b"] for r in got}
    for a, la, lo in left:
        ranked = sorted(right, key=lambda t: (hav(la, lo, t[1], t[2]), t[0]))[:3]
        for k, (b, _, _) in enumerate(ranked, start=1):
            assert got[(a, k)] == b


def test_nearest_k_with_empty_right_side(spark):
    lf = spark.createDataFrame([(1, 37.5, 127.0)], "a long, lat double, lon double")
    rf = spark.createDataFrame([], "b long, blat double, blon double")
    assert nearest_k(lf, rf, 1, left_key=["a"], right_order=["b"], right_lat="blat", right_lon="blon").count() == 0


def test_average_ranks_and_positions_with_ties(spark):
    vals = [(i, v) for i, v in enumerate([0.1, 0.5, 0.5, 0.9, None, 0.5])]
    df = spark.createDataFrame(vals, "id long, v double")
    ranks = {r["id"]: r["avg_rank"] for r in average_ranks(df, [], "v").collect()}
    assert ranks == {0: 1.0, 1: 3.0, 2: 3.0, 3: 5.0, 4: None, 5: 3.0}
    pos = {r["id"]: r["position"] for r in row_positions(df, "v", ["id"], descending=True).collect()}
    assert pos == {3: 1, 1: 2, 2: 3, 5: 4, 0: 5}


def test_ranking_metrics_on_tied_scores(spark):
    # scores 0.1, 0.5, 0.5, 0.9 with labels 0, 0, 1, 1
    df = spark.createDataFrame([("r", 1, 0.1, 0), ("r", 2, 0.5, 0), ("r", 3, 0.5, 1), ("r", 4, 0.9, 1)],
                               "source string, source_id long, score double, s int")
    assert auc(df, []).collect()[0]["auc"] == pytest.approx(0.875)
    assert average_precision(df, []).collect()[0]["ap"] == pytest.approx(5 / 6)
    assert youden(df, []).collect()[0]["gate"] == pytest.approx(0.9)


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([("r", 1, 0.1, 0), ("r", 2, 0.5, 0)], "source string, source_id long, score double, s int")
    assert auc(df, []).collect()[0]["auc"] is None


def test_top_fraction_cuts_ties_by_key(spark):
    rows = [("r", i, 1.0 if i < 100 else 0.0, 1 if i % 2 == 0 else 0) for i in range(170)]
    df = spark.createDataFrame(rows, "source string, source_id long, score double, s int")
    floor = top_fraction_metrics(df, [], [0.05], tie_cols=["source", "source_id"]).collect()[0]
    ceil = top_fraction_metrics(df, [], [0.05], tie_cols=["source", "source_id"], rounding="ceil").collect()[0]
    assert (floor["k"], ceil["k"]) == (8, 9)
    assert floor["tp"] == 4 and ceil["tp"] == 5


@pytest.mark.parametrize("raw,want", [("서울역(1호선)", "서울"), (" 강남 역 ", "강남"), ("시청", "시청"), ("을지로3가역", "을지로3가")])
def test_station_key(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "x string").select(station_key("x").alias("k")).collect()[0]["k"]
    assert got == want


@pytest.mark.parametrize("raw,want", [("9호선2~3단계", "9"), ("1호선", "1"), ("한빛선", "한빛선"), ("2 호선 (순환)", "2")])
def test_line_key(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "x string").select(line_key("x").alias("k")).collect()[0]["k"]
    assert got == want


@pytest.mark.parametrize("address,want", [
    ("한빛특별시 가구 나로 1 (다동, 라빌딩)", "다동"), ("한빛특별시 가구 나로 1", None), (None, None), ("x ( , y)", None),
    ("x (  마동  ) (바동)", "마동"),
])
def test_locality_parsing(spark, address, want):
    got = spark.createDataFrame([(address,)], "a string").select(locality_of(F.col("a")).alias("l")).collect()[0]["l"]
    assert got == want
