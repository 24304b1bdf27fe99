"""Counts, nearest neighbours and districts where points crowd, against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sitelens.operators import spatial
from sitelens.plans.districts import dbscan_frame
from test_operators import hav


def test_sums_around_places_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spatial, "POINTS_PER_TILE", 300)
    monkeypatch.setattr(spatial, "PLACES_PER_TILE", 40)
    rnd = random.Random(5)
    near = lambda spread: (37.5 + rnd.gauss(0, spread), 127.0 + rnd.gauss(0, spread))
    places = [near(0.004) for _ in range(120)] + [(10.0, 179.9995), (89.9999, 0.0), (None, 127.0)]
    points = [(*near(0.004), rnd.randrange(5), 1) for _ in range(1500)] + [(10.0, -179.9995, 7, 1), (89.9999, 180.0, 2, 1), (None, 127.0, 1, 1)]
    measures = {"weight": 0.5, "n": 0.2}
    got = {(r.lat, r.lon): (r.weight, r.n) for r in spatial.radius_sums(
        spark.createDataFrame(places, "lat double, lon double"), spark.createDataFrame(points, "lat double, lon double, weight long, n long"), measures).collect()}
    for lat, lon in places[:-1]:
        far = [(hav(lat, lon, a, b), w, n) for a, b, w, n in points[:-1]]
        assert got.get((lat, lon), (0, 0)) == (sum(w for d, w, _ in far if d <= 0.5), sum(n for d, _, n in far if d <= 0.2))


def test_rim_of_a_circle_is_measured_in_a_fine_raster():
    rng = np.random.default_rng(2)
    lat, lon = 37.5 + rng.normal(0, 0.003, 200), 127 + rng.normal(0, 0.003, 200)
    a, b = 37.5 + rng.normal(0, 0.003, 4000), 127 + rng.normal(0, 0.003, 4000)
    got = spatial.sums_within(lat, lon, a, b, np.ones((4000, 1), np.int64), 0.3)[:, 0]
    assert got.tolist() == [sum(hav(x, y, p, q) <= 0.3 for p, q in zip(a, b)) for x, y in zip(lat, lon)]


def test_first_search_radius_follows_the_crowd(spark):
    rnd = random.Random(6)
    crowd = [(i, 37.5 + rnd.uniform(0, 0.002), 127.0 + rnd.uniform(0, 0.002)) for i in range(2000)]
    right = spark.createDataFrame([*crowd, (5000, 37.9, 127.5)], "b long, blat double, blon double")
    radius = spatial._first_radius(right, "blat", "blon", 2.0, 8, spatial.EARTH_RADIUS_KM)
    assert radius < 0.05
    left = spark.createDataFrame([(1, 37.501, 127.001), (2, 37.8, 127.4), (3, 37.5, 127.1)], "a long, lat double, lon double")
    near = spatial.nearest_k(left, right, 2, left_key=["a"], right_order=["b"], right_lat="blat", right_lon="blon")
    got = {(r.a, r["rank"]): r.b for r in near.collect()}
    for a, lat, lon in left.collect():
        order = sorted((hav(lat, lon, x, y), b) for b, x, y in [*crowd, (5000, 37.9, 127.5)])
        assert [got[a, 1], got[a, 2]] == [b for _, b in order[:2]]


def test_search_in_a_crowd_keeps_few_pairs_and_finds_the_nearest_allowed_row(spark, monkeypatch):
    monkeypatch.setattr(spatial, "FIRST_POINTS", 100)
    monkeypatch.setattr(spatial, "POINTS_PER_TILE", 150)
    monkeypatch.setattr(spatial, "PLACES_PER_TILE", 40)
    rnd = random.Random(8)
    rows = [(i, i % 7, 37.5 + rnd.gauss(0, 0.002), 127.0 + rnd.gauss(0, 0.002)) for i in range(600)]
    rows += [(1000 + i, g, lat, lon) for i, g, lat, lon in rows[:40]] + [(5000, 3, 37.52, 127.02)]
    left = spark.createDataFrame(rows, "a long, g long, lat double, lon double")
    right = left.toDF("b", "h", "blat", "blon")
    near = spatial.nearest_k(left, right, 2, left_key=["a"], right_order=["b"], right_lat="blat", right_lon="blon",
                             exclude=(F.col("a") == F.col("b")) | (F.col("g") != F.col("h"))).collect()
    got = {(r.a, r["rank"]): r.b for r in near}
    assert len(got) == len(near) == 2 * len(rows)
    for a, g, lat, lon in rows[::9]:
        order = sorted((hav(lat, lon, x, y), b) for b, h, x, y in rows if h == g and b != a)
        assert [got[a, 1], got[a, 2]] == [b for _, b in order[:2]]
    monkeypatch.setattr(spatial, "POINTS_PER_TILE", 10_000)
    spots = left.select(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).distinct()
    assert spatial._nearest_points(spots, spots.toDF("_lat", "_lon"), 1, 0.5, spatial.EARTH_RADIUS_KM).count() == spots.count()  # each is its own nearest


def test_districts_equal_brute_force(spark):
    rnd = random.Random(7)
    spots = [(37.5 + rnd.gauss(0, 0.001), 127.0 + rnd.gauss(0, 0.001)) for _ in range(150)]
    spots += [(37.5 + rnd.uniform(-0.02, 0.02), 127.0 + rnd.uniform(-0.02, 0.02)) for _ in range(350)]
    spots += spots[:5]
    rows = [("registry", i, 0, *p) for i, p in enumerate(spots)]
    got = {r.source_id: (r.core, r.district) for r in dbscan_frame(spark.createDataFrame(
        rows, "source string, source_id long, s int, lat double, lon double"), 0.25, 5).collect()}
    near = [[j for j, q in enumerate(spots) if hav(*p, *q, r=6371.0) <= 0.25] for p in spots]
    core = [len(n) >= 5 for n in near]
    label = [i if c else None for i, c in enumerate(core)]
    for i in range(len(spots)):
        if core[i] and label[i] == i:
            todo = [i]
            while todo:
                for j in near[todo.pop()]:
                    if core[j] and label[j] > i:
                        label[j] = i
                        todo.append(j)
    name = lambda i: f"registry:{i}"
    for i in range(len(spots)):
        around = [name(label[j]) for j in near[i] if core[j]]
        assert got[i] == (core[i], name(label[i]) if core[i] else min(around, default=None))
    assert len({d for _, d in got.values()}) > 3
