"""Later openings, folds and radii compared on made-up places, without inputs that the results do not need."""

from __future__ import annotations

import numpy as np
import pytest

from sitelens.plans import features, learning, profile

#: Made-up sites east of one opening: 100 m, 200 m and 400 m away; another opening has only one 450 m away.
DEGREE_KM = 111.195
SITES = [("a", 1, 1, 0.1, 4), ("a", 2, 0, 0.2, 1), ("a", 3, 0, 0.4, 9), ("a", 4, 0, 5.45, 6)]


def test_copies_of_rows_for_folds_are_not_kept(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=200)
    rows = [("a", i, int(v + rng.normal() > 0), i % 5, float(v)) for i, v in enumerate(x)]
    frame = spark.createDataFrame(rows, "source string, source_id long, s int, fold int, u double")
    monkeypatch.setattr(type(frame), "persist", lambda *_: pytest.fail("training rows were kept"))
    scores = learning.out_of_fold_frame(frame, ["u"]).select("s", "score").toPandas()
    assert len(scores) == 200 and scores.score[scores.s == 1].mean() > scores.score[scores.s == 0].mean() + 0.1


def test_radii_are_compared_without_stations(spark, monkeypatch):
    sites = spark.createDataFrame([("a", 1, 1, 0.0, 0.0), ("a", 2, 0, 1.0, 1.0)], "source string, source_id long, s int, lat double, lon double")
    stops = spark.createDataFrame([(1, 0.0, 0.2 / DEGREE_KM), (2, 0.0, 0.4 / DEGREE_KM)], "stop_id long, lat double, lon double")
    monkeypatch.setattr(features, "sites_frame", lambda *_: sites)
    monkeypatch.setattr(features, "bus_points", lambda *_: stops)
    monkeypatch.setattr(features, "station_points", lambda *_: pytest.fail("stations are no input"))
    row = profile.compare_radius_variants(spark, "").first()
    assert (row.mean_300, row.mean_500, row.mean_diff, row.median_diff) == (0.5, 1.0, 0.5, 0.5) and row.r_500 == pytest.approx(1)
