"""Importance of inputs on tables made up for the tests."""

from __future__ import annotations

import numpy as np

from sitelens.operators.ordered import interpolated_quantile

FEATURES = ["strong", "weak", "noise", "flat"]


def _frame(spark, n=1500):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(n, 3))
    s = (2 * x[:, 0] + 0.7 * x[:, 1] + rng.normal(size=n) > 1.5).astype(int)
    rows = [("a", i, int(t), i % 5, *map(float, v), 1.0) for i, (t, v) in enumerate(zip(s, x))]
    return spark.createDataFrame(rows, "source string, source_id long, s int, fold int, strong double, weak double, noise double, flat double").repartition(3)


def test_quantiles_are_exact(spark):
    values = np.random.default_rng(1).integers(0, 50, 999) / 7
    frame = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    for q in (0.0, 0.1, 0.6, 1.0):
        assert abs(interpolated_quantile(frame, "v", q) - np.quantile(values, q)) < 1e-12
    assert interpolated_quantile(frame.limit(0), "v", 0.5) is None
