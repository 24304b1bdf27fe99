"""Averages over peers against all pairs in numpy, on points made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from sitelens.plans.personas import validity_indices


def points(spark, sizes, seed=3):
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    xy = rng.normal(size=(len(labels), 2)) + labels[:, None] * 2.0
    rows = [("a", i, f"C{c}", *map(float, p)) for i, (c, p) in enumerate(zip(labels, xy))]
    return spark.createDataFrame(rows, "source string, source_id long, persona string, u double, v double"), labels, xy


def silhouette(labels, xy):
    values = []
    for i, own in enumerate(labels):
        far = np.sqrt(((xy - xy[i]) ** 2).sum(1))
        means = {c: far[(labels == c) & (np.arange(len(labels)) != i)].mean() for c in set(labels) if c != own or (labels == own).sum() > 1}
        inside = means.pop(own, None)
        nearest = min(means.values())
        values.append(0 if inside is None else (nearest - inside) / max(inside, nearest))
    return np.mean(values)


def test_every_member_of_a_large_cluster_counts(spark):
    table, labels, xy = points(spark, [2600, 40, 1])
    found = validity_indices(table, ["u", "v"]).first()
    assert found.silhouette == pytest.approx(silhouette(labels, xy), abs=1e-12)
    assert (found.n, found.k) == (2641, 3)


def test_coincident_points_have_silhouette_zero(spark):
    rows = [("a", i, f"C{i % 2}", 1.0) for i in range(6)]
    found = validity_indices(spark.createDataFrame(rows, "source string, source_id long, persona string, u double"), ["u"]).first()
    assert found.silhouette == 0
