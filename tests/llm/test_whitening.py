"""Whitening against numpy on small tables made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from sitelens.llm import whitening

KIND = "vec_id long, embedding array<float>, row string, x int"


@pytest.fixture(params=[1 << 18, 200])
def block_entries(request, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", request.param)


def test_components_equal_numpy(spark, block_entries):
    rng = np.random.default_rng(6)
    points = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 40).astype(np.float32)
    points = np.vstack([points, np.repeat(points[:1], 150, 0)])  # a third are copies
    odd = [(900, None, None, 1), (901, [None] * 6, None, 1), (902, [float("nan")] + [1.0] * 5, None, 1), (903, [float("-inf")] + [1.0] * 5, None, 1), (904, [], None, 1)]
    table = spark.createDataFrame([(i, x.tolist(), "r", i) for i, x in enumerate(points)] + odd, KIND).repartition(5)
    found = whitening.whiten(table, components=4).toPandas().sort_values("id")
    x = np.floor(points.astype(float) * 256).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert found.id.tolist() == list(range(450)) and set(found.n) == {n}
    assert found.deviation.tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    expected = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array(found.whitened.tolist())
    assert np.abs(whitened * np.sign((whitened * expected).sum(0)) - expected).max() < 1e-8
    assert found.explained[0] == pytest.approx(values[::-1][:4] / values.sum(), rel=1e-9)
    assert found.identity_error.max() < 1e-9


def test_defined_results_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "r", 1), (1, [1.0, 2.0], "r", 1), (2, [1.0, 2.001], "r", 1)], KIND)
    rows = whitening.whiten(same).collect()
    assert sorted(r.id for r in rows) == [1, 1, 2]
    assert all(r.n == 1 and r.deviation == 0 and r.whitened == [None, None] and r.identity_error is None for r in rows)
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0], "r", 1) for i in (0, 2)], KIND)).collect()
    assert all(abs(abs(r.whitened[0]) - 1) < 1e-12 and r.whitened[1] is None and r.explained == [1, 0] for r in line)
    assert whitening.whiten(same.limit(0)).count() == 0
    with pytest.raises(ValueError):
        whitening.whiten(spark.createDataFrame([(1, [1.0], "r", 1), (2, [1.0, 2.0], "r", 1)], KIND))
