"""Saved models read back score exactly as before; integration jobs accept the site scores.

The models here are deliberately small (two boosting rounds, three bags) to
exercise saving, loading and scoring; the registered jobs use the full
settings.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.operators import trees
from sitelens.plans import learning, suitability
from sitelens.plans.profile import ENGINEERED


def _small_site_fit(spark, root):
    frame = learning.model_frame(spark, root)
    held, model = learning.cv_bagged_trees(frame, ENGINEERED, "boosting", 3, refit=True, rounds=2, depth=3, step=0.1)
    scores = suitability.calibrated(held.withColumnRenamed("score", "score_raw").select("source", "source_id", "s", "score_raw"))
    return frame, scores.select("source", "source_id", F.col("s").cast("int").alias("s"), "score_raw", "score_pct", "score_cal"), model


def test_saved_model_scores_like_the_fitted_one(spark, sf0001):
    frame, scores, model = _small_site_fit(spark, sf0001)
    path = suitability.save_tree_model(spark, "site_suitability_test", model, ENGINEERED, 0.5,
                                       scores.select("source", "source_id", "score_raw"))
    reloaded = suitability.load_tree_model(spark, path)
    pts = frame.select(F.col("source_id").alias("landmark_id"), *ENGINEERED)
    again = suitability.score_with_tree_model(reloaded, pts, ["landmark_id"]).select("landmark_id", "score_raw")
    direct = trees.predict(model, learning.apply_scaler(pts, model["scaler"], ENGINEERED, None).withColumn("tset", F.lit(-1)),
                                    ["tset"], out="direct").select("landmark_id", "direct")
    diff = again.join(direct, "landmark_id").agg(F.max(F.abs(F.col("score_raw") - F.col("direct")))).collect()[0][0]
    assert diff is not None and diff < 1e-12
    held = scores.collect()
    assert all(0.0 <= r["score_raw"] <= 1.0 and 0.0 <= r["score_cal"] <= 1.0 for r in held)


def test_integration_jobs_on_site_scores(spark, sf0001):
    key = (spark.sparkContext.applicationId, sf0001)
    frame, scores, model = _small_site_fit(spark, sf0001)
    suitability._SITE_MODELS[key] = (scores, model)
    gated = suitability.gated_persona_scores(spark, sf0001).collect()
    assert gated and all(abs(sum(r["vector"]) - 1.0) < 1e-9 for r in gated)
    aligned = suitability.align_outputs(spark, sf0001)
    assert aligned.where(~F.col("in_scores")).count() == 0


def _bag_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(scale=0.5, size=400) > 0).astype(int)
    rows = [(int(i % 2), 0, i, int(t), 1 + i % 3, *map(float, v)) for i, (v, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "tset int, bag int, _rid int, y int, w int, a double, b double, c double")


def test_boosting_in_tasks_equals_boosting_level_by_level(spark, monkeypatch):
    rows, scores = _bag_rows(spark), []
    for limit in (trees.ROWS_PER_TASK, 10):
        monkeypatch.setattr(trees, "ROWS_PER_TASK", limit)
        model = trees.fit_boosting(rows, ["tset", "bag"], ["a", "b", "c"], rounds=4, depth=3, step=0.3, max_bins=12)
        scores.append(trees.predict(model, rows, ["tset"]).orderBy("_rid").toPandas().score.to_numpy())
    assert np.abs(scores[0] - scores[1]).max() < 1e-9 and scores[0].std() > 0.1


def test_forests_separate_and_unknown_groups_have_no_score(spark):
    rows = _bag_rows(spark)
    model = trees.fit_forest(rows, ["tset", "bag"], ["a", "b", "c"], trees=20, depth=4)
    held = trees.predict(model, rows.withColumn("tset", F.lit(1) - F.col("tset")), ["tset"]).toPandas()
    assert held.score[held.y == 1].mean() > held.score[held.y == 0].mean() + 0.3
    assert trees.predict(model, rows.withColumn("tset", F.lit(7)), ["tset"]).where("score is not null").count() == 0


def test_trees_are_not_gathered_to_score_rows(spark, monkeypatch):
    rows = _bag_rows(spark)
    model = trees.fit_boosting(rows, ["tset", "bag"], ["a", "b", "c"], rounds=4, depth=3, step=0.3)
    together = trees.predict(model, rows, ["tset"]).orderBy("_rid").toPandas().score
    monkeypatch.setattr(trees, "ROWS_SCORED_TOGETHER", 30)
    with monkeypatch.context() as only_here:
        only_here.setattr(type(rows), "toPandas", lambda table: pytest.fail("a table of trees came to one process"))
        spread = trees.predict(model, rows, ["tset"])
    assert spread.orderBy("_rid").toPandas().score.equals(together)
