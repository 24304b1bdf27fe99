"""Saved models judge new points as they judge sites."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sitelens.plans import personas
from sitelens.plans.features import CORE_FEATURES, core_table
from sitelens.session import latest_model


def test_saved_personas_assign_sites_like_the_fit(spark, sf0001):
    fitted = personas.fit_personas(spark, sf0001).toPandas().set_index(["source", "source_id"]).sort_index()
    saved = spark.read.parquet(latest_model(spark, "personas", sf0001))
    again = personas.assign_saved_personas(core_table(spark, sf0001), saved).where("persona is not null").toPandas().set_index(["source", "source_id"]).sort_index()
    distances = [f"d{k}" for k in range(saved.select("persona").distinct().count())]
    assert len(again) == len(fitted) and (again.persona == fitted.persona).all()
    assert np.abs(again[distances] - fitted[distances]).to_numpy().max() < 1e-9
    missing = core_table(spark, sf0001).limit(1).withColumn(CORE_FEATURES[0], F.lit(None).cast("double"))
    assert personas.assign_saved_personas(missing, saved).select("persona").first()[0] is None
    assert latest_model(spark, "personas", "/no/such/root") is None
