"""Connected components over many rounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitelens.operators.components import connected_components


def test_long_chain_is_one_component_and_rounds_stay_small(spark):
    order = spark.range(200).select((F.col("id") * 77 % 200).alias("src"), ((F.col("id") + 1) * 77 % 200).alias("dst")).where("src <> 123")
    labels = connected_components(spark.range(201), order)
    assert {(r.id, r.label) for r in labels.collect()} == {(i, 0) for i in range(200)} | {(200, 200)}
    # the size that Spark expects must not grow from round to round
    assert int(labels._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().__str__()) < 1_000_000
