"""Connected components of an edge table.

Min-label propagation with pointer jumping: every round each node takes the
smallest label among itself and its neighbours, then jumps to its label's
label.  Jumping halves chain lengths, so long chains of dense cells (one
district spanning a whole corridor) converge in a logarithmic number of
rounds rather than one round per hop.  Labels are written to the shared
folder each round and read back, so lineage stays short, a lost executor
only recomputes one round, and Spark sizes each round by its files.  (A
checkpoint keeps the size estimated for its joins, a product that would be
raised to a higher power each round and fill the driver's memory.)

Node ids may be any orderable type (longs or structs); a component's label
is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import write_stage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction is enough).  Returns (id, label).  Rounds go on until no label changes.
    """
    spark = nodes.sparkSession
    und = write_stage(edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).where(
        F.col("src") != F.col("dst")).distinct(), spark, "component-edges")
    labels = write_stage(nodes.select("id", F.col("id").alias("label")).distinct(), spark, "component-labels")
    while True:
        nb = und.join(labels.withColumnRenamed("id", "dst").withColumnRenamed("label", "_nl"), "dst", "inner").groupBy(
            F.col("src").alias("id")).agg(F.min("_nl").alias("_m"))
        prop = labels.join(nb, "id", "left").select("id", F.least(F.col("label"), F.coalesce(F.col("_m"), F.col("label"))).alias("label"))
        hop = prop.alias("a").join(prop.alias("b"), F.col("a.label") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        new = write_stage(hop, spark, "component-labels")
        changed = new.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
