"""Connected components by iterated minimum-label propagation.

Every node starts labelled with itself.  Each round, a node takes the
smallest label among itself and its neighbours, then jumps to the label of
its label (labels are node names, and a label always names a node of the
same component, so the jump only shortens chains).  Rounds repeat until no
label changes; the final label is the smallest node of the component.

Each round is two joins and a partial-aggregated minimum.  The links are
written once, with each node linked to itself, and every round reads them
again: a hub node with a huge neighbourhood is then an ordinary skewed join
key, whose partition adaptive execution splits.  Labels are written out every
round so the plan never grows and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.sources.storage import delete_own, materialize, source_path


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every node touched by ``edges`` (undirected)."""
    a, b = F.col(src).alias("a"), F.col(dst).alias("b")
    directions = F.array(F.struct(a, b), F.struct(b.alias("a"), a.alias("b")))
    both = materialize(edges.select(F.inline(directions)).distinct(), "cc-links")
    nodes = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    labels = materialize(nodes.select("node", F.least("node", "least").alias("label")), "cc-labels")
    spark = edges.sparkSession
    links_dir, labels_dir = source_path(both), source_path(labels)
    while True:
        offered = both.join(labels.select(F.col("node").alias("a"), "label"), "a").select(
            F.col("b").alias("node"), F.col("label").alias("offer")
        )
        lowest = offered.groupBy("node").agg(F.min("offer").alias("offer"))
        best = labels.join(lowest, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )
        hop = best.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = best.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("hop", "label")).alias("label"), "old"
        )
        jumped = materialize(jumped.withColumn("changed", F.col("label") != F.col("old")), "cc-labels")
        if labels_dir:
            delete_own(spark, labels_dir)
        labels_dir = source_path(jumped)
        if jumped.where(F.col("changed")).limit(1).count() == 0:
            if links_dir:
                delete_own(spark, links_dir)
            return jumped.select("node", F.col("label").alias("component"))
        labels = jumped.select("node", "label")
