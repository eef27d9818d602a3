"""A hub's links are spread over several tasks when components are searched."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitlog.operators.graph import connected_components


def test_hub_join_is_split(spark):
    # made-up graph: one hub linked to 60,000 nodes, and 4,000 separate pairs
    hub = spark.range(1, 60_001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    pairs = spark.range(100_000, 104_000).select(F.col("id").alias("src"), (F.col("id") + 100_000).alias("dst"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    seen: list[str] = []
    tracker = spark.sparkContext.statusTracker()
    for key, value in settings.items():
        spark.conf.set(key, value)
    spark.sparkContext.setJobGroup("components", "hub test")
    try:
        found = connected_components(hub.unionByName(pairs))
        assert found.where(F.col("component") == 0).count() == 60_001
        assert found.select("component").distinct().count() == 4_001
        jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("components")]
        seen = [tracker.getStageInfo(s) for job in jobs if job for s in job.stageIds]
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    # Without a split, no stage after a shuffle has more tasks than there are shuffle partitions.
    assert max(stage.numTasks for stage in seen if stage) > int(spark.conf.get("spark.sql.shuffle.partitions"))
