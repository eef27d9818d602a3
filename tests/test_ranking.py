"""Count-table operators: cut-off, ties, blank keys, per-group limits, sharding."""

from __future__ import annotations

from pyspark.sql import functions as F

from visitlog.operators.counting import (
    drop_blank_keys,
    order_ranking,
    sort_counts_by_key,
    top_k,
    top_k_per_group,
)


def test_cut_off_tie_and_blank_key(spark):
    rows = [(f"k{i:02d}", i) for i in range(1, 13)] + [("tie", 3), ("", 99)]
    counts = spark.createDataFrame(rows, "key string, n bigint")
    got = [r.key for r in order_ranking(top_k(drop_blank_keys(counts))).collect()]
    assert got == [f"k{i:02d}" for i in range(3, 13)]


def test_empty_input_keeps_schema(spark):
    counts = spark.createDataFrame([], "key string, n bigint")
    out = top_k(counts)
    assert out.count() == 0 and out.schema == counts.schema


def test_top_k_per_group_matches_brute_force(spark):
    rows = [(g, f"k{i}", (i * 7 + len(g)) % 5 + 1) for g in ["a", "b", "hot"] for i in range(30)]
    rows += [("hot", f"x{i}", 1) for i in range(500)]
    df = spark.createDataFrame(rows, "grp string, key string, n bigint")
    got = {(r.grp, r.key) for r in top_k_per_group(df, "grp", 10).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        ranked = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:10]
        want |= {(r[0], r[1]) for r in ranked}
    assert got == want


def test_sharded_sort_one_file(spark):
    counts = spark.createDataFrame([("2-2013", 1), ("NULL-NULL", 2), ("10-2013", 3)], "key string, n bigint")
    assert [r.key for r in sort_counts_by_key(counts, 1).collect()] == ["10-2013", "2-2013", "NULL-NULL"]


def test_top_k_plans_bounded_sort(spark):
    counts = spark.range(1000).select(F.col("id").cast("string").alias("key"), F.col("id").alias("n"))
    plan = top_k(counts)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
