"""Saved count tables: line validation, run acceptance, ranking and merging."""

from __future__ import annotations

import datetime

from visitlog.plans.saved import ranked_saved_counts, visitor_totals
from visitlog.sources.saved_counts import accepted_lines, checked_lines, damaged_lines, rejected_runs

WHEN = datetime.datetime(2014, 1, 1)

# made-up stored lines: run 1 is clean, run 2 has every kind of damage, run 3 repeats a shard
LINES = [
    (1, "visitor", "part-r-00000", 0, "doe_jan_a\t5"),
    (1, "visitor", "part-r-00000", 1, "\t17"),
    (1, "visitor", "part-r-00001", 0, "big\t3000000000"),
    (1, "visitor", "part-r-00001", 1, "east--wing\t-2"),
    (2, "location", "part-r-00000", 0, ""),
    (2, "location", "part-r-00000", 1, "no tab here"),
    (2, "location", "part-r-00000", 2, "a\tb\t3"),
    (2, "location", "part-r-00000", 3, "k\t12x"),
    (2, "location", "part-r-00000", 4, "k\t99999999999999999999"),
    (2, "location", "part-r-00000", 5, "k\t+5"),
    (2, "location", "part-r-00001", 0, "fine\t1"),
    (3, "visitor", "part-r-00000", 0, "doe_jan_a\t2"),
    (3, "visitor", "part-r-00000", 0, "doe_jan_a\t2"),
    (3, "visitor", "part-r-00000", 1, "roe_sam_\t2"),
]


def frame(spark):
    return spark.createDataFrame(
        [(*row, WHEN) for row in LINES],
        "run_id bigint, report string, shard string, line_no int, line string, written_at timestamp",
    )


def test_reasons(spark):
    got = {(r.run_id, r.line_no): r.reason for r in damaged_lines(checked_lines(frame(spark))).collect()}
    assert got == {
        (2, 0): "blank",
        (2, 1): "no_tab",
        (2, 2): "extra_tab",
        (2, 3): "bad_count",
        (2, 4): "bad_count",
        (2, 5): "bad_count",
    }


def test_runs_accepted_whole(spark):
    checked = checked_lines(frame(spark))
    rows = accepted_lines(checked).collect()
    assert {r.run_id for r in rows} == {1, 3}
    assert len(rows) == 6
    assert {(r.key, r.n) for r in rows if r.run_id == 1} == {("doe_jan_a", 5), ("", 17), ("big", 3000000000), ("east--wing", -2)}
    rejected = rejected_runs(checked).collect()
    assert [(r.run_id, r.shard, r.line_no, r.reason) for r in rejected] == [(2, "part-r-00000", 0, "blank")]


def test_ranking_and_merge(spark):
    accepted = accepted_lines(checked_lines(frame(spark)))
    ranked = {(r.run_id, r.key): r.n for r in ranked_saved_counts(accepted).collect()}
    assert ranked == {(1, "big"): 3000000000, (1, "doe_jan_a"): 5, (1, "east--wing"): -2, (3, "doe_jan_a"): 2, (3, "roe_sam_"): 2}
    fresh = spark.createDataFrame([("doe_jan_a", 1), ("new_key_", 4)], "key string, n bigint")
    totals = {r.key: r.n for r in visitor_totals(accepted, fresh).collect()}
    assert totals == {"doe_jan_a": 8, "": 17, "big": 3000000000, "east--wing": -2, "roe_sam_": 2, "new_key_": 4}


def test_rows_written_at_different_times_all_count(spark):
    later = frame(spark).where("run_id = 3 AND line_no = 1").selectExpr("* EXCEPT (written_at)", "written_at + INTERVAL 1 DAY AS written_at")
    accepted = accepted_lines(checked_lines(frame(spark).union(later).union(later)))
    assert sorted((r.key, r.n) for r in accepted.where("run_id = 3").collect()) == [("doe_jan_a", 2), ("roe_sam_", 2), ("roe_sam_", 2)]
