"""Plan shapes of the reports and the counting laws they must obey."""

from __future__ import annotations

import pytest
from conftest import tables
from pyspark.sql import functions as F

from visitlog.plans.reports import REPORTS, ranking_of, report_counts, report_keys, report_result, visits_of
from visitlog.sources.tables import log_lines


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def visits(spark):
    return visits_of(log_lines(spark, tables("sf0.01")))


@pytest.mark.parametrize("report", list(REPORTS))
def test_one_shuffle_no_python(visits, report):
    plan = executed(report_result(visits, report))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    if REPORTS[report].ranked:
        assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("report", list(REPORTS))
def test_counts_add_up(visits, report):
    rep = REPORTS[report]
    total = report_counts(visits, report).agg(F.sum("n")).first()[0]
    kept = visits.where(F.col("n_fields") >= rep.width)
    if rep.host:
        kept = kept.where(F.col("visitee_first") == rep.host)
    assert total == kept.count() == report_keys(visits, report).count()


@pytest.mark.parametrize("report", ["visitor", "visitee", "pair", "location"])
def test_no_excluded_key_outranks_a_winner(visits, report):
    counts = report_counts(visits, report)
    winners = {r.key: r.n for r in ranking_of(counts, report).collect()}
    assert len(winners) == min(10, counts.where(F.col("key") != "").count() if report == "location" else counts.count())
    weakest = min(winners.values())
    for r in counts.collect():
        if r.key in winners or (report == "location" and r.key == ""):
            continue
        assert r.n < weakest or (r.n == weakest and r.key > max(k for k, n in winners.items() if n == weakest))
