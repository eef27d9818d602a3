"""Approximate jobs checked against exact answers and their stated bounds."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from conftest import tables

from visitlog.plans import estimates, reports
from visitlog.plans.reports import report_counts, report_keys, visits_of
from visitlog.sources.tables import log_lines


def exact(spark, where, report):
    return {r.key: r.n for r in report_counts(visits_of(log_lines(spark, where)), report).collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,job", [("visitor", estimates.approx_top_visitors), ("pair", estimates.approx_top_pairs)])
def test_approx_top_bounds(spark, scale, report, job):
    where = tables(scale)
    true = exact(spark, where, report)
    total = sum(true.values())
    tenth = sorted(true.values(), reverse=True)[9] if len(true) >= 10 else 0
    slack = 0.001 * total
    got = {r.key: r.n_est for r in job(spark, where).collect()}
    assert len(got) <= 10
    for key, est in got.items():
        assert true[key] <= est <= true[key] + slack
        assert true[key] >= tenth - slack
    for key, n in true.items():
        if n > tenth + slack:
            assert key in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_pairs(spark, scale):
    where = tables(scale)
    true = len(exact(spark, where, "pair"))
    est = estimates.approx_distinct_pairs(spark, where).first().est_pairs
    assert abs(est - true) <= 0.02 * true


def test_approx_distinct_visitors_per_month(spark):
    where = tables("sf0.01")
    visits = visits_of(log_lines(spark, where))
    from visitlog.functions import keys as K
    from visitlog.operators.visits import filter_min_fields

    pairs = filter_min_fields(visits, 12).select(K.month_label().alias("m"), K.visitor_key().alias("v")).distinct()
    true = Counter(r.m for r in pairs.collect())
    got = {r.key: r.est_visitors for r in estimates.approx_distinct_visitors_per_month(spark, where).collect()}
    assert set(got) == set(true)
    for m, n in true.items():
        assert abs(got[m] - n) <= 0.05 * n


def test_approx_quantiles(spark):
    where = tables("sf0.01")
    counts = sorted(exact(spark, where, "visitor").values())
    k = len(counts)
    for row in estimates.approx_visits_per_visitor_quantiles(spark, where).collect():
        at_most = sum(1 for c in counts if c <= row.n) / k
        below = sum(1 for c in counts if c < row.n) / k
        assert row.n in counts
        assert at_most >= row.q - 0.01
        assert below <= row.q + 0.01


def test_sketch_top_needs_no_count_table(spark):
    keys = report_keys(visits_of(log_lines(spark, tables("sf0.001"))), "visitor")
    from visitlog.operators.sketches import approx_top_k

    plan = approx_top_k(keys)._jdf.queryExecution().executedPlan().toString()
    shuffled_by = re.findall(r"hashpartitioning\((\w+)", plan)
    assert "approx_top_k" in plan and set(shuffled_by) == {"task_group"}  # sketches move, keys do not
    assert reports.REPORTS["visitor"].width == 3
