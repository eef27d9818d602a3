"""SQL over the registered views gives the same answers as the jobs."""

from __future__ import annotations

from conftest import tables

from visitlog.plans import reports
from visitlog.plans.views import register_views


def test_sql_over_views_matches_reports(spark):
    where = tables("sf0.01")
    assert register_views(spark, where, prefix="t_") == ["t_log_records", "t_visits", "t_visit_keys"]
    top = spark.sql(
        "SELECT visitee_key AS key, count(*) AS n FROM t_visit_keys WHERE n_fields >= 21 "
        "GROUP BY 1 ORDER BY n DESC, key LIMIT 10"
    )
    assert {r.key: r.n for r in top.collect()} == {
        r.key: r.n for r in reports.report_result(reports.visits_of(spark.read.parquet(f"{where}/log_lines.parquet")), "visitee").collect()
    }
    months = spark.sql("SELECT month_label AS key, count(*) AS n FROM t_visit_keys WHERE n_fields >= 12 GROUP BY 1")
    assert {r.key: r.n for r in months.collect()} == {r.key: r.n for r in reports.monthly_visits(spark, where).collect()}
    plan = months._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("split(") == 1
