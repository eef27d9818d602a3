"""Date-based jobs give the same answer whatever the session time zone."""

from __future__ import annotations

import pytest
from conftest import normalise, tables

from visitlog.plans import activity, profiles
from visitlog.streaming.incremental import file_batches
from visitlog.sources.tables import log_lines


@pytest.mark.parametrize(
    "job",
    [profiles.late_record_profile, activity.visits_by_weekday, activity.monthly_series, activity.visitor_activity_span],
)
def test_same_result_in_other_zone(spark, job):
    where = tables("sf0.01")
    before = normalise(job(spark, where).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = normalise(job(spark, where).collect())
        batches = sorted((r.file_name, r.batch) for r in file_batches(log_lines(spark, where)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert batches == sorted((r.file_name, r.batch) for r in file_batches(log_lines(spark, where)).collect())
