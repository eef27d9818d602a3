"""Every job with an exact answer against its independent DuckDB statement."""

from __future__ import annotations

import pytest
from conftest import duck_rows, normalise, tables

from visitlog.plans import activity, breakdowns, people, profiles, releases, reports, saved, stays
from visitlog.plans import reference_sql as sql

CASES = {
    "top_visitors": (reports.top_visitors, sql.TOP_VISITORS),
    "top_visitees": (reports.top_visitees, sql.TOP_VISITEES),
    "top_pairs": (reports.top_pairs, sql.TOP_PAIRS),
    "top_locations": (reports.top_locations, sql.TOP_LOCATIONS),
    "monthly_visits": (reports.monthly_visits, sql.MONTHLY_VISITS),
    "monthly_visits_to": (reports.monthly_visits_to, sql.MONTHLY_VISITS_TO),
    "visitor_counts": (reports.visitor_counts, sql.VISITOR_COUNTS),
    "visitee_counts": (reports.visitee_counts, sql.VISITEE_COUNTS),
    "pair_counts": (reports.pair_counts, sql.PAIR_COUNTS),
    "location_counts": (reports.location_counts, sql.LOCATION_COUNTS),
    "top_visitors_per_month": (breakdowns.top_visitors_per_month, sql.TOP_VISITORS_PER_MONTH),
    "top_visitees_per_month": (breakdowns.top_visitees_per_month, sql.TOP_VISITEES_PER_MONTH),
    "top_locations_per_month": (breakdowns.top_locations_per_month, sql.TOP_LOCATIONS_PER_MONTH),
    "top_visitees_per_location": (breakdowns.top_visitees_per_location, sql.TOP_VISITEES_PER_LOCATION),
    "top_visitors_per_visitee": (breakdowns.top_visitors_per_visitee, sql.TOP_VISITORS_PER_VISITEE),
    "top_visitors_of_potus": (breakdowns.top_visitors_of_potus, sql.TOP_VISITORS_OF_POTUS),
    "top_locations_of_potus": (breakdowns.top_locations_of_potus, sql.TOP_LOCATIONS_OF_POTUS),
    "monthly_visits_by_visitee": (breakdowns.monthly_visits_by_visitee, sql.MONTHLY_VISITS_BY_VISITEE),
    "monthly_visits_by_location": (breakdowns.monthly_visits_by_location, sql.MONTHLY_VISITS_BY_LOCATION),
    "scan_lines": (profiles.scan_lines, sql.SCAN_LINES),
    "scan_logs": (profiles.scan_logs, sql.SCAN_LOGS),
    "count_records": (profiles.count_records, sql.COUNT_RECORDS),
    "parse_visits": (profiles.parse_visits_table, sql.PARSE_VISITS),
    "line_width_profile": (profiles.line_width_profile, sql.LINE_WIDTH_PROFILE),
    "release_file_profile": (profiles.release_file_profile, sql.RELEASE_FILE_PROFILE),
    "quarantine_short_records": (profiles.quarantine_short_records, sql.QUARANTINE_SHORT_RECORDS),
    "unmatched_appointment_starts": (profiles.unmatched_appointment_starts, sql.UNMATCHED_APPOINTMENT_STARTS),
    "duplicate_records": (profiles.duplicate_records, sql.DUPLICATE_RECORDS),
    "release_overlap": (profiles.release_overlap, sql.RELEASE_OVERLAP),
    "visitor_key_variants": (profiles.visitor_key_variants, sql.VISITOR_KEY_VARIANTS),
    "host_filter_near_misses": (profiles.host_filter_near_misses, sql.HOST_FILTER_NEAR_MISSES),
    "late_record_profile": (profiles.late_record_profile, sql.LATE_RECORD_PROFILE),
    "monthly_series": (activity.monthly_series, sql.MONTHLY_SERIES),
    "rolling_quarter_visits": (activity.rolling_quarter_visits, sql.ROLLING_QUARTER_VISITS),
    "visitor_activity_span": (activity.visitor_activity_span, sql.VISITOR_ACTIVITY_SPAN),
    "visits_per_visitor_histogram": (activity.visits_per_visitor_histogram, sql.VISITS_PER_VISITOR_HISTOGRAM),
    "distinct_visitors_per_month": (activity.distinct_visitors_per_month, sql.DISTINCT_VISITORS_PER_MONTH),
    "monthly_visits_deduplicated": (activity.monthly_visits_deduplicated, sql.MONTHLY_VISITS_DEDUPLICATED),
    "validate_saved_counts": (saved.validate_saved_counts, sql.VALIDATE_SAVED_COUNTS),
    "load_saved_counts": (saved.load_saved_counts, sql.LOAD_SAVED_COUNTS),
    "rank_saved_counts": (saved.rank_saved_counts, sql.RANK_SAVED_COUNTS),
    "merge_visitor_totals": (saved.merge_visitor_totals, sql.MERGE_VISITOR_TOTALS),
    "export_release_files": (releases.export_release_files, sql.EXPORT_RELEASE_FILES),
    "visits_by_weekday": (activity.visits_by_weekday, sql.VISITS_BY_WEEKDAY),
    "visits_by_hour": (activity.visits_by_hour, sql.VISITS_BY_HOUR),
    "host_visitor_concentration": (breakdowns.host_visitor_concentration, sql.HOST_VISITOR_CONCENTRATION),
    "visitor_return_intervals": (activity.visitor_return_intervals, sql.VISITOR_RETURN_INTERVALS),
    "top_hosts_per_visitor": (breakdowns.top_hosts_per_visitor, sql.TOP_HOSTS_PER_VISITOR),
    "cancelled_appointments_by_month": (activity.cancelled_appointments_by_month, sql.CANCELLED_APPOINTMENTS_BY_MONTH),
    "related_hosts": (people.related_hosts, sql.RELATED_HOSTS),
    "visitors_who_host": (people.visitors_who_host, sql.VISITORS_WHO_HOST),
    "daily_peak_occupancy": (stays.daily_peak_occupancy, sql.DAILY_PEAK_OCCUPANCY),
    "typed_visits": (stays.typed_visits, sql.TYPED_VISITS),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    job, statement = CASES[name]
    where = tables(scale)
    df = job(spark, where)
    cols, want = duck_rows(where, statement)
    assert df.columns == cols
    assert normalise(df.collect()) == normalise(want)
