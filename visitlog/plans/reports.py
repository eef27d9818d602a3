"""The six visitor-log reports, from record lines to stored results.

=================  ======  ===========================================  =======
report             width   key                                          result
=================  ======  ===========================================  =======
``visitor``        3       ``lower(last_first_mid)`` of the visitor     top 10
``visitee``        21      ``lower(last_first)`` of the host            top 10
``pair``           21      visitor key ``_&&_`` host key                top 10
``location``       22      ``lower(location)``; '' is never ranked      top 10
``month``          12      ``month-year`` label of the appointment      counts
``month_potus``    21      as ``month``, host first name exactly POTUS  counts
=================  ======  ===========================================  =======

Each report is one Spark plan: scan, split, filter, key, partial count,
shuffle, final count and, for rankings, a bounded top-k.  Stored rankings are
``key<TAB>n`` lines in ascending count order (the winner last); stored
monthly counts are the same lines in at most three files, each sorted by key
bytes.  Jobs that store results first check that their output folders do not
exist, then write the full count table once as text (through a staging
folder that also catches keys holding a tab) and rank from the stored table,
so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from visitlog.functions import keys as K
from visitlog.functions.fields import WIDTH_LOCATION, WIDTH_MONTH, WIDTH_VISITEE, WIDTH_VISITOR
from visitlog.operators.counting import count_by_key, drop_blank_keys, order_ranking, top_k
from visitlog.operators.visits import filter_min_fields, filter_visitee, parse_visits
from visitlog.sources import storage
from visitlog.sources.lines import record_lines
from visitlog.sources.tables import log_lines

HOST = "POTUS"


@dataclass(frozen=True)
class Report:
    name: str
    width: int
    key: Callable[[], Column]
    host: str | None = None
    ranked: bool = True
    rank_blank: bool = True


REPORTS: dict[str, Report] = {
    "visitor": Report("visitor", WIDTH_VISITOR, K.visitor_key),
    "visitee": Report("visitee", WIDTH_VISITEE, K.visitee_key),
    "pair": Report("pair", WIDTH_VISITEE, K.pair_key),
    "location": Report("location", WIDTH_LOCATION, K.location_key, rank_blank=False),
    "month": Report("month", WIDTH_MONTH, K.month_label, ranked=False),
    "month_potus": Report("month_potus", WIDTH_VISITEE, K.month_label, host=HOST, ranked=False),
}


def visits_of(log: DataFrame, keep_line: bool = False) -> DataFrame:
    """The visit table of a stored ``log_lines`` table (records only).

    With ``keep_line`` the record text stays as column ``line``.
    """
    records = record_lines(log)
    return parse_visits(records, keep=("file_name", "line_no", "line")) if keep_line else parse_visits(records)


def report_keys(visits: DataFrame, report: Report | str) -> DataFrame:
    """One ``key`` row per record the report counts."""
    report = REPORTS[report] if isinstance(report, str) else report
    kept = filter_min_fields(visits, report.width)
    if report.host is not None:
        kept = filter_visitee(kept, report.host)
    return kept.select(report.key().alias("key"))


def report_counts(visits: DataFrame, report: Report | str) -> DataFrame:
    """The full count table of a report: ``key, n``."""
    return count_by_key(report_keys(visits, report))


def ranking_of(counts: DataFrame, report: Report | str, k: int = 10) -> DataFrame:
    """The ``k`` winners of a count table, largest first."""
    report = REPORTS[report] if isinstance(report, str) else report
    ranked = counts if report.rank_blank else drop_blank_keys(counts)
    return top_k(ranked, k)


def report_result(visits: DataFrame, report: Report | str, k: int = 10) -> DataFrame:
    """What a report returns: its ranking, or its full monthly counts."""
    report = REPORTS[report] if isinstance(report, str) else report
    counts = report_counts(visits, report)
    return ranking_of(counts, report, k) if report.ranked else counts


def store_report(
    spark: SparkSession, visits: DataFrame, report: Report | str, output: str, counts_dir: str | None = None, k: int = 10, work_dir: str | None = None
) -> DataFrame:
    """Run a report and store it; returns the stored rows read back.

    Rankings also store the full count table in ``counts_dir`` (default: a
    fresh folder in the checkpoint directory).  The count table is written
    once, as text, into a staging folder (in ``work_dir`` if given) split by whether a key holds a tab;
    a key with a tab (which would make the text ambiguous) fails the job and
    the staging folder is removed, so nothing is written to the outputs.
    Otherwise the staged text is moved into place by a rename (metadata
    only), and the ranking is read from it.  Existing outputs are errors
    raised before any work.
    """
    report = REPORTS[report] if isinstance(report, str) else report
    if report.ranked and counts_dir is None:
        counts_dir = storage.fresh_dir(spark, f"{report.name}-counts")
    storage.require_absent(spark, *[p for p in (output, counts_dir) if p])
    counts = report_counts(visits, report)
    staged = storage.stage_count_text(
        counts, f"{work_dir}/stage" if work_dir else storage.fresh_dir(spark, f"{report.name}-count-stage"), files=None if report.ranked else 3
    )
    storage.publish_staged(spark, staged, counts_dir if report.ranked else output)
    if report.ranked:
        stored = storage.read_key_count_text(spark, counts_dir)
        ranking = order_ranking(ranking_of(stored, report, k)).coalesce(1)
        storage.write_key_count_text(ranking, output, checked=True)
    return storage.read_key_count_text(spark, output)


def _stored(spark: SparkSession, tables_dir: str, report: str, out_dir: str | None, name: str) -> DataFrame:
    out_dir = out_dir or storage.fresh_dir(spark, name)
    visits = visits_of(log_lines(spark, tables_dir))
    return store_report(spark, visits, report, f"{out_dir}/result", f"{out_dir}/counts" if REPORTS[report].ranked else None)


def top_visitors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most frequent visitors over all release files, stored as a ranking."""
    return _stored(spark, tables_dir, "visitor", out_dir, "top_visitors")


def top_visitees(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most visited hosts over all release files, stored as a ranking."""
    return _stored(spark, tables_dir, "visitee", out_dir, "top_visitees")


def top_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten most frequent directed visitor-host pairs, stored as a ranking."""
    return _stored(spark, tables_dir, "pair", out_dir, "top_pairs")


def top_locations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten meeting locations with the most visit records, stored as a ranking."""
    return _stored(spark, tables_dir, "location", out_dir, "top_locations")


def monthly_visits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visit records per appointment month label, stored as sorted count files."""
    return _stored(spark, tables_dir, "month", out_dir, "monthly_visits")


def monthly_visits_to(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visit records per month label for the host named POTUS, stored as count files."""
    return _stored(spark, tables_dir, "month_potus", out_dir, "monthly_visits_to")


def _counts(spark: SparkSession, tables_dir: str, report: str) -> DataFrame:
    return report_counts(visits_of(log_lines(spark, tables_dir)), report)


def visitor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full per-visitor record counts behind the visitor ranking."""
    return _counts(spark, tables_dir, "visitor")


def visitee_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full per-host record counts behind the host ranking; a blank host is ``_``."""
    return _counts(spark, tables_dir, "visitee")


def pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full per visitor-host pair record counts (high cardinality)."""
    return _counts(spark, tables_dir, "pair")


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full per-location record counts, the empty location included."""
    return _counts(spark, tables_dir, "location")
