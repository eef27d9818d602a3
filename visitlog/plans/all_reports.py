"""All six reports from one pass over the records."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.operators.counting import count_by_key, drop_blank_keys, top_k_per_group
from visitlog.operators.visits import parse_visits
from visitlog.plans.releases import scan_zip_logs, staged_records
from visitlog.plans.reports import REPORTS, Report
from visitlog.sources import storage
from visitlog.sources.lines import scan_logs, union_logs
from visitlog.sources.tables import archives, log_lines

#: File names that don't end in .zip, as a Hadoop glob pattern.
NOT_ZIPPED = "{*[!p],*[!i]p,*[!z]ip,*[!.]zip,p,ip,zip}"
RANKINGS = [name for name, report in REPORTS.items() if report.ranked]


def all_report_counts(visits: DataFrame) -> DataFrame:
    """The full count tables of all reports in one: ``report, key, n``."""

    def entry(report: Report) -> Column:
        counts = F.col("n_fields") >= report.width
        if report.host is not None:
            counts = counts & (F.col("visitee_first") == report.host)
        return F.when(counts, F.struct(F.lit(report.name).alias("report"), report.key().alias("key")))

    entries = F.array_compact(F.array(*[entry(report) for report in REPORTS.values()]))
    return count_by_key(visits.select(F.inline(entries)), ["report", "key"])


def _write_text(rows: DataFrame, folder: str) -> None:
    """``key<TAB>n`` lines in one subfolder ``report=<name>`` for each report."""
    text = rows.select("report", F.concat_ws("\t", "key", F.col("n").cast("string")).alias("value"))
    text.write.partitionBy("report").option("lineSep", "\n").text(folder)


def store_all_reports(records: DataFrame, counts_dir: str, output: str) -> DataFrame:
    """Run all reports over record lines and store them; returns ``report, key, n`` read back from ``output``.

    ``counts_dir`` gets the full count tables of the four rankings, ``output``
    the rankings, smallest count first, and the monthly counts by key.  Fails
    before any work if one of the folders exists, and before writing to them
    if a key holds a tab.
    """
    spark = records.sparkSession
    storage.require_absent(spark, counts_dir, output)
    work = f"{output.rstrip('/')}-work-{uuid.uuid4().hex[:12]}"
    try:
        all_report_counts(parse_visits(records.select("line"))).write.parquet(work)
        counts = spark.read.schema("report string, key string, n bigint").parquet(work)
        if not counts.where(F.col("key").contains("\t")).isEmpty():
            raise ValueError("a key holds a tab; nothing written")
        ranked = F.col("report").isin(RANKINGS)
        _write_text(counts.where(ranked), counts_dir)
        results = top_k_per_group(drop_blank_keys(counts.where(ranked)), "report").union(counts.where(~ranked))
        in_order = [F.col("report"), F.when(ranked, F.col("n")), F.when(~ranked, F.col("key")), F.col("key").desc()]
        _write_text(results.repartition("report").sortWithinPartitions(*in_order), output)
    finally:
        storage.delete_own(spark, work)
    stored = spark.read.schema("value string, report string").option("lineSep", "\n").text(output)
    return stored.select(
        "report", F.substring_index("value", "\t", 1).alias("key"), F.substring_index("value", "\t", -1).cast("bigint").alias("n")
    )


def run_all_reports_on_files(spark: SparkSession, inputs: Sequence[str] | str, counts_dir: str, output: str) -> DataFrame:
    """All reports over the text files and ``.zip`` archives in the ``inputs`` folders."""
    plain = scan_logs(spark, inputs, NOT_ZIPPED)
    return store_all_reports(union_logs(plain.select("line"), scan_zip_logs(spark, inputs).select("line")), counts_dir, output)


def run_all_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All reports over the stored plain and zipped releases."""
    out_dir = out_dir or storage.fresh_dir(spark, "all-reports")
    return store_all_reports(staged_records(log_lines(spark, tables_dir), archives(spark, tables_dir)), f"{out_dir}/counts", f"{out_dir}/result")
