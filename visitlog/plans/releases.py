"""Release files as files: export, archive ingest, staging, and the report runner.

Releases arrive as folders of plain text files and as ZIP archives.  These
jobs move between files and tables:

* :func:`export_release_files` writes the stored lines back out, one text
  file per release, byte-for-byte as they were stored;
* :func:`ingest_release_archives` expands ZIP archives into line rows;
* :func:`stage_all_releases` unions plain and zipped releases into one record
  table every report can read;
* :func:`run_report` is the command-line entry: one named report from a set of
  input folders to its stored output.
"""

from __future__ import annotations

from collections.abc import Sequence
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions.fields import strip_final_cr
from visitlog.operators.visits import parse_visits
from visitlog.plans.reports import REPORTS, store_report
from visitlog.sources import storage
from visitlog.sources.archives import archive_lines, archive_members, read_archive_files
from visitlog.sources.lines import record_lines, scan_logs
from visitlog.sources.tables import archives, log_lines

# Command-line applications and their numbered report selectors.
APPLICATIONS = {
    "Top10": {"0": "visitor", "1": "visitee", "2": "pair", "3": "location"},
    "MonthlyDist": {"0": "month", "1": "month_potus"},
}


def write_release_files(log: DataFrame, folder: str) -> DataFrame:
    """Write each release's lines, in ``line_no`` order, to ``folder/<file_name>``.

    Each file's rows are gathered into one task (a file is written
    sequentially), sorted by position and written by Spark's text sink; the
    per-file output is then renamed to the file's own name.  Returns
    ``file_name, n_lines, n_bytes``.  Fails before writing if a target exists.
    """
    spark = log.sparkSession
    storage.require_absent(spark, folder)
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:12]}"
    (
        log.select("file_name", "line_no", "line")
        .repartition("file_name")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.partitionBy("file_name")
        .option("lineSep", "\n")
        .text(staging)
    )
    moves = []
    for path in storage.list_files(spark, staging):
        parent, name = path.rsplit("/", 2)[-2:]
        if not parent.startswith("file_name=") or not name.startswith("part-"):
            continue
        moves.append((path, f"{folder}/{unquote(parent[len('file_name='):])}"))
    targets = [dst for _, dst in moves]
    if len(set(targets)) != len(targets):
        raise RuntimeError("a release file was written as more than one part")
    storage.require_absent(spark, *targets)
    storage.rename_all(spark, moves)
    storage.delete_own(spark, staging)
    return log.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(F.octet_length("line") + 1).cast("bigint").alias("n_bytes")
    )


def export_release_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every stored release back out as a text file; returns a per-file summary."""
    folder = f"{out_dir or storage.fresh_dir(spark, 'release-files')}/releases"
    return write_release_files(log_lines(spark, tables_dir), folder)


def archive_records(arch: DataFrame) -> DataFrame:
    """Record lines of archive members: ``archive_name, member, line_no, line``.

    Drops each member's line 0; a final ``\\r`` is removed; blank lines stay.
    """
    lines = archive_lines(arch)
    return lines.where(F.col("line_no") > 0).select(
        "archive_name", "member", "line_no", strip_final_cr("line").alias("line")
    )


def ingest_release_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expand every archive into line rows and store them as a table."""
    target = f"{out_dir or storage.fresh_dir(spark, 'archive-lines')}/archive_lines"
    storage.require_absent(spark, target)
    archive_records(archives(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def archive_member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive member: kind, size, and for logs lines, blanks and line endings."""
    members = archive_members(archives(spark, tables_dir)).where(~F.col("is_dir"))
    return members.drop("is_dir")


def scan_zip_logs(spark: SparkSession, paths) -> DataFrame:
    """Record lines of every log member of the ZIP files under ``paths``.

    ``file_name`` is the member path; each member's first line is dropped,
    blank lines stay; ``__MACOSX/`` entries are not logs.
    """
    records = archive_records(read_archive_files(spark, paths))
    return records.select(F.col("member").alias("file_name"), "line_no", "line")


def staged_records(log: DataFrame, arch: DataFrame) -> DataFrame:
    """Records of plain and zipped releases together, with their ``source``.

    ``source`` is ``log_lines`` for plain files and the archive name for
    members.  Duplicates across and within sources are kept.
    """
    plain = record_lines(log).withColumn("source", F.lit("log_lines"))
    zipped = (
        archive_records(arch)
        .where(F.col("line") != "")
        .select(F.col("member").alias("file_name"), "line_no", "line", F.col("archive_name").alias("source"))
    )
    return plain.unionByName(zipped)


def stage_all_releases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store every record of every release in one Parquet table; returns it."""
    target = f"{out_dir or storage.fresh_dir(spark, 'staged')}/records"
    storage.require_absent(spark, target)
    staged_records(log_lines(spark, tables_dir), archives(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target).select("file_name", "line_no", "line")


def monthly_visits_to_all_releases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly POTUS counts over plain and zipped releases, stored as sorted count files."""
    out_dir = out_dir or storage.fresh_dir(spark, "monthly-to-all")
    records = staged_records(log_lines(spark, tables_dir), archives(spark, tables_dir))
    return store_report(spark, parse_visits(records.select("line")), "month_potus", f"{out_dir}/result")


def resolve_report(application: str, selector: str) -> str:
    """The report a command line names; unknown applications or selectors are errors."""
    try:
        return APPLICATIONS[application][str(selector)]
    except KeyError:
        raise ValueError(f"unknown application/selector: {application} {selector}") from None


def run_report(
    spark: SparkSession,
    application: str,
    selector: str,
    inputs: Sequence[str] | str,
    output: str,
    counts_dir: str | None = None,
) -> DataFrame:
    """Run one named report over every file of ``inputs`` and store it at ``output``.

    The application and selector are checked before any input is read.
    Rankings also store their full count table in ``counts_dir``, if one is
    given.  Intermediate files stay next to the output until the end.
    """
    report = resolve_report(application, selector)
    storage.require_absent(spark, *[p for p in (output, counts_dir) if p])
    visits = parse_visits(scan_logs(spark, inputs).select("line"))
    work = f"{output.rstrip('/')}-work-{uuid.uuid4().hex[:12]}"
    try:
        return store_report(spark, visits, REPORTS[report], output, counts_dir or f"{work}/counts", work_dir=work)
    finally:
        storage.delete_own(spark, work)
