"""Input validation and data-quality views of the release files.

These jobs make visible what the reports silently skip or merge: short
records, unmatched dates, repeated records, overlapping releases, spelling
variants that split one visitor, host names that narrowly miss the exact
POTUS filter, and records that land long after their appointment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import (
    WIDTH_LOCATION,
    WIDTH_MONTH,
    WIDTH_VISITEE,
    WIDTH_VISITOR,
    record_width,
    strip_final_cr,
)
from visitlog.operators.counting import count_by_key
from visitlog.operators.visits import fence, filter_min_fields, parse_visits
from visitlog.plans.reports import HOST, visits_of
from visitlog.sources import storage
from visitlog.sources.lines import all_lines, file_landings, record_lines
from visitlog.sources.lines import count_records as count_record_lines
from visitlog.sources.tables import log_lines


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line, headers and blank lines included: ``file_name, line``."""
    return all_lines(log_lines(spark, tables_dir))


def scan_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines: each file's first line and all blank lines removed."""
    return record_lines(log_lines(spark, tables_dir))


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines after each file's first line, blank ones included: one row ``n``."""
    return count_record_lines(log_lines(spark, tables_dir))


def parse_visits_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the visit table once as Parquet for all reports; returns it read back."""
    target = f"{out_dir or storage.fresh_dir(spark, 'visits')}/visits"
    storage.require_absent(spark, target)
    visits_of(log_lines(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def line_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per width: which records each report's width guard keeps or drops."""
    records = record_lines(log_lines(spark, tables_dir))
    return count_by_key(records.select(record_width("line").alias("width")), "width")


def release_file_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-file validation summary, stored as Parquet next to the reports."""
    log = log_lines(spark, tables_dir)
    text = strip_final_cr("line")
    is_record = (F.col("line_no") > 0) & (F.col("text") != "")
    width = F.col("width")
    profile = (
        log.select("file_name", "line_no", text.alias("text"), F.col("line").endswith("\r").alias("cr"))
        .withColumn("width", record_width("text"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if((F.col("line_no") > 0) & (F.col("text") == "")).alias("n_blank"),
            F.count_if(is_record).alias("n_records"),
            F.count_if(is_record & (width >= WIDTH_VISITOR)).alias("n_w3"),
            F.count_if(is_record & (width >= WIDTH_MONTH)).alias("n_w12"),
            F.count_if(is_record & (width >= WIDTH_VISITEE)).alias("n_w21"),
            F.count_if(is_record & (width >= WIDTH_LOCATION)).alias("n_w22"),
            F.bool_or("cr").alias("crlf"),
        )
    )
    target = f"{out_dir or storage.fresh_dir(spark, 'profile')}/release_file_profile"
    storage.require_absent(spark, target)
    profile.write.parquet(target)
    return spark.read.parquet(target)


def short_records(log: DataFrame) -> DataFrame:
    """Records too short for any report: ``file_name, line_no, line, width``."""
    records = record_lines(log)
    return records.select("file_name", "line_no", "line", record_width("line").alias("width")).where(
        F.col("width") < WIDTH_VISITOR
    )


def quarantine_short_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write records of width below 3 to a quarantine table; returns it read back."""
    target = f"{out_dir or storage.fresh_dir(spark, 'quarantine')}/short_records"
    storage.require_absent(spark, target)
    short_records(log_lines(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target)


def unmatched_appointment_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointment-start texts that fall into ``NULL-NULL``, with their counts."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_MONTH)
    unmatched = visits.where(~F.col("appt_start").rlike(K.DATE_PREFIX))
    return count_by_key(unmatched.select("appt_start"), "appt_start")


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record texts occurring twice or more: ``line, n, n_files``.

    Partial counts per (text, file) run before the first shuffle and per text
    before the second, so a text repeated everywhere never lands whole in
    one task.
    """
    records = record_lines(log_lines(spark, tables_dir))
    per_file = records.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n") >= 2)
    )


def release_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct record texts shared by each pair of files: ``file_a, file_b, n_shared``.

    Each text is reduced to the *set of files* holding it, identified by
    order-independent hashes of the set (two independent 64-bit XOR hashes
    and the set size), computed by window aggregates over the distinct
    (text, file) rows of that text, so no file list is ever collected.  All
    texts with the same set contribute equally to every pair in it, and every
    such text contributes one row per file of the set, so one aggregate over
    (set, file) yields both the member files and the weight (the number of
    texts sharing the set).  Pairs are then expanded once per distinct set
    rather than once per text; each expanded pair is a result row.
    """
    records = record_lines(log_lines(spark, tables_dir))
    holdings = records.select("line", "file_name").distinct()
    per_text = Window.partitionBy("line")
    signed = holdings.select(
        "file_name",
        F.count(F.lit(1)).over(per_text).alias("k"),
        F.bit_xor(F.xxhash64("file_name")).over(per_text).alias("h1"),
        F.bit_xor(F.xxhash64("file_name", F.lit("set"))).over(per_text).alias("h2"),
    ).where(F.col("k") >= 2)
    signature = ["k", "h1", "h2"]
    members = signed.groupBy(*signature, "file_name").agg(F.count(F.lit(1)).alias("w"))
    a = members.select(*signature, F.col("file_name").alias("file_a"), "w")
    b = members.select(*signature, F.col("file_name").alias("file_b"))
    pairs = a.join(b, signature).where(F.col("file_a") < F.col("file_b"))
    return pairs.groupBy("file_a", "file_b").agg(F.sum("w").alias("n_shared"))


def visitor_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor spellings that differ only by case or surrounding spaces/tabs."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_VISITOR)
    def trim(c):
        return F.btrim(F.col(c), F.lit(" \t"))

    keyed = visits.select(
        F.concat_ws("_", "visitor_last", "visitor_first", "visitor_mid").alias("raw_key"),
        F.lower(F.concat_ws("_", trim("visitor_last"), trim("visitor_first"), trim("visitor_mid"))).alias("norm_key"),
    )
    per_raw = keyed.groupBy("norm_key", "raw_key").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_raw.groupBy("norm_key")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sum("c").alias("n"))
        .where(F.col("n_variants") >= 2)
    )


def host_filter_near_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host field pairs that look like POTUS but fail the exact first-name filter."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_VISITEE)
    def norm(c):
        return F.upper(F.btrim(F.col(c), F.lit(" ")))

    misses = visits.where(
        (F.col("visitee_first") != HOST) & ((norm("visitee_last") == HOST) | (norm("visitee_first") == HOST))
    )
    return count_by_key(misses.select("visitee_last", "visitee_first"), ["visitee_last", "visitee_first"])


def late_record_profile(spark: SparkSession, tables_dir: str, late_days: int = 120) -> DataFrame:
    """Per landed file: records with a real appointment date, and those landing late.

    Dated records are first counted per (file, date), so the join with the
    per-file landing times handles one row per distinct date, not per record.
    """
    log = log_lines(spark, tables_dir)
    visits = filter_min_fields(parse_visits(record_lines(log)), WIDTH_MONTH)
    matched = fence(visits.select("file_name", K.date_text().alias("_d")), ["_d"])
    per_date = (
        matched.select("file_name", K.date_of_date_text(F.col("_d")).alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("file_name", "d")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    landed = file_landings(log).where(F.col("landed_at").isNotNull()).select(
        "file_name", K.utc_date("landed_at").alias("landed")
    )
    joined = landed.join(per_date, "file_name", "left")
    late = F.datediff("landed", "d") > late_days
    return joined.groupBy("file_name").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n_dated"),
        F.coalesce(F.sum(F.when(late, F.col("c")).otherwise(0)), F.lit(0)).cast("bigint").alias("n_late"),
    )
