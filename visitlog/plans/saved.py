"""Jobs over count tables saved by earlier runs: validate, load, rank, merge.

Ranking a saved table is the second stage of the ranking job: it reads a
stored count table back instead of recounting records.  Merging adds fresh
visitor counts from the current releases to totals accumulated from saved
visitor runs, and publishes the result as a new version of a totals table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.operators.counting import drop_blank_keys, top_k_per_group
from visitlog.plans.reports import report_counts, visits_of
from visitlog.sources import storage, versioned
from visitlog.sources.saved_counts import accepted_lines, checked_lines, damaged_lines, rejected_runs
from visitlog.sources.tables import count_lines, log_lines


def _checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_lines(count_lines(spark, tables_dir))


def validate_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every damaged stored line with the reason it is damaged."""
    return damaged_lines(_checked(spark, tables_dir))


def load_saved_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of fully valid runs, parsed; rejected runs go to a side table.

    The side table ``rejected_runs`` (run, report, first damaged line, number
    of damaged lines) is written under ``out_dir``.  Counts stay 64-bit.
    """
    checked = storage.materialize(_checked(spark, tables_dir))
    side = f"{out_dir or storage.fresh_dir(spark, 'saved-counts')}/rejected_runs"
    storage.require_absent(spark, side)
    rejected_runs(checked).write.parquet(side)
    return accepted_lines(checked)


def ranked_saved_counts(accepted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest non-blank keys of each run: ``run_id, report, key, n``."""
    lines = drop_blank_keys(accepted).select("run_id", "report", "key", "n")
    return top_k_per_group(lines, "run_id", k)


def rank_saved_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank every valid saved run and store each ranking as ``key<TAB>n`` lines.

    Rankings are written to ``run_id=<id>`` folders, smallest count first.
    """
    ranked = storage.materialize(ranked_saved_counts(accepted_lines(_checked(spark, tables_dir))))
    target = f"{out_dir or storage.fresh_dir(spark, 'saved-rankings')}/rankings"
    storage.require_absent(spark, target)
    (
        ranked.repartition("run_id")
        .sortWithinPartitions("run_id", F.col("n").asc(), F.col("key").desc())
        .select("run_id", F.concat_ws("\t", "key", F.col("n").cast("string")).alias("value"))
        .write.partitionBy("run_id")
        .option("lineSep", "\n")
        .text(target)
    )
    return ranked


def visitor_totals(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per-key sum of saved visitor counts and fresh counts: ``key, n``."""
    old = saved.where(F.col("report") == "visitor").select("key", "n")
    return old.unionByName(fresh.select("key", "n")).groupBy("key").agg(F.sum("n").cast("bigint").alias("n"))


def merge_visitor_totals(spark: SparkSession, tables_dir: str, totals_dir: str | None = None) -> DataFrame:
    """Upsert fresh visitor counts into saved totals; publish a new totals version.

    The totals are recomputed from their inputs, so rerunning with the same
    inputs publishes an identical version.
    """
    saved = accepted_lines(_checked(spark, tables_dir))
    fresh = report_counts(visits_of(log_lines(spark, tables_dir)), "visitor")
    totals_dir = totals_dir or storage.fresh_dir(spark, "visitor-totals")
    path = versioned.publish(visitor_totals(saved, fresh), totals_dir)
    return spark.read.parquet(path)
