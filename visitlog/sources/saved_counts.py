"""Count tables saved by earlier runs, one stored ``key<TAB>count`` line per row.

A stored line is valid when it holds exactly one tab and the text after it is
an optional ``-`` and decimal digits that fit a signed 64-bit integer; the key
is everything before the tab, kept as is (it may be empty).  Damaged lines
are classified as ``blank``, ``no_tab``, ``extra_tab`` or ``bad_count``.  A run
is trusted only when every one of its lines is valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A-?[0-9]+\z"


def checked_lines(count_lines: DataFrame) -> DataFrame:
    """Stored lines with ``key``, ``n`` and ``reason`` (NULL when valid).

    Rows equal in all columns, ``written_at`` included, are one line that was stored twice.
    """
    line = F.col("line")
    tabs = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t"), F.lit("")))
    count_text = F.substring_index(line, "\t", -1)
    parsed = count_text.try_cast("bigint")
    reason = (
        F.when(line == "", F.lit("blank"))
        .when(tabs == 0, F.lit("no_tab"))
        .when(tabs >= 2, F.lit("extra_tab"))
        .when(~count_text.rlike(INTEGER_TEXT) | parsed.isNull(), F.lit("bad_count"))
    )
    distinct = count_lines.select("run_id", "report", "shard", "line_no", "line", "written_at").distinct()
    return distinct.select(
        "run_id",
        "report",
        "shard",
        "line_no",
        "line",
        F.substring_index(line, "\t", 1).alias("key"),
        F.when(reason.isNull(), parsed).alias("n"),
        reason.alias("reason"),
    )


def damaged_lines(checked: DataFrame) -> DataFrame:
    """Invalid lines: ``run_id, report, shard, line_no, line, reason``."""
    return checked.where(F.col("reason").isNotNull()).select("run_id", "report", "shard", "line_no", "line", "reason")


def rejected_runs(checked: DataFrame) -> DataFrame:
    """Runs with at least one damaged line, each with its first damaged line."""
    first = F.min(F.struct("shard", "line_no", "line", "reason")).alias("first")
    return (
        checked.where(F.col("reason").isNotNull())
        .groupBy("run_id", "report")
        .agg(first, F.count(F.lit(1)).alias("n_damaged"))
        .select(
            "run_id",
            "report",
            F.col("first.shard").alias("shard"),
            F.col("first.line_no").alias("line_no"),
            F.col("first.line").alias("line"),
            F.col("first.reason").alias("reason"),
            "n_damaged",
        )
    )


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Lines of fully valid runs: ``run_id, report, shard, line_no, key, n``.

    The set of damaged runs is a small aggregate; adaptive execution
    broadcasts it when its measured size allows.
    """
    bad = checked.where(F.col("reason").isNotNull()).select("run_id").distinct()
    return checked.join(bad, "run_id", "left_anti").select("run_id", "report", "shard", "line_no", "key", "n")
