"""Line and record sources.

A *record* is any line of a release file except the file's first line (its
header), with one final carriage return removed, that is not blank.  A header
text that reappears later in a file is an ordinary record, and repeated lines
stay repeated: releases overlap, and every copy counts.

Two inputs are supported:

* the stored ``log_lines`` table, where the line position is a column;
* plain text files, read with Spark's text source.  A text file has no line
  numbers, so every part of a file gets a task of its own, and the first line
  of a file is the first row of the task whose part starts at byte 0.  The
  text is read once, and no line is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions.fields import strip_final_cr
from visitlog.sources.storage import total_bytes

#: Parts of files are not made smaller than this.
LEAST_PART = 4 << 20


def all_lines(log_lines: DataFrame) -> DataFrame:
    """Every stored line, header and blank lines included: ``file_name, line``."""
    return log_lines.select("file_name", strip_final_cr("line").alias("line"))


def record_lines(log_lines: DataFrame, *extra: str) -> DataFrame:
    """Record lines of the stored table: ``file_name, line_no, line`` (+ ``extra``)."""
    return (
        log_lines.where(F.col("line_no") > 0)
        .select("file_name", "line_no", strip_final_cr("line").alias("line"), *extra)
        .where(F.col("line") != "")
    )


def count_records(log_lines: DataFrame) -> DataFrame:
    """One row ``n``: lines after each file's first line, blank ones included."""
    return log_lines.where(F.col("line_no") > 0).agg(F.count(F.lit(1)).alias("n"))


def file_landings(log_lines: DataFrame) -> DataFrame:
    """When each release file landed: ``file_name, landed_at`` (NULL when unknown).

    Every line of a file carries the file's landing time; the latest non-null
    value is taken so a file always has exactly one.
    """
    return log_lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))


def _text_lines(spark: SparkSession, paths: Sequence[str] | str, name_pattern: str = "*") -> DataFrame:
    """Lines split on ``\\n`` only, so a lone ``\\r`` inside a line stays put."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return (
        spark.read.option("lineSep", "\n")
        .option("pathGlobFilter", name_pattern)
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            strip_final_cr("value").alias("line"),
        )
    )


def scan_lines(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Every line of every file under ``paths``, header and blanks included."""
    return _text_lines(spark, paths).select("file_name", "line")


def _reading_parts_apart(spark: SparkSession, paths: Sequence[str] | str) -> SparkSession:
    """A session whose scans of ``paths`` never put two files, or parts of one, into the same task.

    Spark fills a task with small files up to the size of the largest part.  If
    opening a file is said to cost as much as that, each part fills a task.
    """
    most = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    part = min(most, max(LEAST_PART, total_bytes(spark, paths) // spark.sparkContext.defaultParallelism))
    session = spark.newSession()
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        session.conf.set(setting, str(part))
    return session


def scan_logs(spark: SparkSession, paths: Sequence[str] | str, name_pattern: str = "*") -> DataFrame:
    """Record lines of plain text release files: ``file_name, line``.

    Drops exactly the first line of every file, blank or not, and blank lines;
    keeps repeats.  Only files whose names match ``name_pattern`` are read.
    """
    lines = _text_lines(_reading_parts_apart(spark, paths), paths, name_pattern)
    row_of_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    marked = lines.withColumn("_header", (F.col("_block") == 0) & (row_of_task == 0))
    records = marked.where(~F.col("_header") & (F.col("line") != "")).select("file_name", "line")
    # The union with no rows gives the result the settings of the caller's session.
    return spark.sql("SELECT '' AS file_name, '' AS line WHERE false").union(records)


def union_logs(*lines: DataFrame) -> DataFrame:
    """Several line sources as one dataset (``UNION ALL``: repeats are kept)."""
    out = lines[0]
    for more in lines[1:]:
        out = out.unionByName(more)
    return out


def count_file_records(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """One row ``n``: lines after each file's first line across text files."""
    lines = _text_lines(spark, paths)
    return lines.agg((F.count(F.lit(1)) - F.count_distinct("_path")).alias("n"))
