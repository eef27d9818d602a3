"""Readers for the stored tables a deployment keeps in one folder.

A tables folder holds one Parquet table per name:

``log_lines``
    every line of every plain-text release file: ``file_name``, ``line_no``
    (0 is the header), ``line`` (CRLF files keep a final ``\\r``) and
    ``landed_at``, when the file arrived;
``archives``
    zipped releases as downloaded: ``archive_name``, ``content``, ``landed_at``;
``count_lines``
    count tables written by earlier runs, one stored ``key<TAB>count`` text
    line per row: ``run_id``, ``report``, ``shard``, ``line_no``, ``line``,
    ``written_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
ARCHIVES = "archives"
COUNT_LINES = "count_lines"
LINEITEM = "lineitem"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LOG_LINES)


def archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVES)


def count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, COUNT_LINES)
