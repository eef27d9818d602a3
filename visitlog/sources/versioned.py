"""Tables replaced atomically by publishing numbered versions.

A versioned table is a folder of ``v=<number>-<tag>`` sub-folders.  Each
write goes to a new sub-folder that no reader looks at until it is
committed: Spark's job commit writes ``_SUCCESS`` last, and multi-part
versions add a ``_COMMITTED`` marker after all parts.  The current version is
the highest-numbered committed one, so readers see either the old or the new
table, never a half-written one.  Writing never deletes or overwrites: an
attempt that crashed leaves an uncommitted folder that is simply ignored,
and a retried attempt writes under a fresh tag.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from visitlog.sources import storage

PREFIX = "v="
MARKER = "_COMMITTED"


def _number(name: str) -> int | None:
    if not name.startswith(PREFIX):
        return None
    head = name[len(PREFIX) :].split("-", 1)[0]
    return int(head) if head.isdigit() else None


def committed(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> list[tuple[int, str]]:
    """``(number, path)`` of committed versions, oldest first."""
    out = []
    for found in storage.glob_paths(spark, f"{table_dir}/{PREFIX}*/{marker}"):
        folder = found.rsplit("/", 1)[0]
        n = _number(folder.rsplit("/", 1)[-1])
        if n is not None:
            out.append((n, folder))
    return sorted(out)


def current_path(spark: SparkSession, table_dir: str, marker: str = "_SUCCESS") -> str | None:
    found = committed(spark, table_dir, marker)
    return found[-1][1] if found else None


def next_number(spark: SparkSession, table_dir: str) -> int:
    taken = [n for n in (_number(x) for x in storage.list_names(spark, table_dir)) if n is not None]
    return max(taken, default=0) + 1


def new_version_path(table_dir: str, number: int) -> str:
    return f"{table_dir}/{PREFIX}{number:012d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, table_dir: str, number: int | None = None) -> str:
    """Write ``df`` as version ``number`` (default: the next one); returns its path."""
    spark = df.sparkSession
    path = new_version_path(table_dir, next_number(spark, table_dir) if number is None else number)
    df.write.parquet(path)
    return path


def is_committed(spark: SparkSession, table_dir: str, number: int, marker: str = "_SUCCESS") -> bool:
    return any(n == number for n, _ in committed(spark, table_dir, marker))


def read_current(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The current version, or an empty table of ``schema`` before the first one."""
    path = current_path(spark, table_dir)
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)
