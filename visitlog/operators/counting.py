"""Count tables and rankings.

A count table has columns ``key`` (string) and ``n`` (64-bit record count).
Rankings keep the ``k`` largest counts, a tie going to the smaller key in
code-point order (Spark compares strings by UTF-8 bytes, which is code-point
order), so results never depend on partitioning or arrival order.

* :func:`count_by_key` is a hash aggregate with map-side partial counts, so a
  hot key costs one partial row per task, not one shuffled row per record.
* :func:`top_k` plans as ``TakeOrderedAndProject``: each task keeps its own k
  best rows and only those reach the final merge.
* :func:`top_k_per_group` ranks inside each group with ``row_number``; Spark
  inserts a partial ``WindowGroupLimit`` before the shuffle, so a huge group
  ships at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, keys: Sequence[str] | str = "key", name: str = "n") -> DataFrame:
    """Exact number of rows per key (or per tuple of key columns)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def drop_blank_keys(counts: DataFrame, key: str = "key") -> DataFrame:
    """Remove the empty key, which is counted but never ranked."""
    return counts.where(F.col(key) != "")


def top_k(counts: DataFrame, k: int = 10, key: str = "key", n: str = "n") -> DataFrame:
    """The ``k`` largest counts; fewer keys give fewer rows; ties to the smaller key."""
    return counts.orderBy(F.col(n).desc(), F.col(key).asc()).limit(k)


def order_ranking(ranking: DataFrame, key: str = "key", n: str = "n") -> DataFrame:
    """Present a ranking smallest first, so the winner is the last row."""
    return ranking.orderBy(F.col(n).asc(), F.col(key).desc())


def top_k_per_group(
    counts: DataFrame, group: Sequence[str] | str = "grp", k: int = 10, key: str = "key", n: str = "n"
) -> DataFrame:
    """The ``k`` largest counts within each group, ties to the smaller key."""
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(key).asc())
    return counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def sort_counts_by_key(counts: DataFrame, files: int = 3, key: str = "key") -> DataFrame:
    """Hash-shard a count table into ``files`` parts, each sorted by key bytes."""
    return counts.repartition(files, key).sortWithinPartitions(key)
