"""Bounded-memory estimates built on Spark's mergeable sketch aggregates.

* :func:`approx_top_k` uses ``approx_top_k`` (a frequent-items sketch): each
  task keeps at most ``max_tracked`` counters and the sketches merge in the
  final aggregate, so no full count table is built.  The reported count of a
  key is an upper bound exceeding its true count by at most the sketch's
  maximum error, about ``3.5 / max_tracked`` of the records seen; only keys
  whose lower bound clears that error are returned.
* :func:`approx_distinct` uses a DataSketches HLL sketch (``hll_sketch_agg``)
  with ``2**lg_k`` registers; its relative standard error is about
  ``1.04 / sqrt(2**lg_k)`` (0.41% at ``lg_k = 16``).
* Both merge in two levels: groups of tasks first, then the groups' sketches, so
  the last task receives ``MERGE_GROUPS`` sketches however many tasks there are.
* :func:`approx_quantiles` uses ``percentile_approx`` with a rank error of
  ``1 / accuracy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Sketches that the last task merges.
MERGE_GROUPS = 64


def _task_group():
    return (F.spark_partition_id() % MERGE_GROUPS).alias("task_group")


def approx_top_k(keys: DataFrame, k: int = 10, max_tracked: int = 10000, key: str = "key") -> DataFrame:
    """Estimated ``k`` most frequent values of ``key``: ``key, n_est``."""
    part = F.expr(f"approx_top_k_accumulate(`{key}`, {int(max_tracked)})").alias("sketch")
    parts = keys.select(key, _task_group()).groupBy("task_group").agg(part)
    whole = parts.agg(F.expr(f"approx_top_k_combine(sketch, {int(max_tracked)})").alias("sketch"))
    sketch = whole.select(F.expr(f"approx_top_k_estimate(sketch, {int(k)})").alias("top"))
    return sketch.select(F.inline("top")).select(F.col("item").alias("key"), F.col("count").cast("bigint").alias("n_est"))


def approx_distinct(df: DataFrame, column: str, lg_k: int, group: Sequence[str] = (), name: str = "est") -> DataFrame:
    """Estimated number of distinct ``column`` values, per ``group`` if given."""
    parts = df.select(column, *group, _task_group()).groupBy(*group, "task_group").agg(F.hll_sketch_agg(column, lg_k).alias("sketch"))
    est = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias(name)
    return parts.groupBy(*group).agg(est) if group else parts.agg(est)


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row per quantile: ``q, n`` where ``n`` is a value of ``column``."""
    arr = F.percentile_approx(column, list(qs), accuracy).alias("vals")
    qarr = F.array(*[F.lit(float(q)) for q in qs]).alias("qs")
    return (
        df.agg(arr)
        .select(F.arrays_zip(qarr, F.col("vals")).alias("z"))
        .select(F.inline("z"))
        .select(F.col("qs").alias("q"), F.col("vals").cast("bigint").alias("n"))
    )
