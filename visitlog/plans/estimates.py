"""Approximate answers with stated error bounds, for when exact tables are too big.

=================================  =========================================
job                                guarantee
=================================  =========================================
``approx_top_visitors``            counts within [n, n + 0.001 N] (sketch
``approx_top_pairs``               error ~ 3.5 N / 16384)
``approx_distinct_pairs``          HLL sketch, 0.41% relative standard error
``approx_distinct_visitors_...``   HLL sketch, 0.81% relative standard error
``approx_visits_per_visitor_...``  quantile rank error 1 / 10000
=================================  =========================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from visitlog.functions import keys as K
from visitlog.functions.fields import WIDTH_MONTH
from visitlog.operators.sketches import approx_distinct, approx_quantiles, approx_top_k
from visitlog.operators.visits import filter_min_fields
from visitlog.plans.reports import report_counts, report_keys, visits_of
from visitlog.sources.tables import log_lines

# Counters kept per sketch; the count error is about 3.5 / 16384 of the records.
TRACKED = 16384
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_of(log_lines(spark, tables_dir))


def approx_top_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the ten most frequent visitors in one bounded-memory pass: ``key, n_est``."""
    return approx_top_k(report_keys(_visits(spark, tables_dir), "visitor"), 10, TRACKED)


def approx_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the ten most frequent visitor-host pairs without a full pair table."""
    return approx_top_k(report_keys(_visits(spark, tables_dir), "pair"), 10, TRACKED)


def approx_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of different visitor-host pairs: ``est_pairs``."""
    return approx_distinct(report_keys(_visits(spark, tables_dir), "pair"), "key", 16, name="est_pairs")


def approx_distinct_visitors_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated different visitors per month label: ``key, est_visitors``."""
    visits = filter_min_fields(_visits(spark, tables_dir), WIDTH_MONTH)
    keyed = visits.select(K.month_label().alias("key"), K.visitor_key().alias("visitor"))
    return approx_distinct(keyed, "visitor", 14, group=["key"], name="est_visitors")


def approx_visits_per_visitor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of records per visitor (0.5, 0.9, 0.99, 0.999): ``q, n``."""
    counts = report_counts(_visits(spark, tables_dir), "visitor")
    return approx_quantiles(counts, "n", QUANTILES)
