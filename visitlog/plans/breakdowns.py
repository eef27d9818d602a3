"""Reports broken down by a second key: per month, per host, per location.

Each one counts records per (group, key) with a partial aggregate, then ranks
inside each group.  The ranking step plans a partial ``WindowGroupLimit``
before its shuffle, so even the host that receives a tenth of all records
sends at most ten candidate rows per task to the final ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import WIDTH_LOCATION, WIDTH_MONTH, WIDTH_VISITEE
from visitlog.operators.counting import count_by_key, drop_blank_keys, top_k, top_k_per_group
from visitlog.operators.visits import filter_min_fields, filter_visitee
from visitlog.plans.reports import HOST, visits_of
from visitlog.sources.tables import log_lines


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_of(log_lines(spark, tables_dir))


def ranked_within(visits: DataFrame, width: int, grp, key, k: int = 10, skip_blank_location: bool = False) -> DataFrame:
    """Top ``k`` keys per group: ``grp, key, n``."""
    kept = filter_min_fields(visits, width)
    if skip_blank_location:
        kept = kept.where(F.col("location") != "")
    counts = count_by_key(kept.select(grp.alias("grp"), key.alias("key")), ["grp", "key"])
    return top_k_per_group(counts, "grp", k)


def top_visitors_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent visitors within each appointment month label."""
    return ranked_within(_visits(spark, tables_dir), WIDTH_MONTH, K.month_label(), K.visitor_key())


def top_visitees_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most visited hosts within each appointment month label."""
    return ranked_within(_visits(spark, tables_dir), WIDTH_VISITEE, K.month_label(), K.visitee_key())


def top_locations_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten busiest non-empty meeting locations within each month label."""
    return ranked_within(
        _visits(spark, tables_dir), WIDTH_LOCATION, K.month_label(), K.location_key(), skip_blank_location=True
    )


def top_visitees_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most visited hosts at each non-empty meeting location."""
    return ranked_within(
        _visits(spark, tables_dir), WIDTH_LOCATION, K.location_key(), K.visitee_key(), skip_blank_location=True
    )


def top_visitors_per_visitee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent visitors of each host (one host holds a tenth of records)."""
    return ranked_within(_visits(spark, tables_dir), WIDTH_VISITEE, K.visitee_key(), K.visitor_key())


def top_hosts_per_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten hosts each visitor sees most (a frequent visitor's contacts)."""
    return ranked_within(_visits(spark, tables_dir), WIDTH_VISITEE, K.visitor_key(), K.visitee_key())


def _of_host(visits: DataFrame, width: int) -> DataFrame:
    return filter_visitee(filter_min_fields(visits, width), HOST)


def top_visitors_of_potus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent visitors of the host whose first name is exactly POTUS."""
    visits = _of_host(_visits(spark, tables_dir), WIDTH_VISITEE)
    return top_k(count_by_key(visits.select(K.visitor_key().alias("key"))))


def top_locations_of_potus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten locations with the most records for the host POTUS; '' is never ranked."""
    visits = _of_host(_visits(spark, tables_dir), WIDTH_LOCATION)
    return top_k(drop_blank_keys(count_by_key(visits.select(K.location_key().alias("key")))))


def monthly_visits_by_visitee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly distribution of every host at once: ``visitee, month, n``."""
    visits = filter_min_fields(_visits(spark, tables_dir), WIDTH_VISITEE)
    return count_by_key(visits.select(K.visitee_key().alias("visitee"), K.month_label().alias("month")), ["visitee", "month"])


def monthly_visits_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per meeting location and month label; '' is a location too."""
    visits = filter_min_fields(_visits(spark, tables_dir), WIDTH_LOCATION)
    return count_by_key(
        visits.select(K.location_key().alias("location"), K.month_label().alias("month")), ["location", "month"]
    )


def host_visitor_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each host's traffic comes from its most frequent visitor.

    Per host key: ``n`` records, ``n_visitors`` different visitors, the top
    visitor (ties to the smaller key), its records ``top_n`` and
    ``top_share = top_n / n``.  Records are first counted per (host, visitor)
    with a partial aggregate; the per-host step then keeps only running
    totals and the best (count, visitor) pair, so a host with millions of
    visitors never gathers them in one place.
    """
    visits = filter_min_fields(_visits(spark, tables_dir), WIDTH_VISITEE)
    pairs = count_by_key(visits.select(K.visitee_key().alias("visitee"), K.visitor_key().alias("visitor")), ["visitee", "visitor"], "c")
    best = F.min(F.struct((-F.col("c")).alias("neg"), F.col("visitor").alias("visitor"))).alias("best")
    per_host = pairs.groupBy("visitee").agg(
        F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_visitors"), best
    )
    return per_host.select(
        "visitee",
        "n",
        F.col("n_visitors").cast("bigint").alias("n_visitors"),
        F.col("best.visitor").alias("top_visitor"),
        (-F.col("best.neg")).cast("bigint").alias("top_n"),
        ((-F.col("best.neg")) / F.col("n")).alias("top_share"),
    )
