"""Who meets whom and when: company, double bookings, and ways to the top host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import APPT_START, LOCATION, VISITEE_FIRST, VISITEE_LAST, WIDTH_VISITEE, field
from visitlog.operators.counting import count_by_key, top_k_per_group
from visitlog.operators.visits import fence, filter_min_fields
from visitlog.plans.reports import visits_of
from visitlog.plans.stays import split_quoted, us_seconds
from visitlog.sources.lines import record_lines
from visitlog.sources.storage import materialize
from visitlog.sources.tables import log_lines

APPT_END = 12
CANCELLED = 13
DAY_SECONDS = 86400


def _appointments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``visitor``, ``host``, ``host_first`` and ``starts`` (seconds since 1970) of records with a real start time."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_VISITEE)
    named = visits.select(K.visitor_key().alias("visitor"), K.visitee_key().alias("host"), F.col("visitee_first").alias("host_first"), us_seconds(F.col("appt_start")).alias("starts"))
    return fence(named, ["starts"]).where("starts IS NOT NULL")


def visitor_companions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each visitor, the ``k`` people with whom they share most appointments.

    An appointment is a host and a start time.  Two visitors share several only
    if both have several, so only these meet in a join.  All others share one
    at most; of them the smallest names of each appointment are enough,
    however many people came: ``k`` and the visitor's own.
    """
    meeting = ["host", "starts"]
    came = materialize(_appointments(spark, tables_dir).select(*meeting, "visitor").distinct(), "appointment-visitors")
    often = came.join(count_by_key(came, "visitor").where("n > 1").select("visitor"), "visitor", "left_semi")
    companions = often.select(*meeting, F.col("visitor").alias("companion"))
    together = count_by_key(often.join(companions, meeting).where("visitor < companion"), ["visitor", "companion"]).where("n > 1")
    both_ways = F.array(F.struct("visitor", "companion"), F.struct(F.col("companion").alias("visitor"), F.col("visitor").alias("companion")))

    by_name = Window.partitionBy(*meeting).orderBy("visitor")
    first_names = came.withColumn("place", F.row_number().over(by_name)).where(F.col("place") <= k + 1)
    once = came.join(first_names.select(*meeting, F.col("visitor").alias("companion")), meeting).where("visitor != companion")
    shared = together.select(F.inline(both_ways), "n").union(once.select("visitor", "companion", F.lit(1).cast("bigint")))
    counted = shared.groupBy("visitor", "companion").agg(F.max("n").alias("n_shared"))
    return top_k_per_group(counted, "visitor", k, key="companion", n="n_shared").select("visitor", "companion", "n_shared")


def hosts_before_potus(spark: SparkSession, tables_dir: str, name: str = "POTUS") -> DataFrame:
    """For each other host, how many visitors saw them before their own first appointment with the host called ``name``."""
    seen = _appointments(spark, tables_dir).select("visitor", F.when(F.col("host_first") != name, F.col("host")).alias("host"), "starts")
    firsts = materialize(seen.groupBy("visitor", "host").agg(F.min("starts").alias("starts")), "first-appointments")
    reached = firsts.where("host IS NULL").select("visitor", F.col("starts").alias("reached"))
    others = firsts.where("host IS NOT NULL").join(reached, "visitor", "left")
    return others.groupBy("host").agg(F.count(F.lit(1)).alias("n_visitors"), F.count_if(F.col("starts") < F.col("reached")).alias("n_before"))


def _unbroken(spans: DataFrame, *by: str) -> DataFrame:
    """``since`` and ``until`` of the longest unbroken times that the ``spans`` of a group cover together."""
    # Spans with the same start are one, so a group has at most as many as there are minutes.
    longest = spans.groupBy(*by, "since").agg(F.max("until").alias("until"))
    before = Window.partitionBy(*by).orderBy("since").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*by).orderBy("since").rowsBetween(Window.unboundedPreceding, 0)
    marked = longest.withColumn("fresh", F.coalesce(F.col("since") > F.max("until").over(before), F.lit(True)).cast("int"))
    runs = marked.withColumn("run", F.sum("fresh").over(upto))
    return runs.groupBy(*by, "run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("run")


def _on_days(spans: DataFrame) -> DataFrame:
    """Each span once for every day that it touches."""
    day = [F.floor(moment / DAY_SECONDS) for moment in (F.col("since"), F.col("until") - 1)]
    return spans.withColumn("day", F.explode(F.sequence(*day)))


def double_booked_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times at which a host has appointments at two or more places at once, and at how many.

    Appointments of a host at one place are first joined to unbroken bookings.
    Their starts and ends, summed per minute, say how many places are booked at
    a time.  Clashes then meet the bookings of the same day to count places.
    """
    records = record_lines(log_lines(spark, tables_dir)).select(split_quoted(F.col("line")).alias("fields"))

    def at(position: int) -> Column:
        return field(F.col("fields"), position)

    booked = fence(records, ["fields"]).where((at(CANCELLED) == "") & (at(LOCATION) != "")).select(
        K.visitee_key(at(VISITEE_LAST), at(VISITEE_FIRST)).alias("host"), F.lower(at(LOCATION)).alias("place"), us_seconds(at(APPT_START)).alias("since"), us_seconds(at(APPT_END)).alias("until")
    )
    bookings = materialize(_unbroken(fence(booked, ["since", "until"]).where("until > since"), "host", "place"), "bookings")
    changes = bookings.select("host", F.inline(F.array(F.struct(F.col("since").alias("moment"), F.lit(1).alias("places")), F.struct(F.col("until").alias("moment"), F.lit(-1).alias("places")))))
    moments = changes.groupBy("host", "moment").agg(F.sum("places").alias("change"))
    in_order = Window.partitionBy("host").orderBy("moment")
    levels = moments.select("host", F.col("moment").alias("since"), F.lead("moment").over(in_order).alias("until"), F.sum("change").over(in_order).alias("places"))
    clashes = materialize(_unbroken(levels.where("places > 1"), "host"), "clashes")
    during = _on_days(clashes).select("host", "day", F.col("since").alias("clash_from"), F.col("until").alias("clash_until"))
    met = _on_days(bookings).join(during, ["host", "day"]).where("since < clash_until AND until > clash_from")
    counted = met.groupBy("host", "clash_from", "clash_until").agg(F.count_distinct("place").alias("n_places"))
    return counted.select("host", *(F.timestamp_seconds(name).alias(name) for name in ("clash_from", "clash_until")), "n_places")
