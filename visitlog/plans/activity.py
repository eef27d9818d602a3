"""Activity over time: calendar series, moving totals, forecasts, visitor spans.

Unlike the monthly report, which groups on the month label as written, these
jobs read a *calendar* month: the appointment start must match ``M/D/YYYY``
followed by whitespace and name a month from 1 to 12; ``03`` and ``3`` merge.
Records without such a month are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import APPT_START, WIDTH_MONTH, split_fields
from visitlog.operators.counting import count_by_key
from visitlog.operators.series import (
    month_index,
    month_text,
    monthly_series as series_of,
    moving_total,
    seasonal_trend_forecast,
)
from visitlog.operators.visits import fence, filter_min_fields
from visitlog.plans.reports import report_counts, visits_of
from visitlog.sources.lines import record_lines
from visitlog.sources.tables import log_lines


def dated_visits(visits: DataFrame, **columns) -> DataFrame:
    """Records of width >= 12 with a calendar month: ``year, month`` plus ``columns``.

    The appointment date is matched once per record; ``columns`` (name to
    expression over visit columns) are computed alongside it.
    """
    kept = filter_min_fields(visits, WIDTH_MONTH)
    derived = {**columns, "_d": K.date_text()}
    matched = fence(kept.select(*[c.alias(n) for n, c in derived.items()]), list(derived))
    d = F.col("_d")
    return matched.select(
        *columns, K.year_of_date_text(d).alias("year"), K.month_of_date_text(d).alias("month")
    ).where(F.col("month").isNotNull())


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_of(dated_visits(visits_of(log_lines(spark, tables_dir))))


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per calendar month, earliest to latest, empty months as 0."""
    return _series(spark, tables_dir).select("year", "month", "n")


def rolling_quarter_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly series with a three-month moving total ``n_3m``."""
    return moving_total(_series(spark, tables_dir), 3).select("year", "month", "n", "n_3m")


def forecast_monthly_visits(spark: SparkSession, tables_dir: str, horizon: int = 12) -> DataFrame:
    """Forecast records for the next ``horizon`` calendar months (trend + season)."""
    return seasonal_trend_forecast(_series(spark, tables_dir), horizon)


def visitor_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last calendar month, records and active months per visitor.

    Records are first reduced to (visitor, month) counts with a partial
    aggregate, so the per-visitor step sees at most one row per active month.
    """
    dated = dated_visits(visits_of(log_lines(spark, tables_dir)), key=K.visitor_key())
    dated = dated.select("key", month_index().alias("idx"))
    per_month = count_by_key(dated, ["key", "idx"], "c")
    span = per_month.groupBy("key").agg(
        F.min("idx").alias("lo"), F.max("idx").alias("hi"), F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_months")
    )
    return span.select(
        "key",
        month_text("lo").alias("first_month"),
        month_text("hi").alias("last_month"),
        F.col("n").cast("bigint").alias("n"),
        F.col("n_months").cast("bigint").alias("n_months"),
    )


def visits_per_visitor_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many visitors have exactly ``n`` records: ``n, n_visitors``."""
    counts = report_counts(visits_of(log_lines(spark, tables_dir)), "visitor")
    return count_by_key(counts.select("n"), "n", "n_visitors")


def distinct_visitors_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different visitors per month label: ``key, n_visitors``."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_MONTH)
    pairs = visits.select(K.month_label().alias("key"), K.visitor_key().alias("visitor"))
    return pairs.groupBy("key").agg(F.count_distinct("visitor").alias("n_visitors"))


def monthly_visits_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month label counts with identical record texts counted once."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir), keep_line=True), WIDTH_MONTH)
    return visits.groupBy(K.month_label().alias("key")).agg(F.count_distinct("line").alias("n"))



def visits_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per ISO weekday (1 Monday .. 7 Sunday) of real appointment dates."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_MONTH)
    matched = fence(visits.select(K.date_text().alias("_d")), ["_d"], keep=[])
    dated = matched.select(K.date_of_date_text(F.col("_d")).alias("d")).where(F.col("d").isNotNull())
    return count_by_key(dated.select((F.weekday("d") + 1).alias("weekday")), "weekday")


def visits_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per appointment start hour (0-23) of ``M/D/YYYY H:mm`` starts."""
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_MONTH)
    hours = fence(visits.select(K.start_hour().alias("hour")), ["hour"], keep=[]).where(F.col("hour").isNotNull())
    return count_by_key(hours, "hour")


def visitor_return_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive visit dates of each returning visitor.

    Records are first reduced to distinct (visitor, appointment date) pairs,
    so the per-visitor ordering works on at most one row per calendar day of
    the log, however many records a frequent visitor has.  One row per
    visitor with at least two different real appointment dates: ``key``,
    ``n_dates``, ``min_gap``, ``avg_gap`` and ``max_gap`` in days.
    """
    visits = filter_min_fields(visits_of(log_lines(spark, tables_dir)), WIDTH_MONTH)
    matched = fence(visits.select(K.visitor_key().alias("key"), K.date_text().alias("_d")), ["key", "_d"], keep=[])
    dates = (
        matched.select("key", K.date_of_date_text(F.col("_d")).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    ordered = Window.partitionBy("key").orderBy("d")
    gaps = dates.select("key", F.datediff("d", F.lag("d").over(ordered)).alias("gap"))
    per_visitor = gaps.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_dates"),
        F.min("gap").alias("min_gap"),
        F.avg("gap").alias("avg_gap"),
        F.max("gap").alias("max_gap"),
    )
    return per_visitor.where(F.col("n_dates") >= 2).select(
        "key",
        F.col("n_dates").cast("bigint").alias("n_dates"),
        F.col("min_gap").cast("int").alias("min_gap"),
        "avg_gap",
        F.col("max_gap").cast("int").alias("max_gap"),
    )


CANCELLATION = 13


def cancelled_appointments_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per appointment month label whose cancellation field (position 13) is set.

    A cancellation is set when field 13 exists and is not empty; the month
    label follows the monthly report's rule.  Each record is split once.
    """
    records = record_lines(log_lines(spark, tables_dir)).select("line")
    split = fence(records.select(split_fields("line").alias("_f")), ["_f"], keep=[])
    fields = split.select(
        F.get(F.col("_f"), APPT_START).alias("appt_start"), F.get(F.col("_f"), CANCELLATION).alias("cancelled")
    )
    set_ = fields.where(F.col("cancelled").isNotNull() & (F.col("cancelled") != ""))
    return count_by_key(set_.select(K.month_label().alias("key")), "key")
