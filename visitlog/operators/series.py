"""Calendar-month series: gap filling, moving totals and a seasonal forecast.

Months are numbered ``idx = year * 12 + month - 1`` so consecutive calendar
months are consecutive integers.  A series has one row per month and is
bounded by the calendar (twelve rows per year spanned), not by the data, so
the steps that need a global order (moving totals, the trend fit) run on it
safely after the records have been reduced to monthly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlog.sources.storage import materialize


def month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month) - 1


def index_to_year(idx: str = "idx"):
    return F.floor(F.col(idx) / 12).cast("int")


def index_to_month(idx: str = "idx"):
    return (F.col(idx) % 12 + 1).cast("int")


def month_text(idx: str = "idx"):
    """``yyyy-MM`` with zero padding."""
    return F.concat(F.lpad(index_to_year(idx).cast("string"), 4, "0"), F.lit("-"), F.lpad(index_to_month(idx).cast("string"), 2, "0"))


def monthly_series(months: DataFrame) -> DataFrame:
    """Counts per calendar month from the first to the last present, gaps as 0.

    ``months`` has one row per record with integer ``year`` and ``month``.
    Returns ``idx, year, month, n``.  The records are reduced to one row per
    month and that small table is staged once, so the records are read once;
    the calendar span comes from the staged table (one window over at most
    twelve rows per year) and the empty months are added as zero rows.
    """
    counts = months.select(month_index().alias("idx")).groupBy("idx").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts, "month-counts")
    whole = Window.partitionBy()
    bounded = counts.select("idx", "n", F.min("idx").over(whole).alias("lo"), F.max("idx").over(whole).alias("hi"))
    zeros = bounded.where(F.col("idx") == F.col("lo")).select(
        F.explode(F.sequence("lo", "hi")).alias("idx"), F.lit(0).cast("bigint").alias("n")
    )
    filled = bounded.select("idx", "n").unionByName(zeros).groupBy("idx").agg(F.sum("n").alias("n"))
    return filled.select(
        "idx", index_to_year().alias("year"), index_to_month().alias("month"), F.col("n").cast("bigint").alias("n")
    )


def moving_total(series: DataFrame, months: int = 3, name: str = "n_3m") -> DataFrame:
    """Sum of ``n`` over this month and the ``months - 1`` calendar months before it."""
    w = Window.orderBy("idx").rangeBetween(-(months - 1), 0)
    return series.withColumn(name, F.sum("n").over(w).cast("bigint"))


def seasonal_trend_forecast(series: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast ``n`` for the ``horizon`` months after the series ends.

    The model is one linear trend shared by all months plus a level for each
    calendar month, fitted by least squares: the slope comes from deviations
    around each calendar month's own means (so the seasonal pattern cannot
    leak into the trend), and each month's level is its mean count minus the
    trend at its mean position.  Months the history never saw use the
    overall level.  Forecasts are clipped at 0.  All steps are aggregates
    over the series, which has one row per calendar month.  Returns
    ``year, month, n_forecast``.
    """
    whole = Window.partitionBy()
    by_month = Window.partitionBy("month")
    centred = series.select(
        "idx",
        index_to_month().alias("month"),
        F.col("n").cast("double").alias("n"),
        (F.col("idx") - F.avg("idx").over(by_month)).alias("dt"),
        (F.col("n") - F.avg("n").over(by_month)).alias("dn"),
        F.max("idx").over(whole).alias("last"),
    )
    slope_expr = F.coalesce(
        F.sum(F.col("dt") * F.col("dn")).over(whole) / F.nullif(F.sum(F.col("dt") * F.col("dt")).over(whole), F.lit(0.0)),
        F.lit(0.0),
    )
    fitted = centred.select("idx", "month", "n", "last", slope_expr.alias("slope"))
    levels = fitted.groupBy("month").agg((F.avg("n") - F.first("slope") * F.avg("idx")).alias("level"))
    overall = fitted.agg(
        (F.avg("n") - F.first("slope") * F.avg("idx")).alias("overall"),
        F.first("slope").alias("slope"),
        F.max("last").alias("last"),
    )
    future = overall.where(F.col("last").isNotNull()).select(
        "overall", "slope", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("idx")
    )
    return (
        future.withColumn("month", index_to_month())
        .join(levels, "month", "left")
        .select(
            index_to_year().alias("year"),
            "month",
            F.greatest(
                F.lit(0.0), F.coalesce(F.col("level"), F.col("overall")) + F.col("slope") * F.col("idx")
            ).alias("n_forecast"),
        )
    )
