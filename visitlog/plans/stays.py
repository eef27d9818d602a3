"""Visits with their times: the typed visit table and the number of people inside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlog.functions.fields import APPT_START, LOCATION, VISITEE_FIRST, VISITEE_LAST, VISITOR_FIRST, VISITOR_LAST, VISITOR_MID
from visitlog.functions.fields import field, split_fields, strip_final_cr
from visitlog.operators.visits import fence
from visitlog.sources import storage
from visitlog.sources.lines import record_lines
from visitlog.sources.tables import log_lines

ARRIVAL = 6
DEPARTURE = 8
#: Fields of a complete record, empty ones included.
RECORD_FIELDS = 28
DAY_MINUTES = 24 * 60

TEXT_FIELDS = {
    "visitor_last": VISITOR_LAST,
    "visitor_first": VISITOR_FIRST,
    "visitor_mid": VISITOR_MID,
    "visitee_last": VISITEE_LAST,
    "visitee_first": VISITEE_FIRST,
    "location": LOCATION,
}
TIME_FIELDS = {"arrived_at": ARRIVAL, "departed_at": DEPARTURE, "appt_start": APPT_START}

DATE_AND_TIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
DATE_MAYBE_TIME = r"^\d{1,2}/\d{1,2}/(\d{4}|\d{2})( \d{1,2}:\d{2})?\z"
ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def _utc_seconds(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """Seconds since 1970 of a date and time given as digits, NULL if there is no such moment."""
    date = F.try_to_date(F.concat_ws("-", year, month, day), "y-M-d")
    hour, minute, second = (part.cast("int") for part in (hour, minute, second))
    real = (hour < 24) & (minute < 60) & (second < 60)
    return F.when(real, F.unix_date(date).cast("bigint") * 86400 + hour * 3600 + minute * 60 + second)


def us_seconds(text: Column, pattern: str = DATE_AND_TIME) -> Column:
    """Seconds since 1970 (UTC) of an ``M/D/YYYY H:MM`` text, NULL for anything else.

    With :data:`DATE_MAYBE_TIME` the time may be missing (midnight) and the
    year may have two digits (20YY).
    """
    parts = F.split(text, "[/ :]")
    year = F.get(parts, 2)
    full_year = F.when(F.length(year) == 2, F.concat(F.lit("20"), year)).otherwise(year)
    hour, minute = (F.coalesce(F.get(parts, at), F.lit("0")) for at in (3, 4))
    return F.when(text.rlike(pattern), _utc_seconds(full_year, F.get(parts, 0), F.get(parts, 1), hour, minute, F.lit("0")))


def any_time(text: Column) -> Column:
    """The moment a time field names, in any of the forms found in releases, else NULL."""
    text = F.trim(text)
    iso = F.when(text.rlike(ISO_TIME), _utc_seconds(*[F.get(F.split(text, "[-T:]"), at) for at in range(6)]))
    return F.timestamp_seconds(F.coalesce(us_seconds(text, DATE_MAYBE_TIME), iso))


def split_quoted(line: Column) -> Column:
    """All fields of a record, split at commas outside double quotes; the quotes are removed.

    Every second piece between quotes is outside them.  There the commas
    become line feeds, which a line cannot hold.
    """
    pieces = F.transform(F.split(line, '"'), lambda piece, at: F.when(at % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece))
    return F.split(F.array_join(pieces, ""), "\n")


def typed_visits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store complete records as typed visits, and all others as they are.

    One pass writes a Parquet table with two partitions under ``out_dir``:
    ``usable=true`` holds the visits, ``usable=false`` is the quarantine, with
    the text of each record in ``line``.  A record is usable if it has exactly
    RECORD_FIELDS fields, not all empty, and does not repeat its file's header.
    Returns the visits.
    """
    target = f"{out_dir or storage.fresh_dir(spark, 'typed-visits')}/visits"
    storage.require_absent(spark, target)
    log = log_lines(spark, tables_dir)
    # Stored first, so that Spark knows its size when it chooses the join.
    headers = storage.materialize(
        log.where("line_no = 0").select("file_name", strip_final_cr("line").alias("line"), F.lit(True).alias("is_header")).distinct(), "headers"
    )
    records = record_lines(log).join(headers, ["file_name", "line"], "left")
    split = fence(records.withColumn("fields", split_quoted(F.col("line"))), ["fields"])
    usable = (F.size("fields") == RECORD_FIELDS) & F.exists("fields", lambda value: value != "") & F.col("is_header").isNull()
    stored = split.select(
        "file_name",
        "line_no",
        *[field(F.col("fields"), at).alias(name) for name, at in TEXT_FIELDS.items()],
        *[any_time(field(F.col("fields"), at)).alias(name) for name, at in TIME_FIELDS.items()],
        F.when(~usable, F.col("line")).alias("line"),
        usable.alias("usable"),
    )
    stored.write.partitionBy("usable").parquet(target)
    return spark.read.schema(stored.schema).parquet(target).where("usable").drop("line", "usable")


def daily_peak_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most visitors inside at one moment of each day on which someone arrived.

    Arrivals and departures are first summed per minute.  Each day then starts
    with the people left from the days before, so the days are worked out in
    parallel; only one number per day, some thousands in all, is summed in a
    single task.
    """
    records = record_lines(log_lines(spark, tables_dir)).select("line", split_fields("line").alias("fields"))
    times = fence(records, ["fields"]).select(
        "line", *[(us_seconds(field(F.col("fields"), at)) / 60).cast("bigint").alias(name) for name, at in (("since", ARRIVAL), ("until", DEPARTURE))]
    )
    stays = fence(times, ["since", "until"]).where("until > since").distinct()

    def change(minute: Column, inside: int, arrived: int) -> Column:
        return F.struct(minute.alias("minute"), F.lit(inside).alias("inside"), F.lit(arrived).alias("arrived"))

    # The row without a change makes midnight a moment of every day with an arrival.
    midnight = F.col("since") - F.pmod("since", F.lit(DAY_MINUTES))
    changes = stays.select(F.inline(F.array(change(F.col("since"), 1, 1), change(F.col("until"), -1, 0), change(midnight, 0, 0))))
    per_minute = changes.groupBy("minute").agg(F.sum("inside").alias("change"), F.sum("arrived").alias("arrived"))
    minutes = storage.materialize(per_minute.withColumn("day", F.floor(F.col("minute") / DAY_MINUTES).cast("int")), "minute-changes")

    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("day").agg(F.sum("change").alias("change"))
    left = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("left"))
    inside = F.col("left") + F.sum("change").over(Window.partitionBy("day").orderBy("minute"))
    best = F.max(F.struct("inside", (-F.col("minute")).alias("earlier")))
    per_day = minutes.join(left, "day").withColumn("inside", inside).groupBy("day").agg(F.sum("arrived").alias("n_arrivals"), best.alias("best"))
    return per_day.where("n_arrivals > 0").select(
        F.date_from_unix_date("day").alias("day"),
        "n_arrivals",
        F.col("best.inside").alias("peak"),
        F.timestamp_seconds(-F.col("best.earlier") * 60).alias("peak_at"),
    )
