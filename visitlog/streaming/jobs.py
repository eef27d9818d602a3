"""Structured Streaming jobs over release files as they land.

Landing zones
-------------
*Release landing*: each release file lands as one Parquet file holding its
stored lines, the ``log_lines`` columns; the header is the ``line_no`` 0 row.
The file source picks up new files in modification-time order, however old
they are, and each micro-batch reads whole files (at most ``files_per_batch``
of them).

*Archive landing*: each ZIP archive lands as one file; it is read whole with
the ``binaryFile`` source and expanded on the executors.

Progress and exactly-once
-------------------------
Every job keeps its progress in a checkpoint folder.  Aggregations keep the
full per-key counts in the state store; after every batch the current
result is published as a new version of a result table, tagged with the
batch id, and a batch replayed after a restart is recognised and skipped.
A running job keeps the three newest versions it published and removes its
older ones.
The record ingest appends one committed folder per batch in the same way
(earlier folders are never rewritten); the archive ingest writes through
the file sink, whose metadata log makes each archive's rows appear exactly
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import WIDTH_MONTH, WIDTH_VISITEE
from visitlog.operators.counting import top_k
from visitlog.operators.visits import fence, filter_min_fields, parse_visits
from visitlog.plans.releases import archive_records
from visitlog.sources import storage, versioned
from visitlog.sources.lines import record_lines

LOG_LINES_SCHEMA = "file_name string, line_no int, line string, landed_at timestamp"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


#: Spark ignores files whose modification time is this far behind the newest one seen.
#: Releases can land with old times long after newer ones, so none may be too old.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}
FILES_PER_BATCH = 100


def release_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed release files as a stream of ``log_lines`` rows."""
    return (
        spark.readStream.schema(LOG_LINES_SCHEMA)
        .options(**NO_AGE_LIMIT)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def archive_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed ZIP archives as a stream of ``archive_name, content, landed_at`` rows."""
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**NO_AGE_LIMIT)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", "*.zip")
        .load(landing_dir)
    )
    return raw.select(
        F.element_at(F.split("path", "/"), -1).alias("archive_name"),
        "content",
        F.col("modificationTime").alias("landed_at"),
    )


KEEP_VERSIONS = 3


class _Retention:
    """Versions this run published; all but the newest few are removed.

    Only folders created by the same run are ever removed, and the newest
    ones stay, so a reader that just picked the current version keeps it.
    """

    def __init__(self, keep: int = KEEP_VERSIONS):
        self.keep = keep
        self.mine: list[str] = []

    def published(self, spark: SparkSession, path: str) -> None:
        self.mine.append(path)
        while len(self.mine) > self.keep:
            storage.delete_own(spark, self.mine.pop(0))


def _publisher(result_dir: str, shape):
    """A ``foreachBatch`` body publishing ``shape(batch)`` as version ``batch_id + 1``."""
    retention = _Retention()

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = batch_id + 1
        if versioned.is_committed(spark, result_dir, number):
            return
        path = versioned.new_version_path(result_dir, number)
        shape(batch).write.parquet(path)
        retention.published(spark, path)

    return publish


def _run(writer, once: bool):
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
    if once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _month_keys(records: DataFrame, host: str | None = None) -> DataFrame:
    visits = parse_visits(records.select("line"))
    kept = filter_min_fields(visits, WIDTH_VISITEE if host else WIDTH_MONTH)
    if host:
        kept = kept.where(F.col("visitee_first") == host)
    return kept.select(K.month_label().alias("key"))


def streaming_monthly_counts(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, result_dir: str, once: bool = True, files_per_batch: int = FILES_PER_BATCH
):
    """Keep the monthly report current as release files land.

    State holds the count of every month label; after each batch the full
    table (``key, n``) is published to ``result_dir``.  With ``once`` the job
    processes everything landed so far and stops; otherwise it keeps running
    and the query handle is returned.
    """
    counts = _month_keys(record_lines(release_stream(spark, landing_dir, files_per_batch))).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(result_dir, lambda b: b.select("key", "n")))
    )
    return _run(writer, once)


def streaming_visitee_ranking(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    k: int = 10,
    once: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
):
    """Keep the ten most visited hosts current as release files land.

    The state store keeps the full per-host counts (not only the current
    leaders), so a host can climb into the ranking at any later batch.
    After each batch the ``k`` leaders are published to ``result_dir``.
    """
    visits = filter_min_fields(parse_visits(record_lines(release_stream(spark, landing_dir, files_per_batch)).select("line")), WIDTH_VISITEE)
    counts = visits.select(K.visitee_key().alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publisher(result_dir, lambda b: top_k(b, k)))
    )
    return _run(writer, once)


def streaming_record_ingest(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str, once: bool = True, files_per_batch: int = FILES_PER_BATCH
):
    """Append every landed release file's records to a Parquet table exactly once.

    Rows: ``file_name, line_no, line, landed_at`` (the file's landing time;
    each batch holds whole files, so it is the latest value among the file's
    rows).  Earlier batches' files are never rewritten.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if versioned.is_committed(spark, table_dir, batch_id + 1):
            return
        landed = batch.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
        rows = record_lines(batch).join(landed, "file_name")
        rows.select("file_name", "line_no", "line", "landed_at").write.parquet(
            versioned.new_version_path(table_dir, batch_id + 1)
        )

    writer = release_stream(spark, landing_dir, files_per_batch).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(append)
    return _run(writer, once)


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """All committed batches of a table written by :func:`streaming_record_ingest`."""
    one_per_batch = dict(versioned.committed(spark, table_dir))
    if not one_per_batch:
        return spark.createDataFrame([], LOG_LINES_SCHEMA)
    return spark.read.parquet(*one_per_batch.values())


def streaming_archive_lines(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, table_dir: str, once: bool = True, files_per_batch: int = FILES_PER_BATCH
):
    """Expand every landed archive into record lines, each archive exactly once.

    Rows: ``archive_name, member, line_no, line`` (member line 0 dropped,
    blank lines kept), appended through the file sink.
    """
    lines = archive_records(archive_stream(spark, landing_dir, files_per_batch))
    writer = (
        lines.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
        .outputMode("append")
    )
    return _run(writer, once)


WINDOWED_SCHEMA = "month string, seen timestamp, n bigint"


def windowed_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """What :func:`windowed_monthly_visits` last published: ``month`` (``yyyy-MM``), ``n``."""
    return current_result(spark, result_dir, WINDOWED_SCHEMA).groupBy("month").agg(F.sum("n").alias("n"))


def windowed_monthly_visits(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    result_dir: str,
    lateness: str = "120 days",
    once: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
):
    """Monthly record counts by appointment time, dropping records beyond a watermark.

    Records without a real appointment date are not counted.  A record counts
    as seen in the month of its appointment, or in the month it landed if the
    appointment is later still, so a date far ahead cannot make others late.
    The watermark trails the latest such month by ``lateness``; records from
    before it are dropped when they land.  It moves between batches, so files
    of one batch do not make each other late.  Each batch's updated months are
    merged into the published result; read it with :func:`windowed_result`.
    """
    landed = record_lines(release_stream(spark, landing_dir, files_per_batch), "landed_at")
    visits = filter_min_fields(parse_visits(landed, keep=("landed_at",)), WIDTH_MONTH)
    matched = fence(visits.select("landed_at", K.date_text().alias("_d")), ["_d"], keep=["landed_at"])
    dated = matched.select("landed_at", K.date_of_date_text(F.col("_d")).cast("timestamp").alias("d")).where(F.col("d").isNotNull())
    seen = F.least("d", F.coalesce("landed_at", F.current_timestamp()))
    months = dated.select(F.date_trunc("month", seen).alias("seen"), F.date_trunc("month", "d").alias("month_start"))
    counts = months.withWatermark("seen", lateness).groupBy("seen", "month_start").agg(F.count(F.lit(1)).alias("n"))

    retention = _Retention()

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        number = batch_id + 1
        if versioned.is_committed(spark, result_dir, number):
            return
        updated = batch.select(F.date_format("month_start", "yyyy-MM").alias("month"), "seen", "n")
        previous = versioned.read_current(spark, result_dir, WINDOWED_SCHEMA)
        merged = previous.join(updated.select("month", "seen"), ["month", "seen"], "left_anti").unionByName(updated)
        path = versioned.new_version_path(result_dir, number)
        merged.write.parquet(path)
        retention.published(spark, path)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _run(writer, once)


def current_result(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    """The latest published result of a streaming job."""
    return versioned.read_current(spark, result_dir, schema)
