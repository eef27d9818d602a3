"""Daily upsert of visitor counts into a stored totals table.

Files are applied in batches by the UTC date they landed, oldest first; files
without a landing time form one last batch.  Each applied batch adds a version
to the store, holding tables written together:

``added``
    ``key, n``: the batch's visitor counts;
``applied``
    ``batch, file_name``: the batch's files;
``totals``
    ``key, n``: the counts of all versions up to this one, merged (keys already
    present grow, new keys are inserted).

Only some versions have ``totals``: it is written once the counts added since
the last one are as large as that one.  The stored totals are the last
``totals`` and the counts added since, merged by key.  So a batch costs as much
as its own counts, not as all totals: over any number of batches, merging
reads at most twice what they added, and a reader at most twice the totals and
one batch.

A version counts only once its ``_COMMITTED`` marker exists, written after
its tables.  Pending work is every file that no version's ledger has,
so re-applying changes nothing, a stopped run continues with the first
unapplied batch, and a file that arrives after its day was applied is counted
by the next run, as another batch of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import WIDTH_VISITOR
from visitlog.operators.visits import filter_min_fields, parse_visits
from visitlog.sources import storage, versioned
from visitlog.sources.lines import file_landings, record_lines
from visitlog.sources.tables import log_lines

NO_DATE = "none"
TOTALS_SCHEMA = "key string, n bigint"
APPLIED_SCHEMA = "batch string, file_name string"


def file_batches(log: DataFrame) -> DataFrame:
    """``file_name, batch``: the landing date (``yyyy-MM-dd``, UTC) or ``none``."""
    landed = file_landings(log)
    return landed.select(
        "file_name", F.coalesce(F.date_format(K.utc_date("landed_at"), "yyyy-MM-dd"), F.lit(NO_DATE)).alias("batch")
    )


def batch_order(batches: DataFrame) -> list[str]:
    """Batch names oldest first, ``none`` last (one small row per landing day)."""
    names = [r.batch for r in batches.select("batch").distinct().collect()]
    return sorted(n for n in names if n != NO_DATE) + ([NO_DATE] if NO_DATE in names else [])


def committed_tables(spark: SparkSession, store_dir: str, name: str) -> dict[str, str]:
    """The folder of table ``name`` in each committed version that has it, oldest first."""
    found = {path.rsplit("/", 1)[0]: path for path in storage.glob_paths(spark, f"{store_dir}/{versioned.PREFIX}*/{name}")}
    return {version: found[version] for _, version in versioned.committed(spark, store_dir, versioned.MARKER) if version in found}


def totals_parts(spark: SparkSession, store_dir: str) -> tuple[list[str], list[str]]:
    """The folder of the last ``totals`` (none before the first batch) and those of the counts added since."""
    merged = list(committed_tables(spark, store_dir, "totals").items())[-1:]
    added = committed_tables(spark, store_dir, "added")
    return [path for _, path in merged], [path for version, path in added.items() if not merged or version > merged[0][0]]


def merged_counts(spark: SparkSession, parts: list[str]) -> DataFrame:
    """``key, n``: the counts stored in all ``parts``, one row per key."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(*parts).groupBy("key").agg(F.sum("n").alias("n"))


def current_store(spark: SparkSession, store_dir: str) -> tuple[DataFrame, DataFrame]:
    """The totals of all applied batches, and the files applied so far."""
    merged, added = totals_parts(spark, store_dir)
    if not merged + added:
        return spark.createDataFrame([], TOTALS_SCHEMA), spark.createDataFrame([], APPLIED_SCHEMA)
    ledgers = committed_tables(spark, store_dir, "applied").values()
    return merged_counts(spark, merged + added), spark.read.schema(APPLIED_SCHEMA).parquet(*ledgers).distinct()


def batch_counts(log: DataFrame, batches: DataFrame, pending: list[str]) -> DataFrame:
    """Visitor counts of every pending batch in one pass: ``batch, key, n``.

    Each line gets its file's batch (a small per-file table, broadcast by
    adaptive execution when its measured size allows), and records are
    counted per (batch, key) with a partial aggregate, so the log is read
    once however many days are pending.
    """
    wanted = batches.where(F.col("batch").isin(pending))
    visits = parse_visits(record_lines(log.join(wanted, "file_name"), "batch"))
    kept = filter_min_fields(visits, WIDTH_VISITOR)
    return kept.groupBy("batch", K.visitor_key().alias("key")).agg(F.count(F.lit(1)).alias("n"))


def apply_daily_batches(spark: SparkSession, log: DataFrame, store_dir: str, limit: int | None = None) -> list[str]:
    """Apply every file not yet applied, by landing day (at most ``limit`` days); returns the days.

    The pending batches' counts are computed in one pass over the log and
    staged partitioned by batch, so each upsert reads only its own part.
    """
    _, applied = current_store(spark, store_dir)
    batches = storage.materialize(file_batches(log).join(applied.select("file_name"), "file_name", "left_anti"), "file-batches")
    pending = batch_order(batches)[:limit]
    if not pending:
        return []
    stage = storage.fresh_dir(spark, "batch-counts")
    batch_counts(log, batches, pending).hint("rebalance", "batch").write.partitionBy("batch").parquet(stage)
    counts = spark.read.schema("key string, n bigint, batch string").parquet(stage)
    merged, added = totals_parts(spark, store_dir)
    merged_bytes, added_bytes = storage.total_bytes(spark, merged), storage.total_bytes(spark, added)
    for number, batch in enumerate(pending, versioned.next_number(spark, store_dir)):
        path = versioned.new_version_path(store_dir, number)
        counts.where(F.col("batch") == batch).select("key", "n").write.parquet(f"{path}/added")
        batches.where(F.col("batch") == batch).select("batch", "file_name").write.parquet(f"{path}/applied")
        added.append(f"{path}/added")
        added_bytes += storage.total_bytes(spark, added[-1])
        if added_bytes >= merged_bytes:
            merged_counts(spark, merged + added).write.parquet(f"{path}/totals")
            merged, added = [f"{path}/totals"], []
            merged_bytes, added_bytes = storage.total_bytes(spark, merged), 0
        storage.write_marker(spark, f"{path}/{versioned.MARKER}", batch)
    storage.delete_own(spark, stage)
    return pending


def incremental_visitor_totals(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply all landing-day batches of ``log_lines`` and return the stored totals."""
    store_dir = store_dir or storage.fresh_dir(spark, "visitor-totals")
    apply_daily_batches(spark, log_lines(spark, tables_dir), store_dir)
    return current_store(spark, store_dir)[0]
