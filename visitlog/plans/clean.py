"""One clean record set from all releases, plain and zipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlog.functions.fields import strip_final_cr
from visitlog.plans.stays import RECORD_FIELDS, split_quoted
from visitlog.sources import storage
from visitlog.sources.archives import archive_lines
from visitlog.sources.tables import archives, log_lines

FILE = ["archive_name", "file_name"]


def quoted_width(line: Column) -> Column:
    """Number of fields, where commas inside double quotes separate nothing."""
    commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(","), F.lit("")))
    return F.when(line.contains('"'), F.size(split_quoted(line))).otherwise(commas + 1)


def all_release_lines(log: DataFrame, arch: DataFrame) -> DataFrame:
    """Every line of every release: ``archive_name`` ('' for plain files), ``file_name``, ``line_no``, ``line``."""
    plain = log.select(F.lit("").alias("archive_name"), "file_name", "line_no", "line")
    zipped = archive_lines(arch).withColumnRenamed("member", "file_name")
    return plain.unionByName(zipped).withColumn("line", strip_final_cr("line"))


def rejoined(fragments: DataFrame) -> DataFrame:
    """Records that a line break cut in two, from lines that are no record alone.

    Two successive lines belong together if they have the right number of
    fields when joined by a space.  Where each of several successive lines
    could join the next, every second one does, starting from the first, so
    no line is used twice.  Only such lines, few of all, are compared.
    """
    second = fragments.select(*FILE, (F.col("line_no") - 1).alias("line_no"), F.col("line").alias("second"))
    whole = F.concat_ws(" ", "line", "second")
    pairs = fragments.join(second, [*FILE, "line_no"]).withColumn("whole", whole).where(quoted_width(F.col("whole")) == RECORD_FIELDS).distinct()
    in_file = Window.partitionBy(*FILE).orderBy("line_no")
    chained = pairs.withColumn("chain", F.col("line_no") - F.row_number().over(in_file))
    place = F.row_number().over(Window.partitionBy(*FILE, "chain").orderBy("line_no"))
    return chained.withColumn("place", place).where("place % 2 = 1").select(*FILE, "line_no", F.col("whole").alias("line"))


def source_file() -> Column:
    """What lands at once, within ``archive_name``: a plain file, or all members of an archive ('')."""
    return F.when(F.col("archive_name") == "", F.col("file_name")).otherwise("")


def landings(log: DataFrame, arch: DataFrame) -> DataFrame:
    """When each plain file (its latest row) and each archive landed: ``archive_name``, ``source``, ``landed_at``."""
    rows = log.select(F.lit("").alias("archive_name"), "file_name", "landed_at").union(arch.where("archive_name != ''").select("archive_name", F.lit(""), "landed_at"))
    return storage.materialize(rows.groupBy("archive_name", source_file().alias("source")).agg(F.max("landed_at").alias("landed_at")), "landings")


def clean_releases(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the records of all releases once each, and set aside lines that belong to none.

    Under ``out_dir``, ``records`` holds each record where it landed first, and
    ``quarantine`` the non-empty lines that are neither a record nor a half of
    one.  Repeated headers and records without any value are left out of both.
    """
    out_dir = out_dir or storage.fresh_dir(spark, "clean-releases")
    storage.require_absent(spark, f"{out_dir}/records", f"{out_dir}/quarantine")
    log, arch = log_lines(spark, tables_dir), archives(spark, tables_dir)
    lines = all_release_lines(log, arch)
    sorted_out = lines.withColumn("kind", F.when(F.col("line_no") == 0, "header").when(quoted_width(F.col("line")) == RECORD_FIELDS, "record").otherwise("fragment"))
    sorted_out = storage.materialize(sorted_out, "release-lines")
    # Few lines are no records. Stored apart, they are looked for only once, and Spark knows how few they are.
    others = storage.materialize(sorted_out.where("kind != 'record'").distinct(), "other-lines")
    fragments = others.where("kind = 'fragment'").drop("kind")
    headers = storage.materialize(others.where("kind = 'header'").select(*FILE, "line"), "headers")
    joined = storage.materialize(rejoined(fragments), "rejoined-records")

    records = sorted_out.where("kind = 'record'").drop("kind").union(joined).where(F.translate("line", ", ", "") != "").join(headers, [*FILE, "line"], "left_anti")
    landed = records.where("archive_name IS NOT NULL").withColumn("source", source_file()).join(landings(log, arch), ["archive_name", "source"], "left")
    place = F.struct(F.col("landed_at").isNull().alias("unknown"), "landed_at", *FILE, "line_no")
    first = landed.groupBy("line").agg(F.min(place).alias("at"))
    first.select(*(F.col(f"at.{name}").alias(name) for name in [*FILE, "line_no"]), "line").write.parquet(f"{out_dir}/records")

    halves = joined.select(*FILE, F.explode(F.array(F.col("line_no"), F.col("line_no") + 1)).alias("line_no"))
    fragments.where("line != ''").join(halves, [*FILE, "line_no"], "left_anti").write.parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/records")
