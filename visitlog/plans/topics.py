"""What meetings are about, from the descriptions of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.functions import keys as K
from visitlog.functions.fields import VISITEE_FIRST, VISITEE_LAST, field
from visitlog.operators.counting import count_by_key, top_k_per_group
from visitlog.operators.visits import fence
from visitlog.plans.stays import split_quoted
from visitlog.sources.lines import record_lines
from visitlog.sources.storage import materialize
from visitlog.sources.tables import log_lines

DESCRIPTION = 26
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def host_topics(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each host, the ``k`` words found in more of its descriptions than its share of all records explains.

    ``n`` is the host's records with the word and ``expected`` how many it
    would have if the word were spread evenly.  Differences are compared as
    whole numbers (times the number of records), so that ties are exact.  A
    word's and a host's totals come from the same stored counts.
    """
    records = fence(record_lines(log_lines(spark, tables_dir)).select(split_quoted(F.col("line")).alias("fields")), ["fields"])
    fields = F.col("fields")
    words = F.array_distinct(F.transform(F.regexp_extract_all(field(fields, DESCRIPTION), F.lit(WORD), F.lit(0)), F.lower))
    described = fence(records.select(K.visitee_key(field(fields, VISITEE_LAST), field(fields, VISITEE_FIRST)).alias("host"), words.alias("words")), ["words"])
    # The null word counts the host's records.
    each = described.where(F.size("words") > 0).select("host", F.explode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("word"))
    counts = materialize(count_by_key(each, ["host", "word"]), "host-words")
    hosts = counts.where("word IS NULL").select("host", F.col("n").alias("of_host"))
    of_words = counts.where("word IS NOT NULL")
    total = hosts.agg(F.sum("of_host").alias("total"))
    totals = of_words.groupBy("word").agg(F.sum("n").alias("of_word")).crossJoin(F.broadcast(total))  # one row
    exact = [F.col(name).cast("decimal(19,0)") for name in ("n", "total", "of_host", "of_word")]
    above = of_words.join(totals, "word").join(hosts, "host").withColumn("above", exact[0] * exact[1] - exact[2] * exact[3])
    best = top_k_per_group(above.where("above > 0"), "host", k, key="word", n="above")
    return best.select("host", "word", "n", (F.col("of_host").cast("double") * F.col("of_word") / F.col("total")).alias("expected"))
