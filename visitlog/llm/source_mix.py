"""Mixing of sources to target weights by repeating or thinning out their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlog.llm.columns import unused

WORD = r"[^\x20\x09-\x0D]+"
#: Documents among which extra copies are spread evenly, about.
GROUP = 4096


def word_count(text: Column) -> Column:
    """Words of a text; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: int, most_repeats: float) -> DataFrame:
    """Words that the mix should take of each source.

    ``sizes`` has a row per document: ``source`` and ``size``.  In code-point
    order, null last, sources weigh 1, 2, ... ``weights``, 1, 2, ... and share
    the words of the whole corpus in these proportions.  None gets more than
    ``most_repeats`` times what it has; the excess goes to the others by
    weight, until none is above.  Returns ``source``, ``source_size``, ``n_docs``, ``target``.

    The windows run over one row per source, after the documents were summed.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = per_source.withColumn("weight", (F.row_number().over(by_name) - 1) % weights + 1)
    # With a common level, a source gets level * weight or, if that is less, its limit. Sources reach
    # their limits in the order of limit / weight, so the level follows from running sums in that order.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(most_repeats))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighted.withColumn("level", level).withColumn("below", F.col("level") * F.col("weight") <= limit)
    final = F.min(F.when(F.col("below"), F.struct(F.col("source_size") / F.col("weight"), F.col("level"))))
    return levels.withColumn("final", final.over(every)["level"]).select(
        "source", "source_size", "n_docs", F.least(limit, F.coalesce(F.col("final") * F.col("weight"), limit)).alias("target")
    )


def _uniform(*values: str | Column) -> Column:
    """A number in [0, 1) from the upper 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, seed: int, weights: int = 3, most_repeats: float = 3.0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id``, ``text``, ``source``).

    A source's repetition rate is its target (see :func:`source_targets`) over
    its size.  Each document is taken as often as the whole part of that rate,
    and once more with the probability of the rest, decided by hashes of
    ``seed``, so that reruns agree.  Independent draws would miss the target by
    a few long documents.  So a source is dealt into groups of about ``GROUP``
    documents, and going from long to short ones in a group, every document
    adds its probability to a sum that starts at a drawn number below 1; it is
    taken when the sum passes a whole number.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (``size`` times ``copies``), one row per input
    row.  Null texts and texts without words have size 0; a source without any
    words has target 0 and is not taken; a null source is a source of its own;
    repeated rows are decided alike; other columns are ignored.
    """
    sizes = docs.select(F.col("doc_id").alias("doc_id"), F.col("source").alias("source"), word_count(F.col("text")).alias("size"))
    targets = source_targets(sizes, weights, most_repeats).withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.ceil(F.col("n_docs") / GROUP))
    dealt = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumns({"rate": rate, "group": group})
    from_long = Window.partitionBy("source", "group").orderBy(F.desc("size"), F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    ranked = dealt.withColumn("rank", F.dense_rank().over(from_long))
    rest = F.col("rate") - F.floor("rate")
    start = _uniform(F.lit(seed), "source", "group")
    extra = F.floor(F.col("rank") * rest + start) - F.floor((F.col("rank") - 1) * rest + start)
    return ranked.select(
        "doc_id", "size", "source_size", "target", (F.floor("rate") + extra).alias("copies")
    ).withColumn("taken", F.col("size") * F.col("copies"))


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of the mix: each row of ``docs`` as often as ``mix`` has ``copies`` for its ``doc_id``."""
    copies = unused(docs, "copies")
    chosen = mix.filter(F.col("copies") > 0).groupBy("doc_id").agg(F.max("copies").alias(copies))
    repeated = docs.join(chosen, "doc_id").withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
    return repeated.select(*docs.columns)
