"""Removal of runs of lines that an earlier document, or the same one earlier on, already has.

A run is repeated if it has ``RUN_WORDS`` words or more, in one line or many.

1. Every line starts a short piece of whole lines.  Of the pieces inside each
   possible run, the one with the smallest hash is its fingerprint
   (winnowing).  Copies of a run choose the same one, wherever they stand.
2. Fingerprints are joined over the corpus.  Those that occur once end here, and
   with them nearly all text.
3. Around the others, matches are extended both ways to whole runs.  The first
   place of each run keeps its lines, and all later ones lose them.

Everything is a DataFrame expression.  A run that very many documents hold is
joined with one row, its first place, not with all its other places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlog.llm.columns import let, unused
from visitlog.sources.storage import materialize

#: Words from which on a repeated run of lines is removed, and those of the pieces that fingerprints are taken of.
RUN_WORDS, PIECE_WORDS = 50, 25


def text_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``at`` (from 0), ``hash`` and ``words`` of every line with a word, without white space around it."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.regexp_replace(line, r"^\s+|\s+$", "")), lambda line: line != "")
    counted = F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("hash"), F.size(F.split(line, r"\s+")).alias("words")))
    # A text too short for a run needs no lines.
    long_enough = docs.filter(F.length("text") >= 2 * RUN_WORDS - 1)
    return long_enough.select("doc_id", F.posexplode(counted).alias("at", "line")).select("doc_id", "at", "line.hash", "line.words")


def shortest_runs(lines: DataFrame) -> DataFrame:
    """For every line the shortest run from there: ``doc_id``, ``at``, ``n_lines``, ``run`` (its hash) and ``fingerprint``.

    Where a line starts is counted in words.  A run of 50 words has all lines
    that start less than 50 words on, and so holds every piece of 25 words
    that starts at most 25 words on.
    """
    in_order = Window.partitionBy("doc_id").orderBy("at")
    start = F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("words")
    by_words = Window.partitionBy("doc_id").orderBy("start")
    run, piece = by_words.rangeBetween(0, RUN_WORDS - 1), by_words.rangeBetween(0, PIECE_WORDS - 1)
    pieces = lines.withColumn("start", start).select(
        "doc_id", "at", "start", F.sum("words").over(run).alias("run_words"), F.collect_list("hash").over(run).alias("lines"), F.xxhash64(F.collect_list("hash").over(piece)).alias("piece")
    )
    fingerprint = F.min("piece").over(by_words.rangeBetween(0, RUN_WORDS - PIECE_WORDS))
    runs = pieces.withColumn("fingerprint", fingerprint).filter(F.col("run_words") >= RUN_WORDS)
    return runs.select("doc_id", "at", F.size("lines").alias("n_lines"), F.xxhash64("lines").alias("run"), "fingerprint")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that belong to later copies of a run of lines.

    Returns ``doc_id`` and ``lines``, the ascending numbers (from 0, blank
    lines not counted) of a document's repeated lines; documents without any
    have no row.  Copies are later if their ``doc_id`` is larger, or if they
    stand further down in the same text.  Lines compare without white space
    around them.  Null and empty texts, and those of fewer than ``RUN_WORDS``
    words, have no runs.  Rows that repeat a ``doc_id`` count as one document.
    Other columns are ignored.

    All runs of ``RUN_WORDS`` words or more are found, and no shorter ones:
    closing brackets, headings or refrains may repeat.
    """
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = text_lines(known).dropDuplicates(["doc_id", "at"])
    runs = materialize(shortest_runs(lines), "line-runs")
    # Runs next to each other mostly share their fingerprint; those of one document are first made one row.
    places = runs.groupBy("fingerprint", "doc_id").agg(F.count_distinct("run").alias("n_runs"), F.count("*").alias("n"))
    shared = places.groupBy("fingerprint").agg(F.count("*").alias("n_docs"), F.max(F.col("n") > F.col("n_runs")).alias("within")).filter("n_docs > 1 OR within")
    candidates = runs.join(shared.select("fingerprint"), "fingerprint", "left_semi")
    firsts = candidates.groupBy("run").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = candidates.join(firsts.drop("n"), "run").filter(F.struct("doc_id", "at") != F.col("first"))
    found = later.select("doc_id", F.explode(F.sequence("at", F.col("at") + F.col("n_lines") - 1)).alias("line"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the lines that :func:`repeated_lines` finds taken out of ``text``.

    All rows and columns stay; a text that consists of repeated lines becomes
    empty, and one without any is unchanged, blank lines included.
    """
    drop = unused(docs, "drop")
    found = repeated_lines(docs).select("doc_id", F.col("lines").alias(drop))

    def remaining(lines: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(lines) - 1)
        filled = F.filter(every, lambda at: F.regexp_replace(F.get(lines, at), r"\s+", "") != "")
        # Numbers of the dropped lines with blank ones counted, then all others in order.
        dropped = let(filled, lambda filled: F.transform(F.col(drop), lambda line: F.get(filled, line)))
        return F.transform(F.array_except(every, dropped), lambda at: F.get(lines, at))

    shorter = F.array_join(let(F.split("text", "\n"), remaining), "\n")
    text = F.when(F.col(drop).isNull(), F.col("text")).otherwise(shorter).alias("text")
    return docs.join(found, "doc_id", "left").select(*[text if name == "text" else F.col(f"`{name}`") for name in docs.columns])
