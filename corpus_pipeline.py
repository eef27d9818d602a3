"""From raw documents to packed training sequences.

Every stage takes the documents that its predecessor kept; all but the last
return the columns of ``documents``, whatever further ones there are.  Null
and empty texts fail the quality rules, repeated rows are near duplicates of
each other, and empty tables give empty ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.llm.columns import unused
from visitlog.llm.near_duplicates import keep_one_of_each, near_duplicates
from visitlog.llm.quality_rules import judge_quality, keep_good
from visitlog.llm.queries import MIX_SEED, SEQUENCE_TOKENS, tokenizer_path
from visitlog.llm.repeated_lines import without_repeated_lines
from visitlog.llm.sequence_packing import pack_sequences
from visitlog.llm.source_mix import WORD, mix_sources, repeat_documents
from visitlog.sources.storage import materialize
from visitlog.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs, judge_quality(docs, read_table(spark, tables, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without runs of lines that stand earlier in the corpus; those with nothing else go.

    Documents that had no text before stay, as this stage has nothing against them.
    """
    emptied = unused(docs, "emptied")
    had_text = docs.withColumn(emptied, F.coalesce(F.length("text") > 0, F.lit(False)))
    shorter = without_repeated_lines(had_text).filter(~F.col(emptied) | F.col("text").rlike(WORD)).drop(emptied)
    if "n_chars" not in docs.columns:
        return shorter
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs, near_duplicates(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents repeated or thinned out so that sources reach their target weights."""
    return repeat_documents(docs, mix_sources(docs, seed=MIX_SEED))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every piece of a document in the training sequences."""
    return pack_sequences(docs, tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next starts."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
