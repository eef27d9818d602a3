"""Jobs over a folder of corpus tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from visitlog.llm.near_duplicates import near_duplicates
from visitlog.llm.page_text import extract_pages
from visitlog.llm.quality_rules import judge_quality
from visitlog.llm.repeated_lines import without_repeated_lines
from visitlog.llm.repeated_passages import repeated_passages
from visitlog.llm.sequence_packing import pack_sequences
from visitlog.llm.source_mix import mix_sources
from visitlog.llm.token_counts import count_tokens
from visitlog.llm.token_files import read_token_files, write_token_files
from visitlog.llm.vector_duplicates import near_duplicate_vectors
from visitlog.llm.vector_search import nearest_vectors
from visitlog.sources.storage import fresh_dir
from visitlog.sources.tables import read_table

SEQUENCE_TOKENS = 2048
MIX_SEED = 17


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512."""
    return count_tokens(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"), limit=512)


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, then list the documents found in them."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), tokenizer_path("word_bpe_49k.json"), folder, end_id=2)
    return read_token_files(spark, folder)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often each document is taken so that sources reach their target weights."""
    return mix_sources(read_table(spark, tables, "documents"), seed=MIX_SEED)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_sequences(read_table(spark, tables, "documents"), tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group and number of links of every document."""
    return near_duplicates(read_table(spark, tables, "documents"))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in all documents."""
    return repeated_passages(read_table(spark, tables, "documents"), min_words=50)


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, without runs of lines that an earlier place in the corpus has."""
    return without_repeated_lines(read_table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    return judge_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read_table(spark, tables, "pages"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, tables, "embeddings"), every=20, k=20)


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group and number of links of every embedding."""
    return near_duplicate_vectors(read_table(spark, tables, "embeddings"))
