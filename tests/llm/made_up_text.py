"""Made-up texts and document tables for the tests of this folder."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, vocabulary: int = 4000) -> list[str]:
    """``n`` made-up words that hardly ever repeat a run."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    """A documents table of the texts; ids count from 0."""
    rows = [(i, text, "en", sources[i] if sources else "s", None if text is None else len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
