"""Token counts of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.llm.text_hashing import slices
from visitlog.llm.word_encoder import count_encoder


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int) -> DataFrame:
    """Bytes and tokens of every text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per input row.  A null text counts
    as empty; repeated rows are counted each; other columns are ignored.  Only
    lengths leave the Arrow function.  It encodes texts in batches of about
    equal bytes, and long texts in pieces that no token crosses.
    """

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = count_encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                n_tokens = pa.array(count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()), n_tokens],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
