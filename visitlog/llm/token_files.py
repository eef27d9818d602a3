"""Token ids as flat binary files that training jobs can map into memory.

A corpus is a folder of file pairs and a Parquet table ``files``:

``<name>.ids``
    token ids of consecutive documents, back to back, as little-endian
    unsigned integers (16 bits if the vocabulary allows, else 32);
``<name>.docs``
    for each document its id and the position of its first token within the
    ``.ids`` file, and at last (-1, number of tokens), all signed 64-bit
    integers; a document without an id has the smallest such integer instead;
``files``
    one row per pair: ``part`` (order), ``name``, ``n_docs``, ``n_tokens``,
    ``base`` (tokens in all pairs before it) and ``id_bytes``.

A document's place in the corpus is its file's ``base`` plus its position in
the file, so files can be written independently and in any order.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlog.llm.text_hashing import slices
from visitlog.llm.word_encoder import id_encoder, id_type


#: Stands in files for a missing document id.
NO_ID = -(2**63)


def _full_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with the file system that Spark's own writers would use for it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(system.makeQualified(path).toString())


def _open_folder(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full address, and the path in it."""
    if address.startswith("file:"):
        return fs.LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> None:
    """Write the ids of every text of ``docs`` (``doc_id``, ``text``) in ascending ``doc_id`` order.

    ``end_id`` follows each document.  Null and empty texts hold just that id;
    documents whose ``doc_id`` is null come first, and are read as such again;
    repeated rows are written each; an empty table gives an empty ``files``
    table; other columns are ignored.  ``folder`` must not exist and must be
    reachable from all executors.

    Documents are range-partitioned by id and each task writes one pair of
    files.  A task that Spark repeats writes a new pair under another name;
    only pairs named in ``files`` belong to the corpus.
    """
    spark = docs.sparkSession
    kind = id_type(tokenizer_file)
    folder = _full_address(spark, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next(batches, None)
        if batch is None:
            return
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        system, path = _open_folder(folder)
        system.create_dir(path, recursive=True)
        encode = id_encoder(tokenizer_file, kind)
        end = np.array([end_id], dtype=kind).tobytes()
        n_docs = n_tokens = 0
        with system.open_output_stream(f"{path}/{name}.ids") as ids, system.open_output_stream(f"{path}/{name}.docs") as places:
            while batch is not None:
                for rows in slices(batch):
                    packed = encode(rows.column("text").to_pylist())
                    sizes = np.array([len(x) // kind.itemsize + 1 for x in packed], dtype=np.int64)
                    starts = n_tokens + np.cumsum(sizes) - sizes
                    ids.write(b"".join(part for x in packed for part in (x, end)))
                    places.write(np.column_stack([pc.fill_null(rows.column("doc_id"), NO_ID).to_numpy(), starts]).astype("<i8").tobytes())
                    n_docs += len(packed)
                    n_tokens += int(sizes.sum())
                batch = next(batches, None)
            places.write(np.array([-1, n_tokens], dtype="<i8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(write, "part long, name string, n_docs long, n_tokens long")
    written.write.parquet(f"{folder}/written")  # once, so that every later read sees the same names
    # One row per file: the running sum is over as many rows as there were tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (
        spark.read.parquet(f"{folder}/written")
        .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
        .withColumn("id_bytes", F.lit(kind.itemsize))
        .write.parquet(f"{folder}/files")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the corpus in ``folder``, read from its files.

    Returns ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the unsigned CRC-32 of the ids as
    little-endian unsigned 32-bit integers.  Files are mapped into memory where
    the file system allows it.
    """
    folder = _full_address(spark, folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _open_folder(folder)

        def content(name: str, kind: np.dtype) -> np.ndarray:
            if isinstance(system, fs.LocalFileSystem):
                return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
            with system.open_input_file(f"{path}/{name}") as file:
                return np.frombuffer(file.read_buffer(), dtype=kind)

        for batch in batches:
            for row in batch.to_pylist():
                ids = content(f"{row['name']}.ids", np.dtype(f"<u{row['id_bytes']}"))
                places = content(f"{row['name']}.docs", np.dtype("<i8")).reshape(-1, 2)
                for at in range(0, row["n_docs"], 10_000):
                    some = places[at : at + 10_001]
                    starts, stops = some[:-1, 1], some[1:, 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, stops)]
                    doc_ids = pa.array(np.ascontiguousarray(some[:-1, 0]), mask=some[:-1, 0] == NO_ID)
                    columns = [row["base"] + starts, stops - starts, np.array(sums, dtype=np.int64)]
                    yield pa.RecordBatch.from_arrays([doc_ids, *(pa.array(np.ascontiguousarray(x)) for x in columns)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    files = spark.read.parquet(f"{folder}/files")
    n_files = max(1, files.count())
    return files.repartitionByRange(n_files, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
