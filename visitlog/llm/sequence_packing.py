"""Packing of token sequences into training sequences of a fixed length.

Online best-fit with bounded space: a fixed number of sequences is open at a
time, found through a bitset with one bit per amount of free space.  A piece
goes where it leaves the least space; if it fits nowhere and no further
sequence may be opened, the fullest one is closed.

Every task packs the texts it reads.  Pieces in sequences that are still open at
its end are packed once more with those of other tasks, so that many small
tasks fill their sequences as well as a few large ones.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.llm.text_hashing import slices
from visitlog.llm.word_encoder import id_encoder
from visitlog.sources.storage import materialize

#: Sequences open at a time in each task.
OPEN_SEQUENCES = 512
#: Left-over pieces that a task packs again, about, and sequences open there at a time.
REPACKED_ROWS = 50_000
#: Sequence numbers of the second packing start here.
SECOND = 1 << 61


class OpenSequences:
    """The open sequences of one task."""

    def __init__(self, capacity: int, most_open: int, first_id: int):
        self.capacity, self.most_open, self.next_id = capacity, most_open, first_id
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while a sequence with s free tokens is open
        self.n_open = 0

    def _take(self, space: int) -> int:
        """Remove one open sequence with ``space`` free tokens."""
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return sequence

    def open(self) -> list[int]:
        return [sequence for sequences in self.by_space for sequence in sequences]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.n_open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = space - length
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - space


def pack_sequences(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack every text of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens.

    A document is its text's ids followed by ``end_id``; one longer than
    ``capacity`` is cut into full pieces and a last, shorter one.  Returns one
    row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's
    ids before it), ``length``, ``ids_crc32`` (unsigned, of the ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``.
    Null and empty texts give a piece with just ``end_id``; repeated rows are
    packed each; other columns are ignored.

    Texts are not shuffled; only left-over pieces are, as numbers without their
    ids.  Within a batch the long pieces go first.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pieces of a task's texts, and at last a row without a length for each sequence that is still open."""
        kind = np.dtype("<u4")
        encode = id_encoder(tokenizer_file, kind)
        end = np.array([end_id], dtype=kind).tobytes()
        step = capacity * kind.itemsize
        sequences = OpenSequences(capacity, most_open, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encode(part.column("text").to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), step)):
                        own = ids[at : at + step]
                        rows.append((doc_id, piece, piece * capacity, len(own) // kind.itemsize, zlib.crc32(own)))
                rows.sort(key=lambda row: -row[3])
                places = [sequences.place(row[3]) for row in rows]
                columns = [*zip(*rows), *zip(*places)]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types)], schema=schema)
        yield pa.RecordBatch.from_pylist([{"sequence_id": sequence} for sequence in sequences.open()], schema=schema)

    def pack_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The longest pieces come first, so sequences stay open for the short ones that fill them.
        sequences = OpenSequences(capacity, REPACKED_ROWS, SECOND + (TaskContext.get().partitionId() << 36))
        for batch in batches:
            places = [pa.array(x, pa.int64()) for x in zip(*map(sequences.place, batch.column("length").to_pylist()))]
            if places:
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *places], schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64())]
        + [("ids_crc32", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = materialize(texts.mapInArrow(pack, columns), "packed-pieces")
    pieces, still_open = packed.filter("length IS NOT NULL"), packed.filter("length IS NULL").select("sequence_id")
    left = materialize(pieces.join(still_open, "sequence_id", "left_semi").select(*packed.columns), "left-over-pieces")
    tasks = math.ceil(max(1, left.count()) / REPACKED_ROWS)
    again = left.repartition(tasks, F.xxhash64("doc_id", "piece", "ids_crc32")).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return pieces.join(still_open, "sequence_id", "left_anti").select(*packed.columns).union(again.mapInArrow(pack_again, columns))
