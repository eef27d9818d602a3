"""Zipped releases: list members and expand them into lines on the executors.

An archive is one row, so a single task opens it.  That task only cuts it into
its members, still compressed; they are then dealt out, and each one is
unpacked by a task of its own, in blocks of 1 MiB that leave as Arrow batches.
A member's text is therefore never held as a whole, and the members of a large
archive are unpacked side by side.  This is the only place where Python touches
row data: ZIP decoding has no Spark built-in.

Members whose path starts with ``__MACOSX/`` are resource-fork junk, not
logs; paths ending in ``/`` are folders.  Kept members are UTF-8 text split on
``\\n``; each line keeps a final ``\\r`` (so CRLF members stay recognisable)
and the empty text after a final terminator is not a line.
"""

from __future__ import annotations

import bz2
import struct
import zipfile
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JUNK_PREFIX = "__MACOSX/"
BLOCK = 1 << 20
#: Bytes before a member's name and extra field, whose lengths are the last two numbers there.
LOCAL_HEADER = struct.Struct("<26xHH")

LINE_SCHEMA = "archive_name string, member string, line_no int, line string"
_ENTRIES = pa.schema(
    [
        ("archive_name", pa.string()),
        ("member", pa.string()),
        ("is_dir", pa.bool_()),
        ("junk", pa.bool_()),
        ("n_bytes", pa.int64()),
        ("method", pa.int32()),
        ("checksum", pa.int64()),
        ("packed", pa.binary()),
    ]
)
_ENTRY_SCHEMA = "archive_name string, member string, is_dir boolean, junk boolean, n_bytes bigint, method int, checksum bigint, packed binary"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of archives. Only logs keep their ``packed`` bytes."""
    for batch in batches:
        for name, content in zip(batch.column("archive_name").to_pylist(), batch.column("content")):
            if not content.is_valid:
                continue
            buffer = content.as_buffer()
            with zipfile.ZipFile(pa.BufferReader(buffer)) as archive:
                for info in archive.infolist():
                    junk, packed = info.filename.startswith(JUNK_PREFIX), None
                    if not junk and not info.is_dir():
                        if info.flag_bits & 1:
                            raise zipfile.BadZipFile(f"{name}: {info.filename} is encrypted")
                        start = info.header_offset + LOCAL_HEADER.size + sum(LOCAL_HEADER.unpack_from(buffer, info.header_offset))
                        packed = buffer.slice(start, info.compress_size).to_pybytes()
                    row = (name, info.filename, info.is_dir(), junk, info.file_size, info.compress_type, info.CRC, packed)
                    yield pa.RecordBatch.from_arrays([pa.array([x], field.type) for x, field in zip(row, _ENTRIES)], schema=_ENTRIES)


def _entries(archives: DataFrame) -> DataFrame:
    """One row per member, dealt out so that tasks share the members of an archive."""
    cut = archives.select("archive_name", "content").mapInArrow(_cut, _ENTRY_SCHEMA)
    return cut.repartition("archive_name", "member")


def _blocks(entry: dict) -> Iterator[bytes]:
    """The unpacked bytes of a member, some at a time."""
    packed, name, checksum = entry["packed"], f"{entry['archive_name']}: {entry['member']}", 0
    if entry["method"] == zipfile.ZIP_STORED:
        blocks = (packed[start : start + BLOCK] for start in range(0, len(packed), BLOCK))
    elif entry["method"] == zipfile.ZIP_DEFLATED:
        blocks = _inflated(packed)
    elif entry["method"] == zipfile.ZIP_BZIP2:
        blocks = iter([bz2.decompress(packed)])
    else:
        raise NotImplementedError(f"{name} has compression method {entry['method']}")
    for block in blocks:
        checksum = zlib.crc32(block, checksum)
        yield block
    if checksum != entry["checksum"]:
        raise zipfile.BadZipFile(f"{name} is damaged")


def _inflated(packed: bytes) -> Iterator[bytes]:
    stream = zlib.decompressobj(-zlib.MAX_WBITS)
    while packed and not stream.eof:
        yield stream.decompress(packed, BLOCK)
        packed = stream.unconsumed_tail
    yield stream.flush()


def _lines(entry: dict) -> Iterator[pa.Array]:
    """The lines of a member, as many at a time as a block holds."""
    held: list[bytes] = []
    for block in _blocks(entry):
        whole, newline, rest = block.rpartition(b"\n")
        if newline:
            text = b"".join([*held, whole]).decode("utf-8", errors="replace")
            yield pc.split_pattern(pa.array([text], pa.large_string()), "\n").flatten().cast(pa.string())
            held = []
        held.append(rest)
    if last := b"".join(held):
        yield pa.array([last.decode("utf-8", errors="replace")])


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            entry = batch.slice(row, 1).to_pylist()[0]
            done = 0
            for lines in _lines(entry):
                names = [pa.repeat(pa.scalar(entry[name], pa.string()), len(lines)) for name in ("archive_name", "member")]
                numbers = pa.array(np.arange(done, done + len(lines), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([*names, numbers, lines], names=["archive_name", "member", "line_no", "line"])
                done += len(lines)


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines, blank lines, and whether any line ends with ``\\r``; nothing for folders and junk."""
    for batch in batches:
        profiles = []
        for row in range(batch.num_rows):
            entry = batch.slice(row, 1).to_pylist()[0]
            n_lines, n_blank, crlf = 0, 0, False
            for lines in _lines(entry) if entry["packed"] is not None else ():
                n_lines += len(lines)
                n_blank += pc.sum(pc.is_in(lines, pa.array(["", "\r"]))).as_py()
                crlf = crlf or pc.any(pc.ends_with(lines, "\r")).as_py()
            profiles.append((n_lines, n_blank, crlf) if entry["packed"] is not None else (None, None, None))
        found = [pa.array(x, kind) for x, kind in zip(zip(*profiles), (pa.int64(), pa.int64(), pa.bool_()))]
        if found:
            same = ["archive_name", "member", "is_dir", "junk", "n_bytes"]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in same), *found], names=[*same, "n_lines", "n_blank", "crlf"])


def read_archive_files(spark, paths) -> DataFrame:
    """ZIP files under ``paths`` as ``archive_name, content, landed_at`` rows.

    Spark's ``binaryFile`` source reads each file whole into one row (an
    archive cannot be split); ``landed_at`` is the file's modification time.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths)
    return raw.select(
        F.element_at(F.split("path", "/"), -1).alias("archive_name"),
        "content",
        F.col("modificationTime").alias("landed_at"),
    )


def archive_members(archives: DataFrame) -> DataFrame:
    """Every entry of every archive: its kind and size, and for logs lines, blank lines and line endings."""
    schema = "archive_name string, member string, is_dir boolean, junk boolean, n_bytes bigint, n_lines bigint, n_blank bigint, crlf boolean"
    return _entries(archives).mapInArrow(_profile_rows, schema)


def archive_lines(archives: DataFrame) -> DataFrame:
    """Every line of every kept member, line 0 included, final ``\\r`` kept."""
    return _entries(archives).where("packed IS NOT NULL").mapInArrow(_line_rows, LINE_SCHEMA)
