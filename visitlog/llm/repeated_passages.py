"""Passages that occur more than once in a corpus, found with a sparse suffix array.

1. Suffixes are kept only at content-selected positions: where the hash of the
   next few words is the smallest of its neighbourhood.  Copies of a passage
   select the same positions, and every passage of ``min_words`` has one.
2. Positions whose words occur just once in the corpus are dropped.  The others
   are sorted by the words that follow them, and neighbours in that order are
   compared.
3. Each match is extended to the right and to the left.  Matches of
   ``min_words`` or more are reported, those that overlap as one passage.
4. Where words occur so often that copies of a passage may not be neighbours,
   and no match covers the surroundings yet, every possible passage around the
   position is compared by its hash.

Text compares by 32-bit hashes of its words, 50 of them in a row, so that a
passage without an equal elsewhere is practically never reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlog.llm.text_hashing import hash_ngrams, hash_words, mix, slices
from visitlog.sources.storage import materialize

#: Words hashed together at a position. With windows of min_words - GRAM_WORDS + 1 positions, each passage of min_words has a selected one.
GRAM_WORDS = 8
#: Following rows of the sorted order that each one is compared with.
NEIGHBOURS = 4


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def select_positions(grams: np.ndarray, whole: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``window`` consecutive positions of one text.

    ``ends`` has for each position where its text ends.  In text that repeats itself over and
    over, equal minima follow each other closely.  Those at the beginning, which show that it
    repeats, are kept, and then about four in a window.
    """
    n_windows = len(grams) - window + 1
    if n_windows < 1:
        return np.zeros(0, dtype=np.int64)
    smallest = _sliding(grams, window, np.minimum)
    in_one_text = whole[window - 1 :] & (ends[:n_windows] == ends[window - 1 :])
    smallest = np.where(in_one_text, smallest, 0)
    around = np.concatenate([np.zeros(window - 1, dtype=np.uint64), smallest, np.zeros(window - 1, dtype=np.uint64)])
    chosen = np.flatnonzero((_sliding(around, window, np.maximum) == grams) & whole)
    if not len(chosen):
        return chosen
    fresh = np.ones(len(chosen), dtype=bool)
    fresh[1:] = (grams[chosen[1:]] != grams[chosen[:-1]]) | (np.diff(chosen) >= window) | (ends[chosen[1:]] != ends[chosen[:-1]])
    part = (chosen - np.maximum.accumulate(np.where(fresh, chosen, 0))) // max(1, window // 4)
    fresh[1:] |= (part[1:] != part[:-1]) | (part[1:] == 0)
    return chosen[fresh]


def _shared(hashes: np.ndarray, apart: int) -> np.ndarray:
    """For each row the words that it has in common with the row ``apart`` further on, from the first one."""
    differ = (hashes[apart:] != hashes[:-apart]) | (hashes[apart:] == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), hashes.shape[1])


def _matches(rows: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Passages of at least ``min_words`` that close rows of the sorted order share, for either of the two."""
    after, before = (
        np.frombuffer(b"".join(rows.column(side).to_pylist()), dtype=">u4").reshape(-1, min_words) for side in ("after", "before")
    )
    doc_id, at = rows.column("doc_id").to_numpy(), rows.column("at").to_numpy()
    out = [[np.zeros(0, dtype=np.int64)] for _ in range(4)]
    for apart in range(1, min(NEIGHBOURS, rows.num_rows - 1) + 1):
        right, left = _shared(after, apart), _shared(before, apart)
        found = np.flatnonzero(right + left >= min_words)
        for own, other in ((found, found + apart), (found + apart, found)):
            for column, values in zip(out, (doc_id[own], at[own] - left[found], at[own] + right[found], doc_id[other])):
                column.append(values)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], names=["doc_id", "start_word", "end_word", "also_in"])


def _windows(before: np.ndarray, after: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``min_words`` around positions that hold the words hashed there: row, words before the position, hash."""
    around = np.concatenate([before[:, ::-1], after], axis=1).astype(np.uint64)
    base = 0x9E3779B97F4A7C15
    inverse, last = np.uint64(pow(base, -1, 1 << 64)), np.uint64(pow(base, min_words - 1, 1 << 64))
    value = np.zeros(len(around), dtype=np.uint64)
    for word in around[:, min_words - 1 :: -1].T if min_words else ():
        value = value * np.uint64(base) + word
    rows, lefts, hashes = [], [], []
    for start in range(min_words + 1):
        left = min_words - start
        if left <= min_words - GRAM_WORDS:
            inside = np.flatnonzero((around[:, start : start + min_words] > 0).all(axis=1))
            rows.append(inside)
            lefts.append(np.full(len(inside), left))
            hashes.append(mix(value[inside]))
        if left:
            value = (value - around[:, start]) * inverse + around[:, start + min_words] * last
    return tuple(map(np.concatenate, (rows, lefts, hashes)))


def _merged(matches: DataFrame) -> DataFrame:
    """Matches that overlap or touch as one passage."""
    in_order = Window.partitionBy("doc_id").orderBy("start_word", "end_word")
    reach = F.max("end_word").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("start_word") <= reach, 0).otherwise(1)
    numbered = matches.distinct().withColumn("fresh", fresh).withColumn("passage", F.sum("fresh").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("doc_id", "passage").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("also_in").alias("also_in"))
    return merged.drop("passage")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) of ``min_words`` or more words that occur elsewhere too.

    Returns one row per passage: ``doc_id``, ``start_word`` and ``end_word``
    (from 0, end exclusive) and ``also_in``, a document that was found to share
    a part of at least ``min_words`` words, the smallest of those found (the
    document itself, if it repeats itself).  All occurrences are listed, the
    first one too.  Null texts, texts of fewer words and empty tables give no
    rows.  A repeated row repeats its whole text.  Other columns are ignored.
    """
    window = min_words - GRAM_WORDS + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = hash_words(part.column("text"))
                grams, whole = hash_ngrams(words, GRAM_WORDS)
                lengths = np.diff(words.bounds)
                chosen = select_positions(grams, whole, np.repeat(words.bounds[1:], lengths), window)
                row = np.searchsorted(words.bounds, chosen, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array((chosen - words.bounds[row]).astype(np.int32)), pa.array(grams[chosen].view(np.int64))],
                    names=["doc_id", "at", "gram"],
                )

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around = np.arange(min_words)
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                words = hash_words(part.column("text"))
                short = np.maximum(words.hashes >> np.uint64(32), np.uint64(1)).astype(">u4")
                places = part.column("places")
                row = np.repeat(np.arange(part.num_rows), np.diff(places.offsets.to_numpy()))
                at, often = places.flatten().flatten()
                at = at.to_numpy()
                start, stop = words.bounds[row], words.bounds[row + 1]
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(at), often]
                for place in ((start + at)[:, None] + around, (start + at)[:, None] - 1 - around):
                    inside = (place >= start[:, None]) & (place < stop[:, None])
                    hashes = np.where(inside, short[np.where(inside, place, 0)], 0).astype(">u4")
                    columns.append(pa.array([x.tobytes() for x in hashes], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "at", "often", "after", "before"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Matches of a sorted run, and its first and last rows, which have neighbours in other runs."""

        def outermost(rows: pa.RecordBatch) -> pa.RecordBatch:
            blank = pa.nulls(rows.num_rows, pa.int64())
            return pa.RecordBatch.from_arrays([rows.column(0), blank, blank, blank, *rows.columns[1:]], names=names)

        names = ["doc_id", "start_word", "end_word", "also_in", "at", "after", "before"]
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None:
                yield outermost(batch.slice(0, NEIGHBOURS))
            rows = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            found = _matches(rows, min_words)
            blank = [pa.nulls(found.num_rows, t) for t in (pa.int32(), pa.binary(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*(x.cast(pa.int64()) for x in found.columns), *blank], names=names)
            last = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
        if last is not None:
            yield outermost(last)

    def between(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [batch for batch in batches if batch.num_rows]
        if rows:
            found = _matches(pa.Table.from_batches(rows).combine_chunks().to_batches()[0], min_words)
            yield pa.RecordBatch.from_arrays([x.cast(pa.int64()) for x in found.columns], names=found.schema.names)

    chosen = materialize(texts.mapInArrow(positions, "doc_id long, at int, gram long"), "positions")
    # Of a few equal rows, all are neighbours in any order.
    repeated = chosen.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram", (F.col("n") > NEIGHBOURS + 1).alias("often"))
    # A text has a bounded number of positions, so this list never outgrows its document.
    places = chosen.join(repeated, "gram").groupBy("doc_id").agg(F.collect_set(F.struct("at", "often")).alias("places"))
    sorted_by = ["after", "doc_id", "at"]
    suffix = materialize(
        texts.join(places, "doc_id").mapInArrow(suffixes, "doc_id long, at int, often boolean, after binary, before binary"), "suffixes"
    )
    runs = suffix.drop("often").repartitionByRange(*sorted_by).sortWithinPartitions(*sorted_by)
    schema = "doc_id long, start_word long, end_word long, also_in long"
    compared = materialize(runs.mapInArrow(neighbours, f"{schema}, at int, after binary, before binary"), "neighbours")
    # A few rows per task of the step before: few enough to compare in one.
    edges = compared.filter("after IS NOT NULL").select("doc_id", "at", "after", "before")
    joints = edges.repartition(1).sortWithinPartitions(*sorted_by).mapInArrow(between, schema)
    matches = compared.filter("after IS NULL").select("doc_id", "start_word", "end_word", "also_in").unionByName(joints)

    def all_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                sides = [np.frombuffer(b"".join(part.column(side).to_pylist()), dtype=">u4").reshape(-1, min_words) for side in ("before", "after")]
                row, left, hashes = _windows(*sides, min_words)
                at = part.column("at").to_numpy()[row] - left
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row)), pa.array(at.astype(np.int64)), pa.array(hashes.view(np.int64))], names=["doc_id", "start_word", "window"])

    passages = materialize(_merged(matches), "neighbour-passages")
    covered = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("passages"))
    surrounded = F.exists("passages", lambda x: (x["start_word"] <= F.greatest(F.col("at") - min_words + GRAM_WORDS, F.lit(0))) & (x["end_word"] >= F.col("at") + min_words))
    open_ = suffix.filter("often").join(covered, "doc_id", "left").filter(~F.coalesce(surrounded, F.lit(False)))
    windows = materialize(open_.select("doc_id", "at", "after", "before").mapInArrow(all_windows, "doc_id long, start_word long, window long"), "passage-windows")
    # The same place can be listed for several positions, so places are compared, not counted.
    place = F.struct("doc_id", "start_word")
    twice = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    other = F.when(place == F.col("first"), F.col("last.doc_id")).otherwise(F.col("first.doc_id"))
    more = windows.join(twice, "window").select("doc_id", "start_word", (F.col("start_word") + min_words).alias("end_word"), other.alias("also_in"))
    return _merged(passages.unionByName(more))
