"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

1. Each text becomes a MinHash signature.  Texts with equal words form a class;
   only the document with the smallest id of a class goes on.
2. Signatures that agree in all values of a band are candidates.  Their values
   are compared a few at a time, and a pair is dropped as soon as the
   posterior probability that it reaches the threshold is below a tolerance.
3. Remaining pairs only say which documents to verify together: within each of
   their connected groups, similarities are computed exactly from the shingles.

No step writes out pairs.  A task states for each of its documents how many
links it has and one document that it is connected to, so results grow with
the documents, whatever the size of a group of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.llm.row_blocks import in_blocks, least_linked, pairs, unit_bounds, whole_units
from visitlog.llm.text_hashing import hash_shingles, hash_texts, hash_words, slices
from visitlog.operators.graph import connected_components
from visitlog.sources.storage import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

#: 24 bands of 4 values: a pair at similarity 0.8 agrees in none of them once in 300,000 times.
BANDS, BAND_VALUES = 24, 4
VALUES = BANDS * BAND_VALUES
#: Signature values compared before each decision.
STEP = 16
#: Documents of a group compared in one task.
BLOCK_ROWS = 512

_FACTORS = np.random.default_rng(5).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest equal values among ``compared`` that keep a pair.

    With a uniform prior on the similarity, the posterior probability that it
    is at least ``threshold`` after m equal values is that of at most m
    successes in ``compared`` + 1 trials with chance ``threshold``.
    """
    posterior = 0.0
    for m in range(compared + 1):
        posterior += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if posterior >= tolerance:
            return m
    return compared


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words_a`` and ``words_b`` (hashes of all words in order) and ``signature``; no rows for texts without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 20):
                shingles = hash_shingles(part.column("text"), SHINGLE_WORDS)
                filled = np.flatnonzero(np.diff(shingles.bounds))
                if not len(filled):
                    continue
                starts = shingles.bounds[filled]
                values = np.empty((len(filled), VALUES), dtype=np.uint32)
                for k, factor in enumerate(_FACTORS):
                    values[:, k] = np.minimum.reduceat(shingles.hashes * factor, starts) >> np.uint64(32)
                a, b = hash_texts(hash_words(part.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(filled)), pa.array(a[filled].view(np.int64)), pa.array(b[filled].view(np.int64)), pa.array([row.tobytes() for row in values])],
                    names=["doc_id", "words_a", "words_b", "signature"],
                )

    return docs.mapInArrow(sign, "doc_id long, words_a long, words_b long, signature binary")


def likely_links(signed: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """``src``, ``dst``: links that connect all documents whose signatures keep them a candidate pair."""
    values = F.col("signature")
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring(values, 1 + 4 * BAND_VALUES * k, 4 * BAND_VALUES)) for k in range(BANDS)])
    banded = signed.select("doc_id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    candidates = banded.join(shared, "band").join(signed.select("doc_id", "signature"), "doc_id")
    fewest = [(k, fewest_matches(k, threshold, tolerance)) for k in range(STEP, VALUES + 1, STEP)]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            signature = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint32).reshape(-1, VALUES)
            ids = table.column("doc_id").to_numpy()
            for left, right in pairs(table):
                equal = np.zeros(len(left), dtype=np.int64)
                for upto, least in fewest:
                    equal += (signature[left, upto - STEP : upto] == signature[right, upto - STEP : upto]).sum(axis=1)
                    keep = equal >= least
                    left, right, equal = left[keep], right[keep], equal[keep]
                if len(left):
                    linked = np.unique(np.concatenate([left, right]))
                    label = linked[least_linked(len(linked), np.searchsorted(linked, left), np.searchsorted(linked, right))]
                    other = label != linked
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked[other]]), pa.array(ids[label[other]])], names=["src", "dst"])

    units = in_blocks(candidates, "band", "doc_id", F.col("n"), BLOCK_ROWS)
    return units.select("unit", "side", "doc_id", "signature").mapInArrow(compare, "src long, dst long").distinct()


def _shared_shingles(sets: list[np.ndarray], n_left: int) -> np.ndarray:
    """Shingles that each of the first ``n_left`` sets shares with each of all."""
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]])[:n_left]
    values, which, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(which, kind="stable")
    order = order[count[which[order]] > 1]
    _, column = np.unique(which[order], return_inverse=True)
    row, width = row[order], 4096
    shared = np.zeros((n_left, len(sets)), dtype=np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(sets), width), dtype=np.float32)
        present[row[a:b], column[a:b] - start] = 1
        shared += present[:n_left] @ present.T
    return shared


def exact_links(docs: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Links of similarity ``threshold`` or more within each group of documents.

    ``groups`` has ``doc_id``, ``component``, ``n`` (documents in the group)
    and ``n_copies`` (that the document stands for).  Returns ``doc_id``,
    ``n_links`` (copies that it is linked to) and ``linked`` (one document that
    links lead to, or itself), possibly several rows for a document.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                shingles = hash_shingles(part.column("text"), SHINGLE_WORDS)
                sets = [np.unique(shingles.hashes[a:b]).tobytes() for a, b in zip(shingles.bounds, shingles.bounds[1:])]
                kept = [part.column(name) for name in ("doc_id", "component", "n", "n_copies")]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(sets, pa.binary())], names=["doc_id", "component", "n", "n_copies", "shingles"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            ids, side, copies = (table.column(name).to_numpy() for name in ("doc_id", "side", "n_copies"))
            packed = table.column("shingles").to_pylist()
            links, linked = np.zeros(len(ids), dtype=np.int64), ids.copy()
            bounds = unit_bounds(table)
            for start, stop in zip(bounds, bounds[1:]):
                if stop - start == 1:
                    continue
                sets = [np.frombuffer(x, dtype=np.uint64) for x in packed[start:stop]]
                across = int(side[start:stop].sum())
                n_left = len(sets) - across
                sizes = np.array([len(x) for x in sets], dtype=np.float64)
                shared = _shared_shingles(sets, n_left)
                similar = shared / (sizes[:n_left, None] + sizes[None, :] - shared) >= threshold
                if across:
                    similar[:, :n_left] = False
                    links[start + n_left : stop] = copies[start : start + n_left] @ similar[:, n_left:]
                else:
                    np.fill_diagonal(similar, False)
                links[start : start + n_left] = similar @ copies[start:stop]
                linked[start:stop] = ids[start:stop][least_linked(len(sets), *np.nonzero(similar))]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links), pa.array(linked)], names=["doc_id", "n_links", "linked"])

    sets = docs.join(groups, "doc_id").mapInArrow(collect, "doc_id long, component long, n long, n_copies long, shingles binary")
    units = in_blocks(sets, "component", "doc_id", F.col("n"), BLOCK_ROWS)
    return units.drop("component", "n").mapInArrow(verify, "doc_id long, n_links long, linked long")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = 1e-4) -> DataFrame:
    """The near-duplicate group of every text of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is ``threshold`` or more; a text of fewer words has one
    shingle, all its words.  Returns one row per document: ``doc_id``,
    ``class_id`` (smallest id that links lead to, over any number of steps),
    ``copy_of`` (smallest id with the same words) and ``n_links`` (documents
    linked to it).  Null texts and texts without words are linked to nothing.
    ``doc_id`` must be unique; rows that repeat an id count as one document.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(signatures(texts), "signatures")
    same = signed.groupBy("words_a", "words_b").agg(F.min("doc_id").alias("copy_of"), F.countDistinct("doc_id").alias("n_copies"))
    same = materialize(same, "same-words")
    standing = same.select(F.col("copy_of").alias("doc_id"), "n_copies")
    firsts = signed.join(standing, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    likely = connected_components(likely_links(firsts, threshold, tolerance)).withColumnRenamed("node", "doc_id")
    sizes = likely.groupBy("component").agg(F.count("*").alias("n"))
    groups = likely.join(sizes, "component").join(standing, "doc_id")
    links = materialize(exact_links(texts.dropDuplicates(["doc_id"]), groups, threshold), "links")
    classes = connected_components(links.select("doc_id", "linked"), "doc_id", "linked").withColumnRenamed("node", "copy_of")
    counts = links.groupBy(F.col("doc_id").alias("copy_of")).agg(F.sum("n_links").alias("others"))
    of = signed.join(same, ["words_a", "words_b"]).select("doc_id", "copy_of", "n_copies").distinct()
    found = of.join(classes, "copy_of", "left").join(counts, "copy_of", "left")
    rows = texts.select("doc_id").distinct().join(found, "doc_id", "left")
    return rows.select(
        "doc_id",
        F.coalesce("component", "copy_of", "doc_id").alias("class_id"),
        F.coalesce("copy_of", "doc_id").alias("copy_of"),
        (F.coalesce("n_copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat one with a smaller id of their group."""
    return docs.join(groups.filter("class_id != doc_id").select("doc_id"), "doc_id", "left_anti")
