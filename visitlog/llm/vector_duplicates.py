"""Near-duplicate vectors, found with spherical-cap filters.

1. Equal vectors of a label form a class; one of them goes on.
2. A filter is a direction.  Directions are put together from random pieces, one
   for each half of a vector, so that all filters a vector comes close to can
   be listed without looking at the others.  How close is close enough is
   measured on random pairs that are just similar enough, so that hardly any
   such pair has no filter in common.
3. Vectors of a label that share a filter are compared.  Those that are about
   similar enough say which vectors to verify together: within each of their
   connected groups, cosines are computed exactly.

No step writes out pairs, and a large group of near copies is compared in
blocks, so results and tasks grow with the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlog.llm.row_blocks import in_blocks, least_linked, pairs, unit_bounds, whole_units
from visitlog.llm.vectors import usable
from visitlog.operators.graph import connected_components
from visitlog.sources.storage import materialize

#: Sets of filters, each in a rotation of its own, and the share of pairs at the threshold that may share no filter in any.
CODES, MISSED = 6, 1e-3
#: Made-up pairs that the width of a filter is measured with.
TRIALS = 4000
#: Vectors of a group compared in one task.
BLOCK_ROWS = 1024
#: What half precision can take from a cosine.
ROUNDING = 2e-3


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Each row at length 1; scaled first, so that very long and very short ones keep their direction."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


class CapFilters:
    """Directions made of one of ``pieces`` random vectors for each half, and how close a vector must be to one."""

    def __init__(self, length: int, pieces: int, threshold: float, seed: int = 9):
        random = np.random.default_rng(seed)
        self.length, self.half = length, max(8, (length + 1) // 2)
        size = 2 * self.half
        self.rotations = [np.linalg.qr(random.standard_normal((size, size)))[0][:length] for _ in range(CODES)]
        self.pieces = [[unit_rows(random.standard_normal((pieces, self.half))).T / math.sqrt(2) for _ in range(2)] for _ in range(CODES)]
        one, other = unit_rows(random.standard_normal((TRIALS, size))), random.standard_normal((TRIALS, size))
        other = unit_rows(other - (other * one).sum(axis=1, keepdims=True) * one)
        other = threshold * one + math.sqrt(1 - threshold**2) * other
        self.closeness = float(np.quantile(self._shared(one, other), MISSED ** (1 / CODES)))

    def _near(self, rows: np.ndarray, code: int) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.half] @ self.pieces[code][0], rows[:, self.half :] @ self.pieces[code][1]

    def _shared(self, one: np.ndarray, other: np.ndarray, most: int = 48) -> np.ndarray:
        """How close both vectors of a pair are to the best filter made of pieces that suit them."""
        sides = []
        for a, b in zip(self._near(one, 0), self._near(other, 0)):
            best = np.argsort(-(a + b), axis=1)[:, :most]
            sides.append([np.take_along_axis(x, best, axis=1) for x in (a, b)])
        (a, b), (c, d) = sides
        return np.array([np.minimum(w[:, None] + y, x[:, None] + z).max() for w, x, y, z in zip(a, b, c, d)])

    def of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's filters: row numbers and filter numbers."""
        found = []
        for code, rotation in enumerate(self.rotations):
            first, second = self._near(rows @ rotation, code)
            row, piece = np.nonzero(first >= self.closeness - second.max(axis=1)[:, None])
            at, other = np.nonzero(second[row] >= (self.closeness - first[row, piece])[:, None])
            found.append((row[at], (code * first.shape[1] + piece[at]) * first.shape[1] + other))
        return tuple(np.concatenate(x) for x in zip(*found))


def likely_links(vectors: DataFrame, length: int, threshold: float) -> DataFrame:
    """``src``, ``dst``: links that connect all vectors of a label that share a filter and are about similar enough."""
    pieces = 1 << max(5, round(math.log2(max(1, vectors.count())) / 2 - 1))
    filters = vectors.sparkSession.sparkContext.broadcast(CapFilters(length, pieces, threshold))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = unit_rows(part.column("embedding").flatten().to_numpy().reshape(-1, length))
                row, cap = filters.value.of(rows)
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(row)), part.column("label").take(pa.array(row)), pa.array(cap)], names=["key", "label", "cap"])

    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unit_rows(batch.column("embedding").flatten().to_numpy().reshape(-1, length)).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array([x.tobytes() for x in rows], pa.binary())], names=["key", "row"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            keys = table.column("key").to_numpy()
            rows = np.frombuffer(b"".join(table.column("row").to_pylist()), dtype=np.float16).reshape(-1, length).astype(np.float32)
            for left, right in pairs(table):
                near = np.concatenate([np.einsum("nd,nd->n", rows[left[a : a + 32768]], rows[right[a : a + 32768]]) for a in range(0, len(left), 32768)])
                left, right = left[near >= threshold - ROUNDING], right[near >= threshold - ROUNDING]
                linked = np.unique(np.concatenate([left, right]))
                label = linked[least_linked(len(linked), np.searchsorted(linked, left), np.searchsorted(linked, right))]
                other = label != linked
                yield pa.RecordBatch.from_arrays([pa.array(keys[linked[other]]), pa.array(keys[label[other]])], names=["src", "dst"])

    capped = vectors.mapInArrow(decode, "key long, label long, cap long").select("key", F.xxhash64("label", "cap").alias("cap"))
    capped = materialize(capped, "vector-filters")
    shared = capped.groupBy("cap").agg(F.count("*").alias("n")).filter("n > 1")
    candidates = capped.join(shared, "cap").join(vectors.mapInArrow(halve, "key long, row binary"), "key")
    units = in_blocks(candidates, "cap", "key", F.col("n"), BLOCK_ROWS)
    return units.select("unit", "side", "key", "row").mapInArrow(compare, "src long, dst long").distinct()


def exact_links(groups: DataFrame, length: int, threshold: float) -> DataFrame:
    """Links within each group: ``key``, ``n_links`` (vectors linked to it) and ``linked`` (one of them, or itself).

    ``groups`` has ``key``, ``embedding``, ``component``, ``n`` (vectors in
    the group) and ``n_copies`` (that the vector stands for).
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_units(batches):
            keys, side, copies = (table.column(name).to_numpy() for name in ("key", "side", "n_copies"))
            rows = unit_rows(table.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, length))
            links, linked = np.zeros(len(keys), dtype=np.int64), keys.copy()
            bounds = unit_bounds(table)
            for start, stop in zip(bounds, bounds[1:]):
                own = slice(start, stop)
                across = side[own].astype(bool)
                similar = rows[own] @ rows[own].T >= threshold
                similar &= across[:, None] != across if across.any() else ~np.eye(stop - start, dtype=bool)
                links[own] = similar @ copies[own]
                linked[own] = keys[own][least_linked(stop - start, *np.nonzero(similar))]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(links), pa.array(linked)], names=["key", "n_links", "linked"])

    units = in_blocks(groups, "component", "key", F.col("n"), BLOCK_ROWS)
    return units.select("unit", "side", "key", "n_copies", "embedding").mapInArrow(verify, "key long, n_links long, linked long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """The near-duplicate group of every vector of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors of one label are linked if their cosine is ``threshold`` or
    more.  Returns one row per id: ``vec_id``, ``n_links`` (other vectors
    linked to it), ``component_id`` (smallest id that links lead to, over any
    number of steps) and ``kept`` (whether that is its own).

    Vectors without a label, null or zero ones, those with null or non-finite
    components and those of another length than most are linked to nothing.
    Rows that repeat an id must repeat its vector and label, and count once;
    rows without an id are left out.  Other columns are ignored.  A pair just at
    the threshold is missed about once in a thousand times, and practically
    never if it is more similar.
    """
    everything = vectors.filter("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    rows, length = usable(vectors.select("vec_id", "embedding", F.col("label").cast("long").alias("label")), F.col("label").isNotNull(), F.exists("embedding", lambda x: x != 0))
    alone = everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not length:
        return alone
    rows = rows.dropDuplicates(["vec_id"])
    classes = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("key"), F.count("*").alias("n_copies"))
    classes = materialize(classes, "vector-classes")
    likely = connected_components(likely_links(classes, length, threshold)).withColumnRenamed("node", "key")
    sizes = likely.groupBy("component").agg(F.count("*").alias("n"))
    groups = likely.join(sizes, "component").join(classes.select("key", "embedding", "n_copies"), "key")
    links = materialize(exact_links(groups, length, threshold), "vector-links")
    components = connected_components(links.select("key", "linked"), "key", "linked").withColumnRenamed("node", "key")
    counts = links.groupBy("key").agg(F.sum("n_links").alias("others"))
    of = rows.join(classes, ["label", "embedding"]).select("vec_id", "key", "n_copies")
    found = of.join(components, "key", "left").join(counts, "key", "left")
    component = F.coalesce("component", "key", "vec_id")
    return everything.join(found, "vec_id", "left").select(
        "vec_id",
        (F.coalesce("n_copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
