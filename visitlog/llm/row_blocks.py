"""Comparing all rows of a group with each other when groups may be very large.

The rows of a group are dealt into blocks of bounded size, and every pair of
blocks becomes a unit of work of its own, so no task needs a whole group.  A
group that fits into one block is one unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pairs looked at together in one task; bounds its working memory.
PAIRS = 1 << 18


def in_blocks(rows: DataFrame, key: str, row_id: str, group_size: Column, block_rows: int) -> DataFrame:
    """Each row once for every unit it belongs to, sorted so that a unit's rows are consecutive.

    Adds ``unit`` and ``side``.  Rows of a unit with only side 0 are to be compared with each
    other, otherwise those of side 0 with those of side 1.  Rows of a side are in the order of
    ``row_id``, so that units that share rows tend to name the same one as the least linked.
    """
    blocks = F.ceil(group_size / F.lit(block_rows)).cast("int")
    spread = rows.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64(F.lit(7), F.col(row_id)), F.col("_blocks")).cast("int"))
    each = spread.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    unit = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    placed = each.withColumn("unit", unit).withColumn("side", (F.col("_own") > F.col("_other")).cast("int"))
    return placed.drop("_blocks", "_own", "_other").repartition("unit").sortWithinPartitions("unit", "side", row_id)


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a sorted partition again, cut only between units."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        unit = batch.column("unit").to_numpy()
        last = int(np.searchsorted(unit, unit[-1]))
        if last or (held and held[-1].column("unit")[-1].as_py() != unit[0]):
            if last:
                held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def unit_bounds(table: pa.Table) -> np.ndarray:
    """First rows of the table's units, and at last its number of rows."""
    unit = table.column("unit").to_numpy()
    return np.concatenate([[0], np.flatnonzero(unit[1:] != unit[:-1]) + 1, [len(unit)]])


def pairs(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of rows that the units ask to compare, as two arrays of row numbers, some at a time."""
    bounds, side = unit_bounds(table), table.column("side").to_numpy()
    size = np.diff(bounds)
    stop = np.repeat(bounds[1:], size)
    ones = np.add.reduceat(side, bounds[:-1])
    first = np.where(np.repeat(ones, size) > 0, stop - np.repeat(ones, size), np.arange(len(side)) + 1)
    partners = np.where(side == 1, 0, stop - first)
    ends = np.cumsum(partners)
    start = 0
    while start < len(side):
        before = ends[start - 1] if start else 0
        to = max(start + 1, int(np.searchsorted(ends, before + PAIRS, side="right")))
        own = partners[start:to]
        left = np.repeat(np.arange(start, to), own)
        if len(left):
            yield left, np.arange(len(left)) - np.repeat(np.cumsum(own) - own, own) + first[left]
        start = to


def least_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For rows 0 to ``n`` - 1 the smallest row that links lead to, over any number of steps."""
    label = np.arange(n)
    while len(left):
        least = np.minimum(label[left], label[right])
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        open_ = label[left] != label[right]
        left, right = left[open_], right[open_]
    return label
