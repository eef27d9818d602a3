"""What operators on vectors share: which rows can be compared, and the best hits of many searches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for no hit among the ids of the leaders.
NO_ID = np.iinfo(np.int64).max


class Leaders:
    """The best hits so far of several searches: highest score first, ties to the smaller id.

    Hits must reach the search's floor.  An id that is offered again counts once.
    """

    def __init__(self, floors: np.ndarray, k: int):
        self.scores = np.repeat(floors[:, None] - 1, k, axis=1)
        self.ids = np.full(self.scores.shape, NO_ID)

    def least(self) -> np.ndarray:
        """The score that a hit must have to be of use."""
        return self.scores[:, -1]

    def offer(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(searches):
            return
        k, touched = self.scores.shape[1], np.unique(searches)
        searches = np.concatenate([np.repeat(touched, k), searches])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort([ids, searches])
        again = (searches[order][1:] == searches[order][:-1]) & (ids[order][1:] == ids[order][:-1]) & (ids[order][1:] != NO_ID)
        order = order[np.concatenate([[True], ~again])]
        order = order[np.lexsort([ids[order], -scores[order], searches[order]])]
        best = order[np.searchsorted(searches[order], touched)[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = scores[best], ids[best]


def runs(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Rows next to each other with equal whole numbers in the columns ``names``, and these numbers."""
    for batch in batches:
        if batch.num_rows:
            keys = np.column_stack([batch.column(name).to_numpy() for name in names])
            edges = [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, batch.num_rows]
            for start, stop in zip(edges, edges[1:]):
                yield tuple(keys[start].tolist()), batch.slice(start, stop - start)


def usable(vectors: DataFrame, *also: Column) -> tuple[DataFrame, int]:
    """Rows of ``vectors`` (``vec_id``, ``embedding``) that can be compared, and how long their vectors are.

    Left out are rows without an id, those whose vector is null or holds null
    or non-finite components, those of another length than most vectors
    have, and those for which one of the conditions ``also`` fails.
    """
    known = vectors.withColumn("vec_id", F.col("vec_id").cast("long")).withColumn("embedding", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = known.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    for condition in also:
        kept = kept.filter(condition)
    lengths = kept.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n"))
    most = lengths.filter("length > 0").orderBy(F.desc("n"), "length").take(1)
    length = most[0]["length"] if most else 0
    return kept.filter(F.size("embedding") == length), length
