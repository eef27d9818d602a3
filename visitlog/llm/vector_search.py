"""Approximate nearest neighbours by inner product, with balanced posting lists.

Centroids are fitted on a bounded sample.  Every vector is filed in the list of
its nearest centroid, and also in those of others that are almost as near, so
that vectors near a boundary are found from both sides.  Lists are found by a
beam search on a graph that links each centroid to its neighbours.  A query
visits the lists whose centroids are not much farther from it than the nearest
few, and every vector found there is compared exactly.  How much farther is
measured on the table itself: some queries are compared with all vectors, and
the bound is set so that the lists visited hold nearly all their neighbours.

Neighbouring lists stand on one shelf.  A query goes once to each shelf with
lists that it visits, and brings back one answer from there, so rows follow the
number of queries however many lists they visit.

Vectors get one more component that makes all of them equally long; the nearest
ones by distance are then those with the largest inner product.  Equal vectors
are filed once, with as many of their smallest ids as one answer can use.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlog.llm.vectors import NO_ID, Leaders, runs
from visitlog.sources.storage import materialize

#: Vectors that the centroids are fitted on, and centroids, at most; both are held by the driver and every task.
SAMPLE_ROWS, MOST_LISTS = 50_000, 4096
#: Vectors for each list that is aimed at.
LIST_ROWS = 200
#: Shelves at least, and vectors on each beyond that; queries that are compared there at once, about.
SHELVES, SHELF_ROWS, PART_QUERIES = 16, 1 << 20, 4096
#: Lists that a vector is filed in, at most, and how much farther than the nearest they may be.
COPIES, COPY_RATIO = 4, 1.1
#: Lists that a query visits at least. Others may be farther than the last of these by a measured ratio.
#: The nearest alone is no measure: a query can coincide with its centroid.
LEAST_VISITS = 8
#: Queries that the ratio is measured with, and the share of their true neighbours that it has to reach.
TRIALS, RECALL = 256, 0.99


class CentroidGraph:
    """Centroids and for each of them its nearest others, searched from a few spread entry points."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids = centroids.astype(np.float32)
        self.norms = (self.centroids**2).sum(axis=1)
        n = len(centroids)
        ring = (np.arange(n)[:, None] + [1, n - 1]) % n  # keeps the graph in one piece
        near = [np.argsort(self.distances(x[None], np.arange(n))[0])[1 : degree + 1] for x in self.centroids]
        self.links = np.concatenate([np.array(near, dtype=np.int64).reshape(n, -1), ring], axis=1)
        self.entries = np.arange(0, n, max(1, int(np.sqrt(n))))

    def distances(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Squared distances of each vector to the nodes, given once for all or for each vector."""
        inner = vectors @ self.centroids[nodes].T if nodes.ndim == 1 else np.einsum("nd,nkd->nk", vectors, self.centroids[nodes])
        return np.maximum((vectors**2).sum(axis=1)[:, None] + self.norms[nodes] - 2 * inner, 0)

    def nearest(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest centroids found for each vector and their distances, nearest first."""
        n, beam = len(self.centroids), min(2 * k + 8, len(self.centroids))
        if beam * self.links.shape[1] >= n:  # a search would look at most centroids, one by one
            distances = self.distances(vectors, np.arange(n))
            order = np.argsort(distances, axis=1, kind="stable")[:, :k]
            return order, np.sqrt(np.take_along_axis(distances, order, axis=1))
        rows = np.arange(len(vectors))
        seen = np.zeros((len(vectors), n + 1), dtype=bool)  # the last column stands for no node
        seen[:, self.entries] = True
        nodes = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        distances = self.distances(vectors, self.entries)
        done = np.zeros(nodes.shape, dtype=bool)
        while True:
            order = np.argsort(distances, axis=1, kind="stable")[:, :beam]
            nodes, distances, done = (np.take_along_axis(x, order, axis=1) for x in (nodes, distances, done))
            at = np.argmin(done | ~np.isfinite(distances), axis=1)
            active = ~done[rows, at] & np.isfinite(distances[rows, at])
            if not active.any():
                return nodes[:, :k], np.sqrt(distances[:, :k])
            done[rows, at] = True
            links = self.links[nodes[rows, at]]
            fresh = ~seen[rows[:, None], links] & active[:, None]
            seen[rows[:, None], links] |= active[:, None]
            far = np.where(fresh, self.distances(vectors, links), np.inf)
            nodes, distances = np.concatenate([nodes, links], axis=1), np.concatenate([distances, far], axis=1)
            done = np.concatenate([done, ~fresh], axis=1)


def fit_centroids(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``sample`` by Lloyd's iterations; an empty one moves to the largest list, to balance them."""
    random = np.random.default_rng(3)
    centroids = sample[random.choice(len(sample), n, replace=False)].copy()
    for _ in range(rounds):
        norms = (centroids**2).sum(axis=1)
        own = np.concatenate([np.argmin(norms - 2 * part @ centroids.T, axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sizes = np.bincount(own, minlength=n)
        order = np.argsort(own, kind="stable")
        filled, source = np.flatnonzero(sizes), np.arange(n)
        centroids[filled] = np.add.reduceat(sample[order], (np.cumsum(sizes) - sizes)[filled], axis=0) / sizes[filled, None]
        for empty in np.flatnonzero(sizes == 0):
            largest = int(np.argmax(sizes))
            source[empty] = source[largest]  # which may have been empty itself
            centroids[empty] = sample[random.choice(np.flatnonzero(own == source[largest]))]
            sizes[largest] //= 2
            sizes[empty] = sizes[largest]
    # Lists far below the average are given up, and their vectors go to the neighbours.
    return centroids[sizes * 8 * n >= len(sample)]


def shelve(centroids: np.ndarray, n: int) -> np.ndarray:
    """The shelf of each list: ``n`` runs of about as many lists, neighbours together."""
    if n >= len(centroids):
        return np.arange(len(centroids))
    middles = fit_centroids(centroids, n)
    nearest = np.argmin((middles**2).sum(axis=1) - 2 * centroids @ middles.T, axis=1)
    shelf = np.empty(len(centroids), dtype=np.int64)
    shelf[np.argsort(nearest, kind="stable")] = np.arange(len(centroids)) * n // len(centroids)
    return shelf


class Visitors:
    """Queries at a shelf, and the best that they have found there so far."""

    def __init__(self, queries: pa.Table, size: int, k: int):
        self.keys = queries.column("key").to_numpy()
        self.rows = queries.column("embedding").combine_chunks().flatten().to_numpy().reshape(-1, size)
        lists = queries.column("lists").combine_chunks()
        visited, by = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        order = np.argsort(visited, kind="stable")
        self.visited, self.by = visited[order], by[order]
        self.leaders = Leaders(np.full(len(self.keys), -np.inf), k)

    def read(self, number: int, vectors: pa.RecordBatch) -> None:
        """Compare vectors of a list with the queries that visit it."""
        queries = self.by[slice(*np.searchsorted(self.visited, [number, number + 1]))]
        if not len(queries):
            return
        k, keys = self.leaders.scores.shape[1], vectors.column("key").to_numpy()
        scores = self.rows[queries] @ vectors.column("embedding").flatten().to_numpy().reshape(len(keys), -1).T
        least = self.leaders.least()[queries]
        if len(keys) > k:
            least = np.maximum(least, np.partition(scores, len(keys) - k, axis=1)[:, len(keys) - k])
        query, row = np.nonzero(scores >= least[:, None])
        self.leaders.offer(queries[query], scores[query, row], keys[row])

    def found(self) -> Iterator[pa.RecordBatch]:
        query, place = np.nonzero(self.leaders.ids != NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (self.keys[query], self.leaders.ids[query, place], self.leaders.scores[query, place])], names=["search", "key", "score"])


def nearest_vectors(vectors: DataFrame, every: int, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; rows whose ``vec_id`` is
    divisible by ``every`` are the queries, and each is compared with all rows
    but itself.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score`` (the inner product in double precision); ties go to the smaller
    ``vec_id``.  Vectors that are null, all zero, or hold null or non-finite
    components take no part, nor do those of another length than most.  Rows
    that repeat an id must repeat its vector.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    known = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    valid = known.filter(F.col("embedding").isNotNull() & finite).withColumn("length", F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    shapes = valid.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max("length").alias("longest")).orderBy(F.desc("n"), "size").take(1)
    answer = "query_id long, rank int, vec_id long, score double"
    if not shapes:
        return spark.createDataFrame([], answer)
    size, _, longest = shapes[0]
    valid = valid.filter(F.size("embedding") == size)

    # One row per different vector, with the smallest ids: an answer never needs more than k and the query's own.
    ids = Window.partitionBy("embedding").orderBy("vec_id")
    few = valid.select("vec_id", "embedding").distinct().withColumn("place", F.row_number().over(ids)).filter(F.col("place") <= k + 1)
    distinct = materialize(few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("key", F.col("ids")[0]), "vectors")
    total = distinct.count()
    # As many rows as fit the sample are expected to pass, so no task has to choose among those of others.
    passing = F.pmod(F.xxhash64("key"), F.lit(total)) < SAMPLE_ROWS
    sample = distinct.filter(passing).select("key", "embedding").toPandas().sort_values("key")["embedding"]

    def lengthened(rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (rows**2).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    sample = lengthened(np.stack(sample.to_numpy())) if len(sample) else np.zeros((1, size + 1))
    n_lists = min(MOST_LISTS, max(1, total // LIST_ROWS), len(sample))
    centroids = fit_centroids(sample, n_lists)
    n_lists = len(centroids)
    graph = spark.sparkContext.broadcast(CentroidGraph(centroids))
    shelf = shelve(centroids, max(SHELVES, total // SHELF_ROWS))
    n_shelves = int(shelf.max()) + 1

    def filed_in(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The lists nearest to each vector, and in which of them it is filed."""
        lists, distances = graph.value.nearest(lengthened(rows).astype(np.float32), min(COPIES, n_lists))
        return lists, distances <= COPY_RATIO * distances[:, :1] + 1e-6

    def vectors_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                yield part, part.column("embedding").flatten().to_numpy().reshape(-1, size)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in vectors_of(batches):
            lists, chosen = filed_in(rows)
            row, place = np.nonzero(chosen)
            lists = lists[row, place]
            columns = [pa.array(shelf[lists].astype(np.int32)), pa.array(lists.astype(np.int32)), *(part.column(x).take(pa.array(row)) for x in ("key", "embedding"))]
            yield pa.RecordBatch.from_arrays(columns, names=["shelf", "list", "key", "embedding"])

    asking = valid.filter(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "embedding").distinct()
    # Equal queries share one search.
    searches = materialize(asking.groupBy("embedding").agg(F.min("query_id").alias("key")), "queries")
    filed = materialize(distinct.select("key", "embedding").mapInArrow(file, "shelf int, list int, key long, embedding array<double>"), "posting-lists")

    trial = searches.orderBy(F.xxhash64("key")).limit(TRIALS).select("embedding").toPandas()["embedding"]
    if not len(trial):
        return spark.createDataFrame([], answer)
    trial = np.stack(trial.to_numpy())

    def needed_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The nearest of a task's vectors for each trial query, and the least ratio with which it visits a list of theirs."""
        each = np.arange(len(trial))[:, None]
        best, vectors = np.full((len(trial), k + 1), -np.inf), np.zeros((len(trial), k + 1, size))
        for _, rows in vectors_of(batches):
            scores = np.concatenate([best, trial @ rows.T], axis=1)
            top = np.argpartition(-scores, k, axis=1)[:, : k + 1]
            held = vectors[each, np.minimum(top, k)]
            vectors = np.where((top <= k)[:, :, None], held, rows[np.maximum(top - k - 1, 0)])
            best = scores[each, top]
        query, place = np.nonzero(np.isfinite(best))
        if len(query):
            lists, filed = filed_in(vectors[query, place])
            far = np.sqrt(graph.value.distances(np.column_stack([trial, np.zeros(len(trial))]).astype(np.float32), np.arange(n_lists)))
            last = np.sort(far, axis=1)[:, min(LEAST_VISITS, n_lists) - 1]
            ratio = np.where(filed, far[query[:, None], lists], np.inf).min(axis=1) / np.maximum(last[query], 1e-6)
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(best[query, place]), pa.array(ratio.astype(np.float64))], names=["trial", "score", "ratio"])

    of_trial = Window.partitionBy("trial").orderBy(F.desc("score"))
    ratios = distinct.select("embedding").mapInArrow(needed_ratios, "trial long, score double, ratio double")
    true = ratios.withColumn("place", F.row_number().over(of_trial)).filter(F.col("place") <= k + 1).select("ratio").toPandas()["ratio"]
    ratio = max(1.0, float(np.quantile(true, RECALL, method="higher")))
    far = np.sqrt(graph.value.distances(np.column_stack([trial, np.zeros(len(trial))]).astype(np.float32), np.arange(n_lists)))
    last = np.sort(far, axis=1)[:, [min(LEAST_VISITS, n_lists) - 1]]
    # Room for queries that visit more lists than those that were tried.
    most = min(n_lists, 2 * int((far <= ratio * last + 1e-6).sum(axis=1).max()))
    parts = math.ceil(searches.count() / PART_QUERIES)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each query and shelf with lists that it visits; queries that start from the same shelf stay together."""
        for part, rows in vectors_of(batches):
            lists, distances = graph.value.nearest(np.column_stack([rows, np.zeros(len(rows))]).astype(np.float32), most)
            row, place = np.nonzero(distances <= ratio * distances[:, [min(LEAST_VISITS, n_lists) - 1]] + 1e-6)
            visited = lists[row, place]
            order = np.lexsort([visited, shelf[visited], row])
            row, visited = row[order], visited[order]
            first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (shelf[visited][1:] != shelf[visited][:-1])]))
            group = (shelf[lists[:, 0]] * parts + part.column("key").to_numpy() % parts) // n_shelves
            columns = [pa.array(shelf[visited[first]].astype(np.int32)), pa.array(group[row[first]].astype(np.int32)), *(part.column(x).take(pa.array(row[first])) for x in ("key", "embedding"))]
            of_shelf = pa.ListArray.from_arrays(pa.array(np.append(first, len(row)).astype(np.int32)), pa.array(visited.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*columns, of_shelf], names=["shelf", "part", "key", "embedding", "lists"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a task are sorted: for each shelf and part first its queries, then vectors by list."""
        unit, held, visitors = None, [], None
        for (*own, number), rows in runs(batches, "shelf", "part", "list"):
            if own != unit:
                if visitors:
                    yield from visitors.found()
                unit, held, visitors = own, [], None
            if number < 0:
                held.append(rows)
            elif held or visitors:
                visitors, held = visitors or Visitors(pa.Table.from_batches(held), size, k + 1), []
                visitors.read(number, rows)
        if visitors:
            yield from visitors.found()

    asked = materialize(searches.select("key", "embedding").mapInArrow(visit, "shelf int, part int, key long, embedding array<double>, lists array<int>"), "visits")
    read = filed.join(asked.select("shelf", "part").distinct(), "shelf").withColumn("lists", F.lit(None).cast("array<int>"))
    stream = asked.withColumn("list", F.lit(-1)).unionByName(read).repartition("shelf", "part").sortWithinPartitions("shelf", "part", "list")
    near = stream.mapInArrow(compare, "search long, key long, score double")
    closest = Window.partitionBy("search").orderBy(F.desc("score"), "key")
    best = near.groupBy("search", "key").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(closest)).filter(F.col("place") <= k + 1)
    answers = best.join(distinct.select("key", "ids"), "key").groupBy("search").agg(F.collect_list(F.struct("score", "ids")).alias("found"))
    # At most (k + 1) squared ids for a search, sorted within its row.
    each = F.flatten(F.transform("found", lambda x: F.transform(x["ids"], lambda i: F.struct((-x["score"]).alias("score"), i.alias("vec_id")))))
    ranked = searches.withColumnRenamed("key", "search").join(answers.select("search", F.slice(F.sort_array(each), 1, k + 1).alias("found")), "search")
    of = asking.join(ranked.select("embedding", "found"), "embedding")
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return of.select("query_id", F.posexplode(others).alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.score")).alias("score")
    )
