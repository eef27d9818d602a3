"""Hard negatives for contrastive training, from blocks with zone maps.

1. Components become whole numbers.  Rows are sorted by label and by their
   place on a Hilbert curve, and stored in blocks of neighbours.  Each block
   has a zone map: the least and largest value of every dimension.
2. An anchor looks for its positives, the nearest rows of its own label.  Each
   positive gives a window of scores that its negatives may have.
3. Interval arithmetic on a zone map bounds the scores that an anchor can
   reach in a block.  An anchor is sent only to the shelves of blocks that
   its windows reach, and there compared only with blocks that can still
   improve what it has found.

Bounds never leave out a row that belongs in the answer, so results are exact.
A task holds some thousand anchors and reads blocks one after the other; the
size of a label or of a group of copies doesn't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlog.llm.hilbert_curve import curve_places
from visitlog.llm.vectors import NO_ID, Leaders, usable
from visitlog.sources.storage import materialize

#: Rows of a block, at most.
BLOCK_ROWS = 256
#: Runs of blocks that anchors are sent to. Their zone maps are held by every task, whatever the size of the table.
SHELVES = 16
#: Anchors that a task compares at once, about.
ANCHORS = 2048
#: Dimensions that the curve goes through (those that vary most), and halvings of each.
CURVE_AXES, CURVE_BITS = 12, 5

_STREAM = "shelf int, part int, block long, label long, ids array<long>, rows binary, low array<long>, high array<long>, scores array<long>"


def reach(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest inner product that each vector can have with a row between ``low`` and ``high``."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low + down @ high, up @ high + down @ low


def score_windows(positive_scores: np.ndarray, percent: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest score of the negatives for each positive."""
    return -(-percent[0] * positive_scores // 100), percent[1] * positive_scores // 100


def _rows(packed: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype="<i4").reshape(-1, length).astype(np.int64)


def build_blocks(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """``vectors`` in blocks of one label each, in the order of a Hilbert curve."""
    axes = vectors.select(F.posexplode("embedding").alias("axis", "x")).groupBy("axis")
    spread = axes.agg(F.coalesce(F.var_pop("x"), F.lit(0.0)).alias("spread"), F.min("x").alias("low"), F.max("x").alias("high"))
    axes = spread.orderBy(F.desc("spread"), "axis").limit(CURVE_AXES).toPandas()
    axis, low, high = axes["axis"].to_numpy(), axes["low"].to_numpy(), axes["high"].to_numpy()
    width = np.maximum(high - low, np.finfo(float).tiny)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("embedding").flatten().to_numpy().reshape(-1, length)
            cells = np.clip((rows[:, axis] - low) / width * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
            packed = np.floor(rows * scale).astype("<i4")
            columns = [batch.column("label"), batch.column("vec_id"), pa.array(curve_places(cells.astype(np.int64), CURVE_BITS)), pa.array([x.tobytes() for x in packed], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["label", "vec_id", "curve", "row"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, ids, rows = batch.column("label").to_numpy(), batch.column("vec_id").to_numpy(), _rows(batch.column("row"), length)
            edges = np.flatnonzero(label[1:] != label[:-1]) + 1
            starts = np.concatenate([np.arange(a, b, BLOCK_ROWS) for a, b in zip([0, *edges], [*edges, len(label)])]) if len(label) else []
            for a, b in zip(starts, [*starts[1:], len(label)]):
                part = rows[a:b]
                yield pa.RecordBatch.from_pylist([{"label": label[a], "ids": ids[a:b], "rows": part.astype("<i4").tobytes(), "low": part.min(axis=0), "high": part.max(axis=0)}], schema=block_schema)

    block_schema = pa.schema([("label", pa.int64()), ("ids", pa.list_(pa.int64())), ("rows", pa.binary()), ("low", pa.list_(pa.int64())), ("high", pa.list_(pa.int64()))])
    order = ["label", "curve", "vec_id"]
    known = vectors.select("label", "vec_id", "embedding").dropDuplicates(["vec_id"])
    rows = known.mapInArrow(place, "label long, vec_id long, curve long, row binary")
    blocks = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, "label long, ids array<long>, rows binary, low array<long>, high array<long>")
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def search(anchors: DataFrame, blocks: DataFrame, length: int, k: int, percent: tuple[int, int] | None) -> DataFrame:
    """The best ``k`` rows of ``blocks`` for each anchor, or for each of its ``scores``.

    Without ``percent`` rows of the anchor's own label are looked for, other
    than the anchor.  With it, rows of other labels whose score lies between
    these percentages of one of ``scores``, the positives' own.  Returns
    ``anchor_id``, ``positive`` (place in ``scores``), ``vec_id`` and ``score``,
    from each shelf as many as ``k``.
    """
    cuts = sorted({int(x) for x in blocks.approxQuantile("block", [i / SHELVES for i in range(1, SHELVES)], 0.01)})
    shelf = sum([(F.col("block") >= cut).cast("int") for cut in cuts], F.lit(0))
    blocks = blocks.withColumn("shelf", shelf)
    zones = blocks.select("shelf", "label", F.posexplode(F.arrays_zip("low", "high")).alias("axis", "zone")).groupBy("shelf", "axis")
    zones = zones.agg(F.min("zone.low").alias("low"), F.max("zone.high").alias("high"), F.min("label").alias("first"), F.max("label").alias("last"))
    shelves = [(int(s), *(x[c].to_numpy() for c in ("low", "high")), int(x["first"].min()), int(x["last"].max())) for s, x in zones.toPandas().sort_values(["shelf", "axis"]).groupby("shelf")]

    def windows(scores: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all positives in a row: their anchor, and the least and largest score of a negative."""
        of = np.repeat(np.arange(len(scores)), np.diff(scores.offsets.to_numpy()))
        return of, *score_windows(scores.flatten().to_numpy(), percent)

    def choose_shelves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, label = _rows(batch.column("rows"), length), batch.column("label").to_numpy()
            for number, low, high, first, last in shelves:
                if percent is None:
                    needed = (label >= first) & (label <= last)
                else:
                    least, most = reach(rows, low, high)
                    of, from_, to = windows(batch.column("scores"))
                    needed = np.zeros(len(rows), dtype=bool)
                    needed[of[(most[of] >= from_) & (least[of] <= to) & (from_ <= to)]] = True
                    needed &= (label != first) | (label != last)
                chosen = batch.filter(pa.array(needed))
                yield chosen.set_column(chosen.schema.get_field_index("shelf"), "shelf", pa.array(np.full(chosen.num_rows, number, dtype=np.int32)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a task are sorted: for each shelf and part first its anchors, then blocks."""
        unit, held, state = None, [], None
        for batch in batches:
            shelf, part, block = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("shelf", "part", "block"))
            edges = [0, *np.flatnonzero((shelf[1:] != shelf[:-1]) | (part[1:] != part[:-1])) + 1, batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if unit != (shelf[a], part[a]):
                    if state:
                        yield from state.results()
                    unit, held, state = (shelf[a], part[a]), [], None
                first_block = a + int(np.searchsorted(block[a:b], 0))
                if first_block > a:
                    held.append(batch.slice(a, first_block - a))
                for row in range(first_block, b):
                    if held:
                        state, held = _Search(pa.Table.from_batches(held).combine_chunks(), length, k, windows if percent else None), []
                    if state:
                        state.read(batch.slice(row, 1))
        if state:
            yield from state.results()

    parts = max(1, math.ceil(anchors.count() / ANCHORS))
    asked = anchors.select(
        F.lit(0).alias("shelf"), F.pmod(F.xxhash64("anchor_id"), F.lit(parts)).cast("int").alias("part"), F.lit(-1).cast("long").alias("block"), "label",
        F.array("anchor_id").alias("ids"), "rows", F.lit(None).cast("array<long>").alias("low"), F.lit(None).cast("array<long>").alias("high"), "scores",
    )
    asked = materialize(asked.mapInArrow(choose_shelves, _STREAM), "anchors-on-shelves")
    read = blocks.join(asked.select("shelf", "part").distinct(), "shelf").withColumn("scores", F.lit(None).cast("array<long>"))
    stream = asked.unionByName(read.select(*asked.columns))
    order = ["shelf", "part", "block"]
    return stream.repartition("shelf", "part").sortWithinPartitions(*order).mapInArrow(compare, "anchor_id long, positive int, vec_id long, score long")


class _Search:
    """Some anchors and the best that they have found in the blocks read so far."""

    def __init__(self, anchors: pa.Table, length: int, k: int, windows):
        columns = {name: anchors.column(name).combine_chunks() for name in ("ids", "label", "rows", "scores")}
        self.ids, self.label = columns["ids"].flatten().to_numpy(), columns["label"].to_numpy()
        self.rows, self.own_label = _rows(columns["rows"], length), windows is None
        if windows:
            self.of, self.floor, self.top = windows(columns["scores"])
        else:
            self.of, self.floor = np.arange(len(self.ids)), np.full(len(self.ids), -(1 << 62))
            self.top = np.full(len(self.ids), 1 << 62)
        self.place = np.arange(len(self.of)) - np.searchsorted(self.of, self.of)
        self.leaders = Leaders(self.floor, k)
        self.exact = float(np.abs(self.rows).max(initial=0)) * length

    def read(self, block: pa.RecordBatch) -> None:
        low, high = (block.column(name).flatten().to_numpy() for name in ("low", "high"))
        label = block.column("label")[0].as_py()
        # Sums of whole numbers below 2 ** 53 are exact as floating-point numbers, and much faster.
        kind = np.float64 if self.exact * max(np.abs(low).max(), np.abs(high).max()) < 2**53 else np.int64
        anchors = self.rows.astype(kind, copy=False)
        least, most = reach(anchors, low.astype(kind), high.astype(kind))
        fits = (self.label == label) == self.own_label
        open_ = fits[self.of] & (most[self.of] >= self.leaders.least()) & (least[self.of] <= self.top)
        searches = np.flatnonzero(open_)
        if not len(searches):
            return
        needed, own = np.unique(self.of[searches], return_inverse=True)
        ids = block.column("ids").flatten().to_numpy()
        rows = _rows(block.column("rows"), len(low)).astype(kind)
        scores = (anchors[needed] @ rows.T).astype(np.int64)
        if self.own_label:
            scores[self.ids[needed][:, None] == ids] = -(1 << 62) - 1
        from_, to = self.leaders.least(), self.top
        found = (scores[own] >= from_[searches, None]) & (scores[own] <= to[searches, None])
        search, column = np.nonzero(found)
        self.leaders.offer(searches[search], scores[own[search], column], ids[column])

    def results(self) -> Iterator[pa.RecordBatch]:
        search, place = np.nonzero(self.leaders.ids != NO_ID)
        columns = (self.ids[self.of[search]], self.place[search].astype(np.int32), self.leaders.ids[search, place], self.leaders.scores[search, place])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor_id", "positive", "vec_id", "score"])


def best_of(hits: DataFrame, k: int, *search: str) -> DataFrame:
    """The ``k`` best hits of each search, with their ``rank`` from 1."""
    order = Window.partitionBy(*search).orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Rows that are near an anchor but of another label, for each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Components become
    ``floor(scale * x)``, and the score of two rows is their inner product.
    Anchors are the rows whose id is divisible by ``every``.  The positives of
    an anchor are the ``positives`` other rows of its label with the highest
    scores.  For each of them, the ``negatives`` rows of other labels with the
    highest scores between ``percent`` of the positive's score are returned
    (fewer, if there are fewer): ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``.  Ties go to
    the smaller id.

    Rows with a null id, label or vector or a null or non-finite component take
    no part, nor do vectors of another length than most, or with components
    too large for scores of 56 bits.  Rows that repeat an id count once.  Other
    columns are ignored, and an empty table gives no rows.
    """
    length_limit = F.forall("embedding", lambda x: F.abs(x * scale) < F.least(F.lit(2.0**31 - 1), F.sqrt(F.lit(2.0**56) / F.size("embedding"))))
    rows, length = usable(vectors, F.col("label").isNotNull(), length_limit)
    if not length:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    blocks = build_blocks(rows.withColumn("label", F.col("label").cast("long")), length, scale)
    row = F.substring("rows", F.col("at") * (4 * length) + 1, F.lit(4 * length))
    each = blocks.select("label", "rows", F.posexplode("ids").alias("at", "anchor_id")).filter(F.col("anchor_id") % every == 0)
    anchors = materialize(each.select("anchor_id", "label", row.alias("rows")), "anchors")

    near = search(anchors.withColumn("scores", F.array().cast("array<long>")), blocks, length, positives, None)
    near = materialize(best_of(near, positives, "anchor_id").select("anchor_id", "rank", "vec_id", "score"), "positives")
    ranked = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("ranked"))
    with_scores = anchors.join(ranked.select("anchor_id", F.col("ranked.score").alias("scores")), "anchor_id")

    hits = search(with_scores, blocks, length, negatives, percent)
    best = best_of(hits.withColumn("place", F.col("positive") + 1), negatives, "anchor_id", "place").select(
        "anchor_id", "place", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    of = near.select("anchor_id", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return best.join(of, ["anchor_id", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
