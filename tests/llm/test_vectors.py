"""Hard negatives and near-duplicate vectors against all pairs."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from visitlog.llm import hard_negatives as negatives
from visitlog.llm import vector_duplicates as duplicates
from visitlog.llm.hilbert_curve import curve_places

#: Made-up vectors with other columns whose names operators use too.
SCHEMA = "vec_id long, embedding array<double>, label int, key string, score string, n string, block string"
ODD = [(9000, None, 1), (9050, [0.5] * 8, None), (9100, [float("nan")] * 8, 1), (9150, [None] + [1.0] * 7, 1), (9200, [1.0], 1), (9250, [], 1), (9300, [1e300] * 8, 1), (None, [0.5] * 8, 1)]


def table(spark, points, labels, odd=ODD):
    rows = [(i, [float(x) for x in p], int(label)) for i, (p, label) in enumerate(zip(points, labels))]
    return spark.createDataFrame([(*row, "k", "s", "n", "b") for row in rows + odd], SCHEMA)


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2), (4, 1)])
def test_the_curve_visits_neighbouring_cells(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    places = curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def test_hard_negatives_against_all_rows(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(negatives, "ANCHORS", 5)  # several parts on each shelf
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 8))
    points = centres[random.integers(0, 12, 900)] + random.normal(size=(900, 8)) * 0.3
    points[200:320] = points[200]  # equal rows of all labels
    labels = random.integers(0, 4, 900)
    labels[899] = 77  # a label with one row
    vectors = table(spark, points, labels)
    rows = np.floor(points * 256).astype(np.int64)
    want = set()
    for anchor in range(0, 900, 20):
        scores = rows @ rows[anchor]
        order = np.lexsort([np.arange(900), -scores])
        same = [i for i in order if labels[i] == labels[anchor] and i != anchor][:4]
        for positive in same:
            fits = [i for i in order if labels[i] != labels[anchor] and 60 * scores[positive] <= 100 * scores[i] <= 90 * scores[positive]][:3]
            want |= {(anchor, positive, rank + 1, i, scores[positive], scores[i]) for rank, i in enumerate(fits)}
    found = negatives.mine_hard_negatives(vectors.union(vectors.limit(40)), every=20, positives=4, negatives=3, percent=(60, 90)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert negatives.mine_hard_negatives(vectors.limit(0)).count() == 0
    assert negatives.mine_hard_negatives(vectors.filter("vec_id >= 9000")).count() == 0


def test_bounds_hold_for_every_row():
    random = np.random.default_rng(6)
    rows, anchors = random.integers(-50, 50, (40, 6)), random.integers(-50, 50, (30, 6))
    least, most = negatives.reach(anchors, rows.min(axis=0), rows.max(axis=0))
    scores = anchors @ rows.T
    assert (least[:, None] <= scores).all() and (scores <= most[:, None]).all()


def linked_groups(points, labels, threshold):
    with np.errstate(invalid="ignore"):
        units = points / np.linalg.norm(points, axis=1)[:, None]
        near = (units @ units.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(points))
    while True:
        least = np.array([min([group[i], *group[row]]) for i, row in enumerate(near)])
        if (least == group).all():
            return near.sum(axis=1), group
        group = least


def test_near_duplicate_vectors_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "BLOCK_ROWS", 20)  # groups span several blocks
    random = np.random.default_rng(8)
    points = random.normal(size=(700, 8))
    for start, noise in ((0, 0.02), (100, 0.12), (200, 0.2)):  # copies, near copies, and a loose chain
        points[start : start + 80] = points[start] + random.normal(size=(80, 8)) * noise
    points[300:340] = points[300]
    points[341] = points[340] * 1e200
    points[342] = 0
    labels = random.integers(0, 2, 700)
    vectors = table(spark, points, labels)
    n_links, group = linked_groups(points / np.maximum(np.abs(points).max(axis=1), 1e-9)[:, None], labels, 0.93)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in duplicates.near_duplicate_vectors(vectors.union(vectors.limit(50))).collect()}
    odd = {row[0]: (0, row[0], True) for row in ODD if row[0]}
    assert found == {i: (n_links[i], group[i], group[i] == i) for i in range(700)} | odd
    assert duplicates.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_filters_join_pairs_at_the_threshold():
    random = np.random.default_rng(10)
    one, other = duplicates.unit_rows(random.normal(size=(1500, 48))), random.normal(size=(1500, 48))
    other = duplicates.unit_rows(other - (other * one).sum(axis=1)[:, None] * one)
    caps = duplicates.CapFilters(48, 64, 0.9)
    lists = [set(zip(*map(np.ndarray.tolist, caps.of(rows)))) for rows in (one, 0.9 * one + np.sqrt(0.19) * other)]
    joined = {row for row, _ in lists[0] & lists[1]}
    assert len(joined) >= 0.99 * 1500
    assert len(lists[0]) < 100 * 1500  # of 24,576 filters
