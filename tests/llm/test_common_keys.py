"""Keys that many rows share: every link is found, and the rows sent grow in proportion."""

import numpy as np
import pytest

from shoplens.llm import blocks, embedding_dedup
from shoplens.operators.components import connected_components


@pytest.fixture
def sent(monkeypatch):
    """Rows dealt into blocks, one count for each comparison."""
    counts, deal = [], blocks._deal

    def counted(*args):
        rows = deal(*args)
        counts.append(rows.count())
        return rows

    monkeypatch.setattr(blocks, "_deal", counted)
    return counts


def _components(linked):
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label, len(label)).min(axis=1)
        if (np.minimum(lowest, label) == label).all():
            return label
        label = np.minimum(lowest, label)


def test_a_large_group_of_like_rows(spark, sent):
    def close(rows):
        place = rows["place"].to_numpy()
        return lambda i, j: abs(place[i] - place[j]) < 1

    rng = np.random.default_rng(8)
    for n in (1000, 4000):
        sent.clear()
        # Most rows lie together; chains and single rows lie further out, under the same key.
        place = np.concatenate([rng.uniform(0, 0.9, n), 0.5 + 0.7 * np.arange(30), rng.uniform(100, 130, 60)])
        rows = [(i, 5, float(p)) for i, p in enumerate(place)] + [(i, 6, 200.0 + i) for i in range(3)]
        keyed = spark.createDataFrame(rows, "id long, key long, place double").repartition(4)
        found = connected_components(blocks.connecting_links(keyed, close, limit=100)).collect()
        label = _components(np.abs(place[:, None] - place) < 1)
        members = np.bincount(label, minlength=len(place))[label] > 1
        assert sorted((r.node, r.component) for r in found) == [(i, label[i]) for i in np.flatnonzero(members)]
        assert sum(sent) < 6 * len(rows)


@pytest.mark.parametrize("spread", [0.0, 0.02])
def test_links_of_one_vector_repeated_or_slightly_changed(spark, sent, monkeypatch, spread):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 64)
    rng = np.random.default_rng(6)
    for n in (500, 2000):
        sent.clear()
        centre = rng.normal(size=24)
        copies = centre + rng.normal(0, 1, (n, 24)) * spread
        outer = centre + rng.normal(0, 0.25, (40, 24))  # some link with all copies, some with a few, some with none
        x = np.concatenate([copies, outer]).astype(np.float32)
        table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>").repartition(4)
        got = sorted(embedding_dedup.near_duplicate_vectors(table).collect())
        units = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
        linked = units @ units.T >= 0.95
        assert [r.n_links for r in got] == (linked.sum(axis=1) - 1).tolist()
        assert [r.component_id for r in got] == _components(linked).tolist()
        assert sent[-1] < 4 * len(x)  # the exact comparison


def test_near_copies_that_fit_one_block_are_not_compared_in_pairs(spark, sent):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=24)
    copies = centre + rng.normal(0, 0.02, (400, 24))
    chain = np.cos(0.2 * np.arange(5))[:, None] * np.eye(24)[0] + np.sin(0.2 * np.arange(5))[:, None] * np.eye(24)[1]
    x = np.concatenate([copies, copies[:2], centre + rng.normal(0, 0.25, (10, 24)), chain]).astype(np.float32)
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    table = spark.createDataFrame([*rows, rows[0], (None, rows[1][1]), (900, None)], "vec_id long, embedding array<float>")
    got = embedding_dedup.near_duplicate_vectors(table).collect()
    every = np.concatenate([x, x[:1]]).astype(float)  # a repeated row counts as one more vector
    units = every / np.linalg.norm(every, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    label = _components(linked)
    expected = [(i % len(x), int(n) - 1, label[i]) for i, n in enumerate(linked.sum(axis=1))]
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got if r.vec_id is not None and r.vec_id != 900) == sorted(expected)
    assert sorted((r.vec_id is None, r.n_links, r.component_id) for r in got if r.vec_id in (None, 900)) == [(False, 0, 900), (True, 0, None)]

    sent.clear()
    table = spark.createDataFrame(rows[:400], "vec_id long, embedding array<float>")
    assert {r.n_links for r in embedding_dedup.near_duplicate_vectors(table).collect()} == {399}
    assert sent[-1] == 0  # the exact comparison
