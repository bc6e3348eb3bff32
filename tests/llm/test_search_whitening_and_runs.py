"""Top-k search, whitening and periodic runs against plain versions, on rows made up here."""

import hashlib

import numpy as np
import pytest

from shoplens.llm import queries, repeated_runs, topk_search, whitening
from shoplens.llm.vectors import finite_vectors

VECTORS = "vec_id long, embedding array<float>, shard int"
ODD = [None, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]


@pytest.fixture(scope="module")
def embeddings():
    """Vectors around a few centres, one of them repeated often."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 16))
    x = np.concatenate([centres[rng.integers(0, 5, 260)] + rng.normal(0, 0.4, (260, 16)), np.repeat(centres[:1], 90, axis=0)])
    return x.astype(np.float32)


@pytest.fixture(scope="module")
def data_dir(spark, embeddings, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, v, 7) for i, v in enumerate([*embeddings.tolist(), *ODD])]
    spark.createDataFrame(rows, VECTORS).repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def _highest(scores, ids, own, k):
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != own][:k]
    return [(own, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1)]


def test_top_matches_equal_a_full_comparison(spark, embeddings, data_dir, monkeypatch):
    whole = np.floor(64 * embeddings.astype(float)).astype(int)
    ids = np.arange(len(whole))
    want = sorted(row for i in ids[::20] for row in _highest(whole @ whole[i], ids, i, 20))
    assert sorted(map(tuple, queries.nearest_vectors(spark, data_dir).collect())) == want
    monkeypatch.setattr(topk_search, "TILE_VALUES", 1)  # many small tiles, and more than one level of merges
    monkeypatch.setattr(topk_search, "FAN_IN", 2)
    assert sorted(map(tuple, queries.nearest_vectors(spark, data_dir).collect())) == want


def test_odd_rows_in_a_search(spark):
    schema = "vec_id long, vector array<long>"
    big = 1 << 27
    rows = [(1, [big, 1]), (2, [big, 1]), (2, [big, 1]), (3, [big + 1]), (4, []), (None, [big, big])]
    table = spark.createDataFrame(rows, schema)
    got = topk_search.top_matches(table.where("vec_id < 3"), table, k=4).collect()
    square = big * big
    assert sorted(map(tuple, got)) == [
        (1, 1, 3, square + big), (1, 2, 2, square + 1), (1, 3, 2, square + 1), (1, 4, 4, 0),
        (2, 1, 3, square + big), (2, 2, 1, square + 1), (2, 3, 4, 0)]
    none = table.limit(0)
    assert topk_search.top_matches(none, table, 3).count() == topk_search.top_matches(table, none, 3).count() == 0


def test_whitened_vectors_equal_a_full_decomposition(spark, embeddings, data_dir):
    got = queries.whitened_vectors(spark, data_dir).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(1024 * embeddings.astype(float)).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = (x - total / n) @ axes / np.sqrt(values)
    found = got["whitened"].to_numpy().reshape(n, 8)
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-9
    assert (got["deviation"].to_numpy().reshape(n, 8) == ((n * x - total) ** 2).sum(axis=1)[:, None]).all()
    assert np.allclose(got["explained"][:8], values / np.cov(x.T, bias=True).trace(), rtol=1e-9)
    assert (got["n"] == n).all() and got["identity_error"].max() < 1e-9


def test_whitening_of_few_dimensions_equal_rows_and_none(spark):
    def whitened(rows):
        vectors = finite_vectors(spark.createDataFrame(rows, VECTORS))
        return whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()

    line = whitened([(i, [float(i), 2.0 * i, 1.0][:2 + i % 2], 0) for i in range(9)] + [(None, [4.0, 8.0], 0)])
    assert {r.component for r in line} == {1, 2} and sum(r.vec_id is None for r in line) == 2
    assert whitened([(1, [3.0, 4.0], 0)] * 5) == whitened([(1, [], 0)]) == whitened([(1, None, 0)]) == []


def _runs(words):
    """Every lag's matches, word by word; of equal stretches the smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(q, len(words) + 1):
            if i < len(words) and words[i] == words[i - q]:
                start = i if start is None else start
            elif start is not None:
                if i - start + q >= max(6, 4 * q):
                    found.setdefault((start - q, i - start + q), q)
                start = None
    return sorted((start, q, length) for (start, length), q in found.items())


def test_runs_equal_a_word_by_word_search():
    rng = np.random.default_rng(1)
    for _ in range(300):
        texts = []
        for _ in range(rng.integers(1, 7)):
            n = int(rng.integers(0, 90))
            words = rng.integers(0, rng.integers(2, 6), n)
            if n and rng.random() < 0.6:
                a = int(rng.integers(0, n))
                words = np.append(words[:a], words[a + np.arange(n - a) % (1 + (n - a) // int(rng.integers(3, 11)))])
            texts.append(words)
        counts = np.array([len(t) for t in texts])
        start, length, period = repeated_runs.find_runs(np.concatenate(texts).astype(np.uint64), counts)
        want = [(s + first, q, n) for t, first in zip(texts, np.cumsum(counts) - counts) for s, q, n in _runs(t.tolist())]
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == want


def test_runs_of_odd_texts(spark):
    texts = {1: None, 2: "", 3: " \n\t ", 4: "ha " * 6, 5: "ha " * 5, 6: "one two\x0bthree " * 4 + "end", 7: "x " * 300_000, 8: "é a é a é b"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in [*texts.items(), (4, "ha " * 6), (None, "a b")]], "doc_id long, text string, runs string")
    rows = repeated_runs.repeated_runs(docs).collect()
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert got == {
        1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 6, 1)], "ha"), 5: ([], "ha ha ha ha ha"), 6: ([(0, 12, 3)], "one two three end"),
        7: ([(0, 300_000, 1)], "x"), 8: ([], "é a é a é b"), None: ([], "a b")}
    assert len(rows) == len(texts) + 2
    assert repeated_runs.repeated_runs(docs.limit(0)).count() == 0

    digests = {r.doc_id: r for r in queries.collapsed_repeats(docs).collect()}
    assert digests[6][1:] == (1, 0, 12, 3, 4000, hashlib.sha256(b"0,12,3\n").hexdigest(), hashlib.sha256(b"one two three end").hexdigest())
    assert digests[1][1:] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
