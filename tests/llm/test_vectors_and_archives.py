"""Near-duplicate vectors, connected components and web archives on small tables made up here."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import embedding_dedup, warc
from shoplens.llm.blocks import spanning_links
from shoplens.operators.components import connected_components


def _groups(n, pairs):
    label = list(range(n))
    for a, b in pairs:
        if label[a] != label[b]:
            high, low = max(label[a], label[b]), min(label[a], label[b])
            label = [low if x == high else x for x in label]
    return label


def test_near_vectors_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 48))
    vectors = [(centres[i % 40] + rng.normal(0, 0.14, 48) * (i % 3)).tolist() for i in range(900)] + [centres[0].tolist()] * 80
    odd = [None, [0.0] * 48, [None] + [1.0] * 47, [float("nan")] * 48, [float("inf")] + [0.0] * 47, []]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    schema = "vec_id long, embedding array<float>, key int"
    got = sorted(embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, schema).repartition(4)).collect())
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    assert [r.n_links for r in got] == [*(linked.sum(axis=1) - 1), *[0] * len(odd)]
    assert [r.component_id for r in got] == _groups(len(rows), zip(*(a.tolist() for a in np.nonzero(linked))))
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_vectors_and_pages_without_an_id(spark):
    same = [1.0, 2.0, 3.0]
    vectors = spark.createDataFrame([(None, same), (1 << 60, same), ((1 << 60) + 1, same)], "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(vectors).collect()}
    assert got == {None: (0, None), 1 << 60: (1, 1 << 60), (1 << 60) + 1: (1, 1 << 60)}

    long, folder = "<p>shared page</p>" * 20, warc.archive_folder(spark)
    pages = spark.createDataFrame([(None, "http://a.example/", long), (3, None, long), (4, None, long)], "page_id long, url string, html string")
    captures = warc.write_archives(pages, folder, "2025-01-01T00:00:00Z")
    index = warc.CaptureIndex.open(warc.write_index(captures, folder), folder)
    found = warc.read_records(warc.find_captures(pages, index), folder).collect()
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {(None, "response", None), (3, "response", None), (4, "revisit", 3)}


def test_estimates_are_unbiased_and_bounds_hold():
    rng = np.random.default_rng(9)
    a = rng.normal(size=(3000, 64))
    b = a + rng.normal(0, 0.3, a.shape)
    units = np.concatenate([a, b]) / np.linalg.norm(np.concatenate([a, b]), axis=1, keepdims=True)
    codes, i, j = embedding_dedup.Codes.of(units), np.arange(3000), np.arange(3000, 6000)
    true = np.einsum("ij,ij->i", units[i], units[j])
    assert abs((codes.estimate(i, j) - true).mean()) < 0.004
    assert codes.may_reach(i, j, 0.95)[true >= 0.95].all()


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(60)] + [(100, k) for k in range(101, 400)] + [(500, 501), (501, 502), (502, 500), (600, 600)]
    edges += [(rng.randint(700, 900), rng.randint(700, 900)) for _ in range(120)]
    names = {n for e in edges if e[0] != e[1] for n in e}
    label = _groups(1000, edges)
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted((n, label[n]) for n in names)


def test_links_span_what_all_passing_pairs_connect():
    rng = np.random.default_rng(2)
    block, place = np.repeat([0, 1, 2], [200, 5, 90]), rng.uniform(0, 60, 295)
    i, j = spanning_links(block, lambda i, j: np.abs(place[i] - place[j]) < 0.3)
    passing = [(a, b) for a in range(295) for b in range(a) if block[a] == block[b] and abs(place[a] - place[b]) < 0.3]
    assert _groups(295, zip(i.tolist(), j.tolist())) == _groups(295, passing)
    assert len(i) < 295 * 4


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up pages: shared, short, missing and odd ones, one URL captured several times."""
    long = "<p>shared page</p>" * 20
    rows = [(1, "https://www.a.example/x", long), (2, "http://b.example/", long), (3, "http://b.example/?q=ü 1\n", "tiny"),
            (4, None, "tiny"), (5, "no url", None), (6, "https://a.example/x", "é\r\n\r\nWARC/1.1" * 30), (7, "http://[bad", "")]
    rows += [(100 + i, f"http://host{i % 7}.example/{i % 50}", f"<b>{i}</b>" * (i % 90)) for i in range(300)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def _stated(pages):
    """What each page's record says, from the pages themselves."""
    payloads = {r.page_id: (r.html or "").encode() for r in pages}
    first = {}
    for page_id in sorted(payloads):
        first.setdefault(payloads[page_id], page_id)
    original = {i: first[p] if len(p) >= 100 and first[p] != i else None for i, p in payloads.items()}
    return sorted((i, len(p), hashlib.sha256(p).hexdigest(), "revisit" if original[i] else "response", original[i]) for i, p in payloads.items())


def test_archives_give_every_page_back(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", (1000, 5000))
    folder = warc.archive_folder(spark)
    # Columns named like those of the index do no harm.
    named = pages.withColumns({"offset": F.lit(1), "url_key": F.lit("x"), "file": F.lit(None).cast("string")})
    index = warc.CaptureIndex.open(warc.write_index(warc.write_archives(named, folder, "2025-01-01T00:00:00Z"), folder), folder)
    rows, records = pages.collect(), warc.read_records(warc.find_captures(named, index), folder)
    assert sorted(map(tuple, records.collect())) == _stated(rows) and records.rdd.getNumPartitions() > 4

    for url in {r.url for r in rows} | {"http://nowhere.example/"}:
        wanted = {r.page_id for r in rows if warc.url_key(r.url) == warc.url_key(url)}
        found = index.find(url)
        assert {r["page_id"] for r in found} == wanted
        assert all(r["payload"] == (next(p.html for p in rows if p.page_id == r["page_id"]) or "").encode()
                   for r in found if r["record_type"] == "response")


def test_one_address_captured_very_often(spark, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 20)
    pages = spark.createDataFrame([(i, "http://a.example/" if i % 3 else f"http://b.example/{i}", f"page {i}") for i in range(900)],
                                  "page_id long, url string, html string").repartition(4)
    folder = warc.archive_folder(spark)
    index = warc.CaptureIndex.open(warc.write_index(warc.write_archives(pages, folder, "2025-01-01T00:00:00Z"), folder), folder)
    assert len(list(index.blocks(warc.url_key("http://a.example/")))) >= 600 // 20
    assert sorted(r.page_id for r in warc.find_captures(pages.where("page_id % 3 = 1").unionAll(pages.limit(5)), index).collect() if r.page_id % 3) == [
        i for i in range(900) if i % 3]


def test_archives_of_no_pages(spark, pages):
    folder, none = warc.archive_folder(spark), pages.limit(0)
    index = warc.CaptureIndex.open(warc.write_index(warc.write_archives(none, folder, "2025-01-01T00:00:00Z"), folder), folder)
    assert warc.read_records(warc.find_captures(pages, index), folder).count() == 0 and index.find("http://b.example/") == []
