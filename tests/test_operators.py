"""Operators against brute-force versions on small rows built here, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import distributions as dist
from shoplens.operators import relational as rel
from shoplens.operators import sketches
from shoplens.plans.churn import roc_auc


def test_running_totals_match_cumsum_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.6 else rng.choice(["a", "b", None]), i, rng.randint(0, 5))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(13)
    got = {(r.g, r.k): r.v_cum for r in rel.running_totals(df, ["k"], ["v"], ["g"]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        total = 0
        for _, k, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            total += v
            expected[(g, k)] = total
    assert got == expected


def test_shares_of_the_total_work_through_their_rows_once(spark):
    counts = spark.range(10).groupBy(F.when(F.col("id") < 9, F.col("id") % 2).alias("g")).count()
    shares = rel.share_of_total(counts)
    assert {r.g: (r["count"], r.share) for r in shares.collect()} == {0: (5, 0.5), 1: (4, 0.4), None: (1, 0.1)}
    assert shares._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert rel.share_of_total(counts.where("count < 0")).collect() == []


def test_row_index_is_a_dense_position_per_group(spark):
    rows = [(i % 3, (i * 7919) % 1000) for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, k int").repartition(7)
    out = rel.row_index(df, ["k"], ["g"]).collect()
    for g in range(3):
        ks = sorted(r.k for r in out if r.g == g)
        got = {r.k: r.row_index for r in out if r.g == g}
        assert [got[k] for k in ks] == list(range(len(ks)))


def test_row_index_keeps_every_row_when_partitions_are_coalesced(spark):
    df = spark.range(3_000_000).select("id", F.xxhash64("id").alias("h"), F.repeat(F.lit("x"), 40).alias("wide"))
    out = rel.row_index(df, ["h", "id"]).agg(
        F.count(F.lit(1)), F.count_distinct("row_index"), F.min("row_index"), F.max("row_index"),
        F.count_distinct("wide")).first()
    assert tuple(out) == (3_000_000, 3_000_000, 0, 2_999_999, 1)


def test_roc_auc_is_exact_over_many_distinct_scores(spark):
    df = spark.range(2_000_000).select(
        (F.pmod(F.xxhash64("id"), F.lit(1 << 40)) + F.col("id") % 2 * (1 << 38)).cast("double").alias("s"),
        (F.col("id") % 2 == 1).alias("pos"))
    rows = df.toPandas()
    ranks = rows.s.rank().to_numpy()
    p, n = int(rows.pos.sum()), int((~rows.pos).sum())
    expected = (ranks[rows.pos.to_numpy()].sum() - p * (p + 1) / 2) / (p * n)
    assert roc_auc(df, "s", "pos").first().roc_auc == pytest.approx(expected, abs=1e-12)


def test_not_in_follows_sql_null_semantics(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    no_null = spark.createDataFrame([(2,)], "k int")
    with_null = spark.createDataFrame([(2,), (None,)], "k int")
    assert [r.k for r in rel.not_in(left, no_null, "k").collect()] == [1]
    assert rel.not_in(left, with_null, "k").count() == 0
    assert rel.not_in(left, no_null.where("k > 9"), "k").count() == 3  # NULL NOT IN an empty list is true


def test_density_histogram_of_equal_values(spark):
    df = spark.createDataFrame([("a", 5.0), ("a", 5.0), ("b", 5.0)], "g string, v double")
    out = dist.density_histogram(df, "v", "g").collect()
    assert {(r.g, r.bin, r["count"], r.density) for r in out} == {("a", 0, 2, 1.0), ("b", 0, 1, 1.0)}


def _type7(xs, p):
    return float(np.percentile(np.array(xs, dtype=float), p * 100, method="linear"))


def _hazen(xs, p):
    xs = sorted(xs)
    n = len(xs)
    h = n * p + 0.5
    lo = min(max(int(np.floor(h)), 1), n)
    hi = min(max(int(np.floor(h)) + 1, 1), n)
    frac = 0.0 if h < 1 or h >= n else h - np.floor(h)
    return xs[lo - 1] + frac * (xs[hi - 1] - xs[lo - 1])


@pytest.mark.parametrize("method,brute_force", [("type7", _type7), ("hazen", _hazen)])
def test_exact_quantiles(spark, method, brute_force):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", "z"]), rng.choice([1, 2, 3, 3, 4, 5, 5, 5, None])) for _ in range(500)]
    rows += [("single", 4), ("pair", 1), ("pair", 5)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(5)
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    got = {r.g: r for r in dist.exact_quantiles(df, "v", ["g"], probs, method).collect()}
    for g in {r[0] for r in rows}:
        xs = [v for gg, v in rows if gg == g and v is not None]
        assert got[g].n == len(xs)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(brute_force(xs, p))


def test_box_stats_whiskers_and_outliers(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 100]
    df = spark.createDataFrame([("a", float(v)) for v in values], "g string, v double")
    r = dist.box_stats(df, "v", ["g"], "type7").first()
    q1, q3 = _type7(values, 0.25), _type7(values, 0.75)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in values if lo <= v <= hi]
    assert (r.lower_whisker, r.upper_whisker) == (min(inside), max(inside))
    assert r.outlier_count == len(values) - len(inside)


def test_frequent_items_bounds(spark):
    rng = random.Random(11)
    words = [f"w{min(int(rng.paretovariate(1.2)), 5000)}" for _ in range(20000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    total = len(words)
    truth = {}
    for w in words:
        truth[w] = truth.get(w, 0) + 1
    capacity = 200
    found = {r.item: r["count"] for r in sketches.frequent_items(df, "word", 0.01, capacity).collect()}
    for w, c in truth.items():
        if c >= 0.01 * total + total / (capacity + 1):
            assert w in found
    for w, c in found.items():
        assert c <= truth[w]
        assert truth[w] - c <= total / (capacity + 1)


def test_kde_integrates_to_about_one(spark):
    rng = random.Random(5)
    rows = [("a", rng.randint(20, 70)) for _ in range(400)] + [("b", rng.randint(30, 60)) for _ in range(100)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = dist.gaussian_kde(df, "v", "g", 512, "x").toPandas()
    for g, part in out.groupby("g"):
        part = part.sort_values("x")
        area = np.trapezoid(part["density"], part["x"])
        assert 0.9 < area <= 1.0 + 1e-6
