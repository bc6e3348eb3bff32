"""Overlap of closed and active accounts per predictor, against densities summed value by value."""

import os
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import distributions
from shoplens.plans import churn


def _density(values, x):
    """The kernel density at ``x`` from every value on its own."""
    sd = np.std(values, ddof=1) if len(values) > 1 else 0.0
    scale = min(sd, np.subtract(*np.quantile(values, [0.75, 0.25])) / 1.34) or sd or 1.0
    h = 0.9 * scale * len(values) ** -0.2
    values, counts = np.unique(values, return_counts=True)
    out = np.zeros(len(x))
    for v, n in zip(values, counts):
        out += n * np.exp(-(((x - v) / h) ** 2) / 2)
    return out / (counts.sum() * h * np.sqrt(2 * np.pi)), h


def _overlap(a, b):
    x = np.linspace(min(a.min(), b.min()), max(a.max(), b.max()), 3)
    h = max(_density(a, x)[1], _density(b, x)[1])
    x = np.linspace(x[0] - 8 * h, x[-1] + 8 * h, 40_001)
    return np.minimum(_density(a, x)[0], _density(b, x)[0]).sum() * (x[1] - x[0])


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_overlaps_match_exact_densities(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows = pq.read_table(os.path.join(folder, "accounts.parquet")).to_pylist()
    got = {r.predictor: r for r in churn.closure_factors(spark, folder).collect()}
    assert sorted(r.rank for r in got.values()) == list(range(1, len(churn.PREDICTORS) + 1))
    assert set(got) == set(churn.PREDICTORS)
    for predictor, row in got.items():
        by_status = [[r[predictor] for r in rows if r["customer_status"] == s and r[predictor] is not None]
                     for s in churn.STATUS_LEVELS]
        if not all(by_status):
            assert row.overlap is None
        elif predictor in churn.FACTOR_LEVELS:
            shares = [{k: n / len(v) for k, n in Counter(v).items()} for v in by_status]
            assert row.overlap == pytest.approx(sum(min(shares[0][k], shares[1].get(k, 0)) for k in shares[0]))
        else:
            exact = _overlap(*[np.array(v, float) for v in by_status])
            assert row.overlap == pytest.approx(exact, rel=0.01, abs=0.001), predictor
    ranked = sorted(got.values(), key=lambda r: (r.overlap is None, r.overlap, r.predictor))
    assert [r.rank for r in ranked] == list(range(1, len(ranked) + 1))


def test_curves_of_scattered_and_shifted_values(spark):
    """Made-up values with far outliers, and the same values moved a long way."""
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.normal(0, 1, 3000), [1e6, -4e7]])
    rows = [(g, float(v + shift)) for g, shift in (("a", 0.0), ("b", 1e6)) for v in values]
    curves = distributions.density_curves(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]).toPandas()
    for group, shift in (("a", 0.0), ("b", 1e6)):
        curve = curves[curves["g"] == group].sort_values("position")
        exact, _ = _density(values, curve["position"].to_numpy() - shift)
        assert np.abs(curve["density"] - exact).max() < 0.002 * exact.max()


def test_one_status_alone_has_no_overlap(spark):
    one = spark.createDataFrame([("x", "active", 1.0, 0.5), ("x", "active", 2.0, 0.5)], "p string, s string, position double, density double")
    assert distributions.curve_overlap(one, "p", "s").where(F.col("overlap").isNull()).count() == 1
