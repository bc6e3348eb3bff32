"""Churn jobs on the sf0.01 accounts: quality floors, grids and laws each job states."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from shoplens.plans import churn


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _auc(df):
    pos = df.loc[df["label"] == "closed_account", "prob_closed"].to_numpy()
    neg = df.loc[df["label"] == "active", "prob_closed"].to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_features_are_scaled_on_training_rows(spark, data_dir):
    feats = churn.churn_features(spark, data_dir).toPandas()
    train = feats[feats["split"] == "train"]
    for c in churn.NUMERIC_PREDICTORS:
        assert train[c].mean() == pytest.approx(0.0, abs=1e-9)
        assert train[c].std(ddof=1) == pytest.approx(1.0)
    for c in churn.DUMMIES:
        assert set(feats[c].unique()) <= {0.0, 1.0}
    raw = pq.read_table(os.path.join(data_dir, "accounts.parquet")).to_pandas()
    raw = raw[raw["customer_status"].isin(churn.STATUS_LEVELS)].dropna(subset=churn.PREDICTORS)
    assert set(feats["customer_id"]) == set(raw["customer_id"])


@pytest.mark.parametrize("job", [churn.lda_churn_model, churn.qda_churn_model, churn.tree_churn_model])
def test_models_reach_the_quality_floor(spark, data_dir, job):
    scored = job(spark, data_dir).toPandas()
    split = dict(churn.churn_split(spark, data_dir).toPandas().values)
    assert all(split[c] == "test" for c in scored["customer_id"])
    assert ((scored["predicted"] == "closed_account") == (scored["prob_closed"] > 0.5)).all()
    assert _auc(scored) >= 0.75


def test_tuning_and_selection(spark, data_dir):
    tuning = churn.churn_tree_tuning(spark, data_dir).toPandas()
    assert len(tuning) == 5 * 4 and set(tuning["metric"]) == set(churn.METRICS)
    assert (tuning["n"] == 5).all()
    assert tuning["cost_complexity"].between(1e-10, 0.1).all()
    assert tuning["tree_depth"].between(1, 15).all() and tuning["min_n"].between(2, 40).all()
    best = churn.best_tree_params(spark, data_dir).toPandas().sort_values("rank")
    auc = tuning[tuning["metric"] == "roc_auc"].sort_values(["mean", "candidate"], ascending=[False, True])
    assert list(best["candidate"]) == list(auc["candidate"])
    metrics = dict(churn.churn_last_fit(spark, data_dir).toPandas().values)
    assert set(metrics) == set(churn.METRICS)
    assert all(0 <= v <= 1 for v in metrics.values()) and metrics["roc_auc"] >= 0.75
    ranked = churn.compare_churn_models(spark, data_dir).toPandas().sort_values("rank")
    assert list(ranked["rank"]) == [1, 2, 3] and ranked["test_auc"].is_monotonic_decreasing


def test_density_grid_and_histogram_area(spark, data_dir):
    kde = churn.age_density_by_status(spark, data_dir).toPandas()
    raw = pq.read_table(os.path.join(data_dir, "accounts.parquet")).to_pandas()
    raw = raw[raw["customer_status"].isin(churn.STATUS_LEVELS)]
    ages = raw["age"].dropna()
    for status, part in kde.groupby("customer_status"):
        part = part.sort_values("point")
        assert list(part["point"]) == list(range(512))
        assert part["age_value"].iloc[0] == ages.min() and part["age_value"].iloc[-1] == pytest.approx(ages.max())
        x = raw.loc[raw["customer_status"] == status, "age"].dropna().to_numpy(dtype=float)
        q1, q3 = np.percentile(x, [25, 75])
        h = 0.9 * min(x.std(ddof=1), (q3 - q1) / 1.34) * len(x) ** -0.2
        g = part["age_value"].to_numpy()[100]
        expected = np.exp(-(((g - x) / h) ** 2) / 2).sum() / (len(x) * h * math.sqrt(2 * math.pi))
        assert part["density"].iloc[100] == pytest.approx(expected)
    hist = churn.income_histogram_by_status(spark, data_dir).toPandas()
    for _, part in hist.groupby("customer_status"):
        assert (part["density"] * (part["bin_end"] - part["bin_start"])).sum() == pytest.approx(1.0)


def test_income_deciles_within_rank_error(spark, data_dir):
    raw = pq.read_table(os.path.join(data_dir, "accounts.parquet")).to_pandas().dropna(subset=["income"])
    got = churn.approx_income_quantiles(spark, data_dir).toPandas()
    for card, part in got.groupby("card_type", dropna=False):
        xs = np.sort(raw.loc[raw["card_type"].isna() if card is None else raw["card_type"] == card, "income"])
        n = len(xs)
        part = part.sort_values("decile")
        assert (part["n"] == n).all() and part["income"].is_monotonic_increasing
        for d, v in zip(part["decile"], part["income"]):
            lo = np.searchsorted(xs, v, "left") + 1
            hi = np.searchsorted(xs, v, "right")
            target = max(math.ceil(d * n / 10), 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_feature_importance_sums_to_one(spark, data_dir):
    imp = churn.churn_feature_importance(spark, data_dir).toPandas().sort_values("rank")
    assert list(imp["rank"]) == list(range(1, 23)) and set(imp["feature"]) == set(churn.FEATURES)
    assert imp["importance"].sum() == pytest.approx(1.0) and imp["importance"].is_monotonic_decreasing


def test_pruning_cuts_only_splits_not_worth_their_cost(spark, data_root):
    frame = churn.model_frame(spark, os.path.join(data_root, "sf0.1")).where("split = 'train'")
    sizes = []
    for cost in (0.0, 1e-3, 1e-2, 1.0):
        model = churn.fit_tree(frame, cost, 5, 10)
        sizes.append(model.numNodes)
        scored = churn.score_tree(model, frame).agg({"prob_closed": "avg"}).first()[0]
        closed = frame.where("label = 'closed_account'").count() / frame.count()
        assert scored == pytest.approx(closed)  # leaf shares average to the overall share
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[2] > sizes[3] == 1
