"""Churn evaluation and models against brute-force versions and stated laws."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shoplens.operators.discriminant import DiscriminantAnalysis, DiscriminantModel
from shoplens.plans import churn
from shoplens.session import read_published


def _auc_brute(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pair_counting_with_ties(spark):
    rng = random.Random(2)
    rows = [(float(rng.randint(0, 6)), rng.random() < 0.4) for _ in range(400)]
    rows += [(rng.random(), rng.random() < 0.5) for _ in range(200)]
    df = spark.createDataFrame(rows, "s double, y boolean").repartition(9)
    got = churn.roc_auc(df, "s", "y").first().roc_auc
    assert got == pytest.approx(_auc_brute([r[0] for r in rows], [r[1] for r in rows]))


def test_roc_auc_edge_cases(spark):
    tied = spark.createDataFrame([(1.0, True), (1.0, False)], "s double, y boolean")
    assert churn.roc_auc(tied, "s", "y").first().roc_auc == 0.5
    one_class = spark.createDataFrame([(1.0, True), (2.0, True)], "s double, y boolean")
    assert churn.roc_auc(one_class, "s", "y").first().roc_auc is None


def test_account_roc_reports(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    exact = churn.churn_roc_auc(spark, data_dir).first().roc_auc
    binned = churn.binned_roc_auc(spark, data_dir).first().roc_auc
    assert abs(exact - binned) <= 0.005
    curve = churn.churn_roc_curve(spark, data_dir).orderBy("threshold").collect()
    assert curve[0].threshold == float("-inf") and curve[-1].threshold == float("inf")
    assert (curve[0].sensitivity, curve[0].specificity) == (1.0, 0.0)
    for a, b in zip(curve, curve[1:]):
        assert b.sensitivity <= a.sensitivity and b.specificity >= a.specificity


def test_split_is_stable_and_about_seventy_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    base = churn.churn_split(spark, data_dir)
    again = churn.with_split(churn.accounts(spark, data_dir).repartition(17).orderBy(F.rand(5))).select(
        "customer_id", "split"
    )
    assert sorted(base.collect()) == sorted(again.collect())
    share = base.where("split = 'train'").count() / base.count()
    assert abs(share - 0.7) <= 0.02


def test_folds_are_balanced_within_each_status(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    train = churn.with_split(churn.accounts(spark, data_dir)).where("split = 'train'")
    folds = churn.with_folds(train.repartition(5))
    sizes = folds.groupBy("customer_status", "fold").count().collect()
    for status in {r.customer_status for r in sizes}:
        counts = [r["count"] for r in sizes if r.customer_status == status]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    again = churn.with_folds(train.repartition(3).orderBy(F.rand(1)))
    assert sorted(folds.select("customer_id", "fold").collect()) == sorted(
        again.select("customer_id", "fold").collect())


def _features(spark, x, labels):
    rows = [(i, label, row.tolist()) for i, (label, row) in enumerate(zip(labels, x))]
    return spark.createDataFrame(rows, "customer_id long, label string, x array<double>").withColumn("features", array_to_vector("x"))


def test_discriminant_scores_match_numpy(spark, tmp_path):
    rng = np.random.default_rng(0)
    n, p = 400, 6
    x = rng.normal(size=(n, p))
    y = rng.random(n) < 0.4
    x[y] += 0.5
    df = _features(spark, x, np.where(y, "closed_account", "active").tolist())
    for quadratic, reg in ((False, 0.0), (True, 0.0), (True, 0.3)):
        fitted = DiscriminantAnalysis(quadratic=quadratic, reg=reg).fit(df)
        path = f"{tmp_path}/{quadratic}-{reg}"
        fitted.write().save(path)
        got = {r.customer_id: r.probability for r in DiscriminantModel.load(path).transform(df).collect()}
        classes, scores = [x[~y], x[y]], []
        pooled = sum(np.cov(v, rowvar=False) * (len(v) - 1) for v in classes) / (n - 2)
        for v in classes:
            cov = np.cov(v, rowvar=False) if quadratic else pooled
            cov = (1 - reg) * cov + reg * np.diag(cov).mean() * np.eye(p)
            d = x - v.mean(axis=0)
            q = np.einsum("ij,jk,ik->i", d, np.linalg.inv(cov), d)
            scores.append(np.log(len(v) / n) - np.linalg.slogdet(cov)[1] / 2 - q / 2)
        expected = 1 / (1 + np.exp(scores[0] - scores[1]))
        assert np.allclose([got[i][1] for i in range(n)], expected, rtol=1e-8)


def test_a_singular_covariance_needs_regularisation(spark):
    x = np.zeros((60, 4))
    x[:, 0] = np.arange(60) % 3
    df = _features(spark, x, ["closed_account" if i % 2 else "active" for i in range(60)])
    with pytest.raises(np.linalg.LinAlgError):
        DiscriminantAnalysis(quadratic=True).fit(df)
    scored = DiscriminantAnalysis(quadratic=True, reg=0.1).fit(df).transform(df)
    assert all(0 < r.probability[0] < 1 for r in scored.collect())


def test_few_accounts_are_enough_with_shrinkage(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    with pytest.raises(np.linalg.LinAlgError, match="singular"):
        churn.qda_churn_model(spark, data_dir)
    assert churn.qda_churn_model(spark, data_dir, reg=0.2).where("prob_closed BETWEEN 0 AND 1").count() > 0


def test_saved_models_score_raw_accounts(spark, data_root, tmp_path):
    rows = churn.labelled_accounts(spark, os.path.join(data_root, "sf0.01"))
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'").limit(40)
    prepared = Pipeline(stages=churn.preprocessing(train)).fit(train)
    models = {"lda": churn.fit_complete(train, churn.discriminant(False)), "qda": churn.fit_complete(train, churn.discriminant(True)),
              "tree": PipelineModel([*prepared.stages, churn.fit_tree(prepared.transform(train), 0.001, 4, 5)])}
    odd = test.withColumn("income", F.lit(None).cast("double")).unionByName(test.withColumn("card_type", F.lit("made of tin")))
    for name, model in models.items():
        model.write().save(f"{tmp_path}/{name}")
        loaded = PipelineModel.load(f"{tmp_path}/{name}")
        before, after = (sorted(churn.score_accounts(m, test).select("customer_id", "prob_closed").collect()) for m in (model, loaded))
        assert before == after and all(0 <= r.prob_closed <= 1 for r in after)
        if name != "tree":
            assert {r.prob_closed for r in churn.score_accounts(loaded, odd).collect()} == {None}


def test_the_whole_study(spark, data_root):
    """Curves of all three models; on too few accounts the quadratic one is reported and left out."""
    curves = churn.churn_study_run(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert set(curves["model"]) == {"lda", "qda", "tree"}
    for _, curve in curves.groupby("model"):
        curve = curve.sort_values("threshold")
        assert curve["sensitivity"].is_monotonic_decreasing and curve["specificity"].is_monotonic_increasing
        assert (np.isneginf(curve["threshold"].iloc[0]), curve["sensitivity"].iloc[0], curve["specificity"].iloc[0]) == (True, 1.0, 0.0)
        area = np.trapezoid(curve["sensitivity"][::-1], 1 - curve["specificity"][::-1])
        assert area > 0.75
    lines = [r.line for r in read_published(spark, "churn_study/report").collect()]
    assert len(lines) == 3 and all(re.fullmatch("(LDA|QDA|TREE) AUC: 0[.][0-9]+", line) for line in lines)
    assert read_published(spark, "churn_study/income_histogram_by_status").count() > 0
    few = churn.churn_study_run(spark, os.path.join(data_root, "sf0.001"))
    assert {r.model for r in few.select("model").distinct().collect()} == {"lda", "tree"}
    assert any("QDA not fitted" in r.line for r in read_published(spark, "churn_study/report").collect())


def test_small_tree_nodes_are_not_split_and_pruning_removes_splits(spark, tmp_path):
    """Made-up accounts whose closing depends on two figures, with noise."""
    rng = random.Random(8)
    rows = []
    for _ in range(1500):
        x = [rng.random(), rng.random(), rng.random()]
        closed = (x[0] > 0.6 or x[1] > 0.8) != (rng.random() < 0.15)
        rows.append((Vectors.dense(x), "closed_account" if closed else "active"))
    data = spark.createDataFrame(rows, ["features", "label"])
    sizes = []
    for i, cost in enumerate((1e-10, 0.02, 10.0)):
        churn.fit_tree(data, cost, tree_depth=10, min_n=40).write().save(f"{tmp_path}/{i}")
        nodes = spark.read.parquet(f"{tmp_path}/{i}/data").collect()
        rows_in = {n.id: sum(n.impurityStats) for n in nodes}
        assert rows_in[0] == 1500
        assert all(rows_in[n.id] >= (40 if n.leftChild >= 0 else 13) for n in nodes)
        assert all(rows_in[n.leftChild] + rows_in[n.rightChild] == rows_in[n.id] for n in nodes if n.leftChild >= 0)
        sizes.append(len(nodes))
    assert sizes[0] > sizes[1] > sizes[2] == 1


def test_tuning_reads_the_accounts_in_few_partitions(spark, data_root, monkeypatch):
    """However finely the session shuffles, a fit's many passes don't run a task for each shuffle partition."""
    seen = []

    def fit(frame, cand, fold):
        seen.append(frame.rdd.getNumPartitions())
        return [(cand["candidate"], fold, "roc_auc", 0.5)]

    monkeypatch.setattr(churn, "_fold_metrics", fit)
    monkeypatch.setattr(churn, "_TUNING_CACHE", {})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        churn.churn_tree_tuning(spark, f"{data_root}/sf0.01", n_candidates=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(seen) == churn.FOLDS and max(seen) <= 2 * spark.sparkContext.defaultParallelism
