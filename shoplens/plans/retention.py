"""Help for the retention team: why a customer may leave, and models of their own for each card type."""

from __future__ import annotations

import functools
import math
from operator import add

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.discriminant import class_moments, merged, with_prior
from ..session import publish, save_model, write_once
from ..sources.schemas import FACTOR_LEVELS, NUMERIC_PREDICTORS, POSITIVE_STATUS, STATUS_LEVELS
from .churn import accounts, complete_rows, discriminant, labelled_accounts, preprocessing, roc_auc, score_accounts


def closure_risk_reasons(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per active customer, up to ``k`` predictors that raise the risk of closing most, and that risk.

    A linear discriminant of all complete accounts gives each feature a weight. What
    a predictor contributes is its features' distance from the average account, times
    their weights. Scoring is plain column arithmetic with these weights.
    """
    known = complete_rows(accounts(spark, data_dir))
    stats = known.agg(*[F.avg(c).alias(f"mean_{c}") for c in NUMERIC_PREDICTORS], *[F.stddev(c).alias(f"sd_{c}") for c in NUMERIC_PREDICTORS],
                      *[F.collect_set(c).alias(c) for c in FACTOR_LEVELS]).first()
    features = [(c, (F.col(c) - stats[f"mean_{c}"]) / (stats[f"sd_{c}"] or 1.0)) for c in NUMERIC_PREDICTORS]
    features += [(c, (F.col(c) == level).cast("double")) for c in FACTOR_LEVELS for level in sorted(stats[c])[1:]]
    model = discriminant(quadratic=False).fit(known.select(
        F.col("customer_status").alias("label"), array_to_vector(F.array(*[value for _, value in features])).alias("features")))

    shares = np.array(model.getOrDefault("shares"))
    active, closed = means = np.array(model.getOrDefault("means")).reshape(2, -1)
    covariance = np.array(model.getOrDefault("covariances")).reshape(2, len(active), -1)[0]
    weights, average = np.linalg.solve(covariance, closed - active), shares @ means
    base = math.log(shares[1] / shares[0]) + float(weights @ (average - (active + closed) / 2))

    parts: dict[str, list] = {}
    for (predictor, value), weight, mean in zip(features, weights.tolist(), average.tolist()):
        parts.setdefault(predictor, []).append((value - mean) * weight)
    reasons = F.array(*[F.struct((-functools.reduce(add, terms)).alias("relief"), F.lit(p).alias("predictor")) for p, terms in parts.items()])
    scored = known.where(F.col("customer_status") != POSITIVE_STATUS).select("customer_id", F.array_sort(reasons).alias("reasons"))
    odds = F.lit(base) - F.aggregate("reasons", F.lit(0.0), lambda total, r: total + r["relief"])
    raising = F.slice(F.filter("reasons", lambda r: r["relief"] < 0), 1, k)
    return scored.select("customer_id", (1 / (1 + F.exp(-odds))).alias("prob_closed"), F.posexplode(raising).alias("place", "r")).select(
        "customer_id", (F.col("place") + 1).cast("int").alias("rank"), "r.predictor", (-F.col("r.relief")).alias("contribution"), "prob_closed")


def card_type_churn_models(spark: SparkSession, data_dir: str, prior_rows: float = 10.0) -> DataFrame:
    """Test accounts scored by a quadratic discriminant of their own card type, and by one of all card types.

    The moments of every card type come from one pass; those of all accounts are
    their sum. ``prior_rows`` is the weight of a shared spread in each class, which
    lets a type with few accounts have a model. A type with fewer than two training
    accounts of either status has none. The models are saved, and their test ROC AUC
    per card type is published as ``card_type_model_quality``.
    """
    rows = labelled_accounts(spark, data_dir)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    prepared = Pipeline(stages=preprocessing(train, {c: v for c, v in FACTOR_LEVELS.items() if c != "card_type"})).fit(train)
    groups = class_moments(prepared.transform(train).withColumn("group", F.concat_ws("/", "label", "card_type")), "features", "group")
    by_type: dict[str, dict] = {}
    for group, moments in groups.items():
        status, card_type = group.split("/", 1)
        by_type.setdefault(card_type, {})[status] = moments

    def fit(moments: dict, name: str) -> PipelineModel:
        model = PipelineModel([*prepared.stages, discriminant(quadratic=True).fit_moments(with_prior(moments, prior_rows))])
        save_model(spark, model, name)
        return model

    everyone = {s: merged(m[s] for m in by_type.values() if s in m) for s in STATUS_LEVELS}
    scored = score_accounts(fit(everyone, "churn_all_card_types"), test).withColumnRenamed("prob_closed", "prob_common").drop("predicted")
    own = {t: fit(m, "churn_one_card_type") for t, m in sorted(by_type.items()) if all(s in m and m[s][0] > 1 for s in STATUS_LEVELS)}
    parts = [score_accounts(model, scored.where(F.col("card_type") == t)) for t, model in own.items()]
    parts.append(scored.where(~F.col("card_type").isin(list(own))).withColumn("prob_closed", F.lit(None).cast("double")))
    columns = ["customer_id", "card_type", "label", F.col("prob_closed").alias("prob_own"), "prob_common"]
    result = write_once(functools.reduce(DataFrame.unionByName, [p.select(*columns) for p in parts]), "card_types/scores")

    judged = result.withColumn("closed", F.col("label") == POSITIVE_STATUS).unpivot(
        ["card_type", "closed"], ["prob_own", "prob_common"], "model", "score")
    publish(roc_auc(judged, "score", "closed", ["card_type", "model"]), "card_type_model_quality")
    return result
