"""Linear and quadratic discriminant analysis as Spark ML stages.

The estimator needs only class counts, sums and cross-products of the features.
Tasks add up their own rows, executors add the tasks' sums, and the fixed-size
result reaches the driver. The fitted model keeps its numbers as parameters, so
it is saved and loaded like any other stage of a pipeline.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Row count, mean vector and centred cross-products of a group of rows.
Moments = tuple[int, np.ndarray, np.ndarray]


def class_moments(rows: DataFrame, features: str, label: str) -> dict[str, Moments]:
    """Per class: row count, mean vector and centred cross-products. Rows without a label are left out."""
    def add_up(frames):
        sums: dict[str, np.ndarray] = {}
        for f in frames:
            for name, part in f.groupby("label"):
                x = np.hstack([np.ones((len(part), 1)), np.stack(part["x"])])
                sums[name] = sums.get(name, 0) + x.T @ x
        for name, total in sums.items():
            yield pd.DataFrame({"label": name, "place": np.arange(total.size), "total": total.ravel()})

    data = rows.where(F.col(label).isNotNull()).select(F.col(label).alias("label"), vector_to_array(features).alias("x"))
    sums = data.mapInPandas(add_up, "label string, place int, total double").groupBy("label", "place").agg(F.sum("total").alias("total")).toPandas()
    found = {}
    for name, part in sums.groupby("label"):
        products = part.sort_values("place")["total"].to_numpy()
        products = products.reshape(math.isqrt(len(products)), -1)
        n, mean = products[0, 0], products[0, 1:] / products[0, 0]
        found[name] = int(n), mean, products[1:, 1:] - n * np.outer(mean, mean)
    return found


def merged(parts: Iterable[Moments]) -> Moments:
    """Moments of all rows of several groups together."""
    parts = list(parts)
    total = sum(n for n, _, _ in parts)
    mean = sum(n * m for n, m, _ in parts) / total
    return total, mean, sum(scatter + n * np.outer(m - mean, m - mean) for n, m, scatter in parts)


def with_prior(moments: dict[str, Moments], rows: float) -> dict[str, Moments]:
    """The class moments as if each class held ``rows`` more rows' worth of spread, the same in all classes.

    That spread is of independent features which vary as much as over all given
    rows. It decides where a class has few rows, and hardly counts where it has
    many. Features should be of similar scale; one that never varies gets a variance of 1.
    """
    total, _, scatter = merged(moments.values())
    variance = np.diag(scatter) / max(1, total - 1)
    prior = rows * np.diag(np.where(variance > 1e-9, variance, 1.0))
    return {c: (n, mean, own + prior) for c, (n, mean, own) in moments.items()}


class _DiscriminantColumns(HasFeaturesCol, HasLabelCol, HasProbabilityCol):
    labels = Param(Params._dummy(), "labels", "classes, in the order of the probabilities", TypeConverters.toListString)


class DiscriminantAnalysis(Estimator, _DiscriminantColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Fits class shares and means with one pooled covariance, or with one per class if ``quadratic``.

    ``reg`` from 0 to 1 draws every covariance towards that of independent features
    of equal variance. Without it a singular covariance is an error.
    """

    quadratic = Param(Params._dummy(), "quadratic", "one covariance per class", TypeConverters.toBoolean)
    reg = Param(Params._dummy(), "reg", "share of the spherical covariance", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, labels=None, quadratic=False, reg=0.0, featuresCol="features", labelCol="label", probabilityCol="probability"):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})
        self._setDefault(quadratic=False, reg=0.0)

    def _fit(self, dataset: DataFrame) -> DiscriminantModel:
        return self.fit_moments(class_moments(dataset, self.getFeaturesCol(), self.getLabelCol()))

    def fit_moments(self, moments: dict[str, Moments]) -> DiscriminantModel:
        """The model of rows of which only the class moments are known."""
        labels = self.getOrDefault("labels") if self.isDefined("labels") else sorted(moments)
        if missing := [c for c in labels if c not in moments]:
            raise ValueError(f"no training rows of class {missing}")
        moments = {c: moments[c] for c in labels}
        total = sum(n for n, _, _ in moments.values())
        if self.getOrDefault("quadratic"):
            covariances = {c: scatter / max(1, n - 1) for c, (n, _, scatter) in moments.items()}
        else:
            pooled = sum(scatter for _, _, scatter in moments.values()) / max(1, total - len(labels))
            covariances = dict.fromkeys(labels, pooled)
        reg = self.getOrDefault("reg")
        for c, covariance in covariances.items():
            p = len(covariance)
            covariances[c] = covariance = (1 - reg) * covariance + reg * covariance.trace() / p * np.eye(p)
            if (rank := np.linalg.matrix_rank(covariance)) < p:
                raise np.linalg.LinAlgError(f"covariance of class {c!r} is singular (rank {rank} of {p})")
        model = DiscriminantModel()
        model._set(labels=labels, shares=[moments[c][0] / total for c in labels],
                   means=np.concatenate([moments[c][1] for c in labels]).tolist(),
                   covariances=np.concatenate([covariances[c].ravel() for c in labels]).tolist(),
                   **{name: self.getOrDefault(name) for name in ("featuresCol", "labelCol", "probabilityCol")})
        return model


class DiscriminantModel(Model, _DiscriminantColumns, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the probability of each class as an array; rows with a NaN feature get NaN."""

    shares = Param(Params._dummy(), "shares", "class shares", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "class means, one after another", TypeConverters.toListFloat)
    covariances = Param(Params._dummy(), "covariances", "class covariances, one after another", TypeConverters.toListFloat)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        k = len(self.getOrDefault("labels"))
        means = np.array(self.getOrDefault("means")).reshape(k, -1)
        covariances = np.array(self.getOrDefault("covariances")).reshape(k, means.shape[1], -1)
        roots = [np.linalg.cholesky(np.linalg.inv(c)) for c in covariances]
        constants = [math.log(share) - np.linalg.slogdet(c)[1] / 2 for share, c in zip(self.getOrDefault("shares"), covariances)]

        @F.pandas_udf("array<double>")
        def probability(features: pd.Series) -> pd.Series:
            if not len(features):
                return features
            x = np.stack(features)
            scores = np.stack([constant - (((x - mean) @ root) ** 2).sum(axis=1) / 2
                               for mean, root, constant in zip(means, roots, constants)], axis=1)
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            return pd.Series(list(odds / odds.sum(axis=1, keepdims=True)))

        return dataset.withColumn(self.getProbabilityCol(), probability(vector_to_array(self.getFeaturesCol())))
