"""Card-account churn: distribution reports, discriminant analysis, trees, tuning and ROC evaluation.

Every job takes ``(spark, data_dir)`` and reads ``accounts``. Only rows whose
status is one of the two known levels take part; ``closed_account`` is the
positive class.

Models are Spark ML pipelines that hold their preprocessing, so a saved model
scores raw accounts wherever it is loaded.
"""

from __future__ import annotations

import functools
import threading
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.window import Window

from ..functions.columns import metric_label
from ..operators import distributions as dist
from ..operators import relational as rel
from ..operators import sketches
from ..operators.discriminant import DiscriminantAnalysis
from ..session import files_version, publish, save_model, write_once
from ..sources.schemas import ACCOUNTS, FACTOR_LEVELS, NUMERIC_PREDICTORS, POSITIVE_STATUS, STATUS_LEVELS
from ..sources.tables import read_table, read_typed

SEED = 123
TRAIN_SHARE = 0.7
FOLDS = 5
DEFAULT_SCORE = "months_inactive_last_year"
PREDICTORS = NUMERIC_PREDICTORS + list(FACTOR_LEVELS)
DUMMIES = [f"{c}_{level}" for c, levels in FACTOR_LEVELS.items() for level in levels[1:]]
FEATURES = NUMERIC_PREDICTORS + DUMMIES
METRICS = ["roc_auc", "accuracy", "sensitivity", "specificity"]


# ---------------------------------------------------------------- loading and splitting

def known_status() -> Column:
    return F.col("customer_status").isin(STATUS_LEVELS)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with a known status, status levels recorded in the column metadata.

    Rows whose status is missing or unknown are written to the
    ``accounts_quarantine`` table instead.
    """
    path = f"{data_dir.rstrip('/')}/accounts.parquet"
    raw = read_typed(spark, path, ACCOUNTS, {"customer_status": STATUS_LEVELS, **FACTOR_LEVELS})
    publish(raw.where(~F.coalesce(known_status(), F.lit(False))), "accounts_quarantine")
    return raw.where(known_status())


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts").where(known_status())


def uniform_hash(key: Column | str, seed: int = SEED) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / float(1 << 30)


def with_split(df: DataFrame, key: str = "customer_id", seed: int = SEED, train: float = TRAIN_SHARE) -> DataFrame:
    """Add ``split``: 'train' for about ``train`` of the keys, else 'test'; independent of partitioning."""
    return df.withColumn("split", F.when(uniform_hash(key, seed) < train, "train").otherwise("test"))


def churn_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_split(accounts(spark, data_dir)).select("customer_id", "split")


def with_folds(df: DataFrame, v: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``fold`` 1..v, stratified by status: within a status, fold sizes differ by at most one.

    Rows are ranked within their status by a seeded hash of the id (the id
    breaks ties) and dealt to folds in turn.
    """
    keyed = df.withColumn("__h", F.xxhash64(F.lit(seed + 1), F.col("customer_id")))
    ranked = rel.row_index(keyed, ["__h", "customer_id"], ["customer_status"], "__rank")
    return ranked.withColumn("fold", (F.col("__rank") % v + 1).cast("int")).drop("__h", "__rank")


def churn_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    train = with_split(accounts(spark, data_dir)).where(F.col("split") == "train")
    return with_folds(train).select("customer_id", "fold")


# ---------------------------------------------------------------- features

def complete_rows(df: DataFrame) -> DataFrame:
    return df.where(F.greatest(*[F.col(c).isNull() for c in PREDICTORS]) == F.lit(False))


def features(df: DataFrame, fit_rows: Column) -> DataFrame:
    """Numeric predictors z-scored with the mean and sample sd of the ``fit_rows``; factors dummy-coded.

    The scaling statistics are one aggregate row of 26 numbers; they reach the
    driver and enter the plan as literals, like any fitted parameter.
    """
    stats = df.where(fit_rows).agg(
        *[F.avg(c).alias(f"m_{c}") for c in NUMERIC_PREDICTORS],
        *[F.stddev_samp(c).alias(f"s_{c}") for c in NUMERIC_PREDICTORS],
    ).first()
    numeric = [
        ((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])).alias(c) for c in NUMERIC_PREDICTORS
    ]
    dummies = [
        (F.col(c) == F.lit(level)).cast("double").alias(f"{c}_{level}")
        for c, levels in FACTOR_LEVELS.items() for level in levels[1:]
    ]
    keep = [c for c in df.columns if c not in PREDICTORS]
    return df.select(*keep, *numeric, *dummies)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete accounts with split, label and the 22 features fitted on the training rows."""
    base = complete_rows(with_split(accounts(spark, data_dir)))
    base = base.withColumn("label", F.col("customer_status"))
    return features(base.drop("customer_status"), F.col("split") == "train")


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_frame(spark, data_dir).select("customer_id", "split", "label", *FEATURES)


# ---------------------------------------------------------------- complete models

def labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete accounts with raw predictors, their split and their status as ``label``."""
    return complete_rows(with_split(accounts(spark, data_dir))).withColumnRenamed("customer_status", "label").withColumn(
        "y", (F.col("label") == POSITIVE_STATUS).cast("double"))


def preprocessing(train: DataFrame, factors: Mapping[str, list[str]] = FACTOR_LEVELS) -> list:
    """Stages that turn raw accounts into ``features``: scaled numbers and factors as 0 or 1 without their first level.

    A factor text that no training row holds, or a missing value, makes its
    features NaN, and so the score of any model.
    """
    seen = train.agg(*[F.collect_set(c).alias(c) for c in factors]).first()
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    coded = [f"CASE WHEN {c} IN ({', '.join(map(quoted, sorted(seen[c])))}) THEN double({c} = '{level}') END AS {c}_{level}"
             for c, levels in factors.items() for level in levels[1:]]
    dummies = [f"{c}_{level}" for c, levels in factors.items() for level in levels[1:]]
    return [
        SQLTransformer(statement=f"SELECT *, {', '.join(coded)} FROM __THIS__"),
        VectorAssembler(inputCols=NUMERIC_PREDICTORS, outputCol="numbers", handleInvalid="keep"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["scaled", *dummies], outputCol="features", handleInvalid="keep"),
    ]


def fit_complete(train: DataFrame, classifier: Estimator) -> PipelineModel:
    """``classifier`` fitted together with its preprocessing; the model scores raw accounts."""
    return Pipeline(stages=[*preprocessing(train), classifier]).fit(train)


def discriminant(quadratic: bool, reg: float = 0.0) -> DiscriminantAnalysis:
    return DiscriminantAnalysis(labels=STATUS_LEVELS[::-1], quadratic=quadratic, reg=reg)


def score_accounts(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with ``prob_closed``, NULL where a predictor is missing or unknown, and ``predicted``."""
    scored = model.transform(df)
    chances = scored["probability"] if isinstance(scored.schema["probability"].dataType, ArrayType) else vector_to_array("probability")
    scored = scored.withColumn("prob_closed", F.nullif(chances[1], F.lit(float("nan"))))
    other = [status for status in STATUS_LEVELS if status != POSITIVE_STATUS][0]
    return scored.select(*df.columns, "prob_closed", F.when(F.col("prob_closed") > 0.5, POSITIVE_STATUS).when(
        F.col("prob_closed").isNotNull(), other).alias("predicted"))


def _tested(spark: SparkSession, data_dir: str, name: str, fit: Callable[[DataFrame], PipelineModel]) -> DataFrame:
    """Test accounts scored by a model fitted on the training ones, saved, and loaded again."""
    rows = labelled_accounts(spark, data_dir)
    path = save_model(spark, fit(rows.where("split = 'train'")), name)
    return score_accounts(PipelineModel.load(path), rows.where("split = 'test'")).select("customer_id", "label", "prob_closed", "predicted")


def lda_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tested(spark, data_dir, "lda_churn", lambda train: fit_complete(train, discriminant(quadratic=False)))


def qda_churn_model(spark: SparkSession, data_dir: str, reg: float = 0.0) -> DataFrame:
    """``reg`` above 0 shrinks the covariances, so that few training rows are enough."""
    return _tested(spark, data_dir, "qda_churn", lambda train: fit_complete(train, discriminant(quadratic=True, reg=reg)))


def at_risk_accounts(spark: SparkSession, data_dir: str, parts: int = 5) -> DataFrame:
    """Closure risk of each complete account, and the rank of the active ones by it, highest first.

    The accounts are dealt to ``parts`` by a hash of their id. Each part is scored
    by a logistic regression fitted, with its scaling, on the others. The fitted
    models are saved and the ranked active customers are published.
    """
    part = F.floor(uniform_hash("customer_id", SEED + 2) * parts)
    base = write_once(complete_rows(accounts(spark, data_dir)).withColumn("part", part).withColumn(
        "y", (F.col("customer_status") == POSITIVE_STATUS).cast("double")), "at_risk/accounts")
    scored = []
    for k in range(parts):
        model = fit_complete(base.where(F.col("part") != k), LogisticRegression(labelCol="y", regParam=1e-3))
        save_model(spark, model, "closure_risk")
        scored.append(score_accounts(model, base.where(F.col("part") == k)).select(
            "customer_id", "customer_status", F.round("prob_closed", 6).alias("prob_closed")))
    everyone = write_once(functools.reduce(DataFrame.unionByName, scored), "at_risk/scores")
    active = everyone.where(F.col("customer_status") != POSITIVE_STATUS).withColumn("__safety", -F.col("prob_closed"))
    ranked = publish(rel.row_index(active, ["__safety", "customer_id"]).select(
        *everyone.columns, (F.col("row_index") + 1).cast("bigint").alias("risk_rank")), "at_risk_customers")
    closed = everyone.where(F.col("customer_status") == POSITIVE_STATUS)
    return ranked.unionByName(closed.withColumn("risk_rank", F.lit(None).cast("bigint")))


# ---------------------------------------------------------------- trees

def pruned_nodes(nodes: list[Row], cost_complexity: float, min_n: int) -> list[dict]:
    """The nodes of a fitted tree after cost-complexity pruning, numbered anew from the root.

    A tree costs the summed Gini impurity of its leaves, weighted by their rows,
    plus ``cost_complexity`` times the root's impurity for each leaf. A split stays
    if the cheapest tree below it costs less than a leaf in its place, and if its
    node has at least ``min_n`` rows.
    """
    known = {n["id"]: n for n in nodes}
    impurity = lambda n: n["impurity"] * sum(n["impurityStats"]) / sum(known[0]["impurityStats"])
    penalty = cost_complexity * impurity(known[0])

    def cheapest(k: int) -> tuple[float, list[dict]]:
        node = known[k].asDict(recursive=True)
        leaf = node | {"gain": -1.0, "leftChild": -1, "rightChild": -1,
                       "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}}
        alone = impurity(node) + penalty
        if node["leftChild"] < 0 or sum(node["impurityStats"]) < min_n:
            return alone, [leaf]
        (left, below), (right, beside) = cheapest(node["leftChild"]), cheapest(node["rightChild"])
        return (alone, [leaf]) if alone <= left + right else (left + right, [node, *below, *beside])

    kept = cheapest(0)[1]
    number = {n["id"]: i for i, n in enumerate(kept)} | {-1: -1}
    return [n | {k: number[n[k]] for k in ("id", "leftChild", "rightChild")} for n in kept]


def prune_tree(spark: SparkSession, model: DecisionTreeClassificationModel, cost_complexity: float,
               min_n: int) -> DecisionTreeClassificationModel:
    """The fitted tree cut back to the splits worth their cost; a tree has at most 2^(depth + 1) nodes."""
    path = save_model(spark, model, "tree_fits")
    stored = spark.read.parquet(f"{path}/data")
    kept = pruned_nodes(stored.collect(), cost_complexity, min_n)
    if len(kept) == model.numNodes:
        return model
    spark.read.text(f"{path}/metadata").coalesce(1).write.text(f"{path}-pruned/metadata")
    spark.createDataFrame(kept, stored.schema).coalesce(1).write.parquet(f"{path}-pruned/data")
    return DecisionTreeClassificationModel.load(f"{path}-pruned")


def _assemble(df: DataFrame) -> DataFrame:
    return df if "features" in df.columns else VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def fit_tree(train: DataFrame, cost_complexity: float, tree_depth: int, min_n: int):
    """A Gini tree pruned by cost complexity; nodes of fewer than ``min_n`` rows are not split, leaves have a third of that."""
    data = _assemble(train).withColumn("y", (F.col("label") == POSITIVE_STATUS).cast("double"))
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="y", impurity="gini", maxDepth=int(tree_depth),
                                  minInstancesPerNode=max(1, round(min_n / 3)), seed=SEED)
    return prune_tree(train.sparkSession, tree.fit(data), float(cost_complexity), int(min_n))


def score_tree(model, df: DataFrame) -> DataFrame:
    other = [lbl for lbl in STATUS_LEVELS if lbl != POSITIVE_STATUS][0]
    out = model.transform(_assemble(df))
    return out.withColumn("prob_closed", vector_to_array("probability")[1]).withColumn(
        "predicted", F.when(F.col("prob_closed") > 0.5, POSITIVE_STATUS).otherwise(other)
    ).drop("features", "rawPrediction", "probability", "prediction")


def classification_metrics(scored: DataFrame, score: str = "prob_closed", label: str = "label") -> DataFrame:
    """One row per metric: roc_auc (exact, ties one half), accuracy, sensitivity, specificity."""
    positive = F.col(label) == POSITIVE_STATUS
    pred = F.col("predicted") == POSITIVE_STATUS
    counts = scored.agg(
        F.count_if(positive & pred).alias("tp"), F.count_if(positive & ~pred).alias("fn"),
        F.count_if(~positive & ~pred).alias("tn"), F.count_if(~positive & pred).alias("fp"),
    )
    auc = roc_auc(scored.withColumn("__pos", positive), score, "__pos").first()["roc_auc"]
    wide = counts.select(
        F.lit(auc).cast("double").alias("roc_auc"),
        F.try_divide(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
        .cast("double").alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("sensitivity"),
        F.try_divide(F.col("tn"), F.col("tn") + F.col("fp")).cast("double").alias("specificity"),
    )
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in METRICS
    ])).alias("m")).select("m.metric", "m.value")


def tree_candidates(n: int = 5, seed: int = SEED) -> list[dict]:
    """Random search space: cost complexity log-uniform in [1e-10, 0.1], depth 1..15, min_n 2..40."""
    rng = np.random.default_rng(seed)
    return [
        {"candidate": i + 1,
         "cost_complexity": float(10 ** rng.uniform(-10, -1)),
         "tree_depth": int(rng.integers(1, 16)),
         "min_n": int(rng.integers(2, 41))}
        for i in range(n)
    ]


def _fold_metrics(frame: DataFrame, cand: dict, fold: int) -> list[tuple]:
    fit_rows = F.col("fold") != fold
    model = fit_tree(frame.where(fit_rows), cand["cost_complexity"], cand["tree_depth"], cand["min_n"])
    metrics = classification_metrics(score_tree(model, frame.where(~fit_rows))).collect()
    return [(cand["candidate"], fold, r["metric"], r["value"]) for r in metrics]


_TUNING_CACHE: dict[tuple, DataFrame] = {}
_TUNING_LOCK = threading.Lock()


def churn_tree_tuning(spark: SparkSession, data_dir: str, n_candidates: int = 5, v: int = FOLDS) -> DataFrame:
    """Cross-validated metrics of random tree candidates: mean and standard error over the folds.

    Each of the candidates x folds fits is its own Spark job, submitted from a
    small thread pool so independent fits run at the same time. Features are
    refitted on each fold's training part. The accounts are written first: a fit
    makes dozens of passes, and read from files they come in a few partitions
    instead of one for each of the shuffle's. The result is written once per
    session and input folder and reused by the jobs that depend on it.
    """
    key = (spark.sparkContext.applicationId, files_version(accounts(spark, data_dir)), n_candidates, v)
    with _TUNING_LOCK:
        if key in _TUNING_CACHE:
            return _TUNING_CACHE[key]
        train = with_split(accounts(spark, data_dir)).where(F.col("split") == "train")
        base = complete_rows(with_folds(train)).withColumn("label", F.col("customer_status"))
        base = write_once(base.drop("customer_status"), "churn_tuning/accounts").persist()
        frames = {f: features(base, F.col("fold") != f) for f in range(1, v + 1)}
        cands = tree_candidates(n_candidates)
        jobs = [(c, f) for c in cands for f in range(1, v + 1)]
        with ThreadPoolExecutor(max_workers=4) as pool:
            results = [r for rows in pool.map(lambda cf: _fold_metrics(frames[cf[1]], *cf), jobs) for r in rows]
        base.unpersist()
        per_fold = spark.createDataFrame(results, "candidate int, fold int, metric string, value double")
        params = spark.createDataFrame(
            [(c["candidate"], c["cost_complexity"], c["tree_depth"], c["min_n"]) for c in cands],
            "candidate int, cost_complexity double, tree_depth int, min_n int",
        )
        summary = per_fold.groupBy("candidate", "metric").agg(
            F.avg("value").alias("mean"), F.count("value").alias("n"),
            (F.stddev_samp("value") / F.sqrt(F.count("value"))).alias("std_err"),
        )
        out = params.join(summary, "candidate").select(
            "candidate", "cost_complexity", "tree_depth", "min_n", "metric", "mean", "n", "std_err"
        )
        out = publish(out, "churn_tree_tuning")
        _TUNING_CACHE[key] = out
        return out


def best_tree_params(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Candidates ranked by mean cross-validated ROC AUC (ties to the lower number); rank 1 is selected.

    The tuning table has one row per candidate and metric, so this ranking is a
    small single-task window by design.
    """
    tuning = churn_tree_tuning(spark, data_dir).where(F.col("metric") == "roc_auc")
    order = Window.orderBy(F.col("mean").desc_nulls_last(), F.col("candidate").asc())
    return (
        tuning.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= n)
        .select("rank", "candidate", "cost_complexity", "tree_depth", "min_n",
                F.col("mean").alias("mean_roc_auc"), "std_err")
    )


def _best(spark: SparkSession, data_dir: str) -> dict:
    row = best_tree_params(spark, data_dir, 1).first()
    return {"cost_complexity": row["cost_complexity"], "tree_depth": row["tree_depth"], "min_n": row["min_n"]}


def _final_tree(spark: SparkSession, data_dir: str, params: dict | None) -> DataFrame:
    params = params or _best(spark, data_dir)

    def fit(train: DataFrame) -> PipelineModel:
        prepared = Pipeline(stages=preprocessing(train)).fit(train)
        return PipelineModel([*prepared.stages, fit_tree(prepared.transform(train), **params)])

    return _tested(spark, data_dir, "tree_churn", fit)


def tree_churn_model(spark: SparkSession, data_dir: str, cost_complexity: float | None = None,
                     tree_depth: int | None = None, min_n: int | None = None) -> DataFrame:
    given = None
    if cost_complexity is not None and tree_depth is not None and min_n is not None:
        given = {"cost_complexity": cost_complexity, "tree_depth": tree_depth, "min_n": min_n}
    return _final_tree(spark, data_dir, given)


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each of the 22 features in the tree refitted with the best parameters.

    Importances sum to 1 (all zero for a tree without splits); ranked largest first.
    """
    params = _best(spark, data_dir)
    frame = model_frame(spark, data_dir)
    model = fit_tree(frame.where(F.col("split") == "train"), **params)
    weights = model.featureImportances.toArray()
    rows = [(name, float(w)) for name, w in zip(FEATURES, weights)]
    table = spark.createDataFrame(rows, "feature string, importance double")
    order = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return table.withColumn("rank", F.row_number().over(order).cast("int"))


def churn_last_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the tree refitted with the best parameters; the predictions are written too."""
    predictions = publish(_final_tree(spark, data_dir, None), "churn_test_predictions")
    return classification_metrics(predictions)


def compare_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC AUC of the three models on one split, best first."""
    scored = {
        "lda": lda_churn_model(spark, data_dir),
        "qda": qda_churn_model(spark, data_dir),
        "tree": tree_churn_model(spark, data_dir),
    }
    parts = [
        roc_auc(df.withColumn("__pos", F.col("label") == POSITIVE_STATUS), "prob_closed", "__pos")
        .select(F.lit(name).alias("model"), F.col("roc_auc").alias("test_auc"))
        for name, df in scored.items()
    ]
    table = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return table.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("test_auc").desc(), F.col("model"))).cast("int")
    )


# ---------------------------------------------------------------- ROC evaluation

def score_counts(df: DataFrame, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """(score, pos, neg) per distinct non-NULL score: the input of every ROC statistic."""
    return df.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).cast("double").alias("s")).agg(
        F.count_if(F.col(positive)).alias("pos"), F.count_if(~F.col(positive)).alias("neg")
    )


def roc_auc(df: DataFrame, score: str, positive: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact ROC AUC (ties one half), for each ``by`` group, from score counts and distributed running totals."""
    cum = rel.running_totals(score_counts(df, score, positive, by), ["s"], ["neg"], list(by))
    below = F.col("neg_cum") - F.col("neg")
    return cum.groupBy(*by).agg(
        F.sum(F.col("pos") * (below + F.col("neg") * 0.5)).alias("__num"),
        F.sum("pos").alias("__p"), F.sum("neg").alias("__n"),
    ).select(
        *by,
        F.when((F.col("__p") > 0) & (F.col("__n") > 0), F.col("__num") / (F.col("__p") * F.col("__n")))
        .cast("double").alias("roc_auc")
    )


def _scored_accounts(spark: SparkSession, data_dir: str, score: str) -> DataFrame:
    return accounts(spark, data_dir).where(F.col(score).isNotNull()).select(
        F.col(score).cast("double").alias(score), (F.col("customer_status") == POSITIVE_STATUS).alias("__pos")
    )


def churn_roc_auc(spark: SparkSession, data_dir: str, score: str = DEFAULT_SCORE) -> DataFrame:
    return roc_auc(_scored_accounts(spark, data_dir, score), score, "__pos")


def roc_curve(df: DataFrame, score: str, positive: str) -> DataFrame:
    """Sensitivity and specificity at -inf, every distinct score, and +inf."""
    counts = score_counts(df, score, positive)
    cum = rel.running_totals(counts, ["s"], ["pos", "neg"])
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    t = rel.scalars(totals)
    inner = cum.select("*", t["P"].alias("P"), t["N"].alias("N")).select(
        F.col("s").alias("threshold"),
        F.try_divide(F.col("P") - (F.col("pos_cum") - F.col("pos")), F.col("P")).cast("double").alias("sensitivity"),
        F.try_divide(F.col("neg_cum") - F.col("neg"), F.col("N")).cast("double").alias("specificity"),
    )
    ends = totals.select(F.explode(F.array(
        F.struct(F.lit(float("-inf")).alias("threshold"),
                 F.when(F.col("P") > 0, 1.0).alias("sensitivity"), F.when(F.col("N") > 0, 0.0).alias("specificity")),
        F.struct(F.lit(float("inf")).alias("threshold"),
                 F.when(F.col("P") > 0, 0.0).alias("sensitivity"), F.when(F.col("N") > 0, 1.0).alias("specificity")),
    )).alias("e")).select("e.*")
    return inner.unionByName(ends)


def churn_roc_curve(spark: SparkSession, data_dir: str, score: str = DEFAULT_SCORE) -> DataFrame:
    return roc_curve(_scored_accounts(spark, data_dir, score), score, "__pos")


def churn_study_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study: load, summarise, tune, fit and test three models; returns their ROC curves.

    Every summary, the tuning metrics and each model's test predictions are
    published below ``churn_study``, the fitted models are saved. The table
    ``churn_study/report`` has a line for each model: its area under the curve, or
    why it could not be fitted.
    """
    load_accounts(spark, data_dir)
    for job in (age_by_status, age_density_by_status, income_by_status, income_histogram_by_status, closure_rate_by_card, income_box_by_card,
                closure_rate_by_education, status_shares_by_education, age_histogram_by_education, churn_tree_tuning):
        publish(job(spark, data_dir), f"churn_study/{job.__name__}")
    lines, curves = [], []
    for name, job in (("lda", lda_churn_model), ("qda", qda_churn_model), ("tree", tree_churn_model)):
        try:
            tested = publish(job(spark, data_dir), f"churn_study/{name}_predictions")
        except np.linalg.LinAlgError as reason:
            lines.append((f"{name.upper()} not fitted: {reason}",))
            continue
        tested = tested.withColumn("__pos", F.col("label") == POSITIVE_STATUS)
        area = roc_auc(tested, "prob_closed", "__pos").select(metric_label(f"{name.upper()} AUC", "roc_auc"))
        lines.append((area.first()[0],))
        curves.append(roc_curve(tested, "prob_closed", "__pos").select(F.lit(name).alias("model"), "threshold", "sensitivity", "specificity"))
    publish(spark.createDataFrame(lines, "line string").coalesce(1), "churn_study/report")
    return functools.reduce(DataFrame.unionByName, curves)


def churn_class_metrics(spark: SparkSession, data_dir: str, score: str = DEFAULT_SCORE,
                        threshold: float = 3) -> DataFrame:
    data = _scored_accounts(spark, data_dir, score)
    pred = F.col(score) >= F.lit(threshold)
    pos = F.col("__pos")
    c = data.agg(
        F.count_if(pos & pred).alias("tp"), F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"), F.count_if(~pos & pred).alias("fp"),
    )
    return c.select(
        F.try_divide(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
        .cast("double").alias("accuracy"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("sensitivity"),
        F.try_divide(F.col("tn"), F.col("tn") + F.col("fp")).cast("double").alias("specificity"),
    )


def binned_roc_auc(spark: SparkSession, data_dir: str, score: str = DEFAULT_SCORE,
                   bins: int = 512) -> DataFrame:
    """ROC AUC from at most ``bins`` score bins of about equal size; pairs inside one bin count one half.

    The bins follow the scores' own quantiles, so extreme scores don't widen
    them. The binned counts have a fixed size, so the final running sum is a
    single small task whatever the input size.
    """
    data = _scored_accounts(spark, data_dir, score)
    binned = data.select(rel.slice_of(F.col(score), rel.slice_bounds(data, score, bins)).alias("b"), "__pos")
    counts = binned.groupBy("b").agg(
        F.count_if(F.col("__pos")).alias("pos"), F.count_if(~F.col("__pos")).alias("neg")
    )
    below = F.coalesce(F.sum("neg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return counts.select("*", below.alias("below")).agg(
        F.sum(F.col("pos") * (F.col("below") + F.col("neg") * 0.5)).alias("__num"),
        F.sum("pos").alias("__p"), F.sum("neg").alias("__n"),
    ).select(
        F.when((F.col("__p") > 0) & (F.col("__n") > 0), F.col("__num") / (F.col("__p") * F.col("__n")))
        .cast("double").alias("roc_auc")
    )


# ---------------------------------------------------------------- distribution reports

def _by_status(spark: SparkSession, data_dir: str, value: str, out: str) -> DataFrame:
    return accounts(spark, data_dir).groupBy("customer_status").agg(
        F.count(F.lit(1)).alias("accounts"), F.avg(value).alias(out)
    )


def age_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_status(spark, data_dir, "age", "avg_age")


def income_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_status(spark, data_dir, "income", "avg_income")


def _closure_rate(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    counts = accounts(spark, data_dir).groupBy(by).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("customer_status") == POSITIVE_STATUS).alias("closed"),
    )
    return counts.withColumn("closure_rate", F.col("closed") / F.col("accounts"))


def closure_rate_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closure_rate(spark, data_dir, "card_type")


def closure_rate_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return _closure_rate(spark, data_dir, "education")


def status_shares_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    shares = dist.proportions_within(accounts(spark, data_dir), "education", "customer_status", "accounts")
    return shares.select("education", "customer_status", "accounts", "share")


def age_histogram_by_education(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    return dist.centered_histogram(accounts(spark, data_dir), "age", ["education", "customer_status"], width)


def income_box_by_card(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = dist.box_stats(accounts(spark, data_dir), "income", ["card_type", "customer_status"], "type7")
    return stats.select("card_type", "customer_status", "n", "q1", "median", "q3",
                        "lower_whisker", "upper_whisker", "outlier_count")


def age_density_by_status(spark: SparkSession, data_dir: str, points: int = 512) -> DataFrame:
    kde = dist.gaussian_kde(accounts(spark, data_dir), "age", "customer_status", points, "age_value")
    return kde.select("customer_status", F.col("point").cast("int").alias("point"), "age_value", "density")


def closure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every predictor by how much its distribution among closed accounts overlaps that among active ones.

    The overlap is 1 for equal distributions and 0 for separate ones: the smaller of
    both shares, summed over a text predictor's values, or the area under both
    density curves of a number. The curves are written as ``closure_density_curves``.
    """
    known = accounts(spark, data_dir)
    numbers = known.select("customer_status", *[F.col(c).cast("double").alias(c) for c in NUMERIC_PREDICTORS]).unpivot(
        "customer_status", NUMERIC_PREDICTORS, "predictor", "value")
    curves = publish(dist.density_curves(numbers, "value", ["predictor", "customer_status"]), "closure_density_curves")

    texts = known.unpivot("customer_status", list(FACTOR_LEVELS), "predictor", "value").where("value IS NOT NULL")
    closed = F.col("customer_status") == POSITIVE_STATUS
    counts = texts.groupBy("predictor", "value").agg(F.count_if(closed).alias("c"), F.count_if(~closed).alias("a"))
    every = Window.partitionBy("predictor")
    share = [F.try_divide(F.col(c), F.sum(c).over(every)) for c in ("c", "a")]
    # ``least`` passes over NULLs, but a status without values has no distribution to compare.
    smaller = F.when(share[0].isNotNull() & share[1].isNotNull(), F.least(*share))
    overlaps = dist.curve_overlap(curves, "predictor", "customer_status").unionByName(
        counts.select("predictor", smaller.alias("smaller")).groupBy("predictor").agg(F.sum("smaller").alias("overlap")))
    named = spark.createDataFrame([(p,) for p in PREDICTORS], "predictor string").join(overlaps, "predictor", "left")
    rank = F.row_number().over(Window.orderBy(F.col("overlap").asc_nulls_last(), "predictor"))
    return named.select("predictor", "overlap", rank.alias("rank"))


def income_histogram_by_status(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return dist.density_histogram(accounts(spark, data_dir), "income", "customer_status", bins)


def approx_income_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Income deciles per card type from Spark's mergeable quantile sketch (rank error n/accuracy)."""
    deciles = [d / 10 for d in range(1, 10)]
    q = sketches.approx_quantiles(read_table(spark, data_dir, "accounts"), "income", ["card_type"], deciles, accuracy)
    return q.select("card_type", F.posexplode("quantiles").alias("i", "income"), "n").select(
        "card_type", (F.col("i") + 1).cast("int").alias("decile"), "n", F.col("income").cast("double")
    )


# ---------------------------------------------------------------- SQL statements of the reports
# Plain SQL statements of what the reports above return, over ``accounts``
# registered as a view. Tests run them in DuckDB and compare with the Spark jobs.

KNOWN_CTE = """
WITH known AS (SELECT * FROM accounts WHERE customer_status IN ('closed_account', 'active'))
"""

LOAD_ACCOUNTS_SQL = KNOWN_CTE + "SELECT * FROM known"

AGE_BY_STATUS_SQL = KNOWN_CTE + """
SELECT customer_status, count(*) AS accounts, avg(age) AS avg_age FROM known GROUP BY customer_status
"""

INCOME_BY_STATUS_SQL = KNOWN_CTE + """
SELECT customer_status, count(*) AS accounts, avg(income) AS avg_income FROM known GROUP BY customer_status
"""

CLOSURE_RATE_BY_CARD_SQL = KNOWN_CTE + """
SELECT card_type, count(*) AS accounts, count(*) FILTER (WHERE customer_status = 'closed_account') AS closed,
       count(*) FILTER (WHERE customer_status = 'closed_account') / count(*) AS closure_rate
FROM known GROUP BY card_type
"""

CLOSURE_RATE_BY_EDUCATION_SQL = KNOWN_CTE + """
SELECT education, count(*) AS accounts, count(*) FILTER (WHERE customer_status = 'closed_account') AS closed,
       count(*) FILTER (WHERE customer_status = 'closed_account') / count(*) AS closure_rate
FROM known GROUP BY education
"""

STATUS_SHARES_BY_EDUCATION_SQL = KNOWN_CTE + """
SELECT education, customer_status, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY education) AS share
FROM known GROUP BY education, customer_status
"""

AGE_HISTOGRAM_BY_EDUCATION_SQL = KNOWN_CTE + """
SELECT education, customer_status, CAST(5 * ceil(age / 5 - 0.5) AS INTEGER) AS bin_center, count(*) AS accounts
FROM known WHERE age IS NOT NULL GROUP BY 1, 2, 3
"""

INCOME_BOX_BY_CARD_SQL = KNOWN_CTE + """,
q AS (
  SELECT card_type, customer_status, count(*) AS n,
         quantile_cont(income, 0.25) AS q1, quantile_cont(income, 0.5) AS median,
         quantile_cont(income, 0.75) AS q3
  FROM known WHERE income IS NOT NULL GROUP BY 1, 2)
SELECT q.card_type, q.customer_status, q.n, q.q1, q.median, q.q3,
       min(k.income) FILTER (WHERE k.income BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))
         AS lower_whisker,
       max(k.income) FILTER (WHERE k.income BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1))
         AS upper_whisker,
       count(*) FILTER (WHERE NOT (k.income BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)))
         AS outlier_count
FROM q JOIN known k ON k.card_type IS NOT DISTINCT FROM q.card_type AND k.customer_status = q.customer_status
WHERE k.income IS NOT NULL
GROUP BY q.card_type, q.customer_status, q.n, q.q1, q.median, q.q3
"""

CHURN_ROC_AUC_SQL = KNOWN_CTE + """,
c AS (SELECT CAST(months_inactive_last_year AS DOUBLE) AS s,
             count(*) FILTER (WHERE customer_status = 'closed_account') AS pos,
             count(*) FILTER (WHERE customer_status = 'active') AS neg
      FROM known WHERE months_inactive_last_year IS NOT NULL GROUP BY 1)
SELECT sum(p.pos * n.neg * CASE WHEN p.s > n.s THEN 1.0 WHEN p.s = n.s THEN 0.5 ELSE 0.0 END)
       / ((SELECT sum(pos) FROM c) * (SELECT sum(neg) FROM c)) AS roc_auc
FROM c p, c n
"""

CHURN_CLASS_METRICS_SQL = KNOWN_CTE + """,
t AS (SELECT customer_status = 'closed_account' AS pos, months_inactive_last_year >= 3 AS pred
      FROM known WHERE months_inactive_last_year IS NOT NULL)
SELECT avg(CASE WHEN pos = pred THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) FILTER (WHERE pos AND pred) / count(*) FILTER (WHERE pos) AS sensitivity,
       count(*) FILTER (WHERE NOT pos AND NOT pred) / count(*) FILTER (WHERE NOT pos) AS specificity
FROM t
"""
