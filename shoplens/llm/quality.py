"""Quality scores from document statistics: random Fourier features, ridge regression, isotonic calibration.

Each text is reduced to a few statistics over its whole length. Random cosine
features of these approximate a Gaussian kernel, so a ridge regression on them is
a kernel machine whose normal equations are sums over rows: every task adds up
its own labelled rows, and only the sums travel. Scores that models fitted
without a row's fold give it are calibrated to shares of good documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import write_once

FEATURES = 192
FOLDS = 5
RIDGE = 1e-3
#: Raw scores are calibrated in this many steps, so calibration sees a bounded table.
SCORE_STEPS = 2000

CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c", "line": b"\n", "stop": b".?", "shout": b"!", "comma": b",;:'\"-()", "at": b"@/\\_=<>{}[]",
    "symbol": b"#$%&*+^~`|",
}
STATISTICS = [*CLASSES, "non_ascii", "length", "word_length", "distinct_words", "distinct_lines", "line_words", "byte_entropy", "top_byte"]


def _class_table() -> np.ndarray:
    table = np.zeros((256, len(CLASSES) + 1))
    for k, members in enumerate(CLASSES.values()):
        table[list(members), k] = 1
    table[0x80:, -1] = 1
    return table


_TABLE = _class_table()


def statistics(text: str | None) -> np.ndarray:
    """The document statistics named in ``STATISTICS``; NULL counts as the empty text."""
    raw = (text or "").encode()
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n = max(1, len(raw))
    shares = counts / n
    words, lines = raw.split(), raw.split(b"\n")
    present = shares[shares > 0]
    return np.concatenate([np.sqrt(shares @ _TABLE), [
        np.log1p(len(raw)), np.log1p(sum(map(len, words)) / max(1, len(words))),
        len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)), -(present * np.log(present)).sum(), shares.max(),
    ]])


def describe_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, stats): the statistics of every whole text, in one pass without a shuffle."""
    def run(batches):
        for batch in batches:
            stats = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        run, "doc_id bigint, stats array<double>")


@dataclass
class QualityModel:
    """Scaling, random frequencies, ridge weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def lift(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of the scaled statistics, and a constant."""
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(z @ self.frequencies + self.phases), np.ones((len(z), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.lift(stats) @ self.weights, *self.curve)


def _pooled(steps: Iterable[tuple[float, float, float]]) -> np.ndarray:
    """(score sum, good, total) of ascending steps, neighbours pooled until the share of good rows never falls."""
    blocks: list[tuple[float, float, float]] = []
    for step in steps:
        blocks.append(tuple(step))
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = tuple(x + y for x, y in zip(blocks[-1], last))
    return np.array(blocks)


def isotonic(score: np.ndarray, good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing shares of good rows over ascending scores, drawn towards one half where few rows were seen.

    A thin step can fall below its lower neighbour once it is drawn in, so
    neighbours are pooled again after that.
    """
    found = _pooled(zip(score * total, good, total))
    # Each block gains half a good row of one more row, which lies at the block's own score.
    found = _pooled(np.stack([found[:, 0] * (1 + 1 / found[:, 2]), found[:, 1] + 0.5, found[:, 2] + 1], axis=1))
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def fit_quality_model(stats: DataFrame, labels: DataFrame, learn: Column, seed: int = 7) -> QualityModel:
    """Fit to ``labels.quality`` (1 is good) of the rows of ``stats`` that ``learn`` selects.

    All such rows are used. Labels that are NULL teach nothing; an id labelled
    more than once counts once per label. Without labelled rows every document
    scores 0.5.
    """
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") > 0).cast("double").alias("y"))
    rows = write_once(stats.where(learn).join(known, "doc_id").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)).cast("int")), "quality/labelled")
    d = len(STATISTICS)
    each = [F.element_at("stats", k + 1) for k in range(d)]
    moments = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    random = np.random.default_rng(seed)
    frequencies, phases = random.normal(0, 1 / np.sqrt(2 * d), (d, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES)
    if not moments[0]:
        return QualityModel(np.zeros(d), np.ones(d), frequencies, phases, np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5)))
    model = QualityModel(np.array(moments[1:d + 1]), np.maximum(np.array(moments[d + 1:]), 1e-3), frequencies, phases,
                         np.zeros(FEATURES + 1), (np.zeros(1), np.zeros(1)))
    width = FEATURES + 1

    def add_up(frames):
        sums = np.zeros((FOLDS, width, width + 1))
        for f in frames:
            x, y, fold = model.lift(np.stack(f["stats"])), f["y"].to_numpy(), f["fold"].to_numpy()
            for k in np.unique(fold):
                own = x[fold == k]
                sums[k] += np.hstack([own.T @ own, (own.T @ y[fold == k])[:, None]])
        if sums.any():
            yield pd.DataFrame({"part": range(FOLDS * width), "sums": list(sums.reshape(-1, width + 1))})

    # One row of the equations per key: tasks' sums are added on the executors.
    def total(key, frame):
        return pd.DataFrame({"part": [key[0]], "sums": [np.sum(np.stack(frame["sums"]), axis=0)]})

    partial = rows.select("stats", "y", "fold").mapInPandas(add_up, "part int, sums array<double>")
    sums = partial.groupBy("part").applyInPandas(total, "part int, sums array<double>").toPandas().sort_values("part")
    folds = np.stack(sums["sums"]).reshape(FOLDS, width, width + 1)

    def solve(equations: np.ndarray) -> np.ndarray:
        n = max(1.0, equations[-1, -2])
        return np.linalg.solve(equations[:, :-1] / n + RIDGE * np.eye(width), equations[:, -1] / n)

    model.weights = solve(folds.sum(axis=0))
    without = [solve(folds.sum(axis=0) - folds[k]) for k in range(FOLDS)]

    def held_out(frames):
        for f in frames:
            x = model.lift(np.stack(f["stats"]))
            raw = np.einsum("ij,ij->i", x, np.stack(without)[f["fold"].to_numpy()])
            yield pd.DataFrame({"step": np.clip(np.round(raw * SCORE_STEPS), -SCORE_STEPS, 2 * SCORE_STEPS).astype(int), "y": f["y"]})

    table = rows.select("stats", "y", "fold").mapInPandas(held_out, "step int, y double").groupBy("step").agg(
        F.sum("y").alias("good"), F.count(F.lit(1)).alias("total")).toPandas().sort_values("step")
    model.curve = isotonic(table["step"].to_numpy() / SCORE_STEPS, table["good"].to_numpy(), table["total"].to_numpy())
    return model


def score_quality(stats: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): how likely each described document is a good one, 0 to 1."""
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def run(frames):
        for f in frames:
            if len(f):
                yield pd.DataFrame({"doc_id": f["doc_id"], "score": shared.value.score(np.stack(f["stats"]))})

    return stats.select("doc_id", "stats").mapInPandas(run, "doc_id bigint, score double")
