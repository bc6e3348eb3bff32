"""Language identification in two steps: the language family, then one-versus-one machines within it.

Texts are described by hashed letter trigrams over their whole length. Families
are found by joining languages whose mean descriptions are closest. One linear
support vector machine per family tells it from the others; inside a family, one
machine per pair of languages votes. The machines are fitted on a bounded, even
sample of labelled documents; every text is then predicted where it lies, without
a shuffle. Texts that score far below held-out documents of the same predicted
language are in none of the languages learned.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1024
#: Labelled documents per language that the machines are fitted on, about.
SAMPLE_PER_LANGUAGE = 1500
UNDETERMINED = "und"
#: Where the scores of held-out documents are set off: all but this share of them score higher.
LOW_SCORES = 0.01
#: A text is in an unknown language if it scores less than this part of that.
LEAST_PART = 0.7
#: Scores are set off by held-out texts of this length at least. A text this long is held to half
#: of what they reach, shorter ones to less and longer ones to more, as texts say more with length.
LEAST_CHARACTERS = 100


def _letter_bytes() -> np.ndarray:
    """0 for bytes that separate words, the byte itself for letters and parts of non-ASCII characters."""
    table = np.zeros(256, np.uint32)
    table[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[0x80:] = np.arange(0x80, 256)
    return table


LETTERS = _letter_bytes()


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def describe(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """Unit vector of square-rooted trigram shares; zero for a text without letters."""
    symbols = LETTERS[np.frombuffer(text.lower().encode(), np.uint8)]
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.uint32)
    a, b, c = symbols[:-2], symbols[1:-1], symbols[2:]
    inside = b > 0
    codes = ((a << 16 | b << 8 | c)[inside] * np.uint32(2654435761)) >> np.uint32(32 - int(math.log2(buckets)))
    counts = np.sqrt(np.bincount(codes, minlength=buckets))
    return (counts / max(np.linalg.norm(counts), 1e-12)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, ridge: float = 0.01, rounds: int = 20) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, balanced classes) by Newton steps; the last weight is the bias.

    ``y`` is +1 or -1. Each step solves the ridge equations of the rows inside the margin.
    """
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(rounds):
        scaled = x[active] * weight[active, None]
        w = np.linalg.solve(scaled.T @ x[active] + ridge * np.eye(x.shape[1]) / 10, scaled.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all() or not now.any():
            break
        active = now
    return w


def families(means: dict[str, np.ndarray]) -> list[list[str]]:
    """Join the closest languages until about the square root of their number is left."""
    groups = [[name] for name in sorted(means)]
    while len(groups) > max(1, round(math.sqrt(len(means)))):
        closeness = lambda p: np.mean([means[a] @ means[b] for a in groups[p[0]] for b in groups[p[1]]])
        i, j = max(combinations(range(len(groups)), 2), key=closeness)
        groups[i] += groups.pop(j)
    return groups


@dataclass
class LanguageModel:
    """Fitted machines: one per family, one per pair of languages inside a family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)
    #: By predicted language, the score below which a text is in none of the languages.
    least_scores: dict[str, float] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, score from 0 to 1); ``und`` with score 0 without letters or without any language learned."""
        if not text or not self.families or not has_letter(text):
            return UNDETERMINED, 0.0
        return self.predict_described(describe(text))

    def predict_described(self, described: np.ndarray) -> tuple[str, float]:
        """(language, score from 0 to 1) of a text with letters, from its description."""
        x = np.append(described, 1.0)
        margins = self.family_weights @ x
        k = int(np.argmax(margins))
        names, sure = self.families[k], _chance(margins[k])
        if len(self.families) == 1:
            sure = 1.0
        votes, strength = dict.fromkeys(names, 0), {n: [1.0] for n in names}
        for (a, b), w in self.pairs.items():
            if a in votes and b in votes:
                chance = _chance(w @ x)
                votes[a if chance >= 0.5 else b] += 1
                strength[a].append(chance)
                strength[b].append(1 - chance)
        best = max(names, key=lambda n: (votes[n], min(strength[n]), n))
        return best, float(sure * min(strength[best]))

    def knows(self, text: str | None) -> bool:
        """Whether the text may be in a language learned.

        Texts without letters are in none. The shorter a text, the less it must score,
        since short ones say little. If no language was learned, or a single one with
        nothing to tell it from, all texts with letters count as known.
        """
        if not text or not has_letter(text):
            return False
        language, score = self.predict(text)
        return score >= self.least_scores.get(language, 0.0) * len(text) / (len(text) + LEAST_CHARACTERS)


def _chance(margin: float) -> float:
    return 1 / (1 + math.exp(-4 * max(-50.0, min(50.0, float(margin)))))


def fit_language_model(docs: DataFrame, learn: Column, per_language: int = SAMPLE_PER_LANGUAGE,
                       hold_out: int | None = None) -> LanguageModel:
    """Fit on the texts and non-NULL ``lang`` values of the rows that ``learn`` selects.

    Of each language about ``per_language`` documents are taken, by a hash of the
    document id. Documents without letters teach nothing. Without any labelled
    document the model predicts ``und`` throughout.

    With ``hold_out`` one in so many of the longer documents taken of each language
    is not learned from but sets the model's ``least_scores``. Languages with fewer
    documents are learned from in full. Where no held-out document was predicted to
    be in a language, no text predicted to be in it is found unknown.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull())
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)))
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(per_language / n)) for k, n in counts.items()])
    chance = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def describe_rows(batches):
        for batch in batches:
            rows = [(lang, describe(text).tobytes(), len(text) >= LEAST_CHARACTERS)
                    for text, lang in zip(*(batch.column(i).to_pylist() for i in (0, 1))) if has_letter(text)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "x", "long"])

    sample = labelled.where(F.col("text").isNotNull() & (chance < share)).select("text", "lang").mapInArrow(
        describe_rows, "lang string, x binary, long boolean").toPandas()
    if sample.empty:
        return LanguageModel([], np.zeros((0, BUCKETS + 1)))
    held_out = np.zeros(len(sample), bool)
    if hold_out:
        sample = sample.sort_values(["lang", "long", "x"])
        held_out = (sample["long"] & (sample.groupby(["lang", "long"]).cumcount() % hold_out == hold_out - 1)).to_numpy(bool)
    x, lang = np.stack([np.frombuffer(v, np.float32) for v in sample["x"]]), sample["lang"].to_numpy()
    unseen, x, lang = x[held_out], x[~held_out], lang[~held_out]
    groups = families({name: x[lang == name].mean(axis=0) for name in np.unique(lang)})
    family = np.array([next(k for k, g in enumerate(groups) if name in g) for name in lang])
    weights = np.stack([fit_machine(x, np.where(family == k, 1.0, -1.0)) for k in range(len(groups))])
    pairs = {}
    for a, b in (pair for g in groups for pair in combinations(g, 2)):
        rows = (lang == a) | (lang == b)
        pairs[a, b] = fit_machine(x[rows], np.where(lang[rows] == a, 1.0, -1.0))
    model = LanguageModel(groups, weights, pairs)
    scores = defaultdict(list)
    for language, score in map(model.predict_described, unseen):
        scores[language].append(score)
    model.least_scores = {k: LEAST_PART * float(np.quantile(v, LOW_SCORES)) for k, v in scores.items()}
    return model


def predict_language(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document with ``lang_pred`` and ``score``.

    Only the text decides. NULL, empty and letterless texts give ``und`` and 0;
    repeated rows and ties give the same answer each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    shape = docs.select(*keep).schema

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*batch.schema.names[:-1], "lang_pred", "score"])

    out = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    assert len(out) == len(shape) + 2
    return docs.select(*keep, F.col("text").alias("__text")).mapInArrow(run, out)


def without_unknown_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents that may be in a language the model learned, with all their columns; each is judged by its own text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.knows).astype(bool)

    return docs.where(F.pandas_udf(known, "boolean")("text"))
