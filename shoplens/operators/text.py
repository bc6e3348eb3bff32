"""Text analysis: stop words, lemmas, lexicon sentiment with look-back modifiers, word counts, TF-IDF.

Word resources come from a ``word_lists`` table (word, kind, valence, lemma).
Each token is annotated with its word attributes, as an array of structs in
token order. The word list is a resource of a few thousand words, however large
the texts are; it enters the plan as hashed literal sets and maps, so annotation
runs inside each task with no shuffle, in batch jobs and streams alike.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import if_else
from ..functions.text import join_words, split_on_space, word_tokens
from ..session import write_once

# Look-back rules of the lexicon scorer: modifier step, negation factor, distance scaling
# for the first, second and third preceding token, and the normalisation constant.
BOOST_STEP = 0.293
NEGATION_FACTOR = -0.74
DISTANCE_SCALE = [1.0, 0.95, 0.9]
NORMALIZATION_ALPHA = 15.0

# In a sentence with a contrasting word, what stands before it counts less than what follows.
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5

ALL_FIELDS = ("stop", "lemma", "valence", "booster", "dampener", "negator")
SCORE_FIELDS = ("valence", "booster", "dampener", "negator")


def word_attributes(word_lists: DataFrame) -> DataFrame:
    """One row per word with its attributes across every kind it is listed under."""
    return word_lists.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.bool_or(F.col("kind") == "stop").alias("stop"),
        F.min(F.when(F.col("kind") == "lemma", F.col("lemma"))).alias("lemma"),
        F.min(F.when(F.col("kind") == "lexicon", F.col("valence"))).alias("valence"),
        F.bool_or(F.col("kind") == "booster").alias("booster"),
        F.bool_or(F.col("kind") == "dampener").alias("dampener"),
        F.bool_or(F.col("kind") == "negator").alias("negator"),
    )


@dataclass
class Dictionary:
    """Word attributes by kind."""

    inline: dict

    @classmethod
    def from_word_lists(cls, word_lists: DataFrame) -> "Dictionary":
        bounded = word_attributes(word_lists).collect()
        inline = {
            "stop": sorted(r.word for r in bounded if r.stop),
            "lemma": {r.word: r.lemma for r in bounded if r.lemma is not None},
            "valence": {r.word: float(r.valence) for r in bounded if r.valence is not None},
            "booster": sorted(r.word for r in bounded if r.booster),
            "dampener": sorted(r.word for r in bounded if r.dampener),
            "negator": sorted(r.word for r in bounded if r.negator),
        }
        return cls(inline)

    def _member(self, w: Column, *kinds: str) -> Column:
        words = sorted({word for kind in kinds for word in self.inline[kind]})
        return w.isin(words) if words else F.lit(False)

    def _lookup(self, w: Column, kind: str, dtype: str) -> Column:
        table = self.inline[kind]
        if not table:
            return F.lit(None).cast(dtype)
        keys = sorted(table)
        literal = F.from_json(F.lit(json.dumps(table)), f"map<string,{dtype}>")
        return if_else(w.isin(keys), F.try_element_at(literal, w), F.lit(None)).cast(dtype)

    def _attr_struct(self, w: Column, fields: tuple[str, ...]) -> Column:
        """The ``fields`` of token ``w``; NULL for a word that is listed under none of them."""
        types = {"lemma": "string", "valence": "double"}
        values = [self._lookup(w, f, types[f]) if f in types else self._member(w, f) for f in fields]
        return if_else(self._member(w, *fields), F.struct(*[v.alias(f) for f, v in zip(fields, values)]), F.lit(None))

    def annotate(self, df: DataFrame, tokens: str, out: str, fields: tuple[str, ...] = ALL_FIELDS) -> DataFrame:
        """Add ``out``: the ``fields`` of each token of ``tokens``, in token order.

        Most words of a text are in no list. Theirs is NULL, so they take one lookup.
        """
        return df.withColumn(out, F.transform(F.col(tokens), lambda w: self._attr_struct(w, fields)))

    def without_stop_words(self, tokens: Column | str) -> Column:
        return F.filter(tokens, lambda w: ~self._member(w, "stop"))

    def topic_words(self, tokens: Column | str) -> Column:
        """The different tokens that are neither stop words nor part of the sentiment rules."""
        known = sorted({w for kind in ("stop", *SCORE_FIELDS) for w in self.inline[kind]} | {""})
        return F.filter(F.array_distinct(tokens), lambda w: ~w.isin(known))


def preprocess(df: DataFrame, text: str, dictionary: Dictionary,
               processed_col: str = "processed_text", tokens_col: str = "tokens",
               keep_stop_words: bool = False) -> DataFrame:
    """Tokens without stop words (unless kept), replaced by their dictionary lemma, in original order.

    Adds ``processed_col`` (tokens joined by single spaces) and ``tokens_col``
    (that text split on single spaces; empty when the text is empty).
    """
    raw = "__raw_tokens"
    tokens = word_tokens(F.col(text))
    out = df.withColumn(raw, tokens if keep_stop_words else dictionary.without_stop_words(tokens))
    out = dictionary.annotate(out, raw, "__raw_attrs", ("lemma",))
    lemmas = F.zip_with(raw, "__raw_attrs", lambda w, a: F.coalesce(a["lemma"], w))
    return (
        out.withColumn(processed_col, join_words(lemmas))
        .withColumn(tokens_col, split_on_space(F.col(processed_col)))
        .drop(raw, "__raw_attrs")
    )


def _token_value(attrs: Column, i: Column) -> Column:
    """Valence of token i after the modifier rules of its three preceding tokens."""
    start = F.get(attrs, i)["valence"]

    def step(acc: Column, d: Column) -> Column:
        prev = F.get(attrs, i - d)
        scale = F.when(d == 1, DISTANCE_SCALE[0]).when(d == 2, DISTANCE_SCALE[1]).otherwise(DISTANCE_SCALE[2])
        sign = F.when(acc < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        delta = F.lit(BOOST_STEP) * sign * scale
        moved = (
            acc
            + F.when(prev["booster"], delta).otherwise(F.lit(0.0))
            - F.when(prev["dampener"], delta).otherwise(F.lit(0.0))
        )
        return F.when(prev.isNull() | prev["valence"].isNotNull(), acc).when(
            prev["negator"], moved * NEGATION_FACTOR).otherwise(moved)

    return F.aggregate(F.array(F.lit(1), F.lit(2), F.lit(3)), start, step)


def token_values(attrs: Column) -> Column:
    """Per token: its valence after the look-back rules, 0 for a token without valence."""
    return F.transform(
        attrs,
        lambda a, i: if_else(a["valence"].isNotNull(), _token_value(attrs, i), F.lit(0.0)),
    )


def weigh_contrast(values: Column, place: Column) -> Column:
    """Token values halved before the contrasting word and raised by half after it.

    ``place`` is the word's index, below 0 if there is none; then the values stay.
    It should be a column reference, as it is read for every token.
    """
    return F.when(place < 0, values).otherwise(F.transform(values, lambda v, i: v * F.when(i == place, 1.0).when(
        i < place, BEFORE_CONTRAST).otherwise(AFTER_CONTRAST)))


def compound(total: Column) -> Column:
    """s / sqrt(s^2 + alpha). ``total`` should be a column reference."""
    return total / F.sqrt(total * total + F.lit(NORMALIZATION_ALPHA))


def sentiment_score(df: DataFrame, tokens: str, dictionary: Dictionary, out: str = "sentiment_score",
                    contrast: str | None = None, digits: int | None = 4) -> DataFrame:
    """Lexicon score of each row's ``tokens`` with look-back booster, dampener and negator rules.

    Score in [-1, 1] rounded to ``digits`` places (None: unrounded); 0 with no
    lexicon token; NULL for no tokens. ``contrast`` names a word such as 'but' that
    lowers the weight of what precedes it; it needs tokens that keep their stop
    words, one sentence a row. Each intermediate is its own column, so the token annotations and
    the valence sum are computed once per row.
    """
    valued = dictionary.annotate(df, tokens, "__score_attrs", SCORE_FIELDS).withColumn(
        "__score_values", token_values(F.col("__score_attrs")))
    values = F.col("__score_values")
    if contrast is not None:
        valued = valued.withColumn("__contrast", F.array_position(tokens, contrast) - 1)
        values = weigh_contrast(values, F.col("__contrast"))
    summed = valued.withColumn("__score_sum", F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v))
    score = compound(F.col("__score_sum"))
    if digits is not None:
        score = F.round(score, digits)
    score = F.when(F.size("__score_attrs") == 0, F.lit(None).cast("double")).otherwise(score)
    return summed.withColumn(out, score).drop("__score_attrs", "__score_values", "__contrast", "__score_sum")


def sentiment_category(score: Column | str, pos: float = 0.2, neg: float = -0.2) -> Column:
    """Positive above ``pos``, Negative below ``neg``, otherwise (NULL included) Neutral."""
    score = F.col(score) if isinstance(score, str) else score
    return F.when(score > pos, "Positive").when(score < neg, "Negative").otherwise("Neutral")


def explode_tokens(tokens: Column | str) -> Column:
    """One row per token; callers drop the NULL row of an empty array with ``!= ''``.

    ``explode_outer`` is used on purpose: a plain ``explode`` makes Catalyst infer
    ``size(tokens) > 0`` and push it below the de-duplication, which inlines the
    whole tokenizer into the scan filter and runs it twice.
    """
    return F.explode_outer(F.col(tokens) if isinstance(tokens, str) else tokens)


def word_counts(df: DataFrame, tokens: str, word_col: str = "word", count_col: str = "occurrences") -> DataFrame:
    """Every occurrence of every word; empty tokens never count.

    The explode is followed by a partial (map-side) count, so a very common word
    is pre-aggregated in each task before the shuffle.
    """
    words = df.select(explode_tokens(tokens).alias(word_col)).where(F.col(word_col) != "")
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias(count_col))


def term_frequencies(df: DataFrame, key: str, tokens: str) -> DataFrame:
    """(key, term, term_count) for each term of each row; ``key`` tells the rows apart.

    A row's tokens are sorted, so that each run of equal ones is a term. No row
    needs another one, and nothing is shuffled.
    """
    ordered = df.select(key, F.sort_array(tokens).alias("__words"))
    first = lambda i: (i == 0) | (F.get("__words", i) != F.get("__words", i - 1))
    places = F.filter(F.transform("__words", lambda w, i: F.when(first(i), i)), lambda i: i.isNotNull())
    runs = ordered.withColumn("__places", places).withColumn("__terms", F.transform("__places", lambda p, n: F.struct(
        F.get("__words", p).alias("term"),
        (F.coalesce(F.get("__places", n + 1), F.size("__words")) - p).cast("bigint").alias("term_count"))))
    return runs.select(key, F.explode_outer("__terms").alias("t")).select(key, "t.term", "t.term_count").where(F.col("term") != "")


def tf_idf(term_counts: DataFrame, key: str, n_docs: Column | int) -> DataFrame:
    """term_count * ln((N + 1) / (df + 1)), with df from a per-term aggregate joined back.

    The counts and the document frequencies are written first. Both sides of the
    join are then plain tables, so Spark can split a very common term's rows over
    many tasks, and the texts are processed once.
    """
    term_counts = write_once(term_counts, "terms/counts")
    doc_freq = write_once(term_counts.groupBy("term").agg(F.count(F.lit(1)).alias("__df")), "terms/frequencies")
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    return term_counts.join(doc_freq, "term").select(
        key, "term", "term_count",
        (F.col("term_count") * F.log((n + 1) / (F.col("__df") + 1))).alias("tfidf"),
    )
