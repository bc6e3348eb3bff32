"""Prepare a document corpus for training: quality, language, copies, near copies, packing.

``STAGES`` names the steps in order. Each takes the documents its predecessor
kept and returns those it keeps, with all their columns; the last one returns the
packed sequences' pieces. ``run`` writes every stage's result and reads it again
as the next one's input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, exact_dedup, language_id, minhash, pattern_packing, quality
from shoplens.session import write_numbered, write_once

#: Documents less likely than this to be good ones are rejected.
LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the classifier, fitted on the labelled ones among them, finds poor.

    Rows are told apart by a number of their own, so each is judged by its own text.
    """
    rows = write_numbered(docs, "pipeline/rows", "__row")
    stats = write_once(quality.describe_quality(rows.select(F.col("__row").alias("doc_id"), "text")), "pipeline/statistics")
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    labels = labels.join(rows.select("doc_id", "__row"), "doc_id").select(F.col("__row").alias("doc_id"), "quality")
    scores = quality.score_quality(stats, quality.fit_quality_model(stats, labels, F.lit(True)))
    poor = write_once(scores.where(F.col("score") < LEAST_QUALITY).select(F.col("doc_id").alias("__row")), "pipeline/poor")
    return rows.join(poor.hint("shuffle_hash"), "__row", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without any letter, and those unlike every language that the labelled ones among them are in."""
    return language_id.without_unknown_languages(docs, language_id.fit_language_model(docs, F.lit(True), hold_out=4))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text the one with the largest id stays."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles stays."""
    return minhash.without_near_duplicates(docs, words=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences of 4,096 tokens."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pattern_packing.pack_by_patterns(docs, vocabulary)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; every stage's result is written before the next one starts."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
