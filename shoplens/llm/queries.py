"""The operators of this package applied to whole tables, with their results as digest columns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, embedding_dedup, exact_dedup, language_id, minhash, pattern_packing, quality, repeated_runs, sharding, token_output,
               topk_search, warc, whitening)
from ..session import write_once
from .vectors import finite_vectors


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A tokenizer file's content; the folder is named by the environment variable TOKENIZER_DIR."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _remainder(parts: int) -> Column:
    """Which of ``parts`` shares of the documents an id falls into, for hold-out sets."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level token ids of every document and the text they decode to, as digests."""
    return bpe.encode_and_decode(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed id matrices of all documents, written and read back piece by piece."""
    return token_output.read_segments(
        token_output.write_packed(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and place of every piece of every document, packed by length patterns."""
    return pattern_packing.pack_by_patterns(_table(spark, data_dir, "documents"), _vocabulary("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    model = language_id.fit_language_model(docs, ~held_out)
    return language_id.predict_language(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out of learning."""
    stats = write_once(quality.describe_quality(_table(spark, data_dir, "documents")), "quality/statistics")
    held_out = _remainder(3) == 1
    model = quality.fit_quality_model(stats, _table(spark, data_dir, "labels"), ~held_out)
    return quality.score_quality(stats, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty shards whose document counts differ by one at most, equal texts together."""
    return sharding.balanced_shards(_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), words=4, threshold=0.8)


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.95, linked and grouped."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.95)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives, found again by its URL in the capture index, and read back."""
    pages, folder = _table(spark, data_dir, "pages"), warc.archive_folder(spark)
    captures = warc.write_archives(pages, folder, date="2025-01-01T00:00:00Z")
    index = warc.CaptureIndex.open(warc.write_index(captures, folder), folder)
    return warc.read_records(warc.find_captures(pages, index), folder)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the eight main components, in units of their standard deviation.

    Components are computed from whole numbers, floor(1024 * c) + 100000, so that
    row count and ``deviation`` (the squared distance from the mean, times n
    squared) are exact. ``deviation`` is NULL where it exceeds a long.
    """
    vectors = write_once(finite_vectors(_table(spark, data_dir, "embeddings"), lambda c: F.floor(1024 * c) + 100000), "whitening/vectors")
    model = whitening.fit_whitening(vectors, components=8)
    sums = vectors.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(
        F.sum(F.col("x").cast("decimal(38,0)")).cast("bigint").alias("total")).orderBy("place").collect()
    totals, n = F.array(*[F.lit(r.total) for r in sums]).cast("array<bigint>"), F.lit(model.rows if model else 0).cast("bigint")

    def square(x: Column, total: Column) -> Column:
        apart = F.try_subtract(F.try_multiply(n, F.coalesce(x, F.lit(0))), total)
        return F.try_multiply(apart, apart)

    deviation = F.aggregate(F.zip_with("vector", totals, square), F.lit(0).cast("bigint"), F.try_add)
    return whitening.whiten(vectors.withColumn("deviation", deviation), model, ["deviation"]).select(
        "vec_id", "component", n.alias("n"), "deviation", "whitened", "explained",
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vectors with the highest inner product for every embedding whose id is divisible by 20.

    Components are rounded down to 64ths, which makes the products whole numbers.
    """
    vectors = finite_vectors(_table(spark, data_dir, "embeddings"), lambda c: F.floor(64 * c))
    return topk_search.top_matches(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20).select("query_id", "rank", "vec_id", "score")


def collapsed_repeats(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the longest one, and digests of all runs and of the text without repeats."""
    runs = F.col("runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return repeated_runs.repeated_runs(docs).select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
