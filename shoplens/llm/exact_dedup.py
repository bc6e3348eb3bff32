"""Exact duplicates by content-defined chunk recipes, in DataFrame functions only.

Each text is cut where its own content says so, every chunk gets a short
identifier, and the ordered identifiers are the document's recipe. Identifiers
are verified against the SHA-256 digests of the chunks they stand for. Texts are
read once and never shuffled; only recipes and digests move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import write_numbered, write_once

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A chunk ends at the first sentence or line end after 384 characters, at 2,048 at the latest.
CHUNK = r"(?s).{384,2047}?[.!?\n]|.{1,2048}"


def normalised(text: Column | str) -> Column:
    """The text with A-Z lower-cased and nothing else changed; NULL becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def recipes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, text_sha256, chunks): one (short identifier, SHA-256 digest) per chunk, in order."""
    text = docs.select(F.col(id_column).alias("doc_id"), normalised(F.col(text_column)).alias("text"))
    return text.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0)), lambda c: F.struct(
            F.xxhash64(c).alias("chunk_id"), F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks"),
    )


def ambiguous_chunks(found: DataFrame) -> DataFrame:
    """Chunk identifiers that stand for more than one content; none are expected."""
    chunks = found.select(F.explode("chunks").alias("c")).select("c.*")
    return chunks.groupBy("chunk_id").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where(
        F.col("low") != F.col("high")).select("chunk_id")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: which of the documents with the same text stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty,
    and all empty texts are equal. Returns the id column, ``keep_id`` (the largest
    id of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    normalised text. A document whose recipe holds an ambiguous chunk identifier
    is compared by its chunk digests instead. An id that repeats keeps its rows:
    each counts as a document. An empty table gives no rows.

    The recipes are written once; groups are counted with map-side
    pre-aggregation, and only groups of two and more join back to their members,
    where adaptive execution splits a group that holds a large share of the rows.
    """
    found = write_once(recipes(docs, id_column, text_column), "exact-dedup/recipes")
    doubtful = write_once(ambiguous_chunks(found), "exact-dedup/ambiguous")
    recipe, none = F.col("chunks.chunk_id").alias("recipe"), F.array().cast("array<binary>")
    if doubtful.isEmpty():  # the usual case needs no look at single chunks, so no recipe moves here
        keyed = found.select("doc_id", "text_sha256", recipe, none.alias("digests"))
    else:
        touched = found.select("text_sha256", F.explode("chunks.chunk_id").alias("chunk_id")).join(
            doubtful, "chunk_id", "left_semi").select("text_sha256", F.lit(True).alias("doubt")).distinct()
        keyed = found.join(touched, "text_sha256", "left").select(
            "doc_id", "text_sha256", recipe, F.when(F.col("doubt"), F.col("chunks.digest")).otherwise(none).alias("digests"))
    groups = keyed.groupBy("recipe", "digests").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = write_once(groups, "exact-dedup/groups")
    return keyed.join(groups, ["recipe", "digests"], "left").select(
        F.col("doc_id").alias(id_column),
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of equal texts, the one with the largest id, with all its columns.

    Rows are told apart by a number of their own, so one row stays of a group whose
    rows share an id or have none.
    """
    rows = write_numbered(docs, "exact-dedup/rows", "__row")
    keyed = rows.select(F.struct(F.col(id_column).alias("id"), "__row").alias("__key"), F.col(text_column).alias("__text"))
    dropped = exact_duplicates(keyed, "__key", "__text").where("NOT kept").select(F.col("__key.__row").alias("__row"))
    return rows.join(dropped.hint("shuffle_hash"), "__row", "left_anti").select(*docs.columns)
