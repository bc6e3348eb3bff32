"""Near duplicates by b-bit MinHash: bands propose groups, bit counts narrow them, full sets decide.

Each document becomes the set of its word shingles and a signature of minima.
Bands of minima find documents that may be alike; two low bits of every minimum,
packed into a few machine words, estimate the similarity of many pairs by
counting equal bits, corrected for chance agreement. Documents that these steps
connect are then compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import write_numbered, write_once
from .blocks import Test, connecting_links
from .words import mixed, slices, word_hashes

BANDS, BAND_ROWS = 32, 5
HASHES = BANDS * BAND_ROWS
LOW_BITS = 2
#: A pair is dropped only if its estimate lies this many standard errors below the threshold.
ERRORS = 4.5
#: Shingles in one part of a block of full sets; eight bytes each.
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, HASHES, np.uint32)
SEPARATES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    A-Z are lower-cased and words are split at ASCII white space. A text with
    fewer than ``words`` words has its whole sequence as one shingle; a text
    without words, and NULL, has none.
    """
    raw = [(t or "").encode().lower() + b" " for t in texts]
    flat = np.frombuffer(b"".join(raw), np.uint8)
    inside = ~SEPARATES[flat]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    hashes = word_hashes(flat, starts, ends)
    upto = np.searchsorted(starts, np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw))))
    found = []
    for first, last in zip([0, *upto[:-1].tolist()], upto.tolist()):
        own = hashes[first:last]
        n = max(1, len(own) - words + 1) if len(own) else 0
        sequence = np.full(n, len(own) if len(own) < words else words, np.uint64)
        for k in range(min(words, len(own))):
            sequence = mixed(sequence * np.uint64(0x9E3779B97F4A7C15) + own[k:k + n])
        found.append(np.unique(sequence))
    return found


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minima of all hash functions for each non-empty set, as rows."""
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    if not len(sets):
        return np.zeros((0, HASHES), np.uint32)
    flat, starts = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32), np.cumsum(lengths) - lengths
    out = np.empty((len(sets), HASHES), np.uint32)
    for k in range(HASHES):
        h = flat * FACTORS[k] + SHIFTS[k]
        h ^= h >> np.uint32(15)
        h *= np.uint32(0x2C1B3C6D)
        out[:, k] = np.minimum.reduceat(h, starts)
    return out


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key per band and row."""
    keys = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(minima), axis=0)
    for k in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, k::BAND_ROWS])
    return keys


def pack_low_bits(minima: np.ndarray) -> np.ndarray:
    """The low bits of every minimum, packed into 64-bit words."""
    bits = np.stack([(minima >> np.uint32(b)) & np.uint32(1) for b in range(LOW_BITS)], axis=2).astype(np.uint8)
    return np.packbits(bits.reshape(len(minima), -1), axis=1).view(np.uint64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from packed signatures, corrected for low bits that agree by chance."""
    apart = a ^ b
    apart = (apart | (apart >> np.uint64(1))) & np.uint64(0x5555555555555555)
    agree = 1 - np.bitwise_count(apart).sum(axis=1, dtype=np.int64) / HASHES
    chance = 0.5 ** LOW_BITS
    return (agree - chance) / (1 - chance)


def least_estimate(threshold: float) -> float:
    """Estimates below this are too low for a pair at the threshold, but for a few in a million."""
    chance = 0.5 ** LOW_BITS
    agree = chance + (1 - chance) * threshold
    return threshold - ERRORS * np.sqrt(agree * (1 - agree) / HASHES) / (1 - chance)


def describe_documents(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bits, keys) of every document; the last three are NULL for empty sets."""
    names = ["doc_id", "n_shingles", "digest", "bits", "keys"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]

    def run(batches):
        for batch in batches:
            ids, texts = (batch.column(k).to_pylist() for k in (0, 1))
            for i, j in slices(texts := [t or "" for t in texts]):
                sets = shingle_sets(texts[i:j], words)
                full = [k for k, s in enumerate(sets) if len(s)]
                minima = signatures([sets[k] for k in full])
                bits, keys = pack_low_bits(minima) if full else (), band_keys(minima).view(np.int64)
                rows = [(d, len(s), None, None, None) for d, s in zip(ids[i:j], sets)]
                for n, k in enumerate(full):
                    digest = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest()
                    rows[k] = (*rows[k][:2], digest, bits[n].tobytes(), keys[n])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")).mapInArrow(
        run, "doc_id bigint, n_shingles bigint, digest binary, bits binary, keys array<bigint>")


def candidate_links(described: DataFrame, threshold: float) -> DataFrame:
    """(a, b): pairs that share a band and look alike by their bits; they connect all such pairs."""
    least = least_estimate(threshold)

    def by_bits(rows: pd.DataFrame) -> Test:
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
        return lambda i, j: estimated_similarity(bits[i], bits[j]) >= least

    return connecting_links(described.select(F.col("doc_id").alias("id"), "bits", F.explode("keys").alias("key")), by_bits)


def confirmed_links(sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b): pairs of the same candidate group (``key``) that are alike on their full sets; they connect all such pairs.

    ``threshold`` is compared in whole hundredths, free of rounding.
    """
    percent, least = round(100 * threshold), least_estimate(threshold)

    def by_shingles(rows: pd.DataFrame) -> Test:
        own = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        size = np.fromiter(map(len, own), np.int64, len(own))
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)

        def alike(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            likely = 100 * np.minimum(size[i], size[j]) >= percent * np.maximum(size[i], size[j])
            likely[likely] = estimated_similarity(bits[i[likely]], bits[j[likely]]) >= least
            for k in np.flatnonzero(likely):
                a, b = own[i[k]], own[j[k]]
                at = np.searchsorted(b, a)
                shared = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                likely[k] = 100 * shared >= percent * (len(a) + len(b) - shared)
            return likely

        return alike

    return connecting_links(sets, by_shingles, weight="n_shingles", limit=BLOCK_SHINGLES)


def near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    such links) and kept (the document with that id). Documents with equal sets
    are compared once. NULL, empty and wordless texts link with nothing and stay;
    a repeated row belongs to its own group; an empty table gives no rows. A pair
    exactly at the threshold goes unnoticed by all bands about three times in a
    million; every pair reported was confirmed on the full sets.
    """
    described = write_once(describe_documents(docs, words), "near-duplicates/described")
    # Of documents with equal sets the smallest id stands for all.
    firsts = write_once(described.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first")),
                        "near-duplicates/firsts")
    distinct = described.where("digest IS NOT NULL").join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    distinct = write_once(distinct.dropDuplicates(["doc_id"]), "near-duplicates/distinct")
    groups = write_once(connected_components(candidate_links(distinct, threshold)), "near-duplicates/candidates")

    # Only documents of candidate groups are read again for their full sets.
    def full_sets(batches):
        for batch in batches:
            ids, keys, texts = (batch.column(k).to_pylist() for k in range(3))
            for i, j in slices(texts):
                sets = shingle_sets(texts[i:j], words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[i:j], pa.int64()), pa.array(keys[i:j], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["id", "key", "shingles"])

    wanted = groups.select(F.col("node").alias("id"), F.col("component").alias("key"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(
        wanted.hint("shuffle_hash"), "id").select("id", "key", F.coalesce("text", F.lit("")).alias("text"))
    sets = texts.mapInArrow(full_sets, "id bigint, key bigint, shingles binary").dropDuplicates(["id"]).join(
        distinct.select(F.col("doc_id").alias("id"), "n_shingles", "bits"), "id")
    sets = write_once(sets, "near-duplicates/sets")
    linked = write_once(connected_components(confirmed_links(sets, threshold)), "near-duplicates/linked")

    named = write_once(firsts.join(linked, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first").alias("component")), "near-duplicates/named")
    return described.select("doc_id", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, words: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id, with all its columns.

    Rows are told apart by a number of their own, so one row stays of a group whose
    rows share an id or have none. Texts without words all stay.
    """
    rows = write_numbered(docs, "near-duplicates/rows", "__row")
    found = near_duplicates(rows.select(F.col("__row").alias("doc_id"), "text"), words, threshold).select(
        F.col("doc_id").alias("__row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "__row")
    kept = found.join(rows.select("__row", "doc_id"), "__row").groupBy("component_id").agg(F.min(order).alias("first")).select(
        F.col("first.__row").alias("__row"))
    return rows.join(kept.hint("shuffle_hash"), "__row", "left_semi").select(*docs.columns)
