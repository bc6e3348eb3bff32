"""Near-duplicate embeddings by randomly rotated binary codes with correction factors.

A random rotation spreads every unit vector evenly over its coordinates; their
signs are its code, and the vector's product with its code is the factor that
makes inner-product estimates unbiased. The other vector of a pair is rounded at
random to four bits per coordinate, so an estimate is a few bit counts. Its
confidence bound says which pairs can reach the threshold; only these are
computed again in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import write_once
from .blocks import BLOCK_KEYS, Test, connecting_links, short_pairs, to_blocks, whole_blocks
from .words import mixed

QUERY_BITS = 4
#: Standard errors by which an estimate may miss the true inner product.
ERRORS = 5.0
#: Chance that no band proposes a pair exactly at the threshold.
MISSED = 1e-5
#: Vectors in one part of a block.
BLOCK_ROWS = 1024
#: A group with more vectors than a part divided by this is compared with its mean first.
MEAN_FIRST = 4


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


class Codes:
    """Binary codes, correction factors and four-bit roundings of unit vectors, one row of machine words each."""

    def __init__(self, words: np.ndarray):
        self.words = words
        blocks = (words.shape[1] - 3) // (1 + QUERY_BITS)
        self.width = 64 * blocks
        self.bits, planes = words[:, :blocks], words[:, blocks:-3]
        self.planes = [planes[:, b * blocks:(b + 1) * blocks] for b in range(QUERY_BITS)]
        self.factor, self.low, self.step = words[:, -3:].copy().view(np.float64).T
        self.ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        self.total = sum((1 << b) * np.bitwise_count(plane).sum(axis=1, dtype=np.int64) for b, plane in enumerate(self.planes))

    @classmethod
    def of(cls, vectors: np.ndarray, seed: int = 5) -> Codes:
        """The codes of vectors of any length but zero."""
        units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        width = -(-units.shape[1] // 64) * 64
        turned = np.pad(units, ((0, 0), (0, width - units.shape[1]))) @ rotation(width)
        steps = (1 << QUERY_BITS) - 1
        low = turned.min(axis=1)
        step = np.maximum((turned.max(axis=1) - low) / steps, 1e-12)
        level = (turned - low[:, None]) / step[:, None] + np.random.default_rng(seed).random(turned.shape)
        level = np.clip(level, 0, steps).astype(np.uint8)
        numbers = np.stack([np.abs(turned).sum(axis=1) / math.sqrt(width), low, step], axis=1)
        planes = [np.packbits((level >> b) & 1, axis=1).view(np.uint64) for b in range(QUERY_BITS)]
        return cls(np.hstack([np.packbits(turned > 0, axis=1).view(np.uint64), *planes, numbers.view(np.uint64)]))

    def estimate(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Unbiased estimates of the inner products of vectors i (by their codes) and j (rounded)."""
        code = self.bits[i]
        both = sum((1 << b) * np.bitwise_count(code & self.planes[b][j]).sum(axis=1, dtype=np.int64) for b in range(QUERY_BITS))
        signed = self.step[j] * (2 * both - self.total[j]) + self.low[j] * (2 * self.ones[i] - self.width)
        return signed / math.sqrt(self.width) / self.factor[i]

    def may_reach(self, i: np.ndarray, j: np.ndarray, threshold: float) -> np.ndarray:
        """Whether the confidence interval of a pair's inner product reaches the threshold.

        For a pair at the threshold only the part of j at right angles to i errs;
        rounding adds a little to that.
        """
        spread = np.sqrt(np.maximum(1 - self.factor[i] ** 2, 0)) / self.factor[i] / math.sqrt(self.width - 1)
        rounding = self.step[j] / 2 / self.factor[i]
        return self.estimate(i, j) >= threshold - ERRORS * (math.sqrt(1 - threshold ** 2) * spread + rounding)


def exact_cosines(vectors: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Cosines of the pairs in double precision."""
    out = np.empty(len(i))
    lengths = np.linalg.norm(vectors, axis=1)
    for k in range(0, len(i), 1 << 16):
        a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
        out[k:k + (1 << 16)] = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (lengths[a] * lengths[b])
    return out


def known_vector() -> Column:
    """Whether a row can link: it has an id and a finite vector without NULLs that is not all zero."""
    v = F.col("embedding").cast("array<double>")
    known = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(v, lambda x: x != 0)
    return F.coalesce(F.col("vec_id").isNotNull() & known, F.lit(False))


def usable(vectors: DataFrame) -> DataFrame:
    """(id, vector, size) of the vectors that can link."""
    v = F.col("embedding").cast("array<double>")
    return vectors.where(known_vector()).select(F.col("vec_id").cast("bigint").alias("id"), v.alias("vector"), F.size(v).alias("size"))


def band_shape(rows: int, threshold: float) -> tuple[int, int]:
    """(bits per band, bands) for random hyperplanes: chance meetings stay rare and a linked pair is hardly ever missed."""
    bits = max(6, round(math.log2(max(rows, 2))) - 3)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def candidate_links(vectors: DataFrame, rows: int, threshold: float) -> DataFrame:
    """(a, b): pairs that meet in a band and whose codes may reach the threshold; they connect all such pairs."""
    bits, bands = band_shape(rows, threshold)

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            for size, part in f.groupby("size"):
                x = np.stack(part["vector"])
                planes = np.random.default_rng(int(size)).normal(size=(int(size), bits * bands))
                value = (x @ planes > 0).reshape(len(x), bands, bits) @ (np.uint64(1) << np.arange(bits, dtype=np.uint64))
                found = mixed(value + (np.arange(bands, dtype=np.uint64) + np.uint64(int(size) << 20) << np.uint64(32)))
                yield pd.DataFrame({"id": part["id"], "code": [w.tobytes() for w in Codes.of(x).words], "keys": list(found.view(np.int64))})

    def by_codes(rows: pd.DataFrame) -> Test:
        size = rows["code"].map(len).to_numpy()  # the same within a key
        place, codes = np.zeros(len(rows), np.int64), {}
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            place[own] = np.arange(len(own))
            codes[n] = Codes(np.frombuffer(b"".join(rows["code"].to_numpy()[own]), np.uint64).reshape(len(own), -1))

        def close(i: np.ndarray, j: np.ndarray) -> np.ndarray:
            out = np.zeros(len(i), bool)
            for n, own in codes.items():
                at = size[i] == n
                out[at] = own.may_reach(place[i[at]], place[j[at]], threshold)
            return out

        return close

    described = write_once(vectors.select("id", "vector", "size").mapInPandas(describe, "id bigint, code binary, keys array<bigint>"), "near-vectors/codes")
    return connecting_links(described.select("id", "code", F.explode("keys").alias("key")), by_codes, limit=BLOCK_ROWS)


def within_ball(grouped: DataFrame, threshold: float) -> DataFrame:
    """``grouped`` with ``core``: whether a vector of a large group lies so near the group's mean that all such vectors link.

    Two vectors within half the threshold's angle of a third one are within that
    angle of each other, so a group of near copies needs no comparison of all pairs.
    That pays long before a group fills a block, whose one task would outlast the others.
    """
    unit = F.transform("vector", lambda x: x / F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, y: s + y * y)))
    large = grouped.groupBy("key").count().where(F.col("count") > BLOCK_ROWS // MEAN_FIRST).select("key")
    means = grouped.join(large, "key").select("key", array_to_vector(unit).alias("unit")).groupBy("key").agg(Summarizer.mean(F.col("unit")).alias("mean"))
    means = write_once(means.select("key", vector_to_array("mean").alias("mean")), "near-vectors/means")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("vector", "mean") / F.sqrt(dot("vector", "vector") * dot("mean", "mean"))
    near = math.cos(math.acos(threshold) / 2 - 1e-6)
    return write_once(grouped.join(means, "key", "left").withColumn("core", F.coalesce(cosine >= near, F.lit(False))).drop("mean"), "near-vectors/cores")


def linked_counts(grouped: DataFrame, threshold: float) -> DataFrame:
    """(a, b, n): links of the candidate groups (``key``), each vector standing for ``copies`` equal ones.

    Rows with ``b`` connect two linked vectors; ``n`` says how many links one block,
    or a group's mean, found for ``a``. Each pair is counted once.
    """
    def run(frames):
        for rows, block in whole_blocks(frames):
            vectors = np.stack(rows["vector"])
            codes = Codes.of(vectors)
            part, same, ids = rows["part"].to_numpy(), (rows["low"] == rows["high"]).to_numpy(), rows["id"].to_numpy()
            copies = rows["copies"].to_numpy()
            counts, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
            for i, j in short_pairs(block):
                ours = (part[i] != part[j]) | same[i]
                i, j = i[ours], j[ours]
                close = codes.may_reach(i, j, threshold)
                i, j = i[close], j[close]
                close = exact_cosines(vectors, i, j) >= threshold
                i, j = i[close], j[close]
                np.add.at(counts, i, copies[j])
                np.add.at(counts, j, copies[i])
                while (apart := label[i] != label[j]).any():
                    a, b = label[i[apart]], label[j[apart]]
                    np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
                    while (label[label] != label).any():
                        label = label[label]
            joined, linked = np.flatnonzero(label != np.arange(len(rows))), np.flatnonzero(counts)
            yield pd.DataFrame({"a": np.append(ids[joined], ids[linked]),
                                "b": pd.array([*ids[label[joined]], *[None] * len(linked)], "Int64"),
                                "n": np.append(np.zeros(len(joined), np.int64), counts[linked])})

    grouped = within_ball(grouped, threshold)
    compared = to_blocks(grouped, F.col("core"), limit=BLOCK_ROWS).select(*BLOCK_KEYS, "part", "id", "copies", "vector").mapInPandas(
        run, "a bigint, b bigint, n bigint")
    cores = grouped.where("core")
    whole = cores.groupBy("key").agg(F.min("id").alias("b"), F.sum("copies").alias("all"))
    return compared.unionByName(cores.join(whole, "key").select(F.col("id").alias("a"), "b", (F.col("all") - F.col("copies")).alias("n")))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Link all vectors with a cosine of ``threshold`` or more.

    Returns vec_id, n_links (vectors linked directly), component_id (the smallest
    vec_id reachable by links) and kept (the vector with that id). Vectors that
    are NULL, zero or hold NULL or non-finite components link with nothing and
    stay, as do vectors of different length. A vector without an id links with
    nothing either, and its group is NULL. Ties and equal vectors link like any
    others; an empty table gives no rows.

    Equal vectors are compared once and counted by their number; a repeated row
    counts as one more vector. Bands of random hyperplanes propose groups. Within a
    group all pairs are compared, in blocks, but for those that lie so close to the
    group's mean that they must link, so counts are exact there. A pair that no band
    proposes and no third vector connects is missed: about one in a hundred thousand
    at the threshold, fewer above it.
    """
    same = ["h1", "h2"]
    good = write_once(usable(vectors).withColumn("h1", F.xxhash64("vector")).withColumn("h2", F.xxhash64(F.lit(1), "vector")), "near-vectors/usable")
    firsts = write_once(good.groupBy(*same).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "near-vectors/firsts")
    distinct = write_once(good.join(firsts.select(F.col("first").alias("id"), "copies", *same), ["id", *same]).dropDuplicates(["id", *same]).drop(*same),
                          "near-vectors/distinct")
    groups = write_once(connected_components(candidate_links(distinct, distinct.count(), threshold)), "near-vectors/candidates")
    grouped = write_once(distinct.join(groups.select(F.col("node").alias("id"), F.col("component").alias("key")), "id"), "near-vectors/grouped")
    found = write_once(linked_counts(grouped, threshold), "near-vectors/links")
    counts = found.where("n > 0").groupBy("a").agg(F.sum("n").alias("links"))
    parts = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    named = write_once(firsts.join(counts, F.col("first") == F.col("a"), "left").join(parts, F.col("first") == F.col("node"), "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")), "near-vectors/named")
    unusable = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), known_vector().alias("known")).where("NOT known").select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = good.select(F.col("id").alias("vec_id"), *same).join(named, same).select("vec_id", "n_links", F.col("component").alias("component_id"))
    return linked.unionByName(unusable).withColumn("kept", F.col("component_id") == F.col("vec_id"))
