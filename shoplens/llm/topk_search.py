"""Exact top-k search by inner product.

Queries and vectors are dealt into tiles of bounded size, and every pair of a
query tile with a shard of vectors is one matrix product. Of each product only
the highest scores of a query are selected; a tree of merges joins these short
lists until one is left per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import write_numbered
from .vectors import as_matrix

#: Values in a tile of queries or in a shard of vectors.
TILE_VALUES = 1 << 18
#: Scores computed at a time.
SCORES_AT_ONCE = 1 << 21
#: Lists joined by one merge.
FAN_IN = 16

_LONG = np.longdouble(2) ** 63 - 1
_TOP = pa.list_(pa.struct([("down", pa.int64()), ("vec_id", pa.int64())]))


def exact_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type of numbers in which the inner products of whole-number rows are exact."""
    most = a.shape[1] * float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0))
    return np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.longdouble


def best_of_tile(asked: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query row, score, id) of each query's ``k`` highest scores, ties to the smaller id; its own id takes no part."""
    order = np.argsort(ids, kind="stable")
    ids, kind = ids[order], exact_kind(queries, vectors)
    queries, vectors = queries.astype(kind), vectors[order].astype(kind).T
    step, found = max(1, SCORES_AT_ONCE // max(1, len(ids))), []
    for start in range(0, len(asked) if len(ids) else 0, step):
        scores = queries[start:start + step] @ vectors
        own = np.stack([np.searchsorted(ids, asked[start:start + step], side) for side in ("left", "right")])
        for row in np.flatnonzero(own[0] < own[1]):
            scores[row, own[0, row]:own[1, row]] = -np.inf
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None] if len(ids) > k else -np.inf
        row, at = np.nonzero((scores >= least) & (scores > -np.inf))
        value = scores[row, at]
        order = np.lexsort((at, -value, row))
        row, at, value = row[order], at[order], value[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        value = value[first] if kind is not np.longdouble else np.clip(value[first], -_LONG, _LONG)
        found.append((row[first] + start, value.astype(np.int64), ids[at[first]]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def top_matches(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest inner products with the other vectors (all of them, if there are fewer).

    Both tables have vec_id and vector, an array of whole numbers. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id.
    Rows with the query's own id take no part for it, rows without an id not at
    all. A repeated query counts once, a repeated vector once for each of its
    rows. Vectors shorter than the longest count as padded with zeros. Scores
    beyond 64 bits are cut to the largest long.
    """
    rows = write_numbered(vectors.where("vec_id IS NOT NULL").select("vec_id", "vector"), "top-matches/vectors", "row")
    asked = write_numbered(queries.where("vec_id IS NOT NULL").dropDuplicates(["vec_id"]).select("vec_id", "vector"),
                           "top-matches/queries", "row")
    size = F.max(F.size("vector"))
    (n, width), (questions, wide) = (t.agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0))).first() for t in (rows, asked))
    width = max(width, wide)
    tile = max(64, TILE_VALUES // max(1, width))
    shards, tiles = max(1, math.ceil(n / tile)), max(1, math.ceil(questions / tile))

    def compare(key: tuple, cell: pa.Table) -> pa.Table:
        asks = cell.column("asks").to_numpy()
        ids, x = cell.column("vec_id").to_numpy(), as_matrix(cell.column("vector"), width)
        row, score, found = best_of_tile(ids[asks], x[asks], ids[~asks], x[~asks], k)
        row, start = np.unique(row, return_index=True)
        best = pa.StructArray.from_arrays([pa.array(-score), pa.array(found)], ["down", "vec_id"])
        lists = pa.ListArray.from_arrays(pa.array(np.append(start, len(score)), pa.int32()), best)
        return pa.table({"query_id": ids[asks][row], "shard": np.full(len(row), key[1].as_py(), np.int64), "top": lists.cast(_TOP)})

    def dealt(table: DataFrame, asks: bool) -> DataFrame:
        """Queries go to every shard of their tile, vectors to their shard of every tile."""
        own, parts, every, number = ("tile", tiles, "shard", shards) if asks else ("shard", shards, "tile", tiles)
        return table.select(F.pmod(F.xxhash64("row"), F.lit(parts)).alias(own), F.explode(F.sequence(F.lit(0), F.lit(number - 1))).alias(every),
                            F.lit(asks).alias("asks"), "vec_id", "vector")

    lists = dealt(asked, True).unionByName(dealt(rows, False)).groupBy("tile", "shard").applyInArrow(
        compare, "query_id bigint, shard bigint, top array<struct<down:bigint,vec_id:bigint>>")
    while True:
        shards = math.ceil(shards / FAN_IN)
        lists = lists.groupBy("query_id", F.floor(F.col("shard") / FAN_IN).alias("shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
        if shards == 1:
            break
    return lists.select("query_id", F.posexplode("top").alias("place", "match")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("match.vec_id").alias("vec_id"), (-F.col("match.down")).alias("score"))
