"""Compare the rows of a key with each other in blocks of bounded size.

Keys with many rows are cut into parts, and pairs of parts become blocks of their
own, so that one common key is spread over many tasks. Rows that are known to
belong together aren't compared again, and no other pair of rows is left out.
Inside a block, numpy compares many pairs at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import write_once
from .words import ragged

BLOCK_KEYS = ["key", "low", "high"]
#: Runs up to this length are compared pair by pair, all runs of a batch at once.
SHORT_RUN = 24
PAIRS_AT_ONCE = 1 << 20
#: Of a common key's rows, so many are pivots for each that one part holds: one part's share divided by this.
PIVOTS = 16

Test = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _deal(rows: DataFrame, lone: Column, lone_parts: Column, parts: Column) -> DataFrame:
    """Rows as blocks (key, low, high), each of two parts of a key, with the row's own ``part``.

    Lone rows meet all rows of their key. The others meet only the lone ones, so
    that each is sent once for every part of lone rows, however many it has.
    """
    spread = F.xxhash64("id")
    part = F.when(lone, F.pmod(spread, lone_parts)).otherwise(lone_parts + F.pmod(spread, parts)).cast("int")
    met = F.when(lone, lone_parts + parts).otherwise(lone_parts).cast("int")
    # A key without lone rows has nothing left to compare.
    dealt = rows.withColumn("part", part).where(met > 0).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    return dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).repartition(
        *BLOCK_KEYS).sortWithinPartitions(*BLOCK_KEYS)


def to_blocks(keyed: DataFrame, settled: Column, limit: int = 2048) -> DataFrame:
    """Rows of every key that has more than one, as blocks (key, low, high) with their ``part``.

    A block holds about ``limit`` rows from each of two parts. ``settled`` rows
    need no comparison with each other: they meet only the other rows of their key.
    """
    keyed = keyed.withColumn("settled", settled)
    count = lambda kind: F.ceil(F.count_if(kind) / limit)
    sizes = write_once(keyed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), count(~F.col("settled")).alias("lone_parts"), count("settled").alias("parts")).where("n > 1"), "blocks/sizes")
    return _deal(keyed.join(sizes.drop("n"), "key"), ~F.col("settled"), F.col("lone_parts"), F.col("parts"))


def connecting_links(keyed: DataFrame, prepare: Callable[[pd.DataFrame], Test], weight: str | None = None, limit: int = 2048) -> DataFrame:
    """(a, b): pairs of rows (``id``) of the same ``key`` that pass a test; they connect all such pairs.

    ``prepare`` makes the test from some rows; it compares rows by their number.
    A key of up to ``limit`` rows, or ``limit`` of the summed ``weight`` column, is
    compared at once. A common key is cut into parts, each compared within itself
    and with a few pivots from all over the key. That joins rows that are much
    alike, so only those left outside the key's largest group meet all others.
    """
    amount = F.col(weight) if weight else F.lit(1)
    sizes = write_once(keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.ceil(F.sum(amount) / limit).alias("parts")).where(
        "n > 1").drop("n"), "blocks/sizes")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, block in whole_blocks(frames):
            i, j = spanning_links(block, prepare(rows), rows["group"].to_numpy())
            ids = rows["id"].to_numpy()
            yield pd.DataFrame({"a": ids[i], "b": ids[j]})

    def compared(rows: DataFrame, lone: Column, lone_parts: Column, parts: Column) -> DataFrame:
        columns = [c for c in keyed.columns if c not in ("key", "id", "group")]
        return write_once(_deal(rows, lone, lone_parts, parts).select(*BLOCK_KEYS, "id", "group", *columns).mapInPandas(
            run, "a bigint, b bigint"), "blocks/links")

    whole = F.col("parts") <= 1
    pivot = F.pmod(F.xxhash64(F.lit("pivot"), "id"), PIVOTS * F.col("parts")) == 0
    links = compared(keyed.join(sizes, "key").withColumn("group", F.col("id")), whole | pivot, F.lit(1), F.when(whole, 0).otherwise(F.col("parts")))
    common = sizes.where(~whole).select("key")
    if common.isEmpty():
        return links
    groups = connected_components(links).select(F.col("node").alias("id"), "component")
    rows = keyed.join(common, "key").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    shares = write_once(rows.groupBy("key", "group").agg(F.sum(amount).alias("share")), "blocks/shares")
    left = shares.groupBy("key").agg(F.max_by("group", F.struct("share", "group")).alias("largest"), F.max("share").alias("most"), F.sum("share").alias("all"))
    left = write_once(left.where("all > most").select(
        "key", "largest", F.ceil((F.col("all") - F.col("most")) / limit).alias("lone_parts"), F.ceil(F.col("most") / limit).alias("parts")), "blocks/left")
    rest = compared(rows.join(left, "key"), F.col("group") != F.col("largest"), F.col("lone_parts"), F.col("parts"))
    return links.unionByName(rest)


def whole_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """(rows, block number of each row) with no block cut in two, from sorted batches."""
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        keys = frame[BLOCK_KEYS].to_numpy()
        start = int((keys != keys[-1]).any(axis=1).nonzero()[0].max(initial=-1)) + 1
        if start or (rest and (rest[-1][BLOCK_KEYS].to_numpy()[-1] != keys[-1]).any()):
            ready = pd.concat([*rest, frame[:start]], ignore_index=True)
            yield ready, _numbers(ready)
            rest = []
        rest.append(frame[start:])
    if rest:
        ready = pd.concat(rest, ignore_index=True)
        yield ready, _numbers(ready)


def _numbers(frame: pd.DataFrame) -> np.ndarray:
    keys = frame[BLOCK_KEYS].to_numpy()
    return np.cumsum(np.append(False, (keys[1:] != keys[:-1]).any(axis=1)))


def short_pairs(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j), i < j, of rows in the same block, a bounded number at a time."""
    ends = np.searchsorted(block, block, side="right")
    after = ends - np.arange(len(block)) - 1
    upto = np.cumsum(after)
    start = 0
    while start < len(block):
        base = upto[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(upto, base + PAIRS_AT_ONCE, side="right")))
        rows = np.arange(start, stop)
        yield np.repeat(rows, after[rows]), ragged(rows + 1, after[rows])
        start = stop


def spanning_links(block: np.ndarray, test: Test, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) that pass ``test`` and connect whatever all passing pairs of a block connect.

    ``block`` numbers the blocks in order. Rows of the same ``group`` count as
    connected from the start. Long blocks compare whole rows with all rows not yet
    connected to them, so a block of near copies takes few passes.
    """
    group = np.arange(len(block)) if group is None else group
    sizes = np.bincount(block)[block]
    short = np.flatnonzero(sizes <= SHORT_RUN)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, j in short_pairs(block[short]):
        i, j = short[i], short[j]
        apart = group[i] != group[j]
        i, j = i[apart], j[apart]
        passed = test(i, j)
        left.append(i[passed])
        right.append(j[passed])
    long = np.flatnonzero(sizes > SHORT_RUN)
    for rows in np.split(long, np.flatnonzero(np.diff(block[long])) + 1) if len(long) else []:
        i, j = _span(rows, test, group[rows])
        left.append(i)
        right.append(j)
    return np.concatenate(left), np.concatenate(right)


def _span(rows: np.ndarray, test: Test, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    label, compared = np.unique(group, return_inverse=True)[1], np.zeros(len(rows), bool)
    reached = np.bincount(label)[label] > 1
    left, right = [], []

    def connect(k: int) -> None:
        others = np.flatnonzero((label != label[k]) & ~compared)
        hits = others[test(np.full(len(others), rows[k]), rows[others])]
        compared[k] = True
        if len(hits):
            _, first = np.unique(label[hits], return_index=True)  # one link for each group that is joined
            left.append(np.full(len(first), rows[k]))
            right.append(rows[hits[first]])
            label[np.isin(label, label[hits])] = label[k]
            reached[hits] = True

    for k in range(len(rows)):
        if not reached[k]:
            connect(k)
    # Two rows reached from different starts may still link; the largest group needs no search of its own.
    largest = np.bincount(label).argmax()
    for k in np.flatnonzero(~compared & (label != largest)):
        if label[k] != largest:
            connect(k)
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2
