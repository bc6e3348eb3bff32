"""Pack documents into fixed-length sequences by patterns fitted to the length histogram.

Few-document length patterns that fill a sequence are enumerated over coarse
length classes; non-negative least squares finds how often to repeat each one so
that together they use up the histogram. Repeat counts are rounded down, real
lengths are dealt to the patterns, and what is left is packed best fit first into
the gaps. All of this works on the histogram, whose size depends on the sequence
length and not on the number of documents. Documents then find their place by
their rank among those of the same length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import row_index
from ..session import write_once
from .bpe import coder

CAPACITY = 4096
#: Length classes per sequence and documents per enumerated pattern.
CLASSES, PATTERN_DOCS = 256, 3
#: Documents below this share of a sequence are left to fill gaps.
FILLER_SHARE = 8


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 1, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]) of every document's tokens, ``end_id`` appended.

    Documents of more than ``capacity`` tokens are cut into pieces of that length,
    the last one shorter; nothing is lost. A NULL text is an empty document: its
    only token is ``end_id``. The checksum is that of little-endian unsigned 32-bit
    ids; ``ids`` holds them in 16 bits each where the vocabulary allows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("ids", pa.binary())][:6 if with_ids else 5]

    def run(batches):
        bpe = coder(shared.value)
        narrow = "<u2" if max(bpe.size - 1, end_id) < 1 << 16 else "<u4"
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), bpe.encode(batch.column(1).to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    stored = part.astype(narrow).tobytes() if with_ids else b""
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), stored)[:len(fields)])
                if with_ids and len(rows) >= 4096:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")).mapInArrow(run, schema)


def fill_patterns(classes: int, most: int, least: int = 1) -> list[tuple[int, ...]]:
    """Every non-increasing tuple of 2 to ``most`` class sizes from ``least`` up that sums to ``classes``."""
    def grow(left: int, largest: int, slots: int):
        if left == 0:
            yield ()
        elif slots:
            for part in range(min(left, largest), least - 1, -1):
                if part * slots >= left:
                    yield from ((part, *rest) for rest in grow(left - part, part, slots - 1))
    return [p for p in grow(classes, classes - 1, most)]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 500) -> np.ndarray:
    """x >= 0 that minimises |ax - b|, by growing and trimming the set of positive entries."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(rounds):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        used[best] = True
        while True:
            free = np.flatnonzero(used)
            z = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (z > 0).all():
                x[:] = 0
                x[free] = z
                break
            low = z <= 0
            old = x[free]
            step = (old[low] / np.maximum(old[low] - z[low], 1e-300)).min()
            x[free] = old + step * (z - old)
            used[free[(x[free] <= 1e-12) & low]] = False
            x[~used] = 0
    return x


def _longest(counts: list[int], used: list[int], most: int, least: int) -> int:
    """The longest length between ``least`` and ``most`` that still has a document beyond those ``used``; 0 if none."""
    return next((x for x in range(most, least - 1, -1) if counts[x] > used.count(x)), 0)


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """(lengths of one sequence, repeats) that use each length exactly as often as the histogram says.

    A pattern names the classes of its documents; the last document is the longest
    that still fits, so that a sequence is full to the token wherever it can be.
    """
    counts = [histogram.get(length, 0) for length in range(capacity + 1)]
    step = max(1, capacity // CLASSES)
    classes = -(-capacity // step)
    plan = [((capacity,), counts[capacity])] if counts[capacity] else []
    counts[capacity] = 0
    patterns = fill_patterns(classes, PATTERN_DOCS, max(1, classes // FILLER_SHARE))
    matrix = np.zeros((classes, len(patterns)))
    for k, pattern in enumerate(patterns):
        for part in pattern:
            matrix[part - 1, k] += 1
    wanted = np.bincount((np.arange(1, capacity + 1) - 1) // step, counts[1:], classes)
    wanted[:max(1, classes // FILLER_SHARE) - 1] = 0
    repeats = np.floor(non_negative_least_squares(matrix, wanted) + 1e-6).astype(int) if patterns else np.zeros(0, int)
    filled = []
    for k in np.argsort(-repeats, kind="stable").tolist():
        times = int(repeats[k])
        while times > 0:
            taken: list[int] = []
            for part in patterns[k][:-1]:
                taken.append(_longest(counts, taken, part * step, (part - 1) * step + 1))
            taken.append(_longest(counts, taken, capacity - sum(taken), 1) if all(taken) else 0)
            if not all(taken):
                break  # rounded repeats may ask for more than there is
            now = min(times, *(counts[x] // taken.count(x) for x in taken))
            for x in taken:
                counts[x] -= now
            filled.append((tuple(taken), now))
            times -= now
    return plan + best_fit(filled, {x: n for x, n in enumerate(counts) if n}, capacity)


def best_fit(bins: list[tuple[tuple[int, ...], int]], lengths: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Put the remaining lengths, longest first, into the fullest sequences that still take them.

    Sequences with the same room are handled together, as are documents of the
    same length, so the work follows the number of distinct lengths.
    """
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for content, n in bins:
        rooms[capacity - sum(content)].append((content, n))
    order = sorted(rooms)

    def put(content: tuple[int, ...], n: int) -> None:
        room = capacity - sum(content)
        if not rooms[room]:
            at = bisect_left(order, room)
            if at == len(order) or order[at] != room:
                order.insert(at, room)
        rooms[room].append((content, n))

    for length in sorted(lengths, reverse=True):
        left = lengths[length]
        while left:
            at = bisect_left(order, length)
            if at == len(order):
                each = min(capacity // length, left)
                put((length,) * each, left // each)
                left -= left // each * each
                continue
            room = order[at]
            content, n = rooms[room].pop()
            if not rooms[room]:
                order.pop(at)
            each = min(room // length, max(1, left // n))
            used = min(n, left // each)
            if used < n:
                put(content, n - used)
            put(content + (length,) * each, used)
            left -= used * each
    return [x for found in rooms.values() for x in found]


def place_table(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where documents of each length go, by rank: (length, first, each, sequence, offset).

    The documents of a length ranked ``first`` and up go to ``sequence`` and up,
    ``each`` of them side by side from ``offset`` on.
    """
    rows, ranks, sequence = [], Counter(), 0
    for content, n in plan:
        offset = 0
        for length, each in Counter(content).items():
            rows.append((length, ranks[length], each, sequence, offset))
            ranks[length] += each * n
            offset += length * each
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"]).astype("int64").sort_values(
        ["length", "first"], ignore_index=True)


def pack_by_patterns(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and place there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Each
    sequence holds at most ``capacity`` tokens without gaps. Empty and NULL texts
    are packed as one end token; repeated rows are packed each; an empty table
    gives no rows. Only the length histogram (at most ``capacity`` rows) reaches
    the driver, and only the fitted plan goes back.
    """
    # Ranks need a total order: repeated rows are told apart by a number of their own.
    pieces = write_once(token_pieces(docs, vocabulary, capacity).withColumn("row", F.monotonically_increasing_id()),
                        "pattern-packing/pieces")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    table = place_table(plan_packing(histogram, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(table)
    ranked = row_index(pieces, ["row"], ["length"], "rank")

    def place(frames):
        places = shared.value
        span = int(places["first"].max()) + 1 if len(places) else 1
        keys = places["length"].to_numpy() * span + places["first"].to_numpy()
        for f in frames:
            at = np.searchsorted(keys, f["length"].to_numpy() * span + np.minimum(f["rank"].to_numpy(), span - 1), side="right") - 1
            p = places.iloc[at]
            nth, each = f["rank"].to_numpy() - p["first"].to_numpy(), p["each"].to_numpy()
            f["sequence_id"] = p["sequence"].to_numpy() + nth // each
            f["offset"] = p["offset"].to_numpy() + nth % each * f["length"].to_numpy()
            yield f.drop(columns=["rank"])

    return ranked.drop("row").mapInPandas(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
