"""Packed token matrices: best-fit-decreasing packing with a segment tree over free room.

Token ids are dealt evenly over tasks, each of which packs its own share: pieces
are taken longest first, and a segment tree over the amounts of free room finds
the fullest sequence that still takes a piece. Every sequence becomes one matrix
row of ids with the cumulative lengths of its segments and the places where
positions start again at zero.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import write_once
from .pattern_packing import CAPACITY, token_pieces

#: Tokens that one task packs; at four bytes each at most they bound its memory.
TASK_TOKENS = 4_000_000

PACKED = T.StructType([
    T.StructField("sequence_id", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("segment_lengths", T.ArrayType(T.IntegerType())),
    T.StructField("position_resets", T.ArrayType(T.IntegerType())),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("pieces", T.ArrayType(T.IntegerType())),
    T.StructField("starts", T.ArrayType(T.LongType())),
])


class RoomTree:
    """Open sequences by free room; finds the least room that is enough in a walk up and down the tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """(room, sequence) of the fullest open sequence with at least ``length`` free, removed from the tree."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: everything above its parent lies further right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the lengths that share each sequence."""
    tree, sequences = RoomTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = tree.take(lengths[i])
        room, at = found or (capacity, len(sequences))
        if found is None:
            sequences.append([])
        sequences[at].append(i)
        if room > lengths[i]:
            tree.add(room - lengths[i], at)
    return sequences


def write_packed(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Tokenize, pack and write the documents; returns the written matrix rows.

    ``ids`` holds one row of little-endian unsigned ids, of 16 bits where the
    vocabulary allows and else of 32, as long as its segments together (``capacity``
    at most); ``segment_lengths`` are cumulative
    and start at 0; ``position_resets`` names where a new segment begins. Longer
    documents are cut into pieces and lose nothing. NULL and empty texts are a
    single end token; repeated rows are all written; an empty table writes no rows.
    """
    pieces = write_once(token_pieces(docs, vocabulary, capacity, end_id, with_ids=True), "token-output/pieces")
    total = pieces.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(1, -(-total // TASK_TOKENS))
    width = capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        docs_, numbers, starts, lengths, ids = (table.column(n).to_pylist() for n in ("doc_id", "piece", "start", "length", "ids"))
        first, rows = TaskContext.get().partitionId() << 32, []
        sequences = best_fit_decreasing(lengths, width)
        for k, members in enumerate(sequences):
            ends = np.cumsum([lengths[i] for i in members]).tolist()
            rows.append((first + k, b"".join(ids[i] for i in members), [0, *ends], [0, *ends[:-1]],
                         [docs_[i] for i in members], [numbers[i] for i in members], [starts[i] for i in members]))
            if len(rows) == 512 or k + 1 == len(sequences):
                kinds = (pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()),
                         pa.list_(pa.int32()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], PACKED.fieldNames())
                rows = []

    dealt = pieces.drop("ids_crc32").repartition(tasks, F.xxhash64("doc_id", "piece"))
    return write_once(dealt.mapInArrow(pack, PACKED), "token-output/packed")


def read_segments(packed: DataFrame) -> DataFrame:
    """One row per piece, read back from the matrix rows: its place and the checksum of its ids there."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 5)

    def run(batches):
        for batch in batches:
            rows = []
            for sequence, raw, ends, _, docs, pieces, starts in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.frombuffer(raw, f"<u{len(raw) // ends[-1]}").astype("<u4")
                rows += [(doc, piece, start, to - at, zlib.crc32(ids[at:to].tobytes()), sequence, at)
                         for doc, piece, start, at, to in zip(docs, pieces, starts, ends, ends[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return packed.select(*PACKED.fieldNames()).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
