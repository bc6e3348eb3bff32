"""Find stretches of a text that repeat with a fixed period, by dynamic programming along diagonals.

A stretch with period q is a diagonal of the text's self-comparison: words match
those q places earlier. Walking through a text, each earlier occurrence of the
current words lengthens the match at its lag, and a match that ends and was long
enough is emitted as a run at once.

A run repeats at least four times, so a match at lag q is at least 3q words long.
Lags from B to 2B - 1 therefore look for earlier occurrences of whole blocks of B
words, and lengths grow by a block at a time; the ends are then found to the
word. That keeps the work near n log n however common a word is.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mixed, slices

#: A run is at least this long, in words and in periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Comparisons made at a time.
CELLS = 1 << 21
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _earlier_blocks(names: np.ndarray, ends: np.ndarray, first: np.ndarray, lags: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """(lag, start, end) of matches that last two blocks or more, cut to whole blocks.

    ``names`` tells the block that ends at each word, ``ends`` lists the ends of
    the texts' own blocks in order and ``first`` the first word of their texts.
    """
    at = ends - lags[:, None]
    same = at - first >= size - 1
    same &= names[np.maximum(at, 0)] == names[ends]
    # The first block of a text has none before it, so matches never run on into the next text or lag.
    flat = np.append(same.ravel(), False)
    begins, stops = np.flatnonzero(flat[1:] & ~flat[:-1]) + 1, np.flatnonzero(flat[:-1] & ~flat[1:])
    long = stops > begins
    begins, stops = begins[long], stops[long]
    return lags[begins // len(ends)], ends[begins % len(ends)] - size + 1, ends[stops % len(ends)] + 1


def find_runs(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and period.

    ``words`` are 64-bit names of the words of many texts, one text after
    another; starts count from the first word of all. ``counts`` are the texts'
    word counts.
    """
    offsets, names, found = np.cumsum(counts) - counts, [words], []
    size = 1
    while (own := np.flatnonzero(counts >= max(LEAST_WORDS, LEAST_PERIODS * size))).size:
        blocks = counts[own] // size
        first = np.repeat(offsets[own], blocks)
        ends = first + (np.arange(len(first)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + 1) * size - 1
        stop = np.repeat(offsets[own] + counts[own], blocks)
        most = min(2 * size - 1, int(counts.max()) // LEAST_PERIODS)
        step = max(1, CELLS // len(ends))
        for low in range(size, most + 1, step):
            lag, start, end = _earlier_blocks(names[-1], ends, first, np.arange(low, min(most + 1, low + step)), size)
            if not len(lag):
                continue
            block = np.searchsorted(ends, start)
            text_start, text_end = first[block], stop[block]
            for part, name in zip((1 << k for k in range(len(names) - 2, -1, -1)), names[-2::-1]):
                last = np.minimum(end + part, text_end) - 1
                end = end + part * ((end + part <= text_end) & (name[last] == name[last - lag]))
                before = start - 1
                fits = before - lag - part + 1 >= text_start
                start = start - part * (fits & (name[before] == name[np.maximum(before - lag, 0)]))
            found.append((start - lag, end - start + lag, lag))
        following = np.zeros_like(words)
        following[size:] = mixed(names[-1][:-size] * np.uint64(0x9E3779B97F4A7C15) + names[-1][size:])
        names.append(following)
        size *= 2
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = (np.concatenate(c) for c in zip(*found))
    enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[enough], length[enough], period[enough]
    # A stretch with period q also has the periods 2q, 3q, ...; the smallest one names the run.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    order = np.flatnonzero(new)[np.lexsort((period[new], start[new]))]
    return start[order], length[order], period[order]


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) of every text.

    Words are what ASCII white space separates, numbered from 0. A run is a
    stretch of at least six words and four periods that no neighbouring word
    extends; ``runs`` lists start, length and smallest period, by start and
    period. ``collapsed`` is the text with only the first period of every run,
    its words joined by one space.

    NULL, empty and blank texts have no words, no runs and an empty ``collapsed``.
    Repeated rows and rows without an id are each handled by themselves; an empty
    table gives no rows. Texts are taken whole; a very long one needs about
    8 bytes for each word and doubling of the period.
    """
    def run(batches):
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for i, j in slices(texts):
                split = [t.encode().split() for t in texts[i:j]]
                counts = np.fromiter(map(len, split), np.int64, len(split))
                words = np.fromiter((hash(w) for own in split for w in own), np.int64, counts.sum()).view(np.uint64)
                start, length, period = find_runs(words, counts)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                kept, offsets = np.cumsum(edges)[:-1] == 0, np.append(0, np.cumsum(counts))
                upto = np.searchsorted(start, offsets)
                texts_with_runs = set(np.flatnonzero(np.diff(upto)).tolist())
                collapsed = [b" ".join(compress(own, kept[offsets[k]:offsets[k + 1]].tolist()) if k in texts_with_runs else own).decode()
                             for k, own in enumerate(split)]
                own_start = start - np.repeat(offsets[:-1], np.diff(upto))
                runs = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(c, pa.int64()) for c in (own_start, length, period)], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [ids[i:j], pa.array(counts), runs, pa.array(collapsed, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, f"doc_id bigint, n_words bigint, runs {RUNS}, collapsed string")
