"""Split many texts into words at once and keep token ids per distinct word.

Texts are joined into one array of code points; character classes and class
changes give every word boundary without a regular expression per text. A word
is looked up by a 64-bit hash of its code points, so a tokenizer only sees words
that a worker has not met before.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Code points handled at a time; bounds the memory of a task whatever the batch.
SLICE_CHARS = 1 << 20
#: Distinct words kept per worker before the table starts afresh.
TABLE_WORDS = 1_500_000

_tables: dict[str, np.ndarray] = {}


def char_classes() -> np.ndarray:
    """Class of every code point, as the tokenizers library sees it.

    Python's own Unicode tables may be older than the library's, so characters
    they don't know yet are asked of the library.
    """
    if "class" not in _tables:
        every = "".join(map(chr, [*range(0xD800), *[0] * 0x800, *range(0xE000, 0x110000)]))
        table = np.zeros(0x110000, np.uint8)
        for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
            for found in regex.finditer(pattern + "+", every):
                table[found.start():found.end()] = kind
            new = [i for i in np.flatnonzero(table == kind).tolist() if unicodedata.category(chr(i)) == "Cn"]
            table[new] = OTHER
            asked = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str("".join(map(chr, new)))
            table[[ord(c) for c, _ in asked]] = kind
        _tables["class"] = table
    return _tables["class"]


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """(from, to) of runs of texts with about ``limit`` characters each; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions starts[i] .. starts[i] + lengths[i] - 1 for every i, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _contractions(points: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions inside letter runs where a contraction such as 're ends; ``starts`` loses the run it swallows.

    ``first`` marks single apostrophes at which a word begins.
    """
    at = np.flatnonzero(first)
    at = at[at + 1 < len(starts)]
    at = at[starts[at + 1] == ends[at]]
    cuts, swallowed = [], []
    for suffix in CONTRACTIONS:
        begin = starts[at + 1]
        fits = ends[at + 1] - begin >= len(suffix)
        for i, ch in enumerate(suffix):
            fits[fits] &= points[begin[fits] + i] == ord(ch)
        hit = at[fits] + 1
        swallowed.append(hit)
        cuts.append((starts[hit] + len(suffix))[ends[hit] > starts[hit] + len(suffix)])
        at = at[~fits]
    keep = np.ones(len(starts), bool)
    keep[np.concatenate(swallowed)] = False
    return np.concatenate([starts[keep], *cuts])


def split_words(texts: list[str], leading_space: bool) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(joined text, its code points, word starts, word ends, words of each text).

    With ``leading_space`` white space is kept, and one blank joins the word it
    precedes: ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    Without it white space is dropped and every digit is a word of its own:
    ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+``.
    """
    joined = "".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    if not len(points):
        none = np.zeros(0, np.int64)
        return joined, points, none, none, np.zeros(len(texts), np.int64)
    kind = char_classes()[points]
    change = np.ones(len(points), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[text_ends[:-1][text_ends[:-1] < len(points)]] = True
    if not leading_space:
        change |= kind == NUMBER
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(points))
    kinds = kind[starts]
    single = (points[starts] == ord("'")) & (ends - starts == 1)
    text_start = np.zeros(len(points) + 1, bool)
    text_start[text_ends] = True
    follows = np.append(kinds[1:] == LETTER, False) & ~text_start[ends]
    if not leading_space:
        starts = _contractions(points, starts, ends, single & follows)
    else:
        # A white-space run before a word gives its last character away: to the word if it is a blank.
        gives = (kinds == SPACE) & ~text_start[ends]
        blank = gives & (points[ends - 1] == ord(" "))
        joined_on = np.append(False, blank[:-1])
        longer = gives & (ends - starts > 1)
        own = _contractions(points, starts, ends, single & follows & ~joined_on)
        taken = np.zeros(len(points), bool)
        taken[own] = True
        taken[ends[blank]] = False
        taken[starts[gives & ~longer]] = True
        taken[ends[longer] - 1] = True
        starts = np.flatnonzero(taken)
        return joined, points, starts, np.append(starts[1:], len(points)), _per_text(starts, text_ends)
    starts = np.sort(starts)
    ends = np.append(starts[1:], len(points))
    words = kind[starts] != SPACE
    starts, ends = starts[words], ends[words]
    return joined, points, starts, ends, _per_text(starts, text_ends)


def _per_text(starts: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(starts, text_ends), prepend=0)


def _powers(n: int) -> np.ndarray:
    if len(_tables.get("powers", ())) < n:
        with np.errstate(over="ignore"):
            _tables["powers"] = np.cumprod(np.full(max(n, 4096), 0x9E3779B97F4A7C15 | 1, np.uint64))
    return _tables["powers"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def word_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the symbols of each word; words must not overlap and stand in order."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    total = int(first[-1] + lengths[-1])
    inside = np.arange(total) + np.repeat(starts - first, lengths) if total < ends[-1] - starts[0] else slice(starts[0], ends[-1])
    place = np.arange(total) - np.repeat(first, lengths)
    hashes = mixed(np.add.reduceat((symbols[inside] + np.uint64(1)) * _powers(int(lengths.max()))[place], first))
    return np.maximum(hashes, np.uint64(1))  # 0 marks a free slot in WordIndex


class WordIndex:
    """Open-addressing table from 64-bit word hashes to row numbers, probed for many words at once."""

    def __init__(self, capacity: int):
        size = 1 << int(np.ceil(np.log2(2.5 * capacity)))
        self.capacity = capacity
        self.mask, self.keys, self.rows = np.uint64(size - 1), np.zeros(size, np.uint64), np.zeros(size, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, -1 where it is not in the table."""
        rows = np.full(len(hashes), -1, np.int64)
        left, slot = None, hashes & self.mask
        while len(slot):
            keys, wanted = self.keys[slot], hashes if left is None else hashes[left]
            hit = keys == wanted
            at = np.flatnonzero(hit)
            rows[at if left is None else left[at]] = self.rows[slot[at]]
            further = np.flatnonzero(~hit & (keys != 0))
            left = further if left is None else left[further]
            slot = (slot[further] + np.uint64(1)) & self.mask
        return rows

    def add(self, hashes: np.ndarray, first_row: int) -> None:
        """Enter distinct hashes that are not in the table yet under consecutive rows."""
        rows, slot = np.arange(first_row, first_row + len(hashes)), hashes & self.mask
        while len(hashes):
            free = np.flatnonzero(self.keys[slot] == 0)
            self.keys[slot[free]] = hashes[free]
            placed = self.keys[slot] == hashes
            self.rows[slot[placed]] = rows[placed]
            hashes, rows, slot = hashes[~placed], rows[~placed], (slot[~placed] + np.uint64(1)) & self.mask


class WordTable:
    """Token ids of every distinct word met so far; ``encode`` gives the ids of a list of new words."""

    def __init__(self, encode: Callable[[list[str]], list[np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.index = WordIndex(TABLE_WORDS)
        self.known = np.zeros(0, np.uint64)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def ids_of(self, joined: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words one after another, ids per word)."""
        if len(self.known) > TABLE_WORDS:
            self.clear()
        hashes = word_hashes(points, starts, ends)
        rows = self.index.get(hashes)
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[at]
            found = self.encode([joined[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            base = len(self.lengths)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, *found]).astype(np.uint32, copy=False)
            self.known = np.concatenate([self.known, new])
            if len(self.known) > self.index.capacity:
                self.index = WordIndex(2 * len(self.known))
                self.index.add(self.known, 0)
            else:
                self.index.add(new, base)
            rows[missing] = base + back
        per_word = self.lengths[rows]
        return self.ids[ragged(self.starts[rows], per_word)], per_word
