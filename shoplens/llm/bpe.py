"""Byte-pair encoding and decoding in batched numpy merge rounds.

The vocabulary is a ``tokenizers`` JSON file with a byte-level BPE model, with
or without an end-of-word suffix. All new words of a batch lie in one flat array
of symbols; each round looks up every neighbouring pair among the sorted pair
keys, finds the lowest-ranked pair of each word and merges it everywhere in that
word, until no word has a pair left to merge.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import WordTable, slices, split_words

NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b <= 0xFF]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class BytePairCoder:
    """Encodes whole texts to token ids and back, as the ``tokenizers`` library does with the same file.

    Special tokens written out in a text become their ids, as they do there.
    """

    def __init__(self, vocabulary: str):
        config = json.loads(vocabulary)
        model = config["model"]
        tokens = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.lower = bool(config.get("normalizer"))
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        letters = byte_letters()
        self.of_byte = np.array([tokens[c] for c in letters], np.int64)
        self.of_last_byte = np.array([tokens[c + self.suffix] for c in letters], np.int64)
        self.size = 1 + max(*tokens.values(), *self.added.values(), 0)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        key = np.array([tokens[a] * self.size + tokens[b] for a, b in pairs], np.int64)
        # A pair listed twice keeps its last rank, as a map filled in order would.
        last = len(key) - 1 - np.unique(key[::-1], return_index=True)[1]
        self.keys, self.ranks = key[last], last.astype(np.int64)
        self.merged = np.array([tokens[a + b] for a, b in pairs], np.int64)
        byte_of = {c: b for b, c in enumerate(letters)}
        self.token_bytes = [b""] * self.size
        for token, i in [*tokens.items(), *self.added.items()]:
            self.token_bytes[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.table = WordTable(self.encode_words)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word, all words merged together round by round."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        flat = np.frombuffer(b"".join(raw), np.uint8)
        symbols, word = self.of_byte[flat], np.repeat(np.arange(len(raw)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.of_last_byte[flat[ends]]
        done_symbols, done_words = [], []
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_RANK)
            same = np.flatnonzero(word[1:] == word[:-1])
            key = symbols[same] * self.size + symbols[same + 1]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            rank[same[known]] = self.ranks[at[known]]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            counts = np.diff(np.append(first, len(word)))
            finished = np.repeat(lowest == NO_RANK, counts)
            if finished.any():
                done_symbols.append(symbols[finished])
                done_words.append(word[finished])
            merge = (rank == np.repeat(lowest, counts)) & ~finished
            overlap = np.flatnonzero(merge[1:] & merge[:-1]) + 1
            for i in overlap:  # in runs such as "aaa" the leftmost pair goes first
                merge[i] = not merge[i - 1]
            hit = np.flatnonzero(merge)
            symbols[hit] = self.merged[rank[hit]]
            keep = ~finished
            keep[hit + 1] = False
            symbols, word = symbols[keep], word[keep]
        symbols = np.concatenate([*done_symbols, symbols])
        word = np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        cuts = np.cumsum(np.bincount(word, minlength=len(words)))[:-1]
        return np.split(symbols[order].astype(np.uint32), cuts)

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if self.lower:
            texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
        joined, points, starts, ends, per_text = split_words(texts, leading_space=not self.lower)
        ids, per_word = self.table.ids_of(joined, points, starts, ends)
        upto = np.append(0, np.cumsum(per_word))[np.append(0, np.cumsum(per_text))]
        return ids, np.diff(upto)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text in turn; missing texts count as empty."""
        texts = [t or "" for t in texts]
        for i, j in slices(texts):
            parts, specials = [], []
            for text in texts[i:j]:
                pieces, found = _cut_out(text, self.added)
                parts += pieces
                specials.append(found)
            ids, counts = self._encode_plain(parts)
            split = np.split(ids, np.cumsum(counts)[:-1])
            k = 0
            for found in specials:
                own = split[k:k + len(found) + 1]
                k += len(found) + 1
                if found:
                    own = [own[0], *(x for t, part in zip(found, own[1:]) for x in (np.array([t], np.uint32), part))]
                    yield np.concatenate(own)
                else:
                    yield own[0]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _cut_out(text: str, added: dict[str, int]) -> tuple[list[str], list[int]]:
    """The text without the added tokens it spells out, and their ids."""
    pieces, found = [text], []
    if any(token in text for token in added):
        pieces = []
        while hits := [(at, -len(t), t) for t in added if (at := text.find(t)) >= 0]:
            at, _, token = min(hits)
            pieces.append(text[:at])
            found.append(added[token])
            text = text[at + len(token):]
        pieces.append(text)
    return pieces, found


def read_vocabulary(path: str) -> str:
    """The vocabulary file's content, which then travels to the executors with the job."""
    with open(path, encoding="utf-8") as f:
        return f.read()


_coders: dict[str, BytePairCoder] = {}


def coder(vocabulary: str) -> BytePairCoder:
    """One coder per worker and vocabulary, with the words it has met."""
    if vocabulary not in _coders:
        _coders.clear()
        _coders[vocabulary] = BytePairCoder(vocabulary)
    return _coders[vocabulary]


def encode_and_decode(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns the id column, ``n_tokens``, ``ids_sha256`` (ids as little-endian
    unsigned 32-bit integers), ``decoded_sha256`` and ``exact`` (the decoded text
    is the original one). A NULL text counts as empty; an empty text has no
    tokens. Repeated rows give repeated results. One pass over the rows, without
    a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        bpe = coder(shared.value)
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            rows = []
            for text, ids in zip(texts, bpe.encode(texts)):
                back = bpe.decode(ids)
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(back.encode()).hexdigest(), back == (text or "")))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [keys, *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.bool_())))],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256", "exact"])

    key = F.col(id_column)
    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key.alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, exact boolean"
    ).withColumnRenamed("id", id_column)
