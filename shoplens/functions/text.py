"""Column functions for review text. All are native Spark expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import if_else

# Every character other than ASCII letters and ASCII white space (space, tab, line feed,
# vertical tab, form feed, carriage return). Named classes are looked up in a table; a mix of
# ranges and single characters takes Java many times longer for each character.
NON_LETTER_PATTERN = r"[^\p{Alpha}\s]"
WHITESPACE_PATTERN = "[ \\t\\n\\x0B\\f\\r]+"

# Contractions the word tokenizer splits into two tokens, as (word, first part, second part).
SPLIT_CONTRACTIONS = [
    ("cannot", "can", "not"),
    ("gimme", "gim", "me"),
    ("gonna", "gon", "na"),
    ("gotta", "got", "ta"),
    ("lemme", "lem", "me"),
    ("wanna", "wan", "na"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_text(c: Column | str) -> Column:
    """Text that equals any other spelling of it: comparisons, joins and groups ignore case and accents.

    White space is dropped at the ends, and any run of it inside is one space.
    """
    return F.collate(F.trim(F.regexp_replace(_col(c), "(?U)\\s+", " ")), "UNICODE_CI_AI")


def lowercase(c: Column | str) -> Column:
    return F.lower(_col(c))


def letters_only(c: Column | str) -> Column:
    """Delete everything but ASCII letters and white space: 'ok.Go' becomes 'okGo'."""
    return F.regexp_replace(_col(c), NON_LETTER_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """Lower-case (Unicode rules), then keep only ASCII letters and white space."""
    return letters_only(lowercase(c))


def split_words(c: Column | str) -> Column:
    """Split on runs of white space, dropping empty pieces; '' gives an empty array."""
    return F.filter(F.split(_col(c), WHITESPACE_PATTERN), lambda w: w != "")


def split_on_space(c: Column | str) -> Column:
    """Split on single spaces; an empty string gives an empty array."""
    c = _col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def join_words(tokens: Column | str) -> Column:
    return F.array_join(_col(tokens), " ")


def word_tokens(c: Column | str) -> Column:
    """Word tokens of cleaned text: white-space split, with contractions split in two."""
    whole = [w for w, _, _ in SPLIT_CONTRACTIONS]
    parts = F.create_map(*[x for w, a, b in SPLIT_CONTRACTIONS for x in (F.lit(w), F.array(F.lit(a), F.lit(b)))])
    return F.flatten(F.transform(split_words(c), lambda w: if_else(w.isin(whole), F.try_element_at(parts, w), F.array(w))))
