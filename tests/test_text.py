"""Text cleaning, tokens and lexicon scoring against plain Python versions of the rules."""

import math
import random

import pytest
from shoplens.functions.text import clean_text, word_tokens
from shoplens.operators import text as tx

# A made-up word list for the tests.
WORDS = [
    ("the", "stop", None, None), ("is", "stop", None, None), ("so", "stop", None, None),
    ("so", "booster", None, None), ("very", "booster", None, None), ("slightly", "dampener", None, None),
    ("not", "negator", None, None), ("never", "negator", None, None),
    ("good", "lexicon", 1.9, None), ("bad", "lexicon", -2.5, None), ("love", "lexicon", 3.2, None),
    ("dresses", "lemma", None, "dress"), ("loved", "lemma", None, "love"),
]


@pytest.fixture(scope="module")
def words(spark):
    df = spark.createDataFrame(WORDS, "word string, kind string, valence double, lemma string")
    return tx.Dictionary.from_word_lists(df)


def test_clean_text_examples_and_idempotence(spark):
    rows = [("ok.Go",), ("Ça VA 10/10 😀 don't",), ("  Tabs\tand\nlines ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(clean_text("t").alias("c"))
    once = [r.c for r in df.collect()]
    assert once[0] == "okgo"
    assert once[1] == "a va   dont"
    assert once[2] == "  tabs\tand\nlines "
    assert once[3] == "" and once[4] is None
    again = [r.c for r in df.select(clean_text("c").alias("c")).collect()]
    assert again == once


def test_clean_text_keeps_only_ascii_letters_and_white_space(spark):
    letters, spaces = "abcdefghijklmnopqrstuvwxyz", " \t\n\x0b\f\r"
    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    others = "".join(c for c in every if not (c.isascii() and (c.isalpha() or c in spaces)))
    df = spark.createDataFrame([(spaces + letters + letters.upper(),), (others,)], "t string")
    kept, dropped = [r.c for r in df.select(clean_text("t").alias("c")).collect()]
    assert kept == spaces + letters + letters
    assert set(dropped) <= {"i", "k"}  # the Turkish capital I and the Kelvin sign are 'i' and 'k' in lower case


def test_word_tokens_split_contractions(spark):
    df = spark.createDataFrame([("i cannot  wanna gonna go",)], "t string")
    assert df.select(word_tokens("t").alias("w")).first().w == ["i", "can", "not", "wan", "na", "gon", "na", "go"]
    odd = spark.createDataFrame([("",), (" \n ",), (None,), ("cannots",)], "t string")
    assert [r.w for r in odd.select(word_tokens("t").alias("w")).collect()] == [[], [], None, ["cannots"]]


def test_texts_are_processed_without_any_listed_word(spark):
    none = tx.Dictionary.from_word_lists(spark.createDataFrame([], "word string, kind string, valence double, lemma string"))
    df = tx.preprocess(spark.createDataFrame([("so good",), ("",), (None,)], "t string"), "t", none)
    got = tx.sentiment_score(df, "tokens", none).select("processed_text", "tokens", "sentiment_score").collect()
    assert [tuple(r) for r in got] == [("so good", ["so", "good"], 0.0), ("", [], None), (None, None, None)]


def _score(tokens, table):
    valence = {w: v for w, k, v, _ in table if k == "lexicon"}
    boost = {w for w, k, _, _ in table if k == "booster"}
    damp = {w for w, k, _, _ in table if k == "dampener"}
    neg = {w for w, k, _, _ in table if k == "negator"}
    if not tokens:
        return None
    s = 0.0
    for i, t in enumerate(tokens):
        if t not in valence:
            continue
        v = valence[t]
        for d, scale in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            if i - d < 0:
                break
            p = tokens[i - d]
            if p in valence:
                continue
            step = 0.293 * (-1.0 if v < 0 else 1.0) * scale
            if p in boost:
                v += step
            if p in damp:
                v -= step
            if p in neg:
                v *= -0.74
        s += v
    return round(s / math.sqrt(s * s + 15), 4)


def test_scores_match_the_rules(spark, words):
    vocab = ["good", "bad", "love", "not", "never", "very", "so", "slightly", "dress", "fit", "top"]
    rng = random.Random(1)
    docs = [[rng.choice(vocab) for _ in range(rng.randint(0, 9))] for _ in range(300)]
    docs += [["not", "very", "good"], ["good", "not"], ["bad", "bad", "good"], []]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, tokens array<string>")
    got = {r.id: r.sentiment_score for r in tx.sentiment_score(df, "tokens", words).collect()}
    for i, d in enumerate(docs):
        expected = _score(d, WORDS)
        if expected is None:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(expected, abs=1e-4)


def test_only_listed_words_have_attributes(spark, words):
    df = spark.createDataFrame([(["the", "good", "dress", None, "not"],), ([],), (None,)], "tokens array<string>")
    got = [r.a for r in words.annotate(df, "tokens", "a", ("valence", "negator")).collect()]
    assert [a and a.asDict() for a in got[0]] == [
        None, {"valence": dict((w, v) for w, k, v, _ in WORDS if k == "lexicon")["good"], "negator": False}, None, None,
        {"valence": None, "negator": True}]
    assert got[1] == [] and got[2] is None


def test_the_contrasting_word_is_searched_once_a_sentence(spark, words):
    docs = [["good", "but", "bad"], ["good", "bad"], ["dress", None], [], None]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id int, tokens array<string>")
    scored = tx.sentiment_score(df, "tokens", words, "score", contrast="but", digits=None)
    valence = {w: v for w, k, v, _ in WORDS if k == "lexicon"}
    sums = [0.5 * valence["good"] + 1.5 * valence["bad"], valence["good"] + valence["bad"], 0.0]
    got = {r.id: r.score for r in scored.collect()}
    assert [got[i] for i in range(3)] == pytest.approx([s / math.sqrt(s * s + 15) for s in sums])
    assert got[3] is None and got[4] is None
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("array_position") == 1


def test_a_large_word_list_gives_the_same_texts(spark, words):
    many = WORDS + [(f"filler{i}", "lemma", None, f"base{i}") for i in range(21_000)]
    large = tx.Dictionary.from_word_lists(spark.createDataFrame(many, "word string, kind string, valence double, lemma string"))
    texts = spark.createDataFrame(
        [(1, "the dresses is so good"), (2, ""), (3, "not loved at all"), (4, "the the the")], "id int, t string"
    )
    a = {r.id: (r.processed_text, r.tokens) for r in tx.preprocess(texts, "t", words).collect()}
    b = {r.id: (r.processed_text, r.tokens) for r in tx.preprocess(texts, "t", large).collect()}
    assert a == b
    assert a[1] == ("dress good", ["dress", "good"])
    assert a[2] == ("", []) and a[4] == ("", [])
    assert a[3] == ("not love at all", ["not", "love", "at", "all"])


def test_categories(spark):
    df = spark.createDataFrame([(0.21,), (0.2,), (-0.2,), (-0.2001,), (None,)], "s double")
    got = [r.c for r in df.select(tx.sentiment_category("s").alias("c")).collect()]
    assert got == ["Positive", "Neutral", "Neutral", "Negative", "Neutral"]


def test_term_counts_need_no_shuffle(spark):
    docs = {1: ["b", "a", "b", ""], 2: [], 3: ["a"], 4: ["c", "c", "c"], 5: None}
    df = spark.createDataFrame(list(docs.items()), "id int, tokens array<string>")
    counts = tx.term_frequencies(df, "id", "tokens")
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 2), (3, "a", 1), (4, "c", 3)]
    assert "Exchange" not in counts._jdf.queryExecution().toString()
