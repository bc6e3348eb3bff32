"""Document operators on small tables made up here, compared with plain Python versions."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoplens.llm import bpe, exact_dedup, language_id, minhash, pattern_packing, quality, sharding, token_output

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, rank long, shard string, grp int"


def _sentence(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: NULL, empty, blank, repeated, long, nearly equal and odd ones."""
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "ne", "su") for b in ("ra", "to", "vi", "", "x'll", "9")]
    base = _sentence(rng, words, 120)
    out = [None, "", "  \n ", "A", "a", "Hello\tWorld\n", "hello\tworld\n", "<|endoftext|> café 🙂 12 ½", base, base.upper(), base + " more",
           _sentence(rng, words, 9000)]
    out += [base.replace(".", f" end {i}.") for i in range(40)] + ["same text"] * 60
    return out + [_sentence(rng, words, rng.randint(1, 300)) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with more columns, some named like those the operators use."""
    rows = [(i, t, "en", None, None, "k", i, "s", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_ids_equal_the_tokenizers_library(texts):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        library, own = Tokenizer.from_file(_vocabulary(name)), bpe.BytePairCoder(bpe.read_vocabulary(_vocabulary(name)))
        for text, ids in zip(texts, own.encode(texts)):
            assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_tokens_decode_to_the_text(docs, empty, texts):
    vocabulary = bpe.read_vocabulary(_vocabulary("byte_bpe_50k.json"))
    got = {r.doc_id: r for r in bpe.encode_and_decode(docs, vocabulary).collect()}
    assert len(got) == len(texts) and all(r.exact for r in got.values())
    assert all(got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts))
    assert bpe.encode_and_decode(empty, vocabulary).count() == 0


def test_exact_duplicates(docs, empty, texts):
    lower = [(t or "").translate(str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)) for t in texts]
    last, size = {t: i for i, t in enumerate(lower)}, Counter(lower)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == [
        (i, last[t], size[t], last[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(lower)]
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(last.values())
    assert exact_dedup.exact_duplicates(empty).count() == 0


def _brute_groups(sets, threshold):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 100 * threshold * len(a | b) and group[i] != group[j]:
                high, low = max(group[i], group[j]), min(group[i], group[j])
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_a_full_comparison(docs, empty, texts):
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in words]
    got = sorted(minhash.near_duplicates(docs, words=4, threshold=0.8).collect())
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.component_id for r in got] == _brute_groups(sets, 0.8)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert minhash.near_duplicates(empty).count() == 0


def test_one_row_stays_of_rows_that_share_an_id_or_have_none(spark):
    """Made-up deliveries: repeated ones, ones without an id, and one id given to two texts."""
    one, two, three = ("alpha beta gamma delta epsilon", "one two three four five six", "red green blue white black")
    rows = [(1, one, "a"), (1, one, "b"), (None, two, "a"), (None, two, "b"), (5, three, "a"), (5, two.upper(), "c"), (7, three, "a"),
            (None, "of its own with no id", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    exact, near = exact_dedup.without_exact_duplicates(docs), minhash.without_near_duplicates(docs, words=3)
    assert exact.columns == near.columns == docs.columns
    found = [sorted((r.text.lower(), r.doc_id) for r in kept.collect()) for kept in (exact, near)]
    assert found[0] == [(one, 1), ("of its own with no id", None), (two, 5), (three, 7)]
    assert found[1] == [(one, 1), ("of its own with no id", None), (two, 5), (three, 5)]


def test_bit_estimates_follow_the_true_similarity():
    rng = np.random.default_rng(1)
    a = np.unique(rng.integers(0, 1 << 63, 2000, np.uint64))
    for share in (0.2, 0.5, 0.8, 0.95):
        b = np.append(a[:int(len(a) * share)], rng.integers(0, 1 << 63, 200, np.uint64))
        true = int(len(a) * share) / (len(a) + 200)
        bits = minhash.pack_low_bits(minhash.signatures([a, b]))
        assert minhash.estimated_similarity(bits[:1], bits[1:])[0] == pytest.approx(true, abs=0.16)


def _first_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), len(rooms))
        rooms[at:at + 1] = [(rooms[at] if at < len(rooms) else capacity) - n]
    return len(rooms)


@pytest.mark.parametrize("pack", ["patterns", "matrices"])
def test_packing_keeps_every_token(docs, empty, texts, pack):
    path = _vocabulary("word_bpe_49k.json")
    vocabulary, library = bpe.read_vocabulary(path), Tokenizer.from_file(path)

    def packed(table):
        if pack == "patterns":
            return pattern_packing.pack_by_patterns(table, vocabulary, capacity=512)
        return token_output.read_segments(token_output.write_packed(table, vocabulary, capacity=512))

    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    rows, filled, seen = packed(docs).collect(), Counter(), Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 512 * r.piece and r.offset == filled[r.sequence_id]
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        filled[r.sequence_id] += r.length
        seen[r.doc_id] += r.length
    assert seen == Counter({i: len(x) for i, x in enumerate(ids)}) and max(filled.values()) <= 512
    assert len(filled) <= _first_fit([n for x in ids for n in ([512] * (len(x) // 512) + [len(x) % 512]) if n], 512)
    assert packed(empty).count() == 0


def test_packing_plan_uses_the_histogram_up():
    rng = random.Random(8)
    for draw in (lambda: rng.randint(1, 4096), lambda: rng.randint(2000, 4096), lambda: 1366, lambda: 1):
        lengths = Counter(draw() for _ in range(3000))
        back = Counter()
        for content, n in pattern_packing.plan_packing(lengths):
            assert sum(content) <= 4096
            back.update({length: n * k for length, k in Counter(content).items()})
        assert back == lengths


def test_shards_are_even_and_keep_copies_together(docs, empty, texts):
    got = sharding.balanced_shards(docs, shards=4).collect()
    counts = Counter(r.shard for r in got)
    assert len(got) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in counts.items())
    # The 60 copies of one text need two shards; by chance they would lie in four.
    assert len({r.shard for r in got if texts[r.doc_id] == "same text"}) <= 3
    assert sharding.balanced_shards(empty, shards=4).count() == 0


def test_language_of_held_out_documents(spark, docs, empty):
    """Four made-up languages in two families, told apart by their syllables."""
    rng, syllables = random.Random(2), {"aa": "ka lo mi", "ab": "ka lo nu", "ba": "sch pfe ürg", "bb": "sch pfe tzo"}
    rows = []
    for i in range(800):
        lang = rng.choice(sorted(syllables))
        parts = syllables[lang].split()
        rows.append((i, " ".join("".join(rng.choices(parts, k=3)) for _ in range(30)), lang if i % 9 else None))
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_language_model(made, made.doc_id % 4 != 2)
    assert sorted(map(sorted, model.families)) == [["aa", "ab"], ["ba", "bb"]]
    got = language_id.predict_language(made, model, ["doc_id", "lang"]).where("lang IS NOT NULL AND doc_id % 4 = 2").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97 and all(0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, model, ["doc_id"]).collect()}
    assert odd[0] == odd[1] == odd[2] == language_id.UNDETERMINED != odd[3]
    nothing = language_id.fit_language_model(empty, empty.doc_id > 0)
    assert {r.lang_pred for r in language_id.predict_language(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_documents_in_unknown_languages_are_rejected(spark):
    """Made-up languages: three with labels, one that no label names, and hexadecimal digits."""
    rng, syllables = random.Random(3), {"aa": "ka lo mi ne", "bb": "sch pfe ürg tzo", "cc": "ing the oun dwa", "zz": "vyx qiq zuj wuv"}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(40))

    known = [(i, text(lang), lang if i % 5 else None) for i, lang in enumerate(rng.choices(["aa", "bb", "cc"], k=600))] + [(600, "Ka.", None)]
    unknown = [(1000 + i, text("zz"), None) for i in range(30)] + [(1100 + i, f"{rng.getrandbits(1600):x}", None) for i in range(30)]
    letterless = [(2000, "12 + 3", None), (2001, None, "aa"), (2002, "", None)]
    docs = spark.createDataFrame(known + unknown + letterless, "doc_id long, text string, lang string").repartition(3)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(601))

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in known + unknown)


def test_quality_of_held_out_documents(spark, docs, empty):
    """Made-up good prose against shouted junk."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(600):
        text = _sentence(rng, ["alpha", "beta", "gamma", "delta", "of", "the"], rng.randint(5, 200))
        good = rng.random() < 0.7
        rows.append((i, text if good else text.upper().replace(" ", "!! ")))
        labels.append((i, int(good) if i % 50 else None))
    stats = quality.describe_quality(spark.createDataFrame(rows, "doc_id long, text string"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    scores = quality.score_quality(stats, quality.fit_quality_model(stats, marks, stats.doc_id % 3 != 1))
    got = scores.join(marks, "doc_id").where("quality IS NOT NULL AND doc_id % 3 = 1").collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in got]) > 0.97
    untaught = quality.fit_quality_model(quality.describe_quality(empty), marks, F.lit(True))
    assert {r.score for r in quality.score_quality(quality.describe_quality(docs), untaught).collect()} == {0.5}


def test_calibrated_quality_never_falls():
    """A thin last step, made up here, lies above a well-known one and must not end up below it."""
    curve = quality.isotonic(np.array([0.2, 0.8, 0.9]), np.array([10, 900, 1]), np.array([1000, 1000, 1]))[1]
    assert (np.diff(curve) >= 0).all() and curve[-1] > 0.89
    rng = np.random.default_rng(3)
    for _ in range(200):
        total = rng.integers(1, rng.integers(2, 400), 30)
        at, share = quality.isotonic(np.arange(30.0), rng.binomial(total, rng.uniform(0, 1, 30)), total)
        assert (np.diff(share) >= 0).all() and (np.diff(at) > 0).all() and 0 < share.min() <= share.max() < 1


def test_texts_whose_chunk_ids_collide_stay_apart(spark, monkeypatch):
    """One identifier for all chunks, made up for the test: only the digests tell texts of equal length apart."""
    found = exact_dedup.recipes
    same_id = lambda c: F.struct(F.lit(1).cast("bigint").alias("chunk_id"), c["digest"].alias("digest"))
    monkeypatch.setattr(exact_dedup, "recipes", lambda *a: found(*a).withColumn("chunks", F.transform("chunks", same_id)))
    docs = spark.createDataFrame([(1, "ab"), (2, "AB"), (3, "cd"), (4, None), (5, "")], "doc_id bigint, text string")
    kept = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert kept == {1: (2, 2), 2: (2, 2), 3: (3, 1), 4: (5, 2), 5: (5, 2)}


def test_documents_without_an_id(spark):
    """Every operator gives such a row back, with no id, and leaves the other rows as they are."""
    docs = spark.createDataFrame([(None, "one two three four five six", None), (1, "one two three four five six", "en"), (None, None, "en"),
                                  (2, None, None)], "doc_id long, text string, lang string")
    vocabulary = bpe.read_vocabulary(_vocabulary("word_bpe_49k.json"))
    stats = quality.describe_quality(docs)
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1)], "doc_id long, quality int")
    results = [
        bpe.encode_and_decode(docs, vocabulary), exact_dedup.exact_duplicates(docs), minhash.near_duplicates(docs),
        pattern_packing.pack_by_patterns(docs, vocabulary), token_output.read_segments(token_output.write_packed(docs, vocabulary)),
        sharding.balanced_shards(docs, shards=2), quality.score_quality(stats, quality.fit_quality_model(stats, labels, F.lit(True))),
        language_id.predict_language(docs, language_id.fit_language_model(docs, F.lit(True)), ["doc_id"]),
    ]
    for found in results:
        assert Counter(r.doc_id for r in found.collect()) == {None: 2, 1: 1, 2: 1}
