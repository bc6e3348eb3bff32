"""Review jobs on the sf0.01 tables: laws, bounds and plain-Python versions of the rules."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.plans import reviews
from shoplens.sources.schemas import REVIEWS

CONTRACTIONS = {"cannot": ["can", "not"], "gimme": ["gim", "me"], "gonna": ["gon", "na"],
                "gotta": ["got", "ta"], "lemme": ["lem", "me"], "wanna": ["wan", "na"]}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def python_reviews(data_dir):
    """Cleaned reviews and processed tokens computed in plain Python from the same files."""
    raw = pq.read_table(os.path.join(data_dir, "reviews.parquet")).to_pylist()
    words = pq.read_table(os.path.join(data_dir, "word_lists.parquet")).to_pylist()
    stop = {w["word"] for w in words if w["kind"] == "stop"}
    lemma = {w["word"]: w["lemma"] for w in words if w["kind"] == "lemma"}
    seen, clean = set(), {}
    for r in raw:
        key = tuple(sorted((k, str(v)) for k, v in r.items()))
        if key in seen or r["review_text"] is None or r["rating"] is None:
            continue
        seen.add(key)
        text = re.sub(r"[^a-zA-Z \t\n\x0b\f\r]", "", r["review_text"].lower())
        tokens = [p for t in re.split(r"[ \t\n\x0b\f\r]+", text) if t for p in CONTRACTIONS.get(t, [t])]
        processed = [lemma.get(t, t) for t in tokens if t not in stop]
        clean[r["review_id"]] = {**r, "clean": text, "processed": processed}
    return clean, words


def test_preprocess_matches_python(spark, data_dir, python_reviews):
    clean, _ = python_reviews
    got = {r.review_id: (r.processed_text, r.tokens) for r in reviews.preprocess_reviews(spark, data_dir).collect()}
    assert set(got) == set(clean)
    for rid, r in clean.items():
        assert got[rid] == (" ".join(r["processed"]), r["processed"])


def test_word_counts_sum_to_token_total(spark, data_dir, python_reviews):
    clean, _ = python_reviews
    total = sum(len([t for t in re.split(r"[ \t\n\x0b\f\r]+", r["clean"]) if t]) for r in clean.values())
    counts = reviews.review_word_counts(spark, data_dir)
    assert counts.agg(F.sum("occurrences")).first()[0] == total


def test_tfidf_matches_formula(spark, data_dir, python_reviews):
    clean, _ = python_reviews
    n = len(clean)
    df_t = Counter(t for r in clean.values() for t in set(r["processed"]))
    got = reviews.review_tfidf(spark, data_dir).collect()
    expected_rows = sum(len(set(r["processed"])) for r in clean.values())
    assert len(got) == expected_rows
    for row in got[:2000]:
        tc = clean[row.review_id]["processed"].count(row.term)
        assert row.term_count == tc
        assert row.tfidf == pytest.approx(tc * math.log((n + 1) / (df_t[row.term] + 1)))


def test_breakdown_and_crosstab_laws(spark, data_dir):
    shares = reviews.sentiment_breakdown(spark, data_dir).toPandas()
    assert shares["share"].sum() == pytest.approx(1.0)
    cross = reviews.sentiment_rating_crosstab(spark, data_dir).toPandas()
    for _, part in cross.groupby("rating"):
        assert part["share_of_rating"].sum() == pytest.approx(1.0)
    assert cross["review_count"].sum() == shares["review_count"].sum()


def test_correlations_read_nulls_as_zero(spark, data_dir):
    scored = reviews.load_scored(spark, data_dir).select(
        "sentiment_score", "rating", F.trim("recommended_ind").try_cast("int").alias("flag")
    ).toPandas().astype(float).fillna(0.0)
    got = reviews.sentiment_correlations(spark, data_dir).first()
    assert got.corr_rating == pytest.approx(np.corrcoef(scored["sentiment_score"], scored["rating"])[0, 1])
    assert got.corr_recommended == pytest.approx(np.corrcoef(scored["sentiment_score"], scored["flag"])[0, 1])


def test_scatter_bins_are_exact_on_the_rounded_score(spark, data_dir):
    scored = reviews.load_scored(spark, data_dir).select("sentiment_score", "rating").toPandas()
    scored = scored.dropna()
    bins = Counter((math.floor(round(s * 10000) / 1000), int(r)) for s, r in
                   zip(scored["sentiment_score"], scored["rating"]))
    got = reviews.sentiment_scatter(spark, data_dir).where("axis = 'rating'").collect()
    assert {(r.score_bin, r.y): r.review_count for r in got} == dict(bins)


def test_approximate_summaries_within_their_bounds(spark, data_dir, python_reviews):
    clean, _ = python_reviews
    words = Counter(t for r in clean.values() for t in re.split(r"[ \t\n\x0b\f\r]+", r["clean"]) if t)
    total = sum(words.values())
    top = {r.word: r.occurrences for r in reviews.approx_top_words(spark, data_dir).collect()}
    for w, c in words.items():
        if c >= 0.001 * total:
            assert w in top
        if c < 0.0009 * total:
            assert w not in top
    for w, c in top.items():
        assert words[w] - 0.0001 * total <= c <= words[w]
    vocab = {r.department_name: r for r in reviews.approx_vocabulary_size(spark, data_dir).collect()}
    by_dept = {}
    for r in clean.values():
        by_dept.setdefault(r["department_name"], []).append(r)
    for dept, rows in by_dept.items():
        true = len({t for r in rows for t in re.split(r"[ \t\n\x0b\f\r]+", r["clean"]) if t})
        assert vocab[dept].reviews == len(rows)
        assert abs(vocab[dept].distinct_words - true) <= 0.05 * true
    quart = reviews.approx_rating_quantiles(spark, data_dir).collect()
    for q in quart:
        ratings = sorted(r["rating"] for r in by_dept[q.department_name])
        n = len(ratings)
        assert q.n == n
        for value, p in ((q.q1, 0.25), (q.median, 0.5), (q.q3, 0.75)):
            # Ranks are whole positions: compare with the position ceil(p*n) that p*n falls in.
            lo = ratings.index(value) + 1
            hi = n - ratings[::-1].index(value)
            target = max(math.ceil(p * n), 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_topics_and_mixtures(spark, data_dir):
    topics = reviews.review_topics(spark, data_dir).toPandas()
    assert set(topics["topic"]) == set(range(10))
    for _, part in topics.groupby("topic"):
        part = part.sort_values("term_rank")
        assert list(part["term_rank"]) == list(range(1, len(part) + 1))
        assert part["term"].is_unique and (part["weight"] > 0).all()
        assert (np.diff(part["weight"].to_numpy()) <= 1e-12).all()
    mixture = reviews.review_topic_mixture(spark, data_dir).toPandas()
    for dist, dominant in zip(mixture["topic_distribution"], mixture["dominant_topic"]):
        assert len(dist) == 10 and min(dist) >= 0 and abs(sum(dist) - 1) <= 1e-6
        assert dominant == int(np.argmax(dist))


def test_mixtures_read_the_texts_once(spark, data_dir, tmp_path):
    """The texts reach the tokens and nothing after them; every cleaned review still has a mixture."""
    texts = ["Lovely soft dress", "", None, "Poor seams, poor dress", "12345"]  # made up for this test
    rows = [(i, 1, 30, None, text, 4 if i < 20 else None, *[None] * 7) for i, text in enumerate(texts * 5)]
    spark.createDataFrame(rows + rows[:3], REVIEWS).write.parquet(f"{tmp_path}/reviews.parquet")
    spark.read.parquet(f"{data_dir}/word_lists.parquet").write.parquet(f"{tmp_path}/word_lists.parquet")
    found = reviews.review_topic_mixture(spark, str(tmp_path))
    assert "review_text" not in found._jdf.queryExecution().executedPlan().toString()
    mixtures = {r.review_id: r.topic_distribution for r in found.collect()}
    assert found.count() == len(mixtures) and set(mixtures) == {i for i in range(20) if texts[i % 5] is not None}
    assert all(sum(m) == pytest.approx(1) for m in mixtures.values())
    assert mixtures[1] == mixtures[4] == [0.1] * 10


def test_recommendation_classifier_quality(spark, data_dir):
    scored = reviews.recommendation_classifier(spark, data_dir).toPandas()
    assert len(scored) >= 1000
    assert ((scored["prediction"] == 1) == (scored["probability"] >= 0.5)).all()
    pos = scored.loc[scored["label"] == 1, "probability"].to_numpy()
    neg = scored.loc[scored["label"] == 0, "probability"].to_numpy()
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    assert wins / (len(pos) * len(neg)) >= 0.70


def test_top_age_ratings_hazen(spark, data_dir, python_reviews):
    clean, _ = python_reviews
    ages = Counter(r["age"] for r in clean.values())
    top = sorted(ages.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))[:10]
    got = {r.age: r for r in reviews.top_age_ratings(spark, data_dir).collect()}
    assert set(got) == {a for a, _ in top if a is not None}
    for age, row in got.items():
        xs = sorted(r["rating"] for r in clean.values() if r["age"] == age)
        n = len(xs)

        def hazen(p):
            h = n * p + 0.5
            lo, hi = min(max(math.floor(h), 1), n), min(max(math.floor(h) + 1, 1), n)
            frac = 0.0 if h < 1 or h >= n else h - math.floor(h)
            return xs[lo - 1] + frac * (xs[hi - 1] - xs[lo - 1])

        assert (row.n, row.q1, row.median, row.q3) == (n, hazen(0.25), hazen(0.5), hazen(0.75))


def _python_score(tokens, words):
    valence = {w["word"]: w["valence"] for w in words if w["kind"] == "lexicon"}
    kinds = {k: {w["word"] for w in words if w["kind"] == k} for k in ("booster", "dampener", "negator")}
    if not tokens:
        return None
    total = 0.0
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
            if p in kinds["booster"]:
                v += step
            if p in kinds["dampener"]:
                v -= step
            if p in kinds["negator"]:
                v *= -0.74
        total += v
    return round(total / math.sqrt(total * total + 15), 4)


def test_scores_match_python_on_the_feed(spark, data_dir, python_reviews):
    clean, words = python_reviews
    got = {r.review_id: r for r in reviews.score_reviews(spark, data_dir).collect()}
    assert set(got) == set(clean)
    for rid, r in clean.items():
        expected = _python_score(r["processed"], words)
        row = got[rid]
        if expected is None:
            assert row.sentiment_score is None and row.sentiment_category == "Neutral"
        else:
            assert row.sentiment_score == pytest.approx(expected, abs=1e-4)
            category = "Positive" if expected > 0.2 else "Negative" if expected < -0.2 else "Neutral"
            assert row.sentiment_category == category


def test_department_and_item_means_match_python(spark, data_dir, python_reviews):
    clean, _ = python_reviews
    groups = {"department": {}, "item": {}, "month": {}}
    for r in reviews.score_reviews(spark, data_dir).select("review_id", "sentiment_score", "sentiment_category").collect():
        row = clean[r.review_id]
        scored = (r.sentiment_score, row["rating"], r.sentiment_category == "Negative")
        month = row["submitted_at"].date().replace(day=1)
        for kind, key in (("department", row["department_name"]), ("item", row["clothing_id"]),
                          ("month", (row["department_name"], month))):
            groups[kind].setdefault(key, []).append(scored)

    def mean(rows, i):
        values = [r[i] for r in rows if r[i] is not None]
        return pytest.approx(sum(values) / len(values)) if values else None

    trend = reviews.department_summary(spark, data_dir).collect()
    rows = groups["department"]["Trend"]
    assert [tuple(r) for r in trend] == [("Trend", mean(rows, 0), mean(rows, 1))]
    assert reviews.department_summary(spark, data_dir, "trend").count() == 0
    items = {r.clothing_id: tuple(r)[1:] for r in reviews.item_sentiment_summary(spark, data_dir).collect()}
    assert items == {k: (len(v), mean(v, 1), mean(v, 0), mean(v, 2)) for k, v in groups["item"].items()}
    months = {(r.department_name, r.month): tuple(r)[2:] for r in reviews.monthly_department_sentiment(spark, data_dir).collect()}
    assert months == {k: (len(v), mean(v, 0), mean(v, 1)) for k, v in groups["month"].items()}


def test_complaint_words_match_python(spark, data_dir, python_reviews):
    clean, _ = python_reviews
    words = Counter(t for r in clean.values() if r["department_name"] == "Trend" and r["rating"] <= 2 for t in r["processed"] if t)
    expected = sorted(words.items(), key=lambda w: (-w[1], w[0]))[:10]
    assert [tuple(r) for r in reviews.complaint_words(spark, data_dir).collect()] == expected


def test_sentiment_drivers_match_python(spark, data_dir, python_reviews):
    clean, words = python_reviews
    kinds = lambda kind: {w["word"]: w for w in words if w["kind"] == kind}
    lexicon, lemma, ruled = kinds("lexicon"), kinds("lemma"), kinds("stop")
    sign = {w: (kind, step) for kind, step in (("booster", 0.293), ("dampener", -0.293), ("negator", None)) for w in kinds(kind)}

    def score(tokens):
        total, but = 0.0, tokens.index("but") if "but" in tokens else None
        for i, token in enumerate(tokens):
            if token not in lexicon:
                continue
            value = lexicon[token]["valence"]
            for distance, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
                before = tokens[i - distance] if i >= distance else ""
                if before in lexicon or before not in sign:
                    continue
                kind, step = sign[before]
                value = value * -0.74 if kind == "negator" else value + math.copysign(scale, value) * step
            total += value * (1 if but is None else 0.5 if i < but else 1.5)
        return total / math.sqrt(total * total + 15)

    found = {}
    for r in clean.values():
        for sentence in re.split("[.!?]", r["review_text"]):
            text = re.sub(r"[^a-zA-Z \t\n\x0b\f\r]", "", sentence.lower())
            tokens = [p for t in re.split(r"[ \t\n\x0b\f\r]+", text) if t for p in CONTRACTIONS.get(t, [t])]
            tokens = [lemma[t]["lemma"] if t in lemma else t for t in tokens]
            for term in set(tokens) - set(lexicon) - set(ruled) - set(sign):
                found.setdefault((r["department_name"], term), []).append(score(tokens))
    got = {(r.department_name, r.term): r for r in reviews.sentiment_drivers(spark, data_dir).collect()}
    assert set(got) == set(found)
    for key, scores in found.items():
        assert got[key].sentences == len(scores)
        assert got[key].mean_score == pytest.approx(np.mean(scores), abs=1e-12)
        assert got[key].negative_share == pytest.approx(np.mean([s < -0.2 for s in scores]))
