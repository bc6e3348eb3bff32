"""Review analytics: clean the feed, score sentiment, and report on ratings, words and items.

Every job takes ``(spark, data_dir)`` and reads ``reviews`` (and ``word_lists``
where text is processed) from ``data_dir``. All start from the same cleaning
step: exact repeated rows kept once, rows without text or rating dropped, text
lower-cased and reduced to ASCII letters and white space.
"""

from __future__ import annotations

import logging
import threading
from contextvars import ContextVar
from dataclasses import replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_start, parse_int_flag
from ..functions.text import clean_text, split_words
from ..operators import distributions as dist
from ..operators import relational as rel
from ..operators import sketches, topics
from ..operators import text as tx
from ..session import files_version, publish, save_model, write_once
from ..sources.schemas import REVIEWS
from ..sources.tables import preview, read_documents, read_table

CLEAN_COLUMNS = [
    "review_id", "clothing_id", "age", "review_text", "rating", "recommended_ind",
    "department_name", "class_name", "review_length",
]


# ---------------------------------------------------------------- building blocks

def unique_documents(raw: DataFrame) -> DataFrame:
    """Each delivered document once.

    The feed re-delivers a document as an exact copy of its row, so rows that
    share a review_id are equal and keeping one per id drops exactly the repeated
    rows. Keying on the id (instead of comparing whole rows) hashes one column
    and lets Spark prune every column a job does not read.
    """
    return raw.dropDuplicates(["review_id"])


def cleaned_reviews(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Exact repeats once, NULL text or rating dropped, text cleaned, length added.

    ``keep`` names extra raw columns to carry (e.g. ``submitted_at``).
    """
    extra = [c for c in (keep or []) if c not in CLEAN_COLUMNS]
    return (
        unique_documents(raw)
        .where(F.col("review_text").isNotNull() & F.col("rating").isNotNull())
        .withColumn("review_text", clean_text("review_text"))
        .withColumn("review_length", F.length("review_text"))
        .select(*CLEAN_COLUMNS, *extra)
    )


# Cleaned and scored tables that a running end-to-end job has already written,
# keyed by input folder, so its reports read them instead of recomputing.
_PREPARED: ContextVar[dict | None] = ContextVar("shoplens_prepared_reviews", default=None)
PREPARED_EXTRA = ["submitted_at"]


def _prepared(data_dir: str, keep: list[str] | None) -> dict | None:
    prepared = _PREPARED.get()
    if prepared is None or prepared["data_dir"] != data_dir or not set(keep or []) <= set(PREPARED_EXTRA):
        return None
    return prepared


def _extra(keep: list[str] | None) -> list[str]:
    return [c for c in (keep or []) if c not in CLEAN_COLUMNS]


def load_clean(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    prepared = _prepared(data_dir, keep)
    if prepared is not None:
        return prepared["clean"].select(*CLEAN_COLUMNS, *_extra(keep))
    return cleaned_reviews(read_table(spark, data_dir, "reviews"), keep)


def dictionary(spark: SparkSession, data_dir: str) -> tx.Dictionary:
    return tx.Dictionary.from_word_lists(read_table(spark, data_dir, "word_lists"))


def processed_reviews(clean: DataFrame, words: tx.Dictionary) -> DataFrame:
    """Cleaned reviews plus ``processed_text`` and ``tokens``."""
    return tx.preprocess(clean, "review_text", words)


def scored_reviews(clean: DataFrame, words: tx.Dictionary) -> DataFrame:
    """Cleaned reviews plus processed text, tokens, sentiment score and category."""
    scored = tx.sentiment_score(processed_reviews(clean, words), "tokens", words)
    return scored.withColumn("sentiment_category", tx.sentiment_category("sentiment_score"))


def load_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews with their tokens; a running end-to-end job has them in its scored table."""
    prepared = _prepared(data_dir, None)
    return prepared["scored"] if prepared else processed_reviews(load_clean(spark, data_dir), dictionary(spark, data_dir))


SCORE_OUTPUTS = ["processed_text", "tokens", "sentiment_score", "sentiment_category"]


def load_scored(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    prepared = _prepared(data_dir, keep)
    if prepared is not None:
        return prepared["scored"].select(*CLEAN_COLUMNS, *_extra(keep), *SCORE_OUTPUTS)
    return scored_reviews(load_clean(spark, data_dir, keep), dictionary(spark, data_dir))


# ---------------------------------------------------------------- ingest and quality

#: Names of the document store's fields, where they differ from the table's columns.
DOCUMENT_FIELDS = {
    "clothing_id": "Clothing ID", "age": "Age", "review_text": "Review Text", "rating": "Rating",
    "recommended_ind": "Recommended IND", "department_name": "Department Name", "class_name": "Class Name",
}


def load_documents(spark: SparkSession, path: str) -> DataFrame:
    """Review documents exported as JSON lines, as a typed table; the first rows go to the log."""
    table = read_documents(spark, path, REVIEWS, DOCUMENT_FIELDS)
    logging.getLogger(__name__).info("review documents:\n%s", preview(table, 5))
    return table


def review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review table, one row per review_id, with the recommendation flag parsed.

    Rows that repeat exactly count once; among distinct rows sharing a review_id
    the latest-loaded one is kept, so reruns give the same table. One grouping
    by review_id does both.
    """
    typed = latest_per_review(read_table(spark, data_dir, "reviews"))
    return publish(typed, "reviews_typed")


INGEST_COLUMNS = [
    "review_id", "clothing_id", "age", "title", "review_text", "rating", "recommended",
    "department_name", "class_name", "submitted_at",
]


def typed_columns(prefix: str = "") -> list:
    """The typed review columns, read from raw columns (optionally inside struct ``prefix``)."""
    c = (lambda n: F.col(f"{prefix}.{n}").alias(n)) if prefix else F.col
    return [
        F.col("review_id"), c("clothing_id"), c("age"), c("title"), c("review_text"), c("rating"),
        parse_int_flag(f"{prefix}.recommended_ind" if prefix else "recommended_ind").alias("recommended"),
        c("department_name"), c("class_name"), c("submitted_at"),
    ]


def latest_per_review(raw: DataFrame) -> DataFrame:
    """One row per review_id: the row with the greatest (loaded_at, row content), typed."""
    fields = [c for c in raw.columns if c not in ("review_id", "loaded_at")]
    best = raw.groupBy("review_id").agg(
        F.max_by(F.struct(*fields), F.struct("loaded_at", *fields)).alias("r")
    )
    return best.select(*typed_columns("r"))


def review_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents delivered more than once: copies and first and last arrival."""
    raw = read_table(spark, data_dir, "reviews")
    return (
        raw.groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("loaded_at").alias("first_loaded"),
             F.max("loaded_at").alias("last_loaded"))
        .where(F.col("copies") > 1)
    )


def late_review_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month written: reviews arriving within a day, within 60 days, and later."""
    raw = unique_documents(read_table(spark, data_dir, "reviews"))
    lag_s = F.unix_micros("loaded_at") - F.unix_micros("submitted_at")
    day = 86_400 * 1_000_000
    return (
        raw.select(month_start("submitted_at").alias("month"), lag_s.alias("lag"))
        .groupBy("month")
        .agg(
            F.count_if(F.col("lag") <= day).alias("on_time"),
            F.count_if((F.col("lag") > day) & (F.col("lag") <= 60 * day)).alias("late"),
            F.count_if(F.col("lag") > 60 * day).alias("very_late"),
            F.floor(F.max("lag") / day).cast("int").alias("max_lag_days"),
        )
    )


# ---------------------------------------------------------------- cleaning and rating reports

def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned review table, published for the other reports."""
    return publish(load_clean(spark, data_dir), "reviews_clean")


def reviews_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_clean(spark, data_dir).groupBy("department_name")
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.col("review_count").desc(), "department_name")
    )


def department_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean star rating per department, highest first."""
    return (
        load_clean(spark, data_dir).groupBy("department_name")
        .agg(F.avg("rating").alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc(), "department_name")
    )


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department by rating counts, zero-filled; ratings outside 1-5 are not counted."""
    return rel.pivot_counts(load_clean(spark, data_dir), "department_name", "rating", [1, 2, 3, 4, 5], "rating_")


def class_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load_clean(spark, data_dir)
        .where(F.col("class_name") != "")
        .groupBy("class_name")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
        .orderBy(F.col("avg_rating").desc(), "class_name")
    )


def items_needing_improvement(spark: SparkSession, data_dir: str, min_count: int = 100,
                              below: float = 4.0) -> DataFrame:
    """Items with at least ``min_count`` reviews and a mean rating below ``below``, worst first."""
    return (
        load_clean(spark, data_dir).groupBy("clothing_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating"))
        .where((F.col("review_count") >= min_count) & (F.col("avg_rating") < below))
        .orderBy("avg_rating", "clothing_id")
    )


def most_reviewed_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` items by review count with their mean rating (ties by id, NULL last)."""
    groups = load_clean(spark, data_dir).groupBy("clothing_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")
    )
    return rel.top_k(groups, [F.col("review_count").desc(), F.col("clothing_id").asc_nulls_last()], k)


def top_ages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    groups = load_clean(spark, data_dir).groupBy("age").agg(F.count(F.lit(1)).alias("review_count"))
    return rel.top_k(groups, [F.col("review_count").desc(), F.col("age").asc_nulls_last()], k)


def top_age_ratings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Hazen box statistics of rating for each of the ``k`` commonest ages."""
    clean = load_clean(spark, data_dir).select("age", "rating")
    top = rel.keep_top_groups(clean, "age", k)
    stats = dist.box_stats(top, "rating", ["age"], method="hazen")
    return stats.select("age", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outlier_count")


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every occurrence of every word of the cleaned text."""
    words = load_clean(spark, data_dir).select(split_words("review_text").alias("words"))
    return tx.word_counts(words, "words")


def item_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clothing item and calendar month written: cleaned review count and mean rating.

    Shows which items are slipping; a NULL item is its own group.
    """
    clean = load_clean(spark, data_dir, keep=["submitted_at"])
    return clean.groupBy("clothing_id", month_start("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("avg_rating")
    )


def review_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department and month, the share of cleaned reviews without usable text.

    A review without letters is empty; one with one or two letters is junk.
    """
    letters = F.length(F.regexp_replace("review_text", r"\s", ""))
    clean = load_clean(spark, data_dir, keep=["submitted_at"]).select(
        "department_name", month_start("submitted_at").alias("month"), letters.alias("letters"))
    counts = clean.groupBy("department_name", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("letters") == 0).alias("empty_reviews"),
        F.count_if(F.col("letters").between(1, 2)).alias("junk_reviews"))
    return counts.withColumn("unusable_share", (F.col("empty_reviews") + F.col("junk_reviews")) / F.col("reviews"))


def item_highlight_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clothing item, the most helpful favourable (4 stars up) and critical (2 stars down) review.

    Votes decide, then the later date, then the lower id. The winners are found
    without their texts, which are read again for the winners alone.
    """
    rated = read_table(spark, data_dir, "reviews").where(
        F.col("clothing_id").isNotNull() & F.col("review_text").rlike("[A-Za-z]")).withColumn(
        "side", F.when(F.col("rating") >= 4, "favourable").when(F.col("rating") <= 2, "critical")).where(
        "side IS NOT NULL").withColumn("votes", F.coalesce("positive_feedback_count", F.lit(0)))
    best = rated.groupBy("clothing_id", "side").agg(
        F.max(F.struct("votes", "submitted_at", (-F.col("review_id")).alias("first"))).alias("best"))
    best = best.select("clothing_id", "side", "best.votes", (-F.col("best.first")).alias("review_id"))
    return rated.join(best, ["clothing_id", "side", "votes", "review_id"]).dropDuplicates(["clothing_id", "side"]).select(
        "clothing_id", "side", "review_id", "votes", "rating", "title", "review_text")


# ---------------------------------------------------------------- approximate summaries

def approx_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Rating quartiles per department within a rank error of n/accuracy."""
    q = sketches.approx_quantiles(load_clean(spark, data_dir), "rating", ["department_name"],
                                  [0.25, 0.5, 0.75], accuracy)
    return q.select("department_name", "n", *[F.col("quantiles")[i].cast("int").alias(name)
                                              for i, name in enumerate(["q1", "median", "q3"])])


def approx_top_words(spark: SparkSession, data_dir: str, support: float = 0.001,
                     capacity: int = 10_000) -> DataFrame:
    """Words with at least ``support`` of all word occurrences, from one bounded-memory pass."""
    words = load_clean(spark, data_dir).select(tx.explode_tokens(split_words("review_text")).alias("word"))
    found = sketches.frequent_items(words, "word", support * 0.9, capacity)
    return found.select(F.col("item").alias("word"), F.col("count").alias("occurrences"))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact review count and approximate distinct-word count per department."""
    clean = load_clean(spark, data_dir).select("department_name", split_words("review_text").alias("w"))
    exploded = clean.select("department_name", F.posexplode_outer("w").alias("pos", "word"))
    return exploded.groupBy("department_name").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("reviews"),
        sketches.approx_distinct(F.col("word"), rsd).alias("distinct_words"),
    )


# ---------------------------------------------------------------- text and sentiment

def preprocess_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = load_clean(spark, data_dir)
    return processed_reviews(clean, dictionary(spark, data_dir)).select("review_id", "processed_text", "tokens")


SCORED_COLUMNS = ["review_id", "rating", "department_name", "processed_text", "sentiment_score",
                  "sentiment_category"]


def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored review table, published for the sentiment reports."""
    return publish(load_scored(spark, data_dir).select(*SCORED_COLUMNS), "reviews_scored")


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = load_scored(spark, data_dir).groupBy("sentiment_category").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    return rel.share_of_total(counts, "review_count", "share")


def sentiment_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of the score with rating and with the flag, a NULL read as 0."""
    scored = load_scored(spark, data_dir)
    flag = parse_int_flag("recommended_ind")
    return scored.agg(
        rel.correlation(F.col("sentiment_score"), F.col("rating"), nulls="zero").alias("corr_rating"),
        rel.correlation(F.col("sentiment_score"), flag, nulls="zero").alias("corr_recommended"),
    )


def sentiment_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (axis, score bin of width 0.1, y) for rating and recommendation flag."""
    scored = load_scored(spark, data_dir)
    score_bin = F.floor(F.col("sentiment_score").cast("decimal(10,4)") * 10).cast("int")
    both = scored.select(
        score_bin.alias("score_bin"),
        F.explode(F.array(
            F.struct(F.lit("rating").alias("axis"), F.col("rating").alias("y")),
            F.struct(F.lit("recommended").alias("axis"), parse_int_flag("recommended_ind").alias("y")),
        )).alias("p"),
    ).select("p.axis", "score_bin", "p.y")
    # NULLs are excluded by the count, not by a filter: a filter on the score would
    # be pushed below the de-duplication with the whole scoring expression inlined.
    counted = F.count_if(F.col("score_bin").isNotNull() & F.col("y").isNotNull())
    return (
        both.groupBy("axis", "score_bin", "y").agg(counted.alias("review_count"))
        .where(F.col("review_count") > 0)
    )


def sentiment_rating_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = load_scored(spark, data_dir).groupBy("rating", "sentiment_category").agg(
        F.count(F.lit(1)).alias("review_count")
    )
    return rel.share_within(counts, ["rating"], "review_count", "share_of_rating")


def department_summary(spark: SparkSession, data_dir: str, department: str = "Trend") -> DataFrame:
    return (
        load_scored(spark, data_dir).where(F.col("department_name") == department)
        .groupBy("department_name")
        .agg(F.avg("sentiment_score").alias("avg_sentiment"), F.avg("rating").alias("avg_rating"))
    )


def complaint_words(spark: SparkSession, data_dir: str, department: str = "Trend", max_rating: int = 2,
                    k: int = 10) -> DataFrame:
    """The ``k`` commonest processed words in one department's low-rated reviews."""
    tokens = load_processed(spark, data_dir).where(
        (F.col("department_name") == department) & (F.col("rating") <= max_rating)
    )
    counts = tx.word_counts(tokens, "tokens")
    return rel.top_k(counts, [F.col("occurrences").desc(), F.col("word").asc()], k)


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers praise and criticise: how positive the sentences are that mention a garment part, fabric or other topic.

    Sentences keep their stop words, so that "not good, but soft" is read as written.
    """
    words = dictionary(spark, data_dir)
    given = unique_documents(read_table(spark, data_dir, "reviews")).where(
        F.col("review_text").isNotNull() & F.col("rating").isNotNull())
    sentences = given.select("department_name", F.explode_outer(F.split("review_text", "[.!?]")).alias("sentence"))
    tokens = tx.preprocess(sentences.withColumn("sentence", clean_text("sentence")), "sentence", words, keep_stop_words=True)
    scored = tx.sentiment_score(tokens, "tokens", words, "score", contrast="but", digits=None)
    mentions = scored.select("department_name", "score", F.explode_outer(words.topic_words("tokens")).alias("term"))
    return mentions.where(F.col("term").isNotNull()).groupBy("department_name", "term").agg(
        F.count(F.lit(1)).alias("sentences"), F.avg("score").alias("mean_score"),
        F.avg((F.col("score") < -0.2).cast("double")).alias("negative_share"))


def item_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_scored(spark, data_dir).groupBy("clothing_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("rating").alias("avg_rating"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        (F.count_if(F.col("sentiment_category") == "Negative") / F.count(F.lit(1))).alias("negative_share"),
    )


def monthly_department_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = load_scored(spark, data_dir, keep=["submitted_at"])
    return scored.groupBy("department_name", month_start("submitted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg("rating").alias("avg_rating"),
    )


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, term, term_count, tfidf) over processed tokens, with no vocabulary cap."""
    return weighted_terms(load_processed(spark, data_dir).select("review_id", "tokens"))


def weighted_terms(tokens: DataFrame) -> DataFrame:
    """The TF-IDF weights of (review_id, tokens) rows."""
    n_docs = tokens.agg(F.count(F.lit(1)).alias("n"))
    counts = tx.term_frequencies(tokens, "review_id", "tokens")
    return tx.tf_idf(counts, "review_id", n_docs.scalar())


# ---------------------------------------------------------------- topics and classification

TOPICS = 10
TOPIC_ITERATIONS = 10
TOPIC_TERMS = 10
SEED = 123

#: Places for hashed terms in the classifier's features.
FEATURES = 1 << 18

_FITTED: dict[tuple, object] = {}
_FIT_LOCK = threading.Lock()


def tfidf_stages() -> list:
    """TF-IDF features in a space of fixed size: a term's hash is its place.

    Neither the vocabulary nor its size reaches the Spark driver, and no term is
    left out; terms that share a place share a coefficient.
    """
    return [HashingTF(inputCol="tokens", outputCol="tf", numFeatures=FEATURES), IDF(inputCol="tf", outputCol="tfidf")]


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    tokens = processed_reviews(load_clean(spark, data_dir), dictionary(spark, data_dir))
    return tokens.select("review_id", "tokens", "recommended_ind")


def topic_model(spark: SparkSession, data_dir: str, k: int = TOPICS,
                iterations: int = TOPIC_ITERATIONS) -> tuple[topics.TopicModel, DataFrame, DataFrame]:
    """Fit topics to the TF-IDF weights of all cleaned reviews and save them as table ``models/review_topics``.

    Returned with the reviews' term weights and tokens. All are kept for the session
    as long as the input files stay the same. The tokens are written first, so that
    the texts are read and freed of repeats once.
    """
    version = tuple(files_version(read_table(spark, data_dir, t)) for t in ("reviews", "word_lists"))
    key = ("topics", spark.sparkContext.applicationId, version, k, iterations)
    with _FIT_LOCK:
        if key not in _FITTED:
            tokens = write_once(load_processed(spark, data_dir).select("review_id", "tokens"), "topics/tokens")
            weighted = write_once(weighted_terms(tokens).select("review_id", "term", F.col("tfidf").alias("weight")), "topics/weights")
            model = topics.fit_topics(weighted, "review_id", k, iterations, SEED)
            _FITTED[key] = replace(model, terms=publish(model.terms, "models/review_topics")), weighted, tokens
        return _FITTED[key]


def review_topics(spark: SparkSession, data_dir: str, k: int = TOPICS, terms: int = TOPIC_TERMS) -> DataFrame:
    """Each topic's ``terms`` heaviest terms with their weights, heaviest first."""
    return topics.heaviest_terms(topic_model(spark, data_dir, k)[0], terms)


def review_topic_mixture(spark: SparkSession, data_dir: str, k: int = TOPICS) -> DataFrame:
    """Every cleaned review's topic mixture and its dominant topic (lowest index on ties).

    A review without tokens carries no evidence; its mixture is even.
    """
    model, weighted, tokens = topic_model(spark, data_dir, k)
    even = F.array(*[F.lit(1.0 / k)] * k)
    mixed = tokens.select("review_id").join(
        topics.topic_mixtures(model, weighted, "review_id"), "review_id", "left")
    return mixed.select("review_id", F.coalesce("mixture", even).alias("topic_distribution")).withColumn(
        "dominant_topic",
        (F.array_position("topic_distribution", F.array_max("topic_distribution")) - 1).cast("int"),
    )


def recommendation_classifier(spark: SparkSession, data_dir: str, train_share: float = 0.7) -> DataFrame:
    """Logistic regression of the recommendation flag on TF-IDF features; test rows scored.

    TF-IDF is fitted on all cleaned reviews; rows are split by a seeded hash
    of review_id, so the split does not depend on partitioning.
    """
    tokens = review_tokens(spark, data_dir)
    flag = parse_int_flag("recommended_ind")
    labelled = tokens.where(flag.isin(0, 1)).withColumn("label", flag.cast("int"))
    weights = Pipeline(stages=tfidf_stages()).fit(tokens.select("tokens"))
    tfidf = weights.transform(labelled)
    u = F.pmod(F.xxhash64(F.lit(SEED), F.col("review_id")), F.lit(1 << 30)) / float(1 << 30)
    tfidf = tfidf.withColumn("__train", u < train_share).withColumn("y", F.col("label").cast("double"))
    lr = LogisticRegression(featuresCol="tfidf", labelCol="y", maxIter=50, regParam=0.01,
                            elasticNetParam=0.0)
    model = lr.fit(tfidf.where("__train"))
    save_model(spark, PipelineModel([*weights.stages, model]), "recommendation_classifier")
    scored = model.transform(tfidf.where(~F.col("__train")))
    prob = vector_to_array("probability")[1]
    return scored.select(
        "review_id", "label", prob.alias("probability"),
        F.when(prob >= 0.5, 1).otherwise(0).alias("prediction"),
    )


# ---------------------------------------------------------------- the whole review run

REPORTS = [
    "sentiment_breakdown", "sentiment_correlations", "sentiment_scatter", "sentiment_rating_crosstab",
    "item_sentiment_summary", "reviews_per_department", "department_ratings", "rating_matrix",
    "department_summary", "complaint_words", "top_ages", "top_age_ratings", "class_ratings",
    "items_needing_improvement", "most_reviewed_items", "review_topics",
]


def review_sentiment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, score and fit topics, then write the scored table and every report.

    Cleaning and scoring run once: both tables are written first, and every
    report of the run then reads the written tables. Returns one row per
    written table with its row count.
    """
    jobs = globals()
    clean = publish(load_clean(spark, data_dir, PREPARED_EXTRA), "reviews_clean_run")
    scored = publish(scored_reviews(clean, dictionary(spark, data_dir)), "reviews_scored_run")
    token = _PREPARED.set({"data_dir": data_dir, "clean": clean, "scored": scored})
    try:
        written = [("reviews_clean", clean_reviews(spark, data_dir).count()),
                   ("reviews_scored", score_reviews(spark, data_dir).count())]
        for name in REPORTS:
            written.append((f"report_{name}", publish(jobs[name](spark, data_dir), f"report_{name}").count()))
    finally:
        _PREPARED.reset(token)
    return spark.createDataFrame(written, "table_name string, rows bigint")


# ---------------------------------------------------------------- SQL statements of the reports
# Plain SQL statements of what the reports above return, over the raw tables
# registered as views under their own names. Tests run them in DuckDB and
# compare the rows with the Spark jobs.

CLEAN_CTE = r"""
WITH clean AS (
  SELECT review_id, clothing_id, age,
         regexp_replace(lower(review_text), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g') AS review_text,
         rating, recommended_ind, department_name, class_name
  FROM (SELECT DISTINCT * FROM reviews)
  WHERE review_text IS NOT NULL AND rating IS NOT NULL)
"""

CLEAN_REVIEWS_SQL = CLEAN_CTE + """
SELECT review_id, clothing_id, age, review_text, rating, recommended_ind, department_name, class_name,
       CAST(length(review_text) AS INTEGER) AS review_length
FROM clean
"""

REVIEW_LANGUAGE_SHARE_SQL = r"""
WITH letters AS (
  SELECT department_name, CAST(date_trunc('month', submitted_at) AS DATE) AS month,
         length(regexp_replace(review_text, '[^a-zA-Z]', '', 'g')) AS n
  FROM (SELECT DISTINCT * FROM reviews) WHERE review_text IS NOT NULL AND rating IS NOT NULL)
SELECT department_name, month, count(*) AS reviews, count(*) FILTER (WHERE n = 0) AS empty_reviews,
       count(*) FILTER (WHERE n IN (1, 2)) AS junk_reviews, count(*) FILTER (WHERE n < 3) / count(*) AS unusable_share
FROM letters GROUP BY department_name, month
"""

ITEM_HIGHLIGHT_REVIEWS_SQL = """
WITH rated AS (
  SELECT *, CASE WHEN rating >= 4 THEN 'favourable' WHEN rating <= 2 THEN 'critical' END AS side,
         coalesce(positive_feedback_count, 0) AS votes
  FROM (SELECT DISTINCT * FROM reviews) WHERE clothing_id IS NOT NULL AND regexp_matches(review_text, '[A-Za-z]'))
SELECT clothing_id, side, review_id, votes, rating, title, review_text FROM rated WHERE side IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY clothing_id, side ORDER BY votes DESC, submitted_at DESC NULLS LAST, review_id) = 1
"""

REVIEW_INGEST_SQL = """
SELECT DISTINCT review_id, clothing_id, age, title, review_text, rating,
       TRY_CAST(trim(recommended_ind) AS INTEGER) AS recommended,
       department_name, class_name, submitted_at
FROM reviews
"""

REVIEW_DUPLICATE_REPORT_SQL = """
SELECT review_id, count(*) AS copies, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM reviews GROUP BY review_id HAVING count(*) > 1
"""

LATE_REVIEW_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM reviews),
lag AS (SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month,
               epoch_us(loaded_at) - epoch_us(submitted_at) AS lag FROM r)
SELECT month,
       count(*) FILTER (WHERE lag <= 86400000000) AS on_time,
       count(*) FILTER (WHERE lag > 86400000000 AND lag <= 60 * 86400000000) AS late,
       count(*) FILTER (WHERE lag > 60 * 86400000000) AS very_late,
       CAST(floor(max(lag) / 86400000000) AS INTEGER) AS max_lag_days
FROM lag GROUP BY month
"""

REVIEWS_PER_DEPARTMENT_SQL = CLEAN_CTE + """
SELECT department_name, count(*) AS review_count FROM clean GROUP BY department_name
ORDER BY review_count DESC
"""

DEPARTMENT_RATINGS_SQL = CLEAN_CTE + """
SELECT department_name, avg(rating) AS avg_rating FROM clean GROUP BY department_name
ORDER BY avg_rating DESC
"""

RATING_MATRIX_SQL = CLEAN_CTE + """
SELECT department_name,
       count(*) FILTER (WHERE rating = 1) AS rating_1, count(*) FILTER (WHERE rating = 2) AS rating_2,
       count(*) FILTER (WHERE rating = 3) AS rating_3, count(*) FILTER (WHERE rating = 4) AS rating_4,
       count(*) FILTER (WHERE rating = 5) AS rating_5
FROM clean GROUP BY department_name
"""

CLASS_RATINGS_SQL = CLEAN_CTE + """
SELECT class_name, avg(rating) AS avg_rating, count(*) AS review_count
FROM clean WHERE class_name IS NOT NULL AND class_name <> ''
GROUP BY class_name ORDER BY avg_rating DESC
"""

ITEMS_NEEDING_IMPROVEMENT_SQL = CLEAN_CTE + """
SELECT clothing_id, count(*) AS review_count, avg(rating) AS avg_rating
FROM clean GROUP BY clothing_id HAVING count(*) >= 100 AND avg(rating) < 4
ORDER BY avg_rating
"""

MOST_REVIEWED_ITEMS_SQL = CLEAN_CTE + """
SELECT clothing_id, count(*) AS review_count, avg(rating) AS avg_rating
FROM clean GROUP BY clothing_id ORDER BY review_count DESC, clothing_id ASC NULLS LAST LIMIT 10
"""

TOP_AGES_SQL = CLEAN_CTE + """
SELECT age, count(*) AS review_count FROM clean GROUP BY age
ORDER BY review_count DESC, age ASC NULLS LAST LIMIT 10
"""

ITEM_RATING_TREND_SQL = """
WITH clean AS (
  SELECT clothing_id, rating, submitted_at
  FROM (SELECT DISTINCT * FROM reviews)
  WHERE review_text IS NOT NULL AND rating IS NOT NULL)
SELECT clothing_id, CAST(date_trunc('month', submitted_at) AS DATE) AS month,
       count(*) AS review_count, avg(rating) AS avg_rating
FROM clean GROUP BY 1, 2
"""

REVIEW_WORD_COUNTS_SQL = CLEAN_CTE + r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_split_to_array(review_text, '[ \t\n\x0B\f\r]+')) AS word FROM clean)
WHERE word <> '' GROUP BY word
"""
