"""Structured Streaming jobs over the review feed and the loan export.

Each job reads its feed as a file stream with a declared schema, keeps its
progress and operator state in a checkpoint below the shared output root, and
runs with ``availableNow``: it processes everything that has arrived, in as
many micro-batches as the source limits dictate, then stops. Running it again
resumes from the checkpoint and only reads files that arrived since.

Repeated rows are removed with streaming ``dropDuplicates`` on the document id,
whose state (one key per id ever seen) lives in the state store and is
checkpointed with the query, so a repeat arriving in a later batch, or after a
restart, is still dropped. Aggregates run in complete mode and each batch
replaces the published table, so readers always see a whole table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_text
from ..streaming.feeds import MAX_BATCH_BYTES, feed_path, read_feed, run_append, run_complete
from ..session import save_model
from ..sources.schemas import BORROWS
from . import churn
from . import reviews as rv

# ---------------------------------------------------------------- review feed

def typed_reviews(stream: DataFrame) -> DataFrame:
    """Documents once each (state keyed by review_id), typed as in the batch ingest."""
    return stream.dropDuplicates(["review_id"]).select(*rv.typed_columns())


def stream_review_ingest(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Append each new document once to the typed review table; returns the table."""
    source = source or feed_path(data_dir, "reviews")
    return run_append(typed_reviews(read_feed(spark, source, "reviews")), spark, "review_ingest", source)


def _scored_stream(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    words = rv.dictionary(spark, data_dir)
    stream = rv.unique_documents(read_feed(spark, source, "reviews"))
    clean = (
        stream.where(F.col("review_text").isNotNull() & F.col("rating").isNotNull())
        .withColumn("review_text", clean_text("review_text"))
    )
    return rv.scored_reviews(clean, words)


def stream_department_sentiment(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Review count, mean sentiment and mean rating per department, kept current."""
    source = source or feed_path(data_dir, "reviews")
    agg = _scored_stream(spark, data_dir, source).groupBy("department_name").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("sentiment_score").alias("avg_sentiment"),
        F.avg("rating").alias("avg_rating"),
    )
    return run_complete(agg, spark, "department_sentiment", source)


def stream_daily_reviews(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Reviews per day written, and those that reached the feed more than a day later.

    The day's row is updated whenever a late review for it arrives, however late.
    """
    source = source or feed_path(data_dir, "reviews")
    stream = read_feed(spark, source, "reviews").dropDuplicates(["review_id"])
    late = F.col("loaded_at") > F.col("submitted_at") + F.expr("INTERVAL 1 DAY")
    agg = stream.groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("review_count"), F.count_if(late).alias("late_count")
    )
    return run_complete(agg, spark, "daily_reviews", source)


def stream_complaint_words(spark: SparkSession, data_dir: str, source: str | None = None,
                           department: str = "Trend", max_rating: int = 2, k: int = 10) -> DataFrame:
    """The ``k`` commonest processed words of one department's low-rated reviews, kept current.

    The state holds a count per word; each batch publishes the top ``k``.
    """
    source = source or feed_path(data_dir, "reviews")
    words = rv.dictionary(spark, data_dir)
    stream = read_feed(spark, source, "reviews").dropDuplicates(["review_id"])
    low = stream.where(
        F.col("review_text").isNotNull() & F.col("rating").isNotNull()
        & (F.col("department_name") == department) & (F.col("rating") <= max_rating)
    ).withColumn("review_text", clean_text("review_text"))
    tokens = rv.processed_reviews(low, words)
    counts = tokens.select(F.explode_outer("tokens").alias("word")).where(F.col("word") != "").groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences")
    )

    def top(batch: DataFrame) -> DataFrame:
        return batch.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)

    return run_complete(counts, spark, "complaint_words", source, finish=top)


# ---------------------------------------------------------------- loan export

def stream_daily_loans(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Loans per borrow day and how many of them are open, over loan rows arriving as a stream."""
    source = source or feed_path(data_dir, "borrows")
    stream = read_feed(spark, source, "borrows").dropDuplicates(["borrow_id"])
    agg = stream.where(F.col("borrow_date").isNotNull()).groupBy("borrow_date").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("return_date").isNull()).alias("open_loans")
    )
    return run_complete(agg, spark, "daily_loans", source)


def current_loans(spark: SparkSession, source: str, max_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """The loan table, kept current from the desk's checkouts and returns in ``source``.

    Events may repeat and come in any order. All that is known of a loan is kept as
    state, however long it takes: a return without its checkout shows no row, and a
    late or repeated checkout never reopens a loan. Each batch publishes a whole
    table, so a reader never meets half an update.
    """
    events = read_feed(spark, source, "loan_events", max_bytes)
    # Checkouts of one loan are copies of each other, so the largest value of a column is its value.
    known = events.groupBy("borrow_id").agg(
        F.bool_or(F.col("event") == "checkout").alias("lent"),
        *[F.max(c).alias(c) for c in BORROWS.names if c != "borrow_id"])
    return run_complete(known, spark, "current_loans", source, finish=lambda batch: batch.where("lent").select(BORROWS.names))


# ---------------------------------------------------------------- card accounts

def score_arriving_accounts(spark: SparkSession, model_path: str, source: str) -> DataFrame:
    """Append the closure risk of each new account; all that is known of the past is the saved model."""
    scored = churn.score_accounts(PipelineModel.load(model_path), read_feed(spark, source, "accounts").drop("customer_status"))
    return run_append(scored.select("customer_id", "prob_closed"), spark, "churn_scores", source)


def stream_churn_scores(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Fit and save a churn model on the training accounts, then score the accounts as they arrive.

    The risk is NULL where a predictor is missing or holds a text unknown to the model.
    """
    train = churn.labelled_accounts(spark, data_dir).where("split = 'train'")
    path = save_model(spark, churn.fit_complete(train, LogisticRegression(labelCol="y", regParam=1e-3)), "arriving_accounts")
    return score_arriving_accounts(spark, path, source or feed_path(data_dir, "accounts"))
