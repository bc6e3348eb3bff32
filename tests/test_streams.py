"""Streaming jobs: batches, restarts and repeats across batches give the batch result."""

import os
import tempfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shoplens.plans import churn, library, reviews, streams
from shoplens.sources.schemas import LOAN_EVENTS
from helpers import assert_same_rows


def _land(table, folder, parts):
    """Write ``table`` into ``folder`` as ``parts`` files in row order (an arriving feed)."""
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_review_stream_with_restart_matches_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    feed = pq.read_table(os.path.join(data_dir, "reviews.parquet")).sort_by("loaded_at")
    # Repeat the first rows at the end, so repeats arrive in a later batch.
    feed = pa.concat_tables([feed, feed.slice(0, 20)])
    landing = tempfile.mkdtemp(prefix="feed-")
    half = feed.num_rows // 2
    _land(feed.slice(0, half), landing, 3)
    spark.conf.set("shoplens.output.dir", tempfile.mkdtemp(prefix="out-"))
    try:
        streams.stream_review_ingest(spark, data_dir, source=landing)
        streams.stream_daily_reviews(spark, data_dir, source=landing)
        rest = feed.slice(half)
        size = -(-rest.num_rows // 2)
        for i in range(2):
            pq.write_table(rest.slice(i * size, size), os.path.join(landing, f"late-{i}.parquet"))
        ingested = streams.stream_review_ingest(spark, data_dir, source=landing).toPandas()
        daily = streams.stream_daily_reviews(spark, data_dir, source=landing).toPandas()
        sentiment = streams.stream_department_sentiment(spark, data_dir, source=landing).toPandas()
    finally:
        spark.conf.unset("shoplens.output.dir")
    assert_same_rows(ingested, reviews.review_ingest(spark, data_dir).toPandas())
    assert ingested["review_id"].is_unique
    assert daily["review_count"].sum() == ingested.shape[0]
    batch = reviews.load_scored(spark, data_dir).groupBy("department_name").agg(
        {"*": "count"}).toPandas()
    assert sorted(sentiment["review_count"]) == sorted(batch["count(1)"])


def test_loan_stream_matches_batch(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    landing = tempfile.mkdtemp(prefix="loans-")
    _land(pq.read_table(os.path.join(data_dir, "borrows.parquet")), landing, 4)
    spark.conf.set("shoplens.output.dir", tempfile.mkdtemp(prefix="out-"))
    try:
        got = streams.stream_daily_loans(spark, data_dir, source=landing).toPandas()
    finally:
        spark.conf.unset("shoplens.output.dir")
    expected = library.loans(spark, data_dir).where(F.col("borrow_date").isNotNull()).groupBy("borrow_date").agg(
        F.count(F.lit(1)).alias("loans"), F.count_if(F.col("return_date").isNull()).alias("open_loans")
    ).toPandas()
    assert_same_rows(got, expected)


def test_accounts_are_scored_as_they_arrive(spark, data_root):
    data_dir, landing = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="accounts-")
    table = pq.read_table(os.path.join(data_dir, "accounts.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "first.parquet"))
    spark.conf.set("shoplens.output.dir", tempfile.mkdtemp(prefix="out-"))
    try:
        assert streams.stream_churn_scores(spark, data_dir, source=landing).count() == half
        pq.write_table(table.slice(half), os.path.join(landing, "second.parquet"))
        scores = streams.stream_churn_scores(spark, data_dir, source=landing).toPandas()
    finally:
        spark.conf.unset("shoplens.output.dir")
    rows = table.to_pandas().merge(scores, on="customer_id")
    assert len(rows) == len(scores) == table.num_rows
    complete = rows[churn.PREDICTORS].notna().all(axis=1)
    assert (rows["prob_closed"].notna() == complete).all()
    ranks, closed = rows["prob_closed"][complete].rank(), (rows["customer_status"] == "closed_account")[complete]
    area = (ranks[closed].mean() - (closed.sum() + 1) / 2) / (~closed).sum()
    assert area > 0.85


def test_loans_stay_current_whatever_the_order_of_events(spark, data_root):
    loans = pq.read_table(os.path.join(data_root, "sf0.001", "borrows.parquet")).to_pandas(date_as_object=True)
    loans = loans.drop_duplicates("borrow_id")
    returned = loans["return_date"].notna()
    lent = loans.assign(event="checkout", return_date=None)
    back = loans.loc[returned, ["borrow_id", "return_date"]].assign(event="return")
    events = pd.concat([lent, back, lent.head(40), back.head(40)])[LOAN_EVENTS.names].sample(frac=1, random_state=4)
    landing = tempfile.mkdtemp(prefix="desk-")
    schema = pa.schema([(f.name, pa.string() if f.name == "event" else pa.date32() if f.name.endswith("date") else pa.int64())
                        for f in LOAN_EVENTS])
    closed = set()
    spark.conf.set("shoplens.output.dir", tempfile.mkdtemp(prefix="out-"))
    try:
        for i, part in enumerate(np.array_split(np.arange(len(events)), 5)):
            pq.write_table(pa.Table.from_pandas(events.iloc[part], schema, preserve_index=False), f"{landing}/{i}.parquet")
            if i % 2 == 0:
                current = streams.current_loans(spark, landing, max_bytes=1).toPandas()
                assert current["borrow_id"].is_unique
                seen = events.iloc[:part[-1] + 1]
                assert set(current["borrow_id"]) == set(seen.loc[seen["event"] == "checkout", "borrow_id"])
                now = set(current.loc[current["return_date"].notna(), "borrow_id"])
                assert closed <= now
                closed = now
    finally:
        spark.conf.unset("shoplens.output.dir")
    assert_same_rows(current, loans)


def test_complaint_words_stream_counts_repeats_in_later_batches_once(spark, data_root):
    data_dir, landing = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="complaints-")
    feed = pq.read_table(os.path.join(data_dir, "reviews.parquet"))
    _land(feed, landing, 2)
    spark.conf.set("shoplens.output.dir", tempfile.mkdtemp(prefix="out-"))
    try:
        streams.stream_complaint_words(spark, data_dir, source=landing)
        pq.write_table(feed.slice(0, 2000), os.path.join(landing, "again.parquet"))
        got = streams.stream_complaint_words(spark, data_dir, source=landing).toPandas()
    finally:
        spark.conf.unset("shoplens.output.dir")
    assert_same_rows(got, reviews.complaint_words(spark, data_dir).toPandas())
