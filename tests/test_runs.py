"""Whole runs: the ranked closure risks and the review notebook's written tables."""

import os

import numpy as np
import pytest

from shoplens.plans import churn, reviews
from shoplens.session import read_published
from helpers import assert_same_rows


def test_every_complete_account_is_ranked_by_a_risk_it_did_not_shape(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = churn.at_risk_accounts(spark, data_dir).toPandas()
    known = churn.complete_rows(churn.accounts(spark, data_dir)).select("customer_id", "customer_status").toPandas()
    assert_same_rows(got[["customer_id", "customer_status"]], known)
    assert got["prob_closed"].between(0, 1).all()
    closed = got["customer_status"] == "closed_account"
    assert got["risk_rank"].isna().equals(closed)
    active = got[~closed].sort_values(["prob_closed", "customer_id"], ascending=[False, True])
    assert (active["risk_rank"] == np.arange(1, len(active) + 1)).all()
    ranks = got["prob_closed"].rank()
    assert (ranks[closed].mean() - (closed.sum() + 1) / 2) / (~closed).sum() >= 0.85
    assert_same_rows(read_published(spark, "at_risk_customers").toPandas(), got[~closed])


@pytest.mark.parametrize("report", ["sentiment_breakdown", "department_ratings", "complaint_words", "class_ratings"])
def test_the_review_run_writes_what_the_reports_return(spark, data_root, review_run, report):
    assert_same_rows(read_published(spark, f"report_{report}").toPandas(),
                     getattr(reviews, report)(spark, os.path.join(data_root, "sf0.01")).toPandas())


def test_the_review_run_counts_its_tables(spark, data_root, review_run):
    clean = reviews.clean_reviews(spark, os.path.join(data_root, "sf0.01")).count()
    assert review_run["reviews_clean"] == review_run["reviews_scored"] == clean
    for name in reviews.REPORTS:
        assert review_run[f"report_{name}"] == read_published(spark, f"report_{name}").count()


@pytest.fixture(scope="module")
def review_run(spark, data_root):
    return {r.table_name: r.rows for r in reviews.review_sentiment_run(spark, os.path.join(data_root, "sf0.01")).collect()}
