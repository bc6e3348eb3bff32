"""Each report equals its plain-SQL statement run in DuckDB over the same files."""

import os

import duckdb
import pytest

from shoplens.plans import catalogue, churn, circulation, library, reviews
from helpers import assert_same_rows

TABLES = ["reviews", "accounts", "catalogs", "genres", "staff", "authors", "members", "materials",
          "authorships", "borrows", "word_lists"]

CASES = [
    (library.available_materials, library.AVAILABLE_MATERIALS_SQL),
    (library.overdue_loans, library.OVERDUE_LOANS_SQL),
    (library.most_borrowed_titles, library.MOST_BORROWED_TITLES_SQL),
    (library.author_material_count, library.AUTHOR_MATERIAL_COUNT_SQL),
    (library.multi_author_materials, library.MULTI_AUTHOR_MATERIALS_SQL),
    (library.genre_popularity, library.GENRE_POPULARITY_SQL),
    (library.genre_late_returns, library.GENRE_LATE_RETURNS_SQL),
    (library.loans_in_period, library.LOANS_IN_PERIOD_SQL),
    (library.overdue_materials, library.OVERDUE_MATERIALS_SQL),
    (library.overdue_alerts, library.OVERDUE_ALERTS_SQL),
    (library.overdue_occurrences, library.OVERDUE_OCCURRENCES_SQL),
    (library.deactivate_members, library.DEACTIVATE_MEMBERS_SQL),
    (library.reactivate_members, library.REACTIVATE_MEMBERS_SQL),
    (library.member_status_policy, library.MEMBER_STATUS_POLICY_SQL),
    (library.member_loan_summary, library.MEMBER_LOAN_SUMMARY_SQL),
    (library.author_loan_counts, library.AUTHOR_LOAN_COUNTS_SQL),
    (library.staff_workload, library.STAFF_WORKLOAD_SQL),
    (library.monthly_loans_by_catalog, library.MONTHLY_LOANS_BY_CATALOG_SQL),
    (library.load_loans, library.LOAD_LOANS_SQL),
    (library.return_material, library.RETURN_MATERIAL_SQL),
    (library.primary_key_violations, library.PRIMARY_KEY_VIOLATIONS_SQL),
    (library.not_null_violations, library.NOT_NULL_VIOLATIONS_SQL),
    (library.foreign_key_orphans, library.FOREIGN_KEY_ORPHANS_SQL),
    (library.over_length_values, library.OVER_LENGTH_VALUES_SQL),
    (circulation.copies_needed, circulation.COPIES_NEEDED_SQL),
    (circulation.member_cohorts, circulation.MEMBER_COHORTS_SQL),
    (circulation.member_loan_gaps, circulation.MEMBER_LOAN_GAPS_SQL),
    (catalogue.catalogue_works, catalogue.CATALOGUE_WORKS_SQL),
    (reviews.clean_reviews, reviews.CLEAN_REVIEWS_SQL),
    (reviews.review_language_share, reviews.REVIEW_LANGUAGE_SHARE_SQL),
    (reviews.item_highlight_reviews, reviews.ITEM_HIGHLIGHT_REVIEWS_SQL),
    (reviews.review_ingest, reviews.REVIEW_INGEST_SQL),
    (reviews.review_duplicate_report, reviews.REVIEW_DUPLICATE_REPORT_SQL),
    (reviews.late_review_arrivals, reviews.LATE_REVIEW_ARRIVALS_SQL),
    (reviews.reviews_per_department, reviews.REVIEWS_PER_DEPARTMENT_SQL),
    (reviews.department_ratings, reviews.DEPARTMENT_RATINGS_SQL),
    (reviews.rating_matrix, reviews.RATING_MATRIX_SQL),
    (reviews.class_ratings, reviews.CLASS_RATINGS_SQL),
    (reviews.items_needing_improvement, reviews.ITEMS_NEEDING_IMPROVEMENT_SQL),
    (reviews.most_reviewed_items, reviews.MOST_REVIEWED_ITEMS_SQL),
    (reviews.top_ages, reviews.TOP_AGES_SQL),
    (reviews.review_word_counts, reviews.REVIEW_WORD_COUNTS_SQL),
    (reviews.item_rating_trend, reviews.ITEM_RATING_TREND_SQL),
    (churn.load_accounts, churn.LOAD_ACCOUNTS_SQL),
    (churn.age_by_status, churn.AGE_BY_STATUS_SQL),
    (churn.income_by_status, churn.INCOME_BY_STATUS_SQL),
    (churn.closure_rate_by_card, churn.CLOSURE_RATE_BY_CARD_SQL),
    (churn.closure_rate_by_education, churn.CLOSURE_RATE_BY_EDUCATION_SQL),
    (churn.status_shares_by_education, churn.STATUS_SHARES_BY_EDUCATION_SQL),
    (churn.age_histogram_by_education, churn.AGE_HISTOGRAM_BY_EDUCATION_SQL),
    (churn.income_box_by_card, churn.INCOME_BOX_BY_CARD_SQL),
    (churn.churn_roc_auc, churn.CHURN_ROC_AUC_SQL),
    (churn.churn_class_metrics, churn.CHURN_CLASS_METRICS_SQL),
]


def _duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    expected = _duck(data_dir).execute(sql).df()
    actual = job(spark, data_dir).toPandas()
    assert_same_rows(actual, expected)
