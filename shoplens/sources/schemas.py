"""Declared schemas of the three feeds: reviews, card accounts and the lending library."""

from __future__ import annotations

from pyspark.sql import types as T

B, I, S, D, DT, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REVIEWS = _schema(
    ("review_id", B), ("clothing_id", B), ("age", I), ("title", S), ("review_text", S), ("rating", I),
    ("recommended_ind", S), ("positive_feedback_count", I), ("division_name", S), ("department_name", S),
    ("class_name", S), ("submitted_at", TS), ("loaded_at", TS),
)

ACCOUNTS = _schema(
    ("customer_id", B), ("customer_status", S), ("age", I), ("dependents", I), ("education", S),
    ("marital_status", S), ("employment_status", S), ("income", D), ("card_type", S),
    ("months_since_first_account", I), ("total_accounts", I), ("months_inactive_last_year", I),
    ("contacted_last_year", I), ("credit_limit", D), ("utilization_ratio", D), ("spend_ratio_q4_q1", D),
    ("total_spend_last_year", D), ("transactions_last_year", I), ("transaction_ratio_q4_q1", D),
)

CATALOGS = _schema(("catalog_id", B), ("name", S), ("location", S))
GENRES = _schema(("genre_id", B), ("name", S), ("description", S))
STAFF = _schema(("staff_id", B), ("name", S), ("contact_info", S), ("job_title", S), ("hire_date", DT))
AUTHORS = _schema(("author_id", B), ("name", S), ("birth_date", DT), ("nationality", S))
MEMBERS = _schema(("member_id", B), ("name", S), ("contact_info", S), ("join_date", DT), ("status", S))
MATERIALS = _schema(
    ("material_id", B), ("title", S), ("publication_date", DT), ("catalog_id", B), ("genre_id", B)
)
AUTHORSHIPS = _schema(("authorship_id", B), ("author_id", B), ("material_id", B))
BORROWS = _schema(
    ("borrow_id", B), ("material_id", B), ("member_id", B), ("staff_id", B),
    ("borrow_date", DT), ("due_date", DT), ("return_date", DT),
)
# What the lending desk reports: a 'checkout' with all but the return date, or a 'return' with the loan's id and return date.
LOAN_EVENTS = _schema(("event", S), *[(f.name, f.dataType) for f in BORROWS])

WORD_LISTS = _schema(("word", S), ("kind", S), ("valence", D), ("lemma", S))

SCHEMAS: dict[str, T.StructType] = {
    "reviews": REVIEWS,
    "accounts": ACCOUNTS,
    "catalogs": CATALOGS,
    "genres": GENRES,
    "staff": STAFF,
    "authors": AUTHORS,
    "members": MEMBERS,
    "materials": MATERIALS,
    "authorships": AUTHORSHIPS,
    "borrows": BORROWS,
    "loan_events": LOAN_EVENTS,
    "word_lists": WORD_LISTS,
}

# The eight library tables, their primary keys and the columns the source declares required.
LIBRARY_TABLES = ["catalogs", "genres", "authors", "members", "staff", "materials", "authorships", "borrows"]

PRIMARY_KEYS = {
    "catalogs": "catalog_id",
    "genres": "genre_id",
    "authors": "author_id",
    "members": "member_id",
    "staff": "staff_id",
    "materials": "material_id",
    "authorships": "authorship_id",
    "borrows": "borrow_id",
}

REQUIRED = {
    "catalogs": ["name"],
    "genres": ["name"],
    "authors": ["name"],
    "members": ["name"],
    "staff": ["name"],
    "materials": ["title"],
}

# (child table, foreign-key column, parent table, parent key)
FOREIGN_KEYS = [
    ("materials", "catalog_id", "catalogs", "catalog_id"),
    ("materials", "genre_id", "genres", "genre_id"),
    ("authorships", "author_id", "authors", "author_id"),
    ("authorships", "material_id", "materials", "material_id"),
    ("borrows", "material_id", "materials", "material_id"),
    ("borrows", "member_id", "members", "member_id"),
    ("borrows", "staff_id", "staff", "staff_id"),
]

# Declared text limits in characters: VARCHAR(100), VARCHAR(50) and VARCHAR(255) columns.
MAX_LENGTHS = {
    ("catalogs", "name"): 100,
    ("catalogs", "location"): 100,
    ("genres", "name"): 100,
    ("authors", "name"): 100,
    ("authors", "nationality"): 50,
    ("members", "name"): 100,
    ("members", "contact_info"): 255,
    ("staff", "name"): 100,
    ("staff", "contact_info"): 255,
    ("staff", "job_title"): 100,
    ("materials", "title"): 255,
}

# Card-account factors and their ordered levels; the first status level is the positive class.
STATUS_LEVELS = ["closed_account", "active"]
POSITIVE_STATUS = "closed_account"
NUMERIC_PREDICTORS = [
    "age", "dependents", "income", "months_since_first_account", "total_accounts",
    "months_inactive_last_year", "contacted_last_year", "credit_limit", "utilization_ratio",
    "spend_ratio_q4_q1", "total_spend_last_year", "transactions_last_year", "transaction_ratio_q4_q1",
]
FACTOR_LEVELS = {
    "education": ["associates", "bachelors", "doctorate", "masters"],
    "marital_status": ["divorced", "married", "single"],
    "employment_status": ["full_time", "part_time", "self_employed"],
    "card_type": ["blue", "gold", "silver"],
}
