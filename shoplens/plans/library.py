"""Lending-library jobs: circulation reports, constraint checks and table changes.

Every job takes ``(spark, data_dir)`` and reads the exported tables from
``data_dir``. Loans (``borrows``) are always de-duplicated first: the export
repeats some rows exactly, and a repeated row is one loan.

Joins are written as plain equi-joins. Spark's planner broadcasts a side only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides; adaptive execution splits skewed partitions
(a hot material or the busiest staff member) at run time. Aggregations run
before joins wherever the result allows, so a join touches one row per key
instead of one per loan.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import as_date, month_start, safe_ratio
from ..functions.text import loose_text
from ..operators import relational as rel
from ..session import publish, published_path
from ..sources.schemas import FOREIGN_KEYS, LIBRARY_TABLES, MAX_LENGTHS, PRIMARY_KEYS, REQUIRED
from ..sources.tables import create_table, read_table

AS_OF = "2023-04-01"
OVERDUE_THRESHOLD = 3


# ---------------------------------------------------------------- building blocks

def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows with exact repeats kept once.

    The export repeats a loan as an exact copy of its row, so rows sharing a
    borrow_id are equal and one row per id is exactly the distinct rows. Keying
    on the id lets Spark read only the columns a report uses.
    """
    return read_table(spark, data_dir, "borrows").dropDuplicates(["borrow_id"])


def is_overdue_open(as_of: str | dt.date | None = AS_OF):
    """Open loan (no return date) due strictly before ``as_of``; a NULL due date is never overdue."""
    return F.col("return_date").isNull() & (F.col("due_date") < as_date(as_of))


def is_occurrence(as_of: str | dt.date | None = AS_OF):
    """A loan due before ``as_of`` that is still open or came back after its due date."""
    due_before = F.col("due_date") < as_date(as_of)
    late = F.col("return_date") > F.col("due_date")
    return F.coalesce(due_before & (F.col("return_date").isNull() | late), F.lit(False))


def occurrence_counts(borrows: DataFrame, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """(member_id, occurrence_count) for every non-NULL borrower, zero counts kept."""
    return (
        borrows.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count_if(is_occurrence(as_of)).alias("occurrence_count"))
    )


def policy_status(members: DataFrame, counts: DataFrame, deactivate: bool = True, reactivate: bool = True,
                  threshold: int = OVERDUE_THRESHOLD) -> DataFrame:
    """Members with their status after the overdue policy, plus ``changed``."""
    joined = members.join(counts, "member_id", "left")
    c = F.col("occurrence_count")
    new = F.col("status")
    if reactivate:
        new = F.when(c.isNotNull() & (c < threshold), F.lit("active")).otherwise(new)
    if deactivate:
        new = F.when(c >= threshold, F.lit("inactive")).otherwise(new)
    return joined.select(
        "member_id", "name", new.alias("status"),
        (~F.col("status").eqNullSafe(new)).alias("changed"),
        *[x for x in members.columns if x not in ("member_id", "name", "status")],
    )


# ---------------------------------------------------------------- reports

def available_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials with no open loan: ``material_id NOT IN (open loans)`` with SQL NULL semantics."""
    materials = read_table(spark, data_dir, "materials")
    open_loans = read_table(spark, data_dir, "borrows").where(F.col("return_date").isNull())
    return rel.not_in(materials, open_loans, "material_id").select("material_id", "title")


def overdue_loans(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """Title, borrow date and due date of each open loan due before ``as_of``."""
    materials = read_table(spark, data_dir, "materials").select("material_id", "title")
    overdue = loans(spark, data_dir).where(is_overdue_open(as_of))
    return overdue.join(materials, "material_id").select("title", "borrow_date", "due_date")


def most_borrowed_titles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` titles with most returned loans; loans are counted per material before the join."""
    materials = read_table(spark, data_dir, "materials").select("material_id", "title")
    per_material = (
        loans(spark, data_dir).where(F.col("return_date").isNotNull())
        .groupBy("material_id").agg(F.count(F.lit(1)).alias("n"))
    )
    per_title = per_material.join(materials, "material_id").groupBy("title").agg(
        F.sum("n").alias("borrow_count")
    )
    return rel.top_k(per_title, [F.col("borrow_count").desc(), F.col("title").asc()], k)


def _first_name(df: DataFrame, key: str) -> DataFrame:
    """One-row frame with the name at the lowest ``key``."""
    return df.agg(F.min_by("name", key).alias("name"))


def author_material_count(spark: SparkSession, data_dir: str, name: str | None = None, any_spelling: bool = False) -> DataFrame:
    """Authorship rows of the authors named ``name`` (default: the author with the lowest id).

    With ``any_spelling`` the name may differ in case, accents and white space.
    """
    authors = read_table(spark, data_dir, "authors")
    target = _first_name(authors, "author_id") if name is None else spark.range(1).select(F.lit(name).alias("name"))
    spelt = loose_text("name") if any_spelling else F.col("name")
    chosen = authors.withColumn("spelt", spelt).join(target.select(spelt.alias("spelt")), "spelt", "left_semi").select(
        "author_id", F.col("name").alias("author_name"))
    links = read_table(spark, data_dir, "authorships").select("author_id")
    return chosen.join(links, "author_id").groupBy("author_name").agg(
        F.count(F.lit(1)).alias("material_count")
    )


def multi_author_materials(spark: SparkSession, data_dir: str, min_authors: int = 2) -> DataFrame:
    """Materials with at least ``min_authors`` authorship entries (non-NULL author ids, repeats counted)."""
    per_material = read_table(spark, data_dir, "authorships").groupBy("material_id").agg(
        F.count("author_id").alias("author_count")
    )
    materials = read_table(spark, data_dir, "materials").select("material_id", "title")
    return (
        materials.join(per_material, "material_id")
        .where(F.col("author_count") >= min_authors)
        .select("material_id", "title", "author_count")
    )


def _loans_per_genre(spark: SparkSession, data_dir: str, borrows: DataFrame) -> DataFrame:
    materials = read_table(spark, data_dir, "materials").select("material_id", "genre_id")
    genres = read_table(spark, data_dir, "genres").select("genre_id", F.col("name").alias("genre_name"))
    return borrows.join(materials, "material_id").join(genres, "genre_id")


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per genre name, largest first; loans are first counted per material."""
    per_material = loans(spark, data_dir).groupBy("material_id").agg(F.count(F.lit(1)).alias("n"))
    joined = _loans_per_genre(spark, data_dir, per_material)
    return (
        joined.groupBy("genre_name").agg(F.sum("n").alias("borrow_count"))
        .orderBy(F.col("borrow_count").desc(), "genre_name")
    )


def genre_late_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: returned loans, those returned after the due date, and that share."""
    returned = loans(spark, data_dir).where(F.col("return_date").isNotNull())
    per_material = returned.groupBy("material_id").agg(
        F.count(F.lit(1)).alias("r"),
        F.count_if(F.col("return_date") > F.col("due_date")).alias("rl"),
    )
    per_genre = _loans_per_genre(spark, data_dir, per_material).groupBy("genre_name").agg(
        F.sum("r").alias("returned"), F.sum("rl").alias("returned_late")
    )
    return per_genre.withColumn("late_share", safe_ratio(F.col("returned_late"), F.col("returned")))


def loans_in_period(spark: SparkSession, data_dir: str, start: str = "2020-09-01",
                    end: str = "2020-10-31") -> DataFrame:
    """Loans made between ``start`` and ``end``, both days included."""
    in_period = F.col("borrow_date").between(as_date(start), as_date(end))
    return loans(spark, data_dir).agg(F.count_if(in_period).alias("loan_count"))


def overdue_materials(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    return loans(spark, data_dir).where(is_overdue_open(as_of)).select(
        "borrow_id", "member_id", "material_id", "due_date"
    )


def overdue_alerts(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """Every overdue open loan with its borrower's id and name (unknown borrowers drop out)."""
    members = read_table(spark, data_dir, "members").select("member_id", F.col("name").alias("member_name"))
    overdue = overdue_materials(spark, data_dir, as_of)
    return overdue.join(members, "member_id").select(
        "borrow_id", "member_id", "member_name", "material_id", "due_date"
    )


def overdue_occurrences(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    return occurrence_counts(loans(spark, data_dir), as_of)


def member_loan_summary(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = AS_OF) -> DataFrame:
    """Per member, loans aggregated first and then joined, so members without loans show zeros."""
    members = read_table(spark, data_dir, "members").select("member_id")
    per_member = loans(spark, data_dir).groupBy("member_id").agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("return_date").isNull()).alias("open_loans"),
        F.count_if(is_overdue_open(as_of)).alias("overdue_loans"),
        F.count_if(F.col("return_date") > F.col("due_date")).alias("late_returns"),
        F.min("borrow_date").alias("first_borrow"),
        F.max("borrow_date").alias("last_borrow"),
    )
    zero = F.lit(0).cast("bigint")
    return members.join(per_member, "member_id", "left").select(
        "member_id",
        *[F.coalesce(c, zero).alias(c) for c in ("loans", "open_loans", "overdue_loans", "late_returns")],
        "first_borrow", "last_borrow",
    )


def author_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per author through the authorship bridge; co-authors each count a loan."""
    pairs = (
        read_table(spark, data_dir, "authorships")
        .where(F.col("author_id").isNotNull() & F.col("material_id").isNotNull())
        .select("author_id", "material_id").dropDuplicates()
    )
    per_material = loans(spark, data_dir).groupBy("material_id").agg(F.count(F.lit(1)).alias("n"))
    per_author = pairs.join(per_material, "material_id", "left").groupBy("author_id").agg(
        F.count(F.lit(1)).alias("material_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("loan_count"),
    )
    authors = read_table(spark, data_dir, "authors").select("author_id", "name")
    return authors.join(per_author, "author_id").select("author_id", "name", "material_count", "loan_count")


def staff_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, distinct borrowers and open loans per staff id (NULL its own group).

    Distinct borrowers are counted from (staff, member) pairs aggregated first, so
    the busiest staff member's share is reduced map-side before the final count.
    """
    pairs = loans(spark, data_dir).groupBy("staff_id", "member_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("return_date").isNull()).alias("o")
    )
    per_staff = pairs.groupBy("staff_id").agg(
        F.sum("n").alias("loans"),
        F.count("member_id").alias("distinct_members"),
        F.sum("o").alias("open_loans"),
    )
    staff = read_table(spark, data_dir, "staff").select("staff_id", F.col("name").alias("staff_name"))
    return per_staff.join(staff, "staff_id", "left").select(
        "staff_id", "staff_name", "loans", "distinct_members", "open_loans"
    )


def monthly_loans_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans and distinct materials per catalog name and borrow month."""
    per_material_month = loans(spark, data_dir).groupBy(
        "material_id", month_start("borrow_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"))
    materials = read_table(spark, data_dir, "materials").select("material_id", "catalog_id")
    catalogs = read_table(spark, data_dir, "catalogs").select("catalog_id", F.col("name").alias("catalog_name"))
    joined = per_material_month.join(materials, "material_id").join(catalogs, "catalog_id", "left")
    return joined.groupBy("catalog_name", "month").agg(
        F.sum("n").alias("loans"), F.count_distinct("material_id").alias("distinct_materials")
    )


# ---------------------------------------------------------------- table changes

def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loan table with exact repeats kept once, written (replacing any earlier run)."""
    return publish(loans(spark, data_dir), "library_borrows")


def with_returns(borrows: DataFrame, material_id: int, on: str | dt.date) -> DataFrame:
    """Loans with every open one of ``material_id`` closed on ``on``."""
    closing = (F.col("material_id") == F.lit(material_id)) & F.col("return_date").isNull()
    return borrows.withColumn("return_date", F.when(closing, as_date(on)).otherwise(F.col("return_date")))


def return_material(spark: SparkSession, data_dir: str, material_id: int = 1,
                    on: str | dt.date = AS_OF) -> DataFrame:
    """Close every open loan of ``material_id`` on ``on``; write the updated loan table."""
    written = publish(with_returns(loans(spark, data_dir), material_id, on), "library_borrows_returned")
    return written.where(F.col("material_id") == F.lit(material_id)).select("borrow_id", "material_id", "return_date")


def remove_member(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """Delete the one member called ``name`` and all their loans; write both tables.

    The default name is that of the member with the lowest id. No match removes
    nothing; several matches raise before anything is written.
    """
    members = read_table(spark, data_dir, "members")
    if name is None:
        name = _first_name(members, "member_id").first()["name"]
    matched = members.where(F.col("name") == F.lit(name)).select("member_id").limit(2).collect()
    if len(matched) > 1:
        raise ValueError(f"member name {name!r} matches several members; nothing removed")
    member_id = matched[0]["member_id"] if matched else None
    borrows = loans(spark, data_dir)
    if member_id is None:
        kept_members, kept_loans = members, borrows
    else:
        kept_members = members.where(F.col("member_id") != F.lit(member_id))
        kept_loans = borrows.where(~F.col("member_id").eqNullSafe(F.lit(member_id)))
    # Loans go first: a reader in between must not find loans of a missing member.
    kept_loans = publish(kept_loans, "library_borrows_removed")
    kept_members = publish(kept_members, "library_members_removed")
    # Plain equality: with no match (NULL id) no loan counts, not even those without a member.
    removed = borrows.agg(F.count_if(F.col("member_id") == F.lit(member_id)).alias("loans_removed"))
    return removed.select(
        F.lit(member_id).cast("bigint").alias("member_id"), "loans_removed",
        kept_members.agg(F.count(F.lit(1))).scalar().alias("members_remaining"),
        kept_loans.agg(F.count(F.lit(1))).scalar().alias("loans_remaining"),
    )


class DeleteRefused(RuntimeError):
    """A delete that would leave rows referring to the deleted key."""


def delete_material(spark: SparkSession, data_dir: str, material_id: int) -> DataFrame:
    """Delete ``material_id`` unless loans or authorships refer to it; raises DeleteRefused then."""
    refs = [
        read_table(spark, data_dir, t).where(F.col("material_id") == F.lit(material_id)).select("material_id")
        for t in ("borrows", "authorships")
    ]
    if refs[0].unionByName(refs[1]).limit(1).count():
        raise DeleteRefused(f"material {material_id} is still referred to by loans or authorships")
    materials = read_table(spark, data_dir, "materials")
    return publish(materials.where(~F.col("material_id").eqNullSafe(F.lit(material_id))), "library_materials")


def report_refusal(spark: SparkSession, material_id: int, refused: DeleteRefused) -> None:
    logging.getLogger(__name__).warning("remove_material refused: %s", refused)
    publish(spark.createDataFrame([(material_id, str(refused))], "material_id bigint, reason string"), "library_refusals")


def remove_material(spark: SparkSession, data_dir: str, material_id: int = 32) -> DataFrame:
    """All materials after trying to delete ``material_id``; a refused delete leaves them unchanged."""
    try:
        out = delete_material(spark, data_dir, material_id)
    except DeleteRefused as refused:
        report_refusal(spark, material_id, refused)
        out = read_table(spark, data_dir, "materials")
    return out.select("material_id", "title", "publication_date", "catalog_id", "genre_id")


NEW_MATERIAL = {"author": "New Author", "title": "New book", "publication_date": "2020-08-01", "catalog_id": 3,
                "genre": "Mystery & Thriller"}


def insert_material(spark: SparkSession, data_dir: str | Mapping[str, DataFrame], author: str, title: str,
                    publication_date: str, catalog_id: int, genre: str, folder: str) -> dict[str, DataFrame]:
    """Add an author, a material and their link under fresh ids; the three tables, written as ``folder``/<table>."""
    tables = {t: read_table(spark, data_dir, t) for t in ("authors", "materials", "authorships")}
    genres = read_table(spark, data_dir, "genres")
    genre_ids = genres.where(F.col("name") == F.lit(genre)).select("genre_id").limit(2).collect()
    if len(genre_ids) > 1:
        raise ValueError(f"genre name {genre!r} is not unique")
    genre_id = genre_ids[0]["genre_id"] if genre_ids else None

    def next_id(table: str):
        key = PRIMARY_KEYS[table]
        return tables[table].agg(F.coalesce(F.max(key), F.lit(0)) + 1).scalar().alias(key)

    ids = spark.range(1).select(*[next_id(t) for t in tables])
    new = {
        "authors": ids.select("author_id", F.lit(author).alias("name"), F.lit(None).cast("date").alias("birth_date"),
                              F.lit(None).cast("string").alias("nationality")),
        "materials": ids.select("material_id", F.lit(title).alias("title"),
                                as_date(publication_date).alias("publication_date"),
                                F.lit(catalog_id).cast("bigint").alias("catalog_id"),
                                F.lit(genre_id).cast("bigint").alias("genre_id")),
        "authorships": ids.select("authorship_id", "author_id", "material_id"),
    }
    return {t: publish(tables[t].unionByName(new[t]), f"{folder}/{t}") for t in tables}


def add_material(spark: SparkSession, data_dir: str, **details) -> DataFrame:
    """Insert an author, a material and their link (see ``NEW_MATERIAL``); read the pair back through the link."""
    written = insert_material(spark, data_dir, **NEW_MATERIAL | details, folder="library_added")
    links = written["authorships"]
    newest = links.agg(F.max("authorship_id").alias("authorship_id"))
    return (
        links.join(newest, "authorship_id")
        .join(written["authors"].select("author_id", F.col("name").alias("author_name")), "author_id")
        .join(written["materials"].select("material_id", F.col("title").alias("material_title"), "genre_id"), "material_id")
        .select("author_id", "author_name", "material_id", "material_title", "genre_id", "authorship_id")
    )


def deactivate_members(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = AS_OF,
                       threshold: int = OVERDUE_THRESHOLD) -> DataFrame:
    members = read_table(spark, data_dir, "members")
    counts = occurrence_counts(loans(spark, data_dir), as_of)
    updated = policy_status(members, counts, deactivate=True, reactivate=False, threshold=threshold)
    written = publish(updated.drop("changed"), "library_members_deactivated")
    return written.select("member_id", "name", "status")


def reactivate_members(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = AS_OF,
                       threshold: int = OVERDUE_THRESHOLD) -> DataFrame:
    members = read_table(spark, data_dir, "members")
    counts = occurrence_counts(loans(spark, data_dir), as_of)
    updated = policy_status(members, counts, deactivate=False, reactivate=True, threshold=threshold)
    written = publish(updated.drop("changed"), "library_members_reactivated")
    return written.select("member_id", "name", "status")


def member_status_policy(spark: SparkSession, data_dir: str, as_of: str | dt.date | None = AS_OF,
                         threshold: int = OVERDUE_THRESHOLD) -> DataFrame:
    """Overdue alerts, then the whole member table rewritten in one write with the new statuses.

    The new table goes to a fresh folder in a single job, so readers of the
    published table never see a half-updated one.
    """
    publish(overdue_alerts(spark, data_dir, as_of), "library_overdue_alerts")
    members = read_table(spark, data_dir, "members")
    counts = occurrence_counts(loans(spark, data_dir), as_of)
    updated = policy_status(members, counts, threshold=threshold)
    written = publish(updated, "library_members_policy")
    return written.select("member_id", "name", "status", "changed")


SCRIPT_REPORTS = [available_materials, overdue_loans, most_borrowed_titles, author_material_count, multi_author_materials,
                  genre_popularity, loans_in_period]


def library_script_run(spark: SparkSession, data_dir: str, material_id: int = 1, member_id: int = 5,
                       removed_material_id: int = 32) -> DataFrame:
    """Reports, returns, removals, an addition and the overdue policy, each on the tables the earlier steps left.

    Every report is written as ``library_script/<job>`` and every changed table, as
    the last step leaves it, as ``library_script/<table>``. Returns and the removed
    member's loans change the loan table in one write. Returns one row per step with
    its number of rows.
    """
    tables = {t: read_table(spark, data_dir, t) for t in LIBRARY_TABLES}
    tables["borrows"] = loans(spark, data_dir)
    steps: list[tuple[str, int]] = []

    def report(job) -> None:
        steps.append((job.__name__, publish(job(spark, tables), f"library_script/{job.__name__}").count()))

    for job in SCRIPT_REPORTS:
        report(job)

    members, borrows = tables["members"], tables["borrows"]
    of_material, of_member = (F.col(c) == F.lit(i) for c, i in (("material_id", material_id), ("member_id", member_id)))
    closed, deleted = borrows.agg(F.count_if(of_material & F.col("return_date").isNull()), F.count_if(of_member)).first()
    steps.append(("return_material", closed))
    steps.append(("remove_member", deleted + members.where(of_member).count()))
    kept = with_returns(borrows, material_id, AS_OF).where(~F.coalesce(of_member, F.lit(False)))
    tables["borrows"] = publish(kept, "library_script/borrows")
    tables["members"] = members.where(~F.coalesce(of_member, F.lit(False)))

    before = tables["materials"].count()
    try:
        tables["materials"] = delete_material(spark, tables, removed_material_id)
    except DeleteRefused as refused:
        report_refusal(spark, removed_material_id, refused)
    steps.append(("remove_material", before - tables["materials"].count()))

    added = insert_material(spark, tables, **NEW_MATERIAL, folder="library_script")
    steps.append(("add_material", sum(rows.count() - tables[t].count() for t, rows in added.items())))
    tables |= added

    report(overdue_alerts)
    counts = occurrence_counts(tables["borrows"])
    tables["members"] = publish(policy_status(tables["members"], counts).drop("changed"), "library_script/members")
    late = F.col("occurrence_count") >= OVERDUE_THRESHOLD
    known = counts.join(tables["members"], "member_id", "left_semi").agg(F.count_if(late), F.count_if(~late)).first()
    steps += zip(("deactivate_members", "reactivate_members"), known)
    return spark.createDataFrame([(i, *s) for i, s in enumerate(steps, 1)], "step int, job string, row_count bigint")


# ---------------------------------------------------------------- constraint checks

def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in LIBRARY_TABLES}


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """(table, key, occurrences) for NULL keys and keys on more than one row."""
    parts = []
    for table, df in _tables(spark, data_dir).items():
        key = PRIMARY_KEYS[table]
        counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counts.where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
            .select(F.lit(table).alias("table_name"), "key_value", "occurrences")
        )
    return _union(parts)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for table, columns in REQUIRED.items():
        df = read_table(spark, data_dir, table)
        key = PRIMARY_KEYS[table]
        for column in columns:
            parts.append(
                df.where(F.col(column).isNull())
                .groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("violations"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "key_value", "violations")
            )
    return _union(parts)


def orphans(child: DataFrame, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``fk`` matches no parent key (anti join)."""
    keys = parent.select(F.col(parent_key).alias(fk)).where(F.col(fk).isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti")


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    parts = []
    for child, fk, parent, parent_key in FOREIGN_KEYS:
        missing = orphans(tables[child], fk, tables[parent], parent_key)
        parts.append(missing.select(
            F.lit(child).alias("child_table"), F.lit(fk).alias("fk_column"),
            F.col(PRIMARY_KEYS[child]).alias("child_key"), F.col(fk).alias("missing_value"),
        ))
    return _union(parts).dropDuplicates()


def over_length_values(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for (table, column), limit in MAX_LENGTHS.items():
        df = read_table(spark, data_dir, table)
        parts.append(
            df.where(F.length(column) > limit).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(PRIMARY_KEYS[table]).alias("key_value"), F.length(column).alias("value_length"),
            )
        )
    return _union(parts).dropDuplicates()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_reasons(table: str, distinct: DataFrame, inputs: dict[str, DataFrame]) -> DataFrame:
    """``distinct`` rows of ``table`` with ``reasons``: an array of broken rules, empty when valid.

    A key shared by several rows is found with a count over non-NULL keys only,
    so NULL keys (all rejected anyway) never pile into one task.
    """
    key = PRIMARY_KEYS[table]
    rules = [F.when(F.col(key).isNull(), F.lit("null_primary_key"))]
    shared = (
        distinct.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1).select(key, F.lit(True).alias("__shared"))
    )
    out = distinct.join(shared, key, "left")
    rules.append(F.when(F.col("__shared"), F.lit("duplicate_primary_key")))
    for column in REQUIRED.get(table, []):
        rules.append(F.when(F.col(column).isNull(), F.lit(f"missing_{column}")))
    for child, fk, parent, parent_key in FOREIGN_KEYS:
        if child != table:
            continue
        keys = inputs[parent].select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
        flag = f"__has_{fk}"
        out = out.join(keys.withColumn(flag, F.lit(True)), F.col(fk) == F.col("__pk"), "left").drop("__pk")
        rules.append(F.when(F.col(fk).isNotNull() & F.col(flag).isNull(), F.lit(f"orphan_{fk}")))
    for (t, column), limit in MAX_LENGTHS.items():
        if t == table:
            rules.append(F.when(F.length(column) > limit, F.lit(f"too_long_{column}")))
    reasons = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return out.withColumn("reasons", reasons).select(*distinct.columns, "reasons")


def library_load(spark: SparkSession, data_dir: str, database: str = "library") -> DataFrame:
    """Load the eight export files, quarantine rows breaking a rule, write accepted rows as tables.

    Accepted rows are found under the table's name in the ``database`` namespace,
    rejected rows with their reasons under ``<table>_quarantine``. Each run writes
    new files and then points the tables at them, so a rerun replaces each table's
    rows in one step, from any session.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    inputs = _tables(spark, data_dir)
    report = []
    for table in LIBRARY_TABLES:
        raw = inputs[table]
        checked = quarantine_reasons(table, raw.dropDuplicates(), inputs)
        stage = publish(checked, f"library_load_{table}")
        good = stage.where(F.size("reasons") == 0).drop("reasons")
        bad = stage.where(F.size("reasons") > 0)
        for name, rows in ((table, good), (f"{table}_quarantine", bad)):
            create_table(spark, database, name, rows.schema, published_path(spark, rows, f"{database}/{name}"))
        counts = stage.agg(
            F.count(F.lit(1)).alias("rows_distinct"),
            F.count_if(F.size("reasons") > 0).alias("rows_quarantined"),
        )
        rows_read = raw.agg(F.count(F.lit(1))).scalar()
        report.append(counts.select(
            F.lit(table).alias("table_name"), rows_read.alias("rows_read"), "rows_distinct", "rows_quarantined",
            (F.col("rows_distinct") - F.col("rows_quarantined")).alias("rows_written"),
        ))
    return _union(report)



# ---------------------------------------------------------------- SQL statements of the reports
# Plain SQL statements of what the reports above return, over the export tables
# registered as views under their own names. Tests run them in DuckDB and
# compare the rows with the Spark jobs.

LOANS_CTE = "WITH loans AS (SELECT DISTINCT * FROM borrows)"

AVAILABLE_MATERIALS_SQL = """
SELECT material_id, title FROM materials
WHERE material_id NOT IN (SELECT material_id FROM borrows WHERE return_date IS NULL)
"""

OVERDUE_LOANS_SQL = LOANS_CTE + """
SELECT m.title, l.borrow_date, l.due_date
FROM loans l JOIN materials m ON l.material_id = m.material_id
WHERE l.return_date IS NULL AND l.due_date < DATE '2023-04-01'
"""

MOST_BORROWED_TITLES_SQL = LOANS_CTE + """
SELECT m.title, count(*) AS borrow_count
FROM loans l JOIN materials m ON l.material_id = m.material_id
WHERE l.return_date IS NOT NULL
GROUP BY m.title ORDER BY borrow_count DESC, m.title LIMIT 10
"""

AUTHOR_MATERIAL_COUNT_SQL = """
SELECT a.name AS author_name, count(*) AS material_count
FROM authors a JOIN authorships w ON a.author_id = w.author_id
WHERE a.name = (SELECT name FROM authors ORDER BY author_id LIMIT 1)
GROUP BY a.name
"""

MULTI_AUTHOR_MATERIALS_SQL = """
SELECT m.material_id, m.title, count(w.author_id) AS author_count
FROM materials m JOIN authorships w ON m.material_id = w.material_id
GROUP BY m.material_id, m.title HAVING count(w.author_id) >= 2
"""

GENRE_POPULARITY_SQL = LOANS_CTE + """
SELECT g.name AS genre_name, count(*) AS borrow_count
FROM loans l JOIN materials m ON l.material_id = m.material_id JOIN genres g ON m.genre_id = g.genre_id
GROUP BY g.name ORDER BY borrow_count DESC
"""

GENRE_LATE_RETURNS_SQL = LOANS_CTE + """
SELECT g.name AS genre_name, count(*) AS returned,
       count(*) FILTER (WHERE l.return_date > l.due_date) AS returned_late,
       count(*) FILTER (WHERE l.return_date > l.due_date) / count(*) AS late_share
FROM loans l JOIN materials m ON l.material_id = m.material_id JOIN genres g ON m.genre_id = g.genre_id
WHERE l.return_date IS NOT NULL
GROUP BY g.name
"""

LOANS_IN_PERIOD_SQL = LOANS_CTE + """
SELECT count(*) AS loan_count FROM loans
WHERE borrow_date BETWEEN DATE '2020-09-01' AND DATE '2020-10-31'
"""

OVERDUE_MATERIALS_SQL = LOANS_CTE + """
SELECT borrow_id, member_id, material_id, due_date FROM loans
WHERE return_date IS NULL AND due_date < DATE '2023-04-01'
"""

OVERDUE_ALERTS_SQL = LOANS_CTE + """
SELECT l.borrow_id, l.member_id, p.name AS member_name, l.material_id, l.due_date
FROM loans l JOIN members p ON l.member_id = p.member_id
WHERE l.return_date IS NULL AND l.due_date < DATE '2023-04-01'
"""

OCCURRENCES_CTE = LOANS_CTE + """,
occ AS (
  SELECT member_id,
         count(*) FILTER (WHERE due_date < DATE '2023-04-01'
                            AND (return_date IS NULL OR return_date > due_date)) AS occurrence_count
  FROM loans WHERE member_id IS NOT NULL GROUP BY member_id)
"""

OVERDUE_OCCURRENCES_SQL = OCCURRENCES_CTE + "SELECT member_id, occurrence_count FROM occ"

DEACTIVATE_MEMBERS_SQL = OCCURRENCES_CTE + """
SELECT p.member_id, p.name,
       CASE WHEN o.occurrence_count >= 3 THEN 'inactive' ELSE p.status END AS status
FROM members p LEFT JOIN occ o ON p.member_id = o.member_id
"""

REACTIVATE_MEMBERS_SQL = OCCURRENCES_CTE + """
SELECT p.member_id, p.name,
       CASE WHEN o.occurrence_count < 3 THEN 'active' ELSE p.status END AS status
FROM members p LEFT JOIN occ o ON p.member_id = o.member_id
"""

MEMBER_STATUS_POLICY_SQL = OCCURRENCES_CTE + """,
new AS (
  SELECT p.member_id, p.name, p.status AS old_status,
         CASE WHEN o.occurrence_count >= 3 THEN 'inactive'
              WHEN o.occurrence_count < 3 THEN 'active'
              ELSE p.status END AS status
  FROM members p LEFT JOIN occ o ON p.member_id = o.member_id)
SELECT member_id, name, status, status IS DISTINCT FROM old_status AS changed FROM new
"""

MEMBER_LOAN_SUMMARY_SQL = LOANS_CTE + """
SELECT p.member_id,
       count(l.borrow_id) AS loans,
       count(l.borrow_id) FILTER (WHERE l.return_date IS NULL) AS open_loans,
       count(l.borrow_id) FILTER (WHERE l.return_date IS NULL AND l.due_date < DATE '2023-04-01') AS overdue_loans,
       count(l.borrow_id) FILTER (WHERE l.return_date > l.due_date) AS late_returns,
       min(l.borrow_date) AS first_borrow, max(l.borrow_date) AS last_borrow
FROM members p LEFT JOIN loans l ON p.member_id = l.member_id
GROUP BY p.member_id
"""

AUTHOR_LOAN_COUNTS_SQL = LOANS_CTE + """,
pairs AS (SELECT DISTINCT author_id, material_id FROM authorships
          WHERE author_id IS NOT NULL AND material_id IS NOT NULL),
per_material AS (SELECT material_id, count(*) AS n FROM loans GROUP BY material_id)
SELECT a.author_id, a.name, count(*) AS material_count, coalesce(sum(pm.n), 0) AS loan_count
FROM pairs p JOIN authors a ON a.author_id = p.author_id
LEFT JOIN per_material pm ON pm.material_id = p.material_id
GROUP BY a.author_id, a.name
"""

STAFF_WORKLOAD_SQL = LOANS_CTE + """
SELECT l.staff_id, s.name AS staff_name, count(*) AS loans,
       count(DISTINCT l.member_id) AS distinct_members,
       count(*) FILTER (WHERE l.return_date IS NULL) AS open_loans
FROM loans l LEFT JOIN staff s ON l.staff_id = s.staff_id
GROUP BY l.staff_id, s.name
"""

MONTHLY_LOANS_BY_CATALOG_SQL = LOANS_CTE + """
SELECT c.name AS catalog_name, CAST(date_trunc('month', l.borrow_date) AS DATE) AS month,
       count(*) AS loans, count(DISTINCT l.material_id) AS distinct_materials
FROM loans l JOIN materials m ON l.material_id = m.material_id
LEFT JOIN catalogs c ON m.catalog_id = c.catalog_id
GROUP BY 1, 2
"""

LOAD_LOANS_SQL = "SELECT DISTINCT * FROM borrows"

RETURN_MATERIAL_SQL = LOANS_CTE + """
SELECT borrow_id, material_id, coalesce(return_date, DATE '2023-04-01') AS return_date
FROM loans WHERE material_id = 1
"""

PRIMARY_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS occurrences FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

NOT_NULL_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {PRIMARY_KEYS[t]} AS key_value, count(*) AS violations "
    f"FROM {t} WHERE {c} IS NULL GROUP BY {PRIMARY_KEYS[t]}"
    for t, cols in REQUIRED.items() for c in cols
)

FOREIGN_KEY_ORPHANS_SQL = " UNION ".join(
    f"SELECT '{c}' AS child_table, '{fk}' AS fk_column, {PRIMARY_KEYS[c]} AS child_key, {fk} AS missing_value "
    f"FROM {c} WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"
    for c, fk, p, pk in FOREIGN_KEYS
)

OVER_LENGTH_VALUES_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {PRIMARY_KEYS[t]} AS key_value, "
    f"CAST(length({c}) AS INTEGER) AS value_length FROM {t} WHERE length({c}) > {n}"
    for (t, c), n in MAX_LENGTHS.items()
)
