"""Lending-library planning: copies to hold, borrowing habits, and taking over another branch's catalogue.

The habit reports first count loans per key and calendar day or year. What a
window or a group then holds is bounded by the calendar, however many loans a
popular material or a busy member has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import relational as rel
from ..session import publish, write_once
from ..sources.schemas import PRIMARY_KEYS
from .library import LOANS_CTE, loans


def copies_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per material, the most loans open on one day and the first day with that many.

    A loan is open from its borrow date to its return date, both included, or for
    good without a return date. Loans returned before they began are left out.
    """
    valid = loans(spark, data_dir).where(
        "material_id IS NOT NULL AND borrow_date IS NOT NULL AND (return_date IS NULL OR return_date >= borrow_date)")
    change = lambda day, begun, open_: F.struct(day.alias("day"), F.lit(begun).alias("begun"), F.lit(open_).alias("change"))
    changes = valid.select("material_id", F.explode(F.array(
        change(F.col("borrow_date"), 1, 1), change(F.date_add("return_date", 1), 0, -1))).alias("c"))
    daily = changes.select("material_id", "c.*").where("day IS NOT NULL").groupBy("material_id", "day").agg(
        F.sum("begun").alias("begun"), F.sum("change").alias("change"))
    upto = Window.partitionBy("material_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct("open", (-F.unix_date("day")).alias("earliest")))
    return daily.withColumn("open", F.sum("change").over(upto)).groupBy("material_id").agg(
        F.sum("begun").alias("loans"), peak.alias("peak")).select(
        "material_id", "loans", F.col("peak.open").alias("peak_loans"),
        F.date_from_unix_date(-F.col("peak.earliest")).alias("peak_date"))


def member_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the members whose first loan fell in one year, the share that borrows in each later year."""
    years = loans(spark, data_dir).where("member_id IS NOT NULL AND borrow_date IS NOT NULL").groupBy("member_id").agg(
        F.collect_set(F.year("borrow_date")).alias("years"))
    active = years.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("loan_year")).groupBy(
        "cohort_year", "loan_year").agg(F.count(F.lit(1)).alias("active_members"))
    # Every member of a cohort is active in its first year.
    first = F.max(F.when(F.col("loan_year") == F.col("cohort_year"), F.col("active_members")))
    return active.withColumn("members", first.over(Window.partitionBy("cohort_year"))).select(
        "cohort_year", "loan_year", "members", "active_members",
        (F.col("active_members") / F.col("members")).alias("retention"))


def member_loan_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member, the median number of days from one loan to the next; NULL for a single loan."""
    daily = loans(spark, data_dir).where("member_id IS NOT NULL AND borrow_date IS NOT NULL").groupBy(
        "member_id", "borrow_date").agg(F.count(F.lit(1)).alias("n"))
    before = F.lag("borrow_date").over(Window.partitionBy("member_id").orderBy("borrow_date"))
    gap = lambda days, times, n: F.struct(days.alias("days"), times.alias("times"), n.alias("n"))
    # A day with n loans follows the day before it once and adds n - 1 gaps of zero days.
    gaps = daily.withColumn("since", F.date_diff("borrow_date", before)).select("member_id", F.explode(F.array(
        gap(F.col("since"), F.lit(1).cast("bigint"), F.col("n")),
        gap(F.lit(0), F.col("n") - 1, F.lit(0).cast("bigint")))).alias("g")).select("member_id", "g.*")
    return gaps.groupBy("member_id").agg(
        F.sum("n").alias("loans"), F.percentile("days", 0.5, F.col("times")).alias("median_gap_days"))


def renumbered(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """``incoming`` with fresh ids after the largest existing one, in the order of the old ids (kept as ``old_id``)."""
    largest = existing.agg(F.max(key)).first()[0] or 0
    placed = rel.row_index(incoming, [key], out="__place")
    fresh = placed.withColumn("old_id", F.col(key)).withColumn(key, F.col("__place") + F.lit(largest + 1).cast("bigint"))
    return write_once(fresh.drop("__place"), f"branch_merge/incoming_{key}")


def merge_branch(existing: dict[str, DataFrame], incoming: dict[str, DataFrame]) -> DataFrame:
    """Add another branch's authors, materials and authorships under fresh ids.

    Both arguments map the three table names to frames. The merged tables are
    published as ``merged_<table>`` and the ids given as ``merged_ids``. Returns
    every incoming authorship as it reads in the merged tables. A link that is
    NULL or names no incoming row becomes NULL; where an old id repeats, links go
    to the first row that had it. Equal names and titles are not merged.
    """
    fresh = {t: renumbered(existing[t], incoming[t], PRIMARY_KEYS[t]) for t in ("authors", "materials", "authorships")}
    links = fresh["authorships"]
    for table in ("authors", "materials"):
        key = PRIMARY_KEYS[table]
        ids = fresh[table].where("old_id IS NOT NULL").groupBy("old_id").agg(F.min(key).alias("__new"))
        links = links.join(ids.withColumnRenamed("old_id", key), key, "left").drop(key).withColumnRenamed("__new", key)
    fresh["authorships"] = write_once(links, "branch_merge/links")
    merged = {t: publish(existing[t].unionByName(rows.select(existing[t].columns)), f"merged_{t}") for t, rows in fresh.items()}
    ids = [rows.select(F.lit(t).alias("table"), "old_id", F.col(PRIMARY_KEYS[t]).alias("new_id")) for t, rows in fresh.items()]
    given = publish(ids[0].unionByName(ids[1]).unionByName(ids[2]), "merged_ids")
    return (
        given.where(F.col("table") == "authorships").select(
            F.col("old_id").alias("old_authorship_id"), F.col("new_id").alias("authorship_id"))
        .join(merged["authorships"], "authorship_id")
        .join(merged["authors"].select("author_id", F.col("name").alias("author_name")), "author_id", "left")
        .join(merged["materials"].select("material_id", "title"), "material_id", "left")
        .select("old_authorship_id", "authorship_id", "author_id", "author_name", "material_id", "title")
    )


COPIES_NEEDED_SQL = LOANS_CTE + """,
valid AS (SELECT * FROM loans WHERE material_id IS NOT NULL AND borrow_date IS NOT NULL
          AND (return_date IS NULL OR return_date >= borrow_date)),
days AS (SELECT DISTINCT material_id, borrow_date AS day FROM valid),
open AS (SELECT d.material_id, d.day, count(*) AS n FROM days d JOIN valid v ON v.material_id = d.material_id
         AND v.borrow_date <= d.day AND (v.return_date IS NULL OR v.return_date >= d.day) GROUP BY ALL),
peak AS (SELECT material_id, max(n) AS peak_loans FROM open GROUP BY material_id)
SELECT p.material_id, (SELECT count(*) FROM valid v WHERE v.material_id = p.material_id) AS loans, p.peak_loans,
       min(o.day) AS peak_date
FROM peak p JOIN open o ON o.material_id = p.material_id AND o.n = p.peak_loans
GROUP BY p.material_id, p.peak_loans
"""

MEMBER_COHORTS_SQL = LOANS_CTE + """,
active AS (SELECT DISTINCT member_id, year(borrow_date) AS loan_year FROM loans
           WHERE member_id IS NOT NULL AND borrow_date IS NOT NULL),
cohort AS (SELECT member_id, min(loan_year) AS cohort_year FROM active GROUP BY member_id),
size AS (SELECT cohort_year, count(*) AS members FROM cohort GROUP BY cohort_year)
SELECT cohort_year, loan_year, members, count(*) AS active_members, count(*) / members AS retention
FROM active JOIN cohort USING (member_id) JOIN size USING (cohort_year)
GROUP BY cohort_year, loan_year, members
"""

MEMBER_LOAN_GAPS_SQL = LOANS_CTE + """,
gaps AS (SELECT member_id, borrow_date - lag(borrow_date) OVER (PARTITION BY member_id ORDER BY borrow_date) AS gap
         FROM loans WHERE member_id IS NOT NULL AND borrow_date IS NOT NULL)
SELECT member_id, count(*) AS loans, median(gap) AS median_gap_days FROM gaps GROUP BY member_id
"""
