"""Which materials to recommend to whom, learned from past loans."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import as_date
from ..operators.relational import row_index
from ..session import publish, save_model, write_once
from .library import loans

CUTOFF = "2024-07-01"


def _numbered(past: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key``, numbered from 0: factorisation takes 32-bit integers only."""
    keys = row_index(past.select(key).distinct(), [key], out=number)
    return publish(keys.select(key, F.col(number).cast("int")), f"models/loan_recommendations_{number}s")


def _scored(model: ALSModel, members: DataFrame, k: int) -> DataFrame:
    """(member, material, score) with at least ``k`` materials per member that the member has not borrowed.

    A member with n materials needs the n + ``k`` best ones at most. Members are
    taken together where n is alike within a factor of four, so that what is scored
    for them stays in proportion to their loans.
    """
    levels = members.withColumn("level", F.ceil(F.log2("borrowed") / 2).cast("int"))
    found = []
    for level in sorted(r["level"] for r in levels.select("level").distinct().collect()):
        some = levels.where(F.col("level") == level).select("member")
        found.append(model.recommendForUserSubset(some, k + 4 ** level))
    scored = found[0]
    for more in found[1:]:
        scored = scored.unionByName(more)
    return scored.select("member", F.explode("recommendations").alias("r")).select(
        "member", "r.material", F.col("r.rating").cast("double").alias("score"))


def loan_recommendations(spark: SparkSession, data_dir: str, cutoff: str | dt.date = CUTOFF, k: int = 10) -> DataFrame:
    """For every member with a loan before ``cutoff``, the ``k`` materials they are likeliest to borrow next.

    Matrix factorisation of how often each member borrowed each material before the
    cutoff. Materials that the member has borrowed are left out, so members get fewer
    than ``k`` only where fewer are left. Loans without a member, a material or a date
    teach nothing. The model, its numbering and the recommendations are written.
    """
    dated = loans(spark, data_dir).where(F.col("borrow_date") < as_date(cutoff)).dropna(subset=["member_id", "material_id"])
    past = write_once(dated.groupBy("member_id", "material_id").agg(F.count(F.lit(1)).alias("times")), "recommendations/past")
    out = "member_id bigint, rank int, material_id bigint, score double"
    if past.isEmpty():
        return publish(spark.createDataFrame([], out), "loan_recommendations")
    members, materials = _numbered(past, "member_id", "member"), _numbered(past, "material_id", "material")
    borrowed = write_once(past.join(members, "member_id").join(materials, "material_id").select("member", "material", "times"),
                          "recommendations/borrowed")
    blocks = max(2, spark.sparkContext.defaultParallelism)
    # Strong regularisation suits members with few loans: they get what most others borrow.
    model = ALS(rank=16, regParam=1.0, implicitPrefs=True, seed=1, numUserBlocks=blocks, numItemBlocks=blocks,
                userCol="member", itemCol="material", ratingCol="times").fit(borrowed)
    save_model(spark, model, "loan_recommendations")
    scored = _scored(model, borrowed.groupBy("member").agg(F.count(F.lit(1)).alias("borrowed")), k)
    rank = F.row_number().over(Window.partitionBy("member").orderBy(F.col("score").desc(), "material"))
    best = scored.join(borrowed, ["member", "material"], "left_anti").withColumn("rank", rank).where(F.col("rank") <= k)
    return publish(best.join(members, "member").join(materials, "material").select("member_id", "rank", "material_id", "score"),
                   "loan_recommendations")
