"""Catalogue care: which materials are editions of one work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import loose_text
from ..operators.components import connected_components
from ..session import write_once
from ..sources.tables import read_table


def catalogue_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each material with the lowest id among the editions of its work, and how many editions there are.

    Editions share their title and an author's name, in any spelling, directly or
    through other editions. Every material is linked only to the lowest id with the
    same title and name, so a title with very many editions needs no pairs.
    """
    materials = read_table(spark, data_dir, "materials").select("material_id", loose_text("title").alias("title"))
    names = read_table(spark, data_dir, "authors").select("author_id", loose_text("name").alias("name"))
    links = read_table(spark, data_dir, "authorships").select("author_id", "material_id").distinct()
    written = materials.join(links, "material_id").join(names, "author_id").select("material_id", "title", "name")
    first = written.groupBy("title", "name").agg(F.min("material_id").alias("first"))
    same = written.join(first, ["title", "name"]).select(F.col("material_id").alias("a"), F.col("first").alias("b"))
    works = connected_components(same).select(F.col("node").alias("material_id"), F.col("component").alias("work_id"))
    placed = write_once(materials.select("material_id").join(works, "material_id", "left").select(
        "material_id", F.coalesce("work_id", "material_id").alias("work_id")), "catalogue/works")
    return placed.join(placed.groupBy("work_id").agg(F.count(F.lit(1)).alias("editions")), "work_id").select(
        "material_id", "work_id", "editions")


CATALOGUE_WORKS_SQL = r"""
WITH RECURSIVE written AS (
    SELECT DISTINCT m.material_id, strip_accents(lower(trim(regexp_replace(m.title, '\s+', ' ', 'g')))) AS title,
           strip_accents(lower(trim(regexp_replace(a.name, '\s+', ' ', 'g')))) AS name
    FROM materials m JOIN authorships USING (material_id) JOIN authors a USING (author_id)),
same AS (SELECT DISTINCT a.material_id AS a, b.material_id AS b FROM written a JOIN written b USING (title, name)),
reached AS (SELECT material_id AS a, material_id AS b FROM materials
            UNION SELECT r.a, s.b FROM reached r JOIN same s ON s.a = r.b)
SELECT a AS material_id, min(b) AS work_id, count(*) AS editions FROM reached GROUP BY a
"""
