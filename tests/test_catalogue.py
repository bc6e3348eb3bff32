"""Texts in any spelling, and the works they make up."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.functions.text import loose_text
from shoplens.plans import catalogue, library


def _tables(**tables):
    folder = tempfile.mkdtemp(prefix="catalogue-")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_any_spelling_is_equal(spark):
    pairs = [("Émile  Zola", " emile zola ", True), ("Émile", "ÉMILE", True), ("Zola", "Zolas", False),
             ("a b", "ab", False), ("x, y", "x y", False), ("", " \t", True)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert df.where((loose_text("a") == loose_text("b")) != df["same"]).collect() == []


def test_editions_in_any_spelling_form_works_through_each_other(spark):
    folder = _tables(
        materials={"material_id": [5, 2, 3, 4, 1, 6, 7],
                   "title": ["The Café", " the  cafe ", "THE CAFÉ", "The Cafe", "The Cafe", "Other", "The Cafe"]},
        authors={"author_id": [1, 2, 3, 4], "name": ["Ana Ruíz", "ANA RUIZ", "Bo Li", "Cy"]},
        # 5 and 2 share Ana, 2 and 3 share Bo; 4 has another author, 1 none that is known, 7 no link.
        authorships={"authorship_id": [1, 2, 3, 4, 5, 6, 7, 8], "author_id": [1, 2, 3, 3, 4, 99, None, 1],
                     "material_id": [5, 2, 2, 3, 4, 1, 1, 6]},
    )
    got = {r.material_id: (r.work_id, r.editions) for r in catalogue.catalogue_works(spark, folder).collect()}
    assert got == {5: (2, 3), 2: (2, 3), 3: (2, 3), 4: (4, 1), 1: (1, 1), 6: (6, 1), 7: (7, 1)}


def test_author_is_found_under_another_spelling(spark):
    folder = _tables(authors={"author_id": [1, 2], "name": ["Ana Ruíz", "Bo Li"]},
                     authorships={"authorship_id": [1, 2, 3], "author_id": [1, 1, 2], "material_id": [1, 2, 3]})
    count = lambda **how: [tuple(r) for r in library.author_material_count(spark, folder, "ana  RUIZ", **how).collect()]
    assert count() == []
    assert count(any_spelling=True) == [("Ana Ruíz", 2)]
