"""Taking over a branch's catalogue, on small tables made up for the test."""

from shoplens.plans.circulation import merge_branch


def _tables(spark, authors, materials, links):
    return {
        "authors": spark.createDataFrame(authors, "author_id bigint, name string"),
        "materials": spark.createDataFrame(materials, "material_id bigint, title string"),
        "authorships": spark.createDataFrame(links, "authorship_id bigint, author_id bigint, material_id bigint"),
    }


def test_branch_rows_get_fresh_ids_and_keep_their_links(spark):
    own = _tables(spark, [(5, "Ann"), (9, "Bo")], [(1, "Sea")], [(3, 5, 1)])
    branch = _tables(spark, [(5, "Cy"), (2, "Di")], [(7, "Sky"), (1, "Oak")], [(8, 5, 7), (4, None, 1), (6, 99, 7), (3, 2, 1)])
    got = sorted(tuple(r) for r in merge_branch(own, branch).collect())
    assert got == [
        (3, 4, 10, "Di", 2, "Oak"),
        (4, 5, None, None, 2, "Oak"),
        (6, 6, None, None, 3, "Sky"),
        (8, 7, 11, "Cy", 3, "Sky"),
    ]


def test_empty_branch_adds_nothing(spark):
    own = _tables(spark, [(5, "Ann")], [(1, "Sea")], [(3, 5, 1)])
    assert merge_branch(own, _tables(spark, [], [], [])).count() == 0
