"""Table changes and the load job on the odd and sf0.01 tables: laws stated by each job."""

import os
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.plans import library
from shoplens.session import read_published


@pytest.fixture()
def out(spark):
    spark.conf.set("shoplens.output.dir", tempfile.mkdtemp(prefix="lib-out-"))
    yield
    spark.conf.unset("shoplens.output.dir")


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def test_return_material_closes_open_loans(spark, data_dir, out):
    got = library.return_material(spark, data_dir, material_id=1, on="2023-04-01").collect()
    assert all(r.return_date is not None for r in got)
    loans = {tuple(sorted(r.items())) for r in _rows(data_dir, "borrows")}
    assert len(got) == len({dict(r)["borrow_id"] for r in map(dict, loans) if dict(r)["material_id"] == 1})


def test_remove_member(spark, data_dir, out):
    members = _rows(data_dir, "members")
    first = min(members, key=lambda m: m["member_id"])
    same_name = [m for m in members if m["name"] == first["name"]]
    if len(same_name) > 1:
        with pytest.raises(ValueError):
            library.remove_member(spark, data_dir)
        return
    row = library.remove_member(spark, data_dir).first()
    loans = {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in _rows(data_dir, "borrows")}
    loans = [dict(r) for r in loans]
    removed = sum(1 for r in loans if r["member_id"] == first["member_id"])
    assert row.member_id == first["member_id"]
    assert row.loans_removed == removed
    assert row.members_remaining == len(members) - 1
    assert row.loans_remaining == len(loans) - removed
    nobody = library.remove_member(spark, data_dir, name="no such member, made up for the test").first()
    assert nobody.member_id is None and nobody.loans_removed == 0


def test_remove_material_refuses_referenced_rows(spark, data_dir, out):
    materials = _rows(data_dir, "materials")
    referenced = {r["material_id"] for r in _rows(data_dir, "borrows")} | {
        r["material_id"] for r in _rows(data_dir, "authorships")}
    target = next(m["material_id"] for m in materials if m["material_id"] in referenced)
    with pytest.raises(library.DeleteRefused):
        library.delete_material(spark, data_dir, target)
    assert library.remove_material(spark, data_dir, target).count() == len(materials)
    free = [m["material_id"] for m in materials if m["material_id"] not in referenced]
    if free:
        after = library.remove_material(spark, data_dir, free[0])
        assert after.count() == len(materials) - 1
        assert after.where(F.col("material_id") == free[0]).count() == 0


def test_add_material_uses_fresh_ids(spark, data_dir, out):
    row = library.add_material(spark, data_dir).first()
    assert row.author_id == max(r["author_id"] for r in _rows(data_dir, "authors")) + 1
    assert row.material_id == max(r["material_id"] for r in _rows(data_dir, "materials")) + 1
    assert row.authorship_id == max(r["authorship_id"] for r in _rows(data_dir, "authorships")) + 1
    assert (row.author_name, row.material_title) == ("New Author", "New book")
    genres = [g["genre_id"] for g in _rows(data_dir, "genres") if g["name"] == "Mystery & Thriller"]
    assert row.genre_id == (genres[0] if genres else None)


def test_status_policy_is_stable_on_rerun(spark, data_dir, out):
    first = {r.member_id: r for r in library.member_status_policy(spark, data_dir).collect()}
    counts = {r.member_id: r.occurrence_count for r in library.overdue_occurrences(spark, data_dir).collect()}
    for mid, r in first.items():
        c = counts.get(mid)
        if c is not None:
            assert r.status == ("inactive" if c >= 3 else "active")
    # Apply the policy to its own output: nothing changes the second time.
    updated = read_published(spark, "library_members_policy").drop("changed")
    again = library.policy_status(updated, library.occurrence_counts(library.loans(spark, data_dir)))
    assert again.where("changed").count() == 0


def test_library_load_counts_and_tables(spark, data_dir, out):
    report = {r.table_name: r for r in library.library_load(spark, data_dir).collect()}
    for table in library.LIBRARY_TABLES:
        rows = _rows(data_dir, table)
        distinct = {tuple(sorted(r.items(), key=lambda kv: kv[0])) for r in rows}
        r = report[table]
        assert (r.rows_read, r.rows_distinct) == (len(rows), len(distinct))
        assert r.rows_written == r.rows_distinct - r.rows_quarantined
        assert spark.table(f"library.{table}").count() == r.rows_written
        assert spark.table(f"library.{table}_quarantine").count() == r.rows_quarantined
        key = library.PRIMARY_KEYS[table]
        written = spark.table(f"library.{table}")
        assert written.where(F.col(key).isNull()).count() == 0
        assert written.groupBy(key).count().where("count > 1").count() == 0


def test_results_of_two_folders_stay_readable_together(spark, data_root, out):
    first = library.load_loans(spark, os.path.join(data_root, "sf0.001"))
    before = first.count()
    second = library.load_loans(spark, os.path.join(data_root, "sf0.01"))
    assert first.count() == before
    assert read_published(spark, "library_borrows").count() == second.count() != before


def test_library_load_replaces_its_tables_on_a_rerun(spark, data_root, out):
    for name in ("sf0.001", "odd"):
        report = {r.table_name: r for r in library.library_load(spark.newSession(), os.path.join(data_root, name)).collect()}
        spark.catalog.refreshTable("library.members")  # this session may have read the earlier files
        assert spark.table("library.members").count() == report["members"].rows_written


def test_a_refused_delete_is_recorded(spark, data_root, out):
    folder = os.path.join(data_root, "sf0.01")
    used = spark.read.parquet(f"{folder}/borrows.parquet").where("material_id IS NOT NULL").first().material_id
    unchanged = library.remove_material(spark, folder, used)
    assert unchanged.where(F.col("material_id") == used).count() == 1
    assert [r.material_id for r in read_published(spark, "library_refusals").collect()] == [used]


def test_library_load_creates_typed_tables(spark, data_root, out):
    library.library_load(spark, os.path.join(data_root, "odd"), "typed_library").collect()
    tables = {t.name: t.tableType for t in spark.catalog.listTables("typed_library")}
    assert set(library.LIBRARY_TABLES) <= set(tables) and set(tables.values()) == {"EXTERNAL"}
    columns = {c.col_name: c.data_type for c in spark.sql("DESCRIBE typed_library.authors").collect()}
    assert columns == {"author_id": "bigint", "name": "varchar(100)", "birth_date": "date", "nationality": "varchar(50)"}


SCRIPT = """
UPDATE borrows SET return_date = DATE '2023-04-01' WHERE material_id = 1 AND return_date IS NULL;
DELETE FROM borrows WHERE member_id = 5;
DELETE FROM members WHERE member_id = 5;
DELETE FROM materials WHERE material_id = 32 AND 32 NOT IN (SELECT material_id FROM borrows WHERE material_id IS NOT NULL
  UNION ALL SELECT material_id FROM authorships WHERE material_id IS NOT NULL);
"""


def test_library_script_runs_each_step_on_what_the_earlier_ones_left(spark, data_dir, out):
    got = {r.job: r.row_count for r in library.library_script_run(spark, data_dir).orderBy("step").collect()}
    con = duckdb.connect()
    for t in library.LIBRARY_TABLES:
        con.execute(f"CREATE TABLE {t} AS SELECT DISTINCT * FROM '{data_dir}/{t}.parquet'")
    expected = {}
    for job in library.SCRIPT_REPORTS:
        expected[job.__name__] = len(con.execute(getattr(library, f"{job.__name__.upper()}_SQL")).fetchall())
    changed = [con.execute(statement).fetchone()[0] for statement in SCRIPT.split(";")[:-1]]
    expected |= {"return_material": changed[0], "remove_member": changed[1] + changed[2], "remove_material": changed[3],
                 "add_material": 3, "overdue_alerts": len(con.execute(library.OVERDUE_ALERTS_SQL).fetchall())}
    occurrences = con.execute(library.OVERDUE_OCCURRENCES_SQL).fetchall()
    members = {m for m, in con.execute("SELECT member_id FROM members").fetchall()}
    late = {m: n >= 3 for m, n in occurrences if m in members}
    expected |= {"deactivate_members": sum(late.values()), "reactivate_members": len(late) - sum(late.values())}
    assert list(got) == list(expected) and got == expected
    borrows = con.execute("SELECT borrow_id, return_date FROM borrows").fetchall()
    assert sorted(map(tuple, read_published(spark, "library_script/borrows").select("borrow_id", "return_date").collect()),
                  key=str) == sorted(borrows, key=str)
    status = {r.member_id: r.status for r in read_published(spark, "library_script/members").collect()}
    assert set(status) == members
    assert all(status[m] == ("inactive" if is_late else "active") for m, is_late in late.items())
    titles = read_published(spark, "library_script/materials")
    assert titles.count() == con.execute("SELECT count(*) FROM materials").fetchone()[0] + 1
