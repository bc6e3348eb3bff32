"""Loan recommendations: what every list must hold, and how many of them members later borrow."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from shoplens.plans.recommendations import loan_recommendations

CUTOFF = dt.date(2024, 7, 1)


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_members_get_new_materials_that_they_later_borrow(spark, data_root, name):
    folder, past, later = os.path.join(data_root, name), defaultdict(set), set()
    for r in pq.read_table(os.path.join(folder, "borrows.parquet")).to_pylist():
        if None not in (r["member_id"], r["material_id"], r["borrow_date"]):
            if r["borrow_date"] < CUTOFF:
                past[r["member_id"]].add(r["material_id"])
            else:
                later.add((r["member_id"], r["material_id"]))
    got = defaultdict(list)
    for r in loan_recommendations(spark, folder).orderBy("member_id", "rank").collect():
        got[r.member_id].append(r)
    popular = Counter(m for borrowed in past.values() for m in borrowed)
    assert set(got) == {m for m, borrowed in past.items() if len(borrowed) < len(popular)}
    for member, rows in got.items():
        new = {r.material_id for r in rows}
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(new) == len(rows) == min(10, len(popular) - len(past[member]))
        assert new <= set(popular) - past[member]
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))
    ranked = sorted(popular, key=lambda m: (-popular[m], m))
    plain = sum((member, m) in later for member, borrowed in past.items()
                for m in [m for m in ranked if m not in borrowed][:10])
    hits = sum((member, r.material_id) in later for member, rows in got.items() for r in rows)
    assert plain < 100 or hits >= 0.6 * plain


def test_no_loans_before_the_cutoff(spark, data_root):
    assert loan_recommendations(spark, os.path.join(data_root, "sf0.001"), cutoff="1900-01-01").count() == 0
