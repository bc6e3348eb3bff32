"""Row comparison shared by the tests."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        v = dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows, floats within a relative tolerance."""
    columns = list(expected.columns)
    assert list(actual.columns) == columns, (list(actual.columns), columns)
    a = sorted(rows_of(actual, columns), key=_key)
    e = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (ra, re_)
            else:
                assert x == y, (ra, re_)
