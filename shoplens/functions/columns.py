"""General column helpers: safe casts, branches, dates and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def if_else(condition: Column, then: Column, otherwise: Column) -> Column:
    """``then`` where the condition holds, else ``otherwise``.

    For use in lambdas over arrays: Spark interprets those, and is much faster at IF than at CASE WHEN.
    """
    return F.call_function("if", condition, then, otherwise)


def parse_int_flag(c: Column | str) -> Column:
    """Trim surrounding white space and read as an integer; NULL when that fails."""
    return F.trim(_col(c)).try_cast("int")


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(_col(c)), "month")


def as_date(value: str | dt.date | None) -> Column:
    """A date literal, or today's date when ``value`` is None."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def metric_label(name: str, c: Column | str, digits: int = 4) -> Column:
    return F.format_string(f"{name}: %.{digits}f", _col(c))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
