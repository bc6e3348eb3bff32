"""Relational building blocks: null-aware anti joins, top groups, shares, pivots, correlation, top-k.

Each keeps the work in one Spark plan: no intermediate result is collected to
decide the next step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def not_in(df: DataFrame, sub: DataFrame, key: str, sub_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` is NOT IN ``sub``'s key column, with SQL null-aware semantics.

    One NULL in the subquery empties the result, and a NULL key qualifies only
    against an empty subquery. Built as an anti join plus two EXISTS probes. The
    subquery's keys are made distinct first, so a key that repeats very often
    reaches the join once.
    """
    sub_key = sub_key or key
    keys = sub.select(F.col(sub_key).alias("__k"))
    null_seen = keys.where(F.col("__k").isNull()).exists()
    distinct = keys.where(F.col("__k").isNotNull()).distinct()
    kept = df.join(distinct, F.col(key) == F.col("__k"), "left_anti")
    return kept.where(~null_seen & (F.col(key).isNotNull() | ~keys.exists()))


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """First ``k`` rows of a total order (ties broken by the trailing sort keys)."""
    return df.orderBy(*order).limit(k)


def keep_top_groups(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Rows of the ``k`` largest ``key`` groups (ties by key ascending, NULL last).

    A NULL group can take a place but matches no row. The k keys are a bounded
    broadcast; nothing is collected.
    """
    top = (
        df.groupBy(key).count()
        .orderBy(F.col("count").desc(), F.col(key).asc_nulls_last())
        .limit(k)
        .where(F.col(key).isNotNull())
        .select(key)
    )
    return df.join(F.broadcast(top), key, "left_semi")


def scalars(one_row: DataFrame) -> dict[str, Column]:
    """Each column of a one-row aggregate as a scalar-subquery column.

    All columns travel in one struct-valued subquery, so the aggregate runs
    once and its values are used as constants: no join is planned.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("v")).scalar()
    return {c: packed[c] for c in one_row.columns}


def share_of_total(counts: DataFrame, count_col: str = "count", share_col: str = "share") -> DataFrame:
    """Each group's count over the total.

    The total is a window over the finished counts, so that what they are counted
    from is worked through once. All counts meet in one task: it is for few groups.
    """
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def share_within(counts: DataFrame, group: list[str], count_col: str, share_col: str = "share") -> DataFrame:
    """Each row's count over its group's total (a window over an already-aggregated table)."""
    w = Window.partitionBy(*group)
    return counts.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(w))


def pivot_counts(df: DataFrame, row: str, col: str, values: list, prefix: str) -> DataFrame:
    """Count matrix with zero fill. Values are passed, so no extra job discovers them."""
    aggs = [F.count_if(F.col(col) == v).alias(f"{prefix}{v}") for v in values]
    return df.groupBy(row).agg(*aggs)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over pairs with both values; NULL when either side has no variance."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation(x: Column, y: Column, nulls: str = "zero") -> Column:
    """Pearson r. ``nulls='zero'`` reads a NULL as 0, ``'drop'`` leaves the pair out."""
    if nulls == "zero":
        x, y = F.coalesce(x.cast("double"), F.lit(0.0)), F.coalesce(y.cast("double"), F.lit(0.0))
    return pearson(x.cast("double"), y.cast("double"))


def join_on_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on grouping keys where NULL matches NULL (a NULL group is a group)."""
    if not keys:
        raise ValueError("join_on_groups needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def slice_bounds(df: DataFrame, column: str, slices: int) -> list:
    """At most ``slices - 1`` ascending cut points that deal the values of ``column`` into even slices."""
    shares = [i / slices for i in range(1, slices)]
    found = df.agg(F.percentile_approx(column, shares, 100 * slices).alias("q")).first()["q"] if shares else None
    return sorted(set(found or []))


def slice_of(value: Column, bounds: list) -> Column:
    """Index of the slice a value falls in (NULL first), as a balanced tree of comparisons.

    It depends on the value alone, so every branch of a plan that derives the
    slice again gets the same one, however its partitions are dealt.
    """
    def tree(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(bounds[mid]), tree(lo, mid)).otherwise(tree(mid + 1, hi))

    return F.when(value.isNull(), F.lit(0)).otherwise(tree(0, len(bounds)))


def running_totals(df: DataFrame, order: list[str], sums: list[str], by: list[str] | None = None,
                   slices: int | None = None) -> DataFrame:
    """Add ``<col>_cum``: the inclusive running sum of each ``sums`` column within ``by``, in ``order``.

    ``order`` must be a total order within each group and begin with a numeric
    or date column. Its approximate quantiles are the cut points of ``slices``
    slices (default: the session's shuffle partitions), so one large group is
    spread over many tasks: each sums its own slice, and the totals of earlier
    slices (one row per group and slice) are added through a join.
    """
    by = by or []
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.withColumn("__slice", slice_of(F.col(order[0]), slice_bounds(df, order[0], slices)))
    within = Window.partitionBy("__slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*by).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("__slice", *by).agg(*[F.sum(c).alias(f"__all_{c}") for c in sums]).select(
        "__slice", *by, *[F.coalesce(F.sum(f"__all_{c}").over(earlier), F.lit(0)).alias(f"__off_{c}") for c in sums]
    )
    local = tagged.select("*", *[F.sum(c).over(within).alias(f"__loc_{c}") for c in sums])
    return join_on_groups(local, offsets, ["__slice", *by]).select(
        *df.columns, *[(F.col(f"__loc_{c}") + F.col(f"__off_{c}")).alias(f"{c}_cum") for c in sums]
    )


def row_index(df: DataFrame, order: list[str], by: list[str] | None = None, out: str = "row_index") -> DataFrame:
    """0-based position of each row within its ``by`` group in ``order`` (a total order), exact.

    Same slices as :func:`running_totals`; no group is ever gathered into one task.
    """
    with_one = df.withColumn("__one", F.lit(1))
    out_df = running_totals(with_one, order, ["__one"], by)
    return out_df.withColumn(out, F.col("__one_cum") - 1).drop("__one", "__one_cum")
