"""Distribution statistics behind the charts: quantiles, box statistics, densities and histograms.

Every statistic is computed on Spark. Rank-based quantiles work on value
counts (one row per distinct value and group), so a hot group costs one row per
distinct value rather than one per row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .relational import join_on_groups, running_totals, scalars


def value_counts(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """(by..., value, cnt, cum, prev_cum, n): counts per distinct value with running totals.

    Running totals come from range-partitioned slices, so a hot group is spread
    over many tasks.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("cnt"))
    cum = running_totals(counts, [value], ["cnt"], by).withColumnRenamed("cnt_cum", "cum")
    sizes = counts.groupBy(*by).agg(F.sum("cnt").alias("n"))
    return join_on_groups(cum, sizes, by).withColumn("prev_cum", F.col("cum") - F.col("cnt"))


def _value_at_rank(rank: Column) -> Column:
    """Inside an aggregate over value_counts rows: the rank-th smallest value (1-based)."""
    return F.min(F.when((F.col("prev_cum") < rank) & (rank <= F.col("cum")), F.col("value_")))


def _position(method: str, p: float) -> Column:
    n = F.col("n")
    if method == "hazen":
        return n * p + 0.5
    if method == "type7":
        return (n - 1) * p + 1
    raise ValueError(f"unknown quantile method {method!r}")


def exact_quantiles(df: DataFrame, value: str, by: list[str], probs: dict[str, float],
                    method: str = "type7") -> DataFrame:
    """Exact quantiles per group from ranks over value counts.

    ``type7``: x at position 1 + (n-1)p; ``hazen``: x at n*p + 0.5. Both
    interpolate linearly between x(floor h) and x(floor h + 1), clamped to
    x(1)..x(n). Only the value counts are ranked, never the raw rows.
    """
    vc = value_counts(df, value, by).withColumnRenamed(value, "value_")
    pos = {name: _position(method, p) for name, p in probs.items()}
    cols = []
    for name, h in pos.items():
        lo = F.least(F.greatest(F.floor(h), F.lit(1)), F.col("n"))
        hi = F.least(F.greatest(F.floor(h) + 1, F.lit(1)), F.col("n"))
        frac = F.when(h < 1, 0.0).when(h >= F.col("n"), 0.0).otherwise(h - F.floor(h))
        cols += [lo.alias(f"__{name}_lo"), hi.alias(f"__{name}_hi"), frac.alias(f"__{name}_f")]
    vc = vc.select("*", *cols)
    aggs = [F.first("n").alias("n")]
    for name in probs:
        aggs += [
            _value_at_rank(F.col(f"__{name}_lo")).alias(f"__{name}_vlo"),
            _value_at_rank(F.col(f"__{name}_hi")).alias(f"__{name}_vhi"),
            F.first(f"__{name}_f").alias(f"__{name}_f"),
        ]
    out = vc.groupBy(*by).agg(*aggs)
    result = [
        (F.col(f"__{name}_vlo") + F.col(f"__{name}_f") * (F.col(f"__{name}_vhi") - F.col(f"__{name}_vlo")))
        .cast("double").alias(name)
        for name in probs
    ]
    return out.select(*by, "n", *result)


def hazen_quantiles(df: DataFrame, value: str, by: list[str], probs: dict[str, float]) -> DataFrame:
    return exact_quantiles(df, value, by, probs, "hazen")


def type7_quantiles(df: DataFrame, value: str, by: list[str], probs: dict[str, float]) -> DataFrame:
    return exact_quantiles(df, value, by, probs, "type7")


def box_stats(df: DataFrame, value: str, by: list[str], method: str = "type7") -> DataFrame:
    """Quartiles, whiskers at the farthest values within 1.5 IQR of the box, and outlier counts."""
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    quart = (type7_quantiles if method == "type7" else hazen_quantiles)(df, value, by, probs)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", (F.col("q1") - 1.5 * iqr).alias("__lo"), (F.col("q3") + 1.5 * iqr).alias("__hi"))
    # Aggregate to value counts first: the fence join then touches one row per distinct value.
    vc = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c"))
    joined = join_on_groups(vc, fences, by)
    x = F.col(value).cast("double")
    inside = (x >= F.col("__lo")) & (x <= F.col("__hi"))
    stats = joined.groupBy(*by).agg(
        F.min(F.when(inside, x)).alias("lower_whisker"),
        F.max(F.when(inside, x)).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("__c")).otherwise(F.lit(0))).cast("bigint").alias("outlier_count"),
    )
    return join_on_groups(quart, stats, by)


def kernel_bandwidths(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """(by..., n, h): h = 0.9 * min(sd, IQR/1.34) * n^-0.2 per group, falling back to sd, then 1."""
    moments = df.groupBy(*by).agg(F.stddev_samp(F.col(value).cast("double")).alias("sd"))
    quart = type7_quantiles(df, value, by, {"q1": 0.25, "q3": 0.75})
    lo = F.least(F.col("sd"), (F.col("q3") - F.col("q1")) / 1.34)
    lo = F.when(lo > 0, lo).when(F.col("sd") > 0, F.col("sd")).otherwise(F.lit(1.0))
    return quart.join(moments, by).select(*by, "n", (0.9 * lo * F.pow(F.col("n").cast("double"), -0.2)).alias("h"))


def gaussian_kde(df: DataFrame, value: str, by: str, points: int = 512, out: str = "grid_value") -> DataFrame:
    """Gaussian kernel density per group on one shared grid of ``points`` from the overall min to max.

    Bandwidth h = 0.9 * min(sd, IQR/1.34) * n^-0.2 (falling back to sd, then 1).
    Values are first reduced to counts per distinct value; each distinct value then
    contributes to every grid point, so the work is distinct values x points.
    """
    data = df.where(F.col(value).isNotNull())
    x = F.col(value).cast("double")
    stats = kernel_bandwidths(data, value, [by])
    rng = scalars(data.agg(F.min(x).alias("gmin"), F.max(x).alias("gmax")))
    vc = data.groupBy(by, value).agg(F.count(F.lit(1)).alias("cnt"))
    step = (F.col("gmax") - F.col("gmin")) / (points - 1)
    grid = (
        vc.join(F.broadcast(stats), by)
        .select(by, x.alias("__x"), "cnt", "n", "h", rng["gmin"].alias("gmin"), rng["gmax"].alias("gmax"),
                F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    )
    g = F.col("gmin") + F.col("point") * step
    z = (F.col(out) - F.col("__x")) / F.col("h")
    contrib = F.col("cnt") * F.exp(-(z * z) / 2)
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    return (
        grid.withColumn(out, g)
        .groupBy(by, "point", out)
        .agg((F.sum(contrib) / F.first(norm)).alias("density"))
    )


#: Steps of a smoothed curve per bandwidth. The binned curve's peak is within 0.2 percent of the exact one's.
CURVE_STEPS = 10
#: Bandwidths beyond which a value adds nothing to a curve.
CURVE_REACH = 8


def density_curves(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    """Gaussian kernel densities of a continuous column: (by..., position, density), ``position`` rising in even steps.

    Each value is shared between its two neighbouring steps, a tenth of the group's
    bandwidth apart, and only these weights are smoothed. So the work after one
    pass over the rows depends on how far the values spread, not on their number.
    Steps further than eight bandwidths from every value are left out: the density
    is 0 there.
    """
    data = df.where(F.col(value).isNotNull())
    # One row per group is broadcast: a few per column and status.
    steps = data.join(F.broadcast(kernel_bandwidths(data, value, by)), by).withColumn("at", F.col(value) / F.col("h") * CURVE_STEPS)
    low = F.floor("at")
    shares = F.array(F.struct(low.alias("step"), (low + 1 - F.col("at")).alias("w")),
                     F.struct((low + 1).alias("step"), (F.col("at") - low).alias("w")))
    weights = steps.select(*by, "n", "h", F.explode(shares).alias("s")).groupBy(*by, "n", "h", "s.step").agg(F.sum("s.w").alias("w"))

    def smooth(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("step")
        step, w, h = group["step"].to_numpy(), group["w"].to_numpy(), group["h"].iloc[0]
        offsets = np.arange(-CURVE_REACH * CURVE_STEPS, CURVE_REACH * CURVE_STEPS + 1)
        near = np.unique((step[:, None] + offsets).ravel())
        density = np.zeros(len(near))
        for offset in offsets:
            density[np.searchsorted(near, step + offset)] += w * math.exp(-((offset / CURVE_STEPS) ** 2) / 2)
        density /= group["n"].iloc[0] * h * math.sqrt(2 * math.pi)
        return pd.DataFrame({**{c: group[c].iloc[0] for c in by}, "position": near * h / CURVE_STEPS, "density": density})

    kept = ", ".join(f"`{c}` {data.schema[c].dataType.simpleString()}" for c in by)
    return weights.groupBy(*by).applyInPandas(smooth, f"{kept}, position double, density double")


def curve_overlap(curves: DataFrame, by: str, between: str) -> DataFrame:
    """(by, overlap): the area under both of the two curves that ``between`` tells apart; NULL for a single curve."""
    def shared_area(group: pd.DataFrame) -> pd.DataFrame:
        pair = [c.sort_values("position")[["position", "density"]].to_numpy().T for _, c in group.groupby(between)]
        area = None
        if len(pair) == 2:
            # The curve with the finer steps says where to look; the other one is smooth between its own.
            (x, fine), (other_x, other) = sorted(pair, key=lambda c: c[0][1] - c[0][0])
            area = float(np.minimum(fine, np.interp(x, other_x, other, left=0, right=0)).sum() * (x[1] - x[0]))
        return pd.DataFrame({by: [group[by].iloc[0]], "overlap": pd.array([area], "Float64")})

    return curves.groupBy(by).applyInPandas(shared_area, f"`{by}` string, overlap double")


def density_histogram(df: DataFrame, value: str, by: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over the overall range; density = count / (group count * width)."""
    data = df.where(F.col(value).isNotNull())
    x = F.col(value).cast("double")
    rng = scalars(data.agg(F.min(x).alias("gmin"), F.max(x).alias("gmax")))
    width = F.when(F.col("gmax") > F.col("gmin"), (F.col("gmax") - F.col("gmin")) / bins).otherwise(F.lit(1.0))
    binned = data.select("*", rng["gmin"].alias("gmin"), rng["gmax"].alias("gmax")).select(
        by, "gmin", width.alias("width"),
        F.least(F.floor((x - F.col("gmin")) / width), F.lit(bins - 1)).cast("int").alias("bin"),
    )
    counts = binned.groupBy(by, "bin", "gmin", "width").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(by)
    return counts.select(
        by, "bin",
        (F.col("gmin") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("gmin") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        "count",
        (F.col("count") / (F.sum("count").over(w) * F.col("width"))).alias("density"),
    )


def centered_histogram(df: DataFrame, value: str, by: list[str], width: int = 5) -> DataFrame:
    """Counts per bin centred on multiples of ``width``; a bin is (c - width/2, c + width/2]."""
    center = (F.lit(width) * F.ceil(F.col(value) / width - 0.5)).cast("int")
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, center.alias("bin_center"))
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def proportions_within(df: DataFrame, group: str, category: str, count_col: str = "count") -> DataFrame:
    """Category shares that sum to 1 within each group."""
    counts = df.groupBy(group, category).agg(F.count(F.lit(1)).alias(count_col))
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy(group)))
