"""Bounded-memory summaries for very large inputs: quantiles, distinct counts and heavy hitters.

Quantiles and distinct counts use Spark's own mergeable sketches
(``percentile_approx`` and HyperLogLog++ in ``approx_count_distinct``).
Frequent items use a Misra-Gries summary kept per task over Arrow batches; the
per-task summaries are summed in one shuffle of at most ``capacity`` rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_quantiles(df: DataFrame, value: str, by: list[str], probs: list[float],
                     accuracy: int = 1000) -> DataFrame:
    """Per group: n and an observed value whose rank is within n/accuracy of p*n, for each p."""
    data = df.where(F.col(value).isNotNull())
    return data.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(value), probs, accuracy).alias("quantiles"),
    )


def approx_distinct(c: Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count with relative standard deviation ``rsd``."""
    return F.approx_count_distinct(c, rsd)


_SUMMARY_SCHEMA = T.StructType([
    T.StructField("item", T.StringType(), True),
    T.StructField("count", T.LongType(), False),
])


def _misra_gries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"].dropna()
            total += len(items)
            counters = counters.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest counter from all and keep the positive ones.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"item": counters.index.astype(object), "count": counters.values.astype("int64")})
        # One extra row per task carries the number of items the task saw.
        yield pd.concat([out, pd.DataFrame({"item": [None], "count": [total]})], ignore_index=True)

    return summarize


def frequent_items(items: DataFrame, item_col: str, support: float, capacity: int = 10_000) -> DataFrame:
    """Items whose estimated count is at least ``support`` * total, in one pass.

    Estimates never exceed the true count and undercount by at most
    total / (capacity + 1). Returns (item, count, total).
    """
    summaries = items.select(F.col(item_col).cast("string").alias("item")).mapInPandas(
        _misra_gries(capacity), _SUMMARY_SCHEMA
    )
    merged = summaries.groupBy("item").agg(F.sum("count").alias("count"))
    total = merged.where(F.col("item").isNull()).select("count").scalar()
    return (
        merged.where(F.col("item").isNotNull())
        .withColumn("total", total)
        .where(F.col("count") >= F.lit(support) * F.col("total"))
    )
