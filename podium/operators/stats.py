"""Distributed statistics: exact quantiles, guarded correlation, average ranks.

Spark's exact ``percentile`` keeps every distinct value of a group in memory.
:func:`exact_quantiles` instead narrows each wanted order statistic to a band
with ``percentile_approx`` (rank error at most n / accuracy), counts the rows
below the band, and aggregates only the band as (value, count) pairs, so the
driver sees a bounded number of distinct values however large the input is.
The result equals linear interpolation between order statistics (NumPy's
default, and DuckDB's ``quantile_cont``).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 100_000


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def exact_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], accuracy: int = APPROX_ACCURACY
) -> list[float | None]:
    """Interpolated quantiles of the finite, non-null values of ``col``.

    Four jobs whatever the number of quantiles: a count, one approximate pass
    that brackets every wanted order statistic, one pass counting the rows
    below each bracket, and one that aggregates the bracketed values.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(_finite(F.col("v")))
    n = vals.count()
    if n == 0:
        return [None for _ in probs]
    ranks: set[int] = set()
    for p in probs:
        pos = p * (n - 1)
        ranks.update({int(math.floor(pos)), int(math.ceil(pos))})
    order = sorted(ranks)
    slack = n // accuracy + 2
    lo_p = [max(0.0, (r - slack) / n) for r in order]
    hi_p = [min(1.0, (r + slack + 1) / n) for r in order]
    bounds = vals.agg(
        F.percentile_approx("v", F.array(*[F.lit(x) for x in lo_p]), accuracy).alias("lo"),
        F.percentile_approx("v", F.array(*[F.lit(x) for x in hi_p]), accuracy).alias("hi"),
        F.min("v").alias("mn"),
        F.max("v").alias("mx"),
    ).first()
    bands = []
    for r, lo, hi in zip(order, bounds["lo"], bounds["hi"]):
        lo = bounds["mn"] if r - slack <= 0 else lo
        hi = bounds["mx"] if r + slack + 1 >= n else hi
        bands.append((r, lo, hi))
    below = vals.agg(
        *[F.count_if(F.col("v") < F.lit(lo)).alias(f"b{i}") for i, (_, lo, _) in enumerate(bands)]
    ).first()
    in_any = None
    for _, lo, hi in bands:
        cond = (F.col("v") >= F.lit(lo)) & (F.col("v") <= F.lit(hi))
        in_any = cond if in_any is None else (in_any | cond)
    counts = vals.filter(in_any).groupBy("v").agg(F.count(F.lit(1)).alias("c")).orderBy("v").collect()
    found: dict[int, float] = {}
    for i, (r, lo, hi) in enumerate(bands):
        cum = below[f"b{i}"]
        for row in counts:
            if row["v"] < lo or row["v"] > hi:
                continue
            cum += row["c"]
            if cum > r:
                found[r] = row["v"]
                break
        if r not in found:
            raise RuntimeError(f"quantile bracket for rank {r} of {col} missed its target")
    out: list[float | None] = []
    for p in probs:
        pos = p * (n - 1)
        lo_r, hi_r = int(math.floor(pos)), int(math.ceil(pos))
        a, b = found[lo_r], found[hi_r]
        out.append(a + (b - a) * (pos - lo_r))
    return out


def exact_median(df: DataFrame, col: str) -> float | None:
    return exact_quantiles(df, col, [0.5])[0]


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate; null when either side is constant."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def average_rank(value: str, group: Sequence[str]) -> Column:
    """1-based rank of ``value`` within ``group``, ties given their average rank."""
    w = Window.partitionBy(*group).orderBy(F.col(value))
    ties = Window.partitionBy(*group, value)
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / F.lit(2.0)
