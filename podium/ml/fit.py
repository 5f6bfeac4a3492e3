"""Feature assembly, training frames, probabilities and importances."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a partition of a training frame, until it has ``FIT_PARTITIONS``.
FIT_ROWS = 30_000
#: From here on partitions get more rows instead, up to ``MOST_FIT_ROWS``.
FIT_PARTITIONS = 12
MOST_FIT_ROWS = 250_000


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add a vector column of ``features`` in order; nulls become NaN-free zeros only if filled before."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def fit_rows(df: DataFrame) -> DataFrame:
    """Cache a training frame in a few partitions of ``FIT_ROWS`` to ``MOST_FIT_ROWS`` rows.

    Every level of every tree is a job over all partitions.  Many small ones cost more
    than the rows in them, and too few leave cores without work.  Trees sample rows by their place; a row's values
    decide its partition and its place there, so the same seed samples the same rows.
    """
    rows = df.cache()
    n = rows.count()
    partitions = max(1, min(math.ceil(n / FIT_ROWS), FIT_PARTITIONS), math.ceil(n / MOST_FIT_ROWS))
    place = F.xxhash64(*df.columns)
    dealt = rows.repartition(partitions, place).sortWithinPartitions(place).cache()
    dealt.count()
    rows.unpersist()
    return dealt


def training_frame(df: DataFrame, features: Sequence[str], label: str, extra: Sequence[str] = ()) -> DataFrame:
    """Assembled features with the label as double, ordered and cached for fitting."""
    cols = [*features, label, *[c for c in extra if c not in features and c != label]]
    base = df.select(*cols).withColumn(label, F.col(label).cast("double"))
    return fit_rows(assemble(base, features))


def positive_probability(prob_col: str = "probability") -> Column:
    """The class-1 probability from an MLlib probability vector."""
    return vector_to_array(F.col(prob_col))[1]


def importance_table(df_or_spark, features: Sequence[str], importances: Sequence[float]) -> DataFrame:
    """feature, importance (normalised to sum 1), position (descending, ties by feature)."""
    spark = df_or_spark if not isinstance(df_or_spark, DataFrame) else df_or_spark.sparkSession
    total = float(sum(importances))
    vals = [float(v) / total if total > 0 else 1.0 / len(features) for v in importances]
    ranked = sorted(zip(features, vals), key=lambda fv: (-fv[1], fv[0]))
    rows = [(i + 1, f, v) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")
