"""Record-level operators: latest record per key, repeats, alias replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when a bounded count shows it is this small.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after a bounded count proves the side is small.

    The count reads at most ``max_rows + 1`` rows.  A larger side is returned
    unchanged so that the planner shuffles it instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def latest_records(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """Per key, the record with the greatest ``order`` value.

    Records tied on (key, order) are copies, so any of them may be kept.  This
    is a hash aggregate with a map-side partial step, so a hot key is combined
    before the shuffle instead of landing whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("_rec"))
        .select(*keys, *[F.col(f"_rec.{c}").alias(c) for c in rest])
    )


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key where repeated rows under a key are identical."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def alias_map(aliases: DataFrame) -> DataFrame:
    """The alias table as (old_name, new_name), one row per old name."""
    return aliases.select("old_name", "new_name").dropDuplicates(["old_name"])


def canonical_names(df: DataFrame, aliases: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace whole values equal to an ``old_name`` by its ``new_name``.

    The match is exact (case and spaces count); other values pass through.
    The alias table is joined once per column, broadcast when it is proven
    small.
    """
    amap = broadcast_if_small(alias_map(aliases))
    out = df
    for i, c in enumerate(cols):
        a = amap.select(F.col("old_name").alias(f"_old{i}"), F.col("new_name").alias(f"_new{i}"))
        out = (
            out.join(a, out[c] == a[f"_old{i}"], "left")
            .withColumn(c, F.coalesce(F.col(f"_new{i}"), F.col(c)))
            .drop(f"_old{i}", f"_new{i}")
        )
    return out
