"""Delivery checks over the raw competition tables, run before the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.sources.tables import table_path

RAW_TABLES = ["football_results", "shootouts", "team_aliases", "tennis_matches", "matchup_requests",
              "rider_results", "stage_winners"]


def null_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per top-level column: rows, missing (null, or NaN in a float column), blank text, share.

    All counts of a table come from one aggregate over one scan.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_m{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(c.rlike("(?U)^\\s*$")).alias(f"_e{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"_e{i}"))
    row = df.agg(*aggs)
    cells = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"), F.col(f"_e{i}").alias("empty_text"))
        for i, f in enumerate(df.schema.fields)
    ]
    return row.select(F.col("_rows"), F.explode(F.array(*cells)).alias("c")).select(
        F.lit(name).alias("table_name"),
        "c.column_name",
        F.col("_rows").cast("long").alias("rows"),
        F.col("c.missing").cast("long").alias("missing"),
        F.col("c.empty_text").cast("long").alias("empty_text"),
        F.when(F.col("_rows") > 0, F.col("c.missing") / F.col("_rows")).alias("missing_share"),
    )


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing and blank values per column of every raw competition table, rows as delivered."""
    out = None
    for name in RAW_TABLES:
        prof = null_profile(spark.read.parquet(table_path(root, name)), name)
        out = prof if out is None else out.unionByName(prof)
    return out
