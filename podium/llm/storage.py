"""Intermediate tables that later stages read more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from podium.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    This cuts the lineage with columns kept prunable, and the files outlive any
    executor.  Each call writes to a folder of its own.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
