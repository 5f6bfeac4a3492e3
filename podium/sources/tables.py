"""Readers for the raw tables, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def football_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "football_results")


def shootouts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shootouts")


def team_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "team_aliases")


def tennis_matches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tennis_matches")


def matchup_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matchup_requests")


def rider_results(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rider_results")


def stage_winners(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stage_winners")
