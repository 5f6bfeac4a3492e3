"""Penalty shootout jobs: pre-shootout Elo, recent win rates, a random split, a forest model.

Shootouts are rated like knockout matches: no draws, no tournament weight and
a K factor of 32.  Team names, the winner and the first shooter all pass
through the same alias map, so a renamed winner still matches its side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import flag
from podium.operators.elo import elo_sweeps, match_ratings
from podium.operators.records import canonical_names, one_per_key
from podium.sources import tables
from podium.sources.derived import derived_table

ELO_K = 32.0
WIN_RATE_SHOOTOUTS = 3
SPLIT_SEED = 32
FEATURES = ["home_elo", "away_elo", "elo_diff", "home_win_rate", "away_win_rate", "home_first"]


def clean_shootouts(shootouts: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per shootout with every team value mapped to its current name."""
    one = one_per_key(shootouts, "shootout_id")
    return canonical_names(one, aliases, ["home_team", "away_team", "winner", "first_shooter"])


def _contests(shootouts: DataFrame) -> DataFrame:
    s_home = (
        F.when(F.col("winner") == F.col("home_team"), F.lit(1.0))
        .when(F.col("winner") == F.col("away_team"), F.lit(0.0))
    )
    return shootouts.select(
        F.col("shootout_id").alias("match_id"), "date", "home_team", "away_team", "winner",
        s_home.alias("s_home"), F.lit(1.0).alias("weight"),
    )


def shootout_elo_sides(shootouts: DataFrame) -> DataFrame:
    """Pre/post ratings per (shootout, side); updates need distinct teams and a known winner."""
    return elo_sweeps(_contests(shootouts).drop("winner"), k=ELO_K)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_shootouts(tables.shootouts(spark, root), tables.team_aliases(spark, root))


def shootout_sides_table(spark: SparkSession, root: str) -> DataFrame:
    """Shootout Elo per (shootout, side), built once per input and reused."""
    inputs = [tables.table_path(root, "shootouts"), tables.table_path(root, "team_aliases")]
    return derived_table(spark, root, "shootout_elo_sides", inputs, lambda: shootout_elo_sides(_clean(spark, root)))


SHOOTOUT_MODEL = "shootout_forest"


def shootout_forest():
    """300 bootstrapped trees of depth 4 with square-root feature sampling, seed 42."""
    from pyspark.ml.classification import RandomForestClassifier

    return RandomForestClassifier(featuresCol="features", labelCol="label_d", numTrees=300, maxDepth=4,
                                  featureSubsetStrategy="sqrt", bootstrap=True, seed=42)
