"""Exact scorelines from the goals that every team scores and concedes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.ml import bundle_exists, fit_rows, load_table, save_model
from podium.ml.strengths import fit_strengths
from podium.operators.encode import shared_vocabulary, sorted_codes
from podium.operators.records import broadcast_if_small
from podium.plans.football.features import is_played
from podium.plans.football.jobs import _aliased, unplayed

GOAL_MODEL = "football_goals"
MOST_GOALS = 10


def goal_strengths(matches: DataFrame) -> tuple[DataFrame, float, float]:
    """Strengths of all teams in played matches of two distinct teams, the base goals and the home factor.

    One row for each team: team, matches, attack_factor (goals scored against an average
    defence, relative to the base) and defence_factor (the same for goals conceded).
    """
    spark = matches.sparkSession
    played = matches.filter(is_played() & (F.col("home_team") != F.col("away_team")))
    codes = sorted_codes(shared_vocabulary(played, ["home_team", "away_team"], "team"), "team").persist()
    n = codes.count()
    small = broadcast_if_small(codes)
    side = lambda name: small.select(F.col("team").alias(f"{name}_team"), F.col("code").alias(name))
    neutral = F.coalesce("neutral", F.lit(False)).cast("double").alias("neutral")
    counts = played.groupBy("home_team", "away_team", neutral).agg(
        F.count("*").cast("double").alias("matches"),
        F.sum("home_score").cast("double").alias("home_goals"),
        F.sum("away_score").cast("double").alias("away_goals"),
    )
    counts = counts.join(side("home"), "home_team").join(side("away"), "away_team")
    counts = fit_rows(counts.select("home", "away", "neutral", "matches", "home_goals", "away_goals"))
    found = fit_strengths(counts, n)
    attack, defence = np.exp(found[:n]), np.exp(-found[n : 2 * n])
    factors = [(i, float(attack[i]), float(defence[i])) for i in range(n)]
    factors = spark.createDataFrame(factors, "code int, attack_factor double, defence_factor double")
    each = counts.select(F.explode(F.array("home", "away")).alias("code"), "matches").groupBy("code")
    strengths = codes.join(each.agg(F.sum("matches").cast("long").alias("matches")), "code").join(factors, "code")
    return strengths.select("team", "matches", "attack_factor", "defence_factor"), math.exp(found[-2]), math.exp(found[-1])


def fit_goal_model(spark: SparkSession, root: str) -> None:
    """Fit all strengths and save them for scoring."""
    strengths, base, home = goal_strengths(_aliased(spark, root))
    common = spark.createDataFrame([(base, home)], "base_goals double, home_factor double")
    save_model(spark, root, GOAL_MODEL, None, [], {"strengths": strengths, "common": common})


def football_goal_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the attack and defence strengths of every team that has played."""
    fit_goal_model(spark, root)
    common = load_table(spark, root, GOAL_MODEL, "common").first()
    return load_table(spark, root, GOAL_MODEL, "strengths").select(
        "*", *(F.lit(common[name]).alias(name) for name in ("base_goals", "home_factor"))
    )


def score_probabilities(fixtures: DataFrame, strengths: DataFrame, base: float, home: float) -> DataFrame:
    """The chance of every score from 0-0 to 10-10 for each match; unknown teams count as average."""
    small = broadcast_if_small(strengths)
    for side in ("home", "away"):
        own = small.select(F.col("team").alias(f"{side}_team"), *(F.col(f"{x}_factor").alias(f"{side}_{x}") for x in ("attack", "defence")))
        fixtures = fixtures.join(own, f"{side}_team", "left").fillna(1.0, [f"{side}_attack", f"{side}_defence"])
    at_home = F.when(F.coalesce("neutral", F.lit(False)), F.lit(1.0)).otherwise(F.lit(home))
    expected = fixtures.select(
        "match_id",
        (F.lit(base) * at_home * F.col("home_attack") * F.col("away_defence")).alias("home"),
        (F.lit(base) * F.col("away_attack") * F.col("home_defence")).alias("away"),
    )
    goals = F.explode(F.sequence(F.lit(0), F.lit(MOST_GOALS)))
    chance = lambda mean, n: F.exp(-F.col(mean)) * F.pow(mean, n) / F.factorial(n)
    scores = expected.select("*", goals.alias("home_goals")).select("*", goals.alias("away_goals"))
    return scores.select("match_id", "home_goals", "away_goals", (chance("home", "home_goals") * chance("away", "away_goals")).alias("probability"))


def football_score_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The chance of every exact score of each unplayed match, fitting the strengths first if none are saved."""
    if not bundle_exists(spark, root, GOAL_MODEL):
        fit_goal_model(spark, root)
    common = load_table(spark, root, GOAL_MODEL, "common").first()
    strengths = load_table(spark, root, GOAL_MODEL, "strengths")
    return score_probabilities(unplayed(_aliased(spark, root)), strengths, common["base_goals"], common["home_factor"])
