"""Football feature operators: current records, Elo, form, labels and splits."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import flag, outcome_label
from podium.operators.elo import TASK_ROWS, elo_sweeps, final_ratings, football_result_score, match_ratings
from podium.operators.form import football_form
from podium.operators.records import canonical_names, latest_records

ELO_K = 20.0
ELO_START = 1500.0
WORLD_CUP = "World Cup"
WORLD_CUP_WEIGHT = 1.5
TEST_FROM = dt.date(2022, 1, 1)
FORM_MATCHES = 5
#: Teams of a knockout tournament, and the rounds they may reach.
FIELD = 32
ROUNDS = ("p_last16", "p_quarter", "p_semi", "p_final", "p_title")

OUTCOME_FEATURES = [
    "home_elo",
    "away_elo",
    "elo_diff",
    "home_form_points",
    "away_form_points",
    "home_form_margin",
    "away_form_margin",
    "neutral_flag",
    "world_cup_flag",
]
CLASS_NAMES = {0: "Home Win", 1: "Draw", 2: "Away Win"}


def current_matches(results: DataFrame) -> DataFrame:
    """Per match_id the record with the greatest recorded_at (ties are copies)."""
    return latest_records(results, "match_id", "recorded_at")


def record_versions(results: DataFrame) -> DataFrame:
    """Every version of each match record, with the time it was the known one.

    A record that changes nothing but recorded_at opens no version.  ``known_until`` is
    null for the current one.  A match has a few records, so its window stays small.
    """
    values = [c for c in results.columns if c not in ("match_id", "recorded_at")]
    match = Window.partitionBy("match_id").orderBy("recorded_at")
    records = results.dropDuplicates(["match_id", "recorded_at"]).withColumn("_values", F.struct(*values))
    records = records.withColumn("_before", F.lag(F.struct("_values")).over(match))
    opened = records.filter(F.col("_before").isNull() | ~F.col("_values").eqNullSafe(F.col("_before._values")))
    return opened.select(
        "match_id",
        F.row_number().over(match).cast("int").alias("version"),
        F.col("recorded_at").alias("known_from"),
        F.lead("recorded_at").over(match).alias("known_until"),
        *values,
    )


def aliased_matches(results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Current matches with historic team names replaced by current ones."""
    return canonical_names(current_matches(results), aliases, ["home_team", "away_team"])


def is_world_cup(tournament: Column) -> Column:
    """Tournament contains 'World Cup' (case-sensitive); null is false."""
    return F.coalesce(tournament.contains(WORLD_CUP), F.lit(False))


def is_played() -> Column:
    """Both scores are set."""
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def elo_input(matches: DataFrame, weight: float = WORLD_CUP_WEIGHT) -> DataFrame:
    """Rows for the Elo sweep: home score S and the tournament weight."""
    return matches.select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        football_result_score(F.col("home_score"), F.col("away_score")).alias("s_home"),
        F.when(is_world_cup(F.col("tournament")), F.lit(weight)).otherwise(F.lit(1.0)).alias("weight"),
    )


def elo_sides(matches: DataFrame, k: float = ELO_K, start: float = ELO_START) -> DataFrame:
    """Pre- and post-match rating of every (match, side) over the whole history."""
    return elo_sweeps(elo_input(matches), k=k, start=start)


def elo_history(matches: DataFrame, sides: DataFrame | None = None) -> DataFrame:
    """match_id, home_elo, away_elo, elo_diff for every current match.

    ``sides`` is a precomputed :func:`elo_sides` table of the same matches.
    """
    return match_ratings(elo_sides(matches) if sides is None else sides)


def elo_tuning(
    matches: DataFrame, steps: tuple[int, ...] = (5, 10, 20, 40), bonuses: tuple[int, ...] = (0, 50, 100), until: dt.date = TEST_FROM
) -> DataFrame:
    """Mean squared error of the expected score for each step size and home advantage.

    Every candidate replays the matches before ``until`` in a pool of its own, side by
    side with the others.  No advantage holds at a neutral venue.  ``chosen`` marks the
    least error; of equal ones the lesser k, then the lesser home_bonus.
    """
    spark = matches.sparkSession
    settings = spark.createDataFrame([(k, bonus) for k in steps for bonus in bonuses], "k int, home_bonus int")
    candidate = F.concat_ws(" ", "k", "home_bonus")
    # in this form text sorts as the numbers do, negative ones included
    number = F.lpad(F.hex(F.col("match_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    past = matches.filter(F.col("date") < F.lit(until))
    games = elo_input(past).join(past.select("match_id", "neutral"), "match_id")
    games = games.withColumn("of", F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.lit(b).alias("home_bonus")) for k in steps for b in bonuses))))
    games = games.select("*", "of.*").select(
        F.concat_ws(" ", number, candidate).alias("match_id"), "date", candidate.alias("pool"), "k", "home_bonus", "s_home",
        *(F.concat_ws(" ", candidate, team).alias(team) for team in ("home_team", "away_team")),
        (F.col("k") * F.col("weight")).alias("weight"), F.when(F.col("neutral"), 0).otherwise(F.col("home_bonus")).alias("bonus"),
    )
    # as many rows a task as a single replay has
    sides = elo_sweeps(games, k=1.0, start=ELO_START, task_rows=TASK_ROWS * len(steps) * len(bonuses))
    counted = games.filter(F.col("s_home").isNotNull() & (F.col("home_team") != F.col("away_team")))
    expected = 1 / (1 + F.pow(F.lit(10.0), -(F.col("elo_diff") + F.col("bonus")) / 400))
    errors = counted.join(match_ratings(sides), "match_id").groupBy("k", "home_bonus").agg(
        F.count("*").alias("matches"), F.avg(F.pow(F.col("s_home") - expected, F.lit(2))).alias("error")
    )
    # one small row for each candidate
    order = Window.orderBy(F.col("error").asc_nulls_last(), "k", "home_bonus")
    return settings.join(errors, ["k", "home_bonus"], "left").select(
        "k", "home_bonus", F.coalesce("matches", F.lit(0)).cast("long").alias("matches"), "error", (F.row_number().over(order) == 1).alias("chosen")
    )


def elo_leaderboard(matches: DataFrame, n: int = 15, sides: DataFrame | None = None) -> DataFrame:
    """The ``n`` best final ratings: position, team, rating, matches."""
    final = final_ratings(elo_sides(matches) if sides is None else sides)
    top = final.orderBy(F.col("rating").desc(), F.col("team").asc()).limit(n)
    w = Window.orderBy(F.col("rating").desc(), F.col("team").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "team", "rating", F.col("matches").cast("long")
    )


def recent_form(matches: DataFrame, n: int = FORM_MATCHES) -> DataFrame:
    return football_form(matches, n)


def _bracket_odds(field: pd.DataFrame) -> pd.DataFrame:
    order = [1]
    while len(order) < FIELD:
        # the best seed meets the worst, so a pair sums to one more than the teams of its round
        order = [seed for best in order for seed in (best, 2 * len(order) + 1 - best)]
    place = np.argsort(order)[field["seed"] - 1]
    rating = field["rating"].to_numpy()
    loses = 1 / (1 + 10 ** ((rating[:, None] - rating[None, :]) / 400))
    chance = np.ones(len(field))
    for i, name in enumerate(ROUNDS):
        # opponents come from the other half of the same part of the bracket; an empty half never wins
        meet = (place[:, None] >> i) == ((place[None, :] >> i) ^ 1)
        chance = chance * (1 - (meet * loses) @ chance)
        field[name] = chance
    return field


def title_odds(matches: DataFrame, sides: DataFrame | None = None) -> DataFrame:
    """Chance of each of the 32 best-rated teams to reach every round of a knockout tournament.

    Ratings stay as they are after the last match, and there are no draws.  The chances
    are exact: a team's next opponent is weighted by its own chance to get there.  In a
    smaller field, teams without an opponent go through.
    """
    final = final_ratings(elo_sides(matches) if sides is None else sides)
    order = F.col("rating").desc(), F.col("team").asc()
    field = final.orderBy(*order).limit(FIELD)
    field = field.select(F.row_number().over(Window.orderBy(*order)).alias("seed"), "team", "rating")
    chances = ", ".join(f"{name} double" for name in ROUNDS)
    return field.groupBy().applyInPandas(_bracket_odds, f"seed int, team string, rating double, {chances}")


def head_to_head(matches: DataFrame) -> DataFrame:
    """Earlier played meetings of the two teams of every match, seen from its home team.

    Running sums go month by month and then match by match within a month, so a pair
    that meets very often is spread over many tasks.
    """
    pair = ["_low", "_high", "_month"]
    turned = F.when(F.col("home_team") <= F.col("away_team"), F.lit(1)).otherwise(F.lit(-1))
    counts = is_played() & (F.col("home_team") != F.col("away_team"))
    ahead = F.when(counts, turned * (F.col("home_score") - F.col("away_score")).cast("long"))
    rows = matches.select(
        "match_id", "date", turned.alias("_turned"), ahead.alias("_ahead"),
        F.least("home_team", "away_team").alias("_low"), F.greatest("home_team", "away_team").alias("_high"),
        F.trunc("date", "month").alias("_month"),
    )
    # for the team that sorts first: meetings, won, lost, goals ahead
    sums = {
        "_n": F.count("_ahead"), "_won": F.count_if(F.col("_ahead") > 0), "_lost": F.count_if(F.col("_ahead") < 0),
        "_diff": F.sum("_ahead"),
    }
    months = rows.groupBy(pair).agg(*(total.alias(name) for name, total in sums.items()))
    before = Window.partitionBy("_low", "_high").orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(*pair, *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in sums))
    within = Window.partitionBy(pair).orderBy("date", "match_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("match_id", "_turned", *pair, *(F.coalesce(total.over(within), F.lit(0)).alias(name) for name, total in sums.items()))
    total = {name: F.col(name) + F.col(f"{name}_before") for name in sums}
    won, lost = total["_won"], total["_lost"]
    return rows.join(months, pair).select(
        "match_id",
        total["_n"].alias("meetings"),
        F.when(F.col("_turned") > 0, won).otherwise(lost).alias("home_wins"),
        (total["_n"] - won - lost).alias("draws"),
        F.when(F.col("_turned") > 0, lost).otherwise(won).alias("away_wins"),
        (F.col("_turned") * total["_diff"]).alias("goal_diff"),
    )


def split_column(date_col: Column, played: Column, test_from: dt.date = TEST_FROM) -> Column:
    return (
        F.when(~played, F.lit("upcoming"))
        .when(date_col < F.lit(test_from), F.lit("train"))
        .otherwise(F.lit("test"))
    )


def outcome_features(matches: DataFrame, sides: DataFrame | None = None) -> DataFrame:
    """Model-ready row per match: Elo, form, flags, label and split."""
    elo = elo_history(matches, sides)
    form = recent_form(matches)
    base = matches.select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        flag(F.coalesce(F.col("neutral"), F.lit(False))).alias("neutral_flag"),
        flag(is_world_cup(F.col("tournament"))).alias("world_cup_flag"),
        outcome_label("home_score", "away_score").cast("int").alias("label"),
        split_column(F.col("date"), is_played()).alias("split"),
    )
    return base.join(elo, "match_id").join(form, "match_id").select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        "home_elo",
        "away_elo",
        "elo_diff",
        "home_form_points",
        "away_form_points",
        "home_form_margin",
        "away_form_margin",
        "neutral_flag",
        "world_cup_flag",
        "label",
        "split",
    )


def baseline_predictions(matches: DataFrame, sides: DataFrame | None = None) -> DataFrame:
    """Test matches with the Elo-sign rule: predicted 0 if elo_diff > 0, else 2."""
    elo = elo_history(matches, sides)
    test = matches.filter(is_played() & (F.col("date") >= F.lit(TEST_FROM))).select(
        "match_id", outcome_label("home_score", "away_score").cast("int").alias("actual")
    )
    return test.join(elo, "match_id").select(
        "match_id", "actual", F.when(F.col("elo_diff") > 0, 0).otherwise(2).cast("int").alias("predicted")
    )


__all__ = [
    "CLASS_NAMES",
    "OUTCOME_FEATURES",
    "aliased_matches",
    "baseline_predictions",
    "current_matches",
    "elo_history",
    "elo_input",
    "elo_leaderboard",
    "elo_sides",
    "final_ratings",
    "head_to_head",
    "outcome_features",
    "recent_form",
    "record_versions",
]
