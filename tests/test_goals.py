"""Goal strengths sit where the gradient vanishes, and scorelines follow from them."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from podium.ml import strengths as fits
from podium.plans.football.goals import football_goal_model, football_score_probabilities, goal_strengths, score_probabilities
from podium.plans.football.jobs import _aliased

COLUMNS = "match_id long, home_team string, away_team string, neutral boolean, home_score int, away_score int"


def _gradient(rows, attack, defence, base, home) -> float:
    """The largest slope of the penalised likelihood, match by match."""
    slope = dict.fromkeys([*((team, kind) for team in attack for kind in "ad"), "base", "home"], 0.0)
    for _, a, b, neutral, home_goals, away_goals in rows:
        if home_goals is None or away_goals is None or a == b:
            continue
        for scorer, other, bonus, goals in ((a, b, not neutral, home_goals), (b, a, False, away_goals)):
            rest = math.exp(base + home * bonus + attack[scorer] - defence[other]) - goals
            slope[scorer, "a"] += rest
            slope[other, "d"] -= rest
            slope["base"] += rest
            slope["home"] += rest * bonus
    for team in attack:
        slope[team, "a"] += attack[team]
        slope[team, "d"] += defence[team]
    return max(abs(slope["base"] + base), abs(slope["home"] + home), *(abs(x) for key, x in slope.items() if isinstance(key, tuple)))


def _check(rows, strengths, base, home):
    attack = {row.team: math.log(row.attack_factor) for row in strengths}
    defence = {row.team: -math.log(row.defence_factor) for row in strengths}
    assert _gradient(rows, attack, defence, math.log(base), math.log(home)) < 1e-6


def test_strengths_solve_the_problem(spark):
    """Made-up matches in two pools that meet once, a team without goals, and rows that don't count."""
    draw = random.Random(2)
    rows = []
    for i in range(600):
        pool = draw.choice("xy")
        home, away = draw.sample(range(8), 2)
        rows.append((i, f"{pool}{home}", f"{pool}{away}", draw.random() < 0.2, draw.randrange(2 + home), draw.randrange(3)))
    rows += [(600, "x0", "y0", None, 9, 0), (601, "x1", "x1", False, 5, 5), (602, "x1", "new", False, None, None), (603, "x2", "dry", True, 3, 0)]
    strengths, base, home = goal_strengths(spark.createDataFrame(rows, COLUMNS))
    found = strengths.collect()
    assert {row.team for row in found} == {row[1] for row in rows[:600]} | {"dry"}
    assert sum(row.matches for row in found) == 2 * 602
    _check(rows, found, base, home)


def test_saved_strengths_of_a_delivery(spark, tiny):
    found = football_goal_model(spark, tiny).collect()
    matches = _aliased(spark, tiny).select("match_id", "home_team", "away_team", "neutral", "home_score", "away_score").collect()
    _check(matches, found, found[0].base_goals, found[0].home_factor)
    scores = football_score_probabilities(spark, tiny).toPandas()
    waiting = [row.match_id for row in matches if row.home_score is None or row.away_score is None]
    assert scores.groupby("match_id").size().to_dict() == dict.fromkeys(waiting, 121)
    sums = scores.groupby("match_id")["probability"].sum()
    assert sums.max() <= 1 + 1e-12 and sums.min() > 0.9


def test_scores_of_known_and_unknown_teams(spark):
    strengths = spark.createDataFrame([("a", 2.0, 0.5)], "team string, attack_factor double, defence_factor double")
    fixtures = spark.createDataFrame([(1, "a", "new", False, None, None), (2, "new", "a", True, None, None)], COLUMNS)
    found = {tuple(row[:3]): row.probability for row in score_probabilities(fixtures, strengths, 1.5, 1.2).collect()}
    poisson = lambda mean, n: math.exp(-mean) * mean**n / math.factorial(n)
    assert found[1, 3, 0] == pytest.approx(poisson(1.5 * 1.2 * 2, 3) * poisson(1.5 * 0.5, 0), rel=1e-12)
    assert found[2, 1, 4] == pytest.approx(poisson(1.5 * 0.5, 1) * poisson(1.5 * 2, 4), rel=1e-12)


def test_without_matches(spark):
    strengths, base, home = goal_strengths(spark.createDataFrame([], COLUMNS))
    assert strengths.count() == 0
    assert np.allclose([base, home], 1)


def test_tasks_add_up_their_vectors_before_the_driver_gets_them(spark, monkeypatch):
    monkeypatch.setattr(fits, "SLICE", 5)
    received = []
    collect = type(spark.range(1)).collect
    monkeypatch.setattr(type(spark.range(1)), "collect", lambda self: received.append(collect(self)) or received[-1])
    counts = spark.range(60).selectExpr("int(id % 6) home", "int((id + 1) % 6) away", "0D neutral", "1D matches", "2D home_goals", "1D away_goals")
    total = fits._summed(counts.repartition(7), lambda a, b, at_home, n, goals: np.bincount(a, goals, 12), 12)
    assert total.tolist() == [30.0] * 6 + [0.0] * 6
    assert [len(rows) for rows in received] == [3]


def test_a_fit_sends_a_single_precision_vector_for_each_product(spark, monkeypatch):
    received = []
    collect = type(spark.range(1)).collect
    monkeypatch.setattr(type(spark.range(1)), "collect", lambda self: received.append(collect(self)) or received[-1])
    counts = spark.range(60).selectExpr("int(id % 6) home", "int((id + 1) % 6) away", "0D neutral", "1D matches", "double(id % 5) home_goals", "1D away_goals")
    fits.fit_strengths(counts, 6)
    sizes = [sum(len(row.sums) for row in rows) for rows in received]
    values = 2 * 6 + 2
    assert max(sizes) == 8 * (values + 1)
    assert sizes.count(4 * values) > len(sizes) / 2
