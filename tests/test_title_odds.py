"""Chances in a knockout tournament against simulated ones, and what must hold for all of them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from podium.plans import football
from podium.plans.football.features import ROUNDS, title_odds

SIDES = "team string, match_id long, side int, date date, upd boolean, pre double, post double"


def sides(spark, ratings):
    rows = [(team, i, 0, dt.date(2000, 1, 1), True, 1500.0, float(rating)) for i, (team, rating) in enumerate(ratings.items())]
    return spark.createDataFrame(rows, SIDES)


def simulated(ratings, runs=40_000):
    """Play whole tournaments; the first bracket is written out."""
    bracket = [1, 32, 16, 17, 8, 25, 9, 24, 4, 29, 13, 20, 5, 28, 12, 21, 2, 31, 15, 18, 7, 26, 10, 23, 3, 30, 14, 19, 6, 27, 11, 22]
    seeds = dict(enumerate(sorted(ratings, key=lambda team: (-ratings[team], team)), 1))
    reached, dice = {team: [0] * 5 for team in ratings}, random.Random(1)
    for _ in range(runs):
        left = [seeds.get(seed) for seed in bracket]
        for i in range(5):
            winners = []
            for a, b in zip(left[::2], left[1::2], strict=True):
                if a and b:
                    a = a if dice.random() < 1 / (1 + 10 ** ((ratings[b] - ratings[a]) / 400)) else b
                winners.append(a or b)
            left = winners
            for team in filter(None, left):
                reached[team][i] += 1
    return {team: [n / runs for n in counts] for team, counts in reached.items()}


@pytest.mark.parametrize("teams", [40, 32, 5, 1])
def test_chances_equal_simulated_tournaments(spark, teams):
    """Made-up ratings, some of them equal."""
    ratings = {f"team {i:02}": 1500 + 37 * (i % 13) - 5 * (i // 13) for i in range(teams)}
    ratings |= dict.fromkeys(list(ratings)[:2], 1600)
    field = dict(sorted(ratings.items(), key=lambda item: (-item[1], item[0]))[:32])
    rows = title_odds(None, sides(spark, ratings)).collect()
    assert [row.team for row in sorted(rows)] == list(field)
    want = simulated(field)
    for row in rows:
        assert list(row[3:]) == pytest.approx(want[row.team], abs=0.015)


def test_no_team_no_row(spark):
    assert title_odds(None, spark.createDataFrame([], SIDES)).collect() == []


def test_chances_of_the_whole_field_add_up(spark, tiny):
    found = football.football_title_odds(spark, tiny)
    assert found.columns == ["seed", "team", "rating", *ROUNDS]
    rows = found.collect()
    assert sorted(row.seed for row in rows) == list(range(1, 33))
    assert [sum(row[name] for row in rows) for name in ROUNDS] == pytest.approx([16, 8, 4, 2, 1])
    assert all(1 >= a >= b >= 0 for row in rows for a, b in zip(row[3:], row[4:]))
