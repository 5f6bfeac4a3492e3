"""Errors of all rating settings equal a plain replay of each one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from podium.operators.records import canonical_names
from podium.plans import football
from podium.plans.football.features import current_matches, elo_tuning
from podium.sources import tables


def replayed(matches, k, bonus):
    ratings, errors = defaultdict(lambda: 1500.0), []
    for match in matches:
        home, away = match.home_team, match.away_team
        if match.home_score is None or match.away_score is None or home == away:
            continue
        lead = ratings[home] - ratings[away] + (0 if match.neutral else bonus)
        score = (1 + (match.home_score > match.away_score) - (match.home_score < match.away_score)) / 2
        missed = score - 1 / (1 + 10 ** (-lead / 400))
        errors.append(missed**2)
        gain = k * (1.5 if "World Cup" in (match.tournament or "") else 1) * missed
        ratings[home] += gain
        ratings[away] -= gain
    return len(errors), sum(errors) / len(errors)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_each_setting_equals_a_plain_replay(spark, request, folder):
    root = request.getfixturevalue(folder)
    matches = canonical_names(current_matches(tables.football_results(spark, root)), tables.team_aliases(spark, root), ["home_team", "away_team"])
    past = sorted((row for row in matches.collect() if row.date < dt.date(2022, 1, 1)), key=lambda row: (row.date, row.match_id))
    want = {(k, bonus): replayed(past, k, bonus) for k in (5, 10, 20, 40) for bonus in (0, 50, 100)}
    best = min(want, key=lambda setting: (want[setting][1], setting))
    found = football.football_elo_tuning(spark, root)
    assert found.columns == ["k", "home_bonus", "matches", "error", "chosen"]
    rows = {(row.k, row.home_bonus): row for row in found.collect()}
    assert {setting: (row.matches, pytest.approx(row.error, abs=1e-9)) for setting, row in rows.items()} == want
    assert [setting for setting, row in rows.items() if row.chosen] == [best]


def test_without_matches_the_least_setting_is_chosen(spark, tiny):
    matches = current_matches(tables.football_results(spark, tiny)).limit(0)
    rows = elo_tuning(matches, (10, 5), (50, 0)).collect()
    assert {(row.k, row.home_bonus, row.matches, row.error) for row in rows if row.chosen} == {(5, 0, 0, None)}
    assert len(rows) == 4
