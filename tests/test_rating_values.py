"""Shootout features and the rating baseline equal a plain replay, match by match."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from podium.plans import football, shootouts
from podium.sources import tables


@pytest.fixture(scope="module", params=["tiny", "odd"])
def root(request, spark):
    return request.getfixturevalue(request.param)


def _names(spark, root):
    names = {row.old_name: row.new_name for row in tables.team_aliases(spark, root).collect()}
    return lambda name: names.get(name, name)


def _replay(ratings, home, away, score, step):
    """Both ratings before a match; they change if it counts."""
    before = ratings[home], ratings[away]
    if score is not None and home != away:
        gain = step * (score - 1 / (1 + 10 ** ((before[1] - before[0]) / 400)))
        ratings[home], ratings[away] = before[0] + gain, before[1] - gain
    return before


def test_rating_baseline_reports(spark, root):
    current = _names(spark, root)
    latest = {}
    for row in tables.football_results(spark, root).collect():
        if row.match_id not in latest or row.recorded_at > latest[row.match_id].recorded_at:
            latest[row.match_id] = row
    ratings, cells = defaultdict(lambda: 1500.0), Counter()
    for row in sorted(latest.values(), key=lambda row: (row.date, row.match_id)):
        played = row.home_score is not None and row.away_score is not None
        score = ((row.home_score > row.away_score) + (row.home_score >= row.away_score)) / 2 if played else None
        step = 20 * (1.5 if "World Cup" in (row.tournament or "") else 1)
        home, away = _replay(ratings, current(row.home_team), current(row.away_team), score, step)
        if played and row.date >= dt.date(2022, 1, 1):
            cells[int(2 - 2 * score), 0 if home > away else 2] += 1
    n, right = sum(cells.values()), cells[0, 0] + cells[2, 2]
    assert n and tuple(football.football_rating_baseline(spark, root).first()) == (n, right, pytest.approx(right / n))
    assert {tuple(row[:2]): row[2] for row in football.football_baseline_confusion(spark, root).collect()} == {(a, p): cells[a, p] for a in range(3) for p in range(3)}

    def scores(c):
        actual, predicted = (sum(cells[pair] for pair in cells if pair[i] == c) for i in (0, 1))
        precision, recall = (cells[c, c] / total if total else 0.0 for total in (predicted, actual))
        return precision, recall, 2 * precision * recall / (precision + recall) if precision + recall else 0.0, actual

    each = {str(c): scores(c) for c in range(3)}
    mean = lambda weights: tuple(sum(w * row[i] for w, row in zip(weights, each.values(), strict=True)) / sum(weights) for i in range(3))
    each |= {"macro avg": (*mean([1, 1, 1]), n), "weighted avg": (*mean([row[3] for row in each.values()]), n)}
    found = {row[0]: tuple(row[1:]) for row in football.football_baseline_class_report(spark, root).collect()}
    assert found == {name: pytest.approx(values) for name, values in each.items()}

    best = sorted(((-rating, team) for team, rating in ratings.items()))
    leaders = football.football_elo_leaderboard(spark, root).orderBy("position").collect()
    assert [row.position for row in leaders] == list(range(1, len(leaders) + 1)) and len(leaders) == min(15, len(best))
    assert [row.rating for row in leaders] == pytest.approx([ratings[row.team] for row in leaders], abs=1e-6)
    assert leaders[0].rating == pytest.approx(-best[0][0], abs=1e-6)
