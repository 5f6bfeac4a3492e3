"""Elo sweeps equal a plain sequential replay, chunked or not."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from podium.operators.elo import elo_sweeps, final_ratings, match_ratings


def replay(rows, k, start=1500.0):
    """Sequential Elo in (date, match_id) order; returns {(match_id, side): (pre, post)}."""
    rating: dict[str, float] = {}
    out = {}
    for mid, date, home, away, s, w in sorted(rows, key=lambda r: (r[1], r[0])):
        rh, ra = rating.get(home, start), rating.get(away, start)
        nh, na = rh, ra
        if s is not None and home != away:
            e = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
            nh = rh + k * w * (s - e)
            na = ra - k * w * (s - e)
        out[(mid, 0)] = (rh, nh)
        out[(mid, 1)] = (ra, na)
        rating[home], rating[away] = nh, na
    return out


def made_up_matches(n=300, seed=7):
    """Invented fixtures: one hot team in a third of rows, same-day games, a self match, unplayed rows."""
    rnd = random.Random(seed)
    teams = [f"T{i}" for i in range(12)]
    rows = []
    day = dt.date(1990, 1, 1)
    for mid in range(n):
        if mid % 4 == 0:
            day += dt.timedelta(days=rnd.randint(0, 3))
        home = "HOT" if rnd.random() < 0.33 else rnd.choice(teams)
        away = rnd.choice(teams)
        s = rnd.choice([1.0, 0.5, 0.0, None]) if mid % 17 else None
        rows.append((mid, day, home, away, s, rnd.choice([1.0, 1.5])))
    rows.append((n, day, "T1", "T1", 1.0, 1.0))
    return rows


@pytest.mark.parametrize(("task_rows", "team_matches"), [(60, 400), (100, 20), (50_000, 400)])
def test_sweeps_equal_replay(spark, task_rows, team_matches):
    rows = made_up_matches()
    df = spark.createDataFrame(rows, "match_id long, date date, home_team string, away_team string, s_home double, weight double")
    got = elo_sweeps(df, k=20.0, task_rows=task_rows, team_matches=team_matches).collect()
    want = replay(rows, 20.0)
    assert len(got) == len(want)
    for r in got:
        pre, post = want[(r["match_id"], r["side"])]
        assert r["pre"] == pytest.approx(pre, abs=1e-6)
        assert r["post"] == pytest.approx(post, abs=1e-6)


def test_match_and_final_ratings(spark):
    rows = made_up_matches(80, seed=3)
    df = spark.createDataFrame(rows, "match_id long, date date, home_team string, away_team string, s_home double, weight double")
    sides = elo_sweeps(df, k=32.0, task_rows=20)
    want = replay(rows, 32.0)
    per_match = {r["match_id"]: r for r in match_ratings(sides).collect()}
    for mid, *_ in rows:
        assert per_match[mid]["home_elo"] == pytest.approx(want[(mid, 0)][0], abs=1e-6)
        assert per_match[mid]["elo_diff"] == pytest.approx(want[(mid, 0)][0] - want[(mid, 1)][0], abs=1e-6)
    last: dict[str, float] = {}
    for mid, date, home, away, s, _ in sorted(rows, key=lambda r: (r[1], r[0])):
        if s is not None and home != away:
            last[home], last[away] = want[(mid, 0)][1], want[(mid, 1)][1]
    finals = {r["team"]: r["rating"] for r in final_ratings(sides).collect()}
    assert finals.keys() == last.keys()
    for team, rating in last.items():
        assert finals[team] == pytest.approx(rating, abs=1e-6)


def test_long_histories_equal_replay(spark):
    """Twenty invented teams with 3,000 matches each, in several blocks."""
    rnd = random.Random(5)
    rows = []
    for mid in range(30_000):
        home, away = rnd.sample(range(20), 2)
        rows.append((mid, dt.date(1950, 1, 1) + dt.timedelta(days=mid // 3), f"T{home}", f"T{away}", rnd.choice([1.0, 0.5, 0.0]), 1.0))
    df = spark.createDataFrame(rows, "match_id long, date date, home_team string, away_team string, s_home double, weight double")
    want = replay(rows, 20.0)
    got = elo_sweeps(df, k=20.0, task_rows=4_000).collect()
    assert len(got) == len(want)
    assert max(abs(r["pre"] - want[r["match_id"], r["side"]][0]) for r in got) < 1e-6


def test_a_block_is_replayed_once_however_its_teams_are_linked(spark):
    rows = made_up_matches()
    df = spark.createDataFrame(rows, "match_id long, date date, home_team string, away_team string, s_home double, weight double")
    context = spark.sparkContext
    context.setJobGroup("elo-blocks", "replay of linked teams")
    try:
        elo_sweeps(df, k=20.0, task_rows=60, team_matches=400)
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("elo-blocks")) < 20
