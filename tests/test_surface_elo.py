"""Surface ratings equal a plain replay of each surface."""

from __future__ import annotations

from collections import defaultdict

import pytest

from podium.plans import tennis
from podium.sources import tables


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_each_surface_is_a_pool_of_its_own(spark, request, folder):
    root = request.getfixturevalue(folder)
    columns = ["tourney_date", "tourney_id", "match_num", "surface", "winner_id", "loser_id"]
    matches = sorted(set(map(tuple, tables.tennis_matches(spark, root).select(columns).collect())), key=lambda row: row[:3])
    ratings, want = defaultdict(lambda: 1500.0), {}
    for _, tourney, number, surface, winner, loser in matches:
        if surface is None:
            want[tourney, number] = (None, None, None)
            continue
        won, lost = ratings[surface, winner], ratings[surface, loser]
        want[tourney, number] = (surface, pytest.approx(won, abs=1e-6), pytest.approx(lost, abs=1e-6))
        if winner != loser:
            gain = 32 * (1 - 1 / (1 + 10 ** ((lost - won) / 400)))
            ratings[surface, winner], ratings[surface, loser] = won + gain, lost - gain
    found = tennis.tennis_surface_elo(spark, root)
    assert found.columns == ["tourney_id", "match_num", "surface", "winner_elo", "loser_elo"]
    assert {(row[0], row[1]): tuple(row[2:]) for row in found.collect()} == want
    assert len({surface for surface, _ in ratings}) > 1
