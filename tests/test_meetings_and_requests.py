"""Earlier meetings with swapped venues, and requests filled from the history of the right player."""

from __future__ import annotations

import datetime as dt

from podium.operators.records import canonical_names
from podium.plans.football.features import head_to_head
from podium.plans.tennis.features import enriched_requests
from podium.plans.tennis.jobs import player_profiles
from podium.sources.schemas import SCHEMAS


def test_meetings_are_seen_from_the_home_team(spark):
    """Made-up matches: both venues, a renamed team, one day with two matches, an unplayed one and a self-match."""
    day = lambda month, number: dt.date(1950, month, number)
    rows = [
        (1, day(1, 5), "a", "old b", 3, 1),
        (2, day(1, 5), "b", "a", 2, 2),
        (3, day(2, 1), "b", "a", None, None),
        (4, day(2, 1), "b", "a", 4, 0),
        (5, day(1, 1), "a", "c", 1, 0),
        (6, day(3, 1), "a", "a", 1, 0),
        (7, day(4, 1), "a", "a", None, None),
        (8, day(5, 1), "a", "b", None, None),
    ]
    matches = spark.createDataFrame(rows, "match_id long, date date, home_team string, away_team string, home_score int, away_score int")
    aliases = spark.createDataFrame([("old b", "b")], "old_name string, new_name string")
    found = head_to_head(canonical_names(matches, aliases, ["home_team", "away_team"]))
    assert {row.match_id: tuple(row[1:]) for row in found.collect()} == {
        1: (0, 0, 0, 0, 0), 2: (1, 0, 0, 1, -2), 3: (2, 0, 1, 1, -2), 4: (2, 0, 1, 1, -2),
        5: (0, 0, 0, 0, 0), 6: (0, 0, 0, 0, 0), 7: (0, 0, 0, 0, 0), 8: (3, 1, 1, 1, -2),
    }


def test_requests_take_the_latest_known_value_of_each_attribute(spark):
    """Made-up players: a name that passes to another player, values that go missing later, and unknown names."""
    names = [field.name for field in SCHEMAS["tennis_matches"].fields]

    def match(day, winner, loser, **values):
        row = {"tourney_id": f"T{day}", "match_num": 1, "tourney_date": day, "winner_id": winner[0], "winner_name": winner[1],
               "loser_id": loser[0], "loser_name": loser[1], **values}
        return tuple(row.get(name) for name in names)

    matches = spark.createDataFrame([
        match(20200101, (1, "Ann Lee"), (2, "Bo"), winner_rank=9.0, winner_ht=170.0, w_svpt=10.0, w_1stWon=4.0, w_2ndWon=2.0),
        match(20210101, (2, " bo "), (1, "Ann Lee"), loser_rank=5.0, loser_hand="L", winner_ioc="FRA"),
        match(20220101, (1, "Ann Lee-Fox"), (3, "ANN LEE"), loser_rank_points=70.0),
        match(20230101, (4, "Twin"), (5, "twin"), winner_rank=1.0, loser_rank=2.0),
    ], SCHEMAS["tennis_matches"])
    player = lambda name, **values: {"name": name, **values}
    requests = spark.createDataFrame([
        (1, player("ann lee-fox", hand="R"), player("BO", rank=3, serve_win_pct=0.5), None),
        (2, player("Ann Lee"), player("nobody", ht=180), "F"),
        (3, player(None), player("twin"), None),
    ], SCHEMAS["matchup_requests"])
    found = enriched_requests(requests, matches, player_profiles(matches))
    assert found.columns == ["request_id", "side", "name", "player_id", "rank", "rank_points", "ht", "hand", "ioc", "serve_win_pct", "bp_conv"]
    assert {(row[0], row[1]): tuple(row[2:]) for row in found.collect()} == {
        (1, "a"): ("ann lee-fox", 1, 5.0, None, 170.0, "R", None, 0.6, None),
        (1, "b"): ("BO", 2, 3.0, None, None, None, "FRA", 0.5, None),
        (2, "a"): ("Ann Lee", 3, None, 70.0, None, None, None, None, None),
        (2, "b"): ("nobody", None, None, None, 180.0, None, None, None, None),
        (3, "a"): (None, None, None, None, None, None, None, None, None),
        (3, "b"): ("twin", 4, 1.0, None, None, None, None, None, None),
    }
