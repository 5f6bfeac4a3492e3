"""Declared schemas of the raw competition tables.

Every reader binds these schemas instead of inferring one, so a delivery with
a missing or retyped column fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

FOOTBALL_RESULTS = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("tournament", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("neutral", T.BooleanType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SHOOTOUTS = T.StructType(
    [
        T.StructField("shootout_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("first_shooter", T.StringType()),
    ]
)

TEAM_ALIASES = T.StructType(
    [
        T.StructField("old_name", T.StringType()),
        T.StructField("new_name", T.StringType()),
    ]
)

# Serve statistics recorded per side; ``w_`` for the winner and ``l_`` for the loser.
SERVE_STATS = ["ace", "df", "svpt", "1stIn", "1stWon", "2ndWon", "SvGms", "bpSaved", "bpFaced"]


def _player_fields(side: str) -> list[T.StructField]:
    return [
        T.StructField(f"{side}_id", T.LongType()),
        T.StructField(f"{side}_seed", T.DoubleType()),
        T.StructField(f"{side}_entry", T.StringType()),
        T.StructField(f"{side}_name", T.StringType()),
        T.StructField(f"{side}_hand", T.StringType()),
        T.StructField(f"{side}_ht", T.DoubleType()),
        T.StructField(f"{side}_ioc", T.StringType()),
        T.StructField(f"{side}_age", T.DoubleType()),
        T.StructField(f"{side}_rank", T.DoubleType()),
        T.StructField(f"{side}_rank_points", T.DoubleType()),
    ]


TENNIS_MATCHES = T.StructType(
    [
        T.StructField("tourney_id", T.StringType()),
        T.StructField("tourney_name", T.StringType()),
        T.StructField("surface", T.StringType()),
        T.StructField("draw_size", T.IntegerType()),
        T.StructField("tourney_level", T.StringType()),
        T.StructField("tourney_date", T.LongType()),
        T.StructField("match_num", T.IntegerType()),
        *_player_fields("winner"),
        *_player_fields("loser"),
        T.StructField("score", T.StringType()),
        T.StructField("best_of", T.IntegerType()),
        T.StructField("round", T.StringType()),
        T.StructField("minutes", T.DoubleType()),
        *[T.StructField(f"w_{s}", T.DoubleType()) for s in SERVE_STATS],
        *[T.StructField(f"l_{s}", T.DoubleType()) for s in SERVE_STATS],
    ]
)

PLAYER_REQUEST = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("rank_points", T.IntegerType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("ht", T.IntegerType()),
        T.StructField("hand", T.StringType()),
        T.StructField("ioc", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("serve_win_pct", T.DoubleType()),
        T.StructField("bp_conv", T.DoubleType()),
    ]
)

MATCHUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("player_a", PLAYER_REQUEST),
        T.StructField("player_b", PLAYER_REQUEST),
        T.StructField("round", T.StringType()),
    ]
)

RIDER_RESULTS = T.StructType(
    [
        T.StructField("race", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Rank", T.IntegerType()),
        T.StructField("Rider", T.StringType()),
        T.StructField("ResultType", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("TotalSeconds", T.DoubleType()),
        T.StructField("GapSeconds", T.DoubleType()),
        T.StructField("Team", T.StringType()),
    ]
)

STAGE_WINNERS = T.StructType(
    [
        T.StructField("race", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Stage", T.StringType()),
        T.StructField("stage_winner", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "football_results": FOOTBALL_RESULTS,
    "shootouts": SHOOTOUTS,
    "team_aliases": TEAM_ALIASES,
    "tennis_matches": TENNIS_MATCHES,
    "matchup_requests": MATCHUP_REQUESTS,
    "rider_results": RIDER_RESULTS,
    "stage_winners": STAGE_WINNERS,
}
