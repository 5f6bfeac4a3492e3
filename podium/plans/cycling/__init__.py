"""Cycling jobs: rider seasons, stage wins, ratings, history features, rank models.

The input is one row per rider in a race edition (race, Year) and one row per
stage winner.  Names are matched after cleaning (Unicode trim, lower case, the
team suffix in brackets dropped), and every history feature counts earlier
editions of the same race only, so a row's own result never leaks into it.
"""

from __future__ import annotations

from podium.plans.cycling.features import (
    history_features,
    rider_seasons,
    same_year_features,
    season_rating,
    stage_wins,
    timed_riders,
    unmatched_wins,
)
from podium.plans.cycling.jobs import (
    cycling_feature_scaler,
    cycling_history_features,
    cycling_ingest,
    cycling_prev_rank_baseline,
    cycling_rider_search,
    cycling_rider_seasons,
    cycling_same_year_features,
    cycling_season_rating,
    cycling_split_summary,
    cycling_stage_wins,
    cycling_unmatched_wins,
)

__all__ = [
    "cycling_feature_scaler",
    "cycling_history_features",
    "cycling_ingest",
    "cycling_prev_rank_baseline",
    "cycling_rider_search",
    "cycling_rider_seasons",
    "cycling_same_year_features",
    "cycling_season_rating",
    "cycling_split_summary",
    "cycling_stage_wins",
    "cycling_unmatched_wins",
    "history_features",
    "rider_seasons",
    "same_year_features",
    "season_rating",
    "stage_wins",
    "timed_riders",
    "unmatched_wins",
]
