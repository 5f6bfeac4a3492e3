"""Tennis jobs: main-draw features, mirrored training pairs, splits, models and scoring.

A match row names a winner and a loser.  Features put the winner on side a;
mirroring adds the same match with the sides swapped and label 0, so a model
learns from both orders and the labels are balanced by construction.
"""

from podium.plans.tennis.jobs import (
    tennis_class_balance,
    tennis_distinct_tournaments,
    tennis_encoders,
    tennis_history_features,
    tennis_ingest,
    tennis_main_draw,
    tennis_match_features,
    tennis_mirrored_pairs,
    tennis_player_profiles,
    tennis_rank_ratio_auc,
    tennis_request_enrichment,
    tennis_request_features,
    tennis_season_counts,
    tennis_stratified_folds,
    tennis_stratified_split,
    tennis_surface_elo,
)

__all__ = [
    "tennis_class_balance",
    "tennis_distinct_tournaments",
    "tennis_encoders",
    "tennis_history_features",
    "tennis_ingest",
    "tennis_main_draw",
    "tennis_match_features",
    "tennis_mirrored_pairs",
    "tennis_player_profiles",
    "tennis_rank_ratio_auc",
    "tennis_request_enrichment",
    "tennis_request_features",
    "tennis_season_counts",
    "tennis_stratified_folds",
    "tennis_stratified_split",
    "tennis_surface_elo",
]
