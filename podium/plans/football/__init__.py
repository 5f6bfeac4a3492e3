"""Football jobs: clean match table, Elo history, recent form, outcome and margin models.

Matches arrive as delivered records; a later record of a match corrects an
earlier one, and historic team names are mapped to current ones before any
rating is computed.  Ratings and form are point-in-time: each match sees only
what was known before kick-off.
"""

from podium.plans.football.jobs import (
    football_baseline_class_report,
    football_baseline_confusion,
    football_elo_history,
    football_elo_leaderboard,
    football_elo_tuning,
    football_first_seen_codes,
    football_head_to_head,
    football_ingest,
    football_margin_requests,
    football_margin_table,
    football_outcome_counts,
    football_outcome_features,
    football_rating_baseline,
    football_recent_form,
    football_result_versions,
    football_split_summary,
    football_title_odds,
    football_tournament_codes,
)

__all__ = [
    "football_baseline_class_report",
    "football_baseline_confusion",
    "football_elo_history",
    "football_elo_leaderboard",
    "football_elo_tuning",
    "football_first_seen_codes",
    "football_head_to_head",
    "football_ingest",
    "football_margin_requests",
    "football_margin_table",
    "football_outcome_counts",
    "football_outcome_features",
    "football_rating_baseline",
    "football_recent_form",
    "football_result_versions",
    "football_split_summary",
    "football_title_odds",
    "football_tournament_codes",
]
