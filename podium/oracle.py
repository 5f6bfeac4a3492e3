"""Reference SQL beside the jobs, and a comparison of a job's rows with it.

Jobs that can be stated in plain SQL keep that SQL in a ``.sql`` file next to
their code.  :func:`run_sql` runs it with DuckDB over the same Parquet tables
(one view per table name), and :func:`compare_frames` compares two results
ignoring row order, with a tolerance for floating-point columns.  Both are
used by the test-suite to check the Spark plans.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from importlib import resources

import pandas as pd

# Which SQL file states each job's result, by job name: (package, file).
SQL_FILES: dict[str, tuple[str, str]] = {
    "cycling_stage_wins": ("podium.plans.cycling", "stage_wins.sql"),
    "cycling_unmatched_wins": ("podium.plans.cycling", "unmatched_wins.sql"),
    "cycling_season_rating": ("podium.plans.cycling", "season_rating.sql"),
    "cycling_history_features": ("podium.plans.cycling", "history_features.sql"),
    "cycling_split_summary": ("podium.plans.cycling", "split_summary.sql"),
    "cycling_rider_search": ("podium.plans.cycling", "rider_search.sql"),
    "cycling_feature_scaler": ("podium.plans.cycling", "feature_scaler.sql"),
    "cycling_ingest": ("podium.plans.cycling", "ingest.sql"),
    "football_split_summary": ("podium.plans.football", "split_summary.sql"),
    "football_outcome_counts": ("podium.plans.football", "outcome_counts.sql"),
    "football_tournament_codes": ("podium.plans.football", "tournament_codes.sql"),
    "football_margin_table": ("podium.plans.football", "margin_table.sql"),
    "football_first_seen_codes": ("podium.plans.football", "first_seen_codes.sql"),
    "football_margin_requests": ("podium.plans.football", "margin_requests.sql"),
    "football_head_to_head": ("podium.plans.football", "head_to_head.sql"),
    "football_ingest": ("podium.plans.football", "ingest.sql"),
    "tennis_history_features": ("podium.plans.tennis", "history_features.sql"),
    "football_recent_form": ("podium.plans.football", "recent_form.sql"),
}


def sql_text(name: str) -> str:
    package, file = SQL_FILES[name]
    return resources.files(package).joinpath(file).read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: sql_text(name) for name in SQL_FILES}


def run_sql(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` with DuckDB over every ``<root>/<table>.parquet`` as a view."""
    import duckdb

    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-7, abs_tol: float = 1e-7) -> list[str]:
    """Differences between two results, ignoring row order; empty when they agree."""
    problems: list[str] = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns differ: {list(got.columns)} vs {list(want.columns)}")
        common = [c for c in want.columns if c in got.columns]
        got, want = got[common], want[common]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
        return problems
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    for i, (a, b) in enumerate(zip(g, w)):
        for col, x, y in zip(got.columns, a, b):
            if x is None or y is None:
                if x is not None or y is not None:
                    problems.append(f"row {i} column {col}: {x!r} vs {y!r}")
            elif isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"row {i} column {col}: {x!r} vs {y!r}")
            elif hasattr(x, "isoformat") or hasattr(y, "isoformat"):
                if str(x)[:19] != str(y)[:19]:
                    problems.append(f"row {i} column {col}: {x!r} vs {y!r}")
            elif x != y and str(x) != str(y):
                problems.append(f"row {i} column {col}: {x!r} vs {y!r}")
        if len(problems) > 20:
            break
    return problems
