"""Versions of match records: what was known at any time can be rebuilt."""

from __future__ import annotations

import pytest

from podium.plans import football
from podium.plans.football.features import record_versions
from podium.sources import tables


def test_a_value_that_returns_is_a_new_version(spark):
    """Made-up records of two matches, out of order, with a repeat and one that changes nothing."""
    rows = [(1, 5, "x", 1), (1, 1, "x", None), (1, 2, "x", None), (1, 3, "x", 2), (1, 5, "x", 1), (1, 7, "x", None), (2, 4, None, None)]
    found = record_versions(spark.createDataFrame(rows, "match_id long, recorded_at int, city string, home_score int"))
    assert sorted(map(tuple, found.collect()), key=lambda row: row[:2]) == [
        (1, 1, 1, 3, "x", None), (1, 2, 3, 5, "x", 2), (1, 3, 5, 7, "x", 1), (1, 4, 7, None, "x", None), (2, 1, 4, None, None, None)
    ]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_versions_rebuild_the_table_of_any_time(spark, request, folder):
    root = request.getfixturevalue(folder)
    records = [row.asDict() for row in tables.football_results(spark, root).collect()]
    versions = [row.asDict() for row in football.football_result_versions(spark, root).collect()]
    times = sorted({row["recorded_at"] for row in records})
    for moment in (times[0], times[len(times) // 2], times[-1]):
        latest = {}
        for row in sorted(records, key=lambda row: row["recorded_at"]):
            if row["recorded_at"] <= moment:
                latest[row["match_id"]] = {name: value for name, value in row.items() if name != "recorded_at"}
        known = [row for row in versions if row["known_from"] <= moment and (row["known_until"] is None or row["known_until"] > moment)]
        assert len(known) == len(latest)
        assert all(latest[row["match_id"]].items() <= row.items() for row in known)
