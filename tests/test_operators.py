"""Record, split, sequence and metric operators on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from podium.operators.records import canonical_names, latest_records


def test_latest_records_keeps_greatest_order(spark):
    rows = [(1, "a", 1), (1, "b", 3), (1, "b", 3), (2, "c", 2), (3, None, 5), (3, "d", 4)]
    df = spark.createDataFrame(rows, "k long, v string, t long")
    got = {r["k"]: (r["v"], r["t"]) for r in latest_records(df, "k", "t").collect()}
    assert got == {1: ("b", 3), 2: ("c", 2), 3: (None, 5)}


def test_canonical_names_exact_match_only(spark):
    aliases = spark.createDataFrame([("West Land", "Land"), ("East Land", "Land")], "old_name string, new_name string")
    df = spark.createDataFrame(
        [("West Land", "east land"), (" West Land", None), ("East Land", "West Land")], "home string, away string"
    )
    got = canonical_names(df, aliases, ["home", "away"]).collect()
    assert sorted((r["home"], r["away"]) for r in got) == sorted(
        [("Land", "east land"), (" West Land", None), ("Land", "Land")]
    )


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))
