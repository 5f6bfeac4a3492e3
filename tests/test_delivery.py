"""The raw null profile equals a plain pandas count over the delivered rows."""

from __future__ import annotations

import math

import pandas as pd

from podium.plans.delivery import RAW_TABLES, raw_null_profile


def _blank(v) -> bool:
    return isinstance(v, str) and v.strip() == "" and all(ch.isspace() for ch in v)


def test_profile_matches_pandas(spark, odd):
    got = raw_null_profile(spark, odd).toPandas().set_index(["table_name", "column_name"])
    for name in RAW_TABLES:
        pdf = pd.read_parquet(f"{odd}/{name}.parquet")
        for col in pdf.columns:
            values = pdf[col].tolist()
            missing = sum(1 for v in values if v is None or (isinstance(v, float) and math.isnan(v)))
            empty = sum(1 for v in values if _blank(v))
            row = got.loc[(name, col)]
            assert row["rows"] == len(pdf)
            assert row["missing"] == missing, (name, col)
            assert row["empty_text"] == empty, (name, col)
