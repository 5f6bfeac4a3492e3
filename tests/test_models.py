"""Laws of the cycling rank model jobs, and scoring jobs that refuse to run without a bundle."""

from __future__ import annotations

import math

import pytest

from podium.plans.cycling import models as cycling_models
from podium.plans.cycling.features import HISTORY_FEATURES
from podium.sources import tables


def test_the_next_rank_forecast_trains_a_missing_model(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    # riders and results are made up for the test
    riders = [("Tour", year, rank, f"RIDER {rank}", "time", 3000.0, 300000.0 + rank, float(rank), "Team") for year in (2018, 2019, 2020) for rank in range(1, 9)]
    schema = "race string, Year int, Rank int, Rider string, ResultType string, distance_km double, TotalSeconds double, GapSeconds double, Team string"
    spark.createDataFrame(riders, schema).write.parquet(f"{root}/rider_results.parquet")
    spark.createDataFrame([], tables.SCHEMAS["stage_winners"]).write.parquet(f"{root}/stage_winners.parquet")
    short = cycling_models.rank_regressor().setMaxIter(2)
    monkeypatch.setattr(cycling_models, "rank_regressor", lambda: short)
    found = cycling_models.cycling_next_rank_forecast(spark, root).collect()
    assert {(row.rider_clean.upper(), row.last_year) for row in found} == {(f"RIDER {rank}", 2020) for rank in range(1, 9)}


def test_bundles_belong_to_their_delivery(spark, tmp_path):
    from pyspark.ml.feature import VectorAssembler

    from podium.ml import bundle_exists, load_model, load_table, save_model

    root = str(tmp_path / "tables")
    spark.range(3).write.parquet(f"{root}/shootouts.parquet")
    assert not bundle_exists(spark, root, "sums")
    for n in (1, 2):
        save_model(spark, root, "sums", VectorAssembler(inputCols=["a"] * n, outputCol="v"), ["b", "a"], {"rows": spark.range(n)})
        model, features = load_model(spark, root, "sums", VectorAssembler)
        assert (len(model.getInputCols()), features) == (n, ["b", "a"])
        assert load_table(spark, root, "sums", "rows").count() == n
    spark.range(1).write.mode("append").parquet(f"{root}/shootouts.parquet")
    assert not bundle_exists(spark, root, "sums")


def test_rank_model_laws(spark, tiny):
    metrics = {r["split"]: r for r in cycling_models.cycling_rank_model(spark, tiny).collect()}
    assert set(metrics) == {"train", "test"}
    for r in metrics.values():
        assert math.isclose(r["rmse"], math.sqrt(r["mse"]), rel_tol=1e-9)
        assert r["r2"] <= 1.0
    assert metrics["train"]["mean_spearman"] is None
    # Undefined (null) when every test edition has constant predictions, as with all-rookie fields.
    rho = metrics["test"]["mean_spearman"]
    assert rho is None or -1.0 <= rho <= 1.0

    imp = cycling_models.cycling_rank_importance(spark, tiny).collect()
    assert sorted(r["feature"] for r in imp) == sorted(HISTORY_FEATURES)
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, abs_tol=1e-9)
    assert sorted(r["position"] for r in imp) == list(range(1, 8))

    res = cycling_models.cycling_rank_residuals(spark, tiny).collect()
    assert len(res) == metrics["test"]["rows"]
    for r in res:
        assert math.isclose(r["residual"] + r["predicted"], r["actual"], abs_tol=1e-9)

    forecast = cycling_models.cycling_next_rank_forecast(spark, tiny).collect()
    assert forecast
    assert all(r["prior_appearances"] >= 1 and r["prev_rank"] == r["last_rank"] for r in forecast)
    keys = {(r["race"], r["rider_clean"]) for r in forecast}
    assert len(keys) == len(forecast)
