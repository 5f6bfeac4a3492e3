"""Early stopping: the round it picks, the shorter model, and the saved same-year model."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from podium.ml import assemble, load_model
from podium.ml.boosting import first_rounds, stop_early, stopping_rounds
from podium.plans.cycling import models


@pytest.mark.parametrize(
    ("errors", "rounds"),
    [
        ([5, 4, 3, 2], (4, 4)),
        ([5, 4, 4, 4, 4, 1], (2, 5)),
        ([5, 4, 4, 4, 3, 6, 6, 6, 1], (5, 8)),
        ([2, 2], (1, 2)),
        ([7], (1, 1)),
    ],
)
def test_fitting_stops_after_three_rounds_without_a_lower_error(errors, rounds):
    assert stopping_rounds(errors, 3) == rounds


def test_a_model_cut_back_equals_a_shorter_fit(spark):
    rows = spark.range(400).select((F.col("id") % 17).alias("x"), F.hash("id").alias("noise"))
    rows = rows.select("x", (F.col("x") ** 2 + F.col("noise") % 9).alias("y"))
    rows = assemble(rows.coalesce(1), ["x"]).cache()
    fit = lambda n: GBTRegressor(labelCol="y", predictionCol="seen", maxIter=n, maxDepth=2, seed=1).fit(rows)
    long, short = fit(6), fit(3)
    cut = first_rounds(long, 3)
    assert cut.getNumTrees == 3
    assert cut.transform(rows).select("seen").collect() == short.transform(rows).select("seen").collect()

    best, curve = stop_early(long, rows, rows, 10)
    curve = curve.collect()
    assert [row.round for row in curve] == [1, 2, 3, 4, 5, 6]
    error = best.transform(rows).agg(F.avg(F.abs(F.col("seen") - F.col("y")))).first()[0]
    assert error == pytest.approx(min(row.test_mae for row in curve))


def test_the_same_year_model_is_saved_as_of_its_best_round(spark, tiny):
    # a fast rate, so that a few rounds suffice to get worse
    regressor = models.same_year_regressor().setMaxIter(12).setStepSize(1.0).setMaxDepth(3)
    models.fit_same_year_model(spark, tiny, regressor, patience=2)
    curve = models.cycling_same_year_training_curve(spark, tiny).orderBy("round").collect()
    best = [row for row in curve if row.best]
    assert len(best) == 1 and best[0].test_mae == min(row.test_mae for row in curve)
    assert len(curve) in (12, best[0].round + 2)
    saved = load_model(spark, tiny, models.SAME_YEAR_MODEL, models.GBTRegressionModel)[0]
    assert saved.getNumTrees == best[0].round
    errors = {row.split: row.mae for row in models.load_table(spark, tiny, models.SAME_YEAR_MODEL, "metrics").collect()}
    assert errors == pytest.approx({"train": best[0].train_mae, "test": best[0].test_mae})
    importance = models.cycling_same_year_importance(spark, tiny).collect()
    assert sorted(row.feature for row in importance) == sorted(models.SAME_YEAR_FEATURES)
    assert sum(row.importance for row in importance) == pytest.approx(1, abs=1e-9)
