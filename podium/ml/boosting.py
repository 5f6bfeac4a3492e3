"""Early stopping of boosted regression trees by their error on held-out rows.

Boosting adds one tree a round and never changes earlier ones, so a fitted model
holds all shorter ones.  Its error after every round comes from one pass over the
rows, and cutting it back to a round gives the model that stopped there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import SparkContext
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame


def stopping_rounds(errors: Sequence[float], patience: int) -> tuple[int, int]:
    """The best round and the last one, counted from 1.

    Fitting ends when ``patience`` rounds in a row have no lower error than the least
    so far, or with the errors.  Of equal errors the earliest is the best.
    """
    best = 1
    for i, error in enumerate(errors, 1):
        if error < errors[best - 1]:
            best = i
        elif i - best >= patience:
            return best, i
    return best, len(errors)


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model as it was after ``rounds`` rounds."""
    fitted = model._java_obj
    context = SparkContext.getOrCreate()
    regression = context._jvm.org.apache.spark.ml.regression
    trees = context._gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for i in range(rounds):
        trees[i], weights[i] = fitted.trees()[i], fitted.treeWeights()[i]
    short = GBTRegressionModel(regression.GBTRegressionModel(fitted.uid(), trees, weights))
    for param in ("featuresCol", "labelCol", "predictionCol"):
        short.set(short.getParam(param), model.getOrDefault(param))
    return short


def stop_early(model: GBTRegressionModel, train: DataFrame, test: DataFrame, patience: int) -> tuple[GBTRegressionModel, DataFrame]:
    """Cut ``model`` back to its best round on ``test``.

    Also returns one row for each round up to the last: round, train_mae and test_mae
    (mean absolute errors with the trees so far) and best, true for the best round.
    """
    on_train, on_test = (list(model.evaluateEachIteration(rows, "absolute")) for rows in (train, test))
    best, last = stopping_rounds(on_test, patience)
    curve = [(i, on_train[i - 1], on_test[i - 1], i == best) for i in range(1, last + 1)]
    schema = "round int, train_mae double, test_mae double, best boolean"
    return first_rounds(model, best), train.sparkSession.createDataFrame(curve, schema)
