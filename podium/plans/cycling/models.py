"""Cycling rank models: the history model, the same-year model, and scoring with them.

The history model predicts a rider's final rank from earlier editions of the
race only (trained before 2021, tested from 2021).  The same-year model reads
the race's own time and gap, so it describes a finished race rather than
forecasting one.  Both are MLlib gradient-boosted regressors saved as bundles
below the work folder; scoring jobs load them and fail when they are absent.
"""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions import round_half_even
from podium.ml import assemble, importance_table, load_model, load_table, save_model, training_frame
from podium.ml.boosting import stop_early
from podium.ml.bundle import bundle_exists
from podium.operators.metrics import regression_metrics
from podium.operators.splits import hash_split
from podium.operators.stats import exact_median
from podium.plans.cycling.features import (
    HISTORY_FEATURES,
    SAME_YEAR_FEATURES,
    TEST_FROM_YEAR,
    history_features,
    rider_seasons,
    same_year_features,
    season_rating,
)
from podium.plans.cycling.jobs import edition_metrics, robust_scaler_params
from podium.sources import tables

RANK_MODEL = "cycling_rank"
SAME_YEAR_MODEL = "cycling_same_year"
SEED = 42
SAME_YEAR_TEST_SHARE = 0.2
# Rounds without a lower test error after which the same-year model stops.
PATIENCE = 10


def rank_regressor() -> GBTRegressor:
    """300 trees of depth 4, rate 0.05, 80% of rows and of candidate features, seed 42."""
    return GBTRegressor(
        featuresCol="features", labelCol="Rank", maxIter=300, maxDepth=4, stepSize=0.05,
        subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=SEED,
    )


def same_year_regressor() -> GBTRegressor:
    """200 trees of depth 6, rate 0.1, 80% of rows and of candidate features, seed 42; cut back after the fit."""
    return GBTRegressor(
        featuresCol="features", labelCol="Rank", maxIter=200, maxDepth=6, stepSize=0.1,
        subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=SEED,
    )


def _seasons(spark: SparkSession, root: str) -> DataFrame:
    return rider_seasons(tables.rider_results(spark, root), tables.stage_winners(spark, root))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return history_features(_seasons(spark, root))


def fit_rank_model(spark: SparkSession, root: str) -> GBTRegressionModel:
    """Fit the history model on years before 2021 and save it with its feature order."""
    train = _history(spark, root).filter(F.col("Year") < TEST_FROM_YEAR)
    frame = training_frame(train, HISTORY_FEATURES, "Rank")
    model = rank_regressor().fit(frame)
    frame.unpersist()
    save_model(spark, root, RANK_MODEL, model, HISTORY_FEATURES)
    return model


def rank_model(spark: SparkSession, root: str) -> GBTRegressionModel:
    """The saved history model of these tables, fitted first when none is saved."""
    if bundle_exists(spark, root, RANK_MODEL):
        return load_model(spark, root, RANK_MODEL, GBTRegressionModel)[0]
    return fit_rank_model(spark, root)


def _scored_history(spark: SparkSession, root: str, model: GBTRegressionModel) -> DataFrame:
    feats = assemble(_history(spark, root), HISTORY_FEATURES)
    return model.transform(feats).withColumn("actual", F.col("Rank").cast("double"))


def cycling_rank_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the history rank model; error per split and mean edition Spearman on test years."""
    model = fit_rank_model(spark, root)
    scored = _scored_history(spark, root, model)
    split = F.when(F.col("Year") < TEST_FROM_YEAR, F.lit("train")).otherwise(F.lit("test"))
    parts = []
    for name in ("train", "test"):
        rows = scored.filter(split == name)
        m = regression_metrics(rows, "actual", "prediction")
        if name == "test":
            rho = edition_metrics(rows, "actual", "prediction").filter(F.col("race").isNull()).first()
            spearman = F.lit(rho["spearman"] if rho is not None else None).cast("double")
        else:
            spearman = F.lit(None).cast("double")
        parts.append(m.select(F.lit(name).alias("split"), "rows", "mae", "mse", "rmse", "r2",
                              spearman.alias("mean_spearman")))
    return parts[0].unionByName(parts[1])


def cycling_rank_importance(spark: SparkSession, root: str) -> DataFrame:
    """The history model's importance of each of its seven features, ranked."""
    model = rank_model(spark, root)
    imp = importance_table(spark, HISTORY_FEATURES, model.featureImportances.toArray().tolist())
    return imp.select("feature", "importance", "position")


def cycling_rank_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted rank with residual for every test rider-year of the history model."""
    model = rank_model(spark, root)
    test = _scored_history(spark, root, model).filter(F.col("Year") >= TEST_FROM_YEAR)
    bounds = test.agg(F.min("actual").alias("lo"), F.max("actual").alias("hi")).first()
    return test.select(
        "race", "Year", "Rank", "rider_clean", "actual",
        F.col("prediction").alias("predicted"),
        (F.col("actual") - F.col("prediction")).alias("residual"),
        F.lit(bounds["lo"]).cast("double").alias("label_min"),
        F.lit(bounds["hi"]).cast("double").alias("label_max"),
    )


def next_edition_features(seasons: DataFrame, speed_default: float | None) -> DataFrame:
    """History features of a rider's next edition from all its recorded rows of the race."""
    w = Window.partitionBy("race", "rider_clean").orderBy(F.col("Year").desc(), F.col("Rank").desc())
    recent = seasons.withColumn("_back", F.row_number().over(w))
    last3 = F.col("_back") <= 3
    agg = recent.groupBy("race", "rider_clean").agg(
        F.max_by(F.struct("Rider", "Year", "Rank"), F.struct("Year", "Rank")).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("prior_appearances"),
        F.avg(F.when(last3, F.col("Rank"))).alias("avg_rank_last3"),
        F.min("Rank").cast("double").alias("best_rank_prior"),
        F.sum("stages_won").cast("double").alias("career_stage_wins_prior"),
        F.avg(F.when(last3, F.col("avg_speed"))).alias("_speed3"),
    )
    return agg.select(
        "race", "rider_clean",
        F.col("_last.Rider").alias("rider"),
        F.col("_last.Year").alias("last_year"),
        F.col("_last.Rank").alias("last_rank"),
        "prior_appearances",
        F.col("_last.Rank").cast("double").alias("prev_rank"),
        "avg_rank_last3", "best_rank_prior", "career_stage_wins_prior",
        F.coalesce(F.col("_speed3"), F.lit(speed_default).cast("double")).alias("avg_speed_prior"),
        F.lit(0).alias("is_rookie"),
    )


def cycling_next_rank_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast every rider's rank in the next edition of its race, training the history model first if none is saved."""
    if not bundle_exists(spark, root, RANK_MODEL):
        fit_rank_model(spark, root)
    return forecast_next_ranks(spark, root)


def forecast_next_ranks(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """Forecast each rider's next rank with the saved history model; ``pattern`` picks riders by name."""
    model, features = load_model(spark, root, RANK_MODEL, GBTRegressionModel)
    seasons = _seasons(spark, root)
    speed_default = exact_median(seasons.filter(F.col("Year") < TEST_FROM_YEAR), "avg_speed")
    if pattern is not None:
        # any spelling of a rider may match; the forecast still takes all of their rows
        asked = seasons.filter(F.col("Rider").rlike("(?iu)" + pattern)).select("race", "rider_clean").distinct()
        seasons = seasons.join(asked, ["race", "rider_clean"], "left_semi")
    feats = next_edition_features(seasons, speed_default)
    scored = model.transform(assemble(feats, features))
    return scored.select(
        "race", "rider_clean", "rider", "last_year", "last_rank", "prior_appearances", "prev_rank",
        "avg_rank_last3", "best_rank_prior", "career_stage_wins_prior", "avg_speed_prior",
        round_half_even(F.col("prediction"), 1).alias("predicted_rank"),
    )


def scale(df: DataFrame, params: DataFrame, features: list[str]) -> DataFrame:
    """Robust scaling (x - center) / scale with the parameters of a fitted scaler."""
    p = {r["feature"]: (r["center"], r["scale"]) for r in params.collect()}
    return df.select(
        "*", *[((F.col(f) - F.lit(p[f][0])) / F.lit(p[f][1])).alias(f"{f}_scaled") for f in features]
    )


def _same_year(spark: SparkSession, root: str) -> DataFrame:
    seasons = _seasons(spark, root)
    feats = same_year_features(season_rating(seasons))
    riders = seasons.select("race", "Year", "Rank", "Rider")
    return feats.join(riders, ["race", "Year", "Rank"])


def fit_same_year_model(spark: SparkSession, root: str, regressor: GBTRegressor | None = None, patience: int = PATIENCE) -> None:
    """Fit on a seeded 80%, cut back to the round with the least test error, and save the model.

    The bundle holds the scaler, the error after each round, the importances and the
    error for each split.
    """
    feats = hash_split(_same_year(spark, root), ["race", "Year", "Rank"], SAME_YEAR_TEST_SHARE, SEED)
    params = robust_scaler_params(feats.filter(F.col("split") == "train"), SAME_YEAR_FEATURES)
    scaled_cols = [f"{f}_scaled" for f in SAME_YEAR_FEATURES]
    frame = training_frame(scale(feats, params, SAME_YEAR_FEATURES), scaled_cols, "Rank", extra=["split"])
    train, test = (frame.filter(F.col("split") == split) for split in ("train", "test"))
    model, curve = stop_early((regressor or same_year_regressor()).fit(train), train, test, patience)
    out = model.transform(frame).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("Rank") - F.col("prediction"))).alias("mae"),
        F.avg((F.col("Rank") - F.col("prediction")) ** 2).alias("mse"),
        F.sum((F.col("Rank") - F.col("prediction")) ** 2).alias("_sse"),
        (F.count(F.lit(1)) * F.var_pop("Rank")).alias("_sst"),
    )
    metrics = out.select(
        "split", F.col("rows").cast("long"), "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
    importance = importance_table(spark, SAME_YEAR_FEATURES, model.featureImportances.toArray().tolist())
    save_model(spark, root, SAME_YEAR_MODEL, model, SAME_YEAR_FEATURES,
               {"scaler": params, "curve": curve, "importance": importance, "metrics": metrics})
    frame.unpersist()


def _same_year_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table saved with the same-year model, which is fitted first when none is saved."""
    if not bundle_exists(spark, root, SAME_YEAR_MODEL):
        fit_same_year_model(spark, root)
    return load_table(spark, root, SAME_YEAR_MODEL, name)


def cycling_same_year_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and save the same-year model with early stopping on a seeded 80/20 split; error per split."""
    fit_same_year_model(spark, root)
    return load_table(spark, root, SAME_YEAR_MODEL, "metrics")


def cycling_same_year_training_curve(spark: SparkSession, root: str) -> DataFrame:
    """Train and test error of the same-year model after each boosting round, up to where fitting stops."""
    return _same_year_table(spark, root, "curve")


def cycling_same_year_importance(spark: SparkSession, root: str) -> DataFrame:
    """The same-year model's importance of each of its five features, ranked."""
    return _same_year_table(spark, root, "importance").select("feature", "importance", "position")


def cycling_season_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the latest rider-years, training the same-year model first if none is saved."""
    if not bundle_exists(spark, root, SAME_YEAR_MODEL):
        fit_same_year_model(spark, root)
    return score_season(spark, root)


def score_season(spark: SparkSession, root: str, pattern: str | None = None, year: int | None = None) -> DataFrame:
    """Score rider-years with the saved same-year model and scaler; latest year per rider without ``year``."""
    model, features = load_model(spark, root, SAME_YEAR_MODEL, GBTRegressionModel)
    params = load_table(spark, root, SAME_YEAR_MODEL, "scaler")
    rows = _same_year(spark, root)
    rider = Window.partitionBy("race", "rider_clean")
    if pattern is not None:
        # any spelling of a rider may match; all of their rows stay in question
        rows = rows.withColumn("_asked", F.max(F.col("Rider").rlike("(?iu)" + pattern)).over(rider)).filter("_asked")
    if year is not None:
        rows = rows.filter(F.col("Year") == year)
    else:
        latest = F.row_number().over(rider.orderBy(F.col("Year").desc(), "Rank", "Rider"))
        rows = rows.withColumn("_latest", latest).filter("_latest = 1")
    scaled = assemble(scale(rows, params, features), [f"{f}_scaled" for f in features])
    scored = model.transform(scaled)
    return scored.select(
        "race", "Year", "Rank", F.col("Rider").alias("rider"), *features,
        F.ceil("prediction").cast("int").alias("predicted_rank"),
    )
