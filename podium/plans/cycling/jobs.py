"""Cycling jobs, each a function of (spark, root) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import clean_name
from podium.operators.stats import average_rank, exact_quantiles, guarded_corr
from podium.plans.cycling.features import (
    EDITION,
    SAME_YEAR_FEATURES,
    TEST_FROM_YEAR,
    history_features,
    rider_seasons,
    same_year_features,
    season_rating,
    stage_wins,
    timed_riders,
    unmatched_wins,
)
from podium.session import dataset_key, work_dir
from podium.sources import tables


def _seasons(spark: SparkSession, root: str) -> DataFrame:
    return rider_seasons(tables.rider_results(spark, root), tables.stage_winners(spark, root))


def cycling_stage_wins(spark: SparkSession, root: str) -> DataFrame:
    """Stage wins per cleaned winner name in each race edition."""
    return stage_wins(tables.stage_winners(spark, root))


def cycling_rider_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Timed rider-years with cleaned name, average speed and stage wins, in rider and year order."""
    return _seasons(spark, root).orderBy("race", "rider_clean", "Year", "Rank")


def cycling_unmatched_wins(spark: SparkSession, root: str) -> DataFrame:
    """Stage wins that no timed rider of the same edition matches."""
    return unmatched_wins(tables.rider_results(spark, root), tables.stage_winners(spark, root))


def cycling_season_rating(spark: SparkSession, root: str) -> DataFrame:
    """Same-year rating of every timed rider from final rank and stage wins."""
    return season_rating(_seasons(spark, root)).select(
        "race", "Year", "Rank", "rider_clean", "stages_won", "rank_score", "wins_score", "rating"
    )


def cycling_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Leak-free history features per rider-year with cold-start defaults."""
    return history_features(_seasons(spark, root))


def cycling_split_summary(spark: SparkSession, root: str, cutoff: int = TEST_FROM_YEAR) -> DataFrame:
    """Rows, riders and year range of the training years (< cutoff) and test years."""
    timed = timed_riders(tables.rider_results(spark, root)).withColumn(
        "split", F.when(F.col("Year") < cutoff, "train").otherwise("test")
    )
    agg = timed.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("race", "rider_clean").alias("riders"),
        F.min("Year").alias("first_year"),
        F.max("Year").alias("last_year"),
    )
    splits = spark.createDataFrame([("train",), ("test",)], "split string")
    return splits.join(agg, "split", "left").select(
        "split",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("riders", F.lit(0)).cast("long").alias("riders"),
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
    )


def edition_metrics(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per edition and overall: rows, MAE, RMSE, R² and Spearman correlation.

    The overall row (race and Year null) takes R² about the overall mean and
    Spearman as the unweighted mean of the non-null edition values.
    """
    ranked = scored.withColumn("_ra", average_rank(actual, EDITION)).withColumn(
        "_rp", average_rank(predicted, EDITION)
    )
    err = F.col(actual) - F.col(predicted)
    per = ranked.groupBy(*EDITION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_ss_res"),
        (F.count(F.lit(1)) * F.var_pop(F.col(actual))).alias("_ss_tot"),
        guarded_corr(F.col("_ra"), F.col("_rp")).alias("spearman"),
    )
    per = per.select(
        *EDITION,
        "rows",
        "mae",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_ss_tot") != 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
        "spearman",
    )
    overall = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_ss_res"),
        (F.count(F.lit(1)) * F.var_pop(F.col(actual))).alias("_ss_tot"),
    )
    per = per.persist()
    mean_rho = per.agg(F.avg("spearman")).first()[0]
    overall = overall.withColumn("spearman", F.lit(mean_rho).cast("double")).select(
        F.lit(None).cast("string").alias("race"),
        F.lit(None).cast("int").alias("Year"),
        "rows",
        "mae",
        "rmse",
        F.when(F.col("_ss_tot") != 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
        "spearman",
    )
    return per.unionByName(overall).select(
        "race", "Year", F.col("rows").cast("long"), "mae", "rmse", "r2", "spearman"
    )


def cycling_prev_rank_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Error and per-edition rank correlation of "finish at the previous rank" on test years."""
    feats = history_features(_seasons(spark, root)).filter(F.col("Year") >= TEST_FROM_YEAR)
    scored = feats.select(
        *EDITION, F.col("Rank").cast("double").alias("actual"), F.col("prev_rank").alias("prediction")
    )
    return edition_metrics(scored, "actual", "prediction")


def rider_search(seasons: DataFrame, pattern: str, year: int | None = None) -> DataFrame:
    """Rider-years whose delivered Rider contains a case-insensitive (Unicode) match of ``pattern``."""
    hit = seasons.filter(F.col("Rider").rlike("(?iu)" + pattern))
    if year is not None:
        hit = hit.filter(F.col("Year") == F.lit(year))
    return hit.select("race", "Year", "Rank", "Rider", "rider_clean", "avg_speed", "stages_won")


def cycling_rider_search(
    spark: SparkSession, root: str, pattern: str = "vel", year: int | None = None
) -> DataFrame:
    """Find riders' timed results by a case-insensitive name pattern, optionally in one year."""
    return rider_search(_seasons(spark, root), pattern, year)


def cycling_same_year_features(spark: SparkSession, root: str) -> DataFrame:
    """Same-year model input per timed rider-year with median fills."""
    return same_year_features(season_rating(_seasons(spark, root)))


def robust_scaler_params(df: DataFrame, features: list[str]) -> DataFrame:
    """Median, quartiles and IQR (1 when 0) per feature, fitted on ``df``."""
    spark = df.sparkSession
    rows = []
    for f in features:
        q1, center, q3 = exact_quantiles(df, f, [0.25, 0.5, 0.75])
        scale = None if q1 is None else (q3 - q1 if q3 - q1 != 0 else 1.0)
        rows.append((f, center, q1, q3, scale))
    schema = "feature string, center double, q1 double, q3 double, scale double"
    return spark.createDataFrame(rows, schema)


def cycling_feature_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Robust scaling parameters of the five same-year features."""
    feats = cycling_same_year_features(spark, root)
    return robust_scaler_params(feats, SAME_YEAR_FEATURES)


def rider_rules() -> list[tuple[str, F.Column]]:
    """Rules that make a rider row invalid, with the reason recorded in quarantine."""
    return [
        ("rank_below_1", F.col("Rank") < 1),
        ("distance_not_positive", F.col("distance_km") <= 0),
        ("negative_total_seconds", F.col("TotalSeconds") < 0),
        ("negative_gap_seconds", F.col("GapSeconds") < 0),
    ]


def validate_riders(riders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rider rows into (valid, quarantine with a ``reason``)."""
    reasons = F.concat_ws(
        ",", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rider_rules()]
    )
    tagged = riders.withColumn("reason", reasons)
    valid = tagged.filter(F.col("reason") == "").drop("reason")
    bad = tagged.filter(F.col("reason") != "")
    return valid, bad


def cycling_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate rider results, quarantine invalid rows, write the clean tables and return them.

    Outputs go below the work folder under this input's key and are
    overwritten, so a rerun leaves the same tables.
    """
    riders = tables.rider_results(spark, root)
    stages = tables.stage_winners(spark, root)
    valid, bad = validate_riders(riders)
    clean = valid.withColumn("rider_clean", clean_name("Rider")).withColumn(
        "avg_speed", F.when(F.col("TotalSeconds") > 0, F.col("distance_km") / (F.col("TotalSeconds") / 3600.0))
    )
    base = work_dir(spark, "cycling", dataset_key(root))
    clean.write.mode("overwrite").parquet(f"{base}/rider_results")
    bad.write.mode("overwrite").parquet(f"{base}/rider_quarantine")
    stages.write.mode("overwrite").parquet(f"{base}/stage_winners")
    return spark.read.parquet(f"{base}/rider_results").select(
        "race", "Year", "Rank", "Rider", "ResultType", "distance_km", "TotalSeconds", "GapSeconds",
        "Team", "rider_clean", "avg_speed",
    )

