"""Cycling feature operators on DataFrames (no I/O)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions import average_speed, clean_name, round_half_even, strip_suffix
from podium.operators.stats import exact_median

TIMED = "time"
TEST_FROM_YEAR = 2021
EDITION = ["race", "Year"]

HISTORY_FEATURES = [
    "prior_appearances",
    "prev_rank",
    "avg_rank_last3",
    "best_rank_prior",
    "career_stage_wins_prior",
    "avg_speed_prior",
    "is_rookie",
]
SAME_YEAR_FEATURES = ["total_seconds", "gap_seconds", "avg_speed", "stages_won", "rating"]


def timed_riders(riders: DataFrame) -> DataFrame:
    """Rows with ResultType exactly 'time', with rider_clean and avg_speed."""
    return (
        riders.filter(F.col("ResultType") == TIMED)
        .withColumn("rider_clean", clean_name("Rider"))
        .withColumn("avg_speed", average_speed("distance_km", "TotalSeconds"))
    )


def stage_wins(stages: DataFrame) -> DataFrame:
    """Stage wins per (race, Year, winner_clean); null winners are dropped."""
    return (
        stages.filter(F.col("stage_winner").isNotNull())
        .withColumn("winner_clean", strip_suffix("stage_winner"))
        .groupBy("race", "Year", "winner_clean")
        .agg(F.count(F.lit(1)).alias("stages_won"))
    )


def rider_seasons(riders: DataFrame, stages: DataFrame) -> DataFrame:
    """Timed rider-years with cleaned name, average speed and stage wins (0 without)."""
    wins = stage_wins(stages).withColumnRenamed("winner_clean", "rider_clean")
    timed = timed_riders(riders)
    return timed.join(wins, ["race", "Year", "rider_clean"], "left").select(
        "race",
        "Year",
        "Rank",
        "Rider",
        "rider_clean",
        "distance_km",
        "TotalSeconds",
        "GapSeconds",
        "avg_speed",
        F.coalesce(F.col("stages_won"), F.lit(0)).cast("long").alias("stages_won"),
    )


def unmatched_wins(riders: DataFrame, stages: DataFrame) -> DataFrame:
    """Stage-win groups that no timed rider of the edition matches, the wins a rider join loses."""
    wins = stage_wins(stages)
    names = riders.select(
        "race", "Year", clean_name("Rider").alias("winner_clean"), (F.col("ResultType") == TIMED).alias("timed")
    )
    per_name = names.groupBy("race", "Year", "winner_clean").agg(
        F.bool_or("timed").alias("has_timed"), F.bool_or(~F.col("timed")).alias("has_untimed")
    )
    joined = wins.join(per_name, ["race", "Year", "winner_clean"], "left")
    return joined.filter(~F.coalesce(F.col("has_timed"), F.lit(False))).select(
        "race",
        "Year",
        "winner_clean",
        "stages_won",
        F.coalesce(F.col("has_untimed"), F.lit(False)).alias("has_untimed_row"),
    )


def season_rating(seasons: DataFrame) -> DataFrame:
    """Same-year rating: 0.7 * rank score + 0.3 * wins score within the edition."""
    ed = Window.partitionBy(*EDITION)
    lo, hi = F.min("Rank").over(ed), F.max("Rank").over(ed)
    top = F.max("stages_won").over(ed)
    rank_score = F.when(hi != lo, F.lit(100.0) * (F.lit(1.0) - (F.col("Rank") - lo) / (hi - lo)))
    wins_score = F.when(top > 0, F.lit(100.0) * F.col("stages_won") / top).otherwise(F.lit(0.0))
    out = seasons.withColumn("rank_score", rank_score).withColumn("wins_score", wins_score)
    return out.withColumn(
        "rating",
        F.when(
            F.col("rank_score").isNotNull(),
            round_half_even(F.lit(0.7) * F.col("rank_score") + F.lit(0.3) * F.col("wins_score"), 2),
        ),
    )


def history_windows(seasons: DataFrame) -> DataFrame:
    """Lagged features from strictly earlier editions of the rider's race, before fills.

    A rider's history has one row per edition it finished, so the window
    partition is bounded by the number of editions, not by the data size.
    """
    w = Window.partitionBy("race", "rider_clean").orderBy("Year", "Rank")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last3 = w.rowsBetween(-3, -1)
    return (
        seasons.withColumn("prior_appearances", (F.row_number().over(w) - 1).cast("int"))
        .withColumn("is_rookie", F.when(F.col("prior_appearances") == 0, 1).otherwise(0))
        .withColumn("prev_rank", F.lag("Rank").over(w).cast("double"))
        .withColumn("avg_rank_last3", F.avg("Rank").over(last3))
        .withColumn("best_rank_prior", F.min("Rank").over(before).cast("double"))
        .withColumn("career_stage_wins_prior", F.coalesce(F.sum("stages_won").over(before), F.lit(0)).cast("double"))
        .withColumn("avg_speed_prior", F.avg("avg_speed").over(last3))
    )


def cold_start_defaults(fitting: DataFrame) -> tuple[float | None, float | None]:
    """Median raw Rank and median non-null avg_speed of the fitting rows."""
    return exact_median(fitting, "Rank"), exact_median(fitting, "avg_speed")


def history_features(seasons: DataFrame, test_from: int = TEST_FROM_YEAR) -> DataFrame:
    """History features with cold-start fills fitted on rider-years before ``test_from``."""
    m_rank, m_speed = cold_start_defaults(seasons.filter(F.col("Year") < test_from))
    lagged = history_windows(seasons)
    fill_rank = F.lit(m_rank).cast("double")
    return lagged.select(
        "race",
        "Year",
        "Rank",
        "rider_clean",
        "prior_appearances",
        F.coalesce("prev_rank", fill_rank).alias("prev_rank"),
        F.coalesce("avg_rank_last3", fill_rank).alias("avg_rank_last3"),
        F.coalesce("best_rank_prior", fill_rank).alias("best_rank_prior"),
        "career_stage_wins_prior",
        F.coalesce("avg_speed_prior", F.lit(m_speed).cast("double")).alias("avg_speed_prior"),
        F.col("is_rookie").cast("int").alias("is_rookie"),
    )


def same_year_features(rated: DataFrame, fitting: DataFrame | None = None) -> DataFrame:
    """Same-year model input with median fills fitted on ``fitting`` (default: all rows)."""
    fit = rated if fitting is None else fitting
    m_secs = exact_median(fit, "TotalSeconds")
    m_speed = exact_median(fit, "avg_speed")
    m_rating = exact_median(fit, "rating")
    return rated.select(
        "race",
        "Year",
        "Rank",
        "rider_clean",
        F.coalesce(F.col("TotalSeconds"), F.lit(m_secs).cast("double")).alias("total_seconds"),
        F.coalesce(F.col("GapSeconds"), F.lit(0.0)).alias("gap_seconds"),
        F.coalesce(F.col("avg_speed"), F.lit(m_speed).cast("double")).alias("avg_speed"),
        F.col("stages_won").cast("double").alias("stages_won"),
        F.coalesce(F.col("rating"), F.lit(m_rating).cast("double")).alias("rating"),
    )
