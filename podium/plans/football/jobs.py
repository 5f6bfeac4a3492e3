"""Football jobs, each a function of (spark, root) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import outcome_label, outcome_name
from podium.operators.encode import first_seen_codes, sorted_codes
from podium.operators.metrics import class_report, confusion_cells
from podium.operators.records import canonical_names
from podium.plans.football.features import (
    TEST_FROM,
    aliased_matches,
    baseline_predictions,
    current_matches,
    elo_history,
    elo_leaderboard,
    elo_sides,
    elo_tuning,
    head_to_head,
    is_played,
    outcome_features,
    recent_form,
    record_versions,
    title_odds,
)
from podium.session import dataset_key, work_dir
from podium.sources import tables
from podium.sources.derived import derived_table


def _match_inputs(root: str) -> list[str]:
    return [tables.table_path(root, name) for name in ("football_results", "team_aliases")]


def _aliased(spark: SparkSession, root: str) -> DataFrame:
    """Current matches of this input with current team names, built once and then reused."""
    def build() -> DataFrame:
        return aliased_matches(tables.football_results(spark, root), tables.team_aliases(spark, root))

    return derived_table(spark, root, "football_matches", _match_inputs(root), build)


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_matches(tables.football_results(spark, root))


def elo_sides_table(spark: SparkSession, root: str) -> DataFrame:
    """The per-(match, side) Elo table of this input, built once and then reused."""
    return derived_table(spark, root, "football_elo_sides", _match_inputs(root), lambda: elo_sides(_aliased(spark, root)))


# Rules that make a delivered record invalid, with the reason kept in quarantine.
def _record_reasons() -> F.Column:
    hs, as_ = F.col("home_score"), F.col("away_score")
    rules = [
        ("one_score_missing", hs.isNull() != as_.isNull()),
        ("negative_score", F.coalesce(hs < 0, F.lit(False)) | F.coalesce(as_ < 0, F.lit(False))),
    ]
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])


def validate_records(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered records into (valid, quarantine with a ``reason``)."""
    tagged = results.withColumn("reason", _record_reasons())
    return tagged.filter(F.col("reason") == "").drop("reason"), tagged.filter(F.col("reason") != "")


def clean_matches(results: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest valid record per match with current team names, and the quarantine."""
    valid, bad = validate_records(results)
    latest = canonical_names(current_matches(valid), aliases, ["home_team", "away_team"])
    clean = latest.select(
        "match_id", "date", "home_team", "away_team", "home_score", "away_score", "tournament",
        "city", "country", "neutral", is_played().alias("played"),
    )
    return clean, bad


def football_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate delivered match records, keep each match's latest valid one, write and return it.

    The clean table and the quarantine are overwritten below the work folder
    under this input's key, so a rerun or a restart leaves the same tables.
    """
    clean, bad = clean_matches(tables.football_results(spark, root), tables.team_aliases(spark, root))
    base = work_dir(spark, "football", dataset_key(root))
    clean.write.mode("overwrite").parquet(f"{base}/matches")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/matches")


def football_result_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each match record as delivered, to rebuild the data behind an earlier forecast."""
    return record_versions(tables.football_results(spark, root))


def football_elo_history(spark: SparkSession, root: str) -> DataFrame:
    """Pre-match Elo of both teams for every current match, replayed over one pool."""
    return elo_history(_aliased(spark, root), elo_sides_table(spark, root))


def football_elo_tuning(spark: SparkSession, root: str) -> DataFrame:
    """How well Elo ratings predict results before the test years, for each step size and home advantage."""
    return elo_tuning(_aliased(spark, root))


def football_elo_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The 15 best final Elo ratings among teams that have played."""
    return elo_leaderboard(_aliased(spark, root), 15, elo_sides_table(spark, root))


def football_title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Chances of the 32 best-rated teams in a knockout tournament."""
    return title_odds(_aliased(spark, root), elo_sides_table(spark, root))


def football_recent_form(spark: SparkSession, root: str) -> DataFrame:
    """Each side's mean points and goal margin over its last five earlier played matches."""
    return recent_form(_aliased(spark, root))


def football_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """The record of all earlier meetings of its two teams, for every match."""
    return head_to_head(_aliased(spark, root))


def football_outcome_features(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready row per match: Elo, form, flags, outcome label and split."""
    return outcome_features(_aliased(spark, root), elo_sides_table(spark, root))


def football_split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and date range of the train, test and upcoming matches."""
    m = _current(spark, root)
    split = (
        F.when(~is_played(), F.lit("upcoming"))
        .when(F.col("date") < F.lit(TEST_FROM), F.lit("train"))
        .otherwise(F.lit("test"))
    )
    return m.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def football_rating_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on test matches of "home wins when its pre-match Elo is higher, else away"."""
    pred = baseline_predictions(_aliased(spark, root), elo_sides_table(spark, root))
    return pred.agg(
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.count_if(F.col("actual") == F.col("predicted")).cast("long").alias("correct"),
    ).withColumn("accuracy", F.when(F.col("matches") > 0, F.col("correct") / F.col("matches")))


def football_baseline_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Actual by predicted counts of the Elo-sign baseline on test matches, all nine cells."""
    pred = baseline_predictions(_aliased(spark, root), elo_sides_table(spark, root))
    return confusion_cells(pred, "actual", "predicted", [0, 1, 2])


def football_baseline_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the Elo-sign baseline, with means."""
    pred = baseline_predictions(_aliased(spark, root), elo_sides_table(spark, root))
    return class_report(pred, "actual", "predicted", [0, 1, 2])


def football_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number and share of home wins, draws and away wins among played matches."""
    played = _current(spark, root).filter(is_played())
    counts = played.groupBy(outcome_name(outcome_label("home_score", "away_score")).alias("outcome")).agg(
        F.count(F.lit(1)).cast("long").alias("matches")
    )
    counts = counts.persist()
    total = counts.agg(F.sum("matches")).first()[0] or 0
    return (
        counts.select("outcome", "matches", (F.col("matches") / F.lit(total)).alias("share"))
        .orderBy(F.col("matches").desc(), F.col("outcome").asc())
    )


def tournament_codes(matches: DataFrame) -> DataFrame:
    """Sorted-order code for every distinct tournament name (exact text)."""
    return sorted_codes(matches, "tournament")


def football_tournament_codes(spark: SparkSession, root: str) -> DataFrame:
    """Integer code for every tournament name in code-point order, the margin model's encoder."""
    return tournament_codes(_current(spark, root))


MARGIN_INPUTS = ["date", "home_team", "away_team", "home_score", "away_score", "tournament", "city",
                 "country", "neutral"]


def margin_table(matches: DataFrame) -> DataFrame:
    """Complete played matches with a tournament code and goal difference.

    Codes are fitted on every current match before incomplete rows drop out.
    """
    codes = tournament_codes(matches)
    complete = matches.na.drop("any", subset=MARGIN_INPUTS)
    return complete.join(codes, "tournament").select(
        "match_id", "date", "home_team", "away_team", "home_score", "away_score",
        F.col("code").alias("tournament_code"), "city", "country", "neutral",
        (F.col("home_score") - F.col("away_score")).cast("int").alias("goal_diff"),
    )


def football_margin_table(spark: SparkSession, root: str) -> DataFrame:
    """Training table of the goal-difference model."""
    return margin_table(_current(spark, root))


def unplayed(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("home_score").isNull() | F.col("away_score").isNull())


def football_first_seen_codes(spark: SparkSession, root: str, sample_rows: int = 100) -> DataFrame:
    """Tournament codes by first appearance in the first delivered records, on unplayed matches.

    The sample is the first ``sample_rows`` records in delivery order
    (recorded_at, then match_id, repeats included), a top-k, not a full sort.
    """
    results = tables.football_results(spark, root)
    sample = results.orderBy("recorded_at", "match_id").limit(sample_rows).select(
        "tournament", "recorded_at", "match_id"
    )
    vocab = first_seen_codes(sample, "tournament", ["recorded_at", "match_id"])
    fixtures = unplayed(current_matches(results)).select("match_id", "tournament")
    return fixtures.join(vocab, "tournament", "left").select(
        "match_id",
        "tournament",
        F.coalesce(F.col("code"), F.lit(0)).cast("int").alias("code"),
        F.col("code").isNotNull().alias("in_sample"),
    )


def margin_requests(fixtures: DataFrame, codes: DataFrame) -> DataFrame:
    """Unplayed matches as margin-model requests in the training layout, with placeholders."""
    unknown = F.lit("Unknown")
    return fixtures.join(codes, "tournament", "left").select(
        "match_id",
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.coalesce("home_team", unknown).alias("home_team"),
        F.coalesce("away_team", unknown).alias("away_team"),
        F.lit(0).alias("home_score"),
        F.lit(0).alias("away_score"),
        F.col("code").cast("int").alias("tournament_code"),
        F.coalesce("city", unknown).alias("city"),
        F.coalesce("country", unknown).alias("country"),
        F.coalesce("neutral", F.lit(True)).alias("neutral"),
        F.lit(0).alias("goal_diff"),
    )


def football_margin_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every unplayed match as a margin-model request, coded with the sorted tournament encoder."""
    current = _current(spark, root)
    return margin_requests(unplayed(current), tournament_codes(current))
