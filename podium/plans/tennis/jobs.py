"""Tennis jobs, each a function of (spark, root) returning a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.encode import sorted_codes
from podium.operators.metrics import binary_counts, roc_auc
from podium.operators.records import one_per_key
from podium.operators.splits import hash_folds, hash_split
from podium.plans.tennis.features import (
    EVENT,
    MATCH_KEY,
    enriched_requests,
    history_features,
    main_draw,
    match_features,
    match_key,
    mirrored_pairs,
    request_features,
    surface_ratings,
    tourney_day,
)
from podium.session import dataset_key, work_dir
from podium.sources import tables

SPLIT_SEED = 42
FOLDS = 5


def _draw(spark: SparkSession, root: str, event: str = EVENT) -> DataFrame:
    return main_draw(tables.tennis_matches(spark, root), event)


def _pairs(spark: SparkSession, root: str, event: str = EVENT) -> DataFrame:
    return mirrored_pairs(match_features(_draw(spark, root, event)))


def tennis_main_draw(spark: SparkSession, root: str, event: str = EVENT) -> DataFrame:
    """Main-draw best-of-five matches of one event, the tennis model's population."""
    return _draw(spark, root, event).select(
        "tourney_id", "match_num", "tourney_name", "surface", "tourney_date", "round", "winner_id", "loser_id"
    )


def tennis_match_features(spark: SparkSession, root: str, event: str = EVENT) -> DataFrame:
    """One feature row per main-draw match with the winner as side a."""
    return match_features(_draw(spark, root, event))


def tennis_mirrored_pairs(spark: SparkSession, root: str, event: str = EVENT) -> DataFrame:
    """Each main-draw match winner-first (label 1) and loser-first (label 0)."""
    return _pairs(spark, root, event)


def encoders(draw: DataFrame) -> DataFrame:
    """Sorted codes for surface, hand (null as 'R') and country (null as 'UNK'), both sides shared."""
    surface = sorted_codes(draw.select(F.col("surface").alias("value")), "value")
    hands = draw.select(F.explode(F.array(
        F.coalesce("winner_hand", F.lit("R")), F.coalesce("loser_hand", F.lit("R")))).alias("value"))
    iocs = draw.select(F.explode(F.array(
        F.coalesce("winner_ioc", F.lit("UNK")), F.coalesce("loser_ioc", F.lit("UNK")))).alias("value"))
    parts = [("surface", surface), ("hand", sorted_codes(hands, "value")), ("ioc", sorted_codes(iocs, "value"))]
    out = None
    for name, codes in parts:
        piece = codes.select(F.lit(name).alias("encoder"), "value", F.col("code").cast("int"))
        out = piece if out is None else out.unionByName(piece)
    return out


def tennis_encoders(spark: SparkSession, root: str, event: str = EVENT) -> DataFrame:
    """Integer codes for surface, hand and country shared by both sides."""
    return encoders(_draw(spark, root, event))


def class_balance(rows: DataFrame, label: str = "label") -> DataFrame:
    """rows, positives, negatives, positive share and the positive-class weight."""
    agg = rows.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(F.col(label) == 1).cast("long").alias("positives"),
        F.count_if(F.col(label) == 0).cast("long").alias("negatives"),
    )
    return agg.select(
        "rows", "positives", "negatives",
        F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).alias("positive_share"),
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).otherwise(F.lit(1.0)).alias("weight"),
    )


def tennis_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label balance and positive-class weight of the mirrored training rows."""
    return class_balance(_pairs(spark, root))


def tennis_rank_ratio_auc(spark: SparkSession, root: str) -> DataFrame:
    """AUC and confusion counts of rank ratio alone as a winner score on mirrored pairs."""
    pairs = _pairs(spark, root).select("label", "rank_ratio")
    scored = pairs.withColumn("predicted", F.when(F.col("rank_ratio") > 0.5, 1).otherwise(0))
    counts = binary_counts(scored, "label", "predicted")
    auc = roc_auc(pairs, "label", "rank_ratio").first()["auc"]
    return counts.select(
        F.col("rows").cast("long"), F.lit(auc).cast("double").alias("auc"), F.col("tn").cast("long"), F.col("fp").cast("long"),
        F.col("fn").cast("long"), F.col("tp").cast("long"), "accuracy", "precision", "recall", "f1",
    )


def tennis_stratified_split(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Reproducible 80/20 split of mirrored rows by match_key.

    Every match_key has one row of each label, so splitting keys keeps the
    class shares of both sides and both rows of a match together.
    """
    return hash_split(_pairs(spark, root).select("match_key", "label"), "match_key", 0.2, seed)


def tennis_stratified_folds(spark: SparkSession, root: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Five reproducible folds of mirrored rows by match_key."""
    return hash_folds(_pairs(spark, root).select("match_key", "label"), "match_key", FOLDS, seed)


def tennis_season_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct matches and events per season, repeats included in rows."""
    m = tables.tennis_matches(spark, root)
    return m.groupBy((F.col("tourney_date") / 10000).cast("int").alias("season")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("tourney_id", "match_num").cast("long").alias("distinct_matches"),
        F.count_distinct("tourney_id").cast("long").alias("events"),
    )


def tennis_distinct_tournaments(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct tournament names by first appearance (date, event, match)."""
    m = tables.tennis_matches(spark, root).filter(F.col("tourney_name").isNotNull())
    first = m.groupBy("tourney_name").agg(
        F.min(F.struct("tourney_date", "tourney_id", "match_num")).alias("_first")
    )
    top = first.orderBy("_first", "tourney_name").limit(n)
    w = Window.orderBy("_first", "tourney_name")
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "tourney_name",
        tourney_day(F.col("_first.tourney_date")).alias("first_date"),
    )


def player_profiles(matches: DataFrame) -> DataFrame:
    """Career totals and latest attributes per player, from one row per match."""
    one = one_per_key(matches, MATCH_KEY)
    order = F.struct("tourney_date", "tourney_id", "match_num")

    def side(me: str, my: str, opp: str, won: int) -> DataFrame:
        return one.select(
            F.col(f"{me}_id").alias("player_id"),
            F.col(f"{me}_name").alias("name"),
            F.lit(won).alias("won"),
            F.col(f"{me}_rank").alias("rank"),
            order.alias("_order"),
            F.col(f"{my}_1stWon").alias("first_won"),
            F.col(f"{my}_2ndWon").alias("second_won"),
            F.col(f"{my}_svpt").alias("svpt"),
            F.col(f"{opp}_bpFaced").alias("opp_faced"),
            F.col(f"{opp}_bpSaved").alias("opp_saved"),
        )

    long = side("winner", "w", "l", 1).unionByName(side("loser", "l", "w", 0))
    serve_ok = F.col("first_won").isNotNull() & F.col("second_won").isNotNull() & F.col("svpt").isNotNull()
    bp_ok = F.col("opp_faced").isNotNull() & F.col("opp_saved").isNotNull()
    agg = long.groupBy("player_id").agg(
        F.max_by("name", "_order").alias("name"),
        F.count(F.lit(1)).cast("long").alias("matches"),
        F.sum("won").cast("long").alias("wins"),
        F.max_by("rank", F.when(F.col("rank").isNotNull(), F.col("_order"))).alias("latest_rank"),
        F.sum(F.when(serve_ok, F.col("first_won") + F.col("second_won"))).alias("_won"),
        F.sum(F.when(serve_ok, F.col("svpt"))).alias("_svpt"),
        F.sum(F.when(bp_ok, F.col("opp_faced") - F.col("opp_saved"))).alias("_conv"),
        F.sum(F.when(bp_ok, F.col("opp_faced"))).alias("_faced"),
    )
    return agg.select(
        "player_id", "name", "matches", "wins", "latest_rank",
        F.when(F.col("_svpt") != 0, F.col("_won") / F.col("_svpt")).alias("serve_win_pct"),
        F.when(F.col("_faced") != 0, F.col("_conv") / F.col("_faced")).alias("bp_conv"),
    )


def tennis_player_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Career totals and latest attributes per player, used to fill scoring requests."""
    return player_profiles(tables.tennis_matches(spark, root))


def tennis_surface_elo(spark: SparkSession, root: str) -> DataFrame:
    """Pre-match Elo ratings of both players on the match's surface, over the whole history."""
    return surface_ratings(tables.tennis_matches(spark, root))


def tennis_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Both players' record, serve and return rates and earlier meetings before every match."""
    return history_features(tables.tennis_matches(spark, root))


def tennis_request_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Both players of every forecast request, with missing attributes taken from the match history."""
    matches = tables.tennis_matches(spark, root)
    return enriched_requests(tables.matchup_requests(spark, root), matches, player_profiles(matches))


def tennis_request_features(spark: SparkSession, root: str) -> DataFrame:
    """Head-to-head forecast requests as model feature rows with the scoring defaults."""
    return request_features(tables.matchup_requests(spark, root))


INGEST_COLUMNS = ["match_key", "season", "date", "tourney_id", "match_num", "tourney_name", "surface", "round",
                  "best_of", "winner_id", "loser_id", "winner_name", "loser_name"]


def validate_matches(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split match rows into (valid with key, season and date; quarantine with a reason)."""
    d = tourney_day(F.col("tourney_date"))
    reason = F.concat_ws(
        ",",
        F.when(d.isNull(), F.lit("bad_tourney_date")),
        F.when(F.coalesce(F.col("winner_id") == F.col("loser_id"), F.lit(False)), F.lit("same_player")),
    )
    tagged = matches.withColumn("reason", reason)
    valid = (
        tagged.filter(F.col("reason") == "")
        .drop("reason")
        .withColumn("date", d)
        .withColumn("season", F.year(d))
        .withColumn("match_key", match_key(F.col("tourney_id"), F.col("match_num")))
    )
    return valid, tagged.filter(F.col("reason") != "")


def tennis_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate, drop repeats and write the match table partitioned by season, then return it.

    Both outputs are overwritten below the work folder under this input's
    key, so a rerun leaves the same tables.
    """
    valid, bad = validate_matches(tables.tennis_matches(spark, root))
    kept = one_per_key(valid, MATCH_KEY)
    base = work_dir(spark, "tennis", dataset_key(root))
    kept.write.mode("overwrite").partitionBy("season").parquet(f"{base}/matches")
    bad.write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/matches").select(*INGEST_COLUMNS)
