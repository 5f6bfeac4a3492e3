"""Elo ratings over one large pool, replayed in blocks of dates.

An Elo update reads both teams' current ratings, so it is neither a window
function nor a fold by team, and matches of one pool must be replayed in order.
Everything around the replay is spread over all tasks; the replay itself is one
pass that holds nothing but the current ratings:

1. The history is sorted and cut into blocks of dates of about ``task_rows`` matches,
   so no task grows with the history.
2. One task streams through the matches of a block in order.  It starts from the
   ratings that the block before ended with and leaves its own next to its matches.

A block has at least ``team_matches`` matches of an average team, so that passing the
ratings on costs little however many teams there are.  Separate pools of teams are
replayed side by side.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from podium.session import ensure_checkpoint_dir

TASK_ROWS = 2_000_000
TEAM_MATCHES = 20
# Pools are dealt to tasks by hash; with several tasks for each, few pools share one.
POOL_TASKS = 4
MAX_TASKS = 200

_KEPT = ["match_id", "pool", "date", "home_team", "away_team", "counts"]


def _replay(k: float, start: float):
    def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rating: dict[str, float] = {}
        pools: dict[str, str] = {}
        schema = None
        for batch in batches:
            schema = batch.select(_KEPT).schema
            values = lambda rows, name: rows.column(name).to_numpy(zero_copy_only=False).tolist()
            known = batch.filter(batch.column("rating").is_valid())
            rating.update(zip(values(known, "home_team"), values(known, "rating"), strict=True))
            pools.update(zip(values(known, "home_team"), values(known, "pool"), strict=True))
            games = batch.filter(batch.column("rating").is_null())
            homes, aways, pool = (values(games, name) for name in ("home_team", "away_team", "pool"))
            pools.update(zip(homes, pool, strict=True))
            pools.update(zip(aways, pool, strict=True))
            before_home, before_away, gains = [], [], []
            columns = (values(games, name) for name in ("s_home", "weight", "bonus", "counts"))
            for home, away, score, weight, bonus, counts in zip(homes, aways, *columns, strict=True):
                home_pre, away_pre, gain = rating.get(home, start), rating.get(away, start), 0.0
                if counts:
                    gain = k * weight * (score - 1.0 / (1.0 + 10.0 ** ((away_pre - home_pre - bonus) / 400.0)))
                    rating[home], rating[away] = home_pre + gain, away_pre - gain
                before_home.append(home_pre)
                before_away.append(away_pre)
                gains.append(gain)
            found = [pa.array(column, pa.float64()) for column in (before_home, before_away, gains)]
            yield pa.RecordBatch.from_arrays([*games.select(_KEPT).columns, *found], [*_KEPT, "home_pre", "away_pre", "gain"])
        if rating:
            # the ratings for the next block are rows without a gain
            ends = {"pool": [pools[team] for team in rating], "home_team": list(rating)}
            kept = [pa.array(ends.get(field.name, [None] * len(rating)), field.type) for field in schema]
            none = pa.nulls(len(rating), pa.float64())
            yield pa.RecordBatch.from_arrays([*kept, pa.array(rating.values(), pa.float64()), none, none], [*_KEPT, "home_pre", "away_pre", "gain"])

    return replay


def elo_sweeps(
    matches: DataFrame,
    k: float,
    start: float = 1500.0,
    initial: DataFrame | None = None,
    task_rows: int = TASK_ROWS,
    team_matches: int = TEAM_MATCHES,
) -> DataFrame:
    """Pre- and post-match rating of every (match, side).

    ``matches`` has match_id (unique), date, home_team, away_team, ``s_home`` (1,
    0.5 or 0 from the home side; null for a row that must not update) and
    ``weight``.  ``date`` may also be a whole number that grows with time.  Order is
    (date, match_id); rows without a date come first.  A row
    updates when ``s_home`` is set and the teams differ; home gains
    ``k * weight * (s_home - E)`` and away loses it.  ``initial`` (team, rating)
    gives start ratings other than ``start``.

    A column ``bonus`` is added to the home side's rating where its chance E is taken.

    A column ``pool`` names the pool of each match.  Pools have no team in common (so
    a player rated on two surfaces needs two names) and are replayed side by side.

    Returns team, match_id, side, date, upd, pre, post.
    """
    spark = matches.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/elo-{uuid.uuid4().hex}"
    if "pool" not in matches.columns:
        matches = matches.withColumn("pool", F.lit(""))
    if "bonus" not in matches.columns:
        matches = matches.withColumn("bonus", F.lit(0.0))
    day = F.unix_date("date") if matches.schema["date"].dataType == DateType() else F.col("date").cast("long")
    counts = F.col("s_home").isNotNull() & (F.col("home_team") != F.col("away_team"))
    games = matches.select(
        "match_id", "pool", "date", F.coalesce(day, F.lit(-(1 << 30))).alias("day"), "home_team", "away_team",
        F.col("s_home").cast("double"), F.col("weight").cast("double"), F.col("bonus").cast("double"),
        F.coalesce(counts, F.lit(False)).alias("counts"),
    )
    seats = games.select("pool", F.explode(F.array("home_team", "away_team")).alias("home_team"))
    played = seats.groupBy("pool", "home_team").count()
    teams, sides, pools = played.agg(F.count("*"), F.sum("count"), F.count_distinct("pool")).first()
    rows = (sides or 0) // 2
    blocks = max(1, math.ceil(rows / max(task_rows, teams * team_matches / 2)))
    cuts = []
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        cuts = sorted(set(games.agg(F.percentile_approx("day", shares, 100 * blocks)).first()[0]))
        # sorted by day, so that a block reads only its own part
        games.repartitionByRange("day", "match_id").sortWithinPartitions("day").write.parquet(f"{folder}/games")
        games = spark.read.schema(games.schema).parquet(f"{folder}/games")

    tasks = 1 if pools <= 1 else min(POOL_TASKS * pools, MAX_TASKS)
    kept = StructType([StructField(name, games.schema[name].dataType) for name in _KEPT])
    for name in ("home_pre", "away_pre", "gain"):
        kept.add(name, "double")
    ratings = None
    if initial is not None:
        ratings = played.join(initial.select(F.col("team").alias("home_team"), F.col("rating").cast("double")), "home_team")
        ratings = ratings.select("pool", "home_team", "rating")
    for i, (low, high) in enumerate(zip([None, *cuts], [*cuts, None], strict=True)):
        block = games.withColumn("rating", F.lit(None).cast("double"))
        if low is not None:
            block = block.where(F.col("day") > low)
        if high is not None:
            block = block.where(F.col("day") <= high)
        if ratings is not None:
            block = block.unionByName(ratings, allowMissingColumns=True)
        # ratings have no day and so come first
        ordered = block.repartition(tasks, "pool").sortWithinPartitions(F.col("day").asc_nulls_first(), "match_id")
        # blocks lie side by side in one table
        ordered.mapInArrow(_replay(float(k), float(start)), kept).write.parquet(f"{folder}/rated/block={i}")
        ended = spark.read.schema(kept).parquet(f"{folder}/rated/block={i}").where(F.col("gain").isNull())
        ratings = ended.select("pool", "home_team", F.col("home_pre").alias("rating"))

    side = lambda number, name, sign: F.struct(
        F.col(f"{name}_team").alias("team"), F.lit(number).alias("side"), F.col(f"{name}_pre").alias("pre"),
        (F.col(f"{name}_pre") + sign * F.col("gain")).alias("post"),
    )
    rated = spark.read.schema(kept).parquet(f"{folder}/rated").where(F.col("gain").isNotNull())
    both = rated.withColumn("of", F.explode(F.array(side(0, "home", 1), side(1, "away", -1))))
    return both.select("of.team", "match_id", "of.side", "date", F.col("counts").alias("upd"), "of.pre", "of.post")


def match_ratings(sides: DataFrame) -> DataFrame:
    """One row per match: home_elo, away_elo (pre-match) and elo_diff."""
    piv = sides.groupBy("match_id").agg(
        F.max(F.when(F.col("side") == 0, F.col("pre"))).alias("home_elo"),
        F.max(F.when(F.col("side") == 1, F.col("pre"))).alias("away_elo"),
    )
    return piv.withColumn("elo_diff", F.col("home_elo") - F.col("away_elo"))


def final_ratings(sides: DataFrame) -> DataFrame:
    """Per team with an updating row: rating after its last update, count, last date."""
    upd = sides.filter(F.col("upd"))
    order = F.struct(F.col("date"), F.col("match_id"))
    return upd.groupBy("team").agg(
        F.max_by(F.col("post"), order).alias("rating"),
        F.count(F.lit(1)).alias("matches"),
        F.max("date").alias("last_date"),
    )


def football_result_score(home: Column, away: Column) -> Column:
    """Home side's score S: 1 win, 0.5 draw, 0 loss; null unless both goals are set."""
    return (
        F.when(home.isNull() | away.isNull(), F.lit(None).cast("double"))
        .when(home > away, F.lit(1.0))
        .when(home == away, F.lit(0.5))
        .otherwise(F.lit(0.0))
    )
