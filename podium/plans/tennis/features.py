"""Tennis feature operators: main draw, pairwise match features, mirroring, requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions import clean_name
from podium.operators.elo import elo_sweeps, match_ratings
from podium.operators.records import one_per_key
from podium.operators.sequence import earlier_totals
from podium.sources.schemas import SERVE_STATS

EVENT = "Westbury"
MATCH_KEY = ["tourney_id", "match_num"]
SURFACE_ELO_K = 32.0
# Attributes that a match states for each player, and rates computed from statistics.
KNOWN = ["rank", "rank_points", "ht", "hand", "ioc"]
RATES = ["serve_win_pct", "bp_conv"]

# Round names of a main draw and their ordinal, earliest round first.
ROUND_ORDER = {"R128": 1, "R64": 2, "R32": 3, "R16": 4, "QF": 5, "SF": 6, "F": 7}

# Training defaults for missing player attributes.
TRAIN_DEFAULTS = {"rank": 999.0, "rank_points": 0.0, "age": 27.0, "ht": 185.0, "hand": "R", "ioc": "UNK", "seed": 0}
# Scoring defaults add serve and break-point rates, which training computes from statistics.
SCORE_DEFAULTS = {**TRAIN_DEFAULTS, "serve_win_pct": 0.65, "bp_conv": 0.4}

ATTRS = ["rank", "rank_points", "age", "ht", "hand", "ioc", "seed", "serve_win_pct", "bp_conv"]
COMPARISONS = [
    "rank_diff",
    "rank_points_diff",
    "age_diff",
    "ht_diff",
    "same_hand",
    "seed_diff",
    "rank_ratio",
    "serve_win_diff",
]
STATS = [f"w_{s}" for s in SERVE_STATS] + [f"l_{s}" for s in SERVE_STATS]

MATCH_FEATURE_COLUMNS = (
    ["match_key", "date", "surface", "round", "round_num"]
    + [f"a_{a}" for a in ATTRS]
    + [f"b_{a}" for a in ATTRS]
    + ["rank_diff", "rank_points_diff", "age_diff", "ht_diff", "same_hand", "seed_diff", "rank_ratio", "serve_win_diff"]
    + STATS
    + ["minutes"]
)

# The model's 47 inputs in order: surface and round codes, nine attributes per
# side (hand and country as codes), eight comparisons, 18 statistics, minutes.
MODEL_FEATURES = (
    ["surface_enc", "round_num"]
    + [f"a_{a}" if a not in ("hand", "ioc") else f"a_{a}_enc" for a in ATTRS]
    + [f"b_{a}" if a not in ("hand", "ioc") else f"b_{a}_enc" for a in ATTRS]
    + COMPARISONS
    + STATS
    + ["minutes"]
)


def round_ordinal(c: Column, default: int) -> Column:
    """R128..F as 1..7 (exact text); anything else, null included, gives ``default``."""
    m = F.create_map(*[x for k, v in ROUND_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(m[c], F.lit(default)).cast("int")


def main_draw(matches: DataFrame, event: str = EVENT) -> DataFrame:
    """Matches of the event (name contains ``event`` ignoring case), best of five, round known."""
    one = one_per_key(matches, MATCH_KEY)
    return one.filter(
        F.lower(F.col("tourney_name")).contains(event.lower())
        & (F.col("best_of") == 5)
        & F.col("round").isNotNull()
    )


def match_key(tourney_id: Column, match_num: Column) -> Column:
    return F.concat(tourney_id, F.lit("_"), match_num.cast("string"))


def tourney_day(c: Column) -> Column:
    """A yyyyMMdd number as a date; null when it is not a real date."""
    text = c.cast("string")
    d = F.try_to_date(text, "yyyyMMdd")
    return F.when(F.date_format(d, "yyyyMMdd") == text, d)


def comparisons(df: DataFrame) -> DataFrame:
    """The eight side comparisons from the a_ and b_ columns."""
    a_rank, b_rank = F.col("a_rank"), F.col("b_rank")
    total = a_rank + b_rank
    return df.select(
        "*",
        (b_rank - a_rank).alias("rank_diff"),
        (F.col("a_rank_points") - F.col("b_rank_points")).alias("rank_points_diff"),
        (F.col("a_age") - F.col("b_age")).alias("age_diff"),
        (F.col("a_ht") - F.col("b_ht")).alias("ht_diff"),
        F.when(F.col("a_hand") == F.col("b_hand"), 1).otherwise(0).alias("same_hand"),
        (F.col("a_seed") - F.col("b_seed")).alias("seed_diff"),
        F.when(total > 0, b_rank / total).otherwise(F.lit(0.5)).alias("rank_ratio"),
        (F.col("a_serve_win_pct") - F.col("b_serve_win_pct")).alias("serve_win_diff"),
    )


def _side(prefix: str, src: str) -> list[Column]:
    d = TRAIN_DEFAULTS
    return [
        F.coalesce(F.col(f"{src}_rank"), F.lit(d["rank"])).alias(f"{prefix}_rank"),
        F.coalesce(F.col(f"{src}_rank_points"), F.lit(d["rank_points"])).alias(f"{prefix}_rank_points"),
        F.coalesce(F.col(f"{src}_age"), F.lit(d["age"])).alias(f"{prefix}_age"),
        F.coalesce(F.col(f"{src}_ht"), F.lit(d["ht"])).alias(f"{prefix}_ht"),
        F.coalesce(F.col(f"{src}_hand"), F.lit(d["hand"])).alias(f"{prefix}_hand"),
        F.coalesce(F.col(f"{src}_ioc"), F.lit(d["ioc"])).alias(f"{prefix}_ioc"),
        F.coalesce(F.col(f"{src}_seed"), F.lit(float(d["seed"]))).cast("int").alias(f"{prefix}_seed"),
    ]


def match_features(draw: DataFrame) -> DataFrame:
    """One row per main-draw match with the winner as side a (training defaults)."""
    stats = [F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in STATS]
    base = draw.select(
        match_key(F.col("tourney_id"), F.col("match_num")).alias("match_key"),
        tourney_day(F.col("tourney_date")).alias("date"),
        "surface",
        "round",
        round_ordinal(F.col("round"), 0).alias("round_num"),
        *_side("a", "winner"),
        *_side("b", "loser"),
        *stats,
        F.coalesce(F.col("minutes"), F.lit(0.0)).alias("minutes"),
    )
    rates = base.select(
        "*",
        F.when(F.col("w_svpt") > 0, (F.col("w_1stWon") + F.col("w_2ndWon")) / F.col("w_svpt"))
        .otherwise(0.0)
        .alias("a_serve_win_pct"),
        F.when(F.col("l_bpFaced") > 0, (F.col("l_bpFaced") - F.col("l_bpSaved")) / F.col("l_bpFaced"))
        .otherwise(0.0)
        .alias("a_bp_conv"),
        F.when(F.col("l_svpt") > 0, (F.col("l_1stWon") + F.col("l_2ndWon")) / F.col("l_svpt"))
        .otherwise(0.0)
        .alias("b_serve_win_pct"),
        F.when(F.col("w_bpFaced") > 0, (F.col("w_bpFaced") - F.col("w_bpSaved")) / F.col("w_bpFaced"))
        .otherwise(0.0)
        .alias("b_bp_conv"),
    )
    return comparisons(rates).select(*MATCH_FEATURE_COLUMNS)


def mirrored_pairs(features: DataFrame) -> DataFrame:
    """Each match as winner-first (label 1) and as loser-first (label 0), in one scan.

    The mirror swaps every a_/b_ attribute and every w_/l_ statistic and then
    recomputes the comparisons; mirroring a mirror gives the original.
    """
    copied = ["match_key", "date", "surface", "round", "round_num", "minutes"]
    sides = [f"a_{a}" for a in ATTRS] + [f"b_{a}" for a in ATTRS]
    fields = copied + sides + STATS

    def swap(c: str) -> str:
        for x, y in (("a_", "b_"), ("b_", "a_"), ("w_", "l_"), ("l_", "w_")):
            if c.startswith(x):
                return y + c[len(x):]
        return c

    original = F.struct(*[F.col(c).alias(c) for c in fields], F.lit(1).alias("label"))
    mirror = F.struct(*[F.col(swap(c)).alias(c) for c in fields], F.lit(0).alias("label"))
    both = features.select(F.inline(F.array(original, mirror)))
    return comparisons(both).select(*MATCH_FEATURE_COLUMNS, F.col("label").cast("int"))


def request_features(requests: DataFrame) -> DataFrame:
    """Head-to-head requests as feature rows with the scoring defaults."""
    d = SCORE_DEFAULTS
    cols = [F.col("request_id"), F.col("player_a.name").alias("a_name"), F.col("player_b.name").alias("b_name"),
            F.lit("Grass").alias("surface"), round_ordinal(F.col("round"), 1).alias("round_num")]
    for s in ("a", "b"):
        p = f"player_{s}"
        cols += [
            F.coalesce(F.col(f"{p}.rank"), F.lit(int(d["rank"]))).alias(f"{s}_rank"),
            F.coalesce(F.col(f"{p}.rank_points"), F.lit(int(d["rank_points"]))).alias(f"{s}_rank_points"),
            F.coalesce(F.col(f"{p}.age"), F.lit(float(d["age"]))).alias(f"{s}_age"),
            F.coalesce(F.col(f"{p}.ht"), F.lit(int(d["ht"]))).alias(f"{s}_ht"),
            F.coalesce(F.col(f"{p}.hand"), F.lit(d["hand"])).alias(f"{s}_hand"),
            F.coalesce(F.col(f"{p}.ioc"), F.lit(d["ioc"])).alias(f"{s}_ioc"),
            F.coalesce(F.col(f"{p}.seed"), F.lit(int(d["seed"]))).alias(f"{s}_seed"),
            F.coalesce(F.col(f"{p}.serve_win_pct"), F.lit(float(d["serve_win_pct"]))).alias(f"{s}_serve_win_pct"),
            F.coalesce(F.col(f"{p}.bp_conv"), F.lit(float(d["bp_conv"]))).alias(f"{s}_bp_conv"),
        ]
    return comparisons(requests.select(*cols))


def player_attributes(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Who last bore each name (name_key, player_id), and the last known attributes of each player.

    Names are compared trimmed and in lower case.  Each attribute is the latest that
    isn't null, whatever the others were then.  In one match the winner counts as later.
    """
    order = ["tourney_date", "tourney_id", "match_num"]
    side = lambda who, won: F.struct(
        clean_name(f"{who}_name").alias("name_key"), F.col(f"{who}_id").alias("player_id"), F.struct(*order, F.lit(won)).alias("at"),
        *(F.col(f"{who}_{name}").alias(name) for name in KNOWN),
    )
    sides = one_per_key(matches, MATCH_KEY).select(F.inline(F.array(side("winner", 1), side("loser", 0))))
    names = sides.groupBy("name_key").agg(F.max_by("player_id", "at").alias("player_id"))
    last = (F.max_by(name, F.when(F.col(name).isNotNull(), F.col("at"))).alias(name) for name in KNOWN)
    return names, sides.groupBy("player_id").agg(*last)


def enriched_requests(requests: DataFrame, matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row for each side of a request; what it leaves open comes from the player's history.

    ``profiles`` has player_id, serve_win_pct and bp_conv.  Unknown players keep what was
    given, and nothing is filled with defaults.
    """
    names, known = player_attributes(matches)
    known = known.join(profiles.select("player_id", *RATES), "player_id", "left")
    asked = requests.select("request_id", F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), *(F.col(f"player_{side}.{name}").alias(f"_{name}") for name in ["name", *KNOWN, *RATES]))
        for side in ("a", "b")
    ))).alias("of")).select("request_id", "of.*")
    found = asked.withColumn("name_key", clean_name("_name")).join(names, "name_key", "left").join(known, "player_id", "left")
    numbers = {"rank", "rank_points", "ht", *RATES}
    filled = (F.coalesce(F.col(f"_{name}").cast("double" if name in numbers else "string"), name).alias(name) for name in [*KNOWN, *RATES])
    return found.select("request_id", "side", F.col("_name").alias("name"), "player_id", *filled)


def history_features(matches: DataFrame) -> DataFrame:
    """What both players had done before each match: record, wins over this opponent, serve and return rates.

    Only strictly earlier matches count, and none of a player against themselves.  Rates
    without earlier statistics are the scoring defaults.
    """
    one = one_per_key(matches, MATCH_KEY)

    def side(me: str, other: str, won: int) -> Column:
        my, their = me[0], other[0]
        real = F.col("winner_id") != F.col("loser_id")
        served, points = F.col(f"{my}_1stWon") + F.col(f"{my}_2ndWon"), F.col(f"{my}_svpt")
        broken, chances = F.col(f"{their}_bpFaced") - F.col(f"{their}_bpSaved"), F.col(f"{their}_bpFaced")
        values = {
            "matches": F.lit(1), "wins": F.lit(won), "served": F.when(points.isNotNull(), served), "points": F.when(served.isNotNull(), points),
            "broken": broken, "chances": F.when(broken.isNotNull(), chances),
        }
        ids = F.col(f"{me}_id").alias("player"), F.col(f"{other}_id").alias("opponent"), F.lit(won).alias("won")
        return F.struct(*ids, *(F.when(real, value).alias(name) for name, value in values.items()))

    sides = one.select(*MATCH_KEY, "tourney_date", F.inline(F.array(side("winner", "loser", 1), side("loser", "winner", 0))))
    met = earlier_totals(sides, ["player", "opponent"], "tourney_date", MATCH_KEY, ["wins"]).withColumnRenamed("wins_before", "h2h_wins")
    found = earlier_totals(met, ["player"], "tourney_date", MATCH_KEY, ["matches", "wins", "served", "points", "broken", "chances"])
    rate = lambda part, whole, default: F.when(F.col(f"{whole}_before") > 0, F.col(f"{part}_before") / F.col(f"{whole}_before")).otherwise(float(default))
    features = {
        "matches": F.col("matches_before"), "wins": F.col("wins_before"), "h2h_wins": F.col("h2h_wins"),
        "serve_win_pct": rate("served", "points", SCORE_DEFAULTS["serve_win_pct"]),
        "bp_conv": rate("broken", "chances", SCORE_DEFAULTS["bp_conv"]),
    }
    of = lambda won, name, value: F.max(F.when(F.col("won") == won, value)).alias(name)
    return found.groupBy(MATCH_KEY).agg(
        *(of(won, f"{who}_{name}", value) for who, won in (("winner", 1), ("loser", 0)) for name, value in features.items())
    )


def surface_ratings(matches: DataFrame, k: float = SURFACE_ELO_K) -> DataFrame:
    """Elo ratings of both players on the match's surface, from before each match.

    A player has one rating for each surface, and matches on other surfaces don't
    touch it.  A match without a surface has none and changes none.
    """
    one = one_per_key(matches, MATCH_KEY)
    # texts in this order are matches in order: no sign sorts before the separator
    one = one.withColumn("match_id", F.concat("tourney_id", F.lit("\0"), F.lpad(F.col("match_num").cast("string"), 10, "0")))
    player = lambda who: F.concat("surface", F.lit("\0"), F.col(f"{who}_id").cast("string"))
    games = one.filter(F.col("surface").isNotNull()).select(
        "match_id", F.col("tourney_date").alias("date"), F.col("surface").alias("pool"),
        player("winner").alias("home_team"), player("loser").alias("away_team"),
        F.lit(1.0).alias("s_home"), F.lit(1.0).alias("weight"),
    )
    ratings = match_ratings(elo_sweeps(games, k=k))
    return one.join(ratings, "match_id", "left").select(
        *MATCH_KEY, "surface", F.col("home_elo").alias("winner_elo"), F.col("away_elo").alias("loser_elo")
    )
