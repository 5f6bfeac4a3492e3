"""Tennis features, pairs, encoders, profiles and summaries equal a plain row-by-row version."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from podium.plans import tennis
from podium.plans.tennis.features import MATCH_FEATURE_COLUMNS
from podium.sources import tables

ROUNDS = ["R128", "R64", "R32", "R16", "QF", "SF", "F"]
DEFAULTS = {"rank": 999.0, "rank_points": 0.0, "age": 27.0, "ht": 185.0, "hand": "R", "ioc": "UNK", "seed": 0}


@pytest.fixture(scope="module", params=["tiny", "odd"])
def tour(request, spark):
    """A table folder and its matches, one for each key."""
    root = request.getfixturevalue(request.param)
    matches = {(row.tourney_id, row.match_num): row.asDict() for row in tables.tennis_matches(spark, root).collect()}
    return root, list(matches.values())


def _draw(matches):
    return [m for m in matches if "westbury" in m["tourney_name"].lower() and m["best_of"] == 5 and m["round"] is not None]


def _day(number):
    try:
        return dt.datetime.strptime(str(number), "%Y%m%d").date()
    except ValueError:
        return None


def _compared(row):
    a, b = ({name[2:]: value for name, value in row.items() if name.startswith(side)} for side in ("a_", "b_"))
    total = a["rank"] + b["rank"]
    return row | {
        "rank_diff": b["rank"] - a["rank"],
        "rank_points_diff": a["rank_points"] - b["rank_points"],
        "age_diff": a["age"] - b["age"],
        "ht_diff": a["ht"] - b["ht"],
        "same_hand": int(a["hand"] == b["hand"]),
        "seed_diff": a["seed"] - b["seed"],
        "rank_ratio": b["rank"] / total if total > 0 else 0.5,
        "serve_win_diff": a["serve_win_pct"] - b["serve_win_pct"],
    }


def _features(m):
    """The winner as side a; rates come from the filled statistics of the match."""
    row = {"match_key": f"{m['tourney_id']}_{m['match_num']}", "date": _day(m["tourney_date"]), "surface": m["surface"], "round": m["round"]}
    row["round_num"] = ROUNDS.index(m["round"]) + 1 if m["round"] in ROUNDS else 0
    row |= {name: value or 0.0 for name, value in m.items() if name[:2] in ("w_", "l_")}
    row["minutes"] = m["minutes"] or 0.0
    for side, who, own, other in (("a", "winner", "w", "l"), ("b", "loser", "l", "w")):
        for name, default in DEFAULTS.items():
            value = m[f"{who}_{name}"]
            row[f"{side}_{name}"] = default if value is None else value
        served, faced = row[f"{own}_svpt"], row[f"{other}_bpFaced"]
        row[f"{side}_serve_win_pct"] = (row[f"{own}_1stWon"] + row[f"{own}_2ndWon"]) / served if served > 0 else 0.0
        row[f"{side}_bp_conv"] = (faced - row[f"{other}_bpSaved"]) / faced if faced > 0 else 0.0
    return _compared(row)


def _mirrored(row):
    turned = {"a_": "b_", "b_": "a_", "w_": "l_", "l_": "w_"}
    return _compared({turned.get(name[:2], name[:2]) + name[2:]: value for name, value in row.items()})



def _same(found, want):
    found, want = sorted(found, key=lambda row: (row["match_key"], row.get("label", 0))), sorted(want, key=lambda row: (row["match_key"], row.get("label", 0)))
    assert len(found) == len(want)
    for one, other in zip(found, want, strict=True):
        assert one.keys() == other.keys()
        for name, value in other.items():
            assert one[name] == (pytest.approx(value, rel=1e-12) if isinstance(value, float) else value), name


def test_match_features_and_mirrored_pairs(spark, tour):
    root, matches = tour
    want = [{name: row[name] for name in MATCH_FEATURE_COLUMNS} for row in map(_features, _draw(matches))]
    assert want
    _same([row.asDict() for row in tennis.tennis_match_features(spark, root).collect()], want)
    pairs = [row | {"label": 1} for row in want] + [{name: _mirrored(row)[name] for name in MATCH_FEATURE_COLUMNS} | {"label": 0} for row in want]
    _same([row.asDict() for row in tennis.tennis_mirrored_pairs(spark, root).collect()], pairs)

    balance = tennis.tennis_class_balance(spark, root).first()
    assert tuple(balance) == (2 * len(want), len(want), len(want), 0.5, 1.0)
    report = tennis.tennis_rank_ratio_auc(spark, root).first()
    scores = {label: [row["rank_ratio"] for row in pairs if row["label"] == label] for label in (0, 1)}
    won = sum((a > b) + (a == b) / 2 for a in scores[1] for b in scores[0])
    assert report.auc == pytest.approx(won / len(want) ** 2, abs=1e-9)
    cells = Counter((row["label"], int(row["rank_ratio"] > 0.5)) for row in pairs)
    assert (report.tn, report.fp, report.fn, report.tp) == (cells[0, 0], cells[0, 1], cells[1, 0], cells[1, 1])


def test_encoders_share_codes_between_sides(spark, tour):
    root, matches = tour
    draw = _draw(matches)
    values = {
        "surface": {m["surface"] for m in draw} - {None},
        "hand": {m[f"{who}_hand"] or "R" for m in draw for who in ("winner", "loser") if m[f"{who}_hand"] != ""},
        "ioc": {m[f"{who}_ioc"] or "UNK" for m in draw for who in ("winner", "loser")},
    }
    want = {(name, value): code for name, found in values.items() for code, value in enumerate(sorted(found))}
    assert {(row.encoder, row.value): row.code for row in tennis.tennis_encoders(spark, root).collect()} == want


def test_player_profiles(spark, tour):
    root, matches = tour
    careers = defaultdict(list)
    for m in matches:
        order = (m["tourney_date"], m["tourney_id"], m["match_num"])
        if m["winner_id"] == m["loser_id"]:
            continue
        for who, own, other in (("winner", "w", "l"), ("loser", "l", "w")):
            careers[m[f"{who}_id"]].append((order, who, m[f"{who}_name"], m[f"{who}_rank"], m, own, other))
    alone = {m["winner_id"] for m in matches if m["winner_id"] == m["loser_id"]}

    def ratio(parts):
        parts = [part for part in parts if None not in part]
        total = sum(part[-1] for part in parts)
        return pytest.approx(sum(part[0] for part in parts) / total, rel=1e-12) if total else None

    def profile(games):
        games.sort(key=lambda game: game[0])
        ranks = [game[3] for game in games if game[3] is not None]
        served = [(m[f"{own}_1stWon"], m[f"{own}_2ndWon"], m[f"{own}_svpt"]) for *_, m, own, _ in games]
        served = [(a + b, n) if None not in (a, b, n) else (None, None) for a, b, n in served]
        broken = [(m[f"{other}_bpFaced"], m[f"{other}_bpSaved"]) for *_, m, _, other in games]
        broken = [(faced - saved, faced) if None not in (faced, saved) else (None, None) for faced, saved in broken]
        return (games[-1][2], len(games), sum(game[1] == "winner" for game in games), ranks[-1] if ranks else None, ratio(served), ratio(broken))

    found = {row.player_id: tuple(row[1:]) for row in tennis.tennis_player_profiles(spark, root).collect()}
    assert found.keys() == careers.keys() | alone
    for player, games in careers.items():
        if player not in alone:
            assert found[player] == profile(games)


def test_request_features(spark, tour):
    root, _ = tour
    defaults = DEFAULTS | {"serve_win_pct": 0.65, "bp_conv": 0.4}
    want = []
    for request in tables.matchup_requests(spark, root).collect():
        row = {"request_id": request.request_id, "a_name": request.player_a.name, "b_name": request.player_b.name, "surface": "Grass"}
        row["round_num"] = ROUNDS.index(request.round) + 1 if request.round in ROUNDS else 1
        for side, player in (("a", request.player_a), ("b", request.player_b)):
            row |= {f"{side}_{name}": default if player[name] is None else player[name] for name, default in defaults.items()}
        want.append({"match_key": row["request_id"]} | _compared(row))
    found = [{"match_key": row.request_id} | row.asDict() for row in tennis.tennis_request_features(spark, root).collect()]
    _same(found, want)


def test_summaries(spark, tour):
    root, matches = tour
    first = {}
    for m in sorted(matches, key=lambda m: (m["tourney_date"], m["tourney_id"], m["match_num"])):
        first.setdefault(m["tourney_name"], m["tourney_date"])
    want = [(i, name, _day(date)) for i, (name, date) in enumerate(first.items(), 1)][:20]
    assert sorted(map(tuple, tennis.tennis_distinct_tournaments(spark, root).collect())) == want
    seasons = defaultdict(list)
    for m in matches:
        seasons[m["tourney_date"] // 10000].append(m["tourney_id"])
    found = {row.season: (row.distinct_matches, row.events) for row in tennis.tennis_season_counts(spark, root).collect()}
    assert found == {season: (len(events), len(set(events))) for season, events in seasons.items()}
    draw = {(m["tourney_id"], m["match_num"]) for m in _draw(matches)}
    assert {(row.tourney_id, row.match_num) for row in tennis.tennis_main_draw(spark, root).collect()} == draw
