"""Form, ratings and scouting: hand-worked values on made-up games."""

import json
import math
from datetime import date

import numpy as np
import pytest

from rinkframe.operators import ratings

BRONZE = "game_id long, season string, source_url string, raw_json string, ingested_at timestamp"


def result(home, away, home_score, away_score, state="OFF"):
    return json.dumps({"gameState": state, "homeTeam": {"id": home, "score": home_score}, "awayTeam": {"id": away, "score": away_score}})


def rated(spark, documents, season="20232024"):
    bronze = spark.createDataFrame([(i, season, "u", doc, None) for i, doc in enumerate(documents)], BRONZE)
    return {r.team_id: r for r in ratings.team_ratings(ratings.game_margins(bronze)).collect()}


def test_teams_that_only_met_each_other_share_the_margin(spark):
    found = rated(spark, [
        result(1, 2, 4, 1), result(2, 1, 2, 3), result(7, 8, 0, 0),
        result(1, 2, 9, 0, "LIVE"), result(1, 1, 5, 0), result(1, None, 5, 0), result(1, 2, None, 0), "<html>", None,
    ])
    assert set(found) == {1, 2, 7, 8}
    assert (found[1].games, found[1].avg_margin) == (2, 2.0)
    for team, rating in ((1, 1.0), (2, -1.0), (7, 0.0), (8, 0.0)):
        assert found[team].rating == pytest.approx(rating, abs=1e-9)
    assert found[1].schedule_strength == pytest.approx(-1.0)


def test_ratings_satisfy_their_equations_in_every_group(spark):
    random = np.random.default_rng(3)
    # made-up results in two groups of teams that never meet
    games = [(*random.choice(6, 2, replace=False) + 10 * (i % 2), *random.integers(0, 7, 2)) for i in range(80)]
    found = rated(spark, [result(*map(int, game)) for game in games])
    for group in (0, 10):
        assert sum(r.rating for team, r in found.items() if group <= team < group + 10) == pytest.approx(0, abs=1e-9)
    for team, row in found.items():
        opponents = [found[b if a == team else a].rating for a, b, *_ in games if team in (a, b)]
        assert row.games == len(opponents)
        assert row.rating == pytest.approx(row.avg_margin + np.mean(opponents), abs=1e-9)
    swapped = rated(spark, [result(int(b), int(a), int(t), int(s)) for a, b, s, t in games])
    assert all(swapped[team].rating == pytest.approx(row.rating, abs=1e-9) for team, row in found.items())


def test_style_and_success(spark):
    teams = spark.createDataFrame(
        [(1, 1, 2, 2.0), (1, 2, 2, 0.0), (1, 3, 1, -2.0), (2, 1, 1, 1.0)], "season long, team_id long, games long, avg_margin double"
    )
    hits = spark.createDataFrame(
        [(1, 1, "EV_5v5", 10.0), (1, 2, "EV_5v5", 20.0), (1, 3, "PP_5v4", 9.0)],
        "season long, team_id long, owner_strength_state string, hits_per_60 double",
    )
    penalties = spark.createDataFrame(
        [(1, "team", 1, "taken", 2), (1, "team", 1, "taken", 2), (1, "team", 3, "taken", 2), (1, "player", 3, "taken", 99)],
        "season long, entity_type string, entity_id long, role string, penalties long",
    )
    blocks = spark.createDataFrame(
        [(1, 1, 6, 4), (1, 2, 4, 4), (1, 3, 1, 2)], "season long, entity_id long, blocks long, sog long"
    )
    rows = ratings.style_vs_success(teams, hits, penalties, blocks).collect()
    found = {(r.season, r.measure): (r.teams, r.correlation) for r in rows}
    assert len(rows) == 8
    assert found[1, "hits_per_60"] == (2, pytest.approx(-1.0))
    assert found[1, "penalties_per_game"] == (3, pytest.approx(0.0, abs=1e-12))  # 2, 0 and 2 a game
    assert found[1, "blocks_per_game"] == (3, pytest.approx(1.0))  # 3, 2 and 1 a game
    assert found[1, "shots_per_game"] == (3, None)  # 2 a game each
    assert found[2, "hits_per_60"] == (0, None) and found[2, "blocks_per_game"] == (1, None)


def listed(state, home, away, game_id=5, kind=2):
    return {"id": game_id, "season": 20242025, "gameType": kind, "gameState": state, "homeTeam": {"id": home}, "awayTeam": {"id": away}}


def week(day, *games):
    return json.dumps({"gameWeek": [{"date": "2025-01-01"}, {"date": day, "games": list(games)}]})
