from collections import Counter

from pyspark.sql import functions as F

from rinkframe.operators import kpis, measures

RATES = "season long, game_id long, team_id long, owner_strength_state string, hits long, proxy_seconds long, hits_per_60 double"


def test_hits_per_60_is_mean_of_game_rates(spark):
    rates = spark.createDataFrame(
        [(1, 1, 5, "EV_5v5", 2, 600, 12.0), (1, 2, 5, "EV_5v5", 1, 1200, 3.0), (1, 3, 5, "EV_5v5", 3, None, None)],
        RATES,
    )
    row = kpis.kpi_hits_60_by_state(rates).collect()[0]
    assert (row.hits, row.proxy_seconds, row.hits_per_60) == (6, 1800, 7.5)


def test_game_hit_rates_and_exposure(spark):
    cols = "season long, game_id long, event_owner_team_id long, home_team_id long, situation_code string, period_number int, time_in_period string"
    shots = spark.createDataFrame(
        [(1, 1, 10, 10, "1551", 1, "01:00"), (1, 1, 10, 10, "1551", 1, "11:00"), (1, 1, 10, 10, "1551", 2, "05:00"),
         (1, 1, 10, 10, "1551", 2, "bad"), (1, 1, None, 10, "1551", 1, "00:00")], cols)
    hits = spark.createDataFrame([(1, 1, 10, 10, "1551", 1, "02:00")] * 3 + [(1, 1, 10, 10, None, 1, "0")], cols)
    exposure = kpis.shot_span_exposure(shots)
    e = exposure.collect()
    assert [(r.team_id, r.owner_strength_state, r.proxy_seconds, r.proxy_minutes) for r in e] == [(10, "EV_5v5", 600, 10.0)]
    got = {r.owner_strength_state: (r.hits, r.hits_per_60) for r in kpis.game_hit_rates(hits, exposure).collect()}
    assert got == {"EV_5v5": (3, 18.0), None: (1, None)}


def test_penalty_roles_and_cross_filter_brute_force(spark):
    cols = ("season long, game_id long, event_id int, event_owner_team_id long, home_team_id long, away_team_id long, "
            "situation_code string, penalized_player_id long, drawn_by_player_id long, zone_code string, "
            "penalty_type_code string, penalty_minutes int, home_score int, away_score int")
    data = [
        (1, 1, 1, 10, 10, 20, "1551", 100, 200, "O", "MIN", 2, 0, 0),
        (1, 1, 2, 20, 10, 20, "1451", 201, None, "D", "MAJ", 5, 1, 0),
        (1, 1, 3, 10, 10, 20, "1551", 100, 201, None, "MIN", 2, 2, 0),
        (1, 2, 4, None, 10, 20, None, None, 100, "N", None, None, None, None),
    ]
    pens = spark.createDataFrame(data, cols)
    roles = kpis.penalty_roles(pens)
    assert roles.count() == 3 + 2 + 3 + 1
    drawn = roles.where("role = 'drawn' and entity_id = 200").collect()[0]
    assert (drawn.zone_code, drawn.owner_strength_state) == ("O", "EV_5v5")
    from rinkframe.functions.game_state import with_score_state

    sroles = kpis.penalty_roles(with_score_state(pens), keep=("score_state",))
    got = {(r.player_id, r.zone_code, r.score_state, r.penalty_type_code, r.grouping_mask): (r.taken, r.drawn, r.net)
           for r in measures.penalty_cross_filter(sroles).collect()}
    player_rows = [r for r in sroles.collect() if r.entity_type == "player"]
    expected = {}
    for mask in range(8):
        counts = Counter()
        for r in player_rows:
            key = (r.entity_id,
                   None if mask & 4 else r.zone_code,
                   None if mask & 2 else r.score_state,
                   None if mask & 1 else r.penalty_type_code, mask)
            counts[(key, r.role)] += 1
        for (key, role) in counts:
            t, d = counts[(key, "taken")], counts[(key, "drawn")]
            expected[key] = (t, d, d - t)
    assert got == expected


def test_save_pct_league_pools_every_goalie_before_threshold(spark):
    cols = "season long, goalie_player_id long, shot_type string, is_sog int, is_goal int"
    rows = [(1, 1, "wrist", 1, 1)] * 2 + [(1, 1, "wrist", 1, 0)] * 18 + [(1, 2, "wrist", 1, 1)] * 5 + [(1, 3, None, 1, 0)] * 20
    shots = spark.createDataFrame(rows, cols)
    got = {(r.goalie_player_id, r.shot_type): r for r in measures.save_pct_vs_league(shots, 20).collect()}
    assert set(got) == {(1, "wrist"), (3, None)}
    assert abs(got[(1, "wrist")].league_save_pct - (1 - 7 / 25)) < 1e-12
    assert abs(got[(1, "wrist")].save_pct - 0.9) < 1e-12
    assert got[(3, None)].league_save_pct == 1.0
    summary = {r.goalie_player_id: r for r in measures.save_pct_summary(shots, ["wrist"]).collect()}
    assert set(summary) == {1, 2}


def test_league_rank_ties_and_nulls(spark):
    k5 = spark.createDataFrame(
        [(1, 1, "EV", 5, 60, 10.0), (1, 2, "EV", 5, 60, 10.0), (1, 3, "EV", 5, 60, 4.0), (1, 4, "EV", 5, None, None)],
        "season long, team_id long, owner_strength_state string, hits long, proxy_seconds long, hits_per_60 double",
    )
    got = {r.team_id: (r.league_rank, r.league_avg, r.diff) for r in measures.hits_60_league_rank(k5).collect()}
    assert got == {1: (1, 8.0, 2.0), 2: (1, 8.0, 2.0), 3: (3, 8.0, -4.0), 4: (None, 8.0, None)}


def test_penalty_mix_shares(spark):
    cols = ("season long, event_owner_team_id long, home_team_id long, away_team_id long, home_score int, "
            "away_score int, penalized_player_id long, zone_code string, penalty_desc_key string")
    rows = [(1, 10, 10, 20, 0, 0, 1, "O", "hook"), (1, 10, 10, 20, 0, 0, 1, "D", "hook"),
            (1, 20, 10, 20, 0, 0, 2, "O", None), (1, 20, 10, 20, 0, 0, None, "O", "trip")]
    got = {(r.player_id, r.dimension, r.value): (r.penalties, r.share, r.league_share)
           for r in measures.penalty_mix_vs_league(spark.createDataFrame(rows, cols)).collect()}
    assert got[(1, "zone_code", "O")] == (1, 0.5, 2 / 3)
    assert got[(2, "penalty_desc_key", None)] == (1, 1.0, 1 / 3)
    assert got[(1, "score_state", "Tied")] == (2, 1.0, 1.0)


def test_kpi_totals_match_their_facts(spark, data_root):
    from rinkframe.plans.lakehouse import Lakehouse

    lh = Lakehouse.from_dir(spark, data_root)
    shots, pens = lh.fact_shot_attempt, lh.fact_penalty
    faced = shots.where("is_sog = 1 AND goalie_player_id IS NOT NULL")
    k1 = lh.kpi_goalie_location_grid.agg(F.sum("shots"), F.sum("goals")).first()
    assert tuple(k1) == (faced.count(), faced.where("is_goal = 1").count())
    k4 = lh.kpi_player_shot_miss_map.agg(F.sum("attempts")).first()[0]
    assert k4 == shots.where("shooter_player_id IS NOT NULL").count()
    k3 = lh.kpi_blocks_vs_sog.agg(F.sum("blocks")).first()[0]
    assert k3 == shots.where("event_owner_team_id IS NOT NULL AND is_blocked = 1").count()
    k2 = lh.kpi_penalties_taken_drawn.where("entity_type = 'player' AND role = 'taken'").agg(F.sum("penalties")).first()[0]
    assert k2 == pens.where("penalized_player_id IS NOT NULL").count()
    k5 = lh.kpi_hits_60_by_state.agg(F.sum("hits")).first()[0]
    assert k5 == lh.fact_hit.where("event_owner_team_id IS NOT NULL").count()
