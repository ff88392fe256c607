import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from rinkframe.operators import events as E
from rinkframe.operators import facts
from tests.payloads import payload, play

NOW = datetime(2025, 4, 21, tzinfo=timezone.utc)
BRONZE = "game_id long, season string, source_url string, raw_json string, ingested_at timestamp"


def bronze(spark, docs):
    t = datetime(2025, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(g, "20232024", f"u{g}", d, t) for g, d in docs], BRONZE)


def sample_game():
    return payload(1, [
        play(1, 10, "faceoff", {"eventOwnerTeamId": 10, "winningPlayerId": 101, "losingPlayerId": 201,
                                "xCoord": 0, "yCoord": 0, "zoneCode": "N"}),
        play(2, 20, "goal", {"eventOwnerTeamId": 10, "scoringPlayerId": 102, "goalieInNetId": 299,
                             "homeScore": 1, "awayScore": 0, "xCoord": 80.7, "yCoord": -3.9}),
        play(3, 30, "HIT", {"eventOwnerTeamId": 20, "hittingPlayerId": 202, "hitteePlayerId": 103}),
        play(4, 40, "shot-on-goal", {"eventOwnerTeamId": 20, "shootingPlayerId": 203},
             coordinates={"x": -12.9, "y": 4.2}),
        play(5, 50, "blocked-shot", {"eventOwnerTeamId": 10, "shootingPlayerId": 204, "blockingPlayerId": 104}),
        play(6, None, "penalty", {"eventOwnerTeamId": 20, "committedByPlayerId": 205, "drawnByPlayerId": 105,
                                  "duration": 2, "typeCode": "MIN", "descKey": "tripping"}, sortOrder=None),
        play(None, 60, "takeaway", {"eventOwnerTeamId": 10, "playerId": 106}, eventId=None),
        play(7, 70, "goal", {"eventOwnerTeamId": 20, "scoringPlayerId": 206, "homeScore": 1, "awayScore": 1}),
        # a repeat of event 4 later in the array, with a changed field: the later one wins
        play(4, 45, "shot-on-goal", {"eventOwnerTeamId": 20, "shootingPlayerId": 207, "goalieInNetId": 199}),
        play(8, 80, "stoppage", None),
        play(9, 90, None, {"eventOwnerTeamId": 10}, typeDescKey=None),
    ])


def test_event_batch_roles_scores_dedup_and_tags(spark):
    b = E.event_batch(bronze(spark, [(1, sample_game())]))
    got = {r.event_id: r for r in b.collect()}
    assert len(got) == 10  # 11 plays, event 4 repeated
    assert (got[1].primary_player_id, got[1].secondary_player_id) == (101, 201)
    assert (got[2].x, got[2].y) == (80, -3)  # truncated toward zero
    assert got[3].event_type == "HIT" and got[3].event_type_lc == "hit"
    assert (got[3].primary_player_id, got[3].secondary_player_id) == (202, 103)
    assert got[4].primary_player_id == 207 and got[4].sort_order == 45 and got[4].goalie_id == 199
    assert (got[5].primary_player_id, got[5].secondary_player_id) == (204, 104)
    assert (got[6].penalty_minutes, got[6].penalty_type_code, got[6].penalty_desc_key) == (2, "MIN", "tripping")
    # scores: NULL before the first snapshot; the sort-order-less penalty sorts first
    assert (got[1].home_score, got[1].away_score) == (None, None)
    assert (got[6].home_score, got[6].away_score) == (None, None)
    assert (got[3].home_score, got[3].away_score) == (1, 0)
    assert (got[7].home_score, got[7].away_score) == (1, 1)
    assert got[8].dq_errors == ["missing_details_for_event_type"] and not got[8].is_bad
    assert got[6].dq_errors == ["missing_sort_order"] and got[6].is_bad
    assert got[None].dq_errors == ["missing_event_id"] and got[None].is_bad
    assert got[9].dq_errors == ["missing_event_type"] and got[9].is_bad
    assert got[7].dq_errors == ["missing_goalie_id_on_shot_goal_event"] and not got[7].is_bad


def test_good_bad_split_partitions_the_batch(spark):
    b = E.event_batch(bronze(spark, [(1, sample_game())]))
    good, bad = E.good_events(b), E.quarantined_events(b, NOW)
    assert good.count() + bad.count() == b.count()
    assert sorted(r.event_id or 0 for r in bad.collect()) == [0, 6, 9]


def test_bad_bodies_give_one_null_row(spark):
    # deliberately broken bodies, made up for the test: empty, an error page, truncated JSON
    docs = [(5, ""), (6, "<html>error</html>"), (7, '{"plays": [{"eventId": 1'), (8, payload(8, []))]
    b = E.event_batch(bronze(spark, docs))
    got = sorted((r.game_id, r.event_id, r.dq_errors[:2]) for r in b.collect())
    assert got == [(g, None, ["missing_event_id", "missing_sort_order"]) for g in (5, 6, 7, 8)]
    plays = E.payload_plays(bronze(spark, docs))
    assert plays.where(F.col("play_index").isNull()).count() == 4


def test_scores_filled_keeps_every_row(spark):
    got = E.scores_filled(bronze(spark, [(1, sample_game())])).collect()
    assert len(got) == 11
    assert {(r.play_index, r.home_score) for r in got if r.event_id == 4} == {(3, 1), (8, 1)}


def test_fact_flags_sum_to_one(spark):
    events = E.good_events(E.event_batch(bronze(spark, [(1, sample_game())])))
    shots = facts.fact_shot_attempt(events)
    assert shots.count() == E.event_slice(events, "shots").count() == 4
    assert shots.where(F.col("is_sog") + F.col("is_miss") + F.col("is_blocked") != 1).count() == 0
    assert facts.fact_hit(events).count() == 1  # upper-case HIT included


def test_latest_event_versions_prefers_newest_and_keeps_dropped_plays(spark):
    v1 = payload(1, [play(1, 1, "hit", {"a": 1}), play(2, 2, "hit", {"a": 1})])
    v2 = payload(1, [play(1, 1, "hit", {"a": 2})])
    t1, t2 = datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 1, 2, tzinfo=timezone.utc)
    versions = spark.createDataFrame(
        [(1, "s", "u", v1, t1, t1, None), (1, "s", "u", v2, t2, t2, "p2"), (1, "s", "u", v1, None, None, "p9")],
        "game_id long, season string, source_url string, raw_json string, ingested_at timestamp, "
        "version_time timestamp, version_path string",
    )
    got = {r.event_id: r for r in E.latest_event_versions(versions).collect()}
    assert json.loads(got[1].details_json) == {"a": 2} and got[1].version_time == t2.replace(tzinfo=None)
    assert got[2].version_time == t1.replace(tzinfo=None)
