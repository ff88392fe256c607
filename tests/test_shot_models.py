"""Expected goals and face-off pressure: laws on given data and hand-worked values on made-up games."""

import math

from pyspark.sql import functions as F

from rinkframe.operators import events as E, expected_goals as X, facts, measures
from rinkframe.plans.lakehouse import Lakehouse
from tests.payloads import payload, play


def test_expected_goals_add_up_and_ignore_the_end(spark, data_root, scratch):
    shots = Lakehouse.from_dir(spark, data_root, reuse=True).fact_shot_attempt
    X.train_expected_goals(shots, f"{scratch}/model")
    rows = X.expected_goals(shots, f"{scratch}/model").collect()
    assert len(rows) == X.unblocked_attempts(shots).count() and all(0 <= r.expected_goal <= 1 for r in rows)
    latest = max(r.season for r in rows)
    known = [r for r in rows if r.season < latest]
    goals = sum(r.is_goal for r in known)
    assert abs(sum(r.expected_goal for r in known) - goals) <= 0.02 * goals and goals > 10

    def loss(chances):
        return -sum(math.log(p if r.is_goal else 1 - p) for r, p in zip(known, chances))

    assert loss(r.expected_goal for r in known) <= 1.001 * loss([goals / len(known)] * len(known))
    turned = shots.withColumns({"x": -F.col("x"), "y": -F.col("y")})
    again = {(r.game_id, r.event_id): r.expected_goal for r in X.expected_goals(turned, f"{scratch}/model").collect()}
    assert all(math.isclose(again[r.game_id, r.event_id], r.expected_goal) for r in rows)
    odd = shots.limit(5).withColumns({"x": F.lit(None).cast("int"), "shot_type": F.lit("new"), "situation_code": F.lit(None).cast("string")})
    assert all(0 <= r.expected_goal <= 1 for r in X.expected_goals(odd.withColumn("is_blocked", F.lit(0)), f"{scratch}/model").collect())


def test_no_goals_in_training_give_no_chance(spark, data_root, scratch):
    shots = Lakehouse.from_dir(spark, data_root).fact_shot_attempt.where("is_goal = 0")
    X.train_expected_goals(shots, f"{scratch}/none")
    assert {r.expected_goal for r in X.expected_goals(shots.limit(20), f"{scratch}/none").collect()} == {0.0}


def test_pressure_after_face_offs(spark):
    own, other = {"eventOwnerTeamId": 10}, {"eventOwnerTeamId": 20}
    plays = [
        play(1, 1, "FACEOFF", own | {"zoneCode": "O"}, clock="00:10"),
        play(2, 2, "shot-on-goal", own, clock="00:10"),
        play(3, 3, "blocked-shot", other, clock="01:10"),  # blocked by team 20, so shot by team 10
        play(4, 4, "goal", other, clock="01:11"),  # too late for the first face-off
        play(5, 5, "faceoff", other | {"zoneCode": "N"}, clock="01:00"),
        play(6, 6, "missed-shot", {"eventOwnerTeamId": 30}, clock="01:05"),
        play(7, 7, "missed-shot", other, clock="02:00"),
        play(8, 8, "missed-shot", other, clock="01:30", period=2),
        play(9, 9, "faceoff", other | {"zoneCode": "D"}, clock="soon"),
        play(10, 10, "faceoff", own, clock="19:00"),
    ]
    bronze = spark.createDataFrame([(1, "20232024", "u", payload(1, plays), None)], "game_id long, season string, source_url string, raw_json string, ingested_at timestamp")
    events = E.good_events(E.event_batch(bronze))
    found = measures.faceoff_pressure(events, facts.fact_shot_attempt(events)).collect()
    assert {tuple(r) for r in found} == {
        (20232024, 10, "O", 1, 2, 0), (20232024, 20, "D", 1, 0, 2), (20232024, 20, "N", 1, 1, 0), (20232024, 10, "N", 1, 0, 1),
        (20232024, 10, None, 1, 0, 0), (20232024, 20, None, 1, 0, 0),
    }
