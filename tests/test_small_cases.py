"""Results worked out by hand for small made-up games, damaged ones included."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from rinkframe.operators import dimensions, events as E, measures, profile, quality, roster as R, schedule
from tests.payloads import payload, play

NOW = datetime(2025, 4, 21, tzinfo=timezone.utc)
BRONZE = "game_id long, season string, source_url string, raw_json string, ingested_at timestamp"


def bronze(spark, docs):
    return spark.createDataFrame([(g, "20232024", f"u{g}", text, NOW) for g, text in docs], BRONZE)


def spot(player, team=10, first="A", last="B", position="C"):
    return {"teamId": team, "playerId": player, "firstName": first, "lastName": last, "sweaterNumber": 9, "positionCode": position}


def test_one_bad_item_costs_only_itself(spark):
    # deliberately damaged arrays, made up for the test
    plays = payload(1, [play(1, 1, "hit", {"eventOwnerTeamId": 10}), 5, play(2, 2, "hit", {}, typeCode="x"), play(3, 3, "hit", {})])
    found = E.payload_plays(bronze(spark, [(1, plays)])).orderBy("play_index").collect()
    assert [(r.play_index, r.event_id, r.type_code) for r in found] == [(0, 1, 500), (1, None, None), (2, 2, None), (3, 3, 500)]
    roster = payload(1, [], roster=[spot(1), 5, spot(2)])
    assert [r.player_id for r in R.roster_names(bronze(spark, [(1, roster)])).orderBy("spot_index").collect()] == [1, None, 2]


def test_text_after_the_document_makes_it_invalid(spark):
    good = payload(1, [play(1, 1, "hit", {})], roster=[spot(1)])
    # deliberately damaged bodies, made up for the test
    after = [" xx", " {}", " xx}", "," + good, "] }", ",0] }", ',"a":{}', "}"]
    docs = bronze(spark, [(1, good + " \n"), *[(i, good + text) for i, text in enumerate(after, 2)]])
    only_first = {1: 1} | dict.fromkeys(range(2, 10))
    assert {r.game_id: r.event_id for r in E.payload_plays(docs).collect()} == only_first
    assert {r.game_id: r.player_id for r in R.parse_roster_spots(docs).collect()} == only_first
    assert {r.has_roster_spots: r.payloads for r in profile.payload_field_coverage(docs).collect()} == {True: 1, False: 8}
    week = '{"gameWeek": [{"date": "2025-01-01", "games": [{"id": 7, "gameType": 2}]}]}'
    files = spark.createDataFrame([("20242025", "2025-01-01", week + text) for text in ["\n", *after]], "season string, source_date string, raw_json string")
    assert [r.game_id for r in schedule.load_schedule(files, NOW).collect()] == [7]


def test_a_name_sent_as_text_stays_as_sent(spark):
    names = ['{"default":"Z"}', {"default": "Z", "cs": "Ž"}, {"cs": "Ž"}, " Z "]
    text = payload(1, [], roster=[spot(i, first=name) for i, name in enumerate(names)])
    found = R.roster_names(bronze(spark, [(1, text)])).orderBy("player_id").collect()
    assert [r.first_name for r in found] == ['{"default":"Z"}', "Z", '{"cs":"Ž"}', " Z "]


@pytest.fixture(scope="module")
def roster(spark):
    days = [date(2024, 1, d) for d in range(1, 7)]
    rows = [(1, 10, 5, days[0]), (2, 10, 5, days[1]), (3, 10, 6, days[2]), (4, 10, 5, days[3]), (5, 11, 6, days[4]), (0, 11, 6, None)]
    return spark.createDataFrame(rows, "game_id long, player_id long, team_id long, game_date date").withColumn("season", F.lit(20232024).cast("long"))


def test_team_stints_and_current_team(roster):
    found = sorted(tuple(r) for r in R.player_team_stints(roster).collect())
    assert found == [
        (10, 1, 5, date(2024, 1, 1), date(2024, 1, 3), 2), (10, 2, 6, date(2024, 1, 3), date(2024, 1, 4), 1),
        (10, 3, 5, date(2024, 1, 4), None, 1), (11, 1, 6, None, None, 2),
    ]
    assert {r.player_id: r.team_id for r in R.player_current_team(roster).collect()} == {10: 5, 11: 6}


def test_games_played_and_roster_size(roster):
    assert {(r.player_id, r.team_id): r.games for r in R.games_played(roster).collect()} == {(10, 5): 3, (10, 6): 1, (11, 6): 2}
    assert R.avg_roster_size(roster).first()[0] == 1.0


def test_full_names(spark):
    rows = [(1, "A", "B"), (2, None, "B"), (3, None, None)]
    players = spark.createDataFrame(rows, "player_id long, first_name string, last_name string")
    players = players.selectExpr("*", "'C' position_code", "'h' headshot_url", "20232024L last_seen_season")
    assert {r.player_id: r.full_name for r in dimensions.dim_player(players).collect()} == {1: "A B", 2: "B", 3: None}


FACT = "season long, game_id long, event_id int, event_owner_team_id long, home_team_id long, away_team_id long, period_number int, period_type string, time_in_period string"


def test_goals_during_penalties(spark):
    head = (20232024, 1)
    penalties = [
        (*head, 1, 10, 10, 20, 1, "REG", "19:00", 2),  # until 01:00 of the second period
        (*head, 2, 10, 10, 20, 2, "REG", "05:00", 2), (*head, 3, 20, 10, 20, 2, "REG", "bad", 2), (*head, 4, 20, 10, 20, 2, "REG", "06:00", 0),
    ]
    goals = [(*head, 11, 20, 10, 20, 1, "REG", "19:00"), (*head, 12, 20, 10, 20, 2, "REG", "01:00"), (*head, 13, 10, 10, 20, 2, "REG", "06:59")]
    found = measures.penalty_kill_outcomes(
        spark.createDataFrame(penalties, FACT + ", penalty_minutes int"), spark.createDataFrame(goals, FACT).withColumn("is_goal", F.lit(1))
    )
    assert [tuple(r) for r in found.collect()] == [(20232024, 10, 2, 1, 1, 1)]


def test_final_scores_against_recorded_goals(spark):
    def final(home, away, ended="REG", state="OFF"):
        return (
            f'{{"gameState":"{state}","homeTeam":{{"id":10,"score":{home}}},"awayTeam":{{"id":20,"score":{away}}},'
            f'"periodDescriptor":{{"periodType":"{ended}"}}}}'
        )

    games = bronze(spark, [(1, final(1, 0)), (2, final(2, 1, "SO")), (3, final(1, 1)), (4, final(0, 0, state="LIVE")), (5, "<html>")])
    goals = [(20232024, g, i, team, 10, 20, 1, kind, "01:00") for i, (g, team, kind) in enumerate(
        [(1, 10, "REG"), (2, 10, "REG"), (2, 20, "REG"), (2, 10, "SO"), (3, 10, "REG"), (3, None, "REG")]
    )]
    found = quality.final_score_audit(games, spark.createDataFrame(goals, FACT).withColumn("is_goal", F.lit(1))).collect()
    assert {r.game_id: (r.home_goals, r.away_goals, r.matches) for r in found} == {1: (1, 0, True), 2: (2, 1, True), 3: (1, 0, False)}
