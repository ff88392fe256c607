"""Stored jobs that mend earlier loads: corrected KPIs, missing games and an older release's events."""

import json
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F
from rinkframe.plans.jobs import Runner
from rinkframe.plans.lakehouse import Lakehouse
from rinkframe.sources.landed import LandedTables, read_table
from rinkframe.sources.store import TableStore
from tests.payloads import payload, play

SHOT = {"eventOwnerTeamId": 10, "shootingPlayerId": 5, "goalieInNetId": 9, "xCoord": 60, "yCoord": 3, "shotType": "wrist"}
MISS = {"eventOwnerTeamId": 10, "shootingPlayerId": 6, "xCoord": 50, "yCoord": 3, "shotType": "wrist"}
DAY = datetime(2024, 2, 8)


def landed(spark, data_root, games, stored, files):
    """Made-up schedule, bronze payloads and landed files in the place of the given ones."""
    tables = LandedTables.from_dir(spark, data_root)
    listing = [{"id": g, "season": 20232024, "gameType": kind, "gameState": state, "homeTeam": {"id": 10}, "awayTeam": {"id": 20}} for g, kind, state in games]
    week = json.dumps({"gameWeek": [{"date": "2024-02-07", "games": listing}]})
    files = [(f"{g}-{i}", g, "20232024", "new", DAY.replace(day=9 + i), body) for i, (g, body) in enumerate(files)]
    return replace(
        tables,
        schedule_docs=spark.createDataFrame([("w", "20232024", "2024-02-07", DAY, week)], tables.schedule_docs.schema),
        pbp_raw=spark.createDataFrame([(g, "20232024", "old", body, DAY) for g, body in stored], tables.pbp_raw.schema),
        pbp_landing=spark.createDataFrame(files, tables.pbp_landing.select("file_path", "game_id", "season", "source_url", "fetched_at", "raw_json").schema),
    )


def loaded(spark, scratch, name, tables):
    runner = Runner(TableStore(spark, f"{scratch}/{name}", name), tables)
    runner.bootstrap()
    runner.schedule_job()
    runner.ingest_job()
    runner.silver_events_job()
    return runner


def test_a_correction_names_whose_figures_changed(spark, data_root, scratch):
    before = payload(1, [play(1, 1, "shot-on-goal", SHOT), play(2, 2, "missed-shot", MISS)])
    after = payload(1, [play(1, 1, "goal", {**SHOT, "scoringPlayerId": 5}), play(2, 2, "missed-shot", MISS), play(3, 3, "missed-shot", {**MISS, "shotType": "snap"})])
    runner = loaded(spark, scratch, "restated", landed(spark, data_root, [(1, 2, "OFF")], [(1, before)], [(1, after)]))
    runner.gold_jobs()
    rows = {tuple(r) for r in runner.restate_kpis().collect()}
    assert rows == {
        ("kpi_goalie_location_grid", 20232024, "goalie", 9, 0, 0, 1), ("kpi_player_shot_miss_map", 20232024, "player", 6, 1, 0, 0),
    }
    assert runner.store.read("kpi_goalie_location_grid").first().goals == 1
    assert runner.restate_kpis().isEmpty()


def test_missing_games_are_recovered_once(spark, data_root, scratch):
    good, other = payload(1, [play(1, 1, "hit"), play(2, 2, "hit")]), payload(2, [play(1, 1, "hit")])
    empty = payload(3, [play(None, 1, "hit")])
    tables = landed(
        spark, data_root,
        games=[(1, 2, "OFF"), (2, 2, "OFF"), (3, 2, "OFF"), (4, 2, "OFF"), (5, 2, "FUT"), (6, 3, "OFF"), (7, 2, "OFF")],
        stored=[(2, other), (7, "")],
        files=[(1, other), (1, good), (1, good[:40]), (3, empty), (6, good), (7, good)],
    )
    runner = loaded(spark, scratch, "recovered", tables)
    untouched = runner.store.read("events").where("game_id = 2").collect()
    found = {r.game_id: (r.status, r.file_path, r.events) for r in runner.recover_missing_games().collect()}
    assert found == {
        1: ("recovered", "1-1", 2), 3: ("unusable", None, 0), 4: ("no_payload", None, 0), 7: ("recovered", "7-5", 2),
    }
    assert runner.store.read("play_by_play_raw").where("game_id = 7").first().raw_json == good
    assert runner.store.read("events").where("game_id = 2").collect() == untouched
    assert {r.game_id for r in runner.recover_missing_games().collect()} == {3, 4}


def test_events_of_an_older_release_reach_the_reports(spark, data_root, scratch):
    older = read_table(spark, data_root, "old_events")
    runner = Runner(TableStore(spark, f"{scratch}/adopted", "adopted"), LandedTables.from_dir(spark, data_root))
    runner.adopt_events(older)
    runner.bootstrap()
    runner.schedule_job()
    runner.ingest_job()
    runner.silver_events_job()
    events = runner.store.read("events")
    assert events.count() == older.count() + Lakehouse.from_dir(spark, data_root).events.count()
    assert events.where("not event_type_lc <=> lower(event_type)").isEmpty()
    kept = events.join(older.select("game_id").distinct(), "game_id", "left_semi").select(*older.columns)
    assert kept.exceptAll(older).isEmpty() and older.exceptAll(kept).isEmpty()
    runner.gold_jobs()
    first = runner.season_comparison().collect()
    shots = older.where(F.lower("event_type").isin("goal", "shot-on-goal") & F.col("event_owner_team_id").isNotNull())
    assert sum(r.shots_on_goal for r in first if r.season == 20212022) == shots.count() > 0
    runner.adopt_events(older)
    runner.gold_jobs()
    assert sorted(runner.season_comparison().collect()) == sorted(first)
