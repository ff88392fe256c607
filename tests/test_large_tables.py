"""Payloads and events are the large tables: what the jobs look up in them must not shuffle or store them again.

Spark knows no size of rows made in a session, so it never takes them for a small table.
"""

from datetime import datetime

from rinkframe.functions.documents import with_followed
from rinkframe.operators import quality
from rinkframe.plans import jobs
from rinkframe.plans.jobs import Runner
from rinkframe.plans.lakehouse import Lakehouse
from rinkframe.sources.landed import LandedTables
from rinkframe.sources.schemas import INGESTION_STATE
from rinkframe.sources.store import TableStore, write_scratch
from tests.payloads import payload, play

DAY = datetime(2025, 1, 1)
# a made-up week with two games
WEEK = '{"gameWeek": [{"date": "2025-01-01", "games": [{"id": 7, "gameType": 2}, {"id": 8, "gameType": 2}]}]}'


def landed_tables(spark):
    old, new = payload(7, [play(1, 1, "hit", {})]), payload(8, [play(1, 1, "hit", {}), play(None, 2, "hit", {})])
    return LandedTables(
        spark, spark.createDataFrame([], "team_id long"), spark.createDataFrame([], INGESTION_STATE),
        spark.createDataFrame([("20242025", "2025-01-01", WEEK)], "season string, source_date string, raw_json string"),
        spark.createDataFrame([(7, "20242025", "u", old, DAY)], "game_id long, season string, source_url string, raw_json string, ingested_at timestamp"),
        spark.createDataFrame([("f", 8, "20242025", "u", DAY, new)], "file_path string, game_id long, season string, source_url string, fetched_at timestamp, raw_json string"),
    )


def shuffles_for_a_join(rows):
    return "SortMergeJoin" in rows._jdf.queryExecution().sparkPlan().toString()


def test_corrected_payloads_are_not_shuffled(spark):
    model = Lakehouse(landed_tables(spark), reuse=True)
    assert not shuffles_for_a_join(model.reprocessed_bronze) and not shuffles_for_a_join(model.bronze)
    assert {r.game_id for r in model.reprocessed_bronze.collect()} == {7, 8}


def test_a_first_load_stores_events_once(spark, scratch, monkeypatch):
    stored = []
    monkeypatch.setattr(jobs, "write_scratch", lambda rows: stored.append(rows.columns) or write_scratch(rows))
    runner = Runner(TableStore(spark, f"{scratch}/store", "stored_once"), landed_tables(spark))
    runner.bootstrap()
    runner.schedule_job()
    runner.ingest_job()
    runner.silver_events_job()
    assert runner.store.read("events").count() == 2 and runner.store.read("events_bad_records").count() == 1
    assert stored and not [columns for columns in stored if "event_type_lc" in columns]


def test_games_to_load_are_found_without_a_shuffle_of_payloads(spark, scratch, monkeypatch):
    runner = Runner(TableStore(spark, f"{scratch}/store", "not_shuffled"), landed_tables(spark))
    read = {"play_by_play_raw": runner.landed.pbp_raw, "events": spark.createDataFrame([(8,)], "game_id long")}
    monkeypatch.setattr(runner.store, "read", read.get)
    assert not shuffles_for_a_join(runner._payloads("events")) and runner._payloads("events").count() == 1


def test_touched_partitions_are_found_without_a_shuffle(spark, scratch):
    store = TableStore(spark, f"{scratch}/store", "touched_once")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "season long, name string")
    store.replace(rows, "names", partition_by=("season",))
    touched = store.touched("names", rows.where("season is null or season = 2"))
    assert not shuffles_for_a_join(touched) and {r.name for r in touched.collect()} == {"b", "c"}


def test_repeated_keys_are_sampled_without_a_shuffle_of_the_table(spark):
    rows = spark.createDataFrame([(1, 1, 1, "x"), (1, 1, 1, "y"), (None, 2, 2, "z")], "season long, game_id long, event_id int, name string")
    found = quality.duplicate_key_rows(rows, null_groups=True)
    assert not shuffles_for_a_join(found) and {r.name for r in found.collect()} == {"x", "y"}


def test_places_whose_id_comes_again(spark):
    rows = spark.createDataFrame([(1, [5, 6, 5, 7, 6, 5]), (2, [1, 2]), (3, []), (4, None)], "n int, ids array<long>")
    assert {r.n: r.followed for r in with_followed(rows, "ids").collect()} == {1: [0, 1, 2], 2: [], 3: [], 4: []}
