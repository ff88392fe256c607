from datetime import datetime, timezone

from pyspark.sql import functions as F

from rinkframe.plans.jobs import Runner, upgrade_events_table
from rinkframe.plans.lakehouse import Lakehouse
from rinkframe.sources.landed import LandedTables, table_path
from rinkframe.sources.schemas import EVENT_COLUMNS
from rinkframe.sources.store import TableStore, season_first
from rinkframe.streaming.payload_stream import PayloadStream


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def rounded(df, places=9):
    """Doubles rounded, since sums of doubles depend on the order rows are added."""
    return df.select(*[F.round(c, places).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])


def test_full_refresh_matches_the_lazy_model_and_reruns_change_nothing(spark, data_root, scratch):
    store = TableStore(spark, f"{scratch}/store", "jobs_test")
    runner = Runner(store, LandedTables.from_dir(spark, data_root))
    first = {(r.table_name, r.test_name): (r.status, r.fail_count, r.total_count) for r in runner.full_refresh().collect()}
    lh = Lakehouse.from_dir(spark, data_root)
    assert same(store.read("events").select(*EVENT_COLUMNS), lh.events)
    assert same(store.read("play_by_play_raw").select(*lh.bronze.columns), lh.bronze)
    assert same(store.read("players"), lh.players)
    k1 = store.read("kpi_goalie_location_grid")
    assert same(k1, lh.kpi_goalie_location_grid.select(*k1.columns))
    assert spark.table(store.name("shots_slice")).count() == lh.fact_shot_attempt.count()
    from rinkframe.operators import views

    pairs = {
        "v_fact_shot_attempt": views.v_fact_shot_attempt(store.read("fact_shot_attempt")),
        "v_fact_penalty": views.v_fact_penalty(store.read("fact_penalty")),
        "v_fact_hit": views.v_fact_hit(store.read("fact_hit")),
        "v_goalie_location_grid": views.v_goalie_location_grid(store.read("kpi_goalie_location_grid")),
        "v_goalie_location_grid_league": views.v_goalie_location_grid_league(store.read("kpi_goalie_location_grid")),
        "v_penalties_taken_drawn": views.v_penalties_taken_drawn(store.read("kpi_penalties_taken_drawn")),
        "v_blocks_vs_sog": views.v_blocks_vs_sog(store.read("kpi_blocks_vs_sog")),
        "v_player_shot_miss_map": views.v_player_shot_miss_map(store.read("kpi_player_shot_miss_map")),
        "v_hits_60_by_state": views.v_hits_60_by_state(store.read("kpi_hits_60_by_state")),
    }
    for name, expected in pairs.items():
        registered = spark.table(store.name(name))
        assert registered.columns == season_first(expected.columns), name
        assert same(registered, expected.select(*registered.columns)), name
    before = {t: store.read(t).count() for t in ("play_by_play_raw", "events", "player_game_roster", "players")}
    second = runner.full_refresh(datetime(2025, 4, 22, tzinfo=timezone.utc)).collect()
    assert {(r.table_name, r.test_name): (r.status, r.fail_count, r.total_count) for r in second} == first
    assert {t: store.read(t).count() for t in before} == before
    assert same(store.read("events").select(*EVENT_COLUMNS), lh.events)


def test_upgrade_adds_event_type_lc_once(spark, data_root, scratch):
    store = TableStore(spark, f"{scratch}/older", "older_test")
    older = Lakehouse.from_dir(spark, data_root).events.drop("event_type_lc")
    store.replace(older, "events", partition_by=("season",))
    assert upgrade_events_table(store) == ["event_type_lc"]
    assert upgrade_events_table(store) == []
    table = store.read("events")
    assert table.where(F.col("event_type_lc").isNotNull()).count() == 0
    assert same(table.drop("event_type_lc").select(*older.columns), older)


def test_stream_restart_and_batch_boundaries(spark, data_root, scratch):
    lh = Lakehouse.from_dir(spark, data_root)
    landing = table_path(data_root, "pbp_landing")
    results = []
    for label in ("a", "b"):
        stream = PayloadStream(TableStore(spark, f"{scratch}/{label}/tables", f"stream_{label}"), lh.schedule_games)
        stream.start(lh.landed.pbp_raw, lh.landed.ingestion_state)
        stream.run(landing, f"{scratch}/{label}/checkpoint")
        results.append(stream.events())
        if label == "a":
            n = stream.events().count()
            stream.run(landing, f"{scratch}/{label}/checkpoint")  # restart: nothing left to read
            assert stream.events().count() == n
    assert same(results[0], results[1])
    # every event shows its newest version
    newest = lh.latest_event_versions
    joined = results[0].join(newest, ["game_id", "event_id"])
    assert joined.where(F.col("ingested_at") != F.col("version_time")).count() == 0


def test_reprocess_applies_corrections_like_the_lazy_plan(spark, data_root, scratch):
    store = TableStore(spark, f"{scratch}/reprocess", "reprocess_test")
    runner = Runner(store, LandedTables.from_dir(spark, data_root))
    runner.full_refresh()
    runner.ingest_job(reprocess=True)
    runner.silver_events_job(reprocess=True)
    runner.silver_roster_job(reprocess=True)
    lh = Lakehouse.from_dir(spark, data_root)
    assert same(store.read("play_by_play_raw").select(*lh.reprocessed_bronze.columns), lh.reprocessed_bronze)
    assert same(store.read("events").select(*EVENT_COLUMNS), lh.reprocessed_events)
    roster = store.read("player_game_roster")
    assert roster.groupBy("game_id", "player_id").count().where("count > 1").isEmpty()


def test_stream_result_does_not_depend_on_batch_boundaries(spark, data_root, scratch):
    lh = Lakehouse.from_dir(spark, data_root)
    # the landed rows split over several files, newest first, so later batches carry older files
    landing = f"{scratch}/landing"
    rows = lh.landed.pbp_landing
    rows.repartition(6, "file_path").sortWithinPartitions(F.col("fetched_at").desc()).write.parquet(landing)
    results = {}
    for label, per_trigger in (("one", 1), ("all", None)):
        stream = PayloadStream(TableStore(spark, f"{scratch}/{label}/tables", f"bounds_{label}"), lh.schedule_games)
        stream.start(lh.landed.pbp_raw, lh.landed.ingestion_state)
        stream.run(landing, f"{scratch}/{label}/checkpoint", max_files_per_trigger=per_trigger)
        results[label] = stream.events()
    assert same(results["one"], results["all"])


def test_reports_over_the_store_match_the_lazy_model(spark, data_root, scratch):
    from rinkframe.plans import reports
    from rinkframe.plans.stored import StoredLakehouse

    store = TableStore(spark, f"{scratch}/stored", "stored_test")
    landed = LandedTables.from_dir(spark, data_root)
    Runner(store, landed).full_refresh()
    for name in ("kpi_goalie_location_grid", "goalie_cells_vs_league", "hits_60_league_rank",
                 "penalty_cross_filter", "dim_team", "top_players_by_games", "dq_run"):
        lazy = getattr(reports, name)(spark, data_root)
        with reports.using_model(StoredLakehouse(store, landed)):
            stored = getattr(reports, name)(spark, data_root)
        assert same(rounded(stored.select(*lazy.columns)), rounded(lazy)), name
