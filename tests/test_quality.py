from datetime import datetime, timezone

from pyspark.sql import functions as F

from rinkframe.operators import quality
from rinkframe.plans.lakehouse import Lakehouse

RUN = datetime(2025, 4, 21, tzinfo=timezone.utc)


def test_full_suite_has_47_rows_and_trips_on_planted_defects(spark, data_root):
    lh = Lakehouse.from_dir(spark, data_root)
    facts = dict(lh.facts)
    shots = facts["fact_shot_attempt"]
    # plant: one duplicated key, one bad zone, one out-of-bounds x, one NULL ingested_at
    first = shots.orderBy("game_id", "event_id").limit(1)
    planted = first.withColumns({"zone_code": F.lit("Q"), "x": F.lit(150), "ingested_at": F.lit(None).cast("timestamp")})
    facts["fact_shot_attempt"] = shots.unionByName(planted)
    kpis = dict(lh.kpis)
    kpis["kpi_blocks_vs_sog"] = None
    res = {(r.table_name, r.test_name): r for r in quality.dq_results(facts, kpis, lh.events, RUN).collect()}
    assert len(res) == 47
    shot = lambda t: res[("fact_shot_attempt", t)]
    assert shot("pk_unique_season_game_id_event_id").fail_count == 1
    assert shot("pk_unique_season_game_id_event_id").status == "FAIL"
    assert shot("rowcount_matches_silver_filtered").fail_count == 1
    assert shot("domain_zone_code").fail_count >= 1 and shot("domain_zone_code").status == "WARN"
    assert shot("xy_bounds_check").fail_count >= 1
    assert shot("ingested_at_not_null").fail_count == 1
    assert res[("kpi_blocks_vs_sog", "table_exists")].status == "FAIL"
    assert res[("fact_hit", "pk_unique_season_game_id_event_id")].status == "PASS"
    samples = quality.failure_samples(facts, RUN)
    dup = samples.where("test_name = 'pk_unique_season_game_id_event_id'").collect()
    assert len(dup) == 2 and dup[0].sample_str.startswith("{") and ", null" in dup[0].sample_str
    assert samples.groupBy("table_name", "test_name").count().where("count > 50").count() == 0
    report = quality.dq_run_report(quality.dq_results(facts, kpis, lh.events, RUN), RUN).collect()
    assert [r.position for r in report] == list(range(1, 48))
    assert [r.status for r in report][:1] == ["WARN"] and report[-1].status == "FAIL"


def test_duplicate_rows_ignore_null_keys(spark):
    df = spark.createDataFrame(
        [(1, 1, 1, 1, "a"), (1, 1, 1, 2, "a"), (None, 1, 1, 1, "a"), (None, 1, 1, 1, "a"), (1, 1, 2, 1, "a")],
        "season long, game_id long, event_id int, sort_order int, event_type string",
    )
    got = quality.fact_duplicate_keys(df).collect()
    assert sorted((r.event_id, r.sort_order, r.copies) for r in got) == [(1, 1, 2), (1, 2, 2)]


def test_samples_of_the_uniqueness_check_group_null_keys(spark):
    fact = spark.createDataFrame(
        [(None, 1, 1, 1, "hit", 10, 10, 20, "1551", 7, 7, 0, 0, "O", 0, 0, "u", None)] * 2,
        "season long, game_id long, event_id int, sort_order int, event_type string, type_code int, "
        "event_owner_team_id long, home_team_id long, situation_code string, hitter_player_id long, "
        "hittee_player_id long, x int, y int, zone_code string, home_score int, away_score int, "
        "source_url string, ingested_at timestamp",
    )
    got = quality.failure_samples({"fact_hit": fact}, RUN).where(f"test_name = '{quality.PK_TEST}'")
    assert got.count() == 2
    assert quality.fact_duplicate_keys(fact).count() == 0
