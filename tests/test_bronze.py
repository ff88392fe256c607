import json
from datetime import date, datetime, timezone

from rinkframe.operators import bronze, schedule
from rinkframe.operators.profile import payload_field_coverage

NOW = datetime(2025, 4, 21, tzinfo=timezone.utc)
DOCS = "file_path string, season string, source_date string, fetched_at timestamp, raw_json string"
LANDING = "file_path string, game_id long, season string, source_url string, fetched_at timestamp, raw_json string"
RAW = "game_id long, season string, source_url string, raw_json string, ingested_at timestamp"


def game(gid, game_type=2, start="2024-10-10T23:00:00Z", home="AAA", away="BBB"):
    g = {"id": gid, "gameType": game_type, "homeTeam": {"id": 1, "abbrev": home},
         "awayTeam": {"id": 2, "abbrev": away}}
    if start is not None:
        g["startTimeUTC"] = start
    return g


def schedule_doc(days):
    return json.dumps({"gameWeek": days}, indent=2)


def test_schedule_keeps_every_regular_listing_and_skips_bad_files(spark):
    t = datetime(2024, 10, 1, tzinfo=timezone.utc)
    docs = spark.createDataFrame([
        ("a.json", "20242025", "2024-10-10", t, schedule_doc([
            {"date": "2024-10-10", "games": [game(1), game(2, game_type=1), game(3, game_type=3)]},
            {"date": "2024-10-11", "games": []},
            {"date": "2024-10-12"},
            {"date": "not-a-date", "games": [game(4, start=None)]},
        ])),
        # a second file listing game 1 again, and a truncated file (made up for the test)
        ("b.json", "20242025", "2024-10-09", t, schedule_doc([{"date": "2024-10-10", "games": [game(1)]}])),
        ("c.json", "20242025", "2024-10-16", t, '{"gameWeek": [{"date": "2024-10-16", "games": ['),
    ], DOCS)
    rows = schedule.load_schedule(docs, NOW).collect()
    assert sorted(r.game_id for r in rows) == [1, 1, 4]
    odd = [r for r in rows if r.game_id == 4][0]
    assert (odd.game_date, odd.start_time_utc) == (None, None)
    summary = schedule.schedule_summary(schedule.load_schedule(docs, NOW)).collect()[0]
    assert (summary.row_count, summary.first_game_date, summary.last_game_date) == (3, date(2024, 10, 10), date(2024, 10, 10))


def test_pending_and_newest_landed_file(spark):
    sched = spark.createDataFrame(
        [(10, "20242025"), (10, "20242025"), (11, "20242025"), (12, "20242025")], "game_id long, season string")
    raw = spark.createDataFrame([(12, "20242025", "u", "{}", None)], RAW)
    pending = bronze.pending_games(sched, raw)
    assert sorted((r.season, r.game_id) for r in pending.collect()) == [("20242025", 10), ("20242025", 11)]
    t1, t2 = datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 1, 2, tzinfo=timezone.utc)
    landing = spark.createDataFrame([
        ("p/10/a", 10, "20242025", "u", t1, "old"),
        ("p/10/b", 10, "20242025", "u", t2, "new-b"),
        ("p/10/c", 10, "20242025", "u", t2, "new-c"),  # same time: the greater path wins
        ("p/10/x", 10, "20232024", "u", t2, "other season"),
        ("p/12/a", 12, "20242025", "u", t2, "loaded game"),
    ], LANDING)
    got = bronze.newest_landed_payloads(landing, pending).collect()
    assert [(r.game_id, r.raw_json, r.ingested_at) for r in got] == [(10, "new-c", t2.replace(tzinfo=None))]
    merged = bronze.upsert_payloads(raw, bronze.newest_landed_payloads(landing, pending))
    assert sorted(r.game_id for r in merged.collect()) == [10, 12]


def test_roster_coverage_counts_invalid_bodies_as_absent(spark):
    # made-up bodies: a roster, an empty roster, none, a JSON null, broken text
    raw = spark.createDataFrame([
        (1, "s", "u", '{"rosterSpots": [{"playerId": 1}]}', None),
        (2, "s", "u", '{"rosterSpots": []}', None),
        (3, "s", "u", '{"plays": []}', None),
        (4, "s", "u", '{"rosterSpots": null}', None),
        (5, "s", "u", '{"rosterSpots": [', None),
    ], RAW)
    got = {r.has_roster_spots: r.payloads for r in payload_field_coverage(raw).collect()}
    assert got == {True: 2, False: 3}
