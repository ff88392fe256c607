"""The payload stream on small made-up games: late files, repeated batches and compaction."""

from datetime import datetime, timedelta, timezone

import pytest

from rinkframe.sources.store import TableStore
from rinkframe.streaming.payload_stream import PayloadStream
from tests.payloads import payload, play

DAY = datetime(2025, 1, 1, tzinfo=timezone.utc)
RAW = "game_id long, season string, source_url string, raw_json string, ingested_at timestamp"
LANDING = "file_path string, game_id long, season string, source_url string, fetched_at timestamp, raw_json string"
STATE = "pipeline_name string, last_success_date date, updated_at timestamp"


def body(game, **types):
    """A game whose events 1, 2, ... have the given types, in order."""
    return payload(game, [play(i, i, kind.replace("_", "-"), {}) for i, kind in enumerate(types.values(), 1)])


def landed(spark, *files):
    rows = [(f"f{game}-{hour}", game, "20242025", "u", DAY + timedelta(hours=hour), text) for game, hour, text in files]
    return spark.createDataFrame(rows, LANDING)


@pytest.fixture()
def stream(spark, scratch):
    games = spark.createDataFrame([("20242025", g) for g in (1001, 1002, 2001)], "season string, game_id long")
    stream = PayloadStream(TableStore(spark, f"{scratch}/tables", f"stream_{scratch[-6:].lower().replace('-', '_')}"), games)
    raw = spark.createDataFrame([(1001, "20242025", "u", body(1001, a="hit", b="faceoff"), None), (2001, "20242025", "u", body(2001, a="hit"), None)], RAW)
    stream.start(raw, spark.createDataFrame([("pbp_ingest", DAY.date(), DAY)], STATE))
    return stream


def types(stream):
    return {(r.game_id, r.event_id): r.event_type for r in stream.events().collect()}


def data_files(stream):
    return {f for t in ("events", "play_by_play_raw") for f in stream.store.read(t).inputFiles()}


def test_a_late_file_rewrites_nothing_and_changes_no_newer_event(spark, stream):
    stream.apply_batch(landed(spark, (1001, 5, body(1001, a="goal")), (9, 5, body(9, a="hit"))), 0)
    before, known = data_files(stream), types(stream)
    assert known == {(1001, 1): "goal", (1001, 2): "faceoff", (2001, 1): "hit"}
    stream.apply_batch(landed(spark, (1001, 3, body(1001, a="giveaway", b="takeaway", c="hit"))), 1)
    assert before < data_files(stream)
    assert types(stream) == known | {(1001, 2): "takeaway", (1001, 3): "hit"}
    assert {r.game_id: r.raw_json for r in stream.bronze().collect()}[1001] == body(1001, a="goal")


def test_a_repeated_batch_counts_once(spark, stream):
    files = landed(spark, (1002, 5, body(1002, a="hit", b="goal")))
    stream.apply_batch(files, 0)
    stream.apply_batch(files, 0)
    assert stream.events().where("game_id = 1002").count() == 2 and stream.bronze().where("game_id = 1002").count() == 1


def test_compaction_rewrites_only_crowded_blocks(spark, stream):
    assert stream.compact() == {"play_by_play_raw": 0, "events": 0, "events_bad_records": 0}
    for hour in range(4):
        stream.apply_batch(landed(spark, (1001, hour, body(1001, a="hit", b="goal"))), hour)
    bronze, events, untouched = stream.bronze().collect(), types(stream), {f for f in data_files(stream) if "game_block=2" in f}
    assert stream.compact() == {"play_by_play_raw": 1, "events": 1, "events_bad_records": 0}
    assert types(stream) == events and stream.bronze().collect() == bronze
    assert stream.store.read("events").count() == 3 and untouched < data_files(stream)
