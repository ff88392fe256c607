"""The log of feed corrections on small made-up versions of games."""

import json
from datetime import datetime, timedelta

from pyspark.sql.types import ArrayType

from rinkframe.operators import change_log
from rinkframe.operators.change_log import changed_fields, event_change_log
from rinkframe.sources.store import payload_batches, write_scratch
from tests.payloads import payload, play

DAY = datetime(2025, 1, 1)
RAW = "game_id long, raw_json string, ingested_at timestamp"
LANDING = "file_path string, game_id long, fetched_at timestamp, raw_json string"


def test_fields_compare_as_json_values():
    old = '{"eventId": 1, "typeCode": 5, "details": {"x": 1.0, "a": [1, {"b": 2, "c": null}], "t": true}, "gone": null}'
    assert changed_fields(old, '{"details":{"t":true,"a":[1.0,{"b":2}],"x":1e0},"typeCode":5,"eventId":1}') == []
    assert changed_fields(old, '{"eventId": 1, "typeCode": "5", "details": {"x": 2, "a": [1, {"b": 2}], "t": 1}, "new": 0}') == [
        "details.t", "details.x", "new", "typeCode",
    ]
    assert changed_fields('{"eventId": 1}', '{"eventId": 1, "details": {}}') == []


def test_changes_between_successive_versions(spark):
    one = [play(1, 1, "hit", {"a": 1}), play(2, 2, "goal", {})]
    two = [play(1, 1, "hit", {"a": 2}), play(3, 3, "hit", {}), play(3, 4, "faceoff", {})]
    at = lambda hour: DAY + timedelta(hours=hour)
    respaced = json.dumps(json.loads(payload(7, two)), indent=1, sort_keys=True)
    # the invalid, the empty and the id-less version are deliberately damaged, made up for the test
    landing = [
        ("b", 7, at(2), payload(7, two)), ("c", 7, at(3), payload(7, two) + "x"), ("d", 7, at(4), payload(7, [])),
        ("e", 7, at(4), payload(7, [play(1, 1, "hit", {}, eventId=None)])), ("f", 7, at(5), respaced),
        ("a", 7, at(5), payload(7, [play(3, 4, "faceoff", {})])), ("x", 8, at(1), payload(8, one)),
    ]
    raw = spark.createDataFrame([(7, payload(7, one), at(1)), (9, payload(9, one), None)], RAW)
    found = event_change_log(raw, spark.createDataFrame(landing, LANDING)).collect()
    assert {(r.game_id, r.file_path, r.event_id, r.change, tuple(r.changed_fields or ())) for r in found} == {
        (7, "b", 1, "changed", ("details.a",)), (7, "b", 2, "removed", ()), (7, "b", 3, "added", ()),
        (7, "a", 1, "removed", ()), (7, "f", 1, "added", ()),
    }
    assert len(found) == 5 and {r.version_time for r in found if r.file_path == "b"} == {at(2)}


def test_of_a_repeated_event_id_the_last_play_counts(spark):
    one = [play(1, 1, "hit", {"a": 1}), play(2, 2, "goal", {}), play(1, 3, "hit", {"a": 2})]
    two = [play(2, 2, "goal", {}), play(1, 3, "hit", {"a": 2})]
    raw = spark.createDataFrame([(7, payload(7, one), DAY)], RAW)
    assert event_change_log(raw, spark.createDataFrame([("b", 7, DAY + timedelta(hours=1), payload(7, two))], LANDING)).isEmpty()


def test_no_stored_row_is_as_large_as_a_payload(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(change_log, "write_scratch", lambda rows: stored.append(rows.schema) or write_scratch(rows))
    raw = spark.createDataFrame([(7, payload(7, [play(1, 1, "hit", {})]), DAY)], RAW)
    event_change_log(raw, spark.createDataFrame([], LANDING)).collect()
    assert stored and not [f.name for schema in stored for f in schema if f.name == "raw_json" or isinstance(f.dataType, ArrayType)]


def test_payloads_are_read_in_small_batches(spark):
    name = "spark.sql.parquet.columnarReaderBatchSize"
    usual = spark.conf.get(name)
    with payload_batches(spark):
        assert int(spark.conf.get(name)) < int(usual)
    assert spark.conf.get(name) == usual
