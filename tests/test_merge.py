from datetime import date, datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from rinkframe.operators.merge import (
    GREATEST,
    SOURCE_UNLESS_NULL,
    advance_ingestion_state,
    distinct_by_key,
    seed_ingestion_state,
    upsert,
)
from pyspark.sql import functions as F

SCHEMA = "k long, a string, b long"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))


def test_upsert_source_wins_and_unmatched_pass(spark):
    t = spark.createDataFrame([(1, "t1", 5), (2, "t2", 6)], SCHEMA)
    s = spark.createDataFrame([(2, None, 9), (3, "s3", 1)], SCHEMA)
    assert rows(upsert(t, s, ["k"])) == [(1, "t1", 5), (2, None, 9), (3, "s3", 1)]


def test_upsert_rules(spark):
    t = spark.createDataFrame([(1, "t1", 5), (2, "t2", 6)], SCHEMA)
    s = spark.createDataFrame([(2, None, 3), (3, "s3", 1)], SCHEMA)
    got = upsert(t, s, ["k"], {"a": SOURCE_UNLESS_NULL, "b": GREATEST})
    assert rows(got) == [(1, "t1", 5), (2, "t2", 6), (3, "s3", 1)]


def test_upsert_null_safe_keys_replace_instead_of_repeat(spark):
    t = spark.createDataFrame([(None, "old", 1)], SCHEMA)
    s = spark.createDataFrame([(None, "new", 2)], SCHEMA)
    assert rows(upsert(t, s, ["k"], null_safe=True)) == [(None, "new", 2)]
    assert len(rows(upsert(t, s, ["k"]))) == 2


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(st.integers(0, 6), st.integers(0, 9), max_size=6),
    st.dictionaries(st.integers(0, 6), st.integers(0, 9), max_size=6),
)
def test_upsert_is_idempotent_and_matches_dict_update(spark, target, source):
    t = spark.createDataFrame([(k, str(v), v) for k, v in target.items()], SCHEMA)
    s = spark.createDataFrame([(k, str(v), v) for k, v in source.items()], SCHEMA)
    once = upsert(t, s, ["k"])
    expected = dict(target)
    expected.update(source)
    assert rows(once) == sorted((k, str(v), v) for k, v in expected.items())
    assert rows(upsert(once, s, ["k"])) == rows(once)


def test_distinct_by_key_keeps_greatest_order(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (1, "c", 2), (None, "n", 1), (None, "m", 2)], SCHEMA)
    got = distinct_by_key(df, ["k"], [F.col("b")])
    assert rows(got) == [(None, "m", 2), (1, "b", 3)]  # NULL sorts first in rows()
    assert rows(distinct_by_key(df, ["k"], [F.col("b")], drop_null_keys=True)) == [(1, "b", 3)]


def test_ingestion_state_seed_and_advance(spark):
    now = datetime(2025, 2, 1, 23, 30, tzinfo=timezone.utc)
    state = spark.createDataFrame(
        [("pbp_ingest", date(2025, 1, 31), datetime(2025, 1, 31, tzinfo=timezone.utc))],
        "pipeline_name string, last_success_date date, updated_at timestamp",
    )
    seeded = seed_ingestion_state(state, "schedule_ingest", date(2024, 10, 1), now)
    assert seed_ingestion_state(seeded, "schedule_ingest", date(2024, 10, 1), now).count() == 2
    assert seed_ingestion_state(seeded, "Schedule_Ingest", date(2024, 10, 1), now).count() == 3
    advanced = {r.pipeline_name: r for r in advance_ingestion_state(seeded, "pbp_ingest", now).collect()}
    assert advanced["pbp_ingest"].last_success_date == date(2025, 2, 1)
    assert advanced["schedule_ingest"].last_success_date == date(2024, 10, 1)
    assert advance_ingestion_state(state, "missing", now).count() == 1
