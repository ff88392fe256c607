"""Runs that fail after any write and are started again end like runs that did not fail."""

from datetime import datetime, timezone

import pytest

from rinkframe.operators.events import event_batch, good_events
from rinkframe.plans.jobs import STAGES, Runner
from rinkframe.plans.lakehouse import Lakehouse
from rinkframe.sources.landed import LandedTables
from rinkframe.sources.store import TableStore
from rinkframe.streaming.payload_stream import PayloadStream


class Outage(RuntimeError):
    pass


def test_a_run_that_fails_at_every_step_ends_complete(spark, data_root, scratch):
    landed, failed = LandedTables.from_dir(spark, data_root), []

    def fail_once(step):
        if step not in failed:
            failed.append(step)
            raise Outage(step)

    store = TableStore(spark, f"{scratch}/failing", "failing_test")
    while True:
        # each start is a later one with a clock of its own
        runner = Runner(store, landed, now=datetime(2025, 4, 21, 6, len(failed), tzinfo=timezone.utc), reached=fail_once)
        try:
            results = runner.full_refresh()
            break
        except Outage:
            continue
    assert len(failed) == 8 and results.count() == 47
    lazy = Lakehouse(landed)
    expected = {"schedule_games": lazy.schedule_games, "play_by_play_raw": lazy.bronze, "events": lazy.events,
                "player_game_roster": lazy.roster, "players": lazy.players}
    assert {t: store.read(t).count() for t in expected} == {t: df.count() for t, df in expected.items()}
    report = {r.stage: r for r in runner.stage_report().collect()}
    assert list(report) and set(report) == set(STAGES) and report["fact_hit"].starts == 1
    assert report["silver_events_load"].starts == 2


@pytest.mark.parametrize("broken", ["play_by_play_raw", "events"])
def test_an_interrupted_stream_start_is_completed(spark, data_root, scratch, monkeypatch, broken):
    model = Lakehouse.from_dir(spark, data_root)
    stream = PayloadStream(TableStore(spark, f"{scratch}/{broken}", f"start_{broken}"), model.schedule_games)
    append = stream.store.append

    def fail_after(rows, table):
        append(rows, table)
        if table == broken:
            raise Outage(table)

    monkeypatch.setattr(stream.store, "append", fail_after)
    with pytest.raises(Outage):
        stream.start(model.landed.pbp_raw, model.landed.ingestion_state)
    monkeypatch.undo()
    stream.start(model.landed.pbp_raw, model.landed.ingestion_state)
    assert stream.bronze().count() == model.landed.pbp_raw.count()
    events, parsed = stream.events(), good_events(event_batch(model.landed.pbp_raw))
    assert events.exceptAll(parsed).isEmpty() and parsed.exceptAll(events).isEmpty()
    assert not stream.store.read("ingestion_state").isEmpty()
