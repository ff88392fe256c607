from datetime import datetime, timezone

from rinkframe.operators import roster as R
from rinkframe.sources.schemas import PLAYERS
from tests.payloads import payload

NOW = datetime(2025, 4, 21, tzinfo=timezone.utc)
BRONZE = "game_id long, season string, source_url string, raw_json string, ingested_at timestamp"


def spot(pid, first, last, team=10, pos="C", **extra):
    s = {"teamId": team, "playerId": pid, "firstName": first, "lastName": last, "sweaterNumber": 9,
         "positionCode": pos, "headshot": f"h{pid}"}
    s.update(extra)
    return {k: v for k, v in s.items() if v is not None}


def bronze(spark, docs, when=datetime(2025, 1, 1, tzinfo=timezone.utc)):
    return spark.createDataFrame([(g, "20232024", "u", d, when) for g, d in docs], BRONZE)


def test_names_and_validity(spark):
    doc = payload(1, [], roster=[
        spot(1, "Ann", {"default": "Öberg", "cs": "Oberg"}),
        spot(2, {"fr": "Anne"}, "Lee"),
        spot(3, "", "Empty"),
        spot(4, " ", "Blank"),
        spot(5, "No", "Position", pos=None),
        spot(None, "No", "Id"),
        spot(6, "First", "Copy"),
        spot(6, "Second", "Copy"),
    ])
    b = bronze(spark, [(1, doc), (2, "not json")])  # the second body is made-up broken text
    names = {r.spot_index: (r.first_name, r.last_name) for r in R.roster_names(b).collect()}
    assert names[0] == ("Ann", "Öberg")
    assert names[1] == ('{"fr":"Anne"}', "Lee")
    batch = R.roster_batch(b)
    valid = {r.player_id: r for r in R.roster_rows(batch, NOW).collect()}
    assert sorted(valid) == [1, 2, 4, 6]
    bad = {(r.game_id, r.player_id): r.dq_errors for r in R.quarantined_roster(batch, NOW).collect()}
    assert bad[(1, 3)] == ["missing_first_name"]
    assert bad[(1, 5)] == ["missing_position_code"]
    assert bad[(1, None)] == ["missing_player_id"]
    assert bad[(2, None)][:3] == ["missing_team_id", "missing_player_id", "missing_position_code"]


def test_player_upsert_two_batches(spark):
    first = bronze(spark, [(1, payload(1, [], roster=[spot(7, "Eric", "Öst")], game_date="2024-03-01"))])
    second = bronze(spark, [(2, payload(2, [], roster=[spot(7, "Eric", "Ost", headshot=None)], game_date="2024-01-01"))],
                    when=None)
    empty = spark.createDataFrame([], PLAYERS)
    t = R.upsert_players(empty, R.player_batch(R.valid_roster(R.roster_batch(first), NOW)))
    t = R.upsert_players(t, R.player_batch(R.valid_roster(R.roster_batch(second), NOW)))
    row = t.collect()[0]
    assert (row.last_name, row.headshot_url) == ("Ost", "h7")  # later batch wins, NULL keeps target
    assert row.updated_at == datetime(2025, 1, 1)  # the greater time, NULL ignored
