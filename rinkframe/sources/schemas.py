"""Declared schemas for the landed documents and the stored tables.

Payloads are parsed with declared schemas rather than inferred ones: a field
absent from a sampled document cannot break the parse, and only the fields the
model uses are materialised.  ``details`` and roster names are read as text so
that unknown keys and localized name objects survive the parse.
"""

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_B, _DT, _TS = T.BooleanType(), T.DateType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# --- landed schedule document: gameWeek[].games[] ---------------------------
SCHEDULE_GAME = struct(
    ("id", _L),
    ("gameType", _I),
    ("startTimeUTC", _S),
    ("homeTeam", struct(("id", _L), ("abbrev", _S))),
    ("awayTeam", struct(("id", _L), ("abbrev", _S))),
)
SCHEDULE_DOC = struct(
    ("gameWeek", T.ArrayType(struct(("date", _S), ("games", T.ArrayType(SCHEDULE_GAME))))),
)

# --- play-by-play document ---------------------------------------------------
PLAY = struct(
    ("eventId", _I),
    ("sortOrder", _I),
    ("typeCode", _I),
    ("typeDescKey", _S),
    ("situationCode", _S),
    ("homeTeamDefendingSide", _S),
    ("periodDescriptor", struct(("number", _I), ("periodType", _S))),
    ("timeInPeriod", _S),
    ("timeRemaining", _S),
    ("coordinates", struct(("x", _D), ("y", _D))),
    # kept as JSON text: every key survives for details_json, and the typed
    # fields below are parsed from it
    ("details", _S),
)
PAYLOAD_PLAYS_DOC = struct(
    ("homeTeam", struct(("id", _L))),
    ("awayTeam", struct(("id", _L))),
    ("plays", T.ArrayType(PLAY)),
)

# fields of play.details that the event model reads
PLAY_DETAILS = struct(
    ("xCoord", _D),
    ("yCoord", _D),
    ("zoneCode", _S),
    ("eventOwnerTeamId", _L),
    ("shotType", _S),
    ("reason", _S),
    ("goalieInNetId", _L),
    ("typeCode", _S),
    ("descKey", _S),
    ("duration", _I),
    ("homeScore", _I),
    ("awayScore", _I),
    ("hittingPlayerId", _L),
    ("hitteePlayerId", _L),
    ("committedByPlayerId", _L),
    ("drawnByPlayerId", _L),
    ("shootingPlayerId", _L),
    ("blockingPlayerId", _L),
    ("scoringPlayerId", _L),
    ("winningPlayerId", _L),
    ("losingPlayerId", _L),
    ("playerId", _L),
)

ROSTER_SPOT = struct(
    ("teamId", _L),
    ("playerId", _L),
    # a name arrives as a string or as a localized object; text keeps both
    ("firstName", _S),
    ("lastName", _S),
    ("sweaterNumber", _I),
    ("positionCode", _S),
    ("headshot", _S),
)
PAYLOAD_ROSTER_DOC = struct(
    ("gameDate", _S),
    ("homeTeam", struct(("id", _L))),
    ("awayTeam", struct(("id", _L))),
    # spots stay text: each is read once for its fields and once for localized names
    ("rosterSpots", T.ArrayType(_S)),
)

# how a game ended
_RESULT_TEAM = struct(("id", _L), ("score", _I))
GAME_RESULT = struct(
    ("gameState", _S), ("homeTeam", _RESULT_TEAM), ("awayTeam", _RESULT_TEAM), ("periodDescriptor", struct(("periodType", _S)))
)

# --- stored tables -------------------------------------------------------------
INGESTION_STATE = struct(("pipeline_name", _S), ("last_success_date", _DT), ("updated_at", _TS))

SCHEDULE_GAMES = struct(
    ("game_id", _L),
    ("game_date", _DT),
    ("start_time_utc", _S),
    ("home_team", _S),
    ("away_team", _S),
    ("game_type", _I),
    ("season", _S),
    ("source_date", _S),
    ("ingested_at", _TS),
)

PLAY_BY_PLAY_RAW = struct(
    ("game_id", _L), ("season", _S), ("source_url", _S), ("raw_json", _S), ("ingested_at", _TS)
)

EVENTS = struct(
    ("season", _L),
    ("game_id", _L),
    ("event_id", _I),
    ("sort_order", _I),
    ("event_type", _S),
    ("event_type_lc", _S),
    ("type_code", _I),
    ("situation_code", _S),
    ("home_team_defending_side", _S),
    ("period_number", _I),
    ("period_type", _S),
    ("time_in_period", _S),
    ("time_remaining", _S),
    ("home_team_id", _L),
    ("away_team_id", _L),
    ("x", _I),
    ("y", _I),
    ("zone_code", _S),
    ("event_owner_team_id", _L),
    ("primary_player_id", _L),
    ("secondary_player_id", _L),
    ("goalie_id", _L),
    ("shot_type", _S),
    ("reason", _S),
    ("penalty_type_code", _S),
    ("penalty_desc_key", _S),
    ("penalty_minutes", _I),
    ("home_score", _I),
    ("away_score", _I),
    ("details_json", _S),
    ("source_url", _S),
    ("ingested_at", _TS),
)
EVENT_COLUMNS = [f.name for f in EVENTS.fields]

EVENTS_BAD_RECORDS = struct(
    ("season", _L),
    ("game_id", _L),
    ("event_id", _I),
    ("event_type", _S),
    ("sort_order", _I),
    ("dq_errors", T.ArrayType(_S)),
    ("details_json", _S),
    ("source_url", _S),
    ("ingested_at", _TS),
    ("updated_at", _TS),
)

PLAYERS = struct(
    ("player_id", _L),
    ("first_name", _S),
    ("last_name", _S),
    ("position_code", _S),
    ("headshot_url", _S),
    ("last_seen_season", _L),
    ("updated_at", _TS),
)

PLAYER_GAME_ROSTER = struct(
    ("season", _L),
    ("game_id", _L),
    ("game_date", _DT),
    ("player_id", _L),
    ("team_id", _L),
    ("sweater_number", _I),
    ("position_code", _S),
    ("headshot_url", _S),
    ("source_url", _S),
    ("ingested_at", _TS),
    ("updated_at", _TS),
)

ROSTER_BAD_RECORDS = struct(
    ("season", _L),
    ("game_id", _L),
    ("player_id", _L),
    ("team_id", _L),
    ("dq_errors", T.ArrayType(_S)),
    ("source_url", _S),
    ("ingested_at", _TS),
    ("updated_at", _TS),
)

DQ_RESULTS = struct(
    ("run_ts", _TS),
    ("layer", _S),
    ("table_name", _S),
    ("test_name", _S),
    ("status", _S),
    ("fail_count", _L),
    ("total_count", _L),
    ("fail_rate", _D),
    ("notes", _S),
)

DQ_FAILURES = struct(
    ("run_ts", _TS),
    ("table_name", _S),
    ("test_name", _S),
    ("season", _S),
    ("game_id", _S),
    ("event_id", _S),
    ("sample_str", _S),
)

# one row per begun and per finished stage of a nightly run
STAGE_LOG = struct(("run_ts", _TS), ("stage", _S), ("finished", _B), ("at", _TS))
