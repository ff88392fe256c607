"""Silver events: payload JSON to one validated row per game event.

Steps, all lazy and JVM-side:

1. ``parse_payload_plays``  one row per ``plays[]`` item with its array position, the
                            score so far and whether a later item repeats its event;
                            a payload without plays (or not JSON) gives one NULL row
2. ``shape_events``         typed play fields, details, coordinates and player roles
3. ``tag_event_errors``     ordered critical and warning codes; critical rejects

A payload is one whole game, so scores are carried forward and repeats are found with
array functions inside its row.  Nothing is shuffled between the scan and the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.functions.documents import number, with_document, with_followed
from rinkframe.sources.schemas import EVENT_COLUMNS, PAYLOAD_PLAYS_DOC, PLAY_DETAILS

SHOT_TYPES = ("shot-on-goal", "missed-shot", "blocked-shot", "goal")
PENALTY_TYPES = ("penalty", "delayed-penalty")
HIT_TYPES = ("hit",)
SLICE_TYPES = {"shots": SHOT_TYPES, "hits": HIT_TYPES, "penalties": PENALTY_TYPES}

# event type -> (details field of the primary player, of the secondary player)
PLAYER_ROLES = {
    "hit": ("hittingPlayerId", "hitteePlayerId"),
    "penalty": ("committedByPlayerId", "drawnByPlayerId"),
    "delayed-penalty": ("committedByPlayerId", "drawnByPlayerId"),
    "shot-on-goal": ("shootingPlayerId", None),
    "missed-shot": ("shootingPlayerId", None),
    "blocked-shot": ("shootingPlayerId", "blockingPlayerId"),
    "goal": ("scoringPlayerId", None),
    "giveaway": ("playerId", None),
    "takeaway": ("playerId", None),
    "faceoff": ("winningPlayerId", "losingPlayerId"),
}

# error codes in the order they are listed; the first four reject the row
CRITICAL_CODES = ("missing_game_id", "missing_event_id", "missing_sort_order", "missing_event_type")
WARNING_CODES = (
    "missing_details_for_event_type",
    "missing_event_owner_team_id",
    "missing_goalie_id_on_shot_goal_event",
)
DETAILS_EXPECTED_TYPES = (*PLAYER_ROLES, "stoppage")
OWNER_EXPECTED_TYPES = tuple(PLAYER_ROLES)
GOALIE_EXPECTED_TYPES = ("shot-on-goal", "missed-shot", "goal")

QUARANTINE_COLUMNS = (
    "season", "game_id", "event_id", "event_type", "sort_order", "dq_errors",
    "details_json", "source_url", "ingested_at",
)


def _last(changes: Column | str, sort_order: Column, play_index: Column) -> Column:
    """The last of ``changes`` at or before a play: by sort order, then array position."""
    return F.array_max(F.filter(changes, lambda c: (c["place"] < sort_order) | ((c["place"] == sort_order) & (c["play_index"] <= play_index))))


def _with_scores(games: DataFrame) -> DataFrame:
    """Adds ``scores``: (place, play_index, home_score, away_score) after each play whose details hold a score."""
    spots = F.transform("plays", lambda play, i: F.struct(number(play["sortOrder"]).alias("place"), i.alias("play_index"), play["details"].alias("details")))
    scored = games.withColumn("scored", F.filter(spots, lambda s: s["details"].contains("homeScore") | s["details"].contains("awayScore")))

    def known(field: str) -> Column:
        found = F.transform("scored", lambda s: F.struct(
            s["place"].alias("place"), s["play_index"].alias("play_index"),
            F.from_json(F.when(s["details"].contains(field), s["details"]), f"{field} int")[field].alias("score"),
        ))
        return F.filter(found, lambda s: s["score"].isNotNull())

    both = scored.withColumns({"home_scores": known("homeScore"), "away_scores": known("awayScore")})
    scores = F.transform("scored", lambda s: F.struct(
        s["place"].alias("place"), s["play_index"].alias("play_index"),
        _last("home_scores", s["place"], s["play_index"])["score"].alias("home_score"),
        _last("away_scores", s["place"], s["play_index"])["score"].alias("away_score"),
    ))
    return both.withColumn("scores", scores).drop("scored", "home_scores", "away_scores")


def parse_payload_plays(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per ``plays[]`` item: header ids, ``play_index``, the play struct, the score
    after it, and ``is_latest`` (no later item of the payload has its event id; NULL is one id)."""
    head = ["game_id", "season", "source_url", "ingested_at", *keep]
    games = with_document(bronze.select(*head, "raw_json"), PAYLOAD_PLAYS_DOC, "plays").select(
        "game_id", F.col("season").try_cast("long").alias("season"), "source_url", "ingested_at", *keep,
        F.col("document.homeTeam.id").alias("home_team_id"), F.col("document.awayTeam.id").alias("away_team_id"),
        "plays", F.transform("plays", lambda play: number(play["eventId"])).alias("ids"),
    )
    # Few plays are sent again, and few change the score: what is found once per payload is
    # short, and each play only looks it up.
    ids = ["game_id", "season", "source_url", "ingested_at", *keep, "home_team_id", "away_team_id"]
    plays = _with_scores(with_followed(games, "ids")).select(
        *ids, "followed", "scores", F.posexplode_outer("plays").alias("play_index", "play")
    )
    score = _last("scores", number(F.col("play.sortOrder")), F.col("play_index"))
    return plays.select(
        *ids, "play_index", "play", F.coalesce(~F.array_contains("followed", F.col("play_index")), F.lit(True)).alias("is_latest"), score.alias("score"),
    ).select(*ids, "play_index", "play", "is_latest", "score.home_score", "score.away_score")


def payload_plays(bronze: DataFrame) -> DataFrame:
    """The exploded plays with their typed identifying fields."""
    return parse_payload_plays(bronze).select(
        "game_id",
        "season",
        "play_index",
        "home_team_id",
        "away_team_id",
        F.col("play.eventId").alias("event_id"),
        F.col("play.sortOrder").alias("sort_order"),
        F.col("play.typeCode").alias("type_code"),
        F.col("play.typeDescKey").alias("event_type"),
    )


def _role(kind: int, type_lc: Column, det: Column) -> Column:
    out = None
    for event_type, fields in PLAYER_ROLES.items():
        field = fields[kind]
        if field is None:
            continue
        hit = type_lc == event_type
        out = F.when(hit, det[field]) if out is None else out.when(hit, det[field])
    return out.cast("long")


def shape_events(plays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed event columns from exploded plays.

    x and y come from ``details.xCoord/yCoord``, else ``coordinates.x/y``,
    truncated toward zero.
    """
    p = F.col("play")
    staged = plays.select(
        "season", "game_id", "home_team_id", "away_team_id", "source_url", "ingested_at",
        "play_index", "home_score", "away_score", *keep, p,
        F.from_json(p["details"], PLAY_DETAILS).alias("det"),
    )
    det, type_lc = F.col("det"), F.lower(p["typeDescKey"])
    return staged.select(
        "season",
        "game_id",
        p["eventId"].alias("event_id"),
        p["sortOrder"].alias("sort_order"),
        p["typeDescKey"].alias("event_type"),
        type_lc.alias("event_type_lc"),
        p["typeCode"].alias("type_code"),
        p["situationCode"].alias("situation_code"),
        p["homeTeamDefendingSide"].alias("home_team_defending_side"),
        p["periodDescriptor"]["number"].alias("period_number"),
        p["periodDescriptor"]["periodType"].alias("period_type"),
        p["timeInPeriod"].alias("time_in_period"),
        p["timeRemaining"].alias("time_remaining"),
        "home_team_id",
        "away_team_id",
        F.coalesce(det["xCoord"], p["coordinates"]["x"]).try_cast("int").alias("x"),
        F.coalesce(det["yCoord"], p["coordinates"]["y"]).try_cast("int").alias("y"),
        det["zoneCode"].alias("zone_code"),
        det["eventOwnerTeamId"].alias("event_owner_team_id"),
        _role(0, type_lc, det).alias("primary_player_id"),
        _role(1, type_lc, det).alias("secondary_player_id"),
        det["goalieInNetId"].alias("goalie_id"),
        det["shotType"].alias("shot_type"),
        det["reason"].alias("reason"),
        det["typeCode"].alias("penalty_type_code"),
        det["descKey"].alias("penalty_desc_key"),
        det["duration"].alias("penalty_minutes"),
        "home_score",
        "away_score",
        p["details"].alias("details_json"),
        "source_url",
        "ingested_at",
        "play_index",
        *keep,
    )


def event_error_codes(df: DataFrame) -> Column:
    type_lc = F.col("event_type_lc")
    checks = [
        ("missing_game_id", F.col("game_id").isNull()),
        ("missing_event_id", F.col("event_id").isNull()),
        ("missing_sort_order", F.col("sort_order").isNull()),
        ("missing_event_type", F.col("event_type").isNull()),
        (
            "missing_details_for_event_type",
            type_lc.isin(*DETAILS_EXPECTED_TYPES) & F.col("details_json").isNull(),
        ),
        (
            "missing_event_owner_team_id",
            type_lc.isin(*OWNER_EXPECTED_TYPES) & F.col("event_owner_team_id").isNull(),
        ),
        (
            "missing_goalie_id_on_shot_goal_event",
            type_lc.isin(*GOALIE_EXPECTED_TYPES) & F.col("goalie_id").isNull(),
        ),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))


def tag_event_errors(df: DataFrame) -> DataFrame:
    """Adds ``dq_errors`` (ordered codes) and ``is_bad`` (any critical code)."""
    is_bad = (
        F.col("game_id").isNull()
        | F.col("event_id").isNull()
        | F.col("sort_order").isNull()
        | F.col("event_type").isNull()
    )
    return df.withColumns({"dq_errors": event_error_codes(df), "is_bad": is_bad})


def event_batch(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every event of each payload, good and bad, tagged; of items with one event id the last.

    ``keep`` names columns to carry through, such as the version of a payload.
    """
    plays = parse_payload_plays(bronze, keep).where("is_latest")
    return tag_event_errors(shape_events(plays, keep))


def good_events(batch: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return batch.where(~F.col("is_bad")).select(*EVENT_COLUMNS, *keep)


def quarantined_events(batch: DataFrame, now: datetime, keep: Sequence[str] = ()) -> DataFrame:
    return batch.where(F.col("is_bad")).select(
        *QUARANTINE_COLUMNS, F.lit(now).cast("timestamp").alias("updated_at"), *keep
    )


def error_tags(batch: DataFrame) -> DataFrame:
    return batch.select("game_id", "event_id", "event_type", "dq_errors", "is_bad")


def scores_filled(bronze: DataFrame) -> DataFrame:
    """Every exploded play with its carried-forward scores (nothing dropped)."""
    return parse_payload_plays(bronze).select(
        "game_id", "play_index", F.col("play.sortOrder").alias("sort_order"), F.col("play.eventId").alias("event_id"),
        "home_score", "away_score",
    )


def event_slice(events: DataFrame, kind: str) -> DataFrame:
    """shots, hits or penalties (delayed penalties included), on the lower-cased type."""
    return events.where(F.col("event_type_lc").isin(*SLICE_TYPES[kind]))


def latest_event_versions(versions: DataFrame) -> DataFrame:
    """Newest version of every play across all payload versions of its game.

    ``versions`` holds payload rows with ``version_time`` and ``version_path``.
    Per (game_id, event_id), event_id not NULL: the play of the version with the
    newest time (NULL lowest), then greatest path (NULL lowest), then later
    array position.  An aggregate, so repeated snapshots of one game combine
    map-side instead of landing in one window partition.
    """
    plays = parse_payload_plays(versions, keep=("version_time", "version_path")).where(F.col("play.eventId").isNotNull())
    picked = plays.groupBy(F.col("game_id"), F.col("play.eventId").alias("event_id")).agg(
        F.max_by(
            F.struct(
                "version_time",
                F.col("play.sortOrder").alias("sort_order"),
                F.col("play.typeDescKey").alias("event_type"),
                F.col("play.details").alias("details_json"),
            ),
            F.struct("version_time", "version_path", "play_index"),
        ).alias("_p")
    )
    return picked.select("game_id", "event_id", "_p.*")


def add_missing_event_type_lc(events: DataFrame) -> DataFrame:
    """Readers of an older events table derive ``event_type_lc`` when it is absent."""
    if "event_type_lc" in events.columns:
        return events
    return events.withColumn("event_type_lc", F.lower("event_type"))
