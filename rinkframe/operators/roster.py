"""Silver rosters: payload roster spots to validated player-game rows and players."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkframe.functions.documents import with_document
from rinkframe.operators.merge import GREATEST, SOURCE_UNLESS_NULL, distinct_by_key, upsert
from rinkframe.sources.schemas import (
    PAYLOAD_ROSTER_DOC,
    PLAYER_GAME_ROSTER,
    PLAYERS,
    ROSTER_BAD_RECORDS,
    ROSTER_SPOT,
)

ROSTER_KEYS = ("game_id", "player_id")

# error codes in the order they are listed; any code rejects the spot
ROSTER_CODES = (
    "missing_game_id",
    "missing_season",
    "missing_team_id",
    "missing_player_id",
    "missing_position_code",
    "missing_first_name",
    "missing_last_name",
)

PLAYER_RULES = {
    "first_name": SOURCE_UNLESS_NULL,
    "last_name": SOURCE_UNLESS_NULL,
    "position_code": SOURCE_UNLESS_NULL,
    "headshot_url": SOURCE_UNLESS_NULL,
    "last_seen_season": GREATEST,
    "updated_at": GREATEST,
}


LOCALIZED = T.StructType([
    T.StructField(name, T.StructType([T.StructField("default", T.StringType())])) for name in ("firstName", "lastName")
])


def parse_roster_spots(bronze: DataFrame, outer: bool = True) -> DataFrame:
    """One row per ``rosterSpots[]`` item with ``spot_index``.

    With ``outer`` a payload without spots (or not JSON) gives one NULL row.  A name sent
    as text stays exactly as sent.  A localized object gives its ``default``, and its
    compact JSON text if it has none.  A spot that is no object has only NULL fields.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    parsed = with_document(
        bronze.select("game_id", "season", "source_url", "ingested_at", "raw_json"), PAYLOAD_ROSTER_DOC, "rosterSpots"
    )
    spots = parsed.select(
        "game_id",
        F.col("season").try_cast("long").alias("season"),
        "source_url",
        "ingested_at",
        F.try_to_date(F.col("document.gameDate")).alias("game_date"),
        explode("rosterSpots").alias("spot_index", "text"),
    )
    spots = spots.withColumns({"spot": F.from_json("text", ROSTER_SPOT), "localized": F.from_json("text", LOCALIZED)})
    s = F.col("spot")
    return spots.select(
        "season",
        "game_id",
        "game_date",
        s["playerId"].alias("player_id"),
        s["teamId"].alias("team_id"),
        s["sweaterNumber"].alias("sweater_number"),
        s["positionCode"].alias("position_code"),
        s["headshot"].alias("headshot_url"),
        F.coalesce(F.col("localized.firstName.default"), s["firstName"]).alias("first_name"),
        F.coalesce(F.col("localized.lastName.default"), s["lastName"]).alias("last_name"),
        "source_url",
        "ingested_at",
        "spot_index",
    )


def roster_names(bronze: DataFrame) -> DataFrame:
    return parse_roster_spots(bronze, outer=False).select(
        "game_id", "spot_index", "player_id", "first_name", "last_name"
    )


def tag_roster_errors(candidates: DataFrame) -> DataFrame:
    """Adds ``dq_errors``; an empty name counts as missing, a blank one does not."""

    def missing_text(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    conds = [
        F.col("game_id").isNull(),
        F.col("season").isNull(),
        F.col("team_id").isNull(),
        F.col("player_id").isNull(),
        F.col("position_code").isNull(),
        missing_text("first_name"),
        missing_text("last_name"),
    ]
    codes = F.array_compact(F.array(*[F.when(c, F.lit(code)) for code, c in zip(ROSTER_CODES, conds)]))
    return candidates.withColumn("dq_errors", codes)


def roster_batch(bronze: DataFrame) -> DataFrame:
    return tag_roster_errors(parse_roster_spots(bronze))


def valid_roster(batch: DataFrame, now: datetime) -> DataFrame:
    """One row per valid (game_id, player_id); a repeated key keeps the later spot."""
    good = batch.where(F.size("dq_errors") == 0)
    picked = distinct_by_key(good, ROSTER_KEYS, [F.col("spot_index")])
    return picked.withColumn("updated_at", F.lit(now).cast("timestamp")).select(
        *PLAYER_GAME_ROSTER.fieldNames(), "first_name", "last_name", "spot_index"
    )


def roster_rows(batch: DataFrame, now: datetime) -> DataFrame:
    return valid_roster(batch, now).select(*PLAYER_GAME_ROSTER.fieldNames())


def quarantined_roster(batch: DataFrame, now: datetime) -> DataFrame:
    """Invalid spots, one per (game_id, player_id) with NULL a key of its own."""
    bad = batch.where(F.size("dq_errors") > 0)
    picked = distinct_by_key(bad, ROSTER_KEYS, [F.col("spot_index")])
    return picked.withColumn("updated_at", F.lit(now).cast("timestamp")).select(
        *ROSTER_BAD_RECORDS.fieldNames()
    )


def player_batch(valid: DataFrame) -> DataFrame:
    """One player row per id from valid roster rows: the latest (season, date, game, spot)."""
    src = valid.select(
        "player_id",
        "first_name",
        "last_name",
        "position_code",
        "headshot_url",
        F.col("season").alias("last_seen_season"),
        F.col("ingested_at").alias("updated_at"),
        "season",
        "game_date",
        "game_id",
        "spot_index",
    )
    picked = distinct_by_key(
        src, ["player_id"], [F.col("season"), F.col("game_date"), F.col("game_id"), F.col("spot_index")]
    )
    return picked.select(*PLAYERS.fieldNames())


def upsert_players(target: DataFrame, source: DataFrame) -> DataFrame:
    """Player merge: text fields take the source unless NULL; season and time the greater."""
    return upsert(target, source, ["player_id"], PLAYER_RULES)


def games_played(roster: DataFrame) -> DataFrame:
    return roster.groupBy("season", "player_id", "team_id").agg(
        F.count_distinct("game_id").alias("games")
    )


def avg_roster_size(roster: DataFrame) -> DataFrame:
    per_game = roster.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))
    return per_game.agg(F.avg("n").cast("double").alias("avg_players_per_game"))


def player_current_team(roster: DataFrame) -> DataFrame:
    """Team of each player's latest rostered game (NULL dates rank lowest)."""
    return roster.groupBy("player_id").agg(
        F.max_by(F.struct("team_id", "game_date", "game_id"), F.struct("game_date", "game_id")).alias("_r")
    ).select("player_id", "_r.team_id", "_r.game_date", "_r.game_id")


def player_team_stints(roster: DataFrame) -> DataFrame:
    """One dated row per unbroken spell of a player with a team.

    Games count in order of (game_date, game_id), without a date first.  ``valid_to`` is
    the day the next spell begins, NULL for the last one.
    """
    games = Window.partitionBy("player_id").orderBy(F.col("game_date").asc_nulls_first(), "game_id")
    before = F.lag(F.struct("team_id")).over(games)
    starts = (before.isNull() | ~before["team_id"].eqNullSafe(F.col("team_id"))).cast("int")
    stints = (
        roster.select("player_id", "game_id", "game_date", "team_id", starts.alias("starts"))
        .withColumn("stint", F.sum("starts").over(games).cast("int"))
        .groupBy("player_id", "stint").agg(
            F.first("team_id").alias("team_id"), F.min_by("game_date", F.struct("game_date", "game_id")).alias("valid_from"),
            F.count("*").alias("games"),
        )
    )
    later = F.lead("valid_from").over(Window.partitionBy("player_id").orderBy("stint"))
    return stints.select("player_id", "stint", "team_id", "valid_from", later.alias("valid_to"), "games")
