"""Schedule loading: landed schedule files to one row per listed game."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions.documents import parsed_document
from rinkframe.sources.schemas import SCHEDULE_DOC, SCHEDULE_GAMES

REGULAR_SEASON = 2  # game types: 1 preseason, 2 regular season, 3 playoffs


def flatten_schedule(docs: DataFrame) -> DataFrame:
    """``gameWeek[].games[]`` to one row per listed game and file.

    Files that are not valid JSON parse to NULL and give no rows; days without
    games vanish.  Nothing is de-duplicated: a game listed twice gives two rows.
    """
    weeks = docs.select("season", "source_date", parsed_document("raw_json", SCHEDULE_DOC).alias("doc"))
    days = weeks.select("season", "source_date", F.explode("doc.gameWeek").alias("day"))
    games = days.select(
        "season", "source_date", F.col("day.date").alias("day_date"), F.explode("day.games").alias("g")
    )
    return games.select(
        F.col("g.id").alias("game_id"),
        F.try_to_date("day_date", "yyyy-MM-dd").alias("game_date"),
        F.col("g.startTimeUTC").alias("start_time_utc"),
        F.col("g.homeTeam.abbrev").alias("home_team"),
        F.col("g.awayTeam.abbrev").alias("away_team"),
        F.col("g.gameType").alias("game_type"),
        "season",
        "source_date",
    )


def regular_season_games(games: DataFrame, now: datetime) -> DataFrame:
    """Keeps regular-season games and stamps the load time."""
    return (
        games.where(F.col("game_type") == REGULAR_SEASON)
        .withColumn("ingested_at", F.lit(now).cast("timestamp"))
        .select(*SCHEDULE_GAMES.fieldNames())
    )


def load_schedule(docs: DataFrame, now: datetime) -> DataFrame:
    """Rows one schedule load appends to ``schedule_games``."""
    return regular_season_games(flatten_schedule(docs), now)


def schedule_summary(schedule_games: DataFrame) -> DataFrame:
    """Row count (duplicates included) and first and last game date."""
    return schedule_games.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("game_date").alias("first_game_date"),
        F.max("game_date").alias("last_game_date"),
    )


LISTINGS = """gameWeek array<struct<date: string, games: array<struct<
    id: bigint, season: bigint, gameType: int, gameState: string, homeTeam: struct<id: bigint>, awayTeam: struct<id: bigint>>>>>"""


def newest_listings(docs: DataFrame) -> DataFrame:
    """One row per game as last listed: by fetch time, then path, then place in the file.

    All game types count.  Only the winning listing of a file is shuffled, so weeks that are
    fetched again and again cost little.
    """
    weeks = docs.select("fetched_at", "file_path", parsed_document("raw_json", LISTINGS)["gameWeek"].alias("days"))
    days = weeks.select("fetched_at", "file_path", F.posexplode("days").alias("day_place", "day"))
    games = days.select("fetched_at", "file_path", "day_place", "day.date", F.posexplode("day.games").alias("place", "game"))
    listing = F.struct(
        "game.season", F.col("game.gameType").alias("game_type"), F.col("game.gameState").alias("game_state"),
        F.try_to_date("date", "yyyy-MM-dd").alias("game_date"),
        F.col("game.homeTeam.id").alias("home_team_id"), F.col("game.awayTeam.id").alias("away_team_id"),
    )
    newest = F.max_by(listing, F.struct("fetched_at", "file_path", "day_place", "place")).alias("listing")
    known = games.where("game.id is not null")
    return known.groupBy(F.col("game.id").alias("game_id")).agg(newest).select("game_id", "listing.*")
