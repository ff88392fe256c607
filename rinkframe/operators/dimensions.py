"""Dimensions for reporting: players, teams, current team, and the enriched shot fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkframe.functions.documents import parsed_document
from rinkframe.sources.schemas import struct as make_struct

_HEADER_TEAMS = make_struct(
    ("homeTeam", make_struct(("id", T.LongType()))), ("awayTeam", make_struct(("id", T.LongType())))
)


def dim_player(players: DataFrame) -> DataFrame:
    """One row per player; ``full_name`` skips a NULL part (NULL when both are)."""
    first, last = F.col("first_name"), F.col("last_name")
    full = F.when(first.isNull() & last.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat_ws(" ", first, last)
    )
    return players.select(
        "player_id", "first_name", "last_name", full.alias("full_name"), "position_code",
        "headshot_url", "last_seen_season",
    )


def header_teams(bronze: DataFrame) -> DataFrame:
    """(game_id, home_team_id, away_team_id) from the payloads' headers."""
    headers = bronze.select("game_id", parsed_document("raw_json", _HEADER_TEAMS).alias("header"))
    return headers.select(
        "game_id", F.col("header.homeTeam.id").alias("home_team_id"), F.col("header.awayTeam.id").alias("away_team_id")
    )


def team_abbreviation_pairs(schedule_games: DataFrame, game_teams: DataFrame) -> DataFrame:
    """(team_id, abbrev, game_date, game_id) from each game's header teams and schedule rows."""
    listed = schedule_games.select("game_id", "game_date", "home_team", "away_team")
    sides = F.array(
        F.struct(F.col("home_team_id").alias("team_id"), F.col("home_team").alias("abbrev")),
        F.struct(F.col("away_team_id").alias("team_id"), F.col("away_team").alias("abbrev")),
    )
    return game_teams.join(listed, "game_id").select("game_id", "game_date", F.inline(sides))


def dim_team(schedule_games: DataFrame, game_teams: DataFrame, teams: DataFrame) -> DataFrame:
    """Each team id with its latest abbreviation, every abbreviation seen, division, conference."""
    pairs = team_abbreviation_pairs(schedule_games, game_teams).where(F.col("team_id").isNotNull())
    per_team = pairs.groupBy("team_id").agg(
        F.max_by("abbrev", F.struct("game_date", "game_id", "abbrev")).alias("abbrev"),
        F.array_sort(F.collect_set("abbrev")).alias("abbrevs"),
    )
    ref = F.broadcast(teams.select("team_id", "division", "conference"))
    return per_team.join(ref, "team_id", "left").select("team_id", "abbrev", "abbrevs", "division",
                                                         "conference")


def enrich_shot_facts(shots: DataFrame, players: DataFrame, teams: DataFrame,
                      schedule_games: DataFrame) -> DataFrame:
    """Shot attempts with shooter, goalie, team and game descriptions (left lookups only)."""
    names = players.select("player_id", "full_name")
    shooter = names.withColumnsRenamed({"player_id": "shooter_player_id", "full_name": "shooter_name"})
    goalie = names.withColumnsRenamed({"player_id": "goalie_player_id", "full_name": "goalie_name"})
    team = teams.select(
        F.col("team_id").alias("event_owner_team_id"), F.col("abbrev").alias("team_abbrev"),
        F.col("division").alias("team_division"),
    )
    dates = schedule_games.groupBy("game_id").agg(F.max("game_date").alias("game_date"))
    out = (
        shots.join(shooter, "shooter_player_id", "left")
        .join(goalie, "goalie_player_id", "left")
        .join(team, "event_owner_team_id", "left")
        .join(dates, "game_id", "left")
    )
    return out.select(
        "game_id", "event_id", "season", "shooter_player_id", "shooter_name", "goalie_player_id",
        "goalie_name", F.col("event_owner_team_id").alias("team_id"), "team_abbrev", "team_division",
        "game_date", "is_goal", "is_sog",
    )
