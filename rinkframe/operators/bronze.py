"""Bronze: which games still need a payload, and which landed file supplies it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.operators.merge import upsert
from rinkframe.sources.schemas import PLAY_BY_PLAY_RAW

BRONZE_KEYS = ("game_id", "season")


def pending_games(schedule_games: DataFrame, bronze: DataFrame) -> DataFrame:
    """Distinct scheduled (season, game_id) with no bronze payload (matched on game_id)."""
    scheduled = schedule_games.select("season", "game_id").distinct()
    return scheduled.join(bronze.select("game_id"), "game_id", "left_anti").select("season", "game_id")


def newest_files(landing: DataFrame, games: DataFrame) -> DataFrame:
    """(game_id, season, file_path) of the newest landed file of each (season, game_id) of ``games``.

    Newest is the latest ``fetched_at``, ties broken by the greatest path.  An aggregate
    over narrow columns, so a game polled thousands of times collapses map-side.  Games
    without a file give no row.
    """
    wanted = games.select("season", "game_id").distinct()
    return (
        landing.select("game_id", "season", "fetched_at", "file_path")
        .join(wanted, ["season", "game_id"], "left_semi")
        .groupBy("game_id", "season")
        .agg(F.max(F.struct("fetched_at", "file_path")).alias("_v"))
        .select("game_id", "season", "_v.file_path")
    )


def landed_payloads(landing: DataFrame, files: DataFrame) -> DataFrame:
    """The landed files listed in ``files`` as bronze rows.

    If the list is a stored table, Spark knows that it is short and sends it to the
    payloads; otherwise it shuffles the payloads.
    """
    return landing.join(files.select("file_path"), "file_path", "left_semi").select(
        "game_id",
        "season",
        "source_url",
        "raw_json",
        F.col("fetched_at").alias("ingested_at"),
    )


def newest_landed_payloads(landing: DataFrame, games: DataFrame) -> DataFrame:
    """For each (season, game_id) of ``games``, its newest landed file as a bronze row."""
    return landed_payloads(landing, newest_files(landing, games))


def upsert_payloads(target: DataFrame, source: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Bronze merge on (game_id, season): a match takes the source's URL, body and time.

    ``listed`` holds the keys of ``source``, if they are stored apart from the payloads.
    """
    cols = PLAY_BY_PLAY_RAW.fieldNames()
    return upsert(target.select(*cols), source.select(*cols), BRONZE_KEYS, source_keys=listed)
