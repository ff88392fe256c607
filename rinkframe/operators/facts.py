"""Gold facts: event-grain shot-attempt, penalty and hit tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.operators.events import SHOT_TYPES, add_missing_event_type_lc

FACT_HEAD = (
    "season", "game_id", "event_id", "sort_order", "event_type", "type_code", "situation_code",
    "home_team_defending_side", "period_number", "period_type", "time_in_period", "time_remaining",
    "home_team_id", "away_team_id", "event_owner_team_id",
)
FACT_TAIL = ("source_url", "ingested_at")
FACT_KEYS = ("season", "game_id", "event_id")


def _flag(cond) -> F.Column:
    return F.when(cond, 1).otherwise(0)


def fact_shot_attempt(events: DataFrame) -> DataFrame:
    """Shot-on-goal, missed, blocked and goal events with 0/1 outcome flags.

    ``is_sog + is_miss + is_blocked = 1`` on every row; the blocker is not kept.
    """
    t = F.col("event_type_lc")
    return add_missing_event_type_lc(events).where(t.isin(*SHOT_TYPES)).select(
        *FACT_HEAD,
        F.col("primary_player_id").alias("shooter_player_id"),
        F.col("goalie_id").alias("goalie_player_id"),
        "x", "y", "zone_code", "shot_type", "reason", "home_score", "away_score",
        _flag(t == "goal").alias("is_goal"),
        _flag(t.isin("goal", "shot-on-goal")).alias("is_sog"),
        _flag(t == "missed-shot").alias("is_miss"),
        _flag(t == "blocked-shot").alias("is_blocked"),
        *FACT_TAIL,
    )


def fact_penalty(events: DataFrame) -> DataFrame:
    """Penalty events (delayed penalties excluded) with major (>= 5 min) and minor (2 min) flags."""
    m = F.col("penalty_minutes")
    return add_missing_event_type_lc(events).where(F.col("event_type_lc") == "penalty").select(
        *FACT_HEAD,
        F.col("primary_player_id").alias("penalized_player_id"),
        F.col("secondary_player_id").alias("drawn_by_player_id"),
        "x", "y", "zone_code", "penalty_type_code", "penalty_desc_key", "penalty_minutes",
        _flag(m >= 5).alias("penalty_is_major"),
        _flag(m == 2).alias("penalty_is_minor"),
        "home_score", "away_score",
        *FACT_TAIL,
    )


def fact_hit(events: DataFrame) -> DataFrame:
    return add_missing_event_type_lc(events).where(F.col("event_type_lc") == "hit").select(
        *FACT_HEAD,
        F.col("primary_player_id").alias("hitter_player_id"),
        F.col("secondary_player_id").alias("hittee_player_id"),
        "x", "y", "zone_code", "home_score", "away_score",
        *FACT_TAIL,
    )
