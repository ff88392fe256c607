"""Serving views over the facts and KPI tables.

They are projections and one small regroup, registered as views so that they
store no data and always follow their tables (see ``plans.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions.game_state import strength_columns
from rinkframe.functions.labels import zone_label

STRENGTH_COLUMNS = ("empty_net_flag", "state", "owner_skaters", "opp_skaters", "state_label")


def _with_zone_label_after_zone(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    out = []
    for c in df.columns:
        out.append(F.col(c).alias(renames.get(c, c)))
        if c == "zone_code":
            out.append(zone_label(F.col("zone_code")).alias("zone_label"))
    return df.select(*out)


def v_fact_shot_attempt(fact: DataFrame) -> DataFrame:
    return _with_zone_label_after_zone(
        fact, {"event_owner_team_id": "team_id", "shooter_player_id": "player_id"}
    )


def v_fact_penalty(fact: DataFrame) -> DataFrame:
    return _with_zone_label_after_zone(fact, {"event_owner_team_id": "team_id"})


def v_fact_hit(fact: DataFrame) -> DataFrame:
    return _with_zone_label_after_zone(fact, {"event_owner_team_id": "team_id"})


def _with_strength_after_state(df: DataFrame) -> DataFrame:
    parts = strength_columns(F.col("owner_strength_state"))
    out = []
    for c in df.columns:
        out.append(F.col(c))
        if c == "owner_strength_state":
            out.extend(parts[name].alias(name) for name in STRENGTH_COLUMNS)
    return df.select(*out)


def v_goalie_location_grid(k1: DataFrame) -> DataFrame:
    return k1.select(
        "season", F.col("goalie_player_id").alias("player_id"), "x_bin", "y_bin", "rink_x", "rink_y",
        "viz_rink_x", "viz_rink_y", "shots", "goals",
        F.try_divide(F.col("goals"), F.col("shots")).cast("double").alias("goal_rate"),
    )


def v_penalties_taken_drawn(k2: DataFrame) -> DataFrame:
    df = _with_strength_after_state(k2)
    return _with_zone_label_after_zone(df, {})


def v_blocks_vs_sog(k3: DataFrame) -> DataFrame:
    return _with_strength_after_state(k3).withColumn(
        "blocks_per_sog", F.try_divide(F.col("blocks"), F.col("sog")).cast("double")
    )


def v_player_shot_miss_map(k4: DataFrame) -> DataFrame:
    return k4.select(
        "season", "player_id", "shot_type", "x_bin", "y_bin", "rink_x", "rink_y", "viz_rink_x",
        "viz_rink_y", "attempts", "misses", "miss_rate",
    )


def v_hits_60_by_state(k5: DataFrame) -> DataFrame:
    return _with_strength_after_state(k5)


def v_goalie_location_grid_league(k1: DataFrame) -> DataFrame:
    """League baseline per season and folded cell, pooled over every goalie."""
    return k1.groupBy("season", "rink_x", "rink_y").agg(
        F.max("viz_rink_x").alias("viz_rink_x"),
        F.max("viz_rink_y").alias("viz_rink_y"),
        F.sum("shots").cast("long").alias("league_shots"),
        F.sum("goals").cast("long").alias("league_goals"),
    ).withColumn(
        "league_goal_rate", F.try_divide(F.col("league_goals"), F.col("league_shots")).cast("double")
    )
