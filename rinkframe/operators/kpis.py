"""Gold KPI tables and the exposure model behind hits per 60.

Every KPI is one grouped aggregate over a fact (partial aggregation runs
map-side), with the rink fold applied after grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions.game_state import with_score_state, with_strength_state
from rinkframe.functions.labels import clock_seconds
from rinkframe.functions.spatial import fold_half_rink, grid_limits, with_grid_bins


def with_state(fact: DataFrame) -> DataFrame:
    """Fact plus ``owner_strength_state`` (the decoded digits are dropped)."""
    cols = fact.columns
    return with_strength_state(fact).select(*cols, "owner_strength_state")


def shot_grid_limits(shots: DataFrame) -> DataFrame:
    return grid_limits(with_grid_bins(shots)).select("max_x_bin", "max_y_bin", "center")


def kpi_goalie_location_grid(shots: DataFrame) -> DataFrame:
    """Shots on goal and goals against each goalie per season and grid cell."""
    limits = shot_grid_limits(shots)
    faced = with_grid_bins(shots).where((F.col("is_sog") == 1) & F.col("goalie_player_id").isNotNull())
    grid = faced.groupBy("season", "goalie_player_id", "x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("shots"), F.sum("is_goal").cast("long").alias("goals")
    )
    return fold_half_rink(grid, limits).select(
        "season", "goalie_player_id", "x_bin", "y_bin", "shots", "goals",
        "rink_y", "rink_x", "viz_rink_x", "viz_rink_y",
    )


def kpi_player_shot_miss_map(shots: DataFrame) -> DataFrame:
    """Attempts and misses per shooter, season, cell and shot type (blocked attempts count)."""
    limits = shot_grid_limits(shots)
    taken = with_grid_bins(shots).where(F.col("shooter_player_id").isNotNull())
    grid = taken.groupBy(
        "season", F.col("shooter_player_id").alias("player_id"), "x_bin", "y_bin", "shot_type"
    ).agg(F.count(F.lit(1)).alias("attempts"), F.sum("is_miss").cast("long").alias("misses"))
    grid = grid.withColumn("miss_rate", F.try_divide(F.col("misses"), F.col("attempts")).cast("double"))
    return fold_half_rink(grid, limits).select(
        "season", "player_id", "x_bin", "y_bin", "shot_type", "attempts", "misses", "miss_rate",
        "rink_y", "rink_x", "viz_rink_x", "viz_rink_y",
    )


def kpi_blocks_vs_sog(shots: DataFrame) -> DataFrame:
    """Blocks (credited to the event owner, the blocking team) and shots on goal per team."""
    owned = with_state(shots).where(F.col("event_owner_team_id").isNotNull())
    return owned.groupBy(
        "season", F.col("event_owner_team_id").alias("entity_id"), "owner_strength_state"
    ).agg(
        F.sum("is_blocked").cast("long").alias("blocks"), F.sum("is_sog").cast("long").alias("sog")
    ).select(
        "season", F.lit("team").alias("entity_type"), "entity_id", "owner_strength_state", "blocks", "sog"
    )


def penalty_roles(penalties: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each penalty as player/taken, player/drawn and team/taken rows.

    One scan with an ``inline`` generator instead of a three-way union; rows
    with a NULL entity are dropped.  Drawn rows keep the penalized team's state
    and zone, and there is no team/drawn row.
    """
    roles = F.array(
        F.struct(F.lit("player").alias("entity_type"), F.col("penalized_player_id").alias("entity_id"),
                 F.lit("taken").alias("role")),
        F.struct(F.lit("player").alias("entity_type"), F.col("drawn_by_player_id").alias("entity_id"),
                 F.lit("drawn").alias("role")),
        F.struct(F.lit("team").alias("entity_type"), F.col("event_owner_team_id").alias("entity_id"),
                 F.lit("taken").alias("role")),
    )
    unfolded = with_state(penalties).select(
        "season", "game_id", "event_id", "owner_strength_state", "zone_code", "penalty_type_code",
        "penalty_minutes", *keep, F.inline(roles),
    )
    return unfolded.where(F.col("entity_id").isNotNull()).select(
        "season", "game_id", "event_id", "entity_type", "entity_id", "role", "owner_strength_state",
        "zone_code", "penalty_type_code", "penalty_minutes", *keep,
    )


def kpi_penalties_taken_drawn(roles: DataFrame) -> DataFrame:
    keys = ["season", "entity_type", "entity_id", "role", "owner_strength_state", "zone_code",
            "penalty_type_code", "penalty_minutes"]
    return roles.groupBy(*keys).agg(F.count(F.lit(1)).alias("penalties"))


def shot_span_exposure(shots: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Ice-time proxy: per period, last minus first shot-attempt second, summed per game.

    Grouped by season, game, owning team and strength state (plus
    ``extra_keys``); a NULL state is a group of its own.
    """
    owned = with_state(shots).where(F.col("event_owner_team_id").isNotNull())
    keys = ["season", "game_id", F.col("event_owner_team_id").alias("team_id"), "owner_strength_state",
            *extra_keys]
    per_period = owned.withColumn("sec", clock_seconds(F.col("time_in_period"))).groupBy(
        *keys, "period_number"
    ).agg((F.max("sec") - F.min("sec")).alias("span"))
    names = ["season", "game_id", "team_id", "owner_strength_state", *extra_keys]
    return per_period.groupBy(*names).agg(F.sum("span").cast("long").alias("proxy_seconds")).withColumn(
        "proxy_minutes", F.col("proxy_seconds") / F.lit(60.0)
    )


def game_hit_rates(hits: DataFrame, exposure: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Hits per 60 proxy minutes per game, team and state; NULL without exposure."""
    owned = with_state(hits).where(F.col("event_owner_team_id").isNotNull())
    keys = ["season", "game_id", "team_id", "owner_strength_state", *extra_keys]
    counts = owned.withColumnRenamed("event_owner_team_id", "team_id").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("hits")
    )
    joined = counts.join(exposure.select(*keys, "proxy_seconds", "proxy_minutes"), keys, "left")
    rate = F.try_divide(F.col("hits").cast("double"), F.col("proxy_minutes") / F.lit(60.0))
    return joined.select(*keys, "hits", "proxy_seconds", rate.alias("hits_per_60"))


def kpi_hits_60_by_state(rates: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Season roll-up; ``hits_per_60`` is the mean of game rates, not hits over time."""
    keys = ["season", "team_id", "owner_strength_state", *extra_keys]
    return rates.groupBy(*keys).agg(
        F.sum("hits").cast("long").alias("hits"),
        F.sum("proxy_seconds").cast("long").alias("proxy_seconds"),
        F.avg("hits_per_60").alias("hits_per_60"),
    )


def hits_60_by_game_state(shots: DataFrame, hits: DataFrame) -> DataFrame:
    """The hits-per-60 plan with the owner's score state added to every key."""
    exposure = shot_span_exposure(with_score_state(shots), ["score_state"])
    rates = game_hit_rates(with_score_state(hits), exposure, ["score_state"])
    return kpi_hits_60_by_state(rates, ["score_state"]).select(
        "season", "team_id", "owner_strength_state", "score_state", "hits", "proxy_seconds", "hits_per_60"
    )
