"""Dashboard measures: goalies, shooters, penalties and hits against the league.

"League" is the same season under the same filters, includes the subject and
is computed before any volume threshold.  League values are grouped
aggregates joined back on their keys, never windows over facts, so no single
task ever holds a whole season of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.functions.game_state import strength_columns, with_score_state
from rinkframe.functions.labels import clock_seconds, zone_label

PENALTY_MIX_DIMENSIONS = ("zone_code", "score_state", "penalty_desc_key")


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left",
            null_safe: Sequence[str] = ()) -> DataFrame:
    """Equi-join keeping the left's key columns; keys in ``null_safe`` match NULL to NULL."""
    l, r = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        c = l[k].eqNullSafe(r[k]) if k in null_safe else l[k] == r[k]
        cond = c if cond is None else cond & c
    extra = [F.col(f"r.{c}") for c in right.columns if c not in keys]
    return l.join(r, cond, how).select(*[F.col(f"l.{c}") for c in left.columns], *extra)


def _save_pct(goals: Column, shots: Column) -> Column:
    return F.lit(1.0) - F.try_divide(goals.cast("double"), shots.cast("double"))


def goalie_shots_faced(shots: DataFrame) -> DataFrame:
    """The goalie population: shots on goal with a known goalie."""
    return shots.where((F.col("is_sog") == 1) & F.col("goalie_player_id").isNotNull())


def save_pct_vs_league(shots: DataFrame, min_shots: int = 20) -> DataFrame:
    faced = goalie_shots_faced(shots)
    per = faced.groupBy("season", "goalie_player_id", "shot_type").agg(
        F.count(F.lit(1)).alias("shots"), F.sum("is_goal").cast("long").alias("goals")
    )
    league = per.groupBy("season", "shot_type").agg(
        _save_pct(F.sum("goals"), F.sum("shots")).alias("league_save_pct")
    )
    out = join_on(per, league, ["season", "shot_type"], null_safe=["shot_type"])
    out = out.withColumn("save_pct", _save_pct(F.col("goals"), F.col("shots")))
    return out.where(F.col("shots") >= min_shots).select(
        "season", "goalie_player_id", "shot_type", "shots", "goals", "save_pct", "league_save_pct",
        (F.col("save_pct") - F.col("league_save_pct")).alias("diff"),
    )


def save_pct_summary(shots: DataFrame, shot_types: Sequence[str | None] | None = None) -> DataFrame:
    """One row per season and goalie over ``shot_types`` (None: every type, NULL included)."""
    faced = goalie_shots_faced(shots)
    if shot_types is not None:
        named = [t for t in shot_types if t is not None]
        cond = F.col("shot_type").isin(*named) if named else F.lit(False)
        if any(t is None for t in shot_types):
            cond = cond | F.col("shot_type").isNull()
        faced = faced.where(cond)
    per = faced.groupBy("season", "goalie_player_id").agg(
        F.count(F.lit(1)).alias("shots"), F.sum("is_goal").cast("long").alias("goals")
    )
    league = per.groupBy("season").agg(_save_pct(F.sum("goals"), F.sum("shots")).alias("league_save_pct"))
    out = join_on(per, league, ["season"]).withColumn("save_pct", _save_pct(F.col("goals"), F.col("shots")))
    return out.select(
        "season", "goalie_player_id", "shots", "goals", "save_pct", "league_save_pct",
        (F.col("save_pct") - F.col("league_save_pct")).alias("diff"),
    )


def qualified_players(df: DataFrame, player_col: str, volume_col: str, minimum: int,
                      total_name: str) -> DataFrame:
    """Players whose season volume (all rows, NULL cells included) reaches ``minimum``."""
    return (
        df.groupBy("season", player_col)
        .agg(F.sum(volume_col).cast("long").alias(total_name))
        .where(F.col(total_name) >= minimum)
    )


def qualified_goalies(k1: DataFrame, minimum: int = 200) -> DataFrame:
    return qualified_players(k1, "goalie_player_id", "shots", minimum, "season_shots")


def goalie_cells_vs_league(k1: DataFrame, league: DataFrame, qualified: DataFrame,
                           min_cell: int = 5) -> DataFrame:
    """Goal rate per folded cell of each qualified goalie against the league rate there."""
    cells = (
        k1.where(F.col("rink_x").isNotNull() & F.col("rink_y").isNotNull())
        .groupBy("season", "goalie_player_id", "rink_x", "rink_y")
        .agg(F.sum("shots").cast("long").alias("shots"), F.sum("goals").cast("long").alias("goals"))
        .where(F.col("shots") >= min_cell)
        .join(qualified.select("season", "goalie_player_id"), ["season", "goalie_player_id"], "left_semi")
        .withColumn("goal_rate", F.try_divide(F.col("goals"), F.col("shots")).cast("double"))
    )
    out = join_on(cells, league.select("season", "rink_x", "rink_y", "league_goal_rate"),
                  ["season", "rink_x", "rink_y"])
    return out.withColumn("diff", F.col("goal_rate") - F.col("league_goal_rate"))


def thresholded_miss_map(k4: DataFrame, min_cell: int = 4, min_season: int = 50) -> DataFrame:
    shooters = qualified_players(k4, "player_id", "attempts", min_season, "season_attempts")
    return (
        k4.where(F.col("rink_x").isNotNull() & F.col("rink_y").isNotNull())
        .groupBy("season", "player_id", "rink_x", "rink_y")
        .agg(F.sum("attempts").cast("long").alias("attempts"), F.sum("misses").cast("long").alias("misses"))
        .where(F.col("attempts") >= min_cell)
        .join(shooters.select("season", "player_id"), ["season", "player_id"], "left_semi")
        .withColumn("miss_rate", F.try_divide(F.col("misses"), F.col("attempts")).cast("double"))
    )


def net_penalties(roles: DataFrame) -> DataFrame:
    players = roles.where(F.col("entity_type") == "player")
    return players.groupBy("season", F.col("entity_id").alias("player_id")).agg(
        F.count_if(F.col("role") == "taken").alias("taken"),
        F.count_if(F.col("role") == "drawn").alias("drawn"),
    ).withColumn("net", F.col("drawn") - F.col("taken"))


def penalty_mix_vs_league(penalties: DataFrame) -> DataFrame:
    """A player's share of penalties taken per zone, score state and kind, beside the league's.

    Score state is the penalized (owning) team's view.  The per-player counts
    are aggregated once; league shares and player totals are regrouped from
    them.
    """
    base = with_score_state(penalties).where(F.col("penalized_player_id").isNotNull())
    dims = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
          for d in PENALTY_MIX_DIMENSIONS]
    )
    per = base.select("season", F.col("penalized_player_id").alias("player_id"), F.inline(dims)).groupBy(
        "season", "player_id", "dimension", "value"
    ).agg(F.count(F.lit(1)).alias("penalties"))
    one_dim = per.where(F.col("dimension") == PENALTY_MIX_DIMENSIONS[0])
    player_total = one_dim.groupBy("season", "player_id").agg(F.sum("penalties").alias("player_total"))
    season_total = one_dim.groupBy("season").agg(F.sum("penalties").alias("season_total"))
    league = per.groupBy("season", "dimension", "value").agg(F.sum("penalties").alias("league_count"))
    out = join_on(per, player_total, ["season", "player_id"])
    out = join_on(out, league, ["season", "dimension", "value"], null_safe=["value"])
    out = join_on(out, season_total, ["season"])
    return out.select(
        "season", "player_id", "dimension", "value", "penalties",
        F.try_divide(F.col("penalties"), F.col("player_total")).cast("double").alias("share"),
        F.try_divide(F.col("league_count"), F.col("season_total")).cast("double").alias("league_share"),
    )


def penalty_cross_filter(roles: DataFrame) -> DataFrame:
    """Taken, drawn and net per player for every selection of zone, score state and type.

    ``grouping_mask`` has bit 4 for zone, 2 for score state and 1 for type,
    set when that column is rolled up; all eight grouping sets run in one
    aggregate (Expand plus partial aggregation).
    """
    players = roles.where(F.col("entity_type") == "player").withColumnRenamed("entity_id", "player_id")
    dims = ["zone_code", "score_state", "penalty_type_code"]
    sets = []
    for mask in range(8):
        chosen = [d for bit, d in zip((4, 2, 1), dims) if not mask & bit]
        sets.append(["season", "player_id", *chosen])
    grouped = players.groupingSets(sets, "season", "player_id", *dims).agg(
        F.grouping_id().cast("int").alias("grouping_mask"),
        F.count_if(F.col("role") == "taken").alias("taken"),
        F.count_if(F.col("role") == "drawn").alias("drawn"),
    )
    return grouped.select(
        "season", "player_id", *dims, "grouping_mask", "taken", "drawn",
        (F.col("drawn") - F.col("taken")).alias("net"),
    )


def _rank_against(rates: DataFrame, group: Sequence[str], avg_name: str, rank_name: str) -> DataFrame:
    # partitions hold the teams of one season and state (or division): bounded by the team list
    w = Window.partitionBy(*group)
    ranked = Window.partitionBy(*group).orderBy(F.col("hits_per_60").desc_nulls_last())
    rate = F.col("hits_per_60")
    return rates.withColumns(
        {
            avg_name: F.avg(rate).over(w),
            rank_name: F.when(rate.isNotNull(), F.rank().over(ranked)).cast("int"),
        }
    )


def hits_60_league_rank(k5: DataFrame) -> DataFrame:
    out = _rank_against(k5, ["season", "owner_strength_state"], "league_avg", "league_rank")
    return out.select(
        "season", "team_id", "owner_strength_state", "hits_per_60", "league_avg",
        (F.col("hits_per_60") - F.col("league_avg")).alias("diff"), "league_rank",
    )


def hits_60_by_division(k5: DataFrame, teams: DataFrame) -> DataFrame:
    """Division average and rank; the team reference is a fixed 32-row table, so broadcast."""
    with_div = k5.join(F.broadcast(teams.select("team_id", "division")), "team_id", "inner")
    out = _rank_against(with_div, ["season", "owner_strength_state", "division"], "division_avg",
                        "division_rank")
    return out.select(
        "season", "division", "team_id", "owner_strength_state", "hits_per_60", "division_avg",
        "division_rank",
    )


def semantic_dimensions(shots_with_states: DataFrame) -> DataFrame:
    """Distinct (strength state, zone, score state) present, with their report labels."""
    combos = shots_with_states.select("owner_strength_state", "zone_code", "score_state").distinct()
    parts = strength_columns(F.col("owner_strength_state"))
    return combos.select(
        "owner_strength_state", "zone_code", "score_state",
        zone_label(F.col("zone_code")).alias("zone_label"),
        parts["state_label"].alias("state_label"),
        parts["empty_net_flag"].alias("empty_net_flag"),
    )


def goalie_save_pct_by_strength(shots_with_states: DataFrame, min_shots: int = 20) -> DataFrame:
    """Goalie save percentage per season and the shooting team's strength state, against the league.

    The state is the shooter's view, so ``PP_5v4`` rows are shots the goalie
    faced while their team was short-handed.  League values pool every goalie of
    the season and state before the volume threshold.
    """
    faced = goalie_shots_faced(shots_with_states)
    per = faced.groupBy("season", "goalie_player_id", "owner_strength_state").agg(
        F.count(F.lit(1)).alias("shots"), F.sum("is_goal").cast("long").alias("goals")
    )
    league = per.groupBy("season", "owner_strength_state").agg(
        _save_pct(F.sum("goals"), F.sum("shots")).alias("league_save_pct")
    )
    out = join_on(per, league, ["season", "owner_strength_state"], null_safe=["owner_strength_state"])
    out = out.withColumn("save_pct", _save_pct(F.col("goals"), F.col("shots")))
    return out.where(F.col("shots") >= min_shots).select(
        "season", "goalie_player_id", F.col("owner_strength_state").alias("shooter_strength_state"), "shots",
        "goals", "save_pct", "league_save_pct", (F.col("save_pct") - F.col("league_save_pct")).alias("diff"),
    )


def shooter_conversion_by_zone(shots: DataFrame) -> DataFrame:
    """Shots on goal, goals and conversion per shooter, season and zone label."""
    on_goal = shots.where((F.col("is_sog") == 1) & F.col("shooter_player_id").isNotNull())
    return on_goal.groupBy(
        "season", F.col("shooter_player_id").alias("player_id"), zone_label(F.col("zone_code")).alias("zone_label")
    ).agg(
        F.count(F.lit(1)).alias("shots_on_goal"), F.sum("is_goal").cast("long").alias("goals")
    ).withColumn("conversion", F.try_divide(F.col("goals"), F.col("shots_on_goal")).cast("double"))


def team_special_teams(shots_with_states: DataFrame) -> DataFrame:
    """Shot attempts, shots on goal and goals per team and season by strength situation.

    ``situation`` is the state code (EV, PP, SH; 'Other' when undecodable) and
    ``empty_net`` whether either net was empty, both from the owner's label.
    """
    parts = strength_columns(F.col("owner_strength_state"))
    owned = shots_with_states.where(F.col("event_owner_team_id").isNotNull()).select(
        "season", F.col("event_owner_team_id").alias("team_id"),
        F.coalesce(parts["state"], F.lit("Other")).alias("situation"),
        parts["empty_net_flag"].alias("empty_net"), "is_sog", "is_goal",
    )
    return owned.groupBy("season", "team_id", "situation", "empty_net").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum("is_sog").cast("long").alias("shots_on_goal"),
        F.sum("is_goal").cast("long").alias("goals"),
    )


REBOUND_SECONDS = 3  # a follow-up attempt this soon after a save counts as a rebound


def goalie_rebound_control(shots: DataFrame, window_seconds: int = REBOUND_SECONDS) -> DataFrame:
    """Saves and the rebounds they allowed, per goalie and season.

    A save is a shot on goal that is not a goal, with a known goalie.  It led to
    a rebound when the next shot attempt of the same game and period (by sort
    order) belongs to the same shooting team and comes within ``window_seconds``.
    The window partitions by game and period, so it never holds more than one
    period of one game.
    """
    from rinkframe.functions.labels import clock_seconds

    w = Window.partitionBy("game_id", "period_number").orderBy(
        F.col("sort_order").asc_nulls_first(), F.col("event_id").asc_nulls_first()
    )
    sec = clock_seconds(F.col("time_in_period"))
    flagged = shots.select(
        "season", "goalie_player_id", "is_sog", "is_goal",
        (
            (F.lead("event_owner_team_id").over(w) == F.col("event_owner_team_id"))
            & (F.lead(sec).over(w) - sec).between(0, window_seconds)
        ).alias("followed"),
    )
    saves = flagged.where(
        (F.col("is_sog") == 1) & (F.col("is_goal") == 0) & F.col("goalie_player_id").isNotNull()
    )
    return saves.groupBy("season", "goalie_player_id").agg(
        F.count(F.lit(1)).alias("saves"),
        F.count_if(F.coalesce(F.col("followed"), F.lit(False))).alias("rebounds"),
    ).withColumn("rebound_rate", F.try_divide(F.col("rebounds"), F.col("saves")).cast("double"))


def penalty_kill_outcomes(penalties: DataFrame, shots: DataFrame) -> DataFrame:
    """Goals for and against while a team's penalties ran, and penalties without a goal against.

    A penalty runs for its minutes from the second after it, into the next period if
    need be, and no goal ends it.  Shootouts and events of unknown time count for nothing.
    """
    second = 1200 * (F.col("period_number") - 1) + clock_seconds(F.col("time_in_period"))
    in_play = F.coalesce(F.col("period_type") != "SO", F.lit(True))
    owner = F.col("event_owner_team_id")
    counted = penalties.where(in_play & (F.col("penalty_minutes") > 0) & second.isNotNull())
    counted = counted.where((owner == F.col("home_team_id")) | (owner == F.col("away_team_id"))).select(
        "season", "game_id", "event_id", owner.alias("team_id"), second.alias("begins"),
        (second + F.col("penalty_minutes") * 60).alias("ends"),
    )
    goals = shots.where(in_play & (F.col("is_goal") == 1) & second.isNotNull() & owner.isNotNull()).select(
        "game_id", owner.alias("scorer"), second.alias("second")
    )
    # a game has a handful of goals, so each penalty looks through its game's list
    scored = goals.groupBy("game_id").agg(F.collect_list(F.struct("scorer", "second")).alias("goals"))

    def during(goal: Column) -> Column:
        return (goal["second"] > F.col("begins")) & (goal["second"] <= F.col("ends"))

    own = F.filter("goals", lambda goal: during(goal) & (goal["scorer"] == F.col("team_id")))
    other = F.filter("goals", lambda goal: during(goal) & (goal["scorer"] != F.col("team_id")))
    each = counted.join(scored, "game_id", "left").select(
        "season", "team_id", F.coalesce(F.size(own), F.lit(0)).alias("goals_for"),
        F.coalesce(F.size(other), F.lit(0)).alias("goals_against"),
    )
    return each.groupBy("season", "team_id").agg(
        F.count("*").alias("penalties"), F.sum("goals_for").alias("goals_for"), F.sum("goals_against").alias("goals_against"),
        F.count_if(F.col("goals_against") == 0).alias("killed"),
    )


def faceoff_pressure(events: DataFrame, shots: DataFrame, seconds: int = 60) -> DataFrame:
    """Shot attempts for and against within ``seconds`` of play after face-offs, per season, team and zone.

    Each face-off counts for both teams, seen from the own side: the winner's offensive
    zone is the loser's defensive one.  A new face-off does not end the span, so an attempt
    can count for several.  A blocked attempt belongs to the blocker's opponent.
    """
    owner, home, away = F.col("event_owner_team_id"), F.col("home_team_id"), F.col("away_team_id")
    second = clock_seconds(F.col("time_in_period"))
    faceoffs = events.where((F.col("event_type_lc") == "faceoff") & (home != away) & owner.isin(home, away)).select(
        "season", "game_id", "event_id", "period_number", "zone_code", owner.alias("winner"),
        F.when(owner == home, away).otherwise(home).alias("loser"), F.col("sort_order").alias("after"), second.alias("begins"),
    ).where("period_number is not null and begins is not null")
    attempts = shots.select(
        "game_id", "period_number", owner.alias("owner"), "is_blocked", F.col("sort_order").alias("place"), second.alias("second")
    )
    # A period has some dozens of either, so the pairs of one period stay few.
    soon = (F.col("place") > F.col("after")) & F.col("second").between(F.col("begins"), F.col("begins") + seconds)
    pairs = faceoffs.join(attempts, ["game_id", "period_number"]).where(soon)
    blocked = F.col("is_blocked") == 1
    own = F.count_if(F.when(blocked, F.col("owner") == F.col("loser")).otherwise(F.col("owner") == F.col("winner")))
    other = F.count_if(F.when(blocked, F.col("owner") == F.col("winner")).otherwise(F.col("owner") == F.col("loser")))
    counted = pairs.groupBy("game_id", "event_id").agg(own.alias("own"), other.alias("other"))
    mirrored = F.when(F.col("zone_code") == "O", "D").when(F.col("zone_code") == "D", "O").otherwise(F.col("zone_code"))
    sides = F.array(
        F.struct(F.col("winner").alias("team_id"), "zone_code", F.col("own").alias("attempts_for"), F.col("other").alias("attempts_against")),
        F.struct(F.col("loser").alias("team_id"), mirrored.alias("zone_code"), F.col("other").alias("attempts_for"), F.col("own").alias("attempts_against")),
    )
    each = faceoffs.join(counted, ["game_id", "event_id"], "left").fillna(0, ["own", "other"]).select("season", F.explode(sides).alias("side"))
    return each.groupBy("season", "side.team_id", "side.zone_code").agg(
        F.count("*").alias("faceoffs"), F.sum("side.attempts_for").alias("attempts_for"), F.sum("side.attempts_against").alias("attempts_against")
    )
