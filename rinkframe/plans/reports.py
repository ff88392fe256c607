"""Named reports: each takes ``(spark, root)`` and returns a lazy DataFrame.

``root`` is the folder holding the landed tables (one Parquet dataset per
table).  Reports run the model with its standard parameters and a fixed run
time, so reruns give identical output.
"""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.functions.game_state import with_score_state, with_strength_state
from rinkframe.operators import (
    change_log,
    dimensions,
    events as event_ops,
    expected_goals as goals_model,
    measures,
    profile,
    quality,
    ratings,
    roster as roster_ops,
    schedule,
    scouting,
    views,
)
from rinkframe.plans.lakehouse import Lakehouse

EVENT_STRENGTH_COLUMNS = (
    "game_id", "event_id", "situation_code", "away_goalie_in_net", "away_skaters", "home_skaters",
    "home_goalie_in_net", "owner_strength_state",
)


_MODEL: ContextVar[Lakehouse | None] = ContextVar("rinkframe_model", default=None)


def _lh(spark: SparkSession, root: str, reuse: bool = False) -> Lakehouse:
    model = _MODEL.get()
    return model if model is not None else Lakehouse.from_dir(spark, root, reuse=reuse)


def _gold(spark: SparkSession, root: str) -> Lakehouse:
    """The model for reports that read facts from several branches: payloads are parsed once."""
    return _lh(spark, root, reuse=True)


@contextmanager
def using_model(model: Lakehouse):
    """Runs reports against ``model`` (for example a ``StoredLakehouse``) instead of the landed files."""
    token = _MODEL.set(model)
    try:
        yield model
    finally:
        _MODEL.reset(token)


# ---- bronze ---------------------------------------------------------------------
def schedule_load(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season games listed in every landed schedule file, one row per listing (duplicates kept)."""
    return _lh(spark, root).schedule_games


def schedule_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and first and last game date of the loaded schedule."""
    return schedule.schedule_summary(_lh(spark, root).schedule_games)


def pending_games(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled regular-season games with no bronze payload yet."""
    return _lh(spark, root).pending_games


def payload_landing(spark: SparkSession, root: str) -> DataFrame:
    """The newest landed file of each pending game, shaped as a bronze row."""
    return _lh(spark, root).landed_payloads


def payload_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after the ingest: earlier payloads plus the newest files of pending games."""
    return _lh(spark, root).bronze


def payload_reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Bronze after applying the newest landed file of every scheduled game, loaded or not."""
    return _lh(spark, root).reprocessed_bronze


def ingestion_state_seed(spark: SparkSession, root: str) -> DataFrame:
    """Progress markers with the schedule loader's row added when missing."""
    return _lh(spark, root).ingestion_state_seeded


def ingestion_state_advance(spark: SparkSession, root: str) -> DataFrame:
    """Progress markers with the payload ingest stamped with the run date and time."""
    return _lh(spark, root).ingestion_state_advanced


def payload_field_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON field path of the stored and landed payloads, its value kinds and document count."""
    return _lh(spark, root).payload_field_inventory()


def payload_field_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Bronze payloads with and without a roster."""
    return profile.payload_field_coverage(_lh(spark, root).bronze)


# ---- silver events --------------------------------------------------------------
def silver_events_load(spark: SparkSession, root: str) -> DataFrame:
    """Silver events: one validated, de-duplicated row per game event."""
    return _lh(spark, root).events


def event_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Event rows rejected by the silver load, with their ordered error codes."""
    return _lh(spark, root).event_quarantine


def event_error_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every de-duplicated event row with its error codes and whether it is rejected."""
    return event_ops.error_tags(_lh(spark, root).event_batch)


def payload_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every play of every bronze payload with its array position and typed ids."""
    return event_ops.payload_plays(_lh(spark, root).bronze)


def event_scores_filled(spark: SparkSession, root: str) -> DataFrame:
    """Every play with the game's last known score carried forward."""
    return event_ops.scores_filled(_lh(spark, root).bronze)


def latest_event_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every play across all stored and landed payload versions."""
    return _lh(spark, root).latest_event_versions


def silver_events_reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Events after re-parsing corrected payloads of every game, corrections applied by key."""
    return _lh(spark, root, reuse=True).reprocessed_events


def shots_slice(spark: SparkSession, root: str) -> DataFrame:
    """Silver events that are shot attempts."""
    return event_ops.event_slice(_lh(spark, root).events, "shots")


def hits_slice(spark: SparkSession, root: str) -> DataFrame:
    """Silver events that are hits."""
    return event_ops.event_slice(_lh(spark, root).events, "hits")


def penalties_slice(spark: SparkSession, root: str) -> DataFrame:
    """Silver events that are penalties, delayed penalties included."""
    return event_ops.event_slice(_lh(spark, root).events, "penalties")


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver events per event type, as stored."""
    return profile.value_counts(_lh(spark, root).events, "event_type", "events")


def latest_events(spark: SparkSession, root: str) -> DataFrame:
    """The 20 newest silver events by game and order."""
    newest = profile.latest_rows(_lh(spark, root).events, ["game_id", "sort_order", "event_id"], 20)
    return newest.select(
        "game_id", "event_id", "sort_order", "event_type", "period_number", "time_in_period",
        "event_owner_team_id",
    )


def event_strength_states(spark: SparkSession, root: str) -> DataFrame:
    """Each event's decoded situation code and the owning team's strength state."""
    return with_strength_state(_lh(spark, root).events).select(*EVENT_STRENGTH_COLUMNS)


def event_score_states(spark: SparkSession, root: str) -> DataFrame:
    """Each event labelled Leading, Tied or Trailing for the owning team."""
    return with_score_state(_lh(spark, root).events).select("game_id", "event_id", "score_state")


# ---- silver rosters ------------------------------------------------------------
def silver_roster_load(spark: SparkSession, root: str) -> DataFrame:
    """Valid player-game roster rows of the bronze payloads."""
    return _lh(spark, root).roster


def roster_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected roster spots with their ordered error codes."""
    return _lh(spark, root).roster_quarantine


def roster_names(spark: SparkSession, root: str) -> DataFrame:
    """Roster first and last names normalized from text or localized objects."""
    return roster_ops.roster_names(_lh(spark, root).bronze)


def players_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The player table after loading the earlier payloads' rosters, then the new ones."""
    return _lh(spark, root).players


def games_played(spark: SparkSession, root: str) -> DataFrame:
    """Distinct games per season, player and team."""
    return roster_ops.games_played(_lh(spark, root).roster)


def top_players_by_games(spark: SparkSession, root: str) -> DataFrame:
    """The 50 season-player-team rows with the most games."""
    played = roster_ops.games_played(_lh(spark, root).roster)
    order = [F.col("games").desc(), F.col("season"), F.col("player_id"), F.col("team_id")]
    return profile.top_k(played, order, 50)


def avg_roster_size(spark: SparkSession, root: str) -> DataFrame:
    """Average number of rostered players per game."""
    return roster_ops.avg_roster_size(_lh(spark, root).roster)


def player_current_team(spark: SparkSession, root: str) -> DataFrame:
    """Each player's team in their latest rostered game."""
    return roster_ops.player_current_team(_lh(spark, root).roster)


def dim_player(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension with full names."""
    return _lh(spark, root).dim_player


def dim_team(spark: SparkSession, root: str) -> DataFrame:
    """Team dimension: latest and all schedule abbreviations, division and conference."""
    return _lh(spark, root).dim_team


def enriched_shot_facts(spark: SparkSession, root: str) -> DataFrame:
    """Shot attempts with shooter, goalie, team and game descriptions."""
    lh = _gold(spark, root)
    return dimensions.enrich_shot_facts(lh.fact_shot_attempt, lh.dim_player, lh.dim_team, lh.schedule_games)


# ---- gold facts and KPIs ---------------------------------------------------------
def fact_shot_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Gold shot-attempt fact with outcome flags."""
    return _lh(spark, root).fact_shot_attempt


def fact_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Gold penalty fact with major and minor flags."""
    return _lh(spark, root).fact_penalty


def fact_hit(spark: SparkSession, root: str) -> DataFrame:
    """Gold hit fact with hitter and hittee."""
    return _lh(spark, root).fact_hit


def shot_grid_limits(spark: SparkSession, root: str) -> DataFrame:
    """Largest observed grid bins, which fix the half-rink fold."""
    return _lh(spark, root).shot_grid_limits


def penalty_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each penalty as player-taken, player-drawn and team-taken rows."""
    return _lh(spark, root).penalty_roles


def shot_span_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Ice-time proxy per game, team and strength state from shot-attempt times."""
    return _lh(spark, root).shot_span_exposure


def game_hit_rates(spark: SparkSession, root: str) -> DataFrame:
    """Hits per 60 proxy minutes per game, team and strength state."""
    return _gold(spark, root).game_hit_rates


def kpi_goalie_location_grid(spark: SparkSession, root: str) -> DataFrame:
    """Shots on goal and goals against each goalie per season and grid cell, folded."""
    return _gold(spark, root).kpi_goalie_location_grid


def kpi_penalties_taken_drawn(spark: SparkSession, root: str) -> DataFrame:
    """Penalties taken and drawn per player and team by state, zone, type and minutes."""
    return _lh(spark, root).kpi_penalties_taken_drawn


def kpi_blocks_vs_sog(spark: SparkSession, root: str) -> DataFrame:
    """Blocked shots and shots on goal per team, season and strength state."""
    return _lh(spark, root).kpi_blocks_vs_sog


def kpi_player_shot_miss_map(spark: SparkSession, root: str) -> DataFrame:
    """Attempts and misses per shooter, season, cell and shot type, folded."""
    return _gold(spark, root).kpi_player_shot_miss_map


def kpi_hits_60_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Hits per 60 per team, season and strength state (mean of game rates)."""
    return _gold(spark, root).kpi_hits_60_by_state


def semantic_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Strength, zone and score-state combinations in the shot fact, with labels."""
    shots = _lh(spark, root).fact_shot_attempt
    return measures.semantic_dimensions(with_score_state(with_strength_state(shots)))


# ---- measures -------------------------------------------------------------------------
def top_goalie_cells(spark: SparkSession, root: str) -> DataFrame:
    """The ten goalie grid rows with the most shots on goal."""
    k1 = _gold(spark, root).kpi_goalie_location_grid
    order = [F.col("shots").desc()] + [F.col(c).asc_nulls_first() for c in
                                       ("season", "goalie_player_id", "x_bin", "y_bin")]
    return profile.top_k(k1, order, 10).select("rank", "season", "goalie_player_id", "x_bin", "y_bin",
                                               "shots", "goals")


def save_pct_vs_league(spark: SparkSession, root: str) -> DataFrame:
    """Goalie save percentage per season and shot type against the league (20-shot minimum)."""
    return measures.save_pct_vs_league(_gold(spark, root).fact_shot_attempt, min_shots=20)


def save_pct_summary(spark: SparkSession, root: str) -> DataFrame:
    """Goalie save percentage per season over all shot types against the league."""
    return measures.save_pct_summary(_gold(spark, root).fact_shot_attempt)


def qualified_goalies(spark: SparkSession, root: str) -> DataFrame:
    """Goalies facing at least 200 shots on goal in a season."""
    return _gold(spark, root).qualified_goalies(200)


def goalie_cells_vs_league(spark: SparkSession, root: str) -> DataFrame:
    """Qualified goalies' goal rate per folded cell against the league rate there."""
    return goalie_cells_vs_league_at(spark, root, minimum=200, min_cell=5)


def thresholded_miss_map(spark: SparkSession, root: str) -> DataFrame:
    """Shooter miss rate per folded cell, thin cells and low-volume shooters removed."""
    return measures.thresholded_miss_map(_gold(spark, root).kpi_player_shot_miss_map, min_cell=4, min_season=50)


def net_penalties(spark: SparkSession, root: str) -> DataFrame:
    """Penalties taken, drawn and net per player and season."""
    return measures.net_penalties(_lh(spark, root).penalty_roles)


def penalty_mix_vs_league(spark: SparkSession, root: str) -> DataFrame:
    """Each player's penalty shares by zone, score state and kind beside the league's."""
    return measures.penalty_mix_vs_league(_gold(spark, root).fact_penalty)


def hits_60_by_game_state(spark: SparkSession, root: str) -> DataFrame:
    """Team hits per 60 by strength state and score state together."""
    lh = _gold(spark, root)
    from rinkframe.operators.kpis import hits_60_by_game_state as plan

    return plan(lh.fact_shot_attempt, lh.fact_hit)


def hits_60_league_rank(spark: SparkSession, root: str) -> DataFrame:
    """Team hits per 60 against the league average, with league rank."""
    return measures.hits_60_league_rank(_gold(spark, root).kpi_hits_60_by_state)


def hits_60_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Team hits per 60 against the division average, with division rank."""
    lh = _gold(spark, root)
    return measures.hits_60_by_division(lh.kpi_hits_60_by_state, lh.landed.teams)


def penalty_cross_filter(spark: SparkSession, root: str) -> DataFrame:
    """Taken, drawn and net per player for every selection of zone, score state and type."""
    return measures.penalty_cross_filter(_lh(spark, root).penalty_roles_with_score_state())


# ---- serving views ------------------------------------------------------------------
def v_fact_shot_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Serving view of shot attempts with renamed ids and a zone label."""
    return views.v_fact_shot_attempt(_lh(spark, root).fact_shot_attempt)


def v_fact_penalty(spark: SparkSession, root: str) -> DataFrame:
    """Serving view of penalties with the team renamed and a zone label."""
    return views.v_fact_penalty(_lh(spark, root).fact_penalty)


def v_fact_hit(spark: SparkSession, root: str) -> DataFrame:
    """Serving view of hits with the team renamed and a zone label."""
    return views.v_fact_hit(_lh(spark, root).fact_hit)


def v_goalie_location_grid(spark: SparkSession, root: str) -> DataFrame:
    """Serving view of the goalie grid with goal rate."""
    return views.v_goalie_location_grid(_gold(spark, root).kpi_goalie_location_grid)


def v_penalties_taken_drawn(spark: SparkSession, root: str) -> DataFrame:
    """Serving view of penalties taken and drawn with strength columns and zone label."""
    return views.v_penalties_taken_drawn(_lh(spark, root).kpi_penalties_taken_drawn)


def v_blocks_vs_sog(spark: SparkSession, root: str) -> DataFrame:
    """Serving view of blocks against shots on goal with strength columns and ratio."""
    return views.v_blocks_vs_sog(_lh(spark, root).kpi_blocks_vs_sog)


def v_player_shot_miss_map(spark: SparkSession, root: str) -> DataFrame:
    """Serving view of the shooter miss map."""
    return views.v_player_shot_miss_map(_gold(spark, root).kpi_player_shot_miss_map)


def v_hits_60_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Serving view of team hits per 60 with strength columns."""
    return views.v_hits_60_by_state(_gold(spark, root).kpi_hits_60_by_state)


def v_goalie_location_grid_league(spark: SparkSession, root: str) -> DataFrame:
    """League goal rate per season and folded cell, pooled over all goalies."""
    return _gold(spark, root).v_goalie_location_grid_league


# ---- audit ---------------------------------------------------------------------------
def dq_run(spark: SparkSession, root: str) -> DataFrame:
    """This run's data-quality audit rows over the three facts and five KPI tables."""
    return _gold(spark, root).dq_results()


def dq_failure_samples(spark: SparkSession, root: str) -> DataFrame:
    """Up to 50 failing rows per fact check, smallest keys first."""
    return _gold(spark, root).dq_failure_samples()


def dq_run_report(spark: SparkSession, root: str) -> DataFrame:
    """This run's audit rows by status and failures, numbered."""
    lh = _gold(spark, root)
    return quality.dq_run_report(lh.dq_results(), lh.now)


def fact_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every duplicated key in the shot-attempt fact."""
    return quality.fact_duplicate_keys(_lh(spark, root).fact_shot_attempt)


def goalie_cells_vs_league_at(spark: SparkSession, root: str, minimum: int = 200,
                              min_cell: int = 5) -> DataFrame:
    """Goalie cells against the league with chosen thresholds."""
    lh = _gold(spark, root)
    return measures.goalie_cells_vs_league(
        lh.kpi_goalie_location_grid, lh.v_goalie_location_grid_league, lh.qualified_goalies(minimum),
        min_cell=min_cell,
    )


def _run_folder(spark: SparkSession, label: str) -> tuple[str, str]:
    """A new folder under the shared checkpoint folder, and a catalog name for it."""
    import uuid

    from rinkframe.sources.store import shared_checkpoint_dir

    tag = uuid.uuid4().hex[:12]
    return f"{shared_checkpoint_dir(spark).rstrip('/')}/{label}-{tag}", f"{label}_{tag}"


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The nightly job end to end into a new store; returns the run's audit rows."""
    from rinkframe.plans.jobs import Runner
    from rinkframe.sources.landed import LandedTables
    from rinkframe.sources.store import TableStore

    folder, database = _run_folder(spark, "full_refresh")
    runner = Runner(TableStore(spark, folder, database), LandedTables.from_dir(spark, root))
    return runner.full_refresh()


def stream_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed payload files streamed into bronze and silver; returns the events table."""
    from rinkframe.sources.landed import table_path
    from rinkframe.sources.store import TableStore
    from rinkframe.streaming.payload_stream import PayloadStream

    lh = _lh(spark, root)
    folder, database = _run_folder(spark, "stream_payloads")
    stream = PayloadStream(TableStore(spark, f"{folder}/tables", database), lh.schedule_games, lh.now)
    stream.start(lh.landed.pbp_raw, lh.landed.ingestion_state)
    stream.run(table_path(root, "pbp_landing"), f"{folder}/checkpoint")
    return stream.events()


# ---- further measures of the same model ------------------------------------------------
def goalie_save_pct_by_strength(spark: SparkSession, root: str) -> DataFrame:
    """Goalie save percentage by the shooting team's strength state against the league."""
    shots = with_strength_state(_gold(spark, root).fact_shot_attempt)
    return measures.goalie_save_pct_by_strength(shots, min_shots=20)


def shooter_conversion_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Shots on goal, goals and conversion per shooter, season and zone."""
    return measures.shooter_conversion_by_zone(_lh(spark, root).fact_shot_attempt)


def team_special_teams(spark: SparkSession, root: str) -> DataFrame:
    """Shot attempts, shots on goal and goals per team and season by strength situation."""
    return measures.team_special_teams(with_strength_state(_lh(spark, root).fact_shot_attempt))


def goalie_rebound_control(spark: SparkSession, root: str) -> DataFrame:
    """Saves per goalie and season, and how many allowed a quick same-team follow-up."""
    return measures.goalie_rebound_control(_lh(spark, root).fact_shot_attempt)


def penalty_kill_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Goals for and against during each team's penalties, and penalties survived, per season."""
    lh = _gold(spark, root)
    return measures.penalty_kill_outcomes(lh.fact_penalty, lh.fact_shot_attempt)


def final_score_audit(spark: SparkSession, root: str) -> DataFrame:
    """Recorded goals of every finished game against its official final score."""
    lh = _lh(spark, root)
    return quality.final_score_audit(lh.bronze, lh.fact_shot_attempt)


def player_team_stints(spark: SparkSession, root: str) -> DataFrame:
    """Player team history: one dated row per unbroken spell with a team."""
    return roster_ops.player_team_stints(_lh(spark, root).roster)


def event_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every play that the feed added, changed or removed between successive fetches of its game."""
    landed = _lh(spark, root).landed
    return change_log.event_change_log(landed.pbp_raw, landed.pbp_landing)


def expected_goals(spark: SparkSession, root: str) -> DataFrame:
    """The chance of a goal for every unblocked shot attempt, by a stored model of earlier seasons."""
    shots = _gold(spark, root).fact_shot_attempt
    folder, _ = _run_folder(spark, "expected_goals")
    goals_model.train_expected_goals(shots, folder)
    return goals_model.expected_goals(shots, folder)


def line_change_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Shot attempts for and against in the minute after each face-off, per team, zone and season."""
    lh = _gold(spark, root)
    return measures.faceoff_pressure(lh.gold_events, lh.fact_shot_attempt)


def player_form(spark: SparkSession, root: str) -> DataFrame:
    """Each player's figures over the last ten games as known before each game, and the goals then scored."""
    lh = _gold(spark, root)
    return scouting.player_form(lh.roster, lh.fact_shot_attempt, lh.fact_penalty, lh.fact_hit)


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Goal margin per team and season, adjusted for the strength of the opponents."""
    return ratings.team_ratings(ratings.game_margins(_lh(spark, root).bronze))


def style_vs_success(spark: SparkSession, root: str) -> DataFrame:
    """How far hits, penalties, blocks and shots go with a team's goal margin, per season."""
    lh = _gold(spark, root)
    rated = ratings.team_ratings(ratings.game_margins(lh.bronze))
    return ratings.style_vs_success(rated, lh.kpi_hits_60_by_state, lh.kpi_penalties_taken_drawn, lh.kpi_blocks_vs_sog)


def scouting_report(spark: SparkSession, root: str) -> DataFrame:
    """For each side of every coming game: the opponent's main goalie and weak spots, penalties and hits."""
    lh = _gold(spark, root)
    shots = lh.fact_shot_attempt
    cells = measures.goalie_cells_vs_league(lh.kpi_goalie_location_grid, lh.v_goalie_location_grid_league, lh.qualified_goalies())
    return scouting.scouting_report(
        schedule.newest_listings(lh.landed.schedule_docs),
        scouting.main_goalies(roster_ops.player_current_team(lh.roster), shots),
        measures.save_pct_vs_league(shots), cells, lh.fact_penalty, measures.hits_60_league_rank(lh.kpi_hits_60_by_state),
    )


# ---- rehearsals of the stored jobs -------------------------------------------------------
def _new_runner(spark: SparkSession, root: str, label: str, **options):
    """A runner with the actual time over a new store."""
    from rinkframe.plans.jobs import Runner
    from rinkframe.sources.landed import LandedTables
    from rinkframe.sources.store import TableStore

    folder, database = _run_folder(spark, label)
    return Runner(TableStore(spark, folder, database), LandedTables.from_dir(spark, root), now=None, **options)


class Outage(RuntimeError):
    """A failure that a rehearsal causes on purpose."""


def nightly_resume(spark: SparkSession, root: str) -> DataFrame:
    """A nightly run that fails between quarantine and events and is started again, stage by stage."""

    def fail(step: str) -> None:
        if step == "events quarantined":
            raise Outage(step)

    runner = _new_runner(spark, root, "nightly_resume", reached=fail)
    try:
        runner.full_refresh()
    except Outage:
        runner.reached = lambda step: None
        runner.full_refresh()
    return runner.stage_report()


def publish_serving_views(spark: SparkSession, root: str) -> DataFrame:
    """The published views over a nightly run's tables, as another session sees them."""
    from rinkframe.plans.serving import published_views

    runner = _new_runner(spark, root, "publish_views")
    runner.full_refresh()
    return published_views(runner.store)


def dq_drift(spark: SparkSession, root: str) -> DataFrame:
    """The audit of the stored gold tables before and after newly landed games arrive."""
    runner = _new_runner(spark, root, "dq_drift")
    runner.bootstrap()
    previous = runner.audit_loaded_games()
    runner.schedule_job()
    runner.ingest_job()
    return quality.audit_drift(runner.store.read("dq_results"), previous, runner.audit_loaded_games())


def _loaded_runner(spark: SparkSession, root: str, label: str):
    """A runner whose new store holds the schedule, bronze and events of a first load."""
    runner = _new_runner(spark, root, label)
    runner.bootstrap()
    runner.schedule_job()
    runner.ingest_job()
    runner.silver_events_job()
    return runner


def kpi_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Whose published KPI figures change when corrected payloads are applied."""
    runner = _loaded_runner(spark, root, "kpi_restatement")
    runner.gold_jobs()
    return runner.restate_kpis()


def missing_game_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Finished games without events: recovered from a landed file, or to be fetched again."""
    return _loaded_runner(spark, root, "missing_games").recover_missing_games()


def season_over_season(spark: SparkSession, root: str) -> DataFrame:
    """Each team against its season before, with the season that an earlier release stored."""
    from rinkframe.sources.landed import read_table

    runner = _new_runner(spark, root, "season_over_season")
    runner.adopt_events(read_table(spark, root, "old_events"))
    runner.bootstrap()
    runner.schedule_job()
    runner.ingest_job()
    runner.silver_events_job()
    runner.gold_jobs()
    return runner.season_comparison()
