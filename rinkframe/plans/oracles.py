"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each ``<name>.sql`` beside this module computes one query's result over the
landed tables registered as views under their own names.  Queries over silver
events share ``silver_events.sql``, a list of CTEs rebuilding bronze and the
events table, and ``gold_kpis.sql`` adds the KPI tables; their files hold only
the final SELECT (or, when it starts with a comma, further CTEs and then the
SELECT); ``silver_roster.sql`` rebuilds roster candidates the same way, and
``versioned_events.sql`` applies the silver rules per payload version and keeps the
newest valid row per event, for the stream and the reprocessing run.  Tests compare the Spark
plans with them.
"""

from __future__ import annotations

from importlib import resources

STANDALONE = ("schedule_load_summary", "pending_games", "payload_landing", "event_type_counts")
OVER_SILVER_EVENTS = (
    "event_strength_states",
    "event_score_states",
    "fact_shot_attempt",
    "fact_penalty",
    "fact_hit",
    "shot_grid_limits",
    "kpi_goalie_location_grid",
    "kpi_blocks_vs_sog",
    "penalty_roles",
    "shot_span_exposure",
)
OVER_GOLD_KPIS = (
    "kpi_player_shot_miss_map",
    "kpi_penalties_taken_drawn",
    "game_hit_rates",
    "kpi_hits_60_by_state",
    "net_penalties",
    "qualified_goalies",
    "v_goalie_location_grid_league",
    "save_pct_vs_league",
    "save_pct_summary",
    "hits_60_league_rank",
    "hits_60_by_division",
    "thresholded_miss_map",
    "semantic_dimensions",
    "top_goalie_cells",
    "latest_events",
    "v_goalie_location_grid",
    "v_penalties_taken_drawn",
    "v_blocks_vs_sog",
    "v_player_shot_miss_map",
    "v_hits_60_by_state",
    "goalie_cells_vs_league",
    "penalty_mix_vs_league",
    "penalty_cross_filter",
    "hits_60_by_game_state",
    "goalie_save_pct_by_strength",
    "shooter_conversion_by_zone",
    "team_special_teams",
    "goalie_rebound_control",
)
OVER_AUDIT = ("dq_run", "dq_run_report")
VERSIONED = ("stream_payloads", "silver_events_reprocess")
# the nightly run's output is that run's audit rows
SAME_AS = {"full_refresh": "dq_run"}
OVER_SILVER_EVENTS += (
    "payload_plays",
    "event_scores_filled",
    "event_quarantine",
    "event_error_tags",
    "silver_events_load",
    "shots_slice",
    "hits_slice",
    "penalties_slice",
    "payload_ingest",
    "payload_field_coverage",
    "fact_duplicate_keys",
    "v_fact_shot_attempt",
    "v_fact_penalty",
    "v_fact_hit",
)
STANDALONE += (
    "ingestion_state_seed",
    "ingestion_state_advance",
    "schedule_load",
    "latest_event_versions",
    "payload_reprocess",
    "payload_field_inventory",
)
OVER_SILVER_ROSTER = (
    "roster_names",
    "silver_roster_load",
    "games_played",
    "avg_roster_size",
    "player_current_team",
    "top_players_by_games",
    "roster_quarantine",
)
OVER_PLAYERS = ("players_upsert", "dim_player", "dim_team", "enriched_shot_facts")
CHECKED_QUERIES = (
    STANDALONE + OVER_SILVER_EVENTS + OVER_GOLD_KPIS + OVER_SILVER_ROSTER + OVER_PLAYERS + OVER_AUDIT
    + VERSIONED + tuple(SAME_AS)
)


def _read(name: str) -> str:
    return resources.files("rinkframe.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    name = SAME_AS.get(name, name)
    if name in VERSIONED:
        parts = (f"{name}_versions", "versioned_events")
        return "WITH " + ",\n".join(_read(p) for p in parts) + "\n" + _read("versioned_events_select")
    if name in OVER_SILVER_EVENTS:
        return f"WITH {_read('silver_events')}\n{_read(name)}"
    if name in OVER_AUDIT:
        return f"WITH {_read('silver_events')},\n{_read('gold_kpis')}\n{_read('dq_results')}\n{_read(name)}"
    if name in OVER_PLAYERS:
        parts = ("silver_events", "silver_roster", "players")
        return "WITH " + ",\n".join(_read(p) for p in parts) + "\n" + _read(name)
    if name in OVER_SILVER_ROSTER:
        return f"WITH {_read('silver_events')},\n{_read('silver_roster')}\n{_read(name)}"
    if name in OVER_GOLD_KPIS:
        return f"WITH {_read('silver_events')},\n{_read('gold_kpis')}\n{_read(name)}"
    return _read(name)


def silver_events_ctes() -> str:
    """The CTE list rebuilding bronze and silver events, for SQL written elsewhere."""
    return _read("silver_events")


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in CHECKED_QUERIES}
