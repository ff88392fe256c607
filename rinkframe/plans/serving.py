"""Publishes the slice and serving views over a store's tables.

Views are SQL text, so each query re-reads the current tables: a view stores
no data and always follows its table.  Their logic mirrors ``operators.views``
and the label constants are shared.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions.game_state import STRENGTH_LABELS
from rinkframe.functions.labels import ZONE_LABELS
from rinkframe.operators.events import SLICE_TYPES
from rinkframe.sources.schemas import EVENT_COLUMNS
from rinkframe.sources.store import TableStore, season_first


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def zone_label_sql(col: str = "zone_code") -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in ZONE_LABELS.items())
    return f"CASE {whens} ELSE 'Unknown' END"


def strength_columns_sql(col: str = "owner_strength_state") -> str:
    bare = f"(CASE WHEN startswith({col}, 'EN_') THEN substr({col}, 4) ELSE {col} END)"
    code = f"substr({bare}, 1, 2)"
    labels = " ".join(f"WHEN {code} = '{k}' THEN '{v}'" for k, v in STRENGTH_LABELS.items())
    return ", ".join(
        [
            f"coalesce(startswith({col}, 'EN_'), false) AS empty_net_flag",
            f"CASE WHEN {code} IN ({_quoted(STRENGTH_LABELS)}) THEN {code} END AS state",
            f"try_cast(regexp_extract({bare}, '_([0-9]+)v', 1) AS INT) AS owner_skaters",
            f"try_cast(regexp_extract({bare}, 'v([0-9]+)$', 1) AS INT) AS opp_skaters",
            f"coalesce(CASE {labels} END, 'Other') AS state_label",
        ]
    )


def _fact_columns(store: TableStore, table: str, renames: dict[str, str]) -> str:
    cols = []
    for c in season_first(store.read(table).columns):
        cols.append(f"{c} AS {renames[c]}" if c in renames else c)
        if c == "zone_code":
            cols.append(f"{zone_label_sql()} AS zone_label")
    return ", ".join(cols)


def view_sql(store: TableStore) -> dict[str, str]:
    t = store.name
    events = ", ".join(EVENT_COLUMNS)
    sql = {
        f"{kind}_slice": f"SELECT {events} FROM {t('events')} WHERE event_type_lc IN ({_quoted(types)})"
        for kind, types in SLICE_TYPES.items()
    }
    if store.exists("fact_shot_attempt"):
        sql["v_fact_shot_attempt"] = (
            f"SELECT {_fact_columns(store, 'fact_shot_attempt', {'event_owner_team_id': 'team_id', 'shooter_player_id': 'player_id'})} "
            f"FROM {t('fact_shot_attempt')}"
        )
        sql["v_fact_penalty"] = (
            f"SELECT {_fact_columns(store, 'fact_penalty', {'event_owner_team_id': 'team_id'})} "
            f"FROM {t('fact_penalty')}"
        )
        sql["v_fact_hit"] = (
            f"SELECT {_fact_columns(store, 'fact_hit', {'event_owner_team_id': 'team_id'})} FROM {t('fact_hit')}"
        )
    if store.exists("kpi_goalie_location_grid"):
        sql["v_goalie_location_grid"] = (
            "SELECT season, goalie_player_id AS player_id, x_bin, y_bin, rink_x, rink_y, viz_rink_x, "
            "viz_rink_y, shots, goals, try_divide(goals, shots) AS goal_rate "
            f"FROM {t('kpi_goalie_location_grid')}"
        )
        sql["v_goalie_location_grid_league"] = (
            "SELECT season, rink_x, rink_y, max(viz_rink_x) AS viz_rink_x, max(viz_rink_y) AS viz_rink_y, "
            "sum(shots) AS league_shots, sum(goals) AS league_goals, "
            "try_divide(sum(goals), sum(shots)) AS league_goal_rate "
            f"FROM {t('kpi_goalie_location_grid')} GROUP BY season, rink_x, rink_y"
        )
        sql["v_penalties_taken_drawn"] = (
            "SELECT season, entity_type, entity_id, role, owner_strength_state, "
            f"{strength_columns_sql()}, zone_code, {zone_label_sql()} AS zone_label, penalty_type_code, "
            f"penalty_minutes, penalties FROM {t('kpi_penalties_taken_drawn')}"
        )
        sql["v_blocks_vs_sog"] = (
            f"SELECT season, entity_type, entity_id, owner_strength_state, {strength_columns_sql()}, "
            f"blocks, sog, try_divide(blocks, sog) AS blocks_per_sog FROM {t('kpi_blocks_vs_sog')}"
        )
        sql["v_player_shot_miss_map"] = (
            "SELECT season, player_id, shot_type, x_bin, y_bin, rink_x, rink_y, viz_rink_x, viz_rink_y, "
            f"attempts, misses, miss_rate FROM {t('kpi_player_shot_miss_map')}"
        )
        sql["v_hits_60_by_state"] = (
            f"SELECT season, team_id, owner_strength_state, {strength_columns_sql()}, hits, proxy_seconds, "
            f"hits_per_60 FROM {t('kpi_hits_60_by_state')}"
        )
    return sql


def publish_views(store: TableStore) -> list[str]:
    """Creates or replaces the views in the store's database; returns their names.

    Their definitions are stored beside the tables, so every application that opens the
    store later sees them.
    """
    sql = view_sql(store)
    store.publish_views(sql)
    return list(sql)


def published_views(store: TableStore) -> DataFrame:
    """view_name, column_names and row_count of each view, as an application finds them that opens the store anew.

    It gets a database of its own, so that all it knows comes from the stored definitions.
    """
    opened = TableStore(store.spark.newSession(), store.root, f"{store.database}_{uuid.uuid4().hex[:8]}")
    counts = None
    for name in view_sql(store):
        view = opened.spark.table(f"{opened.database}.{name}")
        row = view.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("view_name"), F.array(*map(F.lit, view.columns)).alias("column_names"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts
