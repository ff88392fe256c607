"""The model's layers read from a store written by the jobs.

``StoredLakehouse`` answers the same questions as ``Lakehouse`` but scans the
stored bronze, silver, fact and KPI tables instead of re-parsing payload JSON,
so reports and dashboards cost one scan of a pre-aggregated table.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame

from rinkframe.operators import bronze as bronze_ops
from rinkframe.plans.lakehouse import DEFAULT_RUN_TIME, Lakehouse
from rinkframe.sources import schemas
from rinkframe.sources.landed import LandedTables
from rinkframe.sources.store import TableStore, season_first


class StoredLakehouse(Lakehouse):
    """Layers from ``store``; the landed tables are kept for version history and references."""

    def __init__(self, store: TableStore, landed: LandedTables, now: datetime = DEFAULT_RUN_TIME):
        super().__init__(landed, now)
        from rinkframe.plans.jobs import TABLES

        for table, (schema, parts) in TABLES.items():
            store.declare(table, schema, parts)
        self.store = store

    def _table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        df = self.store.read(name)
        return df.select(*(columns or season_first(df.columns)))

    @cached_property
    def schedule_games(self) -> DataFrame:
        return self._table("schedule_games", schemas.SCHEDULE_GAMES.fieldNames())

    @cached_property
    def pending_games(self) -> DataFrame:
        return bronze_ops.pending_games(self.schedule_games, self.bronze)

    @cached_property
    def bronze(self) -> DataFrame:
        return self._table("play_by_play_raw", schemas.PLAY_BY_PLAY_RAW.fieldNames())

    @cached_property
    def events(self) -> DataFrame:
        return self._table("events", schemas.EVENT_COLUMNS)

    @cached_property
    def gold_events(self) -> DataFrame:
        return self.events

    @cached_property
    def event_quarantine(self) -> DataFrame:
        return self._table("events_bad_records", schemas.EVENTS_BAD_RECORDS.fieldNames())

    @cached_property
    def roster(self) -> DataFrame:
        return self._table("player_game_roster", schemas.PLAYER_GAME_ROSTER.fieldNames())

    @cached_property
    def roster_quarantine(self) -> DataFrame:
        return self._table("roster_bad_records", schemas.ROSTER_BAD_RECORDS.fieldNames())

    @cached_property
    def players(self) -> DataFrame:
        return self._table("players", schemas.PLAYERS.fieldNames())

    @cached_property
    def fact_shot_attempt(self) -> DataFrame:
        return self._table("fact_shot_attempt")

    @cached_property
    def fact_penalty(self) -> DataFrame:
        return self._table("fact_penalty")

    @cached_property
    def fact_hit(self) -> DataFrame:
        return self._table("fact_hit")

    @cached_property
    def kpi_goalie_location_grid(self) -> DataFrame:
        return self._table("kpi_goalie_location_grid")

    @cached_property
    def kpi_player_shot_miss_map(self) -> DataFrame:
        return self._table("kpi_player_shot_miss_map")

    @cached_property
    def kpi_blocks_vs_sog(self) -> DataFrame:
        return self._table("kpi_blocks_vs_sog")

    @cached_property
    def kpi_penalties_taken_drawn(self) -> DataFrame:
        return self._table("kpi_penalties_taken_drawn")

    @cached_property
    def kpi_hits_60_by_state(self) -> DataFrame:
        return self._table("kpi_hits_60_by_state")
