"""The whole model derived lazily from the landed tables.

``Lakehouse`` composes the operators layer by layer: schedule, bronze, silver
events and rosters, facts, KPIs, views, measures and the audit.  Every
attribute is a lazy DataFrame; nothing runs until an action.  The batch jobs
in ``plans.jobs`` persist the same layers as tables.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.functions.game_state import with_score_state
from rinkframe.operators import (
    bronze as bronze_ops,
    dimensions,
    events as event_ops,
    facts,
    kpis,
    measures,
    merge,
    profile,
    quality,
    roster as roster_ops,
    schedule,
    views,
)
from rinkframe.sources.landed import LandedTables
from rinkframe.sources.schemas import PLAYERS
from rinkframe.sources.store import payload_batches, write_scratch

# a fixed run time keeps repeated runs of the reports identical
DEFAULT_RUN_TIME = datetime(2025, 4, 21, 6, 0, 0, tzinfo=timezone.utc)
PBP_PIPELINE = "pbp_ingest"
SCHEDULE_PIPELINE = "schedule_ingest"
SCHEDULE_START_DATE = date(2024, 10, 1)


class Lakehouse:
    """Lazy bronze, silver and gold layers over one set of landed tables."""

    def __init__(self, landed: LandedTables, now: datetime = DEFAULT_RUN_TIME, reuse: bool = False):
        """``reuse`` parses the payloads' events once and stores them in the shared
        folder, for gold plans that read them from several branches.  It also stores which
        files are loaded, so that payloads are not shuffled."""
        self.landed = landed
        self.spark: SparkSession = landed.spark
        self.now = now
        self.reuse = reuse

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str, now: datetime = DEFAULT_RUN_TIME,
                 reuse: bool = False) -> "Lakehouse":
        return cls(LandedTables.from_dir(spark, root), now, reuse)

    # ---- bronze ---------------------------------------------------------------
    @cached_property
    def schedule_games(self) -> DataFrame:
        return schedule.load_schedule(self.landed.schedule_docs, self.now)

    @cached_property
    def pending_games(self) -> DataFrame:
        return bronze_ops.pending_games(self.schedule_games, self.landed.pbp_raw)

    def _newest_files(self, games: DataFrame) -> DataFrame:
        files = bronze_ops.newest_files(self.landed.pbp_landing, games)
        return write_scratch(files) if self.reuse else files

    @cached_property
    def landed_files(self) -> DataFrame:
        """The newest landed file of each pending game."""
        return self._newest_files(self.pending_games)

    @cached_property
    def landed_payloads(self) -> DataFrame:
        """The newest landed file of each pending game, shaped as bronze rows."""
        return bronze_ops.landed_payloads(self.landed.pbp_landing, self.landed_files)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze after the ingest job: earlier payloads upserted with the new ones."""
        return bronze_ops.upsert_payloads(self.landed.pbp_raw, self.landed_payloads, self.landed_files)

    @cached_property
    def reprocessed_bronze(self) -> DataFrame:
        """Bronze after applying the newest landed file of every scheduled game."""
        files = self._newest_files(self.schedule_games)
        return bronze_ops.upsert_payloads(self.landed.pbp_raw, bronze_ops.landed_payloads(self.landed.pbp_landing, files), files)

    @cached_property
    def ingestion_state_seeded(self) -> DataFrame:
        return merge.seed_ingestion_state(
            self.landed.ingestion_state, SCHEDULE_PIPELINE, SCHEDULE_START_DATE, self.now
        )

    @cached_property
    def ingestion_state_advanced(self) -> DataFrame:
        return merge.advance_ingestion_state(self.landed.ingestion_state, PBP_PIPELINE, self.now)

    # ---- silver events -------------------------------------------------------
    @cached_property
    def event_batch(self) -> DataFrame:
        return event_ops.event_batch(self.bronze)

    @cached_property
    def events(self) -> DataFrame:
        return event_ops.good_events(self.event_batch)

    @cached_property
    def gold_batch(self) -> DataFrame:
        """The event batch without its raw details, which gold does not use."""
        batch = self.event_batch.drop("details_json")
        if not self.reuse:
            return batch
        with payload_batches(self.spark):
            return write_scratch(batch)

    @cached_property
    def gold_events(self) -> DataFrame:
        return self.gold_batch.where(~F.col("is_bad"))

    @cached_property
    def event_quarantine(self) -> DataFrame:
        return event_ops.quarantined_events(self.event_batch, self.now)

    @cached_property
    def reprocessed_events(self) -> DataFrame:
        """Events after re-parsing every game of the corrected bronze table."""
        with payload_batches(self.spark):
            corrected = write_scratch(event_ops.good_events(event_ops.event_batch(self.reprocessed_bronze)))
        return merge.upsert(self.events, corrected, ["game_id", "event_id"])

    # ---- silver rosters ------------------------------------------------------
    @cached_property
    def roster_batch(self) -> DataFrame:
        return roster_ops.roster_batch(self.bronze)

    @cached_property
    def roster(self) -> DataFrame:
        return roster_ops.roster_rows(self.roster_batch, self.now)

    @cached_property
    def roster_quarantine(self) -> DataFrame:
        return roster_ops.quarantined_roster(self.roster_batch, self.now)

    @cached_property
    def players(self) -> DataFrame:
        """Players after two loads: the earlier payloads' games, then the newly ingested ones."""
        first = roster_ops.valid_roster(roster_ops.roster_batch(self.landed.pbp_raw), self.now)
        second = roster_ops.valid_roster(roster_ops.roster_batch(self.landed_payloads), self.now)
        empty = self.spark.createDataFrame([], PLAYERS)
        table = roster_ops.upsert_players(empty, roster_ops.player_batch(first))
        return roster_ops.upsert_players(table, roster_ops.player_batch(second))

    # ---- gold facts ------------------------------------------------------------
    @cached_property
    def fact_shot_attempt(self) -> DataFrame:
        return facts.fact_shot_attempt(self.gold_events)

    @cached_property
    def fact_penalty(self) -> DataFrame:
        return facts.fact_penalty(self.gold_events)

    @cached_property
    def fact_hit(self) -> DataFrame:
        return facts.fact_hit(self.gold_events)

    @property
    def facts(self) -> dict[str, DataFrame]:
        return {
            "fact_shot_attempt": self.fact_shot_attempt,
            "fact_penalty": self.fact_penalty,
            "fact_hit": self.fact_hit,
        }

    # ---- gold KPIs -------------------------------------------------------------
    @cached_property
    def shot_grid_limits(self) -> DataFrame:
        return kpis.shot_grid_limits(self.fact_shot_attempt)

    @cached_property
    def kpi_goalie_location_grid(self) -> DataFrame:
        return kpis.kpi_goalie_location_grid(self.fact_shot_attempt)

    @cached_property
    def kpi_player_shot_miss_map(self) -> DataFrame:
        return kpis.kpi_player_shot_miss_map(self.fact_shot_attempt)

    @cached_property
    def kpi_blocks_vs_sog(self) -> DataFrame:
        return kpis.kpi_blocks_vs_sog(self.fact_shot_attempt)

    @cached_property
    def penalty_roles(self) -> DataFrame:
        return kpis.penalty_roles(self.fact_penalty)

    @cached_property
    def kpi_penalties_taken_drawn(self) -> DataFrame:
        return kpis.kpi_penalties_taken_drawn(self.penalty_roles)

    @cached_property
    def shot_span_exposure(self) -> DataFrame:
        return kpis.shot_span_exposure(self.fact_shot_attempt)

    @cached_property
    def game_hit_rates(self) -> DataFrame:
        return kpis.game_hit_rates(self.fact_hit, self.shot_span_exposure)

    @cached_property
    def kpi_hits_60_by_state(self) -> DataFrame:
        return kpis.kpi_hits_60_by_state(self.game_hit_rates)

    @property
    def kpis(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in quality.KPI_TABLES}

    @cached_property
    def game_teams(self) -> DataFrame:
        """(game_id, home_team_id, away_team_id) of every payload's header."""
        if self.reuse:
            return self.gold_batch.select("game_id", "home_team_id", "away_team_id").distinct()
        return dimensions.header_teams(self.bronze)

    # ---- dimensions ----------------------------------------------------------------
    @cached_property
    def dim_player(self) -> DataFrame:
        return dimensions.dim_player(self.players)

    @cached_property
    def dim_team(self) -> DataFrame:
        return dimensions.dim_team(self.schedule_games, self.game_teams, self.landed.teams)

    # ---- league baselines ----------------------------------------------------------
    @cached_property
    def v_goalie_location_grid_league(self) -> DataFrame:
        return views.v_goalie_location_grid_league(self.kpi_goalie_location_grid)

    def qualified_goalies(self, minimum: int = 200) -> DataFrame:
        return measures.qualified_goalies(self.kpi_goalie_location_grid, minimum)

    def penalty_roles_with_score_state(self) -> DataFrame:
        roles = kpis.penalty_roles(with_score_state(self.fact_penalty), keep=("score_state",))
        return roles

    # ---- audit -----------------------------------------------------------------------
    def dq_results(self, run_ts: datetime | None = None) -> DataFrame:
        return quality.dq_results(self.facts, self.kpis, self.gold_events, run_ts or self.now)

    def dq_failure_samples(self, run_ts: datetime | None = None) -> DataFrame:
        return quality.failure_samples(self.facts, run_ts or self.now)

    # ---- payload versions --------------------------------------------------------
    @cached_property
    def payload_versions(self) -> DataFrame:
        """Every stored and landed version of every payload, with its version time and path."""
        raw = self.landed.pbp_raw.select(
            "game_id", "season", "source_url", "raw_json", "ingested_at",
            F.col("ingested_at").alias("version_time"), F.lit(None).cast("string").alias("version_path"),
        )
        landed = self.landed.pbp_landing.select(
            "game_id", "season", "source_url", "raw_json", F.col("fetched_at").alias("ingested_at"),
            F.col("fetched_at").alias("version_time"), F.col("file_path").alias("version_path"),
        )
        return raw.unionByName(landed)

    @cached_property
    def latest_event_versions(self) -> DataFrame:
        return event_ops.latest_event_versions(self.payload_versions)

    @cached_property
    def payload_documents(self) -> DataFrame:
        return self.landed.pbp_raw.select("raw_json").unionByName(self.landed.pbp_landing.select("raw_json"))

    def payload_field_inventory(self) -> DataFrame:
        return profile.payload_field_inventory(self.payload_documents)
