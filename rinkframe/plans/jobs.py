"""Batch jobs: each stage reads what the previous stage stored and writes its tables.

Stage order follows the model: schedule, bronze ingest, silver events, silver
rosters, gold facts, KPIs, serving views, data-quality audit.  On the nightly
path the sources hold only games the target lacks, so the keyed upserts reduce
to appends and no stored partition is rewritten; reprocessing and streaming
merge and rewrite only the (season, game block) partitions they touch.

The start and end of every stage are stored.  A run that fails is taken up again
at the failed stage by the next start, under the time at which it first began.
Every stage can be repeated after a failure at any of its writes: loaded games
and rows of the same run are skipped or replaced.  Within a stage, quarantine
and player tables are written before events and rosters (a game counts as
processed once it appears there), and progress markers last.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkframe.operators import (
    bronze as bronze_ops,
    events as event_ops,
    facts,
    kpis,
    merge,
    quality,
    recovery,
    restatement,
    roster as roster_ops,
    schedule,
    scouting,
)
from rinkframe.plans.lakehouse import (
    DEFAULT_RUN_TIME,
    PBP_PIPELINE,
    SCHEDULE_PIPELINE,
    SCHEDULE_START_DATE,
)
from rinkframe.plans import serving
from rinkframe.sources import schemas
from rinkframe.sources.landed import LandedTables
from rinkframe.sources.store import (
    GAME_PARTITIONS,
    TableStore,
    payload_batches,
    season_first,
    write_scratch,
    with_game_block,
    with_game_block_field,
)

# table -> (schema, partition columns); game-keyed tables carry the game block
TABLES = {
    "ingestion_state": (schemas.INGESTION_STATE, ()),
    "schedule_games": (schemas.SCHEDULE_GAMES, ()),
    "play_by_play_raw": (with_game_block_field(schemas.PLAY_BY_PLAY_RAW), GAME_PARTITIONS),
    "events": (with_game_block_field(schemas.EVENTS), GAME_PARTITIONS),
    "events_bad_records": (with_game_block_field(schemas.EVENTS_BAD_RECORDS), GAME_PARTITIONS),
    "players": (schemas.PLAYERS, ()),
    "player_game_roster": (with_game_block_field(schemas.PLAYER_GAME_ROSTER), GAME_PARTITIONS),
    "roster_bad_records": (with_game_block_field(schemas.ROSTER_BAD_RECORDS), GAME_PARTITIONS),
    "dq_results": (schemas.DQ_RESULTS, ()),
    "dq_failures": (schemas.DQ_FAILURES, ()),
    "stage_log": (schemas.STAGE_LOG, ()),
}
# The stages that write tables, in order, and the table that each is named for.
STAGES = {
    "schedule_load": "schedule_games",
    "payload_ingest": "play_by_play_raw",
    "silver_events_load": "events",
    "silver_roster_load": "player_game_roster",
    "fact_shot_attempt": "fact_shot_attempt",
    "fact_penalty": "fact_penalty",
    "fact_hit": "fact_hit",
    "kpi_goalie_location_grid": "kpi_goalie_location_grid",
    "kpi_penalties_taken_drawn": "kpi_penalties_taken_drawn",
    "kpi_blocks_vs_sog": "kpi_blocks_vs_sog",
    "kpi_player_shot_miss_map": "kpi_player_shot_miss_map",
    "kpi_hits_60_by_state": "kpi_hits_60_by_state",
    "dq_run": "dq_results",
}
FACT_TABLES = ("fact_shot_attempt", "fact_penalty", "fact_hit")


def ensure(store: TableStore, table: str) -> None:
    schema, parts = TABLES[table]
    store.ensure(table, schema, parts)


def upgrade_events_table(store: TableStore) -> list[str]:
    """Alters the stored events table in place to the current schema.

    Existing rows read NULL in added columns (nothing is back-filled); readers
    that meet an older table derive ``event_type_lc`` themselves.  Returns the
    added column names, none on a second call.
    """
    return store.add_missing_columns("events", schemas.EVENTS)


@dataclass
class Runner:
    """Runs the jobs of one store against one set of landed tables.

    ``now`` stamps the rows; None takes the clock when a run begins.  ``reached`` is
    called with the name of each write inside a stage before the next one, so that an
    outage can be rehearsed.
    """

    store: TableStore
    landed: LandedTables
    now: datetime | None = DEFAULT_RUN_TIME
    reached: Callable[[str], None] = lambda step: None

    def __post_init__(self) -> None:
        self.now = self.now or _clock()
        for table, (schema, parts) in TABLES.items():
            self.store.declare(table, schema, parts)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    # ---- bronze --------------------------------------------------------------------
    def bootstrap(self) -> None:
        """Seeds bronze and progress markers from the landed tables: the rows that the store lacks."""
        ensure(self.store, "ingestion_state")
        self.store.append_missing(self.landed.ingestion_state, "ingestion_state", ["pipeline_name"])
        ensure(self.store, "play_by_play_raw")
        self.reached("bronze created")
        self.store.append_missing(with_game_block(self.landed.pbp_raw), "play_by_play_raw", ["game_id", "season"])

    def schedule_job(self) -> DataFrame:
        """Appends every landed schedule file's regular-season games, once per run; seeds its marker."""
        ensure(self.store, "schedule_games")
        this_run = F.col("ingested_at") == F.lit(self.now).cast("timestamp")
        if self.store.read("schedule_games").where(this_run).isEmpty():
            self.store.append(schedule.load_schedule(self.landed.schedule_docs, self.now), "schedule_games")
        self.reached("schedule appended")
        state = merge.seed_ingestion_state(
            self.store.read("ingestion_state"), SCHEDULE_PIPELINE, SCHEDULE_START_DATE, self.now
        )
        self.store.replace_partitions(state, "ingestion_state")
        return self.store.read("schedule_games").where(this_run)

    def ingest_job(self, reprocess: bool = False) -> None:
        """Upserts the newest landed payload of pending games (every scheduled game when reprocessing)."""
        ensure(self.store, "play_by_play_raw")
        games = self.store.read("schedule_games")
        if not reprocess:
            games = bronze_ops.pending_games(games, self.store.read("play_by_play_raw"))
        # Stored first: a list known to be short is sent to the payloads, which are not shuffled.
        files = write_scratch(bronze_ops.newest_files(self.landed.pbp_landing, games))
        source = with_game_block(bronze_ops.landed_payloads(self.landed.pbp_landing, files))
        if reprocess:
            source = write_scratch(source)
            self.store.merge(
                "play_by_play_raw", source,
                lambda target: with_game_block(bronze_ops.upsert_payloads(target, source, files)),
            )
        else:
            # pending games have no bronze row, so the upsert only inserts: append, rewrite nothing
            self.store.append(source, "play_by_play_raw")
        self.reached("payloads stored")
        state = merge.advance_ingestion_state(self.store.read("ingestion_state"), PBP_PIPELINE, self.now)
        self.store.replace_partitions(state, "ingestion_state")

    # ---- silver ----------------------------------------------------------------------
    def _payloads(self, loaded_into: str | None) -> DataFrame:
        """Bronze payloads, without the games that the table ``loaded_into`` has."""
        bronze = self.store.read("play_by_play_raw")
        if loaded_into is None:
            return bronze
        # Stored first: a list known to be short is sent to the payloads, which are not shuffled.
        done = write_scratch(self.store.read(loaded_into).select("game_id").distinct())
        return bronze.join(done, "game_id", "left_anti")

    def upgrade_events_table(self) -> list[str]:
        """Adds ``event_type_lc`` (and any later column) to an events table written before it."""
        return upgrade_events_table(self.store)

    def silver_events_job(self, reprocess: bool = False) -> None:
        """Parses unprocessed bronze games (all games when reprocessing) and upserts events."""
        ensure(self.store, "events_bad_records")
        ensure(self.store, "events")
        self.upgrade_events_table()
        bronze = self._payloads(None if reprocess else "events")
        batch = event_ops.event_batch(bronze)
        with payload_batches(self.spark):
            if reprocess:  # a merge reads its source several times
                batch = write_scratch(batch)
            bad = write_scratch(with_game_block(event_ops.quarantined_events(batch, self.now)))
        self.store.merge(
            "events_bad_records", bad,
            lambda t: merge.upsert(t, bad, ["game_id", "event_id"], null_safe=True),
        )
        self.reached("events quarantined")
        good = with_game_block(event_ops.good_events(batch))
        if reprocess:
            self.store.merge("events", good, lambda t: merge.upsert(t, good, ["game_id", "event_id"]))
        else:
            # only games absent from events were parsed: every key is new, so append.  Finding
            # rejects takes a part of the parsing, and less than storing all rows twice.
            with payload_batches(self.spark):
                self.store.append(good, "events")

    def silver_roster_job(self, reprocess: bool = False) -> None:
        """Validates roster spots of unprocessed games (all games when reprocessing);
        upserts quarantine, players, then rosters."""
        for table in ("roster_bad_records", "players", "player_game_roster"):
            ensure(self.store, table)
        bronze = self._payloads(None if reprocess else "player_game_roster")
        with payload_batches(self.spark):
            batch = write_scratch(roster_ops.roster_batch(bronze))
        bad = with_game_block(roster_ops.quarantined_roster(batch, self.now))
        self.store.merge(
            "roster_bad_records", bad,
            lambda t: merge.upsert(t, bad, ["game_id", "player_id"], null_safe=True),
        )
        self.reached("roster quarantined")
        # Games of the earlier load come first, as the player table keeps what was known before.
        valid, earlier = roster_ops.valid_roster(batch, self.now), self.landed.pbp_raw.select("game_id")
        for part in (valid.join(earlier, "game_id", "left_semi"), valid.join(earlier, "game_id", "left_anti")):
            players = write_scratch(roster_ops.player_batch(part.select(*valid.columns)))
            self.store.merge("players", players, lambda t: roster_ops.upsert_players(t, players))
        self.reached("players stored")
        rows = with_game_block(roster_ops.roster_rows(batch, self.now))
        if reprocess:
            self.upsert_roster(rows)
        else:
            # only games absent from the roster table were parsed: every key is new, so append
            self.store.append(rows, "player_game_roster")

    def upsert_roster(self, rows: DataFrame) -> None:
        """Roster merge for rows that may exist: season and time from the source, others unless NULL."""
        self.store.merge(
            "player_game_roster", rows,
            lambda t: merge.upsert(
                t, rows, ["game_id", "player_id"],
                rules={"season": merge.SOURCE, "updated_at": merge.SOURCE},
                default=merge.SOURCE_UNLESS_NULL,
            ),
        )

    # ---- gold ------------------------------------------------------------------------------
    def fact_job(self, name: str) -> None:
        """Rebuilds one fact table, stored by season so that a season's report reads one folder."""
        self.store.replace(getattr(facts, name)(self.store.read("events")), name, partition_by=("season",))

    def kpi_job(self, name: str) -> None:
        """Rebuilds one KPI table from the stored facts."""
        shots = self.store.read("fact_shot_attempt")
        if name == "kpi_penalties_taken_drawn":
            rows = kpis.kpi_penalties_taken_drawn(kpis.penalty_roles(self.store.read("fact_penalty")))
        elif name == "kpi_hits_60_by_state":
            rates = kpis.game_hit_rates(self.store.read("fact_hit"), kpis.shot_span_exposure(shots))
            rows = kpis.kpi_hits_60_by_state(rates)
        else:
            rows = getattr(kpis, name)(shots)
        self.store.replace(rows, name)

    def views_job(self) -> list[str]:
        return serving.publish_views(self.store)

    def dq_job(self, run_ts: datetime | None = None) -> DataFrame:
        """Appends this run's audit rows and failure samples; returns the run's rows.

        Rows that an earlier try of the same run has left are replaced.
        """
        run_ts = run_ts or self.now
        this_run = F.col("run_ts") == F.lit(run_ts).cast("timestamp")
        stored_facts = {name: self.store.read(name) for name in FACT_TABLES}
        fact_tables = {name: fact.select(*season_first(fact.columns)) for name, fact in stored_facts.items()}
        kpi_tables = {
            name: self.store.read(name) if self.store.exists(name) else None for name in quality.KPI_TABLES
        }
        found = {
            "dq_failures": quality.failure_samples(fact_tables, run_ts),
            "dq_results": quality.dq_results(fact_tables, kpi_tables, self.store.read("events"), run_ts),
        }
        for table, rows in found.items():
            ensure(self.store, table)
            stored = self.store.read(table)
            if stored.where(this_run).isEmpty():
                self.store.append(rows, table)
            else:
                self.store.replace_partitions(stored.where(~this_run).unionByName(rows), table)
            self.reached(f"{table} stored")
        return self.store.read("dq_results").where(this_run)

    def gold_jobs(self) -> None:
        """Rebuilds all facts and KPI tables from the stored events."""
        for name in FACT_TABLES:
            self.fact_job(name)
        for name in quality.KPI_TABLES:
            self.kpi_job(name)

    def restate_kpis(self) -> DataFrame:
        """Carries corrected payloads through to the KPI tables; returns whose published figures changed."""
        published = {name: write_scratch(self.store.read(name)) for name in quality.KPI_TABLES}
        self.ingest_job(reprocess=True)
        self.silver_events_job(reprocess=True)
        self.gold_jobs()
        return restatement.restated_figures(published, {name: self.store.read(name) for name in quality.KPI_TABLES})

    def recover_missing_games(self) -> DataFrame:
        """Loads finished games that have no events from their newest usable file; reports on each.

        The file takes the place of the game's payload in bronze.  Games with events are not
        touched, so a second run only lists what is still missing.
        """
        listings = schedule.newest_listings(self.landed.schedule_docs)
        missing = write_scratch(recovery.missing_games(listings, self.store.read("events")))
        usable = write_scratch(recovery.usable_files(self.landed.pbp_landing, missing))
        files = self.landed.pbp_landing.join(usable.select("file_path"), "file_path", "left_semi")
        payloads = write_scratch(with_game_block(files.withColumn("ingested_at", F.col("fetched_at")).drop("fetched_at", "file_path")))
        self.store.merge(
            "play_by_play_raw", payloads, lambda target: with_game_block(bronze_ops.upsert_payloads(target, payloads))
        )
        self.reached("payloads recovered")
        self.silver_events_job()
        return recovery.recovery_report(
            missing, usable, self.store.read("play_by_play_raw"), self.landed.pbp_landing, self.store.read("events")
        )

    def adopt_events(self, older: DataFrame) -> None:
        """Takes over the events that an earlier release stored, as a table of the current schema.

        Rows written before ``event_type_lc`` existed get it from their event type; only
        partitions that hold such rows are written again.
        """
        if not self.store.exists("events"):
            self.store.replace(with_game_block(older), "events", partition_by=GAME_PARTITIONS)
        self.upgrade_events_table()
        self.reached("events adopted")
        lacking = self.store.read("events").where("event_type_lc is null and event_type is not null")
        self.store.merge(
            "events", lacking, lambda target: target.withColumn("event_type_lc", F.coalesce("event_type_lc", F.lower("event_type")))
        )

    def season_comparison(self) -> DataFrame:
        """Each team's stored seasons beside the season before."""
        return scouting.season_over_season(*[self.store.read(name) for name in FACT_TABLES])

    def audit_loaded_games(self) -> datetime:
        """Brings events and gold up to date with bronze and audits them; returns the audit's time."""
        self.silver_events_job()
        self.gold_jobs()
        begun = _clock()
        self.dq_job(begun)
        return begun

    # ---- the nightly run -----------------------------------------------------------------
    def _log(self, finished: str | None, begun: str | None) -> None:
        """Stores in one write that a stage has ended and the next one begins."""
        at = _clock()
        rows = [(self.now, stage, end, at) for stage, end in ((finished, True), (begun, False)) if stage]
        self.store.append(self.spark.createDataFrame(rows, schemas.STAGE_LOG).coalesce(1), "stage_log")

    def _finished_stages(self) -> set[str]:
        """Stages that the last run has finished, if it did not end; its start time is taken over."""
        ensure(self.store, "stage_log")
        log = self.store.read("stage_log")
        last = log.agg(F.max("run_ts")).first()[0]
        done = {r["stage"] for r in log.where((F.col("run_ts") == F.lit(last)) & F.col("finished")).collect()}
        if last is None or "dq_run" in done:
            return set()
        self.now = last
        return done

    def full_refresh(self, run_ts: datetime | None = None) -> DataFrame:
        """Every stage in order, or those that a failed run has left; returns the run's audit rows."""
        self.now = run_ts or self.now
        jobs = {name: lambda name=name: self.fact_job(name) for name in FACT_TABLES}
        jobs |= {name: lambda name=name: self.kpi_job(name) for name in quality.KPI_TABLES}
        jobs |= {
            "schedule_load": self.schedule_job, "payload_ingest": self.ingest_job,
            "silver_events_load": self.silver_events_job, "silver_roster_load": self.silver_roster_job,
            "dq_run": self.dq_job,
        }
        done = self._finished_stages()
        if not done:
            self.bootstrap()
        last = None
        for stage in [s for s in STAGES if s not in done]:
            self._log(last, stage)
            if stage == "dq_run":
                self.views_job()
            jobs[stage]()
            last = stage
        self._log(last, None)
        return self.store.read("dq_results").where(F.col("run_ts") == F.lit(self.now).cast("timestamp"))

    def stage_report(self) -> DataFrame:
        """The last run stage by stage: how often it was begun, its table's rows now, when it finished."""
        log = self.store.read("stage_log")
        last = log.where(F.col("run_ts") == F.lit(self.now).cast("timestamp")).groupBy("stage").agg(
            F.count_if(~F.col("finished")).cast("int").alias("starts"),
            F.max(F.when(F.col("finished"), F.col("at"))).alias("finished_at"),
        )
        counts = None
        for position, (stage, table) in enumerate(STAGES.items(), 1):
            rows = self.store.read(table).agg(F.count("*").alias("row_count"))
            rows = rows.select(F.lit(position).alias("position"), F.lit(stage).alias("stage"), "row_count")
            counts = rows if counts is None else counts.unionByName(rows)
        return counts.join(last, "stage").select("position", "stage", "starts", "row_count", "finished_at")


def _clock() -> datetime:
    return datetime.now(timezone.utc)
