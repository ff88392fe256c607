"""Streaming ingest: landed payload files keep bronze and silver events current.

The landing folder is read as a file stream with a checkpoint, so a restart
skips files already committed.  Each micro-batch is applied with ``foreachBatch``
and only appends: every file of a scheduled game goes to bronze, and its plays,
parsed with the silver rules, to the events and quarantine tables.  Stored rows
carry their version, and readers take the newest one per key.  The outcome
equals applying the files one at a time in (fetched_at, file_path) order,
whatever the batch boundaries; late files are applied, never dropped, and
rewrite nothing.

``compact`` removes superseded versions where they outnumber the current ones,
so that reads stay cheap and a row is rewritten only after its table part has
doubled.  A payload is a whole game, so no streaming state is kept beyond the
tables themselves.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkframe.operators import events as event_ops
from rinkframe.operators import merge
from rinkframe.plans.lakehouse import DEFAULT_RUN_TIME, PBP_PIPELINE
from rinkframe.sources import schemas
from rinkframe.sources.store import (
    GAME_PARTITIONS,
    TableStore,
    write_scratch,
    with_game_block,
    with_game_block_field,
)

VERSION_FIELDS = (
    ("version_rank", T.IntegerType()),  # 0: payload of the start state, 1: landed file
    ("version_time", T.TimestampType()),
    ("version_path", T.StringType()),
    # when the row was written: a batch that is repeated after a failure writes its rows again
    ("version_written", T.TimestampType()),
)
VERSION_COLUMNS = tuple(name for name, _ in VERSION_FIELDS)


def _with_versions(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, *[T.StructField(n, t, True) for n, t in VERSION_FIELDS]])


STREAM_TABLES = {
    "play_by_play_raw": (with_game_block_field(_with_versions(schemas.PLAY_BY_PLAY_RAW)), GAME_PARTITIONS),
    "events": (with_game_block_field(_with_versions(schemas.EVENTS)), GAME_PARTITIONS),
    "events_bad_records": (with_game_block_field(_with_versions(schemas.EVENTS_BAD_RECORDS)), GAME_PARTITIONS),
    "ingestion_state": (schemas.INGESTION_STATE, ()),
}
# What identifies a row of each versioned table.
KEYS = {
    "play_by_play_raw": ("season", "game_id"),
    "events": ("game_id", "event_id"),
    "events_bad_records": ("game_id", "event_id"),
}


def newest_version(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The newest row per key (NULL is a key of its own).

    The winners are chosen on keys and versions alone, so wide columns such as JSON
    bodies are read for them only and never take part in the aggregate.
    """
    version = F.struct(*VERSION_COLUMNS)
    winners = df.groupBy(*keys).agg(F.max(version).alias("newest")).select(*keys, "newest.*")
    same = [df[c].eqNullSafe(winners[c]) for c in (*keys, *VERSION_COLUMNS)]
    return df.join(winners, same, "left_semi")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


class PayloadStream:
    """Applies landed payload files of scheduled games to a store, batch by batch.

    Tables are compacted when a run ends, and after every ``compact_every`` batches of a
    run that goes on.
    """

    def __init__(
        self, store: TableStore, scheduled_games: DataFrame, now: datetime = DEFAULT_RUN_TIME, compact_every: int = 100
    ):
        self.store = store
        for table, (schema, parts) in STREAM_TABLES.items():
            store.declare(table, schema, parts)
        self.spark: SparkSession = store.spark
        self._scheduled_plan = scheduled_games.select("season", "game_id").distinct()
        self._scheduled: DataFrame | None = None
        self.now = now
        self.compact_every = compact_every

    @property
    def scheduled(self) -> DataFrame:
        """Scheduled regular-season games, computed once per stream run rather than per batch."""
        if self._scheduled is None:
            self._scheduled = write_scratch(self._scheduled_plan)
        return self._scheduled

    def ensure_tables(self) -> None:
        for table, (schema, parts) in STREAM_TABLES.items():
            self.store.ensure(table, schema, parts)

    def start(self, pbp_raw: DataFrame, ingestion_state: DataFrame) -> None:
        """Seeds the start state: bronze = the earlier payloads, events parsed from them alone.

        The progress markers are written last.  Until they are there, the rows are
        written again, so an interrupted start is completed by the next one.
        """
        self.ensure_tables()
        if not self.store.read("ingestion_state").isEmpty():
            return
        self._append(
            pbp_raw.select(
                *schemas.PLAY_BY_PLAY_RAW.fieldNames(),
                F.lit(0).alias("version_rank"),
                F.lit(None).cast("timestamp").alias("version_time"),
                F.lit(None).cast("string").alias("version_path"),
            )
        )
        self.store.replace_partitions(ingestion_state, "ingestion_state")

    def _append(self, payloads: DataFrame) -> None:
        """Appends payload versions to bronze, then their rejected and their valid events."""
        written = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        payloads = with_game_block(payloads.withColumn("version_written", written))
        self.store.append(payloads, "play_by_play_raw")
        batch = write_scratch(event_ops.event_batch(payloads, keep=VERSION_COLUMNS))
        bad = event_ops.quarantined_events(batch, self.now, keep=VERSION_COLUMNS)
        self.store.append(with_game_block(bad), "events_bad_records")
        self.store.append(with_game_block(event_ops.good_events(batch, keep=VERSION_COLUMNS)), "events")

    def apply_batch(self, files: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: one micro-batch of landed files."""
        counted = files.join(self.scheduled, ["season", "game_id"], "left_semi")
        self._append(
            counted.select(
                "game_id", "season", "source_url", "raw_json",
                F.col("fetched_at").alias("ingested_at"),
                F.lit(1).alias("version_rank"),
                F.col("fetched_at").alias("version_time"),
                F.col("file_path").alias("version_path"),
            )
        )
        state = merge.advance_ingestion_state(self.store.read("ingestion_state"), PBP_PIPELINE, self.now)
        self.store.replace_partitions(state, "ingestion_state")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def run(self, landing_path: str, checkpoint: str, schema: T.StructType | None = None,
            max_files_per_trigger: int | None = None) -> None:
        """Processes every landed file not yet committed to ``checkpoint``, compacts the tables, then stops.

        ``landing_path`` is a folder of Parquet files in the landing layout; a
        single file is streamed as its folder restricted to that file name.
        """
        schema = schema or self.spark.read.parquet(landing_path).schema
        reader = self.spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        folder = landing_path
        if not _is_directory(self.spark, landing_path):
            folder, _, name = landing_path.rstrip("/").rpartition("/")
            reader = reader.option("pathGlobFilter", name)
        query = (
            reader.parquet(folder)
            .writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self.compact()

    def compact(self) -> dict[str, int]:
        """Rewrites the parts of each table in which most rows are superseded; returns their number by table.

        A part is a block of games.  One late file leaves its block as it is.
        """
        rewritten = {}
        for table, keys in KEYS.items():
            stored = self.store.read(table)
            # Only the key columns are read.  A block has some million events at most.
            rows = stored.groupBy(*dict.fromkeys([*GAME_PARTITIONS, *keys])).agg(F.count("*").alias("versions"))
            blocks = rows.groupBy(*GAME_PARTITIONS).agg(F.sum("versions").alias("stored"), F.count("*").alias("current"))
            crowded = write_scratch(blocks.where("stored > 2 * current").select(*GAME_PARTITIONS))
            rewritten[table] = crowded.count()
            if rewritten[table]:
                part = stored.join(crowded, list(GAME_PARTITIONS), "left_semi")
                self.store.replace_partitions(newest_version(part, keys), table)
        return rewritten

    def _current(self, table: str) -> DataFrame:
        return newest_version(self.store.read(table), KEYS[table]).select(*STREAM_TABLES[table][0].fieldNames())

    def bronze(self) -> DataFrame:
        """The newest payload of every game."""
        return self._current("play_by_play_raw").select(*schemas.PLAY_BY_PLAY_RAW.fieldNames())

    def events(self) -> DataFrame:
        """The newest version of every event."""
        return self._current("events").select(*schemas.EVENT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """The newest rejected version of every event."""
        return self._current("events_bad_records").select(*schemas.EVENTS_BAD_RECORDS.fieldNames())
