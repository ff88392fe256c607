"""Table store: external Parquet tables in the session catalog under one root.

The store is what the batch and streaming jobs write.  Plain Parquet has no
row-level MERGE, so an upsert is computed as a DataFrame (``operators.merge``)
and written back by replacing only the partitions it touches (dynamic
partition overwrite).  The merged result is stored in the shared folder first, as
it reads the table it replaces.  One writer per table is assumed; a replace
is not atomic across partitions.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Game-keyed tables are partitioned by season and by a block of consecutive game
# ids.  Ids carry season, game type and game number, so new games land in the
# newest blocks and a correction rewrites only its game's block (some 150 MB of
# payloads), not the season.
GAME_BLOCK_SIZE = 1_000
GAME_PARTITIONS = ("season", "game_block")

PAYLOAD_BATCH = 64
_BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"

# Folder of the definitions that ``publish_views`` leaves beside the tables.
DEFINITIONS = "view_definitions"
_DEFINITION = "name string, table_schema string, partition_by array<string>, view_sql string"


def with_game_block(df: DataFrame) -> DataFrame:
    return df.withColumn("game_block", F.floor(F.col("game_id") / F.lit(GAME_BLOCK_SIZE)).cast("long"))


def with_game_block_field(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("game_block", T.LongType(), True)])


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session that names none gets a fresh local folder.  On a cluster the
    setting is required: executors cannot read files on another machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="rinkframe-checkpoints-"))
    return sc.getCheckpointDir()


def write_scratch(df: DataFrame) -> DataFrame:
    """Stores ``df`` as Parquet in the shared folder and returns the stored table.

    Unlike ``checkpoint()`` this runs the last stage once, and later reads can
    prune columns.  The files stay until the shared folder is cleaned.
    """
    spark = df.sparkSession
    path = f"{shared_checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def payload_batches(spark: SparkSession):
    """Reads Parquet files in batches of few rows meanwhile.

    Each task holds a batch whole, and a payload takes some 100 KB: Spark's usual 4,096 rows
    would be 400 MB a task.
    """
    usual = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, PAYLOAD_BATCH)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_ROWS, usual)


def season_first(columns: list[str]) -> list[str]:
    """Columns of a gold table in the model's order: ``season`` leads, though partitioning stores it last."""
    return sorted(columns, key=lambda name: name != "season")


def _strip_scheme(path: str) -> str:
    return re.sub(r"^file:(//)?", "", path or "").rstrip("/")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class TableStore:
    """Tables ``<database>.<name>`` stored as Parquet under ``root/<name>``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "rinkframe"):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._declared: dict[str, tuple[T.StructType, tuple[str, ...]]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}'")
        location = spark.catalog.getDatabase(database).locationUri
        if _strip_scheme(location) != _strip_scheme(self.root):
            raise ValueError(
                f"database {database!r} already points at {location}, not {self.root}; use another name"
            )
        self._open_views()

    def declare(self, table: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Records a table's schema and partitioning, used when it is created or re-registered."""
        self._declared[table] = (schema, tuple(partition_by))

    def _create(self, table: str, schema: T.StructType, partition_by: tuple[str, ...]) -> None:
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet{parts} "
            f"LOCATION '{self.location(table)}'"
        )

    def name(self, table: str) -> str:
        if not _NAME.match(table):
            raise ValueError(f"bad table name {table!r}")
        return f"`{self.database}`.`{table}`"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """True when the table is in the catalog, registering a stored one on first use.

        A session catalog forgets tables when the session ends; the data stays
        under the root, so a table found there is registered again (schema and
        partitioning are read from the files) and its partitions recovered.
        """
        if self.spark.catalog.tableExists(f"{self.database}.{table}"):
            return True
        if not self._has_data(self.location(table)):
            return False
        if table in self._declared:
            self._create(table, *self._declared[table])
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} USING parquet LOCATION '{self.location(table)}'"
            )
        if self.partition_columns(table):
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        return True

    def _has_data(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return False
        names = [status.getPath().getName() for status in fs.listStatus(hpath)]
        return any(not n.startswith(("_", ".")) for n in names)

    def read(self, table: str) -> DataFrame:
        self.exists(table)
        return self.spark.table(self.name(table))

    def ensure(self, table: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
        """Creates an empty table with ``schema`` unless it exists."""
        self._declared.setdefault(table, (schema, tuple(partition_by)))
        if self.exists(table):
            return
        self._create(table, schema, tuple(partition_by))

    def add_missing_columns(self, table: str, schema: T.StructType) -> list[str]:
        """Adds, in place, the columns of ``schema`` the table lacks; old rows read NULL.

        Returns the added names; a second call adds nothing.
        """
        present = set(self.read(table).columns)
        missing = [f for f in schema.fields if f.name not in present]
        if missing:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")
        return [f.name for f in missing]

    def _in_table_order(self, df: DataFrame, table: str) -> DataFrame:
        # insertInto is positional and partition columns come last: select by name
        return df.select(*self.read(table).columns)

    def append(self, df: DataFrame, table: str) -> None:
        self._in_table_order(df, table).write.insertInto(self.name(table))

    def replace(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> None:
        """Replaces data and schema by ``df``, which must not read the table itself."""
        writer = df.write.mode("overwrite").format("parquet").option("path", self.location(table))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(f"{self.database}.{table}")

    def append_missing(self, df: DataFrame, table: str, keys: list[str]) -> None:
        """Appends the rows whose keys the table lacks, so that a repeated load adds nothing."""
        self.append(df.join(self.read(table).select(*keys), keys, "left_anti"), table)

    def replace_partitions(self, df: DataFrame, table: str) -> None:
        """Overwrites only the partitions present in ``df`` (all of it if unpartitioned).

        Partitioned tables are written by path in dynamic overwrite mode (the
        table-level insert would ignore the per-write mode), then new
        partitions are registered; an empty ``df`` changes nothing.
        """
        df = write_scratch(self._in_table_order(df, table))
        parts = self.partition_columns(table)
        if not parts:
            df.write.insertInto(self.name(table), overwrite=True)
            return
        if df.isEmpty():
            return
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.location(table))
        )
        self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(f"{self.database}.{table}") if c.isPartition]

    def publish_views(self, views: dict[str, str]) -> None:
        """Creates or replaces views (name to SQL) and stores their definitions beside the tables.

        A view stores no data.  Any later application that opens the store finds the views
        again, under whatever database name, even if the catalog forgets them between sessions.
        """
        for name, sql in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS {sql}")
        listed = self.spark.catalog.listTables(self.database)
        used = [t.name for t in listed if t.tableType != "VIEW" and not t.isTemporary]
        tables = [(t, self.read(t).schema.json(), self.partition_columns(t), None) for t in used]
        own = [(name, None, None, sql.replace(f"`{self.database}`.", "{database}.")) for name, sql in views.items()]
        rows = self.spark.createDataFrame([*tables, *own], _DEFINITION).coalesce(1)
        rows.write.mode("overwrite").parquet(self.location(DEFINITIONS))

    def _open_views(self) -> None:
        """Registers the published views that the catalog lacks, and the tables that they read."""
        if not self._has_data(self.location(DEFINITIONS)):
            return
        stored = self.spark.read.schema(_DEFINITION).parquet(self.location(DEFINITIONS)).collect()
        known = {t.name for t in self.spark.catalog.listTables(self.database)}
        for row in stored:
            if row["view_sql"] is None:
                self.ensure(row["name"], T.StructType.fromJson(json.loads(row["table_schema"])), tuple(row["partition_by"]))
        for row in stored:
            if row["view_sql"] is not None and row["name"] not in known:
                sql = row["view_sql"].replace("{database}.", f"`{self.database}`.")
                self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(row['name'])} AS {sql}")

    def touched(self, table: str, source: DataFrame) -> DataFrame:
        """Target rows in the partitions the source touches (the whole table if unpartitioned)."""
        target = self.read(table)
        parts = self.partition_columns(table)
        if not parts:
            return target
        # Stored first: few keys, known to be few, are sent to the table, which is not shuffled.
        keys = write_scratch(source.select(*parts).distinct())
        cond = None
        for p in parts:
            c = target[p].eqNullSafe(keys[p])
            cond = c if cond is None else cond & c
        return target.join(keys, cond, "left_semi")

    def merge(self, table: str, source: DataFrame, merged_from_target) -> None:
        """Applies ``merged_from_target(touched_target) -> merged`` and writes the touched partitions."""
        self.replace_partitions(merged_from_target(self.touched(table, source)), table)

