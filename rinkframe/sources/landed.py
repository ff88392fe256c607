"""The landed tables: schedule files, payload files and the fixed references.

``LandedTables.from_dir`` reads one Parquet dataset per table under a root
folder.  Reads are lazy; Catalyst prunes columns and pushes filters into each
scan, so the wide ``raw_json`` column is only read by plans that parse it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("teams", "ingestion_state", "schedule_docs", "pbp_raw", "pbp_landing")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class LandedTables:
    """Inputs of the model.

    teams            fixed team reference (id, abbreviation, division, conference)
    ingestion_state  one progress row per loader
    schedule_docs    one row per landed schedule file, raw JSON text
    pbp_raw          bronze payloads from earlier loads, one row per game
    pbp_landing      newly landed payload files, one row per file
    """

    spark: SparkSession
    teams: DataFrame
    ingestion_state: DataFrame
    schedule_docs: DataFrame
    pbp_raw: DataFrame
    pbp_landing: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> "LandedTables":
        return cls(spark, *(read_table(spark, root, name) for name in TABLE_NAMES))
