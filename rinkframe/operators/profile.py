"""Profiling and top-k reports: counts, coverage, field inventory, newest rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.functions.documents import is_document
from rinkframe.functions.json_paths import json_path_kinds


def value_counts(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-k merged on one task
    (TakeOrderedAndProject); the numbering window then sees only ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name), *df.columns)


def latest_rows(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``keys``, compared in order."""
    return df.orderBy(*[F.col(k).desc() for k in keys]).limit(n)


def has_field(raw_json: Column, field: str) -> Column:
    """True when a valid JSON document has a non-null top-level ``field``."""
    doc = F.when(is_document(raw_json), F.try_parse_json(raw_json))
    value = F.try_variant_get(doc, f"$.{field}", "variant")
    return F.coalesce(doc.isNotNull() & value.isNotNull() & ~F.is_variant_null(value), F.lit(False))


def payload_field_coverage(bronze: DataFrame, field: str = "rosterSpots") -> DataFrame:
    return bronze.groupBy(has_field(F.col("raw_json"), field).alias("has_roster_spots")).agg(
        F.count(F.lit(1)).alias("payloads")
    )


def payload_field_inventory(documents: DataFrame) -> DataFrame:
    """Every field path across documents, the kinds of its values and how many documents hold it."""
    paths = documents.select(F.explode(json_path_kinds(F.col("raw_json"))).alias("p"))
    return paths.groupBy(F.col("p.path").alias("path")).agg(
        F.array_sort(F.collect_set("p.kind")).alias("value_kinds"),
        F.count_if(F.col("p.lead")).alias("documents"),
    )
