"""Keyed merges (upserts) as joins, for tables without row-level MERGE.

``upsert`` is one operator configured per table: the source must be unique on
the keys; matched rows combine column by column under a rule, unmatched rows
of either side pass through unchanged, and an empty source leaves the target
as it is.  When every rule is "take the source", the merge is a key anti-join
plus a union, which never rewrites the columns of untouched target rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkframe.sources.schemas import INGESTION_STATE

SOURCE = "source"  # source value, even NULL
SOURCE_UNLESS_NULL = "source_unless_null"  # source value, else keep the target's
GREATEST = "greatest"  # larger of the two, NULL ignored
TARGET = "target"  # keep the target's value on a match

_RULES = (SOURCE, SOURCE_UNLESS_NULL, GREATEST, TARGET)


def _key_condition(t: DataFrame, s: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = t[k].eqNullSafe(s[k]) if null_safe else t[k] == s[k]
        cond = c if cond is None else cond & c
    return cond


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, str] | None = None,
    default: str = SOURCE,
    null_safe: bool = False,
    source_keys: DataFrame | None = None,
) -> DataFrame:
    """Merges ``source`` into ``target`` on ``keys``; returns the merged table.

    ``rules`` maps a column to one of source / source_unless_null / greatest /
    target, ``default`` covers the rest.  With ``null_safe`` a NULL key matches
    a NULL key, so quarantine rows without an id are replaced, not repeated.
    ``source_keys`` may give the source's keys as a narrower table.  Output columns follow
    the target.
    """
    rules = dict(rules or {})
    for rule in (*rules.values(), default):
        if rule not in _RULES:
            raise ValueError(f"unknown merge rule {rule!r}")
    columns = target.columns
    source = source.select(*columns)
    if default == SOURCE and all(r == SOURCE for r in rules.values()):
        s_keys = (source if source_keys is None else source_keys).select(*keys)
        t = target.alias("t")
        untouched = t.join(s_keys.alias("s"), _key_condition(t, s_keys.alias("s"), keys, null_safe), "left_anti")
        return untouched.select(*columns).unionByName(source)

    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, _key_condition(t, s, keys, null_safe), "full_outer")
    in_t, in_s = F.col("t._in_t").isNotNull(), F.col("s._in_s").isNotNull()
    out = []
    for c in columns:
        tc, sc = F.col(f"t.{c}"), F.col(f"s.{c}")
        if c in keys:
            value = F.when(in_s, sc).otherwise(tc)
        else:
            rule = rules.get(c, default)
            matched = {
                SOURCE: sc,
                SOURCE_UNLESS_NULL: F.coalesce(sc, tc),
                GREATEST: F.greatest(sc, tc),
                TARGET: tc,
            }[rule]
            value = F.when(~in_s, tc).when(~in_t, sc).otherwise(matched)
        out.append(value.alias(c))
    return joined.select(*out)


def distinct_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], drop_null_keys: bool = False
) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Runs as an aggregate (``max_by`` on a struct), so partial aggregation
    collapses repeated keys before the shuffle and a hot key stays cheap.
    """
    if drop_null_keys:
        df = df.dropna(subset=list(keys))
    values = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_row")
    )
    return picked.select(*keys, "_row.*").select(*df.columns)


def seed_ingestion_state(state: DataFrame, name: str, start_date: date, now: datetime) -> DataFrame:
    """Adds ``(name, start_date, now)`` unless a row for ``name`` exists."""
    spark = state.sparkSession
    new = spark.createDataFrame([(name, start_date, now)], INGESTION_STATE)
    missing = new.join(state.select("pipeline_name"), "pipeline_name", "left_anti")
    return state.select(*INGESTION_STATE.fieldNames()).unionByName(missing)


def advance_ingestion_state(state: DataFrame, name: str, now: datetime) -> DataFrame:
    """Stamps the row of ``name`` with the UTC date of ``now`` and ``now``.

    Never inserts: without a row for ``name`` the table is returned unchanged.
    """
    from datetime import timezone

    run_date = now.astimezone(timezone.utc).date() if now.tzinfo else now.date()
    hit = F.col("pipeline_name") == name
    return state.select(*INGESTION_STATE.fieldNames()).withColumns(
        {
            "last_success_date": F.when(hit, F.lit(run_date)).otherwise(F.col("last_success_date")),
            "updated_at": F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")),
        }
    )
