"""What the feed changed in a game's plays from one fetch to the next.

Versions are numbered over all games at once, in order of game and time, so that a game
fetched a million times is spread over tasks like any other.  The plays of each version
then meet those of the version before it by (number, event id).
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.functions.documents import number, parsed_document, with_followed
from rinkframe.sources.store import payload_batches, write_scratch

ORDER = ("game_id", "version_time", "is_landed", "file_path")

# ship this module's code with its function, so that Python workers need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _members(play: str) -> dict:
    """A play's members by name, those inside ``details`` as details.NAME; null counts as absent."""

    def plain(value):
        if isinstance(value, dict):
            return {name: plain(item) for name, item in value.items() if item is not None}
        if isinstance(value, list):
            return [plain(item) for item in value]
        return ("boolean", value) if isinstance(value, bool) else value  # true is not 1

    members = plain(json.loads(play))
    details = members.get("details")
    if isinstance(details, dict):
        del members["details"]
        members |= {f"details.{name}": value for name, value in details.items()}
    return members


def changed_fields(before: str, after: str) -> list[str]:
    """Sorted names of the members in which two plays differ as JSON values, not as text."""
    old, new = _members(before), _members(after)
    return sorted(name for name in old.keys() | new.keys() if name not in old or name not in new or old[name] != new[name])


def _differences(before: str, after: str) -> Column:
    """``changed_fields`` of two columns; NULL where one of them is."""

    @F.pandas_udf("array<string>")
    def compare(old: pd.Series, new: pd.Series) -> pd.Series:
        return pd.Series([changed_fields(a, b) if a and b else None for a, b in zip(old, new)], dtype=object)

    return compare(before, after)


def _plays(payloads: DataFrame) -> DataFrame:
    """One row per event of each version: the last play with its id, and ``place`` from 0 among the version's rows."""
    texts = parsed_document("raw_json", "plays array<string>")["plays"]
    plays = F.transform(texts, lambda play: F.struct(F.from_json(play, "eventId int")["eventId"].alias("event_id"), play.alias("play")))
    known = payloads.select("version", *ORDER, F.filter(plays, lambda play: play["event_id"].isNotNull()).alias("plays"))
    ids = with_followed(known.withColumn("ids", F.transform("plays", lambda play: number(play["event_id"]))), "ids")
    last = F.filter("plays", lambda play, i: ~F.array_contains("followed", i))
    items = ids.select("version", *ORDER, F.posexplode(last).alias("place", "item"))
    return items.select("version", *ORDER, "place", "item.event_id", "item.play")


def numbered(versions: DataFrame) -> DataFrame:
    """``versions`` with consecutive numbers in ``ORDER`` (NULL first), counted part by part."""
    order = [F.col(name).asc_nulls_first() for name in (*ORDER, "version")]
    parts = write_scratch(versions.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per part
    sizes = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("place", place).join(F.broadcast(sizes), "part").withColumn("number", F.col("before") + F.col("place")).drop("part", "before", "place")


def event_change_log(payloads: DataFrame, landing: DataFrame) -> DataFrame:
    """One row per play that differs between successive versions of its game.

    A game's versions are its stored payload and its landed files by time, without those
    that are no JSON document or hold no event.  ``change`` is added, changed or removed;
    ``changed_fields`` names what differs in a changed play.  Member order, white space
    and number notation make no difference.
    """
    stored = payloads.select("game_id", F.col("ingested_at").alias("version_time"), F.lit(False).alias("is_landed"), F.lit(None).cast("string").alias("file_path"), "raw_json")
    landed = landing.select("game_id", F.col("fetched_at").alias("version_time"), F.lit(True).alias("is_landed"), "file_path", "raw_json")
    texts = stored.unionByName(landed).withColumn("version", F.monotonically_increasing_id())
    # Stored play by play, so that no later step holds rows as large as a payload.
    with payload_batches(payloads.sparkSession):
        plays = write_scratch(_plays(texts))

    versions = write_scratch(numbered(plays.where("place = 0").select("version", *ORDER)))
    next_one = versions.select("game_id", (F.col("number") - 1).alias("number"))
    has_next = versions.join(next_one, ["game_id", "number"], "left_semi")
    previous = versions.select("game_id", (F.col("number") + 1).alias("number"))
    has_previous = versions.join(previous, ["game_id", "number"], "left_semi")

    def plays_of(chosen: DataFrame, number: Column, name: str) -> DataFrame:
        found = plays.select("version", "event_id", F.col("play").alias(name))
        return found.join(chosen.select("version", number.alias("number")), "version").drop("version")

    before = plays_of(has_next, F.col("number") + 1, "before")
    after = plays_of(has_previous, F.col("number"), "after")
    # Most plays stay as they are, to the letter.
    differing = before.join(after, ["number", "event_id"], "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    rows = differing.select("number", "event_id", change.alias("change"), _differences("before", "after").alias("changed_fields"))
    rows = rows.where((F.col("change") != "changed") | (F.size("changed_fields") > 0))
    return rows.join(versions, "number").select("game_id", "event_id", "version_time", "file_path", "change", "changed_fields")
