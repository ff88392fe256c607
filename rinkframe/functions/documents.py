"""Landed JSON documents whose main content is one array of items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT = {"allowSingleQuotes": "false"}


def is_document(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else; false for NULL.

    Spark's parsers stop at the end of the first value, whatever follows.  So the text is
    put into an array, once alone and once before another item.  Text that follows the
    object breaks the array, adds items to it or ends it too early, which makes one of the
    two counts wrong.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    begins = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(begins & (alone == 1) & (followed == 2), F.lit(False))


def parsed_document(text: str, schema: T.StructType) -> Column:
    """The text column as a struct; NULL if it is no JSON object or goes on after it."""
    return F.when(is_document(F.col(text)), F.from_json(text, schema, STRICT))


def with_document(df: DataFrame, schema: T.StructType, items: str, raw: str = "raw_json") -> DataFrame:
    """Replaces the text column ``raw`` by ``document``, parsed with ``schema``, and its array ``items``.

    Spark gives up on a whole array if one item has the wrong type.  Only then is the
    array read again, item by item: good items keep all their fields, and an item that
    is no object has only NULL fields.  Items declared as text are taken as they are.  A text
    that is no JSON object, or goes on after it, has a NULL document.
    """
    kept = [c for c in df.columns if c != raw]
    parsed = df.select(*df.columns, parsed_document(raw, schema).alias("document"))
    item = schema[items].dataType.elementType
    if isinstance(item, T.StringType):
        return parsed.select(*kept, "document", F.col("document")[items].alias(items))
    texts = F.from_json(raw, T.StructType([T.StructField(items, T.ArrayType(T.StringType()))]))[items]
    one_by_one = F.when(F.col("document").isNotNull(), F.transform(texts, lambda text: F.from_json(text, item)))
    return parsed.select(*kept, "document", F.coalesce(F.col("document")[items], one_by_one).alias(items))


def number(value: Column) -> Column:
    """An int as a long, NULL as one below every int."""
    return F.coalesce(value.cast("long"), F.lit(-(2**31) - 1))


def with_followed(df: DataFrame, ids: str) -> DataFrame:
    """Adds ``followed``: the places, from 0, whose id comes again later in the array ``ids``.

    ``ids`` holds no NULL.  Sorting finds the repeated ids; only their places are compared.
    """
    in_order = df.withColumn("in_order", F.sort_array(ids))
    repeated = in_order.withColumn("repeated", F.filter("in_order", lambda id, i: id == F.get("in_order", i - 1)))
    places = F.filter(F.transform(ids, lambda id, i: F.struct(id.alias("id"), i.alias("i"))), lambda p: F.array_contains("repeated", p["id"]))
    found = repeated.withColumn("places", F.when(F.size("repeated") > 0, places))
    again = F.filter("places", lambda p: F.exists("places", lambda q: (q["id"] == p["id"]) & (q["i"] > p["i"])))
    followed = F.coalesce(F.transform(again, lambda p: p["i"]), F.array().cast("array<int>"))
    return found.withColumn("followed", followed).drop("in_order", "repeated", "places")
