"""Shuffles a corpus of any size into training shards, in two passes.

The first pass scatters the rows over buckets that fit into memory, by a seeded hash of
their ids and texts.  The second shuffles each bucket with ``shuffle`` (a Fisher-Yates shuffle) and
deals its rows out to the shards in turn, going on where the bucket before it stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def text_bytes(text: Column) -> Column:
    """Size of a text in a shard: its UTF-8 bytes and a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shuffled_shards(
    docs: DataFrame, folder: str, shards: int = 8, seed: int = 1, bucket_bytes: int = 32 * 2**20
) -> DataFrame:
    """Writes ``docs`` (doc_id, text and any other sortable columns) to ``folder`` as shuffled shards.

    Each shard is a folder ``shard=N`` of Parquet files, and row counts of shards differ
    by one at most.  Returns the written table: row (a struct of all columns), slot (the
    place in the shard, gapless from 0) and shard.  No row is left out: NULL ids, NULL
    texts and repeated rows are dealt like any other.  Rows with the same doc_id and text
    share a bucket, so one such row must not be repeated until it fills one by itself.
    The same rows and settings give the same shards.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(text_bytes(F.col("text")))).first()[0] or 0
    buckets = total // bucket_bytes + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets)).cast("int").alias("bucket")

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.select(bucket).groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    gathered = (
        docs.select(bucket, F.struct(*docs.columns).alias("row")).repartitionById(buckets, "bucket")
        .groupBy("bucket").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    # one row per bucket: some 20 bytes for every ``bucket_bytes`` of text
    dealt = gathered.join(F.broadcast(starts), "bucket").select("start", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    turn = F.col("start") + F.col("place")
    placed = dealt.select("row", F.floor(turn / shards).alias("slot"), (turn % shards).cast("int").alias("shard"))
    placed.write.partitionBy("shard").parquet(folder)
    return spark.read.schema(placed.schema).parquet(folder)
