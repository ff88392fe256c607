"""Exact top-k search by inner product with a vector-approximation file.

Every distinct vector is stored once more as one byte per component: the cell of a grid
that the component falls into.  A scan of these cells bounds each query's inner product
with every vector from both sides.  Exact vectors are then read only where the upper
bound may still reach the k-th best result, best bounds first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rinkframe.sources.store import write_scratch

CELLS = 256
LARGEST = 1e30
# Queries and vectors that one task compares at a time.
QUERY_BLOCK, VECTOR_BLOCK = 1024, 2048


def whole_numbers(vector: Column, scale: float) -> Column:
    """Components times ``scale``, rounded down, as doubles; NULL if one is NULL or not finite.

    Larger numbers than ``LARGEST`` count as that.
    """

    def whole(x: Column) -> Column:
        scaled = F.least(F.greatest(x.cast("double") * scale, F.lit(-LARGEST)), F.lit(LARGEST))
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")).otherwise(scaled)

    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(usable & vector.isNotNull(), F.transform(vector, whole))


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the largest integer inner product for every query.

    ``vectors`` has vec_id (long) and embedding (array of numbers), which is first
    turned into whole numbers (``whole_numbers``); rows without a vec_id or a usable
    vector take no part.  Queries are the rows for which ``is_query`` holds; they are
    matched with every row but those of their own vec_id, among vectors of their own
    length.  Returns query_id, rank (from 1), vec_id and score (``inner_product``); ties
    go to the smaller vec_id, and a query with fewer than ``k`` others gets all.
    Repeated rows count once.  A vec_id with several vectors is found by any of them, and
    as a query it gets an answer for each.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding"), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    ).where("vec_id is not null and vector is not null").distinct()
    rows = write_scratch(rows)
    # Equal vectors score the same, so each is searched once, with the first k + 1 of its ids:
    # one more than can be asked for, as a query leaves out itself.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    first = rows.select("vec_id", "vector").distinct().withColumn("place", place).where(F.col("place") <= k + 1)
    classes = first.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    classes = write_scratch(classes.withColumn("class", F.monotonically_increasing_id()))
    asked = rows.where("asks").select("vector").distinct().join(classes.select("class", "vector"), "vector")
    asked = write_scratch(asked.withColumnsRenamed({"class": "query", "vector": "query_vector"}))
    bounds = write_scratch(_bounds(asked, classes, k + 1))
    scored = _read_in_bound_order(bounds, asked, classes.select("class", "vector"), k + 1)

    answers = scored.join(classes.select("class", "ids"), "class").select(
        "query", "score", F.explode("ids").alias("vec_id")
    )
    # An id with several vectors counts with the best of them.
    answers = answers.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    answers = answers.withColumn("place", best).where(F.col("place") <= k + 1)
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector").join(
        classes.select(F.col("class").alias("query"), "vector"), "vector"
    ).select("query_id", "query").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("place"))
    return (
        queries.join(answers, "query").where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def inner_product(a: str, b: str) -> Column:
    """Inner product of two arrays of whole numbers, as a decimal.

    It is exact as long as no product needs more than 38 digits.  Beyond that it has the
    precision of a double, and the largest number of 38 digits as its limit.
    """

    def exact(kind: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: F.try_multiply(x.try_cast(kind), y.try_cast(kind)))
        return F.aggregate(products, F.lit(0).cast(kind), lambda total, x: F.try_add(total, x).cast(kind)).cast("decimal(38,0)")

    rough = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    limited = F.greatest(F.least(rough, F.lit(9.9e37)), F.lit(-9.9e37)).cast("decimal(38,0)")
    return F.coalesce(exact("long"), exact("decimal(38,0)"), limited)


def _bounds(asked: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """(query, class, low, high) for the vectors that can be among a query's best ``k`` of their block."""
    low, high = classes.select(
        F.min(F.array_min("vector")).alias("low"), F.max(F.array_max("vector")).alias("high")
    ).first()
    low = low or 0
    # A little wider, so that rounding puts no number beyond the last cell.
    width = ((high or 0) - low) * (1 + 1e-12) // CELLS + 1

    # One byte per component is all that the scan reads of a vector.
    cells = F.transform("vector", lambda x: (F.floor((x - low) / width) - CELLS // 2).cast("byte"))
    size = F.size("vector").alias("size")
    counts = asked.agg(F.count("*")).first()[0], classes.agg(F.count("*")).first()[0]
    query_blocks, vector_blocks = -(-counts[0] // QUERY_BLOCK) or 1, -(-counts[1] // VECTOR_BLOCK) or 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = asked.select(
        "query", "query_vector", F.size("query_vector").alias("size"),
        F.pmod(F.xxhash64("query"), F.lit(query_blocks)).cast("int").alias("query_block"), every(vector_blocks).alias("vector_block"),
    )
    right = classes.select(
        "class", cells.alias("cells"), size,
        F.pmod(F.xxhash64("class"), F.lit(vector_blocks)).cast("int").alias("vector_block"), every(query_blocks).alias("query_block"),
    )
    keys = ["size", "query_block", "vector_block"]

    def scan(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query": [], "class": [], "low": [], "high": []})
        asked_for = np.stack(queries["query_vector"]).astype(np.float64)
        corner = (np.stack(vectors["cells"]).astype(np.float64) + CELLS // 2) * width + low
        # Between its cell's lower and upper corner, a component adds the most at one of the two.
        base, span = asked_for @ corner.T, width - 1
        slack = 1 + abs(asked_for).sum(axis=1, keepdims=True) * max(abs(low), abs(low + CELLS * width)) * 1e-12
        least = base + np.minimum(asked_for, 0).sum(axis=1, keepdims=True) * span - slack
        most = base + np.maximum(asked_for, 0).sum(axis=1, keepdims=True) * span + slack
        sure = np.partition(least, -k, axis=1)[:, -k, None] if least.shape[1] > k else -np.inf
        row, column = np.nonzero(most >= sure)
        return pd.DataFrame({
            "query": queries["query"].to_numpy()[row], "class": vectors["class"].to_numpy()[column],
            "low": least[row, column], "high": most[row, column],
        })

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(scan, "query long, class long, low double, high double")


def _read_in_bound_order(bounds: DataFrame, asked: DataFrame, exact: DataFrame, k: int) -> DataFrame:
    """(query, class, score) of every vector that can be among the best ``k``, read in two steps.

    The ``k`` vectors with the best upper bounds come first.  Their k-th exact score
    decides which of the others must still be read.
    """
    by_query = Window.partitionBy("query")
    sure = bounds.withColumn("place", F.row_number().over(by_query.orderBy(F.desc("low"), "class"))).where(F.col("place") <= k)
    sure = sure.groupBy("query").agg(F.min("low").alias("sure"), F.count("*").alias("n"))
    left = bounds.join(sure, "query").where((F.col("n") < k) | (F.col("high") >= F.col("sure"))).select("query", "class", "high")
    ordered = write_scratch(left.withColumn("place", F.row_number().over(by_query.orderBy(F.desc("high"), "class"))))

    def read(wanted: DataFrame) -> DataFrame:
        return wanted.join(exact, "class").join(asked, "query").select(
            "query", "class", inner_product("vector", "query_vector").alias("score")
        )

    head = write_scratch(read(ordered.where(F.col("place") <= k)))
    reached = head.groupBy("query").agg(F.min("score").alias("reached"), F.count("*").alias("n"))
    rest = ordered.where(F.col("place") > k).join(reached, "query", "left")
    rest = rest.where((F.coalesce(F.col("n"), F.lit(0)) < k) | (F.col("high") >= F.col("reached")))
    return head.unionByName(read(rest.select("query", "class")))
