"""A stored shot-danger model: the chance that an unblocked shot attempt becomes a goal.

It is a logistic regression without a penalty on its weights, fitted with an intercept.
Its chances therefore add up to the goals it was fitted on, and fit them no worse than
the plain goal rate does.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions.game_state import with_strength_state
from rinkframe.sources.store import write_scratch

GOAL_LINE = 89.0  # feet between the centre line and either goal line
KEYS = ("season", "game_id", "event_id", "is_goal")
KINDS = ("shot_type", "owner_strength_state")
NUMBERS = ("distance", "far", "angle", "no_place")


def unblocked_attempts(shots: DataFrame) -> DataFrame:
    """Attempts that reached or missed the net, without shootouts."""
    return shots.where((F.col("is_blocked") == 0) & F.coalesce(F.col("period_type") != "SO", F.lit(True)))


def shot_features(shots: DataFrame) -> DataFrame:
    """What is known of an attempt before its outcome: place, shot type and strength state.

    Only the distance to the attacked goal counts, whichever end it stood at.  The zone
    tells attempts from the own half.  Without coordinates an attempt is marked as such.
    """
    x, y = F.abs(F.col("x").cast("double")), F.abs(F.col("y").cast("double"))
    ahead = F.when(F.col("zone_code") == "D", GOAL_LINE + x).otherwise(F.abs(GOAL_LINE - x))
    placed = with_strength_state(shots).withColumns({"ahead": ahead, "side": y, "no_place": (x.isNull() | y.isNull()).cast("double")})
    distance = F.coalesce(F.hypot("ahead", "side"), F.lit(0.0))
    return placed.select(
        *KEYS, (distance / 10).alias("distance"), (distance**2 / 1000).alias("far"),
        F.coalesce(F.atan2("side", "ahead"), F.lit(0.0)).alias("angle"), "no_place",
        *[F.coalesce(name, F.lit("unknown")).alias(name) for name in KINDS],
    )


def train_expected_goals(shots: DataFrame, path: str) -> None:
    """Fits the model on all seasons of ``shots`` but the latest (all, if there is one) and stores it at ``path``."""
    rows = unblocked_attempts(shots)
    first, latest = rows.agg(F.min("season"), F.max("season")).first()
    known = write_scratch(shot_features(rows if first == latest else rows.where(F.col("season") < latest)))
    stages = [
        StringIndexer(inputCols=list(KINDS), outputCols=[f"{k}_number" for k in KINDS], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{k}_number" for k in KINDS], outputCols=[f"{k}_flags" for k in KINDS], handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMBERS, *[f"{k}_flags" for k in KINDS]], outputCol="features"),
    ]
    if known.where("is_goal = 1").isEmpty():
        stages = []  # nothing to tell goals by
    else:
        stages.append(LogisticRegression(labelCol="is_goal", maxIter=200, tol=1e-9))
    Pipeline(stages=stages).fit(known).write().save(path)


def expected_goals(shots: DataFrame, path: str) -> DataFrame:
    """Every unblocked attempt with the chance of a goal by the model stored at ``path``.

    Shot types and strength states that the model has not seen count as unknown.  If it
    was fitted without any goal, every chance is 0.
    """
    model = PipelineModel.load(path)
    rows = shot_features(unblocked_attempts(shots))
    if not model.stages:
        return rows.select(*KEYS, F.lit(0.0).alias("expected_goal"))
    return model.transform(rows).select(*KEYS, vector_to_array("probability")[1].alias("expected_goal"))
