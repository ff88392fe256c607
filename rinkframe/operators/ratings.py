"""Team strength: goal margins adjusted for the opponents, and which style of play goes with them."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkframe.functions.documents import parsed_document
from rinkframe.sources.schemas import GAME_RESULT

RATING = "season long, team_id long, games long, avg_margin double, schedule_strength double, rating double"


def game_margins(bronze: DataFrame) -> DataFrame:
    """(season, team_id, opponent_id, margin), two rows per finished game with both teams and scores."""
    games = bronze.select(F.col("season").try_cast("long").alias("season"), parsed_document("raw_json", GAME_RESULT).alias("game"))
    home, away = F.col("game.homeTeam"), F.col("game.awayTeam")

    def side(own, other):
        return F.struct(own["id"].alias("team_id"), other["id"].alias("opponent_id"), (own["score"] - other["score"]).cast("long").alias("margin"))

    counted = games.where((F.col("game.gameState") == "OFF") & (home["id"] != away["id"]) & (home["score"] - away["score"]).isNotNull())
    return counted.select("season", F.inline(F.array(side(home, away), side(away, home))))


def team_ratings(margins: DataFrame) -> DataFrame:
    """Each team's rating per season: its mean margin plus the mean rating of its opponents.

    These equations tie all teams of a season together.  They are solved at once, from one
    row per pair of teams that met, so a task holds a league's pairs and never its games.
    Of all solutions least squares takes the shortest, in which the ratings of teams linked
    by games have a mean of 0.
    """
    met = margins.groupBy("season", "team_id", "opponent_id").agg(F.count("*").alias("games"), F.sum("margin").alias("margin"))

    def solve(pairs: pd.DataFrame) -> pd.DataFrame:
        teams, place = np.unique(pairs[["team_id", "opponent_id"]].to_numpy(), return_inverse=True)
        own, other = place.reshape(-1, 2).T
        games = np.bincount(own, pairs["games"], len(teams))
        margin = np.bincount(own, pairs["margin"], len(teams))
        equations = np.diag(games)
        np.subtract.at(equations, (own, other), pairs["games"].to_numpy())
        rating = np.linalg.lstsq(equations, margin, rcond=1e-12)[0]
        return pd.DataFrame({
            "season": pairs["season"].iloc[0], "team_id": teams, "games": games.astype(np.int64), "avg_margin": margin / games,
            "schedule_strength": rating - margin / games, "rating": rating,
        })

    return met.where("season is not null").groupBy("season").applyInPandas(solve, RATING)


def style_vs_success(ratings: DataFrame, hits: DataFrame, penalties: DataFrame, blocks: DataFrame) -> DataFrame:
    """Correlation of four measures of style with the mean goal margin over the teams of a season.

    ``hits``, ``penalties`` and ``blocks`` are the KPI tables of hits per 60, penalties and
    blocks.  A team without a rate of hits is left out of that measure; other missing figures
    are 0.  The correlation is NULL with fewer than two teams or without any spread.
    """
    even = hits.where("owner_strength_state = 'EV_5v5'").select("season", "team_id", "hits_per_60")
    taken = penalties.where("entity_type = 'team' and role = 'taken'").groupBy("season", F.col("entity_id").alias("team_id")).agg(
        F.sum("penalties").alias("penalties")
    )
    shots = blocks.groupBy("season", F.col("entity_id").alias("team_id")).agg(F.sum("blocks").alias("blocks"), F.sum("sog").alias("sog"))
    teams = reduce(lambda left, right: left.join(right, ["season", "team_id"], "left"), [even, taken, shots], ratings)
    measures = {"hits_per_60": F.col("hits_per_60")}
    for measure, column in (("penalties_per_game", "penalties"), ("blocks_per_game", "blocks"), ("shots_per_game", "sog")):
        measures[measure] = F.coalesce(column, F.lit(0)) / F.col("games")
    values = F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value")) for name, value in measures.items()])
    rows = teams.select("season", "avg_margin", F.inline(values)).withColumn("margin", F.when(F.col("value").isNotNull(), F.col("avg_margin")))
    spread = (F.min("value") < F.max("value")) & (F.min("margin") < F.max("margin"))
    ratio = F.try_divide(F.covar_pop("value", "margin"), F.stddev_pop("value") * F.stddev_pop("margin"))
    return rows.groupBy("season", "measure").agg(
        F.count("value").alias("teams"), F.when(spread, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))).alias("correlation")
    )
