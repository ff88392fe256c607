"""Game-state columns: strength state from the situation code, score state.

A situation code packs four digits: away goalie in net (0/1), away skaters,
home skaters, home goalie in net (0/1).  ``1451`` is five away skaters against
four home skaters with both goalies in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRENGTH_DIGITS = ("away_goalie_in_net", "away_skaters", "home_skaters", "home_goalie_in_net")
STRENGTH_LABELS = {"EV": "Even Strength", "PP": "Power Play", "SH": "Short Handed"}


def padded_situation_code(code: Column) -> Column:
    """Left-pads to four characters with '0'; longer codes keep their first four."""
    return F.lpad(code, 4, "0")


def with_strength_state(
    df: DataFrame,
    code_col: str = "situation_code",
    owner_col: str = "event_owner_team_id",
    home_col: str = "home_team_id",
) -> DataFrame:
    """Adds the four decoded digits and ``owner_strength_state``.

    The label is ``[EN_]{PP|SH|EV}_{own}v{opp}`` from the owning team's view:
    EN_ when either net is empty, PP/SH/EV as the owner has more, fewer or the
    same skaters.  An owner that is not the home team (NULL included) counts as
    away.  Codes that are NULL or not four digits after padding give NULLs.
    """
    code = padded_situation_code(F.col(code_col))
    valid = code.rlike("^[0-9]{4}$")
    digits = {
        name: F.when(valid, F.substring(code, i + 1, 1).cast("int"))
        for i, name in enumerate(STRENGTH_DIGITS)
    }
    df = df.withColumns(digits)
    owner_is_home = F.coalesce(F.col(owner_col) == F.col(home_col), F.lit(False))
    own = F.when(owner_is_home, F.col("home_skaters")).otherwise(F.col("away_skaters"))
    opp = F.when(owner_is_home, F.col("away_skaters")).otherwise(F.col("home_skaters"))
    empty_net = (F.col("away_goalie_in_net") == 0) | (F.col("home_goalie_in_net") == 0)
    state = F.when(own > opp, "PP").when(own < opp, "SH").otherwise("EV")
    label = F.concat(
        F.when(empty_net, "EN_").otherwise(""), state, F.lit("_"), own.cast("string"), F.lit("v"),
        opp.cast("string"),
    )
    return df.withColumn("owner_strength_state", F.when(valid, label))


def score_state(
    owner: Column, home_team: Column, away_team: Column, home_score: Column, away_score: Column
) -> Column:
    """Leading, Tied or Trailing for the owning team; NULL scores count as 0.

    An owner that matches neither team, or is NULL, gives NULL.
    """
    home = F.coalesce(home_score, F.lit(0))
    away = F.coalesce(away_score, F.lit(0))

    def compare(own: Column, opp: Column) -> Column:
        return F.when(own > opp, "Leading").when(own < opp, "Trailing").otherwise("Tied")

    return F.when(owner == home_team, compare(home, away)).when(owner == away_team, compare(away, home))


def with_score_state(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "score_state",
        score_state(
            F.col("event_owner_team_id"),
            F.col("home_team_id"),
            F.col("away_team_id"),
            F.col("home_score"),
            F.col("away_score"),
        ),
    )


def strength_columns(state: Column) -> dict[str, Column]:
    """Splits an ``owner_strength_state`` label back into reporting columns.

    A NULL label gives a false flag, NULL parts and 'Other'.
    """
    empty_net = F.coalesce(state.startswith("EN_"), F.lit(False))
    bare = F.when(empty_net, F.substring(state, 4, 100)).otherwise(state)
    code = F.substring(bare, 1, 2)
    return {
        "empty_net_flag": empty_net,
        "state": F.when(code.isin(*STRENGTH_LABELS), code),
        "owner_skaters": F.regexp_extract(bare, r"_([0-9]+)v", 1).try_cast("int"),
        "opp_skaters": F.regexp_extract(bare, r"v([0-9]+)$", 1).try_cast("int"),
        "state_label": F.coalesce(
            F.when(code == "EV", STRENGTH_LABELS["EV"])
            .when(code == "PP", STRENGTH_LABELS["PP"])
            .when(code == "SH", STRENGTH_LABELS["SH"]),
            F.lit("Other"),
        ),
    }
