"""Reporting labels and clock parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# zone codes of the feed and their report labels
ZONE_LABELS = {"O": "Offensive", "D": "Defensive", "N": "Neutral"}


def zone_label(zone: Column) -> Column:
    """Exact match only: 'o', ' O', 'X' and NULL are all 'Unknown'."""
    return (
        F.when(zone == "O", ZONE_LABELS["O"])
        .when(zone == "D", ZONE_LABELS["D"])
        .when(zone == "N", ZONE_LABELS["N"])
        .otherwise("Unknown")
    )


def clock_seconds(clock: Column) -> Column:
    """``MM:SS`` to seconds; anything else gives NULL."""
    ok = clock.rlike(r"^[0-9]+:[0-9]+$")
    minutes = F.split_part(clock, F.lit(":"), F.lit(1)).try_cast("int")
    seconds = F.split_part(clock, F.lit(":"), F.lit(2)).try_cast("int")
    return F.when(ok, minutes * 60 + seconds)
