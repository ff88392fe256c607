"""Rink grid: 5 x 5 ft bins, folded onto one half rink for plotting.

x runs over [-100, 100] and y over [-42.5, 42.5].  Coordinates are clipped to
the rink first, so x = 100 lands in bin 40 and y >= 42.5 in bin 17.  NULL
coordinates stay NULL through every step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# rink extent in feet and grid cell size, as the model defines them
X_MIN, X_MAX = -100.0, 100.0
Y_MIN, Y_MAX = -42.5, 42.5
BIN_SIZE = 5.0


def _clip(c: Column, lo: float, hi: float) -> Column:
    # when-chains keep NULL; least/greatest would turn NULL into a bound
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c.cast("double"))


def with_grid_bins(df: DataFrame, x_col: str = "x", y_col: str = "y") -> DataFrame:
    return df.withColumns(
        {
            "x_bin": F.floor((_clip(F.col(x_col), X_MIN, X_MAX) - X_MIN) / BIN_SIZE).cast("int"),
            "y_bin": F.floor((_clip(F.col(y_col), Y_MIN, Y_MAX) - Y_MIN) / BIN_SIZE).cast("int"),
        }
    )


def grid_limits(binned: DataFrame) -> DataFrame:
    """Largest observed bins; ``center`` is max_x_bin integer-divided by 2.

    One row, or none when no row has a bin.  The limits fix the fold, so one
    extreme shot moves the far half of the grid: that is the model's choice.
    """
    return (
        binned.agg(F.max("x_bin").alias("max_x_bin"), F.max("y_bin").alias("max_y_bin"))
        .where(F.col("max_x_bin").isNotNull() | F.col("max_y_bin").isNotNull())
        .withColumn("center", F.floor(F.col("max_x_bin") / 2).cast("int"))
    )


def fold_half_rink(df: DataFrame, limits: DataFrame) -> DataFrame:
    """Adds ``rink_y``, ``rink_x`` (folded cell) and ``viz_rink_x``, ``viz_rink_y``.

    Cells beyond the centre line are mirrored about the observed maxima; the
    axes swap so that rink_y runs along the rink.  The limits are a one-row
    aggregate read through one scalar subquery: Spark runs it once and inlines
    the values, with no join.
    """
    lim = limits.select(F.struct("max_x_bin", "max_y_bin", "center")).scalar()
    max_x, max_y, center = lim["max_x_bin"], lim["max_y_bin"], lim["center"]
    far = F.col("x_bin") > center
    df = df.withColumns(
        {
            "rink_y": F.when(far, max_x - F.col("x_bin")).otherwise(F.col("x_bin")).cast("int"),
            "rink_x": F.when(far, max_y - F.col("y_bin")).otherwise(F.col("y_bin")).cast("int"),
        }
    )
    rx, ry = F.col("rink_x"), F.col("rink_y")
    return df.withColumns(
        {
            "viz_rink_x": F.when(rx == 0, 0.5).when(rx == max_y, rx - 0.5).otherwise(rx).cast("double"),
            "viz_rink_y": F.when(ry == 0, 0.5)
            .when(ry == 2, 2.5)
            .when(ry == center, ry - 0.5)
            .otherwise(ry)
            .cast("double"),
        }
    )
