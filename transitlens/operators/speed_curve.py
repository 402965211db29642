"""How speed falls with density, as a curve that never rises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.session import materialize

CURVE = "density long, speed_count long, mean_speed_kmh double, curve_speed_kmh double"


def falling_speed_curve(grid: DataFrame) -> DataFrame:
    """Per cell-hour density: reports with a speed, their mean speed, and the speed
    on the falling curve that is closest to all reports (least squares).

    ``grid`` has ``density``, ``speed_count`` and ``speed_cents`` per cell and hour.
    Where the plain mean rises from one density to the next, monotone regression
    pools them, so chance bumps go while steps of any shape stay.  It sees one
    weighted point per density.  Densities add up to the number of reports, so there
    are at most about the square root of twice that number.
    """
    from pyspark.ml.regression import IsotonicRegression

    points = grid.groupBy("density").agg(
        F.sum("speed_count").alias("speed_count"), F.sum("speed_cents").alias("speed_cents"),
    ).where("speed_count > 0").select(
        F.col("density").cast("double").alias("x"), "density", "speed_count",
        (F.col("speed_cents") / F.col("speed_count") / 100).alias("mean_speed_kmh"),
        F.col("speed_count").cast("double").alias("weight"))
    points = materialize(points, "speed-curve")
    if points.isEmpty():
        return grid.sparkSession.createDataFrame([], CURVE)
    model = IsotonicRegression(isotonic=False, featuresCol="x", labelCol="mean_speed_kmh",
                               weightCol="weight", predictionCol="curve_speed_kmh").fit(points)
    return model.transform(points).select("density", "speed_count", "mean_speed_kmh",
                                          "curve_speed_kmh")
