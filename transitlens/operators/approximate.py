"""Sketch-based summaries whose state stays bounded per group.

HyperLogLog++ (``approx_count_distinct``) and Greenwald-Khanna
(``percentile_approx``) merge partial states map-side, so memory per group
does not grow with the number of reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import utc_date

CELL = ["cluster_lat", "cluster_lon"]


def approx_distinct_vehicles_cell(scored: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct vehicles and exact reports per map cell."""
    r = scored.where(F.col("cluster_lat").isNotNull() & F.col("cluster_lon").isNotNull()
                     & F.col("vehicle_id").isNotNull())
    return r.groupBy(*CELL).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"),
        F.count(F.lit(1)).alias("reports"))


def approx_daily_vehicles(reports: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct vehicles and exact reports per UTC day."""
    r = reports.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_datetime").isNotNull())
    return r.groupBy(utc_date("vehicle_datetime").alias("activity_date")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("approx_vehicles"),
        F.count(F.lit(1)).alias("reports"))


def approx_median_speed_cell(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median speed and exact speed count per map cell."""
    r = scored.where(F.col("cluster_lat").isNotNull() & F.col("cluster_lon").isNotNull()
                     & F.col("speed_kmh").isNotNull())
    return r.groupBy(*CELL).agg(
        F.percentile_approx("speed_kmh", 0.5, accuracy).alias("median_speed_kmh"),
        F.count(F.lit(1)).alias("speed_reports"))


def density_percentiles(grid: DataFrame, percentiles: Sequence[float] = (0.5, 0.9, 0.99, 1.0),
                        accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of cell-hour density; 1.0 is the exact maximum."""
    ps = [float(p) for p in percentiles]
    g = grid.agg(F.percentile_approx("density", ps, accuracy).alias("q"),
                 F.max("density").alias("top"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in ps]).alias("percentile"),
                         F.col("q").alias("density"))
    out = g.select("top", F.explode(pairs).alias("x"))
    return out.select(F.col("x.percentile").alias("percentile"),
                      F.when(F.col("x.percentile") >= 1.0, F.col("top"))
                      .otherwise(F.col("x.density")).cast("bigint").alias("density"))
