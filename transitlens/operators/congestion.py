"""Traffic jams as events: where and when cells are slower than usual, and how
such cells join up over neighbouring places and hours."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import cell, cents, utc_hour_start
from transitlens.operators.regions import connected_components
from transitlens.operators.vehicles import dedupe_reports
from transitlens.session import materialize, release

PLACE = ["cluster_lat", "cluster_lon"]


def _vehicle_hours(reports: DataFrame, max_speed_kmh: float) -> DataFrame:
    """Fixes and their exact speed sum per cell, hour and vehicle.  Fixes without
    a usable time have a null hour; they count towards a cell's usual speed."""
    fixes = dedupe_reports(reports).where(F.col("speed_kmh").between(0, max_speed_kmh)).select(
        cell("latitude").alias("cluster_lat"), cell("longitude").alias("cluster_lon"),
        utc_hour_start("vehicle_timestamp").alias("hour"), "vehicle_id",
        cents("speed_kmh").alias("speed_cents"))
    return (fixes.where((F.col("cluster_lat") != 0) & (F.col("cluster_lon") != 0))
            .groupBy(*PLACE, "hour", "vehicle_id")
            .agg(F.count(F.lit(1)).alias("fixes"), F.sum("speed_cents").alias("speed_cents")))


def _jammed(vehicle_hours: DataFrame, share: float, min_vehicles: int) -> DataFrame:
    """Cell-hours with enough vehicles whose mean speed is below ``share`` of the
    cell's usual speed.  Means are compared as products of whole numbers."""
    def exact(c: str) -> Column:
        return F.col(c).cast("decimal(18,0)")

    hours = vehicle_hours.groupBy(*PLACE, "hour").agg(
        F.count(F.lit(1)).alias("vehicles"), F.sum("fixes").alias("fixes"),
        F.sum("speed_cents").alias("speed_cents"))
    usual = hours.groupBy(*PLACE).agg(F.sum("fixes").alias("all_fixes"),
                                      F.sum("speed_cents").alias("all_cents"))
    slower = (exact("speed_cents") * exact("all_fixes")
              < exact("all_cents") * exact("fixes") * F.lit(Decimal(str(share))))
    return hours.where(F.col("hour").isNotNull() & (F.col("vehicles") >= min_vehicles)).join(
        usual.hint("merge"), PLACE).where(slower).select("hour", *PLACE)


def _links(jams: DataFrame) -> DataFrame:
    """Pairs of jammed cell-hours in the same or touching cells and in the same
    or consecutive hours, in both directions."""
    near = F.array(*(F.lit(d) for d in (-1, 0, 1)))
    probes = jams.select(F.col("id").alias("src"), "hour_i", "lat_i", "lon_i")
    for part in ("hour_i", "lat_i", "lon_i"):
        probes = probes.withColumn("step", F.explode(near)).withColumn(
            part, F.col(part) + F.col("step")).drop("step")
    return probes.join(jams.withColumnRenamed("id", "dst").hint("merge"), ["hour_i", "lat_i", "lon_i"]).select(
        "src", "dst")


def congestion_events(reports: DataFrame, share: float = 0.5, min_vehicles: int = 2,
                      max_speed_kmh: float = 200.0) -> DataFrame:
    """One row per jam: its first and last hour, the cell it starts in, and how
    many cells, cell-hours and vehicles it holds, with their mean speed.

    A cell is jammed in an hour if at least ``min_vehicles`` vehicles drive there
    at less than ``share`` of the cell's usual speed.  Jammed cells that touch,
    in the same or the next hour, belong to one event.  Speeds below 0 or above
    ``max_speed_kmh`` are ignored.
    """
    vehicle_hours = materialize(_vehicle_hours(reports, max_speed_kmh), "vehicle-hours")

    def whole(c: str) -> Column:
        return F.round(F.col(c) * 1000).cast("bigint")

    # the smallest id of an event is where and when it starts
    jams = materialize(_jammed(vehicle_hours, share, min_vehicles).select(
        F.struct("hour", *PLACE).alias("id"),
        F.floor(F.unix_seconds("hour") / 3600).alias("hour_i"),
        whole("cluster_lat").alias("lat_i"), whole("cluster_lon").alias("lon_i")), "jams")
    links = materialize(_links(jams), "jam-links")
    events = connected_components(jams.select("id"), links)
    release(links)
    release(jams)
    held = vehicle_hours.join(events.select("id.*", "label").hint("merge"), ["hour", *PLACE])
    return held.groupBy("label").agg(
        F.max("hour").alias("end_hour"), F.count_distinct(*PLACE).alias("cells"),
        F.count_distinct("hour", *PLACE).alias("cell_hours"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        (F.sum("speed_cents") / F.sum("fixes") / 100).alias("mean_speed_kmh"),
    ).select(F.col("label.hour").alias("start_hour"), F.col("label.cluster_lat").alias("start_lat"),
             F.col("label.cluster_lon").alias("start_lon"), "end_hour", "cells", "cell_hours",
             "vehicles", "mean_speed_kmh")
