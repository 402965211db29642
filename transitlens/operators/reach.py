"""Driving times to charging sites, learnt from how the fleet was seen to drive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import cell
from transitlens.operators.vehicles import track_pairs, track_points
from transitlens.session import materialize, release


def fastest_moves(points: DataFrame, max_speed_kmh: float = 200.0) -> DataFrame:
    """(src, dst, dt_s): the shortest time in which a vehicle was seen to get from one
    map cell to another between two fixes in turn.  GPS jumps are no moves.  ``points``
    name the ``cell`` that each fix lies in."""
    moves = track_pairs(points, carry=["cell"]).where("from_cell <> to_cell").where(
        F.col("implied_speed_kmh") <= max_speed_kmh)
    return moves.groupBy(F.col("from_cell").alias("src"), F.col("to_cell").alias("dst")).agg(
        F.min("dt_s").alias("dt_s"))


def site_reach(reports: DataFrame, sites: DataFrame, max_speed_kmh: float = 200.0) -> DataFrame:
    """Per map cell with a fix: seconds to the nearest of ``sites`` (cluster_lat,
    cluster_lon, rank) over chains of moves of any vehicles, and that site's rank.
    Of sites equally near the lowest rank counts; both are null where no way leads
    to a site.

    Times spread from the sites against the direction of the moves.  A round only
    follows cells whose time fell in the round before, so there are as many rounds as
    the fastest ways have moves, over tables that grow with the map and not the reports.
    The distinct fixes are found once and stored with their cell.
    """
    points = materialize(track_points(reports).select(
        "vehicle_id", "vehicle_timestamp", "latitude", "longitude",
        F.struct(cell("latitude").alias("lat"), cell("longitude").alias("lon")).alias("cell")), "fixes")
    cells = materialize(points.select("cell").distinct(), "cells")
    moves = materialize(fastest_moves(points, max_speed_kmh), "moves")
    release(points)
    best = F.struct(F.lit(0).cast("long").alias("reach_s"), F.col("rank").cast("int").alias("rank"))
    reached = materialize(sites.select(
        F.struct(F.col("cluster_lat").alias("lat"), F.col("cluster_lon").alias("lon")).alias("cell"),
        best.alias("best"), F.lit(None).cast("struct<reach_s: bigint, rank: int>").alias("before")), "reach")
    while not (closer := reached.where("before is null or best <> before")).isEmpty():
        offers = moves.join(closer, F.col("dst") == F.col("cell")).groupBy(F.col("src").alias("cell")).agg(
            F.min(F.struct((F.col("dt_s") + F.col("best.reach_s")).alias("reach_s"),
                           F.col("best.rank").alias("rank"))).alias("best"))
        known = reached.select("cell", "best", F.col("best").alias("before"))
        step = materialize(known.unionByName(offers, allowMissingColumns=True).groupBy("cell").agg(
            F.min("best").alias("best"), F.max("before").alias("before")), "reach")
        release(reached)
        reached = step
    release(moves)
    return cells.join(reached, "cell", "left").select(
        F.col("cell.lat").alias("cluster_lat"), F.col("cell.lon").alias("cluster_lon"),
        F.col("best.reach_s").alias("reach_s"), F.col("best.rank").alias("site_rank"))
