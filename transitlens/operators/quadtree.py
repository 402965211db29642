"""Divide the map into cells that follow the traffic.

A cell that holds more than a given share of all reports is cut into four, again
and again.  Fewer cells than one over that share can be too full on one level, so
the list of cut cells is short whatever the input, and every report finds its cell
by looking itself up in that list, without a join.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.session import materialize, release

# South and west edge of the map, and its height and width, in degrees.
MAP = {"latitude": (-90.0, 180.0), "longitude": (-180.0, 360.0)}


def _place(name: str, deepest: int) -> Column:
    """Number of the row or column of a coordinate on the deepest level, counted from
    the map's edge.  Edges are exact, so a value beside one is put right by comparing."""
    start, size = MAP[name]
    value, step = F.col(name), size / 2**deepest
    near = F.floor((value - start) / step)
    return near - (value < near * step + start).cast("long") + (value >= (near + 1) * step + start).cast("long")


def _on(level: int | Column, deepest: int) -> tuple[Column, Column]:
    """Row and column on a level of what is ``y`` and ``x`` on the deepest one."""
    width = F.pow(F.lit(2.0), F.lit(deepest) - level).cast("long")
    return F.expr("y") - F.pmod("y", width), F.expr("x") - F.pmod("x", width)


def adaptive_cells(reports: DataFrame, share: float = 0.01, deepest: int = 24) -> DataFrame:
    """One row per cell that holds a report and is not cut further: its edges in
    degrees, level, reports and distinct vehicles.

    Cells with more than ``share`` of all reports are cut in half both ways, down to
    level ``deepest``.  A cell has its south and west edges, not the others.  Reports
    need both coordinates, neither zero nor off the map."""
    placed = reports
    for name, (start, size) in MAP.items():
        placed = placed.where((F.col(name) >= start) & (F.col(name) < start + size) & (F.col(name) != 0))
    placed = placed.select(_place("latitude", deepest).alias("y"), _place("longitude", deepest).alias("x"), "vehicle_id")

    fine = materialize(placed.groupBy("y", "x").count(), "fine-cells")
    try:
        limit = Fraction(str(share)) * (fine.agg(F.sum("count")).first()[0] or 0)
        y, x = _on(F.col("level"), deepest)
        levels = fine.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max(deepest - 1, 0)))))
        full = (levels.groupBy("level", y.alias("y"), x.alias("x")).agg(F.sum("count").alias("n"))
                .where(F.col("n") > int(limit)).collect() if deepest else [])  # below deepest / share rows
    finally:
        release(fine)
    cut = {}
    for cell in full:
        cut.setdefault(cell.level, []).append((cell.y << deepest) + cell.x)
    level = F.lit(max(cut, default=-1) + 1)
    for k in sorted(cut, reverse=True):
        y, x = _on(F.lit(k), deepest)
        level = F.when((y * 2**deepest + x).isin(cut[k]), level).otherwise(k)
    found = placed.withColumn("level", level)
    y, x = _on(F.col("level"), deepest)
    cells = found.groupBy("level", y.alias("y"), x.alias("x")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("vehicle_id").alias("vehicles"))

    def edge(name: str, number: str, far: bool) -> Column:
        start, size = MAP[name]
        width = F.pow(F.lit(2.0), F.lit(deepest) - F.col("level")) if far else F.lit(0.0)
        return (F.col(number) + width) * (size / 2**deepest) + start

    return cells.select(edge("latitude", "y", False).alias("south"), edge("longitude", "x", False).alias("west"),
                        edge("latitude", "y", True).alias("north"), edge("longitude", "x", True).alias("east"),
                        F.col("level").cast("int"), "reports", "vehicles")
