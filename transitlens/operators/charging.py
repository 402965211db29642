"""Choose and size charging sites by where vehicles stop.

A stop is a report of a vehicle standing at a stop in a known map cell.  Stops
are reduced to distinct vehicles per cell and quarter-hour first, so snapshots
served again change nothing, and a depot that holds a large share of all reports is
combined inside each input task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.columns import cell, epoch_to_timestamp, utc_date
from transitlens.operators.aggregates import CELL
from transitlens.operators.vehicles import TRACK_INPUT, track_pairs, track_points
from transitlens.session import materialize, release

STOPPED = "STOPPED_AT"
SLOT_S = 900

# Report columns that stops, and stretches between charges, are made from.
STOP_INPUT = ["latitude", "longitude", "vehicle_id", "vehicle_timestamp", "vehicle_datetime",
              "current_status"]
RANGE_INPUT = [*TRACK_INPUT, "current_status"]


def stops(binned: DataFrame) -> DataFrame:
    """Reports of known vehicles standing at a stop, with their cell and the start of
    their quarter-hour (``slot``)."""
    known = [F.col(c).isNotNull() for c in ("vehicle_id", "vehicle_datetime")]
    placed = [F.col(c).isNotNull() & (F.col(c) != 0) for c in CELL]
    s = binned.where(F.col("current_status") == STOPPED)
    for condition in known + placed:
        s = s.where(condition)
    slot = F.col("vehicle_timestamp") - F.pmod(F.col("vehicle_timestamp"), F.lit(SLOT_S))
    return s.select("vehicle_id", "vehicle_timestamp", *CELL,
                    epoch_to_timestamp(slot).alias("slot"))


def slot_demand(series: DataFrame, area: str = "ALL") -> DataFrame:
    """Grid demand of one area per quarter-hour, and whether it is below the mean."""
    s = series.where(F.col("area") == area).select(F.col("reading_time").alias("slot"), "mw")
    mean = s.agg(F.avg("mw").alias("mean_mw"))
    return s.crossJoin(F.broadcast(mean)).select("slot", "mw",
                                                 (F.col("mw") < F.col("mean_mw")).alias("low"))


def site_charging_load(binned: DataFrame, series: DataFrame) -> DataFrame:
    """Per cell: vehicle quarter-hours, most vehicles at once and when first, and
    how many of the quarter-hours fall in low, high or unknown grid demand."""
    per_slot = stops(binned).groupBy(*CELL, "slot").agg(
        F.count_distinct("vehicle_id").alias("vehicles"))
    with_demand = per_slot.join(slot_demand(series), "slot", "left")

    def slots(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("vehicles"))), F.lit(0))

    return with_demand.groupBy(*CELL).agg(
        F.sum("vehicles").alias("vehicle_slots"), F.max("vehicles").alias("peak_vehicles"),
        F.min_by("slot", F.struct(-F.col("vehicles"), "slot")).alias("peak_slot"),
        slots(F.col("low")).alias("low_demand_slots"),
        slots(~F.col("low")).alias("high_demand_slots"),
        slots(F.col("low").isNull()).alias("unknown_slots"))


COVERAGE = ("rank int, cluster_lat double, cluster_lon double, new_vehicles long, "
            "vehicles long, covered_vehicles long, covered_share double")


def site_coverage_plan(binned: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` cells that together serve the most vehicles, chosen one by one:
    each next one serves the most vehicles that no earlier one serves (ties to the
    smallest latitude, then longitude).

    Each vehicle is stored once with the cells it stops in, at most as many as the
    map has.  A round reads that table and shuffles one count per cell; only the
    chosen cell comes back, so no vehicle reaches the driver."""
    spark = binned.sparkSession
    served = stops(binned).groupBy("vehicle_id").agg(
        F.collect_set(F.struct(*CELL)).alias("cells")).select("cells")
    served = materialize(served, "vehicle-cells")
    try:
        total, chosen, covered, rows = served.count(), [], 0, []
        while len(chosen) < k:
            is_new = F.lit(True)
            if chosen:
                is_new = ~F.arrays_overlap("cells", F.array(*(F.struct(
                    *(F.lit(x).alias(c) for c, x in zip(CELL, site))) for site in chosen)))
            counts = served.select(is_new.alias("new"), F.explode("cells").alias("cell")).groupBy("cell").agg(
                F.count(F.when(F.col("new"), 1)).alias("new_vehicles"), F.count(F.lit(1)).alias("vehicles"))
            best = counts.where("new_vehicles > 0").orderBy(
                F.desc("new_vehicles"), *(f"cell.{c}" for c in CELL)).first()
            if best is None:
                break
            chosen.append(tuple(best.cell))
            covered += best.new_vehicles
            rows.append((len(chosen), *best.cell, best.new_vehicles, best.vehicles, covered,
                         covered / total))
    finally:
        release(served)
    return spark.createDataFrame(rows, COVERAGE)


def range_between_charges(reports: DataFrame, sites: DataFrame,
                          max_speed_kmh: float = 200.0) -> DataFrame:
    """Per vehicle: its charges, the distance it drives, and the longest stretch
    between charges (the way to the first and from the last one count too).

    A charge is a fix standing at a stop in a cell of ``sites``, a short list.  GPS
    jumps count as no distance.  Charges are counted per vehicle and day, and the
    days added up, so that every move knows its stretch although no task sees a
    vehicle's whole history.  The fixes are stored once with their count; moves are
    summed per day and count before the days' own numbers are joined to them."""
    def day(ts: str) -> Column:
        return F.floor(F.col(ts) / 86400).alias("day")

    listed = sites.select(*CELL, F.lit(1).alias("listed"))
    points = track_points(reports).select(
        "vehicle_id", "vehicle_timestamp", "latitude", "longitude", "current_status",
        cell("latitude").alias("cluster_lat"), cell("longitude").alias("cluster_lon"), day("vehicle_timestamp"))
    charge = (F.col("listed").isNotNull() & F.coalesce(
        F.col("current_status") == STOPPED, F.lit(False))).cast("long")
    points = points.join(F.broadcast(listed), CELL, "left").select(
        "vehicle_id", "vehicle_timestamp", "latitude", "longitude", "day", charge.alias("charge"))
    so_far = Window.partitionBy("vehicle_id", "day").orderBy("vehicle_timestamp")
    points = materialize(points.withColumn("of_day", F.sum("charge").over(so_far)).drop("day"), "fixes")

    days = points.groupBy("vehicle_id", day("vehicle_timestamp")).agg(F.sum("charge").alias("charge"))
    before = F.sum("charge").over(Window.partitionBy("vehicle_id").orderBy("day")) - F.col("charge")
    days = days.withColumn("before", before)

    jump = F.col("implied_speed_kmh") > max_speed_kmh
    moves = track_pairs(points, carry=["of_day"]).groupBy("vehicle_id", day("from_ts"), "from_of_day").agg(
        F.sum(F.when(jump, 0.0).otherwise(F.col("distance_m"))).alias("metres"))
    moves = moves.join(days, ["vehicle_id", "day"]).select(
        "vehicle_id", (F.col("before") + F.col("from_of_day")).alias("stretch"), F.lit(0).alias("charge"), "metres")
    stays = days.select("vehicle_id", F.col("before").alias("stretch"), "charge", F.lit(0.0).alias("metres"))
    stretches = moves.unionByName(stays).groupBy("vehicle_id", "stretch").agg(
        F.sum("charge").alias("charges"), F.sum("metres").alias("metres"))
    return stretches.groupBy("vehicle_id").agg(
        F.sum("charges").alias("charges"), (F.sum("metres") / 1000).alias("distance_km"),
        (F.max("metres") / 1000).alias("longest_stretch_km"))


def charging_plan(binned: DataFrame, daily_distance: DataFrame, series: DataFrame,
                  km_per_slot: float = 30.0) -> DataFrame:
    """Per vehicle and UTC date with a distance to make up for: the quarter-hours it
    has to charge (``needed``), and all ``slots`` in which it stops that day, lowest
    grid demand first, unknown demand last, then the earlier one.

    A day has 96 quarter-hours, which bounds the list.  A slot's place is that of the
    earliest stop in it."""
    first = F.min_by(F.struct(*CELL), F.struct("vehicle_timestamp", *CELL)).alias("place")
    demand = slot_demand(series).select("slot", "mw")
    slots = stops(binned).groupBy("vehicle_id", "slot").agg(first).join(demand, "slot", "left")
    entry = F.struct(F.col("mw").isNull().alias("unknown"), "mw", "slot", "place")
    per_day = slots.groupBy("vehicle_id", utc_date("slot").alias("activity_date")).agg(
        F.sort_array(F.collect_list(entry)).alias("slots"))
    needs = daily_distance.select("vehicle_id", "activity_date", F.ceil(
        F.col("distance_km") / km_per_slot).cast("int").alias("needed")).where("needed > 0")
    return needs.join(per_day, ["vehicle_id", "activity_date"], "left").withColumn(
        "slots", F.coalesce("slots", F.array().cast(per_day.schema["slots"].dataType)))


def charging_schedule(plan: DataFrame) -> DataFrame:
    """When and where each vehicle of a ``charging_plan`` charges: as many of its
    slots as it needs, or all it has."""
    chosen = plan.select("vehicle_id", F.explode(F.slice("slots", F.lit(1), F.col("needed"))).alias("s"))
    return chosen.select("vehicle_id", F.col("s.slot").alias("slot"),
                         *(F.col(f"s.place.{c}").alias(c) for c in CELL),
                         F.col("s.mw").alias("demand_mw"))


def charging_shortfall(plan: DataFrame) -> DataFrame:
    """Vehicle dates of a ``charging_plan`` with too few slots, and how many they lack."""
    lacking = F.col("needed") - F.size("slots")
    return plan.select("vehicle_id", "activity_date", "needed",
                       lacking.alias("missing_slots")).where("missing_slots > 0")


# -- the same results stated as DuckDB SQL over the landed tables --

def _stops_sql() -> str:
    from transitlens.operators.scoring import SCORE_REPORTS_SQL
    return f"""scored AS ({SCORE_REPORTS_SQL}),
stops AS (
  SELECT DISTINCT vehicle_id, cluster_lat, cluster_lon,
         time_bucket(INTERVAL 15 MINUTE, vehicle_datetime, TIMESTAMP '2000-01-01') AS slot
  FROM scored
  WHERE current_status = 'STOPPED_AT' AND vehicle_id IS NOT NULL AND vehicle_datetime IS NOT NULL
    AND cluster_lat <> 0 AND cluster_lon <> 0)"""


def _load_sql() -> str:
    from transitlens.operators.grid import GRID_DEMAND_SERIES_SQL
    return f"""
WITH {_stops_sql()},
demand AS (SELECT reading_time, mw FROM ({GRID_DEMAND_SERIES_SQL}) WHERE area = 'ALL'),
slots AS (
  SELECT cluster_lat, cluster_lon, slot, count(*) AS vehicles, any_value(mw) AS mw
  FROM stops LEFT JOIN demand ON slot = reading_time GROUP BY ALL),
mean AS (SELECT avg(mw) AS m FROM demand)
SELECT cluster_lat, cluster_lon, CAST(sum(vehicles) AS BIGINT) AS vehicle_slots,
       max(vehicles) AS peak_vehicles,
       first(slot ORDER BY vehicles DESC, slot) AS peak_slot,
       CAST(coalesce(sum(vehicles) FILTER (WHERE mw < m), 0) AS BIGINT) AS low_demand_slots,
       CAST(coalesce(sum(vehicles) FILTER (WHERE mw >= m), 0) AS BIGINT) AS high_demand_slots,
       CAST(coalesce(sum(vehicles) FILTER (WHERE mw IS NULL), 0) AS BIGINT) AS unknown_slots
FROM slots, mean GROUP BY cluster_lat, cluster_lon
"""


SITE_CHARGING_LOAD_SQL = _load_sql()


def _schedule_sql() -> str:
    from transitlens.operators.grid import GRID_DEMAND_SERIES_SQL
    from transitlens.operators.vehicles import VEHICLE_DAILY_DISTANCE_SQL
    return f"""
WITH {_stops_sql().replace("SELECT DISTINCT vehicle_id,", "SELECT vehicle_id, vehicle_timestamp,")},
demand AS (SELECT reading_time, mw FROM ({GRID_DEMAND_SERIES_SQL}) WHERE area = 'ALL'),
needs AS (SELECT vehicle_id, activity_date, ceil(distance_km / 30) AS needed
          FROM ({VEHICLE_DAILY_DISTANCE_SQL})),
slots AS (
  SELECT vehicle_id, slot,
         first(cluster_lat ORDER BY vehicle_timestamp, cluster_lat, cluster_lon) AS cluster_lat,
         first(cluster_lon ORDER BY vehicle_timestamp, cluster_lat, cluster_lon) AS cluster_lon
  FROM stops GROUP BY ALL),
ranked AS (
  SELECT slots.*, mw AS demand_mw, needed,
         row_number() OVER (PARTITION BY vehicle_id, CAST(slot AS DATE)
                            ORDER BY mw ASC NULLS LAST, slot) AS place
  FROM slots LEFT JOIN demand ON slot = reading_time
  JOIN needs USING (vehicle_id) WHERE activity_date = CAST(slot AS DATE))
SELECT vehicle_id, slot, cluster_lat, cluster_lon, demand_mw FROM ranked WHERE place <= needed
"""


CHARGING_SCHEDULE_SQL = _schedule_sql()
