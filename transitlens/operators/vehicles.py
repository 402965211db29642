"""Vehicle-level tables: distinct fixes, tracks, dwells, activity and registry.

Choosing one row per key uses ``min_by`` / ``max_by`` aggregates over a sort
key struct.  They combine map-side, so a key repeated in thousands of
snapshots (a stuck tracker, a re-served feed) never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.columns import (
    cell, descending, epoch_to_timestamp, haversine_m, utc_date)
from transitlens.functions.labels import label_key
from transitlens.operators.runs import islands
from transitlens.schemas import REPORT_COLUMNS


# What tracks, distances and dwells are made from.
TRACK_INPUT = ["feed_timestamp", "entity_id", "latitude", "longitude", "vehicle_id",
               "vehicle_timestamp", "speed_kmh"]


def asc_nulls_last(c: str) -> list[Column]:
    """Sort-key parts ordering ``c`` ascending with nulls after all values."""
    return [F.col(c).isNull(), F.col(c)]


def pick_min(order: list[Column], value_cols: list[str]) -> tuple:
    """Aggregates choosing, per group, the row with the smallest ``order``."""
    row = F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_row")
    return row, [F.col(f"_row.{c}").alias(c) for c in value_cols]


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One report per (vehicle_id, vehicle_timestamp): the earliest feed copy.

    ``reports`` may lack columns other than those two, the feed time, entity id,
    position and speed, which decide between copies."""
    keys = ["vehicle_id", "vehicle_timestamp"]
    held = [c for c in REPORT_COLUMNS if c in reports.columns]
    order = ["feed_timestamp", "entity_id", "latitude", "longitude", "speed_kmh"]
    # One struct is both sort key and row, and times that follow from others are made
    # again afterwards: every byte here is sorted and shuffled once per report.
    times = {"vehicle_datetime": "vehicle_timestamp", "feed_datetime": "feed_timestamp"}
    rest = [c for c in held if c not in (*keys, *order, *times)]
    first = F.min(F.struct(*(part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))), *rest))
    out = (reports.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_timestamp").isNotNull())
           .groupBy(*keys).agg(first.alias("_row")).select(*keys, *(f"_row.{c}" for c in order + rest)))
    return out.select(*(epoch_to_timestamp(times[c]).alias(c) if c in times else c for c in held))


LATEST_COLUMNS = ["vehicle_id", "vehicle_timestamp", "vehicle_datetime", "latitude",
                  "longitude", "bearing", "speed_kmh", "route_id", "trip_id", "current_status"]


def latest_order() -> list[Column]:
    """Ascending key whose minimum is the latest report: greatest vehicle time,
    then greatest feed time (nulls last), then smallest entity id."""
    return [descending("vehicle_timestamp"), F.col("feed_timestamp").isNull(),
            descending("feed_timestamp"), F.col("entity_id").isNull(), F.col("entity_id")]


def vehicle_latest_position(reports: DataFrame) -> DataFrame:
    """Last known position, speed and trip of every vehicle."""
    values = LATEST_COLUMNS[1:]
    agg, cols = pick_min(latest_order(), values)
    return (reports.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_timestamp").isNotNull())
            .groupBy("vehicle_id").agg(agg).select("vehicle_id", *cols))


def track_points(reports: DataFrame) -> DataFrame:
    """Distinct fixes with a real position (non-null, non-zero coordinates)."""
    d = dedupe_reports(reports)
    return d.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                   & (F.col("latitude") != 0) & (F.col("longitude") != 0))


def track_pairs(points: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Consecutive fixes of each vehicle with distance, time and implied speed, and
    the ``carry`` columns of both as ``from_...`` and ``to_...``.

    Pairs inside one UTC day come from a window over (vehicle, day), so a
    long-lived vehicle is spread over many tasks; the pairs that cross
    midnight are stitched from each day's first and last fix.
    """
    p = points.select("vehicle_id", F.col("vehicle_timestamp").alias("ts"),
                      F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                      F.floor(F.col("vehicle_timestamp") / 86400).alias("day"), *carry)
    w = Window.partitionBy("vehicle_id", "day").orderBy("ts")
    within = p.select(
        "vehicle_id",
        F.lag("ts").over(w).alias("from_ts"), F.col("ts").alias("to_ts"),
        F.lag("lat").over(w).alias("from_lat"), F.lag("lon").over(w).alias("from_lon"),
        F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"),
        *(F.lag(c).over(w).alias(f"from_{c}") for c in carry),
        *(F.col(c).alias(f"to_{c}") for c in carry),
    ).where(F.col("from_ts").isNotNull())
    fix = F.struct("ts", "lat", "lon", *carry)
    days = p.groupBy("vehicle_id", "day").agg(F.min_by(fix, F.col("ts")).alias("first"),
                                              F.max_by(fix, F.col("ts")).alias("last"))
    wd = Window.partitionBy("vehicle_id").orderBy("day")
    across = days.select("vehicle_id", F.lag("last").over(wd).alias("prev"), "first").where(
        F.col("prev").isNotNull()).select(
        "vehicle_id", F.col("prev.ts").alias("from_ts"), F.col("first.ts").alias("to_ts"),
        F.col("prev.lat").alias("from_lat"), F.col("prev.lon").alias("from_lon"),
        F.col("first.lat").alias("to_lat"), F.col("first.lon").alias("to_lon"),
        *(F.col(f"prev.{c}").alias(f"from_{c}") for c in carry),
        *(F.col(f"first.{c}").alias(f"to_{c}") for c in carry))
    pairs = within.unionByName(across)
    dist = haversine_m(F.col("from_lat"), F.col("from_lon"), F.col("to_lat"), F.col("to_lon"))
    dt = F.try_subtract(F.col("to_ts"), F.col("from_ts"))
    return pairs.select(
        "vehicle_id", "from_ts", "to_ts", dt.alias("dt_s"), dist.alias("distance_m"),
        (dist / dt * 3.6).alias("implied_speed_kmh"),
        "from_lat", "from_lon", "to_lat", "to_lon", *(f"{end}_{c}" for c in carry for end in ("from", "to")))


TRACK_COLUMNS = ["vehicle_id", "from_ts", "to_ts", "dt_s", "distance_m", "implied_speed_kmh"]


def vehicle_tracks(reports: DataFrame) -> DataFrame:
    """Per vehicle, consecutive distinct fixes with distance and implied speed."""
    return track_pairs(track_points(reports)).select(*TRACK_COLUMNS)


def gps_jumps(reports: DataFrame, max_speed_kmh: float = 200.0) -> DataFrame:
    """Consecutive fixes implying a speed above ``max_speed_kmh``."""
    return track_pairs(track_points(reports)).where(F.col("implied_speed_kmh") > max_speed_kmh)


def vehicle_daily_distance(reports: DataFrame, max_speed_kmh: float = 200.0) -> DataFrame:
    """Distance per vehicle and UTC day of arrival, GPS jumps excluded."""
    pairs = track_pairs(track_points(reports))
    jump = F.col("implied_speed_kmh") > max_speed_kmh
    day = utc_date(epoch_to_timestamp("to_ts")).alias("activity_date")
    g = pairs.groupBy("vehicle_id", day).agg(
        F.sum(F.when(~jump, F.col("distance_m") / 1000.0)).alias("distance_km"),
        F.count(F.when(~jump, 1)).alias("segments"),
        F.count(F.when(jump, 1)).alias("excluded_jumps"))
    return g.select("vehicle_id", "activity_date",
                    F.coalesce("distance_km", F.lit(0.0)).alias("distance_km"),
                    "segments", "excluded_jumps")


def dwell_sessions(reports: DataFrame, max_gap_s: int = 1800, cell_digits: int = 3) -> DataFrame:
    """Runs of consecutive still fixes of a vehicle in one map cell.

    A run continues while each next fix is still (speed 0), in the same cell
    and at most ``max_gap_s`` after the previous one; any other fix ends it.
    Runs of two or more fixes are dwells.  Runs are found per vehicle and UTC
    day and stitched across midnight, so no task holds a vehicle's history.
    """
    p = track_points(reports).select(
        "vehicle_id", F.col("vehicle_timestamp").alias("ts"),
        F.coalesce(F.col("speed_kmh") == 0, F.lit(False)).alias("still"),
        cell("latitude", cell_digits).alias("cluster_lat"),
        cell("longitude", cell_digits).alias("cluster_lon"))

    def continues(prev, cur):
        return (prev("still") & cur("still") & (prev("cluster_lat") == cur("cluster_lat"))
                & (prev("cluster_lon") == cur("cluster_lon"))
                & (F.try_subtract(cur("ts"), prev("ts")) <= max_gap_s))

    runs = islands(p, ["vehicle_id"], ["ts"], F.floor(F.col("ts") / 86400), continues)
    dwells = runs.where(F.col("first.still") & (F.col("n") >= 2))
    return dwells.select(
        "vehicle_id", F.col("first.cluster_lat").alias("cluster_lat"),
        F.col("first.cluster_lon").alias("cluster_lon"),
        F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"),
        F.col("n").alias("points"), F.try_subtract(F.col("last.ts"), F.col("first.ts")).alias("duration_s"))


def dwell_by_cell(dwells: DataFrame) -> DataFrame:
    """Per map cell: dwells, distinct vehicles, total and longest dwell."""
    return dwells.groupBy("cluster_lat", "cluster_lon").agg(
        F.count(F.lit(1)).alias("dwells"), F.count_distinct("vehicle_id").alias("vehicles"),
        F.sum("duration_s").alias("total_dwell_s"), F.max("duration_s").alias("max_dwell_s"))


def dwell_hours_by_cell(dwells: DataFrame, tz: str = "UTC") -> DataFrame:
    """Standing time per map cell and hour of day: each dwell's seconds are
    split over the clock hours (in zone ``tz``) they overlap, so the table
    shows when in the day a place offers charging time.

    Each dwell expands to the hours it spans, which is bounded by its own
    length, not by the data; the sums then combine map-side.
    """
    from transitlens.functions.columns import hour_of_day

    hours = F.sequence(F.col("start_ts") - F.pmod(F.col("start_ts"), F.lit(3600)),
                       F.col("end_ts"), F.lit(3600))
    parts = dwells.select("vehicle_id", "cluster_lat", "cluster_lon", "start_ts", "end_ts",
                          F.explode(hours).alias("h"))
    overlap = (F.least(F.col("end_ts"), F.col("h") + 3600)
               - F.greatest(F.col("start_ts"), F.col("h")))
    parts = parts.select("vehicle_id", "cluster_lat", "cluster_lon",
                         hour_of_day(F.timestamp_seconds("h"), tz).alias("hour_of_day"),
                         overlap.alias("seconds")).where(F.col("seconds") > 0)
    return parts.groupBy("cluster_lat", "cluster_lon", "hour_of_day").agg(
        F.sum("seconds").alias("dwell_seconds"),
        F.count_distinct("vehicle_id").alias("vehicles"))


def speed_outliers(reports: DataFrame, max_kmh: float = 150.0) -> DataFrame:
    """Per vehicle with at least one negative or impossibly high speed."""
    g = reports.where(F.col("speed_kmh").isNotNull()).groupBy("vehicle_id").agg(
        F.count(F.when(F.col("speed_kmh") < 0, 1)).alias("negative"),
        F.count(F.when(F.col("speed_kmh") > max_kmh, 1)).alias("too_fast"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        F.count(F.lit(1)).alias("reports"))
    return g.where((F.col("negative") + F.col("too_fast")) > 0)


def vehicle_daily_activity(reports: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: reports, fixes, first/last seen, hours, routes."""
    r = reports.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_datetime").isNotNull())
    return r.groupBy("vehicle_id", utc_date("vehicle_datetime").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vehicle_timestamp").alias("distinct_fixes"),
        F.min("vehicle_datetime").alias("first_seen"),
        F.max("vehicle_datetime").alias("last_seen"),
        F.count_distinct(F.floor(F.col("vehicle_timestamp") / 3600)).alias("active_hours"),
        F.count_distinct("route_id").alias("routes"))


def daily_fleet_size(reports: DataFrame) -> DataFrame:
    """Exact distinct vehicles and reports per UTC day of the vehicle time."""
    r = reports.where(F.col("vehicle_datetime").isNotNull())
    return r.groupBy(utc_date("vehicle_datetime").alias("activity_date")).agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("reports"))


def route_daily_service(reports: DataFrame) -> DataFrame:
    """Per route and service date: vehicles, trips and reports."""
    r = reports.where(F.col("route_id").isNotNull() & F.col("start_date").isNotNull())
    return r.groupBy("route_id", "start_date").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.count_distinct("trip_id").alias("trips"),
        F.count(F.lit(1)).alias("reports"))


VALID_START_TIME = r"^([0-3][0-9]|4[0-7]):[0-5][0-9]:[0-5][0-9]$"


def service_day_time(start_date: Column, start_time: Column, tz: str = "UTC") -> Column:
    """A GTFS ``HH:MM:SS`` service time (hours up to 47) after midnight of a
    ``YYYYMMDD`` service date in zone ``tz``; null when either is invalid."""
    ok_date = start_date.rlike(r"^[0-9]{8}$")
    midnight = F.try_make_timestamp(
        F.substring(start_date, 1, 4).cast("int"), F.substring(start_date, 5, 2).cast("int"),
        F.substring(start_date, 7, 2).cast("int"), F.lit(0), F.lit(0), F.lit(0), F.lit(tz))
    secs = (F.substring(start_time, 1, 2).cast("int") * 3600
            + F.substring(start_time, 4, 2).cast("int") * 60
            + F.substring(start_time, 7, 2).cast("int"))
    return F.when(ok_date & start_time.isNotNull(),
                  F.timestamp_seconds(F.unix_seconds(midnight) + secs))


def trip_summary(reports: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per trip and service date: scheduled start, route, vehicles, reports,
    first and last time observed."""
    r = reports.where(F.col("trip_id").isNotNull() & F.col("start_date").isNotNull())
    valid = F.when(F.col("start_time_raw").rlike(VALID_START_TIME), F.col("start_time_raw"))
    g = r.groupBy("trip_id", "start_date").agg(
        F.min(valid).alias("_start"), F.min("route_id").alias("route_id"),
        F.count_distinct("vehicle_id").alias("vehicles"), F.count(F.lit(1)).alias("reports"),
        F.min("vehicle_datetime").alias("first_seen"),
        F.max("vehicle_datetime").alias("last_seen"))
    return g.select("trip_id", "start_date",
                    service_day_time(F.col("start_date"), F.col("_start"), tz)
                    .alias("scheduled_start"),
                    "route_id", "vehicles", "reports", "first_seen", "last_seen")


def label_conflicts(reports: DataFrame) -> DataFrame:
    """Tidied labels used by two or more vehicle ids, with their raw variants.

    Labels are tidied once per distinct (vehicle, label) pair, so the Python
    step sees the small label vocabulary, not every report.
    """
    pairs = (reports.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_label").isNotNull())
             .select("vehicle_id", "vehicle_label").distinct())
    keyed = pairs.select("*", label_key("vehicle_label").alias("label_key")).where(
        F.col("label_key") != "")
    g = keyed.groupBy("label_key").agg(
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.array_sort(F.collect_set("vehicle_label")).alias("variants"))
    return g.where(F.col("vehicles") >= 2)


def duplicate_in_snapshot(reports_with_file: DataFrame) -> DataFrame:
    """Vehicles reported more than once within one snapshot file."""
    r = reports_with_file.where(F.col("vehicle_id").isNotNull())
    g = r.groupBy("file_name", "vehicle_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("entity_id")).alias("entity_ids"))
    return g.where(F.col("copies") > 1)


def stuck_trackers(reports: DataFrame, min_snapshots: int = 3) -> DataFrame:
    """Fixes repeated in at least ``min_snapshots`` distinct feed snapshots."""
    r = reports.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_timestamp").isNotNull()
                      & F.col("feed_timestamp").isNotNull())
    per_feed = r.select("vehicle_id", "vehicle_timestamp", "feed_timestamp").distinct()
    g = per_feed.groupBy("vehicle_id", "vehicle_timestamp").agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("feed_timestamp").alias("first_feed"),
        F.max("feed_timestamp").alias("last_feed"))
    return g.where(F.col("snapshots") >= min_snapshots).select(
        "*", F.try_subtract(F.col("last_feed"), F.col("vehicle_timestamp")).alias("max_age_s"))


# -- the same results stated as DuckDB SQL over the vehicle_snapshots table --

def _on_flat(select: str) -> str:
    from transitlens.operators.reports import FLATTEN_REPORTS_SQL
    return f"WITH flat AS ({FLATTEN_REPORTS_SQL})\n{select}"


_REPORT_LIST = ", ".join(REPORT_COLUMNS)

_DEDUPED = f"""
deduped AS (
  SELECT {_REPORT_LIST} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vehicle_id, vehicle_timestamp
      ORDER BY feed_timestamp ASC NULLS LAST, entity_id ASC NULLS LAST,
               latitude ASC NULLS LAST, longitude ASC NULLS LAST,
               speed_kmh ASC NULLS LAST) AS rn
    FROM flat WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL)
  WHERE rn = 1)"""

DEDUPE_REPORTS_SQL = _on_flat(f", {_DEDUPED.strip()}\nSELECT * FROM deduped")

VEHICLE_LATEST_POSITION_SQL = _on_flat("""
SELECT vehicle_id, vehicle_timestamp, vehicle_datetime, latitude, longitude, bearing, speed_kmh,
       route_id, trip_id, current_status
FROM (SELECT *, row_number() OVER (
        PARTITION BY vehicle_id
        ORDER BY vehicle_timestamp DESC, feed_timestamp DESC NULLS LAST,
                 entity_id ASC NULLS LAST) AS rn
      FROM flat WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL)
WHERE rn = 1
""")

_PAIRS = f"""{_DEDUPED},
pts AS (SELECT vehicle_id, vehicle_timestamp AS ts, latitude AS lat, longitude AS lon
        FROM deduped WHERE latitude IS NOT NULL AND longitude IS NOT NULL
          AND latitude <> 0 AND longitude <> 0),
pairs AS (
  SELECT vehicle_id, from_ts, to_ts, to_ts - from_ts AS dt_s, distance_m,
         distance_m / (to_ts - from_ts) * 3.6 AS implied_speed_kmh,
         from_lat, from_lon, to_lat, to_lon
  FROM (SELECT *, 2 * 6371000.0 * asin(least(1.0, sqrt(
                 pow(sin((radians(to_lat) - radians(from_lat)) / 2), 2)
                 + cos(radians(from_lat)) * cos(radians(to_lat))
                   * pow(sin((radians(to_lon) - radians(from_lon)) / 2), 2)))) AS distance_m
        FROM (SELECT vehicle_id, lag(ts) OVER w AS from_ts, ts AS to_ts,
                     lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon,
                     lat AS to_lat, lon AS to_lon
              FROM pts WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts))
        WHERE from_ts IS NOT NULL))"""

VEHICLE_TRACKS_SQL = _on_flat(f""", {_PAIRS.strip()}
SELECT vehicle_id, from_ts, to_ts, dt_s, distance_m, implied_speed_kmh FROM pairs""")

GPS_JUMPS_SQL = _on_flat(f""", {_PAIRS.strip()}
SELECT * FROM pairs WHERE implied_speed_kmh > 200""")

VEHICLE_DAILY_DISTANCE_SQL = _on_flat(f""", {_PAIRS.strip()}
SELECT vehicle_id, CAST(make_timestamp(to_ts * 1000000) AS DATE) AS activity_date,
       coalesce(sum(distance_m / 1000) FILTER (WHERE implied_speed_kmh <= 200), 0.0)
         AS distance_km,
       count(*) FILTER (WHERE implied_speed_kmh <= 200) AS segments,
       count(*) FILTER (WHERE implied_speed_kmh > 200) AS excluded_jumps
FROM pairs GROUP BY 1, 2""")

_DWELLS = f"""{_DEDUPED},
pts AS (SELECT vehicle_id, vehicle_timestamp AS ts, coalesce(speed_kmh = 0, false) AS still,
               CAST(round(TRY_CAST(CAST(latitude AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE)
                 AS cluster_lat,
               CAST(round(TRY_CAST(CAST(longitude AS VARCHAR) AS DECIMAL(38,18)), 3) AS DOUBLE)
                 AS cluster_lon
        FROM deduped WHERE latitude IS NOT NULL AND longitude IS NOT NULL
          AND latitude <> 0 AND longitude <> 0),
marked AS (
  SELECT *, CASE WHEN still AND NOT coalesce(
              lag(still) OVER w AND lag(cluster_lat) OVER w = cluster_lat
              AND lag(cluster_lon) OVER w = cluster_lon AND ts - lag(ts) OVER w <= 1800,
              false) THEN 1 ELSE 0 END AS start
  FROM pts WINDOW w AS (PARTITION BY vehicle_id ORDER BY ts)),
runs AS (SELECT *, sum(start) OVER (PARTITION BY vehicle_id ORDER BY ts
                                    ROWS UNBOUNDED PRECEDING) AS run
         FROM marked),
dwells AS (
  SELECT vehicle_id, min(cluster_lat) AS cluster_lat, min(cluster_lon) AS cluster_lon,
         min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS points,
         max(ts) - min(ts) AS duration_s
  FROM runs WHERE still GROUP BY vehicle_id, run HAVING count(*) >= 2)"""

DWELL_SESSIONS_SQL = _on_flat(f""", {_DWELLS.strip()}
SELECT * FROM dwells""")

DWELL_BY_CELL_SQL = _on_flat(f""", {_DWELLS.strip()}
SELECT cluster_lat, cluster_lon, count(*) AS dwells, count(DISTINCT vehicle_id) AS vehicles,
       sum(duration_s) AS total_dwell_s, max(duration_s) AS max_dwell_s
FROM dwells GROUP BY cluster_lat, cluster_lon""")

SPEED_OUTLIERS_SQL = _on_flat("""
SELECT * FROM (
  SELECT vehicle_id, count(*) FILTER (WHERE speed_kmh < 0) AS negative,
         count(*) FILTER (WHERE speed_kmh > 150) AS too_fast,
         max(speed_kmh) AS max_speed_kmh, count(*) AS reports
  FROM flat WHERE speed_kmh IS NOT NULL GROUP BY vehicle_id)
WHERE negative + too_fast > 0
""")

VEHICLE_DAILY_ACTIVITY_SQL = _on_flat("""
SELECT vehicle_id, CAST(vehicle_datetime AS DATE) AS activity_date, count(*) AS reports,
       count(DISTINCT vehicle_timestamp) AS distinct_fixes,
       min(vehicle_datetime) AS first_seen, max(vehicle_datetime) AS last_seen,
       count(DISTINCT hour(vehicle_datetime)) AS active_hours,
       count(DISTINCT route_id) AS routes
FROM flat WHERE vehicle_id IS NOT NULL AND vehicle_datetime IS NOT NULL GROUP BY 1, 2
""")

DAILY_FLEET_SIZE_SQL = _on_flat("""
SELECT CAST(vehicle_datetime AS DATE) AS activity_date, count(DISTINCT vehicle_id) AS vehicles,
       count(*) AS reports
FROM flat WHERE vehicle_datetime IS NOT NULL GROUP BY 1
""")

ROUTE_DAILY_SERVICE_SQL = _on_flat("""
SELECT route_id, start_date, count(DISTINCT vehicle_id) AS vehicles,
       count(DISTINCT trip_id) AS trips, count(*) AS reports
FROM flat WHERE route_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2
""")

TRIP_SUMMARY_SQL = _on_flat("""
SELECT trip_id, start_date,
       CASE WHEN regexp_full_match(start_date, '[0-9]{8}') AND s IS NOT NULL
            THEN try_strptime(start_date, '%Y%m%d')
                 + to_seconds(CAST(substr(s, 1, 2) AS INTEGER) * 3600
                              + CAST(substr(s, 4, 2) AS INTEGER) * 60
                              + CAST(substr(s, 7, 2) AS INTEGER)) END AS scheduled_start,
       route_id, vehicles, reports, first_seen, last_seen
FROM (SELECT trip_id, start_date,
             min(CASE WHEN regexp_full_match(start_time_raw,
                                             '([0-3][0-9]|4[0-7]):[0-5][0-9]:[0-5][0-9]')
                      THEN start_time_raw END) AS s,
             min(route_id) AS route_id, count(DISTINCT vehicle_id) AS vehicles,
             count(*) AS reports, min(vehicle_datetime) AS first_seen,
             max(vehicle_datetime) AS last_seen
      FROM flat WHERE trip_id IS NOT NULL AND start_date IS NOT NULL GROUP BY 1, 2)
""")

STUCK_TRACKERS_SQL = _on_flat("""
SELECT vehicle_id, vehicle_timestamp, count(DISTINCT feed_timestamp) AS snapshots,
       min(feed_timestamp) AS first_feed, max(feed_timestamp) AS last_feed,
       max(feed_timestamp) - vehicle_timestamp AS max_age_s
FROM flat
WHERE vehicle_id IS NOT NULL AND vehicle_timestamp IS NOT NULL AND feed_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT feed_timestamp) >= 3
""")

DUPLICATE_IN_SNAPSHOT_SQL = """
SELECT file_name, vehicle_id, count(*) AS copies, list_sort(list_distinct(list(entity_id)))
         AS entity_ids
FROM (SELECT file_name, e.id AS entity_id, e.vehicle.vehicle.id AS vehicle_id
      FROM (SELECT file_name, unnest(entity) AS e FROM vehicle_snapshots))
WHERE vehicle_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

DWELL_HOURS_BY_CELL_SQL = _on_flat(f""", {_DWELLS.strip()},
parts AS (SELECT vehicle_id, cluster_lat, cluster_lon, start_ts, end_ts,
                 unnest(generate_series(start_ts - start_ts % 3600, end_ts, 3600)) AS h
          FROM dwells),
cut AS (SELECT *, least(end_ts, h + 3600) - greatest(start_ts, h) AS seconds FROM parts)
SELECT cluster_lat, cluster_lon, CAST(hour(make_timestamp(h * 1000000)) AS INTEGER)
         AS hour_of_day,
       sum(seconds) AS dwell_seconds, count(DISTINCT vehicle_id) AS vehicles
FROM cut WHERE seconds > 0 GROUP BY 1, 2, 3""")
