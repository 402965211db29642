"""Feed-health tables computed straight from snapshot rows.

Per-snapshot measures use higher-order array functions (``filter``,
``transform``, ``aggregate``) over the entity list, so they need no explode
and no shuffle; per-folder measures pre-aggregate before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.columns import file_stamp_time, folder_of, integer_text
from transitlens.operators.runs import islands


def _feed_ts() -> Column:
    return integer_text(F.col("header.timestamp"))


def _seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (floor of the difference)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / 1_000_000).cast("bigint")


def feed_latency(snapshots: DataFrame, stale_after_s: int = 300) -> DataFrame:
    """Per snapshot: landing delay, header age and staleness of its reports."""
    ft = _feed_ts()
    vts = F.transform("entity", lambda e: e["vehicle"]["timestamp"].try_cast("bigint"))
    stale = F.size(F.filter(vts, lambda t: t < F.try_subtract(ft, F.lit(stale_after_s))))
    oldest = F.array_min(vts)
    poll = file_stamp_time("file_name")
    return snapshots.select(
        "file_name", poll.alias("poll_time"), ft.alias("feed_timestamp"),
        _seconds_between(F.col("landed_at"), poll).alias("landing_delay_s"),
        F.try_subtract(F.unix_seconds(poll), ft).alias("header_age_s"),
        F.when(F.col("entity").isNotNull(), F.size("entity")).alias("entity_count"),
        F.when(ft.isNull(), F.lit(0)).otherwise(F.coalesce(stale, F.lit(0)))
        .cast("bigint").alias("stale_reports"),
        F.try_subtract(ft, oldest).alias("max_report_age_s"),
    )


def late_landings(snapshots: DataFrame, threshold_s: int = 3600) -> DataFrame:
    """Snapshot files that landed more than ``threshold_s`` after their poll."""
    poll = file_stamp_time("file_name")
    s = snapshots.select("file_name", poll.alias("poll_time"), "landed_at")
    late = (F.unix_micros("landed_at") - F.unix_micros("poll_time")) > threshold_s * 1_000_000
    return s.where(late).select(
        "*", _seconds_between(F.col("landed_at"), F.col("poll_time")).alias("delay_s"))


def feed_stalls(snapshots: DataFrame) -> DataFrame:
    """Runs of two or more consecutive polls of one feed with the same header
    timestamp (a frozen feed).  Runs are found per feed and UTC day of the
    poll and stitched across midnight."""
    s = snapshots.select(folder_of("file_name").alias("folder"), "file_name",
                         file_stamp_time("file_name").alias("poll_time"),
                         _feed_ts().alias("feed_timestamp")).where(
        F.col("feed_timestamp").isNotNull())

    def continues(prev, cur):
        return prev("feed_timestamp") == cur("feed_timestamp")

    day = F.floor(F.unix_seconds("poll_time") / 86400)
    runs = islands(s, ["folder"], ["poll_time", "file_name"], day, continues)
    return runs.where(F.col("n") >= 2).select(
        "folder", F.col("first.feed_timestamp").alias("feed_timestamp"),
        F.col("first.poll_time").alias("first_poll"), F.col("last.poll_time").alias("last_poll"),
        F.col("n").alias("polls"))


PRESENCE_PATHS = [
    "id", "vehicle.trip.tripId", "vehicle.trip.routeId", "vehicle.trip.startTime",
    "vehicle.trip.startDate", "vehicle.position.latitude", "vehicle.position.longitude",
    "vehicle.position.bearing", "vehicle.position.speed", "vehicle.vehicle.id",
    "vehicle.vehicle.label", "vehicle.currentStatus", "vehicle.timestamp",
]


def _path_of(e: Column, path: str) -> Column:
    for part in path.split("."):
        e = e[part]
    return e


def field_presence(snapshots: DataFrame, paths: list[str] = PRESENCE_PATHS) -> DataFrame:
    """How often each optional entity field is filled, over all elements."""
    def filled(path: str) -> Column:
        n = F.size(F.filter("entity", lambda e: _path_of(e, path).isNotNull()))
        return F.sum(F.when(F.col("entity").isNotNull(), n).otherwise(0))

    totals = snapshots.agg(
        F.sum(F.coalesce(F.size("entity"), F.lit(0))).cast("bigint").alias("total"),
        *[filled(p).cast("bigint").alias(f"p{i}") for i, p in enumerate(paths)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).alias("path"), F.col(f"p{i}").alias("non_null"))
        for i, p in enumerate(paths)]))
    out = totals.select("total", stacked.alias("x")).select(
        "x.path", "total", "x.non_null")
    return out.select("path", "total", "non_null",
                      F.when(F.col("total") > 0, F.col("non_null") / F.col("total"))
                      .alias("fill_ratio"))


def feed_summary(snapshots: DataFrame) -> DataFrame:
    """One row per operator feed folder: snapshots, empty and repeated ones,
    reports, distinct vehicles and the covered header-time range."""
    s = snapshots.select(folder_of("file_name").alias("folder"), _feed_ts().alias("ft"),
                         "entity")
    per_ft = s.groupBy("folder", "ft").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.coalesce(F.size("entity"), F.lit(0)) == 0, 1)).alias("empty"),
        F.sum(F.coalesce(F.size("entity"), F.lit(0))).alias("reports"))
    folders = per_ft.groupBy("folder").agg(
        F.sum("n").alias("snapshots"), F.sum("empty").alias("empty_snapshots"),
        F.coalesce(F.sum(F.when(F.col("ft").isNotNull() & (F.col("n") > 1), F.col("n"))),
                   F.lit(0)).alias("repeated_header"),
        F.sum("reports").alias("reports"),
        F.min("ft").alias("first_feed"), F.max("ft").alias("last_feed"))
    ids = s.select("folder", F.explode(F.transform("entity", lambda e: e["vehicle"]["vehicle"]["id"]))
                   .alias("vid"))
    vehicles = ids.groupBy("folder").agg(F.count_distinct("vid").alias("distinct_vehicles"))
    v = vehicles.withColumnRenamed("folder", "v_folder")
    joined = folders.join(v, folders["folder"].eqNullSafe(v["v_folder"]), "left")
    return joined.select(
        "folder", F.col("snapshots").cast("bigint"), F.col("empty_snapshots").cast("bigint"),
        F.col("repeated_header").cast("bigint"), F.col("reports").cast("bigint"),
        F.coalesce("distinct_vehicles", F.lit(0)).alias("distinct_vehicles"),
        "first_feed", "last_feed")


# -- the same results stated as DuckDB SQL over the vehicle_snapshots table --

_POLL_SQL = ("try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})', 1), "
             "'%Y%m%d_%H%M%S')")

FEED_LATENCY_SQL = f"""
SELECT file_name, poll_time, ft AS feed_timestamp,
       CAST(floor(epoch_us(landed_at - poll_time) / 1e6) AS BIGINT) AS landing_delay_s,
       epoch(poll_time)::BIGINT - ft AS header_age_s,
       CAST(len(entity) AS INTEGER) AS entity_count,
       CASE WHEN ft IS NULL THEN 0 ELSE coalesce(len(list_filter(
         list_transform(entity, lambda e: TRY_CAST(e.vehicle.timestamp AS BIGINT)),
         lambda t: t < ft - 300)), 0) END AS stale_reports,
       ft - list_min(list_transform(entity, lambda e: TRY_CAST(e.vehicle.timestamp AS BIGINT)))
         AS max_report_age_s
FROM (SELECT *, {_POLL_SQL} AS poll_time, TRY_CAST(header.timestamp AS BIGINT) AS ft
      FROM vehicle_snapshots)
"""

LATE_LANDINGS_SQL = f"""
SELECT file_name, poll_time, landed_at,
       CAST(floor(epoch_us(landed_at - poll_time) / 1e6) AS BIGINT) AS delay_s
FROM (SELECT *, {_POLL_SQL} AS poll_time FROM vehicle_snapshots)
WHERE epoch_us(landed_at - poll_time) > CAST(3600 AS BIGINT) * 1000000
"""

FEED_STALLS_SQL = f"""
WITH s AS (
  SELECT split_part(file_name, '/', 2) AS folder, file_name, {_POLL_SQL} AS poll_time,
         TRY_CAST(header.timestamp AS BIGINT) AS ft
  FROM vehicle_snapshots WHERE TRY_CAST(header.timestamp AS BIGINT) IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(ft) OVER w = ft THEN 0 ELSE 1 END AS start
      FROM s WINDOW w AS (PARTITION BY folder ORDER BY poll_time, file_name)),
r AS (SELECT *, sum(start) OVER (PARTITION BY folder ORDER BY poll_time, file_name
                                 ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT folder, min(ft) AS feed_timestamp, min(poll_time) AS first_poll,
       max(poll_time) AS last_poll, count(*) AS polls
FROM r GROUP BY folder, run HAVING count(*) >= 2
"""

FIELD_PRESENCE_SQL = """
WITH e AS (SELECT unnest(entity) AS e FROM vehicle_snapshots),
c AS (
  SELECT count(*) AS total,
         count(e.id) AS p0, count(e.vehicle.trip.tripId) AS p1,
         count(e.vehicle.trip.routeId) AS p2, count(e.vehicle.trip.startTime) AS p3,
         count(e.vehicle.trip.startDate) AS p4, count(e.vehicle.position.latitude) AS p5,
         count(e.vehicle.position.longitude) AS p6, count(e.vehicle.position.bearing) AS p7,
         count(e.vehicle.position.speed) AS p8, count(e.vehicle.vehicle.id) AS p9,
         count(e.vehicle.vehicle.label) AS p10, count(e.vehicle.currentStatus) AS p11,
         count(e.vehicle.timestamp) AS p12
  FROM e)
SELECT path, total, non_null, CASE WHEN total > 0 THEN non_null / total END AS fill_ratio
FROM (
  SELECT 'id' AS path, total, p0 AS non_null FROM c
  UNION ALL SELECT 'vehicle.trip.tripId', total, p1 FROM c
  UNION ALL SELECT 'vehicle.trip.routeId', total, p2 FROM c
  UNION ALL SELECT 'vehicle.trip.startTime', total, p3 FROM c
  UNION ALL SELECT 'vehicle.trip.startDate', total, p4 FROM c
  UNION ALL SELECT 'vehicle.position.latitude', total, p5 FROM c
  UNION ALL SELECT 'vehicle.position.longitude', total, p6 FROM c
  UNION ALL SELECT 'vehicle.position.bearing', total, p7 FROM c
  UNION ALL SELECT 'vehicle.position.speed', total, p8 FROM c
  UNION ALL SELECT 'vehicle.vehicle.id', total, p9 FROM c
  UNION ALL SELECT 'vehicle.vehicle.label', total, p10 FROM c
  UNION ALL SELECT 'vehicle.currentStatus', total, p11 FROM c
  UNION ALL SELECT 'vehicle.timestamp', total, p12 FROM c)
"""

FEED_SUMMARY_SQL = """
WITH s AS (SELECT split_part(file_name, '/', 2) AS folder,
                  TRY_CAST(header.timestamp AS BIGINT) AS ft, entity
           FROM vehicle_snapshots),
n AS (SELECT folder, ft, count(*) AS n FROM s GROUP BY 1, 2),
v AS (SELECT folder, count(DISTINCT vid) AS distinct_vehicles
      FROM (SELECT folder, unnest(entity).vehicle.vehicle.id AS vid FROM s) GROUP BY 1),
f AS (SELECT folder, count(*) AS snapshots,
             count(*) FILTER (WHERE coalesce(len(entity), 0) = 0) AS empty_snapshots,
             sum(coalesce(len(entity), 0)) AS reports,
             min(ft) AS first_feed, max(ft) AS last_feed
      FROM s GROUP BY 1),
r AS (SELECT folder, coalesce(sum(n) FILTER (WHERE ft IS NOT NULL AND n > 1), 0)
               AS repeated_header
      FROM n GROUP BY 1)
SELECT f.folder, f.snapshots, f.empty_snapshots, CAST(r.repeated_header AS BIGINT)
         AS repeated_header,
       CAST(f.reports AS BIGINT) AS reports, coalesce(v.distinct_vehicles, 0) AS distinct_vehicles,
       f.first_feed, f.last_feed
FROM f JOIN r USING (folder) LEFT JOIN v USING (folder)
"""
