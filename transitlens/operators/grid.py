"""Grid-demand readings parsed from archived documents, and their join to
fleet activity by UTC hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import file_stamp_time, utc_hour_start
from transitlens.sources.snapshots import is_json_object, strip_bom

# English month abbreviations, in calendar order, as used in reading times.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

GRID_DOCUMENT = "ok boolean, points array<struct<time: string, area: string, mw: string>>"


def reading_time(text: Column) -> Column:
    """'DD-Mon-YYYY HH:MM:SS' as a UTC timestamp; null when unparsable."""
    pat = r"^(\d{2})-([A-Za-z]{3})-(\d{4}) (\d{2}):(\d{2}):(\d{2})$"

    def g(i: int) -> Column:
        return F.regexp_extract(text, pat, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.initcap(g(2)))
    ts = F.try_make_timestamp(g(3).cast("int"), month.cast("int"), g(1).cast("int"),
                              g(4).cast("int"), g(5).cast("int"),
                              g(6).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(text.rlike(pat) & (month > 0), ts)


def grid_readings(files: DataFrame) -> DataFrame:
    """Every reading with a value and a valid time, tagged with its document."""
    body = strip_bom(F.col("body"))
    docs = files.where(is_json_object(body)).select(
        "file_name", file_stamp_time("file_name").alias("captured_at"),
        F.from_json(body, GRID_DOCUMENT).alias("doc")).where(F.col("doc.ok"))
    pts = docs.select("file_name", "captured_at", F.explode("doc.points").alias("p"))
    return pts.select(
        "file_name", "captured_at",
        reading_time(F.col("p.time")).alias("reading_time"),
        F.col("p.area").alias("area"),
        F.col("p.mw").try_cast("double").alias("mw"),
    ).where(F.col("mw").isNotNull() & F.col("reading_time").isNotNull())


def grid_demand_series(files: DataFrame) -> DataFrame:
    """One reading per (quarter-hour, area): the value from the latest capture
    (then the largest file name) and the number of documents that gave it."""
    r = grid_readings(files)
    return r.groupBy("reading_time", "area").agg(
        F.max_by("mw", F.struct("captured_at", "file_name")).alias("mw"),
        F.count_distinct("file_name").alias("captures"))


def grid_demand_hourly(series: DataFrame, area: str = "ALL") -> DataFrame:
    """Mean demand of one area per UTC hour."""
    s = series.where(F.col("area") == area)
    hour = utc_hour_start(F.unix_seconds("reading_time")).alias("hour_start")
    return s.groupBy(hour).agg(F.avg("mw").alias("mean_mw"), F.count(F.lit(1)).alias("readings"))


def fleet_hourly(reports: DataFrame) -> DataFrame:
    """Reports and distinct vehicles per UTC hour of vehicle time."""
    r = reports.where(F.col("vehicle_id").isNotNull() & F.col("vehicle_datetime").isNotNull())
    hour = utc_hour_start("vehicle_timestamp").alias("hour_start")
    return r.groupBy(hour).agg(F.count(F.lit(1)).alias("reports"),
                               F.count_distinct("vehicle_id").alias("vehicles"))


def fleet_grid_hourly(reports: DataFrame, hourly_grid: DataFrame) -> DataFrame:
    """Fleet activity beside mean grid demand for every fleet hour."""
    fleet = fleet_hourly(reports)
    g = hourly_grid.select(F.col("hour_start").alias("g_hour"), "mean_mw")
    return fleet.join(g, fleet["hour_start"] == g["g_hour"], "left").select(
        "hour_start", "reports", "vehicles", "mean_mw")


# -- the same results stated as DuckDB SQL over the grid_demand_files table --

_GRID_READINGS_SQL = """
docs AS (
  SELECT file_name,
         try_strptime(regexp_extract(file_name, '([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S')
           AS captured_at,
         body
  FROM grid_demand_files
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND CAST(json_extract(body, '$.ok') AS VARCHAR) = 'true'),
pts AS (
  SELECT file_name, captured_at,
         unnest(from_json(json_extract(body, '$.points'),
                          '[{"time": "VARCHAR", "area": "VARCHAR", "mw": "VARCHAR"}]')) AS p
  FROM docs),
readings AS (
  SELECT file_name, captured_at, try_strptime(p.time, '%d-%b-%Y %H:%M:%S') AS reading_time,
         p.area AS area, TRY_CAST(p.mw AS DOUBLE) AS mw
  FROM pts),
series AS (
  SELECT reading_time, area,
         max(mw) FILTER (WHERE rn = 1) AS mw, count(DISTINCT file_name) AS captures
  FROM (SELECT *, row_number() OVER (PARTITION BY reading_time, area
                                     ORDER BY captured_at DESC NULLS LAST,
                                              file_name DESC) AS rn
        FROM readings WHERE mw IS NOT NULL AND reading_time IS NOT NULL)
  GROUP BY reading_time, area),
hourly AS (
  SELECT date_trunc('hour', reading_time) AS hour_start, avg(mw) AS mean_mw,
         count(*) AS readings
  FROM series WHERE area = 'ALL' GROUP BY 1)"""

GRID_DEMAND_SERIES_SQL = f"WITH {_GRID_READINGS_SQL.strip()}\nSELECT * FROM series"

GRID_DEMAND_HOURLY_SQL = f"WITH {_GRID_READINGS_SQL.strip()}\nSELECT * FROM hourly"


def _fleet_grid_sql() -> str:
    from transitlens.operators.reports import FLATTEN_REPORTS_SQL
    return f"""WITH {_GRID_READINGS_SQL.strip()},
flat AS ({FLATTEN_REPORTS_SQL}),
fleet AS (
  SELECT date_trunc('hour', vehicle_datetime) AS hour_start, count(*) AS reports,
         count(DISTINCT vehicle_id) AS vehicles
  FROM flat WHERE vehicle_id IS NOT NULL AND vehicle_datetime IS NOT NULL GROUP BY 1)
SELECT fleet.hour_start, reports, vehicles, mean_mw
FROM fleet LEFT JOIN hourly ON fleet.hour_start = hourly.hour_start
"""


FLEET_GRID_HOURLY_SQL = _fleet_grid_sql()
