"""Per-cell, per-hour and per-value summaries of scored reports.

All are hash aggregations with map-side partial aggregation, so a hot depot
cell holding a large share of the reports is combined inside each input task
before the shuffle.  Speed means are computed exactly from integer hundredths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.columns import cents, exact_mean_2dp, utc_date, utc_hour_start
from transitlens.operators.scoring import CELL_HOUR, DEFAULT, ScoreParams, ev_viability

CELL = ["cluster_lat", "cluster_lon"]


def speed_cents_sum() -> Column:
    """Exact sum of 2-decimal speeds in hundredths (null when no speed)."""
    return F.sum(cents("speed_kmh"))


def exact_avg_speed(alias: str = "avg_speed_kmh") -> tuple[Column, ...]:
    """Aggregates for an exact mean speed; combine with ``finish_avg_speed``.

    Speeds are summed as integer hundredths.  A group holding a value that
    cannot be summed exactly (NaN, infinite, absurdly large) falls back to
    the floating-point mean, where NaN and infinities propagate as usual.
    """
    return (
        F.try_sum(cents("speed_kmh")).alias(f"_{alias}_cents"),
        F.count("speed_kmh").alias(f"_{alias}_n"),
        F.count(cents("speed_kmh")).alias(f"_{alias}_exact_n"),
        F.sum("speed_kmh").alias(f"_{alias}_double"),
    )


def finish_avg_speed(alias: str = "avg_speed_kmh") -> Column:
    s, n = F.col(f"_{alias}_cents"), F.col(f"_{alias}_n")
    exact_n, dsum = F.col(f"_{alias}_exact_n"), F.col(f"_{alias}_double")
    exact = exact_mean_2dp(s, n)
    fallback = F.round(dsum / n, 2)
    return (F.when(n == 0, F.lit(None).cast("double"))
            .when((exact_n == n) & exact.isNotNull(), exact)
            .otherwise(fallback).alias(alias))


def _drop_private(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_")])


def traffic_bottlenecks(scored: DataFrame) -> DataFrame:
    """Per map cell: exact mean speed (2 dp) and count of vehicle reports."""
    g = scored.groupBy(*CELL).agg(*exact_avg_speed(), F.count("vehicle_id").alias("vehicle_count"))
    return g.select(*CELL, finish_avg_speed(), "vehicle_count")


def _summed_avg_speed(alias: str = "avg_speed_kmh") -> tuple[Column, ...]:
    """Aggregates that add up those of ``exact_avg_speed`` over finer groups."""
    parts = [(F.try_sum, "cents"), (F.sum, "n"), (F.sum, "exact_n"), (F.sum, "double")]
    return tuple(add(f"_{alias}_{part}").alias(f"_{alias}_{part}") for add, part in parts)


def merge_counts(parts: DataFrame) -> DataFrame:
    """Counts per cell and hour of day of all reports, from those of parts of them
    (``cell_hour_counts`` with the aggregates of ``exact_avg_speed``)."""
    return parts.groupBy(*CELL_HOUR).agg(
        F.sum("report_count").alias("report_count"), F.sum("density").alias("density"),
        *_summed_avg_speed())


def bottlenecks_from_grid(grid: DataFrame) -> DataFrame:
    """traffic_bottlenecks rolled up from a cell-hour grid that carries the
    exact speed aggregates (see ``exact_avg_speed``)."""
    g = grid.groupBy(*CELL).agg(*_summed_avg_speed(), F.sum("density").alias("vehicle_count"))
    return g.select(*CELL, finish_avg_speed(), "vehicle_count")


def hourly_from_grid(grid: DataFrame) -> DataFrame:
    """fleet_density_hourly rolled up from a cell-hour grid."""
    return grid.groupBy("hour_of_day").agg(F.sum("density").alias("total_active_vehicles"))


def fleet_density_hourly(scored: DataFrame) -> DataFrame:
    """Per hour of day (dates pooled): reports with a vehicle id."""
    return scored.groupBy("hour_of_day").agg(F.count("vehicle_id").alias("total_active_vehicles"))


def record_counts(grid: DataFrame) -> DataFrame:
    """Exact row counts of the reports and of each result table, all of which
    follow from the cell-hour grid: reports are scored one by one, bottlenecks
    have a row per cell and the hourly table one per hour (null counts too)."""
    reports = F.coalesce(F.sum("report_count"), F.lit(0))
    counts = {"reports": reports, "ev_viability_hubs": reports,
              "traffic_bottlenecks": F.count_distinct(F.struct(*CELL)),
              "fleet_density_hourly": F.count_distinct(F.struct("hour_of_day"))}
    rows = F.array(*[F.struct(F.lit(name).alias("table_name"), n.alias("row_count"))
                     for name, n in counts.items()])
    return grid.agg(rows.alias("rows")).select(F.inline("rows"))


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          partition: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``partition``), with ``rank`` 1..k.

    Global top-k plans as TakeOrderedAndProject: each task keeps only its k
    best rows, so no full sort or single-partition shuffle of the input.
    """
    if not partition:
        ranked = df.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return ranked.withColumn("rank", F.row_number().over(w))
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def charging_sites(grid: DataFrame, k: int = 10, params: ScoreParams = DEFAULT) -> DataFrame:
    """Top cells by best viability, then peak density (cells with both
    coordinates non-null and non-zero).

    ``grid`` is a density grid with the best ``trust_score`` of each cell-hour.
    Viability rises with trust where density is the same, so that report has
    the best viability of its cell-hour."""
    cells = (grid
             .where(F.col("cluster_lat").isNotNull() & F.col("cluster_lon").isNotNull()
                    & (F.col("cluster_lat") != 0) & (F.col("cluster_lon") != 0))
             .groupBy(*CELL)
             .agg(F.max(ev_viability(params)).alias("best_viability"),
                  F.max("density").alias("peak_density"),
                  F.sum("report_count").alias("report_count")))
    order = [F.col("best_viability").desc(), F.col("peak_density").desc(),
             F.col("cluster_lat").asc(), F.col("cluster_lon").asc()]
    return top_k(cells, order, k).select(
        F.col("rank").cast("int"), *CELL, "best_viability", "peak_density", "report_count")


def speed_density_curve(grid: DataFrame) -> DataFrame:
    """Per cell-hour density value: reports and exact mean speed, from a
    cell-hour grid with the aggregates of ``exact_avg_speed``."""
    g = grid.groupBy("density").agg(F.sum("report_count").alias("report_count"),
                                    *_summed_avg_speed())
    return g.select("density", "report_count", finish_avg_speed())


def density_rollup(scored: DataFrame) -> DataFrame:
    """Counts and exact speed sums at cell-hour, cell, hour and total levels.

    One aggregation over explicit grouping sets; ``grouping_id`` tells a null
    group value from a rolled-up column.
    """
    sets = [["cluster_lat", "cluster_lon", "hour_of_day"], ["cluster_lat", "cluster_lon"],
            ["hour_of_day"], []]
    g = scored.groupingSets(sets, "cluster_lat", "cluster_lon", "hour_of_day").agg(
        F.grouping_id("cluster_lat", "cluster_lon", "hour_of_day").alias("gid"),
        F.count(F.lit(1)).alias("reports"),
        F.count("vehicle_id").alias("vehicle_count"),
        F.count("speed_kmh").alias("speed_count"),
        speed_cents_sum().alias("speed_sum_cents"),
    )
    level = (F.when(F.col("gid") == 0, "cell_hour").when(F.col("gid") == 1, "cell")
             .when(F.col("gid") == 6, "hour").otherwise("all"))
    return g.select(level.alias("level"), "cluster_lat", "cluster_lon", "hour_of_day",
                    "reports", "vehicle_count", "speed_count", "speed_sum_cents")


def peak_hour_per_cell(grid: DataFrame) -> DataFrame:
    """Per cell: the hour with the highest density (ties to the smallest hour,
    null hour last) and the number of distinct hours (null counted)."""
    best = F.max_by(
        F.struct("hour_of_day", "density"),
        F.struct(F.col("density"), F.col("hour_of_day").isNotNull(),
                 -F.coalesce(F.col("hour_of_day"), F.lit(0))))
    g = grid.groupBy(*CELL).agg(best.alias("best"), F.count(F.lit(1)).alias("hours"))
    return g.select(*CELL, F.col("best.hour_of_day").alias("peak_hour"),
                    F.col("best.density").alias("peak_density"), "hours")


def hourly_top_cells(grid: DataFrame, k: int = 5) -> DataFrame:
    """Per hour of day, the k densest cells (known cell and hour only)."""
    g = grid.where(F.col("hour_of_day").isNotNull() & F.col("cluster_lat").isNotNull()
                   & F.col("cluster_lon").isNotNull())
    order = [F.col("density").desc(), F.col("report_count").desc(),
             F.col("cluster_lat").asc(), F.col("cluster_lon").asc()]
    return top_k(g, order, k, ["hour_of_day"]).select(
        "hour_of_day", F.col("rank").cast("int"), *CELL, "density", "report_count")


def slowest_cells(scored: DataFrame, min_speed_reports: int = 50, k: int = 10) -> DataFrame:
    """The k slowest well-observed cells (non-zero, non-null coordinates)."""
    g = (scored.where(F.col("cluster_lat").isNotNull() & F.col("cluster_lon").isNotNull()
                      & (F.col("cluster_lat") != 0) & (F.col("cluster_lon") != 0))
         .groupBy(*CELL).agg(*exact_avg_speed()))
    g = g.select(*CELL, finish_avg_speed(), F.col("_avg_speed_kmh_n").alias("speed_reports"))
    g = g.where(F.col("speed_reports") >= min_speed_reports)
    order = [F.col("avg_speed_kmh").asc(), F.col("speed_reports").desc(),
             F.col("cluster_lat").asc(), F.col("cluster_lon").asc()]
    return top_k(g, order, k).select(F.col("rank").cast("int"), *CELL, "avg_speed_kmh",
                                     "speed_reports")


STATUSES = ["IN_TRANSIT_TO", "STOPPED_AT", "INCOMING_AT"]


def status_pivot_hourly(scored: DataFrame) -> DataFrame:
    """Reports per hour of day split by vehicle status (case-sensitive)."""
    counts = [F.count(F.when(F.col("current_status") == s, 1)).alias(s.lower())
              for s in STATUSES]
    other = F.count(F.when(~F.col("current_status").isin(*STATUSES)
                           | F.col("current_status").isNull(), 1)).alias("other_status")
    return scored.groupBy("hour_of_day").agg(*counts, other)


def distinct_vehicles_grid(scored: DataFrame) -> DataFrame:
    """Distinct vehicles and reports per cell-hour."""
    return scored.groupBy(*CELL_HOUR).agg(
        F.count_distinct("vehicle_id").alias("distinct_vehicles"),
        F.count(F.lit(1)).alias("reports"))


def density_by_date_hour(scored: DataFrame) -> DataFrame:
    """Reports and density per cell and calendar hour (UTC)."""
    hour_start = utc_hour_start("vehicle_timestamp")
    return (scored.where(F.col("vehicle_datetime").isNotNull())
            .groupBy(*CELL, hour_start.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("reports"), F.count("vehicle_id").alias("density")))


def quality_summary(scored: DataFrame) -> DataFrame:
    """Daily (UTC feed date) data-quality counts and mean trust."""
    c = F.col

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    return scored.groupBy(utc_date("feed_datetime").alias("feed_date")).agg(
        F.count(F.lit(1)).alias("reports"),
        n(c("latitude").isNull() | c("longitude").isNull()).alias("null_position"),
        n((c("latitude") == 0) | (c("longitude") == 0)).alias("zero_coordinates"),
        n(c("speed_kmh").isNull() | (c("speed_kmh") < 0)).alias("bad_speed"),
        n(c("bearing").isNull()).alias("null_bearing"),
        n(c("vehicle_id").isNull()).alias("null_vehicle_id"),
        n(c("vehicle_timestamp").isNull()).alias("null_vehicle_time"),
        F.avg("trust_score").alias("mean_trust"),
    )


def trust_distribution(scored: DataFrame) -> DataFrame:
    """Reports per trust score value and their share of all reports."""
    g = scored.groupBy("trust_score").agg(F.count(F.lit(1)).alias("reports"))
    total = g.agg(F.sum("reports").alias("total"))
    return g.crossJoin(F.broadcast(total)).select(
        "trust_score", "reports", (F.col("reports") / F.col("total")).alias("share"))


def route_hourly_speed(scored: DataFrame) -> DataFrame:
    """Per route and hour of day: reports, exact mean speed, distinct vehicles."""
    g = scored.groupBy("route_id", "hour_of_day").agg(
        F.count(F.lit(1)).alias("reports"), *exact_avg_speed(),
        F.count_distinct("vehicle_id").alias("distinct_vehicles"))
    return g.select("route_id", "hour_of_day", "reports", finish_avg_speed(), "distinct_vehicles")


def speed_degradation_fit(scored: DataFrame) -> DataFrame:
    """Least-squares line of speed against cell-hour density, one point per report."""
    pts = scored.where(F.col("speed_kmh").isNotNull())
    y, x = F.col("speed_kmh"), F.col("density").cast("double")
    g = pts.agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"),
                F.regr_r2(y, x).alias("r2"), F.count(F.lit(1)).alias("n"),
                F.var_pop(x).alias("_vx"))
    flat = F.col("_vx").isNull() | (F.col("_vx") == 0)
    return g.select(*[F.when(~flat, F.col(c)).alias(c) for c in ("slope", "intercept", "r2")], "n")


# -- the same results stated as DuckDB SQL over the vehicle_snapshots table --

def _on_scored(select: str) -> str:
    from transitlens.operators.scoring import SCORE_REPORTS_SQL
    return f"WITH scored AS ({SCORE_REPORTS_SQL})\n{select}"


def _exact_avg_sql(s: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n})) / 100e0 END"


_CENTS_SQL = "sum(CAST(round(speed_kmh * 100) AS BIGINT))"

TRAFFIC_BOTTLENECKS_SQL = _on_scored(f"""
SELECT cluster_lat, cluster_lon, {_exact_avg_sql("s", "n")} AS avg_speed_kmh, vehicle_count
FROM (SELECT cluster_lat, cluster_lon, {_CENTS_SQL} AS s, count(speed_kmh) AS n,
             count(vehicle_id) AS vehicle_count
      FROM scored GROUP BY cluster_lat, cluster_lon)
""")

FLEET_DENSITY_HOURLY_SQL = _on_scored("""
SELECT hour_of_day, count(vehicle_id) AS total_active_vehicles FROM scored GROUP BY hour_of_day
""")

RECORD_COUNTS_SQL = _on_scored("""
SELECT 'reports' AS table_name, count(*) AS row_count FROM scored
UNION ALL SELECT 'ev_viability_hubs', count(*) FROM scored
UNION ALL SELECT 'traffic_bottlenecks', count(*)
          FROM (SELECT DISTINCT cluster_lat, cluster_lon FROM scored)
UNION ALL SELECT 'fleet_density_hourly', count(*) FROM (SELECT DISTINCT hour_of_day FROM scored)
""")

CHARGING_SITES_SQL = _on_scored("""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY best_viability DESC, peak_density DESC,
                                          cluster_lat, cluster_lon) AS INTEGER) AS rank,
         cluster_lat, cluster_lon, best_viability, peak_density, report_count
  FROM (SELECT cluster_lat, cluster_lon, max(ev_viability_prob) AS best_viability,
               max(density) AS peak_density, count(*) AS report_count
        FROM scored
        WHERE cluster_lat IS NOT NULL AND cluster_lon IS NOT NULL
          AND cluster_lat <> 0 AND cluster_lon <> 0
        GROUP BY cluster_lat, cluster_lon))
WHERE rank <= 10
""")

SPEED_DENSITY_CURVE_SQL = _on_scored(f"""
SELECT density, report_count, {_exact_avg_sql("s", "n")} AS avg_speed_kmh
FROM (SELECT density, count(*) AS report_count, {_CENTS_SQL} AS s, count(speed_kmh) AS n
      FROM scored GROUP BY density)
""")

DENSITY_ROLLUP_SQL = _on_scored(f"""
SELECT CASE grouping(cluster_lat, cluster_lon, hour_of_day)
         WHEN 0 THEN 'cell_hour' WHEN 1 THEN 'cell' WHEN 6 THEN 'hour' ELSE 'all' END AS level,
       cluster_lat, cluster_lon, hour_of_day, count(*) AS reports,
       count(vehicle_id) AS vehicle_count, count(speed_kmh) AS speed_count,
       CAST({_CENTS_SQL} AS BIGINT) AS speed_sum_cents
FROM scored
GROUP BY GROUPING SETS ((cluster_lat, cluster_lon, hour_of_day), (cluster_lat, cluster_lon),
                        (hour_of_day), ())
""")


def _on_grid(select: str) -> str:
    from transitlens.operators.scoring import DENSITY_GRID_SQL
    return f"WITH grid AS ({DENSITY_GRID_SQL})\n{select}"


PEAK_HOUR_PER_CELL_SQL = _on_grid("""
SELECT cluster_lat, cluster_lon, hour_of_day AS peak_hour, density AS peak_density, hours
FROM (SELECT *, row_number() OVER (PARTITION BY cluster_lat, cluster_lon
                                   ORDER BY density DESC, hour_of_day ASC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY cluster_lat, cluster_lon) AS hours
      FROM grid)
WHERE rn = 1
""")

HOURLY_TOP_CELLS_SQL = _on_grid("""
SELECT hour_of_day, rank, cluster_lat, cluster_lon, density, report_count
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY hour_of_day
                                        ORDER BY density DESC, report_count DESC,
                                                 cluster_lat, cluster_lon) AS INTEGER) AS rank
      FROM grid
      WHERE hour_of_day IS NOT NULL AND cluster_lat IS NOT NULL AND cluster_lon IS NOT NULL)
WHERE rank <= 5
""")

SLOWEST_CELLS_SQL = _on_scored(f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_speed_kmh, speed_reports DESC,
                                          cluster_lat, cluster_lon) AS INTEGER) AS rank,
         cluster_lat, cluster_lon, avg_speed_kmh, speed_reports
  FROM (SELECT cluster_lat, cluster_lon, {_exact_avg_sql("s", "n")} AS avg_speed_kmh,
               n AS speed_reports
        FROM (SELECT cluster_lat, cluster_lon, {_CENTS_SQL} AS s, count(speed_kmh) AS n
              FROM scored
              WHERE cluster_lat IS NOT NULL AND cluster_lon IS NOT NULL
                AND cluster_lat <> 0 AND cluster_lon <> 0
              GROUP BY cluster_lat, cluster_lon)
        WHERE n >= 50))
WHERE rank <= 10
""")

STATUS_PIVOT_HOURLY_SQL = _on_scored("""
SELECT hour_of_day,
       count(*) FILTER (WHERE current_status = 'IN_TRANSIT_TO') AS in_transit_to,
       count(*) FILTER (WHERE current_status = 'STOPPED_AT') AS stopped_at,
       count(*) FILTER (WHERE current_status = 'INCOMING_AT') AS incoming_at,
       count(*) FILTER (WHERE current_status IS NULL OR current_status NOT IN
                        ('IN_TRANSIT_TO', 'STOPPED_AT', 'INCOMING_AT')) AS other_status
FROM scored GROUP BY hour_of_day
""")

DISTINCT_VEHICLES_GRID_SQL = _on_scored("""
SELECT cluster_lat, cluster_lon, hour_of_day, count(DISTINCT vehicle_id) AS distinct_vehicles,
       count(*) AS reports
FROM scored GROUP BY cluster_lat, cluster_lon, hour_of_day
""")

DENSITY_BY_DATE_HOUR_SQL = _on_scored("""
SELECT cluster_lat, cluster_lon, date_trunc('hour', vehicle_datetime) AS hour_start,
       count(*) AS reports, count(vehicle_id) AS density
FROM scored WHERE vehicle_datetime IS NOT NULL GROUP BY 1, 2, 3
""")

QUALITY_SUMMARY_SQL = _on_scored("""
SELECT CAST(feed_datetime AS DATE) AS feed_date, count(*) AS reports,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_position,
       count(*) FILTER (WHERE latitude = 0 OR longitude = 0) AS zero_coordinates,
       count(*) FILTER (WHERE speed_kmh IS NULL OR speed_kmh < 0) AS bad_speed,
       count(*) FILTER (WHERE bearing IS NULL) AS null_bearing,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS null_vehicle_id,
       count(*) FILTER (WHERE vehicle_timestamp IS NULL) AS null_vehicle_time,
       avg(trust_score) AS mean_trust
FROM scored GROUP BY 1
""")

TRUST_DISTRIBUTION_SQL = _on_scored("""
SELECT trust_score, count(*) AS reports,
       count(*) / (SELECT count(*) FROM scored) AS share
FROM scored GROUP BY trust_score
""")

ROUTE_HOURLY_SPEED_SQL = _on_scored(f"""
SELECT route_id, hour_of_day, reports, {_exact_avg_sql("s", "n")} AS avg_speed_kmh,
       distinct_vehicles
FROM (SELECT route_id, hour_of_day, count(*) AS reports, {_CENTS_SQL} AS s,
             count(speed_kmh) AS n, count(DISTINCT vehicle_id) AS distinct_vehicles
      FROM scored GROUP BY route_id, hour_of_day)
""")

SPEED_DEGRADATION_FIT_SQL = _on_scored("""
SELECT CASE WHEN var_pop(density) > 0 THEN regr_slope(speed_kmh, density) END AS slope,
       CASE WHEN var_pop(density) > 0 THEN regr_intercept(speed_kmh, density) END AS intercept,
       CASE WHEN var_pop(density) > 0 THEN regr_r2(speed_kmh, density) END AS r2,
       count(*) AS n
FROM scored WHERE speed_kmh IS NOT NULL
""")
