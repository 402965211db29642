"""Score reports for data trust, cell-hour fleet density and EV viability.

Density is a per-group count attached to every report.  Instead of a window
(which sends a hot depot cell through one task, and a global maximum through
a single partition) the grid of cell-hour counts is aggregated with partial
aggregation, its one-row maximum is broadcast, and the grid is joined back on
the three null-safe keys.  The grid is bounded by area times 25 hours, not by
data volume; it is broadcast only after its row count is checked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import cell, hour_of_day
from transitlens.schemas import SCORED_COLUMNS
from transitlens.session import broadcast_if_small, materialize

CELL_HOUR = ["cluster_lat", "cluster_lon", "hour_of_day"]


@dataclass(frozen=True)
class ScoreParams:
    """Penalties, weights, binning and zone of the viability score."""

    zero_coordinate_penalty: float = 0.3
    bad_speed_penalty: float = 0.2
    missing_bearing_penalty: float = 0.1
    density_weight: float = 0.7
    trust_weight: float = 0.3
    cell_digits: int = 3
    tz: str = "UTC"
    # Largest cell-hour grid that is broadcast to the join with the reports.
    broadcast_grid_rows: int = 2_000_000


DEFAULT = ScoreParams()


def trust_score(p: ScoreParams = DEFAULT) -> Column:
    """1.0 minus each applicable penalty, subtracted in a fixed order.

    A null coordinate is not zero, so a null condition takes no penalty.
    """
    zero = (F.col("latitude") == 0) | (F.col("longitude") == 0)
    bad_speed = F.col("speed_kmh").isNull() | (F.col("speed_kmh") < 0)
    no_bearing = F.col("bearing").isNull()
    score = F.lit(1.0)
    for cond, penalty in ((zero, p.zero_coordinate_penalty),
                          (bad_speed, p.bad_speed_penalty),
                          (no_bearing, p.missing_bearing_penalty)):
        score = score - F.when(cond, F.lit(penalty)).otherwise(F.lit(0.0))
    return score


def add_bins(reports: DataFrame, p: ScoreParams = DEFAULT) -> DataFrame:
    """Add trust_score, hour_of_day and the map cell (cluster_lat, cluster_lon),
    each if the reports have the columns it is made from."""
    made = {
        "trust_score": (trust_score(p), {"latitude", "longitude", "speed_kmh", "bearing"}),
        "hour_of_day": (hour_of_day("vehicle_datetime", p.tz), {"vehicle_datetime"}),
        "cluster_lat": (cell("latitude", p.cell_digits), {"latitude"}),
        "cluster_lon": (cell("longitude", p.cell_digits), {"longitude"}),
    }
    return reports.select("*", *(value.alias(name) for name, (value, needs) in made.items()
                                 if needs <= set(reports.columns)))


def normalized(density: Column, max_density: Column) -> Column:
    """density / max_density, 0.0 when the maximum is not positive."""
    return F.when(max_density > 0, density / max_density).otherwise(F.lit(0.0))


def ev_viability(p: ScoreParams = DEFAULT) -> Column:
    """Weighted density and trust, replaced by 1.0 when above 1.0."""
    raw = F.col("normalized_density") * p.density_weight + F.col("trust_score") * p.trust_weight
    return F.when(raw > 1.0, F.lit(1.0)).otherwise(raw)


def cell_hour_counts(binned: DataFrame, extra_aggregates: tuple = ()) -> DataFrame:
    """One row per cell-hour (nulls are groups of their own): report_count and
    density (reports with a vehicle id), plus any ``extra_aggregates``."""
    return binned.groupBy(*CELL_HOUR).agg(
        F.count(F.lit(1)).alias("report_count"),
        F.count("vehicle_id").alias("density"),
        *extra_aggregates,
    )


def normalize_grid(counts: DataFrame) -> DataFrame:
    """Add normalized_density: density over the largest density of any group.

    The maximum is one row, broadcast to every partition of the grid."""
    extra = [c for c in counts.columns if c not in CELL_HOUR + ["report_count", "density"]]
    peak = counts.agg(F.max("density").alias("max_density"))
    return (counts.crossJoin(F.broadcast(peak))
            .select(*CELL_HOUR, "report_count", "density",
                    normalized(F.col("density"), F.col("max_density")).alias("normalized_density"),
                    *extra))


def density_grid(binned: DataFrame, extra_aggregates: tuple = ()) -> DataFrame:
    """The cell-hour grid with report_count, density and normalized_density.

    The counts are materialized first (one pass over the reports), so taking
    their maximum and normalizing reads only the small grid."""
    return normalize_grid(materialize(cell_hour_counts(binned, extra_aggregates)))


def attach_density(binned: DataFrame, grid: DataFrame, p: ScoreParams = DEFAULT,
                   grid_is_cheap: bool = True) -> DataFrame:
    """Join each binned report to its cell-hour density (null matches null).

    ``grid`` comes from ``density_grid``, which materializes its counts, so
    it is cheap to read again; pass ``grid_is_cheap=False`` for a grid with a
    long lineage and it is checkpointed first."""
    keyed = grid.select(*[F.col(k).alias(f"grid_{k}") for k in CELL_HOUR],
                        "density", "normalized_density")
    g = broadcast_if_small(keyed, p.broadcast_grid_rows, cheap=grid_is_cheap)
    cond = [F.col(k).eqNullSafe(F.col(f"grid_{k}")) for k in CELL_HOUR]
    return binned.join(g, cond, "inner").select(*binned.columns, "density", "normalized_density")


def score_reports(reports: DataFrame, p: ScoreParams = DEFAULT) -> DataFrame:
    """The 23-column per-report viability table."""
    binned = add_bins(reports, p)
    scored = attach_density(binned, density_grid(binned), p)
    return scored.select(*SCORED_COLUMNS[:-1], ev_viability(p).alias("ev_viability_prob"))


# score_reports stated as DuckDB SQL, built on flatten_reports.
def _scored_sql() -> str:
    from transitlens.operators.reports import FLATTEN_REPORTS_SQL, _half_up_sql
    return f"""
WITH flat AS ({FLATTEN_REPORTS_SQL}),
binned AS (
  SELECT *,
    1e0 - CASE WHEN latitude = 0 OR longitude = 0 THEN 0.3e0 ELSE 0e0 END
        - CASE WHEN speed_kmh IS NULL OR speed_kmh < 0 THEN 0.2e0 ELSE 0e0 END
        - CASE WHEN bearing IS NULL THEN 0.1e0 ELSE 0e0 END AS trust_score,
    CAST(hour(vehicle_datetime) AS INTEGER) AS hour_of_day,
    {_half_up_sql("latitude", 3)} AS cluster_lat,
    {_half_up_sql("longitude", 3)} AS cluster_lon
  FROM flat),
dens AS (
  SELECT *, count(vehicle_id) OVER (PARTITION BY cluster_lat, cluster_lon, hour_of_day)
            AS density
  FROM binned),
norm AS (
  SELECT *, CASE WHEN (SELECT max(density) FROM dens) > 0
                 THEN density / (SELECT max(density) FROM dens) ELSE 0e0 END
            AS normalized_density
  FROM dens)
SELECT feed_timestamp, entity_id, trip_id, route_id, start_time_raw, start_date, latitude,
       longitude, bearing, vehicle_id, vehicle_label, current_status, vehicle_timestamp,
       vehicle_datetime, feed_datetime, speed_kmh, trust_score, hour_of_day, cluster_lat,
       cluster_lon, density, normalized_density,
       CASE WHEN normalized_density * 0.7e0 + trust_score * 0.3e0 > 1e0 THEN 1e0
            ELSE normalized_density * 0.7e0 + trust_score * 0.3e0 END AS ev_viability_prob
FROM norm
"""


SCORE_REPORTS_SQL = _scored_sql()

# density_grid stated as DuckDB SQL.
DENSITY_GRID_SQL = f"""
WITH scored AS ({SCORE_REPORTS_SQL})
SELECT cluster_lat, cluster_lon, hour_of_day, count(*) AS report_count,
       count(vehicle_id) AS density, max(normalized_density) AS normalized_density
FROM scored GROUP BY cluster_lat, cluster_lon, hour_of_day
"""


def _step_sql(columns: str) -> str:
    return f"WITH scored AS ({SCORE_REPORTS_SQL})\nSELECT {columns} FROM scored"


# The single scoring steps stated as DuckDB SQL.
EPOCH_TO_TIMESTAMP_SQL = _step_sql(
    "entity_id, feed_timestamp, feed_datetime, vehicle_timestamp, vehicle_datetime")
SPEED_KMH_SQL = _step_sql("entity_id, vehicle_id, vehicle_timestamp, speed_kmh")
TRUST_SCORE_SQL = _step_sql("entity_id, latitude, longitude, speed_kmh, bearing, trust_score")
HOUR_OF_DAY_SQL = _step_sql("entity_id, vehicle_datetime, hour_of_day")
GEO_BIN_SQL = _step_sql("entity_id, latitude, longitude, cluster_lat, cluster_lon")
CELL_DENSITY_SQL = _step_sql(
    "entity_id, vehicle_id, cluster_lat, cluster_lon, hour_of_day, density")
MAX_DENSITY_SQL = _step_sql("max(density) AS max_density")
NORMALIZED_DENSITY_SQL = (
    f"WITH scored AS ({SCORE_REPORTS_SQL})\n"
    "SELECT DISTINCT cluster_lat, cluster_lon, hour_of_day, density, normalized_density "
    "FROM scored")
EV_VIABILITY_SQL = _step_sql("entity_id, trust_score, normalized_density, ev_viability_prob")
