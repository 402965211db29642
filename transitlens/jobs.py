"""Ready-made jobs over a folder of landed tables.

Each function takes a ``SparkSession`` and the folder holding the landed
Parquet tables (``vehicle_snapshots``, ``landed_documents``,
``feed_messages``, ``grid_demand_files``) and returns the lazily planned
result ``DataFrame`` of one named table.  Operator defaults apply; call the
operators directly to change parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import tables
from transitlens.functions.columns import cents
from transitlens.operators import aggregates as A
from transitlens.operators import approximate as X
from transitlens.operators import charging as C
from transitlens.operators import congestion as J
from transitlens.operators import feed_health as H
from transitlens.operators import grid as G
from transitlens.operators import quadtree as Q
from transitlens.operators import regions as RG
from transitlens.operators import reach as RE
from transitlens.operators import reports as R
from transitlens.operators import scoring as S
from transitlens.operators import speed_curve as SC
from transitlens.operators import vehicles as V
from transitlens.schemas import REPORT_COLUMNS
from transitlens.sources import feed as FEED
from transitlens.sources import grid as GS
from transitlens.sources import snapshots as SN
from transitlens.session import materialize, work_dir


# -- shared inputs ---------------------------------------------------------

def flat_reports(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Flattened reports of the snapshot table (shared input of many jobs).  If
    columns are named, only they are read."""
    wanted = columns or REPORT_COLUMNS
    return R.flatten_reports(tables.snapshots_for(spark, tables_dir, wanted), columns=wanted)


def scored_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored reports of the snapshot table (shared input of many jobs)."""
    return S.score_reports(flat_reports(spark, tables_dir))


def binned_reports(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Reports with trust, hour and cell, before density is attached; with those
    that follow from ``columns`` if any are named."""
    return S.add_bins(flat_reports(spark, tables_dir, *columns))


# Columns that the map cell, and the counts per cell and hour of day, follow from.
CELL = ("latitude", "longitude")
GRID = (*CELL, "vehicle_datetime", "vehicle_id")


# -- reports and scores ----------------------------------------------------

def flatten_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed report row per feed entity of every snapshot."""
    return flat_reports(spark, tables_dir)


def score_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with trust, cell-hour density and EV viability (23 columns)."""
    return scored_reports(spark, tables_dir)


def density_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, vehicle reports and normalised density per cell and hour of day."""
    return S.density_grid(binned_reports(spark, tables_dir, *GRID))


# -- cell and hour summaries -----------------------------------------------

def traffic_bottlenecks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact mean speed and vehicle reports per map cell, all hours pooled."""
    return A.traffic_bottlenecks(
        binned_reports(spark, tables_dir, *CELL, "vehicle_id", "speed_kmh"))


def fleet_density_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle reports per hour of day, all dates pooled."""
    return A.fleet_density_hourly(
        binned_reports(spark, tables_dir, "vehicle_id", "vehicle_datetime"))


def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the reports and of each result table."""
    return A.record_counts(S.cell_hour_counts(binned_reports(spark, tables_dir, *GRID)))


def charging_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top cells by best viability, then peak density."""
    best_trust = F.max("trust_score").alias("trust_score")
    binned = binned_reports(spark, tables_dir, *GRID, "speed_kmh", "bearing")
    return A.charging_sites(S.density_grid(binned, (best_trust,)))


def speed_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and exact mean speed per cell-hour density value."""
    binned = binned_reports(spark, tables_dir, *GRID, "speed_kmh")
    return A.speed_density_curve(S.cell_hour_counts(binned, A.exact_avg_speed()))


def falling_speed_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curve of speed against density that never rises."""
    binned = binned_reports(spark, tables_dir, *GRID, "speed_kmh")
    speeds = (F.count(cents("speed_kmh")).alias("speed_count"), A.speed_cents_sum().alias("speed_cents"))
    return SC.falling_speed_curve(S.cell_hour_counts(binned, speeds))


def density_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and exact speed sums per cell-hour, cell, hour and in total."""
    return A.density_rollup(binned_reports(spark, tables_dir, *GRID, "speed_kmh"))


def cell_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and vehicle reports per cell and hour of day (no normalisation)."""
    return S.cell_hour_counts(binned_reports(spark, tables_dir, *GRID))


def peak_hour_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Densest hour of each cell and how many hours the cell is seen in."""
    return A.peak_hour_per_cell(cell_hour_counts(spark, tables_dir))


def hourly_top_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The densest cells of each hour of day, ranked."""
    return A.hourly_top_cells(cell_hour_counts(spark, tables_dir))


def slowest_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The slowest well-observed cells, ranked by exact mean speed."""
    return A.slowest_cells(binned_reports(spark, tables_dir, *CELL, "speed_kmh"))


def status_pivot_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per hour of day split by vehicle status."""
    return A.status_pivot_hourly(
        binned_reports(spark, tables_dir, "current_status", "vehicle_datetime"))


def distinct_vehicles_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct vehicles and reports per cell and hour of day."""
    return A.distinct_vehicles_grid(binned_reports(spark, tables_dir, *GRID))


def density_by_date_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and density per cell and calendar hour (dates kept apart)."""
    return A.density_by_date_hour(binned_reports(spark, tables_dir, *GRID, "vehicle_timestamp"))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality counts and mean trust of the reports."""
    return A.quality_summary(binned_reports(spark, tables_dir))


def trust_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports and their share per trust score value."""
    return A.trust_distribution(binned_reports(spark, tables_dir, *CELL, "speed_kmh", "bearing"))


def route_hourly_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, exact mean speed and distinct vehicles per route and hour."""
    return A.route_hourly_speed(binned_reports(spark, tables_dir,
        "route_id", "vehicle_datetime", "vehicle_id", "speed_kmh"))


def speed_degradation_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of speed against cell-hour density."""
    return A.speed_degradation_fit(scored_reports(spark, tables_dir))


# -- sketches --------------------------------------------------------------

def approx_distinct_vehicles_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per cell."""
    return X.approx_distinct_vehicles_cell(binned_reports(spark, tables_dir, *CELL, "vehicle_id"))


def approx_daily_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct vehicles per UTC day."""
    return X.approx_daily_vehicles(
        flat_reports(spark, tables_dir, "vehicle_id", "vehicle_datetime"))


def approx_median_speed_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median speed per cell."""
    return X.approx_median_speed_cell(binned_reports(spark, tables_dir, *CELL, "speed_kmh"))


def density_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of cell-hour density."""
    return X.density_percentiles(cell_hour_counts(spark, tables_dir))


# -- spatial groupings -----------------------------------------------------

def hotspot_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy cells grouped into 8-connected regions."""
    return RG.hotspot_regions(traffic_bottlenecks(spark, tables_dir))


def congestion_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic jams: where and when they start, how far they spread and how long they last."""
    return J.congestion_events(flat_reports(spark, tables_dir, *V.TRACK_INPUT))


def adaptive_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map cells that are small where traffic is dense and large where it is thin."""
    return Q.adaptive_cells(flat_reports(spark, tables_dir, *CELL, "vehicle_id"))


def site_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means centres of the most viable cells: candidate charging sites."""
    return RG.site_clusters(scored_reports(spark, tables_dir))


# -- vehicles --------------------------------------------------------------

def dedupe_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report per vehicle fix, the earliest feed copy kept."""
    return V.dedupe_reports(flat_reports(spark, tables_dir))


def vehicle_latest_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last known position, speed and trip of every vehicle."""
    return V.vehicle_latest_position(flat_reports(spark, tables_dir))


def vehicle_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive fixes of each vehicle with distance and implied speed."""
    return V.vehicle_tracks(flat_reports(spark, tables_dir, *V.TRACK_INPUT))


def gps_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive fixes implying an impossible speed."""
    return V.gps_jumps(flat_reports(spark, tables_dir, *V.TRACK_INPUT))


def vehicle_daily_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance per vehicle and UTC day, GPS jumps left out."""
    return V.vehicle_daily_distance(flat_reports(spark, tables_dir, *V.TRACK_INPUT))


def dwell_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods a vehicle stood still in one cell."""
    return V.dwell_sessions(flat_reports(spark, tables_dir, *V.TRACK_INPUT))


def dwell_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dwells, vehicles and standing time per cell."""
    return V.dwell_by_cell(dwell_sessions(spark, tables_dir))


def dwell_hours_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standing seconds per cell and hour of day."""
    return V.dwell_hours_by_cell(dwell_sessions(spark, tables_dir))


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles reporting negative or impossibly high speeds."""
    return V.speed_outliers(flat_reports(spark, tables_dir, "vehicle_id", "speed_kmh"))


def vehicle_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and UTC day: reports, fixes, times, hours and routes."""
    return V.vehicle_daily_activity(flat_reports(spark, tables_dir,
        "vehicle_id", "vehicle_timestamp", "vehicle_datetime", "route_id"))


def daily_fleet_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct vehicles and reports per UTC day."""
    return V.daily_fleet_size(flat_reports(spark, tables_dir, "vehicle_id", "vehicle_datetime"))


def route_daily_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles, trips and reports per route and service date."""
    return V.route_daily_service(
        flat_reports(spark, tables_dir, "route_id", "start_date", "vehicle_id", "trip_id"))


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled start, route, vehicles and observed span per trip and date."""
    return V.trip_summary(flat_reports(spark, tables_dir,
        "trip_id", "start_date", "start_time_raw", "route_id", "vehicle_id", "vehicle_datetime"))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tidied fleet labels used by more than one vehicle id."""
    return V.label_conflicts(flat_reports(spark, tables_dir, "vehicle_id", "vehicle_label"))


def duplicate_in_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles reported more than once in one snapshot file."""
    snaps = tables.vehicle_snapshots(spark, tables_dir)
    return V.duplicate_in_snapshot(R.flatten_reports(snaps, keep=["file_name"]))


def stuck_trackers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixes repeated across many distinct feed snapshots."""
    return V.stuck_trackers(
        flat_reports(spark, tables_dir, "vehicle_id", "vehicle_timestamp", "feed_timestamp"))


# -- charging --------------------------------------------------------------

def site_charging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles at once per cell, and how much of their time has low grid demand."""
    return C.site_charging_load(binned_reports(spark, tables_dir, *C.STOP_INPUT),
                                grid_demand_series(spark, tables_dir))


def site_coverage_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charging sites that together serve the most vehicles."""
    return C.site_coverage_plan(binned_reports(spark, tables_dir, *C.STOP_INPUT))


def site_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driving time from each map cell to the nearest charging site."""
    return RE.site_reach(flat_reports(spark, tables_dir, *V.TRACK_INPUT),
                         charging_sites(spark, tables_dir))


def range_between_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest distance each vehicle drives between stops at a charging site."""
    return C.range_between_charges(flat_reports(spark, tables_dir, *C.RANGE_INPUT),
                                   charging_sites(spark, tables_dir))


def charging_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When and where each vehicle charges; days with too few chances to charge go to
    a table of their own."""
    plan = materialize(C.charging_plan(
        binned_reports(spark, tables_dir, *C.STOP_INPUT),
        vehicle_daily_distance(spark, tables_dir), grid_demand_series(spark, tables_dir)), "charging-plan")
    C.charging_shortfall(plan).write.parquet(work_dir(spark, "charging-shortfall"))
    return C.charging_schedule(plan)


# -- feed health -----------------------------------------------------------

def feed_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: landing delay, header age and report staleness."""
    return H.feed_latency(tables.vehicle_snapshots(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot files that landed long after their poll."""
    return H.late_landings(tables.vehicle_snapshots(spark, tables_dir))


def feed_stalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of polls of one feed returning the same header timestamp."""
    return H.feed_stalls(tables.vehicle_snapshots(spark, tables_dir))


def field_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each optional entity field is filled."""
    return H.field_presence(tables.vehicle_snapshots(spark, tables_dir))


def feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed folder: snapshots, empty and repeated ones, reports, vehicles."""
    return H.feed_summary(tables.vehicle_snapshots(spark, tables_dir))


# -- documents, payloads and grid demand -----------------------------------

def read_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents parsed as snapshots: header timestamp and entity count."""
    docs = tables.landed_documents(spark, tables_dir)
    return SN.snapshot_overview(SN.parse_snapshot_documents(docs.select("file_name", "body")))


def validate_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and first failing check of every landed document; invalid ones
    also go to a quarantine with their body and reason."""
    docs = tables.landed_documents(spark, tables_dir)
    SN.quarantine_invalid(docs, work_dir(spark, "snapshot-quarantine"))
    return SN.validate_snapshots(docs)


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows decoded from binary feed payloads, with error rows."""
    return FEED.decode_feed(tables.feed_messages(spark, tables_dir))


def grid_demand_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One grid-demand reading per quarter-hour and area, latest capture wins."""
    return G.grid_demand_series(tables.grid_demand_files(spark, tables_dir))


def grid_demand_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean national grid demand per UTC hour."""
    return G.grid_demand_hourly(grid_demand_series(spark, tables_dir))


def fleet_grid_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet activity beside mean grid demand per UTC hour."""
    return G.fleet_grid_hourly(
        flat_reports(spark, tables_dir, "vehicle_id", "vehicle_timestamp", "vehicle_datetime"),
                               grid_demand_hourly(spark, tables_dir))


def grid_archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-demand documents as archive rows with their capture time."""
    return GS.archive_rows(tables.grid_demand_files(spark, tables_dir))


# -- jobs that write tables ------------------------------------------------
# Each writes under a fresh folder in the session's shared folder and returns
# what it wrote, read back.

def run_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch transform into fresh Parquet tables; rows written per table."""
    from transitlens.plans.transform import Target, run_transform as transform
    out = work_dir(spark, "transform-output")
    snapshots = f"{tables_dir.rstrip('/')}/vehicle_snapshots.parquet"
    return transform(spark, snapshots, Target(path=out), mode="append")


def land_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots landed twice as one document per feed timestamp, read back."""
    from transitlens.sinks.files import land_snapshots as land, read_landed
    out = work_dir(spark, "landed-snapshots")
    snaps = spark.read.parquet(f"{tables_dir.rstrip('/')}/vehicle_snapshots.parquet")
    land(snaps, out)
    land(snaps, out)
    return read_landed(spark, out)


def write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored reports written partitioned by start_date, read back."""
    from transitlens.schemas import SCORED
    from transitlens.sinks.files import read_partitioned, write_partitioned as write
    out = work_dir(spark, "scored-by-date")
    write(scored_reports(spark, tables_dir), out, mode="append")
    return read_partitioned(spark, out, SCORED)


def publish_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A partitioned dataset published twice into an empty target, read back."""
    from transitlens.schemas import SCORED
    from transitlens.sinks.files import publish_dataset as publish, read_partitioned
    from transitlens.sinks.files import write_partitioned as write
    source = work_dir(spark, "publish-source")
    target = work_dir(spark, "publish-target")
    write(scored_reports(spark, tables_dir), source, mode="overwrite")
    publish(spark, source, target, SCORED)
    publish(spark, source, target, SCORED)
    return read_partitioned(spark, target, SCORED)


def backfill_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents backfilled into a date-partitioned reports table."""
    from transitlens.plans.backfill import backfill_reports as backfill
    target = work_dir(spark, "backfill-reports")
    quarantine = work_dir(spark, "backfill-quarantine")
    return backfill(spark, tables.landed_documents(spark, tables_dir), target, quarantine)


def merge_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports upserted by (feed timestamp, entity id) into an empty table."""
    from transitlens.plans.merge import merge_reports as merge
    target = work_dir(spark, "merged-reports")
    rejects = work_dir(spark, "merge-rejects")
    return merge(spark, tables.vehicle_snapshots(spark, tables_dir), target, rejects)


def vehicle_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle dimension built by upsert into an empty registry."""
    from transitlens.plans.merge import merge_registry
    target = work_dir(spark, "vehicle-registry")
    reports = flat_reports(spark, tables_dir, "vehicle_id", "vehicle_timestamp",
                           "vehicle_datetime", "feed_timestamp", "vehicle_label", "route_id")
    return merge_registry(spark, reports, target)


# -- single steps of the scoring chain -------------------------------------
# Each step's own output over the whole snapshot table, for inspection.

def explode_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed entity with its snapshot's header timestamp text."""
    return R.explode_entities(tables.vehicle_snapshots(spark, tables_dir), keep=["file_name"])


def optional_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports from landed documents, whose feed variants omit or rename
    optional fields; absent fields come out as typed nulls."""
    docs = tables.landed_documents(spark, tables_dir).select("file_name", "body")
    return R.flatten_reports(SN.parse_snapshot_documents(docs), keep=["file_name"])


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed and vehicle epoch seconds beside their UTC timestamps."""
    return flat_reports(spark, tables_dir, "entity_id", "feed_timestamp", "feed_datetime",
                        "vehicle_timestamp", "vehicle_datetime")


def speed_kmh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-report speed in km/h."""
    return flat_reports(spark, tables_dir, "entity_id", "vehicle_id", "vehicle_timestamp",
                        "speed_kmh")


def trust_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-report trust score with the values its penalties read."""
    return binned_reports(spark, tables_dir, "entity_id", *CELL, "speed_kmh", "bearing").select(
        "entity_id", "latitude", "longitude", "speed_kmh", "bearing", "trust_score")


def hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-report hour of day of the vehicle time (UTC)."""
    reports = binned_reports(spark, tables_dir, "entity_id", "vehicle_datetime")
    return reports.select("entity_id", "vehicle_datetime",
                                                    "hour_of_day")


def geo_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-report map cell."""
    reports = binned_reports(spark, tables_dir, "entity_id", *CELL)
    return reports.select("entity_id", "latitude", "longitude",
                                                    "cluster_lat", "cluster_lon")


def cell_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-report vehicle reports of its cell-hour."""
    return scored_reports(spark, tables_dir).select(
        "entity_id", "vehicle_id", "cluster_lat", "cluster_lon", "hour_of_day", "density")


def max_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest cell-hour density of the batch."""
    from pyspark.sql import functions as F
    return cell_hour_counts(spark, tables_dir).agg(F.max("density").alias("max_density"))


def normalized_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density and normalised density per cell-hour."""
    return density_grid(spark, tables_dir).select(*S.CELL_HOUR, "density", "normalized_density")


def ev_viability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-report viability with the two values it weighs."""
    return scored_reports(spark, tables_dir).select(
        "entity_id", "trust_score", "normalized_density", "ev_viability_prob")


def viability_hubs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-report viability table as the batch transform writes it."""
    return scored_reports(spark, tables_dir)
