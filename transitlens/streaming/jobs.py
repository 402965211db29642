"""Incremental jobs over snapshot files as they land.

Every job reads a landing folder with a declared schema, keeps its progress
and state in a checkpoint folder, and can be stopped and restarted at any
point without losing or repeating input.  ``trigger`` is 'once' (process
what is there, then stop) or a processing-time interval such as
'65 seconds'.

Aggregated results are replaced as a whole on every trigger, so a replayed
trigger cannot double them; appended results use sinks that commit through
the checkpoint (exactly once).  None of the aggregations uses a watermark:
the tables promise that no report is dropped for lateness, so their state is
kept for every group.  State size is bounded by cells x hours (density),
hours of the covered span (hourly windows) or the number of distinct fixes.  The
latest report of each vehicle is kept in the output table alone.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlens.functions.columns import cents, exact_mean_2dp
from transitlens.operators import scoring as S
from transitlens.operators.reports import flatten_reports
from transitlens.operators.vehicles import LATEST_COLUMNS, latest_order
from transitlens.schemas import REPORT_COLUMNS, SNAPSHOT_DOCUMENT, SNAPSHOT_TABLE
from transitlens.session import default_settings
from transitlens.sinks.files import upsert, write_version
from transitlens.tables import snapshot_fields


def snapshot_stream(spark: SparkSession, landing: str, file_format: str = "parquet",
                    max_files_per_trigger: int | None = None, columns: Sequence[str] = ()) -> DataFrame:
    """Snapshot rows from files landing under ``landing``, oldest first.

    'parquet' reads snapshot-table files, and of them only what the report ``columns``
    need if any are named; 'json' reads one snapshot document
    per file (positions as text, so quoted numbers keep their value).
    """
    r = spark.readStream.option("latestFirst", False)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_format == "parquet":
        return r.schema(snapshot_fields(columns) if columns else SNAPSHOT_TABLE).parquet(landing)
    if file_format == "json":
        df = (r.schema(SNAPSHOT_DOCUMENT).option("multiLine", True)
              .option("mode", "DROPMALFORMED").option("recursiveFileLookup", True).json(landing))
        return df.select(F.col("_metadata.file_path").alias("file_name"), "header", "entity")
    raise ValueError(f"unknown file format {file_format!r}")


# State that grows with the input is kept on local disk, with one bounded cache per
# executor, rather than on the heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def start_query(writer, trigger: str, checkpoint: str) -> StreamingQuery:
    """Start a streaming query.  Its state goes to ``STATE_STORE`` unless the session
    names another store; a query started before keeps the store it has."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "once":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    with default_settings(SparkSession.active(), STATE_STORE):
        return writer.start()  # takes a copy of the session's settings


def _replace_each_trigger(output: str, finish: Callable[[DataFrame], DataFrame] = lambda batch: batch,
                          ) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that replaces the output table with what ``finish`` makes of
    the batch; read it with ``sinks.files.read_current``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(finish(batch), output)
    return write


def stream_reports(stream: DataFrame, output: str, checkpoint: str,
                   trigger: str = "once") -> StreamingQuery:
    """Flatten each newly landed snapshot exactly once into a Parquet reports
    table tagged with file_name."""
    reports = flatten_reports(stream, keep=["file_name"])
    return start_query(reports.writeStream.format("parquet").option("path", output)
                  .outputMode("append"), trigger, checkpoint)


DENSITY_STATE = ["cluster_lat", "cluster_lon", "hour_of_day", "report_count", "vehicle_count",
                 "speed_count", "speed_sum_cents"]


def stream_density(reports_stream: DataFrame, output: str, checkpoint: str,
                   trigger: str = "once", params: S.ScoreParams = S.DEFAULT) -> StreamingQuery:
    """Running per cell-hour counts and exact speed sums over a report stream;
    the output table is replaced on every trigger."""
    binned = S.add_bins(reports_stream, params)
    agg = binned.groupBy(*S.CELL_HOUR).agg(
        F.count(F.lit(1)).alias("report_count"), F.count("vehicle_id").alias("vehicle_count"),
        F.count("speed_kmh").alias("speed_count"),
        F.sum(cents("speed_kmh")).alias("speed_sum_cents"))
    return start_query(agg.writeStream.outputMode("complete")
                  .foreachBatch(_replace_each_trigger(output)), trigger, checkpoint)


def stream_fleet_windowed(reports_stream: DataFrame, output: str, checkpoint: str,
                          trigger: str = "once") -> StreamingQuery:
    """Tumbling one-hour event-time windows of fleet activity (no report is
    dropped for lateness)."""
    r = reports_stream.where(F.col("vehicle_datetime").isNotNull())
    agg = r.groupBy(F.window("vehicle_datetime", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("reports"), F.count("vehicle_id").alias("vehicle_count"))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "reports", "vehicle_count")
    return start_query(out.writeStream.outputMode("complete")
                  .foreachBatch(_replace_each_trigger(output)), trigger, checkpoint)


def stream_cell_speed_sliding(reports_stream: DataFrame, output: str, checkpoint: str,
                              trigger: str = "once",
                              params: S.ScoreParams = S.DEFAULT) -> StreamingQuery:
    """One-hour windows sliding every 15 minutes of speed per map cell.

    The state holds quarter-hours; each trigger adds up the four of every window."""
    b = S.add_bins(reports_stream, params).where(
        F.col("vehicle_datetime").isNotNull() & F.col("cluster_lat").isNotNull()
        & F.col("cluster_lon").isNotNull())
    quarters = b.groupBy(F.window("vehicle_datetime", "15 minutes").alias("quarter"),
                         "cluster_lat", "cluster_lon").agg(
        F.count(F.lit(1)).alias("reports"), F.count("speed_kmh").alias("speed_count"),
        F.sum(cents("speed_kmh")).alias("speed_sum_cents"))

    def hours(batch: DataFrame) -> DataFrame:
        agg = batch.groupBy(F.window("quarter.start", "1 hour", "15 minutes").alias("w"),
                            "cluster_lat", "cluster_lon").agg(
            *(F.sum(c).alias(c) for c in ("reports", "speed_count", "speed_sum_cents")))
        return agg.select(F.col("w.start").alias("window_start"), "cluster_lat", "cluster_lon",
                          "reports", "speed_count",
                          exact_mean_2dp(F.coalesce("speed_sum_cents", F.lit(0)),
                                         F.col("speed_count")).alias("avg_speed_kmh"))

    return start_query(quarters.writeStream.outputMode("complete")
                  .foreachBatch(_replace_each_trigger(output, hours)), trigger, checkpoint)


def stream_vehicle_state(reports_stream: DataFrame, output: str, checkpoint: str,
                         trigger: str = "once") -> StreamingQuery:
    """Keep each vehicle's latest report; every trigger upserts its vehicles into the
    keyed output table.  A late, older report never replaces a newer one, and a
    replayed trigger changes nothing, since the table holds the best report so far."""
    values = LATEST_COLUMNS[1:] + ["feed_timestamp", "entity_id"]
    r = reports_stream.where(F.col("vehicle_id").isNotNull()
                             & F.col("vehicle_timestamp").isNotNull()).select("vehicle_id", *values)

    def reduce(rows: DataFrame) -> DataFrame:
        pick = F.min_by(F.struct(*values), F.struct(*latest_order())).alias("r")
        return rows.groupBy("vehicle_id").agg(pick).select("vehicle_id", "r.*")

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, output, reduce)

    return start_query(r.writeStream.foreachBatch(write), trigger, checkpoint)


def stream_dedupe_reports(reports_stream: DataFrame, output: str, checkpoint: str,
                          trigger: str = "once") -> StreamingQuery:
    """Emit each (vehicle_id, vehicle_timestamp) once, when first seen; the
    seen keys live in the checkpointed state, so restarts never re-emit."""
    r = reports_stream.where(F.col("vehicle_id").isNotNull()
                             & F.col("vehicle_timestamp").isNotNull())
    d = r.dropDuplicates(["vehicle_id", "vehicle_timestamp"]).select(*REPORT_COLUMNS)
    return start_query(d.writeStream.format("parquet").option("path", output).outputMode("append"),
                  trigger, checkpoint)


def stream_vehicle_sessions(reports_stream: DataFrame, output: str, checkpoint: str,
                            trigger: str = "once", gap_s: int = 1800) -> StreamingQuery:
    """Session windows per vehicle: a gap of more than ``gap_s`` seconds
    between reports starts a new session."""
    r = reports_stream.where(F.col("vehicle_id").isNotNull()
                             & F.col("vehicle_datetime").isNotNull())
    # A gap of exactly gap_s continues the session; whole-second times make
    # one extra microsecond of gap exact.
    gap = f"{gap_s} seconds 1 microsecond"
    agg = r.groupBy("vehicle_id", F.session_window("vehicle_datetime", gap).alias("s")).agg(
        F.min("vehicle_datetime").alias("session_start"),
        F.max("vehicle_datetime").alias("session_end"),
        F.count(F.lit(1)).alias("reports"),
        F.collect_set("vehicle_timestamp").alias("_fixes"))
    out = agg.select("vehicle_id", "session_start", "session_end", "reports",
                     F.size("_fixes").cast("bigint").alias("fixes"))
    return start_query(out.writeStream.outputMode("complete")
                  .foreachBatch(_replace_each_trigger(output)), trigger, checkpoint)


def rollups_from_density_state(state: DataFrame) -> dict[str, DataFrame]:
    """traffic_bottlenecks, fleet_density_hourly and density_grid rolled up
    from the running cell-hour state (the output table of ``stream_density``).

    The state is small (cells x 25 hours), so these are cheap batch reads of
    it, and they equal the batch tables over every report seen so far.
    """
    from transitlens.operators.aggregates import CELL

    by_cell = state.groupBy(*CELL).agg(
        F.sum("speed_sum_cents").alias("s"), F.sum("speed_count").alias("n"),
        F.sum("vehicle_count").alias("vehicle_count"))
    bottlenecks = by_cell.select(
        *CELL, exact_mean_2dp(F.coalesce("s", F.lit(0)), F.col("n")).alias("avg_speed_kmh"),
        "vehicle_count")
    hourly = state.groupBy("hour_of_day").agg(
        F.sum("vehicle_count").alias("total_active_vehicles"))
    grid = S.normalize_grid(state.select(
        *S.CELL_HOUR, "report_count", F.col("vehicle_count").alias("density")))
    return {"traffic_bottlenecks": bottlenecks, "fleet_density_hourly": hourly,
            "density_grid": grid}
