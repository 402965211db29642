"""Keyed upserts: the reports table by (feed_timestamp, entity_id) and the
vehicle registry by vehicle_id.

Each merge reduces the union of the stored rows and the new rows with an
associative choice, so reruns change nothing and merging in several batches
gives the same table as one batch.  The reports table is partitioned by feed
date and only the dates present in a batch are read and replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens.functions.columns import descending, epoch_to_timestamp, integer_text, utc_date
from transitlens.operators.reports import field, flatten_reports
from transitlens.schemas import REPORT_COLUMNS, REPORTS, SNAPSHOT_TABLE
from transitlens.session import broadcast_if_small, materialize, release
from transitlens.sinks.files import BROADCAST_NAMES, append_new, path_exists, upsert, write_by

REPORT_KEY = ["feed_timestamp", "entity_id"]
MERGED_COLUMNS = REPORT_COLUMNS + ["file_name", "landed_at"]


def report_rows(snapshots: DataFrame) -> DataFrame:
    """Flattened rows tagged with their snapshot and place in feed order."""
    r = flatten_reports(snapshots, keep=["file_name", "landed_at"], with_position=True)
    return r.select(*REPORT_COLUMNS, "file_name", "landed_at", "entity_pos",
                    utc_date("feed_datetime").alias("feed_date"))


def reduce_reports(rows: DataFrame) -> DataFrame:
    """One row per key: from the latest landed snapshot, then the largest
    file name; inside a snapshot the first element wins."""
    # One struct is both sort key and row, without the times that follow from others:
    # every byte here is sorted and shuffled once per report.
    times = {"vehicle_datetime": epoch_to_timestamp("vehicle_timestamp"),
             "feed_datetime": epoch_to_timestamp("feed_timestamp"),
             "feed_date": utc_date(epoch_to_timestamp("feed_timestamp"))}
    order = ["landed_at", "file_name", "entity_pos"]
    cols = [c for c in rows.columns if c not in (*REPORT_KEY, *order, *times)]
    best = F.max(F.struct("landed_at", "file_name", (-F.col("entity_pos")).alias("entity_pos"), *cols))
    kept = rows.groupBy(*REPORT_KEY).agg(best.alias("r")).select(*REPORT_KEY, "r.*")
    return kept.withColumns({"entity_pos": -F.col("entity_pos"), **times}).select(*rows.columns)


def mark_unique(snapshots: DataFrame) -> DataFrame:
    """Snapshots with ``unique``: whether no other has the same feed timestamp and no
    entity id occurs twice, so that each of its reports is the only one of its key."""
    stamp = integer_text(field(snapshots, "header.timestamp"))
    repeated = snapshots.select(stamp.alias("repeated")).groupBy("repeated").count().where("count > 1")
    s = snapshots.join(broadcast_if_small(repeated.select("repeated"), BROADCAST_NAMES), stamp == F.col("repeated"), "left")
    ids = F.array_compact("entity.id")
    once = F.coalesce(F.size(F.array_distinct(ids)) == F.size(ids), F.lit(True))
    return s.select(*snapshots.columns, (F.col("repeated").isNull() & once).alias("unique"))


def newest_reports(snapshots: DataFrame) -> DataFrame:
    """``reduce_reports`` of all reports with a whole key.  Those that are the only ones
    of their key are neither sorted nor shuffled."""
    keyed = F.col("feed_timestamp").isNotNull() & F.col("entity_id").isNotNull()
    marked = mark_unique(snapshots)
    alone, others = (report_rows(marked.where(c)).where(keyed) for c in ("unique", "not unique"))
    return alone.unionByName(reduce_reports(others))


def merge_reports(spark: SparkSession, snapshots: DataFrame, target: str,
                  rejects: str) -> DataFrame:
    """Upsert the snapshots' reports into ``target``; rows with a null key go
    to ``rejects``.  Returns the merged target."""
    rows = report_rows(snapshots)
    keyed = F.col("feed_timestamp").isNotNull() & F.col("entity_id").isNotNull()
    append_new(rows.where(~keyed), rejects)
    updates = newest_reports(snapshots)
    if not path_exists(spark, target):
        write_by(updates, target, "feed_date", "overwrite", "dynamic")
    else:
        updates = materialize(updates)
        dates = [r[0] for r in updates.select("feed_date").distinct().collect()]
        current = spark.read.schema(updates.schema).parquet(target).where(
            F.col("feed_date").isin(dates))
        # materialized so the write below never reads the partitions it replaces
        merged = materialize(reduce_reports(current.select(*updates.columns)
                                            .unionByName(updates)))
        write_by(merged, target, "feed_date", "overwrite", "dynamic")
        release(updates)
        release(merged)
    return read_merged(spark, target)


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    schema = T.StructType([*REPORTS, *(SNAPSHOT_TABLE[c] for c in ("file_name", "landed_at"))])
    return spark.read.schema(schema).parquet(target).select(*MERGED_COLUMNS)


# -- vehicle registry ------------------------------------------------------

REGISTRY_COLUMNS = ["vehicle_id", "first_seen", "last_seen", "latest_label", "labels",
                    "routes", "reports"]


def _label_order(latest: str) -> F.Column:
    """Ascending key whose minimum is the label to keep: greatest vehicle
    time, then greatest feed time, then smallest label."""
    c = F.col(latest)
    return F.struct(c["vts"].isNull(), descending(c["vts"]), c["ft"].isNull(),
                    descending(c["ft"]), c["label"])


def registry_state(reports: DataFrame) -> DataFrame:
    """Mergeable per-vehicle state of one batch of reports."""
    r = reports.where(F.col("vehicle_id").isNotNull()).select(
        "vehicle_id", "vehicle_datetime", "vehicle_label", "route_id",
        F.when(F.col("vehicle_label").isNotNull(), F.struct(
            F.col("vehicle_label").alias("label"), F.col("vehicle_timestamp").alias("vts"),
            F.col("feed_timestamp").alias("ft"))).alias("latest"))
    return r.groupBy("vehicle_id").agg(
        F.min("vehicle_datetime").alias("first_seen"),
        F.max("vehicle_datetime").alias("last_seen"),
        F.min_by("latest", F.when(F.col("latest").isNotNull(), _label_order("latest")))
        .alias("latest"),
        F.array_sort(F.collect_set("vehicle_label")).alias("labels"),
        F.array_sort(F.collect_set("route_id")).alias("route_ids"),
        F.count(F.lit(1)).alias("reports"))


def reduce_registry(state: DataFrame) -> DataFrame:
    """Combine registry states of the same vehicle."""
    return state.groupBy("vehicle_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.min_by("latest", F.when(F.col("latest").isNotNull(), _label_order("latest")))
        .alias("latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("labels")))).alias("labels"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("route_ids")))).alias("route_ids"),
        F.sum("reports").alias("reports"))


def registry_view(state: DataFrame) -> DataFrame:
    """The registry as published: one row per vehicle."""
    return state.select("vehicle_id", "first_seen", "last_seen",
                        F.col("latest.label").alias("latest_label"), "labels",
                        F.size("route_ids").cast("bigint").alias("routes"),
                        F.col("reports").cast("bigint").alias("reports"))


def merge_registry(spark: SparkSession, reports: DataFrame, target: str) -> DataFrame:
    """Upsert one batch of reports into the registry state at ``target`` and
    return the published registry."""
    return registry_view(upsert(registry_state(reports), target, reduce_registry))


# -- the same results stated as DuckDB SQL over the vehicle_snapshots table --

def _merge_sql() -> str:
    from transitlens.operators.reports import FLATTEN_REPORTS_WITH_SOURCE_SQL
    cols = ", ".join(MERGED_COLUMNS)
    return f"""
WITH flat AS ({FLATTEN_REPORTS_WITH_SOURCE_SQL})
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY feed_timestamp, entity_id
                               ORDER BY landed_at DESC, file_name DESC, pos ASC) AS rn
  FROM flat WHERE feed_timestamp IS NOT NULL AND entity_id IS NOT NULL)
WHERE rn = 1
"""


MERGE_REPORTS_SQL = _merge_sql()


def _registry_sql() -> str:
    from transitlens.operators.reports import FLATTEN_REPORTS_SQL
    return f"""
WITH flat AS ({FLATTEN_REPORTS_SQL})
SELECT vehicle_id, min(vehicle_datetime) AS first_seen, max(vehicle_datetime) AS last_seen,
       first(vehicle_label ORDER BY vehicle_timestamp DESC NULLS LAST,
             feed_timestamp DESC NULLS LAST, vehicle_label)
         FILTER (WHERE vehicle_label IS NOT NULL) AS latest_label,
       coalesce(list_sort(list_distinct(list(vehicle_label)
                FILTER (WHERE vehicle_label IS NOT NULL))), []) AS labels,
       count(DISTINCT route_id) AS routes, count(*) AS reports
FROM flat WHERE vehicle_id IS NOT NULL GROUP BY vehicle_id
"""


VEHICLE_REGISTRY_SQL = _registry_sql()
