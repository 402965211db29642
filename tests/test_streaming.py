"""Streaming jobs reach the batch answer across several triggers and
restarts, and a restart with no new files adds nothing."""

import os

import pytest
from pyspark.sql import functions as F

from transitlens import jobs, tables
from transitlens.operators import aggregates as A
from transitlens.operators import scoring as S
from transitlens.operators import vehicles as V
from transitlens.operators.reports import flatten_reports
from transitlens.sinks.files import read_current
from transitlens.streaming import jobs as SJ


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def _run_in_chunks(spark, sf001, scratch, start, chunks=3):
    snaps = tables.vehicle_snapshots(spark, sf001).orderBy("landed_at").collect()
    landing, ckpt = f"{scratch}/landing", f"{scratch}/ckpt"
    schema = tables.vehicle_snapshots(spark, sf001).schema
    size = -(-len(snaps) // chunks)
    for i in range(chunks + 1):
        part = snaps[i * size:(i + 1) * size]
        if part:
            spark.createDataFrame(part, schema).write.mode("append").parquet(landing)
        q = start(landing, ckpt)
        q.awaitTermination()
        assert q.exception() is None


@pytest.fixture()
def report_stream(spark):
    def make(landing):
        return flatten_reports(SJ.snapshot_stream(spark, landing, max_files_per_trigger=1))
    return make


def test_stream_reports_equals_batch(spark, sf001, scratch):
    out = f"{scratch}/out"
    _run_in_chunks(spark, sf001, scratch, lambda landing, ckpt: SJ.stream_reports(
        SJ.snapshot_stream(spark, landing, max_files_per_trigger=1), out, ckpt))
    batch = flatten_reports(tables.vehicle_snapshots(spark, sf001), keep=["file_name"])
    assert _bag(spark.read.parquet(out).select(*batch.columns)) == _bag(batch)


def test_stream_density_equals_batch(spark, sf001, scratch, report_stream):
    out = f"{scratch}/out"
    _run_in_chunks(spark, sf001, scratch, lambda landing, ckpt: SJ.stream_density(
        report_stream(landing), out, ckpt))
    binned = S.add_bins(jobs.flatten_reports(spark, sf001))
    roll = A.density_rollup(binned).where("level = 'cell_hour'").select(
        "cluster_lat", "cluster_lon", "hour_of_day", F.col("reports").alias("report_count"),
        "vehicle_count", "speed_count", "speed_sum_cents")
    assert _bag(read_current(spark, out).select(*roll.columns)) == _bag(roll)


def test_stream_vehicle_state_equals_latest_position(spark, sf001, scratch, report_stream):
    out = f"{scratch}/out"
    _run_in_chunks(spark, sf001, scratch, lambda landing, ckpt: SJ.stream_vehicle_state(
        report_stream(landing), out, ckpt))
    latest = V.vehicle_latest_position(jobs.flatten_reports(spark, sf001))
    assert _bag(read_current(spark, out).select(*latest.columns)) == _bag(latest)


def test_stream_dedupe_emits_each_fix_once(spark, sf001, scratch, report_stream):
    out = f"{scratch}/out"
    _run_in_chunks(spark, sf001, scratch, lambda landing, ckpt: SJ.stream_dedupe_reports(
        report_stream(landing), out, ckpt))
    got = spark.read.parquet(out)
    keys = got.select("vehicle_id", "vehicle_timestamp")
    assert keys.count() == keys.distinct().count()
    want = V.dedupe_reports(jobs.flatten_reports(spark, sf001)).select(
        "vehicle_id", "vehicle_timestamp")
    assert _bag(keys) == _bag(want)


def test_stream_windows_equal_batch(spark, sf001, scratch, report_stream):
    out = f"{scratch}/out"
    _run_in_chunks(spark, sf001, scratch, lambda landing, ckpt: SJ.stream_fleet_windowed(
        report_stream(landing), out, ckpt))
    r = jobs.flatten_reports(spark, sf001).where("vehicle_datetime IS NOT NULL")
    want = r.groupBy(F.date_trunc("hour", "vehicle_datetime").alias("window_start")).agg(
        F.count(F.lit(1)).alias("reports"), F.count("vehicle_id").alias("vehicle_count"))
    got = read_current(spark, out).select("window_start", "reports", "vehicle_count")
    assert _bag(got) == _bag(want)


def test_rollups_of_stream_state_equal_batch_tables(spark, sf001, scratch, report_stream):
    out = f"{scratch}/out"
    _run_in_chunks(spark, sf001, scratch, lambda landing, ckpt: SJ.stream_density(
        report_stream(landing), out, ckpt))
    rolled = SJ.rollups_from_density_state(read_current(spark, out))
    for name in ("traffic_bottlenecks", "fleet_density_hourly", "density_grid"):
        want = getattr(jobs, name)(spark, sf001)
        assert _bag(rolled[name].select(*want.columns)) == _bag(want), name


def test_stream_reports_on_a_processing_time_trigger(spark, sf001, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    tables.vehicle_snapshots(spark, sf001).write.parquet(landing)
    q = SJ.stream_reports(SJ.snapshot_stream(spark, landing, max_files_per_trigger=1), out, ckpt,
                          trigger="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert spark.read.parquet(out).count() == jobs.flatten_reports(spark, sf001).count()


def test_sliding_windows_keep_one_state_row_per_quarter_hour(spark, sf001, scratch, report_stream):
    snaps = tables.vehicle_snapshots(spark, sf001)
    snaps.coalesce(1).write.parquet(f"{scratch}/landing")
    q = SJ.stream_cell_speed_sliding(report_stream(f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt")
    q.awaitTermination()
    quarters = S.add_bins(flatten_reports(snaps)).where(
        "vehicle_datetime IS NOT NULL AND cluster_lat IS NOT NULL AND cluster_lon IS NOT NULL").select(
        F.floor(F.unix_seconds("vehicle_datetime") / 900), "cluster_lat", "cluster_lon").distinct().count()
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in q.recentProgress if p["stateOperators"]) == quarters


def test_state_is_kept_on_disk(spark, sf001, scratch, report_stream):
    tables.vehicle_snapshots(spark, sf001).write.parquet(f"{scratch}/landing")
    SJ.stream_dedupe_reports(report_stream(f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    with open(f"{scratch}/ckpt/offsets/0") as offsets:
        assert "RocksDBStateStoreProvider" in offsets.read()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_latest_reports_are_kept_in_the_output_table_alone(spark, sf001, scratch, report_stream):
    tables.vehicle_snapshots(spark, sf001).write.parquet(f"{scratch}/landing")
    SJ.stream_vehicle_state(report_stream(f"{scratch}/landing"), f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert os.path.isdir(f"{scratch}/ckpt/commits") and not os.path.exists(f"{scratch}/ckpt/state")


def test_only_the_fields_of_named_columns_are_read(spark, sf001, scratch):
    tables.vehicle_snapshots(spark, sf001).write.parquet(f"{scratch}/landing")
    stream = SJ.snapshot_stream(spark, f"{scratch}/landing", columns=["latitude", "vehicle_id"])
    fields = stream.schema["entity"].dataType.elementType["vehicle"].dataType.fieldNames()
    assert sorted(fields) == ["position", "vehicle"]
