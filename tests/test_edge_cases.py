"""Edge cases of flattening and scoring.  All inputs are invented."""

import json

from pyspark.sql import functions as F
from transitlens import jobs
from transitlens.operators import scoring as S
from transitlens.operators import vehicles as V
from transitlens.functions.columns import speed_kmh


def test_speed_rounding_uses_decimal_text(spark):
    # 1.005 m/s * 3.6 is stored as 3.6179999999999999; rounding its shortest text gives 3.62
    df = spark.createDataFrame([(1.005,), (0.0125 / 3.6,)], "s double")
    got = [r[0] for r in df.select(speed_kmh(F.col("s"))).collect()]
    assert got[0] == 3.62


def test_hour_of_day_across_daylight_saving_change(spark):
    from transitlens.functions.columns import hour_of_day
    # 2025-03-30 01:00 UTC is when Irish clocks move from GMT to IST
    df = spark.createDataFrame([(1743296399,), (1743296400,)], "s long")
    got = [r[0] for r in df.orderBy("s").select(
        hour_of_day(F.timestamp_seconds("s"), "Europe/Dublin")).collect()]
    assert got == [0, 2]


def test_late_landing_threshold_is_exclusive(spark):
    from transitlens.operators.feed_health import late_landings
    # file names and landing times invented for the test
    rows = [("raw/op01/transit_vehicles_20250303_100000.json", "2025-03-03 11:00:00"),
            ("raw/op01/transit_vehicles_20250303_100001.json", "2025-03-03 11:00:02"),
            ("raw/op01/transit_vehicles_20250303_100002.json", "2025-03-03 10:30:00")]
    df = spark.createDataFrame(rows, "file_name string, ts string").selectExpr(
        "file_name", "CAST(ts AS TIMESTAMP) AS landed_at")
    got = [(r["file_name"], r["delay_s"]) for r in late_landings(df).collect()]
    assert got == [("raw/op01/transit_vehicles_20250303_100001.json", 3601)]


def test_merging_an_empty_snapshot_table(spark, sf001, scratch):
    from transitlens import tables
    from transitlens.plans.merge import merge_reports
    snapshots = tables.vehicle_snapshots(spark, sf001)
    target, rejects = f"{scratch}/target", f"{scratch}/rejects"
    assert merge_reports(spark, snapshots.limit(0), target, rejects).count() == 0
    merged = merge_reports(spark, snapshots, target, rejects).count()
    timeless = snapshots.withColumn("header", F.lit(None).cast(snapshots.schema["header"].dataType))
    for _ in range(2):  # a second run adds no rejects
        assert merge_reports(spark, timeless, target, rejects).count() == merged > 0
        assert spark.read.parquet(rejects).count() == snapshots.select(F.explode("entity")).count() > 0


def test_large_grids_are_hashed_without_sorting_the_reports(spark, sf001):
    binned = S.add_bins(jobs.flatten_reports(spark, sf001))
    grid = S.density_grid(binned)
    shuffled = S.attach_density(binned, grid, S.ScoreParams(broadcast_grid_rows=0))
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, S.attach_density(binned, grid).collect()))


def test_the_fix_kept_does_not_depend_on_the_order_of_its_copies(spark, sf001):
    fixes = jobs.flatten_reports(spark, sf001).limit(50).coalesce(1)
    other = fixes.withColumn("trip_id", F.lit("~other"))

    def kept(first, second):
        return sorted(map(str, V.dedupe_reports(first.union(second).coalesce(1)).collect()))

    assert kept(fixes, other) == kept(other, fixes)
