"""Writers and keyed merges: round trips, idempotence and batch order."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from transitlens import jobs, tables
from transitlens.operators import reports as R
from transitlens.plans import merge as M
from transitlens.plans.transform import Target, run_transform
from transitlens.schemas import SCORED
from transitlens.session import materialize, release
from transitlens.sinks import files
from transitlens.sinks.jdbc import write_jdbc


def _bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_write_partitioned_append_and_overwrite(spark, sf001, scratch):
    scored = jobs.score_reports(spark, sf001)
    path = f"{scratch}/by_date"
    files.write_partitioned(scored, path)
    once = files.read_partitioned(spark, path, SCORED)
    assert _bag(once) == _bag(scored)
    assert dict(once.dtypes)["start_date"] == "string"
    files.write_partitioned(scored, path)
    assert files.read_partitioned(spark, path, SCORED).count() == 2 * scored.count()
    files.write_partitioned(scored, path, mode="overwrite")
    assert files.read_partitioned(spark, path, SCORED).count() == scored.count()
    with pytest.raises(ValueError):
        files.write_partitioned(scored, path, mode="merge")


def test_publish_replaces_only_present_partitions(spark, sf001, scratch):
    scored = jobs.score_reports(spark, sf001)
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    files.write_partitioned(scored, src, mode="overwrite")
    stale = scored.limit(5).withColumn("start_date", F.lit("19990101"))
    files.write_partitioned(stale, dst)
    files.publish_dataset(spark, src, dst, SCORED)
    files.publish_dataset(spark, src, dst, SCORED)
    out = files.read_partitioned(spark, dst, SCORED)
    assert out.where("start_date = '19990101'").count() == 5
    assert _bag(out.where("start_date IS NULL OR start_date <> '19990101'")) == _bag(scored)


def test_land_snapshots_is_idempotent(spark, sf001, scratch):
    snaps = tables.vehicle_snapshots(spark, sf001)
    path = f"{scratch}/landed"
    files.land_snapshots(snaps, path)
    first = _bag(files.read_landed(spark, path))
    files.land_snapshots(snaps, path)
    assert _bag(files.read_landed(spark, path)) == first
    keys = [r[0] for r in first]
    assert len(keys) == len(set(keys))


def test_merge_in_batches_equals_one_batch(spark, sf001, scratch):
    snaps = tables.vehicle_snapshots(spark, sf001)
    whole = M.merge_reports(spark, snaps, f"{scratch}/one", f"{scratch}/rej1")
    early = snaps.where("landed_at < '2025-03-09'")
    late = snaps.where("NOT (landed_at < '2025-03-09')")
    M.merge_reports(spark, late, f"{scratch}/two", f"{scratch}/rej2")
    M.merge_reports(spark, early, f"{scratch}/two", f"{scratch}/rej2")
    again = M.merge_reports(spark, snaps, f"{scratch}/two", f"{scratch}/rej2")
    assert _bag(again) == _bag(whole)


def test_registry_batches_equal_one_batch(spark, sf001, scratch):
    reports = jobs.flatten_reports(spark, sf001)
    one = M.merge_registry(spark, reports, f"{scratch}/reg1")
    parts = reports.randomSplit([0.3, 0.3, 0.4], seed=3)
    for p in parts:
        many = M.merge_registry(spark, p, f"{scratch}/reg2")
    assert _bag(many) == _bag(one)


def test_transform_appends_then_overwrites(spark, sf001, scratch):
    path = f"{sf001}/vehicle_snapshots.parquet"
    out = f"{scratch}/out"
    first = dict(run_transform(spark, path, Target(path=out)).collect())
    reports = R.flatten_reports(tables.vehicle_snapshots(spark, sf001)).count()
    assert first["ev_viability_hubs"] == reports
    run_transform(spark, path, Target(path=out))
    assert spark.read.parquet(f"{out}/ev_viability_hubs").count() == 2 * reports
    run_transform(spark, path, Target(path=out), mode="overwrite")
    assert spark.read.parquet(f"{out}/fleet_density_hourly").count() == first[
        "fleet_density_hourly"]


def test_transform_write_failure_raises(spark, sf001):
    path = f"{sf001}/vehicle_snapshots.parquet"
    bad = Target(jdbc_url="jdbc:nosuchdriver://localhost/none")
    with pytest.raises(Exception):
        run_transform(spark, path, bad)


def test_jdbc_bad_url_raises(spark):
    df = spark.createDataFrame([(8, 5)], "hour_of_day int, total_active_vehicles long")
    with pytest.raises(Exception):
        write_jdbc(df, "jdbc:nosuchdriver://localhost/none", "fleet_density_hourly")


def test_transform_command_line(spark, sf001, scratch):
    from transitlens.plans.transform import main
    main([f"{sf001}/vehicle_snapshots.parquet", f"{scratch}/cli", "--mode", "overwrite"])
    assert spark.read.parquet(f"{scratch}/cli/fleet_density_hourly").count() > 0


def test_transform_removes_only_its_own_staging(spark, sf001, scratch):
    import glob

    from transitlens.session import remove_work_dir, shared_dir
    base = shared_dir(spark)
    before = set(glob.glob(f"{base}/transform-*"))
    run_transform(spark, f"{sf001}/vehicle_snapshots.parquet", Target(path=f"{scratch}/o"))
    assert set(glob.glob(f"{base}/transform-*")) == before
    with pytest.raises(ValueError):
        remove_work_dir(spark, scratch)


def test_failed_replacement_keeps_the_table(spark, scratch):
    path = f"{scratch}/state"
    rows = spark.createDataFrame([(1, 5), (2, 7)], "k long, v long")

    def newest(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    assert files.read_current(spark, path) is None
    files.upsert(rows, path, newest)
    broken = rows.withColumn("v", F.when(F.col("k") == 2, F.raise_error("lost")).otherwise(9).cast("long"))
    with pytest.raises(Exception, match="lost"):
        files.upsert(broken, path, newest)
    assert _bag(files.read_current(spark, path)) == [(1, 5), (2, 7)]
    for v in (8, 9, 10):
        files.upsert(spark.createDataFrame([(1, v)], "k long, v long"), path, newest)
    assert _bag(files.read_current(spark, path)) == [(1, 10), (2, 7)]


def test_append_new_adds_each_row_once(spark, scratch):
    path = f"{scratch}/rows"
    files.append_new(spark.createDataFrame([("a", None), (None, "a")], "x string, y string"), path)
    files.append_new(spark.createDataFrame([("a", None), ("b", None)], "x string, y string"), path)
    assert _bag(spark.read.parquet(path)) == sorted([("a", None), (None, "a"), ("b", None)], key=str)


def test_landed_documents_are_compressed_and_equal_copies_land_once(spark, sf001, scratch):
    snaps = tables.vehicle_snapshots(spark, sf001)
    files.land_snapshots(snaps, f"{scratch}/once")
    files.land_snapshots(snaps.unionByName(snaps), f"{scratch}/twice")
    assert _bag(files.read_landed(spark, f"{scratch}/twice")) == _bag(files.read_landed(spark, f"{scratch}/once"))
    text = spark.read.text(f"{scratch}/once").agg(F.sum(F.octet_length("value"))).first()[0]
    assert 4 * sum(p.stat().st_size for p in Path(scratch, "once").rglob("part-*")) < text


def test_merge_does_not_depend_on_the_order_of_equal_snapshots(spark, sf001):
    rows = M.report_rows(tables.vehicle_snapshots(spark, sf001)).where(
        "feed_timestamp IS NOT NULL AND entity_id IS NOT NULL").limit(50).coalesce(1)
    other = rows.withColumn("trip_id", F.lit("~other"))
    assert _bag(M.reduce_reports(rows.union(other).coalesce(1))) == _bag(M.reduce_reports(other.union(rows).coalesce(1)))


def test_partitioned_writes_need_no_sort(spark, scratch, monkeypatch):
    name, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet

    def noting(self, *args, **kwargs):
        seen.append(int(spark.conf.get(name, "0")))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    rows = spark.range(300).selectExpr("id", "if(id % 100 = 0, null, cast(id % 100 as string)) as start_date")
    files.write_partitioned(rows, f"{scratch}/a")
    files.replace_partitions(rows.where("id < 200"), f"{scratch}/a")
    assert min(seen) > 1 and spark.conf.get(name, None) is None
    assert spark.read.parquet(f"{scratch}/a").count() == 200
    assert all(p.name.endswith(".zstd.parquet") for p in Path(f"{scratch}/a").rglob("*.parquet"))


def test_stored_steps_are_compressed(spark):
    stored = materialize(spark.range(9))
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
    release(stored)
