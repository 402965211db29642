"""Properties of scoring over generated reports, and plan shape checks."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitlens import jobs
from transitlens.operators import aggregates as A
from transitlens.operators import scoring as S
from transitlens.schemas import REPORTS

coord = st.one_of(st.none(), st.just(0.0), st.floats(-90, 90, allow_nan=False))
speed = st.one_of(st.none(), st.floats(-10, 400, allow_nan=False))
row = st.tuples(st.sampled_from(["a", "b", "c", None]), coord, coord,
                st.one_of(st.none(), st.floats(0, 360)), speed,
                st.one_of(st.none(), st.integers(0, 2_000_000_000)))


def _reports(spark, rows):
    data = [(1, f"e{i}", None, None, None, None, lat, lon, b, vid, None, None, ts, None, None,
             None if sp is None else round(sp * 3.6, 2))
            for i, (vid, lat, lon, b, sp, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, REPORTS)
    return df.withColumn("vehicle_datetime", F.timestamp_seconds("vehicle_timestamp"))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_scoring_invariants(spark, rows):
    reports = _reports(spark, rows)
    scored = S.score_reports(reports).collect()
    assert len(scored) == len(rows)
    for r in scored:
        assert 0.3999999999 <= r["trust_score"] <= 1.0
        assert 0.0 <= r["normalized_density"] <= 1.0
        assert 0.0 <= r["ev_viability_prob"] <= 1.0
    binned = S.add_bins(reports)
    with_id = sum(1 for r in rows if r[0] is not None)
    tb = A.traffic_bottlenecks(binned).agg(F.sum("vehicle_count")).first()[0]
    fd = A.fleet_density_hourly(binned).agg(F.sum("total_active_vehicles")).first()[0]
    assert tb == fd == with_id


def test_results_do_not_depend_on_partitioning(spark, sf001):
    reports = jobs.flatten_reports(spark, sf001)
    a = sorted(map(tuple, A.traffic_bottlenecks(S.add_bins(reports)).collect()), key=str)
    b = sorted(map(tuple, A.traffic_bottlenecks(S.add_bins(reports.repartition(13))).collect()),
               key=str)
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_plan_has_no_single_partition_window(spark, sf001):
    plan = _plan(jobs.score_reports(spark, sf001))
    lines = plan.split("\n")
    assert not any("Window" in line for line in lines)
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only partial aggregates (one row per partition) may meet in one partition
            assert "partial_" in lines[i + 1], lines[i + 1]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_used_leaves(spark, sf001):
    plan = jobs.fleet_density_hourly(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: (\S+)", plan)
    assert read == ["struct<entity:array<struct<vehicle:struct<vehicle:struct<id:string>,timestamp:string>>>>"]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(-50_000, 50_000), min_size=1, max_size=40))
def test_exact_mean_matches_decimal_half_up(spark, hundredths):
    from decimal import ROUND_HALF_UP, Decimal

    from transitlens.functions.columns import exact_mean_2dp
    df = spark.createDataFrame([(h / 100,) for h in hundredths], "speed_kmh double")
    got = df.agg(*A.exact_avg_speed()).select(A.finish_avg_speed()).first()[0]
    mean = Decimal(sum(hundredths)) / Decimal(100 * len(hundredths))
    want = float(mean.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    assert got == want
    direct = spark.range(1).select(
        exact_mean_2dp(F.lit(sum(hundredths)).cast("bigint"),
                       F.lit(len(hundredths)).cast("bigint"))).first()[0]
    assert direct == want


def test_top_k_plans_limit_before_the_shuffle(spark, sf001):
    per_hour = _plan(jobs.hourly_top_cells(spark, sf001))
    assert "WindowGroupLimit" in per_hour and "Partial" in per_hour
    overall = _plan(jobs.charging_sites(spark, sf001))
    assert "TakeOrderedAndProject" in overall
