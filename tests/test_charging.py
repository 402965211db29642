"""Charging sites: coverage against a plain greedy choice, ranges against a
sequential scan, load against SQL."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import counted
from tests.oracle import assert_same, duck
from transitlens import jobs
from transitlens.operators import charging as C
from transitlens.operators import vehicles as V


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_load_equals_sql(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    load = jobs.site_charging_load(spark, folder).toPandas()
    assert_same(load, duck(C.SITE_CHARGING_LOAD_SQL, folder))
    demand = load[["low_demand_slots", "high_demand_slots", "unknown_slots"]].sum(axis=1)
    assert len(load) and (demand == load.vehicle_slots).all()


def test_schedule_equals_sql_and_shortfall_completes_it(spark, sf001):
    schedule = jobs.charging_schedule(spark, sf001)
    assert_same(schedule.toPandas(), duck(C.CHARGING_SCHEDULE_SQL, sf001))
    plan = C.charging_plan(jobs.binned_reports(spark, sf001, *C.STOP_INPUT), jobs.vehicle_daily_distance(spark, sf001),
                           jobs.grid_demand_series(spark, sf001))
    needed = plan.agg(F.sum("needed")).first()[0]
    missing = C.charging_shortfall(plan).agg(F.sum("missing_slots")).first()[0] or 0
    assert 0 < schedule.count() == needed - missing


def greedy(stops, k):
    served = defaultdict(set)
    for vehicle, place in stops:
        served[place].add(vehicle)
    everyone, covered, rows = {v for v, _ in stops}, set(), []
    while len(rows) < k:
        place = min(served, key=lambda p: (-len(served[p] - covered), p), default=None)
        if place is None or not served[place] - covered:
            break
        new = len(served[place] - covered)
        covered |= served[place]
        rows.append((len(rows) + 1, *place, new, len(served[place]), len(covered), len(covered) / len(everyone)))
    return rows


@pytest.mark.parametrize("k", [3, 1000])
def test_coverage_equals_a_plain_greedy_choice(spark, sf01, k):
    binned = jobs.binned_reports(spark, sf01, *C.STOP_INPUT)
    stops = {(r.vehicle_id, (r.cluster_lat, r.cluster_lon)) for r in C.stops(binned).collect()}
    if k == 1000:  # few sites, many ties
        binned, stops, k = binned.where("vehicle_id LIKE '%7'"), {s for s in stops if s[0].endswith("7")}, 12
    want = greedy(stops, k)
    assert want and [tuple(r) for r in C.site_coverage_plan(binned, k).collect()] == want


def test_no_stops_give_no_sites(spark, sf001):
    binned = jobs.binned_reports(spark, sf001, *C.STOP_INPUT)
    assert C.site_coverage_plan(binned.limit(0)).collect() == []


def test_ranges_equal_a_sequential_scan(spark, sf01):
    reports = jobs.flat_reports(spark, sf01, *C.RANGE_INPUT)
    at_stops = C.stops(jobs.binned_reports(spark, sf01, *C.STOP_INPUT))
    sites = at_stops.groupBy("cluster_lat", "cluster_lon").count().orderBy(F.desc("count"), "cluster_lat").limit(40)
    listed = {(r.cluster_lat, r.cluster_lon) for r in sites.collect()}
    points = V.track_points(reports).select("vehicle_id", "vehicle_timestamp", "latitude", "longitude", "current_status",
                                            F.round("latitude", 3).alias("lat"), F.round("longitude", 3).alias("lon"))
    want = {}
    for p in points.orderBy("vehicle_id", "vehicle_timestamp").collect():
        state = want.setdefault(p.vehicle_id, {"charges": 0, "stretches": [0.0], "last": None})
        if state["last"]:
            before = state["last"]
            a, b, c, d = (math.radians(x) for x in (before.latitude, p.latitude, before.longitude, p.longitude))
            h = math.sin((b - a) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin((d - c) / 2) ** 2
            metres = 2 * 6371000 * math.asin(min(1, math.sqrt(h)))
            if metres / (p.vehicle_timestamp - before.vehicle_timestamp) * 3.6 <= 200:
                state["stretches"][-1] += metres / 1000
        if p.current_status == "STOPPED_AT" and (p.lat, p.lon) in listed:
            state["charges"] += 1
            state["stretches"].append(0.0)
        state["last"] = p
    got = {r.vehicle_id: r for r in C.range_between_charges(reports, sites).collect()}
    assert got.keys() == want.keys() and sum(r.charges for r in got.values()) > 100
    for vehicle, state in want.items():
        r = got[vehicle]
        assert r.charges == state["charges"]
        assert r.distance_km == pytest.approx(sum(state["stretches"]), abs=1e-6)
        assert r.longest_stretch_km == pytest.approx(max(state["stretches"]), abs=1e-6)


def test_ranges_compute_the_reports_once(spark, sf001):
    sites = jobs.charging_sites(spark, sf001)
    reports, rows = counted(jobs.flat_reports(spark, sf001, *C.RANGE_INPUT))
    C.range_between_charges(reports, sites).collect()
    assert rows.value == jobs.flat_reports(spark, sf001, *C.RANGE_INPUT).count()
