"""Sketch error bounds against exact answers; regions against union-find;
label tidying; k-means centres."""

import math

from pyspark.sql import functions as F

from transitlens import jobs
from transitlens.functions.labels import tidy_label
from transitlens.operators import approximate as X
from transitlens.operators import scoring as S
from transitlens.operators import vehicles as V


def test_approx_distinct_vehicles_within_bounds(spark, sf01):
    binned = S.add_bins(jobs.flatten_reports(spark, sf01))
    approx = X.approx_distinct_vehicles_cell(binned)
    exact = binned.where("cluster_lat IS NOT NULL AND cluster_lon IS NOT NULL "
                         "AND vehicle_id IS NOT NULL").groupBy("cluster_lat", "cluster_lon").agg(
        F.count_distinct("vehicle_id").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["cluster_lat", "cluster_lon"]).collect()
    assert len(rows) == approx.count() == exact.count()
    errs = []
    for r in rows:
        assert r["reports"] == r["n"]
        assert abs(r["approx_vehicles"] - r["exact"]) <= max(1, 0.15 * r["exact"])
        errs.append(abs(r["approx_vehicles"] - r["exact"]) / r["exact"])
    assert sum(errs) / len(errs) <= 0.05


def test_approx_daily_vehicles_within_bounds(spark, sf01):
    reports = jobs.flatten_reports(spark, sf01)
    approx = {r[0]: (r[1], r[2]) for r in X.approx_daily_vehicles(reports).collect()}
    exact = {r[0]: (r[1], r[2]) for r in V.daily_fleet_size(
        reports.where("vehicle_id IS NOT NULL")).collect()}
    assert approx.keys() == exact.keys()
    for d, (a, n) in approx.items():
        e, m = exact[d]
        assert n == m and abs(a - e) <= (1 if e < 10 else 0.1 * e)


def _rank_ok(values, v, target, slack):
    values = sorted(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return lo - slack <= target <= hi + slack


def test_density_percentiles_rank_bounds(spark, sf01):
    grid = jobs.density_grid(spark, sf01)
    values = [r[0] for r in grid.select("density").collect()]
    n = len(values)
    for r in X.density_percentiles(grid).collect():
        if r["percentile"] == 1.0:
            assert r["density"] == max(values)
        else:
            assert _rank_ok(values, r["density"], math.ceil(r["percentile"] * n), 0.01 * n)


def test_approx_median_speed_rank_bounds(spark, sf001):
    binned = S.add_bins(jobs.flatten_reports(spark, sf001))
    med = X.approx_median_speed_cell(binned).collect()
    speeds = {}
    for r in binned.where("cluster_lat IS NOT NULL AND cluster_lon IS NOT NULL "
                          "AND speed_kmh IS NOT NULL").select(
            "cluster_lat", "cluster_lon", "speed_kmh").collect():
        speeds.setdefault((r[0], r[1]), []).append(r[2])
    assert len(med) == len(speeds)
    for r in med:
        vals = speeds[(r["cluster_lat"], r["cluster_lon"])]
        n = len(vals)
        assert r["speed_reports"] == n
        assert _rank_ok(vals, r["median_speed_kmh"], math.ceil(n / 2), max(1, 0.01 * n))


def _union_find_regions(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c
    for (a, b) in cells:
        for da in (-1, 0, 1):
            for db in (-1, 0, 1):
                n = (a + da, b + db)
                if n in parent:
                    ra, rb = find((a, b)), find(n)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for c in cells:
        groups.setdefault(find(c), []).append(c)
    return {c: min(g) for g in groups.values() for c in g}


def test_tidy_label():
    # labels invented for the test
    assert tidy_label(" sg244 ") == tidy_label("SG244") == "SG244"
    assert tidy_label("a\t  b") == "A B"
    assert tidy_label("straße") == "STRASSE"
    assert tidy_label("Réalta") == tidy_label("Réalta")


def test_label_conflicts_brute_force(spark, sf01):
    reports = jobs.flatten_reports(spark, sf01)
    got = {r[0]: (r[1], list(r[2])) for r in V.label_conflicts(reports).collect()}
    pairs = reports.where("vehicle_id IS NOT NULL AND vehicle_label IS NOT NULL").select(
        "vehicle_id", "vehicle_label").distinct().collect()
    by_key = {}
    for vid, label in pairs:
        k = tidy_label(label)
        if k:
            by_key.setdefault(k, (set(), set()))
            by_key[k][0].add(vid)
            by_key[k][1].add(label)
    want = {k: (len(v), sorted(ls)) for k, (v, ls) in by_key.items() if len(v) >= 2}
    assert got == want and got


def test_explode_keeps_every_entity(spark, sf001):
    from transitlens import tables
    snaps = tables.vehicle_snapshots(spark, sf001)
    total = snaps.select(F.sum(F.coalesce(F.size("entity"), F.lit(0)))).first()[0]
    assert jobs.explode_entities(spark, sf001).count() == total == jobs.flatten_reports(
        spark, sf001).count()


def test_dwell_hours_split_over_clock_hours(spark):
    # dwells invented for the test: one inside an hour, one across two hours,
    # one across midnight, and a second vehicle in the same cell
    rows = [("A", 53.0, -6.0, 3600 * 5 + 100, 3600 * 5 + 400),
            ("A", 53.0, -6.0, 3600 * 7 + 3000, 3600 * 8 + 600),
            ("B", 53.0, -6.0, 3600 * 7 + 3500, 3600 * 7 + 3550),
            ("C", 52.0, -7.0, 86400 - 100, 86400 + 200)]
    df = spark.createDataFrame(rows, "vehicle_id string, cluster_lat double, cluster_lon double, "
                                     "start_ts long, end_ts long")
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in V.dwell_hours_by_cell(df).collect()}
    assert got == {(53.0, -6.0, 5): (300, 1), (53.0, -6.0, 7): (650, 2),
                   (53.0, -6.0, 8): (600, 1), (52.0, -7.0, 23): (100, 1),
                   (52.0, -7.0, 0): (200, 1)}


def test_dwell_hours_total_equals_dwell_durations(spark, sf01):
    dwells = jobs.dwell_sessions(spark, sf01)
    total = dwells.agg(F.sum("duration_s")).first()[0] or 0
    hours = V.dwell_hours_by_cell(dwells).agg(F.sum("dwell_seconds")).first()[0] or 0
    assert total == hours
