"""Times to charging sites against a plain shortest-path search."""

import heapq
import os
from collections import defaultdict

import pytest

from tests.helpers import counted
from transitlens import jobs
from transitlens.operators import vehicles as V
from transitlens.operators.reach import site_reach
from transitlens.functions.columns import cell


def expected(reports, sites):
    points = V.track_points(reports)
    cells = {tuple(r) for r in points.select(cell("latitude"), cell("longitude")).collect()}
    into = defaultdict(list)
    for r in V.track_pairs(points).where("implied_speed_kmh <= 200").select(
            cell("from_lat"), cell("from_lon"), cell("to_lat"), cell("to_lon"), "dt_s").collect():
        if r[:2] != r[2:4]:
            into[r[2:4]].append((r[4], r[:2]))
    done, todo = {}, [(0, s.rank, (s.cluster_lat, s.cluster_lon)) for s in sites.collect()]
    heapq.heapify(todo)
    while todo:
        time, rank, at = heapq.heappop(todo)
        if at not in done:
            done[at] = (time, rank)
            for dt, before in into[at]:
                heapq.heappush(todo, (time + dt, rank, before))
    return {c: done.get(c, (None, None)) for c in cells}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_a_plain_search(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    got = jobs.site_reach(spark, folder).collect()
    want = expected(jobs.flat_reports(spark, folder, *V.TRACK_INPUT), jobs.charging_sites(spark, folder))
    assert len(got) == len(want)
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == want
    assert any(t for t, _ in want.values())


def test_without_sites_nothing_is_reached(spark, sf001):
    reports = jobs.flat_reports(spark, sf001, *V.TRACK_INPUT)
    rows = site_reach(reports, jobs.charging_sites(spark, sf001).limit(0))
    assert rows.where("reach_s is not null or site_rank is not null").isEmpty() and not rows.isEmpty()


def test_reports_are_computed_once(spark, sf001):
    sites = jobs.charging_sites(spark, sf001)
    reports, rows = counted(jobs.flat_reports(spark, sf001, *V.TRACK_INPUT))
    site_reach(reports, sites).collect()
    assert rows.value == jobs.flat_reports(spark, sf001, *V.TRACK_INPUT).count()
