"""Adaptive map cells against a plain recursive division."""

import random

import pytest

from transitlens import jobs
from transitlens.operators.quadtree import adaptive_cells


def divide(points, total, share, deepest, box=(-90.0, -180.0, 90.0, 180.0), level=0):
    south, west, north, east = box
    held = [p for p in points if south <= p[0] < north and west <= p[1] < east]
    if not held:
        return []
    if len(held) <= share * total or level == deepest:
        return [(*box, level, len(held), len({v for *_, v in held if v is not None}))]
    lat, lon = (south + north) / 2, (west + east) / 2
    parts = [(south, west, lat, lon), (south, lon, lat, east), (lat, west, north, lon), (lat, lon, north, east)]
    return [cell for part in parts for cell in divide(held, total, share, deepest, part, level + 1)]


@pytest.mark.parametrize("share, deepest", [(0.01, 24), (0.25, 3), (0.5, 0)])
def test_equals_a_recursive_division(spark, share, deepest):
    rng = random.Random(3)
    edges = [45.0, -45.0, 11.25, -180.0 / 2**20, 5e-324, -5e-324, 89.99999999999999, -90.0]
    points = [(rng.choice(edges), rng.choice([*edges, -180.0, 179.99999999999997]), "edge") for _ in range(300)]
    points += [(53 + rng.gauss(0, 0.3), -6.7 + rng.gauss(0, 0.3), f"v{rng.randrange(40)}") for _ in range(600)]
    points += [(53.012345, -6.738111, None)] * 200  # a depot
    odd = [(None, 1.0, "x"), (1.0, None, "x"), (0.0, 1.0, "x"), (1.0, 0.0, "x"), (90.0, 1.0, "x"), (1.0, 180.0, "x"), (float("nan"), 1.0, "x")]
    df = spark.createDataFrame(points + odd, "latitude double, longitude double, vehicle_id string")
    got = [tuple(r) for r in adaptive_cells(df, share, deepest).collect()]
    assert sorted(got) == sorted(divide(points, len(points), share, deepest))


def test_all_reports_of_the_tables_have_one_cell(spark, sf001):
    reports = jobs.flat_reports(spark, sf001, "latitude", "longitude")
    cells = jobs.adaptive_cells(spark, sf001).collect()
    placed = reports.where("latitude != 0 AND longitude != 0").count()
    assert sum(c.reports for c in cells) == placed
    assert all(c.reports <= placed / 100 or c.level == 24 for c in cells)
    assert adaptive_cells(jobs.flat_reports(spark, sf001, "latitude", "longitude", "vehicle_id").limit(0)).collect() == []
