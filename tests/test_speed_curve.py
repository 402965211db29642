"""The falling speed curve against plain pooling of neighbours that rise."""

import pytest

from transitlens import jobs
from transitlens.operators.speed_curve import falling_speed_curve


def pooled(points):
    """(density, count, mean) in order -> the fitted speed of each density."""
    blocks = []
    for density, n, mean in sorted(points):
        blocks.append([n * mean, n, [density]])
        while len(blocks) > 1 and blocks[-1][0] / blocks[-1][1] > blocks[-2][0] / blocks[-2][1]:
            total, n, held = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + n, blocks[-1][2] + held]
    return {d: total / n for total, n, held in blocks for d in held}


def check(rows):
    want = pooled([(r.density, r.speed_count, r.mean_speed_kmh) for r in rows])
    assert {r.density: r.curve_speed_kmh for r in rows} == pytest.approx(want)


def test_equals_plain_pooling(spark, sf01):
    rows = jobs.falling_speed_curve(spark, sf01).collect()
    means = [r.mean_speed_kmh for r in sorted(rows)]
    assert len(rows) > 10 and means != sorted(means, reverse=True)
    check(rows)


def test_small_grids(spark):
    grid = spark.createDataFrame(
        [(1, 2, 10000), (1, 1, 2000), (2, 1, 9000), (3, 4, 4000), (5, 1, 1500), (9, 0, None)],
        "density long, speed_count long, speed_cents long")
    rows = falling_speed_curve(grid).collect()
    check(rows)
    assert {r.density: r.curve_speed_kmh for r in rows} == pytest.approx({1: 52.5, 2: 52.5, 3: 11.0, 5: 11.0})
    assert falling_speed_curve(grid.where("density = 9")).collect() == []
