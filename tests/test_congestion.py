"""Jam events against a plain search over all pairs of jammed cell-hours."""

import os
from collections import defaultdict
from fractions import Fraction

import pytest
from transitlens import jobs
from transitlens.operators import vehicles as V
from transitlens.operators.congestion import congestion_events
from transitlens.session import materialize
from transitlens.functions.columns import cell


def expected(reports, share=Fraction(1, 2), min_vehicles=2):
    fixes = V.dedupe_reports(reports).where("speed_kmh between 0 and 200").select(
        cell("latitude").alias("lat"), cell("longitude").alias("lon"), "vehicle_timestamp",
        "vehicle_id", "speed_kmh").where("lat <> 0 and lon <> 0").collect()
    usual, hours = defaultdict(list), defaultdict(list)
    for f in fixes:
        speed = round(f.speed_kmh * 100)
        usual[f.lat, f.lon].append(speed)
        hours[f.vehicle_timestamp // 3600, f.lat, f.lon].append((f.vehicle_id, speed))
    mean = lambda x: Fraction(sum(x), len(x))
    jams = [k for k, v in hours.items() if len({i for i, _ in v}) >= min_vehicles
            and mean([s for _, s in v]) < share * mean(usual[k[1:]])]
    whole = lambda k: (k[0], round(k[1] * 1000), round(k[2] * 1000))
    at, events = {whole(k): k for k in jams}, []
    while at:
        todo, event = [next(iter(at))], []
        while todo:
            h, a, b = todo.pop()
            if (h, a, b) in at:
                event.append(at.pop((h, a, b)))
                todo += [(h + i, a + j, b + k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
        held = [x for k in event for x in hours[k]]
        events.append((*min(event), max(event)[0], len({k[1:] for k in event}), len(event),
                       len({i for i, _ in held}), pytest.approx(float(mean([s for _, s in held]) / 100))))
    return sorted(events, key=lambda e: e[:3])


def found(events):
    hour = lambda t: int(t.timestamp()) // 3600
    return sorted((hour(r.start_hour), r.start_lat, r.start_lon, hour(r.end_hour), r.cells,
                   r.cell_hours, r.vehicles, r.mean_speed_kmh) for r in events.collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_equals_a_plain_search(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    want = expected(jobs.flat_reports(spark, folder, *V.TRACK_INPUT))
    assert found(jobs.congestion_events(spark, folder)) == want
    assert want or tables == "odd"
