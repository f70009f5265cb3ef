"""The grid join finds exactly the pairs that a comparison of all places finds."""

from __future__ import annotations

import math
import random

from dockcast.operators.nearby import EARTH_RADIUS, pairs_within_reach


def metres(a, b):
    """Great-circle distance by the angle between two unit vectors."""
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    u, v = ((math.cos(x) * math.cos(y), math.cos(x) * math.sin(y), math.sin(x)) for x, y in ((p, q), (r, s)))
    return EARTH_RADIUS * 2 * math.asin(min(1.0, math.dist(u, v) / 2))


def test_equals_comparison_of_all_places(spark):
    """A dense town, both sides of the date line, a pole, shared places, and reaches from nothing to the whole earth."""
    draw = random.Random(3)
    reaches = [0.0, 0.4, 100.0, 500.0, 1000.0, 1024.0, 5000.0, 30_000.0]
    places = [(41.4 + draw.gauss(0, 0.02), 2.1 + draw.gauss(0, 0.02), draw.choice(reaches)) for _ in range(250)]
    places += [(draw.gauss(0, 0.01), draw.choice((-180, 180)) + draw.gauss(0, 0.01), 2000.0) for _ in range(30)]
    places += [(90 - abs(draw.gauss(0, 0.01)), draw.uniform(-180, 180), 1500.0) for _ in range(30)]
    places += [(41.4, 2.1, 0.0), (41.4, 2.1, 0.0), (-41.4, -177.9, 3e7), (10.0, 10.0, -1.0)]
    rows = [(str(i), *p) for i, p in enumerate(places)]
    table = spark.createDataFrame(rows, "station_id string, lat double, lon double, reach double").repartition(5)
    got = {(r[0], r[1]): r[2] for r in pairs_within_reach(table, "station_id").collect()}
    want = {(a[0], b[0]): d for a in rows for b in rows if a[0] != b[0] and (d := metres(a[1:3], b[1:3])) <= a[3] + 1e-6}
    assert got.keys() == want.keys() and len(got) > 1000
    assert all(abs(got[k] - want[k]) < 0.01 for k in got)
