"""Hulls and the selection by them against plain versions, and the display rules of the plot layer."""

import json

import numpy as np
import pytest

from landspark.plans import hull
from plain_geometry import cross, is_inside
from small_tables import infra_row, plot_row, square

S = 0.001


def corners(points):
    """Points with all others on one side of a line to some other point."""
    found = set()
    for i, a in enumerate(points):
        for b in np.delete(points, i, axis=0):
            side = (b[0] - a[0]) * (points[:, 1] - a[1]) - (b[1] - a[1]) * (points[:, 0] - a[0])
            if (side >= 0).all():
                found |= {tuple(a), tuple(b)}
    return found


def test_hull_and_features_that_meet_it(spark, tables):
    draw = np.random.default_rng(4)
    at = 72.5 + draw.uniform(0, 0.05, (25, 2)) * [1, 1] - [0, 49]
    line = lambda: json.dumps({"type": "LineString", "coordinates": ([72.49, 23.49] + draw.uniform(0, 0.08, (2, 2))).tolist()})
    lines = [line() for _ in range(60)]
    around = square(72.0, 23.0, 1.5)
    d = tables(
        plots=[*(plot_row(i, square(*p, S)) for i, p in enumerate(at.tolist())), plot_row(99, None)],
        infra_features=[*(infra_row(i, g, highway="track") for i, g in enumerate(lines)), infra_row(100, around, building="yes"), infra_row(101, lines[0])],
    )
    points = np.unique([p for x in at.tolist() for p in json.loads(square(*x, S))["coordinates"][0]], axis=0)
    found = hull.scheme_hull(spark, d).orderBy("vertex_no").collect()
    assert {(r.lon, r.lat) for r in found} == corners(points)
    assert (found[0].lat, found[0].lon) == min((r.lat, r.lon) for r in found)
    ring = np.array([(r.lon, r.lat) for r in found])
    edges = np.hstack([ring, np.roll(ring, -1, axis=0)])
    ends = {i: np.array(json.loads(g)["coordinates"]).reshape(1, 4) for i, g in enumerate(lines)}
    meeting = {i for i, e in ends.items() if is_inside(*e[0, :2], edges) or is_inside(*e[0, 2:], edges) or cross(e, edges)}
    assert 5 < len(meeting) < 60
    assert {r.feature_id for r in hull.infra_by_kind(spark, d, "roads").collect()} == meeting
    assert {r.feature_id for r in hull.infra_by_kind(spark, d, "buildings").collect()} == {100}
    assert {r.feature_id for r in hull.infra_by_kind(spark, d).collect()} == meeting | {100}
