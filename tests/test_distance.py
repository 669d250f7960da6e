"""Nearest-road distance equals a brute-force minimum over all plot and road edges of the scheme."""

import numpy as np
import pytest

from landspark.operators.nearest import nearest_road_anywhere
from landspark.operators.overlay import shapes
from landspark.plans import distance
from landspark.plans.enrichment import feature_inputs
from landspark.sources.tables import read_table, usable_plots
from plain_geometry import cross, edge_distance, is_inside


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_matches_brute_force(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    plots = read_table(spark, d, "plots")
    _, roads, _ = feature_inputs(read_table(spark, d, "infra_features"))
    psh = {r.plot_id: (r.scheme_id, np.array([[e.x1, e.y1, e.x2, e.y2] for e in r.edges]))
           for r in shapes(usable_plots(plots), "plot_id", ["scheme_id"]).collect()}
    rsh = {}
    for r in roads.collect():
        rsh.setdefault(r.scheme_id, []).append((r.geom_type, np.array([[e.x1, e.y1, e.x2, e.y2] for e in r.edges])))
    got = {r.plot_id: r.distance_m for r in distance.plot_road_distance(spark, d).collect()}
    want = {}
    for pid, (sid, pe) in psh.items():
        if sid not in rsh:
            continue
        best = np.inf
        for gtype, re in rsh[sid]:
            if is_inside(re[0, 0], re[0, 1], pe) or cross(pe, re):
                best = 0.0
            elif gtype in ("Polygon", "MultiPolygon") and is_inside(pe[0, 0], pe[0, 1], re):
                best = 0.0
            else:
                best = min(best, edge_distance(pe, re))
        want[pid] = best
    assert set(got) == set(want)
    for pid in want:
        assert got[pid] == pytest.approx(want[pid], abs=1e-6), pid


def test_far_plots_and_ties(spark):
    """Plots up to 800 km from roads that lie around them, on both sides of the axes and in two schemes."""
    rng = np.random.default_rng(5)

    def shape(i, scheme, corners):
        ends = [tuple(map(float, (*a, *b))) for a, b in zip(corners, corners[1:])]
        xs, ys = zip(*corners)
        return i, scheme, ends, *map(float, (min(xs), min(ys), max(xs), max(ys)))

    box = lambda x, y, s: [(x, y), (x + s, y), (x + s, y + s), (x, y + s), (x, y)]
    places = [(0, 0), (5000, -7000), (-300000, 800000), (100, 100), (64000, 0)]
    plots = [shape(i, 1 + i % 2, box(x, y, 40)) for i, (x, y) in enumerate(places)]
    circle = [(20 + 9000 * np.cos(t), 20 + 9000 * np.sin(t)) for t in np.linspace(0, 6.28, 60)]
    roads = [shape(90 + i, 1, [a, b]) for i, (a, b) in enumerate(zip(circle, circle[1:]))]
    roads += [shape(200 + i, 2, [a, a + rng.normal(0, 400, 2)]) for i, a in enumerate(rng.normal(0, 20000, (80, 2)))]
    columns = "{} long, scheme_id long, edges array<struct<x1:double,y1:double,x2:double,y2:double>>, xmin double, ymin double, xmax double, ymax double"
    found = nearest_road_anywhere(*(spark.createDataFrame(r, columns.format(k)) for r, k in ((plots, "plot_id"), (roads, "feature_id"))))
    want = {p[0]: min(edge_distance(np.array(p[2]), np.array(r[2])) for r in roads if r[1] == p[1]) for p in plots}
    assert {r.plot_id: r.distance_m for r in found.collect()} == pytest.approx(want, abs=1e-6)
