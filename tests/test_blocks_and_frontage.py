"""Blocks of vacant land and road frontage against plain versions over all pairs of a scheme."""

import json

import numpy as np
import pytest

from landspark.plans import  frontage
from plain_geometry import cross, edge_distance, is_inside
from small_tables import infra_row, plot_row, square

S = 0.0005  # about 50 m


def edges_of(row):
    return np.array([[e.x1, e.y1, e.x2, e.y2] for e in row.edges])


def area_distance(a, b):
    if cross(a, b) or is_inside(*a[0, :2], b) or is_inside(*b[0, :2], a):
        return 0.0
    return edge_distance(a, b)


def test_a_plot_inside_a_road_area_fronts_it_all_round(spark, tables):
    line = json.dumps({"type": "LineString", "coordinates": [[72.6, 23.5], [72.6 + S, 23.5]]})
    d = tables(
        plots=[
            plot_row(1, square(72.5, 23.5, S)), plot_row(2, square(72.6, 23.5, S, hole=(72.6 + S / 4, 23.5 + S / 4, S / 2))),
            plot_row(3, square(72.7, 23.5, S)), plot_row(4, square(72.5, 23.5, S), scheme=2),
        ],
        infra_features=[
            infra_row(1, square(72.5 - 4 * S, 23.5 - 4 * S, 9 * S), highway="pedestrian"),
            infra_row(2, line, highway="residential"), infra_row(3, line, highway="residential"),  # drawn twice
            infra_row(4, json.dumps({"type": "Point", "coordinates": [72.7, 23.5]}), highway="bus_stop"),
        ],
    )
    found = {r.plot_id: r for r in frontage.plot_road_frontage(spark, d).collect()}
    assert found[1].frontage_m == pytest.approx(found[1].perimeter_m)
    side = found[2].perimeter_m / 4
    assert found[2].frontage_m == pytest.approx(side + 20, rel=0.05)  # the side on the road and 10 m of both beside it
    assert found[3].frontage_m == found[4].frontage_m == 0.0
