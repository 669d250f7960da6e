"""Road areas beside plots, shapes of several parts, odd rows, and the layers of a whole run."""

import json

import pytest

from small_tables import infra_row, plot_row, square
from landspark.plans import distance, enrichment, infra

S = 0.001  # plot side in degrees (about 100 m)


def shape(kind, coordinates):
    return json.dumps({"type": kind, "coordinates": coordinates})


def ring(x, y, side):
    return json.loads(square(x, y, side))["coordinates"]


def test_every_part_of_a_shape_counts(spark, tables):
    far, near = (72.6, 23.6), (72.5, 23.5)
    two_parts = shape("MultiPolygon", [ring(*far, S), ring(*near, S)])
    d = tables(
        plots=[plot_row(1, two_parts), plot_row(2, square(72.7, 23.7, S))],
        infra_features=[
            infra_row(1, square(72.5 - S, 23.5 - S, 4 * S), building="yes"),  # covers the second part
            infra_row(2, shape("MultiPoint", [[72.8, 23.8], [72.7 + S / 2, 23.7 + S / 2]]), building="yes"),
            infra_row(3, shape("MultiLineString", [[[72.9, 23.9], [72.91, 23.9]], [[72.7003, 23.7003], [72.7006, 23.7006]]]), highway="path"),
        ],
    )
    pairs = {(r.plot_id, r.feature_id) for r in enrichment.building_plot_pairs(spark, d).collect()}
    assert pairs == {(1, 1), (2, 2)}
    assert {r.plot_id: r.distance_m for r in distance.plot_road_distance(spark, d).collect()}[2] == 0.0
