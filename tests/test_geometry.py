"""Projection, area and ingest status on hand-built plots, including unusable rows."""

import json

import pytest

from small_tables import PLOTS_SCHEMA, plot_row, square
from landspark.functions.projection import utm_forward, utm_inverse
from landspark.sources.tables import plot_status

# Corners of the 0.1 degree square at (72.0, 23.0) in UTM 43N, and its planar area.
SQUARE_UTM = [(192457.1296, 2546667.6798), (202714.7887, 2546461.1345), (202934.5541, 2557541.0802), (192684.5011, 2557748.3208)]
SQUARE_AREA = 113661987.758


def test_forward_projection_of_square_corners(spark):
    pts = [(72.0, 23.0), (72.1, 23.0), (72.1, 23.1), (72.0, 23.1)]
    df = utm_forward(spark.createDataFrame(pts, "lon double, lat double"), "lon", "lat", "x", "y")
    got = [(r.x, r.y) for r in df.collect()]
    for (x, y), (ex, ey) in zip(got, SQUARE_UTM):
        assert x == pytest.approx(ex, abs=1e-3) and y == pytest.approx(ey, abs=1e-3)


def test_inverse_returns_original_degrees(spark):
    pts = [(72.0, 23.0), (77.9, 8.1), (75.0, 30.5), (72.123456789, 23.987654321)]
    df = utm_forward(spark.createDataFrame(pts, "lon double, lat double"), "lon", "lat", "x", "y")
    back = utm_inverse(df, "x", "y", "lon_b", "lat_b").collect()
    for r in back:
        assert abs(r.lon_b - r.lon) < 1e-9 and abs(r.lat_b - r.lat) < 1e-9


def test_status_of_unusable_rows(spark):
    rows = [
        plot_row(1, None),
        plot_row(2, '{"type":"Polygon","coordinates":[]}'),
        plot_row(3, '{"type":"Polygon","coordinates":[[[72,23],[72.1,23],[72.1,23.1],[72,23]]'),  # made-up truncated text
        plot_row(4, '{"type":"LineString","coordinates":[[72,23],[72.1,23]]}'),
        plot_row(5, '{"type":"Polygon","coordinates":[[[72,23],[72.1,23],[72.1,23.1],[72,23.1]]]}'),
        plot_row(6, square(72.0, 23.0, 0.1), crs="EPSG:3857"),
        plot_row(7, square(72.0, 23.0, 0.1), crs="urn:ogc:def:crs:OGC:1.3:CRS84"),
        plot_row(8, square(72.0, 23.0, 0.1), crs="epsg:4326"),
    ]

    df = plot_status(spark.createDataFrame(rows, PLOTS_SCHEMA))
    got = {r.plot_id: r.status for r in df.collect()}
    assert got == {1: "null_geometry", 2: "empty_geometry", 3: "invalid_geometry", 4: "invalid_geometry",
                   5: "invalid_geometry", 6: "unknown_crs", 7: "ok", 8: "ok"}
