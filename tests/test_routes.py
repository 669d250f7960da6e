"""Ways along streets against a search over a fine chain of street points, and hand-built street maps."""

import heapq
import math
import random

import pytest

from landspark.operators.routes import plot_routes

EDGES = "edges array<struct<x1:double,y1:double,x2:double,y2:double>>, xmin double, ymin double, xmax double, ymax double"


def shape(*corners):
    xs, ys = zip(*corners)
    return [tuple(map(float, (*a, *b))) for a, b in zip(corners, corners[1:])], *map(float, (min(xs), min(ys), max(xs), max(ys)))


def square(x, y, side=10):
    return shape((x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y))


def routes(spark, plots, streets, block):
    plots = spark.createDataFrame([(i, 1, *s) for i, s in plots.items()], f"plot_id long, scheme_id long, {EDGES}")
    streets = spark.createDataFrame([(i, 1, goal, *s) for i, (goal, s) in enumerate(streets)], f"feature_id long, scheme_id long, goal boolean, {EDGES}")
    return {r.plot_id: r.route_m for r in plot_routes(plots, streets, 30.0, block).collect()}


def test_crossings_touching_ends_common_stretches_and_dead_ends(spark):
    streets = [
        (True, shape((0, -500), (0, 500))),  # the main road
        (False, shape((-50, 0), (1000, 0))),  # crosses it between vertices
        (False, shape((1000, 0.005), (1000, 400))),  # starts a hair away from the end of that street
        (False, shape((900, 400), (1300, 400))),  # the street before ends on it
        (False, shape((1100, 400), (1600, 400))),  # runs along it for 200 m
        (False, shape((1100, 400), (1600, 400))),  # drawn twice
        (False, shape((0, 2000), (400, 2000))),  # leads nowhere
    ]
    plots = {1: square(5, 100), 2: square(500, 10), 3: square(1500, 410), 4: square(200, 2005), 5: square(5000, 5000), 6: square(940, -40, 20)}
    off = lambda d: math.sqrt(900 - d * d)  # how far a street at distance d is entered beside the plot
    want = {1: 0.0, 2: 500 - off(10), 3: 1000 + 400 + 500 - off(10), 6: 940 - off(20)}
    for block in (300.0, 5000.0):
        assert routes(spark, plots, streets, block) == pytest.approx(want, abs=0.02)


def test_random_grid_of_streets(spark):
    """Streets of a grid with many gaps, whose crossings alone decide the ways."""
    rng = random.Random(2)
    ends = [((x, y), to) for x in range(9) for y in range(9) for to in ((x + 1, y), (x, y + 1)) if rng.random() < 0.62]
    streets = [(i == 0, shape(*[(200 * c - 700, 200 * r - 700) for c, r in e])) for i, e in enumerate(ends)]
    beside = {}
    for a, b in ends:
        beside.setdefault(a, []).append(b)
        beside.setdefault(b, []).append(a)
    way, heap = {}, [(0, p) for p in ends[0]]
    while heap:
        d, p = heapq.heappop(heap)
        if p not in way:
            way[p] = d
            for q in beside[p]:
                heapq.heappush(heap, (d + 200, q))
    corners = sorted(beside)
    plots = {i: square(200 * c - 701, 200 * r - 701, 2) for i, (c, r) in enumerate(corners)}
    found = routes(spark, plots, streets, 900.0)
    # a plot around a crossing enters each of its streets 31 m beyond the crossing
    want = {i: max(0, way[p] - 31) for i, p in enumerate(corners) if p in way}
    assert found == pytest.approx(want, abs=0.02) and 20 < len(want) < len(corners)
