"""Standing water against a flood of one pixel at a time."""

import heapq
import random

import pytest

from landspark.operators.hollows import water_levels
from landspark.plans import elevation
from small_tables import T0, plot_row, square

SCHEMA = "col int, row int, elevation double"


def around(c, r):
    return [(c + i, r + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]


def flooded(ground):
    """Water levels by always going on from the lowest pixel that water has reached."""
    heap = [(v, p) for p, v in ground.items() if v is not None and any(q not in ground for q in around(*p))]
    heapq.heapify(heap)
    level = {}
    while heap:
        height, p = heapq.heappop(heap)
        if p not in level:
            level[p] = height
            for q in around(*p):
                if q not in level and ground.get(q) is not None:
                    heapq.heappush(heap, (max(height, ground[q]), q))
    return level


@pytest.mark.parametrize("seed, heights, gaps", [(1, 1000, 0.02), (2, 5, 0.3), (3, 40, 0.45)])
def test_levels_of_random_ground_over_many_blocks(spark, seed, heights, gaps):
    rng = random.Random(seed)
    places = [(c, r) for c in range(-37, 30) for r in range(-20, 45) if rng.random() > 0.002]
    ground = {p: None if rng.random() < gaps else float(rng.randrange(heights)) for p in places}
    rows = spark.createDataFrame([(*p, v) for p, v in ground.items()], SCHEMA)
    found = water_levels(rows, side=4).collect()
    assert {(p.col, p.row): p.level for p in found} == flooded(ground) and len(found) == len(flooded(ground))
    assert all(p.elevation == ground[p.col, p.row] <= p.level for p in found)


def test_a_bowl_across_blocks_fills_to_its_rim_and_shut_in_ground_has_no_level(spark):
    ring = lambda c, r: max(abs(c), abs(r))
    bowl = {(c, r): {0: 1.0, 9: 7.0, 10: 0.0}.get(ring(c, r), 2.0) for c in range(-10, 11) for r in range(-10, 11)}
    bowl[9, 0] = 5.0  # the lowest place of the rim
    levels = lambda g: {(p.col, p.row): p.level for p in water_levels(spark.createDataFrame([(*p, v) for p, v in g.items()], SCHEMA), 8).collect()}
    assert levels(bowl) == {p: max(v, 5.0) if ring(*p) < 10 else 0.0 for p, v in bowl.items()}
    shut = {p: None if ring(*p) == 9 else v for p, v in bowl.items()}
    assert set(levels(shut)) == {p for p in bowl if ring(*p) == 10}
    assert water_levels(spark.createDataFrame([], SCHEMA)).count() == 0


def test_depth_on_plots(spark, tables):
    col, row = 261_000, 84_600
    cells = [(1, col + c, row + r, 3.0 if 2 <= c < 6 and 2 <= r < 6 else 10.0) for c in range(8) for r in range(8)]
    at = lambda c, r, side: square((col + c) / 3600, (row + r) / 3600, side / 3600)
    folder = tables(plots=[plot_row(1, at(0, 2, 4)), plot_row(2, at(3, 3, 2)), plot_row(3, at(90, 90, 1)), plot_row(4, None)])
    tiles = "tile_id long, source string, acquired_at timestamp, col0 int, row0 int, ncols int, nrows int, nodata double"
    spark.createDataFrame([(1, "base", T0, col, row, 8, 8, -32767.0)], tiles).write.parquet(f"{folder}/dem_tiles.parquet")
    spark.createDataFrame(cells + cells[:9], "tile_id long, col int, row int, elevation float").write.parquet(f"{folder}/dem_pixels.parquet")
    found = {p[0]: p[1:] for p in elevation.plot_flood_depth(spark, folder).collect()}
    assert found == {1: pytest.approx((3.5, 7.0, 0.5), abs=1e-5), 2: pytest.approx((7.0, 7.0, 1.0)), 3: (None,) * 3, 4: (None,) * 3}
