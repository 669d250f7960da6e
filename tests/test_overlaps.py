"""Exact overlap areas: touching plots give none, holes are excluded, shared outlines count once."""

import pytest

from small_tables import PLOTS_SCHEMA, plot_row, square
from landspark.plans import overlaps

S = 0.001


@pytest.fixture
def plots(spark):
    rows = [
        plot_row(1, square(72.5, 23.5, S)),
        plot_row(2, square(72.5 + S, 23.5, S)),  # touches 1 along an edge
        plot_row(3, square(72.5 + 0.5 * S, 23.5 + 0.5 * S, S)),  # a quarter over 1 and a quarter over 2
        plot_row(4, square(72.6, 23.6, S, hole=(72.6 + 0.25 * S, 23.6 + 0.25 * S, 0.5 * S))),
        plot_row(5, square(72.6 + 0.3 * S, 23.6 + 0.3 * S, 0.2 * S)),  # inside the hole of 4
        plot_row(6, square(72.6, 23.6, S)),  # same outline as 4, no hole
    ]
    return spark.createDataFrame(rows, PLOTS_SCHEMA)


def test_drawn_area(spark, plots):
    ring = [(72.5, 23.5), (72.5 + S, 23.5), (72.5 + S, 23.5 + S), (72.5, 23.5 + S)]
    got = {r.plot_id: r for r in overlaps.drawn_area_frame(plots, overlaps.drawn_polygon(spark, ring)).collect()}
    assert set(got) == {1, 3}
    assert got[1].share == pytest.approx(1.0, abs=1e-9)
    assert got[3].share == pytest.approx(0.25, rel=1e-3)


def test_pairs_are_joined_once(plots, capsys):
    overlaps.overlap_pairs_frame(plots).explain()
    assert sum("SortMergeJoin" in line and "cx" in line for line in capsys.readouterr().out.splitlines()) == 1
