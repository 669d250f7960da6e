"""How the joins of shapes and the parsing of their geometry are planned."""

import pytest
from pyspark.sql import functions as F

from landspark.functions.geojson import ring_is_ccw
from landspark.operators.cells import candidate_pairs
from landspark.operators.measure import shape_areas
from landspark.plans.enrichment import building_height_profile
from landspark.plans.enrichment import classify
from landspark.plans.hull import features_touching_hull, hull_of_usable
from landspark.sources.tables import read_table, scheme_features, usable_plots
from small_tables import infra_row, plot_row, square


def test_cells_are_never_sent_whole_to_every_executor(spark, tmp_path, capsys):
    row = "id, 1L AS scheme_id, id * 10.0D AS xmin, 0.0D AS ymin, id * 10.0D + 5000 AS xmax, 5000.0D AS ymax"
    spark.range(50).selectExpr(*row.split(", ")).write.parquet(str(tmp_path / "boxes"))
    boxes = spark.read.parquet(str(tmp_path / "boxes"))  # a few kB on disk, many rows once dealt into cells
    pairs = candidate_pairs(boxes, boxes, ["scheme_id"], 100.0)
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert pairs.count() == 2500


def test_geometry_is_parsed_once_whatever_is_filtered_later(spark, tables, capsys):
    data = tables(plots=[plot_row(1, square(72.5, 23.5, 0.001))], infra_features=[infra_row(1, square(72.5, 23.5, 0.001), building="yes")])
    for found in (usable_plots(read_table(spark, data, "plots")), scheme_features(read_table(spark, data, "infra_features"))):
        found.explain()
        filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
        assert filters and not any("from_json" in line for line in filters)
        assert found.count() == 1


def test_lowest_corner_of_a_ring_is_found_once(spark, capsys):
    rings = spark.createDataFrame([([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]],), ([[0.0, 0.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]],)], "ring array<array<double>>")
    found = rings.select(ring_is_ccw(F.col("ring")).alias("ccw"))
    found.explain()
    assert capsys.readouterr().out.count("array_min(") == 1
    assert [r.ccw for r in found.collect()] == [True, False]


def _small_scheme(spark, tables):
    """Usable plots and features of a scheme with one plot and a road on it."""
    road = '{"type": "LineString", "coordinates": [[72.5, 23.5005], [72.501, 23.5005]]}'
    data = tables(plots=[plot_row(1, square(72.5, 23.5, 0.001))], infra_features=[infra_row(1, road, highway="residential")])
    return read_table(spark, data, "plots"), read_table(spark, data, "infra_features")


def test_features_are_never_sent_to_the_hull_of_their_scheme(spark, tables, capsys):
    plots, infra = _small_scheme(spark, tables)
    few = scheme_features(infra).limit(1)  # looks smaller than the hulls
    found = features_touching_hull(few, hull_of_usable(usable_plots(plots)))
    found.explain()
    plan = capsys.readouterr().out
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert found.count() == 1


def test_areas_are_never_sent_whole_to_every_executor(spark, capsys):
    edges = F.expr("array(named_struct('x1', 0D, 'y1', 0D, 'x2', 1D, 'y2', 0D))").alias("edges")
    shapes = spark.range(3).select("id", edges, F.lit(0.0).alias("xmin"), F.lit(0.0).alias("ymin"))
    spark.range(3).join(shape_areas(shapes, "id"), "id", "left").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_heights_of_features_are_never_sent_whole_to_every_executor(spark, tables, capsys):
    house = square(72.5, 23.5, 0.001)
    data = tables(plots=[plot_row(1, house)], infra_features=[infra_row(1, house, building="yes", height="6")])
    found = building_height_profile(spark, data)
    capsys.readouterr()
    found.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [scheme_id#" in line and "Inner" in line]
    assert joins and not any("Broadcast" in line for line in joins)
    assert found.first()["mean_height_m"] == 6.0


def test_counts_of_plots_are_never_sent_whole_to_every_executor(spark, tmp_path, capsys):
    for name, row in {"plots": "id AS plot_id, 1 AS scheme_id", "counts": "id AS plot_id, 1 AS building_count", "lengths": "id AS plot_id, 9.0D AS road_length_m"}.items():
        spark.range(5).selectExpr(*row.split(", ")).write.parquet(f"{tmp_path}/{name}")
    plots, counts, lengths = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("plots", "counts", "lengths"))
    found = classify(plots, counts, lengths, plots.select("scheme_id").distinct())
    found.explain()
    assert "BroadcastHashJoin [plot_id" not in capsys.readouterr().out
    assert [r.road_anomaly for r in found.collect()] == ["Adequate"] * 5
