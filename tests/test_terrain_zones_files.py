"""Terrain on plots, schemes in other UTM zones, runs from plan files, and what lies on a plot by class."""

import json
import math

import pytest

from small_tables import INFRA_SCHEMA, PLOTS_SCHEMA, T0, infra_row, plot_row, square
from landspark.config import Params
from landspark.operators.cells import explode_cells
from landspark.operators.measure import plot_measures
from landspark.operators.overlay import segments_of
from landspark.plans import elevation, enrichment
from landspark.plans.files import FileRun, read_plans
from landspark.plans.zones import ZonedSchemes
from landspark.sources.tables import usable_plots

S = 0.001  # plot side in degrees (about 100 m, 3.6 pixels)
COL, ROW = 261_000, 84_600  # the pixel with its lower-left corner at 72.5, 23.5
TILES = "tile_id long, source string, acquired_at timestamp, col0 int, row0 int, ncols int, nrows int, nodata double"
PIXELS = "tile_id long, col int, row int, elevation float"


def line(*points):
    return json.dumps({"type": "LineString", "coordinates": [list(p) for p in points]})


def plane(spark):
    """A tile around 72.5, 23.5 whose ground rises 3 m a pixel to the east and 4 m to the north."""
    cells = [(1, COL + c, ROW + r, float(3 * c + 4 * r)) for c in range(-3, 10) for r in range(-3, 10)]
    tiles = spark.createDataFrame([(1, "base", T0, COL - 3, ROW - 3, 13, 13, -32767.0)], TILES)
    return tiles, spark.createDataFrame(cells, PIXELS)


def test_terrain_under_a_square_plot(spark, tables):
    x, y = 72.5 + 0.3 / 3600, 23.5 + 0.6 / 3600
    folder = tables(plots=[plot_row(1, square(x, y, S)), plot_row(2, None)])
    for name, df in zip(("dem_tiles", "dem_pixels"), plane(spark)):
        df.write.parquet(f"{folder}/{name}.parquet")
    share = lambda start, i: max(0.0, min(start + 3.6, i + 1) - max(start, i))
    want = {(COL + c, ROW + r): share(0.3, c) * share(0.6, r) for c in range(5) for r in range(5) if share(0.3, c) * share(0.6, r) > 0}
    got = {(p.col, p.row): p.coverage for p in elevation.plot_pixel_coverage(spark, folder).collect()}
    assert got == pytest.approx(want, abs=1e-6)
    height = {(c, r): 3 * (c - COL) + 4 * (r - ROW) for c, r in want}
    mean = sum(w * height[p] for p, w in want.items()) / sum(want.values())
    zonal = {p.plot_id: (p.elev_mean, p.elev_range) for p in elevation.zonal_elevation(spark, folder).collect()}
    assert zonal == {1: (pytest.approx(mean, abs=0.006), max(height.values()) - min(height.values())), 2: (0.0, 0.0)}
    step = 6378137 * math.pi / 648000
    slope = lambda r: math.degrees(math.atan(math.hypot(3 / (step * math.cos(math.radians((r + 0.5) / 3600))), 4 / step)))
    steep = {p.plot_id: (p.mean_slope_deg, p.max_slope_deg) for p in elevation.plot_terrain_slope(spark, folder).collect()}
    assert steep[1][0] == pytest.approx(sum(w * slope(r) for (_, r), w in want.items()) / sum(want.values()), rel=1e-6)
    assert steep[1][1] == pytest.approx(max(slope(r) for _, r in want), rel=1e-9) and steep[2] == (None, None)


def test_roads_by_class_and_building_heights(spark, tables):
    across = line((72.4, 23.5005), (72.6, 23.5005))
    heights = [" 8 ", "-1", "3 m", None]
    folder = tables(
        plots=[plot_row(1, square(72.5, 23.5, S)), plot_row(2, None)],
        infra_features=[infra_row(i, across, highway=h) for i, h in enumerate(("Track ", "track", "path"))]
        + [infra_row(10 + i, square(72.5002, 23.5002, 0.0001), building="yes", height=h) for i, h in enumerate(heights)],
    )
    roads = {r.road_class: (r.n_roads, r.road_length_m) for r in enrichment.road_access_by_class(spark, folder).collect()}
    width = roads["path"][1]
    assert width == pytest.approx(102.3, rel=0.02) and roads == {"path": (1, width), "track": (2, pytest.approx(2 * width))}
    profile = {r.plot_id: tuple(r)[1:] for r in enrichment.building_height_profile(spark, folder).collect()}
    assert profile == {1: (4, 2, 3.5), 2: (0, 0, None)}


def test_each_scheme_is_measured_in_its_own_zone(spark, tmp_path):
    corners = {1: (72.5, 23.5), 2: (-60.3, -33.2), 3: (72.5, 23.5), 4: (10.0, 50.0)}  # 3 has a recorded code, of the next zone
    plots = spark.createDataFrame([plot_row(i, square(*at, S), scheme=i) for i, at in corners.items()] + [plot_row(5, None, scheme=5)], PLOTS_SCHEMA)
    roads = [infra_row(i, line((x - S, y + S / 2), (x + 2 * S, y + S / 2)), scheme=i, highway="path") for i, (x, y) in corners.items() if i < 4]
    schemes = spark.createDataFrame([(1, None), (2, 4326), (3, 32642)], "scheme_id long, epsg int")
    zoned = ZonedSchemes(schemes, plots, spark.createDataFrame(roads, INFRA_SCHEMA))
    got = {r.plot_id: r for r in zoned.rows().collect()}
    assert {i: r.epsg_used for i, r in got.items()} == {1: 32643, 2: 32720, 3: 32642, 4: 32632, 5: None}
    for i, meridian in {1: 75.0, 2: -63.0, 3: 69.0, 4: 9.0}.items():
        direct = plot_measures(usable_plots(plots.where(f"plot_id = {i}")), ["plot_id"], Params(utm_lon0=meridian)).first()
        assert got[i].area_sqm == pytest.approx(direct.area_sqm, rel=1e-9)
    assert got[2].road_length_m == pytest.approx(math.radians(S) * 6378137 * math.cos(math.radians(33.2)), rel=0.01)
    assert (got[4].plot_status, got[5].plot_status, got[5].area_sqm, got[5].shift_dx) == ("Unknown", "Unknown", None, 0.0)
    zoned.write_layer(f"{tmp_path}/layer")
    layer = {f["properties"]["plot_id"]: f["geometry"] for f in (json.loads(r.value) for r in spark.read.text(f"{tmp_path}/layer").collect())}
    moved = {i: layer[i]["coordinates"][0][0] for i in corners}
    assert moved == {i: pytest.approx(list(at), abs=5e-4) for i, at in corners.items()} and layer[5] is None


def test_a_rerun_replaces_the_outputs_of_its_files_only(spark, tmp_path):
    for name, x in {"a": 72.5, "b": 72.5 + S}.items():
        features = [{"type": "Feature", "properties": {"plot_id": p}, "geometry": json.loads(square(x, 23.5 + p * S, S))} for p in (1, 2, 2)]
        (tmp_path / f"{name}.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}))
    infra = spark.createDataFrame([infra_row(1, square(72.5003, 23.5 + S * 1.3, 0.0002), building="yes")], INFRA_SCHEMA)

    def written(files):
        FileRun(read_plans(spark, f"{tmp_path}/{files}.geojson", 1), infra, *plane(spark)).write_all(f"{tmp_path}/out")
        rows = spark.read.text(f"{tmp_path}/out/elevation_layer").collect()
        return sorted((r.file_name[-9:], p["plot_id"], p["scheme_id"], p["plot_status"]) for r in rows for p in [json.loads(r.value)["properties"]])

    want = [("a.geojson", 1, 1, "Built"), ("a.geojson", 2, 1, "Vacant"), ("b.geojson", 1, 1, "Vacant"), ("b.geojson", 2, 1, "Vacant")]
    assert written("*") == want and written("a") == want
    assert spark.read.parquet(f"{tmp_path}/out/alignment_report").count() == 2
    assert spark.read.text(f"{tmp_path}/out/building_map_layer").count() == 2


def test_files_of_a_scheme_share_its_features(spark):
    at = {"a": [(72.5, 23.5)], "b": [(72.51, 23.5)], "c": [(72.52, 23.5), (72.52, 23.51)], "d": [(72.53, 23.5)]}  # of c, a road passes between the plots
    plans = [(f, i, 1, None, square(x, y, S)) for f, plots in at.items() for i, (x, y) in enumerate(plots)]
    plans = spark.createDataFrame(plans, "file_name string, plot_id long, scheme_id long, crs string, geometry string")
    infra = [infra_row(i, square(x + S / 4, 23.5 + S / 4, S / 4), building="yes") for i, x in enumerate((72.5, 72.51))]
    infra += [infra_row(5, line((72.5201, 23.505), (72.5203, 23.505)), highway="path"), infra_row(6, line((72.5, 23.5002), (72.5004, 23.5002)), highway="path")]
    run = FileRun(plans, spark.createDataFrame(infra, INFRA_SCHEMA), *plane(spark))
    buildings, roads, _ = run.features
    assert (buildings.count(), roads.count()) == (2, 1)  # not all of them for each file
    status = {(r.file_name, r.plot_id): r.plot_status for r in run.named(run.rows()).collect()}
    assert status == {("a", 0): "Built", ("b", 0): "Built", ("c", 0): "Vacant", ("c", 1): "Vacant", ("d", 0): "Vacant"}
    report = {r.file_name: r.status for r in run.named(run.alignment.report()).collect()}
    assert report == {"a": "validated", "b": "skipped", "c": "failed", "d": "skipped"}


def test_a_long_segment_reaches_few_cells_beside_its_own(spark):
    ends = "array(named_struct('x1', 10.0D, 'y1', -5.0D, 'x2', 5010.0D, 'y2', 4995.0D))"
    pieces = segments_of(spark.sql(f"SELECT 1 AS id, {ends} AS edges"), "id", [])
    found = sorted(tuple(r.seg) for r in pieces.collect())
    assert found[0][:2] == (10.0, -5.0) and found[-1][2:] == (5010.0, 4995.0)
    assert all(a[2:] == b[:2] for a, b in zip(found, found[1:]))  # no gaps
    assert explode_cells(pieces, 120.0).count() <= 4 * len(found) < 200  # its whole box covers 1,764 cells
