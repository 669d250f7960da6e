"""Cut shapes against a raster, sampled lines, and the sizes of the whole."""

import json
import math

import numpy as np
import pytest
from landspark.plans import tiles
from small_tables import infra_row, plot_row, square


def test_layers_of_a_table(spark, tables, tmp_path):
    way = json.dumps({"type": "LineString", "coordinates": [[72.5, 23.5], [73.1, 23.9], [72.6, 23.4]]})
    d = tables(
        plots=[plot_row(1, square(72.5, 23.5, 0.2)), plot_row(2, None), plot_row(3, square(72.51, 23.5, 0.0005), scheme=2)],
        infra_features=[
            infra_row(1, way, highway="primary"), infra_row(2, square(72.5, 23.5, 0.001), highway="pedestrian", building="yes"),
            infra_row(3, json.dumps({"type": "Point", "coordinates": [72.5, 23.5]}), highway="bus_stop"), infra_row(4, None, building="yes"),
        ],
    )
    rows = tiles.vector_tile_layers(spark, d).collect()
    assert {(r.layer, r.id) for r in rows} == {("plots", 1), ("plots", 3), ("roads", 1), ("roads", 2), ("roads", 3), ("buildings", 2)}
    assert len({(r.z, r.tx, r.ty, r.layer, r.scheme_id, r.id) for r in rows}) == len(rows)
    place = lambda lon, lat, n: ((lon + 180) / 360 * n, (1 - math.log(math.tan(math.radians(lat)) + 1 / math.cos(math.radians(lat))) / math.pi) / 2 * n)
    for z in range(12, 17):
        n = 2**z
        sizes = lambda layer, i: sum(r.size for r in rows if (r.z, r.layer, r.id) == (z, layer, i))
        (x0, y1), (x1, y0) = place(72.5, 23.5, n), place(72.7, 23.7, n)
        assert sizes("plots", 1) == pytest.approx((x1 - x0) * (y1 - y0))
        path = [place(*p, n) for p in json.loads(way)["coordinates"]]
        assert sizes("roads", 1) == pytest.approx(sum(map(math.dist, path, path[1:])))
        stop = [r for r in rows if (r.z, r.id) == (z, 3) and r.layer == "roads"]
        assert [(r.tx, r.ty, r.size) for r in stop] == [(int(x0), int(y1), 0.0)]
    tiles.write_vector_tiles(spark, d, f"{tmp_path}/tiles")
    written = spark.read.parquet(f"{tmp_path}/tiles")
    assert written.count() == len(rows)
    assert {r.plot_status for r in written.where("layer = 'plots'").collect()} == {"Built", "Unknown"}
    back = [json.loads(r.geometry) for r in written.where("z = 16 and layer = 'plots' and id = 1").collect()]
    points = np.array([p for g in back for part in g["coordinates"] for r in part for p in r])
    assert points.min(axis=0) == pytest.approx([72.5, 23.5]) and points.max(axis=0) == pytest.approx([72.7, 23.7])
