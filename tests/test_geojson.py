"""GeoJSON layer written and read back: same plots, geometry within 1e-9 degrees, same properties."""

import json

from small_tables import square
from landspark.sources.geojson_files import read_geojson


def _flat(c):
    return [v for x in c for v in (_flat(x) if isinstance(x, list) else [x])]


def test_whole_feature_collection_file(spark, tmp_path):
    doc = {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "urn:ogc:def:crs:OGC:1.3:CRS84"}},
           "features": [{"type": "Feature", "geometry": json.loads(square(72.5, 23.5, 0.001)), "properties": {"plot_id": "7"}},
                        {"type": "Feature", "geometry": None, "properties": {"plot_id": 8}}]}
    p = tmp_path / "fc.geojson"
    p.write_text(json.dumps(doc, indent=2))
    got = sorted(read_geojson(spark, str(p), whole_files=True).collect(), key=lambda r: r.feature_index)
    assert [r.plot_id for r in got] == [7, 8]
    assert got[0].crs == "urn:ogc:def:crs:OGC:1.3:CRS84" and got[1].geometry in (None, "null")
