"""GeoJSON documents in many layouts, read in very small parts, give the features that a JSON parser finds."""

import json

import pytest

from landspark.plans.documents import load_plan_documents
from small_tables import square

# Names made up for the test, full of the signs that part JSON.
OWNERS = ['}{"type":"Feature"}', 'a\\"}],[{', "two\nlines\t ", "\\", "नाम 😀 }", "", None, '"features":[{', "\\\\}", " padded "]


@pytest.fixture
def small_parts(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def collection():
    features = []
    for i in range(40):
        properties = {"plot_id": 2**62 + i, "scheme_id": i % 3, "fp_no": str(i), "owner": OWNERS[i % len(OWNERS)], "land_use": None, "more": {"a": [{}]}}
        geometry = json.loads(square(72.5, 23.5, 0.001)) if i % 4 else None
        features.append({"type": "Feature", "properties": properties, "geometry": geometry})
    features[7]["geometry"] = {"type": "Point", "coordinates": [72.5, 23.5]}
    features[9] = dict(reversed(features[9].items()))
    return {"name": "plan }", "crs": {"type": "name", "properties": {"name": "CRS84", "x": {"y": 1}}}, "features": features, "bbox": [1, [2]]}


@pytest.mark.parametrize("layout", [{}, {"indent": 2}, {"separators": (",", ":"), "ensure_ascii": False}])
@pytest.mark.parametrize("tail", ["", " \n"])
def test_any_layout_gives_every_feature_once(spark, tmp_path, small_parts, layout, tail):
    plan = collection()
    (tmp_path / "plan.json").write_text(json.dumps(plan, **layout) + tail, encoding="utf-8")
    (tmp_path / "none.json").write_text('{"type":"FeatureCollection","features":[]}')
    found = sorted(load_plan_documents(spark, str(tmp_path), chunk_bytes=90).collect(), key=lambda r: r.plot_id)
    names = ("plot_id", "scheme_id", "fp_no", "owner", "land_use")
    assert [tuple(r[n] for n in names) for r in found] == [tuple(f["properties"][n] for n in names) for f in plan["features"]]
    assert [r.area_sqm is not None for r in found] == [i % 4 > 0 and i != 7 for i in range(40)]
    assert found[1].area_sqm == pytest.approx(11310, rel=0.01)


@pytest.mark.parametrize("lost", [1, 2, 15, 400, 10**6])
def test_a_cut_document_is_an_error(spark, tmp_path, small_parts, lost):
    text = json.dumps(collection())
    (tmp_path / "plan.json").write_text(text[: max(0, len(text) - lost)])
    with pytest.raises(ValueError, match="plan.json|empty"):
        load_plan_documents(spark, str(tmp_path), chunk_bytes=90)
