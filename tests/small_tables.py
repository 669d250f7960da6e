"""Schemas and builders of small parcel tables for tests."""

import json
from datetime import datetime

PLOTS_SCHEMA = (
    "plot_id long, scheme_id long, fp_no string, owner string, land_use string, "
    "declared_area_sqm double, crs string, geometry string, surveyed_at timestamp"
)
INFRA_SCHEMA = (
    "feature_id long, scheme_id long, osm_type string, building string, highway string, "
    "height string, name string, geometry string, fetched_at timestamp"
)
UPLOADS_SCHEMA = "file_name string, line_no int, landed_at timestamp, body string"
T0 = datetime(2024, 1, 1)


def square(x0: float, y0: float, side: float, hole: tuple | None = None) -> str:
    """GeoJSON Polygon text of an axis-aligned square in degrees, optionally with a square hole."""
    ring = [[x0, y0], [x0 + side, y0], [x0 + side, y0 + side], [x0, y0 + side], [x0, y0]]
    rings = [ring]
    if hole:
        hx, hy, hs = hole
        rings.append([[hx, hy], [hx, hy + hs], [hx + hs, hy + hs], [hx + hs, hy], [hx, hy]])
    return json.dumps({"type": "Polygon", "coordinates": rings})


def plot_row(pid: int, geometry: str | None, scheme: int = 1, crs: str | None = None, **kw):
    return (pid, scheme, kw.get("fp_no"), kw.get("owner"), kw.get("land_use"), kw.get("declared"), crs, geometry, T0)


def infra_row(fid: int, geometry: str | None, scheme: int = 1, building=None, highway=None, height=None, fetched=T0):
    return (fid, scheme, "way", building, highway, height, None, geometry, fetched)
