"""Fixed parameters of the parcel jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    """Parameters shared by the jobs.

    utm_lon0 is the central meridian of UTM zone 43N, the metric CRS the plans
    are measured in. The alignment search radius and tolerance, and the road
    access thresholds, are those of the scheme workflow.
    """

    utm_lon0: float = 75.0
    utm_k0: float = 0.9996
    utm_false_easting: float = 500000.0
    utm_false_northing: float = 0.0
    search_radius_m: float = 30.0
    tolerance_m: float = 2.5
    min_access_m: float = 5.0
    extra_road_m: float = 50.0
    cell_m: float = 120.0
    touch_eps_m: float = 1e-6
    dem_pixels_per_degree: int = 3600
    geodesic_radius_m: float = 6378137.0


DEFAULT = Params()

# CRS names in source files that mean WGS84 longitude/latitude (compared lower-cased).
WGS84_NAMES = ("epsg:4326", "urn:ogc:def:crs:ogc:1.3:crs84", "crs84")
