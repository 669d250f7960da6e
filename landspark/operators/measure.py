"""Planar and spherical measures over edge rows: area, perimeter, centroid, extent.

Rings arrive oriented (outer counter-clockwise, holes clockwise), so the signed
shoelace sum over all edges of a feature is already "outer minus holes".
Sums are taken relative to a per-feature anchor so that the cross products stay
small compared with UTM coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.operators.edges import edge_rows, projected_edges


def _local(pe: DataFrame) -> DataFrame:
    return pe.withColumns(
        {
            "u1": F.col("x1") - F.col("ax"),
            "v1": F.col("y1") - F.col("ay"),
            "u2": F.col("x2") - F.col("ax"),
            "v2": F.col("y2") - F.col("ay"),
        }
    ).withColumn("cr", F.col("u1") * F.col("v2") - F.col("u2") * F.col("v1"))


def feature_measures(pedges: DataFrame, key: list[str]) -> DataFrame:
    """Per feature from projected edges: ``area_sqm, perimeter_m, n_rings, cx, cy``.

    cx, cy is the area-weighted centroid (NULL for zero area).
    """
    loc = _local(pedges)
    agg = loc.groupBy(*key).agg(
        (F.sum("cr") / 2.0).alias("area_sqm"),
        F.sum(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))).alias("perimeter_m"),
        F.sum(F.when(F.col("k") == 0, 1).otherwise(0)).cast("int").alias("n_rings"),
        F.sum((F.col("u1") + F.col("u2")) * F.col("cr")).alias("_mx"),
        F.sum((F.col("v1") + F.col("v2")) * F.col("cr")).alias("_my"),
        F.first("ax").alias("_ax"),
        F.first("ay").alias("_ay"),
    )
    six_a = F.col("area_sqm") * 6.0
    return agg.select(
        *key,
        "area_sqm",
        "perimeter_m",
        "n_rings",
        F.when(F.col("area_sqm") != 0, F.col("_ax") + F.col("_mx") / six_a).alias("cx"),
        F.when(F.col("area_sqm") != 0, F.col("_ay") + F.col("_my") / six_a).alias("cy"),
    )


def shape_areas(sh: DataFrame, key: str) -> DataFrame:
    """``key, area_sqm`` of oriented edge arrays with boxes; a shift changes neither, so stored shapes serve moved plots.

    There is a row for every shape, so a join must not send them whole to every executor.
    """

    def cross(e):
        x, y = F.col("xmin"), F.col("ymin")
        return (e["x1"] - x) * (e["y2"] - y) - (e["x2"] - x) * (e["y1"] - y)

    return sh.select(key, (F.aggregate("edges", F.lit(0.0), lambda a, e: a + cross(e)) / 2).alias("area_sqm")).hint("merge")


def plot_measures(plots: DataFrame, key: list[str], params: Params = DEFAULT) -> DataFrame:
    """Project usable plot geometry and measure it in one pass over its edges."""
    return feature_measures(projected_edges(plots, key, params=params), key)


def line_lengths(features: DataFrame, key: list[str], params: Params = DEFAULT) -> DataFrame:
    """Planar UTM length of each feature (sum of segment lengths)."""
    pe = projected_edges(features, key, params=params)
    return pe.groupBy(*key).agg(
        F.sum(F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))).alias("length_m")
    )


def geodesic_areas(features: DataFrame, key: list[str], params: Params = DEFAULT) -> DataFrame:
    """Spherical polygon area (Chamberlain and Duquette 2007) on a sphere of radius R.

    Per ring |sum (lon2 - lon1) (2 + sin lat1 + sin lat2)| R^2 / 2 in radians;
    outer rings minus holes, parts summed.
    """
    e = edge_rows(features, key)
    term = (F.radians(F.col("lon2")) - F.radians(F.col("lon1"))) * (
        F.lit(2.0) + F.sin(F.radians(F.col("lat1"))) + F.sin(F.radians(F.col("lat2")))
    )
    rings = e.groupBy(*key, "part", "ring").agg(F.sum(term).alias("_s"))
    r2 = params.geodesic_radius_m**2 / 2.0
    signed = F.when(F.col("ring") == 0, F.abs("_s")).otherwise(-F.abs("_s")) * F.lit(r2)
    return rings.groupBy(*key).agg(F.sum(signed).alias("geodesic_area_sqm"))


def lonlat_extent(features: DataFrame, key: list[str]) -> DataFrame:
    """min/max lon/lat over all positions, per ``key``."""
    e = features.select(
        *key,
        F.explode(F.flatten(F.flatten("parts"))).alias("_p"),
    )
    return e.groupBy(*key).agg(
        F.min(F.col("_p")[0]).alias("min_lon"),
        F.min(F.col("_p")[1]).alias("min_lat"),
        F.max(F.col("_p")[0]).alias("max_lon"),
        F.max(F.col("_p")[1]).alias("max_lat"),
    )


def with_centre(df: DataFrame) -> DataFrame:
    """Add bounding-box centre columns ``center_lon, center_lat``."""
    return df.withColumns(
        {
            "center_lon": F.col("min_lon") + (F.col("max_lon") - F.col("min_lon")) / 2.0,
            "center_lat": F.col("min_lat") + (F.col("max_lat") - F.col("min_lat")) / 2.0,
        }
    )
