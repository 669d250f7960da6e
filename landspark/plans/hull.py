"""Scheme hull and the hull-restricted selection of fetched map features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.functions import geojson as gj
from landspark.functions.predicates import polygon_intersects
from landspark.operators.edges import vertex_rows
from landspark.operators.hull import group_hulls, hull_edges
from landspark.sources.tables import computed_once, read_table, scheme_features, usable_plots

KINDS = ("buildings", "roads", "all")
# Tolerance in degrees for boundary contact with the hull.
HULL_EPS_DEG = 1e-12


def hull_vertices(plots: DataFrame) -> DataFrame:
    return hull_of_usable(usable_plots(plots, oriented=False))


def hull_of_usable(usable: DataFrame) -> DataFrame:
    """Hull corners per scheme from already parsed usable plots (``scheme_id``, ``parts``)."""
    v = vertex_rows(usable, ["scheme_id"])
    return group_hulls(v.select("scheme_id", "lon", "lat"))


def scheme_hull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corners of the lon/lat convex hull of every scheme's plot positions."""
    return hull_vertices(read_table(spark, data_dir, "plots"))


def lonlat_feature_edges(features: DataFrame) -> DataFrame:
    """Feature rows with their lon/lat edge array (a point is one zero-length edge)."""
    def seg(a, b):
        return F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2"))

    rings = F.flatten(F.col("parts"))
    edges = F.flatten(
        F.transform(
            rings,
            lambda r: F.when(F.size(r) == 1, F.array(seg(r[0], r[0]))).otherwise(
                F.transform(F.sequence(F.lit(1), F.size(r) - 1), lambda i: seg(r[i - 1], r[i]))
            ),
        )
    )
    return computed_once(features, "edges", F.filter(edges, lambda e: e.isNotNull()))


def features_touching_hull(features: DataFrame, hulls: DataFrame) -> DataFrame:
    """Features (with ``parts``) that meet their scheme's hull, boundary contact included.

    The hull side is one small row per scheme, which is sent to the features and never the other way round.
    """
    fe = lonlat_feature_edges(features).where(F.size("edges") > 0)
    j = fe.join(F.broadcast(hull_edges(hulls)), "scheme_id")
    is_poly = F.col("geom_type").isin(*gj.POLYGONAL)
    hit = polygon_intersects(F.col("hull_edges"), F.col("edges"), is_poly, HULL_EPS_DEG)
    hit_line = F.exists(F.col("hull_edges"), lambda a: F.exists(F.col("edges"), lambda b: _meet(a, b)))
    return j.where(F.when(F.col("hull_is_area"), hit).otherwise(hit_line)).drop("edges", "hull_edges", "hull_is_area")


def _meet(a, b):
    from landspark.functions.predicates import segments_meet

    return segments_meet(a, b, HULL_EPS_DEG)


def kind_filter(kind: str):
    if kind not in KINDS:
        raise ValueError(f"unknown infrastructure kind {kind!r}; expected one of {', '.join(KINDS)}")
    b = F.col("building").isNotNull()
    h = F.col("highway").isNotNull()
    if kind == "buildings":
        return b & F.col("geom_type").isin(*gj.POLYGONAL)
    if kind == "roads":
        return h & F.col("geom_type").isin(*gj.LINEAR)
    return b | h


def infra_by_kind_frame(plots: DataFrame, infra: DataFrame, kind: str = "all") -> DataFrame:
    cond = kind_filter(kind)
    f = scheme_features(infra).where(cond)
    return features_touching_hull(f, hull_vertices(plots))


def infra_by_kind(spark: SparkSession, data_dir: str, kind: str = "all") -> DataFrame:
    """A scheme's latest features of ``kind`` ('buildings', 'roads', 'all') that meet its hull."""
    kind_filter(kind)
    f = infra_by_kind_frame(read_table(spark, data_dir, "plots"), read_table(spark, data_dir, "infra_features"), kind)
    return f.select("scheme_id", "feature_id", "geom_type")
