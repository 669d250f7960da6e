"""Stretches of plot boundaries along roads.

The points of a segment within a distance of another segment form one stretch, since the places
that near a segment are a convex shape: a strip with a round cap at each end. The stretches that
several roads leave on a boundary segment are merged, so each counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions import geojson as gj
from landspark.functions.predicates import crossing_place, point_in_polygon
from landspark.operators.cells import candidate_pairs
from landspark.operators.overlay import segments_of


def _between(start: Column, slope: Column, low: Column, high: Column) -> tuple[Column, Column]:
    """From where to where along a segment a value that starts at ``start`` and grows by ``slope`` lies between two bounds."""
    one, two = F.try_divide(low - start, slope), F.try_divide(high - start, slope)
    always = (slope == 0) & (start >= low) & (start <= high)
    return (
        F.when(always, F.lit(0.0)).when(slope != 0, F.least(one, two)).otherwise(2.0),
        F.when(always, F.lit(1.0)).when(slope != 0, F.greatest(one, two)).otherwise(-1.0),
    )


def with_near_stretch(df: DataFrame, seg: str, other: str, distance: float, out: str) -> DataFrame:
    """Add an array ``out`` with the part ``low, high`` (0 to 1) of segment ``seg`` within ``distance`` of segment ``other``, or with nothing."""
    s, o = F.col(seg), F.col(other)
    df = df.withColumns({"_dx": s.x2 - s.x1, "_dy": s.y2 - s.y1, "_ux": o.x2 - o.x1, "_uy": o.y2 - o.y1})
    dx, dy, ux, uy = (F.col(c) for c in ("_dx", "_dy", "_ux", "_uy"))
    whole, wide = dx * dx + dy * dy, ux * ux + uy * uy

    def cap(x: Column, y: Column) -> tuple[Column, Column]:
        px, py = s.x1 - x, s.y1 - y
        half = px * dx + py * dy
        root = half * half - whole * (px * px + py * py - distance**2)
        reach = F.when(root >= 0, F.sqrt(F.greatest(root, F.lit(0.0))))
        return F.try_divide(-half - reach, whole), F.try_divide(-half + reach, whole)

    px, py = s.x1 - o.x1, s.y1 - o.y1
    beside = _between(px * ux + py * uy, dx * ux + dy * uy, F.lit(0.0), wide)
    off = F.sqrt(wide) * distance
    within = _between(px * uy - py * ux, dx * uy - dy * ux, -off, off)
    df = df.withColumns({"_b0": F.greatest(beside[0], within[0]), "_b1": F.least(beside[1], within[1])})
    strip = (F.col("_b0") <= F.col("_b1")) & (wide > 0)
    (a0, a1), (c0, c1) = cap(o.x1, o.y1), cap(o.x2, o.y2)
    df = df.withColumns({"_lo": F.least(a0, c0, F.when(strip, F.col("_b0"))), "_hi": F.greatest(a1, c1, F.when(strip, F.col("_b1")))})
    lo, hi = F.greatest(F.col("_lo"), F.lit(0.0)), F.least(F.col("_hi"), F.lit(1.0))
    found = F.col("_lo").isNotNull() & (lo < hi)
    df = df.withColumn(out, F.when(found, F.array(F.struct(lo.alias("low"), hi.alias("high")))))
    return df.drop("_dx", "_dy", "_ux", "_uy", "_b0", "_b1", "_lo", "_hi")


def stretches_inside(seg: Column, polygon: Column) -> Column:
    """The parts ``low, high`` of a segment that lie inside a polygon's edges."""
    cuts = F.filter(F.transform(polygon, lambda e: crossing_place(seg, e)), lambda t: t.isNotNull())
    places = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), cuts))
    pairs = F.transform(F.array(places), lambda p: F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p)), lambda a, b: F.struct(a.alias("low"), b.alias("high"))))[0]

    def inside(span: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        return point_in_polygon(seg.x1 + middle * (seg.x2 - seg.x1), seg.y1 + middle * (seg.y2 - seg.y1), polygon)

    return F.filter(pairs, inside)


def merged_share(stretches: Column) -> Column:
    """How much of a segment stretches ``low, high`` cover together."""
    start = F.struct(F.lit(0.0).alias("end"), F.lit(0.0).alias("sum"))

    def add(seen: Column, s: Column) -> Column:
        new = F.greatest(s["high"] - F.greatest(s["low"], seen["end"]), F.lit(0.0))
        return F.struct(F.greatest(seen["end"], s["high"]).alias("end"), (seen["sum"] + new).alias("sum"))

    return F.aggregate(F.sort_array(stretches), start, add, lambda seen: seen["sum"])


def road_frontage(borders: DataFrame, road_shapes: DataFrame, distance: float, params: Params = DEFAULT) -> DataFrame:
    """``plot_id, frontage_m``: the length of each plot's border within ``distance`` of a road of its scheme.

    ``borders`` has ``plot_id, scheme_id, edge`` (a number within the plot) and one edge struct in the array ``edges`` per row.
    Roads are lines and areas; equal road segments are compared once. Plots without a road near are left out.
    """
    roads = road_shapes.where(~F.col("geom_type").isin(*gj.PUNCTUAL))
    box = ["xmin", "ymin", "xmax", "ymax"]
    own = segments_of(borders, "plot_id", ["scheme_id", "edge"])
    lines = segments_of(roads, "feature_id", ["scheme_id"]).dropDuplicates(["scheme_id", "seg"]).select("scheme_id", "seg", *box)
    near = candidate_pairs(own, lines, ["scheme_id"], params.cell_m, grow=distance)
    near = with_near_stretch(near, "l_seg", "r_seg", distance, "found").select("l_plot_id", "l_edge", "l_seg", "found")
    areas = roads.where(F.col("geom_type").isin(*gj.POLYGONAL)).select("scheme_id", "feature_id", "edges", *box)
    within = candidate_pairs(own, areas, ["scheme_id"], params.cell_m, right_id="feature_id")
    within = within.select("l_plot_id", "l_edge", "l_seg", stretches_inside(F.col("l_seg"), F.col("r_edges")).alias("found"))
    # pairs that are not near have NULL, which collect_list leaves out; a filter would move into the join and run on every pair of a cell
    found = near.unionByName(within).groupBy("l_plot_id", "l_edge", "l_seg").agg(F.flatten(F.collect_list("found")).alias("found"))
    length = F.hypot(F.col("l_seg.x2") - F.col("l_seg.x1"), F.col("l_seg.y2") - F.col("l_seg.y1"))
    found = found.select(F.col("l_plot_id").alias("plot_id"), (merged_share(F.col("found")) * length).alias("near_m"))
    return found.groupBy("plot_id").agg(F.sum("near_m").alias("frontage_m"))
