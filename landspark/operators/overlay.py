"""Plot overlays with map features: building hits and clipped road lengths.

Plots and features are first reduced to metric edge arrays with bounding
boxes; candidate pairs come from the cell join and are refined exactly with
the predicates of :mod:`landspark.functions.predicates`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions import geojson as gj
from landspark.functions.predicates import polygon_intersects, with_clip
from landspark.operators.cells import candidate_pairs, guarded
from landspark.operators.edges import edge_arrays, projected_edges


def shapes(df: DataFrame, key: str, extra: list[str], params: Params = DEFAULT) -> DataFrame:
    """Edge arrays with boxes: ``key, *extra, edges, xmin, ymin, xmax, ymax``.

    All of ``extra`` belongs to the key: one feature can be fetched for two schemes and is then a shape of each.
    """
    return edge_arrays(projected_edges(df, [key, *extra], params=params), [key, *extra])


def shift_shapes(sh: DataFrame, dx: str, dy: str) -> DataFrame:
    """Translate edge arrays and boxes by per-row metric offsets ``dx``, ``dy``."""
    ddx, ddy = F.col(dx), F.col(dy)
    return sh.withColumns(
        {
            "edges": F.transform(
                "edges",
                lambda e: F.struct(
                    (e.x1 + ddx).alias("x1"), (e.y1 + ddy).alias("y1"), (e.x2 + ddx).alias("x2"), (e.y2 + ddy).alias("y2")
                ),
            ),
            "xmin": F.col("xmin") + ddx,
            "xmax": F.col("xmax") + ddx,
            "ymin": F.col("ymin") + ddy,
            "ymax": F.col("ymax") + ddy,
        }
    )


def segments_of(sh: DataFrame, key: str, extra: list[str], longest: float = DEFAULT.cell_m) -> DataFrame:
    """The segments of an edge-array frame, each with its own box.

    Segments over ``longest`` metres come in equal pieces, whose boxes cover few cells beside those that the
    segment crosses. Lengths of the pieces add up and the nearest piece is as near as the segment.
    """
    s = sh.select(key, *extra, F.inline("edges"))
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    s = s.withColumn("n", F.greatest(F.lit(1), F.ceil(F.greatest(F.abs(dx), F.abs(dy)) / longest).cast("int")))
    s = s.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    at = lambda i: (F.col("x1") + dx * (i / F.col("n")), F.col("y1") + dy * (i / F.col("n")))
    (x1, y1), (x2, y2), last = at(F.col("i")), at(F.col("i") + 1), F.col("i") + 1 == F.col("n")
    ends = {"x1": x1, "y1": y1, "x2": F.when(last, F.col("x2")).otherwise(x2), "y2": F.when(last, F.col("y2")).otherwise(y2)}
    s = s.select(key, *extra, F.struct(*[c.alias(name) for name, c in ends.items()]).alias("seg"))
    return s.withColumns(
        {
            "xmin": F.least(F.col("seg.x1"), F.col("seg.x2")),
            "xmax": F.greatest(F.col("seg.x1"), F.col("seg.x2")),
            "ymin": F.least(F.col("seg.y1"), F.col("seg.y2")),
            "ymax": F.greatest(F.col("seg.y1"), F.col("seg.y2")),
        }
    )


def building_hits(plot_shapes: DataFrame, building_shapes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(plot_id, feature_id, scheme_id) of closed intersections of plots with buildings of their scheme."""
    pl = plot_shapes.select("plot_id", "scheme_id", "edges", "xmin", "ymin", "xmax", "ymax")
    bl = building_shapes.select(
        "feature_id", "scheme_id", F.col("geom_type").isin(*gj.POLYGONAL).alias("is_poly"),
        "edges", "xmin", "ymin", "xmax", "ymax",
    )
    c = candidate_pairs(pl, bl, ["scheme_id"], params.cell_m, left_id="plot_id", right_id="feature_id")
    hit = polygon_intersects(F.col("l_edges"), F.col("r_edges"), F.col("r_is_poly"), params.touch_eps_m)
    return c.where(guarded(hit)).select(F.col("l_plot_id").alias("plot_id"), F.col("r_feature_id").alias("feature_id"), "scheme_id")


def _seg_clip(segs: DataFrame, seg_key: str, polys: DataFrame, poly_key: str, params: Params, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per (segment owner, polygon, segment): lengths inside the polygon, on its boundary, and there running the same way."""
    c = candidate_pairs(segs, polys, ["scheme_id"], params.cell_m, right_id=poly_key)
    c = with_clip(c, "l_seg", "r_edges", params.touch_eps_m, "inside_m", "boundary_m", "along_m")
    return c.select(
        "scheme_id", F.col("l_" + seg_key).alias(seg_key), F.col("r_" + poly_key).alias(poly_key), "inside_m", "boundary_m", "along_m",
        *[F.col("l_" + x).alias(x) for x in extra],
    )


def road_clips(plot_shapes: DataFrame, road_shapes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """(plot_id, feature_id, clip_m) of every road with positive length inside a plot of its scheme.

    Line roads: length inside the closed plot. Polygon roads: perimeter of the
    shared area = road boundary inside the plot, or on its boundary with both areas
    on the same side, + plot boundary strictly inside the road. A road area that
    only touches a plot shares nothing with it. Points add nothing.
    """
    pl = plot_shapes.select("plot_id", "scheme_id", "edges", "xmin", "ymin", "xmax", "ymax")
    rd = road_shapes.where(~F.col("geom_type").isin(*gj.PUNCTUAL))
    rd = rd.withColumn("is_area", F.col("geom_type").isin(*gj.POLYGONAL))
    road_segs = segments_of(rd, "feature_id", ["scheme_id", "is_area"]).select("feature_id", "scheme_id", "is_area", "seg", "xmin", "ymin", "xmax", "ymax")
    on_edge = F.when(F.col("is_area"), F.col("along_m")).otherwise(F.col("boundary_m"))
    a = _seg_clip(road_segs, "feature_id", pl, "plot_id", params, ("is_area",)).select(
        "plot_id", "feature_id", (F.col("inside_m") + on_edge).alias("len_m")
    )
    rpoly = rd.where(F.col("geom_type").isin(*gj.POLYGONAL)).select("feature_id", "scheme_id", "edges", "xmin", "ymin", "xmax", "ymax")
    plot_segs = segments_of(pl, "plot_id", ["scheme_id"]).select("plot_id", "scheme_id", "seg", "xmin", "ymin", "xmax", "ymax")
    b = _seg_clip(plot_segs, "plot_id", rpoly, "feature_id", params).select(
        "plot_id", "feature_id", F.col("inside_m").alias("len_m")
    )
    return (
        a.unionByName(b)
        .groupBy("plot_id", "feature_id")
        .agg(F.sum("len_m").alias("clip_m"))
        .where(F.col("clip_m") > params.touch_eps_m)
    )
