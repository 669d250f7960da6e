"""Bounded nearest pair between plot boundaries and roads.

Plot boundary segments, their boxes grown by the search radius, meet road
segments in the cell join; the closest pair of two segments is either a
crossing point (distance 0) or an end of one segment with its projection on
the other, so five candidates per segment pair decide it exactly. Because only
distances strictly below the radius are kept, the bounded search returns the
same answer as a search over all roads. A road polygon is an area: a plot
whose boundary lies inside one is at distance 0 from it.

The per-plot minimum is a plain ``min`` over structs ordered
(distance, road id, p.x, p.y). Each segment pair is evaluated once, in the
cell holding the corner (max xmin, max ymin) of the grown plot box and the
road box, which lies in both boxes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions import geojson as gj
from landspark.functions.predicates import any_part_inside
from landspark.operators.cells import candidate_pairs, guarded
from landspark.operators.overlay import segments_of
from landspark.session import materialize


def _closest_t(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    return F.coalesce(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide((px - x1) * dx + (py - y1) * dy, l2))), F.lit(0.0)
    )


def with_closest_pair(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Add ``out`` = struct(d, px, py, dx, dy): closest points p on segment ``a``, q on ``b``.

    Staged in a few projections so each stays small enough for code generation.
    """
    A, B = F.col(a), F.col(b)
    df = df.withColumns(
        {
            "_den": (A.x2 - A.x1) * (B.y2 - B.y1) - (A.y2 - A.y1) * (B.x2 - B.x1),
            "_tn": (B.x1 - A.x1) * (B.y2 - B.y1) - (B.y1 - A.y1) * (B.x2 - B.x1),
            "_un": (B.x1 - A.x1) * (A.y2 - A.y1) - (B.y1 - A.y1) * (A.x2 - A.x1),
            "_t1": _closest_t(A.x1, A.y1, B.x1, B.y1, B.x2, B.y2),
            "_t2": _closest_t(A.x2, A.y2, B.x1, B.y1, B.x2, B.y2),
            "_t3": _closest_t(B.x1, B.y1, A.x1, A.y1, A.x2, A.y2),
            "_t4": _closest_t(B.x2, B.y2, A.x1, A.y1, A.x2, A.y2),
        }
    )
    t = F.try_divide(F.col("_tn"), F.col("_den"))
    u = F.try_divide(F.col("_un"), F.col("_den"))
    df = df.withColumns({"_t": t, "_u": u})
    crosses = F.coalesce(
        (F.col("_den") != 0) & (F.col("_t") >= 0) & (F.col("_t") <= 1) & (F.col("_u") >= 0) & (F.col("_u") <= 1),
        F.lit(False),
    )
    ix = A.x1 + F.col("_t") * (A.x2 - A.x1)
    iy = A.y1 + F.col("_t") * (A.y2 - A.y1)

    def on(seg, tcol):
        return seg.x1 + F.col(tcol) * (seg.x2 - seg.x1), seg.y1 + F.col(tcol) * (seg.y2 - seg.y1)

    q1 = on(B, "_t1")
    q2 = on(B, "_t2")
    p3 = on(A, "_t3")
    p4 = on(A, "_t4")
    df = df.withColumns(
        {
            "_c0": F.when(crosses, _cand(ix, iy, ix, iy)),
            "_c1": _cand(A.x1, A.y1, q1[0], q1[1]),
            "_c2": _cand(A.x2, A.y2, q2[0], q2[1]),
            "_c3": _cand(p3[0], p3[1], B.x1, B.y1),
            "_c4": _cand(p4[0], p4[1], B.x2, B.y2),
        }
    )
    df = df.withColumn(out, F.coalesce(F.col("_c0"), F.least("_c1", "_c2", "_c3", "_c4")))
    return df.drop("_den", "_tn", "_un", "_t1", "_t2", "_t3", "_t4", "_t", "_u", "_c0", "_c1", "_c2", "_c3", "_c4")


def _cand(px, py, qx, qy) -> Column:
    return F.struct(
        F.hypot(qx - px, qy - py).alias("d"), px.alias("px"), py.alias("py"), (qx - px).alias("dx"), (qy - py).alias("dy")
    )


def nearest_roads(plot_shapes: DataFrame, road_shapes: DataFrame, radius: float, params: Params = DEFAULT) -> DataFrame:
    """Per plot with a road of its scheme closer than ``radius``: distance_m, dx, dy, road_feature_id.

    dx, dy is the vector from the plot boundary point to the road point.
    """
    psegs = segments_of(plot_shapes, "plot_id", ["scheme_id"]).select("plot_id", "scheme_id", "seg", "xmin", "ymin", "xmax", "ymax")
    rsegs = segments_of(road_shapes, "feature_id", ["scheme_id"]).select("feature_id", "scheme_id", "seg", "xmin", "ymin", "xmax", "ymax")
    cell = max(params.cell_m, 2.0 * radius)
    c = candidate_pairs(psegs, rsegs, ["scheme_id"], cell, grow=radius)
    c = with_closest_pair(c, "l_seg", "r_seg", "cp").select(
        "scheme_id", F.col("l_plot_id").alias("plot_id"), F.col("r_feature_id").alias("road_id"), "cp"
    )
    # pairs at or beyond the radius become NULL, which min() skips; a filter here would be
    # pushed into the join condition and evaluated on every pair sharing a cell
    seg_hits = c.select(
        "plot_id", "scheme_id",
        F.when(
            F.col("cp.d") < radius,
            F.struct(F.col("cp.d").alias("d"), F.col("road_id").alias("road_id"), F.col("cp.px").alias("px"),
                     F.col("cp.py").alias("py"), F.col("cp.dx").alias("dx"), F.col("cp.dy").alias("dy")),
        ).alias("m"),
    )
    # a plot boundary wholly inside a road area: distance 0 at the boundary point of smallest x
    polys = road_shapes.where(F.col("geom_type").isin(*gj.POLYGONAL)).select(
        "feature_id", "scheme_id", "edges", "xmin", "ymin", "xmax", "ymax"
    )
    pl = plot_shapes.select("plot_id", "scheme_id", "edges", "xmin", "ymin", "xmax", "ymax")
    pc = candidate_pairs(pl, polys, ["scheme_id"], cell, left_id="plot_id", right_id="feature_id")
    inside = pc.where(guarded(any_part_inside(F.col("l_edges"), F.col("r_edges"))))
    low = F.array_min(F.transform(F.col("l_edges"), lambda e: F.struct(e.x1.alias("x"), e.y1.alias("y"))))
    area_hits = inside.select(
        F.col("l_plot_id").alias("plot_id"), "scheme_id",
        F.struct(F.lit(0.0).alias("d"), F.col("r_feature_id").alias("road_id"), low.x.alias("px"), low.y.alias("py"),
                 F.lit(0.0).alias("dx"), F.lit(0.0).alias("dy")).alias("m"),
    )
    best = seg_hits.unionByName(area_hits).groupBy("plot_id", "scheme_id").agg(F.min("m").alias("m"))
    return best.where(F.col("m").isNotNull()).select(
        "plot_id", "scheme_id",
        F.col("m.d").alias("distance_m"), F.col("m.dx").alias("dx"), F.col("m.dy").alias("dy"),
        F.col("m.road_id").alias("road_feature_id"),
    )


#: Steps of the road tree: a cell holds 8 x 8 cells of the step below it, so six steps reach from a city block to a continent.
TREE_STEPS = 6
TREE_BITS = 3
CORNERS = ("xmin", "ymin", "xmax", "ymax")


def _gap(a: str, b: str) -> Column:
    """Distance between two boxes, 0 where they meet; never more than that of the shapes in them."""
    A, B = F.col(a), F.col(b)
    dx = F.greatest(F.lit(0.0), A.xmin - B.xmax, B.xmin - A.xmax)
    return F.hypot(dx, F.greatest(F.lit(0.0), A.ymin - B.ymax, B.ymin - A.ymax))


def _tree_step(cells: DataFrame, step: int) -> DataFrame:
    """The cells of a step with roads, listed (at most 64) at the cell above them; those of the top step at their scheme."""
    at = lambda c: F.shiftright(c, step * TREE_BITS)
    box = F.struct(*[(F.min if c.endswith("min") else F.max)(c).alias(c) for c in CORNERS])
    level = cells.groupBy("scheme_id", at("cx").alias("cx"), at("cy").alias("cy")).agg(box.alias("box"), F.min("point").alias("point"))
    above = (lambda c: F.lit(0).cast("long")) if step == TREE_STEPS - 1 else (lambda c: F.shiftright(c, TREE_BITS))
    return level.groupBy("scheme_id", above("cx").alias("px"), above("cy").alias("py")).agg(
        F.collect_list(F.struct("cx", "cy", "box", "point")).alias("below")
    )


def nearest_road_anywhere(plot_shapes: DataFrame, road_shapes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``plot_id, scheme_id, distance_m`` from each plot's boundary to the nearest road line of its scheme, however far.

    Roads lie in a tree of cells. Going down from the top, every plot keeps only the cells that can hold its
    nearest road: those whose box is no farther than the nearest of the road points known so far. What is left at
    the bottom, a few cells around the nearest road, is measured exactly.
    """
    pieces = segments_of(road_shapes, "feature_id", ["scheme_id"], params.cell_m)
    cell = lambda lo, hi: F.floor((F.col(lo) + F.col(hi)) / (2 * params.cell_m)).cast("long")
    pieces = materialize(pieces.select("scheme_id", "seg", *CORNERS, cell("xmin", "xmax").alias("cx"), cell("ymin", "ymax").alias("cy")))
    corners = [(F.min if c.endswith("min") else F.max)(c).alias(c) for c in CORNERS]
    point = F.min(F.struct(F.col("seg.x1").alias("x"), F.col("seg.y1").alias("y"))).alias("point")
    cells = materialize(pieces.groupBy("scheme_id", "cx", "cy").agg(*corners, point))

    start = F.struct(F.col("edges")[0]["x1"].alias("x"), F.col("edges")[0]["y1"].alias("y")).alias("start")
    root = [F.lit(0).cast("long").alias(c) for c in ("px", "py")]
    near = plot_shapes.select("plot_id", "scheme_id", F.struct(*CORNERS).alias("plot_box"), start, *root)
    for step in reversed(range(TREE_STEPS)):
        near = near.join(_tree_step(cells, step), ["scheme_id", "px", "py"])
        near = near.select("plot_id", "scheme_id", "plot_box", "start", F.inline("below"))
        reach = F.hypot(F.col("point.x") - F.col("start.x"), F.col("point.y") - F.col("start.y"))
        near = near.withColumn("reach", F.min(reach).over(Window.partitionBy("plot_id", "scheme_id")))
        near = near.where(_gap("plot_box", "box") <= F.col("reach") + params.touch_eps_m)
        near = near.select("plot_id", "scheme_id", "plot_box", "start", "reach", F.col("cx").alias("px"), F.col("cy").alias("py"))
    roads = pieces.select("scheme_id", F.col("cx").alias("px"), F.col("cy").alias("py"), F.col("seg").alias("road"), F.struct(*CORNERS).alias("box"))
    near = near.join(roads.hint("merge"), ["scheme_id", "px", "py"]).where(_gap("plot_box", "box") <= F.col("reach") + params.touch_eps_m)
    sides = plot_shapes.select("plot_id", "scheme_id", "edges")
    pairs = near.select("plot_id", "scheme_id", "road").join(sides.hint("merge"), ["plot_id", "scheme_id"])
    pairs = pairs.select("plot_id", "scheme_id", "road", F.explode("edges").alias("side"))
    pairs = with_closest_pair(pairs, "side", "road", "cp")
    return pairs.groupBy("plot_id", "scheme_id").agg(F.min("cp.d").alias("distance_m"))
