"""Exact planar predicates over edge arrays, as Spark higher-order-function expressions.

An edge array is ``ARRAY<STRUCT<x1, y1, x2, y2>>`` holding every segment of a
feature (all rings of all parts; a point is one zero-length segment). Polygon
membership is even-odd over all rings, so a point in a hole is outside.
Closed-set rules (touching counts) live here and nowhere else: two segments
meet when they cross or come within ``eps`` metres of each other.

These expressions are evaluated only inside candidate pairs that a cell join
has already narrowed down, so their per-pair cost (edges x edges at worst)
stays bounded by the size of two features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_counter = [0]


def _lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def held(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def point_seg_dist2(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Squared distance from a point to a closed segment (a zero-length segment is a point)."""
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    t = F.when(l2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x1) * dx + (py - y1) * dy) / l2))).otherwise(
        F.lit(0.0)
    )
    ex = px - (x1 + t * dx)
    ey = py - (y1 + t * dy)
    return ex * ex + ey * ey


def point_near(px: Column, py: Column, e, eps: float) -> Column:
    """The point lies within ``eps`` of segment ``e``; one outside the segment's box is told by its coordinates alone."""
    slack = F.lit(2 * eps)
    boxed = (
        (px >= F.least(e.x1, e.x2) - slack) & (px <= F.greatest(e.x1, e.x2) + slack)
        & (py >= F.least(e.y1, e.y2) - slack) & (py <= F.greatest(e.y1, e.y2) + slack)
    )
    return boxed & (point_seg_dist2(px, py, e.x1, e.y1, e.x2, e.y2) <= F.lit(eps * eps))


def segments_cross(a, b) -> Column:
    """Proper crossing of two segments (each a struct with x1, y1, x2, y2)."""
    o1 = (b.x1 - a.x1) * (a.y2 - a.y1) - (b.y1 - a.y1) * (a.x2 - a.x1)
    o2 = (b.x2 - a.x1) * (a.y2 - a.y1) - (b.y2 - a.y1) * (a.x2 - a.x1)
    o3 = (a.x1 - b.x1) * (b.y2 - b.y1) - (a.y1 - b.y1) * (b.x2 - b.x1)
    o4 = (a.x2 - b.x1) * (b.y2 - b.y1) - (a.y2 - b.y1) * (b.x2 - b.x1)
    return ((o1 * o2) < 0) & ((o3 * o4) < 0)


def segments_meet(a, b, eps: float) -> Column:
    """Closed segments intersect: they cross, or an end lies within ``eps`` of the other segment."""
    slack = F.lit(2 * eps)
    boxes = (
        (F.greatest(a.x1, a.x2) + slack >= F.least(b.x1, b.x2)) & (F.greatest(b.x1, b.x2) + slack >= F.least(a.x1, a.x2))
        & (F.greatest(a.y1, a.y2) + slack >= F.least(b.y1, b.y2)) & (F.greatest(b.y1, b.y2) + slack >= F.least(a.y1, a.y2))
    )
    near = point_near(a.x1, a.y1, b, eps) | point_near(a.x2, a.y2, b, eps) | point_near(b.x1, b.y1, a, eps) | point_near(b.x2, b.y2, a, eps)
    return boxes & (near | segments_cross(a, b))


def point_in_polygon(px: Column, py: Column, edges: Column) -> Column:
    """Even-odd test of a point against all rings of a polygon edge array (interior only)."""
    crossings = F.aggregate(
        edges,
        F.lit(0),
        lambda acc, e: acc
        + F.when(
            ((e.y1 > py) != (e.y2 > py)) & F.coalesce(px < e.x1 + F.try_divide((py - e.y1) * (e.x2 - e.x1), e.y2 - e.y1), F.lit(False)),
            1,
        ).otherwise(0),
    )
    return (crossings % 2) == 1


def on_boundary(px: Column, py: Column, edges: Column, eps: float) -> Column:
    """The point lies within ``eps`` of some edge."""
    return F.exists(edges, lambda e: point_near(px, py, e, eps))


def point_in_closed_polygon(px: Column, py: Column, edges: Column, eps: float) -> Column:
    return point_in_polygon(px, py, edges) | on_boundary(px, py, edges, eps)


def ring_starts(edges: Column) -> Column:
    """The first edge of every ring, line or point of an edge array: those that don't go on from the edge before."""
    return F.filter(
        edges, lambda e, i: ~(F.get(edges, i - 1).x2.eqNullSafe(e.x1) & F.get(edges, i - 1).y2.eqNullSafe(e.y1))
    )


def any_part_inside(edges: Column, poly: Column) -> Column:
    """The start of some ring, line or point of ``edges`` lies inside the polygon."""
    return F.exists(ring_starts(edges), lambda e: point_in_polygon(e.x1, e.y1, poly))


def polygon_intersects(poly: Column, other: Column, other_is_polygon: Column, eps: float) -> Column:
    """Closed intersection of a polygon with any geometry given as edge arrays.

    True when a part of ``other`` is inside the polygon, a part of the polygon
    is inside ``other`` (when it is a polygon), or any two edges meet.
    """
    return (
        any_part_inside(other, poly)
        | (other_is_polygon & any_part_inside(poly, other))
        | F.exists(poly, lambda a: F.exists(other, lambda b: segments_meet(a, b, eps)))
    )


def crossing_place(s, e) -> Column:
    """How far along segment ``s`` (over 0, under 1) edge ``e`` crosses it, NULL if it doesn't."""
    dx, dy = s.x2 - s.x1, s.y2 - s.y1
    den = dx * (e.y2 - e.y1) - dy * (e.x2 - e.x1)
    t = F.try_divide((e.x1 - s.x1) * (e.y2 - e.y1) - (e.y1 - s.y1) * (e.x2 - e.x1), den)
    u = F.try_divide((e.x1 - s.x1) * dy - (e.y1 - s.y1) * dx, den)
    boxes = (
        (F.greatest(e.x1, e.x2) >= F.least(s.x1, s.x2)) & (F.greatest(s.x1, s.x2) >= F.least(e.x1, e.x2))
        & (F.greatest(e.y1, e.y2) >= F.least(s.y1, s.y2)) & (F.greatest(s.y1, s.y2) >= F.least(e.y1, e.y2))
    )
    return F.when(boxes & (F.abs(den) > 0) & (u >= 0) & (u <= 1) & (t > 0) & (t < 1), t)


def with_clip(
    df: DataFrame, seg: str, edges: str, eps: float, inside: str, boundary: str, same_dir: str | None = None
) -> DataFrame:
    """Add the lengths of segment ``seg`` strictly inside and on the boundary of polygon ``edges``.

    Breakpoints along the segment are its ends, its crossings with every edge and
    the projections of edge ends that lie on it; each piece between breakpoints
    is wholly inside, outside or on the boundary, decided at its midpoint.
    With ``same_dir`` also the length on a boundary edge running the same way.
    """
    _counter[0] += 1
    p = f"__clip{_counter[0]}_"
    s = F.col(seg)
    dx = s.x2 - s.x1
    dy = s.y2 - s.y1
    out = df.withColumns({p + "dx": dx, p + "dy": dy})
    dxc, dyc = F.col(p + "dx"), F.col(p + "dy")
    l2 = dxc * dxc + dyc * dyc

    def proj_t(ex, ey):
        t = F.try_divide((ex - s.x1) * dxc + (ey - s.y1) * dyc, l2)
        return F.when(point_near(ex, ey, s, eps) & (t > 0) & (t < 1), t)

    cand = F.concat(
        F.array(F.lit(0.0), F.lit(1.0)),
        F.transform(F.col(edges), lambda e: crossing_place(s, e)),
        F.transform(F.col(edges), lambda e: proj_t(e.x1, e.y1)),
    )
    out = out.withColumn(p + "ts", F.array_sort(F.array_distinct(F.filter(cand, lambda t: t.isNotNull()))))
    ts = F.col(p + "ts")

    def step(acc, i):
        t0 = ts[i - 1]
        t1 = ts[i]
        w = t1 - t0
        mx = s.x1 + dxc * (t0 + t1) / 2.0
        my = s.y1 + dyc * (t0 + t1) / 2.0
        along = F.exists(
            F.col(edges),
            lambda e: point_near(mx, my, e, eps)
            & ((e.x2 - e.x1) * dxc + (e.y2 - e.y1) * dyc > 0),
        )
        border = F.when(along, "s").otherwise("b") if same_dir else F.lit("b")
        where = F.when(on_boundary(mx, my, F.col(edges), eps), border).when(point_in_polygon(mx, my, F.col(edges)), "i")

        def add(place):
            fields = {"i": place == "i", "b": place.isin("b", "s"), "s": place == "s"}
            return F.struct(*[(acc[f] + F.when(fields[f], w).otherwise(0.0)).alias(f) for f in ("i", "b", "s")])

        return held(where, add)  # the place of a piece is found once, not once for each sum

    zero = F.struct(*[F.lit(0.0).alias(f) for f in ("i", "b", "s")])
    out = out.withColumn(
        p + "r",
        F.when(l2 > 0, F.aggregate(F.sequence(F.lit(1), F.size(ts) - 1), zero, step)).otherwise(zero),
    )
    length = F.sqrt(l2)
    out = out.withColumns({inside: F.col(p + "r")["i"] * length, boundary: F.col(p + "r")["b"] * length})
    if same_dir:
        out = out.withColumn(same_dir, F.col(p + "r")["s"] * length)
    return out.drop(p + "dx", p + "dy", p + "ts", p + "r")
