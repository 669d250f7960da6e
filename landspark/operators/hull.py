"""Convex hull per group, computed like a combiner.

hull(union of points) = hull(hulls of any split of the points), so each input
partition first reduces its positions to the hull corners of every group it
holds (``mapInPandas``), and only those corners are shuffled to the final
per-group hull (``applyInPandas``). A group's final task sees at most
(partitions holding it) x (corners per partial hull) points, however many
positions the group has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HULL_SCHEMA = "scheme_id long, lon double, lat double"
VERTEX_SCHEMA = "scheme_id long, vertex_no int, lon double, lat double"


def _cross(o, a, b) -> float:
    return (a[0] - o[0]) * (b[1] - o[1]) - (a[1] - o[1]) * (b[0] - o[0])


def _prefilter(xy: np.ndarray) -> np.ndarray:
    """Drop points strictly inside the quadrilateral of the four extreme points."""
    if len(xy) < 16:
        return xy
    s = xy[:, 0] + xy[:, 1]
    d = xy[:, 0] - xy[:, 1]
    quad = xy[[np.argmin(s), np.argmax(d), np.argmax(s), np.argmin(d)]]
    inside = np.ones(len(xy), dtype=bool)
    for i in range(4):
        o, a = quad[i], quad[(i + 1) % 4]
        c = (a[0] - o[0]) * (xy[:, 1] - o[1]) - (a[1] - o[1]) * (xy[:, 0] - o[0])
        inside &= c > 0
    return xy[~inside]


def hull_corners(xy: np.ndarray) -> np.ndarray:
    """Corners of the convex hull counter-clockwise (monotone chain; collinear points dropped)."""
    pts = np.unique(_prefilter(xy), axis=0)
    if len(pts) <= 2:
        return pts
    order = np.lexsort((pts[:, 1], pts[:, 0]))
    p = [tuple(v) for v in pts[order]]
    lower: list = []
    for q in p:
        while len(lower) >= 2 and _cross(lower[-2], lower[-1], q) <= 0:
            lower.pop()
        lower.append(q)
    upper: list = []
    for q in reversed(p):
        while len(upper) >= 2 and _cross(upper[-2], upper[-1], q) <= 0:
            upper.pop()
        upper.append(q)
    return np.array(lower[:-1] + upper[:-1])


def _partial(batches):
    acc: dict[int, np.ndarray] = {}
    for b in batches:
        for sid, g in b.groupby("scheme_id", sort=False):
            xy = g[["lon", "lat"]].to_numpy(dtype=float)
            if sid in acc:
                xy = np.vstack([acc[sid], xy])
            acc[sid] = hull_corners(xy)
    for sid, h in acc.items():
        yield pd.DataFrame({"scheme_id": np.full(len(h), sid, dtype="int64"), "lon": h[:, 0], "lat": h[:, 1]})


def _final(g: pd.DataFrame) -> pd.DataFrame:
    h = hull_corners(g[["lon", "lat"]].to_numpy(dtype=float))
    if len(h) == 0:
        return pd.DataFrame({"scheme_id": [], "vertex_no": [], "lon": [], "lat": []})
    start = int(np.lexsort((h[:, 0], h[:, 1]))[0])
    h = np.roll(h, -start, axis=0)
    return pd.DataFrame(
        {
            "scheme_id": np.full(len(h), g["scheme_id"].iloc[0], dtype="int64"),
            "vertex_no": np.arange(len(h), dtype="int32"),
            "lon": h[:, 0],
            "lat": h[:, 1],
        }
    )


def group_hulls(points: DataFrame) -> DataFrame:
    """Hull corners of ``points(scheme_id, lon, lat)`` per scheme, numbered counter-clockwise
    from the corner with the smallest lat, then lon."""
    partial = points.select(F.col("scheme_id").cast("long"), "lon", "lat").mapInPandas(_partial, HULL_SCHEMA)
    spread = partial.repartition("scheme_id", F.pmod(F.xxhash64("lon", "lat"), F.lit(64)))  # a scheme may lie in very many input parts
    return spread.mapInPandas(_partial, HULL_SCHEMA).groupBy("scheme_id").applyInPandas(_final, VERTEX_SCHEMA)


def hull_edges(vertices: DataFrame) -> DataFrame:
    """One row per scheme with its hull as a closed edge array in degrees."""
    g = vertices.groupBy("scheme_id").agg(
        F.array_sort(F.collect_list(F.struct("vertex_no", "lon", "lat"))).alias("_v")
    )
    v = F.col("_v")
    n = F.size(v)
    edges = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            v[i]["lon"].alias("x1"), v[i]["lat"].alias("y1"),
            v[(i + 1) % n]["lon"].alias("x2"), v[(i + 1) % n]["lat"].alias("y2"),
        ),
    )
    return g.select("scheme_id", edges.alias("hull_edges"), (n >= 3).alias("hull_is_area"))
