"""Edge and vertex tables: geometry arrays exploded to one row per segment or position.

Per-edge arithmetic (projection, shoelace, length) runs on flat rows inside
whole-stage code generation; the explode is a per-row generator, so no shuffle
is involved. A one-position ring (a point) becomes one zero-length edge so that
points take part in the same segment predicates as lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions.projection import approx_easting, approx_northing, utm_forward


def vertex_rows(df: DataFrame, keep: list[str], parts: str = "parts") -> DataFrame:
    """One row per position: ``keep + [part, ring, k, lon, lat]``."""
    a = df.select(*keep, F.posexplode(parts).alias("part", "_rings"))
    b = a.select(*keep, "part", F.posexplode("_rings").alias("ring", "_pts"))
    c = b.select(*keep, "part", "ring", F.posexplode("_pts").alias("k", "_pos"))
    return c.select(
        *keep,
        F.col("part").cast("int").alias("part"),
        F.col("ring").cast("int").alias("ring"),
        F.col("k").cast("int").alias("k"),
        F.col("_pos")[0].alias("lon"),
        F.col("_pos")[1].alias("lat"),
    )


def edge_rows(df: DataFrame, keep: list[str], parts: str = "parts") -> DataFrame:
    """One row per segment: ``keep + [part, ring, k, lon1, lat1, lon2, lat2, alon, alat]``.

    ``alon, alat`` is the first position of the feature, the same on every row of
    it, used to anchor sums near the feature.
    """
    anchor = F.get(F.filter(F.flatten(parts), lambda ring: F.size(ring) > 0), F.lit(0))[0]
    a = df.select(
        *keep,
        anchor[0].alias("alon"),
        anchor[1].alias("alat"),
        F.posexplode(parts).alias("part", "_rings"),
    )
    b = a.select(*keep, "alon", "alat", "part", F.posexplode("_rings").alias("ring", "_pts"))
    pts = F.col("_pts")
    n = F.size(pts)
    segs = F.when(
        n == 1,
        F.array(F.struct(F.lit(0).alias("k"), pts[0][0].alias("lon1"), pts[0][1].alias("lat1"),
                         pts[0][0].alias("lon2"), pts[0][1].alias("lat2"))),
    ).otherwise(
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.struct(i.alias("k"), pts[i][0].alias("lon1"), pts[i][1].alias("lat1"),
                               pts[i + 1][0].alias("lon2"), pts[i + 1][1].alias("lat2")),
        )
    )
    c = b.where(n > 0).select(*keep, "alon", "alat", F.col("part").cast("int").alias("part"),
                              F.col("ring").cast("int").alias("ring"), F.inline(segs))
    return c


def projected_edges(df: DataFrame, keep: list[str], parts: str = "parts", params: Params = DEFAULT) -> DataFrame:
    """Edge rows with UTM ends ``x1, y1, x2, y2`` and a rounded metric anchor ``ax, ay``."""
    e = edge_rows(df, keep, parts)
    e = utm_forward(e, "lon1", "lat1", "x1", "y1", params)
    e = utm_forward(e, "lon2", "lat2", "x2", "y2", params)
    return e.withColumns(
        {
            "ax": approx_easting(F.col("alon"), F.col("alat"), params),
            "ay": approx_northing(F.col("alat"), params),
        }
    )


def edge_arrays(pedges: DataFrame, key: list[str]) -> DataFrame:
    """Collect projected edges back per feature, with the metric bounding box.

    Output: ``key + [edges ARRAY<STRUCT<x1,y1,x2,y2>>, xmin, ymin, xmax, ymax]``.
    The aggregate is partial per partition, and edges of a feature are adjacent
    after the explode, so each feature crosses the shuffle about once.
    """
    return pedges.groupBy(*key).agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
        F.least(F.min("x1"), F.min("x2")).alias("xmin"),
        F.least(F.min("y1"), F.min("y2")).alias("ymin"),
        F.greatest(F.max("x1"), F.max("x2")).alias("xmax"),
        F.greatest(F.max("y1"), F.max("y2")).alias("ymax"),
    )
