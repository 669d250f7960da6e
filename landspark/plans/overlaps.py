"""Overlap areas: plots of a scheme drawn over each other, and plots inside a user-drawn polygon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions import geojson as gj
from landspark.operators.cells import candidate_pairs, guarded
from landspark.operators.intersection import pair_overlap_area
from landspark.operators.measure import feature_measures, lonlat_extent
from landspark.operators.edges import projected_edges
from landspark.operators.overlay import shapes
from landspark.session import materialize
from landspark.sources.tables import read_table, usable_plots

BOX = ["edges", "xmin", "ymin", "xmax", "ymax"]


def overlap_pairs_frame(plots: DataFrame, min_overlap_sqm: float = 0.01, params: Params = DEFAULT) -> DataFrame:
    """Pairs of plots of one scheme whose areas overlap by at least ``min_overlap_sqm``."""
    sh = materialize(shapes(usable_plots(plots), "plot_id", ["scheme_id"], params).select("plot_id", "scheme_id", *BOX))
    c = candidate_pairs(sh, sh, ["scheme_id"], params.cell_m, left_id="plot_id", right_id="plot_id").where(F.col("l_plot_id") < F.col("r_plot_id"))
    # two plots share no more than their boxes do, so neighbours that only touch mostly end here
    shared = [F.least("l_" + hi, "r_" + hi) - F.greatest("l_" + lo, "r_" + lo) for lo, hi in (("xmin", "xmax"), ("ymin", "ymax"))]
    c = c.where(guarded(shared[0] * shared[1] >= 0.99 * min_overlap_sqm))
    pairs = c.select(
        "scheme_id",
        F.col("l_plot_id").alias("plot_a"),
        F.col("r_plot_id").alias("plot_b"),
        F.col("l_edges").alias("a_edges"),
        F.col("r_edges").alias("b_edges"),
    )
    ov = pair_overlap_area(pairs, ["scheme_id", "plot_a", "plot_b"], "a_edges", "b_edges", params.touch_eps_m)
    return ov.where(F.col("overlap_sqm") >= min_overlap_sqm)


def plot_overlap_pairs(spark: SparkSession, data_dir: str, min_overlap_sqm: float = 0.01) -> DataFrame:
    """Plots of the same scheme whose areas overlap (touching along an edge is not an overlap)."""
    return overlap_pairs_frame(read_table(spark, data_dir, "plots"), min_overlap_sqm)


def drawn_polygon(spark: SparkSession, ring: list[tuple[float, float]]) -> DataFrame:
    """A one-row frame holding a drawn simple polygon (lon/lat ring, closed) as oriented ``parts``."""
    pts = [[float(x), float(y)] for x, y in ring]
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    df = spark.createDataFrame([(0, [[pts]])], "drawn_id int, parts array<array<array<array<double>>>>")
    return df.withColumn("parts", gj.orient_rings(F.col("parts")))


def drawn_area_frame(plots: DataFrame, drawn: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Overlap of every plot with the drawn polygon, its area and the covered share."""
    up = usable_plots(plots)
    psh = materialize(shapes(up, "plot_id", [], params).select("plot_id", *BOX))
    dsh = shapes(drawn, "drawn_id", [], params).select("drawn_id", *BOX)
    # the drawn shape may be large: cells of about a 64th of its extent keep its cell count bounded
    ext = dsh.select(F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")).alias("e")).first()
    cell = max(params.cell_m, (ext["e"] or 0.0) / 64.0)
    c = candidate_pairs(psh, dsh, [], cell, left_id="plot_id", right_id="drawn_id")
    pairs = c.select(F.col("l_plot_id").alias("plot_id"), F.col("l_edges").alias("a_edges"), F.col("r_edges").alias("b_edges"))
    ov = pair_overlap_area(pairs, ["plot_id"], "a_edges", "b_edges", params.touch_eps_m)
    area = feature_measures(projected_edges(up, ["plot_id"], params=params), ["plot_id"]).select(
        "plot_id", F.col("area_sqm").alias("plot_area_sqm")
    )
    return (
        ov.where(F.col("overlap_sqm") > 1e-9)
        .join(area, "plot_id")
        .select("plot_id", "overlap_sqm", "plot_area_sqm", (F.col("overlap_sqm") / F.col("plot_area_sqm")).alias("share"))
    )


def busiest_scheme_diamond(plots: DataFrame) -> list[tuple[float, float]]:
    """A diamond inscribed in the lon/lat extent of the scheme with the most usable plots.

    Stands in for a shape drawn by a user over one scheme; only four numbers
    reach the driver.
    """
    up = usable_plots(plots, oriented=False)
    top = up.groupBy("scheme_id").count().orderBy(F.desc("count"), "scheme_id").limit(1)
    e = lonlat_extent(up.join(top.select("scheme_id"), "scheme_id"), ["scheme_id"]).first()
    cx, cy = (e.min_lon + e.max_lon) / 2.0, (e.min_lat + e.max_lat) / 2.0
    return [(cx, e.min_lat), (e.max_lon, cy), (cx, e.max_lat), (e.min_lon, cy), (cx, e.min_lat)]


def plots_in_drawn_area(spark: SparkSession, data_dir: str, ring: list[tuple[float, float]] | None = None) -> DataFrame:
    """Area of each plot inside a drawn polygon (by default a diamond over the busiest scheme)."""
    plots = read_table(spark, data_dir, "plots")
    return drawn_area_frame(plots, drawn_polygon(spark, ring or busiest_scheme_diamond(plots)))
