"""Distance from each plot to the nearest road of its scheme, without an upper limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions.predicates import any_part_inside
from landspark.operators.cells import candidate_pairs, guarded
from landspark.operators.nearest import nearest_road_anywhere, nearest_roads
from landspark.operators.overlay import shapes
from landspark.plans.enrichment import feature_inputs
from landspark.session import materialize
from landspark.sources.tables import read_table, usable_plots


def roads_inside(plot_sh: DataFrame, road_sh: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Plots containing a vertex of some road of their scheme (distance 0 even without boundary contact)."""
    pl = plot_sh.select("plot_id", "scheme_id", "edges", "xmin", "ymin", "xmax", "ymax")
    rd = road_sh.select("feature_id", "scheme_id", "edges", "xmin", "ymin", "xmax", "ymax")
    c = candidate_pairs(pl, rd, ["scheme_id"], params.cell_m, left_id="plot_id", right_id="feature_id")
    return c.where(guarded(any_part_inside(F.col("r_edges"), F.col("l_edges")))).select(
        F.col("l_plot_id").alias("plot_id"), "scheme_id", F.lit(0.0).alias("distance_m")
    )


def nearest_road_distance(plot_sh: DataFrame, road_sh: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``plot_id, scheme_id, distance_m`` for every plot of a scheme with roads.

    Most plots hold a road or have one within the radius of :func:`nearest_roads`, which also sees plots inside road
    areas. Only the others are searched for without a limit.
    """
    served = road_sh.select("scheme_id").distinct()
    remaining = materialize(plot_sh.join(served, "scheme_id", "left_semi"))
    inside = materialize(roads_inside(remaining, road_sh, params).dropDuplicates(["plot_id"]))
    remaining = materialize(remaining.join(inside.hint("merge"), "plot_id", "left_anti"))
    close = materialize(nearest_roads(remaining, road_sh, params.search_radius_m, params).select("plot_id", "scheme_id", "distance_m"))
    far = nearest_road_anywhere(materialize(remaining.join(close.hint("merge"), "plot_id", "left_anti")), road_sh, params)
    return inside.unionByName(close).unionByName(far)


def plot_road_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest distance between each plot's area and any road of its scheme (0 when touching)."""
    plots = read_table(spark, data_dir, "plots")
    _, roads, _ = feature_inputs(read_table(spark, data_dir, "infra_features"))
    plot_sh = shapes(usable_plots(plots), "plot_id", ["scheme_id"])
    return nearest_road_distance(plot_sh, roads)
