"""How far plots are from a main road along the streets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.functions.text import strip_ws
from landspark.operators.routes import plot_routes
from landspark.plans.alignment import Alignment
from landspark.plans.enrichment import kind_shapes
from landspark.session import materialize
from landspark.sources.tables import read_table

MAIN_ROADS = ("motorway", "trunk", "primary", "secondary", "tertiary")


def main_road_routes(alignment: Alignment, roads: DataFrame) -> DataFrame:
    """``plot_id, scheme_id, route_m`` of every usable plot, moved as its scheme; ``roads`` are all shapes with a highway tag."""
    streets = roads.where(F.col("geom_type").isin("LineString", "MultiLineString"))
    streets = streets.withColumn("goal", F.lower(strip_ws(F.col("highway"))).isin(*MAIN_ROADS))
    plots = materialize(alignment.moved_shapes())
    return plots.select("plot_id", "scheme_id").join(plot_routes(plots, streets, params=alignment.params), "plot_id", "left")


def plot_main_road_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the way along streets from each plot to the nearest main road; NULL where no street leads there."""
    plots, infra = (read_table(spark, data_dir, t) for t in ("plots", "infra_features"))
    return main_road_routes(Alignment(plots, infra), kind_shapes(infra, "highway"))
