"""How much of each plot's outer boundary lies along a road."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.operators.edges import projected_edges
from landspark.operators.frontage import road_frontage
from landspark.plans.alignment import Alignment
from landspark.plans.enrichment import kind_shapes
from landspark.session import materialize
from landspark.sources.tables import read_table


def outer_borders(alignment: Alignment) -> DataFrame:
    """Every edge of the outer rings of the moved plots: ``plot_id, scheme_id, edge`` and an array ``edges`` of it alone."""
    outer = projected_edges(alignment.usable, ["plot_id", "scheme_id"], params=alignment.params).where("ring = 0")
    moved = outer.join(alignment.shifts(), "scheme_id")
    at = lambda axis, end: (F.col(f"{axis}{end}") + F.col(f"shift_d{axis}")).alias(f"{axis}{end}")
    edge = F.struct(at("x", 1), at("y", 1), at("x", 2), at("y", 2))
    return moved.select("plot_id", "scheme_id", F.struct("part", "k").alias("edge"), F.array(edge).alias("edges"))


def frontage_frame(alignment: Alignment, roads: DataFrame, distance: float = 10.0) -> DataFrame:
    """``plot_id, scheme_id, perimeter_m, frontage_m`` of every usable plot."""
    borders = materialize(outer_borders(alignment))
    e = F.col("edges")[0]
    around = borders.groupBy("plot_id", "scheme_id").agg(F.sum(F.hypot(e.x2 - e.x1, e.y2 - e.y1)).alias("perimeter_m"))
    found = road_frontage(borders, roads, distance, alignment.params)
    return around.join(found.hint("merge"), "plot_id", "left").select("plot_id", "scheme_id", "perimeter_m", F.coalesce("frontage_m", F.lit(0.0)).alias("frontage_m"))


def plot_road_frontage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each plot's outer boundary within 10 m of a road, to judge access where no road runs inside the plot."""
    plots, infra = (read_table(spark, data_dir, t) for t in ("plots", "infra_features"))
    return frontage_frame(Alignment(plots, infra), kind_shapes(infra, "highway"))
