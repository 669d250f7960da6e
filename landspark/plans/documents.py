"""The plots of plans that come as one large GeoJSON document each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.operators.measure import plot_measures
from landspark.session import materialize
from landspark.sources.plan_documents import CHUNK_BYTES, read_document_features
from landspark.sources.tables import usable_plots

PROPERTIES = "plot_id:bigint,scheme_id:bigint,fp_no:string,owner:string,land_use:string"


def load_plan_documents(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per Feature of the documents under ``path``: its properties and ``area_sqm``, NULL without a usable polygon.

    Coordinates are longitude and latitude. Features with equal properties stay apart.
    """
    schema = f"struct<properties:struct<{PROPERTIES}>,geometry:string>"
    read = F.from_json("feature", schema, {"mode": "FAILFAST"}).alias("f")
    rows = read_document_features(spark, path, chunk_bytes).select(read).select("f.properties.*", "f.geometry")
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    shapes = rows.select(F.col("row").alias("plot_id"), "scheme_id", "geometry", F.lit(None).cast("string").alias("crs"))
    areas = plot_measures(usable_plots(shapes), ["plot_id"]).select(F.col("plot_id").alias("row"), "area_sqm")
    return rows.join(areas, "row", "left").drop("row", "geometry")
