"""GeoJSON files read as a plot table.

Files hold either one Feature or FeatureCollection per line (line-delimited,
split across tasks like any text file) or one whole FeatureCollection
document per file (``whole_files=True``: one file per task, so large
collections should be landed line-delimited). Each line or document is
parsed once into a VARIANT and its features are exploded with their position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_geojson(spark: SparkSession, path: str, whole_files: bool = False, id_property: str = "plot_id") -> DataFrame:
    """``source_file, feature_index, plot_id, crs, geometry, properties`` for every Feature in the files.

    ``crs`` is the collection's ``crs.properties.name`` when given (NULL means
    WGS84); ``geometry`` and ``properties`` are JSON text; ``plot_id`` is the
    integer ``id_property`` (a digit string is accepted), else NULL.
    """
    raw = spark.read.text(path, wholetext=whole_files).select(
        F.input_file_name().alias("source_file"), F.try_parse_json("value").alias("v")
    )
    raw = raw.where(F.col("v").isNotNull())
    top = F.try_variant_get(F.col("v"), "$.type", "string")
    members = F.when(top == "Feature", F.array(F.col("v"))).when(
        top == "FeatureCollection", F.try_variant_get(F.col("v"), "$.features", "array<variant>")
    )
    f = raw.select(
        "source_file",
        F.try_variant_get(F.col("v"), "$.crs.properties.name", "string").alias("crs"),
        F.posexplode(members).alias("feature_index", "f"),
    )
    fv = F.col("f")
    pid_text = F.trim(F.try_variant_get(fv, f"$.properties.{id_property}", "string"))
    return f.where(F.try_variant_get(fv, "$.type", "string") == "Feature").select(
        "source_file",
        F.col("feature_index").cast("int").alias("feature_index"),
        F.when(pid_text.rlike(r"^[0-9]+$"), pid_text.try_cast("long")).alias("plot_id"),
        "crs",
        F.to_json(F.variant_get(fv, "$.geometry", "variant")).alias("geometry"),
        F.to_json(F.variant_get(fv, "$.properties", "variant")).alias("properties"),
    )
