"""Plots, roads and buildings cut into web-map tiles.

Shapes are cut at the widest zoom first, and every further zoom cuts the pieces of the zoom above,
so a large outline reaches only the tiles around it. Positions are parts of the whole map (0 to 1,
from the north-west corner) until a layer is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.functions import geojson as gj
from landspark.operators.cutting import cut_to_cells, piece_size, with_box
from landspark.plans.enrichment import plot_enrichment
from landspark.session import materialize
from landspark.sources.tables import read_table, scheme_features, usable_plots

ZOOMS = range(12, 17)
LEAST_SIZE = 1e-9  # of a tile; smaller pieces of areas and lines are left out


def each_position(parts: Column, use) -> Column:
    return F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(ring, use)))


def on_map(position: Column) -> Column:
    """Place on the whole map of a position in longitude and latitude, by the web Mercator projection."""
    lat = F.radians(position[1])
    return F.array((position[0] + 180) / 360, (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2)


def off_map(position: Column) -> Column:
    return F.array(position[0] * 360 - 180, F.degrees(F.atan(F.sinh(F.pi() * (1 - 2 * position[1])))))


def tile_shapes(plots: DataFrame, infra: DataFrame) -> DataFrame:
    """``layer, scheme_id, id, geom_type, parts`` of all plots, roads and buildings; a feature that is both road and building comes twice."""
    features = scheme_features(infra)
    layers = F.array_compact(F.array(F.when(F.col("highway").isNotNull(), "roads"), F.when(F.col("building").isNotNull(), "buildings")))
    features = features.select(F.explode(layers).alias("layer"), "scheme_id", F.col("feature_id").alias("id"), "geom_type", "parts")
    own = usable_plots(plots).select(F.lit("plots").alias("layer"), "scheme_id", F.col("plot_id").alias("id"), "geom_type", "parts")
    return own.unionByName(features)


def tiled(shapes: DataFrame, zooms: range = ZOOMS) -> DataFrame:
    """The pieces of ``shapes`` in every tile of the zooms: ``z, tx, ty``, the columns of ``shapes`` with cut ``parts``, and ``size``.

    ``size`` is the area or length in tiles, 0 for points. Each zoom is computed once, from the stored pieces of the one above.
    """
    pieces, levels = with_box(shapes.withColumn("parts", each_position(F.col("parts"), on_map))), []
    for zoom in zooms:
        pieces = materialize(cut_to_cells(pieces.drop("tx", "ty"), 2.0**-zoom, "tx", "ty"))
        one = F.when(F.col("geom_type").isin(*gj.POLYGONAL), 4.0**zoom).otherwise(2.0**zoom)
        size = piece_size(F.col("parts"), F.col("geom_type")) * one
        level = pieces.select(F.lit(zoom).alias("z"), F.col("tx").cast("int"), F.col("ty").cast("int"), *shapes.columns, size.alias("size"))
        levels.append(level.where(F.col("geom_type").isin(*gj.PUNCTUAL) | (F.col("size") >= LEAST_SIZE)))
    whole = levels[0]
    for level in levels[1:]:
        whole = whole.union(level)
    return whole


def vector_tile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which plots, roads and buildings lie in which web-map tile of zooms 12 to 16, and the size of each piece."""
    shapes = tile_shapes(read_table(spark, data_dir, "plots"), read_table(spark, data_dir, "infra_features"))
    return tiled(shapes).select("z", "tx", "ty", "layer", "scheme_id", "id", "size")


def piece_geojson(kind: Column, parts: Column) -> Column:
    """GeoJSON text of a cut piece in longitude and latitude, always of a Multi type."""
    lonlat = each_position(parts, off_map)
    lines, points = F.flatten(lonlat), F.flatten(F.flatten(lonlat))
    return (
        F.when(kind.isin(*gj.POLYGONAL), gj.parts_to_geojson(F.lit("MultiPolygon"), lonlat))
        .when(kind.isin(*gj.LINEAR), gj.parts_to_geojson(F.lit("MultiLineString"), F.transform(lines, lambda line: F.array(line))))
        .otherwise(gj.parts_to_geojson(F.lit("MultiPoint"), F.transform(points, lambda p: F.array(F.array(p)))))
    )


def write_tiles(pieces: DataFrame, status: DataFrame, out_dir: str) -> None:
    """Write cut geometries with the ``plot_status`` and ``road_anomaly`` of plots, one folder a zoom (replaced on rerun).

    Rows of a tile lie together, in order of tiles, so that a reader of one tile skips nearly all of a zoom.
    """
    status = status.select(F.lit("plots").alias("layer"), F.col("plot_id").alias("id"), "plot_status", "road_anomaly")
    rows = pieces.join(status, ["layer", "id"], "left").withColumn("geometry", piece_geojson(F.col("geom_type"), F.col("parts")))
    rows = rows.drop("parts", "geom_type").repartitionByRange("z", "tx", "ty", "layer", "id").sortWithinPartitions("z", "tx", "ty", "layer")
    rows.write.mode("overwrite").partitionBy("z").parquet(out_dir)


def write_vector_tiles(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Cut all layers of the tables under ``data_dir`` into tiles and write them under ``out_dir``."""
    shapes = tile_shapes(read_table(spark, data_dir, "plots"), read_table(spark, data_dir, "infra_features"))
    write_tiles(tiled(shapes), plot_enrichment(spark, data_dir), out_dir)
