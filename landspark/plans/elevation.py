"""Elevation jobs: tile validation, mosaic and zonal statistics of plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.operators.hollows import water_levels
from landspark.operators.zonal import (
    lonlat_shapes,
    mosaic,
    pixel_centres_in,
    pixel_slopes,
    plot_pixel_weights,
)
from landspark.sources.tables import read_table, usable_plots


# Reference SQL: per-tile completeness, out-of-extent, missing-value and repeated-row counts.
DEM_TILE_CHECK_SQL = """
WITH px AS (SELECT DISTINCT tile_id, col, "row", elevation FROM dem_pixels),
n AS (SELECT tile_id, count(*) AS n_rows FROM dem_pixels GROUP BY tile_id),
per AS (
  SELECT p.tile_id, count(*) AS n_distinct,
    count(*) FILTER (WHERE p.col >= t.col0 AND p.col < t.col0 + t.ncols AND p."row" >= t.row0 AND p."row" < t.row0 + t.nrows) AS present,
    count(*) FILTER (WHERE NOT (p.col >= t.col0 AND p.col < t.col0 + t.ncols AND p."row" >= t.row0 AND p."row" < t.row0 + t.nrows)) AS outside,
    count(*) FILTER (WHERE p.elevation IS NULL) AS null_values,
    count(*) FILTER (WHERE p.elevation = t.nodata) AS nodata_values
  FROM px p JOIN dem_tiles t USING (tile_id) GROUP BY p.tile_id
)
SELECT t.tile_id,
  CAST(t.ncols AS BIGINT) * t.nrows AS expected,
  coalesce(per.present, 0) AS present,
  CAST(t.ncols AS BIGINT) * t.nrows - coalesce(per.present, 0) AS missing,
  coalesce(per.outside, 0) AS outside,
  coalesce(per.null_values, 0) AS null_values,
  coalesce(per.nodata_values, 0) AS nodata_values,
  coalesce(n.n_rows - per.n_distinct, 0) AS repeated_rows
FROM dem_tiles t LEFT JOIN per USING (tile_id) LEFT JOIN n USING (tile_id)
"""


def dem_tile_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile: expected and present pixels, values outside the extent, NULL and nodata values, repeats."""
    tiles = read_table(spark, data_dir, "dem_tiles")
    pixels = read_table(spark, data_dir, "dem_pixels")
    rows = pixels.groupBy("tile_id").agg(F.count(F.lit(1)).alias("_rows"))
    d = pixels.dropDuplicates(["tile_id", "col", "row"]).join(
        tiles.select("tile_id", "col0", "row0", "ncols", "nrows", "nodata"), "tile_id"
    )
    inside = (
        (F.col("col") >= F.col("col0"))
        & (F.col("col") < F.col("col0") + F.col("ncols"))
        & (F.col("row") >= F.col("row0"))
        & (F.col("row") < F.col("row0") + F.col("nrows"))
    )
    per = d.groupBy("tile_id").agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(inside).alias("present"),
        F.count_if(~inside).alias("outside"),
        F.count_if(F.col("elevation").isNull()).alias("null_values"),
        F.count_if(F.col("elevation") == F.col("nodata")).alias("nodata_values"),
    )
    j = tiles.select("tile_id", (F.col("ncols").cast("long") * F.col("nrows")).alias("expected")).join(
        per, "tile_id", "left"
    ).join(rows, "tile_id", "left")
    z = F.lit(0).cast("long")
    present = F.coalesce(F.col("present"), z)
    return j.select(
        "tile_id",
        "expected",
        present.alias("present"),
        (F.col("expected") - present).alias("missing"),
        F.coalesce(F.col("outside"), z).alias("outside"),
        F.coalesce(F.col("null_values"), z).alias("null_values"),
        F.coalesce(F.col("nodata_values"), z).alias("nodata_values"),
        F.coalesce(F.col("_rows") - F.col("_distinct"), z).alias("repeated_rows"),
    )


# Reference SQL: topmost valid value per pixel, later tile then larger tile id on top.
DEM_MOSAIC_SQL = """
WITH v AS (
  SELECT DISTINCT p.tile_id, p.col, p."row", CAST(p.elevation AS DOUBLE) AS elevation, t.acquired_at
  FROM dem_pixels p JOIN dem_tiles t USING (tile_id)
  WHERE p.elevation IS NOT NULL AND p.elevation <> t.nodata
), r AS (
  SELECT col, "row", elevation, tile_id,
    count(*) OVER (PARTITION BY col, "row") AS n_tiles,
    row_number() OVER (PARTITION BY col, "row" ORDER BY acquired_at DESC, tile_id DESC) AS rn
  FROM v
)
SELECT col, "row", elevation, tile_id, CAST(n_tiles AS BIGINT) AS n_tiles FROM r WHERE rn = 1
"""


def dem_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topmost valid value per pixel over overlapping tiles, and how many tiles hold one."""
    return mosaic(read_table(spark, data_dir, "dem_tiles"), read_table(spark, data_dir, "dem_pixels"))


def write_mosaic(df: DataFrame, path: str) -> None:
    """Write the mosaic as a pixel table (replacing a previous run)."""
    df.write.mode("overwrite").parquet(path)


def _plot_lonlat(spark: SparkSession, data_dir: str) -> DataFrame:
    return lonlat_shapes(usable_plots(read_table(spark, data_dir, "plots")), ["plot_id", "scheme_id"])


def plot_pixel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covered fraction of every valid elevation pixel a plot overlaps."""
    m = mosaic(read_table(spark, data_dir, "dem_tiles"), read_table(spark, data_dir, "dem_pixels")).select("col", "row")
    w = plot_pixel_weights(_plot_lonlat(spark, data_dir), ["plot_id"])
    return w.join(m, ["col", "row"]).select("plot_id", "col", "row", "coverage")


def zonal_stats(weights: DataFrame, mos: DataFrame) -> DataFrame:
    """Coverage-weighted mean and unweighted range per plot, rounded to 2 decimals."""
    j = weights.join(mos.select("col", "row", "elevation"), ["col", "row"])
    g = j.groupBy("plot_id").agg(
        (F.sum(F.col("coverage") * F.col("elevation")) / F.sum("coverage")).alias("_mean"),
        (F.max("elevation") - F.min("elevation")).alias("_range"),
    )
    return g.select("plot_id", F.round("_mean", 2).alias("elev_mean"), F.round("_range", 2).alias("elev_range"))


def zonal_frame(plots: DataFrame, plot_sh_lonlat: DataFrame, tiles: DataFrame, pixels: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """elev_mean, elev_range per plots row (0.0 without pixels or usable geometry)."""
    st = zonal_stats(plot_pixel_weights(plot_sh_lonlat, ["plot_id"], params), mosaic(tiles, pixels))
    return plots.select("plot_id").join(st, "plot_id", "left").select(
        "plot_id",
        F.coalesce(F.col("elev_mean"), F.lit(0.0)).alias("elev_mean"),
        F.coalesce(F.col("elev_range"), F.lit(0.0)).alias("elev_range"),
    )


def zonal_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-weighted mean and range of mosaic elevation over each plot."""
    plots = read_table(spark, data_dir, "plots")
    return zonal_frame(
        plots,
        _plot_lonlat(spark, data_dir),
        read_table(spark, data_dir, "dem_tiles"),
        read_table(spark, data_dir, "dem_pixels"),
    )


def plot_terrain_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage-weighted mean slope and steepest slope of the terrain on each plot, in degrees."""
    slopes = pixel_slopes(mosaic(read_table(spark, data_dir, "dem_tiles"), read_table(spark, data_dir, "dem_pixels")))
    found = plot_pixel_weights(_plot_lonlat(spark, data_dir), ["plot_id"]).join(slopes, ["col", "row"])
    found = found.groupBy("plot_id").agg(
        (F.sum(F.col("coverage") * F.col("slope_deg")) / F.sum("coverage")).alias("mean_slope_deg"),
        F.max("slope_deg").alias("max_slope_deg"),
    )
    return read_table(spark, data_dir, "plots").select("plot_id").join(found, "plot_id", "left")


def standing_water(plot_sh_lonlat: DataFrame, tiles: DataFrame, pixels: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Depth of standing water per plot that has pixels which can drain: mean, largest, and the share of the plot under water."""
    ground = pixels.select("col", "row").distinct().join(mosaic(tiles, pixels).select("col", "row", "elevation"), ["col", "row"], "left")
    depths = water_levels(ground).select("col", "row", (F.col("level") - F.col("elevation")).alias("depth"))
    w = F.col("coverage")
    return plot_pixel_weights(plot_sh_lonlat, ["plot_id"], params).join(depths, ["col", "row"]).groupBy("plot_id").agg(
        (F.sum(w * F.col("depth")) / F.sum(w)).alias("mean_depth_m"),
        F.max("depth").alias("max_depth_m"),
        (F.sum(F.when(F.col("depth") > 0, w).otherwise(0.0)) / F.sum(w)).alias("wet_share"),
    )


def plot_flood_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep water would stand on each plot if every hollow of the terrain filled up to its rim; NULL without terrain."""
    tiles, pixels = read_table(spark, data_dir, "dem_tiles"), read_table(spark, data_dir, "dem_pixels")
    water = standing_water(_plot_lonlat(spark, data_dir), tiles, pixels)
    return read_table(spark, data_dir, "plots").select("plot_id").join(water, "plot_id", "left")


def zonal_elevation_by_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain mean and range of the pixels whose centre lies in each plot."""
    plots = read_table(spark, data_dir, "plots")
    m = mosaic(read_table(spark, data_dir, "dem_tiles"), read_table(spark, data_dir, "dem_pixels"))
    c = pixel_centres_in(_plot_lonlat(spark, data_dir), ["plot_id"]).join(m.select("col", "row", "elevation"), ["col", "row"])
    g = c.groupBy("plot_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("elevation").alias("_mean"),
        (F.max("elevation") - F.min("elevation")).alias("_range"),
    )
    return plots.select("plot_id").join(g, "plot_id", "left").select(
        "plot_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_pixels"),
        F.coalesce(F.round("_mean", 2), F.lit(0.0)).alias("elev_mean"),
        F.coalesce(F.round("_range", 2), F.lit(0.0)).alias("elev_range"),
    )


def scheme_elevation_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10/50/90 % elevation quantiles of the pixels under each scheme's plots."""
    m = mosaic(read_table(spark, data_dir, "dem_tiles"), read_table(spark, data_dir, "dem_pixels"))
    c = pixel_centres_in(_plot_lonlat(spark, data_dir), ["scheme_id"]).dropDuplicates(["scheme_id", "col", "row"])
    j = c.join(m.select("col", "row", "elevation"), ["col", "row"])
    g = j.groupBy("scheme_id").agg(
        F.count(F.lit(1)).alias("n_pixels"),
        F.percentile_approx("elevation", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("scheme_id", "n_pixels", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
