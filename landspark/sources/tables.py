"""Readers for the parcel tables and their cleaned geometry frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.functions import geojson as gj
from landspark.session import SCAN_TASKS

TABLES = ("schemes", "plots", "infra_features", "plot_uploads", "dem_tiles", "dem_pixels")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``, over as many tasks as the session asks for, if it does."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    tasks = spark.conf.get(SCAN_TASKS, None)
    return df.repartition(int(tasks)) if tasks else df


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name``, computed a single time for each row.

    A later filter on a plain column is moved below it and computes it again, once for every mention. Parsing
    geometry is too dear for that, and no filter moves below an ``explode``, here of one element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def plot_status(df: DataFrame, geometry: str = "geometry", crs: str | None = "crs", oriented: bool = True) -> DataFrame:
    """Add ``geom_type``, oriented ``parts`` and the ingest ``status`` of each plot row.

    status, first match: null_geometry, invalid_geometry (unparsable, not a
    Polygon/MultiPolygon, wrong nesting, a ring under 4 positions or not
    closed), empty_geometry (no rings), unknown_crs, ok.
    """
    g = F.col(geometry)
    out = computed_once(df, "geom_type", gj.geom_type(g))
    out = computed_once(out, "_raw_parts", F.when(F.col("geom_type").isin(*gj.POLYGONAL), gj.parse_parts(g, F.col("geom_type"))))
    rp = F.col("_raw_parts")
    crs_ok = gj.is_wgs84(F.col(crs)) if crs else F.lit(True)
    out = computed_once(
        out,
        "status",
        F.when(g.isNull(), "null_geometry")
        .when(rp.isNull() | ~gj.polygon_ok(rp), "invalid_geometry")
        .when(gj.n_rings(rp) == 0, "empty_geometry")
        .when(~crs_ok, "unknown_crs")
        .otherwise("ok"),
    )
    fixed = gj.orient_rings(rp) if oriented else rp
    return computed_once(out, "parts", F.when(F.col("status").isin("ok", "unknown_crs"), fixed)).drop("_raw_parts")


def usable_plots(plots: DataFrame, *cols: str, oriented: bool = True) -> DataFrame:
    """Plots with an ok status: ``plot_id, scheme_id, *cols, geom_type, parts``.

    With ``oriented`` rings are turned outer counter-clockwise, holes clockwise;
    otherwise positions keep their given order.
    """
    keep = ["plot_id", "scheme_id", *cols]
    return (
        plot_status(plots.select(*dict.fromkeys(keep + ["geometry", "crs"])), oriented=oriented)
        .where(F.col("status") == "ok")
        .select(*keep, "geom_type", "parts")
    )


def latest_features(infra: DataFrame) -> DataFrame:
    """One row per (scheme_id, feature_id): the row with the latest ``fetched_at``.

    Rows tying on the latest fetched_at are copies, so ``max_by`` picks any of them.
    Aggregation is partial on the map side, so repeated rows are dropped before
    the shuffle.
    """
    cols = [c for c in infra.columns if c not in ("scheme_id", "feature_id")]
    return (
        infra.groupBy("scheme_id", "feature_id")
        .agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("_r"))
        .select("scheme_id", "feature_id", "_r.*")
    )


def feature_geometry(df: DataFrame, geometry: str = "geometry", oriented: bool = True) -> DataFrame:
    """Add ``geom_type`` (NULL unless a GeoJSON geometry type with well-nested coordinates)
    and ``parts``; with ``oriented`` polygon rings turn outer counter-clockwise, holes clockwise."""
    g = F.col(geometry)
    t = gj.geom_type(g)
    out = computed_once(df, "_t", F.when(t.isin(*gj.COORD_SCHEMAS.keys()), t))
    out = computed_once(out, "_p", gj.parse_parts(g, F.col("_t")))
    out = computed_once(out, "geom_type", F.when(F.col("_p").isNotNull() & gj.nesting_ok(F.col("_p")), F.col("_t")))
    kind, p = F.col("geom_type"), F.col("_p")
    fixed = F.when(kind.isin(*gj.POLYGONAL), gj.orient_rings(p)).otherwise(p) if oriented else p
    out = computed_once(out, "parts", F.when(kind.isNotNull(), fixed))
    return out.drop("_t", "_p")


FEATURE_COLUMNS = ("scheme_id", "feature_id", "building", "highway", "height", "name", "geom_type", "parts")


def fetched_features(infra: DataFrame) -> DataFrame:
    """Latest version of every feature with a geometry: ``scheme_id, feature_id, building, highway, height, name,
    geom_type, parts``. ``parts`` is NULL where the geometry is unreadable or empty."""
    latest = latest_features(infra.select(*FEATURE_COLUMNS[:6], "geometry", "fetched_at"))
    found = feature_geometry(latest.where(F.col("geometry").isNotNull()))
    usable = F.col("geom_type").isNotNull() & (gj.n_positions(F.col("parts")) > 0)
    return found.withColumn("parts", F.when(usable, F.col("parts"))).select(*FEATURE_COLUMNS)


def scheme_features(infra: DataFrame) -> DataFrame:
    """The :func:`fetched_features` whose geometry is usable."""
    return fetched_features(infra).where(F.col("parts").isNotNull())
