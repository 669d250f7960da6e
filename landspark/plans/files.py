"""The whole scheme job on landed plan files, each file a plan of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions import geojson as gj
from landspark.operators.cells import BOX, candidate_pairs
from landspark.operators.overlay import segments_of, shapes
from landspark.plans.alignment import Alignment
from landspark.plans.enrichment import feature_inputs_from
from landspark.plans.hull import features_touching_hull, hull_of_usable
from landspark.plans.pipeline import SchemeRun
from landspark.session import materialize
from landspark.sources.geojson_files import read_geojson
from landspark.sources.tables import fetched_features, read_table, usable_plots
from landspark.sources.uploads import usable_features


def latest_per_file(features: DataFrame, order: list[str]) -> DataFrame:
    """``file_name, plot_id, scheme_id, crs, geometry``: of a plot's features in one file the last by ``order``."""
    last = F.max_by(F.struct("scheme_id", "crs", "geometry"), F.struct(*order))
    return features.groupBy("file_name", "plot_id").agg(last.alias("last")).select("file_name", "plot_id", "last.*")


def landed_plans(uploads: DataFrame) -> DataFrame:
    """The plots of every landed file, from its upload lines."""
    features = usable_features(uploads).withColumn("crs", F.lit(None).cast("string"))
    return latest_per_file(features, ["edited_at", "landed_at", "line_no", "feature_index"])


def read_plans(spark: SparkSession, path: str, scheme_id: int, whole_files: bool = False) -> DataFrame:
    """The plots of the GeoJSON files under ``path``, plans of one scheme; a file that names no CRS is in WGS84.

    Features without an integer ``plot_id`` are left out.
    """
    found = read_geojson(spark, path, whole_files).where(F.col("plot_id").isNotNull())
    edited = F.try_to_timestamp(F.get_json_object("properties", "$.edited_at")).alias("edited_at")
    found = found.select(F.col("source_file").alias("file_name"), "plot_id", "crs", "geometry", "feature_index", edited)
    return latest_per_file(found.withColumn("scheme_id", F.lit(scheme_id).cast("long")), ["edited_at", "feature_index", "geometry"])


def features_near(plot_shapes: DataFrame, feature_shapes: DataFrame, distance: float, params: Params = DEFAULT) -> DataFrame:
    """``scheme_id, file, feature_id``: the features of a scheme that may lie within ``distance`` of a plot of a file, once each.

    ``plot_shapes`` has the plots' boxes with ``scheme_id`` and ``file``. Areas are told by their box, lines and points by those of their segments.
    """
    area = F.col("geom_type").isin(*gj.POLYGONAL)
    own = ["feature_id", "scheme_id", *BOX]
    boxes = feature_shapes.where(area).select(own).unionByName(segments_of(feature_shapes.where(~area), "feature_id", ["scheme_id"]).select(own))
    pairs = candidate_pairs(plot_shapes.select("scheme_id", "file", *BOX), boxes, ["scheme_id"], params.cell_m, grow=distance)
    return pairs.select("scheme_id", F.col("l_file").alias("file"), F.col("r_feature_id").alias("feature_id")).distinct()


class FileRun(SchemeRun):
    """A scheme run over plans (as :func:`read_plans` gives), each with the map features of its scheme.

    Hull, offsets and shift come from one file alone: inside the run every file is a scheme
    of its own, with a number in place of its name. Outputs are split by file, so a rerun replaces those of its files only.
    A scheme can have many files, so its features are read and projected once, and each file gets only those near its plots.
    """

    split_by = ("file_name",)

    def __init__(self, plans: DataFrame, infra: DataFrame, tiles: DataFrame, pixels: DataFrame, params: Params = DEFAULT):
        self.plans = materialize(plans.withColumn("row", F.monotonically_increasing_id()))
        self.files = materialize(self.plans.groupBy("file_name").agg(F.min("row").alias("file"), F.first("scheme_id").alias("scheme_id")))
        plots = self.plans.drop("scheme_id", "plot_id").join(self.files.select("file_name", "file"), "file_name")
        plots = plots.select(F.col("row").alias("plot_id"), F.col("file").alias("scheme_id"), "crs", "geometry")
        self.fetched = infra.join(self.files.select("scheme_id").distinct(), "scheme_id", "left_semi")
        super().__init__(materialize(plots), self.by_file(infra, self.files.select("scheme_id", "file")), tiles, pixels, params)

    @staticmethod
    def by_file(rows: DataFrame, files: DataFrame) -> DataFrame:
        """``rows`` of schemes for each of ``files``, whose number takes the place of the scheme."""
        return rows.join(files, [c for c in files.columns if c != "file"]).drop("scheme_id").withColumnRenamed("file", "scheme_id")

    def prepared(self) -> tuple[Alignment, tuple[DataFrame, DataFrame, DataFrame]]:
        files = self.files.select("scheme_id", "file")
        features = materialize(fetched_features(self.fetched))
        buildings, roads, served = feature_inputs_from(features, self.params)
        usable = materialize(usable_plots(self.plots))
        plots = shapes(usable, "plot_id", ["scheme_id"], self.params).withColumnRenamed("scheme_id", "file").join(F.broadcast(files), "file")
        # a shift moves plots by less than the search radius along each axis
        near = materialize(features_near(plots, buildings.unionByName(roads), 2 * self.params.search_radius_m, self.params)).hint("merge")

        lines = features.where(F.col("parts").isNotNull() & F.col("highway").isNotNull())
        alignment = Alignment(self.plots, self.infra, self.params, features=self.by_file(lines, near), usable=usable)
        # the report tells files without any road in their hull from those whose roads are all too far from the plots
        rest = files.join(alignment.with_roads.withColumnRenamed("scheme_id", "file"), "file", "left_anti")
        hulls = hull_of_usable(usable.join(rest.select(F.col("file").alias("scheme_id")), "scheme_id", "left_semi"))
        far = features_touching_hull(self.by_file(lines, F.broadcast(rest)), hulls).select("scheme_id").distinct()
        alignment.with_roads = materialize(alignment.with_roads.unionByName(far))
        return alignment, (*(materialize(self.by_file(sh, near)) for sh in (buildings, roads)), self.by_file(served, files))

    def named(self, df: DataFrame) -> DataFrame:
        """``df`` with its file's name and scheme in place of the file's number, and with the plots' own ids."""
        files = self.files.select(F.col("file").alias("_file"), "file_name", F.col("scheme_id").alias("_scheme"))
        df = df.join(files, F.col("scheme_id") == F.col("_file")).withColumn("scheme_id", F.col("_scheme")).drop("_file", "_scheme")
        if "plot_id" in df.columns:
            plots = self.plans.select(F.col("row").alias("_row"), F.col("plot_id").alias("_plot"))
            df = df.join(plots, F.col("plot_id") == F.col("_row")).withColumn("plot_id", F.col("_plot")).drop("_row", "_plot")
        return df


def geojson_file_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed plan file aligned, measured, classified and given its elevation, as if its plots were the scheme's only ones."""
    plans = landed_plans(read_table(spark, data_dir, "plot_uploads"))
    run = FileRun(plans, *(read_table(spark, data_dir, t) for t in ("infra_features", "dem_tiles", "dem_pixels")))
    rows = run.named(run.rows())
    return rows.select("file_name", "plot_id", "scheme_id", *[c for c in rows.columns if c not in ("file_name", "plot_id", "scheme_id")])
