"""Schemes anywhere on the globe, each measured in its own UTM zone.

All zones of a projection are alike: a zone is another one turned around the
earth's axis. So every scheme is turned by the degrees between its zone's central meridian
and the usual one, measured there like any other, and turned back. The false northing
of the south moves whole schemes only, which no measure here depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.operators.measure import lonlat_extent, shape_areas, with_centre
from landspark.plans.alignment import Alignment
from landspark.plans.enrichment import enrich_with, feature_inputs_from
from landspark.plans.infra import write_geojson_lines
from landspark.plans.pipeline import moved_geometry
from landspark.session import materialize
from landspark.sources.tables import fetched_features, read_table, usable_plots


def scheme_zones(schemes: DataFrame, usable: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """``scheme_id, epsg_used, turn`` for every scheme with usable plots.

    ``epsg_used`` is the recorded code if that is a WGS84 / UTM one, otherwise that of the zone in
    which the centre of the plots lies. ``turn`` leads from its meridian to that of ``params``.
    """
    centres = with_centre(lonlat_extent(usable, ["scheme_id"])).select("scheme_id", "center_lon", "center_lat")
    recorded = F.when(F.col("epsg").between(32601, 32660) | F.col("epsg").between(32701, 32760), F.col("epsg"))
    own = F.floor((F.col("center_lon") + 180) / 6) + F.when(F.col("center_lat") >= 0, 32601).otherwise(32701)
    zones = centres.join(schemes.select("scheme_id", recorded.alias("epsg")), "scheme_id", "left")
    zones = zones.select("scheme_id", F.coalesce("epsg", own).cast("int").alias("epsg_used"))
    return zones.withColumn("turn", F.lit(params.utm_lon0) - (F.col("epsg_used") % 100 * 6 - 183))


def turned(shapes: DataFrame, zones: DataFrame) -> DataFrame:
    """``shapes`` with the longitudes of ``parts`` moved by their scheme's ``turn``; schemes without one drop out."""
    turn = lambda p: F.array(p[0] + F.col("turn"), p[1])
    parts = F.transform("parts", lambda rings: F.transform(rings, lambda ring: F.transform(ring, turn)))
    return shapes.join(F.broadcast(zones.select("scheme_id", "turn")), "scheme_id").withColumn("parts", parts).select(*shapes.columns)


class ZonedSchemes:
    """Plots aligned, measured and classified, each scheme in its own zone."""

    def __init__(self, schemes: DataFrame, plots: DataFrame, infra: DataFrame, params: Params = DEFAULT):
        self.plots, self.params = plots, params
        usable, features = materialize(usable_plots(plots)), materialize(fetched_features(infra))
        self.zones = materialize(scheme_zones(schemes, usable, params))
        near = materialize(turned(features.where(F.col("parts").isNotNull()), self.zones))
        self.alignment = Alignment(plots, infra, params, features=near, usable=turned(usable, self.zones))
        buildings, roads, _ = feature_inputs_from(near, params)
        served = features.where("building IS NOT NULL OR highway IS NOT NULL").select("scheme_id").distinct()
        self.features = buildings, roads, served

    def rows(self) -> DataFrame:
        """One row per plot: the code used, the shift, the area, and the classification of the moved plot."""
        found = enrich_with(self.plots, self.alignment.moved_shapes(), *self.features, params=self.params)
        found = found.join(shape_areas(self.alignment.plot_shapes, "plot_id"), "plot_id", "left")
        found = found.join(self.zones, "scheme_id", "left").join(self.alignment.shifts(), "scheme_id", "left")
        shifts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("shift_dx", "shift_dy")]
        return found.select(
            "plot_id", "scheme_id", "epsg_used", *shifts, "area_sqm", "building_count", "plot_status", "road_length_m", "road_anomaly"
        )

    def write_layer(self, path: str) -> None:
        """Write the rows with the moved plots in WGS84 as GeoJSON lines, replacing an earlier run's."""
        rows, shifts = self.rows(), self.alignment.shifts().join(self.zones, "scheme_id")
        layer = rows.join(moved_geometry(self.plots, shifts, self.params), "plot_id", "left")
        write_geojson_lines(layer, "geometry", rows.columns, path)


def scheme_utm_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plots of schemes outside the usual zone: aligned, measured and classified in the UTM zone of their scheme."""
    return ZonedSchemes(*(read_table(spark, data_dir, t) for t in ("outer_schemes", "outer_plots", "outer_features"))).rows()
