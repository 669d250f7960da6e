"""Built/vacant classification, clipped road length and road-access flags per plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions.text import plain_number, strip_ws
from landspark.operators.overlay import building_hits, road_clips, shapes
from landspark.session import materialize
from landspark.sources.tables import fetched_features, latest_features, read_table, scheme_features, usable_plots


def feature_inputs(infra: DataFrame, params: Params = DEFAULT):
    """Latest usable features split into building and road edge-array frames, plus the
    schemes that have at least one building or road."""
    return feature_inputs_from(materialize(fetched_features(infra)), params)


def feature_inputs_from(features: DataFrame, params: Params = DEFAULT):
    """:func:`feature_inputs` from stored latest features (:func:`fetched_features`); one with an unreadable geometry still serves its scheme."""
    f = features.where(F.col("building").isNotNull() | F.col("highway").isNotNull())
    served = f.select("scheme_id").distinct()
    f = f.where(F.col("parts").isNotNull()).select("scheme_id", "feature_id", "building", "highway", "geom_type", "parts")
    sh = materialize(shapes(f, "feature_id", ["scheme_id", "geom_type", "building", "highway"], params))
    buildings = sh.where(F.col("building").isNotNull())
    roads = sh.where(F.col("highway").isNotNull())
    return buildings, roads, served


def kind_shapes(infra: DataFrame, kind: str, params: Params = DEFAULT) -> DataFrame:
    """Metric edge arrays of the latest usable features with the tag ``kind`` (building or highway); no others are projected."""
    f = scheme_features(infra).where(F.col(kind).isNotNull()).select("scheme_id", "feature_id", kind, "geom_type", "parts")
    return materialize(shapes(f, "feature_id", ["scheme_id", "geom_type", kind], params))


def plot_shapes(plots: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Metric edge arrays of usable plots, computed once: every overlay reads them more than once."""
    return materialize(shapes(usable_plots(plots), "plot_id", ["scheme_id"], params))


def classify(base: DataFrame, counts: DataFrame, lengths: DataFrame, served: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Join counts and lengths onto ``base(plot_id, scheme_id)`` and apply the access rules.

    A scheme with no building or road at all gets 'Unknown' and NULL measures. Counts and lengths grow with
    the plots, so they are never sent whole to every executor.
    """
    j = (
        base.join(counts.hint("merge"), "plot_id", "left")
        .join(lengths.hint("merge"), "plot_id", "left")
        .join(served.withColumn("_served", F.lit(True)), "scheme_id", "left")
    )
    served_c = F.coalesce(F.col("_served"), F.lit(False))
    cnt = F.coalesce(F.col("building_count"), F.lit(0)).cast("long")
    built = cnt > 0
    road = F.coalesce(F.col("road_length_m"), F.lit(0.0))
    anomaly = (
        F.when(built & (road < params.min_access_m), "Missing Road Access")
        .when(~built & (road > params.extra_road_m), "Extra/Unplanned Road")
        .otherwise("Adequate")
    )
    return j.select(
        "plot_id",
        "scheme_id",
        F.when(served_c, cnt).alias("building_count"),
        F.when(served_c, built).alias("is_built"),
        F.when(served_c, F.when(built, "Built").otherwise("Vacant")).otherwise("Unknown").alias("plot_status"),
        F.when(served_c, road).alias("road_length_m"),
        F.when(served_c, anomaly).otherwise("Unknown").alias("road_anomaly"),
    )


def enrich_frame(plots: DataFrame, plot_sh: DataFrame, infra: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """plot_enrichment over the given plot rows and (possibly moved) plot shapes."""
    return enrich_with(plots, plot_sh, *feature_inputs(infra, params), params=params)


def enrich_with(
    plots: DataFrame, plot_sh: DataFrame, buildings: DataFrame, roads: DataFrame, served: DataFrame, params: Params = DEFAULT
) -> DataFrame:
    """plot_enrichment from prepared building and road shapes and the served schemes."""
    hits = building_hits(plot_sh, buildings, params)
    counts = hits.groupBy("plot_id").agg(F.count(F.lit(1)).alias("building_count"))
    lengths = road_clips(plot_sh, roads, params).groupBy("plot_id").agg(F.sum("clip_m").alias("road_length_m"))
    return classify(plots.select("plot_id", "scheme_id"), counts, lengths, served, params)


def building_plot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (plot, building) of the same scheme whose closed geometries intersect."""
    plots = read_table(spark, data_dir, "plots")
    buildings = kind_shapes(read_table(spark, data_dir, "infra_features"), "building")
    return building_hits(plot_shapes(plots), buildings)


def building_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intersecting buildings per plot and the Built/Vacant status (0 for unusable geometry)."""
    plots = read_table(spark, data_dir, "plots")
    buildings = kind_shapes(read_table(spark, data_dir, "infra_features"), "building")
    counts = building_hits(plot_shapes(plots), buildings).groupBy("plot_id").agg(F.count(F.lit(1)).alias("n"))
    cnt = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return plots.select("plot_id").join(counts, "plot_id", "left").select(
        "plot_id",
        cnt.alias("building_count"),
        (cnt > 0).alias("is_built"),
        F.when(cnt > 0, "Built").otherwise("Vacant").alias("plot_status"),
    )


def road_clip_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of each road inside each plot of its scheme (polygon roads: shared perimeter)."""
    plots = read_table(spark, data_dir, "plots")
    roads = kind_shapes(read_table(spark, data_dir, "infra_features"), "highway")
    return road_clips(plot_shapes(plots), roads)


def road_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed clipped road length per plots row (0.0 without roads or usable geometry)."""
    plots = read_table(spark, data_dir, "plots")
    roads = kind_shapes(read_table(spark, data_dir, "infra_features"), "highway")
    lengths = road_clips(plot_shapes(plots), roads).groupBy("plot_id").agg(F.sum("clip_m").alias("l"))
    return plots.select("plot_id").join(lengths, "plot_id", "left").select(
        "plot_id", F.coalesce(F.col("l"), F.lit(0.0)).alias("road_length_m")
    )


def road_access_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and clipped length of the roads inside each plot by road class, to tell tracks from roads for vehicles."""
    plots = read_table(spark, data_dir, "plots")
    roads = kind_shapes(read_table(spark, data_dir, "infra_features"), "highway")
    classes = roads.select("scheme_id", "feature_id", F.lower(strip_ws(F.col("highway"))).alias("road_class"))
    clips = road_clips(plot_shapes(plots), roads).join(plots.select("plot_id", "scheme_id"), "plot_id")
    return clips.join(classes, ["scheme_id", "feature_id"]).groupBy("plot_id", "road_class").agg(
        F.count(F.lit(1)).alias("n_roads"), F.sum("clip_m").alias("road_length_m")
    )


def building_height_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings on each plot, how many of them have a numeric height, and the mean of these heights."""
    plots, infra = (read_table(spark, data_dir, t) for t in ("plots", "infra_features"))
    heights = latest_features(infra).select("scheme_id", "feature_id", plain_number(F.col("height")).alias("height_m"))
    hits = building_hits(plot_shapes(plots), kind_shapes(infra, "building")).join(heights.hint("merge"), ["scheme_id", "feature_id"])
    found = hits.groupBy("plot_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("height_m").alias("n_heights"), F.avg("height_m").alias("mean_height_m")
    )
    none = F.lit(0).cast("long")
    return plots.select("plot_id").join(found, "plot_id", "left").select(
        "plot_id", F.coalesce("n", none).alias("building_count"), F.coalesce("n_heights", none).alias("n_heights"), "mean_height_m"
    )


def plot_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built/Vacant status, clipped road length and road-access flag of every plot."""
    plots = read_table(spark, data_dir, "plots")
    infra = read_table(spark, data_dir, "infra_features")
    return enrich_frame(plots, plot_shapes(plots), infra)


def summary_frame(enriched: DataFrame) -> DataFrame:
    """Delivery note per scheme; NULL counts for a scheme classified 'Unknown'."""
    known = F.col("is_built").isNotNull()
    agg = enriched.groupBy("scheme_id").agg(
        F.count(F.lit(1)).alias("n_plots"),
        F.count_if(F.col("is_built")).alias("built"),
        F.count_if(F.col("road_anomaly") == "Missing Road Access").alias("missing_access"),
        F.count_if(F.col("road_anomaly") == "Extra/Unplanned Road").alias("extra_road"),
        F.max(known.cast("int")).alias("_known"),
    )
    k = F.col("_known") == 1
    return agg.select(
        "scheme_id",
        "n_plots",
        F.when(k, F.col("built")).alias("built"),
        F.when(k, F.col("n_plots") - F.col("built")).alias("vacant"),
        F.when(k, F.col("missing_access")).alias("missing_access"),
        F.when(k, F.col("extra_road")).alias("extra_road"),
    )


def enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scheme: plots, built, vacant, missing-access and unplanned-road counts."""
    return summary_frame(plot_enrichment(spark, data_dir))


def land_use_build_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built and vacant counts per scheme and cleaned zoning class."""
    plots = read_table(spark, data_dir, "plots")
    buildings = kind_shapes(read_table(spark, data_dir, "infra_features"), "building")
    hit = building_hits(plot_shapes(plots), buildings).select("plot_id").distinct().withColumn("_b", F.lit(1))
    cls = F.lower(strip_ws(F.col("land_use")))
    p = plots.select("plot_id", "scheme_id", F.when(cls.isNull() | (cls == ""), "unknown").otherwise(cls).alias("land_use_class"))
    j = p.join(hit, "plot_id", "left")
    agg = j.groupBy("scheme_id", "land_use_class").agg(
        F.count(F.lit(1)).alias("n_plots"), F.count(F.col("_b")).alias("built")
    )
    return agg.withColumn("vacant", F.col("n_plots") - F.col("built"))
