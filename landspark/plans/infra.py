"""Jobs over fetched map features: deduplication, kinds, rejects, layers and road statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from landspark.functions import geojson as gj
from landspark.functions.text import feature_kind, plain_number, strip_ws
from landspark.operators.measure import line_lengths
from landspark.sources.tables import feature_geometry, latest_features, read_table, scheme_features

PAIR = ["scheme_id", "feature_id"]


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_features(read_table(spark, data_dir, "infra_features"))


# Reference SQL: distinct features per scheme by kind, judged on each feature's latest fetch.
FEATURE_COUNTS_SQL = """
WITH latest AS (
  SELECT * FROM infra_features
  QUALIFY row_number() OVER (PARTITION BY scheme_id, feature_id ORDER BY fetched_at DESC) = 1
)
SELECT scheme_id,
  count(*) FILTER (WHERE building IS NOT NULL) AS buildings,
  count(*) FILTER (WHERE highway IS NOT NULL) AS roads,
  count(*) FILTER (WHERE building IS NOT NULL AND highway IS NOT NULL) AS both,
  count(*) FILTER (WHERE building IS NULL AND highway IS NULL) AS other,
  count(*) FILTER (WHERE geometry IS NULL) AS no_geometry
FROM latest
GROUP BY scheme_id
"""


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct features per scheme by kind, judged on each feature's latest fetch."""
    f = _latest(spark, data_dir)
    b = F.col("building").isNotNull()
    h = F.col("highway").isNotNull()
    return f.groupBy("scheme_id").agg(
        F.count_if(b).alias("buildings"),
        F.count_if(h).alias("roads"),
        F.count_if(b & h).alias("both"),
        F.count_if(~b & ~h).alias("other"),
        F.count_if(F.col("geometry").isNull()).alias("no_geometry"),
    )


# Reference SQL: latest version per (scheme, feature) with kind, geometry type, numeric height and version count.
INFRA_INGEST_SQL = r"""
WITH v AS (
  SELECT scheme_id, feature_id, count(DISTINCT fetched_at) AS versions FROM infra_features GROUP BY scheme_id, feature_id
), latest AS (
  SELECT * FROM infra_features
  QUALIFY row_number() OVER (PARTITION BY scheme_id, feature_id ORDER BY fetched_at DESC) = 1
)
SELECT l.scheme_id, l.feature_id,
  CASE WHEN building IS NOT NULL AND highway IS NOT NULL THEN 'both'
       WHEN building IS NOT NULL THEN 'building'
       WHEN highway IS NOT NULL THEN 'road' ELSE 'other' END AS kind,
  CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS geom_type,
  building, highway,
  CASE WHEN regexp_full_match(trim(height), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(height) AS DOUBLE) END AS height_m,
  fetched_at, v.versions
FROM latest l JOIN v USING (scheme_id, feature_id)
"""


def infra_ingest_frame(infra: DataFrame) -> DataFrame:
    versions = infra.groupBy(*PAIR).agg(F.count_distinct("fetched_at").alias("versions"))
    latest = latest_features(infra)
    whole = F.try_parse_json(F.concat(F.lit("["), "geometry", F.lit("]")))  # no text may follow the object
    out = latest.join(versions, PAIR).select(
        *PAIR,
        feature_kind(F.col("building"), F.col("highway")).alias("kind"),
        F.when(whole.isNotNull(), gj.geom_type(F.col("geometry"))).alias("geom_type"),
        "building",
        "highway",
        plain_number(F.col("height")).alias("height_m"),
        "fetched_at",
        "versions",
        "geometry",
        "osm_type",
        "name",
        "height",
    )
    return out


def infra_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version per (scheme, feature) with kind, geometry type, numeric height and version count."""
    return infra_ingest_frame(read_table(spark, data_dir, "infra_features")).select(
        *PAIR, "kind", "geom_type", "building", "highway", "height_m", "fetched_at", "versions"
    )


def write_infra_table(df: DataFrame, path: str) -> None:
    """Write the deduplicated feature table partitioned by scheme_id (replacing a previous run)."""
    df.write.mode("overwrite").partitionBy("scheme_id").parquet(path)


# Reference SQL building block: the latest row per (scheme, feature) with ``parsable``: a known GeoJSON type
# whose coordinates have that type's nesting and two numbers per position.
LATEST_PARSABLE_SQL = """
WITH latest AS (
  SELECT * FROM infra_features
  QUALIFY row_number() OVER (PARTITION BY scheme_id, feature_id ORDER BY fetched_at DESC) = 1
), t AS (
  SELECT *, CASE WHEN json_valid(geometry) THEN json_extract_string(geometry, '$.type') END AS gtype,
    CASE WHEN json_valid(geometry) THEN json_extract(geometry, '$.coordinates') END AS c
  FROM latest
), ok AS (
  SELECT *,
    CASE gtype
      WHEN 'Point' THEN list_bool_and([TRY_CAST(c AS DOUBLE[]) IS NOT NULL AND len(TRY_CAST(c AS DOUBLE[])) >= 2
                        AND TRY_CAST(c AS DOUBLE[])[1] IS NOT NULL AND TRY_CAST(c AS DOUBLE[])[2] IS NOT NULL])
      WHEN 'LineString' THEN coalesce(list_bool_and(list_transform(TRY_CAST(c AS DOUBLE[][]),
                        lambda p: p IS NOT NULL AND len(p) >= 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL)), true)
                        AND TRY_CAST(c AS DOUBLE[][]) IS NOT NULL
      WHEN 'MultiPoint' THEN coalesce(list_bool_and(list_transform(TRY_CAST(c AS DOUBLE[][]),
                        lambda p: p IS NOT NULL AND len(p) >= 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL)), true)
                        AND TRY_CAST(c AS DOUBLE[][]) IS NOT NULL
      WHEN 'Polygon' THEN coalesce(list_bool_and(list_transform(TRY_CAST(c AS DOUBLE[][][]), lambda r: r IS NOT NULL
                        AND coalesce(list_bool_and(list_transform(r, lambda p: p IS NOT NULL AND len(p) >= 2
                        AND p[1] IS NOT NULL AND p[2] IS NOT NULL)), true))), true) AND TRY_CAST(c AS DOUBLE[][][]) IS NOT NULL
      WHEN 'MultiLineString' THEN coalesce(list_bool_and(list_transform(TRY_CAST(c AS DOUBLE[][][]), lambda r: r IS NOT NULL
                        AND coalesce(list_bool_and(list_transform(r, lambda p: p IS NOT NULL AND len(p) >= 2
                        AND p[1] IS NOT NULL AND p[2] IS NOT NULL)), true))), true) AND TRY_CAST(c AS DOUBLE[][][]) IS NOT NULL
      WHEN 'MultiPolygon' THEN coalesce(list_bool_and(list_transform(TRY_CAST(c AS DOUBLE[][][][]), lambda q: q IS NOT NULL
                        AND coalesce(list_bool_and(list_transform(q, lambda r: r IS NOT NULL
                        AND coalesce(list_bool_and(list_transform(r, lambda p: p IS NOT NULL AND len(p) >= 2
                        AND p[1] IS NOT NULL AND p[2] IS NOT NULL)), true))), true))), true) AND TRY_CAST(c AS DOUBLE[][][][]) IS NOT NULL
      ELSE false END AS parsable
  FROM t
)
"""

# Reference SQL: latest features that cannot take part in spatial work, with the first failing reason.
INFRA_REJECTS_SQL = LATEST_PARSABLE_SQL + """SELECT scheme_id, feature_id,
  CASE WHEN geometry IS NULL THEN 'no_geometry'
       WHEN NOT coalesce(parsable, false) THEN 'bad_geometry'
       WHEN building IS NULL AND highway IS NULL THEN 'untagged' END AS reason
FROM ok
WHERE geometry IS NULL OR NOT coalesce(parsable, false) OR (building IS NULL AND highway IS NULL)
"""

# Reference SQL: buildings for the 3D map with their extrusion height.
BUILDING_MAP_LAYER_SQL = LATEST_PARSABLE_SQL + """
SELECT scheme_id, feature_id, gtype AS geom_type,
  coalesce(CASE WHEN regexp_full_match(trim(height), '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(trim(height) AS DOUBLE) END, 8.0)
    AS extrusion_m
FROM ok WHERE building IS NOT NULL AND geometry IS NOT NULL AND coalesce(parsable, false)
"""

# Reference SQL: roads of every kind for the web map, with their position counts.
ROAD_MAP_LAYER_SQL = LATEST_PARSABLE_SQL + """
SELECT scheme_id, feature_id, highway, name, gtype AS geom_type,
  CAST(coalesce(CASE gtype
    WHEN 'Point' THEN 1
    WHEN 'LineString' THEN len(TRY_CAST(c AS DOUBLE[][]))
    WHEN 'MultiPoint' THEN len(TRY_CAST(c AS DOUBLE[][]))
    WHEN 'Polygon' THEN list_sum(list_transform(TRY_CAST(c AS DOUBLE[][][]), lambda r: len(r)))
    WHEN 'MultiLineString' THEN list_sum(list_transform(TRY_CAST(c AS DOUBLE[][][]), lambda r: len(r)))
    WHEN 'MultiPolygon' THEN list_sum(list_transform(TRY_CAST(c AS DOUBLE[][][][]),
                              lambda q: coalesce(list_sum(list_transform(q, lambda r: len(r))), 0)))
  END, 0) AS INT) AS n_positions
FROM ok WHERE highway IS NOT NULL AND geometry IS NOT NULL AND coalesce(parsable, false)
"""


def infra_rejects_frame(infra: DataFrame) -> DataFrame:
    f = feature_geometry(latest_features(infra), oriented=False)
    reason = (
        F.when(F.col("geometry").isNull(), "no_geometry")
        .when(F.col("geom_type").isNull(), "bad_geometry")
        .when(F.col("building").isNull() & F.col("highway").isNull(), "untagged")
    )
    return f.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("parts", "geom_type")


def infra_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest features that cannot take part in spatial work, with the first failing reason."""
    return infra_rejects_frame(read_table(spark, data_dir, "infra_features")).select(*PAIR, "reason")


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write rejected rows with their raw fields (replacing a previous run)."""
    df.write.mode("overwrite").parquet(path)


def building_map_layer_frame(infra: DataFrame) -> DataFrame:
    latest = latest_features(infra.select(*PAIR, "building", "height", "geometry", "fetched_at"))
    f = feature_geometry(latest, oriented=False)
    return f.where(F.col("building").isNotNull() & F.col("geom_type").isNotNull()).select(
        *PAIR, "geom_type", F.coalesce(plain_number(F.col("height")), F.lit(8.0)).alias("extrusion_m"), "geometry"
    )


def building_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings for the 3D map with an extrusion height (8 m unless the tag is a plain number)."""
    return building_map_layer_frame(read_table(spark, data_dir, "infra_features")).drop("geometry")


def road_map_layer_frame(infra: DataFrame) -> DataFrame:
    latest = latest_features(infra.select(*PAIR, "highway", "name", "geometry", "fetched_at"))
    f = feature_geometry(latest, oriented=False)
    return f.where(F.col("highway").isNotNull() & F.col("geom_type").isNotNull()).select(
        *PAIR, "highway", "name", "geom_type", gj.n_positions(F.col("parts")).alias("n_positions"), "geometry"
    )


def road_map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roads of every kind (lines, stops, areas) for the web map, with their position counts."""
    return road_map_layer_frame(read_table(spark, data_dir, "infra_features")).drop("geometry")


def replacing(df: DataFrame, split_by: tuple[str, ...] = ()) -> DataFrameWriter:
    """A writer that replaces what an earlier run left: everything, or with ``split_by`` only the parts that ``df`` has."""
    if not split_by:
        return df.write.mode("overwrite")
    balanced = df.hint("rebalance", *[F.col(c) for c in split_by])  # few files a part, and large parts over several tasks
    return balanced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*split_by)


def write_geojson_lines(df: DataFrame, geometry: str, props: list[str], path: str, split_by: tuple[str, ...] = ()) -> None:
    """Write one GeoJSON Feature per line: the geometry text and the given columns as properties."""
    feature = F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(F.col(geometry), F.lit("null")),
        F.lit(',"properties":'),
        F.to_json(F.struct(*props)),
        F.lit("}"),
    )
    replacing(df.select(feature.alias("value"), *split_by), split_by).text(path)


# Reference SQL: distinct roads of a scheme with the same type and the same coordinate values.
DUPLICATE_ROADS_SQL = LATEST_PARSABLE_SQL + """, r AS (
  SELECT scheme_id, feature_id, gtype || ':' || CASE gtype
      WHEN 'Point' THEN CAST(TRY_CAST(c AS DOUBLE[]) AS VARCHAR)
      WHEN 'LineString' THEN CAST(TRY_CAST(c AS DOUBLE[][]) AS VARCHAR)
      WHEN 'MultiPoint' THEN CAST(TRY_CAST(c AS DOUBLE[][]) AS VARCHAR)
      WHEN 'Polygon' THEN CAST(TRY_CAST(c AS DOUBLE[][][]) AS VARCHAR)
      WHEN 'MultiLineString' THEN CAST(TRY_CAST(c AS DOUBLE[][][]) AS VARCHAR)
      WHEN 'MultiPolygon' THEN CAST(TRY_CAST(c AS DOUBLE[][][][]) AS VARCHAR)
    END AS shape
  FROM ok WHERE highway IS NOT NULL AND geometry IS NOT NULL AND coalesce(parsable, false)
), g AS (
  SELECT scheme_id, shape, min(feature_id) AS group_id, count(*) AS group_size
  FROM r GROUP BY scheme_id, shape HAVING count(*) >= 2
)
SELECT r.scheme_id, r.feature_id, g.group_id, g.group_size FROM r JOIN g USING (scheme_id, shape)
"""


def duplicate_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct road features of a scheme with identical type and coordinate sequence.

    Coordinates are compared as parsed numbers (re-serialised), not as text. Group
    statistics are aggregated and joined back, so no group is gathered in one row.
    """
    latest = latest_features(
        read_table(spark, data_dir, "infra_features").select(*PAIR, "highway", "geometry", "fetched_at")
    )
    f = feature_geometry(latest, oriented=False).where(
        F.col("highway").isNotNull() & F.col("geom_type").isNotNull()
    )
    f = f.select(*PAIR, F.concat_ws(":", "geom_type", F.to_json("parts")).alias("shape"))
    groups = f.groupBy("scheme_id", "shape").agg(
        F.min("feature_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    ).where(F.col("group_size") >= 2)
    return f.join(groups, ["scheme_id", "shape"]).select(*PAIR, "group_id", "group_size")


def road_network_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total UTM length per scheme and road class of line roads (duplicates each count)."""
    f = scheme_features(read_table(spark, data_dir, "infra_features"))
    roads = f.where(F.col("highway").isNotNull() & F.col("geom_type").isin(*gj.LINEAR)).withColumn(
        "road_class", F.lower(strip_ws(F.col("highway")))
    )
    lens = line_lengths(roads, [*PAIR, "road_class"])
    return lens.groupBy("scheme_id", "road_class").agg(
        F.count(F.lit(1)).alias("n_roads"), F.sum("length_m").alias("length_m")
    )


CHANGE_COLUMNS = ("building", "geometry", "height", "highway")

# Reference SQL: consecutive fetches of a feature whose tags or geometry changed.
INFRA_REFETCH_CHANGES_SQL = """
WITH d AS (
  SELECT DISTINCT scheme_id, feature_id, fetched_at, building, highway, height, geometry FROM infra_features
), w AS (
  SELECT *,
    lag(fetched_at) OVER v AS prev_fetched_at,
    lag(building) OVER v AS p_building, lag(geometry) OVER v AS p_geometry,
    lag(height) OVER v AS p_height, lag(highway) OVER v AS p_highway
  FROM d WINDOW v AS (PARTITION BY scheme_id, feature_id ORDER BY fetched_at)
), c AS (
  SELECT scheme_id, feature_id, prev_fetched_at, fetched_at,
    array_to_string(list_filter([
      CASE WHEN p_building IS DISTINCT FROM building THEN 'building' END,
      CASE WHEN p_geometry IS DISTINCT FROM geometry THEN 'geometry' END,
      CASE WHEN p_height IS DISTINCT FROM height THEN 'height' END,
      CASE WHEN p_highway IS DISTINCT FROM highway THEN 'highway' END], lambda x: x IS NOT NULL), ',') AS changed
  FROM w WHERE prev_fetched_at IS NOT NULL
)
SELECT * FROM c WHERE changed <> ''
"""


def infra_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive fetches of a feature whose tags or geometry changed, with the changed column names.

    A window per (scheme, feature) ordered by fetch time: each pair holds only
    its own versions, so partitions stay small however large a scheme is.
    """
    f = read_table(spark, data_dir, "infra_features").select(*PAIR, "fetched_at", *CHANGE_COLUMNS)
    f = f.dropDuplicates([*PAIR, "fetched_at"])
    w = Window.partitionBy(*PAIR).orderBy("fetched_at")
    f = f.withColumn("prev_fetched_at", F.lag("fetched_at").over(w))
    for c in CHANGE_COLUMNS:
        f = f.withColumn(f"_chg_{c}", ~F.lag(c).over(w).eqNullSafe(F.col(c)))
    names = F.array(*[F.when(F.col(f"_chg_{c}"), F.lit(c)) for c in CHANGE_COLUMNS])
    f = f.withColumn("changed", F.array_join(F.array_compact(names), ","))
    return f.where(F.col("prev_fetched_at").isNotNull() & (F.col("changed") != "")).select(
        *PAIR, "prev_fetched_at", "fetched_at", "changed"
    )


def approx_feature_distinct(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct buildings and roads per scheme (one pass, no dedup shuffle)."""
    f = read_table(spark, data_dir, "infra_features")
    return f.groupBy("scheme_id").agg(
        F.approx_count_distinct(F.when(F.col("building").isNotNull(), F.col("feature_id")), rsd).alias("buildings_est"),
        F.approx_count_distinct(F.when(F.col("highway").isNotNull(), F.col("feature_id")), rsd).alias("roads_est"),
    )
