"""GeoJSON geometry text to nested coordinate arrays.

Every geometry type is normalised to one shape, ``parts``:
``ARRAY<ARRAY<ARRAY<ARRAY<DOUBLE>>>>`` = part -> ring -> position -> [lon, lat].
A Polygon has one part; a LineString is one part with one "ring" (the line);
a Point is one part, one ring, one position. Parsing dispatches on the
``type`` member first, then reads ``coordinates`` with the schema of that type,
so a coordinate array of the wrong nesting parses to NULL and is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landspark.config import WGS84_NAMES
from landspark.functions.predicates import held

COORD_SCHEMAS = {
    "Point": "array<double>",
    "MultiPoint": "array<array<double>>",
    "LineString": "array<array<double>>",
    "MultiLineString": "array<array<array<double>>>",
    "Polygon": "array<array<array<double>>>",
    "MultiPolygon": "array<array<array<array<double>>>>",
}

POLYGONAL = ("Polygon", "MultiPolygon")
LINEAR = ("LineString", "MultiLineString")
PUNCTUAL = ("Point", "MultiPoint")


def geom_type(geometry: Column) -> Column:
    """GeoJSON ``type`` member of a geometry text, NULL when unparsable."""
    return F.get_json_object(geometry, "$.type")


def _coords(geometry: Column, gtype: str) -> Column:
    """The coordinates of a geometry text, read as the only member of a list, so that text after its end makes it unreadable."""
    members = F.from_json(F.concat(F.lit("["), geometry, F.lit("]")), f"array<struct<coordinates:{COORD_SCHEMAS[gtype]}>>")
    return held(members, lambda m: F.when(F.size(m) == 1, m[0]["coordinates"]))


def parse_parts(geometry: Column, gtype: Column) -> Column:
    """Normalised ``parts`` array for a geometry text whose type is ``gtype``."""
    point = _coords(geometry, "Point")
    mpoint = _coords(geometry, "MultiPoint")
    line = _coords(geometry, "LineString")
    mline = _coords(geometry, "MultiLineString")
    poly = _coords(geometry, "Polygon")
    mpoly = _coords(geometry, "MultiPolygon")
    return (
        F.when(gtype == "Polygon", F.array(poly))
        .when(gtype == "MultiPolygon", mpoly)
        .when(gtype == "LineString", F.array(F.array(line)))
        .when(gtype == "MultiLineString", F.transform(mline, lambda ln: F.array(ln)))
        .when(gtype == "Point", F.array(F.array(F.array(point))))
        .when(gtype == "MultiPoint", F.transform(mpoint, lambda pt: F.array(F.array(pt))))
    )


def nesting_ok(parts: Column) -> Column:
    """True when every part, ring and position is present and positions hold two numbers."""
    return F.coalesce(
        F.forall(
            parts,
            lambda part: part.isNotNull()
            & F.forall(
                part,
                lambda ring: ring.isNotNull()
                & F.forall(
                    ring,
                    lambda pos: pos.isNotNull() & (F.size(pos) >= 2) & pos[0].isNotNull() & pos[1].isNotNull(),
                ),
            ),
        ),
        F.lit(False),
    )


def n_rings(parts: Column) -> Column:
    return F.aggregate(parts, F.lit(0), lambda acc, part: acc + F.size(part))


def polygon_ok(parts: Column) -> Column:
    """One pass: every part and ring present, every ring closed with at least 4 positions of two numbers."""
    return F.coalesce(
        F.forall(
            parts,
            lambda part: part.isNotNull()
            & F.forall(
                part,
                lambda ring: ring.isNotNull()
                & (F.size(ring) >= 4)
                & F.forall(ring, lambda pos: pos.isNotNull() & (F.size(pos) >= 2) & pos[0].isNotNull() & pos[1].isNotNull())
                & (ring[0][0] == F.element_at(ring, -1)[0])
                & (ring[0][1] == F.element_at(ring, -1)[1]),
            ),
        ),
        F.lit(False),
    )


def rings_closed(parts: Column) -> Column:
    """Every ring has at least 4 positions and ends where it starts."""
    return F.forall(
        parts,
        lambda part: F.forall(
            part,
            lambda ring: (F.size(ring) >= 4)
            & (ring[0][0] == F.element_at(ring, -1)[0])
            & (ring[0][1] == F.element_at(ring, -1)[1]),
        ),
    )


def ring_signed_area(ring: Column) -> Column:
    """Shoelace signed area of a ring in its own units (positive = counter-clockwise)."""
    x0 = ring[0][0]
    y0 = ring[0][1]
    return F.aggregate(
        F.sequence(F.lit(0), F.size(ring) - 2),
        F.lit(0.0),
        lambda acc, i: acc
        + (ring[i][0] - x0) * (ring[i + 1][1] - y0)
        - (ring[i + 1][0] - x0) * (ring[i][1] - y0),
    ) / F.lit(2.0)


def ring_is_ccw(ring: Column) -> Column:
    """True when a closed ring runs counter-clockwise.

    The smallest position in (x, y) order is a corner of the convex hull, so
    the turn made there has the ring's orientation; only when that turn is
    degenerate (a repeated or collinear neighbour) is the signed area summed.
    """
    def turn_at(lo: Column, i: Column) -> Column:
        prev = F.element_at(ring, F.when(i == 1, F.size(ring) - 1).otherwise(i - 1).cast("int"))
        ends = F.struct(prev.alias("prev"), F.element_at(ring, (i + 1).cast("int")).alias("next"))
        return held(ends, lambda e: (lo[0] - e.prev[0]) * (e.next[1] - lo[1]) - (lo[1] - e.prev[1]) * (e.next[0] - lo[0]))

    turn = held(F.array_min(ring), lambda lo: held(F.array_position(ring, lo), lambda i: turn_at(lo, i)))
    return held(turn, lambda t: F.when(t != 0, t > 0).otherwise(ring_signed_area(ring) > 0))


def orient_rings(parts: Column) -> Column:
    """Outer rings counter-clockwise, holes clockwise (polygonal parts only)."""
    return F.transform(
        parts,
        lambda part: F.transform(
            part,
            lambda ring, i: F.when((i == 0) != ring_is_ccw(ring), F.reverse(ring)).otherwise(ring),
        ),
    )


def is_wgs84(crs: Column) -> Column:
    """NULL or a WGS84 lon/lat name (case-insensitive)."""
    return crs.isNull() | F.lower(crs).isin(*WGS84_NAMES)


def n_positions(parts: Column) -> Column:
    return F.aggregate(
        parts, F.lit(0), lambda acc, part: acc + F.aggregate(part, F.lit(0), lambda a2, ring: a2 + F.size(ring))
    )


def parts_to_geojson(gtype: Column, parts: Column) -> Column:
    """GeoJSON geometry text from a type and a ``parts`` array."""
    coords_json = (
        F.when(gtype == "MultiPolygon", F.to_json(parts))
        .when(gtype == "Polygon", F.to_json(parts[0]))
        .when(gtype == "LineString", F.to_json(parts[0][0]))
        .when(gtype == "MultiLineString", F.to_json(F.transform(parts, lambda p: p[0])))
        .when(gtype == "Point", F.to_json(parts[0][0][0]))
        .when(gtype == "MultiPoint", F.to_json(F.transform(parts, lambda p: p[0][0])))
    )
    return F.concat(F.lit('{"type":"'), gtype, F.lit('","coordinates":'), coords_json, F.lit("}"))
