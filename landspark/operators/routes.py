"""Ways along streets: where streets meet, and the shortest way from every meeting place to a set of streets.

Streets are cut into pieces, and a place is a piece with how far along it (0 to 1). The street map lies in square blocks.
Each round runs a shortest-way search within the blocks that a shorter way has newly reached, one block a task, and hands
on what leaves them, so the number of rounds is that of block borders on the longest way.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landspark.config import DEFAULT, Params
from landspark.functions.predicates import crossing_place
from landspark.operators.cells import BOX, candidate_pairs
from landspark.operators.frontage import stretches_inside, with_near_stretch
from landspark.operators.overlay import segments_of
from landspark.session import materialize

_REACHED = "block string, piece long, place double, route_m double, leaves boolean"


def street_pieces(streets: DataFrame, block_m: float = 2000.0, params: Params = DEFAULT) -> DataFrame:
    """Numbered pieces of ``streets`` (``scheme_id, feature_id, goal, edges`` and box), equal ones once; ``goal`` marks where ways end."""
    pieces = segments_of(streets, "feature_id", ["scheme_id", "goal"], params.cell_m).where("seg.x1 != seg.x2 OR seg.y1 != seg.y2")
    pieces = pieces.groupBy("scheme_id", "seg", *BOX).agg(F.max("goal").alias("goal"))
    at = [F.floor((F.col(f"{axis}min") + F.col(f"{axis}max")) / (2 * block_m)) for axis in "xy"]
    length = F.hypot(F.col("seg.x2") - F.col("seg.x1"), F.col("seg.y2") - F.col("seg.y1"))
    return materialize(pieces.withColumns({
        "piece": F.monotonically_increasing_id(), "block": F.concat_ws(" ", "scheme_id", *at), "length_m": length,
    }))


def _foot(x: Column, y: Column, s: Column) -> Column:
    """How far along segment ``s`` the nearest point to ``x, y`` lies."""
    dx, dy = s.x2 - s.x1, s.y2 - s.y1
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((x - s.x1) * dx + (y - s.y1) * dy) / (dx * dx + dy * dy)))


def meeting_places(pieces: DataFrame, reach: float = 0.01, params: Params = DEFAULT) -> DataFrame:
    """``piece, place, other, other_place``, both ways, wherever two pieces of a scheme cross or come within ``reach`` metres.

    Pieces that run along each other meet at both ends of their common stretch.
    """
    own = pieces.select("scheme_id", "piece", "seg", *BOX)
    pairs = candidate_pairs(own, own, ["scheme_id"], params.cell_m, grow=reach).where("l_piece < r_piece")
    a, b = F.col("l_seg"), F.col("r_seg")
    # The steps are columns of their own, so that none is computed twice or grows too large to be compiled.
    feet = {f"{side}{i}": _foot(one[f"x{i}"], one[f"y{i}"], two) for side, one, two in (("a", a, b), ("b", b, a)) for i in (1, 2)}
    pairs = pairs.withColumns(feet | {"on_a": crossing_place(a, b), "on_b": crossing_place(b, a)})

    def apart(x: Column, y: Column, s: Column, t: Column) -> Column:
        return F.hypot(s.x1 + t * (s.x2 - s.x1) - x, s.y1 + t * (s.y2 - s.y1) - y)

    pairs = pairs.withColumns({
        f"{side}{i}_m": apart(one[f"x{i}"], one[f"y{i}"], two, F.col(f"{side}{i}")) for side, one, two in (("a", a, b), ("b", b, a)) for i in (1, 2)
    })
    ends = [(F.lit(i - 1.0), F.col(f"a{i}"), F.col(f"a{i}_m") <= reach) for i in (1, 2)]
    ends += [(F.col(f"b{i}"), F.lit(i - 1.0), F.col(f"b{i}_m") <= reach) for i in (1, 2)]
    ends += [(F.col("on_a"), F.col("on_b"), F.col("on_a").isNotNull() & F.col("on_b").isNotNull())]
    found = F.array_compact(F.array(*[F.when(near, F.struct(place.alias("place"), other.alias("other_place"))) for place, other, near in ends]))
    met = pairs.select(F.col("l_piece").alias("piece"), F.col("r_piece").alias("other"), F.inline(found))
    met = materialize(met.select("piece", "place", "other", "other_place").distinct())
    return met.union(met.select("other", "other_place", "piece", "place"))


def _ways(pieces: DataFrame, meetings: DataFrame) -> DataFrame:
    """Steps between neighbouring places of a piece, and from a place to the same place on another piece."""
    blocks = pieces.select("piece", "block", "length_m")
    places = meetings.select("piece", "place").distinct().join(blocks, "piece")
    following = F.lead("place").over(Window.partitionBy("piece").orderBy("place"))
    along = places.withColumn("next", following).where("next IS NOT NULL")
    step = ((F.col("next") - F.col("place")) * F.col("length_m")).alias("step_m")
    ways = [along.select("block", "piece", a, F.col("block").alias("to_block"), F.col("piece").alias("to_piece"), b, step)
            for a, b in (("place", F.col("next").alias("to_place")), (F.col("next").alias("place"), F.col("place").alias("to_place")))]
    other = blocks.select(F.col("piece").alias("other"), F.col("block").alias("to_block"))
    over = meetings.join(blocks, "piece").join(other, "other")
    over = over.select("block", "piece", "place", "to_block", F.col("other").alias("to_piece"), F.col("other_place").alias("to_place"), F.lit(0.0).alias("step_m"))
    return materialize(ways[0].union(ways[1]).union(over))


def _search(ways: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
    """Shortest ways within a block from the places of ``start``, and to the places just outside it."""
    names = _REACHED.replace(",", "").split()[::2]
    if ways.empty or start.empty:
        return pd.DataFrame(columns=names)
    block, steps = start.block.iloc[0], defaultdict(list)
    for piece, place, to_block, *to, step in ways[["piece", "place", "to_block", "to_piece", "to_place", "step_m"]].itertuples(index=False):
        steps[piece, place].append((step, to_block, *to))
    heap = [(r.route_m, block, r.piece, r.place) for r in start.itertuples()]
    heapq.heapify(heap)
    done = {}
    while heap:
        route, *at = heapq.heappop(heap)
        if tuple(at) in done:
            continue
        done[tuple(at)] = route
        if at[0] == block:
            for step, *to in steps[at[1], at[2]]:
                if tuple(to) not in done:
                    heapq.heappush(heap, (route + step, *to))
    return pd.DataFrame([(*at, route, at[0] != block) for at, route in done.items()], columns=names)


def routes_to_goal(pieces: DataFrame, meetings: DataFrame) -> DataFrame:
    """``piece, place, route_m``: the shortest way from every meeting place to a goal piece; places without a way are left out."""
    ways, at = _ways(pieces, meetings), ["block", "piece", "place"]
    start = meetings.select("piece", "place").distinct().join(pieces.where("goal").select("piece", "block"), "piece")
    reached = materialize(start.select(*at, F.lit(0.0).alias("route_m"), F.lit(True).alias("fresh")))
    while not (start := reached.where("fresh")).isEmpty():
        found = ways.groupBy("block").cogroup(start.groupBy("block")).applyInPandas(_search, _REACHED)
        known = reached.select(*at, "route_m", F.lit(None).cast("boolean").alias("leaves"))
        best = found.select(*at, "route_m", "leaves").union(known).groupBy(*at).agg(
            F.min("route_m").alias("route_m"),
            F.min(F.when(F.col("leaves"), F.col("route_m"))).alias("from_outside"),
            F.min(F.when(F.col("leaves").isNull(), F.col("route_m"))).alias("known"),
        )
        fresh = F.expr("from_outside = route_m AND (known IS NULL OR route_m < known - 1e-6)")
        reached = materialize(best.select(*at, "route_m", F.coalesce(fresh, F.lit(False)).alias("fresh")))
    return reached.select("piece", "place", "route_m")


def street_entries(plot_shapes: DataFrame, pieces: DataFrame, reach: float, params: Params = DEFAULT) -> DataFrame:
    """``plot_id, piece, low, high``: stretches of street pieces within ``reach`` metres of each plot's area."""
    streets = pieces.select("scheme_id", "piece", "seg", *BOX)
    near = candidate_pairs(segments_of(plot_shapes, "plot_id", ["scheme_id"]), streets, ["scheme_id"], params.cell_m, grow=reach)
    near = with_near_stretch(near, "r_seg", "l_seg", reach, "found").select("l_plot_id", "r_piece", "found")
    areas = plot_shapes.select("scheme_id", "plot_id", "edges", *BOX)
    within = candidate_pairs(areas, streets, ["scheme_id"], params.cell_m, left_id="plot_id")
    within = within.select("l_plot_id", "r_piece", stretches_inside(F.col("r_seg"), F.col("l_edges")).alias("found"))
    return near.union(within).select(F.col("l_plot_id").alias("plot_id"), F.col("r_piece").alias("piece"), F.inline("found")).distinct()


def plot_routes(plot_shapes: DataFrame, streets: DataFrame, reach: float = 30.0, block_m: float = 2000.0, params: Params = DEFAULT) -> DataFrame:
    """``plot_id, route_m``: the shortest way along streets from within ``reach`` of each plot to a goal street, if there is one."""
    pieces = street_pieces(streets, block_m, params)
    entries = materialize(street_entries(plot_shapes, pieces, reach, params).join(pieces.select("piece", "goal", "length_m"), "piece"))
    at_goal = entries.where("goal").select("plot_id", F.lit(0.0).alias("route_m"))
    routes = routes_to_goal(pieces, meeting_places(pieces, params=params))
    apart = F.greatest(F.lit(0.0), F.col("low") - F.col("place"), F.col("place") - F.col("high"))
    along = entries.where("NOT goal").join(routes, "piece").select("plot_id", (F.col("route_m") + apart * F.col("length_m")).alias("route_m"))
    return at_goal.union(along).groupBy("plot_id").agg(F.min("route_m").alias("route_m"))
