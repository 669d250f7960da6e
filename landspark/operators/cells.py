"""Cell-keyed spatial equi-join.

Each geometry is replicated to the grid cells of side ``cell_m`` that its
bounding box (optionally grown by a search radius) covers, and the two sides
are joined on ``(group keys..., cx, cy)``: an ordinary hash or sort-merge
equi-join that Catalyst plans and AQE can split when a cell is dense. A pair
whose boxes overlap in several shared cells is kept only in its reference
cell, the cell holding (max xmin, max ymin) of the two boxes (Dittrich and
Seeger 2000), so no ``distinct`` is needed afterwards.

Exact refinements are expensive (array lambdas over both edge lists). A filter
written after the join is pushed by the optimizer into the join condition
*ahead of* the box test, which would run the refinement on every pair sharing
a cell. :func:`guarded` wraps a refinement in ``CASE WHEN boxes meet`` so it
only ever runs on pairs whose boxes overlap, wherever it ends up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cell(v: Column, cell_m: float) -> Column:
    return F.floor(v / F.lit(cell_m)).cast("long")


def explode_cells(df: DataFrame, cell_m: float, grow: float = 0.0) -> DataFrame:
    """Add ``cx, cy``: one row per grid cell covered by the (grown) box ``xmin..ymax``."""
    return df.withColumn(
        "cx", F.explode(F.sequence(_cell(F.col("xmin") - grow, cell_m), _cell(F.col("xmax") + grow, cell_m)))
    ).withColumn("cy", F.explode(F.sequence(_cell(F.col("ymin") - grow, cell_m), _cell(F.col("ymax") + grow, cell_m))))


def boxes_meet(grow: float = 0.0, lp: str = "l_", rp: str = "r_") -> Column:
    """The two prefixed boxes come within ``grow`` of each other."""
    g = F.lit(grow)
    return (
        (F.col(lp + "xmin") - g <= F.col(rp + "xmax"))
        & (F.col(rp + "xmin") <= F.col(lp + "xmax") + g)
        & (F.col(lp + "ymin") - g <= F.col(rp + "ymax"))
        & (F.col(rp + "ymin") <= F.col(lp + "ymax") + g)
    )


def guarded(refine: Column, grow: float = 0.0, lp: str = "l_", rp: str = "r_") -> Column:
    """``refine`` evaluated only for pairs whose boxes meet (FALSE otherwise)."""
    return F.when(boxes_meet(grow, lp, rp), refine).otherwise(F.lit(False))


def _cell_count(cell_m: float, grow: float) -> Column:
    nx = _cell(F.col("xmax") + grow, cell_m) - _cell(F.col("xmin") - grow, cell_m) + 1
    ny = _cell(F.col("ymax") + grow, cell_m) - _cell(F.col("ymin") - grow, cell_m) + 1
    return nx * ny


BOX = ("xmin", "ymin", "xmax", "ymax")


def _slim(df: DataFrame, keys: list[str], id_col: str | None, cell_m: float, grow: float, max_cells: int):
    """The side to replicate into cells, and the payload of its wide rows (or None).

    A row covering more than ``max_cells`` cells keeps only its keys, id and box
    in the replicated copies; its other columns are joined back by id once the
    pair has passed the box test.
    """
    if id_col is None:
        return df, None
    payload = [c for c in df.columns if c not in keys and c != id_col and c not in BOX]
    # the copies and the wide payload both read this side: callers pass computed frames
    flagged = df.withColumn("_wide", _cell_count(cell_m, grow) > max_cells)
    wide = F.col("_wide")
    rep = flagged.select(
        *keys, id_col, *BOX, "_wide", *[F.when(~wide, F.col(c)).alias(c) for c in payload]
    )
    return rep, flagged.where(wide).select(*keys, id_col, *payload)


def _restore(j: DataFrame, keys: list[str], id_col: str, wide_rows: DataFrame, prefix: str) -> DataFrame:
    """Fill the payload of pairs whose row was replicated without it.

    One left join on (keys, id) with the wide rows, which are few: AQE
    broadcasts them, or drops the join when there are none.
    """
    payload = [c for c in wide_rows.columns if c not in keys and c != id_col]
    back = wide_rows.select(*keys, F.col(id_col).alias(prefix + id_col), *[F.col(c).alias("_w_" + c) for c in payload])
    j = j.join(back, [*keys, prefix + id_col], "left")
    j = j.withColumns({prefix + c: F.coalesce(F.col(prefix + c), F.col("_w_" + c)) for c in payload})
    return j.drop(*["_w_" + c for c in payload], prefix + "_wide")


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    cell_m: float,
    grow: float = 0.0,
    dedup: bool = True,
    lp: str = "l_",
    rp: str = "r_",
    left_id: str | None = None,
    right_id: str | None = None,
    max_cells: int = 64,
) -> DataFrame:
    """Pairs of rows of the same ``keys`` whose boxes come within ``grow`` of each other.

    Both inputs carry ``xmin, ymin, xmax, ymax``; every other column is prefixed
    with ``lp`` / ``rp`` in the output (keys stay unprefixed). With ``dedup`` a
    pair appears once; without it a pair may appear once per shared cell (fine
    for idempotent reductions such as ``min``). Given a side's unique id column,
    a row of that side spanning more than ``max_cells`` cells is replicated
    without its payload (such as a long edge array), which is joined back by id
    for the pairs that pass the box test.
    """
    left, lwide = _slim(left, keys, left_id, cell_m, grow, max_cells)
    right, rwide = _slim(right, keys, right_id, cell_m, 0.0, max_cells)
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    lx = explode_cells(left, cell_m, grow).select(*keys, "cx", "cy", *[F.col(c).alias(lp + c) for c in lcols])
    rx = explode_cells(right, cell_m).select(*keys, "cx", "cy", *[F.col(c).alias(rp + c) for c in rcols])
    # a stored table is estimated by its compressed size, which says little of its copies in cells: never one for every executor
    j = lx.hint("merge").join(rx, [*keys, "cx", "cy"])
    g = F.lit(grow)
    j = j.where(boxes_meet(grow, lp, rp))
    if dedup:
        ref_x = _cell(F.greatest(F.col(lp + "xmin") - g, F.col(rp + "xmin")), cell_m)
        ref_y = _cell(F.greatest(F.col(lp + "ymin") - g, F.col(rp + "ymin")), cell_m)
        j = j.where((F.col("cx") == ref_x) & (F.col("cy") == ref_y))
    j = j.drop("cx", "cy")
    if lwide is not None:
        j = _restore(j, keys, left_id, lwide, lp)
    if rwide is not None:
        j = _restore(j, keys, right_id, rwide, rp)
    return j
