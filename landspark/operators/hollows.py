"""Standing water: the level at which every hollow of a terrain spills over its rim.

Pixels are grouped into square blocks. Water leaves a pool over the lowest pass around it, so a pool whose lowest pass
leads to another pool of its block is joined with that one there and then, whatever lies outside; pools whose lowest pass
leads out of the block wait. Only those and the passes between them go on to the next, eight times wider blocks. Each step
therefore handles one bounded block per task, and the number of steps grows with the logarithm of the terrain's width.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landspark.session import materialize

SEA = -1  # where water ends up; pixels and pools have ids from 0
_HALF, _SPAN = 1 << 30, 1 << 31  # a pixel's id is (col + _HALF) * _SPAN + row + _HALF
_THIRD = _HALF // 3  # blocks are counted from here, so that no border between wider and wider blocks stays in one place
_STEP = "pass boolean, a long, b long, height double, elevation double"


def _join_pools(pools: np.ndarray, a: np.ndarray, b: np.ndarray, height: np.ndarray) -> tuple[np.ndarray, np.ndarray, pd.DataFrame]:
    """Join each pool with the one beyond its lowest pass, as long as that one is the sea or among ``pools``.

    ``pools`` are sorted ids; ``a, b, height`` are the passes seen from each of them. Returns each pool's new pool and the
    water level so far, and the lowest passes left between each two new pools.
    """
    ids = np.concatenate([[SEA], pools])
    ia, ib = np.searchsorted(ids, a), np.minimum(np.searchsorted(ids, b), len(ids) - 1)
    here = ids[ib] == b
    # Equal heights need one order from both sides; passes that lead out come last.
    tie = np.where(here, np.minimum(ia, ib) * len(ids) + np.maximum(ia, ib), len(ids) ** 2)
    order = np.lexsort((tie, height))
    ia, ib, b, here, height = ia[order], ib[order], b[order], here[order], height[order]
    pool, level = np.arange(len(ids)), np.full(len(ids), -np.inf)
    while True:
        left = (pool[ia] != 0) & ~(here & (pool[ia] == pool[ib]))
        ia, ib, b, here, height = ia[left], ib[left], b[left], here[left], height[left]
        own, lowest = np.unique(pool[ia], return_index=True)
        own, lowest = own[here[lowest]], lowest[here[lowest]]
        if not len(own):
            break
        into, rise = np.arange(len(ids)), np.full(len(ids), -np.inf)
        into[own], rise[own] = pool[ib[lowest]], height[lowest]
        level = np.maximum(level, rise[pool])
        mutual = (into[into] == np.arange(len(ids))) & (np.arange(len(ids)) < into)
        into[mutual] = np.flatnonzero(mutual)
        while (into != into[into]).any():
            into = into[into]
        pool = into[pool]
    passes = pd.DataFrame({"a": ids[pool[ia]], "b": np.where(here, ids[pool[ib]], b), "height": height})
    return ids[pool[1:]], level[1:], passes.drop_duplicates(["a", "b"])  # sorted by height, so the lowest stays


def _step_rows(pools, joined, level, passes, elevation=np.nan) -> pd.DataFrame:
    rows = pd.DataFrame({"pass": False, "a": pools, "b": joined, "height": level, "elevation": elevation})
    return pd.concat([rows, passes.assign(**{"pass": True, "elevation": np.nan})])[["pass", "a", "b", "height", "elevation"]]


def _pixel_pools(side: int):
    """Pools of one block of ``side`` x ``side`` pixels, given with the pixels around it."""

    def pools_of(block: pd.DataFrame) -> pd.DataFrame:
        col0, row0 = int(block.block_col.iloc[0]) * side - 1, int(block.block_row.iloc[0]) * side - 1
        known, ground = np.zeros((side + 2, side + 2), bool), np.full((side + 2, side + 2), np.nan)
        at = block.col.to_numpy() - col0, block.row.to_numpy() - row0
        known[at], ground[at] = True, block.elevation.to_numpy("float64")
        c, r = np.nonzero(~np.isnan(ground[1:-1, 1:-1]))  # in the order of their ids
        c, r = c + 1, r + 1
        own, name = ground[c, r], lambda c, r: (c + col0 + _HALF) * _SPAN + r + row0 + _HALF
        a, b, height, outlet = [], [], [], np.zeros(len(c), bool)
        for dc, dr in ((i, j) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j):
            beside = ground[c + dc, r + dr]
            wet = ~np.isnan(beside)
            a.append(name(c, r)[wet])
            b.append(name(c + dc, r + dr)[wet])
            height.append(np.maximum(own, beside)[wet])
            outlet |= ~known[c + dc, r + dr]
        a, b, height = a + [name(c, r)[outlet]], b + [np.full(outlet.sum(), SEA)], height + [own[outlet]]
        pools = name(c, r)
        return _step_rows(pools, *_join_pools(pools, np.concatenate(a), np.concatenate(b), np.concatenate(height)), own)

    return pools_of


def _wider_pools(block: pd.DataFrame) -> pd.DataFrame:
    pools = np.unique(block.a.to_numpy())
    return _step_rows(pools, *_join_pools(pools, block.a.to_numpy(), block.b.to_numpy(), block.height.to_numpy()))


def _key(pool: Column, row: Column) -> Column:
    """Join key of a pool; rows that have reached the sea match nothing and spread over all tasks."""
    return F.when(pool == SEA, -2 - row).otherwise(pool)


def _follow(rows: DataFrame, later: DataFrame) -> DataFrame:
    """Take pools on to what ``later`` joined them into, with the higher water level."""
    later = later.select(F.col("a").alias("_pool"), F.col("b").alias("_into"), F.col("height").alias("_height"))
    found = rows.join(later, _key(F.col("b"), F.col("a")) == F.col("_pool"), "left")
    return found.select("a", F.coalesce("_into", "b").alias("b"), F.greatest("height", F.coalesce("_height", "height")).alias("height"), "elevation")


def water_levels(ground: DataFrame, side: int = 256) -> DataFrame:
    """``col, row, elevation, level`` of the pixels of ``ground`` (``col, row, elevation``, one row each) that can drain.

    Water runs between the eight neighbours of a pixel and leaves the terrain next to any position that ``ground`` lacks. A
    pixel without elevation (NULL or NaN) is a gap that water neither crosses nor leaves by; pixels that gaps shut in have
    no level and are left out.
    """
    near = F.array_distinct(F.array(*[
        F.struct(F.floor((F.col("col") + c) / side).alias("block_col"), F.floor((F.col("row") + r) / side).alias("block_row"))
        for c in (-1, 0, 1) for r in (-1, 0, 1)
    ]))
    blocks = ground.select("col", "row", F.col("elevation").cast("double").alias("elevation"), F.inline(near))
    steps = [materialize(blocks.groupBy("block_col", "block_row").applyInPandas(_pixel_pools(side), _STEP))]
    while not (passes := steps[-1].where("pass")).isEmpty():
        side *= 8
        joined = steps[-1].where("NOT pass").select(F.col("a").alias("_pool"), F.col("b").alias("_into"))
        passes = passes.join(joined, _key(F.col("b"), F.col("a")) == F.col("_pool"), "left")
        passes = passes.select("a", F.coalesce("_into", "b").alias("b"), "height").groupBy("a", "b").agg(F.min("height").alias("height"))
        block = [F.floor((F.expr(part) - _HALF + _THIRD) / side) for part in (f"a div {_SPAN}", f"a % {_SPAN}")]
        steps.append(materialize(passes.groupBy(*block).applyInPandas(_wider_pools, _STEP)))
    rows = reduce(lambda later, step: _follow(step, later), [s.where("NOT pass") for s in reversed(steps)])
    place = [(F.expr(part) - _HALF).cast("int").alias(name) for part, name in ((f"a div {_SPAN}", "col"), (f"a % {_SPAN}", "row"))]
    return rows.where(F.col("b") == SEA).select(*place, "elevation", F.col("height").alias("level"))
