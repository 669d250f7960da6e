"""Deal records over shards of near-equal size by sampled splitters.

Keys drawn with odds in proportion to record size give boundaries of many small
ranges of equal expected size. The ranges are measured exactly, overfull ones are
subdivided, and whole ranges are dealt to shards, the largest first.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landspark.session import materialize

DRAWS = 8  # expected draws of the sample for each range


class Splitters:
    """Ordered boundaries ``(group, id)``; range i holds the keys from boundary i - 1 up to boundary i."""

    def __init__(self, keys: list[tuple[int, int]]):
        ordered = sorted(set(keys))
        self.groups = np.array([g for g, _ in ordered], np.int64)
        self.ids = np.array([i for _, i in ordered], np.int64)

    def ranges(self, groups: np.ndarray, ids: np.ndarray) -> np.ndarray:
        low, high = (np.searchsorted(self.groups, groups, side) for side in ("left", "right"))
        for at in np.unique(low[high > low]).tolist():  # groups that a boundary cuts
            own = (low == at) & (high > low)
            end = int(high[own][0])
            low[own] = at + np.searchsorted(self.ids[at:end], ids[own], "right")
        return low


def draw(rows: DataFrame, unit: float) -> list[tuple[int, int, float]]:
    """Keys drawn about once for each ``unit`` of size, each with the size that it stands for; larger rows are always drawn."""
    chance = F.pmod(F.xxhash64(F.lit("draw"), "_group", "_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(chance < F.col("_size") / unit)
    return [tuple(r) for r in drawn.select("_group", "_id", F.greatest("_size", F.lit(unit))).collect()]


def choose(drawn: list[tuple[int, int, float]], fair: float, whole: float) -> list[tuple[int, int]]:
    """Boundaries about every ``fair`` of drawn size, moved to the start of their group unless it outgrows ``whole``."""
    sizes: dict[int, float] = {}
    for group, _, size in drawn:
        sizes[group] = sizes.get(group, 0) + size
    bounds, filled = [], 0.0
    for group, key, size in sorted(drawn):
        if filled >= fair:
            bounds.append((group, key if sizes[group] > whole else -(1 << 63)))
            filled = 0.0
        filled += size
    return bounds


def deal(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """A shard for each range: the largest range first, always to the least full shard."""
    heap = [(0, s) for s in range(shards)]
    dealt = {}
    for number, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        full, shard = heapq.heappop(heap)
        dealt[number] = shard
        heapq.heappush(heap, (full + size, shard))
    return dealt


def with_shard(rows: DataFrame, shards: int, size: str, group: str, key: str, ranges_per_shard: int = 64) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, gapless from 0).

    The sums of ``size`` are near-equal. Rows with one value of ``group`` (BIGINT) stay together unless
    they outgrow a quarter of a shard; then they are cut by ``key`` (BIGINT). Null groups, keys and sizes count as 0.
    Repeated rows get slots of their own. Columns named ``shard`` or ``slot`` are replaced. No rows
    give no rows. The driver sees a bounded sample of keys and one sum per range, never rows.
    """
    zero = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0))
    keyed = rows.drop("shard", "slot").withColumns({"_size": zero(size), "_group": zero(group), "_id": zero(key)})
    small = materialize(keyed.select("_size", "_group", "_id"))
    total, count = small.agg(F.coalesce(F.sum("_size"), F.lit(0)), F.count("*")).first()
    fair = max(1.0, total / (shards * ranges_per_shard + count // 1_000_000))
    whole = fair * ranges_per_shard / 4
    bounds = choose(draw(small, fair / DRAWS), fair, whole)
    for _ in range(4):
        splitters = Splitters(bounds)
        ranged = small.withColumn("_range", range_of(splitters))
        stats = {r._range: r for r in ranged.groupBy("_range").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).collect()}
        overfull = [number for number, r in stats.items() if r["size"] > 2 * fair and r.n > 1]
        if not overfull:
            break
        inside = ranged.join(F.broadcast(rows.sparkSession.createDataFrame([(n,) for n in overfull], "_range long")), "_range")
        finer = set(bounds) | set(choose(draw(inside, fair / DRAWS / 4), fair / 2, whole))
        if finer == set(bounds):
            break
        bounds = sorted(finer)
    shard_of = deal({n: r["size"] for n, r in stats.items()}, shards)
    before, places = [0] * shards, []
    for number in sorted(stats):
        shard = shard_of[number]
        places.append((number, shard, before[shard]))
        before[shard] += stats[number].n
    plan = F.broadcast(rows.sparkSession.createDataFrame(places, "_range long, shard int, _before long"))
    in_range = F.row_number().over(Window.partitionBy("_range").orderBy("_group", "_id"))
    found = keyed.withColumn("_range", range_of(splitters)).withColumn("_place", in_range).join(plan, "_range")
    return found.withColumn("slot", F.col("_before") + F.col("_place") - 1).select(*rows.drop("shard", "slot").columns, "shard", "slot")


def range_of(splitters: Splitters) -> Column:
    @F.arrow_udf("bigint")
    def find(groups: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(splitters.ranges(groups.to_numpy(), ids.to_numpy()))

    return find(F.col("_group"), F.col("_id"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt over 40 shards with near-equal bytes; documents with equal texts stay together where they fit."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    found = with_shard(materialize(docs), 40, size="size", group="text_hash", key="doc_id")
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
