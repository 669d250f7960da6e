"""SimHash fingerprints and the groups of documents whose fingerprints are near each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.operators.components import connected_components
from landspark.session import materialize

NODE = 32  # entries under a node of the index
ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a text: bit i is 1 if it is set in over half the hashes of its word shingles."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), 42)
    hashes = np.fromiter((digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(shingle)))), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for begin in range(0, n, 1 << 16):
        part = hashes[begin : begin + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def with_fingerprint(docs: DataFrame, shingle: int = 3, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each text as a BIGINT; a text without words, or a null one, has fingerprint zero."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hashes = [fingerprint((t.as_py() or "").encode(), shingle) for t in texts]
            yield pa.array(np.array(hashes, np.uint64).view(np.int64))

    return docs.withColumn(name, simhash.asNondeterministic()(F.col(text_col)))


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the Gray code sequence, in which neighbours differ by one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under nodes that hold the bits which all entries below share."""

    def __init__(self, prints: np.ndarray):
        self.order = np.argsort(gray_rank(prints), kind="stable")
        self.prints = prints[self.order]
        ones = zeros = self.prints
        self.nodes = [(np.full(len(prints), ALL_BITS, np.uint64), self.prints)]
        while len(ones) > NODE:
            starts = np.arange(0, len(ones), NODE)
            ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_or.reduceat(zeros, starts)
            self.nodes.append((~(ones ^ zeros), ones))  # mask of shared bits, and their pattern

    def near(self, level: int, left: np.ndarray, right: np.ndarray, distance: int) -> np.ndarray:
        """Whether entries under two nodes can differ in so few bits: the bits that both nodes fix decide."""
        masks, patterns = self.nodes[level]
        differing = (patterns[left] ^ patterns[right]) & masks[left] & masks[right]
        return np.bitwise_count(differing) <= distance

    def groups(self, distance: int) -> np.ndarray:
        """For each fingerprint, the number of one that links within ``distance`` bits lead to, alike within a group."""
        root = np.arange(len(self.prints))

        def descend(level: int, left: np.ndarray, right: np.ndarray):
            near = self.near(level, left, right, distance)
            left, right = left[near], right[near]
            if not level:
                link(root, left, right)
                return
            below = len(self.nodes[level - 1][0])
            for begin in range(0, len(left), 1024):
                a, b = left[begin : begin + 1024], right[begin : begin + 1024]
                if level == 1:  # under two nodes of one group nothing is left to link
                    starts = np.arange(0, below, NODE)
                    low, high = np.minimum.reduceat(root, starts), np.maximum.reduceat(root, starts)
                    apart = np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])
                    a, b = a[apart], b[apart]
                i = (a[:, None, None] * NODE + np.arange(NODE)[None, :, None]).repeat(NODE, 2).ravel()
                j = (b[:, None, None] * NODE + np.arange(NODE)[None, None, :]).repeat(NODE, 1).ravel()
                keep = (i <= j if level > 1 else i < j) & (i < below) & (j < below)
                descend(level - 1, i[keep], j[keep])

        top = len(self.nodes) - 1
        i, j = np.triu_indices(len(self.nodes[top][0]), 0 if top else 1)
        near_first = np.argsort(j - i, kind="stable")
        descend(top, i[near_first], j[near_first])
        groups = np.empty(len(root), np.int64)
        groups[self.order] = self.order[root]
        return groups


def link(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of linked entries; ``root`` leads each entry to the least one of its group."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root[:] = root[root]


def split_masks(levels: int = 6) -> list[dict[int, list[int]]]:
    """For each level, the free bits of its groups and the four sets of free bits of the groups below.

    Each group below fixes another quarter of the bits. Fingerprints that differ in at most three
    free bits agree on one of the quarters, so they meet below again. After six levels at most
    eleven bits are free, so no group there has more than 2048 fingerprints.
    """
    table, open_masks = [], [ALL_BITS]
    for _ in range(levels):
        below = {}
        for mask in open_masks:
            bits = [i for i in range(64) if mask >> i & 1]
            below[mask] = [mask & ~sum(1 << i for i in bits[part::4]) for part in range(4)]
        table.append(below)
        open_masks = sorted({m for masks in below.values() for m in masks})
    return table


def near_links(prints: DataFrame, distance: int, group_size: int) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct ``fingerprint`` values within ``distance`` (up to 3) bits.

    Fingerprints meet in groups that agree on some bits; groups of more than ``group_size`` (at
    least 2048) are split by further bits. A task searches whole groups, as many as come at a time, and returns
    a link to one member of each connected part, never all pairs.
    """
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    first, *deeper = split_masks()
    free = F.explode(F.array(*[F.lit(signed(m)).cast("bigint") for m in first[ALL_BITS]]))
    rows, parts = prints.select("fingerprint", free.alias("free")), []
    while True:
        rows = rows.withColumn("shared", F.col("fingerprint").bitwiseAND(F.bitwise_not("free")))
        sizes = rows.groupBy("free", "shared").count()
        parts.append(rows.join(sizes.where(F.col("count").between(2, group_size)), ["free", "shared"]).drop("count"))
        large = materialize(sizes.where(F.col("count") > group_size).drop("count"))
        if large.isEmpty():
            break
        masks = [(signed(m), signed(b)) for m, found in deeper.pop(0).items() for b in found]
        below = prints.sparkSession.createDataFrame(masks, "free long, below long")
        rows = rows.join(large, ["free", "shared"]).join(below, "free").select("fingerprint", F.col("below").alias("free"))
    grouped = parts[0]
    for part in parts[1:]:
        grouped = grouped.union(part)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((0, 3), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            """Links among the members of some whole groups; one index serves them all, since near is near in any group."""
            prints = rows[:, 2]
            root = GrayIndex(prints.view(np.uint64)).groups(distance)
            moved = prints[root] != prints
            return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[root[moved]])], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            held = np.concatenate([held, rows])
            if len(held):
                last = np.flatnonzero((held[:, :2] != held[-1, :2]).any(axis=1))
                whole = last[-1] + 1 if len(last) else 0
                if whole:
                    yield links(held[:whole])
                    held = held[whole:]
        if len(held):
            yield links(held)

    columns = ["free", "shared", "fingerprint"]
    return (
        grouped.select(*columns).repartition("free", "shared").sortWithinPartitions(*columns).mapInArrow(search, "a long, b long")
    )


def near_fingerprints(prints: DataFrame, distance: int = 3, group_size: int = 20_000) -> DataFrame:
    """``fingerprint, component`` for all distinct fingerprints that have a neighbour within ``distance`` (up to 3) bits."""
    found = connected_components(near_links(prints.select("fingerprint").distinct(), distance, group_size))
    return found.select(F.col("node").alias("fingerprint"), "component")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their SimHash values differ in at most ``distance`` (up to 3) bits;
    ``component_id`` is the least id that links reach, the document's own included.
    Null and empty texts have fingerprint zero and are linked like others. A row without an id takes
    part; its component is null if no linked row has an id. Repeated rows give repeated results.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialize(with_fingerprint(rows, shingle).drop("text"))
    prints = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    groups = prints.join(materialize(near_fingerprints(prints, distance)), "fingerprint", "left")
    groups = groups.withColumn("component", F.coalesce("component", "fingerprint"))
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(groups.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least ``doc_id``.

    All columns stay. Of repeated rows, and of a group without any id, one row stays.
    """
    marks = near_duplicates(docs, shingle, distance)
    keepers = (
        marks.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("own"))
        .agg(F.min_by("fingerprint", F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("_print"), F.min("doc_id").alias("_id"))
        .select("_print", F.xxhash64("_print", "_id").alias("_who"))
    )
    found = with_fingerprint(docs, shingle, name="_print").withColumn("_who", F.xxhash64("_print", "doc_id"))
    return found.join(keepers, ["_print", "_who"]).dropDuplicates(["_print", "_who"]).select(*docs.columns)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash over shingles of three words, links at three bits or fewer."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
