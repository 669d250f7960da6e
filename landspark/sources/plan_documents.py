"""Plans that come as one GeoJSON document, read by many tasks.

Such a document may be a single line of any length, so it is read in pieces that end at a
closing brace. A brace can be part of a text, and only what comes before tells. So every
chunk of the document first reports how it changes the nesting, once for a chunk that
begins inside a text and once for one that begins outside. From these few numbers follows
how deep every chunk begins, and then each chunk finds its features by itself. A feature
that lies in several chunks is put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landspark.session import materialize

CHUNK_BYTES = 1 << 20
ESCAPE = re.compile(rb"\\.", re.DOTALL)
NESTING = np.zeros(256, np.int8)
NESTING[list(b"{[")], NESTING[list(b"}]")] = 1, -1
FEATURE_DEPTH = 3  # the document, its list of features, the feature


def depths(text: bytes, in_text: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """How each byte of a chunk changes the nesting, the depth after it from 0 at the chunk's begin, and whether the chunk ends inside a text."""
    data = np.frombuffer(ESCAPE.sub(b"__", text) if b"\\" in text else text, np.uint8)
    quoted = np.logical_xor.accumulate(np.concatenate([[in_text], data == ord('"')]))[1:]
    change = np.where(quoted, 0, NESTING[data]).astype(np.int8)
    return change, np.cumsum(change, dtype=np.int32), bool(quoted[-1])


def split_chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Join pieces of one block of a document to chunks of about ``chunk_bytes`` and describe these."""
    number, place, pieces, size = 0, None, [], 0

    def chunk() -> pa.RecordBatch:
        text = b"}".join(pieces) + b"}"
        outside, inside = depths(text, False), depths(text, True)
        row = (*place, number, text, len(text), outside[2], int(outside[1][-1]), int(inside[1][-1]))
        names = ("source_file", "file_bytes", "block", "chunk", "text", "bytes", "turns", "deeper", "deeper_in_text")
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.bool_(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds, strict=True)], names)

    for batch in batches:
        for piece, *here in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if pieces and (here != place or size >= chunk_bytes):
                yield chunk()
                number, pieces, size = number + 1, [], 0
            place = here
            pieces.append(piece)
            size += len(piece) + 1
    if pieces:
        yield chunk()


def find_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features in each chunk; ``begins`` and ``ends`` say whether a part holds the feature's first and last byte."""
    for batch in batches:
        for row in batch.to_pylist():
            text = row["text"]
            change, depth, _ = depths(text, row["in_text"])
            depth = depth + row["depth"]
            braces = np.frombuffer(text, np.uint8)
            starts = np.flatnonzero((change == 1) & (depth == FEATURE_DEPTH) & (braces == ord("{")))
            stops = np.flatnonzero((change == -1) & (depth == FEATURE_DEPTH - 1) & (braces == ord("}"))) + 1
            begins, ends = np.ones(len(starts), bool), np.ones(len(stops), bool)
            if row["depth"] >= FEATURE_DEPTH:  # begun in an earlier chunk
                starts, begins = np.append(0, starts), np.append(False, begins)
            if len(starts) > len(stops):  # goes on in the next chunk
                stops, ends = np.append(stops, len(text)), np.append(ends, False)
            parts = [text[a:b] for a, b in zip(starts, stops, strict=True)]
            n = len(parts)
            columns = [pa.array([row[c]] * n, t) for c, t in (("source_file", pa.string()), ("block", pa.int64()), ("chunk", pa.int64()))]
            columns += [pa.array(begins, pa.bool_()), pa.array(ends, pa.bool_()), pa.array(parts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["source_file", "block", "chunk", "begins", "ends", "text"])


def read_document_features(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``source_file, feature``: the JSON text of every Feature in the GeoJSON FeatureCollections under ``path``.

    A document may be larger than the memory of a task; one feature may not. Objects in a list at the top of the
    document count as features if their ``type`` is Feature. A document that is empty or ends before its last brace
    raises an error.
    """
    pieces = spark.read.option("lineSep", "}").text(path)
    place = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_block_start"]
    described = "source_file string, file_bytes long, block long, chunk long, text binary, bytes long, turns boolean, deeper long, deeper_in_text long"
    chunks = materialize(pieces.select(F.col("value").cast("binary"), *place).mapInArrow(partial(split_chunks, chunk_bytes=chunk_bytes), described))

    earlier = Window.partitionBy("source_file").orderBy("block", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(earlier), F.lit(0))
    state = chunks.drop("text").withColumn("in_text", before(F.col("turns").cast("int")) % 2 == 1)
    state = state.withColumn("deeper", F.when(F.col("in_text"), F.col("deeper_in_text")).otherwise(F.col("deeper")))
    state = materialize(state.withColumn("depth", before("deeper")))

    # The last piece has a brace too many if no brace ends the file; a byte order mark of three bytes is not in the pieces.
    ends = state.groupBy("source_file").agg(
        F.sum("deeper").alias("depth"), F.sum(F.col("turns").cast("int")).alias("turns"), (F.sum("bytes") - F.first("file_bytes")).alias("more")
    )
    added = F.when(F.col("more").isin(1, -2), 1).otherwise(0)
    broken = ends.where((F.col("turns") % 2 == 1) | (F.col("depth") + added != 0)).select("source_file")
    bad = [r.source_file for r in broken.limit(10).collect()]
    if bad:
        raise ValueError(f"GeoJSON documents that are cut off: {', '.join(bad)}")
    if len(pieces.inputFiles()) > ends.count():
        raise ValueError(f"empty GeoJSON documents in {path}")

    located = chunks.select("source_file", "block", "chunk", "text").join(
        state.select("source_file", "block", "chunk", "in_text", "depth"), ["source_file", "block", "chunk"]
    )
    parts = materialize(
        located.mapInArrow(find_features, "source_file string, block long, chunk long, begins boolean, ends boolean, text binary")
    ).withColumn("text", F.col("text").cast("string"))
    whole = F.col("begins") & F.col("ends")
    # A part without a begin belongs to the last feature begun before it.
    order = Window.partitionBy("source_file").orderBy("block", "chunk", "begins")
    cut = parts.where(~whole).withColumn("number", F.sum(F.col("begins").cast("int")).over(order))
    pieces_of = F.array_sort(F.collect_list(F.struct("block", "chunk", "text")))
    joined = cut.groupBy("source_file", "number").agg(F.array_join(F.transform(pieces_of, lambda p: p["text"]), "").alias("feature"))
    features = parts.where(whole).select("source_file", F.col("text").alias("feature")).unionByName(joined.drop("number"))
    return features.where(F.get_json_object("feature", "$.type") == "Feature")
