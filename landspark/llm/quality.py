"""Text quality from subword embeddings that are learned from labelled documents.

A text is a bag of features: its words, pairs of neighbouring words, and runs of two to
four bytes inside words. Each is hashed to a bucket with a small vector. The mean vector
of a text goes through a softmax layer; vectors and layer are learned together by
stochastic gradient descent. Case and punctuation count, since poor text often shows there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.llm.blocks import BLOCK_BYTES, text_bytes
from landspark.llm.toxicity import crc_fold

BUCKET_BITS = 15
STEP = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RUNS = (2, 3, 4)  # lengths of the byte runs


@cache
def byte_values() -> np.ndarray:
    """A random 64-bit value for each byte."""
    return np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(31))) * STEP
    return mixed ^ (mixed >> np.uint64(29))


def buckets(hashes: np.ndarray, kind: int) -> np.ndarray:
    """The bucket of each hash; the same hash of another ``kind`` of feature has another."""
    return (mix(hashes + np.uint64(kind)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature the buckets, and the bytes at which they begin, of all texts that ``offsets`` mark in ``data``.

    A byte run may begin or end with white space, which marks the edge of a word, but has none inside.
    The hash of a word pair is a difference, so every word said twice in a row falls into one bucket.
    """
    if not len(data):
        return
    space, value = SPACES[data], byte_values()[data]
    begins = ~space
    begins[1:] &= space[:-1]
    row_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[row_starts] = ~space[row_starts]
    words = np.flatnonzero(begins)
    whole, hashes, inside = mix(value), value, np.ones(len(data), bool)
    for length in RUNS:
        hashes = hashes[:-1] * STEP + value[length - 1 :]
        inside = inside[: len(hashes)]
        if length > 2:
            inside = inside & ~space[length - 2 : len(data) - 1]
        over = offsets[1:] - length + 1  # runs from here on leave their text
        over = over[(over >= 0) & (over < len(inside))]
        inside[over] = False
        at = np.flatnonzero(inside)
        yield buckets(hashes[at], length), at
        if length == 2:
            whole[at] += mix(hashes[at])
    if len(words):
        whole[space] = 0
        spoken = np.add.reduceat(whole, words)
        yield buckets(spoken, 0), words
        row = np.searchsorted(offsets, words, side="right")
        pairs = np.flatnonzero(row[1:] == row[:-1])
        yield buckets(spoken[pairs + 1] - spoken[pairs], 1), words[pairs]


def pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts in parts of about ``BLOCK_BYTES``, as bytes and where each text starts in them; long texts are parted at white space."""
    begin = 0
    while begin < len(data):
        end = min(begin + BLOCK_BYTES, len(data))
        if end < len(data):
            gap = np.flatnonzero(SPACES[data[begin:end]])
            end = begin + int(gap[-1]) + 1 if len(gap) else end
        yield data[begin:end], np.clip(offsets - begin, 0, end - begin)
        begin = end


@dataclass(frozen=True)
class QualityModel:
    """``vectors`` of the buckets and the softmax ``layer`` over their mean (one column each for poor and good)."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of good quality of each text.

        The softmax of two classes needs only the difference of their columns, which is taken
        per bucket beforehand: the mean of products is the product of the mean.
        """
        lean = (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float64)
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64)
        for part, starts in pieces(data, offsets):
            for found, at in features(part, starts):
                cuts = np.searchsorted(at, starts)
                total += np.diff(np.r_[0.0, np.cumsum(lean[found])][cuts])
                count += np.diff(cuts)
        lift = total / np.maximum(count, 1) + self.bias[1] - self.bias[0]
        return 1 / (1 + np.exp(-np.clip(lift, -30, 30)))


def train(bags: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, size: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 5) -> QualityModel:
    """Learn from texts, each given as its distinct buckets and their shares of its features.

    Every text in turn moves the vectors of its own buckets and the layer; the rate falls evenly to zero.
    """
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    layer, bias = np.zeros((size, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for i in draw.permutation(len(bags)):
            found, share = bags[i]
            mean = share @ vectors[found]
            out = np.exp(mean @ layer + bias - (mean @ layer + bias).max())
            miss = out / out.sum()
            miss[int(good[i])] -= 1
            pace = rate * (1 - done / steps)
            back = layer @ miss
            layer -= pace * np.outer(mean, miss)
            bias -= pace * miss
            # a bucket's pull counts by its share; long texts would hardly move their vectors otherwise
            vectors[found] -= (pace * len(found) ** 0.5) * np.outer(share, back)
            done += 1
    return QualityModel(vectors, layer, bias)


def text_features(texts: DataFrame) -> DataFrame:
    """``found, share, good`` for each row of ``text, good``: the distinct buckets of the text and their shares."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, counts = batch.slice(row, 1), np.zeros(1 << BUCKET_BITS, np.int64)
                for part, starts in pieces(*text_bytes(one.column("text"))):
                    for found, _ in features(part, starts):
                        counts += np.bincount(found, minlength=len(counts))
                found = np.flatnonzero(counts).astype(np.int32)
                share = (counts[found] / max(1, counts.sum())).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([found]), pa.array([share]), one.column("good")], ["found", "share", "good"])

    return texts.select("text", "good").mapInArrow(extract, "found array<int>, share array<float>, good int")


def labelled_texts(docs: DataFrame, labels: DataFrame, fold_left_out: int | None = None, limit: int = 4000) -> DataFrame:
    """``text, good`` of about ``limit`` labelled documents at most, chosen by a hash of their id.

    ``fold_left_out`` names a quarter of the ids that is left out. Only so many chosen labels are sent to the documents.
    """
    labels = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("quality").cast("int").alias("good"))
    if fold_left_out is not None:
        labels = labels.where(crc_fold(F.col("doc_id")) != fold_left_out)
    share = min(1.0, limit / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "good")


def fit_quality(texts: DataFrame) -> QualityModel:
    """Learn from a bounded table of ``text, good``, as :func:`labelled_texts` gives.

    The driver receives at most one number pair per bucket for each text, however long it is.
    Without rows every score is 0.5; with one class only, scores lean to it.
    """
    rows = text_features(texts).toArrow()
    found, share = ([cell.values.to_numpy() for cell in rows[name]] for name in ("found", "share"))
    good = rows["good"].to_numpy()
    order = sorted(range(len(good)), key=lambda i: (good[i], found[i].tobytes(), share[i].tobytes()))  # however rows are dealt to tasks
    return train([(found[i], share[i]) for i in order], good[order])


def quality(text: Column, model: QualityModel) -> Column:
    """The score of a text from 0 to 1, higher for good quality; a null text scores like an empty one."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(*text_bytes(texts)))

    return score.asNondeterministic()(text)  # so that the optimizer never runs it twice


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from learning."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality(labelled_texts(docs, labels, fold_left_out=2))
    scored = docs.select("doc_id", (crc_fold(F.col("doc_id")) == 2).alias("held_out"), quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
