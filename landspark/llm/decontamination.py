"""Find and remove passages of benchmark items in a training corpus.

Every task indexes its documents in shards of a few megabytes. Only stretches of
words that all occur in the benchmark can hold a phrase, so the FM-index of a shard
covers those stretches, and all phrases are searched in it at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.llm.blocks import BLOCK_BYTES, text_bytes
from landspark.llm.fm_index import FMIndex
from landspark.llm.words import find_words
from landspark.session import materialize

OVERLAP = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,length:int>>>"
FILTER_BITS = 22


@dataclass
class Phrases:
    """Windows of benchmark words: ``words[start:start + length]``, and the items that hold each window."""

    number_of: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    holders: np.ndarray
    holder_ends: np.ndarray
    items: list[str]
    known: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        """Each run of ``window`` words of an item, or all words of a shorter one."""
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        first, last, hashes, row = find_words(data, offsets)
        text = data.tobytes().lower()
        number_of: dict[bytes, int] = {}
        numbers = [number_of.setdefault(text[a:b], len(number_of) + 1) for a, b in zip(first.tolist(), last.tolist())]
        words = np.array(numbers, np.int64)
        counts = np.bincount(row, minlength=len(items))
        begins = np.cumsum(counts) - counts
        windows: dict[bytes, tuple[int, int, set[int]]] = {}
        for item, (begin, n) in enumerate(zip(begins.tolist(), counts.tolist())):
            length = min(window, n)
            for start in range(begin, begin + n - length + 1 if n else begin):
                key = words[start : start + length].tobytes()
                windows.setdefault(key, (start, length, set()))[2].add(item)
        found = list(windows.values())
        known = np.zeros(1 << FILTER_BITS, bool)
        known[hashes >> np.uint64(64 - FILTER_BITS)] = True
        return cls(
            number_of,
            words,
            np.array([f[0] for f in found], np.int64),
            np.array([f[1] for f in found], np.int64),
            np.array([i for f in found for i in sorted(f[2])], np.int64),
            np.cumsum([len(f[2]) for f in found], dtype=np.int64),
            ["" if i is None else str(i) for i, _ in items],
            known,
        )


def stretches(possible: np.ndarray, row: np.ndarray, least: int) -> np.ndarray:
    """Numbers of the words in runs of at least ``least`` possible words of one row."""
    at = np.flatnonzero(possible)
    if not len(at):
        return at
    new = np.r_[True, (np.diff(at) > 1) | (np.diff(row[at]) > 0)]
    run = np.cumsum(new) - 1
    return at[np.bincount(run)[run] >= least]


def occurrences(phrases: Phrases, data, first, last, hashes, row) -> tuple[np.ndarray, np.ndarray]:
    """Word number and phrase number of every phrase occurrence in a shard."""
    nothing = np.zeros(0, np.int64)
    if not len(phrases.starts):
        return nothing, nothing
    kept = stretches(phrases.known[hashes >> np.uint64(64 - FILTER_BITS)], row, int(phrases.lengths.min()))
    if not len(kept):
        return nothing, nothing
    text = data.tobytes().lower()
    exact = [phrases.number_of.get(text[a:b], 0) for a, b in zip(first[kept].tolist(), last[kept].tolist())]
    gap = np.r_[False, (np.diff(kept) > 1) | (np.diff(row[kept]) > 0)]
    place = np.arange(len(kept)) + np.cumsum(gap)
    shard, word_at = np.zeros(place[-1] + 1, np.int64), np.zeros(place[-1] + 1, np.int64)
    shard[place], word_at[place] = exact, kept
    index = FMIndex(shard, len(phrases.number_of))
    low, high = index.search(phrases.words, phrases.starts, phrases.lengths)
    counts = high - low
    phrase = np.repeat(np.arange(len(low)), counts)
    rows = np.repeat(low, counts) + np.arange(len(phrase)) - np.repeat(np.cumsum(counts) - counts, counts)
    return word_at[index.locate(rows)], phrase


def search_shard(phrases: Phrases, texts: pa.Array, before: list[dict | None]) -> list[dict]:
    """The overlap of each text with the phrases, joined to what earlier phrases found."""
    data, offsets = text_bytes(texts)
    first, last, hashes, row = find_words(data, offsets)
    word, phrase = occurrences(phrases, data, first, last, hashes, row)
    n_words = np.bincount(row, minlength=len(texts))
    begins = np.cumsum(n_words) - n_words
    found = [{"n_words": n, "n_hit": 0, "items": [], "spans": []} for n in n_words.tolist()]
    touched = set(row[word].tolist()) | {i for i, b in enumerate(before) if b and b["n_hit"]}
    cover = np.zeros(len(first) + 1, np.int64)
    np.add.at(cover, word, 1)
    np.add.at(cover, word + phrases.lengths[phrase], -1)
    hit = np.cumsum(cover)[:-1] > 0
    pairs = np.unique(row[word] * len(phrases.starts) + phrase) if len(word) else word
    items: dict[int, set[int]] = {}
    for pair in pairs.tolist():
        doc, number = divmod(pair, len(phrases.starts))
        end = int(phrases.holder_ends[number])
        begin = int(phrases.holder_ends[number - 1]) if number else 0
        items.setdefault(doc, set()).update(phrases.holders[begin:end].tolist())
    for doc in touched:
        begin, end, base = int(begins[doc]), int(begins[doc] + n_words[doc]), int(offsets[doc])
        letters = np.r_[0, np.cumsum((data[base : int(offsets[doc + 1])] & 0xC0) != 0x80)]
        starts, ends = letters[first[begin:end] - base], letters[last[begin:end] - base]
        own, old = hit[begin:end].copy(), before[doc] or {"items": [], "spans": []}
        for span in old["spans"]:
            own |= (starts >= span["start"] - 1) & (ends < span["start"] + span["length"])
        edges = np.flatnonzero(np.diff(np.r_[0, own.astype(np.int8), 0]))
        found[doc] |= {
            "n_hit": int(own.sum()),
            "items": sorted({phrases.items[i] for i in items.get(doc, ())} | set(old["items"])),
            "spans": [
                {"start": int(starts[a]) + 1, "length": int(ends[b - 1] - starts[a])}
                for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())
            ],
        }
    return found


def overlap_type() -> pa.DataType:
    span = pa.struct([("start", pa.int32()), ("length", pa.int32())])
    return pa.struct(
        [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]
    )


def with_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    overlap_col: str = "overlap",
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add what each document shares with benchmark items, as the struct column ``overlap_col``.

    Words are runs of letters and digits (any character outside ASCII counts) with A-Z lower-cased.
    ``window`` consecutive words of an item, or all words of a shorter item, are a phrase.
    The struct holds ``n_words``, ``n_hit`` (words inside an occurrence of a phrase), ``items`` (ids, as
    sorted strings, of items with an occurring phrase) and ``spans`` (merged stretches of hit
    words in code points, counted from 1).

    A null or empty text has no words and an empty benchmark hits nothing; an item without an id has the
    id ''. Repeated rows are judged alike, other columns stay, one named ``overlap_col`` is replaced.
    The benchmark goes to every task in blocks of about ``block_bytes`` of text, one pass over the documents each.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // block_bytes
    docs = docs.withColumn(overlap_col, F.lit(None).cast(OVERLAP))
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases.of([(r.item, r.text) for r in rows], window))

        @F.arrow_udf(OVERLAP)
        def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, before in batches:
                found, begin = [], 0
                ends = text_bytes(texts)[1][1:]
                while begin < len(texts):
                    base = ends[begin - 1] if begin else 0
                    end = max(begin + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
                    part = slice(begin, end)
                    found += search_shard(phrases.value, texts[part], before[part].to_pylist())
                    begin = end
                yield pa.array(found, overlap_type())

        docs = docs.withColumn(overlap_col, search.asNondeterministic()(F.col(text_col), F.col(overlap_col)))
        if block + 1 < n_blocks:
            docs = materialize(docs)
    return docs


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` less its spans (as :func:`with_benchmark_overlap` gives them)."""
    begin = F.struct(F.lit("").alias("kept"), F.lit(1).alias("next"))
    rest = F.aggregate(
        spans,
        begin,
        lambda a, s: F.struct(
            F.concat(a["kept"], F.substring(text, a["next"], s["start"] - a["next"])).alias("kept"),
            (s["start"] + s["length"]).alias("next"),
        ),
        lambda a: F.concat(a["kept"], F.substring(text, a["next"], F.length(text))),
    )
    return F.when(F.size(spans) > 0, rest).otherwise(text)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of ten words that it shares with benchmark items."""
    found = with_benchmark_overlap(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
        spark.read.parquet(f"{data_dir}/benchmark.parquet"),
    ).select("doc_id", "overlap.*")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
