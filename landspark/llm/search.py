"""Ranked lexical search: the best documents of a corpus for each item of a query set.

Every task deals its documents into shards and inverts those terms that some item asks for.
Postings lie in blocks of 256 neighbouring documents, with a bound on what a block can add to
a score. Per item, lists whose bounds together cannot reach the current best documents only add
to candidates that other lists bring up, and a block is unpacked only while such a candidate in it
can still get in. Each task keeps its best documents per item; the few rows of all tasks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landspark.llm.blocks import blocks, text_bytes
from landspark.llm.words import find_words

SHARD_DOCS = 1 << 16
SHARD_WORDS = 1 << 22  # found query terms; a shard may go over by one block of text


@dataclass(frozen=True)
class Corpus:
    """What scores need to know: documents with terms, all their terms, and the documents with each query term."""

    documents: int
    words: int
    spread: dict[int, int]

    def weight(self, term: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.spread.get(term, 0) + 1)))

    def impact(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What a term adds per unit of weight; more for more occurrences, less in longer documents."""
        norm = 50 + 50 * length * self.documents // max(1, self.words)
        return 1_000_000_000 * times // (1000 * times + 20 * norm)


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Shard:
    """Inverted lists of up to 65,536 documents with packed postings: a byte for the document within its block, one for the count."""

    def __init__(self, corpus: Corpus, terms: np.ndarray, docs: np.ndarray, lengths: np.ndarray):
        """From one entry per occurrence: the number of its term and of its document."""
        self.corpus, self.lengths = corpus, lengths
        posting, times = np.unique(terms.astype(np.int64) << 16 | docs, return_counts=True)
        self.low = (posting & 255).astype(np.uint8)
        self.times = np.minimum(times, 255).astype(np.uint8)
        self.often = np.flatnonzero(times >= 255)
        self.often_times = times[self.often]
        block = posting >> 8
        self.starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]]) if len(block) else np.zeros(0, np.int64)
        self.ends = np.r_[self.starts[1:], len(block)].astype(np.int64)[: len(self.starts)]
        self.block, self.term = block[self.starts] & 255, block[self.starts] >> 8
        if len(block):
            most = np.maximum.reduceat(times, self.starts)
            shortest = np.minimum.reduceat(lengths[posting & 0xFFFF], self.starts)
            self.bounds = corpus.impact(most, shortest)

    def list_of(self, term: int) -> slice:
        """The blocks of a term."""
        return slice(*np.searchsorted(self.term, [term, term + 1]))

    def unpack(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of all postings in some blocks of one term."""
        at = ranges(self.starts[found], self.ends[found])
        docs = np.repeat(self.block[found], self.ends[found] - self.starts[found]) << 8 | self.low[at]
        times = self.times[at].astype(np.int64)
        capped = np.flatnonzero(times == 255)
        times[capped] = self.often_times[np.searchsorted(self.often, at[capped])]
        return docs, self.corpus.impact(times, self.lengths[docs])

    def search(self, terms: np.ndarray, weights: np.ndarray, floor: int, best: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``best`` of all shards, with their scores; ``floor`` is the least score that still counts."""
        lists = [(w, self.list_of(t)) for t, w in zip(terms.tolist(), weights.tolist())]
        lists = [(w * int(self.bounds[s].max()), w, s) for w, s in lists if w > 0 and s.start < s.stop]
        lists.sort(key=lambda entry: entry[0])
        reach = np.cumsum([bound for bound, _, _ in lists])
        lesser = int(np.searchsorted(reach, floor))  # lists that cannot reach the floor even together
        scores = np.zeros(len(self.lengths), np.int64)
        for _, weight, own in lists[lesser:]:
            docs, impacts = self.unpack(np.arange(own.start, own.stop))
            scores[docs] += weight * impacts
        found = np.flatnonzero(scores)
        if len(found) > best:
            floor = max(floor, int(np.partition(scores[found], -best)[-best]))
        rest = np.zeros((lesser + 1, 256), np.int64)  # what the lists up to each one can still add in a block
        for i, (_, weight, own) in enumerate(lists[:lesser]):
            rest[i + 1] = rest[i]
            rest[i + 1, self.block[own]] += weight * self.bounds[own]
        for i in range(lesser, 0, -1):
            found = found[scores[found] + rest[i, found >> 8] >= floor]
            _, weight, own = lists[i - 1]
            wanted = np.zeros(256, bool)
            wanted[found >> 8] = True
            docs, impacts = self.unpack(own.start + np.flatnonzero(wanted[self.block[own]]))
            scores[docs] += weight * impacts
        found = found[scores[found] >= max(floor, 1)]
        return found, scores[found]


@dataclass(frozen=True)
class Queries:
    """Items with their distinct terms, as numbers into ``terms``, the sorted hashes of all of them."""

    items: list
    wanted: list[np.ndarray]
    terms: np.ndarray

    @classmethod
    def of(cls, rows: list) -> Queries:
        terms = np.unique(np.array([t for r in rows for t in r.terms], np.int64).view(np.uint64))
        number = lambda found: np.searchsorted(terms, np.array(found, np.int64).view(np.uint64))
        return cls([r.item_id for r in rows], [number(r.terms) for r in rows], terms)

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The number of each occurring query term and its row, and the number of all terms of each row."""
        _, _, hashes, rows = find_words(*text_bytes(texts))
        at = np.minimum(np.searchsorted(self.terms, hashes), max(0, len(self.terms) - 1))
        hit = self.terms[at] == hashes if len(self.terms) else np.zeros(len(hashes), bool)
        return at[hit], rows[hit], np.bincount(rows, minlength=len(texts))


class Best:
    """The best documents per item so far: highest score first, then lowest id."""

    def __init__(self, items: int, limit: int):
        self.limit, self.docs, self.scores = limit, [np.zeros(0, np.int64)] * items, [np.zeros(0, np.int64)] * items

    def floor(self, item: int) -> int:
        return int(self.scores[item][-1]) if len(self.scores[item]) == self.limit else 0

    def add(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.concatenate([self.docs[item], docs]), np.concatenate([self.scores[item], scores])
        order = np.lexsort((docs, -scores))[: self.limit]
        self.docs[item], self.scores[item] = docs[order], scores[order]


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, terms``: hashes of the distinct terms of each item; rows of one id are one item."""

    @F.arrow_udf("array<bigint>")
    def terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            _, _, hashes, rows = find_words(*text_bytes(texts))
            cuts = np.searchsorted(rows, np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes.view(np.int64)))

    found = items.select("item_id", F.array_distinct(terms.asNondeterministic()(F.col("text"))).alias("terms"))
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def corpus_of(docs: DataFrame, queries: Queries) -> Corpus:
    """Count documents, terms, and documents per query term, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words, spread = 0, 0, np.zeros(len(queries.terms), np.int64)
        for part in blocks(batches):
            at, rows, lengths = queries.occurrences(part.column("text"))
            documents, words = documents + np.count_nonzero(lengths), words + lengths.sum()
            once = np.unique(rows * len(spread) + at)
            spread += np.bincount(once % max(1, len(spread)), minlength=len(spread))
        seen = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-2, -1, seen]), pa.array(np.r_[documents, words, spread[seen]])], ["term", "n"])

    sums = {r.term: r.n for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return Corpus(sums.pop(-2, 0), sums.pop(-1, 0), sums)


def shard_rows(docs: DataFrame, queries: Queries, corpus: Corpus, best: int) -> DataFrame:
    """``item, doc_id, score``: the best documents of every task for each item."""
    weights = np.array([corpus.weight(t) for t in range(len(queries.terms))], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, held, size, found = Best(len(queries.items), best), [], 0, 0

        def finish() -> None:
            ids, at, rows, lengths = (np.concatenate(column) for column in zip(*held))
            shard = Shard(corpus, at, rows, lengths)
            for item, terms in enumerate(queries.wanted):
                if len(shard.starts):
                    docs, scores = shard.search(terms, weights[terms], top.floor(item), best)
                    top.add(item, ids[docs], scores)

        for part in blocks(batches):
            for begin in range(0, part.num_rows, SHARD_DOCS):
                rows = part.slice(begin, SHARD_DOCS)
                if held and (size + rows.num_rows > SHARD_DOCS or found > SHARD_WORDS):
                    finish()
                    held, size, found = [], 0, 0
                at, row, lengths = queries.occurrences(rows.column("text"))
                held.append((rows.column("doc_id").to_numpy(zero_copy_only=False), at, row + size, lengths))
                size, found = size + rows.num_rows, found + len(at)
        if held:
            finish()
        items = np.repeat(np.arange(len(top.docs)), [len(d) for d in top.docs])
        columns = [items, *(np.concatenate([np.zeros(0, np.int64), *c]) for c in (top.docs, top.scores))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(search, "item long, doc_id long, score long")


def ranked(rows: DataFrame, keys: list[str], best: int) -> DataFrame:
    """``rows`` with their ``rank`` among those of equal ``keys``, up to ``best``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search(docs: DataFrame, items: DataFrame, best: int = 50, items_at_once: int = 20_000) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` highest-scoring documents for each item, equal scores by ascending id.

    ``docs`` has an integer ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A term is a run of digits, letters
    and characters outside ASCII; only A-Z become small. Every document is searched for every item; a document without a term of
    an item is not among its results, nor is an item without any. Null texts have no terms. Repeated rows are documents of their
    own. A document without an id counts for the weights of terms but is never found. More than ``items_at_once`` items are
    taken in several scans, so that tasks hold a bounded number.
    """
    terms = item_terms(items)
    scans = max(1, math.ceil(terms.count() / items_at_once))
    results = []
    for scan in range(scans):
        queries = Queries.of(terms.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == scan).collect())
        rows = shard_rows(docs, queries, corpus_of(docs, queries), best)
        # first within parts of the tasks, so that no task merges the rows of all of them
        merged = ranked(rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))), ["item", "part"], best)
        merged = ranked(merged, ["item"], best)
        names = docs.sparkSession.createDataFrame(list(enumerate(queries.items)), f"item long, item_id {dict(items.dtypes)['item_id']}")
        results.append(merged.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return whole


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that are closest in wording to each benchmark item, to find where its content may come from."""
    docs, items = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return search(docs, items)
