"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from landspark.llm import search as s

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plainly(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    spread = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n // max(1, total)
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t]), i))
        top = sorted(x for x in scores if x[0] < 0 and x[1] is not None)[:best]
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(top, 1)}
    return found


@pytest.fixture(scope="module")
def corpus():
    draw = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(300)]
    odds = 1 / np.arange(1, 301)
    text = lambda n: " ".join(draw.choice(vocabulary, n, p=odds / odds.sum()))
    docs = [(int(i), text(draw.integers(1, 60))) for i in draw.permutation(3000)]
    docs += [(4000 + i, docs[7][1]) for i in range(80)]  # ties
    docs += [(5000, None), (5001, ""), (5002, "..."), (5003, "w250 " * 400), (None, "w250 w251"), (5004, "Éa İx W9"), (5005, "éa")]
    items = [(f"q{i}", text(draw.integers(1, 25))) for i in range(40)]
    items += [("tied", docs[7][1]), ("none", "unheard"), ("null", None), ("odd", "W250, Éa\tİx"), ("twice", "w1"), ("twice", "w200")]
    return docs, items


def test_like_scoring_all_documents(spark, docs, corpus):
    given, items = corpus
    merged = [i for i in items if i[0] != "twice"] + [("twice", "w1 w200")]
    table = spark.createDataFrame(items, "item_id string, text string")
    for best in (50, 3):
        found = s.search(docs(*given).repartition(3), table, best)
        assert {tuple(r) for r in found.collect()} == plainly(given, merged, best)
    several = s.search(docs(*given), table, 5, items_at_once=15)
    assert {tuple(r) for r in several.collect()} == plainly(given, merged, 5)
    assert s.search(docs().limit(0), table).count() == 0 and s.search(docs(*given), table.limit(0)).count() == 0


def test_blocks_are_skipped_without_changing_results():
    draw = np.random.default_rng(6)
    size = 20_000
    lengths = draw.integers(20, 400, size)
    spread = [np.sort(draw.choice(size, n, replace=False)) for n in (15_000, 9000, 700, 60)]
    times = [draw.integers(1, 4, len(d)) for d in spread]
    times[0][:3] = 300  # more than a byte holds
    known = s.Corpus(size, int(lengths.sum()), {t: len(d) for t, d in enumerate(spread)})
    at = np.concatenate([np.repeat(t, n.sum()) for t, n in enumerate(times)])
    docs = np.concatenate([np.repeat(d, n) for d, n in zip(spread, times)])
    shard = s.Shard(known, at, docs, lengths)
    unpacked = []
    whole = shard.unpack
    shard.unpack = lambda found: (unpacked.append(len(found)), whole(found))[1]
    weights = np.array([known.weight(t) for t in range(4)])
    every = np.zeros(size, np.int64)
    for t, (d, n) in enumerate(zip(spread, times)):
        every[d] += weights[t] * known.impact(n, lengths[d])
    want = np.lexsort((np.arange(size), -every))[:10]
    for floor in (0, int(every[want[-1]])):  # nothing known yet, and the tenth score known from another shard
        unpacked.clear()
        top = s.Best(1, 10)
        top.add(0, *shard.search(np.arange(4), weights, floor, 10))
        assert top.docs[0].tolist() == want.tolist() and top.scores[0].tolist() == every[want].tolist()
    assert sum(unpacked) < len(shard.starts)
