"""Find licence notices in documents, however their lines are wrapped.

A notice may run over several lines, with comment signs between them, but not over a line
without words. Passages that share most word pairs with any well-known wording are looked
at. A logistic regression over hashed words and word pairs names the licence family of such
a passage, and the passage counts only if it also matches a wording of that family. The
chance of the family against that of no notice, seen with the surroundings, is the
confidence. The classifier learns from varied copies of the wordings, and from ordinary
lines of the corpus and notices of other licences, which are of no family.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.llm.blocks import BLOCK_BYTES, text_bytes
from landspark.llm.words import find_words

GNU_TERMS = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
# What each licence family is called, without lead-in words and version numbers, and sentences of its notices.
NOTICES = {
    "Apache": ("Apache License", "Apache Software License", "Apache 2.0", "apache.org/licenses/LICENSE"),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "BSD-style license",
        "BSD 2-Clause",
        "BSD 3-Clause",
        "BSD 4-Clause",
        "Clause BSD",
    ),
    "CC BY": ("Creative Commons Attribution", "creativecommons.org/licenses/by"),
    "CC BY-NC": (
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution Non-Commercial",
        "creativecommons.org/licenses/by-nc",
    ),
    "CC BY-SA": (
        "Creative Commons Attribution-ShareAlike",
        "Creative Commons Attribution Share-Alike",
        "creativecommons.org/licenses/by-sa",
    ),
    "CC0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
        "Creative Commons Zero",
        "creativecommons.org/publicdomain/zero",
    ),
    "GPL": (GNU_TERMS.format("General Public License"), "GNU General Public License", "GNU Public License", "GNU GPL"),
    "LGPL": (
        GNU_TERMS.format("Lesser General Public License"),
        GNU_TERMS.format("Library General Public License"),
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "MIT/X11 License",
        "opensource.org/licenses/MIT",
    ),
    "MPL": ("Mozilla Public License", "mozilla.org/MPL"),
    "all rights reserved": ("All rights reserved",),
}
# Notices of licences of no family here that are much like those of a family.
OTHERS = (
    GNU_TERMS.format("Affero General Public License"),
    "Creative Commons Attribution-NoDerivatives",
    "Creative Commons Attribution-NoDerivs",
    "Creative Commons Attribution No Derivatives",
    "creativecommons.org/licenses/by-nd",
)
# Short names, which make a notice only together with other words.
SHORT_NAMES = {
    "Apache": ("Apache",),
    "BSD": ("BSD",),
    "CC BY": ("CC BY",),
    "CC BY-NC": ("CC BY-NC",),
    "CC BY-SA": ("CC BY-SA",),
    "CC0": ("CC0",),
    "GPL": ("GPL", "GPLv2", "GPLv3"),
    "LGPL": ("LGPL", "LGPLv2", "LGPLv3"),
    "MIT": ("MIT",),
    "MPL": ("MPL",),
}
USES = ("{} License", "{} licensed", "{} terms", "terms of the {}", "License: {}", "SPDX-License-Identifier: {}") + tuple(
    f"{verb} under {article}{{}}" for verb in ("licensed", "released", "distributed", "available") for article in ("", "the ", "a ")
)
VERSIONED = ("CC BY", "CC BY-NC", "CC BY-SA", "CC0", "GPL", "LGPL", "MPL")


def with_short_names(family: str, notices: tuple[str, ...]) -> tuple[str, ...]:
    """``notices`` and those that the short names of a family make."""
    versions = tuple(f"{{}} {n}" for n in (1, 2, 3, 4)) if family in VERSIONED else ()
    return notices + tuple(use.format(name) for name in SHORT_NAMES.get(family, ()) for use in USES + versions)


NOTICES = {family: with_short_names(family, notices) for family, notices in NOTICES.items()}
OTHERS += tuple(use.format("CC BY-ND") for use in (*USES, "{} 1", "{} 2", "{} 3", "{} 4"))
FAMILIES = list(NOTICES)
FEATURES = 1 << 15
FOUND = "array<struct<paragraph:int,family:string,confidence:double>>"
# Signs outside ASCII that part words, such as curly quotes and no-break spaces.
SIGNS = "[\u00a0-\u00bf\u2000-\u206f]"
AROUND = 3  # words on each side of a notice that the classifier also sees


def varied(notice: str, draws: random.Random) -> str:
    """A notice as documents have it: some words lost but for names, a year or a name before it, other words behind."""
    words = [w for w in notice.split() if w[0].isupper() or draws.random() > 0.08]
    before = draws.choice(("", "", "Copyright 2021. ", "(c) 2019 The Authors. ", "This file is ", "Released under the ", "This work is licensed under a "))
    return before + " ".join(words) + draws.choice(("", ".", ".", " (see LICENSE).", ", version 2.0.", " 4.0 International License", "-3.0-or-later"))


def word_hash(word: str) -> np.uint64:
    data = np.frombuffer(word.encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]))[2][0]


SPELLINGS = [(word_hash(f"licence{end}"), word_hash(f"license{end}")) for end in ("", "d", "s")]


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and line of every word of all texts, the first word of each text, and the first line of each text (one entry more than texts)."""
    data, offsets = text_bytes(pc.replace_substring_regex(texts, SIGNS, " "))
    starts = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    starts = starts[starts < len(data)]
    begins, _, hashes, line = find_words(data, np.append(starts, len(data)))
    for british, american in SPELLINGS:
        hashes[hashes == british] = american
    return hashes, line, np.searchsorted(begins, offsets), np.searchsorted(starts, offsets)


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (hashes[:-1] * np.uint64(31) + hashes[1:]) * np.uint64(0x9E3779B97F4A7C15)


def features(hashes: np.ndarray, passages: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed words and word pairs of passages, given by their first word and the word after their last."""
    parts = [np.concatenate([hashes[a:b], pair_hashes(hashes[a:b])]) for a, b in passages]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return rows, (np.concatenate([np.zeros(0, np.uint64), *parts]) >> np.uint64(49)).astype(np.int64)


def class_scores(rows: np.ndarray, index: np.ndarray, weights: np.ndarray, n_rows: int) -> np.ndarray:
    """The linear score of every row for each family and, last, for none."""
    counts = np.bincount(rows, minlength=n_rows)
    scores = np.zeros((n_rows, weights.shape[1]), np.float32)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        scores[filled] = np.add.reduceat(weights[index], starts, axis=0) / np.sqrt(counts[filled])[:, None]
    return scores


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit_classifier(ordinary: list[str], copies: int = 12, steps: int = 120) -> np.ndarray:
    """Weights of a multinomial logistic regression, divided by the temperature that suits held-out examples."""
    draws = random.Random(3)
    notices = [(n, k) for k, own in enumerate([*NOTICES.values(), OTHERS]) for n in own for _ in range(max(copies, 10 * copies // len(own)))]
    known = [(varied(n, draws), k) for n, k in notices]
    examples = known + [(t, len(FAMILIES)) for t in ordinary if not find_notices(*read_words(pa.array([t]))[:2], np.zeros(1, int))]
    draws.shuffle(examples)
    hashes, _, first, _ = read_words(pa.array([t for t, _ in examples]))
    rows, index = features(hashes, list(zip(first[:-1], first[1:])))
    target = np.eye(len(FAMILIES) + 1, dtype=np.float32)[[k for _, k in examples]]
    counts = np.bincount(rows, minlength=len(examples))
    value = 1 / np.sqrt(counts[rows])
    learn = np.arange(len(examples)) % 5 > 0
    weights, squares = np.zeros((FEATURES, target.shape[1]), np.float32), np.full((FEATURES, target.shape[1]), 1e-6, np.float32)
    for _ in range(steps):
        error = (softmax(class_scores(rows, index, weights, len(examples))) - target) * learn[:, None] / learn.sum()
        slope = np.column_stack([np.bincount(index, value * e[rows], FEATURES) for e in error.T]) + 1e-6 * weights
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
    scores, kept = class_scores(rows, index, weights, len(examples))[~learn], target[~learn]
    loss = lambda t: -np.log(np.maximum((softmax(scores / t) * kept).sum(axis=1), 1e-9)).mean()
    return weights / min((0.25, 0.5, 1.0, 1.5, 2.0, 3.0), key=loss) if len(scores) else weights


NOTICE_PAIRS = [
    (k, np.unique(pair_hashes(read_words(pa.array([n]))[0]))) for k, notices in enumerate([*NOTICES.values(), OTHERS]) for n in notices
]
PAIRS = np.unique(np.concatenate([pairs for _, pairs in NOTICE_PAIRS]))
IN_NOTICE = np.array([np.isin(PAIRS, pairs) for _, pairs in NOTICE_PAIRS])


def find_notices(hashes: np.ndarray, line: np.ndarray, first_lines: np.ndarray) -> list[tuple[int, int, set[int]]]:
    """First word, last word and possible family numbers of the passages with the word pairs of a notice.

    A name needs all of its pairs, a sentence four fifths. Of passages that overlap, the one with the
    most pairs of its notice counts, with the families of all. It is left out if that notice is of no family.
    """
    if len(hashes) < 2:
        return []
    pairs = pair_hashes(hashes)
    number = np.minimum(np.searchsorted(PAIRS, pairs), len(PAIRS) - 1)
    # A paragraph ends at a line without words and with its text.
    ends = (np.diff(line) > 1) | (np.searchsorted(first_lines, line[1:], "right") > np.searchsorted(first_lines, line[:-1], "right"))
    hits = np.flatnonzero((PAIRS[number] == pairs) & ~ends)
    number, place = number[hits], hits + 1000 * np.cumsum(ends)[hits]
    found = []
    for (family, own), member in zip(NOTICE_PAIRS, IN_NOTICE, strict=True):
        at = np.flatnonzero(member[number])
        least = len(own) if len(own) < 10 else -(-4 * len(own) // 5)
        reach = len(own) if len(own) < 10 else len(own) + len(own) // 4
        if len(at) < least:
            continue
        spots = place[at]
        stops = np.searchsorted(spots, spots + reach)
        for i in np.flatnonzero(stops - np.arange(len(at)) >= least).tolist():
            inside = at[i : stops[i]]
            have = len(set(number[inside].tolist()))
            if have >= least:
                found.append((-have, int(hits[inside[-1]] - hits[inside[0]]), int(hits[inside[0]]), family))
    taken, chosen = np.full(len(hashes), -1), []
    for _, length, start, family in sorted(found):
        others = set(taken[start : start + length + 2].tolist()) - {-1}
        for i in others:
            chosen[i][2].add(family)
        if not others:
            taken[start : start + length + 2] = len(chosen)
            chosen.append((start, start + length + 1, {family}, family))
    return sorted(((a, b, families) for a, b, families, best in chosen if best < len(FAMILIES)), key=lambda c: c[0])


def classifier_for(docs: DataFrame, text_col: str = "text", ordinary: int = 2000) -> np.ndarray:
    """A classifier whose idea of an ordinary paragraph comes from about ``ordinary`` paragraphs of ``docs``, chosen by their hash."""
    texts = docs.select(F.col(text_col).alias("text")).where(F.length("text") > 0)
    share = min(1.0, ordinary / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    lines = chosen.select(F.split("text", "\n").alias("lines"))
    one = F.get("lines", F.pmod(F.xxhash64("lines"), F.size("lines")).cast("int"))
    return fit_classifier([r.line for r in lines.select(F.substring(one, 1, 2000).alias("line")).collect()])


def licence_notices(text: Column, weights: np.ndarray, least: float = 0.5) -> Column:
    """The licence notices of a text: ``paragraph`` (number of the line, from 0, in which the notice begins), ``family``, ``confidence``.

    ``confidence`` is the chance of the family against that of no notice, and at least ``least``. A
    family counts once for each line. A null or empty text has none.
    """

    def search(texts: pa.Array) -> list[list[dict]]:
        hashes, line, _, first_lines = read_words(texts)
        notices = find_notices(hashes, line, first_lines)
        passages = [
            (max(a - AROUND, int(np.searchsorted(line, line[a]))), min(b + 1 + AROUND, int(np.searchsorted(line, line[b], "right"))))
            for a, b, _ in notices
        ]
        chances = softmax(class_scores(*features(hashes, passages), weights, len(passages)))
        named = class_scores(*features(hashes, [(a, b + 1) for a, b, _ in notices]), weights, len(notices))[:, :-1].argmax(axis=1)
        found: list[dict[tuple, float]] = [{} for _ in range(len(texts))]
        for (start, _, confirmed), family, chance in zip(notices, named.tolist(), chances.astype(float), strict=True):
            sure = float(chance[family] / max(chance[family] + chance[-1], 1e-30))
            if sure >= least and family in confirmed:
                doc = int(np.searchsorted(first_lines, line[start], "right")) - 1
                key = int(line[start] - first_lines[doc]), FAMILIES[family]
                found[doc][key] = max(sure, found[doc].get(key, 0.0))
        return [[{"paragraph": n, "family": f, "confidence": c} for (n, f), c in own.items()] for own in found]

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("family", pa.string()), ("confidence", pa.float64())]))
        for texts in batches:
            ends, found, begin = text_bytes(texts)[1][1:], [], 0
            while begin < len(texts):
                base = ends[begin - 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, side="right")))
                found += search(texts[begin:end])
                begin = end
            yield pa.array(found, kind)

    return scan.asNondeterministic()(text)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence families that each document names, and its notices."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", licence_notices(F.col("text"), classifier_for(docs)).alias("notices"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
