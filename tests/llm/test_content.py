"""Benchmark overlap, toxicity, language and licence notices. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from landspark.llm.decontamination import with_benchmark_overlap, without_spans
from landspark.llm.fm_index import FMIndex
from landspark.llm.language import fit_profiles, language
from landspark.llm.licences import fit_classifier, licence_notices
from landspark.llm.toxicity import fit_lexicon, fold, toxicity


def test_index_finds_every_place_of_a_phrase():
    import numpy as np

    draws = random.Random(4)
    text = [draws.randint(0, 4) for _ in range(600)]
    words = np.array([1, 2, 3, 3, 1, 4, 4, 4], np.int64)
    starts, lengths = np.array([0, 2, 5, 0]), np.array([2, 3, 3, 1])
    index = FMIndex(np.array(text, np.int64), 5)
    for start, length, low, high in zip(starts, lengths, *index.search(words, starts, lengths), strict=True):
        phrase = words[start : start + length].tolist()
        want = [i for i in range(600) if text[i : i + length] == phrase]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def test_benchmark_passages_are_found_and_removed(spark, docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    benchmark = spark.createDataFrame([(1, item), (2, "Tiny item"), (3, None), (None, ""), (10, item)], "item_id long, text string")
    rows = [
        (1, f"Before, {item.upper()} after"),
        (2, "alpha beta gamma delta epsilon zeta eta theta iota"),
        (3, "ä tiny, item!"),
        (4, None),
        (5, ""),
        (6, "tiny"),
    ]
    for block_bytes in (1 << 20, 20):
        found = with_benchmark_overlap(docs(*rows), benchmark, block_bytes=block_bytes)
        found = found.withColumn("clean", without_spans(F.col("text"), F.col("overlap.spans")))
        got = {r.doc_id: (r.overlap.n_words, r.overlap.n_hit, r.overlap.items, r.clean) for r in found.collect()}
        assert got[1] == (13, 11, ["1", "10"], "Before,  after")
        assert got[2] == (9, 0, [], rows[1][1]) and got[6] == (1, 0, [], "tiny")
        assert got[3] == (3, 2, ["2"], "ä !") and got[4] == (0, 0, [], None) and got[5] == (0, 0, [], "")
    assert with_benchmark_overlap(docs(*rows), benchmark.limit(0)).where("overlap.n_hit > 0").count() == 0


def sentence(draws: random.Random, words: str, n: int) -> str:
    return " ".join(draws.choice(words.split()) for _ in range(n))


def test_toxic_texts_score_high_even_in_disguise(spark):
    draws = random.Random(5)
    plain = "river stone walks under quiet morning light while people carry bread home"
    rows = [(sentence(draws, plain, 40), 0) for _ in range(200)]
    rows += [(sentence(draws, plain + " zorgling blatherer", 40), 1) for _ in range(60)]  # invented insults
    lexicon = fit_lexicon(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    texts = ["you zorgling, zorgling blatherer", "you z0rgling, zоrgling bl4therer", "people carry bread", "", None]
    scored = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", toxicity(F.col("text"), lexicon))
    scores = dict(scored.collect())
    assert scores[0] > 0.5 and scores[1] > 0.5 and max(scores[i] for i in (2, 3, 4)) < 0.3
    empty = fit_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert spark.createDataFrame([("a",)], "text string").select(toxicity(F.col("text"), empty)).first()[0] < 0.01


def test_short_insults_count_as_whole_words(spark):
    draws = random.Random(10)
    plain = "river stone walks under quiet morning light while people carry bread home"
    rows = [(sentence(draws, plain, 40), 0) for _ in range(200)]
    rows += [(sentence(draws, plain + " zas vo", 40), 1) for _ in range(60)]  # invented insults
    lexicon = fit_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["you zas, vo zas", "you z4s, v0 z@s", "zasper vone people carry bread", "river vozas"]
    scored = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", toxicity(F.col("text"), lexicon))
    scores = dict(scored.collect())
    assert scores[0] > 0.5 and scores[1] > 0.5 and max(scores[2], scores[3]) < 0.3
    assert fold("455 people, a55") == "222 people, ass"


def test_language_of_held_out_sentences(spark):
    draws = random.Random(6)
    speech = {"en": "the house with that which their other thing", "de": "das haus mit welchem ihre andere sache nicht"}
    rows = [(i, sentence(draws, speech[lang], 30), lang) for i, lang in enumerate(["en", "de"] * 50)]
    profiles = fit_profiles(spark.createDataFrame([*rows, (1, None, "en"), (2, "x", None)], "doc_id long, text string, lang string"))
    texts = ["the thing with the other house", "nicht das andere haus", None, "", "123 !?"]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", language(F.col("text"), profiles)["lang"])
    assert dict(found.collect()) == {0: "en", 1: "de", 2: "und", 3: "und", 4: "und"}
    assert fit_profiles(spark.createDataFrame([], "doc_id long, text string, lang string")).nearest("word") == ("und", 0.0)


def test_licence_notices_and_their_lines(spark):
    draws = random.Random(7)
    ordinary = [sentence(draws, "we released the work under the bridge with rights and a version of the story", 25) for _ in range(300)]
    weights = fit_classifier(ordinary)
    texts = [
        "First line\n\nReleased under the MIT License.\nmore",
        "Licensed under the Apache License, Version 2.0.\nAll rights reserved.",
        "The licence to drive was under review.",
        None,
        "",
    ]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", licence_notices(F.col("text"), weights))
    got = {i: [(n.paragraph, n.family) for n in notices] for i, notices in found.collect()}
    assert got == {0: [(2, "MIT")], 1: [(0, "Apache"), (1, "all rights reserved")], 2: [], 3: [], 4: []}


def test_wrapped_licence_notices_are_found(spark):
    draws = random.Random(8)
    weights = fit_classifier([sentence(draws, "we released the work under the bridge with rights and a story", 25) for _ in range(300)])
    mit = """MIT License

Copyright (c) 2020 Some One

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
    bsd = """/*
 * Copyright (c) 2020, Some One
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 */"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    parted = "Redistribution and use in source and binary forms, with or without\n\nmodification, are permitted provided that the following"
    texts = [mit, bsd, gpl, parted]
    found = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", licence_notices(F.col("text"), weights))
    got = {i: {(n.paragraph, n.family) for n in notices} for i, notices in found.collect()}
    assert (4, "MIT") in got[0] and {f for _, f in got[0]} == {"MIT"}
    assert got[1] == {(2, "all rights reserved"), (4, "BSD")} and got[2] == {(0, "GPL")} and got[3] == set()


def test_usual_wordings_of_licence_notices(spark):
    draws = random.Random(9)
    weights = fit_classifier([sentence(draws, "we released the work under the bridge with rights and a story", 25) for _ in range(300)])
    want = {
        "Licensed under the MIT license.": ["MIT"],
        "Covered by the MIT terms": ["MIT"],
        "Copying is allowed under the GPL terms, version 2": ["GPL"],
        "The MIT License (MIT)": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL"],
        "SPDX-License-Identifier: BSD-2-Clause": ["BSD"],
        "Licensed under CC BY 3.0": ["CC BY"],
        "CC BY-SA 3.0": ["CC BY-SA"],
        "under the GNU Lesser General Public Licence, version 3": ["LGPL"],
        "Released under the \u201cApache License\u201d or the MIT license": ["Apache", "MIT"],
        "Licensed under CC BY-ND 4.0": [],
        "redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation": [],
        "They sat under the bridge and released a story.": [],
    }
    found = spark.createDataFrame(list(enumerate(want)), "i int, text string").select("i", licence_notices(F.col("text"), weights)["family"])
    assert {text: dict(found.collect())[i] for i, text in enumerate(want)} == want
