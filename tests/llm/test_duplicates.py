"""Near-duplicate groups, repeated lines and fingerprints against plain Python versions."""

import numpy as np
from pyspark.sql import functions as F

from landspark.llm.fingerprints import fingerprint, likeness
from landspark.llm.line_dedup import drop_repeated_lines
from landspark.llm.simhash import GrayIndex, drop_near_duplicates, near_duplicates, near_fingerprints
from landspark.llm.simhash import fingerprint as simhash
from landspark.operators.components import connected_components


def words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3), (30, 29)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 31)} | {i: 100 for i in range(100, 160)}


def near_pairs(prints, distance):
    return {(i, j) for i in range(len(prints)) for j in range(i) if bin(int(prints[i] ^ prints[j])).count("1") <= distance}


def test_index_links_what_all_pairs_link():
    draws = np.random.default_rng(2)
    flips = np.uint64(1) << draws.integers(0, 64, (30, 40, 4), dtype=np.uint64)
    prints = np.unique((draws.integers(0, 1 << 63, 30, dtype=np.uint64)[:, None] ^ np.bitwise_or.reduce(flips, axis=2)).ravel())
    groups = GrayIndex(prints).groups(3)
    root = list(range(len(prints)))

    def lead(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in near_pairs(prints, 3):
        a, b = lead(i), lead(j)
        root[max(a, b)] = min(a, b)
    pairs = {(int(g), lead(i)) for i, g in enumerate(groups)}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_components_like_comparing_all_fingerprints(spark):
    """Chains of near fingerprints among random ones."""
    draw = np.random.default_rng(7)
    prints = list(draw.integers(0, 1 << 63, 700, dtype=np.uint64))
    for start in prints[:60]:
        for _ in range(draw.integers(1, 12)):
            start = start ^ np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, 3, dtype=np.uint64))
            prints.append(start)
    prints = np.unique(np.array(prints))
    group = list(range(len(prints)))
    for i, j in near_pairs(prints, 3):
        old, new = group[i], group[j]
        group = [new if g == old else g for g in group]
    signed = prints.view(np.int64).tolist()
    found = dict(near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect())
    members = lambda groups: {frozenset(p for p, g in groups if g == one) for one in {g for _, g in groups}}
    assert members(list(found.items())) == {m for m in members(list(zip(signed, group))) if len(m) > 1}


def test_large_groups_are_split_without_losing_links(spark):
    dense = spark.range(3000).select((F.col("id") * 4).alias("fingerprint"))
    whole, split = (dict(near_fingerprints(dense, 1, size).collect()) for size in (20_000, 2048))
    assert whole == split and set(whole.values()) == {0}


def test_near_duplicates_with_odd_rows(docs):
    text = words(0, 400)
    rows = [(5, text), (3, text + " end"), (9, words(1000, 300)), (7, None), (8, ""), (8, ""), (None, text), (2, "Two words")]
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs(*rows)).collect()}
    near = bin(simhash(text.encode(), 3) ^ simhash((text + " end").encode(), 3)).count("1") <= 3
    assert near and found == {(5, 3), (3, 3), (9, 9), (7, 7), (8, 7), (None, 3), (2, 2)}
    kept = drop_near_duplicates(docs(*rows))
    assert kept.columns == docs(*rows).columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 7, 9]
    assert near_duplicates(docs().limit(0)).count() == 0


def test_repeated_line_runs_go_from_later_texts(docs):
    long, parts = words(0, 60), [words(100, 20), words(200, 20), words(300, 20)]
    rows = [
        (1, "\n".join(["a", long, "b"])),
        (2, "\n".join(["c", long, "", "b", "d"])),  # the match extends over the blank line to b
        (3, "\n".join(["e", *parts])),
        (4, "\n".join([*parts, "f"])),
        (5, "\n".join([parts[0], parts[1], "short runs stay"])),
        (6, "\n".join([words(400, 55), "x", words(400, 55)])),
        (7, None),
        (8, ""),
        (9, long),
    ]
    found = {r.doc_id: (r.text, r.gone) for r in drop_repeated_lines(docs(*rows), removed="gone").collect()}
    assert found[1] == (rows[0][1], 0) and found[2] == ("c\nd", 3)
    assert found[3] == (rows[2][1], 0) and found[4] == ("f", 3) and found[5] == (rows[4][1], 0)
    assert found[6] == (words(400, 55) + "\nx", 1)
    assert found[7] == (None, 0) and found[8] == ("", 0) and found[9] == ("", 1)
    twice = drop_repeated_lines(docs((1, long), (1, long), (None, long))).collect()
    assert sorted(r.text for r in twice) == ["", "", long]
    assert drop_repeated_lines(docs().limit(0)).count() == 0


def without_repeated_runs(rows, least=50):
    """The same by trying every run of every text."""
    lines = {i: t.split("\n") for i, t in rows}
    first, later = {}, []
    for i in sorted(lines):
        for begin in range(len(lines[i])):
            sizes = [n for n in range(1, len(lines[i]) - begin + 1) if len(" ".join(lines[i][begin : begin + n]).split()) >= least]
            if sizes:
                run = tuple(lines[i][begin : begin + sizes[0]])
                if first.setdefault(run, (i, begin)) != (i, begin):
                    later.append((i, begin, *first[run], sizes[0]))
    gone = {i: set() for i in lines}
    for i, begin, source, at, size in later:
        own, other, back, on = lines[i], lines[source], 0, size
        while back < min(begin, at) and own[begin - back - 1] == other[at - back - 1]:
            back += 1
        while begin + on < len(own) and at + on < len(other) and own[begin + on] == other[at + on]:
            on += 1
        kept = set(range(at, at + size)) if source == i else set()
        gone[i] |= {n for n in range(begin - back, begin + on) if not kept or n > max(kept)}
    return {i: "\n".join(line for n, line in enumerate(own) if n not in gone[i]) for i, own in lines.items()}


def test_repeated_line_runs_like_trying_every_run(docs):
    draw = np.random.default_rng(9)
    lines = [words(100 * i, int(n)) for i, n in enumerate(draw.integers(5, 30, 12))]
    passages = [[lines[j] for j in draw.integers(0, 12, 8)] for _ in range(5)]
    rows = [(1, "\n".join([words(0, 10)] * 6)), (2, "\n".join([lines[0], lines[1]] * 9))]
    for i in range(3, 60):
        parts = [passages[j] if draw.random() < 0.5 else [lines[k] for k in draw.integers(0, 12, 3)] for j in draw.integers(0, 5, 3)]
        rows.append((i, "\n".join(line for part in parts for line in part)))
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs(*rows)).collect()}
    assert found[1] == "\n".join([words(0, 10)] * 5)  # the first fifty words stay
    assert found == without_repeated_runs(rows)


def test_any_white_space_parts_the_words_of_repeated_lines(docs):
    tabs, hard, padded = words(0, 60).replace(" ", "\t"), words(100, 60).replace(" ", "\u00a0"), words(200, 20).replace(" ", "    ")
    lines = [words(300, 30), words(400, 30)]
    rows = [(1, f"a\n{tabs}"), (2, f"b\n\t\n{tabs}\nc"), (3, f"d\n{hard}"), (4, f"e\n{hard}"), (5, f"f\n{padded}"), (6, f"g\n{padded}")]
    rows += [(7, "\n".join(["h", *lines, "i"])), (8, "\r\n".join(["j", *lines, "k"]))]
    found = {r.doc_id: r.text for r in drop_repeated_lines(docs(*rows)).collect()}
    assert found == dict(rows) | {2: "b\n\t\nc", 4: "e", 8: "j\r\nk"}


def test_likeness_is_near_the_jaccard_similarity(docs):
    texts = [words(0, 600), words(200, 600), words(0, 600).upper(), words(5000, 600), None, "", "one two", "one two"]
    prints = docs(*enumerate(texts)).select("doc_id", fingerprint(F.col("text")).alias("f"))
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    found = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", likeness(F.col("a.f"), F.col("b.f"))).collect()}
    assert abs(found[0, 1] - 396 / 796) < 0.12 and found[0, 2] == 1 and found[0, 3] < 0.05
    assert found[4, 5] == 1 and found[6, 7] == 1 and found[5, 6] < 0.1
