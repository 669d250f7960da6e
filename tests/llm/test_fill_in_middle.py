"""Fill-in-the-middle outputs against a plain version that cuts token lists."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from landspark.llm.fill_in_middle import RankIndex, fill_in_middle, fill_in_middle_digests, index_tokens, restored


def plainly(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(tokens) + 1), h[1] % (len(tokens) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc_id, len(tokens), "plain", None, None, text)
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if h[3] % 100 < 20:
        return (doc_id, len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
    return (doc_id, len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")


def rows(found):
    return [tuple(r) for r in found.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars", "fim.output").collect()]


def test_index_finds_every_boundary():
    draw = np.random.default_rng(1)
    steps = np.concatenate([draw.integers(1, 9, 20_000), [5000, 1, 1, 900_000], draw.integers(1, 3, 9000)])
    places = np.cumsum(steps)
    index = RankIndex()
    for part in np.array_split(places, 7):
        index.add(part)
    assert (index.find(np.arange(len(places))) == places).all()
    assert len(index.ranks) < len(places) / 200


def test_like_cutting_token_lists(docs):
    odd = [None, "", " ", "a", "é", "x<P>y", "<<S", "ab>cd<", "naïve Ωmega\n\t😀😀 end", "line one\r\n\nline two", "A" * 500, "1234 5678"]
    draw = np.random.default_rng(3)
    odd += ["".join(draw.choice(list("ab Z<>PSM.é\n"), draw.integers(1, 80))) for _ in range(200)]
    given = [*enumerate(odd), (3, "a"), (None, "no id at all")]
    found = fill_in_middle(docs(*given)).repartition(1)
    assert {"shard", "key", "tokens"} <= set(found.columns)
    assert sorted(map(repr, rows(found))) == sorted(repr(plainly(*row)) for row in given)
    back = found.where(~restored(F.col("fim.output"), F.col("fim.form")).eqNullSafe(F.coalesce("text", F.lit(""))))
    assert back.count() == 0
    assert fill_in_middle(docs().limit(0)).count() == 0


def test_long_text_over_several_parts(docs):
    text = "Some words, é and more; " * 100_000
    assert rows(fill_in_middle(docs((12, text), (13, "short")))) == [plainly(12, text), plainly(13, "short")]
    data = np.frombuffer(text.encode(), np.uint8)
    index, before = index_tokens(data, np.array([0, len(data)]))
    assert index.size == before[-1] + 1 == len(re.findall(r"[A-Za-z]+|[^A-Za-z]", text)) + 1


def test_digests_of_a_table(spark, docs, tmp_path):
    given = [(i, f"Text number {i}, with a few words.") for i in range(50)] + [(99, None)]
    docs(*given).write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {tuple(r) for r in fill_in_middle_digests(spark, str(tmp_path)).collect()}
    assert found == {(*(p := plainly(i, t))[:5], sha(p[5]), sha(t or "")) for i, t in given}
