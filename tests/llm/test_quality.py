"""Quality scores on held-out texts, and their parts against plain versions."""

import numpy as np
import pyarrow as pa
import pytest

from landspark.llm.blocks import text_bytes
from landspark.llm.quality import QualityModel, document_quality, features, fit_quality, labelled_texts, quality


def sentence(draw, poor):
    words = ["".join(draw.choice(list("aeioutrnsl"), draw.integers(2, 8))) for _ in range(draw.integers(5, 60))]
    if poor:
        kind = draw.integers(3)
        words = [w.upper() + "!!" for w in words] if kind == 0 else [w + "%%" for w in words] if kind == 1 else words[:1] * len(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def invented():
    """Good and poor texts of random letters, made up for these tests."""
    draw = np.random.default_rng(8)
    return [(i, sentence(draw, i % 4 == 0), int(i % 4 != 0)) for i in range(1200)]


def test_held_out_texts(spark, docs, invented, tmp_path):
    docs(*[row[:2] for row in invented], (5000, None), (5001, "")).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, good, 0) for i, _, good in invented] + [(5000, None, None), (7777, 1, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r.doc_id: r for r in document_quality(spark, str(tmp_path)).collect()}
    held = [(found[i].predicted, good) for i, _, good in invented if found[i].held_out]
    assert len(found) == 1202 and 200 < len(held) < 400
    assert sum(a == b for a, b in held) / len(held) >= 0.97
    assert found[5000].score == found[5001].score and all(0 <= r.score <= 1 for r in found.values())


def test_without_rows_or_with_one_class(spark, docs):
    none = spark.createDataFrame([], "text string, good int")
    texts = docs((1, "some words"), (2, None))
    assert [r[0] for r in texts.select(quality(texts.text, fit_quality(none))).collect()] == [0.5, 0.5]
    good = spark.createDataFrame([("some words", 1), ("others", 1)], "text string, good int")
    assert all(r[0] > 0.5 for r in texts.select(quality(texts.text, fit_quality(good))).collect())


def test_sample_leaves_out_a_fold_and_odd_labels(spark, docs):
    given = docs(*[(i, f"text {i}") for i in range(100)], (3, "text 3 again"), (None, "no id"))
    labels = spark.createDataFrame([(i, i % 3 if i % 3 else None) for i in range(100)] + [(None, 1)], "doc_id long, quality int")
    assert labelled_texts(given, labels).count() == 33
    assert labelled_texts(given, labels, fold_left_out=2).count() < 33


def test_scores_do_not_depend_on_neighbours_or_length():
    draw = np.random.default_rng(1)
    model = QualityModel(draw.normal(size=(1 << 15, 4)), draw.normal(size=(4, 2)), draw.normal(size=2))
    texts = ["one two two", "", "x", " ", "ab\ncd ef", "two two"]
    together = model.scores(*text_bytes(pa.array(texts)))
    assert together == pytest.approx([model.scores(*text_bytes(pa.array([t])))[0] for t in texts])
    repeated = "one two three four " * 80_000  # over one block
    data, offsets = text_bytes(pa.array([repeated]))
    vectors = np.concatenate([model.vectors[found] for found, _ in features(data, offsets)]).mean(axis=0)
    out = np.exp(vectors @ model.layer + model.bias)
    assert model.scores(data, offsets)[0] == pytest.approx(out[1] / out.sum(), abs=1e-4)
