"""The corpus pipeline from documents to packed pieces, and its restart."""

import os

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture
def corpus(spark, docs, tmp_path):
    """Texts of random words with planted copies, a shared passage and a benchmark item; all made up for this test."""
    draw = np.random.default_rng(12)
    text = lambda n: " ".join("".join(draw.choice(list("aeioutrnsl"), 5)) for _ in range(n))
    rows = [(i, text(120)) for i in range(300)]
    passage, item = text(60), text(14)
    rows += [(400, rows[5][1]), (401, rows[5][1]), (410, f"{text(30)}\n{passage}"), (411, f"{text(30)}\n{passage}"), (420, f"{text(50)} {item} {text(50)}"), (430, None)]
    rows += [(500 + i, f"{text(20)} gromblaster {text(20)} gromblaster {text(20)}") for i in range(100)]  # the invented insult
    docs(*rows).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(300)] + [(500 + i, 1, 1) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), dict(rows), passage, item


def test_stages_and_restart(spark, corpus, tmp_path, monkeypatch):
    folder, rows, passage, item = corpus
    out = f"{tmp_path}/out"
    broken = [*corpus_pipeline.STAGES[:4], ("packing", lambda *_: 1 / 0)]
    monkeypatch.setattr(corpus_pipeline, "STAGES", broken)
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, folder, out)
    monkeypatch.undo()
    before = set(os.listdir(out))
    packed = corpus_pipeline.run(spark, folder, out)
    assert before < set(os.listdir(out)) and len(os.listdir(out)) == 5  # only the last stage was computed
    kept = {r.doc_id: r.text for r in spark.read.parquet(f"{out}/3-*").collect()}
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept)
    assert set(kept) == {*range(300), 410, 411, 420, 430}  # neither copies nor toxic texts
    assert all(kept[i] == rows[i] for i in [*range(300), 410, 430])
    assert passage not in kept[411] and item not in kept[420] and len(kept[420].split()) == 100
