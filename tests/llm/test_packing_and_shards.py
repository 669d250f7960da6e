"""Packing loses no token and wastes little room; shards are level and gapless."""

import random

import numpy as np
from pyspark.sql import functions as F

from landspark.llm.packing import difference, fill_windows, load_encoder, pack_documents, read_tokenizer, token_ids
from landspark.llm.sharding import with_shard


def test_differencing_gives_near_equal_sums():
    draws = random.Random(0)
    sizes = [draws.randint(1, 400) for _ in range(200)]
    sets = difference(sizes, 16)
    sums = [sum(sizes[i] for i in s) for s in sets]
    assert sorted(i for s in sets for i in s) == list(range(200))
    assert max(sums) - min(sums) < 40


def test_windows_rise_in_number_until_all_fits():
    windows = fill_windows([100, 100, 50], 100)
    assert len(windows) == 3
    assert all(sum(p[2] for p in w) <= 100 for w in windows)
    assert sum(p[2] for w in windows for p in w) == 250


def test_encoder_gives_the_ids_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    model = read_tokenizer()
    other = Tokenizer.from_str(model)
    encoder = load_encoder(model)
    for text in ("Hello, world's  end\n\n 123", "äöü ¿qué? 漢字 \U0001f600", "", " ", "a<|endoftext|>b", "a  <|endoftext|>\n <|endoftext|>", "x" * 3000):
        assert token_ids(encoder, model, text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_encoded():
    model = read_tokenizer()
    ids = token_ids(load_encoder(model), model, "a" + " " * 1_500_000 + "b")
    assert len(ids) == 1_500_001 and ids.dtype == np.uint32
    assert 50256 in token_ids(load_encoder(model), model, "a<|endoftext|>" + " " * 1_500_000 + "b")


def test_every_token_is_packed_once(docs):
    texts = [(1, "one two three " * 900), (2, None), (3, ""), (4, "four"), (4, "four"), (None, "no id"), (5, "five six " * 300)]
    pieces = pack_documents(docs(*texts).coalesce(1), read_tokenizer()).collect()
    encoder = load_encoder(read_tokenizer())
    found = sorted(b"".join(p.tokens for p in sorted(pieces, key=lambda p: p.start) if p.doc_id == i) for i in (1, 2, 3, 5))
    want = sorted(np.array([*encoder.encode_ordinary(t or ""), 0], "<u4").tobytes() for i, t in texts if i in (1, 2, 3, 5))
    assert found == want
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    total = sum(ends.values())
    assert max(ends.values()) <= 1024 and len(ends) == -(-total // 1024)
    assert pack_documents(docs().limit(0), read_tokenizer()).count() == 0


def test_shards_are_level_and_keep_groups(spark):
    rows = spark.range(20_000).select(
        F.col("id"), (F.col("id") % 97 + 1).alias("size"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") / 4).cast("long").alias("g")
    )
    found = with_shard(rows, 10, "size", "g", "id").toPandas()
    sums = found.groupby("shard")["size"].sum()
    assert len(found) == 20_000 and len(sums) == 10 and sums.max() < 1.02 * sums.min()
    for _, part in found.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    small = found[found.g != 7].groupby("g")["shard"].nunique()
    assert (small == 1).mean() > 0.99


def test_odd_rows_get_slots(spark):
    rows = spark.createDataFrame([(None, None, None), (1, 5, 5), (1, 5, 5), (2, 10**9, 6)], "id long, size long, shard long")
    found = with_shard(rows.withColumn("g", F.lit(None).cast("long")), 4, "size", "g", "id")
    assert found.count() == 4 and found.select("shard", "slot").distinct().count() == 4
    assert with_shard(rows.limit(0).withColumn("g", F.lit(1)), 4, "size", "g", "id").count() == 0
