"""Packing tokenised documents into training sequences of a fixed capacity.

Each task reads its documents as a stream. A document's tokens that fill whole
sequences leave at once; the remainders gather in a pool of a bounded number of
tokens, which Karmarkar-Karp differencing deals over the pool's sequences.
Nothing is shuffled and no task holds more than one pool.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The pre-token pattern of byte-level BPE vocabularies of this family.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


def byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: itself where printable, else the next from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_encoder(tokenizer_json: str):
    """An encoder with the ids of a byte-level BPE ``tokenizer.json`` text.

    It gives the ids that the ``tokenizers`` library gives, about four times as fast.
    Added tokens such as an end mark keep their own id where a text contains them.
    """
    import tiktoken

    model = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    letters = byte_of_letter()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder, tokenizer_json: str, text: str) -> np.ndarray:
    """The ids of a text. The encoder gives up on about a million white-space characters in a row; ``tokenizers`` does not."""
    try:
        return encoder.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        from tokenizers import Tokenizer

        return np.array(Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids, np.uint32)


def difference(sizes: list[int], k: int) -> list[list[int]]:
    """Deal item numbers over ``k`` sets with near-equal sums by Karmarkar-Karp differencing.

    A partial partition is k sums less their minimum. The two with the largest
    spread merge, the large sums of one onto the small sums of the other.
    """
    if k == 1:
        return [list(range(len(sizes)))]
    nothing = np.full(k, -1)
    heap, halves = [], []
    for i, size in enumerate(sizes):
        sums, nodes = np.zeros(k, np.int64), nothing.copy()
        sums[-1], nodes[-1] = size, i
        heap.append((-size, i, sums, nodes))
    heapq.heapify(heap)
    made = len(sizes)
    while len(heap) > 1:
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other_sums, other_nodes = heapq.heappop(heap)
        sums, other_nodes = sums + other_sums[::-1], other_nodes[::-1]
        halves.append((nodes, other_nodes))
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        heapq.heappush(heap, (-int(sums[-1]), made, sums, made + (made - len(sizes)) * (k - 1) + order))
        made += 1
    sets = []
    for node in heap[0][3].tolist():
        items, open_nodes = [], [node]
        while open_nodes:
            node = open_nodes.pop()
            if node < 0:
                continue
            if node < len(sizes):
                items.append(node)
                continue
            merge, slot = divmod(node - len(sizes), k)
            open_nodes += [int(halves[merge][0][slot]), int(halves[merge][1][slot])]
        sets.append(sorted(items))
    return sets


def fill_windows(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces ``(item, start, length)`` that hold every item whole or in parts.

    The sets of :func:`difference` come out near-equal. What a set has over the
    capacity is cut off its largest item and goes where there is room; while the
    windows together have too little room, their number rises.
    """
    total, k = sum(sizes), 1
    while total > k * capacity:
        k = max(k + 1, total // capacity)
    windows, cut = [], []
    for items in difference(sizes, k):
        over = sum(sizes[i] for i in items) - capacity
        pieces = []
        for i in sorted(items, key=lambda i: -sizes[i]):
            off = min(max(over, 0), sizes[i])
            over -= off
            if off:
                cut.append((i, sizes[i] - off, off))
            if sizes[i] > off:
                pieces.append((i, 0, sizes[i] - off))
        windows.append(pieces)
    for pieces in windows:
        room = capacity - sum(p[2] for p in pieces)
        while cut and room:
            i, start, length = cut.pop()
            take = min(room, length)
            pieces.append((i, start, take))
            room -= take
            if length > take:
                cut.append((i, start + take, length - take))
    return [w for w in windows if w]


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 1024,
    end_id: int = 0,
    pool_windows: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents laid out in sequences of at most ``capacity`` tokens.

    A document's tokens are those of its text and ``end_id``. Returns one row per piece:
    ``doc_id, start`` (tokens of the document before it), ``length, tokens`` (little-endian unsigned
    32-bit ids), ``doc_tokens, sequence_id, offset`` (where the piece starts in its sequence).
    Every token lies in exactly one piece and all sequences but the last few of a task are full.

    A null or empty text is a document of ``end_id`` alone. Null ids and repeated rows are packed
    like any other row; an empty table gives no rows. Other columns are not read. A task that is run
    again packs its own documents anew; sequence ids start from the task's partition number.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(model.value)
        sequence = TaskContext.get().partitionId() << 40
        pool: list[tuple] = []
        pooled, room = 0, pool_windows * capacity
        rows: list[tuple] = []

        def emit(windows):
            nonlocal sequence
            for pieces in windows:
                offset = 0
                for doc, start, ids, n in pieces:
                    rows.append((doc, start, len(ids), ids.astype("<u4").tobytes(), n, sequence, offset))
                    offset += len(ids)
                sequence += 1

        def close_pool():
            emit(
                [(pool[i][0], pool[i][1] + start, pool[i][2][start : start + n], pool[i][3]) for i, start, n in pieces]
                for pieces in fill_windows([len(p[2]) for p in pool], capacity)
            )
            pool.clear()

        def taken():
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        names = [c.split()[0] for c in SCHEMA.split(", ")]
        types = [pa.binary() if n == "tokens" else pa.int64() for n in names]
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(encoder, model.value, text.as_py() or ""), np.uint32(end_id))
                n, whole = len(ids), len(ids) // capacity * capacity
                emit([(doc, s, ids[s : s + capacity], n)] for s in range(0, whole, capacity))
                start = whole
                while start < n:
                    part = ids[start : start + room - pooled]
                    pool.append((doc, start, part, n))
                    start, pooled = start + len(part), pooled + len(part)
                    if pooled == room:
                        close_pool()
                        pooled = 0
                if len(rows) >= 2000:
                    yield taken()
        if pool:
            close_pool()
        if rows:
            yield taken()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(pack, SCHEMA)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, each piece with the CRC-32 of its token ids."""
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
