"""Rewrites documents so that a model learns to fill in a missing middle.

A text is parted at two token boundaries into prefix, middle and suffix, and the parts are
put in another order between markers. Boundaries are found through a learned rank index:
line segments predict the place of the n-th boundary within a fixed error, and a stored
byte per boundary corrects the prediction exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.llm.blocks import BLOCK_BYTES, blocks, text_bytes

MARKERS = ("<P>", "<S>", "<M>")  # before prefix, suffix and middle
ERROR = 126  # a rounded prediction misses by at most one more, which fits a signed byte
REACH = 4096  # boundaries under one segment at most


@dataclass
class RankIndex:
    """Places of the boundaries, in order, as line segments with residuals; :meth:`add` appends boundaries."""

    size: int = 0
    ranks: list[int] = field(default_factory=list)  # the first boundary of each segment
    places: list[int] = field(default_factory=list)  # and its place
    slopes: list[float] = field(default_factory=list)
    residuals: list[np.ndarray] = field(default_factory=list)

    def add(self, places: np.ndarray) -> None:
        """Cover the next boundaries with segments, each as long as one line stays within the error of all its places."""
        begin = 0
        while begin < len(places):
            rise = places[begin : begin + REACH] - places[begin]
            run = np.arange(len(rise))
            least = np.maximum.accumulate((rise[1:] - ERROR) / run[1:])
            most = np.minimum.accumulate((rise[1:] + ERROR) / run[1:])
            wrong = np.flatnonzero(least > most)
            length = int(wrong[0]) + 1 if len(wrong) else len(rise)
            slope = float(least[length - 2] + most[length - 2]) / 2 if length > 1 else 0.0
            self.ranks.append(self.size + begin)
            self.places.append(int(places[begin]))
            self.slopes.append(slope)
            self.residuals.append((rise[:length] - np.rint(slope * run[:length])).astype(np.int8))
            begin += length
        self.size += len(places)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The places of the boundaries with these numbers: the prediction of their segment plus the residual."""
        firsts = np.array(self.ranks)
        segment = np.searchsorted(firsts, ranks, side="right") - 1
        run = ranks - firsts[segment]
        predicted = np.array(self.places)[segment] + np.rint(np.array(self.slopes)[segment] * run).astype(np.int64)
        return predicted + np.concatenate(self.residuals)[ranks]


def token_starts(data: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where tokens start: a run of letters A-Z and a-z is one, any other character too. A text starts at each of ``begins``."""
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    follows = np.zeros(len(data), bool)
    follows[1:] = letter[1:] & letter[:-1]
    follows[begins] = False
    return np.flatnonzero(~follows & ((data & 0xC0) != 0x80))


def index_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[RankIndex, np.ndarray]:
    """An index over the token starts and the end of ``data``, and the number of tokens before each of ``offsets``."""
    index, before = RankIndex(), np.zeros(len(offsets), np.int64)
    for begin in range(0, len(data), BLOCK_BYTES):
        end = min(begin + BLOCK_BYTES, len(data))
        back = min(begin, 1)  # the byte before tells whether a word goes on
        inside = offsets[(offsets >= begin) & (offsets < end)]
        starts = token_starts(data[begin - back : end], inside - begin + back) + begin - back
        starts = starts[starts >= begin]
        here = (offsets >= begin) & (offsets < end)
        before[here] = index.size + np.searchsorted(starts, offsets[here])
        index.add(starts)
    before[offsets == len(data)] = index.size
    index.add(np.array([len(data)]))
    return index, before


@dataclass(frozen=True)
class Cuts:
    """How a document is cut, from numbers that its id and ``seed`` decide."""

    seed: int = 1
    plain_percent: int = 10
    suffix_first_percent: int = 20

    def draw(self, doc_id: int | None, tokens: int) -> tuple[int, int, str]:
        """Tokens before the middle, tokens before the suffix, and the form of the output."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        one, two, form, order = (int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))
        first, second = sorted((one % (tokens + 1), two % (tokens + 1)))
        if form % 100 >= 100 - self.plain_percent:
            return first, second, "plain"
        return first, second, "spm" if order % 100 < self.suffix_first_percent else "psm"


def rearranged(text: bytes, first: int, second: int, form: str) -> bytes:
    """The parts of ``text`` before, between and after two cuts, in the order of ``form`` behind their markers."""
    before, after, between = (m.encode() for m in MARKERS)
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return b"".join((before, prefix, after, suffix, between, middle))
    return b"".join((after, suffix, before, prefix, between, middle))


RESULT = pa.schema(
    [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]
)


def fill_in_middle(docs: DataFrame, cuts: Cuts = Cuts(), name: str = "fim") -> DataFrame:
    """``docs`` with a struct ``name``: tokens ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and the ``output``.

    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``, the text as it is.
    Empty and null texts and texts that contain a marker are always plain; plain rows have no part lengths.
    Rows are rewritten one by one, so repeated rows give repeated results; rows without an id share their cuts.
    A text is indexed in parts: beside the text and its output memory holds one byte for each token.
    """

    @F.arrow_udf("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>")
    def rewrite(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            found = []
            for part in blocks(iter([pa.RecordBatch.from_arrays([ids, texts], ["id", "text"])])):
                data, offsets = text_bytes(part.column("text"))
                index, before = index_tokens(data, offsets)
                counts, whole = np.diff(before), data.tobytes()
                drawn = [cuts.draw(i, int(n)) for i, n in zip(part.column("id").to_pylist(), counts)]
                places = index.find((np.array([d[:2] for d in drawn]) + before[:-1, None]).ravel()).reshape(-1, 2)
                for i, (first, second) in enumerate((places - offsets[:-1, None]).tolist()):
                    text, form = whole[offsets[i] : offsets[i + 1]], drawn[i][2]
                    if form == "plain" or not text or any(m.encode() in text for m in MARKERS):
                        found.append((int(counts[i]), "plain", None, None, text.decode()))
                        continue
                    chars = [len(text[a:b].decode()) for a, b in ((0, first), (first, second))]
                    found.append((int(counts[i]), form, *chars, rearranged(text, first, second, form).decode()))
            columns = list(zip(*found)) or [()] * len(RESULT)
            yield pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULT)], fields=list(RESULT))

    return docs.withColumn(name, rewrite.asNondeterministic()(F.col("doc_id"), F.col("text")))


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rewrote, from its output and form."""
    before, after, between = MARKERS
    parts = lambda last: F.split(output, f"{last}|{between}", -1)
    psm, spm = parts(after), parts(before)
    return (
        F.when(form == "psm", F.concat(F.substring(psm[0], len(before) + 1, 2**31 - 1), psm[2], psm[1]))
        .when(form == "spm", F.concat(spm[1], spm[2], F.substring(spm[0], len(after) + 1, 2**31 - 1)))
        .otherwise(output)
    )


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rewritten for fill-in-the-middle training: its cuts, and hashes of the output and of the text rebuilt from it."""
    docs = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    output, form = F.col("fim.output"), F.col("fim.form")
    return docs.select(
        "doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        digest(output).alias("output_sha256"), digest(restored(output, form)).alias("restored_sha256"),
    )
