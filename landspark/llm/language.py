"""Language identification by rank order: a text's most frequent letter n-grams against those of each language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landspark.llm.toxicity import crc_fold

UNKNOWN = "und"
GRAMS = (1, 2, 3)
TOP = 400


@cache
def letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, ord(" "), np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            lower = letter.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text's words, each as one number, and how often each occurs. Other signs count as one space."""
    codes = letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)]
    space = codes == 32
    codes = codes[~(space & np.r_[False, space[:-1]])]
    found = [sum(codes[i : len(codes) - n + 1 + i] << (21 * i) for i in range(n)) for n in GRAMS]
    grams, counts = np.unique(np.concatenate(found), return_counts=True)
    return grams[grams != 32], counts[grams != 32]


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams in order; of equally frequent ones the smaller number comes first."""
    return grams[np.argsort(-counts, kind="stable")[:TOP]]


class Profiles:
    """Ranks of n-grams in each language; an n-gram outside a profile has rank TOP."""

    def __init__(self, tops: dict[str, np.ndarray]):
        self.languages = sorted(tops)
        self.grams = np.unique(np.concatenate([*tops.values(), np.zeros(1, np.int64)]))
        self.ranks = np.full((len(self.grams), len(tops)), TOP, np.int64)
        for i, language in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, tops[language]), i] = np.arange(len(tops[language]))

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language with the least out-of-place distance, and one minus that distance as a share of the largest one."""
        top = ranked(*gram_counts(text or ""))
        if not len(top) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == top)[:, None], self.ranks[at], TOP)
        own = np.arange(len(top))[:, None]
        apart = np.where(ranks == TOP, TOP, np.abs(ranks - own)).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (TOP * len(top)))


def fit_profiles(docs: DataFrame, per_language: int = 3000) -> Profiles:
    """Learn profiles from ``doc_id, text, lang``.

    At most about ``per_language`` documents of each language are used, chosen by a hash of their id;
    rows without text or language teach nothing. Without any, every text is of unknown language.
    """
    docs = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    share = F.least(F.lit(1.0), per_language / F.count("*"))
    shares = {r.lang: r.share for r in docs.groupBy("lang").agg(share.alias("share")).collect()}
    if not shares:
        return Profiles({})
    limits = docs.sparkSession.createDataFrame([(k, int(v * (1 << 20))) for k, v in shares.items()], "lang string, most long")
    hashed = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    chosen = docs.join(F.broadcast(limits), "lang").where(hashed < F.col("most")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found.setdefault(lang, []).append(gram_counts(text))
            for lang, pairs in found.items():
                grams, at = np.unique(np.concatenate([g for g, _ in pairs]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in pairs]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams, "n": counts})

    counted = chosen.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    tops: dict[str, list[int]] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= TOP).orderBy("lang", "place").collect():
        tops.setdefault(row.lang, []).append(row.gram)
    return Profiles({lang: np.array(grams, np.int64) for lang, grams in tops.items()})


def language(text: Column, profiles: Profiles) -> Column:
    """The struct ``lang, score`` of a text; ``und`` and 0 for a null text or one without letters."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [profiles.nearest(t.as_py()) for t in texts]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.StructArray.from_arrays([langs, scores], ["lang", "score"])

    return identify.asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = crc_fold(F.col("doc_id"), 5) == 0
    profiles = fit_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
