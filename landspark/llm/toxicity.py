"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Text is folded first: lower case, look-alike letters of other alphabets and digits or
signs that stand for letters become plain letters. An Aho-Corasick automaton then finds
the lexicon's word beginnings and short whole words, except inside phrases in which they
are harmless.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.session import materialize

# Cyrillic and Greek letters and the Latin letters that they look like.
LOOK_ALIKES = dict(zip("авеёзіјкмнорѕтухԁһαεικνορτυχ", "abeezijkmhopstyxdhaeiknoptux", strict=True))
# Digits and signs that stand for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLD = str.maketrans(LOOK_ALIKES | STAND_INS)
HARMLESS = ("trash can", "trash bag", "trash bin", "clown fish", "pond scum", "idiot proof", "stupid simple")
PREFIXES = range(4, 9)
SHORT = range(2, 4)  # terms of these lengths are whole words
# Short numbers, which would read as short words if their digits stood for letters.
NUMBER = re.compile(r"(?<![\w@$])\d{2,3}(?![\w@$])")


def fold(text: str) -> str:
    return NUMBER.sub(lambda n: "2" * len(n[0]), text.lower()).translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings and short whole words with weights, harmless phrases, and the terms of the score's logistic curve."""

    weights: dict[str, float]
    harmless: tuple[str, ...] = HARMLESS
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.harmless:
            found.add_word(fold(phrase), (len(phrase), None))
        found.make_automaton()
        return found


def measure(text: str, automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Summed weight of the lexicon terms that begin a word of a text (or are one, if short), and its number of words."""
    text = fold(text)
    hits, shielded = [], []
    if len(automaton):
        for end, (length, weight) in automaton.iter(text):
            start = end + 1 - length
            if weight is not None and length in SHORT and text[end + 1 : end + 2].isalpha():
                continue
            if not start or not text[start - 1].isalpha():
                (hits if weight is not None else shielded).append((start, end, weight))
    words = text.count(" ") + text.count("\n") + 1
    return sum(w for s, e, w in hits if not any(a <= s and e <= b for a, b, _ in shielded)), words


def features(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A constant, the summed weight, and the weight per word, on scales on which toxicity rises evenly."""
    return np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log((weight + 0.1) / (words + 10))])


def logistic(x: np.ndarray, curve) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ np.asarray(curve), -30, 30)))


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's method; ``ridge`` keeps the curve finite where the classes part cleanly."""
    curve = np.zeros(x.shape[1])
    for _ in range(25):
        p = logistic(x, curve)
        slope = x.T @ (y - p) - ridge * curve
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(curve))
        curve += np.linalg.solve(bend, slope)
    return tuple(curve.tolist())


def term_statistics(rows: DataFrame) -> DataFrame:
    """For each word beginning and short word: documents with it and its summed share of their words, by ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            docs, shares = Counter(), Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = [w for w in map("".join, _letters(fold(text or "")))]
                own = Counter(w[:n] for w in words for n in PREFIXES if len(w) >= n)
                own.update(w for w in words if len(w) in SHORT)
                for term, n in own.items():
                    docs[term, toxic] += 1
                    shares[term, toxic] += n / len(words)
            yield pa.RecordBatch.from_pylist(
                [{"term": t, "toxic": c, "docs": n, "share": shares[t, c]} for (t, c), n in docs.items()],
                pa.schema([("term", pa.string()), ("toxic", pa.int32()), ("docs", pa.int64()), ("share", pa.float64())]),
            )

    counted = rows.mapInArrow(count, "term string, toxic int, docs long, share double")
    on = lambda toxic, c: F.coalesce(F.sum(F.when(F.col("toxic") == toxic, F.col(c))), F.lit(0))
    return counted.groupBy("term").agg(on(1, "docs").alias("docs"), on(1, "share").alias("toxic"), on(0, "share").alias("clean"))


def _letters(text: str) -> list[str]:
    return "".join(c if c.isalpha() else " " for c in text).split()


def choose_terms(found: list, n_toxic: int, n_clean: int) -> dict[str, float]:
    """The most widespread terms, with the log of how much denser they are in toxic text; no word beginning begins another."""
    chosen: dict[str, float] = {}
    for row in sorted(found, key=lambda r: (-r.docs, -len(r.term), r.term)):
        longer = [] if len(row.term) in SHORT else [t for t in chosen if len(t) not in SHORT]
        if not any(row.term.startswith(t) or t.startswith(row.term) for t in longer):
            chosen[row.term] = float(np.log((row.toxic / n_toxic + 1e-6) / (row.clean / n_clean + 1e-5)))
    return chosen


def fit_lexicon(rows: DataFrame, least_lift: float = 12.0, most_terms: int = 1000) -> Lexicon:
    """Learn a lexicon from a bounded table of labelled ``text, toxic``, as :func:`labelled` gives.

    A term needs to make up ``least_lift`` times as much of toxic text as of clean text, in at least
    1 in 100 toxic rows. Rows without a label or text teach nothing; without toxic or clean rows the
    lexicon is empty and every score is the share of toxic rows (0 if there are no rows).
    """
    rows = materialize(rows.where(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select("text", F.col("toxic").cast("int").alias("toxic")))
    counts = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, curve=(30.0 if n_toxic else -30.0, 0.0, 0.0))
    lift = (F.col("toxic") / n_toxic) / (F.col("clean") / n_clean + 1e-5)
    strong = term_statistics(rows).where((F.col("docs") >= max(3, n_toxic / 100)) & (lift >= least_lift))
    lexicon = Lexicon(choose_terms(strong.orderBy(F.desc("docs"), F.desc(F.length("term")), "term").limit(most_terms).collect(), n_toxic, n_clean))
    seen = rows.select(measures(F.col("text"), lexicon).alias("m"), "toxic").select("m.*", "toxic").toPandas()
    x = features(seen.weight.to_numpy(), seen.words.to_numpy())
    return Lexicon(lexicon.weights, lexicon.harmless, fit_curve(x, seen.toxic.to_numpy()))


def measures(text: Column, lexicon: Lexicon) -> Column:
    """The struct ``weight, words, score`` of a text; a null text counts as empty."""

    @F.arrow_udf("struct<weight:double,words:bigint,score:double>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for texts in batches:
            pairs = [measure(t.as_py() or "", automaton) for t in texts]
            weight, words = np.array(pairs, float).reshape(-1, 2).T
            score = logistic(features(weight, words), lexicon.curve)
            yield pa.StructArray.from_arrays([pa.array(weight), pa.array(words.astype(np.int64)), pa.array(score)], ["weight", "words", "score"])

    return scan.asNondeterministic()(text)  # so that the optimizer never runs it twice


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """The score of a text from 0 to 1; empty and null texts score what a text without a hit does."""
    return measures(text, lexicon)["score"]


def labelled(docs: DataFrame, labels: DataFrame, fold_left_out: int | None = None, limit: int = 16_000) -> DataFrame:
    """``text, toxic`` of about ``limit`` labelled documents at most, chosen by a hash of their id.

    ``fold_left_out`` names a quarter of the ids (see :func:`crc_fold`) that is left out. The
    chosen labels are few whatever the size of the tables, so they go to the documents.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    if fold_left_out is not None:
        labels = labels.where(crc_fold(F.col("doc_id")) != fold_left_out)
    share = min(1.0, limit / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def crc_fold(doc_id: Column, folds: int = 4) -> Column:
    """One of ``folds`` parts for an id, by the CRC-32 of its decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the documents is held out from learning."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = fit_lexicon(labelled(docs, labels, 2))
    scored = docs.select("doc_id", (crc_fold(F.col("doc_id")) == 2).alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
