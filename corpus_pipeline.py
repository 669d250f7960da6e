"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the stage before it kept, as a table with the columns of
``documents``; the last returns the packed pieces. :func:`run` writes every stage's
result as Parquet, so a lost executor costs one stage at most, and a stopped run goes on
after its last finished stage if it is given the same folder again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.llm.decontamination import with_benchmark_overlap, without_spans
from landspark.llm.line_dedup import drop_repeated_lines
from landspark.llm.packing import pack_documents, read_tokenizer
from landspark.llm.simhash import drop_near_duplicates
from landspark.llm.toxicity import fit_lexicon, labelled, toxicity
from landspark.session import scratch_path

TOXIC = 0.5


def with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and new lengths, without rows that have lost all of their text.

    ``changed`` holds whether a row had text in ``_had_text``; rows without text from the start stay.
    """
    kept = changed.where(~F.col("_had_text") | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def marked(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_had_text", F.coalesce(F.trim("text") != "", F.lit(False)))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels does not score as toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return docs.where(toxicity(F.col("text"), fit_lexicon(labelled(docs, labels))) < TOXIC)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without line runs that repeat earlier ones; a document that was nothing else goes."""
    return with_text(docs, drop_repeated_lines(marked(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less the passages that they share with benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = with_benchmark_overlap(marked(docs), benchmark, overlap_col="_overlap")
    return with_text(docs, found.withColumn("text", without_spans(F.col("text"), F.col("_overlap.spans"))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of at most 1024 tokens, one row per piece of a document."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def finished(spark: SparkSession, pattern: str) -> str | None:
    """The folder of a whole result whose path matches ``pattern``, if there is one."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All stages over ``documents``, each result written and read again.

    Results go to ``folder``, or to a new one in the shared checkpoint folder. Stages that an earlier
    run has finished there are read, not computed again; what a stopped stage left behind is not touched.
    """
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), folder or scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = finished(spark, f"{folder}/{number}-*")
        if not path:
            path = f"{folder}/{number}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
