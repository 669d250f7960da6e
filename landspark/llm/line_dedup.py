"""Remove runs of lines that repeat across a corpus, with DataFrame functions only.

Lines are hashed. A window is the shortest run of lines from some line on that has
enough words, and its least line hash marks it: documents that share such a run
share a mark. Windows whose mark occurs once in the corpus are done with. The others
join the first place of their run; from there the match is extended line by line
both ways, and the later run is removed. Where a run overlaps its own first place, as a line
said many times does, the first place stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landspark.session import materialize


# White space other than the space and the line feed.
ODD_SPACES = r"\t\x0B\f\r\x1C-\x1F\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


def held(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def even_lines(text: Column) -> Column:
    """The lines of a text without outer white space and with one space for each run of white space inside."""
    even = F.regexp_replace(text, f"[{ODD_SPACES}][{ODD_SPACES} ]*| [{ODD_SPACES} ]+", " ")
    return F.transform(F.split(even, "\n"), lambda line: F.trim(line))


def line_table(text: Column) -> Column:
    """``hash`` and ``words`` of each line that has words."""
    words = lambda line: F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    lines = F.filter(even_lines(text), lambda line: line != "")
    return F.transform(lines, lambda line: F.struct(F.xxhash64(line).alias("hash"), words(line).alias("words")))


def windows(lines: Column, least_words: int) -> Column:
    """For each line that starts a window: ``first`` (its number in ``lines``), ``size``, the ``mark`` with its
    line number ``at``, and ``run``, the hash of all lines of the window."""
    none = F.struct(F.lit(0).alias("size"), F.lit(0).alias("words"))

    def grow(seen, line):
        more = F.struct((seen["size"] + 1).alias("size"), (seen["words"] + line["words"]).alias("words"))
        return F.when(seen["words"] < least_words, more).otherwise(seen)

    def window(lines, i):
        grown = F.aggregate(F.slice(lines, i + 1, least_words), none, grow)
        return held(grown, lambda g: F.when(g["words"] >= least_words, F.struct(i.alias("first"), g["size"].alias("size"))))

    def marked(lines, w):
        def mark(hashes):
            least = F.array_min(hashes)
            at = w["first"] + F.array_position(hashes, least).cast("int") - 1
            return F.struct(w["first"], w["size"], least.alias("mark"), at.alias("at"), F.xxhash64(hashes).alias("run"))

        return held(F.slice(lines["hash"], w["first"] + 1, w["size"]), mark)

    found = lambda a: F.filter(F.transform(a, lambda _, i: window(a, i)), lambda w: w.isNotNull())
    return held(lines, lambda a: F.transform(found(a), lambda w: marked(a, w)))


def alike(left: Column, right: Column) -> Column:
    """How many leading elements two arrays share."""
    n = F.least(F.size(left), F.size(right))
    same = F.zip_with(F.slice(left, 1, n), F.slice(right, 1, n), lambda a, b: a == b)
    return held(F.array_position(same, False).cast("int"), lambda p: F.when(p > 0, p - 1).otherwise(n))


def neighbours(hashes: Column, first: Column, size: Column, reach: int) -> Column:
    """The lines ``before`` and ``after`` a window, the nearest first.

    ``reach`` lines are enough: a longer match has a window of its own there.
    """
    begin = F.greatest(first - reach, F.lit(0))
    before = F.reverse(F.slice(hashes, begin + 1, first - begin))
    return F.struct(before.alias("before"), F.slice(hashes, first + size + 1, reach).alias("after"))


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``key, runs`` for each document (``key, doc_id, text``) with lines that repeat earlier ones.

    ``runs`` are the ``begin`` and ``end`` of the runs to remove, counting from 0 the lines that have words.
    """
    lines = docs.select("key", "doc_id", line_table(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    found = materialize(
        lines.select("key", "doc_id", F.col("lines.hash").alias("hashes"), windows(F.col("lines"), least_words).alias("windows"))
    )
    marks = found.select(F.explode(F.array_distinct(F.transform("windows", lambda w: F.struct(w["mark"], w["at"])))).alias("w"))
    shared = marks.groupBy("w.mark").count().where("count > 1").select("mark")
    places = found.select("key", "doc_id", F.explode("windows").alias("w")).select("key", "doc_id", "w.mark", "w.run", "w.first", "w.size")
    places = materialize(places.join(shared, "mark").drop("mark"))
    first = places.groupBy("run").agg(
        F.min(F.struct("doc_id", "key", "first")).alias("source"), F.first("size").alias("size"), F.count("*").alias("n")
    )
    hashes = found.select("key", "hashes").dropDuplicates(["key"])
    around = neighbours(F.col("hashes"), F.col("first"), F.col("size"), least_words)
    sources = first.where("n > 1").select("run", "size", "source.key", "source.first").join(hashes, "key")
    sources = sources.select("run", F.struct("key", "first", "size").alias("source"), around.alias("other"))
    later = places.join(sources, "run").where((F.col("source.key") != F.col("key")) | (F.col("source.first") != F.col("first")))
    later = later.join(hashes, "key").withColumn("own", around)
    back, on = (alike(F.col(f"own.{side}"), F.col(f"other.{side}")) for side in ("before", "after"))
    kept = F.when(F.col("source.key") == F.col("key"), F.col("source.first") + F.col("source.size")).otherwise(0)
    begin, end = F.greatest(F.col("first") - back, kept), F.col("first") + F.col("size") - 1 + on
    runs = later.select("key", begin.alias("begin"), end.alias("end")).where("begin <= end")
    return runs.groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))


def without_lines(text: Column, runs: Column) -> Column:
    """``text`` less the lines in ``runs``, and less the lines without words between them."""

    def places():
        numbered = F.transform(even_lines(text), lambda line, i: F.when(line != "", i))
        return F.filter(numbered, lambda i: i.isNotNull())

    def kept(lines, at):
        gone = F.flatten(F.transform(runs, lambda r: F.sequence(F.get(at, r["begin"]), F.get(at, r["end"]))))
        return F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)

    rest = lambda lines: held(places(), lambda at: F.transform(kept(lines, at), lambda i: F.get(lines, i)))
    return F.array_join(held(F.split(text, "\n"), rest), "\n")


def drop_repeated_lines(docs: DataFrame, least_words: int = 50, removed: str | None = None) -> DataFrame:
    """``docs`` with a ``text`` in which no run of lines with ``least_words`` words repeats an earlier one.

    Earlier is a smaller ``doc_id`` or a place further up in one text. Lines are compared without
    outer white space, and any run of white space inside is like one space; lines without words never count. All columns stay; ``removed`` names one to add for
    the number of removed lines. A text of which nothing is left becomes empty, a null text stays null.
    Rows that repeat an id and its text count as one document and are treated alike; a row
    without an id comes before all others.
    """
    key = F.xxhash64("doc_id", "text")
    runs = repeated_runs(docs.select(key.alias("key"), "doc_id", "text"), least_words)
    found = docs.withColumn("_key", key).join(runs.select(F.col("key").alias("_key"), F.col("runs").alias("_runs")), "_key", "left")
    shorter = F.when(F.col("_runs").isNotNull(), without_lines(F.col("text"), F.col("_runs"))).otherwise(F.col("text"))
    found = found.withColumn("_shorter", shorter)
    columns = [F.col("_shorter").alias(c) if c == "text" else F.col(c) for c in docs.columns if c != removed]
    if removed:
        count = lambda text: F.size(F.split(text, "\n"))
        left = F.when(F.col("_shorter") == "", 0).otherwise(count(F.col("_shorter")))
        columns.append(F.when(F.col("_runs").isNotNull(), count(F.col("text")) - left).otherwise(0).alias(removed))
    return found.select(*columns)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the line runs of 50 words or more that an earlier document or line has, and their number of lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, removed="removed_lines")
