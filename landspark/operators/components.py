"""Connected components of a link table, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landspark.session import materialize


def _to_least_neighbour(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours (its smaller ones only, unless ``both_ways``) on the least of them.

    The least neighbour is a partial aggregate joined back on a unique key, so a node
    with very many neighbours is split over tasks.
    """
    flipped = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    if both_ways:
        around = links.union(flipped)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = around.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of one orderable type).

    The component is the least node that links reach. Repeated, reversed and self links and
    links with a null end change nothing; a node that is only linked to itself is left out.
    Each round writes its links to the checkpoint folder, so a lost executor repeats one round at most.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = materialize(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        links = materialize(_to_least_neighbour(_to_least_neighbour(links, True), False))
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
