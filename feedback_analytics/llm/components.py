"""Connected components of a graph of any size, by stars that shrink towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every id in `links` (a, b); component_id is the smallest id reachable.

    Each round joins all neighbours of an id to the smallest one, first the
    larger neighbours and then the smaller ones. Every component ends as a star
    around its smallest id, after a number of rounds that grows with the logarithm
    of its width. Rounds are stored, so a lost executor repeats one at most.
    """
    links = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("id", "near")
        least = both.groupBy("id").agg(F.min("near").alias("low")).select("id", F.least("id", "low").alias("low"))
        links = both.where("near > id").join(least, "id").select(F.col("low").alias("a"), F.col("near").alias("b"))
        links = links.where("a != b").distinct()
        least = links.groupBy("b").agg(F.min("a").alias("low"))
        joined = links.join(least, "b")
        links = joined.select(F.col("low").alias("a"), F.explode(F.array("a", "b")).alias("b")).where("a != b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("b").alias("doc_id"), F.col("a").alias("component_id")).union(
        links.select(F.col("a").alias("doc_id"), F.col("a").alias("component_id")).distinct()
    )
