"""Ranking entities by a score between 0 and 100, without gathering them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.plans.storage import stored

def rank_by_score(
    df: DataFrame,
    score: str,
    then: list[Column],
    name: str = "rank",
    partition_cols: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Number rows 1..n by `score` (0 to 100, highest first), then by `then`, within each `partition_cols` group.

    `then` must end with a unique key. Rows are numbered within each whole
    point of the score, and start after the rows with more points, which are
    counted per point. So windows over a whole table see about a hundred rows.
    """
    groups = list(partition_cols)
    pointed = df.withColumn("_points", F.floor(score))
    per_point = pointed.groupBy(*groups, "_points").agg(F.count("*").alias("_n"))
    better = Window.partitionBy(*groups).orderBy(F.desc("_points")).rowsBetween(Window.unboundedPreceding, -1)
    starts = per_point.select(*groups, "_points", F.coalesce(F.sum("_n").over(better), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*groups, "_points").orderBy(F.desc(score), *then)
    return (
        pointed.join(starts, [*groups, "_points"])
        .withColumn(name, (F.col("_before") + F.row_number().over(within)).cast("int"))
        .drop("_points", "_before")
    )


def numbered_in_order(df: DataFrame, group: str, order: list[str], name: str, path: str) -> DataFrame:
    """Number the rows of each `group` 1..n by `order`, which must be unique in a group. `path` takes the sorted rows.

    All rows are dealt into equal ranges of group and order, however many of them one
    group holds, and stored with their place in the range. A row's number is that place
    after the rows of its group in earlier ranges, which are counted per range.
    """
    place = F.monotonically_increasing_id()  # the range, and the row's place in it
    ranged = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", place)
    rows = stored(ranged, path).withColumn("_range", F.shiftright("_at", 33))
    counts = rows.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return rows.join(starts, [group, "_range"]).withColumn(name, number).drop("_at", "_range", "_first", "_before")


def first_ranked(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows in `order`, numbered from 1. Every task sends k rows at most."""
    return df.orderBy(*order).limit(k).withColumn(name, F.row_number().over(Window.orderBy(*order)))
