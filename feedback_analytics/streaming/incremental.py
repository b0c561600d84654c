"""Streaming views maintained incrementally, with retraction of superseded versions.

Each view is a set of additive measures (counts and sums) per key, such as
per event, per (hour, event) or per day. For micro-batch `b`:

1. the batch's rows are reduced to the latest version per `reg_id`, cleaned
   and scored, and written to the batch folder of the current-version log;
2. the versions they supersede are looked up among earlier batch folders
   (a join on the batch's keys only);
3. the effective changes are the batch rows newer than their stored
   version; each contributes +1 times its measures, and the version it
   replaces -1 times, to the keys they fall in (rows outside the dashboard
   slice contribute nothing);
4. the signed contributions are summed per key and added to the view's
   previous snapshot, and the result is written as snapshot `b`.

A replayed batch reads the same earlier folders and rewrites the same
snapshot, so a restart neither loses nor double counts a batch. A late row
lands in its own hour or day however late it arrives, because no window is
ever closed; a correction moves its contribution from the old key to the
new one. Snapshots are small (one row per key), so each batch costs the
size of the batch plus a key lookup, not a pass over all registrations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedback_analytics.functions.numeric import pct
from feedback_analytics.functions.times import utc_date, utc_hour
from feedback_analytics.operators.filters import default_slice
from feedback_analytics.operators.ingest import ingest_registrations, latest_versions
from feedback_analytics.schema import SCORED_COLUMNS


@dataclass(frozen=True)
class AdditiveView:
    """Keys and additive measures of a view over the rated rows of the current table."""

    name: str
    keys: Callable[[], list[Column]]
    measures: Callable[[], list[Column]]
    count_measure: str


def _is(sentiment: str) -> Column:
    return F.when(F.col("sentiment") == sentiment, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def _one() -> Column:
    return F.lit(1).cast("bigint")


def _decimal(name: str) -> Column:
    """A number as a decimal, so that a correction takes away exactly what it replaces. Values from 1e20 count as 0."""
    return F.coalesce(F.col(name).try_cast("decimal(28,8)"), F.lit(0).cast("decimal(28,8)"))


EVENT_KPIS = AdditiveView(
    "event_kpis",
    lambda: [F.col("event_name")],
    lambda: [
        _one().alias("registrations"),
        _decimal("rating").alias("rating_sum"),
        _decimal("amount_paid").alias("revenue"),
        _is("Negative").alias("negative"),
    ],
    "registrations",
)

HOURLY_SENTIMENT = AdditiveView(
    "hourly_sentiment",
    lambda: [utc_hour("registered_at").alias("window_start"), F.col("event_name")],
    lambda: [
        _is("Positive").alias("positive"),
        _is("Neutral").alias("neutral"),
        _is("Negative").alias("negative"),
        _one().alias("total"),
    ],
    "total",
)

DAILY_REVENUE = AdditiveView(
    "daily_revenue",
    lambda: [utc_date("registered_at").alias("day")],
    lambda: [_one().alias("registrations"), _decimal("amount_paid").alias("revenue")],
    "registrations",
)

VIEWS = [EVENT_KPIS, HOURLY_SENTIMENT, DAILY_REVENUE]
VIEW_INPUT_COLUMNS = ["reg_id", "received_at", "registered_at", "event_name", "rating", "amount_paid", "sentiment"]


def _contributions(rows: DataFrame, view: AdditiveView, sign: int) -> DataFrame:
    keyed = default_slice(rows).select(*view.keys(), *view.measures())
    key_names = keyed.columns[: len(view.keys())]
    measure_names = keyed.columns[len(view.keys()):]
    keyed = keyed.where(F.col("event_name").isNotNull()) if "event_name" in key_names else keyed
    return keyed.select(*key_names, *[(F.col(m) if sign > 0 else -F.col(m)).alias(m) for m in measure_names])


def _last_snapshot(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """The newest snapshot written by a batch before `before`, or None for the first batch."""
    try:
        snaps = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = snaps.where(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return snaps.where(F.col("batch_id") == last).drop("batch_id")


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, lexicon: DataFrame, root: str,
    views: list[AdditiveView] = VIEWS,
) -> None:
    """Merge one micro-batch into the log and every view snapshot (idempotent per batch_id)."""
    log_path = f"{root}/log"
    new_rows = ingest_registrations(batch, lexicon).select(*SCORED_COLUMNS)
    new_rows.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")
    # Views need only these columns: the lookup and the cached changes skip the text.
    new_rows = spark.read.parquet(f"{log_path}/batch_id={batch_id}").select(*VIEW_INPUT_COLUMNS)
    earlier = (
        spark.read.parquet(log_path).where(F.col("batch_id") < batch_id).select(*VIEW_INPUT_COLUMNS)
    )
    stored = latest_versions(earlier.join(new_rows.select("reg_id"), "reg_id", "left_semi"))
    newer = (
        new_rows.alias("n")
        .join(stored.select("reg_id", "received_at").alias("s"), "reg_id", "left")
        .where(F.col("s.received_at").isNull() | (F.col("n.received_at") > F.col("s.received_at")))
        .select("n.*")
    )
    replaced = stored.join(newer.select("reg_id"), "reg_id", "left_semi")
    # Every view reads the same signed changes: build them once per batch.
    # A lost cached block is recomputed from the batch's own stored folder.
    changes = {
        view.name: _contributions(newer, view, 1).unionByName(_contributions(replaced, view, -1))
        for view in views
    }
    newer.persist()
    replaced.persist()
    for view in views:
        delta = changes[view.name]
        key_names = delta.columns[: len(view.keys())]
        measure_names = delta.columns[len(view.keys()):]
        path = f"{root}/views/{view.name}"
        previous = _last_snapshot(spark, path, batch_id)
        merged = delta if previous is None else previous.select(*delta.columns).unionByName(delta)
        snapshot = (
            merged.groupBy(*key_names)
            .agg(*[F.sum(m).alias(m) for m in measure_names])
        )
        snapshot.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    newer.unpersist()
    replaced.unpersist()


def start_incremental_views(
    stream: DataFrame, lexicon: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that maintains the current-version log and the view snapshots."""
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, batch, batch_id, lexicon, root)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_view(spark: SparkSession, root: str, view: AdditiveView) -> DataFrame:
    """The latest snapshot of a view: one row per key with its summed measures.

    Keys that have lost all their rows stay in the snapshots, which are therefore
    never empty again, and are left out here.
    """
    snaps = spark.read.parquet(f"{root}/views/{view.name}")
    last = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(last, "batch_id").drop("batch_id").where(F.col(view.count_measure) > 0)


def event_kpis(spark: SparkSession, root: str) -> DataFrame:
    v = read_view(spark, root, EVENT_KPIS)
    return v.select(
        "event_name",
        "registrations",
        (F.col("rating_sum").cast("double") / F.col("registrations")).alias("avg_rating"),
        F.col("revenue").cast("double").alias("revenue"),
        "negative",
    )


def hourly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return read_view(spark, root, HOURLY_SENTIMENT).select(
        "window_start", "event_name", "positive", "neutral", "negative", "total"
    )


def negative_spikes(spark: SparkSession, root: str, threshold: float = 15.0, min_rows: int = 10) -> DataFrame:
    hourly = hourly_sentiment(spark, root).withColumn("negative_pct", pct(F.col("negative"), F.col("total")))
    return hourly.where(
        (F.col("total") >= min_rows) & (F.col("negative_pct") > F.lit(float(threshold)))
    ).select("window_start", "event_name", "total", "negative", "negative_pct")


def daily_revenue(spark: SparkSession, root: str, goal: float = 150000.0) -> DataFrame:
    """Per day: rows and revenue from the snapshot, running total over the (few) day rows."""
    per_day = read_view(spark, root, DAILY_REVENUE)
    running = F.sum("revenue").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    out = per_day.withColumn("cumulative_revenue", running)
    progress = (
        F.least(F.col("cumulative_revenue") / F.lit(float(goal)) * F.lit(100.0), F.lit(100.0))
        if goal > 0
        else F.lit(0.0)
    )
    revenue = [F.col(c).cast("double").alias(c) for c in ("revenue", "cumulative_revenue")]
    return out.select("day", "registrations", *revenue, progress.cast("double").alias("goal_pct"))
