"""Registrations read as a stream: the current table, the signal table and late arrivals.

Each micro-batch of raw rows is cleaned, reduced to its latest version per `reg_id`,
scored, and merged into a table with one row per registration (see `upserts`): a
correction replaces the stored row, an exact copy or an older version changes nothing,
and a late row is merged like any other. Per-key views maintained batch by batch, with
retraction of superseded versions, are in `incremental`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedback_analytics.functions.times import utc_date
from feedback_analytics.operators.filters import DEFAULT_FILTER, filter_condition
from feedback_analytics.operators.ingest import ingest_registrations
from feedback_analytics.operators.signals import SIGNAL_COLUMNS, build_signal_table
from feedback_analytics.schema import RAW_REGISTRATIONS, SCORED_COLUMNS
from feedback_analytics.streaming.upserts import fold, read_upserted, start_upserts


def registration_stream(
    spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw registrations as a stream of Parquet files, in arrival (file) order.

    `source_path` is normally a folder that new files land in. A single
    local file is streamed through its folder, restricted to that file name.
    """
    reader = spark.readStream.schema(RAW_REGISTRATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isfile(source_path):
        folder, name = os.path.split(source_path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source_path)


def start_current_table(
    stream: DataFrame,
    lexicon: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    fold_every: int = 20,
) -> StreamingQuery:
    """Start merging the stream into the table of current registrations."""

    def scored(batch: DataFrame) -> DataFrame:
        return ingest_registrations(batch, lexicon).select(*SCORED_COLUMNS)

    return start_upserts(stream, scored, table_path, checkpoint_path, fold_every, available_now)


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current version of every registration merged so far."""
    return read_upserted(spark, table_path).select(*SCORED_COLUMNS)


def start_signal_table(
    stream: DataFrame,
    lexicon: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    fold_every: int = 20,
) -> StreamingQuery:
    """Start keeping the signal table: one row per registration of the dashboard's slice.

    A registration whose correction leaves the slice moves from the part `listed=1` of
    the table to `listed=0`. There its version is remembered, so that an older one
    which arrives later doesn't bring it back.
    """

    def signals(batch: DataFrame) -> DataFrame:
        listed = filter_condition(DEFAULT_FILTER).cast("int").alias("listed")
        return build_signal_table(ingest_registrations(batch, lexicon), "received_at", listed)

    return start_upserts(stream, signals, table_path, checkpoint_path, fold_every, available_now, partition_by=("listed",))


def fold_signal_table(spark: SparkSession, table_path: str) -> None:
    fold(spark, table_path, partition_by=("listed",))


def read_signal_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_upserted(spark, table_path).where("listed = 1").select(*SIGNAL_COLUMNS)


def start_late_arrival_monitor(
    stream: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Per arrival day: rows, rows more than 24 hours late, late share and longest delay.

    A streaming aggregation over every raw row (copies and old versions
    included); its state is one row per day in the checkpoint. Each batch
    writes the full, small result as a snapshot folder `batch_id=<n>`.
    """
    delay_sec = F.unix_micros("received_at") - F.unix_micros("registered_at")
    per_day = stream.groupBy(utc_date("received_at").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(delay_sec > F.lit(24 * 3600 * 1_000_000)).alias("late"),
        F.max(delay_sec / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
    )

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = (
        per_day.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_late_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest snapshot of the late-arrival monitor."""
    snaps = spark.read.parquet(table_path)
    last = snaps.agg(F.max("batch_id").alias("batch_id"))
    return (
        snaps.join(last, "batch_id")
        .select(
            "day",
            "rows",
            "late",
            (F.col("late") / F.col("rows") * F.lit(100.0)).alias("late_pct"),
            "max_delay_hours",
        )
    )
