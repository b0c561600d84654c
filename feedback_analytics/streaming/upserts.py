"""A table with one row per key, kept current from a stream: later versions replace earlier ones.

`root` holds three folders:

* `log/batch_id=<n>`: the rows of each micro-batch, one per key;
* `snapshots/<name>`: the whole table, one row per key, folded from an earlier snapshot
  and the batches since;
* `steps`: a line per finished batch, with the snapshot made after it, if any.

A step becomes visible as one file, once everything it names is written. So readers see
the table before or after a batch and a fold, never a part of either. What a stopped run
left unfinished is written again under the same batch number or under a new snapshot name,
and a finished batch that the stream repeats is skipped. Old batches and snapshots are
left in place for readers that still use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedback_analytics.operators.ingest import latest_versions

_STEP = "batch_id long, snapshot string"


def _steps(spark: SparkSession, root: str) -> DataFrame | None:
    """The finished batches, or None before the first."""
    try:
        return spark.read.schema(_STEP).json(f"{root}/steps")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _finish(spark: SparkSession, root: str, batch_id: int, snapshot: str | None) -> None:
    spark.createDataFrame([(batch_id, snapshot)], _STEP).coalesce(1).write.mode("append").json(f"{root}/steps")


def _last_snapshot(steps: DataFrame) -> tuple[int, str | None]:
    """The last batch that a snapshot holds, and the snapshot's name."""
    last = steps.where("snapshot is not null").agg(F.max(F.struct("batch_id", "snapshot")).alias("last")).first().last
    return (last.batch_id, last.snapshot) if last else (-1, None)


def _current(spark: SparkSession, root: str, steps: DataFrame, version: str) -> DataFrame:
    held, snapshot = _last_snapshot(steps)
    later = [r.batch_id for r in steps.where(F.col("batch_id") > held).select("batch_id").distinct().collect()]
    parts = [spark.read.parquet(f"{root}/snapshots/{snapshot}")] if snapshot else []
    if later:
        paths = [f"{root}/log/batch_id={n}" for n in sorted(later)]
        parts.append(spark.read.parquet(*paths))
    if len(parts) == 1 and (snapshot or len(later) == 1):
        return parts[0]
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return latest_versions(rows, order=version)


def read_upserted(spark: SparkSession, root: str, version: str = "received_at") -> DataFrame:
    """The table after the last finished batch. Batches that the snapshot holds aren't read."""
    steps = _steps(spark, root)
    if steps is None:
        raise FileNotFoundError(f"no batch has been finished in {root}")
    return _current(spark, root, steps, version)


def _copy_by_value(stored: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write stored rows into one folder per value of whole-number columns that have few values.

    Spark's partitioned writer sorts whole rows first, which spills when a task reads a large
    part of a compressed file. Rows that are only copied can be read once per value instead.
    """
    for values in stored.select(*partition_by).distinct().collect():
        rows, folder = stored, path
        for column, value in zip(partition_by, values, strict=True):
            rows, folder = rows.where(F.col(column) == value).drop(column), f"{folder}/{column}={value}"
        rows.write.parquet(folder)


def fold(spark: SparkSession, root: str, version: str = "received_at", partition_by: tuple[str, ...] = ()) -> None:
    """Write the current table as a snapshot, so that reads need neither the log nor a comparison of versions.

    Without new batches nothing is written. Safe to repeat after a stop, and beside a running stream.
    """
    steps = _steps(spark, root)
    if steps is None:
        return
    last = steps.agg(F.max("batch_id")).first()[0]
    if _last_snapshot(steps)[0] >= last:
        return
    name = f"{last}-{uuid.uuid4().hex}"
    path, current = f"{root}/snapshots/{name}", _current(spark, root, steps, version)
    if partition_by and steps.select("batch_id").distinct().count() == 1:
        _copy_by_value(current, path, partition_by)
    else:
        current.write.partitionBy(*partition_by).parquet(path)
    _finish(spark, root, last, name)


def start_upserts(
    stream: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
    root: str,
    checkpoint_path: str,
    fold_every: int = 20,
    available_now: bool = True,
    version: str = "received_at",
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Start upserting a stream into the table at `root`.

    `to_rows` turns a batch into rows with one per `reg_id`, the one with the greatest
    `version`. After every `fold_every` batches the table is folded into a snapshot.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        steps = _steps(spark, root)
        if steps is None or steps.where(F.col("batch_id") == batch_id).isEmpty():
            to_rows(batch).write.mode("overwrite").parquet(f"{root}/log/batch_id={batch_id}")
            _finish(spark, root, batch_id, None)
        if (batch_id + 1) % fold_every == 0:
            fold(spark, root, version, partition_by)

    writer = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
