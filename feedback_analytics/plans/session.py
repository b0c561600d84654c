"""A Spark session configured the way these jobs are designed to run.

* Adaptive execution re-plans at every shuffle: it coalesces small shuffle
  partitions, splits skewed join partitions, and turns a join into a
  broadcast once the real size of one side is known.
* Shuffle partitions start high enough for the largest shuffle (the
  registration deduplication) and are coalesced down to about
  `advisory_partition_mb` each, so one partition fits an executor's memory
  share at any input size.
* Parquet splits of `max_partition_mb` keep scan tasks even when the export
  arrives as a few large files.
* Timestamps are handled in UTC: hourly windows and days are UTC hours and
  dates.
* Jobs write their tables under `spark.checkpoint.dir`, which on a cluster
  must be a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "feedback_analytics",
    checkpoint_dir: str | None = None,
    shuffle_partitions: int = 2000,
    advisory_partition_mb: int = 128,
    max_partition_mb: int = 256,
    master: str | None = None,
) -> SparkSession:
    """Create (or get) a session with the settings described above."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{advisory_partition_mb}m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": f"{max_partition_mb}m",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
