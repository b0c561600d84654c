"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedback_analytics.schema import DOCUMENTS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, with the declared schema for known tables.

    A declared schema skips footer-driven inference and fixes the column
    types the operators rely on, whatever the writer produced.
    """
    schema = TABLE_SCHEMAS.get(name) or (DOCUMENTS if name == "documents" else None)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentiment_lexicon")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_fest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fest_events")
