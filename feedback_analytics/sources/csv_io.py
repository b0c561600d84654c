"""Headed CSV export of a slice, and reading such a folder back.

Quotes are doubled inside quoted fields, every field is quoted when it
needs to be, multi-line values stay inside their quotes, and white space
is kept. A null is written as an empty unquoted field while '' is written
as a quoted empty string, so the two stay distinguishable on read-back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands for a quoted empty field while reading, so that it is not taken for
# the unquoted empty field that means null.
_EMPTY_MARK = "\u0000empty\u0000"

# A file with quoted line breaks is read by one task, so a larger export has more files, not larger ones.
RECORDS_PER_FILE = 200_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write `df` as a headed CSV folder at `path`, with at most `RECORDS_PER_FILE` records in a file."""
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .csv(path)
    )


def read_csv_strings(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a headed CSV folder back with every column as a string.

    Empty unquoted fields come back as null and quoted empty fields as ''.
    `multiLine` keeps quoted newlines inside their field; it also stops a
    single file from being split, so large exports should be written as many
    part files, as `write_csv` does.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    raw = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    # A quoted empty field arrives as the marker; turn it back into ''.
    return raw.select(
        [F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns]
    )


def content_digest(columns: list[str]) -> list[Column]:
    """Aggregates that are equal for two tables of texts only if they hold the same rows, in any order.

    They are the number of rows, and the sums of two independent 64-bit hashes of each row.
    A hash passes over nulls, so it is also told which values are null.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    hashes = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(20,0)")) for salt in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), *(h.alias(f"digest_{k}") for k, h in enumerate(hashes))]


def check_content(back: DataFrame, written: dict) -> None:
    """Stop unless the rows read back have the `content_digest` of those written."""
    found = back.agg(*content_digest(back.columns)).first().asDict()
    if found["rows"] != written["rows"]:
        raise RuntimeError(f"{written['rows']} rows were written as CSV, but {found['rows']} read back")
    if found != written:
        raise RuntimeError("the CSV rows read back differ from those written")


# Header names of the registration desk's CSV export, in file order, and the
# column each one becomes.
EXPORT_HEADER_COLUMNS = {
    "Student Name": "student_name",
    "College": "college",
    "Phone Number": "phone_number",
    "Place": "place",
    "State": "state",
    "Event Name": "event_name",
    "Event Type": "event_type",
    "Amount Paid": "amount_paid",
    "Feedback on Fest": "feedback",
    "Rating": "rating",
}


def read_registration_csv(
    spark: SparkSession, path: str, header_columns: dict[str, str] | None = None
) -> DataFrame:
    """Read a headed registration CSV export (a file, or a folder of files), renaming its headers to column names.

    Columns are found by header, in any order; further columns are ignored. Every
    field is read as text, exactly as typed, line breaks inside quotes included; an
    empty field is null. A missing file or column stops the read, and so does a file
    of the folder whose header differs from the first one's. A single file is read by
    one task, because only a reader from its start can tell quoted line breaks.
    """
    mapping = header_columns or EXPORT_HEADER_COLUMNS
    found = spark.read.options(**_CSV_OPTIONS).csv(path)  # reads the first record only
    at = {name.strip("\ufeff \t"): name for name in found.columns}
    missing = [header for header in mapping if header not in at]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    raw = spark.read.schema(found.schema).options(**_CSV_OPTIONS).option("enforceSchema", "false").csv(path)
    return raw.select([raw[f"`{at[header]}`"].alias(column) for header, column in mapping.items()])
