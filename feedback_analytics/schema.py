"""Table schemas and the fixed vocabularies the cleaning rules rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw registration export as it arrives: numbers are still text.
RAW_REGISTRATIONS = T.StructType(
    [
        T.StructField("reg_id", T.LongType()),
        T.StructField("student_name", T.StringType()),
        T.StructField("college", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("place", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("amount_paid", T.StringType()),
        T.StructField("feedback", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FEST_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("capacity", T.LongType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("polarity", T.DoubleType()),
        T.StructField("subjectivity", T.DoubleType()),
        T.StructField("intensity", T.DoubleType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "registrations": RAW_REGISTRATIONS,
    "fest_events": FEST_EVENTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "stop_words": STOP_WORDS,
}

STRING_COLUMNS = [
    f.name for f in RAW_REGISTRATIONS.fields if isinstance(f.dataType, T.StringType)
]
NUMERIC_TEXT_COLUMNS = ["rating", "amount_paid"]

# Values that a spreadsheet export writes for "missing"; matched exactly,
# without trimming and case-sensitively.
NULL_TOKENS = [
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
]

# A plain decimal number after trimming white space: optional sign, digits,
# optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Cleaned, scored registration table (one row per reg_id).
SCORED_COLUMNS = [
    "reg_id",
    "student_name",
    "college",
    "phone_number",
    "place",
    "state",
    "event_name",
    "event_type",
    "amount_paid",
    "feedback",
    "rating",
    "registered_at",
    "received_at",
    "polarity",
    "subjectivity",
    "sentiment",
]

SENTIMENTS = ["Positive", "Neutral", "Negative"]
DIMENSIONS = ["college", "state", "event_name"]
