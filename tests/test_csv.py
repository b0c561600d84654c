"""Headed CSV: the registration export reader and the slice export round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from feedback_analytics.operators.ingest import clean_registrations
from feedback_analytics.plans import jobs
from feedback_analytics.sources import csv_io, tables


def test_registration_csv_reader(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "export.csv")
    # Made-up rows for the test: a quoted comma, a doubled quote, a newline, a bad number.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Student Name,College,Phone Number,Place,State,Event Name,Event Type,Amount Paid,Feedback on Fest,Rating\n")
        fh.write('Asha,"Hill College, East",9100000001,Kochi,Kerala,Code Relay,Individual,300,"Fun, ""really"" fun",5\n')
        fh.write('Ravi,Lake College,9100000002,Pune,Goa,Quiz Bowl,Group,waived,"line one\nline two",abc\n')
    df = csv_io.read_registration_csv(spark, path)
    assert df.columns == list(csv_io.EXPORT_HEADER_COLUMNS.values())
    rows = {r.student_name: r for r in df.collect()}
    assert rows["Asha"].college == "Hill College, East"
    assert rows["Asha"].feedback == 'Fun, "really" fun'
    assert rows["Ravi"].feedback == "line one\nline two"
    cleaned = {r.student_name: r for r in clean_registrations(df).collect()}
    assert cleaned["Asha"].amount_paid == 300.0 and cleaned["Asha"].rating == 5.0
    assert cleaned["Ravi"].amount_paid is None and cleaned["Ravi"].rating is None


def test_export_round_trip_keeps_null_apart_from_empty(spark):
    rows = [("a", "x,y"), ("b", 'he said "hi"'), ("c", "l1\nl2"), ("d", ""), ("e", None), ("f", "  pad  "), ("g", "café ✓")]
    df = spark.createDataFrame(rows, "k string, v string")
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv_strings(spark, path, ["k", "v"])
    assert sorted(back.collect()) == sorted(df.collect())


HEADER = "Rating,Student Name,Desk,Feedback on Fest,College,Phone Number,Place,State,Event Name,Event Type,Amount Paid"
LEXICON = "word string, kind string, polarity double, subjectivity double, intensity double"


def _export(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "export.csv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_load_export_by_header_in_any_order(spark):
    lexicon = spark.createDataFrame([("great", "word", 0.8, 0.6, None)], LEXICON)
    # Made-up rows: another order of columns, a further column, equal rows, and a record over three lines.
    row = '4.5,Zoë,2," great\r\n\nday ",Elm,1,Pune,Goa,chess,Group,"1,200"\n'
    table = jobs.load_registration_export(spark, _export(f"﻿{HEADER}\n{row}{row}five,,2,,,,,,,,300\n"), lexicon)
    assert table.columns == [*csv_io.EXPORT_HEADER_COLUMNS.values(), "polarity", "subjectivity", "sentiment"]
    zoe = ("Zoë", "Elm", "1", "Pune", "Goa", "chess", "Group", None, " great\r\n\nday ", 4.5, 0.8, 0.6, "Positive")
    empty = (None, None, None, None, None, None, None, 300.0, "", None, 0.0, 0.0, "Neutral")
    assert sorted(map(tuple, table.collect()), key=str) == sorted([zoe, zoe, empty], key=str)


def test_load_export_stops_without_file_or_column(spark):
    lexicon = spark.createDataFrame([], LEXICON)
    with pytest.raises(AnalysisException):
        jobs.load_registration_export(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "none.csv"), lexicon)
    with pytest.raises(ValueError, match="Rating, ?Amount Paid|Amount Paid, ?Rating"):
        jobs.load_registration_export(spark, _export("Score" + HEADER[6:].replace("Amount Paid", "Paid") + "\n"), lexicon)


def test_load_export_of_all_registrations(spark, data_root):
    """Every text of the raw table survives the way through a CSV folder."""
    data = os.path.join(data_root, "sf0.01")
    raw = tables.read_registrations(spark, data).select(*csv_io.EXPORT_HEADER_COLUMNS.values())
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "export")
    csv_io.write_csv(raw.withColumnsRenamed({c: h for h, c in csv_io.EXPORT_HEADER_COLUMNS.items()}), path)
    got = jobs.load_registration_export(spark, path, tables.read_lexicon(spark, data))
    want = clean_registrations(raw)
    assert got.count() == raw.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_content_digest_tells_changed_rows(spark):
    digest = lambda rows: spark.createDataFrame(rows, "k string, v string").agg(*csv_io.content_digest(["k", "v"])).first().asDict()
    rows = [("a", "x"), ("a", "x"), ("b", ""), (None, "c")]
    assert digest(rows) == digest(rows[::-1])
    for changed in (("a", "y"), ("x", "a"), ("b", None), ("c", None), ("b", "")):
        assert digest([changed, *rows[1:]]) != digest(rows)
    assert digest([("b", None)]) != digest([("b", "")])
    assert digest([("c", None)]) != digest([(None, "c")])
    back = spark.createDataFrame(rows[1:], "k string, v string")
    with pytest.raises(RuntimeError, match="4 rows were written"):
        csv_io.check_content(back, digest(rows))
    with pytest.raises(RuntimeError, match="differ"):
        csv_io.check_content(back, digest([("a", "y"), *rows[2:]]))


def test_slice_export_stores_no_second_copy(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "slice")
    jobs.export_filtered_slice(spark, os.path.join(data_root, "sf0.001"), out_path=out)
    assert os.listdir(os.path.dirname(out)) == ["slice"]


def test_large_exports_have_more_files(spark, monkeypatch):
    monkeypatch.setattr(csv_io, "RECORDS_PER_FILE", 10)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "out")
    csv_io.write_csv(spark.range(35).selectExpr("string(id) AS k").coalesce(1), path)
    assert len([name for name in os.listdir(path) if name.endswith(".csv")]) == 4
    assert csv_io.read_csv_strings(spark, path, ["k"]).count() == 35
