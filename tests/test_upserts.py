"""Streamed tables with one row per registration: any batches, folds and stops give the same table."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest

from feedback_analytics.operators.filters import default_slice
from feedback_analytics.operators.ingest import ingest_registrations
from feedback_analytics.operators.signals import build_signal_table
from feedback_analytics.schema import RAW_REGISTRATIONS, SCORED_COLUMNS
from feedback_analytics.streaming import registrations as st
from feedback_analytics.streaming import upserts

LEXICON = [("great", "word", 0.8, 0.6, None), ("bad", "word", -0.7, 0.6, None)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, kind string, polarity double, subjectivity double, intensity double")


def versions(spark):
    """Made-up registrations: copies, and versions that leave and enter the rated slice."""
    random.seed(9)
    start = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    rows = []
    for reg_id in range(40):
        for version in range(random.choice([1, 1, 2, 4])):
            row = {"reg_id": reg_id, "college": "Elm", "event_name": "chess", "rating": random.choice(["5", "2", "0", "NA"]),
                   "feedback": random.choice(["great day", "bad queue", None]), "registered_at": start,
                   "received_at": start + dt.timedelta(hours=version)}
            rows += [tuple(row.get(f.name) for f in RAW_REGISTRATIONS.fields)] * random.choice([1, 1, 2])
    random.shuffle(rows)
    return rows


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("files,fold_every", [(4, 2), (3, 100)])
def test_same_table_for_any_batches_and_stops(spark, lexicon, files, fold_every):
    rows, work = versions(spark), tempfile.mkdtemp(prefix="run-")
    stream = lambda: st.registration_stream(spark, os.path.join(work, "in", "*"), max_files_per_trigger=1)
    for n in range(files):
        spark.createDataFrame(rows[n::files], RAW_REGISTRATIONS).coalesce(1).write.parquet(os.path.join(work, "in", str(n)))
        if n in (1, files - 1):  # the stream stops and resumes
            st.start_current_table(stream(), lexicon, f"{work}/t", f"{work}/c", fold_every=fold_every).awaitTermination()
            st.start_signal_table(stream(), lexicon, f"{work}/s", f"{work}/d", fold_every=fold_every).awaitTermination()
    want = ingest_registrations(spark.createDataFrame(rows, RAW_REGISTRATIONS), lexicon).select(*SCORED_COLUMNS)
    want_signals = rows_of(build_signal_table(default_slice(want)))
    assert rows_of(st.read_current_table(spark, f"{work}/t")) == rows_of(want)
    assert rows_of(st.read_signal_table(spark, f"{work}/s")) == want_signals
    upserts.fold(spark, f"{work}/t")
    st.fold_signal_table(spark, f"{work}/s")
    names = os.listdir(f"{work}/t/snapshots")
    upserts.fold(spark, f"{work}/t")  # nothing new, so nothing happens
    assert os.listdir(f"{work}/t/snapshots") == names
    current = st.read_current_table(spark, f"{work}/t")
    assert rows_of(current) == rows_of(want)
    assert not any("/log/" in path for path in current.inputFiles())
    assert rows_of(st.read_signal_table(spark, f"{work}/s")) == want_signals


def test_correction_that_leaves_the_slice_leaves_the_written_table(spark, lexicon):
    work, start = tempfile.mkdtemp(prefix="run-"), dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)

    def arrive(name, rating, hour):
        row = {"reg_id": 1, "rating": rating, "registered_at": start, "received_at": start + dt.timedelta(hours=hour)}
        row = tuple(row.get(f.name) for f in RAW_REGISTRATIONS.fields)
        spark.createDataFrame([row], RAW_REGISTRATIONS).write.parquet(os.path.join(work, "in", name))
        stream = st.registration_stream(spark, os.path.join(work, "in", "*"))
        st.start_signal_table(stream, lexicon, f"{work}/s", f"{work}/d", fold_every=1).awaitTermination()
        snapshot = upserts._last_snapshot(upserts._steps(spark, f"{work}/s"))[1]
        return os.path.isdir(f"{work}/s/snapshots/{snapshot}/listed=1"), st.read_signal_table(spark, f"{work}/s").count()

    assert arrive("a", "4", 1) == (True, 1)
    assert arrive("b", "NA", 3) == (False, 0)
    assert arrive("c", "5", 2) == (False, 0)  # late and older than what is stored
    assert arrive("d", "3", 4) == (True, 1)


def test_unfinished_work_is_not_seen(spark, lexicon):
    work = tempfile.mkdtemp(prefix="run-")
    rows = versions(spark)
    spark.createDataFrame(rows, RAW_REGISTRATIONS).write.parquet(f"{work}/in/0")
    st.start_current_table(st.registration_stream(spark, f"{work}/in/*"), lexicon, f"{work}/t", f"{work}/c").awaitTermination()
    before = rows_of(st.read_current_table(spark, f"{work}/t"))
    # A batch and a fold that stopped before they were recorded.
    part = st.read_current_table(spark, f"{work}/t").limit(3)
    part.write.parquet(f"{work}/t/log/batch_id=1")
    part.write.parquet(f"{work}/t/snapshots/0-stopped")
    assert rows_of(st.read_current_table(spark, f"{work}/t")) == before
    upserts.fold(spark, f"{work}/t")
    assert rows_of(st.read_current_table(spark, f"{work}/t")) == before


def test_first_batch_is_copied_by_value(spark):
    path = tempfile.mkdtemp(prefix="run-")
    rows = [(n, f"t{n}", n % 2, n % 3) for n in range(20)]
    spark.createDataFrame(rows, "reg_id long, text string, listed int, kind int").write.parquet(f"{path}/log")
    upserts._copy_by_value(spark.read.parquet(f"{path}/log"), f"{path}/copy", ("listed", "kind"))
    assert sorted(os.listdir(f"{path}/copy")) == ["listed=0", "listed=1"]
    assert sorted(map(tuple, spark.read.parquet(f"{path}/copy").collect())) == rows
