"""Streaming jobs: resuming after a stop gives the batch result, with no loss or double count."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedback_analytics.operators.ingest import ingest_registrations
from feedback_analytics.sources import tables as tb
from feedback_analytics.streaming import registrations as st
from feedback_analytics.streaming import views as sv


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def test_current_table_resumes_without_loss(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = tb.read_registrations(spark, data_dir)
    lexicon = tb.read_lexicon(spark, data_dir)
    work = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "incoming")
    # Split the table into arrival-ordered slices that land one after another.
    ordered = raw.withColumn("_slice", F.ntile(4).over(Window.orderBy("received_at", "reg_id")))
    parts = [ordered.where(F.col("_slice") == i).drop("_slice") for i in range(1, 5)]
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    table, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")

    def run():
        stream = st.registration_stream(spark, source + "/*", max_files_per_trigger=1)
        st.start_current_table(stream, lexicon, table, checkpoint).awaitTermination()

    run()
    first = st.read_current_table(spark, table).count()
    for i, part in enumerate(parts[2:], start=2):
        part.coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    run()
    run()  # nothing new: a no-op restart
    got = st.read_current_table(spark, table)
    want = ingest_registrations(raw, lexicon)
    assert first <= got.count()
    cols = ["reg_id", "rating", "amount_paid", "feedback", "received_at", "polarity", "sentiment"]
    assert _rows(got.select(*cols), ["reg_id"]) == _rows(want.select(*cols), ["reg_id"])
    kpis = sv.event_kpis(got)
    assert kpis.agg(F.sum("registrations")).first()[0] == want.where(F.col("rating") >= 1).where(
        F.col("event_name").isNotNull()
    ).count()


def test_late_arrivals_match_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = tb.read_registrations(spark, data_dir)
    work = tempfile.mkdtemp(prefix="run-")
    stream = st.registration_stream(spark, tb.table_path(data_dir, "registrations"))
    st.start_late_arrival_monitor(stream, work + "/t", work + "/c").awaitTermination()
    got = st.read_late_arrivals(spark, work + "/t")
    delay = F.unix_micros("received_at") - F.unix_micros("registered_at")
    want = raw.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(delay > 24 * 3600 * 1_000_000).alias("late")
    )
    assert _rows(got.select("day", "rows", "late"), ["day"]) == _rows(want, ["day"])


def test_incremental_views_retract_corrections_across_batches(spark, data_root):
    from feedback_analytics.operators.filters import default_slice
    from feedback_analytics.streaming import incremental as si

    data_dir = os.path.join(data_root, "sf0.01")
    raw = tb.read_registrations(spark, data_dir)
    lexicon = tb.read_lexicon(spark, data_dir)
    work = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "incoming")
    # Arrival-ordered slices: corrections (later received_at) land in later batches.
    ordered = raw.withColumn("_slice", F.ntile(4).over(Window.orderBy("received_at", "reg_id")))
    parts = [ordered.where(F.col("_slice") == i).drop("_slice") for i in range(1, 5)]
    root = os.path.join(work, "views")

    def run():
        stream = st.registration_stream(spark, source + "/*", max_files_per_trigger=1)
        si.start_incremental_views(stream, lexicon, root).awaitTermination()

    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
        if i % 2 == 1:
            run()  # stop after every second slice, then resume
    run()
    batch = default_slice(ingest_registrations(raw, lexicon))

    want_kpis = batch.where(F.col("event_name").isNotNull()).groupBy("event_name").agg(
        F.count("*").alias("registrations"),
        F.sum(F.coalesce("amount_paid", F.lit(0.0))).alias("revenue"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative"),
    )
    got_kpis = si.event_kpis(spark, root).select("event_name", "registrations", "revenue", "negative")
    assert _rows(got_kpis, ["event_name"]) == _rows(want_kpis, ["event_name"])

    want_hourly = sv.hourly_sentiment(batch.select(*batch.columns))
    got_hourly = si.hourly_sentiment(spark, root)
    assert _rows(got_hourly, ["window_start", "event_name"]) == _rows(want_hourly, ["window_start", "event_name"])

    want_daily = sv.daily_revenue(batch).select("day", "registrations", "revenue")
    got_daily = si.daily_revenue(spark, root).select("day", "registrations", "revenue")
    assert _rows(got_daily, ["day"]) == _rows(want_daily, ["day"])


def test_correction_that_empties_a_view_in_another_time_zone(spark):
    import datetime as dt

    from feedback_analytics.schema import RAW_REGISTRATIONS
    from feedback_analytics.streaming import incremental as si

    lexicon = spark.createDataFrame([], "word string, kind string, polarity double, subjectivity double, intensity double")
    root = tempfile.mkdtemp(prefix="run-")
    at = dt.datetime(2025, 3, 1, 20, 40, tzinfo=dt.timezone.utc)

    def batch(rating, minutes):
        # Made-up registration, re-sent with another rating.
        row = {"reg_id": 1, "event_name": "chess", "rating": rating, "amount_paid": "100", "feedback": "fine",
               "registered_at": at, "received_at": at + dt.timedelta(minutes=minutes)}
        return spark.createDataFrame([tuple(row.get(f.name) for f in RAW_REGISTRATIONS.fields)], RAW_REGISTRATIONS)

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        si.apply_batch(spark, batch("4", 1), 0, lexicon, root)
        hours = si.hourly_sentiment(spark, root).select(F.unix_seconds("window_start")).collect()
        assert [r[0] for r in hours] == [int(at.timestamp()) // 3600 * 3600]
        assert [str(r.day) for r in si.daily_revenue(spark, root).collect()] == ["2025-03-01"]
        si.apply_batch(spark, batch("0", 2), 1, lexicon, root)
        assert si.event_kpis(spark, root).count() == 0
        si.apply_batch(spark, batch("5", 3), 2, lexicon, root)
        assert [r.registrations for r in si.event_kpis(spark, root).collect()] == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
