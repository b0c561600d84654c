"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds the input tables as `<name>.parquet`: `registrations`
(raw export), `sentiment_lexicon`, `stop_words`, `fest_events` and, for the
corpus jobs, `documents`. Every job reads whole tables; dashboard views run
on the default slice (every rated row of the scored registration table).
Jobs that publish a table write it under the session's checkpoint
directory and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedback_analytics.operators import approx as ax
from feedback_analytics.operators import benchmark as bm
from feedback_analytics.operators import documents as dc
from feedback_analytics.operators import entities as en
from feedback_analytics.operators import filters as fl
from feedback_analytics.operators import history
from feedback_analytics.operators import ingest as ig
from feedback_analytics.operators import learned_sentiment as ls
from feedback_analytics.operators import reports as rp
from feedback_analytics.operators import saved_filters
from feedback_analytics.operators import signals as sg
from feedback_analytics.operators import summaries as sm
from feedback_analytics.plans.storage import run_folder
from feedback_analytics.streaming import incremental as si
from feedback_analytics.streaming import registrations as st
from feedback_analytics.schema import SCORED_COLUMNS
from feedback_analytics.sources import csv_io
from feedback_analytics.sources import tables as tb
from feedback_analytics.streaming.upserts import fold

# ---------------------------------------------------------------- inputs


def scored_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, current, scored registrations (one row per reg_id)."""
    return ig.ingest_registrations(tb.read_registrations(spark, data_dir), tb.read_lexicon(spark, data_dir))


def current_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, current registrations without sentiment, for views that do not need it."""
    return ig.current_registrations(tb.read_registrations(spark, data_dir))


def scored_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.default_slice(scored_registrations(spark, data_dir))


def unscored_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.default_slice(current_registrations(spark, data_dir))


def signal_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.build_signal_table(scored_slice(spark, data_dir))


def _write_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- ingest and quality


def ingest_registrations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the scored registration table and return it as stored."""
    scored = scored_registrations(spark, data_dir).select(*SCORED_COLUMNS)
    return _write_parquet(scored, out_path or run_folder(spark, "scored_registrations"))


def load_registration_export(
    spark: SparkSession, csv_path: str, lexicon: DataFrame, out_path: str | None = None
) -> DataFrame:
    """Load the registration desk's CSV export into a scored table, one row per record; return it as stored.

    The job stops when the file or one of its columns is missing, and when the table
    has not as many rows as the export.
    """
    export = csv_io.read_registration_csv(spark, csv_path)
    table = _write_parquet(ig.score_export(export, lexicon), out_path or run_folder(spark, "scored_export"))
    records, rows = export.count(), table.count()
    if records != rows:
        raise RuntimeError(f"{records} records were exported, but {rows} rows stored")
    return table


def score_feedback_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.score_feedback_versions(tb.read_registrations(spark, data_dir), tb.read_lexicon(spark, data_dir))


def quarantine_bad_registrations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write rows with unreadable numbers to their own table; return that table."""
    bad = ig.quarantine_bad_registrations(tb.read_registrations(spark, data_dir))
    return _write_parquet(bad, out_path or run_folder(spark, "quarantine"))


def registration_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.registration_versions(tb.read_registrations(spark, data_dir))


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.column_quality_profile(tb.read_registrations(spark, data_dir))


def catalogue_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.catalogue_mismatches(current_registrations(spark, data_dir), tb.read_fest_events(spark, data_dir))


# ---------------------------------------------------------------- filters and export


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.filter_options(current_registrations(spark, data_dir))


def filter_coverage(spark: SparkSession, data_dir: str, spec: fl.FilterSpec = fl.DEFAULT_FILTER) -> DataFrame:
    return fl.filter_coverage(scored_registrations(spark, data_dir), spec)


def saved_filter_report(
    spark: SparkSession, data_dir: str, filters: dict[str, fl.FilterSpec] | None = None, goal: float = 150000.0
) -> DataFrame:
    return saved_filters.saved_filter_report(scored_registrations(spark, data_dir), filters, goal)


def search_feedback(spark: SparkSession, data_dir: str, keyword: str = "late") -> DataFrame:
    return fl.search_feedback(scored_slice(spark, data_dir), keyword)


EXPORT_COLUMNS = [c for c in SCORED_COLUMNS if c not in ("registered_at", "received_at")]


def export_filtered_slice(
    spark: SparkSession,
    data_dir: str,
    spec: fl.FilterSpec = fl.DEFAULT_FILTER,
    out_path: str | None = None,
) -> DataFrame:
    """Write the filtered slice as a headed CSV folder, verify the read-back, return it typed.

    While the slice is written, its rows are counted and every value, as text, goes into a
    digest; the files that are read back must give the same (nulls kept apart from '').
    So the slice is scored once, and checking it moves no rows between tasks. Any
    difference fails the job.
    """
    path = out_path or run_folder(spark, "export")
    sliced = fl.apply_filters(scored_registrations(spark, data_dir), spec).select(*EXPORT_COLUMNS)
    texts = sliced.select([F.col(c).cast("string").alias(c) for c in EXPORT_COLUMNS])
    written = Observation()
    csv_io.write_csv(texts.observe(written, *csv_io.content_digest(EXPORT_COLUMNS)), path)
    back = csv_io.read_csv_strings(spark, path, EXPORT_COLUMNS)
    csv_io.check_content(back, written.get)
    types = dict(sliced.dtypes)
    return back.select([F.col(c).cast(types[c]).alias(c) for c in EXPORT_COLUMNS])


# ---------------------------------------------------------------- summaries


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.headline_kpis(unscored_slice(spark, data_dir))


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.kpi_history(tb.read_registrations(spark, data_dir))


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.state_summary(unscored_slice(spark, data_dir))


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.event_counts(unscored_slice(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.rating_distribution(unscored_slice(spark, data_dir))


def rating_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.rating_box_stats(unscored_slice(spark, data_dir))


def engagement_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.engagement_funnel(unscored_slice(spark, data_dir))


def revenue_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.revenue_by_event(unscored_slice(spark, data_dir))


def revenue_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.revenue_by_event_type(unscored_slice(spark, data_dir))


def revenue_goal(spark: SparkSession, data_dir: str, goal: float = 150000.0) -> DataFrame:
    return sm.revenue_goal(unscored_slice(spark, data_dir), goal)


def top_colleges(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return sm.top_colleges(unscored_slice(spark, data_dir), k)


def happiest_college(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.happiest_college(scored_slice(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.kpi_cube(scored_slice(spark, data_dir))


def state_event_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.state_event_matrix(unscored_slice(spark, data_dir))


def event_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.event_scorecards(scored_slice(spark, data_dir), tb.read_fest_events(spark, data_dir))


def college_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.college_quality_trend(scored_slice(spark, data_dir))


# ---------------------------------------------------------------- students, colleges and events


def conform_registrations(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one spelling per college, event and event type for every registration; return that table."""
    conformed = en.conform_registrations(current_registrations(spark, data_dir), tb.read_fest_events(spark, data_dir))
    return _write_parquet(conformed, out_path or run_folder(spark, "conformed"))


def duplicate_student_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.duplicate_student_registrations(current_registrations(spark, data_dir), run_folder(spark, "duplicate_students"))


def event_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.event_overlap(current_registrations(spark, data_dir), tb.read_fest_events(spark, data_dir))


def event_recommendations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return en.event_recommendations(current_registrations(spark, data_dir), tb.read_fest_events(spark, data_dir), k)


def fee_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.fee_reconciliation(tb.read_registrations(spark, data_dir), tb.read_fest_events(spark, data_dir))


def seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.seat_allocation(
        current_registrations(spark, data_dir), tb.read_fest_events(spark, data_dir), run_folder(spark, "seat_allocation")
    )


# ---------------------------------------------------------------- signals


def tag_feedback_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.tag_feedback_emotion(unscored_slice(spark, data_dir))


def tag_feedback_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.tag_feedback_themes(unscored_slice(spark, data_dir))


def score_signal_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.score_signal_confidence(scored_slice(spark, data_dir))


def build_signal_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the signal table of the default slice and return it as stored."""
    return _write_parquet(signal_slice(spark, data_dir), out_path or run_folder(spark, "signal_table"))


def learned_feedback_sentiment(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write every response's learnt sentiment, and beside it how often it is right on held-out rows; return the former."""
    path = out_path or run_folder(spark, "learned_sentiment")
    rows = _write_parquet(scored_slice(spark, data_dir).select("reg_id", "rating", "feedback", "sentiment"), f"{path}/rows")
    labelled = _write_parquet(ls.learn_sentiment(rows), f"{path}/labels")
    _write_parquet(ls.sentiment_quality(labelled, rows).coalesce(1), f"{path}/quality")
    return labelled


def learned_sentiment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the learnt sentiment and the word list agree with held-out ratings."""
    path = run_folder(spark, "learned_sentiment")
    learned_feedback_sentiment(spark, data_dir, path)
    return spark.read.parquet(f"{path}/quality")


def emotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.emotion_counts(sg.with_signal_columns(unscored_slice(spark, data_dir)))


def theme_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.theme_sentiment_matrix(sg.with_signal_columns(scored_slice(spark, data_dir)))


def confidence_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.confidence_distribution(scored_slice(spark, data_dir))


def average_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.average_confidence(scored_slice(spark, data_dir))


def sentiment_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.sentiment_signal(scored_slice(spark, data_dir))


def event_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.event_sentiment_matrix(scored_slice(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str, k: int = 60) -> DataFrame:
    return sg.top_terms(scored_slice(spark, data_dir), tb.read_stop_words(spark, data_dir), k)


def rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.rating_drivers(unscored_slice(spark, data_dir), tb.read_stop_words(spark, data_dir))


def risk_metrics(spark: SparkSession, data_dir: str, dim: str = "event_name") -> DataFrame:
    return sg.risk_metrics(scored_slice(spark, data_dir), dim)


def risk_ranking(spark: SparkSession, data_dir: str, dim: str = "event_name") -> DataFrame:
    return sg.risk_ranking(scored_slice(spark, data_dir), dim)


def risk_alerts(spark: SparkSession, data_dir: str, dim: str = "event_name", k: int = 8) -> DataFrame:
    return sg.risk_alerts(scored_slice(spark, data_dir), dim, k)


def risk_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.risk_all_dimensions(scored_slice(spark, data_dir))


def signal_trend(spark: SparkSession, data_dir: str, dim: str = "event_name") -> DataFrame:
    return sg.signal_trend(scored_slice(spark, data_dir), dim)


def college_theme_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.college_theme_profile(sg.with_signal_columns(scored_slice(spark, data_dir)))


def emotion_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return sg.emotion_by_event(sg.with_signal_columns(unscored_slice(spark, data_dir)))


# ---------------------------------------------------------------- benchmark


def benchmark_metrics(spark: SparkSession, data_dir: str, dim: str = "college") -> DataFrame:
    return bm.benchmark_metrics(scored_slice(spark, data_dir), dim)


def benchmark_ranking(
    spark: SparkSession, data_dir: str, dim: str = "college", weights: bm.Weights = bm.DEFAULT_WEIGHTS
) -> DataFrame:
    return bm.benchmark_ranking(scored_slice(spark, data_dir), dim, weights)


def benchmark_scorecard(
    spark: SparkSession,
    data_dir: str,
    dim: str = "college",
    weights: bm.Weights = bm.DEFAULT_WEIGHTS,
    top_n: int = 10,
    out_path: str | None = None,
) -> DataFrame:
    """Write the top-N scorecard table and return it as stored."""
    card = bm.benchmark_scorecard(scored_slice(spark, data_dir), dim, weights, top_n)
    return _write_parquet(card, out_path or run_folder(spark, "scorecard"))


def benchmark_headline(spark: SparkSession, data_dir: str, dim: str = "college") -> DataFrame:
    return bm.benchmark_headline(scored_slice(spark, data_dir), dim)


def benchmark_profiles(spark: SparkSession, data_dir: str, dim: str = "college", top_n: int = 10) -> DataFrame:
    return bm.benchmark_profiles(scored_slice(spark, data_dir), dim, bm.DEFAULT_WEIGHTS, top_n)


def benchmark_quality_map(spark: SparkSession, data_dir: str, dim: str = "college") -> DataFrame:
    return bm.benchmark_quality_map(scored_slice(spark, data_dir), dim)


def benchmark_all_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    return bm.benchmark_all_dimensions(scored_slice(spark, data_dir))


def benchmark_weight_sweep(spark: SparkSession, data_dir: str, dim: str = "college") -> DataFrame:
    return bm.benchmark_weight_sweep(scored_slice(spark, data_dir), dim)


def benchmark_findings(spark: SparkSession, data_dir: str, dim: str = "college", top_n: int = 10) -> DataFrame:
    return rp.benchmark_findings(scored_slice(spark, data_dir), dim, bm.DEFAULT_WEIGHTS, top_n)


# ---------------------------------------------------------------- reports


def signal_brief(spark: SparkSession, data_dir: str, dim: str = "event_name") -> DataFrame:
    return rp.signal_brief(scored_slice(spark, data_dir), dim)


def insight_top_event(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.single_insight(scored_slice(spark, data_dir), "top_event")


def insight_state_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.single_insight(scored_slice(spark, data_dir), "state_reach")


def insight_negative_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.single_insight(scored_slice(spark, data_dir), "negative_alert")


def insight_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.single_insight(scored_slice(spark, data_dir), "rating_gap")


def insight_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.single_insight(scored_slice(spark, data_dir), "revenue_concentration")


def insight_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.single_insight(scored_slice(spark, data_dir), "group_share")


def insight_college_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.single_insight(scored_slice(spark, data_dir), "college_diversity")


def insight_report(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the insight report table and return it as stored."""
    report = rp.insight_report(scored_slice(spark, data_dir))
    return _write_parquet(report, out_path or run_folder(spark, "insight_report"))


def insight_report_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.insight_report_by_state(scored_slice(spark, data_dir))


# ---------------------------------------------------------------- approximate views


def approx_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ax.approx_headline_kpis(unscored_slice(spark, data_dir))


def approx_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ax.approx_state_summary(unscored_slice(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ax.approx_rating_quantiles(unscored_slice(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 60) -> DataFrame:
    return ax.approx_top_terms(scored_slice(spark, data_dir), tb.read_stop_words(spark, data_dir), k)


# ---------------------------------------------------------------- other corpora


def document_signal_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return dc.document_signal_tags(tb.read_table(spark, data_dir, "documents"))


def document_top_terms(spark: SparkSession, data_dir: str, k: int = 60) -> DataFrame:
    return dc.document_top_terms(
        tb.read_table(spark, data_dir, "documents"), tb.read_stop_words(spark, data_dir), k
    )


# ---------------------------------------------------------------- streams


def stream_current_registrations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the registrations into the table of current versions until caught up; return the table.

    `root` holds the table and its checkpoint; running again with the same
    root resumes from the checkpoint and only merges rows not yet read.
    """
    stream = st.registration_stream(spark, tb.table_path(data_dir, "registrations"))
    return compacted_registrations(spark, stream, tb.read_lexicon(spark, data_dir), root or run_folder(spark, "stream_current"))


def compacted_registrations(
    spark: SparkSession, stream: DataFrame, lexicon: DataFrame, root: str, fold_every: int = 20
) -> DataFrame:
    """Merge a stream of raw registrations until caught up, fold what is new into the snapshot, and return that."""
    st.start_current_table(stream, lexicon, f"{root}/table", f"{root}/checkpoint", fold_every=fold_every).awaitTermination()
    fold(spark, f"{root}/table")
    return st.read_current_table(spark, f"{root}/table")


def run_incremental_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Stream the registrations into the log and the incremental view snapshots until caught up.

    Returns the folder holding them; running again with the same folder
    resumes from its checkpoint.
    """
    root = root or run_folder(spark, "stream_views")
    stream = st.registration_stream(spark, tb.table_path(data_dir, "registrations"))
    si.start_incremental_views(stream, tb.read_lexicon(spark, data_dir), root).awaitTermination()
    return root


def stream_event_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.event_kpis(spark, run_incremental_stream(spark, data_dir))


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.hourly_sentiment(spark, run_incremental_stream(spark, data_dir))


def stream_negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.negative_spikes(spark, run_incremental_stream(spark, data_dir))


def stream_daily_revenue(spark: SparkSession, data_dir: str, goal: float = 150000.0) -> DataFrame:
    return si.daily_revenue(spark, run_incremental_stream(spark, data_dir), goal)


def stream_signal_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the registrations into the signal table until caught up; return the table. `root` is as above."""
    root = root or run_folder(spark, "stream_signals")
    stream = st.registration_stream(spark, tb.table_path(data_dir, "registrations"))
    st.start_signal_table(stream, tb.read_lexicon(spark, data_dir), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    st.fold_signal_table(spark, f"{root}/table")
    return st.read_signal_table(spark, f"{root}/table")


def stream_late_arrivals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the late-arrival monitor over the raw stream until caught up; return its result."""
    root = root or run_folder(spark, "stream_late")
    stream = st.registration_stream(spark, tb.table_path(data_dir, "registrations"))
    query = st.start_late_arrival_monitor(stream, f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return st.read_late_arrivals(spark, f"{root}/table")
