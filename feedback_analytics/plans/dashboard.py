"""The whole dashboard refresh as one job.

Load and score the registrations once and write the scored table; filter
once and write the signal table; then compute every tab's output from those
two stored tables and write each as its own table. Writing the two shared
tables cuts the lineage: every output reads stored rows instead of
re-running deduplication and scoring, and a lost executor costs a re-read,
not a re-score.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from feedback_analytics.operators import benchmark as bm
from feedback_analytics.operators import filters as fl
from feedback_analytics.operators import reports as rp
from feedback_analytics.operators import signals as sg
from feedback_analytics.operators import summaries as sm
from feedback_analytics.operators.ingest import ingest_registrations
from feedback_analytics.plans.storage import run_folder
from feedback_analytics.schema import SCORED_COLUMNS
from feedback_analytics.sources import tables as tb


def _tab_outputs(
    sliced: DataFrame, signal: DataFrame, stop_words: DataFrame, catalogue: DataFrame,
    dim: str, bench_dim: str, weights: bm.Weights, top_n: int, goal: float,
) -> dict[str, Callable[[], DataFrame]]:
    return {
        # Cartography
        "headline_kpis": lambda: sm.headline_kpis(sliced),
        "state_summary": lambda: sm.state_summary(sliced),
        "event_counts": lambda: sm.event_counts(sliced),
        "top_colleges": lambda: sm.top_colleges(sliced),
        # Signal
        "sentiment_signal": lambda: sg.sentiment_signal(sliced),
        "emotion_counts": lambda: sg.emotion_counts(signal),
        "event_sentiment_matrix": lambda: sg.event_sentiment_matrix(sliced),
        "average_confidence": lambda: sg.average_confidence(signal),
        "confidence_distribution": lambda: sg.confidence_distribution(signal),
        "risk_alerts": lambda: sg.risk_alerts(sliced, dim),
        "signal_trend": lambda: sg.signal_trend(sliced, dim),
        "theme_sentiment_matrix": lambda: sg.theme_sentiment_matrix(signal),
        "signal_brief": lambda: rp.signal_brief(signal if dim in signal.columns else sliced, dim),
        "top_terms": lambda: sg.top_terms(sliced, stop_words),
        "rating_distribution": lambda: sm.rating_distribution(sliced),
        "rating_box_stats": lambda: sm.rating_box_stats(sliced),
        # Benchmark
        "benchmark_scorecard": lambda: bm.benchmark_scorecard(sliced, bench_dim, weights, top_n),
        "benchmark_headline": lambda: bm.benchmark_headline(sliced, bench_dim, weights),
        "benchmark_profiles": lambda: bm.benchmark_profiles(sliced, bench_dim, weights, top_n),
        "benchmark_ranking": lambda: bm.benchmark_ranking(sliced, bench_dim, weights),
        "benchmark_findings": lambda: rp.benchmark_findings(sliced, bench_dim, weights, top_n),
        # Command
        "engagement_funnel": lambda: sm.engagement_funnel(sliced),
        "revenue_by_event": lambda: sm.revenue_by_event(sliced),
        "revenue_by_event_type": lambda: sm.revenue_by_event_type(sliced),
        "insight_report": lambda: rp.insight_report(sliced),
        "happiest_college": lambda: sm.happiest_college(sliced),
        "revenue_goal": lambda: sm.revenue_goal(sliced, goal),
        "event_scorecards": lambda: sm.event_scorecards(sliced, catalogue),
    }


def dashboard_view(
    spark: SparkSession,
    scored_path: str,
    name: str,
    spec: fl.FilterSpec = fl.DEFAULT_FILTER,
    stop_words: DataFrame | None = None,
    catalogue: DataFrame | None = None,
    dim: str = "event_name",
    bench_dim: str = "college",
    weights: bm.Weights = bm.DEFAULT_WEIGHTS,
    top_n: int = 10,
    goal: float = 150000.0,
) -> DataFrame:
    """One dashboard view for one filter setting, over a scored table that is already stored.

    `scored_path` is what `ingest_registrations` wrote, so nothing is cleaned or scored again.
    `top_terms` needs the stop words and `event_scorecards` the event catalogue.
    """
    sliced = fl.apply_filters(spark.read.parquet(scored_path), spec)
    outputs = _tab_outputs(sliced, sg.build_signal_table(sliced), stop_words, catalogue, dim, bench_dim, weights, top_n, goal)
    if name not in outputs:
        raise ValueError(f"no view {name}; there are {', '.join(sorted(outputs))}")
    return outputs[name]()


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    spec: fl.FilterSpec = fl.DEFAULT_FILTER,
    dim: str = "event_name",
    bench_dim: str = "college",
    weights: bm.Weights = bm.DEFAULT_WEIGHTS,
    top_n: int = 10,
    goal: float = 150000.0,
    out_root: str | None = None,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Refresh every dashboard output for one filter setting; return (output, rows, path) per table."""
    root = out_root or run_folder(spark, "dashboard")
    scored_path = f"{root}/scored_registrations"
    ingest_registrations(tb.read_registrations(spark, data_dir), tb.read_lexicon(spark, data_dir)).select(
        *SCORED_COLUMNS
    ).write.parquet(scored_path)
    sliced = fl.apply_filters(spark.read.parquet(scored_path), spec)
    signal_path = f"{root}/signal_table"
    sg.build_signal_table(sliced).write.parquet(signal_path)
    signal = spark.read.parquet(signal_path)
    outputs = _tab_outputs(
        sliced, signal, tb.read_stop_words(spark, data_dir), tb.read_fest_events(spark, data_dir),
        dim, bench_dim, weights, top_n, goal,
    )
    def publish(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int, str]:
        name, build = item
        path = f"{root}/{name}"
        build().write.parquet(path)
        return name, spark.read.parquet(path).count(), path

    # The tab outputs are small independent jobs over the two stored tables;
    # submitting several at once keeps the cluster busy between them.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        tabs = list(pool.map(publish, outputs.items()))
    shared = [
        (name, spark.read.parquet(path).count(), path)
        for name, path in (("scored_registrations", scored_path), ("signal_table", signal_path))
    ]
    counts = shared + tabs
    return spark.createDataFrame(counts, "output string, rows bigint, path string")
