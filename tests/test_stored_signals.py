"""Views over a stored signal table equal those over the slice that it was made from."""

from __future__ import annotations

import os

from feedback_analytics.operators import reports, signals
from feedback_analytics.plans import jobs


def test_views_take_signals_as_stored(spark, data_root, tmp_path):
    sliced = jobs.scored_slice(spark, os.path.join(data_root, "sf0.001")).cache()
    # Without the feedback, the views can't look for its words again.
    signals.build_signal_table(sliced).write.parquet(str(tmp_path / "signals"))
    stored = spark.read.parquet(str(tmp_path / "signals"))
    for view in (signals.average_confidence, signals.confidence_distribution, reports.signal_brief):
        assert view(stored).collect() == view(sliced).collect()
