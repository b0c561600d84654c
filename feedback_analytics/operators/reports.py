"""Rule-based findings as tables: one row per finding.

Findings are `(seq, code, subject, other, value, other_value, message)`.
Each report aggregates the slice once to small per-cell facts and derives
all of its findings from those, so adding a finding never adds a scan.
Ties are broken explicitly (`min_by` over a struct of the metric and the
name), never by row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedback_analytics.functions.numeric import count_where, exact_avg, pct, sum_or_zero
from feedback_analytics.operators.benchmark import DEFAULT_WEIGHTS, Weights, leading_entities
from feedback_analytics.operators.signals import with_risk_score, with_signals

FINDING_COLUMNS = ["seq", "code", "subject", "other", "value", "other_value", "message"]
NEGATIVE_THRESHOLD = 15.0
GROUP_SHARE_THRESHOLD = 50.0


def _finding(seq: int, code: Column, subject: Column, other: Column, value: Column,
             other_value: Column, message: Column) -> Column:
    return F.struct(
        F.lit(seq).alias("seq"),
        code.cast("string").alias("code"),
        subject.cast("string").alias("subject"),
        other.cast("string").alias("other"),
        value.cast("double").alias("value"),
        other_value.cast("double").alias("other_value"),
        message.cast("string").alias("message"),
    )


def _null_s() -> Column:
    return F.lit(None).cast("string")


def _null_d() -> Column:
    return F.lit(None).cast("double")


def _fmt(pattern: str, *cols: Column) -> Column:
    return F.format_string(pattern, *cols)


def _agg_by(df: DataFrame, by: list[str], *aggs: Column) -> DataFrame:
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _pick_min(name: str, cond: Column, *order: Column) -> Column:
    """The `name` of the rows where `cond` holds that is first in `order` (nulls never win)."""
    return F.min_by(F.col(name), F.when(cond, F.struct(*order)))


def insight_facts(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """All inputs of the seven insight findings, one row per `by` group (one row overall).

    One grouping-sets aggregate over the slice gives per-event, per-state,
    per-college and total rows (each within `by`); a second, small aggregate
    picks every finding's subject and value from those rows with
    conditional `min_by`. The slice is read once, whatever the number of
    findings.
    """
    by = by or []
    dims = ["event_name", "state", "college"]
    keys = list(dict.fromkeys([*by, *dims]))
    sets = []
    for d in [*dims, None]:
        s_ = list(dict.fromkeys([*by, d] if d else by))
        if s_ not in sets:
            sets.append(s_)
    grouped = df.groupingSets(sets, *keys).agg(
        *[(F.grouping(d) == 0).alias(f"_by_{d}") for d in dims if d not in by],
        F.count("*").alias("rows"),
        count_where(F.col("sentiment") == "Negative").alias("negative"),
        exact_avg("rating").alias("avg_rating"),
        sum_or_zero("amount_paid").alias("revenue"),
        count_where(F.col("event_type") == "Group").alias("group_rows"),
    )

    def level(d: str | None) -> Column:
        """Rows of the grouping by `d` (None: the total) whose key is not null."""
        flags = [F.col(f"_by_{x}") if x == d else ~F.col(f"_by_{x}") for x in dims if x not in by]
        cond = F.lit(True)
        for f in flags:
            cond = cond & f
        return cond & F.col(d).isNotNull() if d else cond

    total, ev, col = level(None), level("event_name"), level("college")
    st = total if "state" in by else level("state")
    rows, neg, avg, rev = F.col("rows"), F.col("negative"), F.col("avg_rating"), F.col("revenue")
    e, s_name, c = F.col("event_name"), F.col("state"), F.col("college")
    return _agg_by(
        grouped,
        by,
        F.coalesce(F.sum(F.when(total, rows)), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(total, neg)), F.lit(0)).alias("negative"),
        F.coalesce(F.sum(F.when(total, rev)), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum(F.when(total, F.col("group_rows"))), F.lit(0)).alias("group_rows"),
        F.count_if(ev).alias("n_events"),
        _pick_min("event_name", ev, -rows, e).alias("top_event"),
        F.max(F.when(ev, rows)).alias("top_event_rows"),
        _pick_min("event_name", ev, -neg, e).alias("neg_event"),
        F.max(F.when(ev, neg)).alias("neg_event_count"),
        _pick_min("event_name", ev, -avg, e).alias("best_event"),
        F.max(F.when(ev, avg)).alias("best_avg"),
        _pick_min("event_name", ev, avg, e).alias("worst_event"),
        F.min(F.when(ev, avg)).alias("worst_avg"),
        _pick_min("event_name", ev, -rev, e).alias("top_rev_event"),
        F.max(F.when(ev, rev)).alias("top_rev"),
        F.count_if(st).alias("n_states"),
        _pick_min("state", st, -rows, s_name).alias("first_state"),
        F.max(F.when(st, rows)).alias("first_state_rows"),
        F.max_by(s_name, F.when(st, F.struct(-rows, s_name))).alias("last_state"),
        F.count_if(col).alias("n_colleges"),
        _pick_min("college", col, -rows, c).alias("top_college"),
    )


def _n() -> Column:
    return F.col("n")


def top_event_finding(seq: int = 1) -> Column:
    share = pct(F.col("top_event_rows"), _n())
    return _finding(
        seq, F.lit("top_event"), F.col("top_event"), _null_s(), share, F.col("top_event_rows").cast("double"),
        F.when(F.col("top_event").isNull(), F.lit("No event names in this slice."))
        .otherwise(_fmt("%s draws the most registrations: %.0f%% of the slice.", F.col("top_event"), share)),
    )


def state_reach_finding(seq: int = 2) -> Column:
    several = F.coalesce(F.col("n_states"), F.lit(0)) >= 2
    one = F.coalesce(F.col("n_states"), F.lit(0)) == 1
    return _finding(
        seq,
        F.when(several, F.lit("state_reach")).otherwise(F.lit("single_state")),
        F.when(several | one, F.col("first_state")),
        F.when(several, F.col("last_state")),
        F.when(several | one, F.col("first_state_rows").cast("double")),
        F.when(several, pct(F.col("first_state_rows"), _n())),
        F.when(
            several,
            _fmt("%s leads with %d registrations (%.0f%%); %s trails.", F.col("first_state"),
                 F.col("first_state_rows"), pct(F.col("first_state_rows"), _n()), F.col("last_state")),
        ).when(one, _fmt("Only %s is present, with %d registrations.", F.col("first_state"), F.col("first_state_rows")))
        .otherwise(F.lit("No state is present in this slice.")),
    )


def negative_alert_finding(seq: int = 3, threshold: float = NEGATIVE_THRESHOLD) -> Column:
    share = F.coalesce(pct(F.col("negative"), _n()), F.lit(0.0))
    alert = share > F.lit(float(threshold))
    return _finding(
        seq,
        F.when(alert, F.lit("negative_alert")).otherwise(F.lit("healthy")),
        F.when(alert, F.col("neg_event")),
        _null_s(),
        share,
        F.when(alert, F.col("neg_event_count").cast("double")),
        F.when(alert, _fmt("Negative feedback is %.0f%%, above %.0f%%; review %s first.", share,
                           F.lit(float(threshold)), F.coalesce(F.col("neg_event"), F.lit("the unnamed events"))))
        .otherwise(_fmt("Negative feedback is %.0f%%, within the %.0f%% limit.", share, F.lit(float(threshold)))),
    )


def rating_gap_finding(seq: int = 4) -> Column:
    n_ev = F.coalesce(F.col("n_events"), F.lit(0))
    several = n_ev >= 2
    gap = several & (F.col("best_avg") != F.col("worst_avg"))
    code = (
        F.when(gap, F.lit("rating_gap"))
        .when(several, F.lit("no_gap"))
        .otherwise(F.lit("single_event"))
    )
    return _finding(
        seq, code, F.col("best_event"), F.col("worst_event"), F.col("best_avg"), F.col("worst_avg"),
        F.when(gap, _fmt("%s rates highest (%.2f) and %s lowest (%.2f).", F.col("best_event"),
                         F.col("best_avg"), F.col("worst_event"), F.col("worst_avg")))
        .when(several, _fmt("All events share the same mean rating (%.2f).", F.col("best_avg")))
        .when(n_ev == 1, _fmt("Only %s is present (mean rating %.2f).", F.col("best_event"), F.col("best_avg")))
        .otherwise(F.lit("No event names in this slice.")),
    )


def revenue_concentration_finding(seq: int = 5) -> Column:
    total = F.col("total_revenue")
    share = F.when(total > 0, F.col("top_rev") / total * F.lit(100.0)).otherwise(F.lit(0.0))
    share = F.when(F.col("top_rev_event").isNull() & (total > 0), _null_d()).otherwise(share)
    return _finding(
        seq, F.lit("revenue_concentration"), F.col("top_rev_event"), _null_s(), share, total,
        _fmt("Revenue totals %,.0f; %s earns the most (%.0f%%).", total,
             F.coalesce(F.col("top_rev_event"), F.lit("no named event")), F.coalesce(share, F.lit(0.0))),
    )


def group_share_finding(seq: int = 6) -> Column:
    share = F.coalesce(pct(F.col("group_rows"), _n()), F.lit(0.0))
    lean = share > F.lit(GROUP_SHARE_THRESHOLD)
    return _finding(
        seq, F.when(lean, F.lit("lean_group")).otherwise(F.lit("encourage_teams")), _null_s(), _null_s(),
        share, _null_d(),
        F.when(lean, _fmt("Group formats make up %.0f%% of registrations; plan for teams.", share))
        .otherwise(_fmt("Group formats make up %.0f%%; more team events could widen reach.", share)),
    )


def college_diversity_finding(seq: int = 7) -> Column:
    distinct = F.coalesce(F.col("n_colleges"), F.lit(0))
    index = pct(distinct, _n())
    return _finding(
        seq, F.lit("college_diversity"), F.col("top_college"), _null_s(), index, distinct.cast("double"),
        _fmt("%d colleges took part; %s sent the most; diversity index %.1f.", distinct,
             F.coalesce(F.col("top_college"), F.lit("none")), F.coalesce(index, F.lit(0.0))),
    )


INSIGHTS = {
    "top_event": top_event_finding,
    "state_reach": state_reach_finding,
    "negative_alert": negative_alert_finding,
    "rating_gap": rating_gap_finding,
    "revenue_concentration": revenue_concentration_finding,
    "group_share": group_share_finding,
    "college_diversity": college_diversity_finding,
}


def single_insight(df: DataFrame, name: str) -> DataFrame:
    """One insight finding (seq 1) over a slice; no row for an empty slice."""
    facts = insight_facts(df)
    return facts.where(_n() > 0).select(F.inline(F.array(INSIGHTS[name](1)))).select(*FINDING_COLUMNS)


def _no_data(seq: int = 1) -> Column:
    return _finding(seq, F.lit("no_data"), _null_s(), _null_s(), _null_d(), _null_d(),
                    F.lit("No registrations match the current filters."))


def _report_rows() -> Column:
    seven = F.array(*[fn(i + 1) for i, fn in enumerate(INSIGHTS.values())])
    return F.when(_n() > 0, seven).otherwise(F.array(_no_data()))


def insight_report(df: DataFrame) -> DataFrame:
    """Seven findings in fixed order, or one no-data finding for an empty slice."""
    return insight_facts(df).select(F.inline(_report_rows())).select(*FINDING_COLUMNS)


def insight_report_by_state(df: DataFrame) -> DataFrame:
    """The insight report of each non-null state's own rows, all states in one job."""
    facts = insight_facts(df.where(F.col("state").isNotNull()), by=["state"])
    return facts.select("state", F.inline(_report_rows())).select("state", *FINDING_COLUMNS)


def signal_brief(df: DataFrame, dim: str = "event_name") -> DataFrame:
    """Five signal findings: top emotion, high-confidence share, negative share, riskiest, top performer.

    One grouping-sets pass gives per-entity, per-emotion and total rows;
    risk scores are scaled by windows over the entity rows only, and one
    final aggregate picks all five findings, so the slice is read once. `df` is a
    slice of the scored table, or its signal table, whose signals are taken as they are.
    """
    grouped = with_signals(df).groupingSets([[dim], ["emotion"], []], dim, "emotion").agg(
        (F.grouping(dim) == 0).alias("_by_dim"),
        (F.grouping("emotion") == 0).alias("_by_emotion"),
        F.count("*").alias("rows"),
        count_where(F.col("band") == "High").alias("high"),
        count_where(F.col("sentiment") == "Negative").alias("negative"),
        exact_avg("rating").alias("avg_rating"),
        pct(count_where(F.col("sentiment") == "Negative"), F.count("*")).alias("negative_rate"),
        exact_avg("confidence").alias("avg_confidence"),
        exact_avg("polarity").alias("avg_polarity"),
        pct(count_where(F.col("sentiment") == "Positive"), F.count("*")).alias("positive_rate"),
    )
    is_entity = F.col("_by_dim") & F.col(dim).isNotNull()
    is_emotion = F.col("_by_emotion")
    is_total = ~F.col("_by_dim") & ~F.col("_by_emotion")
    # Risk is scaled over the entity rows only: they form their own window partition.
    scored = with_risk_score(grouped.withColumn("_entity", is_entity), ["_entity"])
    ent, emo = F.col("_entity"), is_emotion
    e = F.col(dim)
    facts = scored.agg(
        F.coalesce(F.sum(F.when(is_total, F.col("rows"))), F.lit(0)).alias("n"),
        F.sum(F.when(is_total, F.col("high"))).alias("high"),
        F.sum(F.when(is_total, F.col("negative"))).alias("negative"),
        F.min_by("emotion", F.when(emo, F.struct(-F.col("rows"), F.col("emotion")))).alias("top_emotion"),
        F.max(F.when(emo, F.col("rows"))).alias("top_emotion_rows"),
        F.min_by(e, F.when(ent, F.struct(-F.col("risk_score"), e))).alias("riskiest"),
        F.min_by("risk_score", F.when(ent, F.struct(-F.col("risk_score"), e))).alias("risk_score"),
        F.min_by(e, F.when(ent, F.struct(-F.col("positive_rate"), -F.col("avg_polarity"), e))).alias("performer"),
        F.min_by("positive_rate", F.when(ent, F.struct(-F.col("positive_rate"), -F.col("avg_polarity"), e))).alias(
            "performer_rate"
        ),
    )
    high = pct(F.col("high"), _n())
    neg = pct(F.col("negative"), _n())
    five = F.array(
        _finding(1, F.lit("top_emotion"), F.col("top_emotion"), _null_s(), F.col("top_emotion_rows"), _null_d(),
                 _fmt("%s is the most common emotion (%d responses).", F.col("top_emotion"), F.col("top_emotion_rows"))),
        _finding(2, F.lit("high_confidence"), _null_s(), _null_s(), high, _null_d(),
                 _fmt("%.1f%% of responses carry a high-confidence signal.", high)),
        _finding(3, F.lit("negative"), _null_s(), _null_s(), neg, F.lit(NEGATIVE_THRESHOLD),
                 _fmt("Negative share is %.1f%% against a review threshold of 15%%.", neg)),
        _finding(4, F.lit("riskiest"), F.col("riskiest"), _null_s(), F.col("risk_score"), _null_d(),
                 _fmt("Highest risk: %s (score %.2f).", F.coalesce(F.col("riskiest"), F.lit("none")),
                      F.coalesce(F.col("risk_score"), F.lit(0.0)))),
        _finding(5, F.lit("top_performer"), F.col("performer"), _null_s(), F.col("performer_rate"), _null_d(),
                 _fmt("Top signal performer: %s (%.1f%% positive).", F.coalesce(F.col("performer"), F.lit("none")),
                      F.coalesce(F.col("performer_rate"), F.lit(0.0)))),
    )
    rows = F.when(_n() > 0, five).otherwise(F.array(_no_data()))
    return facts.select(F.inline(rows)).select(*(c for c in FINDING_COLUMNS if c != "other"))


BENCHMARK_FINDING_COLUMNS = ["seq", "code", "subject", "value", "other_value", "message"]


def benchmark_findings(
    df: DataFrame, dim: str = "college", weights: Weights = DEFAULT_WEIGHTS, top_n: int = 10
) -> DataFrame:
    """Six findings about the top_n ranked entities; no rows when none are ranked."""
    top = leading_entities(df, dim, weights, top_n)

    def best(metric: str) -> Column:
        return F.struct((-F.col(metric)).alias("m"), F.col("rank").alias("r"))

    facts = top.agg(
        F.count("*").alias("k"),
        F.min_by("entity", "rank").alias("leader"),
        F.min_by("score", "rank").alias("leader_score"),
        F.min_by("participants", "rank").alias("leader_participants"),
        F.max_by("entity", "rank").alias("last"),
        F.max_by("score", "rank").alias("last_score"),
        F.min_by("entity", best("avg_rating")).alias("rating_entity"),
        F.min_by("avg_rating", best("avg_rating")).alias("rating_value"),
        F.min_by("entity", best("positive_rate")).alias("positive_entity"),
        F.min_by("positive_rate", best("positive_rate")).alias("positive_value"),
        F.min_by("entity", best("revenue")).alias("revenue_entity"),
        F.min_by("revenue_share", best("revenue")).alias("revenue_share"),
        F.min_by("revenue", best("revenue")).alias("revenue_value"),
    )
    several = F.col("k") >= 2
    gap = F.col("leader_score") - F.col("last_score")
    six = F.array(
        _finding(1, F.lit("leader"), F.col("leader"), _null_s(), F.col("leader_score"),
                 F.col("leader_participants"),
                 _fmt("%s leads with a score of %.2f and %d participants.", F.col("leader"),
                      F.col("leader_score"), F.col("leader_participants"))),
        _finding(2, F.when(several, F.lit("laggard")).otherwise(F.lit("single_entity")),
                 F.when(several, F.col("last")), _null_s(), F.when(several, F.col("last_score")),
                 F.when(several, gap),
                 F.when(several, _fmt("%s trails at %.2f, %.2f points behind the leader.", F.col("last"),
                                      F.col("last_score"), gap))
                 .otherwise(F.lit("Only one entity is ranked, so there is no gap to report."))),
        _finding(3, F.lit("best_rating"), F.col("rating_entity"), _null_s(), F.col("rating_value"), _null_d(),
                 _fmt("Students rate %s highest, at %.2f on average.", F.col("rating_entity"), F.col("rating_value"))),
        _finding(4, F.lit("best_positive"), F.col("positive_entity"), _null_s(), F.col("positive_value"), _null_d(),
                 _fmt("Praise is most common at %s: %.1f%% of its responses.", F.col("positive_entity"), F.col("positive_value"))),
        _finding(5, F.lit("largest_revenue"), F.col("revenue_entity"), _null_s(), F.col("revenue_share"),
                 F.col("revenue_value"),
                 _fmt("%s brings in %,.0f, the largest amount, or %.1f%% of all fees.", F.col("revenue_entity"),
                      F.col("revenue_value"), F.col("revenue_share"))),
        _finding(6, F.lit("action"), _null_s(), _null_s(), _null_d(), _null_d(),
                 F.lit("Study what the leaders do well and pair them with the trailing entities.")),
    )
    return facts.where(F.col("k") > 0).select(F.inline(six)).select(*BENCHMARK_FINDING_COLUMNS)
