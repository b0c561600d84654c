"""The dashboard's main figures for several saved filters, from one pass over the registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedback_analytics.functions.numeric import count_where, exact_sum, pct
from feedback_analytics.operators.filters import FilterSpec, filter_condition

#: Examples: everything, one state, satisfied groups, unhappy quiz players, and a filter that keeps nothing.
EXAMPLE_FILTERS = {
    "everything": FilterSpec(),
    "one_state": FilterSpec(states=("Aurelia",)),
    "group_fans": FilterSpec(event_type="Group", min_rating=4),
    "unhappy_quiz": FilterSpec(events=("Quiz Bowl", "Logic Ladder"), sentiments=("Negative",)),
    "nothing": FilterSpec(sentiments=()),
}


def saved_filter_report(df: DataFrame, filters: dict[str, FilterSpec] | None = None, goal: float = 150000.0) -> DataFrame:
    """One row per filter: registrations kept and their share, colleges, states, ratings, revenue, feedback and leaders.

    Each row of the scored table is marked with the filters that keep it, and rows are added
    up per state, college, event and marks. Only these sums are repeated per filter. A filter
    that keeps nothing has a row too.
    """
    filters = EXAMPLE_FILTERS if filters is None else filters
    kept_by = F.filter(F.array(*[F.when(filter_condition(f), F.lit(name)) for name, f in filters.items()]), lambda name: name.isNotNull())
    marked = df.withColumn("filters", kept_by) if filters else df.withColumn("filters", F.array().cast("array<string>"))
    sums = marked.groupBy("filters", "state", "college", "event_name").agg(
        F.count("*").alias("rows"),
        F.count("rating").alias("rated"),
        exact_sum("rating").alias("rating"),
        exact_sum("amount_paid").alias("revenue"),
        count_where(F.length("feedback") > 10).alias("meaningful"),
        count_where(F.col("rating") == 5.0).alias("fives"),
        count_where(F.col("sentiment") == "Positive").alias("positive"),
    )
    # The filter null stands for all rows.
    each = sums.withColumn("filter", F.explode(F.array_append("filters", F.lit(None).cast("string"))))
    levels = each.groupingSets([["filter"], ["filter", "state"], ["filter", "college"], ["filter", "event_name"]], "filter", "state", "college", "event_name").agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in ("state", "college", "event_name")],
        *[exact_sum(c).alias(c) for c in ("rating", "revenue")],
        *[F.sum(c).alias(c) for c in ("rows", "rated", "meaningful", "fives", "positive")],
    )
    state, college, event = (F.col(f"by_{c}") & F.col(c).isNotNull() for c in ("state", "college", "event_name"))
    whole = ~(F.col("by_state") | F.col("by_college") | F.col("by_event_name"))
    of_all = lambda c: F.max(F.when(whole, F.col(c)))
    found = levels.groupBy("filter").agg(
        *[of_all(c).alias(c) for c in ("rows", "rated", "rating", "revenue", "meaningful", "fives")],
        F.count_if(college).alias("colleges"),
        F.count_if(state).alias("states"),
        F.min_by("event_name", F.when(event, F.struct(-F.col("rows"), "event_name"))).alias("top_event"),
        F.min_by("college", F.when(college, F.struct(-F.col("positive") / F.col("rows"), "college"))).alias("happiest_college"),
    )
    # A row per filter from here on.
    total = F.broadcast(found.where("filter is null").select(F.col("rows").alias("total")))
    names = df.sparkSession.createDataFrame([(name,) for name in filters], "filter string")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    revenue = F.coalesce("revenue", F.lit(0.0))
    progress = F.least(revenue / F.lit(float(goal)) * 100, F.lit(100.0)) if goal > 0 else F.lit(0.0)
    return names.join(found, "filter", "left").join(total, how="left").select(
        "filter",
        count("rows").alias("registrations"),
        F.coalesce(pct(count("rows"), F.col("total")), F.lit(0.0)).alias("coverage_pct"),
        count("colleges").alias("colleges"),
        count("states").alias("states"),
        F.try_divide("rating", "rated").alias("avg_rating"),
        revenue.alias("revenue"),
        "top_event",
        count("meaningful").alias("meaningful_feedback"),
        count("fives").alias("rated_5"),
        "happiest_college",
        progress.alias("goal_pct"),
    )
