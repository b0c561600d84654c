"""Dashboard filters, filter choices, coverage and keyword search.

A filter spec combines five conditions with AND: states, events, event type,
minimum rating and sentiments. Empty state or event lists mean "no filter";
an empty sentiment list keeps no rows; the minimum rating always applies, so
unrated rows leave every view. No-op conditions are left out of the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.functions.numeric import count_where, pct
from feedback_analytics.schema import SENTIMENTS


@dataclass(frozen=True)
class FilterSpec:
    states: tuple[str, ...] = ()
    events: tuple[str, ...] = ()
    event_type: str = "All"
    min_rating: float = 1.0
    sentiments: tuple[str, ...] = field(default_factory=lambda: tuple(SENTIMENTS))

    def needs_sentiment(self) -> bool:
        return set(self.sentiments) != set(SENTIMENTS)


DEFAULT_FILTER = FilterSpec()


def filter_condition(spec: FilterSpec) -> Column:
    """The spec as one boolean column (null rating never passes)."""
    cond = F.coalesce(F.col("rating") >= F.lit(float(spec.min_rating)), F.lit(False))
    if spec.states:
        cond = cond & F.coalesce(F.col("state").isin(*spec.states), F.lit(False))
    if spec.events:
        cond = cond & F.coalesce(F.col("event_name").isin(*spec.events), F.lit(False))
    if spec.event_type != "All":
        cond = cond & F.coalesce(F.col("event_type") == F.lit(spec.event_type), F.lit(False))
    if not spec.sentiments:
        cond = cond & F.lit(False)
    elif spec.needs_sentiment():
        cond = cond & F.coalesce(F.col("sentiment").isin(*spec.sentiments), F.lit(False))
    return cond


def apply_filters(df: DataFrame, spec: FilterSpec = DEFAULT_FILTER) -> DataFrame:
    """Rows of the scored table that the spec keeps."""
    return df.where(filter_condition(spec))


def default_slice(df: DataFrame) -> DataFrame:
    """The dashboard's default slice: every rated row (rating >= 1)."""
    return apply_filters(df, DEFAULT_FILTER)


def filter_options(df: DataFrame) -> DataFrame:
    """Distinct non-null states and events of the unfiltered table, numbered per option.

    Both options come from one unpivot and one distinct; values are exact
    strings ordered by code point.
    """
    values = (
        df.select(
            F.inline(
                F.array(
                    F.struct(F.lit("state").alias("option"), F.col("state").alias("value")),
                    F.struct(F.lit("event").alias("option"), F.col("event_name").alias("value")),
                )
            )
        )
        .where(F.col("value").isNotNull())
        .distinct()
    )
    # One row per distinct value: small, so a window per option is cheap.
    w = Window.partitionBy("option").orderBy("value")
    return values.withColumn("pos", F.row_number().over(w).cast("bigint"))


def filter_coverage(df: DataFrame, spec: FilterSpec = DEFAULT_FILTER) -> DataFrame:
    """Rows kept by the spec, all rows, and the kept percentage (0 for an empty table)."""
    return df.agg(
        count_where(filter_condition(spec)).alias("kept"), F.count("*").alias("total")
    ).select(
        "kept",
        "total",
        F.coalesce(pct(F.col("kept"), F.col("total")), F.lit(0.0)).alias("coverage_pct"),
    )


def search_feedback(df: DataFrame, keyword: str = "late") -> DataFrame:
    """Rows whose feedback contains the keyword, case-insensitively and literally.

    `contains` on upper-cased text: no pattern characters, so '.', '%' and
    '(' match themselves. An empty keyword keeps every row.
    """
    cols = ["reg_id", "student_name", "college", "state", "event_name", "rating", "sentiment", "feedback"]
    out = df.select(*cols)
    if keyword == "":
        return out
    return out.where(F.upper(F.col("feedback")).contains(F.upper(F.lit(keyword))))
