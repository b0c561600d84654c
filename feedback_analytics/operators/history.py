"""The headline figures as they stood at the end of each day, before later corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.functions.times import utc_date
from feedback_analytics.operators.filters import DEFAULT_FILTER, filter_condition
from feedback_analytics.operators.ingest import clean_registrations


def _changes(raw: DataFrame) -> DataFrame:
    """What each version of a registration adds on its day (sign 1) and takes away on the day that replaces it (-1)."""
    columns = ["reg_id", "received_at", "college", "state", "event_name", "rating", "amount_paid"]
    versions = clean_registrations(raw.select(*columns)).dropDuplicates(["reg_id", "received_at"])
    order = Window.partitionBy("reg_id").orderBy("received_at")
    day = utc_date("received_at")
    versions = versions.select(
        "*", day.alias("day"), F.lead(day).over(order).alias("until"), F.lag("reg_id").over(order).isNotNull().alias("corrects")
    )
    # A version that is replaced on its own day never reaches the end of a day.
    counts = filter_condition(DEFAULT_FILTER) & (F.col("until").isNull() | (F.col("until") > F.col("day")))
    ends = F.array(
        F.struct(F.col("day").alias("on"), F.when(counts, 1).otherwise(0).alias("sign"), F.col("corrects").cast("int").alias("corrections")),
        F.struct(F.col("until").alias("on"), F.when(counts, -1).otherwise(0).alias("sign"), F.lit(0).alias("corrections")),
    )
    return versions.select("college", "state", "event_name", "rating", "amount_paid", F.inline(ends)).where("on is not null")


def kpi_history(raw: DataFrame) -> DataFrame:
    """One row per UTC day on which rows arrived: `headline_kpis` over what had arrived by its end, and the day's corrections.

    Every version adds its figures on its day and takes them away when it is replaced.
    These changes are added up per day, college, state and event; running totals read the
    sums only, so a day is never computed from all registrations before it.
    """
    amount = lambda c: F.coalesce(F.col(c).try_cast("decimal(28,8)"), F.lit(0).cast("decimal(28,8)"))
    signed = lambda value: F.when(F.col("sign") < 0, -value).when(F.col("sign") > 0, value).otherwise(value - value)
    daily = _changes(raw).groupBy("on", "college", "state", "event_name").agg(
        F.sum("sign").alias("n"), F.sum("corrections").alias("corrections"), F.sum(signed(amount("rating"))).alias("rating"), F.sum(signed(amount("amount_paid"))).alias("revenue")
    )
    running: Column = lambda c: F.sum(c).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    days = daily.groupBy(F.col("on").alias("day")).agg(*[F.sum(c).alias(c) for c in ("n", "corrections", "rating", "revenue")])
    # Rows per day from here on, as windows without groups.
    days = days.select("day", "corrections", running("n").alias("registrations"), running("rating").alias("rating"), running("revenue").alias("revenue"))

    def of_each(column: str) -> DataFrame:
        """Running number of rows per value of a column, on the days when it changes, and the number before."""
        values = daily.where(F.col(column).isNotNull()).groupBy(column, F.col("on").alias("day")).agg(F.sum("n").alias("n")).where("n != 0")
        so_far = F.sum("n").over(Window.partitionBy(column).orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
        return values.select(column, "day", so_far.alias("rows"), (so_far - F.col("n")).alias("before"))

    for column, name in (("college", "colleges"), ("state", "states")):
        appeared = (F.col("rows") > 0).cast("int") - (F.col("before") > 0).cast("int")
        changes = of_each(column).groupBy("day").agg(F.sum(appeared).alias(name))
        days = days.join(changes, "day", "left").withColumn(name, F.coalesce(running(name), F.lit(0)))

    # Each event's number of rows holds until its next change; one row per event and day.
    last = F.broadcast(days.agg(F.max("day").alias("last")))
    next_day = F.lead("day").over(Window.partitionBy("event_name").orderBy("day"))
    events = of_each("event_name").withColumn("next", next_day).join(last)
    events = events.select("event_name", "rows", F.explode(F.sequence("day", F.coalesce(F.date_sub("next", 1), "last"))).alias("day"))
    tops = events.where("rows > 0").groupBy("day").agg(F.min_by("event_name", F.struct(-F.col("rows"), "event_name")).alias("top_event"))
    return days.join(tops, "day", "left").select(
        "day",
        "registrations",
        "colleges",
        "states",
        F.try_divide(F.col("rating").cast("double"), "registrations").alias("avg_rating"),
        F.col("revenue").cast("double").alias("revenue"),
        "top_event",
        "corrections",
    )
