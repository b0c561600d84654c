"""Min-max scaling of per-entity metrics to 0..100."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_group_values(df: DataFrame, values: DataFrame, partition_cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Attach per-group values (one row per group, or one row overall) to every row."""
    if partition_cols:
        return df.join(F.broadcast(values), list(partition_cols))
    return df.crossJoin(F.broadcast(values))


def minmax_columns(
    df: DataFrame, cols: dict[str, Column], partition_cols: list[str] | tuple[str, ...] = ()
) -> DataFrame:
    """Add one scaled column per entry of `cols` (output name -> source expression).

    Missing values count as 0 before the bounds are taken; then
    (x - min) / (max - min) * 100, or 50 for every row when max = min. An
    empty input stays empty. The bounds are an aggregate of the input with one
    row per `partition_cols` group (one row overall when none), broadcast back to
    the rows. No step gathers the entity rows into one task.
    """
    filled = df
    for name, expr in cols.items():
        filled = filled.withColumn(f"{name}__x", F.coalesce(expr.cast("double"), F.lit(0.0)))
    aggs = [
        *[F.min(f"{n}__x").alias(f"{n}__lo") for n in cols],
        *[F.max(f"{n}__x").alias(f"{n}__hi") for n in cols],
    ]
    bounds = filled.groupBy(*partition_cols).agg(*aggs) if partition_cols else filled.agg(*aggs)
    out = join_group_values(filled, bounds, partition_cols)
    for name in cols:
        x, lo, hi = F.col(f"{name}__x"), F.col(f"{name}__lo"), F.col(f"{name}__hi")
        out = out.withColumn(
            name, F.when(hi == lo, F.lit(50.0)).otherwise((x - lo) / (hi - lo) * F.lit(100.0))
        )
    return out.drop(*[f"{n}__{s}" for n in cols for s in ("x", "lo", "hi")])
