"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but no source
is repeated more than `max_epochs` times: what a capped source cannot take is
shared among the others, by weight, until none is above its cap. A source whose
target is 1.4 times its size then gives every document once, and a seeded
sample worth 0.4 times its size once more.

The sample is decided by a seeded hash of the document id and one small row per
source, so applying a mix to the texts moves no text between machines. The row
is found from sums over hash bins; only the documents of the one bin in which
a source reaches its target are ever sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_analytics.plans.storage import run_folder, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Places are 63-bit numbers; the top 12 bits name a document's bin.
BIN_SHIFT = 63 - 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null and empty texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Give `sources` (one row each, column source) the weights of `cycle` in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.element_at(weights, (place % len(cycle) + 1).cast("int")))


def water_fill(sources: DataFrame, epochs: float = 1.5, max_epochs: float = 2.0) -> DataFrame:
    """Add `target` to a table of sources (source, source_size, weight).

    The targets sum to `epochs` times all sizes, or to every cap where the caps
    hold less. The water level is found in one pass over the sources sorted by
    the level at which each one fills up, which gives the same targets as
    sharing out the excess again and again. Empty sources get 0.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (epochs * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        sources.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .drop("cap", "full_at", "level")
    )


def _same_source(a: str, b: str) -> Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def seeded_place(doc_id: Column, seed: int) -> Column:
    """Where a document stands in its source's seeded order: a 63-bit number."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 1)


def mixing_plan(sizes: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """One row per source that says which documents are taken, and how often.

    What is known per source is stored, so that Spark knows its size: if small, it is sent to
    the documents, and a source that holds most of them is not gathered in one task.

    `sizes` has doc_id, source and size; `targets` is the result of
    `water_fill`. A document is taken `whole` times, and once more if its place
    is at most `last_place` or it is the `extra_id`: the document, among those
    not reached, whose size comes nearest to what is then still missing.
    """
    folder = run_folder(sizes.sparkSession, "source_mixing")
    placed = sizes.withColumn("place", seeded_place(F.col("doc_id"), seed)).withColumn("bin", F.shiftright("place", BIN_SHIFT))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = targets.withColumn("whole", whole.cast("long")).withColumn(
        "part", F.col("target") - F.col("whole") * F.col("source_size")
    )
    bins = placed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    bins = bins.withColumn("bin_end", F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin")))
    edges = (
        bins.alias("b")
        .join(wanted.alias("w"), _same_source("b", "w"))
        .where("bin_end > part and bin_end - bin_size <= part")
        .select("b.source", "bin", (F.col("part") - F.col("bin_end") + F.col("bin_size")).alias("room"))
    )
    edges = stored(edges, f"{folder}/edges")
    edge_docs = placed.alias("p").join(edges.alias("e"), _same_source("p", "e") & (F.col("p.bin") == F.col("e.bin")))
    fits = F.col("end") <= F.col("room")
    reached = (
        edge_docs.select("p.source", "doc_id", "size", "place", "room", "p.bin")
        .withColumn("end", F.sum("size").over(Window.partitionBy("source").orderBy("place", "doc_id")))
        .groupBy("source")
        .agg(
            F.coalesce(F.max(F.when(fits, F.col("place"))), F.shiftleft(F.max("bin"), BIN_SHIFT) - 1).alias("last_place"),
            (F.max("room") - F.coalesce(F.max(F.when(fits, F.col("end"))), F.lit(0))).alias("missing"),
        )
    )
    reached = stored(reached, f"{folder}/reached")
    gap = F.abs(F.col("missing") - F.col("size"))
    extra = (
        placed.alias("p")
        .join(reached.alias("r"), _same_source("p", "r"))
        .where("place > last_place and size > 0 and size < 2 * missing")
        .groupBy("p.source")
        .agg(F.min_by("doc_id", F.struct(gap, "place", "doc_id")).alias("extra_id"))
    )
    plan = (
        wanted.alias("w")
        .join(reached.alias("r"), _same_source("w", "r"), "left")
        .join(extra.alias("x"), _same_source("w", "x"), "left")
        .select("w.source", "source_size", "target", "whole", F.coalesce("last_place", F.lit(-1)).alias("last_place"), "extra_id")
    )
    return stored(plan, f"{folder}/plan")


def copies_taken(doc: str, plan: str, seed: int = 42) -> Column:
    """How often a document is taken, from its doc_id and its source's row of the plan (both by alias)."""
    place = seeded_place(F.col(f"{doc}.doc_id"), seed)
    extra = F.coalesce(F.col(f"{doc}.doc_id") == F.col(f"{plan}.extra_id"), F.lit(False))
    return F.col(f"{plan}.whole") + ((place <= F.col(f"{plan}.last_place")) | extra).cast("long")


def plan_documents(docs: DataFrame, epochs: float = 1.5, max_epochs: float = 2.0, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Sizes of all documents (stored once: doc_id, source, size) and the mixing plan over them."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = water_fill(cycled_weights(per_source), epochs, max_epochs)
    return sizes, mixing_plan(sizes, targets.checkpoint(), seed)


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words the mix takes of it.

    Documents need doc_id, text and source; other columns are ignored. Null and
    empty texts have size 0. A null source is a source of its own. Rows that
    share a doc_id are taken alike. An empty table gives an empty result.
    """
    sizes, plan = plan_documents(docs)
    taken = (F.col("d.size") * copies_taken("d", "m")).alias("taken")
    joined = sizes.alias("d").join(plan.alias("m"), _same_source("d", "m"))
    return joined.select("d.doc_id", "d.size", "m.source_size", "m.target", taken, "d.source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with the columns it came with.

    The texts stay where they are read; only the plan travels.
    """
    _, plan = plan_documents(docs)
    joined = docs.alias("d").join(plan.alias("m"), _same_source("d", "m"))
    taken = joined.select(F.struct("d.*").alias("doc"), copies_taken("d", "m").alias("copies")).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
