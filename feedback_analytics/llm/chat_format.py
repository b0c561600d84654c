"""Reply trees as training conversations.

Messages point to the message they answer. Joining a table of half-known paths
with itself doubles their length each time, so all root-to-leaf paths of all
trees are known after a number of joins that grows with the logarithm of the
deepest tree. The best-scored paths are written as one text each:

    <|turn|>role<|text|>text<|end|><|turn|>role<|text|>...

Inside roles and texts, every `<`, `[` and backslash is followed by an extra
backslash. No control string of this or another bracketed template can then
appear in them, and the original is got back exactly. Everything is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    """A null becomes an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def turns_as_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as trees with one branch.

    Turns are in order of `turn`, nulls first; turns with the same number are in
    order of role and text, and repeated rows are turns of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select(F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text")
    parent = F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    return numbered.withColumn("parent_id", parent).withColumn("score", F.lit(0.0))


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The `branches` root-to-leaf paths of each tree with the highest sum of scores: tree_id, leaf_id, path.

    A message whose parent is null or missing is a root. Replies in a circle
    are cut at their smallest message_id, which becomes a root. Equal scores go to
    the smaller leaf_id.
    """
    paths = messages.select(
        "tree_id", F.col("message_id").alias("leaf_id"), F.col("parent_id").alias("up"),
        F.array("message_id").alias("path"), F.coalesce("score", F.lit(0.0)).alias("score"),
        F.lit(False).alias("closes"),
    ).checkpoint()
    while paths.where("up is not null").limit(1).count():
        above = paths.alias("above")
        reaches = F.col("p.tree_id").eqNullSafe(F.col("above.tree_id")) & (F.col("p.up") == F.col("above.leaf_id"))
        closed = F.arrays_overlap("above.path", "p.path")
        # A message that is above itself has its whole circle above it.
        first = F.array_contains("above.path", F.col("p.leaf_id")) & (F.col("p.leaf_id") == F.array_min(F.concat("above.path", "p.path")))
        longer = (
            paths.where("up is not null").alias("p")
            .join(above, reaches, "left")
            .select(
                "p.tree_id", "p.leaf_id",
                F.when(~closed, F.col("above.up")).alias("up"),
                F.when(closed | F.col("above.path").isNull(), F.col("p.path")).otherwise(F.concat("above.path", "p.path")).alias("path"),
                (F.col("p.score") + F.when(~closed, F.col("above.score")).otherwise(0.0)).alias("score"),
                F.coalesce(first, F.lit(False)).alias("closes"),
            )
        )
        paths = paths.where("up is null").union(longer).checkpoint()
    closing = paths.where("closes").select(F.col("tree_id").alias("tree"), "leaf_id")
    if closing.limit(1).count():
        cut = messages.join(closing, F.col("tree_id").eqNullSafe(F.col("tree")) & (F.col("message_id") == F.col("leaf_id")), "left")
        return best_paths(cut.select("tree_id", "message_id", F.when(F.col("leaf_id").isNull(), F.col("parent_id")).alias("parent_id"), "score"), branches)
    answered = messages.select(F.col("tree_id").alias("tree"), F.col("parent_id").alias("answered")).distinct()
    leaves = paths.join(answered, F.col("tree_id").eqNullSafe(F.col("tree")) & (F.col("leaf_id") == F.col("answered")), "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    return leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).select("tree_id", "leaf_id", "path")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One conversation for each chosen path: tree_id, leaf_id, formatted, loss_spans.

    `messages` has tree_id, message_id (unique in its tree), parent_id, role, text
    and score. `loss_spans` are the places in `formatted` to be learnt, which are the
    texts of assistant turns (start and length in code points).
    """
    steps = best_paths(messages, branches).select("tree_id", "leaf_id", F.posexplode("path").alias("at", "message_id"))
    same = F.col("s.tree_id").eqNullSafe(F.col("m.tree_id")) & (F.col("s.message_id") == F.col("m.message_id"))
    turns = steps.alias("s").join(messages.alias("m"), same).select(
        "s.tree_id", "leaf_id", "at", "role",
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("head"), escape(F.col("text")).alias("body"),
    )
    piece = F.length("head") + F.length("body") + len(END)
    start = F.sum(piece).over(Window.partitionBy("tree_id", "leaf_id").orderBy("at")) - len(END) - F.length("body")
    learnt = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("body").alias("length")))
    return (
        turns.withColumn("learnt", learnt)
        .groupBy("tree_id", "leaf_id")
        .agg(
            F.array_sort(F.collect_list(F.struct("at", F.concat("head", "body", F.lit(END)).alias("piece")))).alias("pieces"),
            F.array_sort(F.collect_list("learnt")).alias("loss_spans"),
        )
        .select("tree_id", "leaf_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    role = lambda piece: F.substring_index(F.substring(piece, len(TURN) + 1, 1 << 30), TEXT, 1)
    text = lambda piece: F.substring_index(piece, TEXT, -1)
    return F.transform(pieces, lambda p: F.struct(unescape(role(p)).alias("role"), unescape(text(p)).alias("text")))


def read_learnt(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss mask, as it was before formatting."""
    spans = F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(spans, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe what their texts give back when read.

    Null roles and texts count as empty. Every conv_id gives a row, the null one included.
    """
    read = format_conversations(turns_as_messages(turns)).select(
        F.col("tree_id").alias("conv_id"), "formatted",
        read_turns(F.col("formatted")).alias("turns"), read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
