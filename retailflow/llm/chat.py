"""Formatting reply trees as conversations for training.

Messages form trees by their parent. Every path from a root to a leaf is one
possible conversation. The paths are found by self-joins that double the
distance covered each time, so a thread of a thousand replies takes ten joins.
Branches are ranked by the mean score of their messages, and each chosen path
becomes one text in which control strings mark the turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailflow.sources.staging import stage, unstage

START, END = "<|im_start|>", "<|im_end|>"
NODE = ["tree", "node"]


def escape(text: Column) -> Column:
    """``text`` without control strings: a backslash goes into every ``<|``, behind those that are there."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def threads_from_turns(conversations: DataFrame) -> DataFrame:
    """Messages of conversations without branches: each turn answers the one before it.

    Turns go in ascending order, null first; rows that share a turn go by role
    and text, so repeated rows all stay. Null roles and texts become empty.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    out = conversations.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text")
    return out.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))


def leaf_paths(messages: DataFrame) -> DataFrame:
    """(tree, leaf, node, up) for every message on the way from each leaf to its root; the leaf has ``up`` 0.

    A parent that is missing, or the message itself, makes a root. Messages
    that answer each other in a circle have no root and raise a ValueError.
    """
    links = messages.where("parent is not null and parent != node").select("tree", "node", "parent")
    nodes = messages.select(*NODE)
    jumps = links.join(nodes.select("tree", F.col("node").alias("parent")), ["tree", "parent"], "left_semi").select(
        "tree", "node", F.col("parent").alias("above")
    )
    jumps = stage(jumps, "reply-jumps")
    leaves = nodes.join(jumps[0].select("tree", F.col("above").alias("node")), NODE, "left_anti")
    paths = [stage(leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("up")), "reply-paths")]
    # No path is longer than the largest tree, so rows that follow a circle at most double beyond it.
    step, longest = 1, nodes.groupBy("tree").count().agg(F.max("count")).first()[0]
    if longest and paths[0][0].isEmpty():
        raise ValueError("the messages answer each other in a circle")
    while not jumps[0].isEmpty():
        if step > longest:
            raise ValueError("the messages answer each other in a circle")
        known = paths[0][0]
        for path, _ in paths[1:]:
            known = known.unionByName(path)
        further = known.join(jumps[0], NODE).select("tree", "leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up"))
        paths.append(stage(further, "reply-paths"))
        ahead = jumps[0].select("tree", F.col("node").alias("above"), F.col("above").alias("_next"))
        doubled = jumps[0].join(ahead, ["tree", "above"]).select("tree", "node", F.col("_next").alias("above"))
        old, jumps = jumps, stage(doubled, "reply-jumps")
        unstage(*old)
        step *= 2
    unstage(*jumps)
    out = paths[0][0]
    for path, _ in paths[1:]:
        out = out.unionByName(path)
    return out


def format_threads(messages: DataFrame, best: int = 1, learn_from: str = "assistant") -> DataFrame:
    """One row per chosen path: (tree, leaf, score, rank, n_turns, formatted, loss).

    ``messages`` has (tree, node, parent, role, text, score), a node once per
    tree and neither null. Each tree gives its ``best`` paths by mean score;
    ties go to the longer path, then to the smaller leaf. A null score counts
    as 0, a null role or text is empty, and a null text still makes a turn.

    ``loss`` lists the spans (start, length in characters) of ``formatted``
    that a model should learn: the texts of role ``learn_from``, without marks.
    An empty table gives an empty result; other columns are ignored.
    """
    paths = leaf_paths(messages)
    scored = paths.join(messages.select(*NODE, F.coalesce("score", F.lit(0.0)).alias("_score")), NODE)
    scored = scored.groupBy("tree", "leaf").agg(F.avg("_score").alias("score"), F.count(F.lit(1)).alias("n_turns"))
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n_turns"), "leaf")
    chosen = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # A role ends at the line break, so its own line breaks are written as entities.
    name = F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit("\n"), F.lit("&#10;"))
    head = F.concat(F.lit(START), escape(name), F.lit("\n"))
    turns = messages.select(
        *NODE, head.alias("_head"), escape(text).alias("_body"), (role == learn_from).alias("_learn")
    )
    turns = paths.join(chosen.select("tree", "leaf"), ["tree", "leaf"], "left_semi").join(turns, NODE)
    turns = turns.withColumn("_turn", F.concat("_head", "_body", F.lit(END + "\n")))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("up")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("_turn")).over(before), F.lit(0)) + F.length("_head")
    span = F.struct(start.cast("long").alias("start"), F.length("_body").cast("long").alias("length"))
    turns = turns.withColumn("_span", F.when(F.col("_learn"), span))
    rows = F.array_sort(F.collect_list(F.struct((-F.col("up")).alias("_at"), "_turn", "_span")))
    made = turns.groupBy("tree", "leaf").agg(rows.alias("_rows")).select(
        "tree", "leaf",
        F.array_join("_rows._turn", "").alias("formatted"),
        F.filter("_rows._span", lambda s: s.isNotNull()).alias("loss"),
    )
    return chosen.join(made, ["tree", "leaf"]).select("tree", "leaf", "score", "rank", "n_turns", "formatted", "loss")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>", -1), F.lit(2), F.greatest(F.size(F.split(formatted, r"<\|im_start\|>", -1)) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part) - F.length(role) - 2 - len(END))
        role = F.replace(F.replace(unescape(role), F.lit("&#10;"), F.lit("\n")), F.lit("&amp;"), F.lit("&"))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(parts, turn)


def read_learned(formatted: Column, loss: Column) -> Column:
    """The unescaped text under the loss spans, joined without anything between."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format each tree's best path and read it back: digests of its turns and of the learned text, to compare runs."""
    turns, learned = read_turns(F.col("formatted")), read_learned(F.col("formatted"), F.col("loss"))
    whole = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return format_threads(messages).select(
        F.col("tree").alias("conv_id"),
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "leaf", "score",
    )
