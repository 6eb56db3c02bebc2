"""Format reply trees as conversations.

Messages form trees: each names the message that it replies to. Self-joins follow the replies:
each round doubles how far a message looks up, so the number of rounds grows with the logarithm of
the longest thread, and messages that have reached their root take no further part in the joins.
That gives every message its depth and the total score from the root. Leaves
are ranked by their path's mean score, and each chosen path becomes one formatted conversation.

A turn is written as ``<|role|>``, a line break, the text, ``</s>`` and a line break. Control strings
inside roles and texts get a backslash after their first character, which reading removes again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.staging import staged

#: What follows the first character of a control string: </s> <s> <| |> [INST] [/INST].
_REST = r"(?:/s>|s>|\||>|/?INST\])"


def escape(text: Column) -> Column:
    """Text without control strings: one more backslash after the first character of each."""
    return F.regexp_replace(text, rf"([<|\[])(?=\\*{_REST})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<|\[])\\(?=\\*{_REST})", "$1")


def _once(messages: DataFrame, *others: str) -> DataFrame:
    """One row for each message_id: the smallest by tree, parent, score and the other columns."""
    row = F.min(F.struct("tree_id", "parent_id", "score", *others)).alias("row")
    return messages.where("message_id IS NOT NULL").groupBy("message_id").agg(row).select("message_id", "row.*")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best root-to-leaf paths of every tree.

    messages: ``tree_id``, ``message_id``, ``parent_id`` (null at a root), ``score`` (null counts as 0).
    Of rows that repeat a message_id, the smallest by tree, parent and score counts; rows without one are
    left out. Returns a row for each message on a chosen path: tree_id, branch (1 for the
    best), leaf_id, message_id and depth (0 at the root). Ties go to the smaller leaf. A message
    whose parent doesn't exist is a root; messages in a circle of replies have none and are left out.
    """
    nodes = staged(_once(messages)).select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    known = nodes.select(F.col("message_id").alias("known_id"))
    nodes = nodes.join(known, nodes.parent_id == known.known_id, "left").drop("parent_id")
    # up: the message `depth` replies above, null once that passes the root; total: the scores below it.
    jumps = [staged(nodes.select("tree_id", "message_id", F.col("known_id").alias("up"),
                                 F.when(F.col("known_id").isNotNull(), 1).otherwise(0).alias("depth"), F.col("score").alias("total")))]
    size = jumps[0].count()
    while not jumps[-1].where("up IS NOT NULL").isEmpty() and 2 ** (len(jumps) - 1) <= size:
        last = jumps[-1]
        above = last.select(F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
                            F.col("total").alias("rest"))
        higher = last.join(above, "up").select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("rest")).alias("total"))
        jumps.append(staged(last.where("up IS NULL").union(higher.select(last.columns))))
    rooted = jumps[-1].where("up IS NULL")
    parents = jumps[0].select(F.col("up").alias("parent")).where("parent IS NOT NULL")
    leaves = rooted.join(parents, rooted.message_id == parents.parent, "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / (F.col("depth") + 1)), "message_id")
    path = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches).select(
        "branch", F.col("message_id").alias("leaf_id"), "message_id")
    for jump in reversed(jumps[:-1]):  # all that lie above, by ever shorter jumps
        up = jump.where("up IS NOT NULL").select("message_id", "up")
        path = staged(path.union(path.join(up, "message_id").select("branch", "leaf_id", F.col("up").alias("message_id"))).distinct())
    return path.join(rooted.select("tree_id", "message_id", "depth"), "message_id").select(
        "tree_id", "branch", "leaf_id", "message_id", "depth")


def format_trees(messages: DataFrame, branches: int = 1, trained: str = "assistant") -> DataFrame:
    """Format the best paths of every tree as conversations.

    messages: the columns of :func:`reply_paths` with ``role`` and ``text``; null ones are empty.
    Of repeated rows that differ in these alone, the smallest by role and text counts.
    Returns tree_id, branch, formatted and loss_spans: the start (from 0) and length in
    ``formatted`` of each text whose role is ``trained``, which are the characters to learn from.
    A conversation is one value, so it must fit in memory; a tree's other branches needn't.
    """
    text = escape(F.coalesce("text", F.lit("")))
    role = escape(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit("<|"), role, F.lit("|>\n"))
    turns = _once(messages, "role", "text").select("message_id", F.struct(
        F.concat(head, text, F.lit("</s>\n")).alias("turn"), F.length(head).alias("head"), F.length(text).alias("size"),
        F.coalesce(F.col("role") == trained, F.lit(False)).alias("trained")).alias("turn"))
    return (reply_paths(messages, branches).join(turns, "message_id")
            .groupBy("tree_id", "branch").agg(F.array_sort(F.collect_list(F.struct("depth", "turn"))).alias("turns"))
            .select("tree_id", "branch", F.array_join("turns.turn.turn", "").alias("formatted"), F.expr("""
                aggregate(turns.turn, struct(0 AS at, cast(array() AS array<struct<start: int, length: int>>) AS spans),
                    (seen, t) -> struct(seen.at + t.head + t.size + 5 AS at,
                        CASE WHEN t.trained THEN concat(seen.spans, array(struct(seen.at + t.head AS start, t.size AS length)))
                             ELSE seen.spans END AS spans),
                    seen -> seen.spans)""").alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    ends = F.split(formatted, "</s>\n")
    return F.transform(F.slice(ends, 1, F.size(ends) - 1), lambda turn: F.struct(
        unescape(F.substring_index(F.substr(turn, F.lit(3)), "|>\n", 1)).alias("role"),
        unescape(F.substr(turn, F.instr(F.substr(turn, F.lit(3)), "|>\n") + 5)).alias("text")))


def read_trained(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss spans of a formatted conversation, in order."""
    return F.transform(loss_spans, lambda span: unescape(F.substring(formatted, span.start + 1, span.length)))
