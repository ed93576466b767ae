"""Chat training texts from reply trees: rank the branches, format the best ones, mark what to learn.

A tree's messages point to the message they answer. Iterative self-joins, each
doubling how far a message sees towards the root, score every root-to-leaf path
and list the messages of the chosen ones; a path of n messages takes log2(n) joins.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.storage import Workspace, workspace

LEARNED_ROLE = "assistant"

# Control strings of this template and of common chat formats. Inside a text,
# each gets one more backslash after its first character than it had.
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>\n", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One training text for (role, text) turns, and the character ranges the loss covers."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head = "<s>" + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = escape(text)
        if role == LEARNED_ROLE:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>\n"]
        at += len(head) + len(body) + 5
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a training text made by ``format_turns``."""
    return [(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text))
            for role, text in _TURN.findall(formatted)]


def _jumps(messages: DataFrame, space: Workspace) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each message's ancestor 1, 2, 4, ... steps up, and every message's path to the root.

    The paths have ``depth`` and ``total`` score. Messages in a loop of replies have no path.
    """
    known = messages.select("tree_id", F.col("message_id").alias("up"))
    at = space.table(messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), "score")
                     .join(known.withColumn("known", F.lit(True)), ["tree_id", "up"], "left")
                     .select("tree_id", "message_id", F.when(F.col("known"), F.col("up")).alias("up"),
                             F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")))
    levels, limit = [], at.count().bit_length() + 1
    while len(levels) < limit and not (higher := at.filter("up is not null")).isEmpty():
        levels.append(higher.select("tree_id", F.col("message_id").alias("at"), "up"))
        above = at.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                          F.col("depth").alias("more"), F.col("total").alias("added"))
        at = space.table(at.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("total") + F.coalesce("added", F.lit(0.0))).alias("total")))
    return levels, at.filter("up is null")


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [format_turns([(t["role"], t["text"]) for t in turns.as_py()]) for turns in batch.column(3)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([text for text, _ in made], pa.string()),
             pa.array([[{"begin": a, "end": b} for a, b in mask] for _, mask in made],
                      pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))],
            ["tree_id", "leaf_id", "rank", "formatted", "learned"])


def format_best_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """Format the ``best`` root-to-leaf paths of every reply tree as conversations.

    ``messages`` has tree_id, message_id (unique in its tree), parent_id, role,
    text and score. Paths rank by mean score, then length, then smallest leaf.
    Returns tree_id, leaf_id, rank, formatted and learned (the character ranges
    of the assistant's texts). A null or unknown parent makes a root, null
    roles and texts are empty, null scores 0. Other columns are ignored.
    """
    with workspace(messages.sparkSession, "chat_format") as space:
        messages = space.table(messages.select(
            F.col("tree_id").cast("long"), F.col("message_id").cast("long"), F.col("parent_id").cast("long"),
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
            F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")))
        levels, paths = _jumps(messages, space)
        answered = messages.select("tree_id", F.col("parent_id").alias("message_id")).filter("message_id is not null")
        order = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("depth")).desc(), F.desc("depth"), "message_id")
        leaves = paths.join(answered, ["tree_id", "message_id"], "left_anti").withColumn("rank", F.row_number().over(order))
        # Every distance to a leaf is one sum of powers of two, so each message is found once.
        on_path = space.table(leaves.filter(F.col("rank") <= best).select(
            "tree_id", F.col("message_id").alias("leaf_id"), "rank", F.col("message_id").alias("at"), F.lit(0).cast("long").alias("height")))
        for k in reversed(range(len(levels))):
            higher = on_path.join(levels[k], ["tree_id", "at"]).select(
                "tree_id", "leaf_id", "rank", F.col("up").alias("at"), (F.col("height") + 2**k).alias("height"))
            on_path = space.table(on_path.unionByName(higher))
        turns = F.transform(F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("place"), "role", "text"))),
                            lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
        return space.result(
            on_path.withColumnRenamed("at", "message_id").join(messages, ["tree_id", "message_id"])
            .groupBy("tree_id", "leaf_id", "rank").agg(turns.alias("turns"))
            .mapInArrow(_format, "tree_id long, leaf_id long, rank int, formatted string, "
                                 "learned array<struct<begin:long,end:long>>"))


def as_reply_trees(conversations: DataFrame) -> DataFrame:
    """Linear conversations (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Turns that share a number follow each other by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for formatted, learned in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            turns = read_turns(formatted)
            loss = "".join(unescape(formatted[r["begin"]:r["end"]]) for r in learned)
            rows.append((len(turns), hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest(),
                         len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(formatted)))
        names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        columns = zip(*rows) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.string() if n.endswith("sha256") else pa.int64()) for n, c in zip(names, columns))],
            ["conv_id", *names])


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and read them back: what each training text holds and what it teaches.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline per
    turn), loss_chars and loss_sha256 (the assistant's texts, unescaped) and
    formatted_chars.
    """
    return format_best_paths(as_reply_trees(conversations)).select("tree_id", "formatted", "learned").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
