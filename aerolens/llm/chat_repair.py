"""Repair the turn structure of conversations with as few changes as possible.

A well-formed conversation has an optional system turn, then user and assistant
in turn, and ends with the assistant. Blank and repeated turns must go. The
cheapest repair is found by dynamic programming over one conversation's turns
in order: after each turn, four positions in the pattern are possible, each
with its cheapest cost and the edit that led there.

Turns are spread by conversation and sorted, and pass as a stream that keeps
only the current four costs and one small pointer set per turn. The pointers of
a conversation longer than ``PART`` turns are stored part by part and followed
back, last part first, in a second pass; so memory does not follow its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.llm.storage import workspace

PART = 1 << 16
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}  # keep, give another role, delete, insert an empty turn
TRUNCATED_COST = 1  # for a cut-off turn that stays

# Positions in the pattern: nothing yet, after the system, a user or an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_FREE = {0: "u", 1: "u", 2: "a", 3: "u"}  # the role that an inserted or re-assigned turn takes there
_COMPLETE = (0, 3)
_UNREACHED = 1 << 30
_START = ((0, _UNREACHED, _UNREACHED, _UNREACHED), (0, 1, 2, 3))

_SOLVED = "conv_id long, first long, edits array<string>, pointers binary, ended int"


def _insertions() -> list[list[tuple[str, int, int]]]:
    """Per position: up to two insertions there, as (edits, position after them, cost)."""
    ways = []
    for at in range(4):
        one, two = _NEXT[at, _FREE[at]], _NEXT[_NEXT[at, _FREE[at]], _FREE[_NEXT[at, _FREE[at]]]]
        ways.append([("", at, 0), ("I" + _FREE[at], one, 2), ("I" + _FREE[at] + "I" + _FREE[one], two, 4)])
    return ways


_INSERT = _insertions()


@lru_cache(maxsize=None)
def _moves(kind: str) -> list[tuple[int, int, int, str]]:
    """Edits for a turn of this kind: (position before, after, cost, edits).

    ``kind`` is the role's first letter, then ``x`` if the turn must go, ``t`` if it is cut off, or ``-``.
    """
    moves = []
    for before in range(4):
        for inserted, at, cost in _INSERT[before]:
            moves.append((before, at, cost + COSTS["D"], inserted + "D."))
            if kind[1] == "x":
                continue
            stay = cost + (TRUNCATED_COST if kind[1] == "t" else 0)
            moves.append((before, _NEXT[at, _FREE[at]], stay + COSTS["R"], inserted + "R" + _FREE[at]))
            if (at, kind[0]) in _NEXT:
                moves.append((before, _NEXT[at, kind[0]], stay + COSTS["K"], inserted + "K."))
    return moves


@lru_cache(maxsize=1 << 16)
def _advance(state, kind: str):
    """Costs and order of the four positions after one more turn, and the move that led to each.

    Equal costs go to the edits that sort first. Every turn's edits end with a
    letter other than I, so comparing the edits before it, then its own,
    compares whole sequences. Costs are relative to the cheapest, which keeps
    the number of different states small.
    """
    costs, order = state
    best = [None] * 4
    for before, after, cost, edits in _moves(kind):
        if costs[before] < _UNREACHED:
            option = (costs[before] + cost, order[before], edits[::2], before, edits)
            if best[after] is None or option < best[after]:
                best[after] = option
    least = min(b[0] for b in best if b)
    ranked = sorted((b[1:3], i) for i, b in enumerate(best) if b)
    places = {i: k for k, (_, i) in enumerate(ranked)}
    return ((tuple(b[0] - least if b else _UNREACHED for b in best), tuple(places.get(i, i) for i in range(4))),
            tuple((b[3], b[4]) if b else None for b in best))


def _finish(state) -> tuple[int, str]:
    """The position where the cheapest repair ends, and the insertions after the last turn."""
    costs, order = state
    options = [(costs[at] + cost, order[at], inserted, at) for at in range(4) if costs[at] < _UNREACHED
               for inserted, end, cost in _INSERT[at] if end in _COMPLETE]
    return min(options)[3], min(options)[2]


_CODES: list[str] = sorted({m[3] for role in "sua?" for fault in "xt-" for m in _moves(role + fault)})
_CODE = {edits: i for i, edits in enumerate(_CODES)}


def _pack(moves) -> bytes:
    """The pointers of one turn: for each position, the one before it and the edits between."""
    return bytes(v for m in moves for v in ((m[0], _CODE[m[1]]) if m else (255, 255)))


def _walk_back(pointers: bytes, end: int) -> tuple[list[str], int]:
    """The edits of a part's turns, and the position before the first, given the one after the last."""
    edits = []
    for turn in range(len(pointers) - 8, -8, -8):
        before, code = pointers[turn + 2 * end:turn + 2 * end + 2]
        edits.append(_CODES[code])
        end = before
    return edits[::-1], end


def _solve(part: int):
    """Edits of each conversation; one longer than ``part`` turns gives its parts' pointers instead, and where it ended."""
    names = ["conv_id", "first", "edits", "pointers", "ended"]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = lru_cache(maxsize=1 << 16)(_pack)
        current, state, pointers, first, done = None, _START, bytearray(), 1, []

        def close() -> None:
            end, inserted = _finish(state)
            if first == 1:
                edits, _ = _walk_back(bytes(pointers), end)
                done.append((current, 1, edits + [inserted], None, None))
            else:
                done.append((current, first, [inserted], bytes(pointers), end))

        for frame in frames:
            for conv_id, kind in zip(frame["conv_id"].tolist(), frame["kind"].tolist()):
                if conv_id != current:
                    if current is not None:
                        close()
                    current, state, pointers, first = conv_id, _START, bytearray(), 1
                if len(pointers) == 8 * part:
                    done.append((current, first, None, bytes(pointers), None))
                    pointers, first = bytearray(), first + part
                state, moves = _advance(state, kind)
                pointers += pack(moves)
            yield pd.DataFrame(done, columns=names).astype({"ended": "Int32"})
            done = []
        if current is not None:
            close()
            yield pd.DataFrame(done, columns=names).astype({"ended": "Int32"})

    return run


def _follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of long conversations from their stored parts, which arrive last part first."""
    end = None
    for frame in frames:
        done = []
        for part in frame.itertuples():
            last = not pd.isna(part.ended)
            edits, end = _walk_back(part.pointers, int(part.ended) if last else end)
            done.append((part.conv_id, part.first, edits + (list(part.edits) if last else [])))
        yield pd.DataFrame(done, columns=["conv_id", "first", "edits"])


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns in order with ``place`` (from 1) and the first fault that applies to each.

    ``fault`` is blank (no visible character), duplicate (same role and text as
    an earlier turn), truncated (does not end like a sentence) or null. Turns
    without a number come first; those that share one follow role and text.
    """
    blank = r"^[\x20\x09-\x0D]*\z"
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    return (turns.filter("conv_id is not null").withColumn("place", F.row_number().over(in_order).cast("long"))
            .withColumn("fault", F.when(F.col("text").rlike(blank), "blank").when(F.row_number().over(same) > 1, "duplicate")
                        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")))


def _initial() -> Column:
    letter = F.substring("role", 1, 1)
    return F.when(letter.isin("s", "u", "a"), letter).otherwise("?")


def repair_edits(judged: DataFrame, part: int = PART) -> DataFrame:
    """The cheapest repair of every conversation, as one row per edit in order.

    ``judged`` comes from ``judged_turns``. Returns conv_id, place (of the turn
    that the edit belongs to or precedes), step (order within a place), edit
    (K keep, R new role, D delete, I insert), role and text (null for D). Of
    equally cheap repairs, the one whose edits sort first is taken. ``part`` is
    the number of turns whose pointers a task holds at once.
    """
    with workspace(judged.sparkSession, "chat_repair") as space:
        fault = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("-")
        kinds = judged.select("conv_id", "place", F.concat(_initial(), fault).alias("kind"))
        solved = space.table(kinds.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(_solve(part), _SOLVED))
        long_ones = (solved.filter("pointers is not null").repartition("conv_id").sortWithinPartitions("conv_id", F.desc("first"))
                     .mapInPandas(_follow, "conv_id long, first long, edits array<string>"))
        edits = (solved.filter("pointers is null").select("conv_id", "first", "edits").unionByName(long_ones)
                 .select("conv_id", "first", F.posexplode("edits").alias("i", "edits"))
                 .select("conv_id", (F.col("first") + F.col("i")).alias("place"), "edits"))
        single = edits.join(judged.select("conv_id", "place", F.col("role").alias("_role"), F.col("text").alias("_text")),
                            ["conv_id", "place"], "left").select(
            "*", F.posexplode(F.regexp_extract_all("edits", F.lit("(..)"), F.lit(1))).alias("step", "_edit"))
        edit, new_role = F.substring("_edit", 1, 1), F.substring("_edit", 2, 1)
        role = F.when(new_role == "u", "user").when(new_role == "a", "assistant").when(edit == "K", F.col("_role"))
        text = F.when(edit == "I", "").when(edit != "D", F.col("_text"))
        return space.result(single.select("conv_id", "place", "step", edit.alias("edit"), role.alias("role"), text.alias("text")))


def _digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits in order and the hash of the repaired ``role:text`` lines, per conversation."""
    current, audit, sha, done = None, [], None, []

    def close() -> None:
        done.append((current, "".join(audit), sha.hexdigest()))

    for frame in frames:
        for conv_id, edit, line in zip(frame["conv_id"].tolist(), frame["edit"].tolist(), frame["line"].tolist()):
            if conv_id != current:
                if current is not None:
                    close()
                current, audit, sha, written = conv_id, [], hashlib.sha256(), False
            audit.append(edit)
            if edit != "D":
                sha.update(("\n" if written else "").encode() + line.encode())
                written = True
        yield pd.DataFrame(done, columns=["conv_id", "audit", "repaired_sha256"])
        done = []
    if current is not None:
        close()
        yield pd.DataFrame(done, columns=["conv_id", "audit", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, what its repair costs and what it looks like then.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists every
    conv_id to report, also those without turns. Returns conv_id; gaps (missing
    turn numbers); blank, duplicate and truncated turns; illegal (neighbours
    whose roles cannot follow each other); cost; audit (the edits' letters in
    order); and the hash of the repaired turns. Null roles and texts count as
    empty, turns without a conv_id are ignored, other columns too.
    """
    with workspace(turns.sparkSession, "chat_repair_report") as space:
        judged = space.table(judged_turns(turns))
        edits = repair_edits(judged)
        before = Window.partitionBy("conv_id").orderBy("place")
        pair = F.concat(F.lag(_initial()).over(before), _initial())
        faults = judged.select("*", (~pair.isin("su", "ua", "au")).alias("illegal"),
                               (F.col("turn") != F.lag("turn", 1).over(before)).alias("next")).groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") - F.count_if("next"), F.lit(0)).alias("gaps"),
            *(F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
            F.count_if("illegal").alias("illegal"))
        stays = edits.filter("edit in ('K', 'R')").select("conv_id", "place").join(
            judged.filter("fault = 'truncated'").select("conv_id", "place"), ["conv_id", "place"]).groupBy("conv_id").agg(
            F.count("*").alias("cut_off"))
        price = F.create_map(*[F.lit(v) for item in COSTS.items() for v in item])[F.col("edit")]
        costs = edits.groupBy("conv_id").agg(F.sum(price).alias("price"))
        digests = (edits.select("conv_id", "place", "step", "edit", F.concat("role", F.lit(":"), "text").alias("line"))
                   .repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
                   .mapInPandas(_digest, "conv_id long, audit string, repaired_sha256 string"))
        zero, nothing = F.lit(0).cast("long"), F.sha2(F.lit(""), 256)
        joined = conversations.select(F.col("conv_id").cast("long")).filter("conv_id is not null").distinct()
        for part in (faults, costs, stays, digests):
            joined = joined.join(part, "conv_id", "left")
        count = {c: F.coalesce(c, zero).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal")}
        return space.result(joined.select(
            "conv_id", *count.values(), (F.coalesce("price", zero) + F.coalesce("cut_off", zero) * TRUNCATED_COST).alias("cost"),
            F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256")))
