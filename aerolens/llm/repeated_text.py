"""Remove long passages that occur more than once, exactly, by merging sorted suffixes.

Sorting every suffix of a corpus is wasteful: a repeated passage is found from
any suffix that starts inside it. Each window of ``length`` bytes has an
anchor, the position in it whose next ``GRAM`` bytes hash lowest, so equal
windows have their anchor at the same place. Neighbouring windows with one
anchor form a span; only suffixes at anchors are sorted.

1. Spans that are equal as a whole repeat as a whole and are collapsed first.
2. Distinct spans that share their anchor's bytes are compared: tasks send
   sorted runs of anchor suffixes, front-coded (each stores only what differs
   from the one before), and loser trees merge the runs without comparing a
   known common prefix again.
3. In the merged order, common prefixes tell how far texts agree right of the
   anchor; together with the bytes left of it, that decides every window.
4. Spans of an anchor that has too many for one task, as common boilerplate
   does, are not merged: their windows are hashed and counted one by one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.storage import Workspace, workspace
from aerolens.llm.text_arrays import Texts, mix, texts
from aerolens.sources.tables import table_path

LENGTH = 400
GRAM = 32
RUN_BYTES = 32 << 20  # suffix bytes a task sorts before it sends them
PART_BYTES = 16 << 20  # suffix bytes merged together, on average
_HIGH, _LOW = np.uint64(0xFFFFFFFF00000000), np.uint64(0xFFFFFFFF)

SPAN_COLUMNS = "doc_id long, begin long, windows long, left_bytes long, anchor long, span long"


def spans(piece: Texts, length: int) -> list[np.ndarray]:
    """Every span of windows with one anchor: its text, first window, number of windows,
    bytes left of the anchor, and hashes of the anchor's bytes and of the whole span."""
    sizes, reach = np.diff(piece.offsets), length - GRAM + 1
    n = len(piece.data) - GRAM + 1
    if not len(sizes) or sizes.max() < length:
        return [np.zeros(0, np.int64)] * 6
    at = np.arange(n)
    ranked = (piece.rolled(GRAM) & _HIGH) | at.astype(np.uint64)
    # Sliding minimum: the best of a window is the best of a block's end or of the next one's start.
    blocks = np.concatenate([ranked, np.full(-n % reach, 2**64 - 1, np.uint64)]).reshape(-1, reach)
    starting = np.minimum.accumulate(blocks, 1).ravel()
    ending = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = n - reach + 1
    anchor = (np.minimum(ending[:count], starting[reach - 1:reach - 1 + count]) & _LOW).astype(np.int64)
    inside = at[:count] + length <= np.repeat(piece.offsets[1:], sizes)[:count]
    first = inside.copy()
    first[1:] &= anchor[1:] != anchor[:-1]
    text_starts = piece.offsets[:-1][sizes >= length]
    first[text_starts] = True
    begin = np.flatnonzero(first)
    windows = np.bincount(np.cumsum(first)[inside] - 1, minlength=len(begin))
    anchor = anchor[begin]
    of = np.searchsorted(piece.offsets, begin, side="right") - 1
    whole = piece.hashes(begin, begin + windows - 1 + length) ^ mix((anchor - begin).astype(np.uint64))
    return [of, begin - piece.offsets[of], windows, anchor - begin,
            piece.hashes(anchor, anchor + GRAM).view(np.int64), whole.view(np.int64)]


def _find_spans(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts(batch.column(1)):
                of, *columns = spans(piece, length)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of + piece.first)), *map(pa.array, columns)],
                    [c.split()[0] for c in SPAN_COLUMNS.split(", ")])

    return run


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    end, step = min(len(a), len(b)), 64
    while known < end and a[known:known + step] == b[known:known + step]:
        known += step
    while step > 1:
        step //= 2
        if known < end and a[known:known + step] == b[known:known + step]:
            known += step
    return min(known, end)


def front_code(ordered: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each string of a sorted run, the prefix length it shares with the one before, and the rest."""
    shared, rest, last = [], [], b""
    for s in ordered:
        k = common_prefix(last, s)
        shared.append(k)
        rest.append(s[k:])
        last = s
    return shared, rest


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded sorted runs: (prefix shared with the string before, run, position), in order.

    A loser tree over the runs' next strings. Each contender knows the prefix
    it shares with the last winner; the longer one wins at once, and only equal
    ones are compared, from there on.
    """
    width = 1 << max(0, (len(runs) - 1).bit_length())
    text: list[bytes | None] = [None] * width
    shared, position = [0] * width, [-1] * width

    def advance(r: int) -> None:
        position[r] += 1
        if r < len(runs) and position[r] < len(runs[r][0]):
            shared[r] = runs[r][0][position[r]]
            text[r] = (text[r] or b"")[:shared[r]] + runs[r][1][position[r]]
        else:
            text[r] = None

    def play(x: int, y: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows its prefix shared with the winner."""
        if text[x] is None or text[y] is None:
            return (y, x) if text[x] is None else (x, y)
        if shared[x] != shared[y]:
            return (x, y) if shared[x] > shared[y] else (y, x)
        k = common_prefix(text[x], text[y], shared[x])
        if text[x][k:k + 1] <= text[y][k:k + 1]:
            shared[y] = k
            return x, y
        shared[x] = k
        return y, x

    for r in range(width):
        advance(r)
    losers, level = [0] * width, list(range(width))
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while text[winner] is not None:
        yield shared[winner], winner, position[winner]
        node = (winner + width) // 2
        advance(winner)
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_windows(shared: np.ndarray, windows: np.ndarray, left_bytes: np.ndarray, left: list[bytes],
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each span that occurs in another span too, -1 where none does.

    Spans come in the order of their anchor suffixes; ``shared`` is the prefix
    each suffix shares with the one before. A window that starts o bytes left
    of the anchor repeats where suffixes share ``length - o`` bytes and the o
    bytes left of the anchor are equal.
    """
    first, last = np.full(len(shared), -1), np.full(len(shared), -1)
    around = list(texts(pa.array(left, pa.large_binary())))  # in small pieces, to hash with little memory
    bounds = [piece.first for piece in around[1:]]
    for o in range(int(left_bytes.max(initial=-1)) + 1):
        active = np.flatnonzero((left_bytes - windows < o) & (o <= left_bytes))
        group = np.cumsum(shared < length - o)[active]
        ends = [piece.offsets[1:][own - piece.first] for piece, own in zip(around, np.split(active, np.searchsorted(active, bounds)))]
        before = np.concatenate([piece.hashes(end - o, end) for piece, end in zip(around, ends)])
        key = before ^ mix(group.astype(np.uint64))
        _, inverse, counts = np.unique(key, return_inverse=True, return_counts=True)
        again = active[counts[inverse] > 1]
        first[again] = left_bytes[again] - o
        last[again] = np.maximum(last[again], first[again])
    return first, last


RUN_COLUMNS = ("part int, span array<long>, windows array<long>, left_bytes array<long>, "
               "shared array<int>, rest array<binary>, left array<binary>")


def _send_runs(length: int, parts: int):
    """Task side: cut the anchor suffixes out of the texts and emit them as sorted, front-coded runs."""

    def flush(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for part, items in held.items():
            items.sort(key=lambda x: x[0])
            suffixes, left, span, windows, left_bytes = zip(*items)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32())] + [pa.array([list(v)], pa.list_(kind)) for v, kind in zip(
                    (span, windows, left_bytes, *front_code(list(suffixes)), left),
                    (*[pa.int64()] * 3, pa.int32(), pa.binary(), pa.binary()))],
                [c.split()[0] for c in RUN_COLUMNS.split(", ")])
        held.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0
        for batch in batches:
            for text, wanted in zip(batch.column(0), batch.column(1)):
                text = text.as_buffer().to_pybytes()
                for w in wanted.as_py():
                    middle = w["begin"] + w["left_bytes"]
                    suffix = text[middle:w["begin"] + w["windows"] - 1 + length]
                    held[w["anchor"] % parts].append(
                        (suffix, text[w["begin"]:middle], w["span"], w["windows"], w["left_bytes"]))
                    size += len(suffix) + w["left_bytes"]
                if size > RUN_BYTES:
                    yield from flush(held)
                    size = 0
        yield from flush(held)

    return run


def _merge_parts(length: int):
    """Task side: merge a part's runs and decide the windows of all its spans."""

    def run(table: pa.Table) -> pa.Table:
        column = {name: table.column(name).to_pylist() for name in table.column_names}
        order = list(merge_runs(list(zip(column["shared"], column["rest"]))))
        picked = {name: [column[name][r][i] for _, r, i in order] for name in ("span", "windows", "left_bytes", "left")}
        first, last = repeated_windows(np.array([k for k, _, _ in order], np.int64), np.array(picked["windows"], np.int64),
                                       np.array(picked["left_bytes"], np.int64), picked["left"], length)
        found = pa.table({"span": pa.array(picked["span"], pa.int64()), "first": first, "last": last})
        return found.filter(pc.greater_equal(found.column("first"), 0))

    return run


def _hash_windows(length: int):
    """Task side: every window of the wanted spans: its span, number in it, distance to the anchor, and hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, wanted = pc.list_parent_indices(batch.column(1)).to_numpy(), batch.column(1).flatten()
            begin, windows, left_bytes, span = (wanted.field(k).to_numpy() for k in map(
                wanted.type.get_field_index, ("begin", "windows", "left_bytes", "span")))
            for piece in texts(batch.column(0)):
                own = slice(*np.searchsorted(of, [piece.first, piece.first + len(piece)]))
                count = windows[own]
                number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(piece.offsets[of[own] - piece.first] + begin[own], count) + number
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(span[own], count)), pa.array(number), pa.array(np.repeat(left_bytes[own], count) - number),
                     pa.array(piece.hashes(at, at + length).view(np.int64))], ["span", "number", "place", "hash"])

    return run


def _count_windows(wanted: DataFrame, length: int, space: Workspace) -> DataFrame:
    """First and last repeated window of spans, as ``_merge_parts`` finds them, without bringing an anchor's spans together."""
    windows = wanted.mapInArrow(_hash_windows(length), "span long, number long, place long, hash long")
    again = space.table(windows.groupBy("place", "hash").agg(F.count("*").alias("n")).filter("n > 1").drop("n"))
    return space.table(windows.join(again, ["place", "hash"]).groupBy("span").agg(
        F.min("number").alias("first"), F.max("number").alias("last")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated byte ranges out of each text."""
    for batch in batches:
        kept, removed, ranges = [], [], []
        for text, found in zip(batch.column(1), batch.column(2)):
            text = text.as_buffer().to_pybytes() if text.is_valid else b""
            parts, at, gone, count = [], 0, 0, 0
            for begin, end in sorted((f["begin"], f["end"]) for f in found.as_py() or ()):
                if begin > at or not count:
                    parts.append(text[at:begin])
                    count += 1
                    at = begin
                gone += max(0, end - at)
                at = max(at, end)
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(gone)
            ranges.append(count)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                          pa.array(ranges, pa.int64())], ["doc_id", "kept", "n_removed", "n_spans"])


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    ``docs`` needs a unique integer ``doc_id`` and ``text``; other columns are
    ignored. All copies of a repeated string go, also within one document and
    where they overlap; strings never cross documents. Returns doc_id, kept
    (the remaining UTF-8 bytes, which may start or end within a character),
    n_removed and n_spans (removed ranges). A null text counts as empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with workspace(spark, "repeated_text") as space:
        found = space.table(docs.mapInArrow(_find_spans(length), SPAN_COLUMNS))
        key = ["anchor", "span"]
        distinct = space.table(found.groupBy(*key, "windows", "left_bytes").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc_id", "begin")).alias("at")))
        shared = distinct.groupBy("anchor").agg(F.count("*").alias("spans")).filter("spans > 1")
        span_bytes = length + length // 2
        crowded = F.col("spans") > PART_BYTES // span_bytes
        wanted = F.struct("anchor", "span", F.col("at.begin").alias("begin"), "windows", "left_bytes")
        unclear = space.table(distinct.join(shared, "anchor").groupBy(F.col("at.doc_id").alias("doc_id")).agg(
            F.collect_list(F.when(~crowded, wanted)).alias("wanted"), F.collect_list(F.when(crowded, wanted)).alias("crowded")))
        size, n_crowded = (x or 0 for x in unclear.agg(F.sum(F.size("wanted")), F.sum(F.size("crowded"))).first())
        parts = 1 + size * span_bytes // PART_BYTES
        runs = (docs.join(unclear.filter("size(wanted) > 0"), "doc_id").select("text", "wanted")
                .mapInArrow(_send_runs(length, parts), RUN_COLUMNS))
        merged = space.table(runs.groupBy("part").applyInArrow(_merge_parts(length), "span long, first long, last long"))
        if n_crowded:
            merged = merged.unionByName(_count_windows(
                docs.join(unclear.filter("size(crowded) > 0"), "doc_id").select("text", "crowded"), length, space))
        repeats = (distinct.filter("copies > 1").select("span", F.lit(0).cast("long").alias("first"),
                                                        (F.col("windows") - 1).alias("last"))
                   .unionByName(merged).groupBy("span").agg(F.min("first").alias("first"), F.max("last").alias("last")))
        # Stored, so that Spark can split the spans with very many copies in this join.
        ranges = found.join(space.table(repeats), "span").groupBy("doc_id").agg(F.collect_list(F.struct(
            (F.col("begin") + F.col("first")).alias("begin"), (F.col("begin") + F.col("last") + length).alias("end"))).alias("found"))
        return space.result(docs.join(space.table(ranges), "doc_id", "left").select("doc_id", "text", "found")
                            .mapInArrow(_cut, "doc_id long, kept binary, n_removed long, n_spans long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 400-byte strings that occur more than once."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return cut_repeats(docs).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; ``n_chars`` follows where there is one.

    Texts without any stay as they are. A character cut in half goes as a
    whole, and a document of which nothing remains is dropped.
    """
    cut = cut_repeats(docs, length).filter("n_removed > 0").select(
        F.col("doc_id").alias("_cut_id"), F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "").alias("_cut_text"))
    joined = docs.join(cut, F.col("doc_id") == F.col("_cut_id"), "left").filter("_cut_text is null or _cut_text <> ''")
    changed = {"text": F.coalesce("_cut_text", "text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_cut_id").isNull(), F.col("n_chars")).otherwise(
            F.length("_cut_text")).cast(docs.schema["n_chars"].dataType)
    return joined.withColumns(changed).select(*docs.columns)
