"""Benchmark questions inside documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template tokens are joined by hash with those of the benchmark, and
an aligned passage counts only if its slots are consistent, that is, if every
value of the question has one value in the document throughout.

Names are known by their capital letter, which says nothing in a text that is
all upper or lower case. So each text is also read with names as ordinary
words, and once more without any placeholder; words are compared without case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.storage import without, workspace
from aerolens.llm.text_arrays import Texts, mix, texts, window_hashes
from aerolens.sources.tables import table_path

WINDOW = 8  # template tokens per window
MIN_LITERAL = 4  # of which so many must be ordinary words
MIN_SHARE = 0.5  # share of an item's windows that a document must hold
FILTER_BITS = 24

# Units of measure and money that a re-worded question may exchange.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg gram grams kilogram kilograms pound pounds ounce ounces "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years dollar dollars cent cents euro euros percent mph kmh degrees"
).split()

_DIGIT, _UPPER, _TOKEN, _MARK, _STOP = (np.zeros(256, bool) for _ in range(5))
_DIGIT[list(b"0123456789")] = True
_UPPER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_TOKEN[0x80:] = True
_TOKEN[list(b"abcdefghijklmnopqrstuvwxyz")] = True
_TOKEN |= _DIGIT | _UPPER
_MARK[list(b".,:/")] = True  # part of a number when between digits: 3.5, 1,000, 10:30
_STOP[list(b".!?\n")] = True
_NUMBER, _NAME, _UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _word_list_hashes(words: list[str]) -> np.ndarray:
    piece = next(texts(pa.array([" ".join(words)])))
    starts, ends, _ = piece.words
    return np.sort(piece.hashes(starts, ends))


_UNIT_HASHES = _word_list_hashes(UNITS)


def folded(piece: Texts) -> Texts:
    """The same texts without differences of case, in any alphabet; their tokens stay the same in number and order."""
    if not (piece.data >= 0x80).any():
        return piece.lowered()
    data, ends = piece.data.tobytes(), piece.offsets.tolist()
    plain = [data[a:b].decode("utf-8", "replace").casefold().encode() for a, b in zip(ends, ends[1:])]
    return Texts(piece.first, np.frombuffer(b"".join(plain), np.uint8), np.cumsum([0, *map(len, plain)]))


def tokens(piece: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every word or number."""
    data = piece.data
    inside = _TOKEN[data]
    if len(data) > 2:
        inside[1:-1] |= _MARK[data[1:-1]] & _DIGIT[data[:-2]] & _DIGIT[data[2:]]
    return piece.runs(inside)


def readings(piece: Texts) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each token of the texts: its text, its value and, for every way to read it, its template symbol.

    Placeholders are numbers, units and names; then numbers and units; then
    none. A name is a capitalised token that does not begin a sentence or line.
    """
    data = piece.data
    starts, ends, of = tokens(piece)
    plain = folded(piece)
    value = np.maximum(plain.hashes(*tokens(plain)[:2]), _NAME + _UNIT)  # above all placeholders
    if not len(starts):
        return of, value, [value] * 3
    stops = np.concatenate([[0], np.cumsum(_STOP[data])])
    begins = np.ones(len(starts), bool)
    begins[1:] = (stops[starts[1:]] > stops[ends[:-1]]) | (of[1:] != of[:-1])
    accented = (data[starts] == 0xC3) & (data[np.minimum(starts + 1, len(data) - 1)] < 0x9F)
    unit = _UNIT_HASHES[np.minimum(np.searchsorted(_UNIT_HASHES, value), len(UNITS) - 1)] == value
    unnamed = np.select([_DIGIT[data[starts]], unit], [_NUMBER, _UNIT], value)
    name = (_UPPER[data[starts]] | accented) & ~begins & (unnamed > _UNIT)
    return of, value, [np.where(name, _NAME, unnamed), unnamed, value]


def windows(piece: Texts) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every usable window, by reading: first token (counted over the piece), its text and template hash;
    and for all tokens their value where they are slots, else 0."""
    of, value, symbols = readings(piece)
    values = mix(value) | np.uint64(1)
    for reading, symbol in enumerate(symbols):
        slot = symbol <= _UNIT
        hashes = window_hashes(symbol, WINDOW)
        slots = np.concatenate([[0], np.cumsum(slot)])
        usable = np.flatnonzero((of[WINDOW - 1:] == of[:len(hashes)])
                                & (slots[WINDOW:] - slots[:len(hashes)] <= WINDOW - MIN_LITERAL)) if len(hashes) else []
        usable = np.asarray(usable, np.int64)
        yield reading, usable, of[usable], mix(hashes[usable] + np.uint64(reading)), np.where(slot, values, np.uint64(0))


WINDOW_COLUMNS = "id long, reading int, position long, template long, slots array<long>"


def _emit(known=None):
    """Task side: template windows of (id, text) rows, only those in the ``known`` bitmap if there is one.

    ``slots`` holds the window's values, 0 where the token is an ordinary word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in texts(batch.column(1)):
                for reading, at, of, hashes, values in windows(piece):
                    if known is not None:
                        place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        hit = known.value[place]
                        at, of, hashes = at[hit], of[hit], hashes[hit]
                    if not len(at):
                        continue
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(of + piece.first)), pa.array(np.full(len(at), reading, np.int32)),
                         pa.array(at), pa.array(hashes.view(np.int64)),
                         pa.ListArray.from_arrays(np.arange(len(at) + 1, dtype=np.int32) * WINDOW,
                                                  values.view(np.int64)[at[:, None] + np.arange(WINDOW)].ravel())],
                        ["id", "reading", "position", "template", "slots"])

    return run


def _known_templates(asked: DataFrame) -> np.ndarray:
    """A fixed-size table of the benchmark's template hashes, by their top bits."""
    known = np.zeros(1 << FILTER_BITS, bool)
    for row in asked.select(F.shiftrightunsigned("template", 64 - FILTER_BITS).alias("slot")).distinct().toLocalIterator():
        known[row.slot] = True
    return known


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Returns one row per pair: doc_id,
    item_id, share of the item's windows found (in the reading that finds most),
    and exact (no value differs). Null and empty texts match nothing, and
    neither does an item of fewer than eight tokens; one with no window of
    which four tokens are ordinary words is found only as it is. Punctuation
    and case do not matter.
    """
    spark = docs.sparkSession
    with workspace(spark, "benchmark_leaks") as space:
        asked = space.table(benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
                            .mapInArrow(_emit(), WINDOW_COLUMNS))
        known = spark.sparkContext.broadcast(_known_templates(asked))
        hits = space.table(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                           .mapInArrow(_emit(known), WINDOW_COLUMNS))
        items = asked.select(F.col("id").alias("item_id"), "reading", F.col("position").alias("item_position"), "template",
                             F.col("slots").alias("item_slots"))
        total = items.groupBy("item_id", "reading").agg(F.count_distinct("item_position").alias("windows"))
        matched = hits.withColumnRenamed("id", "doc_id").drop("reading").join(items, "template").withColumn(
            "shift", F.col("position") - F.col("item_position"))
        passage = ["doc_id", "item_id", "shift"]
        # Slots of each aligned passage: one document value per benchmark value, or it is another question.
        slots = matched.select(*passage, F.explode(F.arrays_zip("item_slots", "slots")).alias("s")).filter("s.slots <> 0")
        broken = (slots.groupBy(*passage, "s.item_slots").agg(F.min("s.slots").alias("low"), F.max("s.slots").alias("high"))
                  .groupBy(*passage).agg(F.max(F.col("low") != F.col("high")).alias("broken"),
                                         F.max((F.col("low") != F.col("item_slots"))).alias("changed")))
        return space.result(
            matched.join(broken, passage, "left").filter("not coalesce(broken, false)")
            .groupBy("doc_id", "item_id", "reading").agg(F.count_distinct("item_position").alias("found"),
                                                         F.max(F.coalesce("changed", F.lit(False))).alias("changed"))
            .join(total, ["item_id", "reading"]).groupBy("doc_id", "item_id")
            .agg(F.max(F.col("found") / F.col("windows")).alias("share"), (~F.max("changed")).alias("exact"))
            .filter(F.col("share") >= min_share))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` that holds an item of ``benchmark``."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that hold a benchmark item; keep all columns of ``docs``."""
    return without(docs, find_leaks(docs, benchmark).select("doc_id").distinct(), "benchmark_leaks")
