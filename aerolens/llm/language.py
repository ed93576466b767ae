"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.storage import without, workspace
from aerolens.llm.text_arrays import PIECE_BYTES, characters
from aerolens.sources.tables import table_path

SLOT_BITS = 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def gram_slots(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each order, the hashed slot of the n-gram starting at each code point."""
    for order in ORDERS:
        n = len(points) - order + 1
        if n > 0:
            h = np.full(n, order, np.uint32)
            for k in range(order):
                h = (h ^ points[k:k + n]) * _FACTORS[k]
                h ^= h >> np.uint32(15)
            yield order, (h >> np.uint32(7)) & np.uint32((1 << SLOT_BITS) - 1)


def _text_counts(offsets: np.ndarray, order: int, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one row per n-gram start) over the n-grams that lie within each text."""
    sums = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])
    ends = np.maximum(offsets[1:] - order + 1, offsets[:-1])
    return sums[np.minimum(ends, len(values))] - sums[np.minimum(offsets[:-1], len(values))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task side of the training: n-gram counts per language and slot, summed over the task's texts."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            rows = batch.filter(pc.equal(batch.column(0), lang))
            total = totals.setdefault(lang, np.zeros(1 << SLOT_BITS, np.int64))
            for _, points, offsets in characters(rows.column(1)):
                for order, slots in gram_slots(points):
                    # An n-gram that runs into the next text does not count.
                    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(slots)]
                    total += np.bincount(slots[np.arange(len(slots)) + order <= ends], minlength=1 << SLOT_BITS)
    for lang, total in totals.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])], ["lang", "slot", "n"])


def train(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and the matrix of log probabilities, slots by languages.

    ``labelled`` has ``lang`` and ``text``. Counts come from all its rows; the
    matrix has a fixed number of slots. Priors are uniform, so a frequent
    language gains nothing on short texts.
    """
    rows = labelled.select("lang", "text").mapInArrow(_count, "lang string, slot long, n long")
    counts = rows.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(pc.unique(counts.column("lang")).to_pylist())
    matrix = np.full((1 << SLOT_BITS, len(langs)), 0.5)
    columns = pc.index_in(counts.column("lang"), pa.array(langs, pa.string())).to_numpy()
    matrix[counts.column("slot").to_numpy(), columns] += counts.column("n").to_numpy()
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, matrix = model.value
        for batch in batches:
            best, score = [], []
            for _, points, offsets in characters(batch.column(1)):
                total = np.zeros((len(offsets) - 1, len(langs)))
                step = 4 * PIECE_BYTES // max(4, len(langs))
                for order, slots in gram_slots(points):
                    for at in range(0, len(slots), step):
                        part = np.clip(offsets - at, 0, min(step, len(slots) - at) + order - 1)
                        total += _text_counts(part, order, matrix[slots[at:at + step]])
                if langs:
                    odds = np.exp(total - total.max(axis=1, keepdims=True))
                    best += [langs[i] for i in total.argmax(axis=1)]
                    score += list(odds.max(axis=1) / odds.sum(axis=1))
                else:
                    best += [UNKNOWN] * len(total)
                    score += [0.0] * len(total)
            letters = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.if_else(letters, pa.array(best, pa.string()), UNKNOWN),
                 pc.if_else(letters, pa.array(score, pa.float64()), 0.0)], ["doc_id", "lang_pred", "score"])

    return run


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text: doc_id, lang_pred, score (its probability, 0 to 1).

    ``labelled`` (lang, text) is what the model learns from; rows with a null
    in either are left out. A null text, or one without any letter, is ``und``
    with score 0, as is every text when nothing is labelled. Other columns of
    ``docs`` are ignored and repeated rows are predicted alike.
    """
    spark = docs.sparkSession
    with workspace(spark, "language") as space:
        model = spark.sparkContext.broadcast(train(labelled.filter("lang is not null and text is not null")))
        return space.result(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                            .mapInArrow(_predict(model), "doc_id long, lang_pred string, score double"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one third of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return (identify(docs, docs.filter(~held_out()))
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def with_known_language(docs: DataFrame) -> DataFrame:
    """Drop documents in no language (null texts and texts without letters); keep all columns of ``docs``."""
    unknown = identify(docs, docs.filter(~held_out())).filter(F.col("lang_pred") == UNKNOWN)
    return without(docs, unknown.select("doc_id"), "language")
