"""Document quality: fixed rules on text statistics, then boosted trees over them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.boosting import Trees, fit
from aerolens.llm.storage import workspace
from aerolens.llm.text_arrays import Texts, mix, texts, window_hashes
from aerolens.sources.tables import table_path

TRAINING_ROWS = 20_000  # labelled documents the trees are fitted on, chosen by a hash of their id
MIN_QUALITY = 0.5
MIN_WORDS = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words")

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEWLINE = 0x0A

# Feature of the trees, and how the quality may follow it: -1 never rises, 0 free.
FEATURES = {
    "words": 0, "characters per word": 0, "symbols per word": -1, "share of repeated lines": -1,
    "share of repeated words": -1, "words per line": 0, "share of distinct words": 0,
}


def _repeats(texts_of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """How often each (text, hash) occurs."""
    _, inverse, counts = np.unique(hashes ^ mix(texts_of.astype(np.uint64) + np.uint64(1)),
                                   return_inverse=True, return_counts=True)
    return counts[inverse]


def statistics(piece: Texts) -> np.ndarray:
    """One row of ``STATISTICS`` per text."""
    n, data, offsets = len(piece), piece.data, piece.offsets
    starts, ends, of = piece.words

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    symbols = per_text(_SYMBOL[data])
    first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.bincount(of, first_bytes[ends] - first_bytes[starts], n)

    hashes = piece.hashes(starts, ends)
    distinct = np.bincount(of, 1 / _repeats(of, hashes), n).round()
    repeated = np.zeros(len(of), bool)
    if len(of) > 2:
        inside = np.flatnonzero(of[2:] == of[:-2])
        again = inside[_repeats(of[inside], window_hashes(hashes, 3)[inside]) > 1]
        for k in range(3):
            repeated[again + k] = True

    # Lines with at least one word: each is the span between line ends that holds the word.
    breaks = np.flatnonzero(data == _NEWLINE)
    line_starts = np.union1d(breaks + 1, offsets[:-1])
    line = np.unique(np.searchsorted(line_starts, starts, side="right") - 1)
    begin = line_starts[line]
    next_break = np.append(breaks, len(data))[np.searchsorted(breaks, begin)]
    line_of = np.searchsorted(offsets, begin, side="right") - 1
    end = np.minimum(next_break, offsets[line_of + 1])
    lines = np.bincount(line_of, minlength=n)
    distinct_lines = np.bincount(line_of, 1 / _repeats(line_of, piece.hashes(begin, end)), n).round()
    return np.stack([np.bincount(of, minlength=n), chars, symbols, lines - distinct_lines,
                     np.bincount(of, repeated, n), lines, distinct], 1).astype(np.int64)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = np.concatenate([statistics(piece) for piece in texts(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], ["doc_id", *STATISTICS])


def _features(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    s = {name: batch.column(name).to_numpy().astype(float) for name in STATISTICS}
    words, lines = np.maximum(s["n_words"], 1), np.maximum(s["n_lines"], 1)
    return np.stack([s["n_words"], s["word_chars"] / words, s["n_symbols"] / words, s["n_dup_lines"] / lines,
                     s["n_repeat_words"] / words, s["n_words"] / lines, s["n_distinct_words"] / words], 1)


def train(measured: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most ``rows`` labelled documents (``labels``: doc_id, quality 0 or 1)."""
    labelled = measured.join(labels.select("doc_id", F.col("quality").cast("double").alias("quality"))
                             .filter("quality is not null"), "doc_id")
    table = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).toArrow()
    return fit(_features(table), table.column("quality").to_numpy(), np.array(list(FEATURES.values())))


def _judge(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("quality", pa.array(model.value.probability(_features(batch))))

    return run


def judge_documents(docs: DataFrame, labels: DataFrame, min_quality: float = MIN_QUALITY) -> DataFrame:
    """Judge every text by its statistics.

    Returns per row of ``docs``: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed (under 50 words, or more than half
    of them in repeated 3-word windows), kept (passed the base rules and the
    trees give it ``min_quality`` or more) and quality. A null text counts as
    empty and fails. Without labels of both kinds the trees keep everything.
    """
    spark = docs.sparkSession
    columns = ", ".join(f"{name} long" for name in ("doc_id", *STATISTICS))
    with workspace(spark, "quality_rules") as space:
        measured = space.table(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                               .mapInArrow(_measure, columns))
        model = spark.sparkContext.broadcast(train(measured, labels))
        failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
        return space.result(measured.mapInArrow(_judge(model), f"{columns}, quality double").select(
            "doc_id", *STATISTICS[:5], failed.alias("base_failed"),
            (~failed & (F.col("quality") >= min_quality)).alias("kept"), "quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict for every document, with trees fitted on the ``labels`` table."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    return judge_documents(docs, labels)
