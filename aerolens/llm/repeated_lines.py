"""Drop lines that many documents share, such as menus and footers, but keep one copy of each.

1. Every line that is long enough becomes a hash with its document and position.
2. The hashes are range-partitioned by hash and document and sorted, so that a
   line's occurrences follow each other, last document first. A line that very
   many documents hold simply spans several partitions.
3. A stream over each partition keeps the first document of a line and marks
   the others. Only the line at a partition's edge can continue in the next;
   its occurrences wait for a sum over the edges, at most two per partition.
4. A document's marked lines become one compressed bitmap; texts are not moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.storage import workspace
from aerolens.sources.tables import table_path

MIN_CHARS = 40
MIN_DOCS = 5
ROWS_PER_PARTITION = 4_000_000
_BLANK = " \t\n\x0b\f\r"
_MARKS = "high long, low long, doc_id long, line int, docs long"
_MARK_NAMES = ["high", "low", "doc_id", "line", "docs"]


def line_key(line: Column) -> Column:
    """What makes two lines equal: blanks at both ends and the case of A-Z do not matter."""
    return F.translate(F.btrim(line, F.lit(_BLANK)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(high, low, doc_id, line): hashes of the lines of at least ``min_chars`` characters."""
    key = F.col("key")
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line", "key"))
            .select("doc_id", "line", line_key(key).alias("key")).filter(F.char_length(key) >= min_chars)
            .select(F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"), "doc_id", "line"))


def _rows(rows: np.ndarray, decided: bool) -> pa.RecordBatch:
    """Occurrences to drop, or undecided ones with ``docs`` 0."""
    docs = pa.nulls(rows.shape[1], pa.int64()) if decided else pa.array(np.zeros(rows.shape[1], np.int64))
    return pa.RecordBatch.from_arrays([*(pa.array(c) for c in rows[:3]), pa.array(rows[3].astype(np.int32)), docs], _MARK_NAMES)


class _Line:
    """The line whose occurrences a partition's stream is passing."""

    def __init__(self, first: np.ndarray, at_edge: bool) -> None:
        self.key, self.keeper, self.at_edge = (int(first[0]), int(first[1])), int(first[2]), at_edge
        self.docs, self.newest = 0, None
        self.held = np.zeros((4, 0), np.int64)  # occurrences while it has too few documents

    def extend(self, rows: np.ndarray, min_docs: int) -> Iterator[pa.RecordBatch]:
        self.docs += int((np.diff(rows[2]) != 0).sum()) + (rows[2, 0] != self.newest)
        self.newest = rows[2, -1]
        if self.at_edge:
            yield _rows(rows, decided=False)
            return
        self.held = np.concatenate([self.held, rows], 1)
        if self.docs >= min_docs:
            yield _rows(self.held[:, self.held[2] != self.keeper], decided=True)
            self.held = self.held[:, :0]

    def edge(self) -> pa.RecordBatch:
        """What the neighbouring partition's occurrences are decided with: this side's documents."""
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in (*self.key, self.keeper)]
                                          + [pa.nulls(1, pa.int32()), pa.array([int(self.docs)])], _MARK_NAMES)


def _mark(min_docs: int):
    """Stream sorted occurrences and emit those to drop, and those that another partition helps to decide."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])
            starts = np.flatnonzero(np.append(True, (rows[:2, 1:] != rows[:2, :-1]).any(0)))
            bounds = np.append(starts, rows.shape[1])
            if line is None or line.key != (rows[0, 0], rows[1, 0]):
                if line is not None and line.at_edge:
                    yield line.edge()
                line = _Line(rows[:, 0], at_edge=line is None)
            yield from line.extend(rows[:, :bounds[1]], min_docs)
            if len(starts) == 1:
                continue
            if line.at_edge:
                yield line.edge()
            # Lines that begin and end within the batch are decided at once.
            whole = rows[:, bounds[1]:bounds[-2]]
            if whole.shape[1]:
                new_doc = np.append(True, (whole[:3, 1:] != whole[:3, :-1]).any(0))
                begins, sizes = starts[1:-1] - bounds[1], np.diff(bounds[1:-1])
                drop = np.repeat(np.add.reduceat(new_doc, begins, dtype=np.int64), sizes) >= min_docs
                yield _rows(whole[:, drop & (whole[2] != np.repeat(whole[2, begins], sizes))], decided=True)
            line = _Line(rows[:, starts[-1]], at_edge=False)
            yield from line.extend(rows[:, starts[-1]:], min_docs)
        if line is not None:
            yield _rows(line.held, decided=False)
            yield line.edge()

    return run


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps, dropped = [], []
        for n, lines in zip(batch.column(1).to_pylist(), batch.column(2)):
            keep = np.ones(n, bool)
            if lines.is_valid:
                keep[lines.values.to_numpy()] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
            dropped.append(n - int(keep.sum()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(dropped, pa.int64()), pa.array(maps, pa.binary())],
                                         ["doc_id", "n_lines", "n_dropped", "keep"])


def kept_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines of each document stay: (doc_id, n_lines, n_dropped, keep), one row per doc_id.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold goes from all of them but the one with the greatest doc_id,
    which keeps all its copies. ``keep`` is a zlib-compressed bitmap, first
    line first, highest bit first. Null and empty texts have one empty line.
    Rows that share a doc_id are one document, with as many lines as the
    longest; rows without a doc_id are left out. Other columns are ignored.
    """
    with workspace(docs.sparkSession, "repeated_lines") as space:
        docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter(
            "doc_id is not null")
        lines = space.table(_lines(docs, min_chars))
        parts = max(docs.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // ROWS_PER_PARTITION))
        marked = space.table(lines.repartitionByRange(parts, "high", "low", F.desc("doc_id"))
                             .sortWithinPartitions("high", "low", F.desc("doc_id"), "line").mapInArrow(_mark(min_docs), _MARKS))
        edges = (marked.filter("line is null").groupBy("high", "low").agg(F.sum("docs").alias("n"), F.max("doc_id").alias("keeper"))
                 .filter(F.col("n") >= min_docs))
        at_edges = marked.filter("line is not null and docs = 0").join(F.broadcast(edges), ["high", "low"]).filter("doc_id <> keeper")
        dropped = (marked.filter("line is not null and docs is null").select("doc_id", "line")
                   .unionByName(at_edges.select("doc_id", "line")).groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
        sizes = docs.groupBy("doc_id").agg(
            F.max(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"))
        return space.result(sizes.join(dropped, "doc_id", "left").select("doc_id", "n_lines", "lines")
                            .mapInArrow(_bitmaps, "doc_id long, n_lines long, n_dropped long, keep binary"))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the text in the first column by the bitmap in the second; a null bitmap keeps all."""
    for batch in batches:
        texts = []
        for text, keep in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text is not None and keep is not None:
                lines = text.split("\n")
                bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
                text = "\n".join(line for line, bit in zip(lines, bits) if bit)
            texts.append(text)
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column(2)], ["text", "row"])


def without_repeated_lines(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``docs`` with only the lines that ``kept`` (from ``kept_lines``) keeps; the other columns stay as they are."""
    changed = kept.filter("n_dropped > 0").select(F.col("doc_id").alias("id"), "keep")
    packed = docs.select(F.col("doc_id").alias("of"), "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    cut = packed.join(changed, F.col("of") == F.col("id"), "left").select("text", "keep", "row")
    rows = cut.mapInArrow(_apply, cut.select("text", "row").schema)
    return rows.select(*[F.col(c if c == "text" else f"row.{c}").alias(c) for c in docs.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of the ``documents`` table: its lines, how many repeated ones go, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    kept = kept_lines(docs)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return (without_repeated_lines(docs, kept).select("doc_id", digest).join(kept, "doc_id")
            .select("doc_id", "n_lines", "n_dropped", "kept_sha256"))
